from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import make_documents_df, collect_sorted_tuples
from tillhouse.llm.verdicts import filter_and_deduplicate, resample_documents


@pytest.fixture(autouse=True, params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def join_strategy(spark, request):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_resampling_sums_copy_counts_across_duplicate_rows(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 0),
        (2, "c", 3),
        (3, "d", 2),
        (3, "d", 3),
        (4, "e", 1),
        *[(4, "e", 0)] * 50,
    ]
    input_df = make_documents_df(
        spark, [*rows, (None, "no id", 1)], "doc_id int, text string, copies long"
    )
    resampled_df = resample_documents(
        input_df.drop("copies"),
        col("text"),
        input_df.dropna().withColumnRenamed("text", "digest"),
    )
    assert (
        "Broadcast" not in resampled_df._jdf.queryExecution().executedPlan().toString()
    )
    assert resampled_df.dtypes == [("doc_id", "int"), ("text", "string")]
    assert Counter(row.text for row in resampled_df.collect()) == {
        "a": 1,
        "c": 3,
        "d": 5,
        "e": 1,
    }


def test_deduplication_is_order_independent_and_preserves_extra_columns(spark):
    rows = [(1, "a", {"seen": n}, str(n)) for n in range(9)] + [(2, "a", None, None)]
    for input_rows in (rows, rows[::-1]):
        input_df = make_documents_df(
            spark,
            input_rows,
            "doc_id long, text string, tags map<string, int>, `row.kept` string",
        )
        verdicts_df = input_df.select(
            "doc_id", col("text").alias("digest"), (col("doc_id") == 1).alias("kept")
        )
        deduplicated_df = filter_and_deduplicate(input_df, col("text"), verdicts_df)
        assert deduplicated_df.dtypes == input_df.dtypes
        assert collect_sorted_tuples(deduplicated_df) == rows[:1]
