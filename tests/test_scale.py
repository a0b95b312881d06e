"""Tests that query plans scale to large and skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.comparison import assert_matches_sql
from tests.harness import LARGE_SCALE_CONF, final_plan, settings, values
from tests.made_up import make_df, line
from tillhouse.inventory import QUERIES
from tillhouse.models import recommendations
from tillhouse.operators import lookup, timeline
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import first_per_key
from tillhouse.plans import incremental
from tillhouse.plans.sql import CUSTOMER_VERSIONS
from tillhouse.quality import queries as checks
from tillhouse.reports.orders import denormalize_order_lines
from tillhouse.reports.sql import STATUS_TRANSITIONS
from tillhouse.schema import (
    CUSTOMERS,
    FEED_TYPES,
    LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW,
)
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.deliveries import explode_records, type_deliveries
from tillhouse.sources.landing import select_final_attempts
from tillhouse.streaming.sql import TABLES_FROM_BATCHES

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def make_skewed_feed(spark, *skewed_columns):
    """Build a feed whose IDs equal the row number, except that a third of rows share a key in ``skewed_columns``."""

    def make_column(name, dtype):
        value = (
            when(col("id") % 3 == 0, 1).otherwise(col("id"))
            if name in skewed_columns
            else col("id")
        )
        return (lit(None) if dtype == "date" else value).cast(dtype).alias(name)

    df = spark.range(30_000, numPartitions=8).select(
        [make_column(name, dtype) for name, dtype in FEED_TYPES.items()]
    )
    return df.withColumn("received_at", lit("2025-01-01").cast("timestamp_ntz"))


def test_skew_join_splits_hot_key_when_plain_join_with_aggregate_does_not(spark):
    df = make_skewed_feed(spark, "client_id").select("client_id", "email")
    counts_df = df.groupBy("client_id").count()
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" not in final_plan(df.join(counts_df, "client_id"))
        assert "skew=true" in final_plan(skew_join(df, counts_df, ["client_id"]))


def test_large_order_is_distributed_across_partitions(spark):
    batch_df = make_skewed_feed(spark, "commande_id")
    with settings(spark, LARGE_SCALE_CONF):
        new_rows_df = incremental.get_new_order_rows(
            batch_df, make_skewed_feed(spark).filter("commande_id = 2")
        )
        row_partitions = values(
            new_rows_df.select(spark_partition_id().alias("task"), F.hash("*"))
        )
    partition_ids = [partition_id for partition_id, _ in row_partitions]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 8


def test_order_line_mart_splits_skewed_order_product_and_customer_keys(spark):
    hot_keys = {
        LINES: ("commande_id", "produit_id"),
        ORDERS: ("client_id",),
        CUSTOMERS: (),
        PRODUCTS: (),
        PAYMENTS: (),
    }
    tables = [
        make_skewed_feed(spark, *columns).select(*entity.columns)
        for entity, columns in hot_keys.items()
    ]
    with settings(spark, LARGE_SCALE_CONF):
        assert final_plan(denormalize_order_lines(*tables)).count("skew=true") == 3


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("customer_history", CUSTOMER_VERSIONS),
        ("order_status_transitions", STATUS_TRANSITIONS),
    ],
    ids=["customers", "orders"],
)
def test_timelines_over_window_limit_match_reference_sql(
    spark, awkward_data, monkeypatch, name, statement
):
    monkeypatch.setattr(timeline, "MAX_ROWS_PER_WINDOW", 1)
    with settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(QUERIES[name](spark, awkward_data), statement, awkward_data)


def test_timeline_length_is_measured_per_key(spark, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_ROWS_PER_WINDOW", 100)
    responses_df = spark.range(3000).withColumn("url", col("id") % 1000)
    assert timeline.Timelines.measured(responses_df, "url", "id").longest == 3


def test_first_per_key_uses_partial_aggregation(spark):
    assert "partial_min" in final_plan(
        first_per_key(make_skewed_feed(spark, "client_id"), ["client_id"], ["email"])
    )


def test_ranking_windows_apply_group_limit_before_shuffle(spark, sample_data):
    attempts_df = select_final_attempts(Dataset(spark, sample_data).responses())
    for ranked_df in (
        attempts_df,
        QUERIES["top_products_by_country"](spark, sample_data),
    ):
        assert any(
            "WindowGroupLimit" in node and "Partial" in node
            for node in final_plan(ranked_df).splitlines()
        )


def test_scoring_parallelism_scales_with_candidate_count(spark, monkeypatch):
    orders_df = spark.range(300).selectExpr(
        "id AS commande_id",
        "if(id % 5 = 0, 0, id % 90) AS client_id",
        "DATE '2024-01-01' + int(id) AS date_commande",
    )
    lines_df = spark.range(900).selectExpr(
        "id div 3 AS commande_id", "pmod(xxhash64(id), 80) AS produit_id"
    )
    cutoff = date(2024, 9, 1)
    materialized_dfs = []
    original_materialize = recommendations.materialize
    expected = recommendations.recommend_products(lines_df, orders_df, cutoff)

    def spy(df):
        materialized_dfs.append(df)
        return original_materialize(df)

    monkeypatch.setattr(recommendations, "materialize", spy)
    monkeypatch.setattr(recommendations, "_OFFERS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(recommendations, "_MOST_OWNED_IN_ONE_TASK", 20, raising=False)
    actual = recommendations.recommend_products(lines_df, orders_df, cutoff)
    assert values(actual.predictions) == values(expected.predictions)
    assert (actual.score, actual.baseline) == (expected.score, expected.baseline)

    *_, candidate_ranges_df, ranked_df = materialized_dfs
    n_candidates = candidate_ranges_df.selectExpr(
        "sum(last_row - first_row + 1)"
    ).first()[0]
    upstream_match = re.search(
        r"partial_max\(.*?(Join|Exchange [^\n]*, (\d+)\),)",
        final_plan(ranked_df),
        re.DOTALL,
    )
    assert int(upstream_match[2] or 0) >= n_candidates / 100 > 16


def test_small_batch_lookup_does_not_shuffle_history(spark, large_data):
    history_df = Dataset(spark, large_data).table(RAW)
    batch_df = make_df(
        spark, [line(1), line(history_df.agg(F.min("commande_id")).first()[0])]
    )
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        nodes = final_plan(
            incremental.find_first_deliveries(batch_df, history_df)
        ).splitlines()
    scan_idx = next(i for i, node in enumerate(nodes) if "FileScan" in node)
    assert "struct<commande_id:bigint>" in nodes[scan_idx]
    assert "BroadcastHashJoin" in next(
        node
        for node in reversed(nodes[:scan_idx])
        if "Join" in node or "Exchange" in node
    )


def test_batch_over_broadcast_limit_matches_reference_sql(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_IDS", 0)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        assert_matches_sql(
            QUERIES["stream_incremental_load"](spark, awkward_data),
            TABLES_FROM_BATCHES,
            awkward_data,
        )


def test_incremental_load_refines_only_new_rows(spark, warehouse, monkeypatch):
    incremental.load_batches(warehouse, make_df(spark, [line(1)]))
    compared_order_ids = []
    original_missing_rows = incremental.missing_rows

    def spy(entity, raw_df, existing_df):
        compared_order_ids.append(values(raw_df, "commande_id"))
        return original_missing_rows(entity, raw_df, existing_df)

    monkeypatch.setattr(incremental, "missing_rows", spy)
    incremental.load_batches(warehouse, make_df(spark, [line(1), line(2)]))
    assert compared_order_ids == [[2]] * 5


def test_response_body_is_split_once_without_python_udfs(spark, sample_data):
    records_df = explode_records(
        type_deliveries(Dataset(spark, sample_data).responses())
    )
    plan = final_plan(records_df.filter("commande_id > 0"))
    assert plan.count("FEFF") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ == checks.__name__],
)
def test_quality_checks_require_no_broadcast_or_nested_loop_join(
    spark, awkward_data, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(QUERIES[name](spark, awkward_data))
    assert "Broadcast" not in plan and "CartesianProduct" not in plan
