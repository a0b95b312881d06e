import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_documents_df, random_text
from tillhouse.llm.__main__ import main


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [("copied_passages", "first_id", {1}), ("training_sequences", "sequence_id", {0})],
)
def test_cli_runs_query_and_writes_output(spark, tmp_path, query, column, expected):
    make_documents_df(
        spark, [(1, random_text(1, 40)), (2, random_text(1, 40))]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    main([query, "--data", str(tmp_path), "--output", str(tmp_path / "result")], spark)
    assert set(pq.read_table(tmp_path / "result")[column].to_pylist()) == expected
