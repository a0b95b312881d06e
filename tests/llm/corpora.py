"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "rank owner fold length hash fingerprint first_id root block data digest start spans size copies rate weight "
    "row_no _part lane offset ids score rejected lang_pred kept kind value edits row given chosen "
    "n_rows times figures bundle n_copies"
).split()


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, non-ASCII and very long text, boundary ids, and duplicate rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "ÉTÉ été  日本語のテキスト 🙂 \0 " * 6),
        (6, random_text(6, 60_000)),
        (7, random_text(7, 40)),
        (7, random_text(7, 40)),
        (8, random_text(8, 40)),
        (8, random_text(80, 40)),
        (9, "a" * 5000),
        (None, random_text(7, 40)),
        (-(2**63), random_text(10, 30)),
        (2**63 - 1, random_text(10, 30)),
    ]


def normalize_rows(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
