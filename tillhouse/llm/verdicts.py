"""Filter and resample documents according to an operator's per-row decisions.

Decisions have one row per document row, with its ``doc_id`` and a ``digest`` that distinguishes rows with
duplicate ids. Only decisions that change a row count are joined to the documents, and the text is shuffled
at most once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tillhouse.llm.corpus import settle
from tillhouse.operators.joins import skew_join

_ROW_KEY = ["doc_id", "digest"]


def filter_and_deduplicate(
    documents: DataFrame, digest: Column, decisions: DataFrame
) -> DataFrame:
    """Return the documents marked ``kept``, deduplicated by id and digest.

    If the materialized list of rows to drop is small, Spark broadcasts it and the text is not shuffled.
    """
    return _apply_copy_counts(
        documents,
        digest,
        _get_copy_count_changes(decisions, F.max("kept").cast("long")),
    )


def resample_documents(
    documents: DataFrame, digest: Column, decisions: DataFrame
) -> DataFrame:
    """Replicate each document according to the sum of ``copies`` across its decisions.

    Resampling affects most documents, so the changes grow with the corpus and are never broadcast.
    """
    return _apply_copy_counts(
        documents,
        digest,
        _get_copy_count_changes(decisions, F.sum("copies")).hint("merge"),
    )


def _get_copy_count_changes(decisions: DataFrame, copies: Column) -> DataFrame:
    totals = decisions.groupBy(*_ROW_KEY).agg(
        count("*").alias("n_rows"), copies.alias("copies")
    )
    return settle(totals.filter(col("copies") != col("n_rows")))


def _apply_copy_counts(
    documents: DataFrame, digest: Column, changes: DataFrame
) -> DataFrame:
    keyed = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), digest.alias("digest"), struct("*").alias("row")
    )
    # Spread copies evenly across duplicate rows so that no single task generates every copy of a hot key.
    copy_counts = skew_join(keyed, changes, _ROW_KEY, "left").select(
        "row", expr("coalesce(copies DIV n_rows, 1) AS times")
    )
    remainders = changes.select(
        *_ROW_KEY, (col("copies") % col("n_rows")).alias("times")
    ).filter(col("times") > 0)
    if not remainders.isEmpty():
        min_row = min_by("row", col("row").cast("string")).alias("row")
        remainder_counts = (
            skew_join(keyed, remainders, _ROW_KEY)
            .groupBy(*_ROW_KEY, "times")
            .agg(min_row)
        )
        copy_counts = copy_counts.union(remainder_counts.select("row", "times"))
    copy_numbers = when(col("times") > 0, sequence(lit(1), "times"))
    return copy_counts.select("row", explode(copy_numbers)).select("row.*")
