"""Deduplication by key and per-key version counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    by: Sequence[Column] = (),
) -> DataFrame:
    """Return ``keys`` and ``columns`` of the first row per key, ordered by ``by`` and then ``columns``.

    The sort is ascending, nulls last. It includes the returned columns, so the result is deterministic
    regardless of input partitioning. Partial aggregation shuffles only one row per key and task.
    """
    sort_keys = []
    for column in [*by, *map(col, columns)]:
        sort_keys += [column.isNull(), column]
    first_rows = df.groupBy(*keys).agg(F.min(struct(*sort_keys)).alias("first"))
    return first_rows.selectExpr(*keys, *(f"first.{name}" for name in columns))


def count_versions_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count distinct rows over ``columns`` (``n_versions``) and all rows (``n_rows``) per key, including null keys."""
    versions = df.groupBy(*keys, *columns).agg(count("*").alias("copies"))
    return versions.groupBy(*keys).agg(
        count("*").alias("n_versions"), F.sum("copies").alias("n_rows")
    )


def violates_primary_key(key: str) -> Column:
    """Return true for rows of ``count_versions_per_key`` whose key is null or has multiple versions."""
    return col(key).isNull() | (col("n_versions") > 1)
