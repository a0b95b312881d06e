"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.values import present


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner or left join that lets adaptive query execution split skewed partitions of ``df``.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A lookup that
    was just grouped by the join keys reuses its partitioning instead, so a hot key ends up in
    a single task. Null-safe equality hashes differently, which forces a separate shuffle of the lookup.
    A lookup that turns out to be small is still broadcast.
    """
    if not nulls_match:
        lookup = lookup.filter(present(*keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
