"""Lookups of a batch's keys in a table that may be a million times its size.

An anti or left join cannot broadcast its left side, so it would shuffle the whole stored table to
look up one small batch. Filtering the table to the batch's keys first means that it is only scanned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from tillhouse.functions.values import present
from tillhouse.operators.joins import skew_join

# A hash table of this many 64-bit ids takes at most a few hundred megabytes.
MAX_BROADCAST_IDS = 5_000_000
MAX_RANGES = 32
# Ids are grouped into log-scale buckets about 1% wide, so 64-bit ids fill at most 8,200 buckets.
_CELLS_PER_DOUBLING = 64


def filter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key occurs in ``batch``. Spark's size estimate determines whether to broadcast."""
    return skew_join(stored, batch.select(key).distinct(), [key], "left_semi")


def filter_by_batch_ids(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter like ``filter_by_batch_keys``, but profile the batch's numeric ids first. Use for the largest tables.

    The ids are broadcast if there are few enough and the session allows it; otherwise they are shuffled.
    Either way, a few ranges covering them are pushed down so the scan can skip row groups and pages.
    This works because new ids are in new files, and compacted files are sorted by id.
    """
    bucket = f"sign({key}) * ceil(log2(abs(double({key})) + 1) * {_CELLS_PER_DOUBLING})"
    stats = (
        batch.filter(present(key))
        .groupBy(expr(bucket))
        .agg(F.min(key), F.max(key), F.count(key))
        .collect()
    )
    n_ids = sum(count for *_, count in stats)
    in_range = stored.filter(
        _build_range_filter(
            key, sorted((min_id, max_id) for _, min_id, max_id, _ in stats)
        )
    )
    broadcast_disabled = stored.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if n_ids > MAX_BROADCAST_IDS or broadcast_disabled:
        return filter_by_batch_keys(in_range, batch, key)
    return in_range.join(broadcast(batch.select(key).distinct()), key, "left_semi")


def find_existing_ids(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the distinct batch ids that exist in ``stored``. Duplicates are removed before any shuffle."""
    return filter_by_batch_ids(stored.select(key).distinct(), batch, key)


def _build_range_filter(key: str, spans: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate of at most ``MAX_RANGES`` ranges that covers the sorted spans and skips the widest gaps."""
    if not spans:
        return lit(False)
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: MAX_RANGES - 1])]
    ranges = zip(starts, [*starts[1:], len(spans)], strict=True)
    predicates = (
        f"{key} >= {spans[start][0]}L AND {key} <= {spans[stop - 1][1]}L"
        for start, stop in ranges
    )
    return expr(" OR ".join(predicates))
