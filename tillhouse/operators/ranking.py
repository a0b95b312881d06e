"""Global row numbers and running totals, without moving the table into a single partition.

Rows are sorted into range partitions. Only one subtotal per partition is collected to the driver,
which uses them to compute each partition's starting offset.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.storage.scratch import freeze_partitions

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

Materializer = Callable[[DataFrame], DataFrame]


def with_row_numbers(
    df: DataFrame, order: Sequence[Column], persist: Materializer = freeze_partitions
) -> DataFrame:
    """Add a consecutive ``row_no`` starting at 1. The result is sorted across and within partitions.

    If that ordering is not needed, ``persist`` may store the sorted rows in a more compact format, such as Parquet.
    """
    sorted_df = _materialize_sorted_partitions(df, order, persist)
    (row_offsets,) = _compute_partition_offsets(sorted_df, count("*"))
    return sorted_df.withColumn("row_no", _global_row_number(row_offsets)).drop(
        "_part", "_place"
    )


def with_running_total(
    df: DataFrame, order: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add ``row_no``, the exclusive running sum ``total_before`` and ``grand_total`` for a non-null ``amount_col``."""
    sorted_df = _materialize_sorted_partitions(df, order)
    row_offsets, sum_offsets = _compute_partition_offsets(
        sorted_df, count("*"), F.sum(amount_col)
    )
    sum_type = df.select(F.sum(amount_col)).schema[0].dataType
    offset_array = lit(sum_offsets).cast(f"array<{sum_type.simpleString()}>")
    window = (
        Window.partitionBy("_part")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_total = coalesce(F.sum(amount_col).over(window), lit(0))
    return sorted_df.select(
        *df.columns,
        _global_row_number(row_offsets).alias("row_no"),
        (offset_array[col("_part")] + local_total).alias("total_before"),
        lit(sum_offsets[-1]).cast(sum_type).alias("grand_total"),
    )


def _materialize_sorted_partitions(
    df: DataFrame, order: Sequence[Column], persist: Materializer = freeze_partitions
) -> DataFrame:
    # Range boundaries are sampled, so two runs of the same sort may partition the rows differently.
    return persist(
        df.orderBy(*order).select(
            "*",
            spark_partition_id().alias("_part"),
            monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("_place"),
        )
    )


def _compute_partition_offsets(sorted_df: DataFrame, *subtotals: Column) -> list[list]:
    """Return prefix sums for each subtotal: every partition's starting offset, followed by the grand total."""
    by_partition = {
        part: values
        for part, *values in sorted_df.groupBy("_part").agg(*subtotals).collect()
    }
    ordered = [
        by_partition.get(part, [0] * len(subtotals))
        for part in range(max(by_partition, default=0) + 1)
    ]
    return [
        list(accumulate(values, initial=0)) for values in zip(*ordered, strict=True)
    ]


def _global_row_number(row_offsets: list[int]) -> Column:
    return lit(row_offsets)[col("_part")] + col("_place") + 1
