"""Shared helpers for document operators.

The input is any DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and rows with a null ``doc_id`` are dropped, since results are keyed by id;
- texts are never truncated, and a task's memory usage grows only with its longest text;
- ties are broken by id, so results do not depend on row order or partitioning;
- rows with duplicate ids are all processed, and each produces a result;
- other columns are never read, so their names cannot collide with an operator's internal columns;
- empty input produces an empty result with the usual schema.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, transform

from tillhouse.storage.scratch import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column cast to string, with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping rows with a null id and treating null text as empty."""
    valid_df = documents.filter(col("doc_id").isNotNull())
    return valid_df.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def choose_group_count(
    spark: SparkSession, total_size: float, target_size: float
) -> int:
    """Return the number of groups of about ``target_size``, but no fewer than the shuffle partition count."""
    return max(
        math.ceil(total_size / target_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]
