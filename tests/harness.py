"""Test helpers for inspecting job results and query plans, and for injecting failures."""

import shutil
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import Table
from tillhouse.storage.location import Location
from tillhouse.storage.warehouse import Warehouse

# Makes a few thousand rows behave like a table too large to broadcast or process in a single task.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples (nulls last), or as scalars if exactly one column is requested."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def crash_after(publications: int) -> Iterator[None]:
    """Allow `publications` writes to commit, then fail the next one and assert that the block raises."""
    original_move_to = Location.move_to
    move_counter = count()

    def move_or_crash(source: Location, target: Location) -> None:
        if next(move_counter) >= publications:
            raise OSError("simulated crash")
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def apply_retention(warehouse: Warehouse, table: Table) -> None:
    """Delete a table's superseded directories from a test warehouse, simulating an operator's cleanup."""
    for directory in warehouse.superseded(table):
        shutil.rmtree(urlsplit(str(directory)).path)
