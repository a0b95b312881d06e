"""Compaction of the small files left by frequent appends. Files that are already large are skipped."""

import math
from dataclasses import replace
from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tillhouse.functions.values import money_sum
from tillhouse.schema import ENTITIES, INGESTED_AT, RAW, Table
from tillhouse.storage import bookmarks
from tillhouse.storage.listing import TableListing, LoadDirectory
from tillhouse.storage.warehouse import Warehouse, WriteResult

MONTH = "ingestion_month"
_INGESTION_MONTH_EXPR = f"trunc(CAST({INGESTED_AT} AS DATE), 'month')"
RAW_BY_MONTH = replace(RAW, divided_by={MONTH: _INGESTION_MONTH_EXPR})
_SMALL_FOLDER_BYTES = 128 << 20


def compact_raw(warehouse: Warehouse) -> WriteResult:
    """Compact the raw history, partitioned by ingestion month and sorted by order id, and return the full table.

    Only loads since the last run are rewritten, together with existing rows of the affected months.
    The whole table is rewritten only if rows were added some other way. Output files are close in size to
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so a large month is split across as many tasks as needed.
    """
    with warehouse.writing():
        if any(not name.startswith(MONTH) for name in warehouse.base(RAW)):
            raw = warehouse.read(RAW)
            with bookmarks.kept_through(
                warehouse, RAW, (entity.refined for entity in ENTITIES)
            ):
                return warehouse.replace(
                    {RAW_BY_MONTH: raw}, {RAW: raw.count()}, clustered=True
                )[RAW]
        warehouse.merge_loads({RAW_BY_MONTH: _get_loads_to_compact(warehouse)})
        raw = warehouse.read(RAW)
        return WriteResult(raw, raw.count())


def compact(warehouse: Warehouse, table: Table) -> None:
    """Compact a table's small and recent loads into evenly sized files, sorted by its key."""
    with warehouse.writing(table.landing):
        warehouse.merge_loads(
            {
                table: warehouse.listing(table).worth_merging(
                    _SMALL_FOLDER_BYTES, math.inf
                )
            }
        )


def read_month(warehouse: Warehouse, month: date) -> DataFrame:
    """Read the raw rows ingested in a month, pruning the partitions of other compacted months."""
    first_day = month.replace(day=1)
    listing = warehouse.listing(RAW)
    paths = list(listing.base)
    for load in listing.loads:
        paths += [
            f"{load.name}/{name}" for name in _list_month_partitions(listing, load)
        ] or [load.name]
    selected = [
        listing.folder / path
        for path in paths
        if path.endswith(f"{MONTH}={first_day}") or MONTH not in path
    ]
    return warehouse.read_folders(RAW, selected).filter(
        expr(_INGESTION_MONTH_EXPR) == first_day
    )


def compute_monthly_control_totals(raw: DataFrame) -> DataFrame:
    """Compute control totals per ingestion month for reconciling two copies of the raw history."""
    return raw.groupBy(expr(_INGESTION_MONTH_EXPR).alias(MONTH)).agg(
        count("*").alias("n_rows"),
        count_distinct(INGESTED_AT).alias("n_batches"),
        count_distinct("commande_id").alias("n_orders"),
        money_sum("sous_total").alias("line_total"),
        F.min(INGESTED_AT).alias("first_ingestion"),
        F.max(INGESTED_AT).alias("last_ingestion"),
    )


def _list_month_partitions(listing: TableListing, load: LoadDirectory) -> set[str]:
    names = (listing.folder / load.name).names() if load.is_merged else []
    return {name for name in names if name.startswith(MONTH)}


def _get_loads_to_compact(warehouse: Warehouse) -> list[LoadDirectory]:
    """Return the unpartitioned loads, plus directly preceding partitioned loads that hold only affected months."""
    listing = warehouse.listing(RAW)
    selected = list(
        dropwhile(lambda load: _list_month_partitions(listing, load), listing.loads)
    )
    months = (
        warehouse.read_folders(RAW, listing.folders(selected))
        .selectExpr(_INGESTION_MONTH_EXPR)
        .distinct()
        .collect()
    )
    affected_partitions = {f"{MONTH}={month}" for (month,) in months}
    for load in reversed(listing.loads[: len(listing.loads) - len(selected)]):
        if not _list_month_partitions(listing, load) <= affected_partitions:
            break
        selected.insert(0, load)
    return selected
