"""Insert-only incremental load: append new orders to the raw history, then new keys to the refined tables.

Existing rows are never updated. Both steps work from the stored tables rather than the previous
step's output, so a load interrupted at any point can be completed by rerunning it.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from tillhouse.functions.values import present
from tillhouse.operators.joins import skew_join
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.lookup import filter_by_batch_ids, find_existing_ids
from tillhouse.operators.parallelism import run_concurrently
from tillhouse.schema import (
    BATCH_TYPES,
    ENTITIES,
    INGESTED_AT,
    RAW,
    RECEIVED_AT,
    Entity,
    Table,
    conform_to_schema,
)
from tillhouse.storage import bookmarks
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse, WriteResult

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadStats:
    """Outcome of a load: rows added, skipped (order already exists) and dropped (null order ID)."""

    added: WriteResult
    skipped_rows: int
    dropped_rows: int


def find_first_deliveries(
    rows: DataFrame, existing: DataFrame, delivery_cols: Sequence[str] = (RECEIVED_AT,)
) -> DataFrame:
    """Return the ``delivery_cols`` of the earliest delivery for each order that is not in ``existing``."""
    first_deliveries = first_per_key(
        rows.filter(present("commande_id")), ["commande_id"], delivery_cols
    )
    return first_deliveries.join(
        find_existing_ids(existing, rows, "commande_id"), "commande_id", "left_anti"
    )


def select_delivery_rows(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the rows matching the output of ``find_first_deliveries``, with ingestion timestamps. Keeps duplicates."""
    return skew_join(
        rows, deliveries, deliveries.columns, "left_semi"
    ).withColumnRenamed(RECEIVED_AT, INGESTED_AT)


def get_new_order_rows(batches: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the rows that loading the batches sequentially, oldest first, would append to ``raw``."""
    return select_delivery_rows(batches, find_first_deliveries(batches, raw))


def entity_rows(entity: Entity, raw: DataFrame) -> DataFrame:
    """Extract an entity's rows with their ingestion timestamps: the first row per key, or all rows for order lines."""
    keyed_rows = raw.filter(present(entity.key))
    if not entity.unique:
        return keyed_rows.select(*entity.columns, INGESTED_AT)
    sort_cols = dict.fromkeys([INGESTED_AT, "commande_id", *entity.attributes])
    first_rows = first_per_key(
        keyed_rows, [entity.key], [name for name in sort_cols if name != entity.key]
    )
    return first_rows.select(*entity.columns, INGESTED_AT)


def missing_rows(entity: Entity, raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the entity's rows in ``raw`` whose key is not in ``stored``. Null keys in ``stored`` never match."""
    rows = entity_rows(entity, raw)
    stored_keys = stored.select(entity.key)
    if entity.unique:
        return rows.join(stored_keys, entity.key, "left_anti")
    return skew_join(rows, stored_keys.distinct(), [entity.key], "left_anti")


def store_batches(warehouse: Warehouse, batches: DataFrame) -> LoadStats:
    """Append the rows of new orders to the raw history, using their batch's ``received_at`` as the ingestion time."""
    batches = conform_to_schema(batches, BATCH_TYPES)
    with warehouse.writing():
        added = warehouse.append(
            {RAW: get_new_order_rows(batches, warehouse.read(RAW))}
        )[RAW]
    input_count, keyed_count = batches.agg(count("*"), count("commande_id")).first()
    stats = LoadStats(
        added,
        skipped_rows=keyed_count - added.count,
        dropped_rows=input_count - keyed_count,
    )
    logger.info(
        "added %d rows, skipped %d, dropped %d",
        added.count,
        stats.skipped_rows,
        stats.dropped_rows,
    )
    return stats


def refine(
    warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES
) -> dict[Table, WriteResult]:
    """Bring each refined table up to date with the raw history.

    A table with a valid bookmark is compared only with the raw rows appended after it,
    so small loads avoid scanning the full history.
    """

    def get_new_rows(entity: Entity) -> DataFrame:
        stored = warehouse.read(entity.refined)
        increment = bookmarks.read_since_bookmark(warehouse, RAW, entity.refined)
        if increment is None:
            return entity_rows(
                entity, _filter_to_new_keys(warehouse.read(RAW), stored, entity.key)
            )
        return missing_rows(
            entity, increment, filter_by_batch_ids(stored, increment, entity.key)
        )

    with warehouse.writing():
        stale_entities = [
            entity
            for entity in entities
            if not bookmarks.is_caught_up(warehouse, RAW, entity.refined)
        ]
        new_rows = run_concurrently(warehouse.spark, get_new_rows, stale_entities)
        write_results = warehouse.append(
            {entity.refined: rows for entity, rows in new_rows.items()}
        )
        for table in write_results:
            bookmarks.update_bookmark(warehouse, RAW, table)
    tables = [entity.refined for entity in entities]
    return {
        table: write_results.get(table)
        or WriteResult(warehouse.read_folders(table, []), 0)
        for table in tables
    }


def _filter_to_new_keys(raw: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return raw rows whose key is not in ``stored``. New keys are computed first, as they can usually be broadcast."""
    if not stored.inputFiles():
        return raw
    new_keys = (
        raw.filter(present(key))
        .select(key)
        .distinct()
        .join(stored.select(key).distinct(), key, "left_anti")
    )
    return skew_join(raw, materialize(new_keys), [key], "left_semi")


def load_batches(warehouse: Warehouse, batches: DataFrame) -> dict[Table, WriteResult]:
    """Store and refine any number of batches, and return the write result for each of the six tables."""
    with warehouse.writing():
        return {RAW: store_batches(warehouse, batches).added, **refine(warehouse)}


def compute_batch_metrics(batches: DataFrame, added: DataFrame) -> DataFrame:
    """Count the rows and orders added, skipped and dropped per batch. ``added`` holds the rows the load wrote."""
    input_counts = batches.groupBy(RECEIVED_AT).agg(
        count("*").alias("offered_rows"),
        count("commande_id").alias("keyed_rows"),
        count_distinct("commande_id").alias("offered_orders"),
    )
    added_counts = added.groupBy(col(INGESTED_AT).alias(RECEIVED_AT)).agg(
        count("*").alias("added_rows"),
        count_distinct("commande_id").alias("added_orders"),
    )
    batch_counts = input_counts.join(added_counts, RECEIVED_AT, "left").fillna(
        0, ["added_rows", "added_orders"]
    )
    return batch_counts.select(
        RECEIVED_AT,
        "offered_rows",
        (col("offered_rows") - col("keyed_rows")).alias("null_key_rows"),
        (col("keyed_rows") - col("added_rows")).alias("skipped_rows"),
        "added_rows",
        (col("offered_orders") - col("added_orders")).alias("skipped_orders"),
        "added_orders",
    )
