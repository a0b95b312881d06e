"""Rollback of bad loads within a time range, whose rows insert-only loading would otherwise keep permanently."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.values import timestamp_ntz_literal
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.operators.lookup import filter_by_batch_ids, find_existing_ids
from tillhouse.operators.parallelism import run_concurrently
from tillhouse.plans.compaction import RAW_BY_MONTH
from tillhouse.plans.incremental import entity_rows
from tillhouse.schema import ENTITIES, INGESTED_AT, RAW, Entity
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def roll_back_loads(warehouse: Warehouse, start: datetime, end: datetime) -> int:
    """Delete the raw rows ingested from ``start`` (inclusive) to ``end`` (exclusive) and return their count.

    Refined rows derived from them, and all lines of the affected orders, are rebuilt from the remaining rows.
    Later loads treat a fully deleted order as new. The raw history is committed last, making this idempotent:
    a rerun before that commit repeats the same deletes and rebuilds, and a rerun after it is a no-op.
    """
    in_rollback_range = (col(INGESTED_AT) >= timestamp_ntz_literal(start)) & (
        col(INGESTED_AT) < timestamp_ntz_literal(end)
    )
    with warehouse.writing():
        raw = warehouse.read(RAW)
        if deleted_count := raw.filter(in_rollback_range).count():

            def rebuild_entity(entity: Entity) -> DataFrame:
                return _rebuild_affected_rows(
                    entity, warehouse.read(entity.refined), raw, in_rollback_range
                )

            refined = {
                entity.refined: rows
                for entity, rows in run_concurrently(
                    warehouse.spark, rebuild_entity, ENTITIES
                ).items()
            }
            remaining = raw.filter(~in_rollback_range.eqNullSafe(True))
            warehouse.replace(
                {**refined, RAW_BY_MONTH: remaining}, {RAW: raw.count() - deleted_count}
            )
    return deleted_count


def _rebuild_affected_rows(
    entity: Entity, stored: DataFrame, raw: DataFrame, in_rollback_range: Column
) -> DataFrame:
    key = entity.key
    deleted_rows = raw.filter(in_rollback_range)
    history = filter_by_batch_ids(raw, deleted_rows, key)
    affected_keys = find_existing_ids(stored, deleted_rows, key)
    if entity.unique:
        first_seen = history.groupBy(key).agg(F.min(INGESTED_AT).alias(INGESTED_AT))
        affected_keys = affected_keys.join(
            first_seen.filter(in_rollback_range), key, "left_semi"
        )
    affected_keys = materialize(affected_keys)
    remaining = skew_join(
        history.filter(~in_rollback_range.eqNullSafe(True)),
        affected_keys,
        [key],
        "left_semi",
    )
    return union_by_name(
        [
            skew_join(stored, affected_keys, [key], "left_anti"),
            entity_rows(entity, remaining),
        ]
    )
