"""Multi-shop snapshot load: each endpoint's latest valid delivery is a full snapshot of that shop.

The shops share five entity tables and two reports, in which every row records its source ``url`` and
``response_id``. Entity IDs are scoped to their shop.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.functions.fields import DEFAULT_FORMAT, FieldFormat
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.lookup import filter_by_batch_keys, filter_by_batch_ids
from tillhouse.plans.progress import LoadCheckpoint
from tillhouse.plans.snapshot import DELIVERY_ORDER, SNAPSHOT_LOG, audit_deliveries
from tillhouse.reports.summaries import SUMMARIES
from tillhouse.schema import ENTITIES, Table
from tillhouse.sources.deliveries import (
    REJECTED_DELIVERIES,
    explode_records,
    get_new_rejections,
    type_deliveries,
    filter_new_rows,
)
from tillhouse.sources.landing import filter_since_batch_start
from tillhouse.storage.scratch import working_copy
from tillhouse.storage.warehouse import Warehouse

_SOURCE_TYPES = {"url": "string", "response_id": "bigint"}


def _make_shop_table(table: Table) -> Table:
    return replace(
        table, name=f"shop_{table.name}", types={**_SOURCE_TYPES, **table.types}
    )


SHOP_TABLES = {entity: _make_shop_table(entity.snapshot) for entity in ENTITIES}
SHOP_SUMMARIES = tuple(
    replace(summary, table=_make_shop_table(summary.table), within=tuple(_SOURCE_TYPES))
    for summary in SUMMARIES
)
SHOP_SNAPSHOT_LOG = _make_shop_table(SNAPSHOT_LOG)
PROGRESS = LoadCheckpoint("shop_snapshots")


def load_shop_snapshots(
    warehouse: Warehouse,
    responses: DataFrame,
    field_format: FieldFormat = DEFAULT_FORMAT,
) -> None:
    """Overwrite the entity and report rows of each shop that delivered a valid snapshot newer than the stored one.

    Every delivery is logged in ``raw.shop_snapshot_log``. Rejected or stale deliveries leave shop data unchanged,
    and an interrupted load can be completed by rerunning it.
    """
    with (
        warehouse.writing(),
        PROGRESS.unfinished(warehouse, responses, field_format) as pending,
        working_copy(type_deliveries(pending, field_format)) as deliveries,
        working_copy(audit_deliveries(deliveries)) as audit,
        working_copy(
            _get_latest_per_shop(audit, warehouse.read(SHOP_SNAPSHOT_LOG))
        ) as latest,
    ):
        log_entries = filter_new_rows(warehouse, SHOP_SNAPSHOT_LOG, audit, "outcome")
        warehouse.append(
            {
                SHOP_SNAPSHOT_LOG: log_entries,
                REJECTED_DELIVERIES: get_new_rejections(warehouse, deliveries),
            }
        )
        if not latest.isEmpty():
            new_rows = _build_shop_tables(
                filter_by_batch_ids(deliveries, latest, "response_id")
            )
            unchanged_rows = {
                table: warehouse.read(table).join(latest, "url", "left_anti")
                for table in new_rows
            }
            warehouse.replace(
                {
                    table: union_by_name([unchanged_rows[table], rows])
                    for table, rows in new_rows.items()
                }
            )
        warehouse.append(PROGRESS.entries(audit, field_format))


def _get_latest_per_shop(audit: DataFrame, log: DataFrame) -> DataFrame:
    """Return each shop's latest valid delivery in ``audit``, unless ``log`` has a newer valid one."""
    logged = filter_by_batch_keys(
        filter_since_batch_start(log, audit, "fetched_at"), audit, "url"
    )
    valid_deliveries = union_by_name(
        [audit.withColumn("on_offer", lit(True)), logged]
    ).filter(col("outcome") == "loaded")
    latest = valid_deliveries.groupBy("url").agg(
        F.max(struct(*DELIVERY_ORDER, "on_offer")).alias("newest")
    )
    return latest.filter(col("newest.on_offer")).select("url", "newest.response_id")


def _build_shop_tables(deliveries: DataFrame) -> dict[Table, DataFrame]:
    records = explode_records(deliveries, "url")
    rows_by_entity = {
        entity: records.select(*table.types).distinct()
        for entity, table in SHOP_TABLES.items()
    }
    reports = {
        summary.table: summary.compute(*map(rows_by_entity.get, summary.sources))
        for summary in SHOP_SUMMARIES
    }
    return {
        table: rows_by_entity[entity] for entity, table in SHOP_TABLES.items()
    } | reports
