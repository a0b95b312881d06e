"""Incrementally updated reports. Batches must arrive complete and in chronological order.

Each order is counted using its earliest batch, however late that batch arrives. Each report tracks
the IDs of the orders it has counted and adds only new orders to the affected rows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from tillhouse.functions.values import present
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.lookup import filter_by_batch_ids
from tillhouse.plans.incremental import (
    entity_rows,
    find_first_deliveries,
    select_delivery_rows,
)
from tillhouse.quality.feed import LATE_AFTER_DAYS
from tillhouse.reports.summaries import SummaryReport
from tillhouse.schema import (
    INGESTED_AT,
    MONEY_TOTAL,
    ORDERS,
    RECEIVED_AT,
    TIME,
    Entity,
    Table,
)
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.live_table import LiveTable
from tillhouse.streaming.runner import run_stream

_DAILY_TOTAL_TYPES = {
    "n_orders": "bigint",
    "ventes": MONEY_TOTAL,
    "late_orders": "bigint",
    "late_ventes": MONEY_TOTAL,
}
LIVE_DAILY_SALES = LiveTable(
    Table(
        "report",
        "live_daily_sales",
        {"date_commande": "date", **_DAILY_TOTAL_TYPES, "last_update": TIME},
    ),
    key=("date_commande",),
)


def live_summary(summary: SummaryReport) -> LiveTable:
    """Return the live table that ``stream_summary`` writes the summary to."""
    return LiveTable(
        replace(summary.table, layer="report", name=f"live_{summary.table.name}"),
        (summary.key,),
    )


def counted_orders(report: LiveTable) -> Table:
    """Return the table that tracks a live report's counted orders, each with its source batch and micro-batch."""
    types = {"commande_id": "bigint", RECEIVED_AT: TIME, "micro_batch": "string"}
    return Table("report", f"{report.table.name}_orders", types, key="commande_id")


def stream_summary(
    warehouse: Warehouse,
    batches: DataFrame,
    summary: SummaryReport,
    every: str | None = None,
) -> None:
    """Incrementally update the customer or product summary."""
    report = live_summary(summary)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_rows_df = _register_new_orders(warehouse, report, batch_df, tag)
        facts_df = entity_rows(summary.facts, new_rows_df)
        existing_df = report.read(warehouse, touched_by=batch_df)
        new_entities_df = entity_rows(summary.subject, new_rows_df).join(
            existing_df, summary.key, "left_anti"
        )
        report.upsert(
            warehouse,
            union_by_name(
                [
                    summary.compute(new_entities_df, facts_df),
                    summary.add(existing_df, facts_df),
                ]
            ),
            tag,
        )

    run_stream(
        warehouse,
        report.table.name,
        _select_entity_columns(batches, *summary.sources),
        process_batch,
        every,
    )


def stream_sales_per_day(
    warehouse: Warehouse, batches: DataFrame, every: str | None = None
) -> None:
    """Incrementally update sales per order date. A late order restates its date's totals, so no date is ever final."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_rows_df = _register_new_orders(warehouse, LIVE_DAILY_SALES, batch_df, tag)
        orders_df = entity_rows(ORDERS, new_rows_df).filter(present("date_commande"))
        is_late = (
            datediff(col(INGESTED_AT).cast("date"), "date_commande") > LATE_AFTER_DAYS
        )
        increments_df = orders_df.select(
            "date_commande",
            lit(1).alias("n_orders"),
            col("montant_total").alias("ventes"),
            is_late.cast("int").alias("late_orders"),
            when(is_late, col("montant_total")).alias("late_ventes"),
            INGESTED_AT,
        )
        by_date = union_by_name(
            [increments_df, LIVE_DAILY_SALES.read(warehouse, touched_by=batch_df)]
        ).groupBy("date_commande")
        totals_df = by_date.agg(
            *[F.sum(name).alias(name) for name in _DAILY_TOTAL_TYPES],
            F.max(INGESTED_AT).alias("last_update"),
        )
        # Only new orders have an ingestion timestamp, so a date without one is unchanged.
        LIVE_DAILY_SALES.upsert(
            warehouse, totals_df.filter(present("last_update")), tag
        )

    run_stream(
        warehouse,
        LIVE_DAILY_SALES.table.name,
        _select_entity_columns(batches, ORDERS),
        process_batch,
        every,
    )


def _select_entity_columns(batches: DataFrame, *entities: Entity) -> DataFrame:
    """Prune unused columns up front, because Spark cannot tell which ones a ``foreachBatch`` handler uses."""
    return batches.select(
        RECEIVED_AT,
        *dict.fromkeys(name for entity in entities for name in entity.columns),
    )


def _register_new_orders(
    warehouse: Warehouse, report: LiveTable, batch_df: DataFrame, tag: str
) -> DataFrame:
    """Record the micro-batch's new orders as counted and return their rows. A retry returns the same rows."""
    tracking_table = counted_orders(report)
    new_orders_df = find_first_deliveries(
        batch_df, warehouse.read(tracking_table)
    ).withColumn("micro_batch", lit(tag))
    result = warehouse.append({tracking_table: new_orders_df})[tracking_table]
    # On a retry all orders are already recorded, so identify them by tag, even if their files have since been rewritten.
    registered_df = (
        result.rows
        if result.count
        else filter_by_batch_ids(
            warehouse.read(tracking_table), batch_df, "commande_id"
        )
    )
    return select_delivery_rows(
        batch_df, registered_df.filter(col("micro_batch") == tag).drop("micro_batch")
    )
