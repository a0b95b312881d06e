"""Streaming alerts for unpaid orders and stockouts. Batches must arrive complete and in chronological order."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from tillhouse.functions.values import normalize_label, present, timestamp_ntz_literal
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.lookup import filter_by_batch_ids
from tillhouse.schema import RECEIVED_AT, TIME, Table
from tillhouse.storage.scratch import working_copy
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.live_table import LiveTable
from tillhouse.streaming.runner import run_stream

PAYMENT_TIMEOUT = timedelta(days=7)

_ALERT_TYPES = {
    "commande_id": "bigint",
    "first_seen": TIME,
    "deadline": TIME,
    "had_failure": "boolean",
}
UNPAID_ORDER_ALERTS = Table(
    "report", "unpaid_order_alerts", _ALERT_TYPES, key="commande_id"
)
AWAITING_PAYMENT = LiveTable(
    Table("report", "awaiting_payment", _ALERT_TYPES), key=("deadline", "commande_id")
)
STOCKOUTS = LiveTable(
    Table(
        "report",
        "stockouts",
        {
            "produit_id": "bigint",
            "out_from": TIME,
            "back_at": TIME,
            "n_readings": "bigint",
            "lowest_stock": "int",
        },
    ),
    key=("produit_id", "out_from"),
)


def stream_payment_alerts(
    warehouse: Warehouse, batches: DataFrame, every: str | None = None
) -> None:
    """Emit one alert for each order not marked as paid or cancelled within seven days of its first batch.

    Deadlines are evaluated against the latest ``received_at`` seen. The state store retains four timestamps
    per order indefinitely, so an old order that is resent does not get a new deadline.
    """

    def min_received_at(condition: Column) -> Column:
        return F.min(when(condition, col(RECEIVED_AT)))

    payment_status = normalize_label("statut_paiement")
    orders = batches.groupBy("commande_id").agg(
        F.min(RECEIVED_AT).alias("first_seen"),
        F.max(RECEIVED_AT).alias("last_seen"),
        min_received_at(
            (payment_status == "paid") | (normalize_label("statut") == "cancelled")
        ).alias("settled_at"),
        min_received_at(payment_status == "failed").alias("failed_at"),
    )
    run_stream(
        warehouse,
        UNPAID_ORDER_ALERTS.name,
        orders,
        partial(_emit_unpaid_order_alerts, warehouse),
        every,
    )


def _emit_unpaid_order_alerts(
    warehouse: Warehouse, changed: DataFrame, tag: str
) -> None:
    max_received_at = changed.agg(F.max("last_seen")).first()[0]
    if max_received_at is None:
        return

    def within_deadline(col_name: str) -> Column:
        return (col(col_name) <= col("deadline")).eqNullSafe(True)

    valid = changed.filter(present("commande_id")).withColumn(
        "deadline", col("first_seen") + lit(PAYMENT_TIMEOUT)
    )
    # Most orders are already paid when first seen and never need to be tracked as awaiting payment.
    tracked = valid.filter(~col("settled_at").eqNullSafe(col("first_seen")))
    updates = tracked.withColumns(
        {
            "had_failure": within_deadline("failed_at"),
            "settled": within_deadline("settled_at"),
        }
    )

    is_expired = col("deadline") < timestamp_ntz_literal(max_received_at)
    expired = AWAITING_PAYMENT.read(warehouse, keys=is_expired).join(
        changed, "commande_id", "left_anti"
    )
    with working_copy(
        union_by_name([updates, expired.withColumn("settled", lit(False))])
    ) as orders:
        overdue = orders.filter(is_expired & ~col("settled"))
        existing_alerts = filter_by_batch_ids(
            warehouse.read(UNPAID_ORDER_ALERTS), overdue, "commande_id"
        )
        # Write alerts first: if the job stops between writes, orders stay pending and the retry skips existing alerts.
        warehouse.append(
            {
                UNPAID_ORDER_ALERTS: overdue.join(
                    existing_alerts, "commande_id", "left_anti"
                )
            }
        )
        AWAITING_PAYMENT.upsert(
            warehouse, orders.withColumn("withdrawn", is_expired | col("settled")), tag
        )


def stream_stock_alerts(
    warehouse: Warehouse, batches: DataFrame, every: str | None = None
) -> None:
    """Maintain one row per interval in which a product's stock was at or below zero; ``back_at`` is null while open."""

    def upsert_stockouts(batch_df: DataFrame, tag: str) -> None:
        open_stockouts = STOCKOUTS.read(warehouse, touched_by=batch_df).filter(
            col("back_at").isNull()
        )
        STOCKOUTS.upsert(
            warehouse, compute_stockout_changes(open_stockouts, batch_df), tag
        )

    stock_levels = batches.filter(present("produit_id", "stock")).select(
        "produit_id", RECEIVED_AT, "stock"
    )
    run_stream(warehouse, STOCKOUTS.table.name, stock_levels, upsert_stockouts, every)


def compute_stockout_changes(
    open_stockouts: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Return stockouts opened, extended or closed by new feed rows, using each product's minimum stock per batch."""
    readings = batch_df.groupBy("produit_id", col(RECEIVED_AT).alias("read_at")).agg(
        F.min("stock").alias("lowest_stock"), lit(1).alias("n_readings")
    )
    # An open stockout row already aggregates all of its earlier readings.
    history = union_by_name(
        [open_stockouts.withColumnRenamed("out_from", "read_at"), readings]
    )
    in_stock = col("lowest_stock") > 0
    # A product has one row per source batch in this micro-batch, regardless of how many order lines it appears on.
    lookahead_window = Window.partitionBy("produit_id").orderBy(desc("read_at"))
    with_restock_time = history.withColumn(
        "back_at", F.min(when(in_stock, col("read_at"))).over(lookahead_window)
    )
    return (
        with_restock_time.filter(~in_stock)
        .groupBy("produit_id", "back_at")
        .agg(
            F.min("read_at").alias("out_from"),
            F.sum("n_readings").alias("n_readings"),
            F.min("lowest_stock").alias("lowest_stock"),
        )
    )
