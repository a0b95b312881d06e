"""Queries that replay a data directory's feed through a streaming job and return the resulting tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillhouse.functions.values import present
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.delivery_load import DELIVERY_LEDGER
from tillhouse.plans.incremental import refine
from tillhouse.reports.summaries import (
    PRODUCT_PERFORMANCE,
    SALES_SUMMARY,
    SummaryReport,
)
from tillhouse.schema import CORE_TABLES, INGESTED_AT, LINES, ORDERS, RAW, RECEIVED_AT
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.sandbox import Sandbox
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import alerts, loads, monitors, reports
from tillhouse.streaming.replay import replay

_Job = Callable[[Warehouse, DataFrame], None]


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batches into an empty warehouse and return its six core tables."""
    return _replay_batches(spark, data_dir, loads.stream_batches).read_together(
        CORE_TABLES, RAW.types
    )


def stream_restart_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the streaming load between the raw and refined writes, restart it, and return row counts per order."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(RAW)
    if dataset.batches().isEmpty():
        # No micro-batch will run, but the raw history still needs to be refined.
        refine(warehouse)
    for step, stream_df in enumerate(replay(dataset.batches(), RECEIVED_AT)):
        if step == 0:
            loads.simulate_crash_before_refining(warehouse, stream_df)
        loads.stream_batches(warehouse, stream_df)
    return _count_rows_per_order(warehouse, dataset.table(RAW))


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of what each streamed CSV delivery added."""
    return _replay_responses(spark, data_dir, loads.stream_deliveries).read(
        DELIVERY_LEDGER
    )


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live customer sales report."""
    return _build_live_summary(spark, data_dir, SALES_SUMMARY)


def stream_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live product performance report."""
    return _build_live_summary(spark, data_dir, PRODUCT_PERFORMANCE)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live sales per order date, with subtotals for late-arriving orders."""
    return reports.LIVE_DAILY_SALES.read(
        _replay_batches(spark, data_dir, reports.stream_sales_per_day)
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's response, failure and byte counts in sliding windows."""
    return monitors.FEED_HEALTH.read(
        _replay_responses(spark, data_dir, monitors.stream_endpoint_health)
    )


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which an endpoint had no successful response."""
    return monitors.get_closed_gaps(
        _replay_responses(spark, data_dir, monitors.stream_endpoint_gaps)
    )


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for orders that were neither paid nor cancelled by their deadline."""
    return _replay_batches(spark, data_dir, alerts.stream_payment_alerts).read(
        alerts.UNPAID_ORDER_ALERTS
    )


def stream_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's out-of-stock intervals."""
    return alerts.STOCKOUTS.read(
        _replay_batches(spark, data_dir, alerts.stream_stock_alerts)
    )


def _replay_batches(spark: SparkSession, data_dir: str, job: _Job) -> Warehouse:
    return _run_replay(Dataset(spark, data_dir).batches(), RECEIVED_AT, job)


def _replay_responses(spark: SparkSession, data_dir: str, job: _Job) -> Warehouse:
    return _run_replay(Dataset(spark, data_dir).responses(), "fetched_at", job)


def _run_replay(feed_df: DataFrame, time_column: str, job: _Job) -> Warehouse:
    warehouse = Sandbox(feed_df.sparkSession)
    for stream_df in replay(feed_df, time_column):
        job(warehouse, stream_df)
    return warehouse


def _build_live_summary(
    spark: SparkSession, data_dir: str, summary: SummaryReport
) -> DataFrame:
    warehouse = _replay_batches(
        spark, data_dir, partial(reports.stream_summary, summary=summary)
    )
    return reports.live_summary(summary).read(warehouse)


def _count_rows_per_order(warehouse: Warehouse, initial_raw_df: DataFrame) -> DataFrame:
    source_dfs = {
        "earlier_rows": initial_raw_df.drop(INGESTED_AT),
        "raw_rows": warehouse.read(RAW),
        "detail_rows": warehouse.read(LINES.refined),
        "order_rows": warehouse.read(ORDERS.refined),
    }
    combined_df = union_by_name(
        df.withColumn("counts_as", lit(name)) for name, df in source_dfs.items()
    )
    counts = {name: count_if(col("counts_as") == name) for name in source_dfs}
    return (
        combined_df.filter(present("commande_id"))
        .groupBy("commande_id")
        .agg(
            (counts.pop("earlier_rows") == 0).alias("from_stream"),
            F.min(INGESTED_AT).alias("first_ingestion"),
            *[count.alias(name) for name, count in counts.items()],
        )
    )
