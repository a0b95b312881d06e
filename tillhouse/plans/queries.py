"""Load job entry points. Each runs on a data directory in a temporary warehouse and returns its output."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.fields import DEFAULT_FORMAT
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.plans import (
    compaction,
    delivery_load,
    erasure,
    history,
    incremental,
    merges,
    rebuild,
    snapshot,
)
from tillhouse.plans.bootstrap import (
    create_core_tables,
    describe_tables,
    insert_with_default_timestamp,
)
from tillhouse.plans.refresh import load_and_refresh
from tillhouse.plans.retraction import roll_back_loads
from tillhouse.reports.summaries import (
    PRODUCT_PERFORMANCE,
    SALES_SUMMARY,
    SummaryReport,
    combine_summaries,
    publish_from_refined,
)
from tillhouse.schema import (
    CORE_TABLES,
    CUSTOMERS,
    ENTITIES,
    FEED_COLUMNS,
    INGESTED_AT,
    MONEY_TOTAL,
    ORDERS,
    PRODUCTS,
    RAW,
    union_tables,
)
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.text import REJECTED_RECORDS, get_rejected_records
from tillhouse.storage.sandbox import Sandbox
from tillhouse.storage.scratch import create_scratch_dir
from tillhouse.storage.warehouse import Warehouse

BAD_LOAD_WINDOW = datetime(2025, 3, 3), datetime(2025, 3, 10)
_REFINED_TABLES = tuple(entity.refined for entity in ENTITIES)
_SNAPSHOT_TABLES = tuple(entity.snapshot for entity in ENTITIES)


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse, populate it, bootstrap it again and describe its columns."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_catalog_warehouse(spark)
    create_core_tables(warehouse)
    warehouse.append({table: dataset.table(table) for table in CORE_TABLES})
    create_core_tables(warehouse)
    return describe_tables(warehouse)


def default_ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows with and without an ingestion timestamp to the raw table, and count the rows per timestamp."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_catalog_warehouse(spark)
    timestamped_rows = warehouse.append({RAW: dataset.table(RAW)})[RAW].rows
    insert_with_default_timestamp(warehouse, dataset.batches())
    supplied_timestamps = (
        timestamped_rows.select(INGESTED_AT)
        .distinct()
        .withColumn("supplied_at", col(INGESTED_AT))
    )
    row_counts = (
        warehouse.read(RAW).groupBy(INGESTED_AT).agg(count("*").alias("n_rows"))
    )
    return row_counts.join(supplied_timestamps, INGESTED_AT, "left").select(
        INGESTED_AT, "supplied_at", "n_rows"
    )


def store_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new orders from the pending batches and return the raw history."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(RAW)
    incremental.store_batches(warehouse, dataset.batches())
    return warehouse.read(RAW)


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pending batches and return load metrics per batch."""
    dataset = Dataset(spark, data_dir)
    stats = incremental.store_batches(dataset.sandbox(RAW), dataset.batches())
    return incremental.compute_batch_metrics(dataset.batches(), stats.added.rows)


def refine_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stale refined tables from the raw history and return the appended rows."""
    write_results = incremental.refine(Dataset(spark, data_dir).sandbox(*CORE_TABLES))
    return union_tables({table: result.rows for table, result in write_results.items()})


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending batches and return the five refined tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(*CORE_TABLES)
    incremental.load_batches(warehouse, dataset.batches())
    return warehouse.read_together(_REFINED_TABLES)


def csv_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all recorded deliveries into an empty warehouse and return the six core tables."""
    warehouse = Sandbox(spark)
    delivery_load.load_deliveries(warehouse, Dataset(spark, data_dir).responses())
    return warehouse.read_together(CORE_TABLES, RAW.types)


def csv_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each recorded delivery as a full snapshot and return the run log."""
    warehouse = Sandbox(spark)
    snapshot.load_snapshot_deliveries(warehouse, Dataset(spark, data_dir).responses())
    return snapshot.get_snapshot_runs(warehouse).drop("fetched_at", "reason")


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid export and return the five entity tables."""
    warehouse = Sandbox(spark)
    snapshot.load_exports(warehouse, Dataset(spark, data_dir).exports(), summaries=())
    return warehouse.read_together(_SNAPSHOT_TABLES)


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export and return its rejection reason or, if valid, the control totals of its tables."""
    return snapshot.audit_snapshots(Dataset(spark, data_dir).exports(), "exported_at")


def snapshot_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer sales summary for the latest valid export."""
    return _build_snapshot_summary(spark, data_dir, SALES_SUMMARY)


def snapshot_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product performance report for the latest valid export."""
    return _build_snapshot_summary(spark, data_dir, PRODUCT_PERFORMANCE)


def snapshot_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest export and return both the loaded and the quarantined entity rows."""
    warehouse = Sandbox(spark)
    snapshot.load_latest_export_with_quarantine(
        warehouse, Dataset(spark, data_dir).exports()
    )
    loaded = warehouse.read_together(_SNAPSHOT_TABLES).withColumn(
        "quarantined", lit(False)
    )
    quarantined = warehouse.read(snapshot.QUARANTINED_ROWS).withColumn(
        "quarantined", lit(True)
    )
    return union_by_name([loaded, quarantined]).select(
        "table_name", "quarantined", *FEED_COLUMNS
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log between consecutive exports."""
    return history.diff_exports(Dataset(spark, data_dir).exports())


def rebuild_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five refined tables from the raw history and return them."""
    warehouse = Dataset(spark, data_dir).sandbox(RAW)
    rebuild.rebuild_tables(warehouse)
    return warehouse.read_together(_REFINED_TABLES)


def rebuild_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the refined tables and return both reports, counting each customer, order and product once."""
    warehouse = Dataset(spark, data_dir).sandbox(RAW)
    rebuild.rebuild_and_report(warehouse)
    return combine_summaries(
        warehouse.read(SALES_SUMMARY.table), warehouse.read(PRODUCT_PERFORMANCE.table)
    )


def retract_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the loads from the week starting 3 March 2025 and return the six core tables."""
    warehouse = Dataset(spark, data_dir).sandbox(*CORE_TABLES)
    roll_back_loads(warehouse, *BAD_LOAD_WINDOW)
    return warehouse.read_together(CORE_TABLES, RAW.types)


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests and return the raw, customer, sales summary, snapshot and quarantine rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(RAW, CUSTOMERS.refined, ORDERS.refined)
    publish_from_refined(warehouse, [SALES_SUMMARY])
    snapshot.load_latest_export_with_quarantine(warehouse, dataset.exports())
    warehouse.replace({REJECTED_RECORDS: get_rejected_records(dataset.text_records())})
    labels = {
        RAW: "ecom_db",
        CUSTOMERS.refined: "clients",
        SALES_SUMMARY.table: "sales_summary",
        CUSTOMERS.snapshot: "snapshot",
        snapshot.QUARANTINED_ROWS: "snapshot",
        REJECTED_RECORDS: "quarantine",
    }
    erasure.erase(warehouse, dataset.erasure_requests(), list(labels))

    table_rows = {
        table: erasure.read_with_erased_flag(warehouse, table) for table in labels
    }
    table_rows[RAW] = table_rows[RAW].withColumnRenamed("sous_total", "amount")
    table_rows[SALES_SUMMARY.table] = table_rows[SALES_SUMMARY.table].withColumnRenamed(
        "totale_ventes", "amount"
    )
    table_rows[snapshot.QUARANTINED_ROWS] = table_rows[
        snapshot.QUARANTINED_ROWS
    ].filter(col("table_name") == CUSTOMERS.name)
    typed_id = DEFAULT_FORMAT.value("client_id", col("client_id"))
    table_rows[REJECTED_RECORDS] = table_rows[REJECTED_RECORDS].withColumn(
        "client_id", typed_id
    )
    output_cols = [*CUSTOMERS.columns, "amount", "erased"]
    combined = union_by_name(
        rows.select(
            lit(labels[table]).alias("table_name"),
            *(name for name in output_cols if name in rows.columns),
        )
        for table, rows in table_rows.items()
    )
    # A table with nothing left to erase is not rewritten, so it has no erased flags.
    requested_ids = (
        dataset.erasure_requests()
        .select("client_id", lit(True).alias("asked"))
        .distinct()
    )
    return skew_join(combined, requested_ids, ["client_id"], "left").select(
        "table_name",
        *CUSTOMERS.columns,
        col("amount").cast(MONEY_TOTAL),
        coalesce("asked", "erased", lit(False)).alias("erased"),
    )


def sorted_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the distinct orders in the raw history, numbered and sorted by key."""
    return rebuild.write_sorted_orders(Dataset(spark, data_dir).sandbox(RAW)).rows


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's attribute history by validity period."""
    return history.write_customer_history(Dataset(spark, data_dir).sandbox(RAW)).rows


def compact_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw history by month, and return the control totals of the rewritten table."""
    compacted = compaction.compact_raw(Dataset(spark, data_dir).sandbox(RAW))
    return compaction.compute_monthly_control_totals(compacted.rows)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's latest delivery and return the orders table."""
    dataset = Dataset(spark, data_dir)
    return merges.merge_orders(dataset.sandbox(ORDERS.refined), dataset.batches())


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest non-null names, prices and stock levels and return the products table."""
    dataset = Dataset(spark, data_dir)
    return merges.merge_products(dataset.sandbox(PRODUCTS.refined), dataset.batches())


def merge_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows with a new (order, product, payment) key to the raw history and return them."""
    dataset = Dataset(spark, data_dir)
    return merges.store_unseen_rows(dataset.sandbox(RAW), dataset.batches())


def refresh_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and return the refreshed sales summary, showing which customers changed."""
    return _build_refreshed_summary(spark, data_dir, SALES_SUMMARY)


def refresh_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and return the refreshed product performance report, showing which products changed."""
    return _build_refreshed_summary(spark, data_dir, PRODUCT_PERFORMANCE)


def _create_catalog_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        spark, create_scratch_dir(spark), catalog_prefix=f"scratch_{uuid4().hex}_"
    )


def _build_snapshot_summary(
    spark: SparkSession, data_dir: str, summary: SummaryReport
) -> DataFrame:
    warehouse = Sandbox(spark)
    snapshot.load_exports(warehouse, Dataset(spark, data_dir).exports(), [summary])
    return warehouse.read(summary.table)


def _build_refreshed_summary(
    spark: SparkSession, data_dir: str, summary: SummaryReport
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(RAW, *(entity.refined for entity in summary.sources))
    return load_and_refresh(warehouse, dataset.batches(), [summary])[summary]
