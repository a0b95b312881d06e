"""Entry points that run each data quality check against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import drift, feed, keys, reconciliation
from tillhouse.schema import CUSTOMERS, LINES, ORDERS, PAYMENTS, RAW
from tillhouse.sources.dataset import Dataset


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and conflicting primary keys in each full export."""
    return keys.find_key_violations(Dataset(spark, data_dir).exports())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign keys in the refined tables."""
    return keys.find_orphan_keys(Dataset(spark, data_dir).table)


def strict_load_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pending batches a database with enforced key constraints would reject."""
    dataset = Dataset(spark, data_dir)
    return keys.strict_preflight(dataset.batches(), dataset.table)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the untyped feed."""
    return feed.profile_columns(Dataset(spark, data_dir).text_records())


def feed_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and how each endpoint's header changed."""
    return feed.detect_schema_drift(Dataset(spark, data_dir).responses())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order arrival lag per ingestion day."""
    return feed.compute_arrival_lags(Dataset(spark, data_dir).table(RAW))


def skipped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes the load skips for resent orders in the pending batches."""
    dataset = Dataset(spark, data_dir)
    return drift.audit_skipped_resends(dataset.batches(), dataset.table(RAW))


def stale_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer values that differ from the latest raw record."""
    dataset = Dataset(spark, data_dir)
    return drift.find_stale_customer_values(
        dataset.refined(CUSTOMERS), dataset.table(RAW)
    )


def rebuild_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the refined tables with a full rebuild from the raw history."""
    return drift.compare_with_rebuild(Dataset(spark, data_dir).table)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total with its lines."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_totals(
        dataset.refined(ORDERS), dataset.refined(LINES)
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order with its payments."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_payments(
        dataset.refined(ORDERS), dataset.refined(PAYMENTS)
    )


def repeated_lines_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate order lines inflate each product's units and revenue."""
    return reconciliation.compute_duplicate_surplus(
        Dataset(spark, data_dir).refined(LINES)
    )
