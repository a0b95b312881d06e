"""Entry points that run each report against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    baskets,
    customers,
    estimates,
    orders,
    payments,
    products,
    sales,
)
from tillhouse.reports.summaries import (
    PRODUCT_PERFORMANCE,
    SALES_SUMMARY,
    SummaryReport,
    publish_from_refined,
)
from tillhouse.schema import (
    CORE_TABLES,
    CUSTOMERS,
    LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW,
)
from tillhouse.sources.dataset import Dataset

REPORTING_DATE = date(2025, 4, 1)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and sales per customer, including customers with no orders."""
    return _publish_and_read_summary(spark, data_dir, SALES_SUMMARY)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue and order counts per product, including products with no sales."""
    return _publish_and_read_summary(spark, data_dir, PRODUCT_PERFORMANCE)


def order_line_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line enriched with its order, customer, product and latest payment."""
    return orders.publish_order_line_mart(
        Dataset(spark, data_dir).sandbox(*CORE_TABLES)
    ).rows


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions across the raw history and pending batches."""
    dataset = Dataset(spark, data_dir)
    return orders.status_transitions(dataset.table(RAW), dataset.batches())


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with trailing seven-day and month-to-date totals."""
    return sales.sales_per_day(Dataset(spark, data_dir).refined(ORDERS))


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by city, by country and overall."""
    dataset = Dataset(spark, data_dir)
    return sales.sales_per_location(dataset.refined(ORDERS), dataset.refined(CUSTOMERS))


def payment_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment outcomes by order month and payment method."""
    dataset = Dataset(spark, data_dir)
    return payments.outcomes_per_method(
        dataset.refined(PAYMENTS), dataset.refined(ORDERS)
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores."""
    return customers.compute_rfm_scores(Dataset(spark, data_dir).refined(ORDERS), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by monthly cohort and months since first order."""
    return customers.retention_by_cohort(Dataset(spark, data_dir).refined(ORDERS))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked by shared email addresses."""
    return customers.resolve_customer_identities(Dataset(spark, data_dir).table(RAW))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each country."""
    tables = map(Dataset(spark, data_dir).refined, (LINES, ORDERS, CUSTOMERS, PRODUCTS))
    return products.best_sellers_per_country(*tables)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative share of revenue."""
    return products.abc_classes(Dataset(spark, data_dir).refined(LINES))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price changes over time."""
    return products.price_changes(Dataset(spark, data_dir).table(RAW))


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return days of stock cover per product."""
    return products.days_of_stock(Dataset(spark, data_dir).table(RAW), as_of)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift."""
    return baskets.find_product_pairs(Dataset(spark, data_dir).refined(LINES))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of three or more products."""
    return baskets.find_bundle_candidates(Dataset(spark, data_dir).refined(LINES))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return baskets.compute_product_centrality(Dataset(spark, data_dir).refined(LINES))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per product."""
    return estimates.estimate_product_reach(Dataset(spark, data_dir).table(RAW))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 30-day active customers from stored daily sketches."""
    warehouse = Dataset(spark, data_dir).sandbox(ORDERS.refined)
    estimates.update_daily_buyers(warehouse)
    return estimates.estimate_active_customers(warehouse)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order totals per country."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_order_value_quantiles(
        dataset.refined(ORDERS), dataset.refined(CUSTOMERS)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that appear in at least 1% of the rows in the raw history."""
    return estimates.find_hot_keys(Dataset(spark, data_dir).table(RAW))


def approx_known_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check orders in pending batches against a stored Bloom filter of known order ids."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(RAW)
    estimates.update_known_order_filter(warehouse)
    return estimates.screen_orders(warehouse, dataset.batches())


def _publish_and_read_summary(
    spark: SparkSession, data_dir: str, summary: SummaryReport
) -> DataFrame:
    warehouse = Dataset(spark, data_dir).sandbox(
        *(entity.refined for entity in summary.sources)
    )
    publish_from_refined(warehouse, [summary])
    return warehouse.read(summary.table)
