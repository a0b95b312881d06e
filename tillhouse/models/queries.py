"""Entry points that train and apply each model on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.anomalies import rank_anomalous_orders
from tillhouse.models.backtest import BacktestResult, record_quality
from tillhouse.models.demand import forecast_demand
from tillhouse.models.payment_failure import predict_payment_failures
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_customers
from tillhouse.reports.queries import REPORTING_DATE
from tillhouse.schema import CUSTOMERS, LINES, ORDERS, PAYMENTS
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.sandbox import Sandbox

HOLDOUT_START_DATE = date(2024, 12, 1)
FORECAST_START_DATE = date(2025, 2, 3)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Cluster customers with orders into five segments by recency, frequency and spend."""
    return segment_customers(Dataset(spark, data_dir).refined(ORDERS), as_of)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each customer's probability of ordering again within 90 days, with the actual outcome."""
    return _record_and_get_predictions(
        predict_repeat_purchases(Dataset(spark, data_dir).refined(ORDERS), cutoff)
    )


def payment_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each holdout payment's failure probability, with the actual outcome."""
    tables = map(Dataset(spark, data_dir).refined, (PAYMENTS, ORDERS, CUSTOMERS))
    return _record_and_get_predictions(predict_payment_failures(*tables, cutoff))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend five previously unpurchased products for each customer."""
    dataset = Dataset(spark, data_dir)
    return _record_and_get_predictions(
        recommend_products(dataset.refined(LINES), dataset.refined(ORDERS), cutoff)
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START_DATE
) -> DataFrame:
    """Return each product's forecast and actual units for four weeks."""
    dataset = Dataset(spark, data_dir)
    return _record_and_get_predictions(
        forecast_demand(dataset.refined(LINES), dataset.refined(ORDERS), cutoff)
    )


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by anomaly score, based on their totals, quantities and payments."""
    return rank_anomalous_orders(
        *map(Dataset(spark, data_dir).refined, (ORDERS, LINES, PAYMENTS))
    )


def _record_and_get_predictions(backtest: BacktestResult) -> DataFrame:
    record_quality(Sandbox(backtest.predictions.sparkSession), backtest)
    return backtest.predictions
