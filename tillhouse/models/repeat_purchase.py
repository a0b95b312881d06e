"""Repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    log1p,
    sqrt,
    when,
)

from tillhouse.functions.values import present
from tillhouse.models.backtest import BacktestResult
from tillhouse.models.linear import area_under_roc, fit_probability
from tillhouse.storage.scratch import materialize

HORIZON_DAYS = 90
_FEATURES = ("silence", "recent_orders", "usual_gap", "gaps_missed")
# Added to the days between first and last order, so single-order customers get a nonzero purchase interval.
_PRIOR_DAYS = 30


def predict_repeat_purchases(orders: DataFrame, cutoff: date) -> BacktestResult:
    """Predict the probability that each existing customer orders in the 90 days from ``cutoff``.

    The model is trained on a snapshot from 90 days earlier, so all labels are known by the
    cutoff. The baseline ranks customers by recency.
    """
    training = materialize(
        _build_customer_features(orders, cutoff - timedelta(days=HORIZON_DAYS))
    )
    scored = _build_customer_features(orders, cutoff).withColumn(
        "probability", fit_probability(training, "bought", _FEATURES)
    )
    predictions = materialize(
        scored.select("client_id", "recency_days", "bought", "probability")
    )
    auc_scores = area_under_roc(
        predictions, "bought", col("probability"), -col("recency_days")
    )
    return BacktestResult(
        "repeat_purchase", cutoff, predictions, "area_under_roc", *auc_scores
    )


def _build_customer_features(orders: DataFrame, as_of: date) -> DataFrame:
    """Build point-in-time customer features at ``as_of``, with the ``bought`` label for the horizon that follows."""
    age_days = datediff(lit(as_of), "date_commande")
    customer_stats = (
        orders.filter(
            present("client_id")
            & (col("date_commande") < as_of + timedelta(days=HORIZON_DAYS))
        )
        .groupBy("client_id")
        .agg(
            F.min(when(age_days > 0, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            count_if(age_days > 0).alias("n_orders"),
            count_if(age_days.between(1, 90)).alias("orders_90d"),
            bool_or(age_days <= 0).alias("bought"),
        )
    )
    # Scale recency by purchase interval: a month of inactivity matters more for a weekly buyer than a yearly one.
    recency = col("recency_days")
    avg_interval = (col("tenure_days") - recency + _PRIOR_DAYS) / col("n_orders")
    return customer_stats.filter(col("n_orders") > 0).withColumns(
        {
            "silence": sqrt(recency),
            "recent_orders": log1p("orders_90d"),
            "usual_gap": log1p(avg_interval),
            "gaps_missed": log1p(recency / avg_interval),
        }
    )
