"""Weekly demand forecasting per product."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    datediff,
    explode,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    posexplode,
    when,
)

from tillhouse.functions.values import present
from tillhouse.models.backtest import BacktestResult
from tillhouse.models.linear import PREDICTION_DECIMALS, fit_mean
from tillhouse.operators.joins import skew_join
from tillhouse.schema import LINES
from tillhouse.storage.scratch import materialize

WEEKS_AHEAD = 4
_LOOKBACK_WEEKS = {"last_week": 1, "last_month": 4, "last_quarter": 13, "last_year": 52}
# Forecast origins used for training, in weeks before the cutoff.
_TRAINING_OFFSET_WEEKS = (4, 8, 12, 16)


def forecast_demand(
    lines: DataFrame, orders: DataFrame, cutoff: date
) -> BacktestResult:
    """Forecast each product's unit sales for the four weeks starting on ``cutoff``.

    Most products' sales are too sparse for a per-product model, so one pooled regression is fitted
    on log-scale trailing averages over the last week, month, quarter and year. The baseline is a
    naive forecast that repeats the last week.
    """
    weekly_units = materialize(_aggregate_weekly_units(lines, orders, cutoff))
    log_demand = _fit_log_demand(
        _compute_trailing_averages(
            weekly_units, [-weeks for weeks in _TRAINING_OFFSET_WEEKS]
        )
    )
    forecast = F.round(expm1(greatest(log_demand, lit(0.0))), PREDICTION_DECIMALS)
    product_forecasts = _compute_trailing_averages(weekly_units, [0]).withColumn(
        "forecast_units", forecast
    )
    weekly_forecasts = product_forecasts.select(
        "produit_id",
        "forecast_units",
        "last_week",
        posexplode("coming").alias("week", "actual_units"),
    )
    weekly_forecasts = materialize(
        weekly_forecasts.withColumn(
            "week_start", date_add(lit(cutoff), 7 * col("week"))
        )
    )

    log_preds = (_log_units(col("forecast_units")), col("last_week"))
    errors = weekly_forecasts.agg(
        *[F.sum((pred - _log_units(col("actual_units"))) ** 2) for pred in log_preds]
    ).first()
    predictions = weekly_forecasts.select(
        "produit_id", "week_start", "actual_units", "forecast_units"
    )
    return BacktestResult("demand", cutoff, predictions, "squared_log_error", *errors)


def _aggregate_weekly_units(
    lines: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Sum units per product and ``week`` relative to the cutoff, after deduplicating order lines."""
    distinct_lines = (
        lines.filter(present("produit_id", "quantite"))
        .select(*LINES.columns)
        .distinct()
    )
    order_weeks = orders.select(
        "commande_id", floor(datediff("date_commande", lit(cutoff)) / 7).alias("week")
    )
    joined = skew_join(
        distinct_lines, order_weeks.filter(col("week") < WEEKS_AHEAD), ["commande_id"]
    )
    return joined.groupBy("produit_id", "week").agg(F.sum("quantite").alias("units"))


def _compute_trailing_averages(
    weekly_units: DataFrame, origins: Sequence[int]
) -> DataFrame:
    """Compute trailing averages and future units (``coming``) per origin week and product sold before it."""
    offset = col("week") - col("origin")
    units = col("units")
    trailing_averages = [
        (
            F.sum(when(offset.between(-weeks, -1), _log_units(units)).otherwise(0))
            / weeks
        ).alias(name)
        for name, weeks in _LOOKBACK_WEEKS.items()
    ]
    future_units = array(
        *[
            F.sum(when(offset == week, units).otherwise(0))
            for week in range(WEEKS_AHEAD)
        ]
    )
    return (
        weekly_units.withColumn("origin", explode(lit(list(origins))))
        .groupBy("origin", "produit_id")
        .agg(
            *trailing_averages,
            future_units.alias("coming"),
            bool_or(offset < 0).alias("on_sale")
        )
        .filter("on_sale")
    )


def _fit_log_demand(history: DataFrame) -> Column:
    """Fit expected log weekly units and return it as an expression over the trailing averages."""
    label = (
        sum(_log_units(col("coming")[week]) for week in range(WEEKS_AHEAD))
        / WEEKS_AHEAD
    )
    training = materialize(history.select(*_LOOKBACK_WEEKS, label.alias("level")))
    return (
        col("last_month")
        if training.isEmpty()
        else fit_mean(training, "level", list(_LOOKBACK_WEEKS))
    )


def _log_units(units: Column) -> Column:
    return log1p(greatest(units, lit(0)))
