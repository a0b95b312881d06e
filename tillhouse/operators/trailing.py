"""Trailing-window aggregations over daily metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence, when

AGE = "age_in_days"


def aggregate_trailing_days(
    daily: DataFrame, date_col: str, days: int, *aggregations: Column
) -> DataFrame:
    """For each day in ``daily``, aggregate the rows of that day and the preceding ``days - 1`` calendar days.

    ``aggregations`` may use the column ``AGE``, which is 0 for the current day. Each row is exploded to the
    days it contributes to, which avoids both a self-join and an unpartitioned window.
    """
    exploded = daily.withColumn(AGE, explode(sequence(lit(0), lit(days - 1))))
    periods = exploded.groupBy(date_add(date_col, col(AGE)).alias("_period_end"))
    totals = periods.agg(F.min(AGE).alias(AGE), *aggregations)
    return (
        totals.filter(col(AGE) == 0)
        .drop(AGE)
        .withColumnRenamed("_period_end", date_col)
    )


def of_the_day(name: str) -> Column:
    """Return an aggregation for ``aggregate_trailing_days`` that selects the current day's value of a column."""
    return F.max(when(col(AGE) == 0, col(name))).alias(name)
