"""Column profiling, schema drift detection and arrival lag metrics for the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    datediff,
    explode,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.functions import csv_text
from tillhouse.functions.fields import DEFAULT_FORMAT, FieldFormat
from tillhouse.functions.values import present, request_failed
from tillhouse.operators.timeline import Timelines
from tillhouse.schema import FEED_COLUMNS, INGESTED_AT

LATE_AFTER_DAYS = 7


def profile_columns(
    records: DataFrame, field_format: FieldFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Profile each untyped feed column: null, null token and distinct counts, max length and most frequent value."""
    cells = [
        struct(
            lit(name).alias("column_name"),
            col(name).isNull().alias("is_null"),
            text.alias("value"),
        )
        for name, text in field_format.blanked().items()
    ]
    value_counts = (
        records.select(inline(array(*cells)))
        .groupBy("column_name", "is_null", "value")
        .count()
    )
    row_count = col("count")
    has_value = present("value")
    most_frequent = F.min(when(has_value, struct(-row_count, "value", row_count)))
    profiles = value_counts.groupBy("column_name").agg(
        F.sum(when(col("is_null"), row_count)).alias("n_null"),
        F.sum(when(~col("is_null") & ~has_value, row_count)).alias("n_tokens"),
        F.sum(when(has_value, row_count)).alias("n_values"),
        F.count("value").alias("n_distinct"),
        F.max(length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        most_frequent["count"].alias("top_count"),
    )
    column_names = records.sparkSession.range(1).select(
        explode(lit(list(FEED_COLUMNS))).alias("column_name")
    )
    return column_names.join(profiles, "column_name", "left").fillna(
        0, ["n_null", "n_tokens", "n_values", "n_distinct"]
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Return deliveries whose header differs from the endpoint's previous one, with added and removed columns.

    Loads accept any header that contains the feed's columns, so upstream schema changes surface
    here first. If no name was added or removed, the column order or count changed.
    """
    headers = responses.filter(~request_failed()).select(
        "url",
        struct("fetched_at", "response_id").alias("delivery"),
        csv_text.parse_header_names(csv_text.first_record("body")).alias("names"),
    )
    names = col("names")
    previous_names = col("neighbour")
    timelines = Timelines.measured(headers, "url", "delivery")
    changes = timelines.with_neighbour(
        headers.filter(size(names) > 0), names, -1
    ).filter(names != previous_names)
    return changes.select(
        "url",
        "delivery.*",
        array_join(sort_array(array_except(names, previous_names)), ",").alias(
            "added_names"
        ),
        array_join(sort_array(array_except(previous_names, names)), ",").alias(
            "removed_names"
        ),
    )


def compute_arrival_lags(raw: DataFrame) -> DataFrame:
    """Summarize the lag in days between order date and first ingestion, per ingestion day.

    The exact median is computed from a histogram of lags to avoid collecting a day's orders.
    """
    orders = (
        raw.filter(present("commande_id"))
        .groupBy("commande_id")
        .agg(
            F.min(INGESTED_AT).cast("date").alias("ingestion_day"),
            F.min("date_commande").alias("ordered_on"),
        )
    )
    histogram = orders.groupBy(
        "ingestion_day", datediff("ingestion_day", "ordered_on").alias("lag")
    ).count()

    day_window = Window.partitionBy("ingestion_day")
    lag = col("lag")
    count = col("count")
    dated_count = F.sum(when(lag.isNotNull(), count))
    flagged = histogram.withColumn(
        "past_middle",
        2 * dated_count.over(day_window.orderBy("lag")) >= dated_count.over(day_window),
    )
    return flagged.groupBy("ingestion_day").agg(
        F.sum(count).alias("n_orders"),
        F.sum(when(lag.isNull(), count).otherwise(0)).alias("undated_orders"),
        F.sum(when(lag < 0, count).otherwise(0)).alias("future_orders"),
        F.sum(when(lag > LATE_AFTER_DAYS, count).otherwise(0)).alias("late_orders"),
        F.min(when(col("past_middle"), lag)).alias("median_lag"),
        F.max(lag).alias("max_lag"),
    )
