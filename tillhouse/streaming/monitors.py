"""Endpoint monitoring. A retry is attributed to its scheduled minute, however late it arrives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    last,
    lead,
    least,
    lit,
    octet_length,
    struct,
    when,
    window,
    zeroifnull,
)

from tillhouse.functions.values import present, request_failed, seconds_between
from tillhouse.operators.joins import union_by_name
from tillhouse.schema import TIME, Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.live_table import LiveTable
from tillhouse.streaming.runner import run_stream

RUN_INTERVAL_SECONDS = 60

FEED_HEALTH = LiveTable(
    Table(
        "report",
        "feed_health",
        {
            "url": "string",
            "window_start": TIME,
            "n_responses": "bigint",
            "n_failed": "bigint",
            "body_bytes": "bigint",
        },
    ),
    key=("url", "window_start"),
)
# Each endpoint also has two open-ended gaps: one before its first response and one after its last.
FEED_GAPS = LiveTable(
    Table(
        "report",
        "feed_gaps",
        {"url": "string", "gap_start": TIME, "gap_end": TIME, "missed_runs": "bigint"},
    ),
    key=("url", "gap_start"),
)


def stream_endpoint_health(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> None:
    """Count each endpoint's responses, failures and bytes in ten-minute windows that slide every five minutes.

    No watermark is set, because it would drop the late retries that indicate an outage.
    """
    delivered_bytes = when(~request_failed(), octet_length("body"))
    windowed_df = responses.groupBy(
        "url", window("scheduled_at", "10 minutes", "5 minutes")
    ).agg(
        count("*").alias("n_responses"),
        count_if(request_failed()).alias("n_failed"),
        F.sum(zeroifnull(delivered_bytes)).alias("body_bytes"),
    )
    changes_df = windowed_df.withColumn("window_start", col("window.start"))
    run_stream(
        warehouse,
        FEED_HEALTH.table.name,
        changes_df,
        lambda df, tag: FEED_HEALTH.upsert(warehouse, df, tag),
        every,
    )


def stream_endpoint_gaps(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> None:
    """Track the intervals in which an endpoint had no successful response. A late retry splits or deletes a gap."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        FEED_GAPS.upsert(
            warehouse,
            compute_gap_changes(
                FEED_GAPS.read(warehouse, touched_by=batch_df), batch_df
            ),
            tag,
        )

    successful_runs_df = responses.filter(~request_failed()).select(
        "url", "scheduled_at"
    )
    run_stream(
        warehouse, FEED_GAPS.table.name, successful_runs_df, process_batch, every
    )


def get_closed_gaps(warehouse: Warehouse) -> DataFrame:
    """Return the gaps bounded by two successful responses."""
    return FEED_GAPS.read(warehouse).filter(present("gap_start", "gap_end"))


def compute_gap_changes(gaps_df: DataFrame, successful_runs_df: DataFrame) -> DataFrame:
    """Return the changes that new successful runs make to the stored gaps.

    Only a run inside a gap has an effect: it splits the gap in two, and any part with no missed runs is
    dropped. The gaps are therefore the only state required; earlier runs do not need to be retained.
    """
    unbounded_gaps_df = successful_runs_df.select("url", lit(True).alias("stored"))
    split_points_df = successful_runs_df.select(
        "url", col("scheduled_at").alias("gap_start"), lit(False).alias("stored")
    )
    # For an existing endpoint, the unbounded gap merges into the stored gap with a null start.
    gap_starts_df = (
        union_by_name(
            [
                gaps_df.withColumn("stored", lit(True)),
                unbounded_gaps_df,
                split_points_df,
            ]
        )
        .groupBy("url", "gap_start")
        .agg(F.min("gap_end").alias("stored_end"), bool_or("stored").alias("stored"))
    )
    start = col("gap_start")
    end = col("gap_end")
    is_stored = col("stored")
    # Window partitions stay small: an endpoint has at most one row per scheduled minute, regardless of response count.
    endpoint_window = Window.partitionBy("url").orderBy(start.asc_nulls_first())
    latest_gap = last(when(is_stored, struct("stored_end")), ignorenulls=True).over(
        endpoint_window
    )
    intervals_df = (
        gap_starts_df.withColumn("limit", latest_gap["stored_end"])
        .filter(is_stored | col("limit").isNull() | (start < col("limit")))
        .withColumn("gap_end", least(lead(start).over(endpoint_window), "limit"))
        .withColumn(
            "missed_runs", ceil(seconds_between(start, end) / RUN_INTERVAL_SECONDS) - 1
        )
        .withColumn("withdrawn", col("missed_runs").eqNullSafe(0))
    )
    return intervals_df.filter(
        when(is_stored, ~end.eqNullSafe(col("stored_end"))).otherwise(~col("withdrawn"))
    )
