"""Replay a recorded feed through a streaming job, for backfills or test runs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string

from tillhouse.functions.values import seconds_between, timestamp_ntz_literal
from tillhouse.storage.scratch import create_scratch_dir
from tillhouse.streaming.runner import read_inbox


def replay(
    feed_df: DataFrame, time_column: str, num_periods: int = 3
) -> Iterator[DataFrame]:
    """Move the rows into an inbox one period at a time, oldest first, yielding the inbox stream after each.

    Rows with the same ``time_column`` value arrive together. The caller runs its job once per step, so
    every step after the first is also a restart from the checkpoint.
    """
    min_time, max_time = feed_df.agg(F.min(time_column), F.max(time_column)).first()
    if min_time is None:
        return
    period_seconds = ((max_time - min_time).total_seconds() + 1) / num_periods
    period = floor(
        seconds_between(timestamp_ntz_literal(min_time), col(time_column))
        / period_seconds
    )

    scratch_dir = create_scratch_dir(feed_df.sparkSession)
    staging_dir = scratch_dir / "waiting"
    inbox_dir = scratch_dir / "inbox"
    feed_df.withColumn("period", format_string("%06d", period)).write.parquet(
        str(staging_dir), partitionBy="period"
    )
    for partition_name in staging_dir.names():
        (staging_dir / partition_name).move_to(
            inbox_dir / partition_name.removeprefix("period=")
        )
        yield read_inbox(feed_df.sparkSession, inbox_dir, dict(feed_df.dtypes))
