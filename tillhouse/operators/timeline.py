"""Lag and lead over per-key timelines of any length."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lead, row_number

from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import with_row_numbers

# A single task can sort this many rows in a few seconds.
MAX_ROWS_PER_WINDOW = 1_000_000


@dataclass(frozen=True)
class Timelines:
    """Describes rows uniquely identified by a non-null ``key`` and ``time``, with at most ``longest`` rows per key."""

    key: str
    time: str
    longest: int

    @classmethod
    def measured(cls, rows: DataFrame, key: str, time: str) -> "Timelines":
        """Bound the timeline length by the number of distinct timestamps, which is cheap to estimate.

        Rows are counted per key only if that estimate exceeds ``MAX_ROWS_PER_WINDOW``.
        """
        max_length = rows.agg(approx_count_distinct(time)).first()[0]
        if max_length > MAX_ROWS_PER_WINDOW:
            max_length = min(
                max_length, rows.groupBy(key).count().agg(F.max("count")).first()[0]
            )
        return cls(key, time, max_length)

    def with_neighbour(self, rows: DataFrame, value: Column, offset: int) -> DataFrame:
        """Add ``place``, the row's 1-based timeline position, and ``neighbour``, the value ``offset`` rows ahead.

        Short timelines use a window. Long ones are numbered across partitions and self-joined on the row number.
        """
        if self.longest <= MAX_ROWS_PER_WINDOW:
            window = Window.partitionBy(self.key).orderBy(self.time)
            return rows.withColumns(
                {
                    "neighbour": lead(value, offset).over(window),
                    "place": row_number().over(window),
                }
            )
        numbered = with_row_numbers(rows, [col(self.key), col(self.time)])
        neighbours = numbered.select(
            self.key, (col("row_no") - offset).alias("row_no"), value.alias("neighbour")
        )
        starts = numbered.groupBy(self.key).agg(F.min("row_no").alias("start"))
        joined = skew_join(
            numbered.join(neighbours, [self.key, "row_no"], "left"), starts, [self.key]
        )
        return joined.select(
            *rows.columns,
            "neighbour",
            (col("row_no") - col("start") + 1).alias("place"),
        )
