"""Helpers for reading an inbox directory as a stream and running a job on each micro-batch."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.schema import MONEY, TIME, Table, to_ddl
from tillhouse.storage.location import RECURSIVE_READ_OPTIONS, Location
from tillhouse.storage.scratch import cached
from tillhouse.storage.warehouse import Warehouse

EVERY_MINUTE = "1 minute"

# Sentinel values, by type, that the reader substitutes for a column missing from a file. Unlike the
# default of null, they never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'absent 6f1c0d5e9b7a4c38'",
    "bigint": "-8731942650113577309L",
    "int": "-1987654319",
    MONEY: "-98765431.97",
    "date": "DATE '9876-05-04'",
    TIME: "TIMESTAMP_NTZ '9876-05-04 03:02:01.123457'",
}


def read_inbox(
    spark: SparkSession,
    inbox_dir: str | Location,
    types: Mapping[str, str],
    report_missing: bool = False,
) -> DataFrame:
    """Stream the Parquet files under ``inbox_dir``, resolving columns by name and dropping extra ones.

    To deliver a batch atomically, a producer writes it elsewhere and then moves its directory in. A file missing
    a column that the job uses fails the stream before the micro-batch is committed. With ``report_missing``, such
    columns are null instead, and each row lists them in ``missing_columns``.
    """
    schema = StructType.fromDDL(to_ddl(types))
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[types[field.name]]
        }
    stream_df = spark.readStream.load(
        str(inbox_dir), "parquet", schema, **RECURSIVE_READ_OPTIONS
    )
    is_missing = {
        name: expr(f"{name} = {_MISSING_COLUMN_SENTINELS[dtype]}")
        for name, dtype in types.items()
    }

    def validate_column(name: str) -> Column:
        on_missing = (
            lit(None)
            if report_missing
            else raise_error(f"missing columns: {name} in a file under {inbox_dir}")
        )
        return when(is_missing[name], on_missing).otherwise(col(name)).alias(name)

    missing_names = array(
        *(when(condition, name) for name, condition in is_missing.items())
    )
    missing_columns = array_compact(missing_names).alias("missing_columns")
    return stream_df.select(
        *map(validate_column, types), *([missing_columns] if report_missing else [])
    )


def stream_appends(warehouse: Warehouse, table: Table) -> DataFrame:
    """Stream each row appended to a landing table exactly once, regardless of later compactions or overwrites."""
    appends_glob = warehouse.location / f"{table.layer}/{table.name}/v*/load-*"
    return warehouse.spark.readStream.load(
        str(appends_glob), "parquet", to_ddl(table.types), **RECURSIVE_READ_OPTIONS
    )


def run_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    every: str | None,
) -> None:
    """Call ``handler`` with the new or changed rows of each micro-batch while holding the writer lease.

    If ``every`` is set, the stream triggers at that interval until stopped; otherwise it stops once the backlog
    is processed. The checkpoint is stored in the warehouse under ``name``. An interrupted micro-batch is
    retried with the same tag, which ``handler`` uses to make its writes idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, but the query ID changes too, so tags stay unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with warehouse.writing(), cached(batch_df):
            handler(batch_df, f"{query_id}-{batch_id}")

    writer = df.writeStream.foreachBatch(process_batch).outputMode("update")
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = triggered_writer.start(
        checkpointLocation=str(warehouse.location / f"_checkpoints/{name}")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
