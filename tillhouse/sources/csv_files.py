"""Readers for CSV files: a folder of small deliveries, or a single bulk export of any size."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    format_string,
    inline,
    lit,
    raise_error,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions import csv_text
from tillhouse.functions.fields import DEFAULT_FORMAT, FieldFormat
from tillhouse.functions.values import timestamp_ntz_literal, to_utc_ntz
from tillhouse.schema import RECEIVED_AT, ColumnError
from tillhouse.sources.csv_records import extract_records
from tillhouse.sources.deliveries import bind_fields, bind_header
from tillhouse.sources.text import with_typed_record
from tillhouse.storage.location import RECURSIVE_READ_OPTIONS
from tillhouse.storage.scratch import materialize

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Each header mapping takes about 1 KB. Above this limit, use a shuffle join instead of a broadcast.
MAX_BROADCAST_HEADERS = 50_000


def read_delivery_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read each ``.csv`` file under ``folder`` as a successful response, timestamped with its modification time.

    Files that are not valid UTF-8 are decoded as Latin-1.
    """
    reader = spark.readStream if streaming else spark.read
    files_df = reader.load(
        folder,
        "binaryFile",
        _FILE_SCHEMA,
        pathGlobFilter="*.csv",
        **RECURSIVE_READ_OPTIONS,
    )
    modified_at = to_utc_ntz(col("modificationTime"))
    return files_df.select(
        xxhash64("path", "modificationTime").alias("response_id"),
        col("path").alias("url"),
        modified_at.alias("scheduled_at"),
        modified_at.alias("fetched_at"),
        lit(200).alias("http_status"),
        expr(
            "coalesce(try_validate_utf8(string(content)), decode(content, 'iso-8859-1'))"
        ).alias("body"),
    )


def read_bulk_csv(
    spark: SparkSession,
    path: str,
    field_format: FieldFormat = DEFAULT_FORMAT,
    received_at: datetime | None = None,
    line_breaks_in_fields: bool = True,
) -> DataFrame:
    """Read CSV files with headers as one typed batch, timestamped with ``received_at`` (UTC; defaults to now).

    Each file is mapped by its own header and validated like a delivery, but is split across tasks. Parsing is
    eager and runs once. A missing or ambiguous column, an unclosed quote, a record with too many fields or a
    malformed field raises an error, which prevents partial loads. If no field contains a line break, set
    ``line_breaks_in_fields=False`` to save one pass over the data.
    """
    lines_df = spark.read.text(path, lineSep="\n")
    records_df = extract_records(lines_df, line_breaks_in_fields)
    headers_df = _validate_headers(records_df, len(lines_df.inputFiles()))
    data_df = records_df.join(headers_df, "file").filter(col("text") != col("header"))
    field_count_error = raise_error(
        format_string("a record has too many fields in %s", "file")
    )
    record = when(size("fields") > col("n_names"), field_count_error).otherwise(
        bind_fields(col("fields"))
    )
    parsed_df = data_df.withColumn("fields", csv_text.fields(col("text"))).select(
        inline(array(record))
    )
    typed_df = with_typed_record(parsed_df, field_format)
    error_message = format_string(
        "order %s has malformed %s", "commande_id", "malformed_columns"
    )
    timestamp = timestamp_ntz_literal(
        received_at or datetime.now(UTC).replace(tzinfo=None)
    )
    timestamp_or_error = when(col("malformed_columns") == "", timestamp).otherwise(
        raise_error(error_message)
    )
    batch_df = materialize(
        typed_df.select("typed.*", timestamp_or_error.alias(RECEIVED_AT))
    )
    if batch_df.count() != (headers_df.agg(F.sum("n_records")).first()[0] or 0):
        raise ColumnError("a file repeats its header among its records")
    return batch_df


def _validate_headers(records_df: DataFrame, n_files: int) -> DataFrame:
    header = F.min(struct("position", "text"))["text"].alias("header")
    headers_df = materialize(
        bind_header(
            records_df.groupBy("file").agg(header, (count("*") - 1).alias("n_records"))
        )
    )
    if headers_df.count() < n_files:
        raise ColumnError("missing columns: a file has no header")
    for kind in ("missing", "ambiguous"):
        if invalid_header := headers_df.filter(col(f"{kind}_columns") != "").first():
            raise ColumnError(
                f"{kind} columns: {invalid_header[f'{kind}_columns']} in {invalid_header.file}"
            )
    mappings_df = headers_df.select(
        "file", "header", "n_records", size("names").alias("n_names"), "candidates"
    )
    return broadcast(mappings_df) if n_files <= MAX_BROADCAST_HEADERS else mappings_df
