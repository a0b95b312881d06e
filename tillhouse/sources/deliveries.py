"""Parsing and validation of deliveries: HTTP responses whose body is CSV text with its own header.

Each delivery is parsed, mapped to the feed schema, cast and validated within a single row, so
accepting or rejecting it as a whole needs no aggregation or join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    lower,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tillhouse.functions import csv_text
from tillhouse.functions.fields import DEFAULT_FORMAT, FieldFormat, malformed_columns
from tillhouse.functions.values import request_failed
from tillhouse.operators.lookup import filter_by_batch_keys
from tillhouse.operators.parallelism import ensure_min_parallelism
from tillhouse.schema import (
    FEED_COLUMNS,
    RECEIVED_AT,
    RESPONSE_TYPES,
    Table,
    conform_to_schema,
)
from tillhouse.storage.scratch import cached
from tillhouse.storage.warehouse import Warehouse, WriteResult

REJECTED_DELIVERIES = Table(
    "raw",
    "rejected_deliveries",
    {**RESPONSE_TYPES, "fault": "string", "reason": "string"},
)
PARSED_RECORDS = Table(
    "raw",
    "parsed_records",
    {
        "response_id": "bigint",
        "record_no": "int",
        **dict.fromkeys(FEED_COLUMNS, "string"),
    },
)


def check_headers(responses_df: DataFrame) -> DataFrame:
    """Report missing and ambiguous feed columns in the header of each successful response."""
    headers_df = responses_df.filter(~request_failed()).select(
        "response_id", csv_text.first_record("body").alias("header")
    )
    return bind_header(ensure_min_parallelism(headers_df, "response_id")).select(
        "response_id",
        size("names").alias("n_names"),
        "missing_columns",
        "ambiguous_columns",
        aggregate(
            "candidates", size("names"), lambda acc, candidate: acc - candidate["count"]
        ).alias("n_extra"),
        ((col("missing_columns") == "") & (col("ambiguous_columns") == "")).alias(
            "accepted"
        ),
    )


def parse_deliveries(responses_df: DataFrame) -> DataFrame:
    """Parse responses, adding ``fault`` (``failed``, ``unreadable`` or null), ``reason`` and ``records``.

    ``records`` is null for rejected deliveries. Each record is a struct of the feed columns as
    strings. Empty fields and missing trailing fields are null.
    """
    parsed_df = (
        ensure_min_parallelism(
            conform_to_schema(responses_df, RESPONSE_TYPES), "response_id"
        )
        .withColumn(
            "lines", csv_text.split_records(when(~request_failed(), col("body")))
        )
        .withColumn("header", get("lines", 0))
        .withColumn(
            "rows", transform(F.slice("lines", 2, size("lines")), csv_text.fields)
        )
    )
    status_message = coalesce(
        concat(lit("HTTP status "), col("http_status").cast("string")), lit("no answer")
    )
    reason = (
        when(request_failed(), status_message)
        .when(
            ~csv_text.quotes_close(try_element_at("lines", lit(-1))),
            "a quote is never closed",
        )
        .when(
            col("missing_columns") != "",
            concat(lit("missing columns: "), "missing_columns"),
        )
        .when(
            col("ambiguous_columns") != "",
            concat(lit("ambiguous columns: "), "ambiguous_columns"),
        )
        .when(
            array_max(transform("rows", size)) > size("names"),
            "a record has too many fields",
        )
    )
    validated_df = bind_header(parsed_df).withColumn("reason", reason)
    return validated_df.select(
        *RESPONSE_TYPES,
        when(request_failed(), "failed")
        .when(col("reason").isNotNull(), "unreadable")
        .alias("fault"),
        "reason",
        when(col("reason").isNull(), transform("rows", bind_fields)).alias("records"),
    )


def type_deliveries(
    responses_df: DataFrame, field_format: FieldFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Run ``parse_deliveries`` and cast the records. Any malformed field sets ``fault`` to ``malformed``.

    ``body`` is retained only for rejected deliveries.
    """
    typed_df = (
        parse_deliveries(responses_df)
        .withColumn("blanked", transform("records", field_format.blanked_record))
        .withColumn("typed", transform("blanked", field_format.typed_record))
        .withColumn("flaws", zip_with("blanked", "typed", malformed_columns))
        .withColumn(
            "first_flaw",
            get(array_compact(transform("flaws", _describe_malformed_record)), 0),
        )
        .withColumn(
            "fault", coalesce("fault", when(col("first_flaw").isNotNull(), "malformed"))
        )
    )
    is_valid = col("fault").isNull()
    return typed_df.withColumn("body", when(~is_valid, col("body"))).select(
        *RESPONSE_TYPES,
        "fault",
        coalesce("reason", "first_flaw").alias("reason"),
        when(is_valid, col("typed")).alias("records"),
    )


def explode_records(deliveries_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid deliveries to one row per record, with ``record_no``, ``received_at`` and ``extra_columns``."""
    # A non-outer explode would add a filter on the array, which would parse each body a second time.
    exploded_df = deliveries_df.select(
        "*", posexplode_outer("records").alias("place", "record")
    )
    record_no = (col("place") + 1).alias("record_no")
    received_at = col("fetched_at").alias(RECEIVED_AT)
    return exploded_df.filter("place IS NOT NULL").select(
        "response_id", record_no, "record.*", received_at, *extra_columns
    )


def filter_new_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``table`` on ``response_id`` and ``extra_keys``."""
    existing_df = filter_by_batch_keys(warehouse.read(table), df, "response_id")
    return df.join(existing_df, ["response_id", *extra_keys], "left_anti")


def get_new_rejections(warehouse: Warehouse, deliveries_df: DataFrame) -> DataFrame:
    """Return the rejected deliveries that are not yet in ``raw.rejected_deliveries``."""
    return filter_new_rows(
        warehouse, REJECTED_DELIVERIES, deliveries_df.filter(col("fault").isNotNull())
    )


def store_parsed_deliveries(
    warehouse: Warehouse, responses_df: DataFrame
) -> dict[Table, WriteResult]:
    """Append the untyped records of new deliveries to ``raw.parsed_records`` and quarantine rejected deliveries."""
    with warehouse.writing():
        with cached(
            parse_deliveries(filter_new_rows(warehouse, PARSED_RECORDS, responses_df))
        ) as deliveries_df:
            rejected_df = get_new_rejections(warehouse, deliveries_df)
            return warehouse.append(
                {
                    PARSED_RECORDS: explode_records(deliveries_df),
                    REJECTED_DELIVERIES: rejected_df,
                }
            )


def bind_header(df: DataFrame) -> DataFrame:
    """Map ``header`` to the feed schema, adding ``names``, match ``candidates`` and missing or ambiguous columns."""

    def format_column_names(predicate: Callable[[Column], Column]) -> Column:
        return array_join(F.filter("candidates", predicate)["column"], ",")

    return (
        df.withColumn("names", csv_text.parse_header_names(col("header")))
        .withColumn("lowered_names", transform("names", lower))
        .withColumn(
            "candidates",
            csv_text.find_header_matches(
                col("names"), col("lowered_names"), FEED_COLUMNS
            ),
        )
        .withColumn(
            "missing_columns",
            format_column_names(lambda candidate: candidate["count"] == 0),
        )
        .withColumn(
            "ambiguous_columns",
            format_column_names(lambda candidate: candidate["count"] > 1),
        )
    )


def bind_fields(fields: Column) -> Column:
    """Map a record's fields to a struct of the feed columns, using the positions in the row's ``candidates``."""
    candidates = col("candidates")
    fields_by_name = {
        name: get(fields, candidates[index]["position"])
        for index, name in enumerate(FEED_COLUMNS)
    }
    return struct(
        *[
            when(value != "", value).alias(name)
            for name, value in fields_by_name.items()
        ]
    )


def _describe_malformed_record(columns: Column, place: Column) -> Column:
    return when(
        columns != "", format_string("record %d has malformed %s", place + 1, columns)
    )
