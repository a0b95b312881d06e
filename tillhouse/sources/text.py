"""Type casting for records that arrive already split into string fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillhouse.functions.fields import (
    CONVERTED_COLUMNS,
    DEFAULT_FORMAT,
    FieldFormat,
    malformed_columns,
)
from tillhouse.operators.parallelism import ensure_min_parallelism
from tillhouse.schema import (
    FEED_COLUMNS,
    INGESTED_AT,
    RAW,
    RECEIVED_AT,
    TEXT_TYPES,
    Table,
    conform_to_schema,
)
from tillhouse.storage.scratch import cached
from tillhouse.storage.warehouse import Warehouse, WriteResult

TYPED_RECORDS = Table(
    "raw", "typed_records", {"row_id": "bigint", **RAW.types, "rescued": "boolean"}
)
REJECTED_RECORDS = Table(
    "raw", "rejected_records", {**TEXT_TYPES, "malformed_columns": "string"}
)


def replace_null_tokens(
    records: DataFrame, field_format: FieldFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Replace null tokens with null in every feed column, and count each row's replacements in ``n_blanked``."""
    nullified = field_format.blanked()
    n_nullified = sum(
        (col(name).isNotNull() & value.isNull()).cast("int")
        for name, value in nullified.items()
    )
    return records.withColumns({**nullified, "n_blanked": n_nullified})


def with_typed_record(
    records: DataFrame, field_format: FieldFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Add the ``typed`` struct and the ``malformed_columns`` list alongside the raw fields."""
    return (
        records.withColumn(
            "blanked", field_format.blanked_record(struct(*FEED_COLUMNS))
        )
        .withColumn("typed", field_format.typed_record(col("blanked")))
        .withColumn(
            "malformed_columns", malformed_columns(col("blanked"), col("typed"))
        )
        .drop("blanked")
    )


def find_malformed_fields(
    records: DataFrame, field_format: FieldFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return one row per field that fails to cast. ``reason`` is ``form`` (bad format) or ``range`` (out of range)."""
    nullified = field_format.blanked()

    def check_field(name: str) -> Column:
        text = nullified[name]
        error_type = when(field_format.has_form(name, text), "range").otherwise("form")
        reason = when(
            text.isNotNull() & field_format.value(name, text).isNull(), error_type
        )
        return struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_value"),
            reason.alias("reason"),
        )

    checks = ensure_min_parallelism(records, "row_id").select(
        "row_id", inline(array(*map(check_field, CONVERTED_COLUMNS)))
    )
    return checks.filter(col("reason").isNotNull())


def get_rejected_records(
    records: DataFrame, field_format: FieldFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the raw records that have at least one malformed field."""
    validated = with_typed_record(
        ensure_min_parallelism(records, "row_id"), field_format
    ).select(*REJECTED_RECORDS.types)
    # A plain filter would be pushed down below the casts and re-evaluate them for every column.
    return validated.select(
        inline(F.filter(array(struct("*")), lambda row: row["malformed_columns"] != ""))
    )


def store_typed_records(
    warehouse: Warehouse, records: DataFrame, field_format: FieldFormat = DEFAULT_FORMAT
) -> dict[Table, WriteResult]:
    """Put each record either in ``raw.typed_records`` or, as it was written, in ``raw.rejected_records``.

    One malformed field sets the whole record aside; it never becomes a null. Both tables are
    replaced, so the job can be repeated with a better format. ``rescued`` marks the records that
    the standard format would have rejected.
    """
    records = ensure_min_parallelism(
        conform_to_schema(records, TEXT_TYPES), "row_id"
    ).withColumn("rescued", lit(False))
    is_malformed = col("malformed_columns") != ""
    if field_format != DEFAULT_FORMAT:
        records = with_typed_record(records).withColumn("rescued", is_malformed)
    validated = with_typed_record(records, field_format).withColumn(
        "as_written", when(is_malformed, struct(*FEED_COLUMNS))
    )
    with cached(validated.drop(*FEED_COLUMNS)) as validated:
        typed = validated.filter(~is_malformed).select(
            "*", "typed.*", col(RECEIVED_AT).alias(INGESTED_AT)
        )
        rejected = validated.filter(is_malformed).select("*", "as_written.*")
        return warehouse.replace({TYPED_RECORDS: typed, REJECTED_RECORDS: rejected})
