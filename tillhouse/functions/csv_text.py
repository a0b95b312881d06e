"""Column expressions for parsing a CSV document stored in a string column.

Each delivery has its own header, which rules out Spark's CSV reader because it applies one schema
to all of its input; ``from_csv`` parses only a single record. The patterns below use possessive
quantifiers, so matching takes linear time and constant stack space regardless of field length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_TEXT}'
_FIELD_OR_OPEN_QUOTE = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_TEXT}'
_BOM_AND_EMPTY_LINES = r"(?:\A\x{FEFF})?+(?:\r?\n)*+"
_NEXT_RECORD = rf"\G{_BOM_AND_EMPTY_LINES}(?!\z)({_FIELD_OR_OPEN_QUOTE}(?:,{_FIELD_OR_OPEN_QUOTE})*+)"
_QUOTED_PART = rf'\A"({_QUOTED_CONTENT})"'


def split_records(document: Column) -> Column:
    """Split a document into raw records, header first, skipping a byte order mark and empty lines."""
    return regexp_extract_all(coalesce(document, lit("")), lit(_NEXT_RECORD), 1)


def first_record(document: Column | str) -> Column:
    """Return the raw header record, or null if the document has no records."""
    return nullif(regexp_extract(document, _NEXT_RECORD, 1), lit(""))


def quotes_close(record: Column) -> Column:
    """Return false if the record has an unterminated quote. Such a record extends to the end of its document."""
    return record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def fields(record: Column) -> Column:
    """Split a record into fields and unquote them. The record must have no unterminated quote."""
    unquoted = transform(split_raw_fields(record), _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. An unterminated quote consumes the rest of the record."""
    return regexp_extract_all(
        concat(lit(","), record), lit(rf"\G,({_FIELD_OR_OPEN_QUOTE})"), 1
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_PART, 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, _QUOTED_PART, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def parse_header_names(header: Column) -> Column:
    """Return the trimmed header names, or an empty array if the header is null or has an unterminated quote."""
    names = transform(fields(header), lambda name: btrim(name, lit(" \t")))
    return when(quotes_close(header), names).otherwise(array().cast("array<string>"))


def find_header_matches(
    names: Column, lowercase_names: Column, expected_columns: Sequence[str]
) -> Column:
    """Return the ``count`` and first ``position`` of the header names that match each expected ``column``.

    Exact matches take precedence; if there are none, fall back to case-insensitive matches.
    """

    def find_matches(candidates: Column, column: Column) -> Column:
        count = size(candidates) - size(array_remove(candidates, column))
        position = (array_position(candidates, column) - 1).cast("int")
        return struct(
            column.alias("column"), count.alias("count"), position.alias("position")
        )

    def resolve_column(column: Column) -> Column:
        return when(
            array_contains(names, column), find_matches(names, column)
        ).otherwise(find_matches(lowercase_names, column))

    return transform(lit(list(expected_columns)), resolve_column)
