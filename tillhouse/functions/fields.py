"""Conversion of feed fields from strings to typed values.

Spark's built-in casts are too lenient for money and ids (``2025`` parses as a date, ``1e3`` as an amount)
and too strict for ``3.0``. Each field is therefore validated against its type's pattern before casting.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
)

from tillhouse.functions.values import any_of
from tillhouse.schema import FEED_TYPES, MONEY

# Strings that represent missing values in spreadsheet and DataFrame exports.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
ISO_DATE = "yyyy-MM-dd"
CONVERTED_COLUMNS = tuple(
    name for name, data_type in FEED_TYPES.items() if data_type != "string"
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++(?:\.0++)?\z"
_AMOUNT_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"
_DATE_PARTS = {
    "yyyy": "(?<year>[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>[0-9]{1,2})",
}


@dataclass(frozen=True)
class FieldFormat:
    """The null tokens and date formats used by a source.

    ``column_null_tokens`` overrides ``null_tokens`` per column. A date format consists of
    ``yyyy``, ``MM`` or ``M``, and ``dd`` or ``d``; the first format that yields a valid date is used.
    """

    null_tokens: tuple[str, ...] = NULL_TOKENS
    column_null_tokens: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    date_formats: tuple[str, ...] = (ISO_DATE,)

    def __post_init__(self) -> None:
        if unknown_columns := sorted(set(self.column_null_tokens) - set(FEED_TYPES)):
            raise ValueError(f"not feed columns: {','.join(unknown_columns)}")
        if not self.date_formats:
            raise ValueError("at least one date format is needed")
        for date_format in self.date_formats:
            _date_pattern(date_format)

    def blanked(
        self, get_raw_field: Callable[[str], Column] = col
    ) -> dict[str, Column]:
        """Return an expression for each feed column that replaces null tokens with null."""
        default_tokens = [lit(token) for token in self.null_tokens]
        raw_fields = {name: get_raw_field(name) for name in FEED_TYPES}
        return {
            name: when(
                ~text.isin(*self.column_null_tokens.get(name, default_tokens)), text
            )
            for name, text in raw_fields.items()
        }

    def has_form(self, name: str, text: Column) -> Column:
        """Check that a number or date is well formed, without checking that its value is in range."""
        if FEED_TYPES[name] == "date":
            return any_of(
                trim(text).rlike(_date_pattern(date_format))
                for date_format in self.date_formats
            )
        return trim(text).rlike(
            _AMOUNT_PATTERN if FEED_TYPES[name] == MONEY else _INTEGER_PATTERN
        )

    def value(self, name: str, text: Column) -> Column:
        """Cast a null-normalized field to its feed type, returning null if it is malformed."""
        data_type = FEED_TYPES[name]
        if data_type == "string":
            return text
        if data_type == "date":
            return coalesce(
                *[
                    _parse_date(trim(text), date_format)
                    for date_format in self.date_formats
                ]
            )
        numeric_text = (
            trim(text) if data_type == MONEY else substring_index(trim(text), ".", 1)
        )
        return when(self.has_form(name, text), numeric_text.try_cast(data_type))

    def blanked_record(self, record: Column) -> Column:
        """Return a struct of the feed fields with null tokens replaced by null."""
        return struct(
            *[text.alias(name) for name, text in self.blanked(record.getField).items()]
        )

    def typed_record(self, blanked: Column) -> Column:
        """Cast a struct of null-normalized fields to the feed schema."""
        return struct(
            *[self.value(name, blanked[name]).alias(name) for name in FEED_TYPES]
        )


def malformed_columns(blanked: Column, typed: Column) -> Column:
    """Return the comma-separated names of non-null fields that failed to cast, or an empty string if none did."""
    failed_columns = [
        when(blanked[name].isNotNull() & typed[name].isNull(), name)
        for name in CONVERTED_COLUMNS
    ]
    return concat_ws(",", *failed_columns)


def _date_pattern(date_format: str) -> str:
    tokens = re.findall(r"y+|M+|d+|[^yMd]+", date_format)
    date_parts = [token for token in tokens if token[0] in "yMd"]
    if sorted(part[0] for part in date_parts) != sorted("yMd") or not all(
        part in _DATE_PARTS for part in date_parts
    ):
        raise ValueError(
            f"date format {date_format!r} must hold yyyy, M or MM, and d or dd, once each"
        )
    return (
        r"\A"
        + "".join(_DATE_PARTS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )


def _parse_date(text: Column, date_format: str) -> Column:
    pattern = _date_pattern(date_format)
    iso_text = (
        text
        if date_format == ISO_DATE
        else regexp_replace(text, pattern, "${year}-${month}-${day}")
    )
    return when(
        text.rlike(pattern) & ~iso_text.startswith("0000"), iso_text.try_cast("date")
    )


DEFAULT_FORMAT = FieldFormat()
