"""Shared column expressions for labels, monetary amounts and timestamps."""

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    timestamp_add,
    trim,
    try_divide,
    unix_micros,
    upper,
)

from tillhouse.schema import MONEY_TOTAL, TIME

MIN_HTTP_ERROR_STATUS = 400
_EPOCH = datetime(1970, 1, 1)


def present(*names: str) -> Column:
    """Return true where all the columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, (col(name).isNotNull() for name in names))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def normalize_label(name: str) -> Column:
    """Trim and lowercase a status, payment method or email address for comparison."""
    return lower(trim(name))


def normalize_location(name: str) -> Column:
    """Trim and uppercase a city or country for comparison."""
    return upper(trim(name))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def request_failed() -> Column:
    """Return true if the request timed out or returned a 4xx or 5xx status."""
    return col("http_status").isNull() | (col("http_status") >= MIN_HTTP_ERROR_STATUS)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain ``lit`` would convert via the local time zone, which can have DST gaps."""
    return lit(timestamp.isoformat()).cast(TIME)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(_EPOCH)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two TIMESTAMP_NTZ values."""
    return (end - start).cast("decimal(18,6)")


def descending_time_key(name: str) -> Column:
    """Return a sort key that increases as the date or timestamp column decreases."""
    return timestamp_ntz_literal(_EPOCH) - col(name).cast(TIME)
