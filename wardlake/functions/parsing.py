"""Parse raw strings into typed values.

Values are trimmed and unparseable input becomes null, so bad values never fail a job. A regex guards
each cast, because Spark's casts are too permissive: they accept ``2020`` as a date and ``1d`` as a number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, trim, when

from wardlake.functions.text import is_full_match

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def read_date(text: Column | str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    value = trim(text)
    return when(is_full_match(value, _DATE_PATTERN), value.try_cast("date"))


def read_time(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp. Values without an offset are UTC, regardless of the session time zone."""
    value = trim(text)
    with_timezone = (
        when(
            is_full_match(value, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            value,
        )
        .when(
            is_full_match(value, _DATE_PATTERN + _TIME_PATTERN), concat(value, lit("Z"))
        )
        .when(is_full_match(value, _DATE_PATTERN), concat(value, lit("T00:00:00Z")))
    )
    return with_timezone.try_cast("timestamp")


def read_whole(text: Column | str) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    value = trim(text)
    return when(is_full_match(value, _INTEGER_PATTERN), value.try_cast("bigint"))


def read_number(text: Column | str) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    value = trim(text)
    return when(
        is_full_match(value, _NUMBER_PATTERN), finite_or_null(value.try_cast("double"))
    )


def finite_or_null(number: Column) -> Column:
    """Cast ``number`` to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    return when(F.abs(value) < math.inf, value)


PARSERS = {
    "date": read_date,
    "timestamp": read_time,
    "bigint": read_whole,
    "double": read_number,
}
