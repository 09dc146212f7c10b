"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_day(time: Column | str) -> Column:
    """Return the UTC epoch day (days since 1970-01-01)."""
    return floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int")


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(utc_day(time))


def utc_month(time: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(time), "month")


def utc_hour(time: Column | str) -> Column:
    """Truncate ``time`` to the UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(time) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of UTC calendar days from ``start`` to ``end``. 23:59 to 00:01 counts as one day."""
    return utc_day(end) - utc_day(start)


def trailing_months_window(
    key_column: str, month_column: str, num_months: int
) -> WindowSpec:
    """Return a trailing window of ``num_months`` calendar months, for a table with one row per key and month."""
    month_index = year(month_column) * 12 + month(month_column)
    return (
        Window.partitionBy(key_column)
        .orderBy(month_index)
        .rangeBetween(1 - num_months, Window.currentRow)
    )
