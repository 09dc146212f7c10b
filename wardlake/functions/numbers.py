"""Arithmetic helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    lit,
    pmod,
    try_divide,
    when,
    zeroifnull,
)


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero."""
    return try_divide(100.0 * part, total)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning zero if none match."""
    return zeroifnull(F.sum(when(condition, value)))


def round_down(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``, toward negative infinity."""
    return value - pmod(value, lit(step))


def checksum(hashes: Column) -> Column:
    """Aggregate the non-null ``hashes`` into an order-independent ``count:sum`` checksum string."""
    return concat_ws(":", count(hashes), F.sum(hashes.cast("decimal(20, 0)")))
