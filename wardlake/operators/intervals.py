"""Sessionization: merging nearby intervals into runs, such as episodes of care or work sessions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardlake.functions.numbers import round_down


def merge_intervals(
    intervals: DataFrame,
    key: str,
    to_time_units: Callable[[Column], Column],
    max_gap: int,
) -> DataFrame:
    """Merge each key's intervals into runs, numbered from 1 in ``run_no``.

    Both input and output have the columns ``start``, ``stop`` and ``members``, a count that is summed.
    An interval begins a new run if it starts more than ``max_gap`` after the latest preceding stop, in
    the units returned by ``to_time_units``. Intervals that start in the same time bucket of width
    ``max_gap`` always share a run, so they are pre-aggregated. The window therefore processes one row
    per bucket, regardless of how many rows a key has.
    """
    aggregates = [
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.sum("members").alias("members"),
    ]
    buckets = intervals.groupBy(
        key, round_down(to_time_units(col("start")), max_gap)
    ).agg(*aggregates)

    window = Window.partitionBy(key).orderBy("start")
    latest_stop = F.max("stop").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_run = when(
        to_time_units(col("start")) - to_time_units(latest_stop) <= max_gap, 0
    ).otherwise(1)
    return (
        buckets.withColumn("opens_run", is_new_run)
        .withColumn("run_no", F.sum("opens_run").over(window).cast("int"))
        .groupBy(key, "run_no")
        .agg(*aggregates)
    )
