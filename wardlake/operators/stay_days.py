"""Daily per-patient summaries for maintaining readmission counts incrementally.

A stay's readmission flag depends on earlier days only through their latest stop time, so even a
placeholder patient's totals can be computed from at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from wardlake.functions.dates import utc_day
from wardlake.functions.numbers import sum_where
from wardlake.operators.readmission import readmission_flag


def summarize_daily_stays(stays: DataFrame) -> DataFrame:
    """Aggregate parsed stays by ``patient`` and ``day``, the UTC day number of their start.

    The readmission status of ``first_stays`` depends only on earlier days. ``repeat_stays`` follow a same-day
    discharge and are readmissions unless a stay from an earlier day extends past that day.
    """
    stays_by_start = stays.groupBy("patient", "day", "start").agg(
        count("*").alias("stays"), F.max("stop").alias("stop")
    )
    preceding_window = (
        Window.partitionBy("patient", "day")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_first = col("discharge").isNull()
    is_repeat = readmission_flag("discharge") == 1
    return (
        stays_by_start.withColumn("discharge", F.max("stop").over(preceding_window))
        .groupBy("patient", "day")
        .agg(
            F.sum("stays").alias("stays"),
            F.max("stop").alias("last_stop"),
            F.min("start").alias("first_start"),
            sum_where(is_first, col("stays")).alias("first_stays"),
            sum_where(is_repeat, col("stays")).alias("repeat_stays"),
            F.max(when(is_repeat, col("start"))).alias("last_repeat"),
        )
    )


def compute_patient_totals(daily_summaries: DataFrame, *group_by: Column) -> DataFrame:
    """Roll up daily summaries into stays, readmissions, last stop and last readmission per patient and group."""
    preceding_window = (
        Window.partitionBy("patient")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_is_readmission = readmission_flag("discharge", "first_start") == 1
    repeat_is_readmission = col("discharge").isNull() | (
        utc_day("discharge") <= col("day")
    )
    readmissions = sum_where(first_is_readmission, col("first_stays")) + sum_where(
        repeat_is_readmission, col("repeat_stays")
    )
    last_readmission = greatest(
        when(first_is_readmission, col("first_start")),
        when(repeat_is_readmission, col("last_repeat")),
    )
    return (
        daily_summaries.withColumn(
            "discharge", F.max("last_stop").over(preceding_window)
        )
        .groupBy("patient", *group_by)
        .agg(
            F.sum("stays").alias("stays"),
            readmissions.alias("readmissions"),
            F.max("last_stop").alias("last_stop"),
            F.max(last_readmission).alias("last_readmission"),
        )
    )


def combine_totals(parts: DataFrame) -> DataFrame:
    """Merge :func:`compute_patient_totals` results for disjoint groups of days into one row per patient."""
    sum_exprs = (F.sum(name).alias(name) for name in ("stays", "readmissions"))
    max_exprs = (F.max(name).alias(name) for name in ("last_stop", "last_readmission"))
    return parts.groupBy("patient").agg(*sum_exprs, *max_exprs)
