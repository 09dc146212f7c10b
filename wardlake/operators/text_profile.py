"""Exact profiling of string columns. Value counts for all columns are computed in a single shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    get,
    length,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from wardlake.functions.numbers import sum_where
from wardlake.functions.parsing import read_number
from wardlake.operators.frames import (
    create_small_dataframe,
    get_string_columns,
    top_n_per_group,
    union_all,
)


def value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each ``column_value``, including null, per ``column_name`` and group."""
    # Shuffle column indexes instead of names, as they are cheaper to hash and transfer.
    unpivoted = df.select(
        *group_by, posexplode(array(*columns)).alias("column_no", "column_value")
    )
    counts = unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("occurrences"))
    column_name = get(lit(list(columns)), col("column_no")).alias("column_name")
    return counts.select(*group_by, column_name, "column_value", "occurrences")


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, distinct and singleton counts, top value, length and numeric statistics.

    A column in which most values occur once is a likely identifier.
    """
    columns = get_string_columns(df)
    zero_counts = create_small_dataframe(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, occurrences bigint",
    )
    value = col("column_value")
    number = col("number")
    occurrences = col("occurrences")
    most_frequent = F.min(
        when(value.isNotNull(), struct(-occurrences, value, occurrences))
    )
    numeric_count = sum_where(number.isNotNull(), occurrences)
    return (
        union_all([value_counts(df, columns), zero_counts])
        .withColumn("number", read_number(value))
        .groupBy("column_name")
        .agg(
            F.sum(occurrences).alias("row_count"),
            sum_where(value.isNull(), occurrences).alias("null_count"),
            count(value).alias("distinct_count"),
            count_if(value.isNotNull() & (occurrences == 1)).alias("singleton_count"),
            most_frequent["column_value"].alias("top_value"),
            most_frequent["occurrences"].alias("top_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            numeric_count.alias("numeric_count"),
            F.min(number).alias("numeric_min"),
            F.max(number).alias("numeric_max"),
            try_divide(F.sum(number * occurrences), numeric_count).alias(
                "numeric_mean"
            ),
        )
    )


def top_values(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent non-null values of each string column, with their share of all rows."""
    counts = value_counts(df, get_string_columns(df)).filter(
        col("column_value").isNotNull()
    )
    top_values = top_n_per_group(
        counts,
        "column_name",
        [desc("occurrences"), asc("column_value")],
        limit,
        "value_no",
    )
    row_share = col("occurrences") / df.select(count("*")).scalar()
    return top_values.select(
        "column_name",
        "value_no",
        "column_value",
        "occurrences",
        row_share.alias("row_share"),
    )


def compute_distribution_drift(
    df: DataFrame, baseline: DataFrame, columns: Sequence[str], day_column: str
) -> DataFrame:
    """Compute the total variation distance between each day's category distribution and that of ``baseline``.

    Values missing on a day are covered by the remaining baseline share, so the baseline is not replicated per day.
    """
    occurrences = col("occurrences")
    day_rows = col("day_rows")
    baseline_occurrences = col("in_base")
    baseline_total = lit(baseline.count())
    baseline_counts = value_counts(baseline, columns).select(
        _category_join_key(), occurrences.alias("in_base")
    )
    daily_totals = df.groupBy(day_column).agg(count("*").alias("day_rows"))
    share_diff = F.abs(
        occurrences / day_rows - try_divide(baseline_occurrences, baseline_total)
    )
    missing_share = try_divide(
        baseline_total - F.sum(baseline_occurrences), baseline_total
    )
    return (
        value_counts(df, columns, [day_column])
        .select("*", _category_join_key())
        .join(baseline_counts, "category", "left")
        .fillna(0, "in_base")
        # Safe to broadcast: one row per calendar day.
        .join(broadcast(daily_totals), day_column)
        .groupBy(day_column, "column_name")
        .agg(
            F.sum(occurrences).alias("day_rows"),
            (
                sum_where(col("column_value").isNull(), occurrences)
                / F.sum(occurrences)
            ).alias("null_share"),
            ((F.sum(share_diff) + missing_share) / 2).alias("distance"),
            count_if(
                col("column_value").isNotNull() & (baseline_occurrences == 0)
            ).alias("new_values"),
        )
    )


def _category_join_key() -> Column:
    """Combine the column name and value into a null-safe join key."""
    return struct("column_name", "column_value").alias("category")
