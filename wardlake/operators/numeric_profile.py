"""Exact profiles of numeric columns. NaN and infinite values are treated as missing."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    skewness,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from wardlake.functions.parsing import finite_or_null
from wardlake.operators.frames import (
    create_small_dataframe,
    alias_columns,
    make_struct,
    union_all,
)
from wardlake.operators.quantiles import exact_quantile, with_ranks
from wardlake.session import materialize

PROFILE_PERCENTILES = (5, 25, 50, 75, 95)


def _unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    finite_values = df.select(
        *(finite_or_null(col(name)).alias(name) for name in columns)
    )
    return finite_values.unpivot([], list(columns), "column_name", "value").dropna()


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, min/max, exact quantiles and moments for each column."""
    all_columns_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    values = _unpivot_finite_values(df, columns)
    value = col("value")
    # Rank each distinct value once. Moments need no ordering, so they avoid shuffling the values.
    value_counts = materialize(values.groupBy("column_name", "value").count())
    quantile_aggs = {
        f"p{p:02d}": exact_quantile("value", p / 100) for p in PROFILE_PERCENTILES
    }
    quantiles = (
        with_ranks(value_counts, ["column_name"], "value", "count")
        .groupBy("column_name")
        .agg(*alias_columns(quantile_aggs))
    )
    summary_aggs = {
        "value_count": count(value),
        "zero_count": count_if(value == 0),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean": avg(value),
    }
    moment_aggs = {
        "std_dev": stddev_samp(value),
        "skew": when(F.min(value) < F.max(value), skewness(value)),
    }
    stats = (
        union_all([values, all_columns_df])
        .groupBy("column_name")
        .agg(*alias_columns(summary_aggs | moment_aggs))
    )
    return stats.join(quantiles, "column_name", "left").select(
        "column_name", *summary_aggs, *quantile_aggs, *moment_aggs
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram from each column's minimum to its maximum, including empty bins."""
    values = _unpivot_finite_values(df, columns)
    min_value = col("low")
    range_width = col("width")
    bin_no = col("bin_no")
    ranges = values.groupBy("column_name").agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("width")
    )
    bin_index = zeroifnull(
        floor(try_divide(bins * (col("value") - min_value), range_width))
    )
    # Safe to broadcast: ``ranges`` has one row per column.
    counts = (
        values.join(broadcast(ranges), "column_name")
        .groupBy(
            "column_name",
            "low",
            "width",
            least(bin_index, lit(bins - 1)).cast("int").alias("bin_no"),
        )
        .count()
        .groupBy("column_name", "low", "width")
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
    )
    return counts.withColumn("bin_no", explode(lit(list(range(bins))))).select(
        "column_name",
        "bin_no",
        (min_value + bin_no * range_width / bins).alias("lower_edge"),
        (min_value + (bin_no + 1) * range_width / bins).alias("upper_edge"),
        zeroifnull(try_element_at("counts", bin_no)).alias("value_count"),
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of columns, using rows where both values are present."""
    column_pairs = list(combinations(columns, 2))
    all_pairs_df = create_small_dataframe(
        df.sparkSession, column_pairs, "column_a string, column_b string"
    )
    pair_structs = [
        make_struct(column_a=lit(a), column_b=lit(b), a=col(a), b=col(b))
        for a, b in column_pairs
    ]
    values = df.select(
        *(finite_or_null(col(name)).alias(name) for name in columns)
    ).select(inline(array(*pair_structs)))

    coefficient = try_divide(
        regr_sxy("a", "b"), sqrt(regr_sxx("a", "b")) * sqrt(regr_syy("a", "b"))
    )
    # Rounding errors can give a constant column nonzero variance, or push the coefficient just outside [-1, 1].
    both_present = col("a").isNotNull() & col("b").isNotNull()
    a_varies, b_varies = (
        F.min(when(both_present, col(side))) < F.max(when(both_present, col(side)))
        for side in "ab"
    )
    clamped = when(
        a_varies & b_varies, signum(coefficient) * least(F.abs(coefficient), lit(1.0))
    )
    return (
        union_all([values, all_pairs_df])
        .groupBy("column_a", "column_b")
        .agg(regr_count("a", "b").alias("pair_count"), clamped.alias("correlation"))
    )
