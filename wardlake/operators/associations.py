"""Measure the association between a categorical column and another column, on a scale from 0 to 1.

A strongly associated column can leak a suppressed one, as city does for ZIP code. Rows are pre-aggregated
by category combination, so only the aggregates are expanded into column pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, permutations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    inline,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from wardlake.functions.parsing import finite_or_null
from wardlake.operators.frames import (
    aggregate_to_rows,
    create_small_dataframe,
    make_struct,
)

# Strengths below this threshold are floating-point noise and are reported as zero.
_NOISE_TOLERANCE = 1e-7
_PAIR_KEY = ["given_column", "target_column"]


def compute_associations(
    df: DataFrame, categorical_columns: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Return one row per categorical column and categorical or numeric target. Constant targets have null strength."""
    pairs = [(*pair, "uncertainty") for pair in permutations(categorical_columns, 2)]
    pairs += [
        (*pair, "correlation_ratio")
        for pair in product(categorical_columns, numeric_columns)
    ]
    pairs_df = create_small_dataframe(
        df.sparkSession,
        pairs,
        "given_column string, target_column string, measure string",
    )
    associations = _uncertainty_coefficient(df, categorical_columns).unionByName(
        _correlation_ratio(df, categorical_columns, numeric_columns)
    )
    strength = col("strength")
    return pairs_df.join(associations, _PAIR_KEY, "left").select(
        *_PAIR_KEY,
        "measure",
        zeroifnull("row_count").alias("row_count"),
        when(strength < _NOISE_TOLERANCE, 0.0)
        .when(strength > 1, 1.0)
        .otherwise(strength)
        .alias("strength"),
    )


def _uncertainty_coefficient(
    df: DataFrame, categorical_columns: Sequence[str]
) -> DataFrame:
    """Compute Theil's U: mutual information divided by target entropy. Self-pairs supply the marginal entropies."""
    stack_args = ", ".join(
        f"'{a}', '{b}', `{a}`, `{b}`"
        for a, b in combinations_with_replacement(categorical_columns, 2)
    )
    pair_count = len(categorical_columns) * (len(categorical_columns) + 1) // 2
    count, row_count = col("count"), F.sum("count")
    entropy = when(
        F.count("*") > 1, log(row_count) - F.sum(count * log(count)) / row_count
    ).otherwise(0.0)
    joint_entropy_df = (
        df.groupBy(*categorical_columns)
        .count()
        .selectExpr(
            "count", f"stack({pair_count}, {stack_args}) AS (a, b, value_a, value_b)"
        )
        .groupBy("a", "b", "value_a", "value_b")
        .agg(row_count.alias("count"))
        .groupBy("a", "b")
        .agg(row_count.alias("row_count"), entropy.alias("entropy"))
    )
    ordered_pairs = array(
        *(
            make_struct(given_column=col(x), target_column=col(y))
            for x, y in ("ab", "ba")
        )
    )
    marginal_entropy = F.max(
        when(col("given_column") == col("target_column"), col("entropy"))
    )
    given_entropy, target_entropy = (
        marginal_entropy.over(Window.partitionBy(key)) for key in _PAIR_KEY
    )
    return joint_entropy_df.select(
        inline(array_distinct(ordered_pairs)), "row_count", "entropy"
    ).select(
        *_PAIR_KEY,
        "row_count",
        try_divide(
            given_entropy + target_entropy - col("entropy"), target_entropy
        ).alias("strength"),
    )


def _correlation_ratio(
    df: DataFrame, categorical_columns: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Compute the correlation ratio (eta): sqrt(between-group sum of squares / total sum of squares)."""
    finite_df = df.select(
        *categorical_columns,
        *(finite_or_null(col(name)).alias(name) for name in numeric_columns),
    )
    overall_stats = aggregate_to_rows(
        finite_df,
        [
            make_struct(
                target_column=lit(name), mean=avg(name), variance=_variance(name)
            )
            for name in numeric_columns
        ],
    )
    group_aggs = [
        make_struct(target_column=lit(name), size=F.count(name), total=F.sum(name))
        for name in numeric_columns
    ]
    group_stats = (
        aggregate_to_rows(finite_df, group_aggs, by=categorical_columns)
        .filter(col("size") > 0)
        .unpivot(
            ["target_column", "size", "total"],
            list(categorical_columns),
            "given_column",
            "category",
        )
        .groupBy(*_PAIR_KEY, "category")
        .agg(
            F.sum("size").alias("size"),
            (F.sum("total") / F.sum("size")).alias("group_mean"),
        )
    )
    ss_between = F.sum(col("size") * (col("group_mean") - col("mean")) ** 2)
    # The overall statistics are safe to broadcast: there is only one row per numeric column.
    return (
        group_stats.join(broadcast(overall_stats), "target_column")
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum("size").alias("row_count"),
            sqrt(try_divide(ss_between, F.sum("size") * F.max("variance"))).alias(
                "strength"
            ),
        )
    )


def _variance(column: str) -> Column:
    """Return the population variance, or null for a constant column, where rounding could make it nonzero."""
    return when(F.min(column) < F.max(column), var_pop(column))
