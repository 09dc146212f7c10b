"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in a single task's memory. This module
ranks the values in parallel instead, so a quantile becomes an ordinary aggregate over the ranked rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from wardlake.operators.skew import HotKeys
from wardlake.operators.timeline import Reach, total, with_running_aggregates


def with_ranks(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    count_column: str | None = None,
) -> DataFrame:
    """Rank ``value_column`` within each group, adding the columns that :func:`exact_quantile` requires.

    For pre-aggregated input, ``count_column`` holds the number of occurrences each row represents.
    """
    weight = col(value_column).isNotNull().cast("bigint") * (
        col(count_column) if count_column else 1
    )
    rank_aggs = {
        "_rank": total(weight, Reach.THROUGH),
        "_ranked": total(weight, Reach.ALL),
    }
    return with_running_aggregates(
        df, HotKeys.find(df, group_columns), col(value_column), rank_aggs
    )


def exact_quantile(value_column: str, quantile: float) -> Column:
    """Return an aggregate for the linearly interpolated value at position ``quantile * (n - 1)``, ignoring nulls."""
    position = quantile * (col("_ranked") - 1)
    lower, upper = (
        F.min(when(col("_rank") > round_fn(position), col(value_column))).cast("double")
        for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * F.max(position - floor(position))
