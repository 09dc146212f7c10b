"""Single-pass approximate profiling. Only fixed-size sketches are shuffled, never raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from wardlake.functions.dates import trailing_months_window, utc_month
from wardlake.functions.parsing import read_number, read_time
from wardlake.operators.encounters import normalized_encounter_class
from wardlake.operators.frames import (
    aggregate_to_rows,
    compute_once,
    make_struct,
    get_string_columns,
)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Maximum rank error of an approximate quantile, as a fraction of the group size.
_RANK_ERROR = 0.001


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
    )


def distinct_estimates(rows: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each string column."""
    estimates = [
        make_struct(
            column_name=lit(name),
            row_count=count("*"),
            null_count=count("*") - count(name),
            approx_distinct=hll_sketch_estimate(_distinct_sketch(name)),
        )
        for name in get_string_columns(rows)
    ]
    return aggregate_to_rows(rows, estimates)


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's values with a relative frequency of at least ``min_support``, and none below half that."""
    threshold = 0.75 * min_support
    # Allow for every value that can reach the threshold, plus one because null also takes a top-k slot.
    top_k = math.ceil(1 / threshold) + 1
    sketches = [
        make_struct(
            column_name=lit(name),
            row_count=count("*"),
            top=call_function(
                "approx_top_k", col(name).cast("string"), lit(top_k), lit(50 * top_k)
            ),
        )
        for name in columns
    ]
    return (
        aggregate_to_rows(rows, sketches)
        .select(
            "column_name", inline("top").alias("key_value", "approx_rows"), "row_count"
        )
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= threshold * col("row_count"))
        )
    )


def estimate_cost_quantiles(
    encounters: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate claim cost percentiles for each encounter class."""
    costs = compute_once(encounters, cost=read_number("total_claim_cost")).dropna(
        subset="cost"
    )
    estimates = percentile_approx(
        "cost", [p / 100 for p in percentiles], round(1 / _RANK_ERROR)
    )
    return (
        costs.groupBy(normalized_encounter_class())
        .agg(count("*").alias("value_count"), estimates.alias("costs"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "costs")).alias(
                "pct", "cost"
            ),
        )
        .select("encounterclass", "pct", "value_count", "cost")
    )


def estimate_active_patients(encounters: DataFrame) -> DataFrame:
    """Estimate monthly and trailing twelve-month distinct patient counts per organization."""
    valid_encounters = compute_once(encounters, start=read_time("start")).dropna(
        subset=["organization", "patient", "start"]
    )
    trailing_sketch = hll_union_agg("patients").over(
        trailing_months_window("organization", "start_month", 12)
    )
    return (
        valid_encounters.groupBy(
            "organization", utc_month("start").alias("start_month")
        )
        .agg(
            count("*").alias("encounters"),
            _distinct_sketch("patient").alias("patients"),
        )
        .select(
            "organization",
            "start_month",
            "encounters",
            hll_sketch_estimate("patients").alias("month_patients"),
            hll_sketch_estimate(trailing_sketch).alias("trailing_patients"),
        )
    )
