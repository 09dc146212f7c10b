"""Ordered window functions that stay parallel under key skew.

A plain window sorts all rows of a key in one task. Here hot keys are range-partitioned into slices at
sampled boundaries, each slice is windowed independently, and the contribution of earlier slices (the
carry) is joined in from a small table with one row per slice. Rows exactly on a boundary form their
own slice and need only the carry, so even a large number of ties is distributed. The rows are shuffled
once, and without hot keys this falls back to a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.operators.frames import compute_once
from wardlake.operators.skew import HotKeys, salt
from wardlake.session import materialize

_POSITION = "_position"
_SLICE = "_slice"
_LANE = "_lane"
_SAMPLES_PER_SLICE = 20
_MAX_COPIES_PER_BLOCK = 65_536


class Reach(Enum):
    """Which rows of the same key an aggregate includes. Each value is the frame's upper bound."""

    BEFORE = -1
    THROUGH = Window.currentRow
    ALL = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate of ``value``, with a ``combine`` function that merges two partial results."""

    value: Column
    reach: Reach
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def largest(value: Column, reach: Reach) -> RunningAggregate:
    """Define a maximum over the window frame; null if the frame has no non-null values."""
    return RunningAggregate(value, reach, F.max, greatest)


def smallest(value: Column, reach: Reach) -> RunningAggregate:
    """Define a minimum over the window frame; null if the frame has no non-null values."""
    return RunningAggregate(value, reach, F.min, least)


def total(value: Column, reach: Reach) -> RunningAggregate:
    """Define a sum over the window frame; null if the frame has no non-null values."""
    return RunningAggregate(
        value, reach, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def with_running_aggregates(
    df: DataFrame,
    hot: HotKeys,
    position: Column,
    measures: Mapping[str, RunningAggregate],
    from_storage: bool = False,
) -> DataFrame:
    """Add running aggregates, partitioned by the key columns of ``hot`` and ordered by ``position``.

    ``Reach.BEFORE`` includes strictly smaller positions and requires them to be non-null integers.
    ``Reach.THROUGH`` also includes equal positions. To aggregate following rows, negate the position.
    ``from_storage`` applies to ``df`` as described in :func:`wardlake.operators.skew.salt`.
    """
    positioned_df = df.withColumn(_POSITION, position)
    if not hot.sizes:
        key_window = Window.partitionBy(*hot.columns).orderBy(_POSITION)
        running_exprs = [
            _aggregate_over_window(measure, key_window).alias(name)
            for name, measure in measures.items()
        ]
        return positioned_df.select(*df.columns, *running_exprs)

    sliced_df = _assign_slices(positioned_df, hot)
    slice_window = Window.partitionBy(*hot.columns, _SLICE, _LANE).orderBy(_POSITION)
    boundary_salt = when(
        _is_boundary_slice(),
        salt(df, hot.pieces(max(hot.sizes.values())), from_storage),
    ).otherwise(0)
    partial_df = sliced_df.withColumn(_LANE, boundary_salt).withColumns(
        {
            name: _aggregate_over_window(measure, slice_window)
            for name, measure in measures.items()
        }
    )

    carry_window = Window.partitionBy(*hot.columns).orderBy(_SLICE)
    slice_summaries = (
        sliced_df.filter(hot.is_hot)
        .groupBy(*hot.columns, _SLICE)
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumns(
            {
                name: _aggregate_across_slices(measure, col(name), carry_window)
                for name, measure in measures.items()
            }
        )
    )
    combined_exprs = []
    for name, measure in measures.items():
        carry = col("_carry")[name]
        use_carry_only = (
            hot.is_hot if measure.reach is Reach.ALL else _is_boundary_slice()
        )
        combined_exprs.append(
            when(use_carry_only, carry)
            .otherwise(measure.combine(col(name), carry))
            .alias(name)
        )
    return _join_slice_summaries(partial_df, slice_summaries, hot).select(
        *df.columns, *combined_exprs
    )


def with_lag(
    df: DataFrame, hot: HotKeys, order_by: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Return the key and ``order_by`` columns, plus the ``value`` of the key's previous row as ``output_column``.

    ``value`` must be one of the ``order_by`` columns. Rows are sorted ascending with nulls first. Among
    duplicate rows, one gets the value of the preceding distinct row and the rest get their own value.
    """
    columns = [*hot.columns, *order_by]
    if not hot.sizes:
        key_window = Window.partitionBy(*hot.columns).orderBy(*order_by)
        return df.select(*columns, lag(value).over(key_window).alias(output_column))

    sliced_df = _assign_slices(
        df.select(*columns, struct(*order_by).alias(_POSITION)), hot
    )
    slice_summaries = (
        sliced_df.filter(hot.is_hot)
        .groupBy(*hot.columns, _SLICE)
        .agg(F.max(_POSITION).alias("last"), count("*").alias("size"))
        .withColumn(
            "before",
            lag(col("last")[value]).over(
                Window.partitionBy(*hot.columns).orderBy(_SLICE)
            ),
        )
    )
    slice_summaries = materialize(slice_summaries)

    slice_window = Window.partitionBy(*hot.columns, _SLICE).orderBy(*order_by)
    partial_df = sliced_df.filter(~_is_boundary_slice()).withColumns(
        {
            output_column: lag(value).over(slice_window),
            "_opens_slice": lag(_SLICE).over(slice_window).isNull(),
        }
    )
    interior_df = _join_slice_summaries(
        partial_df, slice_summaries.drop("last"), hot
    ).select(
        *columns,
        when(col("_opens_slice"), col("_carry.before"))
        .otherwise(col(output_column))
        .alias(output_column),
    )
    # Rows in a boundary slice are identical, so they can be regenerated from their count.
    boundary_df = _replicate_rows(
        slice_summaries.filter(_is_boundary_slice()), col("size"), hot
    ).select(
        *hot.columns,
        "last.*",
        when(col("copy_no") == 0, col("before"))
        .otherwise(col("last")[value])
        .alias(output_column),
    )
    return interior_df.unionByName(boundary_df)


def _aggregate_over_window(measure: RunningAggregate, window: WindowSpec) -> Column:
    frame = window.rangeBetween(Window.unboundedPreceding, measure.reach.value)
    return measure.aggregate(measure.value).over(frame)


def _aggregate_across_slices(
    measure: RunningAggregate, slice_result: Column, carry_window: WindowSpec
) -> Column:
    """Compute a slice's carry: the aggregate of the slices that lie entirely within its rows' window frames."""

    def aggregate_up_to(reach: Reach) -> Column:
        frame = carry_window.rowsBetween(Window.unboundedPreceding, reach.value)
        return measure.aggregate(slice_result).over(frame)

    if measure.reach is Reach.THROUGH:
        return when(_is_boundary_slice(), aggregate_up_to(Reach.THROUGH)).otherwise(
            aggregate_up_to(Reach.BEFORE)
        )
    return aggregate_up_to(measure.reach)


def _is_boundary_slice() -> Column:
    return col(_SLICE).bitwiseAND(1) == 1


def _assign_slices(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Assign ordered slice ids to hot key rows: even between boundaries, odd on a boundary. Other keys get 0."""
    sort_key = col("_point")
    boundary_index = col("_below")
    df = df.withColumn(
        "_point", when(hot.is_hot, struct(xxhash64(*hot.columns), _POSITION))
    )
    hot_row_count = sum(hot.sizes.values())
    num_splits = hot.pieces(hot_row_count)
    # Leave headroom: the sizes are estimates and may come from a DataFrame with fewer rows than this one.
    max_boundaries = 4 * num_splits

    # Materialize so that every later pass over the rows uses the same boundaries.
    boundaries = materialize(
        df.filter(hot.is_hot)
        .sample(min(1.0, num_splits * _SAMPLES_PER_SLICE / hot_row_count), seed=0)
        .limit(max_boundaries * _SAMPLES_PER_SLICE)
        .agg(sort_array(collect_list(sort_key)).alias("drawn"))
        .select(
            F.filter(
                "drawn",
                lambda _, index: index % _SAMPLES_PER_SLICE == _SAMPLES_PER_SLICE // 2,
            )
        )
    ).scalar()

    # Binary search for the number of boundaries below each hot row.
    df = df.withColumn("_below", when(sort_key.isNotNull(), 0))
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        is_past_boundary = (
            get(boundaries, boundary_index.bitwiseOR(step - 1)) < sort_key
        )
        df = df.withColumn(
            "_below",
            when(is_past_boundary, boundary_index.bitwiseOR(step)).otherwise(
                boundary_index
            ),
        )
    on_boundary = when(get(boundaries, boundary_index) == sort_key, 1).otherwise(0)
    # As an ordinary column, the whole search would be inlined into any filter on it, tripling in size per step.
    return compute_once(
        df, **{_SLICE: zeroifnull(2 * boundary_index + on_boundary)}
    ).drop("_point", "_below")


def _join_slice_summaries(
    df: DataFrame, slice_summaries: DataFrame, hot: HotKeys
) -> DataFrame:
    """Attach each slice's summary as the struct ``_carry``.

    The broadcast is bounded: one row per hot key plus two per boundary, under 34,000 rows in total.
    """
    join_key = struct(*hot.columns, _SLICE)
    lookup = slice_summaries.select(
        join_key.alias("_address"), struct("*").alias("_carry")
    )
    return df.join(broadcast(lookup), join_key == col("_address"), "left")


def _replicate_rows(df: DataFrame, num_copies: Column, hot: HotKeys) -> DataFrame:
    """Replicate each row with a zero-based ``copy_no``, in blocks that are distributed across tasks."""
    block_size = min(hot.task_rows, _MAX_COPIES_PER_BLOCK)
    blocks = df.withColumn(
        "_first", explode(sequence(lit(0), num_copies - 1, lit(block_size)))
    )
    repartitioned_blocks = blocks.repartition(
        hot.pieces(sum(hot.sizes.values())), _SLICE, "_first"
    )
    last_copy_no = least(col("_first") + block_size, num_copies) - 1
    return repartitioned_blocks.withColumn(
        "copy_no", explode(sequence("_first", last_copy_no))
    )
