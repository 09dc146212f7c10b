"""Change detection for deliveries of full patient records. The highest ``update_id`` takes precedence."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from wardlake.operators.frames import make_struct, union_all

MERGE_OUTCOMES = ("inserted", "updated", "stale", "erased", "blocked")


def get_latest_updates(updates: DataFrame, *by: str) -> DataFrame:
    """Return the row with the highest ``update_id`` for each non-null ``id`` within each ``by`` group."""
    group_keys = ["id", *by]
    payload = struct(*(name for name in updates.columns if name not in group_keys))
    latest = (
        updates.dropna(subset="id")
        .groupBy(*group_keys)
        .agg(max_by(payload, "update_id").alias("newest"))
    )
    return latest.select(*group_keys, "newest.*").select(*updates.columns)


def schedule_erasures(
    requests: DataFrame, delivery_dates: Sequence[date], watermark: date | None = None
) -> DataFrame:
    """Assign each requested ``id`` the first of the ``delivery_dates`` on which its erasure is due.

    A request is due immediately if it has no date, or is dated on or before ``watermark``, the latest
    delivery date already applied to the table.
    """
    is_future_dated = col("requested_on") > (watermark or min(delivery_dates))
    due_on = when(is_future_dated, col("requested_on")).otherwise(min(delivery_dates))
    due_dates = requests.groupBy("id").agg(F.min(due_on).alias("due"))
    erasure_date = array_min(
        F.filter(lit(list(delivery_dates)), lambda day: day >= col("due"))
    )
    return due_dates.select("id", erasure_date.alias("delivered_on")).dropna()


def with_merge_outcomes(
    updates: DataFrame,
    target: DataFrame | None = None,
    erasures: DataFrame | None = None,
) -> DataFrame:
    """Return the merge outcome of each delivery's latest row per patient, and of each erasure that matches one.

    ``effect`` is one of ``MERGE_OUTCOMES``, and ``growth`` is the change in the table's row count. Each row
    is compared with the ``target`` table and all earlier deliveries, so any number of deliveries is
    resolved in one pass over the target keys. A window partition holds at most one update per delivery.
    """
    inputs = [get_latest_updates(updates, "delivered_on").withColumn("leaves", lit(1))]
    if target is not None:
        target_by_id = target.dropna(subset="id").groupBy("id")
        inputs.append(
            target_by_id.agg(
                F.max("update_id").alias("update_id"), count("*").alias("leaves")
            )
        )
    if erasures is not None:
        inputs.append(erasures.withColumn("leaves", lit(0)))

    # Target rows have a null date and sort first; an erasure sorts before an update on the same date.
    window = Window.partitionBy("id").orderBy("delivered_on", "leaves")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    count_after = col("leaves")
    count_before = lag("leaves", default=0).over(window)
    outcome = (
        when(count_after == 0, when(count_before > 0, "erased"))
        .when(F.min(count_after).over(preceding_window) == 0, "blocked")
        .when(count_before == 0, "inserted")
        .when(F.max("update_id").over(preceding_window) >= col("update_id"), "stale")
        .otherwise("updated")
    )
    count_delta = when(outcome == "blocked", 0).otherwise(count_after - count_before)
    classified = union_all(inputs).select(
        *updates.columns, outcome.alias("effect"), count_delta.alias("growth")
    )
    return classified.dropna(subset=["delivered_on", "effect"])


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the differences between two snapshots of a table with a unique ``key``.

    A key found in only one snapshot yields an ``insert`` or ``delete`` row. A key found in both yields an
    ``update`` row for each of the ``columns`` that differs. Values are reported as strings.
    """

    def pack_snapshot(df: DataFrame, alias: str) -> DataFrame:
        values = {column: col(column).cast("string") for column in (key, *columns)}
        return df.select(key, make_struct(**values).alias(alias))

    def build_diff_sql(column_names: Sequence[str]) -> str:
        struct_exprs = (
            f"named_struct('column_name', '{name}', 'old_value', old.`{name}`, 'new_value', new.`{name}`)"
            for name in column_names
        )
        return f"array({', '.join(struct_exprs)})"

    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    candidates = when(change_type == "update", expr(build_diff_sql(columns))).otherwise(
        expr(build_diff_sql([key]))
    )
    return (
        pack_snapshot(old, "old")
        .join(pack_snapshot(new, "new"), key, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(key, change_type.alias("change_type"), inline(candidates))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(key, "column_name", "change_type", "old_value", "new_value")
    )
