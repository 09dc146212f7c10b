"""Declarative data quality checks, evaluated together in a single aggregation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    try_divide,
    when,
)

from wardlake.functions.numbers import percent
from wardlake.operators.frames import aggregate_to_rows, make_struct, top_n_per_group

# Metrics a check can report, with their data types. Metrics that don't apply to a check are null.
BASE_METRICS = {
    "observed": "double",
    "element_count": "bigint",
    "missing_count": "bigint",
    "checked_count": "bigint",
    "unexpected_count": "bigint",
}
# Maps each percentage metric to its (numerator, denominator) base metrics.
PERCENTAGE_METRICS = {
    "missing_percent": ("missing_count", "element_count"),
    "unexpected_percent": ("unexpected_count", "checked_count"),
    "unexpected_percent_total": ("unexpected_count", "element_count"),
}
CHECK_METRICS = (*BASE_METRICS, *PERCENTAGE_METRICS)


class Check(Protocol):
    """A named data quality check on a table."""

    name: str

    def outcome(self, columns: Sequence[str]) -> dict[str, Column]:
        """Return aggregates for ``success`` and applicable ``BASE_METRICS``, given the table's lowercase column names."""


@dataclass(frozen=True)
class RowCheck:
    """Check that rows satisfy ``condition``, a Column or SQL expression. Rows where it is null are skipped.

    ``column`` is the column being validated: its nulls count as missing, and the check fails if it is not
    in the table. If ``share_above`` is set, the check succeeds when the pass rate of checked rows exceeds
    that threshold. If ``needs_rows`` is set, the check fails when no rows are checked.
    """

    name: str
    condition: Column | str
    column: str | None = None
    share_above: float | None = None
    needs_rows: bool = False

    @property
    def holds(self) -> Column:
        """The condition as a Column."""
        return (
            expr(self.condition) if isinstance(self.condition, str) else self.condition
        )

    def outcome(self, columns: Sequence[str]) -> dict[str, Column]:
        if self.column and self.column.lower() not in columns:
            return {"success": lit(False), "element_count": count("*")}
        checked_count = count(self.holds)
        unexpected_count = count_if(~self.holds)
        pass_rate = try_divide(checked_count - unexpected_count, checked_count)
        meets_threshold = (
            unexpected_count == 0
            if self.share_above is None
            else pass_rate > self.share_above
        )
        metrics = {
            "success": when(checked_count == 0, not self.needs_rows).otherwise(
                meets_threshold
            ),
            "observed": pass_rate,
            "element_count": count("*"),
            "checked_count": checked_count,
            "unexpected_count": unexpected_count,
        }
        if self.column:
            metrics["missing_count"] = count("*") - count(self.column)
        return metrics


@dataclass(frozen=True)
class SchemaCheck:
    """Check that the table's lowercase column names satisfy ``test``. Reports the column count as ``observed``."""

    name: str
    test: Callable[[Sequence[str]], bool]

    def outcome(self, columns: Sequence[str]) -> dict[str, Column]:
        return {"success": lit(self.test(columns)), "observed": lit(len(columns))}


@dataclass(frozen=True)
class RowCountCheck:
    """Check that the table has at least ``minimum`` rows."""

    name: str
    minimum: int = 1

    def outcome(self, columns: Sequence[str]) -> dict[str, Column]:
        row_count = count("*")
        return {
            "success": row_count >= self.minimum,
            "observed": row_count,
            "element_count": row_count,
        }


def expect_column_absent(column: str) -> SchemaCheck:
    """Expect ``column`` to be absent from the schema (case-insensitive)."""
    return SchemaCheck(
        f"column '{column}' absent", lambda columns: column.lower() not in columns
    )


def expect_not_null(name: str, column: str) -> RowCheck:
    """Expect ``column`` to contain no nulls. An empty table passes."""
    return RowCheck(name, f"`{column}` IS NOT NULL", column)


def expect_complete(
    name: str, column: str, share_above: float | None = None
) -> RowCheck:
    """Expect a non-empty table with ``column`` non-null in all rows, or in a fraction exceeding ``share_above``."""
    return RowCheck(
        name, f"`{column}` IS NOT NULL", column, share_above, needs_rows=True
    )


def expect_matches(name: str, column: str, pattern: str) -> RowCheck:
    """Expect every non-null value in ``column`` to fully match the regex ``pattern``."""
    escaped_pattern = rf"^(?:{pattern})\z".replace("\\", "\\\\").replace("'", "\\'")
    return RowCheck(name, f"`{column}` RLIKE '{escaped_pattern}'", column)


def run_checks(
    df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check and ``group_by`` group, with ``check_name``, ``success`` and ``CHECK_METRICS``."""
    columns = [name.lower() for name in df.columns]
    null_defaults = dict.fromkeys(("success", *BASE_METRICS), lit(None))
    result_structs = [
        make_struct(
            check_name=lit(check.name), **null_defaults | check.outcome(columns)
        )
        for check in checks
    ]
    return (
        aggregate_to_rows(df, result_structs, group_by)
        .withColumns(
            {
                name: col(name).cast(data_type)
                for name, data_type in BASE_METRICS.items()
            }
        )
        .withColumns(
            {
                name: percent(col(numerator), col(denominator))
                for name, (numerator, denominator) in PERCENTAGE_METRICS.items()
            }
        )
    )


def get_failure_examples(
    df: DataFrame, checks: Sequence[RowCheck], limit: int = 20
) -> DataFrame:
    """Return the most frequent failing values for each check, with its total number of failing rows.

    Every check must have ``column`` set.
    """
    failure_structs = [
        when(
            ~check.holds,
            make_struct(
                check_name=lit(check.name), bad_value=col(check.column).cast("string")
            ),
        )
        for check in checks
    ]
    counts = (
        df.select(inline(array(*failure_structs)))
        .filter(col("check_name").isNotNull())
        .groupBy("check_name", "bad_value")
        .agg(count("*").alias("occurrences"))
    )
    totals = counts.groupBy("check_name").agg(
        F.sum("occurrences").alias("unexpected_count")
    )
    examples = top_n_per_group(
        counts,
        "check_name",
        [desc("occurrences"), asc("bad_value")],
        limit,
        "example_no",
    )
    return examples.join(totals, "check_name").select(
        "check_name", "example_no", "bad_value", "occurrences", "unexpected_count"
    )
