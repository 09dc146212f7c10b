"""Run data quality checks on a table and persist the results and a JSON report."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import current_timestamp, lit

from wardlake.errors import QualityError
from wardlake.operators.checks import (
    CHECK_METRICS,
    Check,
    RowCheck,
    get_failure_examples,
    run_checks,
)
from wardlake.sources.commit_log import Change
from wardlake.sources.lake import Lake, new_run_id

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckReport:
    """Result of a check run: per-check ``outcomes``, ``failed`` check names and the JSON report ``path``."""

    outcomes: DataFrame
    failed: tuple[str, ...]
    path: str

    def enforce(self) -> None:
        """Raise ``QualityError`` if any check failed."""
        if self.failed:
            raise QualityError(
                f"failed checks: {', '.join(self.failed)}; see {self.path}"
            )


def check_table(
    rows: DataFrame,
    checks: Sequence[Check],
    lake: Lake,
    *,
    suite: str,
    source: str,
    run_id: str | None = None,
    examples: int = 0,
) -> CheckReport:
    """Run the checks, append their results to the audit table ``suite``, and write a JSON report.

    If ``examples`` is set, the report includes up to that many failing values per failed check, which
    requires a second pass over the data. These values may contain PHI.
    """
    run_id = run_id or new_run_id()
    audit_table = lake.audit(suite)
    audit_columns = {
        "source": lit(source),
        "run_id": lit(run_id),
        "checked_at": current_timestamp(),
    }
    version = audit_table.append(
        run_checks(rows, checks).withColumns(audit_columns), Change("check", run_id)
    )
    outcomes = audit_table.rows_added_by(version).drop(*audit_columns)
    results = outcomes.collect()

    report = lake.root / "audit" / "reports" / f"{suite}_{run_id}.json"
    if not report.exists():
        failing_values = _collect_failing_values(rows, checks, results, examples)
        metadata = {
            "run_timestamp": f"{version.committed_at:%Y%m%d_%H%M%S}",
            "source": source,
        }
        report.create_json({**metadata, **_summarize_results(results, failing_values)})

    failed = tuple(result.check_name for result in results if not result.success)
    level = logging.WARNING if failed else logging.INFO
    logger.log(
        level,
        "%s: %d of %d checks failed; see %s",
        suite,
        len(failed),
        len(results),
        report.path,
    )
    return CheckReport(outcomes, failed, report.path)


def _collect_failing_values(
    rows: DataFrame, checks: Sequence[Check], results: Sequence[Row], limit: int
) -> dict[str, list[str]]:
    violated = {result.check_name for result in results if result.unexpected_count}
    column_checks = [
        check
        for check in checks
        if check.name in violated and isinstance(check, RowCheck) and check.column
    ]
    failing_values = defaultdict(list)
    if limit and column_checks:
        for example in (
            get_failure_examples(rows, column_checks, limit)
            .orderBy("example_no")
            .collect()
        ):
            failing_values[example.check_name].append(example.bad_value)
    return failing_values


def _summarize_results(
    results: Sequence[Row], failing_values: Mapping[str, list[str]]
) -> dict[str, Any]:
    entries = []
    for result in results:
        detail = {
            name: result[name] for name in CHECK_METRICS if result[name] is not None
        }
        if result.check_name in failing_values:
            detail["partial_unexpected_list"] = failing_values[result.check_name]
        entries.append(
            {"check": result.check_name, "success": result.success, "detail": detail}
        )
    return {
        "row_count": next(
            (
                result.element_count
                for result in results
                if result.element_count is not None
            ),
            None,
        ),
        "checks_passed": sum(result.success for result in results),
        "checks_total": len(results),
        "all_pass": all(result.success for result in results),
        "results": entries,
    }
