"""Commands for profiling, validating and querying data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import PurePosixPath

from wardlake.cli.options import Invocation
from wardlake.cli.registry import command
from wardlake.errors import SchemaError
from wardlake.operators.access_log import StorageConfig
from wardlake.operators.catalog import detect_schema_drift
from wardlake.operators.checks import Check
from wardlake.operators.patient_lines import get_first_records
from wardlake.plans import access, profiling, quality
from wardlake.queries.index import QUERIES
from wardlake.rules import AUDITS, SILVER_RULES
from wardlake.sources.catalog import get_catalog_columns
from wardlake.sources.inputs import (
    read_access_log,
    read_numbered_lines,
    read_table_or_parquet,
)


@command("patients lake")
def profile(call: Invocation) -> None:
    """Profile every column of the patient extract to detect personal identifiers."""
    profiling.profile_patients(call.read("patients"), call.lake)


@command("lines lake", "first-rows")
def profile_sample(call: Invocation) -> None:
    """Profile a sample of the first usable records in patient CSV files."""
    sample_df = get_first_records(
        read_numbered_lines(call.spark, call.args.lines), call.args.first_rows
    )
    profiling.profile_table(sample_df, call.lake, "first_rows")


@command("table lake")
def profile_table(call: Invocation) -> None:
    """Profile a stored table: string statistics, top values, numeric distributions and correlations."""
    profiling.profile_table(
        read_table_or_parquet(call.spark, call.args.table),
        call.lake,
        PurePosixPath(call.args.table).stem,
    )


@command("table lake", "examples")
def check_rules(call: Invocation) -> None:
    """Run the silver data quality rules on a table. Fail if any rule fails."""
    _enforce_checks(call, SILVER_RULES, "quality_rules")


@command("table lake", "checks examples")
def audit(call: Invocation) -> None:
    """Audit a table for protected health information and write a report. Fail if any check fails."""
    _enforce_checks(call, AUDITS[call.args.checks], "phi_audit")


@command("logs", "day")
def check_trail(call: Invocation) -> None:
    """Verify that storage access was logged on the given date (default: today in UTC) and show the latest events."""
    logs_df = read_access_log(
        call.spark, call.args.logs, call.args.day or datetime.now(UTC).date()
    )
    access.check_trail(logs_df, StorageConfig.configured(call.spark)).latest.show(
        truncate=False
    )


@command("table catalog-table")
def check_catalog(call: Invocation) -> None:
    """Compare a catalog table's schema with that of the stored files. Fail on schema drift."""
    table_name = call.args.catalog_table
    drift_df = detect_schema_drift(
        get_catalog_columns(call.spark, table_name),
        {table_name: read_table_or_parquet(call.spark, call.args.table)},
    )
    if differences := {
        row.column_name: row.status
        for row in drift_df.filter("status != 'match'").collect()
    }:
        raise SchemaError(f"{table_name} has drifted from its files: {differences}")


@command("name data", "output")
def query(call: Invocation) -> None:
    """Run a predefined query and either write the result or show its first rows."""
    result_df = QUERIES[call.args.name](call.spark, call.args.data)
    if call.args.output:
        result_df.write.parquet(call.args.output)
    else:
        result_df.show(truncate=False)


def _enforce_checks(call: Invocation, checks: Sequence[Check], suite: str) -> None:
    source = call.args.table
    df = read_table_or_parquet(call.spark, source)
    report = quality.check_table(
        df, checks, call.lake, suite=suite, source=source, examples=call.args.examples
    )
    report.outcomes.select("check_name", "success", "unexpected_count").show(
        len(checks), truncate=False
    )
    report.enforce()
