"""Data lake layout: a root directory with one zone per access level."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from wardlake.session import new_scratch_path
from wardlake.sources.commit_log import Change
from wardlake.sources.evolution import align_columns
from wardlake.sources.file_sizes import TARGET_SIZE_PROPERTY
from wardlake.sources.location import Location
from wardlake.sources.plain_table import PlainTable
from wardlake.sources.table import Table

# Zones with identifiable data. Their tables are owner-only on storage that supports permissions.
PRIVATE_ZONES = ("restricted", "quarantine")

# Tables stored as plain Parquet directories because external tools read them by path.
PLAIN_TABLES = (
    "gold/readmission_summary",
    "gold/consented_readmissions",
    "gold/readmission_subtotals",
    "restricted/encounters",
)

# Column that records why a row was quarantined.
QUARANTINE_REASON_COLUMN = "quarantine_reason"

TARGET_FILE_BYTES = 134_217_728

# Table properties for published silver tables.
SILVER_PROPERTIES = {
    "format-version": "2",
    TARGET_SIZE_PROPERTY: str(TARGET_FILE_BYTES),
}


def new_run_id() -> str:
    """Generate a unique, time-sortable run id. Passing an earlier run's id to a job resumes that run."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


class Lake:
    """Provides access to the tables under ``root``. Storage permissions should be granted per zone."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._tables: dict[tuple[str, str], Table | PlainTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def table(self, zone: str, name: str) -> Table | PlainTable:
        """Return a handle to a table, which need not exist yet. It is versioned unless listed in ``PLAIN_TABLES``."""
        table_class = PlainTable if f"{zone}/{name}" in PLAIN_TABLES else Table
        table = table_class(
            self.spark, (self.root / zone / name).path, private=zone in PRIVATE_ZONES
        )
        return self._tables.setdefault((zone, name), table)

    def restricted(self, name: str) -> Table | PlainTable:
        """Return a table in the restricted zone: identifiable typed sources, crosswalks and reports with raw values."""
        return self.table("restricted", name)

    def quarantine(self, name: str) -> Table:
        """Return a table in the quarantine zone: rejected input, as sensitive as the restricted zone."""
        return self.table("quarantine", name)

    def silver(self, name: str) -> Table:
        """Return a table in the silver zone: de-identified records."""
        return self.table("silver", name)

    def gold(self, name: str) -> Table | PlainTable:
        """Return a table in the gold zone: aggregates for reporting."""
        return self.table("gold", name)

    def audit(self, name: str) -> Table:
        """Return a table in the audit zone: check results, catalog entries and the access audit trail."""
        return self.table("audit", name)

    def set_aside(
        self, name: str, rejected_df: DataFrame, reason: Column | str, run_id: str
    ) -> int:
        """Append rows to a quarantine table with a reason and timestamp, and return the row count.

        Idempotent per run. Malformed input has no fixed schema, so the table evolves to include any new columns.
        """
        table = self.quarantine(name)
        audit_columns = {
            QUARANTINE_REASON_COLUMN: lit(reason),
            "quarantine_ts": current_timestamp(),
            "run_id": lit(run_id),
        }
        # Rejected rows are sparse across the input, so rebalance to avoid writing a small file per split.
        quarantine_df = align_columns(
            table, rejected_df.withColumns(audit_columns)
        ).hint("rebalance")
        return table.append(quarantine_df, Change("quarantine", run_id)).written_rows
