"""Maintenance jobs for versioned tables: migrating plain tables and expiring old versions."""

from __future__ import annotations

import logging
import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from wardlake.errors import VerificationError
from wardlake.session import run_concurrently
from wardlake.sources.commit_log import Change, Version
from wardlake.sources.lake import SILVER_PROPERTIES, TARGET_FILE_BYTES
from wardlake.sources.location import Location
from wardlake.sources.plain_table import PlainTable
from wardlake.sources.table import Table

logger = logging.getLogger(__name__)


def migrate_table(source: str, table: Table) -> Version:
    """Idempotently copy the plain Parquet table at ``source`` into a versioned table.

    Spark reads large files in splits of the target size, and small files are coalesced without a shuffle.
    The copy becomes visible to readers only after its schema and rows are verified against the source.
    """
    spark = table.spark
    source_df = spark.read.option("mergeSchema", "true").parquet(source)
    file_count = max(1, math.ceil(Location(spark, source).size() / TARGET_FILE_BYTES))

    def verify_copy(written_df: DataFrame, _: int) -> None:
        expected, actual = run_concurrently(
            spark, lambda: _checksum(source_df), lambda: _checksum(written_df)
        )
        if written_df.dtypes != source_df.dtypes or actual != expected:
            raise VerificationError(f"the copy of {source} differs from it")

    change = Change("migrate", f"migrate:{source}")
    return table.replace(
        source_df.coalesce(file_count),
        change,
        properties=SILVER_PROPERTIES,
        verify=verify_copy,
    )


def _checksum(df: DataFrame) -> Row:
    """Return the row count and sum of row hashes. Each column is hashed first so null positions affect the result."""
    row_hash = xxhash64(*(xxhash64(df[name]) for name in df.columns))
    return df.agg(count("*"), F.sum(row_hash.cast("decimal(20, 0)"))).first()


def expire_superseded(table: Table | PlainTable, retention: timedelta) -> list[str]:
    """Expire the versions that were superseded at least ``retention`` ago."""
    if isinstance(table, PlainTable):
        return table.release(retention)
    cutoff = datetime.now(UTC) - retention
    return _expire_versions(
        table,
        max((v.number for v in table.history() if v.committed_at <= cutoff), default=1),
    )


def expire_by_business_date(table: Table, retention: timedelta) -> list[str]:
    """Expire the versions whose effective date is more than ``retention`` before the latest version's."""
    history = table.history()
    retained_versions = (
        v.number
        for v in history
        if history[-1].effective_on - v.effective_on <= retention
    )
    return _expire_versions(table, min(retained_versions, default=1))


def _expire_versions(table: Table, min_version: int) -> list[str]:
    """Expire versions before ``min_version``. Return other runs' released folders, which this run must not delete."""
    released_folders = table.expire_before(min_version) if table.current() else []
    for folder in released_folders:
        logger.warning(
            "no version needs this folder any more; have it removed: %s", folder
        )
    return released_folders
