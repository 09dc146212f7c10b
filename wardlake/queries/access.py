"""Queries over the storage audit trail."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.operators.access_log import StorageConfig
from wardlake.operators.access_reports import (
    summarize_activity_by_principal,
    trace_copy_lineage,
    summarize_denied_actions,
    find_direct_access,
    compute_trail_coverage,
)
from wardlake.plans.access import check_trail, load_storage_events
from wardlake.sources.inputs import load
from wardlake.sources.lake import Lake


def access_trail_check(
    spark: SparkSession, data_dir: str, day: date = date(2026, 3, 30)
) -> DataFrame:
    """Return the ten latest storage events in one day's log files, to verify that access is being logged.

    Only that day's directory is included. Events are sorted lexicographically and numbered oldest first. Each
    row includes the day's log file and storage event counts. A day without events yields no rows and a warning.
    """
    day_filter = col("file_path").startswith(f"trail-logs/{day:%Y/%m/%d}/")
    status = check_trail(
        load(spark, data_dir, "access_log_files").filter(day_filter),
        StorageConfig.configured(spark),
    )
    totals = {"log_files": status.log_files, "storage_events": status.storage_events}
    return status.latest.withColumns(
        {name: lit(total).cast("bigint") for name, total in totals.items()}
    )


def flatten_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested log files into a table of all storage events that can be queried with SQL.

    Returns one row per record, including redeliveries, keyed by file and position within the file. The table
    is partitioned by delivery date, and unreadable files are recorded in a separate table.
    """
    lake = Lake.scratch(spark)
    load_storage_events(
        load(spark, data_dir, "access_log_files"), lake, StorageConfig.configured(spark)
    )
    return lake.audit("storage_events").read()


def access_trail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the audit trail was active, corrupt or late on each day, since a gap may hide an access.

    Counts files, unreadable files, records, storage events, and late-arriving events (those that occurred
    before their delivery date). Days without any files have zero counts.
    """
    return compute_trail_coverage(
        load(spark, data_dir, "access_log_files"), StorageConfig.configured(spark)
    )


def access_by_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each principal's activity per lake zone for periodic access reviews.

    Returns one row per principal, zone and event type, with counts of requests, failures, distinct objects
    and bytes, plus the first and last event time. Redelivered records are deduplicated.
    """
    return summarize_activity_by_principal(
        load(spark, data_dir, "access_log_files"), StorageConfig.configured(spark)
    )


def direct_access_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake files accessed directly by analysts, who are only authorized to use their view.

    Returns one row per analyst and object with a successful request. ``holds_phi`` flags raw and
    quarantined objects, where direct access may be a reportable breach.
    """
    return find_direct_access(
        load(spark, data_dir, "access_log_files"), StorageConfig.configured(spark)
    )


def access_denied_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize denied actions per principal, which indicate missing permissions or probing.

    Covers all services. ``resolved_at`` is the first success of the same action after its last denial, or
    null if it has not succeeded since.
    """
    return summarize_denied_actions(load(spark, data_dir, "access_log_files"))


def phi_copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every object that may hold a copy of raw or quarantined data and is therefore in scope for erasure.

    Follows successful copies transitively, regardless of their timestamps. ``hops`` is the length of the
    shortest path and ``origin`` is that path's source object.
    """
    return trace_copy_lineage(
        load(spark, data_dir, "access_log_files"), StorageConfig.configured(spark)
    )
