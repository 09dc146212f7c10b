"""Streaming jobs over the audit log.

A redelivered record has the same event time as the original. Each job therefore keeps a journal of processed
records, partitioned by day, and deduplicates each batch by digest against only the days it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    zeroifnull,
)

from wardlake.functions.dates import SECONDS_PER_DAY, utc_day, utc_hour
from wardlake.functions.parsing import read_time
from wardlake.functions.text import null_to_empty
from wardlake.operators.access_log import (
    ACCESS_DENIED,
    StorageConfig,
    get_storage_records,
    with_dedup_digest,
)
from wardlake.operators.frames import compute_once, union_all
from wardlake.operators.intervals import merge_intervals
from wardlake.session import materialize_with_metrics
from wardlake.sources.lake import Lake
from wardlake.sources.table import DELETED, Table
from wardlake.streaming.job import Batch, Rollup, StreamJob
from wardlake.streaming.journal import PERIOD_COLUMN, Journal

# Inactivity timeout: a longer gap between two accesses ends the session.
SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def _parse_events(files: DataFrame, *fields: str) -> DataFrame:
    records = with_dedup_digest(
        get_storage_records(files, StorageConfig.configured(files.sparkSession)),
        ["time", *fields],
    )
    return (
        compute_once(records, time=read_time("time"))
        .dropna(subset="time")
        .withColumn(PERIOD_COLUMN, utc_day("time"))
    )


def _deduplicate_batch(batch: Batch, journal: Journal) -> tuple[Batch, list[int]]:
    """Append unseen records to ``journal`` and return them as a batch, along with the days the input covers.

    Duplicates within the batch are combined map-side, before any shuffle.
    """
    days = batch.rows.agg(collect_set(PERIOD_COLUMN)).first()[0]
    new_events = batch.rows.distinct().join(
        journal.read(days).select("digest"), "digest", "left_anti"
    )
    return Batch(*journal.append(new_events, batch.change), batch.key), days


def hourly_counts(files: DataFrame, lake: Lake) -> StreamJob:
    """Build a job that counts storage events by hour, bucket and type. Late records count in their event hour."""
    keys = ["hour_start", "bucket", "event"]
    events = _parse_events(files, "bucket", "event", "error_code", "bytes_out")
    journal = Journal(lake.audit("hourly_access_events"), events.schema)
    table = lake.audit("hourly_access").create_if_missing(
        "hour_start timestamp, bucket string, event string, requests bigint, denied bigint, bytes_out bigint"
    )

    def process_batch(raw_batch: Batch) -> None:
        batch, days = _deduplicate_batch(raw_batch, journal)
        start, end = (
            timestamp_seconds(lit(day * SECONDS_PER_DAY))
            for day in (min(days), max(days) + 1)
        )
        existing_df = table.read(
            only=lambda df: df.filter(col("hour_start").between(start, end))
        )
        increments_df = batch.rows.select(
            utc_hour("time").alias("hour_start"),
            *(null_to_empty(name).alias(name) for name in ("bucket", "event")),
            lit(1).alias("requests"),
            col("error_code").eqNullSafe(ACCESS_DENIED).cast("int").alias("denied"),
            zeroifnull("bytes_out").alias("bytes_out"),
            lit(True).alias("changed"),
        )
        sums = (F.sum(name).alias(name) for name in ("requests", "denied", "bytes_out"))
        hourly_df = (
            union_all([existing_df, increments_df])
            .groupBy(*keys)
            .agg(*sums, F.max("changed").alias("changed"))
        )
        table.merge(hourly_df.filter("changed").drop("changed"), keys, batch.change)

    return StreamJob(
        "hourly_counts", lake, events, process_batch, table, [journal.table, table]
    )


def working_sessions(files: DataFrame, lake: Lake) -> StreamJob:
    """Build a job that sessionizes each principal's storage accesses. A late record may merge two sessions.

    Spark's session windows would emit a session only after the watermark passes, and drop later records.
    Instead, each batch is merged with the stored sessions it could affect, and the result replaces them.
    """
    events = _parse_events(files, "principal").dropna(subset="principal")
    journal = Journal(lake.audit("access_session_events"), events.schema)
    sessions = lake.audit("access_sessions").create_if_missing(
        f"principal string, session_start timestamp, session_end timestamp, requests bigint, {PERIOD_COLUMN} int",
        partition_by=[PERIOD_COLUMN],
    )

    def process_batch(raw_batch: Batch) -> None:
        batch, _ = _deduplicate_batch(raw_batch, journal)
        if not batch.size:
            return
        open_df = _filter_open_sessions(sessions, batch.rows)
        intervals = batch.rows.selectExpr(
            "principal", "time AS start", "time AS stop", "1L AS members"
        ).union(open_df)
        merged_df = merge_intervals(
            intervals, "principal", unix_micros, SESSION_GAP_MICROS
        ).drop("run_no")
        changes = union_all(
            [merged_df.toDF(*open_df.columns), open_df.withColumn(DELETED, lit(True))]
        )
        partitioned_df = changes.withColumn(PERIOD_COLUMN, utc_day("session_end")).hint(
            "rebalance", PERIOD_COLUMN
        )
        sessions.merge(
            partitioned_df, ["principal", "session_start", PERIOD_COLUMN], batch.change
        )

    result = Rollup(sessions, lambda df: df.drop(PERIOD_COLUMN))
    return StreamJob(
        "working_sessions",
        lake,
        events,
        process_batch,
        result,
        [journal.table, sessions],
    )


def _filter_open_sessions(sessions: Table, events: DataFrame) -> DataFrame:
    """Return the sessions that had not timed out as of their principal's earliest event in ``events``."""
    cutoffs = events.groupBy("principal").agg(
        (unix_micros(F.min("time")) - SESSION_GAP_MICROS).alias("reach")
    )
    cutoffs, metrics = materialize_with_metrics(cutoffs, furthest=F.min("reach"))
    # The earliest cutoff enables partition pruning. With at most 48 sessions a day, no principal can skew the join.
    first_day = utc_day(timestamp_micros(lit(metrics["furthest"])))
    recent_df = sessions.read(
        only=lambda df: df.filter(col(PERIOD_COLUMN) >= first_day)
    ).drop(PERIOD_COLUMN)
    return (
        recent_df.join(cutoffs, "principal")
        .filter(unix_micros("session_end") >= col("reach"))
        .drop("reach")
    )
