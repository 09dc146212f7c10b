"""Reports on data lake access and audit log completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from wardlake.functions.dates import utc_date
from wardlake.functions.parsing import read_time
from wardlake.functions.text import null_to_empty
from wardlake.operators.access_log import (
    ACCESS_DENIED,
    StorageConfig,
    parse_log_files,
    log_files,
    parse_log_records,
    storage_events,
    get_storage_records,
    deduplicate_records,
)
from wardlake.operators.frames import compute_once
from wardlake.operators.graph import find_nearest_origins
from wardlake.operators.skew import HotKeys, salted_join
from wardlake.session import materialize_with_metrics


def get_latest_storage_events(
    files: DataFrame, storage: StorageConfig, limit: int = 10
) -> DataFrame:
    """Return the latest ``limit`` storage events in chronological order, numbered from 1."""
    sort_columns = ["time", "event", "bucket", "principal"]
    latest_df = (
        storage_events(files, storage)
        .orderBy(*(desc(name) for name in sort_columns))
        .limit(limit)
    )
    sorted_df = latest_df.agg(
        sort_array(collect_list(struct(*sort_columns))).alias("events")
    )
    return sorted_df.select(posexplode("events").alias("at", "event")).selectExpr(
        "at + 1 AS row_no", "event.*"
    )


def compute_daily_totals(files: DataFrame, storage: StorageConfig) -> DataFrame:
    """Count files and records for each ``log_date`` on which a file was delivered."""
    late_events = F.filter(
        "storage",
        lambda record: utc_date(read_time(record["eventTime"])) < col("log_date"),
    )
    return (
        parse_log_files(files)
        .withColumn(
            "storage",
            F.filter("records", lambda record: record["eventSource"] == storage.source),
        )
        .groupBy("log_date")
        .agg(
            count("*").alias("log_files"),
            count_if(col("records").isNull()).alias("invalid_files"),
            zeroifnull(F.sum(array_size("records"))).alias("records"),
            zeroifnull(F.sum(array_size("storage"))).alias("storage_events"),
            zeroifnull(F.sum(array_size(late_events))).alias("late_events"),
        )
    )


def compute_trail_coverage(files: DataFrame, storage: StorageConfig) -> DataFrame:
    """Return :func:`compute_daily_totals` with gaps between the first and last log dates zero-filled."""
    daily_totals = compute_daily_totals(files, storage)
    date_range_df = log_files(files).agg(
        sequence(F.min("log_date"), F.max("log_date")).alias("days")
    )
    calendar_df = date_range_df.select(explode("days").alias("log_date"))
    return (
        calendar_df.join(daily_totals, "log_date", "left")
        .fillna(0)
        .withColumn("trail_active", col("storage_events") > 0)
    )


def summarize_activity_by_principal(
    files: DataFrame, storage: StorageConfig
) -> DataFrame:
    """Aggregate requests, failures, distinct objects and bytes by principal, lake zone and event type."""
    records = deduplicate_records(
        get_storage_records(files, storage).filter(col("bucket") == storage.bucket),
        ["principal", "object_key", "event", "error_code", "bytes_out", "time"],
    )
    zone = when(col("object_key").contains("/"), substring_index("object_key", "/", 1))
    return (
        records.withColumn("time", read_time("time"))
        .groupBy(
            null_to_empty("principal").alias("principal"),
            null_to_empty(zone).alias("lake_zone"),
            "event",
        )
        .agg(
            count("*").alias("requests"),
            count("error_code").alias("failed_requests"),
            count_distinct("object_key").alias("distinct_objects"),
            zeroifnull(F.sum("bytes_out")).alias("bytes_out"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def find_direct_access(files: DataFrame, storage: StorageConfig) -> DataFrame:
    """Find lake objects that analysts successfully accessed directly, bypassing their view."""
    lake_records = get_storage_records(files, storage).filter(
        col("bucket") == storage.bucket
    )
    violations = lake_records.filter(
        col("principal").contains(storage.analyst_marker) & col("error_code").isNull()
    )
    return (
        deduplicate_records(violations, ["principal", "object_key", "event", "time"])
        .withColumn("object_key", null_to_empty("object_key"))
        .groupBy("principal", "object_key")
        .agg(
            count("*").alias("violations"),
            count_if(col("event") == "GetObject").alias("downloads"),
            storage.is_phi_key(col("object_key")).alias("holds_phi"),
            F.max(read_time("time")).alias("last_time"),
        )
    )


def summarize_denied_actions(files: DataFrame) -> DataFrame:
    """Summarize denials by principal and action, with the time of the first success after the last denial."""
    action_keys = ["principal", "event_source", "event"]
    records = parse_log_records(files).filter(
        col("error_code").isNull() | (col("error_code") == ACCESS_DENIED)
    )
    is_denied = col("error_code").isNotNull()
    # Materialize to parse the JSON once. Successes need no identifier, so they are deduplicated by action and time.
    attempts, metrics = materialize_with_metrics(
        compute_once(records, at=read_time("time"))
        .filter(col("at").isNotNull())
        .select(
            *(null_to_empty(name).alias(name) for name in action_keys),
            "at",
            "error_code",
            *(
                when(is_denied, col(name)).alias(name)
                for name in ("event_id", "time", "file_path", "record_no")
            ),
        )
        .distinct()
    )
    denials = (
        deduplicate_records(attempts.filter(is_denied), [*action_keys, "time", "at"])
        .groupBy(*action_keys)
        .agg(
            count("*").alias("denials"),
            F.min("at").alias("first_denied"),
            F.max("at").alias("last_denied"),
        )
    )
    is_later_success = ~is_denied & (col("at") > col("last_denied"))
    hot_keys = HotKeys.find(attempts, action_keys, metrics["rows"])
    return (
        salted_join(
            attempts.select(*action_keys, "at", "error_code"),
            denials,
            action_keys,
            hot=hot_keys,
        )
        .groupBy(*denials.columns)
        .agg(F.min(when(is_later_success, col("at"))).alias("resolved_at"))
    )


def trace_copy_lineage(files: DataFrame, storage: StorageConfig) -> DataFrame:
    """Return each object derived from PHI through a chain of successful copies, with its nearest PHI source."""
    copy_edges = (
        get_storage_records(files, storage)
        .filter((col("event") == "CopyObject") & col("error_code").isNull())
        .select(
            col("copy_source").alias("source"),
            concat("bucket", lit("/"), "object_key").alias("target"),
        )
        .dropna()
        .filter(~storage.is_phi_object(col("target")))
    )
    lineage_df = find_nearest_origins(
        copy_edges, from_origin=storage.is_phi_object(col("source"))
    )
    return lineage_df.withColumnRenamed("target", "object_name")
