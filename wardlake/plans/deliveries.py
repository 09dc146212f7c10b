"""Jobs that apply deliveries of patient records from the source. A delivery is identified by its date."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, xxhash64

from wardlake.functions.numbers import checksum
from wardlake.operators.deliveries import (
    MERGE_OUTCOMES,
    schedule_erasures,
    get_latest_updates,
    with_merge_outcomes,
)
from wardlake.operators.frames import create_small_dataframe, union_all
from wardlake.operators.key_set import KeySet
from wardlake.plans.block_list import block, add_blocked_id_requests
from wardlake.schemas import PATIENT_COLUMNS
from wardlake.session import run_concurrently, materialize
from wardlake.sources.commit_log import Change, Version
from wardlake.sources.lake import Lake, new_run_id
from wardlake.sources.table import DELETED, Table, Verifier, build_step_column

_DELIVERY, _RETRACTION = "delivery", "retraction"
_DELIVERY_METRICS = (
    "received_rows",
    "rejected_rows",
    *MERGE_OUTCOMES,
    "total_patients",
)


def patient_table(lake: Lake) -> Table:
    """Return the identifiable patient table: the 28 patient columns plus each row's source ``update_id``."""
    return lake.restricted("patients")


def initialize_patient_table(patients_df: DataFrame, lake: Lake) -> Version:
    """Load a base extract as the table's first version, effective until the first delivery."""
    base_df = patients_df.select(
        *PATIENT_COLUMNS, lit(None).cast("bigint").alias("update_id")
    )
    return patient_table(lake).append(
        base_df, Change("base_extract", "base_extract", date.min)
    )


def get_delivery_versions(table: Table) -> list[Version]:
    """Return the table versions created by deliveries."""
    return [
        version for version in table.history() if version.change.operation == _DELIVERY
    ]


def delivery_checksum() -> Column:
    """Return an aggregate checksum of a delivery's updates, which changes if more of its rows arrive."""
    return checksum(xxhash64("update_id")).alias("receipt")


def apply_deliveries(
    updates: DataFrame,
    lake: Lake,
    erasure_requests: DataFrame | None = None,
    table: Table | None = None,
) -> None:
    """Commit one version of ``table`` (the patient table by default) for each unapplied delivery.

    All pending deliveries are resolved and written together, then committed one by one. After an
    interruption, the next call resumes at the first uncommitted one. Only changed rows are written. From
    the delivery at which an erasure request is due, its patient is deleted and further updates are blocked.

    If the rows for an applied date have changed, they are merged again as a new version with the latest
    effective date. Retracted deliveries are skipped, and rows without a delivery date are quarantined.
    """
    table, date_col, is_missing_id = (
        table or patient_table(lake),
        col("delivered_on"),
        col("id").isNull(),
    )
    count_exprs = count("*").alias("received_rows"), count_if(is_missing_id).alias(
        "rejected_rows"
    )
    input_metrics = _collect_delivery_metrics(
        updates, *count_exprs, delivery_checksum()
    )
    if input_metrics.pop(None, None):
        quarantine_updates(updates.filter(date_col.isNull()), lit("missing_day"), lake)
    commit_keys = {
        day: f"{_DELIVERY}:{day}:{metrics.pop('receipt')}"
        for day, metrics in input_metrics.items()
    }
    applied_keys = {version.change.key for version in table.history()}
    pending_dates = sorted(
        day
        for day, key in commit_keys.items()
        if applied_keys.isdisjoint([key, f"{_RETRACTION}:{day}"])
    )
    if not pending_dates:
        return

    pending_df = updates.filter(date_col.isin(pending_dates))
    existing_df = table.read() if table.current() else None
    latest_date = max(
        (version.effective_on for version in get_delivery_versions(table)),
        default=pending_dates[0],
    )
    requests_df = add_blocked_id_requests(erasure_requests, lake)
    erasures_df = (
        None
        if requests_df is None
        else schedule_erasures(requests_df, pending_dates, latest_date)
    )
    outcomes_df, total_patients, _ = run_concurrently(
        lake.spark,
        partial(materialize, with_merge_outcomes(pending_df, existing_df, erasures_df)),
        lambda: 0 if existing_df is None else existing_df.count(),
        partial(
            quarantine_updates,
            pending_df.filter(is_missing_id),
            lit("missing_id"),
            lake,
        ),
    )

    effect_col = col("effect")
    count_exprs = [count_if(effect_col == name).alias(name) for name in MERGE_OUTCOMES]
    merge_metrics = _collect_delivery_metrics(
        outcomes_df, F.sum("growth").alias("growth"), *count_exprs
    )
    changes = []
    for day in pending_dates:
        summary = {
            **dict.fromkeys(_DELIVERY_METRICS, 0),
            **input_metrics[day],
            **merge_metrics.get(day, {}),
        }
        summary["total_patients"] = total_patients = total_patients + summary.pop(
            "growth", 0
        )
        changes.append(
            Change(_DELIVERY, commit_keys[day], max(day, latest_date), summary)
        )

    changes_df = outcomes_df.filter(~effect_col.isin("stale", "blocked")).select(
        *PATIENT_COLUMNS,
        "update_id",
        (effect_col == "erased").alias(DELETED),
        build_step_column(pending_dates, "delivered_on"),
    )
    table.merge_in_steps(changes_df, ["id"], changes)
    if erasure_requests is not None:
        block(erasures_df, lake)


def get_delivery_date(version: Version) -> date:
    """Return a version's delivery date, which precedes its effective date for late-arriving rows."""
    return date.fromisoformat(version.change.key.split(":")[1])


def retract(
    delivery_date: date, base_df: DataFrame, updates: DataFrame, lake: Lake
) -> Version | None:
    """Roll back a delivery from the patient table in one commit. Return None if it was never applied.

    Each patient whose row came from it reverts to their latest update in the other merged deliveries, or
    else to their rows in ``base_df``, or else is deleted. Erased patients have no row and are not restored.
    """
    table = patient_table(lake)
    merged_dates = {
        get_delivery_date(version) for version in get_delivery_versions(table)
    }
    if (
        existing_retraction := table.committed(f"{_RETRACTION}:{delivery_date}")
    ) or delivery_date not in merged_dates:
        return existing_retraction
    active_dates = [
        day
        for day in merged_dates - {delivery_date}
        if not table.committed(f"{_RETRACTION}:{day}")
    ]

    retracted_keys = KeySet(
        updates.filter(col("delivered_on") == delivery_date).select("id", "update_id")
    )
    affected_ids = KeySet(
        retracted_keys.matching(
            table.read(only=KeySet(retracted_keys.keys.select("id")).matching)
        ).select("id")
    )
    restored_updates_df = materialize(
        get_latest_updates(
            affected_ids.matching(
                updates.filter(col("delivered_on").isin(active_dates))
            )
        )
    )
    restored_base_df = KeySet(
        affected_ids.keys.join(restored_updates_df, "id", "left_anti")
    ).matching(base_df.select(*PATIENT_COLUMNS))
    changes_df = union_all(
        [
            restored_updates_df.drop("delivered_on"),
            restored_base_df,
            affected_ids.keys.withColumn(DELETED, lit(True)),
        ]
    )
    change = Change(
        _RETRACTION,
        f"{_RETRACTION}:{delivery_date}",
        summary={"affected_patients": affected_ids.count},
    )
    return table.merge(changes_df, ["id"], change)


def get_delivery_history(table: Table) -> DataFrame:
    """Return the metrics recorded with each delivery's commit."""
    rows = [
        (
            v.number,
            get_delivery_date(v),
            *(v.change.summary[name] for name in _DELIVERY_METRICS),
            v.committed_at,
        )
        for v in get_delivery_versions(table)
    ]
    metrics_ddl = ", ".join(f"{name} bigint" for name in _DELIVERY_METRICS)
    return create_small_dataframe(
        table.spark,
        rows,
        f"version int, delivered_on date, {metrics_ddl}, committed_at timestamp",
    )


def build_retention_report(table: Table, erasure_requests: DataFrame) -> DataFrame:
    """List every delivery version, with patient and pending-erasure counts for those still readable."""
    oldest_version = table.oldest_readable()
    retained_versions = [
        version.number
        for version in get_delivery_versions(table)
        if version.number >= oldest_version
    ]
    placeholders_df = create_small_dataframe(
        table.spark,
        [(number, None) for number in retained_versions],
        "version int, id string",
    )
    snapshot_dfs = [
        table.read(number).select(lit(number).alias("version"), "id")
        for number in retained_versions
    ]
    requested_df = erasure_requests.select(
        "id", lit(True).alias("requested")
    ).distinct()
    counts_df = (
        union_all([placeholders_df, *snapshot_dfs])
        .join(requested_df, "id", "left")
        .groupBy("version")
        .agg(
            count("id").alias("patients"), count("requested").alias("awaiting_erasure")
        )
    )
    versions_df = get_delivery_history(table).select(
        "version", "delivered_on", (col("version") < oldest_version).alias("expired")
    )
    return versions_df.join(counts_df, "version", "left")


def publish_snapshot(
    updates: DataFrame, table: Table, publish_id: str, verify: Verifier | None = None
) -> Version:
    """Overwrite the table with each patient's latest update, unless ``publish_id`` is already committed."""
    return table.replace(
        get_latest_updates(updates), Change("publish", publish_id), verify=verify
    )


def quarantine_updates(
    updates: DataFrame, reason: Column, lake: Lake, name: str = "patient_updates"
) -> None:
    """Quarantine updates, skipping any already quarantined by an interrupted run."""
    quarantine_table = lake.quarantine(name)
    if quarantine_table.current():
        updates = updates.join(
            quarantine_table.read().select("update_id"), "update_id", "left_anti"
        )
    lake.set_aside(name, updates, reason, new_run_id())


def _collect_delivery_metrics(
    df: DataFrame, *agg_exprs: Column
) -> dict[date, dict[str, int]]:
    metrics_df = df.groupBy("delivered_on").agg(struct(*agg_exprs).alias("figures"))
    return {day: metrics.asDict() for day, metrics in metrics_df.collect()}
