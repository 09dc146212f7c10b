"""Jobs that maintain the consent and erasure dimension."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from wardlake.operators.consent import (
    compute_dimension_changes,
    is_valid_event,
    build_initial_dimension,
)
from wardlake.operators.frames import union_all
from wardlake.operators.key_set import KeySet
from wardlake.plans.block_list import exclude_blocked_ids
from wardlake.session import run_concurrently
from wardlake.sources.commit_log import Change, Version
from wardlake.sources.lake import SILVER_PROPERTIES, Lake
from wardlake.sources.table import Table


def publish_dimension(
    silver_patients: Table,
    dimension: Table,
    erasure_share: float = 0.0,
    run_id: str | None = None,
) -> Version:
    """Create or replace the dimension, with default consent for every current silver patient row."""
    dimension_df = build_initial_dimension(silver_patients.read(), erasure_share)
    return dimension.replace(
        dimension_df, Change("create_or_replace", run_id), properties=SILVER_PROPERTIES
    )


def consent_register_table(lake: Lake) -> Table:
    """Return the dimension that real events are merged into. It is restricted because it is keyed by source id."""
    return lake.restricted("consent")


def register_patients(patients: DataFrame, lake: Lake) -> Version:
    """Add new patients to the register with default consent, applying any pending events or erasure requests."""
    register = consent_register_table(lake)
    early_consent = _early_consent_table(lake)
    ids = exclude_blocked_ids(patients.select("id").dropna().distinct(), lake)
    if register.current():
        ids = ids.join(register.read(), "id", "left_anti")
    new_records = build_initial_dimension(ids).withColumn(
        "event_id", lit(None).cast("bigint")
    )
    if early_consent.current():
        pending_updates = early_consent.read()
        changes = compute_dimension_changes(
            new_records,
            pending_updates.withColumnRenamed("id", "patient"),
            pending_updates.filter("is_request"),
        )
        new_records = new_records.join(changes, "id", "left_anti").unionByName(changes)
    return register.append(new_records)


def merge_consent(
    events: DataFrame, requests: DataFrame, lake: Lake, batch_id: str
) -> Version:
    """Merge a batch of consent events and erasure requests into the register in a single commit.

    Incomplete events and events for unknown patients are quarantined. Events and requests for unknown patients
    are also staged, and take effect when the patient is registered. Replaying a batch is idempotent.
    """
    register = consent_register_table(lake)
    register_df = register.read()
    valid_events = events.filter(is_valid_event())

    def quarantine_and_stage() -> None:
        consent_updates = valid_events.selectExpr(
            "patient AS id", "event_id", "consent_given", "consent_date"
        )
        updates = union_all(
            [
                consent_updates,
                requests.select("id", "requested_on", lit(True).alias("is_request")),
            ]
        )
        unknown_ids = KeySet(
            updates.select("id").distinct().join(register_df, "id", "left_anti")
        )
        rejected_events = unknown_ids.matching(valid_events, "patient").union(
            events.filter(~is_valid_event())
        )
        reason = when(is_valid_event(), "unknown_patient").otherwise("incomplete_event")
        lake.set_aside("consent_events", rejected_events, reason, batch_id)
        _early_consent_table(lake).append(
            exclude_blocked_ids(unknown_ids.matching(updates).distinct(), lake),
            Change("keep", batch_id),
        )

    changes = compute_dimension_changes(register_df, events, requests)
    merge_changes = partial(
        register.merge, changes, ["id"], Change("merge_consent", batch_id)
    )
    version, _ = run_concurrently(lake.spark, merge_changes, quarantine_and_stage)
    return version


def _early_consent_table(lake: Lake) -> Table:
    return lake.restricted("early_consent")
