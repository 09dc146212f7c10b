"""Reconciliation of claims against the encounters they bill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros, when

from wardlake.functions.dates import SECONDS_PER_HOUR
from wardlake.functions.parsing import read_time
from wardlake.operators.frames import union_all
from wardlake.operators.skew import HotKeys
from wardlake.operators.timeline import (
    Reach,
    largest,
    smallest,
    with_running_aggregates,
)

TIMELY_FILING_HOURS = 720
VISIT_KEY = ("patient", "encounter")
CLAIM_KEY = ("claim_id", *VISIT_KEY, "billed_at")
MATCH_SCHEMA = (
    "claim_id string, patient string, encounter string, billed_at timestamp, "
    "match_status string, encounter_start timestamp"
)


def union_claims_and_encounters(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Union the ``CLAIM_KEY`` of raw claims that have an id with the ``VISIT_KEY`` and ``start`` of encounters."""
    billed_at, start = (read_time(name).alias(name) for name in ("billed_at", "start"))
    return union_all(
        [
            claims.dropna(subset="id").select(
                col("id").alias("claim_id"), *VISIT_KEY, billed_at
            ),
            encounters.select("patient", col("id").alias("encounter"), start).dropna(
                subset=VISIT_KEY
            ),
        ]
    )


def match_claims(visit_events: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return each distinct claim with its ``match_status`` and ``encounter_start``.

    ``visit_events`` is the output of :func:`union_claims_and_encounters`. ``encounter_start`` is the
    earliest start within the 720 hours before billing. To avoid a join, claims and encounters share one
    timeline per visit, and each claim searches forward from the start of its timely filing window.
    """
    is_claim = col("claim_id").isNotNull()
    filing_window_start = (
        unix_micros("billed_at") - TIMELY_FILING_HOURS * SECONDS_PER_HOUR * 1_000_000
    )
    sort_key = -when(is_claim, filing_window_start).otherwise(unix_micros("start"))
    aggs = {
        "nearest": smallest(col("start"), Reach.THROUGH),
        "has_encounter": largest(~is_claim, Reach.ALL),
    }

    is_timely = col("nearest") <= col("billed_at")
    status = (
        when(is_timely, "matched")
        .when(col("has_encounter"), "untimely")
        .otherwise("no_encounter")
    )
    return (
        with_running_aggregates(visit_events, hot_keys, sort_key, aggs)
        .filter(is_claim)
        .select(
            *CLAIM_KEY,
            status.alias("match_status"),
            when(is_timely, col("nearest")).alias("encounter_start"),
        )
        .distinct()
    )


def get_claims_missing_keys(visit_events: DataFrame) -> DataFrame:
    """Return the :func:`match_claims` result for claims with a null patient or encounter, skipping the timeline."""
    unmatched_columns = {
        "match_status": lit("no_encounter"),
        "encounter_start": lit(None).cast("timestamp"),
    }
    return visit_events.select(*CLAIM_KEY).distinct().withColumns(unmatched_columns)
