"""Queries that replay full input tables through the streaming jobs, with a restart, and return the final results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.sources.inputs import load
from wardlake.sources.lake import Lake
from wardlake.streaming.access import hourly_counts, working_sessions
from wardlake.streaming.encounters import (
    claim_matching,
    quality_monitor,
    readmission_counts,
)
from wardlake.streaming.job import StreamJob
from wardlake.streaming.patients import deidentify_lines, live_patients
from wardlake.streaming.replay import replay

# Columns to select from each input for replay.
_ALL_COLUMNS = ("*",)
_ENCOUNTER_COLUMNS = ("id", "patient", "start", "stop", "loaded_on")
_CLAIM_COLUMNS = ("id", "patient", "encounter", "billed_at")


def stream_deidentify_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identify a stream of CSV lines and return the silver patients.

    Patient tokens are stable across micro-batches and restarts. Lines with too many fields are quarantined.
    """
    return _replay_job(spark, data_dir, deidentify_lines, patient_lines=_ALL_COLUMNS)


def stream_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update for each patient who has not requested erasure.

    An erasure request deletes the patient and blocks all later updates, regardless of arrival order across
    the two streams.
    """
    patients_df = _replay_job(
        spark,
        data_dir,
        live_patients,
        patient_updates=_ALL_COLUMNS,
        erasure_requests=_ALL_COLUMNS,
    )
    return patients_df.select(
        "id", "update_id", "delivered_on", "gender", "state", "zip", "income"
    )


def stream_readmission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct stays and readmissions per patient from an out-of-order encounter stream.

    Late-arriving stays are never dropped, and they trigger corrections to the flags of surrounding stays.
    """
    return _replay_job(
        spark, data_dir, readmission_counts, raw_encounters=_ENCOUNTER_COLUMNS
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid encounters per load date, setting ``alert`` when at least 1% are invalid.

    An encounter is invalid if it has a missing ID or patient, an unparseable start, or a stop before its start.
    """
    return _replay_job(
        spark, data_dir, quality_monitor, raw_encounters=_ENCOUNTER_COLUMNS
    )


def stream_claim_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match deduplicated claims to their encounters, regardless of arrival order.

    A claim is ``matched`` if it was billed within 720 hours after its encounter's start, ``untimely`` if not,
    and ``no_encounter`` if its patient has no such encounter.
    """
    return _replay_job(
        spark,
        data_dir,
        claim_matching,
        raw_claims=_CLAIM_COLUMNS,
        raw_encounters=_ENCOUNTER_COLUMNS,
    )


def stream_access_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate storage requests, denials and bytes by hour, bucket and event type.

    Redelivered records are deduplicated, and late-arriving records are counted in their event-time hour.
    """
    return _replay_job(spark, data_dir, hourly_counts, access_log_files=_ALL_COLUMNS)


def stream_access_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each principal's storage accesses, splitting on gaps of more than 30 minutes.

    Open sessions are included, and a late-arriving record may merge two sessions.
    """
    return _replay_job(spark, data_dir, working_sessions, access_log_files=_ALL_COLUMNS)


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamJob],
    **columns: Sequence[str],
) -> DataFrame:
    inputs = {
        name: load(spark, data_dir, name).select(*input_columns)
        for name, input_columns in columns.items()
    }
    return replay(job, inputs, Lake.scratch(spark))
