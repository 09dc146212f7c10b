"""Queries for patient consent and erasure (the right to be forgotten)."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from wardlake.operators.consent import (
    DIMENSION_COLUMNS,
    SIMULATED_ERASURE_FRACTION,
    join_consent_as_of_encounter,
    build_consent_periods,
)
from wardlake.operators.erasure_scope import (
    count_arrivals_after_request,
    expand_requests_to_linked_ids,
)
from wardlake.plans.consent import (
    consent_register_table,
    merge_consent,
    publish_dimension,
    register_patients,
)
from wardlake.plans.crosswalk import Crosswalk
from wardlake.plans.erasure import erase_everywhere, erase_requested_ids
from wardlake.plans.purge import TablePurger
from wardlake.plans.silver import quarantine_malformed
from wardlake.schemas import SILVER_COLUMNS
from wardlake.session import run_concurrently
from wardlake.sources.commit_log import Change
from wardlake.sources.inputs import get_input_path, load, load_patients
from wardlake.sources.lake import Lake, new_run_id

PURGE_DAYS = tuple(date(2026, month, 1) for month in range(1, 5))


def consent_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial consent dimension, with default consent for every released patient row.

    It is written as a versioned table in a single commit. A random 5% of rows are flagged as erasure
    requests, so the erasure process can be tested before real requests are ingested.
    """
    lake = Lake.scratch(spark)
    patients = lake.silver("patients")
    dimension = lake.silver("dim_patient_consent")
    patients.borrow(get_input_path(data_dir, "released_patients"))
    publish_dimension(patients, dimension, SIMULATED_ERASURE_FRACTION)
    return dimension.read()


def merge_consent_events(
    spark: SparkSession, data_dir: str, backlog_until: date = date(2025, 1, 1)
) -> DataFrame:
    """Return each patient's current consent after merging the event backlog and then the newer events.

    The latest event by consent date wins, regardless of arrival order. Patients without events keep the
    default. Erasure requests set the erasure flag and the earliest request date. Invalid events are quarantined.
    """
    lake = Lake.scratch(spark)
    events = load(spark, data_dir, "consent_events")
    requests = load(spark, data_dir, "erasure_requests")
    is_backlog_event = to_date("received_at") < backlog_until
    is_backlog_request = (col("requested_on") < backlog_until).eqNullSafe(True)

    register_patients(load_patients(spark, data_dir), lake)
    merge_consent(
        events.filter(is_backlog_event),
        requests.filter(is_backlog_request),
        lake,
        "backlog",
    )
    merge_consent(
        events.filter(~is_backlog_event),
        requests.filter(~is_backlog_request),
        lake,
        "recent",
    )
    return consent_register_table(lake).read().select(*DIMENSION_COLUMNS)


def consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's periods of given and withdrawn consent as an SCD Type 2 history.

    A period runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current period).
    Events that do not change the consent status do not start a new period.
    """
    return build_consent_periods(load(spark, data_dir, "consent_events"))


def encounter_consent_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consent status as of each encounter date.

    The status is ``given`` or ``withdrawn`` based on the patient's latest event on or before that date,
    ``none`` if there is no such event, and ``unknown`` if the patient or date is missing.
    """
    return join_consent_as_of_encounter(
        load(spark, data_dir, "raw_encounters"), load(spark, data_dir, "consent_events")
    )


def erase_patients(
    spark: SparkSession, data_dir: str, retention_days: int = 0
) -> DataFrame:
    """Return the silver patient table after applying all erasure requests.

    All deletes are applied in a single commit, whose history entry records their count. Earlier versions
    still contain the erased rows, so they expire after ``retention_days``.
    """
    table = Lake.scratch(spark).silver("patients")
    table.replace(load(spark, data_dir, "released_patients").select(*SILVER_COLUMNS))
    erase_requested_ids(
        table, load(spark, data_dir, "erasure_requests"), timedelta(days=retention_days)
    )
    return table.read()


def purge_erased_patients(
    spark: SparkSession, data_dir: str, retention_days: int = 30
) -> DataFrame:
    """Track each erasure request from delete marker to physical purge over four monthly runs.

    Each run reopens the table, applies the requests that are due and expires versions past retention. The
    released directories are deleted by the runs that wrote them; in production, this is the storage owner's
    responsibility. The status is then determined by scanning all remaining files.
    """
    requests = load(spark, data_dir, "erasure_requests")
    lakes = [Lake.scratch(spark)]
    initial_load = Change("load", effective_on=date.min)
    lakes[0].silver("released_patients").replace(
        load(spark, data_dir, "released_patients"), initial_load
    )
    for run_date in PURGE_DAYS:
        lakes.append(lake := Lake(spark, lakes[0].root.path))
        purger = TablePurger(
            lake.silver("released_patients"),
            lake.restricted("purge_register"),
            timedelta(retention_days),
        )
        is_deferred = (col("requested_on") > run_date).eqNullSafe(True) & lit(
            run_date < PURGE_DAYS[-1]
        )
        if purger.delete_and_expire(requests.filter(~is_deferred), run_date):
            for writer in lakes:
                writer.silver("released_patients").release()
        certificate = purger.certify(run_date)
    return certificate


def erasure_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade all erasure requests through a lake of copied inputs and return the erasure certificate.

    Returns one row per requested id with deleted row counts per table. Every field of a quarantined row is
    searched, since a concatenated record's id may be in any column. The original inputs are not modified.
    """
    lake = Lake.scratch(spark)
    patients = load_patients(spark, data_dir)
    tables_to_clone = (
        "patient_updates",
        "raw_encounters",
        "raw_conditions",
        "raw_claims",
        "consent_events",
    )
    run_concurrently(
        spark,
        partial(lake.restricted("raw_patients").replace, patients),
        partial(
            quarantine_malformed,
            load(spark, data_dir, "raw_patients"),
            lake,
            new_run_id(),
        ),
        partial(Crosswalk(lake).extend, patients.select("id")),
        *(
            partial(lake.restricted(name).borrow, get_input_path(data_dir, name))
            for name in tables_to_clone
        ),
    )
    return erase_everywhere(load(spark, data_dir, "erasure_requests"), lake)


def erasure_scope_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ids in scope for erasure, since one person may be registered under several ids.

    A request specifies one id, and erasing only that id would miss the person's other records.
    ``named`` is false for ids that were found only by linking on shared identity numbers.
    """
    return expand_requests_to_linked_ids(
        load(spark, data_dir, "erasure_requests"), load_patients(spark, data_dir)
    )


def arrivals_after_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds that delivered rows for a patient after their erasure request.

    These rows reintroduce an erased patient, so the upstream source must be notified. Returns one row per
    id and feed, with the late row count and the latest arrival date. Requests without a date are excluded.
    """
    feed_columns = {
        "patient_updates": ("id", "delivered_on"),
        "raw_encounters": ("patient", "loaded_on"),
        "consent_events": ("patient", to_date("received_at")),
    }
    arrivals = {
        name: load(spark, data_dir, name).select(*columns)
        for name, columns in feed_columns.items()
    }
    return count_arrivals_after_request(
        load(spark, data_dir, "erasure_requests"), arrivals
    )
