"""Patient consent history. If a patient has several events on one day, the last one recorded takes precedence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    rand,
    struct,
    when,
)

from wardlake.functions.dates import utc_date
from wardlake.functions.parsing import read_time
from wardlake.operators.frames import union_all
from wardlake.operators.skew import HotKeys
from wardlake.operators.timeline import Reach, largest, with_running_aggregates

# Patients with no consent event are treated as having consented on this date.
DEFAULT_CONSENT_DATE = date(2023, 1, 1)

# When there is no feed of real requests, erasure is simulated by flagging this fraction of rows with this date.
SIMULATED_ERASURE_FRACTION = 0.05
SIMULATED_ERASURE_DATE = date(2024, 6, 1)

DIMENSION_COLUMNS = (
    "id",
    "consent_given",
    "consent_date",
    "erasure_requested",
    "erasure_date",
    "last_updated",
)


def is_valid_event() -> Column:
    """Check that a consent event has a non-null patient, consent flag and date."""
    return (
        col("patient").isNotNull()
        & col("consent_given").isNotNull()
        & col("consent_date").isNotNull()
    )


def _decision_struct() -> Column:
    """Pack a consent event into a struct that sorts by precedence."""
    return struct("consent_date", "event_id", "consent_given")


def build_initial_dimension(
    patients: DataFrame, erasure_fraction: float = 0.0
) -> DataFrame:
    """Assign default consent to each patient row and flag a random ``erasure_fraction`` of rows for erasure."""
    return patients.select(
        "id", (rand() < erasure_fraction).alias("erasure_requested")
    ).select(
        "id",
        lit(True).alias("consent_given"),
        lit(DEFAULT_CONSENT_DATE).alias("consent_date"),
        "erasure_requested",
        when(col("erasure_requested"), SIMULATED_ERASURE_DATE).alias("erasure_date"),
        current_timestamp().alias("last_updated"),
    )


def get_latest_decisions(events: DataFrame) -> DataFrame:
    """Return the latest consent ``decision`` for each patient ``id``."""
    valid_events = events.filter(is_valid_event())
    return valid_events.groupBy(col("patient").alias("id")).agg(
        F.max(_decision_struct()).alias("decision")
    )


def get_earliest_requests(requests: DataFrame) -> DataFrame:
    """Return the earliest known ``requested_on`` for each ``id`` with an erasure request."""
    return requests.groupBy("id").agg(F.min("requested_on").alias("requested_on"))


def compute_dimension_changes(
    dimension: DataFrame, events: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the dimension rows that a batch changes, with their updated values.

    The dimension stores the ``event_id`` of each decision, or null for default consent. Decisions merge by
    maximum and erasure dates by minimum, so the result is independent of order, duplicates and batch boundaries.
    """
    earliest_requests = get_earliest_requests(requests).withColumn(
        "requested", lit(True)
    )
    updates = get_latest_decisions(events).join(earliest_requests, "id", "full")
    stored_decision = when(col("event_id").isNotNull(), _decision_struct())
    merged = dimension.join(updates, "id").select(
        "id",
        struct(
            _decision_struct().alias("decision"), "erasure_requested", "erasure_date"
        ).alias("before"),
        struct(
            coalesce(
                greatest(stored_decision, col("decision")), _decision_struct()
            ).alias("decision"),
            coalesce("requested", "erasure_requested").alias("erasure_requested"),
            least("erasure_date", "requested_on").alias("erasure_date"),
        ).alias("after"),
    )
    return merged.filter(col("before") != col("after")).select(
        "id",
        "after.decision.*",
        "after.erasure_requested",
        "after.erasure_date",
        current_timestamp().alias("last_updated"),
    )


def build_consent_periods(events: DataFrame) -> DataFrame:
    """Build each patient's consent history as SCD Type 2 periods; ``valid_to`` is exclusive.

    Events are first deduplicated per patient and day, so a window partition holds at most one row per day.
    """
    daily_decisions = (
        events.filter(is_valid_event())
        .groupBy("patient", col("consent_date").alias("valid_from"))
        .agg(max_by("consent_given", "event_id").alias("consent_given"))
    )
    window = Window.partitionBy("patient").orderBy("valid_from")
    return (
        daily_decisions.withColumn(
            "repeats",
            lag("consent_given").over(window).eqNullSafe(col("consent_given")),
        )
        .filter(~col("repeats"))
        .select(
            "patient",
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
            "consent_given",
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def join_consent_as_of_encounter(encounters: DataFrame, events: DataFrame) -> DataFrame:
    """Return the consent status in effect on the date of each encounter.

    This as-of join unions encounters and events into one timeline per patient to avoid a many-to-many join.
    """
    visits = encounters.select(
        "patient",
        utc_date(read_time("start")).alias("day"),
        col("id").alias("encounter_id"),
    )
    decisions = events.filter(is_valid_event()).select(
        "patient",
        col("consent_date").alias("day"),
        _decision_struct().alias("decision"),
    )
    hot_keys = HotKeys.find(
        encounters.select("patient").union(events.select("patient")), ["patient"]
    )
    aggs = {"in_force": largest(col("decision"), Reach.THROUGH)}
    status = (
        when(col("in_force.consent_given"), "given")
        .when(col("in_force").isNotNull(), "withdrawn")
        .when(col("patient").isNull() | col("day").isNull(), "unknown")
        .otherwise("none")
    )
    return (
        with_running_aggregates(
            union_all([visits, decisions]), hot_keys, col("day"), aggs
        )
        .filter(col("decision").isNull())
        .select(
            "encounter_id",
            "patient",
            col("day").alias("encounter_date"),
            status.alias("consent_status"),
            "in_force.consent_date",
        )
    )


def get_opted_out_ids(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``id`` of every patient who has withdrawn consent or requested erasure."""
    withdrawn = get_latest_decisions(events).filter(~col("decision.consent_given"))
    return withdrawn.select("id").union(requests.select("id").distinct())
