"""Three definitions of 30-day readmission.

* :func:`flag_after_previous` compares each encounter with the previous one, regardless of type. It
  includes overlaps, and is the definition used by the published gold summary.
* :func:`flag_after_discharge` measures from the latest prior discharge and ignores overlaps. It is
  the clinically sound definition, used by all other readmission reports.
* :func:`flag_returns` looks forward, attributing the readmission to the preceding (index) stay.

Each takes raw, unparsed encounters. To restrict them to a subset of encounters, filter the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, unix_micros, when

from wardlake.functions.dates import days_between
from wardlake.operators.encounters import (
    normalized_encounter_class,
    get_valid_stays,
    with_parsed_timestamps,
)
from wardlake.operators.skew import HotKeys
from wardlake.operators.timeline import (
    Reach,
    largest,
    smallest,
    with_lag,
    with_running_aggregates,
)

READMISSION_DAYS = 30


def find_hot_patient_keys(encounters: DataFrame) -> HotKeys:
    """Find patients with too many encounters for a single task. Reads only the patient column."""
    return HotKeys.find(encounters.filter(col("patient").isNotNull()), ["patient"])


def flag_after_previous(encounters: DataFrame) -> DataFrame:
    """Flag encounters that start at most 30 days after the patient's previous encounter ends."""
    with_patient = encounters.filter(col("patient").isNotNull())
    parsed = with_parsed_timestamps(
        with_patient.select(col("id").alias("encounter_id"), "patient", "start", "stop")
    )
    lagged = with_lag(
        parsed,
        find_hot_patient_keys(encounters),
        ["start", "encounter_id", "stop"],
        "stop",
        "prev_stop",
    )
    gap_days = days_between("prev_stop", "start")
    return lagged.select(
        "encounter_id",
        "patient",
        "start",
        "stop",
        "prev_stop",
        gap_days.alias("days_since_last"),
        _flag(gap_days <= READMISSION_DAYS).alias("is_readmission"),
    )


def flag_after_discharge(
    encounters: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Flag stays that start 0 to 30 days after the latest discharge among the patient's earlier stays."""
    return with_discharge_gap(
        get_valid_stays(encounters, *extra_columns), find_hot_patient_keys(encounters)
    )


def flag_inpatient_readmissions(encounters: DataFrame) -> DataFrame:
    """Flag readmissions as in :func:`flag_after_discharge`, using only deduplicated inpatient stays."""
    inpatient = encounters.filter(normalized_encounter_class() == "inpatient")
    distinct_stays = get_valid_stays(
        inpatient, col("id").alias("encounter_id")
    ).distinct()
    return with_discharge_gap(
        distinct_stays.select("encounter_id", "patient", "start", "stop"),
        find_hot_patient_keys(inpatient),
    )


def with_discharge_gap(parsed_stays: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add ``last_discharge``, ``gap_days`` and ``is_readmission``, based on stays that start strictly earlier."""
    last_discharge = {"last_discharge": largest(col("stop"), Reach.BEFORE)}
    return with_running_aggregates(
        parsed_stays, hot_keys, unix_micros("start"), last_discharge
    ).withColumns(
        {
            "gap_days": days_between("last_discharge", "start"),
            "is_readmission": readmission_flag("last_discharge"),
        }
    )


def readmission_flag(discharge: Column | str, start: Column | str = "start") -> Column:
    """Return 1 if ``start`` is 0 to 30 calendar days after ``discharge``, otherwise 0."""
    return _flag(days_between(discharge, start).between(0, READMISSION_DAYS))


def flag_returns(encounters: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Flag a stay as ``returned`` if the patient starts another stay within 30 days after discharge."""
    return with_return_flag(
        get_valid_stays(encounters, *extra_columns), find_hot_patient_keys(encounters)
    )


def with_return_flag(parsed_stays: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add the ``returned`` flag.

    Each stay is exploded into an admission event and a discharge event, so the next admission after
    each discharge is found in one ordered pass, without a self-join.
    """
    is_discharge = col("is_discharge")
    extra_columns = [
        name
        for name in parsed_stays.columns
        if name not in ("patient", "start", "stop")
    ]
    events = parsed_stays.withColumn(
        "is_discharge", explode(lit([False, True]))
    ).withColumns({name: when(is_discharge, col(name)) for name in extra_columns})
    event_time = when(is_discharge, col("stop")).otherwise(col("start"))
    next_start = {
        "next_start": smallest(when(~is_discharge, col("start")), Reach.BEFORE)
    }
    return (
        with_running_aggregates(events, hot_keys, -unix_micros(event_time), next_start)
        .filter(is_discharge)
        .select(
            *parsed_stays.columns,
            readmission_flag("stop", "next_start").alias("returned"),
        )
    )


def _flag(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)
