"""Gold-layer readmission metrics. Encounters are aggregated per patient before joining to patient data, so
the joins are at patient grain and cannot be skewed by a placeholder patient."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
    year,
)

from wardlake.functions.dates import (
    trailing_months_window,
    utc_date,
    utc_day,
    utc_month,
)
from wardlake.functions.numbers import percent, sum_where
from wardlake.functions.parsing import read_number, read_time
from wardlake.operators.encounters import normalized_encounter_class, get_valid_stays
from wardlake.operators.frames import compute_once
from wardlake.operators.intervals import merge_intervals
from wardlake.operators.readmission import (
    READMISSION_DAYS,
    flag_after_discharge,
    flag_after_previous,
    flag_returns,
    readmission_flag,
    find_hot_patient_keys,
)
from wardlake.operators.skew import HotKeys, salted_join
from wardlake.operators.timeline import Reach, largest, with_running_aggregates
from wardlake.session import materialize_with_metrics

SUMMARY_GROUPS = ("gender", "race", "ethnicity", "state", "birth_year_bucket")

# Cells with fewer patients than this are suppressed because they could identify individuals.
MIN_CELL_PATIENTS = 11


def count_encounters_per_patient(encounters: DataFrame) -> DataFrame:
    """Count encounters with an id, and readmissions relative to the previous encounter, per ``patient``."""
    return (
        flag_after_previous(encounters)
        .groupBy("patient")
        .agg(
            count("encounter_id").alias("encounters"),
            F.sum("is_readmission").alias("readmissions"),
        )
    )


def summarize_by_demographics(
    patient_counts: DataFrame, silver_patients: DataFrame
) -> DataFrame:
    """Compute readmission rates per demographic group. Both inputs must use the same patient identifier.

    A patient with multiple silver rows is counted once per row.
    """
    demographics = silver_patients.groupBy(
        col("id").alias("patient"), *SUMMARY_GROUPS
    ).count()
    return (
        patient_counts.join(demographics, "patient")
        .groupBy(*SUMMARY_GROUPS)
        .agg(
            F.sum(col("encounters") * col("count")).alias("total_encounters"),
            F.sum(col("readmissions") * col("count")).alias("readmissions_30d"),
        )
        .withColumn(
            "readmission_rate",
            F.round(percent(col("readmissions_30d"), col("total_encounters")), 2),
        )
    )


def compute_readmission_rates(
    encounters: DataFrame, patients: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute readmission rates for the given patients, grouped by ``attributes``."""
    return (
        _patients_with_stays(encounters, patients, attributes)
        .groupBy(*attributes)
        .agg(*_cell_aggregates())
    )


def compute_rates_with_subtotals(
    encounters: DataFrame, patients: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return :func:`compute_readmission_rates` for every subset of the attributes, with small cells suppressed.

    ``level_no`` is a bitmask of the omitted attributes, with the first attribute as the most significant bit.
    """
    cells = (
        _patients_with_stays(encounters, patients, attributes)
        .cube(*attributes)
        .agg(grouping_id().cast("int").alias("level_no"), *_cell_aggregates())
    )
    is_suppressed = col("patients") < MIN_CELL_PATIENTS
    metric_columns = ("patients", "stays", "readmissions", "readmission_rate")
    return cells.select(
        "level_no",
        *attributes,
        *(when(~is_suppressed, col(name)).alias(name) for name in metric_columns),
        is_suppressed.alias("suppressed"),
    )


def _patients_with_stays(
    encounters: DataFrame, patients: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return one row of stay counts and attributes per patient. Conflicting attributes resolve to the minimum."""
    patient_attrs = patients.groupBy(col("id").alias("patient")).agg(
        *(F.min(a).alias(a) for a in attributes)
    )
    return (
        flag_after_discharge(encounters)
        .groupBy("patient")
        .agg(*_stay_count_aggregates())
        .join(patient_attrs, "patient")
    )


def _stay_count_aggregates() -> list[Column]:
    """Return the ``stays`` and ``readmissions`` aggregate expressions for flagged stays."""
    return [count("*").alias("stays"), F.sum("is_readmission").alias("readmissions")]


def _cell_aggregates() -> list[Column]:
    return [
        count("*").alias("patients"),
        F.sum("stays").alias("stays"),
        F.sum("readmissions").alias("readmissions"),
        percent(F.sum("readmissions"), F.sum("stays")).alias("readmission_rate"),
    ]


def compute_monthly_trend(encounters: DataFrame) -> DataFrame:
    """Compute the monthly and trailing twelve-month readmission rates per encounter class."""
    trailing_window = trailing_months_window("encounterclass", "start_month", 12)
    return (
        flag_after_discharge(encounters, normalized_encounter_class())
        .groupBy("encounterclass", utc_month("start").alias("start_month"))
        .agg(*_stay_count_aggregates())
        .withColumn("readmission_rate", percent(col("readmissions"), col("stays")))
        .withColumn(
            "trailing_rate",
            percent(
                F.sum("readmissions").over(trailing_window),
                F.sum("stays").over(trailing_window),
            ),
        )
    )


def compute_monthly_counts(encounters: DataFrame) -> DataFrame:
    """Count stays and readmissions per ``start_month``."""
    return (
        flag_after_discharge(encounters)
        .groupBy(utc_month("start").alias("start_month"))
        .agg(*_stay_count_aggregates())
    )


def compute_monthly_count_deltas(encounters: DataFrame, is_new: Column) -> DataFrame:
    """Return the deltas that new encounters cause in :func:`compute_monthly_counts`, omitting unchanged months.

    A late-arriving stay can set or clear the flags of other stays, so every stay is flagged both with and
    without the new ones in a single pass.
    """
    is_existing = ~col("is_new")
    discharge_measures = {
        "discharge": largest(col("stop"), Reach.BEFORE),
        "known_discharge": largest(when(is_existing, col("stop")), Reach.BEFORE),
    }
    valid_stays = get_valid_stays(encounters, is_new.alias("is_new"))
    return (
        with_running_aggregates(
            valid_stays,
            find_hot_patient_keys(encounters),
            unix_micros("start"),
            discharge_measures,
        )
        .groupBy(utc_month("start").alias("start_month"))
        .agg(
            count_if("is_new").alias("stays"),
            (
                F.sum(readmission_flag("discharge"))
                - sum_where(is_existing, readmission_flag("known_discharge"))
            ).alias("readmissions"),
        )
        .filter((col("stays") != 0) | (col("readmissions") != 0))
    )


def summarize_returns_by_condition(
    encounters: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute the percentage of stays followed by a return visit, per diagnosis code."""
    join_keys = ["encounter", "patient"]
    encounter_counts = (
        flag_returns(encounters, col("id").alias("encounter"))
        .groupBy(*join_keys)
        .agg(count("*").alias("stays"), F.sum("returned").alias("returns"))
    )
    diagnoses = conditions.select(*join_keys, "code").dropna()
    return (
        salted_join(
            diagnoses.distinct(),
            encounter_counts,
            join_keys,
            hot=HotKeys.find(diagnoses, join_keys),
        )
        .groupBy("code")
        .agg(
            F.sum("stays").alias("stays"),
            count_distinct("patient").alias("patients"),
            F.sum("returns").alias("returns_30d"),
        )
        .withColumn("return_rate", percent(col("returns_30d"), col("stays")))
    )


def summarize_returns_by_organization(encounters: DataFrame) -> DataFrame:
    """Compare observed and expected returns per organization, adjusted for case mix (class and diagnosis)."""
    flagged_stays = flag_returns(
        encounters, "organization", normalized_encounter_class(), "reasoncode"
    )
    case_mix, metrics = materialize_with_metrics(
        flagged_stays.groupBy(
            "organization", struct("encounterclass", "reasoncode").alias("stratum")
        ).agg(count("*").alias("stays"), F.sum("returned").alias("returns"))
    )
    stratum_rates = case_mix.groupBy("stratum").agg(
        (F.sum("returns") / F.sum("stays")).alias("return_share")
    )
    return (
        salted_join(
            case_mix,
            stratum_rates,
            ["stratum"],
            hot=HotKeys.find(case_mix, ["stratum"], metrics["rows"]),
        )
        .groupBy("organization")
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("returns").alias("observed_returns"),
            F.sum(col("stays") * col("return_share")).alias("expected_returns"),
        )
        .withColumn(
            "observed_to_expected", try_divide("observed_returns", "expected_returns")
        )
    )


def summarize_cost_by_payer(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Summarize total and readmission billing per payer and year.

    Resubmitted claims are deduplicated, even if their status differs.
    """
    join_keys = ["encounter", "patient"]
    readmissions = (
        flag_after_discharge(encounters, col("id").alias("encounter"))
        .filter(col("is_readmission") == 1)
        .select(*join_keys, lit(True).alias("readmitted"))
        .distinct()
    )
    parsed_claims = compute_once(
        claims.drop("status").distinct(),
        amount=read_number("amount"),
        billed_year=year(utc_date(read_time("billed_at"))),
    ).select(*join_keys, "payer", "billed_year", "amount")
    return (
        salted_join(
            parsed_claims.dropna(subset="amount"),
            readmissions,
            join_keys,
            "left",
            HotKeys.find(claims, join_keys),
        )
        .groupBy("payer", "billed_year")
        .agg(
            count("*").alias("claims"),
            F.sum("amount").alias("total_amount"),
            count("readmitted").alias("readmission_claims"),
            sum_where(col("readmitted"), col("amount")).alias("readmission_amount"),
        )
    )


def build_episodes_of_care(encounters: DataFrame) -> DataFrame:
    """Merge each patient's overlapping stays and readmissions into numbered episodes."""
    episodes = merge_intervals(
        get_valid_stays(encounters, lit(1).alias("members")),
        "patient",
        utc_day,
        READMISSION_DAYS,
    )
    return episodes.toDF(
        "patient", "episode_no", "episode_start", "episode_stop", "stays"
    )
