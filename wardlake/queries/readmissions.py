"""30-day readmission queries. See ``wardlake.operators.readmission`` for the definitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.readmission import (
    flag_after_previous,
    flag_inpatient_readmissions,
)
from wardlake.operators.readmission_reports import (
    summarize_cost_by_payer,
    build_episodes_of_care,
    compute_monthly_trend,
    compute_rates_with_subtotals,
    summarize_returns_by_condition,
    summarize_returns_by_organization,
)
from wardlake.plans.gold import (
    publish_consented_summary,
    publish_readmission_summary,
    find_restated_months,
    update_monthly_counts,
)
from wardlake.plans.silver import publish_patients
from wardlake.sources.inputs import load, load_patients
from wardlake.sources.lake import Lake

SUBTOTAL_ATTRIBUTES = ("gender", "race", "state")


def readmission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold summary of encounters and 30-day readmissions by demographic group.

    An encounter of any class counts as a readmission if it starts at most 30 days after the patient's
    previous encounter ends. Demographics come only from the silver patients, joined on patient token.
    """
    lake = Lake.scratch(spark)
    publish_patients(load(spark, data_dir, "raw_patients"), lake)
    publish_readmission_summary(load(spark, data_dir, "raw_encounters"), lake)
    return lake.gold("readmission_summary").read()


def readmission_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter with the gold summary's readmission flag and the gap since the previous encounter.

    The gap is in calendar days. Overlapping encounters can have a negative gap and are also flagged.
    """
    return flag_after_previous(load(spark, data_dir, "raw_encounters"))


def inpatient_readmission_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated inpatient stays with a hospital readmission flag.

    The gap is measured from the latest discharge among earlier stays and must be 0 to 30 days. A transfer
    within a longer stay therefore does not count as a readmission or override that stay's discharge time.
    """
    return flag_inpatient_readmissions(load(spark, data_dir, "raw_encounters"))


def consented_readmission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates by gender and race for patients who have not opted out.

    Excludes patients whose latest consent event is a withdrawal or who have requested erasure.
    """
    lake = Lake.scratch(spark)
    publish_consented_summary(
        load(spark, data_dir, "raw_encounters"),
        load_patients(spark, data_dir),
        load(spark, data_dir, "consent_events"),
        load(spark, data_dir, "erasure_requests"),
        lake,
    )
    return lake.gold("consented_readmissions").read()


def readmission_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly readmission rates by encounter class, plus a trailing 12-month rate for smoothing."""
    return compute_monthly_trend(load(spark, data_dir, "raw_encounters"))


def readmission_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates over a cube of gender, race and state.

    ``level_no`` is the grouping ID: it adds 4, 2 and 1 when gender, race and state, respectively, are rolled
    up. Cells with fewer than 11 patients are ``suppressed`` to limit re-identification risk.
    """
    encounters_df = load(spark, data_dir, "raw_encounters")
    patients_df = load_patients(spark, data_dir)
    return compute_rates_with_subtotals(encounters_df, patients_df, SUBTOTAL_ATTRIBUTES)


def readmission_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of stays followed by a 30-day readmission for each diagnosis."""
    return summarize_returns_by_condition(
        load(spark, data_dir, "raw_encounters"), load(spark, data_dir, "raw_conditions")
    )


def readmission_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each organization's observed 30-day readmissions with those expected from its case mix.

    A stay's expected rate is the average over all stays with the same encounter class and reason code, so
    organizations are not penalized for treating sicker patients.
    """
    return summarize_returns_by_organization(load(spark, data_dir, "raw_encounters"))


def readmission_cost_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total and readmission billed amounts by payer and year, deduplicating resubmitted claims."""
    return summarize_cost_by_payer(
        load(spark, data_dir, "raw_encounters"), load(spark, data_dir, "raw_claims")
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's stays into numbered episodes of care, splitting on gaps of more than 30 days."""
    return build_episodes_of_care(load(spark, data_dir, "raw_encounters"))


def readmission_late_corrections(
    spark: SparkSession, data_dir: str, first_build: date = date(2025, 6, 30)
) -> DataFrame:
    """Return the months whose gold counts change when encounters loaded after ``first_build`` are added.

    A late-arriving stay can set or clear a subsequent stay's readmission flag, so published months may need
    to be restated. Only the changed months are overwritten, and they are returned with old and new counts.
    """
    encounters_df = load(spark, data_dir, "raw_encounters")
    gold_table = Lake.scratch(spark).gold("monthly_readmissions")
    initial_version = update_monthly_counts(
        encounters_df, gold_table, through=first_build
    )
    update_monthly_counts(encounters_df, gold_table)
    return find_restated_months(gold_table, since=initial_version.number)
