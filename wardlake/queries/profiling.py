"""Data profiling queries: exact and approximate profiles, drift detection and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.functions.sampling import in_sample
from wardlake.operators.associations import compute_associations
from wardlake.operators.finance import summarize_finances
from wardlake.operators.frames import report_per_table
from wardlake.operators.numeric_profile import (
    compute_correlations,
    describe_numeric_columns,
    compute_histograms,
)
from wardlake.operators.patient_lines import get_first_records
from wardlake.operators.sketches import (
    estimate_active_patients,
    estimate_cost_quantiles,
    distinct_estimates,
    find_frequent_values,
)
from wardlake.operators.text_profile import (
    compute_distribution_drift,
    profile_columns,
    top_values,
)
from wardlake.plans.profiling import profile_patients
from wardlake.sources.inputs import load, load_all, load_patients
from wardlake.sources.lake import Lake

AMOUNT_COLUMNS = ("healthcare_expenses", "healthcare_coverage", "income")
NUMERIC_COLUMNS = (*AMOUNT_COLUMNS, "birth_year_bucket")
CATEGORY_COLUMNS = (
    "marital",
    "race",
    "ethnicity",
    "gender",
    "city",
    "state",
    "county",
    "zip",
)
DRIFT_COLUMNS = ("marital", "race", "ethnicity", "gender", "state")


def patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the patient extract to find potential identifiers.

    Reports exact null, distinct and unique counts, the most frequent value, string lengths, and the range of
    values that parse as numbers. The profile contains raw values, so it is saved in the restricted zone.
    """
    return profile_patients(load(spark, data_dir, "raw_patients"), Lake.scratch(spark))


def profile_first_rows(
    spark: SparkSession, data_dir: str, sample_rows: int = 5_000
) -> DataFrame:
    """Profile the first usable records of a new CSV extract: null count, distinct count and top value."""
    return profile_columns(
        get_first_records(load(spark, data_dir, "patient_lines"), sample_rows)
    ).selectExpr(
        "column_name",
        "row_count AS sample_rows",
        "null_count",
        "distinct_count",
        "top_value",
        "top_count",
    )


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each encounter column to reveal placeholders and variants."""
    return top_values(load(spark, data_dir, "raw_encounters"))


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean, exact quantiles, dispersion and skewness of each numeric silver column."""
    return describe_numeric_columns(
        load(spark, data_dir, "released_patients"), NUMERIC_COLUMNS
    )


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten equal-width bins per numeric silver column for the profile report, including empty bins."""
    return compute_histograms(
        load(spark, data_dir, "released_patients"), NUMERIC_COLUMNS
    )


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of numeric silver columns, using rows where both are non-null."""
    return compute_correlations(
        load(spark, data_dir, "released_patients"), sorted([*NUMERIC_COLUMNS, "fips"])
    )


def profile_category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of each categorical silver column with the other columns, from 0 to 1.

    Uses the uncertainty coefficient for categorical targets and the correlation ratio for amounts.
    Suppressing a column is ineffective if it can be inferred from a published one.
    """
    return compute_associations(
        load(spark, data_dir, "released_patients"), CATEGORY_COLUMNS, AMOUNT_COLUMNS
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demographic drift between each delivery and the baseline extract to detect upstream changes.

    Returns one row per delivery and column, with the null rate, values absent from the baseline, and a
    ``distance`` from 0 (identical distributions) to 1 (disjoint distributions).
    """
    updates = load(spark, data_dir, "patient_updates")
    baseline = load_patients(spark, data_dir)
    drift = compute_distribution_drift(updates, baseline, DRIFT_COLUMNS, "delivered_on")
    return drift.withColumnRenamed("day_rows", "delivery_rows")


def financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize expenses, coverage, coverage ratio and exact median income by state and birth cohort."""
    return summarize_finances(load(spark, data_dir, "released_patients"))


def stable_patient_sample(
    spark: SparkSession, data_dir: str, share: float = 0.05
) -> DataFrame:
    """Return all encounters for a deterministic sample of patients, providing full histories for development.

    Sampling depends only on the patient ID, so membership is stable as the data grows.
    """
    sampled = load(spark, data_dir, "raw_encounters").filter(
        in_sample(col("patient"), share)
    )
    return sampled.select("id", "patient", "start", "stop", "encounterclass")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column in the large clinical tables.

    Runs in a single pass without shuffling column values. Row and null counts are exact.
    """
    tables = load_all(spark, data_dir, "raw_encounters", "raw_conditions", "raw_claims")
    return report_per_table(tables, distinct_estimates)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost percentiles per encounter class, with a relative rank error of at most 0.001."""
    return estimate_cost_quantiles(load(spark, data_dir, "raw_encounters"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of encounter rows, such as placeholder patient IDs.

    Hot keys distort rates and cause join skew. Keys with a frequency as low as 0.5% may also be returned.
    """
    key_columns = ["patient", "organization", "payer", "reasoncode"]
    return find_frequent_values(load(spark, data_dir, "raw_encounters"), key_columns)


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each organization's distinct patients per month and over the trailing 12 months.

    The trailing estimate merges 12 monthly sketches, so patients with multiple visits are counted once.
    """
    return estimate_active_patients(load(spark, data_dir, "raw_encounters"))
