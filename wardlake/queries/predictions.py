"""Prediction queries that apply statistical models to the input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.models.access_anomalies import score_daily_anomalies
from wardlake.models.expenses import estimate_expenses
from wardlake.models.linkage import link_patients
from wardlake.models.return_risk import train_and_score
from wardlake.models.segments import segment_patients
from wardlake.operators.access_log import StorageConfig
from wardlake.operators.frames import union_all
from wardlake.sources.inputs import load, load_patients
from wardlake.sources.lake import Lake


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2023, 12, 1),
    score_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Score 30-day readmission risk for discharges from ``score_from`` onward to prioritize follow-up care.

    Trains a logistic regression on discharges before ``train_before``, using only features available on the
    discharge date. The model is saved with its evaluation metrics, then reloaded for scoring.
    """
    encounters = load(spark, data_dir, "raw_encounters")
    patients = load_patients(spark, data_dir)
    model_dir = Lake.scratch(spark).root / "models" / "return_risk"
    return train_and_score(encounters, patients, model_dir, train_before, score_from)


def expense_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate healthcare expenses of released patients for imputation and outlier detection.

    Rows whose token starts with 0, 1 or 2 are flagged ``held_out`` and excluded from training, so they can be
    used to evaluate the estimates.
    """
    is_holdout = col("id").rlike("^[012]").eqNullSafe(True)
    estimates = estimate_expenses(
        load(spark, data_dir, "released_patients"), learn_from=~is_holdout
    )
    return estimates.select(
        "id", "healthcare_expenses", is_holdout.alias("held_out"), "estimated_expenses"
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute healthcare utilization per patient and assign each patient to one of five segments.

    Uses k-means on log-transformed counts of total, inpatient and emergency stays and days in care.
    """
    return segment_patients(load(spark, data_dir, "raw_encounters"))


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each principal's active days for review by deviation from that principal's baseline.

    Each row contains the daily metrics, an ``anomaly_score``, and the most anomalous metric.
    """
    return score_daily_anomalies(
        load(spark, data_dir, "access_log_files"), StorageConfig.configured(spark)
    )


def probabilistic_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each patient ID in the extract and updates to the most likely person.

    Matches on names, birthdates and addresses to find duplicate registrations that share no identity
    number. ``match_probability`` is the probability of the ID's best match, or null if it has none.
    """
    return link_patients(
        union_all(
            [load_patients(spark, data_dir), load(spark, data_dir, "patient_updates")]
        )
    )
