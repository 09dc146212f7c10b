"""K-means segmentation of patients by healthcare utilization."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, log1p

from wardlake.functions.dates import days_between
from wardlake.operators.encounters import normalized_encounter_class, get_valid_stays
from wardlake.session import run_concurrently, materialize, materialize_with_metrics

UTILIZATION_COLUMNS = ("stays", "inpatient_stays", "emergency_stays", "stay_days")


def compute_utilization(encounters: DataFrame) -> DataFrame:
    """Compute ``UTILIZATION_COLUMNS`` for each patient with at least one valid stay."""
    encounter_class = col("encounterclass")
    return (
        get_valid_stays(encounters, normalized_encounter_class())
        .groupBy("patient")
        .agg(
            count("*").alias("stays"),
            count_if(encounter_class == "inpatient").alias("inpatient_stays"),
            count_if(encounter_class == "emergency").alias("emergency_stays"),
            F.sum(days_between("start", "stop")).alias("stay_days"),
        )
    )


def segment_patients(
    encounters: DataFrame, segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Add a ``segment`` to the output of :func:`compute_utilization` by clustering log-transformed counts.

    Many patients have identical counts, so k-means is fitted on distinct feature vectors weighted by patient
    count. It runs ``num_runs`` times with different seeds, keeping the model with the lowest training cost.
    """
    features = array_to_vector(
        array(*(log1p(name) for name in UTILIZATION_COLUMNS))
    ).alias("features")
    utilization_df, metrics = materialize_with_metrics(compute_utilization(encounters))
    if not metrics["rows"]:
        return utilization_df.withColumn("segment", lit(0))

    training_df = materialize(
        utilization_df.groupBy(*UTILIZATION_COLUMNS).count().select(features, "count")
    )
    estimators = [
        KMeans(
            k=segments,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=30,
            tol=0.01,
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        utilization_df.sparkSession,
        *(partial(estimator.fit, training_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(utilization_df.select("*", features)).drop("features")
