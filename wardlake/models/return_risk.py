"""Logistic regression model for the risk that a patient returns within 30 days of discharge."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    log,
    log1p,
    struct,
    unix_micros,
    when,
    year,
)

from wardlake.functions.dates import days_between, utc_date
from wardlake.functions.parsing import read_date
from wardlake.functions.sampling import in_sample
from wardlake.operators.encounters import normalized_encounter_class, get_valid_stays
from wardlake.operators.frames import create_small_dataframe, alias_columns, union_all
from wardlake.operators.readmission import find_hot_patient_keys, with_return_flag
from wardlake.operators.skew import salted_join
from wardlake.operators.timeline import (
    Reach,
    largest,
    smallest,
    total,
    with_running_aggregates,
)
from wardlake.session import run_concurrently, materialize, materialize_narrow
from wardlake.sources.location import Location

ACUTE_CLASSES = ("inpatient", "emergency")
MAX_TRAINING_ROWS = 10_000_000
_OUTCOME_COLUMNS = ("patient", "stop", "returned")
_NUM_HASHED_FEATURES = 1 << 13


def build_discharge_features(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Build one row per patient and discharge time, with the ``returned`` label and point-in-time features."""
    hot_keys = find_hot_patient_keys(encounters)
    discharges = (
        with_return_flag(
            get_valid_stays(encounters, normalized_encounter_class(), "reasoncode"),
            hot_keys,
        )
        .groupBy("patient", "stop")
        .agg(
            F.min("start").alias("start"),
            *(F.max(c).alias(c) for c in ("returned", "encounterclass", "reasoncode")),
        )
    )
    history_aggs = {
        "visits": total(lit(1), Reach.THROUGH),
        "acute_visits": total(
            when(col("encounterclass").isin(*ACUTE_CLASSES), 1).otherwise(0),
            Reach.THROUGH,
        ),
        "first_stop": smallest(col("stop"), Reach.THROUGH),
        "previous_stop": largest(col("stop"), Reach.BEFORE),
    }
    demographics = patients.groupBy(col("id").alias("patient")).agg(
        year(F.min(read_date("birthdate"))).alias("birth_year"),
        F.min("gender").alias("gender"),
    )
    # Splitting hot patient keys scans the discharges three times, so materialize them in that case.
    discharges = materialize(discharges) if hot_keys.sizes else discharges
    enriched_df = salted_join(
        with_running_aggregates(
            discharges, hot_keys, unix_micros("stop"), history_aggs
        ),
        demographics,
        ["patient"],
        "left",
        hot_keys,
    )
    return enriched_df.select(
        *_OUTCOME_COLUMNS,
        "encounterclass",
        "reasoncode",
        "gender",
        *alias_columns(_derived_features()),
    )


def _derived_features() -> dict[str, Column]:
    age = year(utc_date("stop")) - col("birth_year")
    history_years = days_between("first_stop", "stop") / 365
    return {
        "age": when(age.between(0, 120), age / 100),
        "age_known": age.between(0, 120).eqNullSafe(True),
        "stay_length": log1p(days_between("start", "stop")),
        "visit_count": log("visits"),
        "visit_rate": log((col("visits") + 1) / (history_years + 2)),
        "acute_share": col("acute_visits") / col("visits"),
        "is_first_visit": col("previous_stop").isNull(),
        "time_since_previous": log1p(days_between("previous_stop", "stop")),
    }


def fit_return_model(
    discharges: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> PipelineModel:
    """Fit the model on the output of :func:`build_discharge_features`.

    Feature hashing handles high-cardinality codes and nulls. Larger inputs are sampled by hash down to about
    ``max_training_rows`` to bound the cost of each iteration. Sampling does not affect feature values.
    """
    feature_columns = [
        name for name in discharges.columns if name not in _OUTCOME_COLUMNS
    ]
    sampled_df = discharges.filter(
        in_sample(
            struct("patient", "stop"), max_training_rows / max(1, discharges.count())
        )
    )
    # One row per label with null features acts as a weak prior, so the fit is defined for any input.
    prior_df = create_small_dataframe(
        discharges.sparkSession, [(0,), (1,)], "returned int"
    )
    training_df = materialize_narrow(
        union_all([sampled_df, prior_df]).select(*feature_columns, "returned")
    )
    hasher = FeatureHasher(
        inputCols=feature_columns,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        labelCol="returned", regParam=0.01, maxIter=25, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def score_discharges(model: PipelineModel, discharges: DataFrame) -> DataFrame:
    """Return each discharge with its label and predicted ``risk``."""
    return model.transform(discharges).select(
        *_OUTCOME_COLUMNS, vector_to_array(col("probability"))[1].alias("risk")
    )


def train_and_score(
    encounters: DataFrame,
    patients: DataFrame,
    output_dir: Location,
    train_before: date,
    score_from: date,
) -> DataFrame:
    """Train on earlier discharges, save and reload the model, then score later discharges.

    ROC AUC and mean squared error for the scored discharges are saved alongside the model. Leave 30 days
    between ``train_before`` and ``score_from`` to avoid label leakage from the scoring period.
    """
    discharges = materialize(build_discharge_features(encounters, patients))
    fit_return_model(discharges.filter(utc_date("stop") < train_before)).save(
        (output_dir / "model").path
    )
    model = PipelineModel.load((output_dir / "model").path)
    scored_df = materialize(
        score_discharges(model, discharges.filter(utc_date("stop") >= score_from))
    )

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="returned"
    )
    error_stats = scored_df.agg(count("*"), avg((col("risk") - col("returned")) ** 2))
    auc, (row_count, mse) = run_concurrently(
        output_dir.spark, lambda: evaluator.evaluate(scored_df), error_stats.first
    )
    metrics = {
        "discharges": row_count,
        "area_under_roc": auc if row_count else None,
        "mean_squared_error": mse,
    }
    (output_dir / "quality.json").create_json(metrics)
    return scored_df
