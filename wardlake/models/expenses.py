"""Estimate lifetime healthcare expenses using linear regression on log-transformed amounts."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from wardlake.functions.parsing import finite_or_null

# Keeps estimates finite and positive even for extreme feature values.
_MAX_LOG_AMOUNT = 700.0

# Linear spline knots, so that very small or very large coverage amounts don't distort the rest of the fit.
_COVERAGE_KNOTS = (1e2, 1e3, 1e4, 1e5, 1e6, 1e7)


def estimate_expenses(patients: DataFrame, learn_from: Column) -> DataFrame:
    """Add ``estimated_expenses`` to silver rows, training on those that match ``learn_from`` and have positive expenses.

    The normal equation solver needs a single pass over the data. If the training set is empty, all estimates are 1.
    """
    featurized = patients.withColumns(
        {"features": _build_features(), "label": _log_amount("healthcare_expenses")}
    )
    training = featurized.filter(learn_from).dropna(subset="label")
    if training.isEmpty():
        return patients.withColumn("estimated_expenses", lit(1.0))
    model = LinearRegression(solver="normal", regParam=0.01).fit(training)
    clipped_prediction = greatest(
        least("prediction", lit(_MAX_LOG_AMOUNT)), lit(-_MAX_LOG_AMOUNT)
    )
    return model.transform(featurized).select(
        *patients.columns, exp(clipped_prediction).alias("estimated_expenses")
    )


def _log_amount(column: str) -> Column:
    """Return the natural log of the amount, or null unless it is positive and finite."""
    return log(finite_or_null(col(column)))


def _build_features() -> Column:
    """Build the feature vector from zero-imputed features, coverage spline terms and missing-value indicators."""
    birth_bucket = col("birth_year_bucket")
    log_coverage = _log_amount("healthcare_coverage")
    cohort = when(birth_bucket.between(1880, 2100), (birth_bucket - 1970) / 50)
    raw_features = [
        log_coverage,
        _log_amount("income"),
        cohort,
        # Interaction term: age has to explain more when coverage is missing.
        when(log_coverage.isNull(), cohort),
        (col("gender") == "F").cast("double"),
        (col("marital") == "M").cast("double"),
    ]
    features = [zeroifnull(feature) for feature in raw_features]
    features += [
        greatest(log_coverage - math.log(knot), lit(0.0)) for knot in _COVERAGE_KNOTS
    ]
    return array_to_vector(
        array(*features, *(feature.isNull().cast("double") for feature in raw_features))
    )
