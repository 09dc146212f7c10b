"""Aggregate metrics for the finance role."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from wardlake.functions.parsing import finite_or_null
from wardlake.operators.quantiles import exact_quantile, with_ranks


def summarize_finances(
    patients: DataFrame, by: Sequence[str] = ("state", "birth_year_bucket")
) -> DataFrame:
    """Compute total expenses and coverage, exact median income and the covered share of costs per group."""
    amounts = patients.select(
        *by,
        "income",
        finite_or_null(col("healthcare_expenses")).alias("expenses"),
        finite_or_null(col("healthcare_coverage")).alias("coverage"),
    )
    return (
        with_ranks(amounts, by, "income")
        .groupBy(*by)
        .agg(
            count("*").alias("patient_rows"),
            F.sum("expenses").alias("total_expenses"),
            F.sum("coverage").alias("total_coverage"),
            exact_quantile("income", 0.5).alias("median_income"),
            try_divide(F.sum("coverage"), F.sum("coverage") + F.sum("expenses")).alias(
                "covered_share"
            ),
        )
    )
