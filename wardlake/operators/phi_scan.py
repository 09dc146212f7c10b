"""Scanning any table for protected health information (PHI) by column name and by value pattern.

Reports contain only counts, never the matched text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from wardlake.operators.catalog import count_text_cells
from wardlake.operators.frames import create_small_dataframe
from wardlake.operators.text_profile import value_counts
from wardlake.schemas import DIRECT_IDENTIFIERS

# Regular expression for each identifier type.
IDENTIFIER_PATTERNS = {
    "ssn": "[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": "[0-9]{3}-[0-9]{3}-[0-9]{4}",
    "licence": "D[0-9]{8}",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    # Anchored to the start of the local part, which keeps matching linear on long tokens.
    "email": r"(?:\G|(?<![A-Za-z0-9._-]))[A-Za-z0-9._-]++@[A-Za-z0-9-]++\.[A-Za-z]+",
}


def identifier_columns(rows: DataFrame) -> DataFrame:
    """Report whether each direct identifier column is present, with its populated and distinct value counts."""
    present_columns = [
        name for name in DIRECT_IDENTIFIERS if name in map(str.lower, rows.columns)
    ]
    counts = create_small_dataframe(
        rows.sparkSession,
        [(name, None, 0) for name in DIRECT_IDENTIFIERS],
        "column_name string, column_value string, occurrences bigint",
    )
    if present_columns:
        string_values = rows.select(
            *(col(name).cast("string").alias(name) for name in present_columns)
        )
        counts = counts.unionByName(
            value_counts(string_values, present_columns).dropna()
        )
    totals = counts.groupBy(col("column_name").alias("identifier")).agg(
        F.sum("occurrences").alias("filled_rows"),
        count("column_value").alias("distinct_values"),
    )
    return totals.select(
        "identifier",
        col("identifier").isin(present_columns).alias("present"),
        rows.select(count("*")).scalar().alias("row_count"),
        "filled_rows",
        "distinct_values",
    )


def count_pattern_matches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values that contain a match, for each string column and identifier pattern."""
    value = col("value")
    match_conditions = {
        name: _may_match(name, value) & value.rlike(pattern)
        for name, pattern in IDENTIFIER_PATTERNS.items()
    }
    return (
        count_text_cells(tables, {"filled_rows": value.isNotNull(), **match_conditions})
        .unpivot(
            ["table_name", "column_name", "filled_rows"],
            list(match_conditions),
            "pattern",
            "hit_rows",
        )
        .select("table_name", "column_name", "pattern", "filled_rows", "hit_rows")
        .withColumn("hit_rate", try_divide("hit_rows", "filled_rows"))
    )


def _may_match(pattern_name: str, value: Column) -> Column:
    """Return a cheap prefilter with no false negatives. Hyphenated digit patterns share one, so it runs once."""
    if marker := {"licence": "D", "email": "@"}.get(pattern_name):
        return value.contains(marker)
    return value.contains("-") & value.rlike("-[0-9]{2,3}-")
