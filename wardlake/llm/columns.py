"""Helpers for adding columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_json, inline, lit


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Flatten an expensive struct expression into columns, replacing existing columns with the same names.

    The struct is wrapped in a generator (``explode``), which blocks predicate pushdown, so it is
    evaluated only once per row.
    """
    tmp_col = unique_column_name(df, "record")
    df = df.withColumn(tmp_col, explode(array(struct_expr)))
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def array_literal(value: Any, data_type: str) -> Column:
    """Encode a list of any length as a single literal of SQL type ``data_type``. Pass structs as dicts.

    Alias any column derived from it, or Spark will include the entire list in the generated column name.
    """
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, records: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory records and a DDL ``schema`` string."""
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(records, f"array<struct<{schema}>>"))
    )
