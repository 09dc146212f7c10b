"""Type inference for string columns and schema drift detection between a catalog and its data files."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    get,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    size,
    when,
)

from wardlake.functions.text import is_full_match
from wardlake.operators.frames import (
    aggregate_to_rows,
    create_small_dataframe,
    alias_columns,
    make_struct,
    get_string_columns,
    union_all,
)

# Regex, minimum length and maximum length for each type. Numbers with a leading zero are treated as
# strings to preserve ZIP codes.
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d{0,17})"
TYPE_PATTERNS = {
    "bigint": (_INTEGER_PATTERN, 1, 19),
    "date": (r"\d{4}-\d\d-\d\d", 10, 10),
    "timestamp": (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)?", 19, 25),
    "double": (_INTEGER_PATTERN + r"\.\d+", 3, math.inf),
}
INFERRED_TYPES = ("bigint", "double", "date", "timestamp", "string")
_COLUMN_KEY = ["table_name", "column_name"]


def count_text_cells(
    tables: Mapping[str, DataFrame],
    conditions: Mapping[str, Column],
    **derived_columns: Column,
) -> DataFrame:
    """Count the cells whose ``value`` satisfies each named condition, for every string column in ``tables``.

    Conditions may reference shared ``derived_columns``. All tables are scanned once in a single job, and
    only the counts are shuffled. Columns of empty tables get zero counts.
    """
    columns, cell_dfs = [], []
    for table_name, df in tables.items():
        if string_columns := get_string_columns(df):
            exploded_df = df.select(
                posexplode(array(*string_columns)).alias("column_no", "value")
            )
            cell_dfs.append(
                exploded_df.withColumn("column_no", col("column_no") + len(columns))
            )
            columns += [
                (column_no, table_name, name)
                for column_no, name in enumerate(string_columns, len(columns))
            ]
    counts = (
        union_all(cell_dfs)
        .select("*", *alias_columns(derived_columns))
        .groupBy("column_no")
        .agg(
            *(
                count(when(condition, 1)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    columns_df = create_small_dataframe(
        counts.sparkSession,
        columns,
        "column_no int, table_name string, column_name string",
    )
    return columns_df.join(counts, "column_no", "left").drop("column_no").fillna(0)


def infer_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Infer each string column's type from its value counts per type. Conflicting types yield ``choice``."""
    type_conditions = {
        f"{name}_count": col("shape") == name for name in ("null", *INFERRED_TYPES)
    }
    observed_types = array_compact(
        array(*(when(col(f"{name}_count") > 0, name) for name in INFERRED_TYPES))
    )
    inferred_type = (
        when(size(observed_types) == 0, "string")
        .when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("choice")
    )
    return count_text_cells(
        tables, type_conditions, shape=_infer_value_type(col("value"))
    ).withColumn("inferred_type", inferred_type)


def _infer_value_type(value: Column) -> Column:
    # Check the first character and length up front to skip regex matching for most values.
    value_type = when(value.isNull(), "null").when(~value.between("-", ":"), "string")
    for type_name, (pattern, min_length, max_length) in TYPE_PATTERNS.items():
        value_type = value_type.when(
            octet_length(value).between(min_length, max_length)
            & is_full_match(value, pattern),
            type_name,
        )
    return value_type.otherwise("string")


def detect_schema_drift(
    catalog: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare a catalog's column list with the schemas of the stored tables, ignoring case and order."""
    file_schema_df = create_small_dataframe(
        catalog.sparkSession,
        [
            (table_name.lower(), name.lower(), data_type)
            for table_name, df in tables.items()
            for name, data_type in df.dtypes
        ],
        "table_name string, column_name string, file_type string",
    )
    catalog_schema_df = catalog.groupBy(
        *(lower(name).alias(name) for name in _COLUMN_KEY)
    ).agg(
        F.min(lower("data_type")).alias("catalog_type"),
        bool_or("is_partition_key").alias("is_partition_key"),
        count("*").alias("entries"),
    )
    status = (
        when(col("file_type").isNull(), "only_in_catalog")
        .when(col("entries").isNull(), "only_in_files")
        .when(col("catalog_type") == col("file_type"), "match")
        .otherwise("type_differs")
    )
    return catalog_schema_df.join(file_schema_df, _COLUMN_KEY, "full").select(
        *_COLUMN_KEY,
        "catalog_type",
        "file_type",
        col("is_partition_key").eqNullSafe(True).alias("is_partition_key"),
        status.alias("status"),
    )


def compute_column_completeness(df: DataFrame) -> DataFrame:
    """Compute the row count, non-empty count and maximum length of each string column in a single pass."""
    lengths = {
        name: nullif(F.length(df[position]), lit(0))
        for position, name in enumerate(df.columns)
    }
    column_metrics = [
        make_struct(
            column_no=lit(column_no),
            column_name=lit(name),
            row_count=count("*"),
            filled_rows=count(length),
            max_length=F.max(length),
        )
        for column_no, (name, length) in enumerate(lengths.items(), 1)
    ]
    return aggregate_to_rows(df, column_metrics)
