"""General-purpose DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from wardlake.session import run_concurrently


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return struct(*alias_columns(fields))


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that are expensive to compute, evaluating each once per row.

    Spark inlines the expression of an ordinary column into every filter that references it. It cannot do
    so for the output of a generator, while filters on the other columns are still pushed down to the scan.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    column_order = dict.fromkeys([*rows.columns, *columns])
    return rows.select(
        *passthrough_columns, inline(array(make_struct(**columns)))
    ).select(*column_order)


def aggregate_to_rows(
    rows: DataFrame, agg_structs: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute structs of aggregates in a single pass, and return one row per group and struct."""
    return (
        rows.groupBy(*by)
        .agg(array(*agg_structs).alias("_records"))
        .select(*by, inline("_records"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def report_per_table(
    tables: Mapping[str, DataFrame], build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build the same report for each table concurrently, and union the results with a leading ``table_name``."""
    spark = next(iter(tables.values())).sparkSession
    reports = run_concurrently(
        spark, *(partial(build_report, rows) for rows in tables.values())
    )
    return union_all(
        rows.select(lit(name).alias("table_name"), "*")
        for name, rows in zip(tables, reports, strict=True)
    )


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def create_small_dataframe(
    spark: SparkSession, data: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of metadata, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def top_n_per_group(
    rows: DataFrame, by: str, order_by: Sequence[Column], limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies a limit of up to 1,000 before the shuffle, so a group may be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(by).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).where(col(rank_column) <= limit)
