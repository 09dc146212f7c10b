"""Helpers for CSV files whose records may have more fields than their header."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rtrim, size

from wardlake.errors import SchemaError
from wardlake.functions.csv_fields import csv_fields
from wardlake.schemas import build_string_schema

CSV_OPTIONS = {"header": True, "escape": '"'}

_CORRUPT_RECORD_COLUMN = "_misfit_record"


def measure_csv(
    spark: SparkSession, path: str, **options: str | bool
) -> tuple[list[str], int]:
    """Return the header of the files at ``path`` and the maximum field count across the header and records.

    Spark truncates each record to the given schema and maps fields by position. This single pass finds
    the required schema width, and raises ``SchemaError`` if the files have different headers.
    """
    options = {**CSV_OPTIONS, **options}
    header = spark.read.options(**options).csv(path).columns
    if not header:
        return [], 0
    strict_reader = spark.read.options(
        **options,
        enforceSchema=False,
        columnPruning=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    records_df = strict_reader.schema(
        build_string_schema([*header, _CORRUPT_RECORD_COLUMN])
    ).csv(path)
    # Spark disallows queries that reference only the corrupt record column, so count a data column too.
    aggregates = F.max(
        size(csv_fields(rtrim(col(_CORRUPT_RECORD_COLUMN), lit("\r\n"))))
    ), count(records_df[0])
    try:
        max_field_count, _ = records_df.agg(*aggregates).first()
    except (Py4JJavaError, PySparkException) as error:
        if "CSV header" in str(error):
            raise SchemaError(
                f"the files at {path} do not all have the header {header}"
            ) from error
        raise
    return header, max(len(header), max_field_count or 0)
