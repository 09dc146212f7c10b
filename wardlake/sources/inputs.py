"""Input file readers. Explicit schemas avoid an extra pass for schema inference."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    struct,
    translate,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wardlake.errors import SchemaError
from wardlake.operators.access_log import LOG_FILE_SUFFIX
from wardlake.operators.patient_rows import (
    as_string,
    get_overflow_columns,
    get_well_formed_rows,
)
from wardlake.schemas import (
    INPUT_SCHEMAS,
    PATIENT_COLUMNS,
    overflow_names,
    build_string_schema,
)
from wardlake.sources.csv_files import CSV_OPTIONS, measure_csv
from wardlake.sources.location import Location
from wardlake.sources.table import Table

logger = logging.getLogger(__name__)

INPUT_FORMATS = ("parquet", "csv", "table")
MAX_BATCH_BYTES = 64 * 1024**3

_LOG_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": f"*{LOG_FILE_SUFFIX}",
    "wholetext": True,
}

# Required in any input whose schema declares them, because rows cannot be joined without these keys.
_KEY_COLUMNS = ("id", "patient")


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a Parquet input table with its declared schema, or with its stored schema if none is declared."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    )
    return reader.parquet(get_input_path(data_dir, name))


def load_all(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Load the given input tables from ``data_dir``, keyed by name."""
    return {name: load(spark, data_dir, name) for name in names}


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed rows of the patient extract in ``data_dir``."""
    return get_well_formed_rows(load(spark, data_dir, "raw_patients"))


def read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the current data at ``path``, from either a versioned table or plain Parquet files."""
    table = Table(spark, path)
    return (
        table.read()
        if table.current()
        else spark.read.option("mergeSchema", "true").parquet(path)
    )


def read_input(
    spark: SparkSession,
    source: str,
    name: str,
    input_format: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Read the input ``name`` from Parquet files, CSV files with a header, or a catalog ``table``.

    Columns are matched by name, case-insensitively, and extra columns are ignored. CSV files with
    mismatched headers are rejected. Set ``multi_line`` only if quoted fields contain line breaks,
    because it makes files unsplittable.
    """
    if input_format == "table":
        return _conform_to_schema(spark.read.table(source), name)
    if input_format == "csv":
        return _conform_to_schema(
            _read_csv(spark, source, multi_line, with_overflow=name == "raw_patients"),
            name,
        )
    stored_columns = (
        read_table_or_parquet(spark, source).columns if name == "raw_patients" else []
    )
    return spark.read.schema(_get_declared_schema(name, stored_columns)).parquet(source)


def read_with_source_schema(
    spark: SparkSession, source: str, input_format: str, multi_line: bool = False
) -> DataFrame:
    """Read any table like :func:`read_input`, but keep its source schema. CSV columns are read as strings."""
    if input_format == "csv":
        return _read_csv(spark, source, multi_line, with_overflow=False)
    return (
        spark.read.table(source)
        if input_format == "table"
        else read_table_or_parquet(spark, source)
    )


def _read_csv(
    spark: SparkSession, path: str, multi_line: bool, with_overflow: bool
) -> DataFrame:
    """Read CSV columns as strings. If ``with_overflow`` is set, add overflow columns to fit the widest record."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multi_line)
    if not with_overflow:
        return reader.schema(build_string_schema(reader.csv(path).columns)).csv(
            path, enforceSchema=False
        )
    header, field_count = measure_csv(spark, path, multiLine=multi_line)
    padded_columns = list(
        dict.fromkeys([*map(str.lower, header), *overflow_names(field_count)])
    )
    return reader.schema(build_string_schema(padded_columns[:field_count])).csv(path)


def _get_declared_schema(name: str, stored_columns: list[str]) -> str:
    """Return an input's declared schema. The patient extract's schema includes any stored overflow columns."""
    if name == "raw_patients":
        return build_string_schema(
            [*PATIENT_COLUMNS, *get_overflow_columns(stored_columns)]
        )
    return INPUT_SCHEMAS[name]


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of the input ``name``, filling missing non-key columns with nulls."""
    df = df.toDF(*(column.strip().lower() for column in df.columns))
    schema = StructType.fromDDL(_get_declared_schema(name, df.columns))
    if missing_columns := [
        column for column in schema.names if column not in df.columns
    ]:
        if any(key in missing_columns for key in _KEY_COLUMNS):
            raise SchemaError(
                f"this is not {name}, as it lacks the columns {missing_columns}"
            )
        logger.warning(
            "%s lacks the columns %s, which are read as null", name, missing_columns
        )
        df = df.withColumns(dict.fromkeys(missing_columns, lit(None)))
    return df.select(
        *(
            as_string(df, field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def read_landing_stream(
    spark: SparkSession, path: str, name: str, use_source_format: bool = False
) -> DataFrame:
    """Stream the input ``name`` from the landing directory ``path``.

    Reads Parquet by default. With ``use_source_format``, reads the source system's format: gzipped JSON for
    the audit log, text for patient lines, and otherwise CSV with a header and the declared columns in order.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    if not use_source_format:
        return reader.schema(INPUT_SCHEMAS[name]).parquet(path)
    if name == "access_log_files":
        return _select_log_file_columns(reader.text(path, **_LOG_OPTIONS))
    if name == "patient_lines":
        return _read_text_lines(reader, path)
    return (
        reader.schema(INPUT_SCHEMAS[name])
        .options(**CSV_OPTIONS, multiLine=True, enforceSchema=False)
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, with ``file_name`` and ``line_text`` columns."""
    return _read_text_lines(spark.read, path)


def _read_text_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    return reader.text(path).select(
        "_metadata.file_name", col("value").alias("line_text")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a 1-based ``line_no`` and a ``line_id`` that sorts by file and line.

    Lines are numbered within each file split and then offset by the line counts of the preceding splits,
    which avoids processing a large file in a single task.
    """
    split_keys = ["file_path", "file_block_start"]
    lines_df = spark.read.text(path).select(
        *(f"_metadata.{name}" for name in (*split_keys, "file_name")),
        col("value").alias("line_text"),
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .count()
        .withColumn("offset", F.sum("count").over(file_window) - col("count"))
    )
    split_row_number = row_number().over(
        Window.partitionBy(*split_keys).orderBy("read_order")
    )
    return (
        lines_df.withColumn("read_order", monotonically_increasing_id())
        .withColumn("in_split", split_row_number)
        .join(offsets_df, split_keys)
        .withColumn("line_no", col("offset") + col("in_split"))
        .select(
            struct("file_path", "line_no").alias("line_id"),
            "file_name",
            "line_no",
            "line_text",
        )
    )


def read_access_log(
    spark: SparkSession, root: str, day: date | None = None
) -> DataFrame:
    """Read gzipped JSON from ``yyyy/MM/dd`` directories, one row per file. ``day`` limits listing to its directory."""
    log_dir = Location(spark, f"{root}/{day:%Y/%m/%d}" if day else root)
    return _select_log_file_columns(
        spark.read.text(
            [log_dir.path] if day is None or log_dir.exists() else [], **_LOG_OPTIONS
        )
    )


def _select_log_file_columns(files_df: DataFrame) -> DataFrame:
    partition_date = regexp_extract(
        "_metadata.file_path", r"(\d{4}/\d\d/\d\d)/[^/]*$", 1
    )
    return files_df.select(
        "_metadata.file_path",
        translate(partition_date, "/", "-")
        .try_cast("timestamp_ntz")
        .alias("delivered_at"),
        col("value").alias("body"),
    )
