"""Helpers for the Spark catalog, which exposes tables by name for SQL engines and access grants."""

from __future__ import annotations

import re
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.errors import LakeError
from wardlake.functions.text import quoted_name
from wardlake.operators.frames import create_small_dataframe
from wardlake.schemas import INPUT_SCHEMAS, build_string_schema
from wardlake.session import run_concurrently, new_scratch_path
from wardlake.sources.csv_files import CSV_OPTIONS, measure_csv
from wardlake.sources.location import Location

_RAW_OPTIONS = {**CSV_OPTIONS, "multiLine": True, "recursiveFileLookup": True}


def register_csv_tables(
    spark: SparkSession, source_dir: str, database: str
) -> dict[str, DataFrame]:
    """Register each subdirectory of CSV files with headers as an external table, and return the tables by name.

    All columns are strings named after the lowercased header. Overflow columns, up to the widest record, are
    named ``col<N>`` by zero-based position. Partition discovery is disabled. Crawling again replaces the
    tables registered from ``source_dir``, drops those whose files are gone, and leaves other tables unchanged.
    """
    root = Location(spark, source_dir)
    catalog = spark.catalog
    source_tag = f"crawled from {root.qualified()}"
    children = (root / name for name in root.names() if not name.startswith((".", "_")))
    table_dirs = [child for child in children if child.is_folder() and child.size()]
    names = [
        re.sub(r"\W", "_", table_dir.path.rpartition("/")[2].lower(), flags=re.ASCII)
        for table_dir in table_dirs
    ]
    descriptions = {
        table.name: table.description
        for table in catalog.listTables(database)
        if not table.isTemporary
    }
    if conflicts := {
        name
        for name in names
        if descriptions.get(name, source_tag) != source_tag or names.count(name) > 1
    }:
        raise LakeError(
            f"these names are already in use in {database}: {sorted(conflicts)}"
        )

    csv_layouts = run_concurrently(
        spark,
        *(
            partial(measure_csv, spark, table_dir.path, **_RAW_OPTIONS)
            for table_dir in table_dirs
        ),
    )
    for name in (
        name for name, description in descriptions.items() if description == source_tag
    ):
        # The tables are external, so dropping them does not delete their files.
        spark.sql(f"DROP TABLE {database}.{quoted_name(name)}")
    tables = {}
    for name, table_dir, (header, field_count) in zip(
        names, table_dirs, csv_layouts, strict=True
    ):
        columns = [
            *map(str.lower, header),
            *(f"col{position}" for position in range(len(header), field_count)),
        ]
        schema = StructType.fromDDL(build_string_schema(columns))
        options = {k: str(v) for k, v in _RAW_OPTIONS.items()}
        qualified_name = f"{database}.{quoted_name(name)}"
        tables[name] = catalog.createTable(
            qualified_name, table_dir.qualified(), "csv", schema, source_tag, **options
        )
    return tables


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database under the shared scratch directory and return its name."""
    name = f"wardlake_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder", {"folder": new_scratch_path(spark)}
    )
    return name


def get_catalog_columns(spark: SparkSession, table_name: str) -> DataFrame:
    """Return a table's column metadata from the catalog, using the ``catalog_columns`` input schema."""
    columns = enumerate(spark.catalog.listColumns(table_name), 1)
    rows = [
        (table_name, column.name, position, column.dataType, column.isPartition)
        for position, column in columns
    ]
    return create_small_dataframe(spark, rows, INPUT_SCHEMAS["catalog_columns"])
