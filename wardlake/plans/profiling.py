"""Jobs that profile tables. Profiles contain raw values, so they are stored in the restricted zone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType

from wardlake.operators.frames import get_string_columns
from wardlake.operators.numeric_profile import (
    compute_correlations,
    describe_numeric_columns,
    compute_histograms,
)
from wardlake.operators.patient_rows import get_well_formed_rows
from wardlake.operators.text_profile import profile_columns, top_values
from wardlake.session import run_concurrently
from wardlake.sources.commit_log import Change
from wardlake.sources.lake import Lake
from wardlake.sources.table import Table

# Profile columns that expose a raw value from an individual row.
_RAW_VALUE_COLUMNS = (
    "top_value",
    "column_value",
    "numeric_min",
    "numeric_max",
    "min_value",
    "max_value",
)


def profile_patients(extract_df: DataFrame, lake: Lake) -> DataFrame:
    """Save and return a profile of the extract's well-formed rows, used to find identifying columns."""
    return _save_profile(
        profile_columns(get_well_formed_rows(extract_df)), lake, "patient_profile"
    )


def profile_table(df: DataFrame, lake: Lake, name: str) -> dict[str, DataFrame]:
    """Save each section of a profile that the table has the columns for, as ``profile_NAME_SECTION``."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    sections = {}
    if get_string_columns(df):
        sections.update(texts=profile_columns(df), top_values=top_values(df))
    if numeric_columns:
        sections.update(
            numbers=describe_numeric_columns(df, numeric_columns),
            histograms=compute_histograms(df, numeric_columns),
        )
    if len(numeric_columns) > 1:
        sections.update(correlations=compute_correlations(df, numeric_columns))
    save_tasks = [
        partial(_save_profile, profile, lake, f"profile_{name}_{section}")
        for section, profile in sections.items()
    ]
    return dict(zip(sections, run_concurrently(lake.spark, *save_tasks), strict=True))


def is_profile_table(name: str) -> bool:
    """Return whether the restricted table with this name is a profile."""
    return name == "patient_profile" or name.startswith("profile_")


def list_profile_tables(lake: Lake) -> list[Table]:
    """Return all profile tables in the lake."""
    tables = (
        lake.restricted(name)
        for name in (lake.root / "restricted").names()
        if is_profile_table(name)
    )
    return [table for table in tables if table.current()]


def redact_raw_values(profile: Table, run_id: str) -> None:
    """Null out a profile's raw values. They are not linked to patient ids, so an erasure must redact them all."""
    profile_df = profile.read()
    null_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in profile_df.dtypes
        if name in _RAW_VALUE_COLUMNS
    }
    if (
        null_columns
        and not profile_df.dropna("all", subset=list(null_columns)).isEmpty()
    ):
        profile.rewrite(profile_df.withColumns(null_columns), Change("erase", run_id))


def _save_profile(profile: DataFrame, lake: Lake, name: str) -> DataFrame:
    table = lake.restricted(name)
    table.replace(profile, Change("profile"))
    return table.read()
