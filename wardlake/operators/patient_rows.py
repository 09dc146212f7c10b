"""Cleaning the patient extract: separating malformed rows and casting each column to a single type.

When a truncated record and the next record share a line, the fields beyond the 28th end up in
overflow columns named col28, col29 and so on. Such a row mixes two patients and cannot be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import StructType

from wardlake.functions.parsing import PARSERS
from wardlake.functions.text import concat_matching_names
from wardlake.schemas import PATIENT_COLUMNS


def get_overflow_columns(columns: Iterable[str]) -> list[str]:
    """Return the overflow column names, excluding regular columns such as ``color`` or ``col3``."""
    matches = (re.fullmatch(r"col([0-9]+)", name, re.IGNORECASE) for name in columns)
    return [
        match[0] for match in matches if match and int(match[1]) >= len(PATIENT_COLUMNS)
    ]


def get_malformed_rows(extract: DataFrame) -> DataFrame:
    """Return the rows with a non-null value in any overflow column, keeping all columns."""
    return extract.filter(_has_overflow(extract))


def get_well_formed_rows(extract: DataFrame) -> DataFrame:
    """Return the rows with no overflow values, including short rows, and drop the overflow columns."""
    return extract.filter(~_has_overflow(extract)).drop(
        *get_overflow_columns(extract.columns)
    )


def _has_overflow(extract: DataFrame) -> Column:
    return expr(
        " OR ".join(
            f"{name} IS NOT NULL" for name in get_overflow_columns(extract.columns)
        )
        or "false"
    )


def resolve_types(
    df: DataFrame, column_types: Mapping[str, str], losses: str | None = None
) -> DataFrame:
    """Parse each column in ``column_types`` as a ``date``, ``timestamp``, ``bigint`` or ``double``.

    A column may be a string, or a choice struct with one field per source type. Unparseable values
    become null. If ``losses`` is given, a column of that name lists the columns that failed to parse.
    """
    raw_strings = {name: as_string(df, name) for name in column_types}
    parsed = {
        name: PARSERS[data_type](raw_strings[name])
        for name, data_type in column_types.items()
    }
    if losses:
        parsed[losses] = concat_matching_names(
            {
                name: raw_strings[name].isNotNull() & parsed[name].isNull()
                for name in column_types
            }
        )
    return df.withColumns(parsed)


def as_string(df: DataFrame, column: str) -> Column:
    """Cast a column to string. For a choice struct with one field per type, use the first non-null field."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, StructType):
        return coalesce(
            *(col(column)[field_name].cast("string") for field_name in data_type.names)
        )
    return col(column).cast("string")
