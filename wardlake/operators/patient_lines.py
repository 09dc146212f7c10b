"""Line-level processing of patient CSV files: classification, parsing, reconciliation and record recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    element_at,
    get,
    lit,
    octet_length,
    replace,
    right,
    size,
    trim,
    when,
)

from wardlake.functions.csv_fields import csv_fields, field_at
from wardlake.functions.text import UUID_LENGTH, UUID_PATTERN, is_full_match
from wardlake.operators.frames import compute_once
from wardlake.schemas import PATIENT_COLUMNS
from wardlake.session import materialize_with_metrics

LINE_KINDS = ("blank", "header", "short", "complete", "overflow")
_EXPECTED_FIELD_COUNT = len(PATIENT_COLUMNS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line_text`` into ``fields`` and set ``kind`` to the first match in ``LINE_KINDS``."""
    field_count = size("fields")
    kind = (
        when(trim("line_text") == "", "blank")
        .when(is_full_match(get("fields", 0), "[iI][dD]"), "header")
        .when(field_count < _EXPECTED_FIELD_COUNT, "short")
        .when(field_count == _EXPECTED_FIELD_COUNT, "complete")
        .otherwise("overflow")
    )
    return compute_once(lines, fields=csv_fields(col("line_text"))).withColumn(
        "kind", kind
    )


def parse_patient_records(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse short and complete lines into patient columns, preceded by ``extra_columns`` from ``lines``."""
    patient_fields = [
        field_at(col("fields"), index).alias(name)
        for index, name in enumerate(PATIENT_COLUMNS)
    ]
    return (
        classify_lines(lines)
        .filter(col("kind").isin("short", "complete"))
        .select(*extra_columns, *patient_fields)
    )


def get_first_records(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` records from :func:`parse_patient_records` by ``line_id``.

    The first ``2 * limit`` lines almost always contain enough records. All lines are parsed only as a fallback.
    """

    def parse_first_records(candidates: DataFrame) -> DataFrame:
        return (
            parse_patient_records(candidates, "line_id")
            .orderBy("line_id")
            .limit(limit)
            .drop("line_id")
        )

    max_line_id = (
        lines.select("line_id")
        .orderBy("line_id")
        .limit(2 * limit)
        .agg(F.max("line_id"))
        .scalar()
    )
    records, metrics = materialize_with_metrics(
        parse_first_records(lines.filter(col("line_id") <= max_line_id))
    )
    return records if metrics["rows"] == limit else parse_first_records(lines)


def get_overflow_lines(lines: DataFrame) -> DataFrame:
    """Return the lines classified as ``overflow``, unchanged."""
    return (
        _classify_overlong_lines(lines)
        .filter(col("kind") == "overflow")
        .select(*lines.columns)
    )


def _classify_overlong_lines(lines: DataFrame) -> DataFrame:
    """Classify only the lines with too many fields. Prefiltering by comma count avoids splitting most lines."""
    comma_count = octet_length("line_text") - octet_length(
        replace("line_text", lit(","))
    )
    return classify_lines(lines.filter(comma_count >= _EXPECTED_FIELD_COUNT)).filter(
        size("fields") > _EXPECTED_FIELD_COUNT
    )


def reconcile_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind and report its first overflow line number."""
    kind = col("kind")
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            *(count_if(kind == name).alias(f"{name}_lines") for name in LINE_KINDS),
            F.min(when(kind == "overflow", col("line_no"))).alias(
                "first_overflow_line"
            ),
            F.max(when(~kind.isin("blank", "header"), size("fields"))).alias(
                "max_fields"
            ),
        )
    )


def recover_trailing_records(lines: DataFrame) -> DataFrame:
    """Recover the complete record at the end of each line with too many fields, including header lines.

    Its id is concatenated onto the last field of the truncated record and can be extracted only if
    it is a UUID. ``broken_id`` identifies the truncated record, which the source must resend.
    """
    fields = col("fields")
    trailing_fields = col("second")
    trailing_id = right(element_at(fields, -_EXPECTED_FIELD_COUNT), lit(UUID_LENGTH))
    is_recoverable = is_full_match(trailing_id, f"(?i){UUID_PATTERN}")
    return compute_once(
        _classify_overlong_lines(lines),
        second=when(
            is_recoverable,
            F.slice(fields, -_EXPECTED_FIELD_COUNT, _EXPECTED_FIELD_COUNT),
        ),
    ).select(
        "line_id",
        size(fields).alias("field_count"),
        field_at(fields, 0).alias("broken_id"),
        trailing_fields.isNotNull().alias("recovered"),
        when(trailing_fields.isNotNull(), trailing_id).alias("id"),
        *(
            field_at(trailing_fields, index).alias(name)
            for index, name in enumerate(PATIENT_COLUMNS[1:], 1)
        ),
    )
