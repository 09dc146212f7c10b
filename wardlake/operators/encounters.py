"""Parsing, validation and deduplication of raw encounters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, struct, when

from wardlake.functions.dates import utc_date
from wardlake.functions.parsing import read_number, read_time
from wardlake.functions.text import normalize_text
from wardlake.operators.frames import compute_once

# The most recently loaded row of an encounter is kept; the other columns are deterministic tie-breakers.
_DEDUP_ORDER_COLUMNS = (
    "loaded_on",
    "stop",
    "start",
    "patient",
    "encounterclass",
    "total_claim_cost",
)


def with_parsed_timestamps(encounters: DataFrame) -> DataFrame:
    """Parse ``start`` and ``stop`` as timestamps; unparseable values become null."""
    return compute_once(encounters, start=read_time("start"), stop=read_time("stop"))


def normalized_encounter_class() -> Column:
    """Return ``encounterclass`` with case and whitespace normalised."""
    return normalize_text("encounterclass").alias("encounterclass")


def get_valid_stays(encounters: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return ``patient``, parsed timestamps and ``extra_columns`` of rows with a patient and ``start <= stop``."""
    stays = encounters.select("patient", "start", "stop", *extra_columns).filter(
        col("patient").isNotNull()
    )
    return with_parsed_timestamps(stays).filter(col("start") <= col("stop"))


def rejected_encounters(encounters: DataFrame, reason_column: str) -> DataFrame:
    """Return the raw rows that fail validation, with the rejection reason in ``reason_column``."""
    parsed = compute_once(
        encounters, _start=read_time("start"), _stop=read_time("stop")
    )
    reason = _rejection_reason(col("_start"), col("_stop"))
    return parsed.select(*encounters.columns, reason.alias(reason_column)).dropna(
        subset=reason_column
    )


def _rejection_reason(start: Column, stop: Column) -> Column:
    """Return the reason an encounter fails validation, or null if it is valid. A null ``stop`` is allowed."""
    return (
        when(col("id").isNull(), "missing_id")
        .when(col("patient").isNull(), "missing_patient")
        .when(start.isNull(), "unreadable_start")
        .when(stop < start, "stop_before_start")
    )


def deduplicate_encounters(encounters: DataFrame) -> DataFrame:
    """Return the latest valid row per encounter id, typed, with the id's number of valid rows in ``versions``."""
    valid_encounters = (
        with_parsed_timestamps(encounters)
        .filter(_rejection_reason(col("start"), col("stop")).isNull())
        .withColumns(
            {
                "encounterclass": normalized_encounter_class(),
                "total_claim_cost": read_number("total_claim_cost"),
            }
        )
    )
    return (
        valid_encounters.groupBy(col("id").alias("encounter_id"))
        .agg(
            F.max(struct(*_DEDUP_ORDER_COLUMNS)).alias("current"),
            count("*").alias("versions"),
        )
        .select("encounter_id", "current.*", "versions")
        .select(
            "encounter_id",
            "patient",
            "start",
            "stop",
            "encounterclass",
            "total_claim_cost",
            "loaded_on",
            date_format(utc_date("start"), "yyyy-MM").alias("start_month"),
            "versions",
        )
    )
