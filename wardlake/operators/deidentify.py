"""Removal and generalisation of identifying attributes, based on the HIPAA Safe Harbor method.

Ids pass through these operators unchanged. Jobs replace them with tokens from a stored crosswalk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, year

from wardlake.functions.dates import days_between, utc_date
from wardlake.functions.parsing import read_number
from wardlake.functions.privacy import (
    OLDEST_BUCKET,
    birth_year_bucket,
    populous_zip_prefix,
    shift_date,
    valid_zip_prefix,
    zip_prefix,
)
from wardlake.operators.encounters import with_parsed_timestamps
from wardlake.operators.patient_rows import resolve_types
from wardlake.operators.skew import salted_join
from wardlake.schemas import (
    DIRECT_IDENTIFIERS,
    LOCAL_GEOGRAPHY,
    PATIENT_TYPES,
    QUASI_IDENTIFIERS,
    SILVER_COLUMNS,
)


@dataclass(frozen=True)
class DeidentificationProfile:
    """De-identification settings: columns to drop, ZIP truncation, and the bucket that pools the oldest patients."""

    dropped: tuple[str, ...]
    shorten_zip: Callable[[str], Column]
    oldest_bucket: int | None = None

    @property
    def columns(self) -> list[str]:
        """The columns that may be published."""
        return [name for name in SILVER_COLUMNS if name not in self.dropped]


STANDARD = DeidentificationProfile(DIRECT_IDENTIFIERS, zip_prefix)
STRICT = DeidentificationProfile(
    DIRECT_IDENTIFIERS + LOCAL_GEOGRAPHY, valid_zip_prefix, OLDEST_BUCKET
)
SAFE_HARBOR = DeidentificationProfile(
    STRICT.dropped, populous_zip_prefix, OLDEST_BUCKET
)
PROFILES = {"standard": STANDARD, "strict": STRICT, "safe-harbor": SAFE_HARBOR}


def generalize_patients(
    patients: DataFrame,
    profile: DeidentificationProfile = STANDARD,
    *extra_columns: str,
) -> DataFrame:
    """Generalise patients and select the profile's silver columns, followed by ``extra_columns``.

    The selection is an allowlist, so new source columns never reach the output.
    """
    bucket = birth_year_bucket("birthdate")
    if profile.oldest_bucket:
        bucket = when(bucket < profile.oldest_bucket, profile.oldest_bucket).otherwise(
            bucket
        )
    types = {
        name: data_type
        for name, data_type in PATIENT_TYPES.items()
        if name in profile.columns
    }
    return (
        resolve_types(patients, types)
        .withColumns({"zip": profile.shorten_zip("zip"), "birth_year_bucket": bucket})
        .select(*profile.columns, *extra_columns)
    )


def generalize_encounters(encounters: DataFrame) -> DataFrame:
    """Drop free text and replace exact timestamps with the start year and length of stay."""
    return with_parsed_timestamps(encounters).select(
        "id",
        "patient",
        year(utc_date("start")).alias("start_year"),
        days_between("start", "stop").alias("stay_days"),
        "encounterclass",
        "code",
        "reasoncode",
        read_number("total_claim_cost").alias("total_claim_cost"),
    )


def shift_encounter_dates(encounters: DataFrame, secret_column: str) -> DataFrame:
    """Replace the timestamps with ``start_date`` and ``stop_date``, shifted according to ``secret_column``.

    Using one secret per patient hides the real dates but preserves the intervals between their encounters.
    """
    shifted_dates = {
        f"{name}_date": shift_date(name, secret_column) for name in ("start", "stop")
    }
    return (
        with_parsed_timestamps(encounters)
        .withColumns(shifted_dates)
        .drop("start", "stop", secret_column)
    )


def with_demographics(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Join each encounter to the generalised demographics of every matching patient row, then drop the patient id."""
    visits = encounters.select(
        "patient", col("id").alias("encounter_id"), "encounterclass"
    )
    demographics = generalize_patients(patients).select(
        col("id").alias("patient"), *QUASI_IDENTIFIERS
    )
    return salted_join(visits, demographics, ["patient"]).drop("patient")
