"""Silver-layer queries: tokenization, de-identified patients and encounters, and role-based views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.deidentify import (
    STANDARD,
    STRICT,
    DeidentificationProfile,
    with_demographics,
)
from wardlake.operators.free_text import redact_descriptions
from wardlake.plans.crosswalk import Crosswalk
from wardlake.plans.silver import (
    publish_encounters,
    publish_patients,
    publish_shifted_encounters,
    count_rows_per_token,
    tokenize_tables,
)
from wardlake.plans.views import create_role_view, resolve_sql_relation
from wardlake.sources.inputs import get_input_path, load, load_patients
from wardlake.sources.lake import Lake


def deidentify_patients(
    spark: SparkSession, data_dir: str, profile: DeidentificationProfile = STANDARD
) -> DataFrame:
    """Build the silver patient table by removing direct identifiers from the extract.

    Drops names, identity numbers, addresses, coordinates and exact dates. IDs are replaced with random tokens,
    ZIP codes are truncated to three characters, and birthdates are generalized to five-year buckets. Rows with
    two concatenated records are quarantined. All other rows are kept, with unparseable numbers set to null.
    """
    lake = Lake.scratch(spark)
    publish_patients(load(spark, data_dir, "raw_patients"), lake, profile)
    return lake.silver("patients").read()


def deidentify_patients_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver patient table with the strict profile, for consumers who do not need detailed geography.

    Unlike the standard profile, this drops locations below state level, keeps the three-digit prefix only for
    well-formed ZIP codes, and groups all patients born before 1940 into one bucket.
    """
    return deidentify_patients(spark, data_dir, STRICT)


def patient_token_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restricted crosswalk after processing the extract, the updates, and a replay of the updates.

    Each source ID maps to one immutable random token, so join keys stay stable across tables written at
    different times. This invariant is verified after every run, and the replay adds no rows.
    """
    crosswalk = Crosswalk(Lake.scratch(spark))
    updates = load(spark, data_dir, "patient_updates")
    for patients in (load_patients(spark, data_dir), updates, updates):
        crosswalk.extend(patients.select("id"))
        crosswalk.verify()
    return crosswalk.table.read()


def deidentify_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver encounter table, which joins to silver patients on the patient token.

    Tokenizes patient and encounter IDs, reduces timestamps to a year and a length of stay, and drops free
    text. Encounters with a missing or unknown patient are quarantined.
    """
    lake = _build_lake_with_tokens(spark, data_dir)
    publish_encounters(load(spark, data_dir, "raw_encounters"), lake)
    return lake.silver("encounters").read()


def date_shifted_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters of known patients, with dates shifted back by a secret per-patient offset in days.

    Silver keeps only the year, which is too coarse for readmission analysis. Date shifting masks the actual
    dates while preserving the order of each patient's encounters and the intervals between them.
    """
    lake = _build_lake_with_tokens(spark, data_dir)
    publish_shifted_encounters(load(spark, data_dir, "raw_encounters"), lake)
    return lake.restricted("shifted_encounters").read()


def redact_encounter_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact identifiers from encounter descriptions so the remaining text can be used.

    Masks case-insensitive matches of the patient's own name, address, birthdate and identity numbers, plus
    any text matching an SSN, phone number, license number, date or email pattern.
    """
    descriptions = load(spark, data_dir, "raw_encounters").selectExpr(
        "id AS encounter_id", "patient", "description"
    )
    return redact_descriptions(descriptions, load_patients(spark, data_dir)).drop(
        "patient"
    )


def tokenize_clinical_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the clinical tables and return per-patient row counts for checking referential integrity.

    Copies encounters, conditions and claims, replacing patient IDs with tokens from a shared crosswalk.
    The counts are computed from the tokenized copies and match the per-patient source counts.
    """
    lake = _build_lake_with_tokens(spark, data_dir)
    tables_by_metric = {
        "encounter_rows": "encounters",
        "condition_rows": "conditions",
        "claim_rows": "claims",
    }
    tokenize_tables(
        {
            name: load(spark, data_dir, f"raw_{name}")
            for name in tables_by_metric.values()
        },
        lake,
    )
    return count_rows_per_token(lake, tables_by_metric)


def encounter_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join encounters of known patients to their generalized demographics.

    Duplicate patient rows in the extract fan out to one output row per match. The join is salted to handle
    skew, since the placeholder ID for unidentified patients accounts for a large share of encounters.
    """
    return with_demographics(
        load(spark, data_dir, "raw_encounters"), load_patients(spark, data_dir)
    )


def demographics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The released patients as analysts see them through ``vw_patient_demographics``: no money, no places."""
    return _read_role_view(spark, data_dir, "demographics")


def financials_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read released patients via the finance view ``vw_patient_financials`` (IDs and amounts only)."""
    return _read_role_view(spark, data_dir, "financials")


def _build_lake_with_tokens(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    Crosswalk(lake).extend(load_patients(spark, data_dir).select("id"))
    return lake


def _read_role_view(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    source = resolve_sql_relation(spark, get_input_path(data_dir, "released_patients"))
    return spark.table(create_role_view(spark, role, source))
