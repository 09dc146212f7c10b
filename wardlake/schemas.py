"""Input schemas and the column lists shared by jobs and audits."""

from __future__ import annotations

from collections.abc import Iterable

from wardlake.functions.text import quoted_name

# Fields of a patient record, in file order.
PATIENT_COLUMNS = (
    "id",
    "birthdate",
    "deathdate",
    "ssn",
    "drivers",
    "passport",
    "prefix",
    "first",
    "middle",
    "last",
    "suffix",
    "maiden",
    "marital",
    "race",
    "ethnicity",
    "gender",
    "birthplace",
    "address",
    "city",
    "state",
    "county",
    "fips",
    "zip",
    "lat",
    "lon",
    "healthcare_expenses",
    "healthcare_coverage",
    "income",
)

# Patient fields that identify a person directly. De-identification drops them and audits check for them.
DIRECT_IDENTIFIERS = (
    "first",
    "middle",
    "last",
    "maiden",
    "ssn",
    "passport",
    "drivers",
    "prefix",
    "suffix",
    "address",
    "lat",
    "lon",
    "birthdate",
    "deathdate",
)

# Geographic subdivisions smaller than a state, which the strict de-identification profile also drops.
LOCAL_GEOGRAPHY = ("birthplace", "city", "county", "fips")

SILVER_COLUMNS = (
    *(name for name in PATIENT_COLUMNS if name not in DIRECT_IDENTIFIERS),
    "birth_year_bucket",
)

# Silver columns visible to analysts that could re-identify a person when combined.
QUASI_IDENTIFIERS = ("gender", "race", "ethnicity", "state", "zip", "birth_year_bucket")

# Types of the non-string patient fields. ``zip`` stays a string to preserve leading zeros.
PATIENT_TYPES = {
    "birthdate": "date",
    "deathdate": "date",
    "fips": "bigint",
    "income": "bigint",
    "lat": "double",
    "lon": "double",
    "healthcare_expenses": "double",
    "healthcare_coverage": "double",
}

# Fields of the clinical extracts, in file order.
ENCOUNTER_COLUMNS = (
    "id",
    "start",
    "stop",
    "patient",
    "organization",
    "payer",
    "encounterclass",
    "code",
    "description",
    "total_claim_cost",
    "payer_coverage",
    "reasoncode",
)
CONDITION_COLUMNS = ("start", "stop", "patient", "encounter", "code", "description")
CLAIM_COLUMNS = ("id", "patient", "encounter", "payer", "billed_at", "status", "amount")


def build_string_schema(columns: Iterable[str]) -> str:
    """Build an all-string DDL schema, so that reads cannot fail on type conversion."""
    return ", ".join(f"{quoted_name(name)} string" for name in columns)


def overflow_names(count: int) -> tuple[str, ...]:
    """Return the names of the first ``count`` overflow columns of a patient record: col28, col29, ..."""
    return tuple(f"col{len(PATIENT_COLUMNS) + offset}" for offset in range(count))


INPUT_SCHEMAS = {
    "raw_patients": build_string_schema(PATIENT_COLUMNS + overflow_names(8)),
    "patient_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "patient_updates": f"update_id bigint, delivered_on date, {build_string_schema(PATIENT_COLUMNS)}",
    "raw_encounters": f"{build_string_schema(ENCOUNTER_COLUMNS)}, loaded_on date",
    "raw_conditions": build_string_schema(CONDITION_COLUMNS),
    "raw_claims": build_string_schema(CLAIM_COLUMNS),
    "consent_events": (
        "event_id bigint, patient string, consent_given boolean, consent_date date, received_at timestamp_ntz"
    ),
    "erasure_requests": "id string, requested_on date",
    "access_log_files": "file_path string, delivered_at timestamp_ntz, body string",
    "catalog_columns": (
        "table_name string, column_name string, column_no int, data_type string, is_partition_key boolean"
    ),
}
