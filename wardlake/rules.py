"""Declarative data quality rules that can be run against any table."""

from __future__ import annotations

from wardlake.functions.privacy import (
    BIRTH_BUCKET_YEARS,
    OLDEST_BUCKET,
    RESTRICTED_ZIP_PREFIXES,
    ZIP_PREFIX_LENGTH,
)
from wardlake.functions.text import UUID_PATTERN
from wardlake.operators.checks import (
    RowCheck,
    RowCountCheck,
    SchemaCheck,
    expect_column_absent,
    expect_complete,
    expect_matches,
    expect_not_null,
)
from wardlake.schemas import DIRECT_IDENTIFIERS, LOCAL_GEOGRAPHY, SILVER_COLUMNS

ID_COMPLETE = expect_complete("id_complete", "id")
BUCKET_COMPLETE = expect_complete("birth_year_bucket_complete", "birth_year_bucket")
RACE_COMPLETE = expect_complete("race_complete", "race", share_above=0.99)
ZIP_FORMAT = expect_matches("zip_format", "zip", "[0-9]{1,3}")
GENDER_DOMAIN = RowCheck("gender_domain", "gender IN ('M', 'F')", "gender")
ID_FORMAT = expect_matches("id_format", "id", UUID_PATTERN)
BUCKET_STEP = RowCheck(
    "bucket_multiple_of_5",
    f"birth_year_bucket % {BIRTH_BUCKET_YEARS} = 0",
    "birth_year_bucket",
)

# Quality gate for the silver patient table. The column count check catches leaked identifier columns.
SILVER_RULES = (
    RowCountCheck("row_count"),
    SchemaCheck("column_count", lambda columns: len(columns) == len(SILVER_COLUMNS)),
    ID_COMPLETE,
    BUCKET_COMPLETE,
    RACE_COMPLETE,
    ZIP_FORMAT,
    GENDER_DOMAIN,
    ID_FORMAT,
)

# Quality gate for a single delivery, applied after generalisation and before tokenisation.
DELIVERY_RULES = (
    BUCKET_COMPLETE,
    GENDER_DOMAIN,
    ID_COMPLETE,
    RACE_COMPLETE,
    ZIP_FORMAT,
)

# Rules whose invalid values can be reported.
VALUE_RULES = (ZIP_FORMAT, GENDER_DOMAIN, ID_FORMAT, BUCKET_STEP)

# Identifiers missing from the existing 17-check audit report. The full audit covers them.
_NON_CORE_IDENTIFIERS = ("maiden", "drivers", "address")

# Independent audit of a silver table for protected health information (PHI).
PHI_AUDIT = (
    *(
        expect_column_absent(name)
        for name in DIRECT_IDENTIFIERS
        if name not in _NON_CORE_IDENTIFIERS
    ),
    RowCheck("zip values <= 3 chars", f"length(zip) <= {ZIP_PREFIX_LENGTH}", "zip"),
    expect_not_null("birth_year_bucket not null", "birth_year_bucket"),
    RowCheck(
        "birth_year_bucket divisible by 5", BUCKET_STEP.condition, "birth_year_bucket"
    ),
    expect_not_null("id not null", "id"),
    expect_matches("id matches UUID format", "id", UUID_PATTERN),
    RowCountCheck("row count > 0"),
)
FULL_PHI_AUDIT = (
    *PHI_AUDIT,
    *(expect_column_absent(name) for name in _NON_CORE_IDENTIFIERS),
)

# All Safe Harbor requirements for a patient table, including small geographic areas and age top-coding.
SAFE_HARBOR_AUDIT = (
    *FULL_PHI_AUDIT,
    *(expect_column_absent(name) for name in LOCAL_GEOGRAPHY),
    RowCheck(
        "zip area above 20,000 people",
        f"left(zip, {ZIP_PREFIX_LENGTH}) NOT IN {RESTRICTED_ZIP_PREFIXES}",
        "zip",
    ),
    RowCheck(
        "oldest patients pooled",
        f"birth_year_bucket >= {OLDEST_BUCKET}",
        "birth_year_bucket",
    ),
)
AUDITS = {
    "core": PHI_AUDIT,
    "all-identifiers": FULL_PHI_AUDIT,
    "safe-harbor": SAFE_HARBOR_AUDIT,
}

# Rules for typed encounters enriched with the patient's ``born_on`` and ``died_on``.
ENCOUNTER_RULES = (
    expect_not_null("id_present", "id"),
    expect_not_null("start_readable", "start"),
    RowCheck("stop_not_before_start", "stop >= start"),
    RowCheck("coverage_within_cost", "payer_coverage <= total_claim_cost"),
    RowCheck("not_before_birth", "start_date >= born_on"),
    RowCheck("not_after_death", "start_date <= died_on"),
)
