"""DuckDB SQL that computes the expected results of the data quality queries."""

from wardlake.functions.privacy import RESTRICTED_ZIP_PREFIXES
from wardlake.queries.shared_sql import (
    PATIENTS_CTE,
    TEXT_FIELDS,
    PARSED_ENCOUNTERS_CTE,
    UUID,
    as_date,
    as_number,
    quote_columns,
    union_all,
)

_RELEASED_COLUMNS = (
    "(SELECT lower(column_name) FROM (DESCRIBE SELECT * FROM released_patients))"
)
_VALUE_RULES = {
    "zip_format": ("zip", "regexp_full_match(zip, '[0-9]{1,3}')"),
    "gender_domain": ("gender", "gender IN ('M', 'F')"),
    "id_format": ("id", f"regexp_full_match(id, '{UUID}')"),
    "bucket_multiple_of_5": ("birth_year_bucket", "birth_year_bucket % 5 = 0"),
}

_AUDIT_CHECKS = {
    "zip values <= 3 chars": ("zip", "length(zip) <= 3"),
    "birth_year_bucket not null": (
        "birth_year_bucket",
        "birth_year_bucket IS NOT NULL",
    ),
    "birth_year_bucket divisible by 5": _VALUE_RULES["bucket_multiple_of_5"],
    "id not null": ("id", "id IS NOT NULL"),
    "id matches UUID format": _VALUE_RULES["id_format"],
}
_FORBIDDEN_COLUMNS = (
    "first middle last ssn passport prefix suffix lat lon birthdate deathdate".split()
)


def _build_audit_sql(
    value_checks: dict[str, tuple[str, str]], forbidden_columns: list[str]
) -> str:
    value_checks_sql = union_all(
        f"""SELECT '{name}' AS check_name, coalesce(bool_and(holds), true) AS success, count(*) AS element_count,
                   count(*) - count(cell) AS missing_count, count(*) FILTER (NOT holds) AS unexpected_count,
                   100 * avg((NOT holds)::INT) AS unexpected_percent
            FROM (SELECT {column} AS cell, {condition} AS holds FROM released_patients)"""
        for name, (column, condition) in value_checks.items()
    )
    return f"""{value_checks_sql}
        UNION ALL SELECT 'row count > 0', count(*) > 0, count(*), NULL, NULL, NULL FROM released_patients
        UNION ALL
        SELECT 'column ''' || banned || ''' absent', banned NOT IN {_RELEASED_COLUMNS}, NULL, NULL, NULL, NULL
        FROM (SELECT unnest({forbidden_columns}) AS banned)"""


PHI_AUDIT_OUTCOMES = _build_audit_sql(_AUDIT_CHECKS, _FORBIDDEN_COLUMNS)

SAFE_HARBOR_OUTCOMES = _build_audit_sql(
    {
        **_AUDIT_CHECKS,
        "zip area above 20,000 people": (
            "zip",
            f"NOT regexp_matches(zip, '^({'|'.join(RESTRICTED_ZIP_PREFIXES)})')",
        ),
        "oldest patients pooled": ("birth_year_bucket", "birth_year_bucket >= 1935"),
    },
    [
        *_FORBIDDEN_COLUMNS,
        "maiden",
        "drivers",
        "address",
        "birthplace",
        "city",
        "county",
        "fips",
    ],
)

_RATIO_RULES = {
    "id_complete": ("id IS NOT NULL", "coalesce(observed = 1, false)"),
    "birth_year_bucket_complete": (
        "birth_year_bucket IS NOT NULL",
        "coalesce(observed = 1, false)",
    ),
    "race_complete": ("race IS NOT NULL", "coalesce(observed > 0.99, false)"),
    **{
        name: (_VALUE_RULES[name][1], "coalesce(observed = 1, true)")
        for name in ("zip_format", "gender_domain", "id_format")
    },
}
_RATIO_OUTCOMES = union_all(
    f"SELECT '{name}', avg(({condition})::INT) AS observed, {success_expr} FROM released_patients"
    for name, (condition, success_expr) in _RATIO_RULES.items()
)
RULE_OUTCOMES = f"""
SELECT 'row_count' AS rule_name, count(*)::DOUBLE AS observed, count(*) > 0 AS success FROM released_patients
UNION ALL SELECT 'column_count', count(*), count(*) = 15 FROM {_RELEASED_COLUMNS}
UNION ALL {_RATIO_OUTCOMES}
"""

_FAILURES = union_all(
    f"SELECT '{name}' AS check_name, {column}::VARCHAR AS bad_value FROM released_patients WHERE NOT ({condition})"
    for name, (column, condition) in _VALUE_RULES.items()
)
FAILURE_EXAMPLES = f"""
SELECT check_name,
       (row_number() OVER (PARTITION BY check_name ORDER BY occurrences DESC, bad_value))::INT AS example_no,
       bad_value, occurrences, (sum(occurrences) OVER (PARTITION BY check_name))::BIGINT AS unexpected_count
FROM (SELECT *, count(*) AS occurrences FROM ({_FAILURES}) GROUP BY ALL)
QUALIFY example_no <= 20
"""

_ENCOUNTER_CHECKS = {
    "id_present": "id IS NOT NULL",
    "start_readable": "start IS NOT NULL",
    "stop_not_before_start": "stop >= start",
    "coverage_within_cost": f"{as_number('payer_coverage')} <= {as_number('total_claim_cost')}",
    "not_before_birth": "start::DATE >= born",
    "not_after_death": "start::DATE <= died",
}
_ENCOUNTER_OUTCOMES = union_all(
    f"""SELECT '{name}' AS check_name, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS violations,
               violations = 0 AS success FROM (SELECT {condition} AS holds FROM visits)"""
    for name, condition in _ENCOUNTER_CHECKS.items()
)
ENCOUNTER_CHECK_OUTCOMES = f"""
WITH {PATIENTS_CTE}, {PARSED_ENCOUNTERS_CTE}, lives AS (
    SELECT id AS patient, min({as_date("birthdate")}) AS born, max({as_date("deathdate")}) AS died
    FROM patients GROUP BY id),
visits AS (SELECT * FROM timed LEFT JOIN lives USING (patient))
{_ENCOUNTER_OUTCOMES}
"""


def _build_foreign_key_check_sql(
    child_table: str,
    foreign_key: str,
    parent_table: str,
    mismatch_count_expr: str = "NULL::BIGINT",
) -> str:
    return f"""
        SELECT '{child_table}' AS table_name, '{foreign_key}' AS column_name, count(*) AS child_rows,
               count(*) - count({foreign_key}) AS null_rows, count({foreign_key}) FILTER (NOT known) AS orphan_rows,
               count(DISTINCT {foreign_key}) FILTER (NOT known) AS orphan_keys, {mismatch_count_expr} AS patient_mismatch_rows
        FROM (SELECT *, EXISTS (FROM {parent_table} p WHERE p.id = t.{foreign_key}) AS known FROM {child_table} t) c"""


_PATIENT_MISMATCH_COUNT_EXPR = """count(patient) FILTER (known AND NOT EXISTS (
    FROM raw_encounters e WHERE e.id = c.encounter AND e.patient = c.patient))"""
_ENCOUNTER_CHILD_TABLES = ("raw_conditions", "raw_claims")
FOREIGN_KEY_VIOLATIONS = f"""
WITH {PATIENTS_CTE}
{union_all(_build_foreign_key_check_sql(table, "patient", "patients") for table in ("raw_encounters", *_ENCOUNTER_CHILD_TABLES))}
UNION ALL {union_all(_build_foreign_key_check_sql(table, "encounter", "raw_encounters", _PATIENT_MISMATCH_COUNT_EXPR) for table in _ENCOUNTER_CHILD_TABLES)}
"""


def _build_duplicate_keys_sql(table: str, columns: list[str]) -> str:
    differing_column_exprs = ", ".join(
        f"""CASE WHEN count(DISTINCT ["{c}"]) > 1 THEN '{c}' END"""
        for c in sorted(columns)
    )
    return f"""
        SELECT '{table}' AS table_name, id, count(*) AS copies,
               count(DISTINCT row({quote_columns(columns)})) AS versions,
               concat_ws(',', {differing_column_exprs}) AS differing_columns
        FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


_RELEASED_NUMERIC_COLUMNS = [
    "fips",
    "healthcare_expenses",
    "healthcare_coverage",
    "income",
    "birth_year_bucket",
]
DUPLICATE_KEYS = union_all(
    [
        *(
            _build_duplicate_keys_sql(table, TEXT_FIELDS[table])
            for table in ("raw_patients", "raw_encounters", "raw_claims")
        ),
        _build_duplicate_keys_sql(
            "released_patients",
            TEXT_FIELDS["released_patients"] + _RELEASED_NUMERIC_COLUMNS,
        ),
    ]
)
