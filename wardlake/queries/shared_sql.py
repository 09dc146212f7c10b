"""Shared DuckDB SQL fragments, intentionally independent of the Spark implementation."""

from __future__ import annotations

from collections.abc import Iterable

PATIENT_FIELDS = (
    "id birthdate deathdate ssn drivers passport prefix first middle last suffix maiden marital race "
    "ethnicity gender birthplace address city state county fips zip lat lon healthcare_expenses "
    "healthcare_coverage income"
).split()
OVERFLOW_FIELDS = [f"col{index}" for index in range(28, 36)]
TEXT_FIELDS = {
    "raw_patients": PATIENT_FIELDS + OVERFLOW_FIELDS,
    "raw_encounters": (
        "id start stop patient organization payer encounterclass code description total_claim_cost "
        "payer_coverage reasoncode"
    ).split(),
    "raw_conditions": "start stop patient encounter code description".split(),
    "raw_claims": "id patient encounter payer billed_at status amount".split(),
    "released_patients": (
        "id marital race ethnicity gender birthplace city state county zip maiden drivers address"
    ).split(),
}
UUID = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def quote_columns(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def as_date(text: str) -> str:
    is_valid_format = rf"regexp_full_match(trim({text}, ' '), '\d{{4}}-\d\d-\d\d') AND trim({text}) NOT LIKE '0000%'"
    return f"(CASE WHEN {is_valid_format} THEN try_cast({text} AS DATE) END)"


def as_timestamp(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    local_timestamp = (
        rf"try_cast(regexp_replace({trimmed}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    offset_minutes = (
        f"try_cast({trimmed}[-5:-4] AS INT) * 60 + try_cast({trimmed}[-2:] AS INT)"
    )
    offset_sign = rf"CASE regexp_extract({trimmed}, '([+-])\d\d:\d\d$', 1) WHEN '+' THEN 1 WHEN '-' THEN -1 END"
    utc_offset = f"to_minutes(coalesce({offset_sign} * ({offset_minutes}), 0))"
    is_valid_format = (
        f"regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%'"
    )
    return f"(CASE WHEN {is_valid_format} THEN {local_timestamp} - {utc_offset} END)"


def as_finite(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END)"


def as_number(text: str) -> str:
    is_valid_format = rf"regexp_full_match(trim({text}, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"(CASE WHEN {is_valid_format} THEN {as_finite(f'try_cast({text} AS DOUBLE)')} END)"


def as_whole(text: str) -> str:
    return rf"(CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?\d+') THEN try_cast({text} AS BIGINT) END)"


BIRTH_BUCKET = f"(year({as_date('birthdate')}) // 5 * 5)::INT"
IS_MALFORMED = f"coalesce({quote_columns(OVERFLOW_FIELDS)}) IS NOT NULL"

PATIENTS_CTE = f"patients AS (SELECT {quote_columns(PATIENT_FIELDS)} FROM raw_patients WHERE NOT ({IS_MALFORMED}))"

PARSED_ENCOUNTERS_CTE = f"""timed AS (
    SELECT * REPLACE ({as_timestamp("start")} AS start, {as_timestamp("stop")} AS stop) FROM raw_encounters)"""

STAYS_CTE = f"{PARSED_ENCOUNTERS_CTE}, stays AS (SELECT * FROM timed WHERE patient IS NOT NULL AND start <= stop)"


def build_readmission_flags_cte(stays_table: str) -> str:
    """Build a ``flagged`` CTE that adds the latest prior discharge, gap and readmission flag to ``stays_table``."""
    return f"""flagged AS (
        SELECT *, (start::DATE - last_discharge::DATE)::INT AS gap_days,
               coalesce(gap_days BETWEEN 0 AND 30, false)::INT AS is_readmission
        FROM (SELECT *, max(stop) OVER (
                  PARTITION BY patient ORDER BY start RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS last_discharge
              FROM {stays_table}))"""


# Mask quoted commas before splitting into fields. Splitting on the quote character puts quoted text in the
# even-numbered segments (1-based).
LINES_CTE = """lines AS (
    SELECT *, list_transform(
        string_split(array_to_string(list_transform(string_split(line_text, '"'),
            lambda part, i: CASE WHEN i % 2 = 0 THEN replace(part, ',', chr(1)) ELSE part END), '"'), ','),
        lambda field: nullif(replace(
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, chr(1), ','), '')
    ) AS fields,
    CASE WHEN trim(line_text, ' ') = '' THEN 'blank' WHEN lower(fields[1]) = 'id' THEN 'header'
         WHEN len(fields) < 28 THEN 'short' WHEN len(fields) = 28 THEN 'complete' ELSE 'overflow' END AS kind
    FROM patient_lines)"""

LINE_RECORDS_CTE = f"""{LINES_CTE}, line_records AS (
    SELECT line_id, {", ".join(f'fields[{index}] AS "{name}"' for index, name in enumerate(PATIENT_FIELDS, 1))}
    FROM lines WHERE kind IN ('short', 'complete'))"""

ACCESS_RECORDS_CTE = f"""documents AS (
    SELECT file_path, delivered_at::DATE AS log_date,
           CASE WHEN json_type(document, '$.Records') = 'ARRAY'
                THEN json_extract(document, '$.Records[*]') END AS entries
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM access_log_files)
    WHERE ends_with(file_path, '.json.gz')),
record_texts AS (
    SELECT file_path, log_date, record_no::INT AS record_no,
           entry ->> '$.eventID' AS event_id, entry ->> '$.eventTime' AS time_text,
           entry ->> '$.eventSource' AS event_source, entry ->> '$.eventName' AS event,
           entry ->> '$.userIdentity.arn' AS arn, entry ->> '$.errorCode' AS error_code,
           entry ->> '$.requestParameters.bucketName' AS bucket_name,
           entry ->> '$.requestParameters.key' AS key_name,
           entry ->> '$.requestParameters.copySource' AS copy_source,
           try_cast(entry ->> '$.bytesOut' AS BIGINT) AS bytes
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS record_no FROM documents)),
records AS (
    SELECT *, {as_timestamp("time_text")} AS event_time,
           coalesce('id ' || event_id, 'at ' || record_no || ' of ' || file_path) AS identity
    FROM record_texts),
storage_records AS (SELECT * FROM records WHERE event_source = 'storage.cloud.example')"""


def build_latest_updates_sql(condition: str = "true") -> str:
    return f"""(SELECT * FROM patient_updates WHERE id IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_id DESC) = 1)"""


def build_unpivot_sql(table: str, columns: Iterable[str], id_columns: str = "") -> str:
    """Build a subquery that unpivots ``table`` into ``column_name`` and ``cell``, followed by ``id_columns``."""
    queries = (
        f"""SELECT '{name}' AS column_name, "{name}" AS cell, {id_columns} FROM {table}"""
        for name in columns
    )
    return f"({union_all(queries)})"
