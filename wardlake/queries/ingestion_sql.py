"""DuckDB reference SQL for the ingestion queries."""

from wardlake.queries.shared_sql import (
    IS_MALFORMED,
    LINE_RECORDS_CTE,
    LINES_CTE,
    PATIENT_FIELDS,
    TEXT_FIELDS,
    PARSED_ENCOUNTERS_CTE,
    UUID,
    as_date,
    as_number,
    as_whole,
    union_all,
)

LOADED_PATIENT_LINES = (
    f"WITH {LINE_RECORDS_CTE} SELECT * EXCLUDE (line_id) FROM line_records"
)

LINES_PER_FILE = f"""
WITH {LINES_CTE}
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines, count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'short') AS short_lines, count(*) FILTER (kind = 'complete') AS complete_lines,
       count(*) FILTER (kind = 'overflow') AS overflow_lines,
       min(line_no) FILTER (kind = 'overflow') AS first_overflow_line,
       (max(len(fields)) FILTER (kind NOT IN ('blank', 'header')))::INT AS max_fields
FROM lines GROUP BY file_name
"""

_SECOND_RECORD_EXPRS = ", ".join(
    f'CASE WHEN recovered THEN fields[{index}] END AS "{name}"'
    for index, name in enumerate(PATIENT_FIELDS[1:], -27)
)
RECOVERED_RECORDS = f"""
WITH {LINES_CTE}
SELECT line_id, len(fields)::INT AS field_count, fields[1] AS broken_id,
       coalesce(regexp_matches(lower(fields[-28]), '{UUID}$'), false) AS recovered,
       CASE WHEN recovered THEN right(fields[-28], 36) END AS id, {_SECOND_RECORD_EXPRS}
FROM lines WHERE len(fields) > 28
"""

# All quarantine table columns except the run timestamp.
QUARANTINE_HISTORY = f"""
SELECT *, 'malformed_row_extra_fields' AS quarantine_reason, unnest(['run_1', 'run_2']) AS run_id
FROM raw_patients WHERE {IS_MALFORMED}
"""

_COLUMN_PARSERS = {
    **dict.fromkeys(["birthdate", "deathdate"], as_date),
    **dict.fromkeys(["fips", "income"], as_whole),
    **dict.fromkeys(
        ["lat", "lon", "healthcare_expenses", "healthcare_coverage"], as_number
    ),
}
_CAST_EXPRS = {name: parser(f"p.{name}") for name, parser in _COLUMN_PARSERS.items()}
_CAST_FAILURE_EXPRS = ", ".join(
    f"CASE WHEN p.{name} IS NOT NULL AND {_CAST_EXPRS[name]} IS NULL THEN '{name}' END"
    for name in sorted(_CAST_EXPRS)
)
TYPED_PATIENTS = f"""
SELECT id, zip, {", ".join(f"{expr} AS {name}" for name, expr in _CAST_EXPRS.items())},
       concat_ws(',', {_CAST_FAILURE_EXPRS}) AS failed_columns
FROM raw_patients p
"""

CURRENT_ENCOUNTERS = f"""
WITH {PARSED_ENCOUNTERS_CTE}, accepted AS (
    SELECT id AS encounter_id, patient, start, stop, lower(trim(encounterclass, ' ')) AS encounterclass,
           {as_number("total_claim_cost")} AS total_claim_cost, loaded_on,
           strftime(start, '%Y-%m') AS start_month
    FROM timed
    WHERE id IS NOT NULL AND patient IS NOT NULL AND start IS NOT NULL AND (stop IS NULL OR stop >= start))
SELECT * FROM accepted
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY loaded_on DESC, stop DESC NULLS LAST,
    start DESC, patient DESC, encounterclass DESC NULLS LAST, total_claim_cost DESC NULLS LAST) = 1
"""

_RAW_TABLES = ("raw_patients", "raw_encounters", "raw_conditions", "raw_claims")
_TYPE_COUNT_EXPRS = r"""
    count(*) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, '-?(0|[1-9]\d{0,17})')) AS bigint_count,
    count(*) FILTER (regexp_full_match(cell, '-?(0|[1-9]\d{0,17})\.\d+')) AS double_count,
    count(*) FILTER (regexp_full_match(cell, '\d{4}-\d\d-\d\d')) AS date_count,
    count(*) FILTER (regexp_full_match(cell, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?'))
        AS timestamp_count,
    count(cell) - bigint_count - double_count - date_count - timestamp_count AS string_count
"""
_COLUMN_TYPE_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {_TYPE_COUNT_EXPRS}
        FROM (SELECT "{name}" AS cell FROM {table})"""
    for table in _RAW_TABLES
    for name in TEXT_FIELDS[table]
)
INFERRED_TYPES = f"""
SELECT *, CASE bigint_count + double_count + date_count + timestamp_count + string_count
    WHEN string_count THEN 'string' WHEN bigint_count THEN 'bigint'
    WHEN bigint_count + double_count THEN 'double' WHEN date_count THEN 'date'
    WHEN timestamp_count THEN 'timestamp' ELSE 'choice' END AS inferred_type
FROM ({_COLUMN_TYPE_COUNTS})
"""

_STORED_COLUMNS = union_all(
    f"SELECT '{table}' AS table_name, column_name, column_type FROM (DESCRIBE SELECT * FROM {table})"
    for table in (*_RAW_TABLES, "released_patients")
)
CATALOG_DRIFT = f"""
WITH in_files AS (
    SELECT table_name, lower(column_name) AS column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS file_type
    FROM ({_STORED_COLUMNS})),
listed AS (
    SELECT lower(table_name) AS table_name, lower(column_name) AS column_name,
           min(lower(data_type)) AS catalog_type, bool_or(is_partition_key) AS is_key
    FROM catalog_columns GROUP BY 1, 2)
SELECT table_name, column_name, catalog_type, file_type, coalesce(is_key, false) AS is_partition_key,
       CASE WHEN file_type IS NULL THEN 'only_in_catalog' WHEN is_key IS NULL THEN 'only_in_files'
            WHEN catalog_type = file_type THEN 'match' ELSE 'type_differs' END AS status
FROM listed FULL JOIN in_files USING (table_name, column_name)
"""
