"""DuckDB reference SQL for the privacy queries."""

from wardlake.queries.readmissions_sql import RATES_WITH_SUBTOTALS
from wardlake.queries.shared_sql import (
    BIRTH_BUCKET,
    PATIENT_FIELDS,
    PATIENTS_CTE,
    TEXT_FIELDS,
    union_all,
)

_IDENTIFIERS = "first middle last maiden ssn passport drivers prefix suffix address lat lon birthdate deathdate"
_AUDITED_COLUMNS = {
    "raw_patients": PATIENT_FIELDS,
    "patient_updates": PATIENT_FIELDS,
    "released_patients": TEXT_FIELDS["released_patients"],
}
IDENTIFIER_COLUMNS = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS identifier, {name in columns} AS present,
               count(*) AS row_count, count(cell) AS filled_rows, count(DISTINCT cell) AS distinct_values
        FROM (SELECT {f'"{name}"' if name in columns else "NULL"} AS cell FROM {table})"""
    for table, columns in _AUDITED_COLUMNS.items()
    for name in _IDENTIFIERS.split()
)

_PHI_PATTERNS = {
    "ssn": "[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": "[0-9]{3}-[0-9]{3}-[0-9]{4}",
    "licence": "D[0-9]{8}",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "email": r"[A-Za-z0-9._-]+@[A-Za-z0-9-]+\.[A-Za-z]+",
}
_HIT_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER (regexp_matches(cell, '{regex}'))"
    for regex in _PHI_PATTERNS.values()
)
_SCANS = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(cell) AS filled_rows,
               [{_HIT_COUNT_EXPRS}] AS hits FROM (SELECT "{name}" AS cell FROM {table})"""
    for table in (
        "raw_patients",
        "released_patients",
        "raw_encounters",
        "raw_conditions",
    )
    for name in TEXT_FIELDS[table]
)
PATTERN_HITS = f"""
SELECT *, hit_rows / nullif(filled_rows, 0) AS hit_rate
FROM (SELECT table_name, column_name, unnest({list(_PHI_PATTERNS)}) AS pattern, filled_rows,
             unnest(hits) AS hit_rows FROM ({_SCANS}))
"""

OWN_VALUE_LEAKS = f"""
WITH {PATIENTS_CTE},
identifiers AS (
    SELECT id AS patient, unnest(['ssn', 'drivers', 'address', 'birthdate', 'name']) AS kind,
           lower(trim(unnest([ssn, drivers, address, birthdate, "first" || ' ' || "last"]), ' ')) AS needle
    FROM patients),
texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM (
        SELECT 'raw_encounters' AS table_name, patient, description FROM raw_encounters
        UNION ALL SELECT 'raw_conditions', patient, description FROM raw_conditions))
SELECT table_name, patient, kind, count(DISTINCT row_no) AS leaking_rows
FROM texts JOIN identifiers USING (patient)
WHERE needle <> '' AND contains(lower(description), needle)
GROUP BY ALL
"""

CLASS_SIZES = """
SELECT class_size, count(*) AS classes, sum(class_size)::BIGINT AS patient_rows,
       sum(sum(class_size)) OVER (ORDER BY class_size) / sum(sum(class_size)) OVER () AS cumulative_share
FROM (SELECT count(*) AS class_size FROM released_patients
      GROUP BY gender, race, ethnicity, state, zip, birth_year_bucket)
GROUP BY class_size
"""

_CLASS_SIZE_EXPR = "count(*) OVER (PARTITION BY gender, race, ethnicity, state, zip, birth_year_bucket)"
K_ANONYMOUS_PATIENTS = f"""
WITH l0 AS (SELECT id, 0 AS level_no, gender, race, ethnicity, state, zip, birth_year_bucket
            FROM released_patients),
l1 AS (SELECT * REPLACE (1 AS level_no, NULL::VARCHAR AS zip) FROM (FROM l0 QUALIFY {_CLASS_SIZE_EXPR} < 5)),
l2 AS (SELECT * REPLACE (2 AS level_no, (floor(birth_year_bucket / 20) * 20)::INT AS birth_year_bucket)
       FROM (FROM l1 QUALIFY {_CLASS_SIZE_EXPR} < 5)),
l3 AS (SELECT * REPLACE (3 AS level_no, NULL::VARCHAR AS race, NULL::VARCHAR AS ethnicity)
       FROM (FROM l2 QUALIFY {_CLASS_SIZE_EXPR} < 5)),
l4 AS (SELECT * REPLACE (4 AS level_no, NULL::VARCHAR AS state) FROM (FROM l3 QUALIFY {_CLASS_SIZE_EXPR} < 5))
{union_all(f"FROM l{level} QUALIFY {_CLASS_SIZE_EXPR} >= 5" for level in range(5))}
UNION ALL SELECT id, 5, NULL, NULL, NULL, NULL, NULL, NULL FROM (FROM l4 QUALIFY {_CLASS_SIZE_EXPR} < 5)
"""

DIAGNOSIS_EXPOSURE = f"""
WITH {PATIENTS_CTE},
people AS (
    SELECT id, gender, race, ethnicity, state, left(zip, 3) AS area, {BIRTH_BUCKET} AS bucket
    FROM patients WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY gender NULLS FIRST, race NULLS FIRST,
        ethnicity NULLS FIRST, state NULLS FIRST, area NULLS FIRST, bucket NULLS FIRST) = 1),
members AS (SELECT *, dense_rank() OVER (ORDER BY gender, race, ethnicity, state, area, bucket) AS class FROM people),
codes AS (
    SELECT class, code, count(DISTINCT id) AS carriers, count(*) OVER (PARTITION BY class) AS diagnoses
    FROM members JOIN raw_conditions ON id = patient WHERE code IS NOT NULL GROUP BY class, code
    QUALIFY row_number() OVER (PARTITION BY class ORDER BY carriers DESC, code) = 1)
SELECT gender, race, ethnicity, state, area AS zip, bucket AS birth_year_bucket, count(*) AS patients,
       coalesce(max(diagnoses), 0) AS diagnoses, max(code) AS top_code,
       coalesce(max(carriers), 0) / count(*) AS top_share
FROM members LEFT JOIN codes USING (class) GROUP BY 1, 2, 3, 4, 5, 6
"""

_GROUPING_BITS = {"gender": 4, "race": 2, "state": 1}
_RESIDUAL_EXPRS = ", ".join(
    f"sum(if(o.level_no = c.level_no, -o.{name}, o.{name}))::BIGINT AS {name}"
    for name in ("patients", "stays", "readmissions")
)
_DIFFERENCING_ATTACKS = union_all(
    f"""SELECT c.level_no, c.gender, c.race, c.state,
               {_RESIDUAL_EXPRS}
        FROM cells c JOIN cells o ON o.level_no IN (c.level_no, c.level_no + {bit})
            AND {" AND ".join(f"c.{name} IS NOT DISTINCT FROM o.{name}" for name in _GROUPING_BITS if name != dimension)}
        WHERE c.suppressed AND c.level_no & {bit} = 0
        GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (o.suppressed) = 1"""
    for dimension, bit in _GROUPING_BITS.items()
)
RECOVERABLE_CELLS = f"""
WITH cells AS MATERIALIZED ({RATES_WITH_SUBTOTALS}) SELECT *, count(*) AS ways FROM ({_DIFFERENCING_ATTACKS}) GROUP BY ALL
"""

_LINKS = union_all(
    f"""SELECT r.id AS release_id, '{link_kind}' AS link_kind, p.id AS source_id
        FROM released_patients r JOIN patients p ON """
    + " AND ".join(
        f"nullif(lower(trim(r.{name}, ' ')), '') = lower(trim(p.{name}, ' '))"
        for name in join_keys
    )
    for link_kind, join_keys in {
        "id": ["id"],
        "drivers": ["drivers"],
        "address": ["address", "city"],
    }.items()
)
LINKS_TO_SOURCE = f"""
WITH {PATIENTS_CTE}
SELECT release_id, link_kind, count(DISTINCT source_id) AS source_patients, source_patients = 1 AS identified
FROM ({_LINKS}) WHERE release_id IS NOT NULL AND source_id IS NOT NULL GROUP BY 1, 2
"""

PERSONS_CTE = f"""{PATIENTS_CTE},
numbers AS (
    SELECT id, unnest(['ssn', 'drivers', 'passport']) AS kind,
           upper(trim(unnest([ssn, drivers, passport]), ' ')) AS number
    FROM patients WHERE id IS NOT NULL),
links AS (
    SELECT DISTINCT a.id AS one, b.id AS other FROM numbers a JOIN numbers b USING (kind, number)
    WHERE number <> '' AND NOT (kind = 'ssn' AND number = '000-00-0000')),
reach(id, other) AS (
    SELECT DISTINCT id, id FROM numbers
    UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.one),
persons AS (SELECT id, min(other) AS person_id, count(*) AS cluster_size FROM reach GROUP BY id)"""

IDENTITY_CLUSTERS = f"WITH RECURSIVE {PERSONS_CTE} SELECT * FROM persons"
