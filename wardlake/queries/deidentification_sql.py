"""DuckDB reference SQL for the de-identification queries. Source IDs are used in place of tokens."""

from wardlake.queries.shared_sql import (
    BIRTH_BUCKET,
    LINE_RECORDS_CTE,
    PATIENTS_CTE,
    PARSED_ENCOUNTERS_CTE,
    as_number,
    as_whole,
)

_AMOUNT_EXPRS = f"""{as_number("healthcare_expenses")} AS healthcare_expenses,
    {as_number("healthcare_coverage")} AS healthcare_coverage, {as_whole("income")} AS income"""
_SILVER_SELECT_LIST = f"""id, marital, race, ethnicity, gender, birthplace, city, state, county, {as_whole("fips")} AS fips,
    left(zip, 3) AS zip, {_AMOUNT_EXPRS}, {BIRTH_BUCKET} AS birth_year_bucket"""

GENERALIZED_PATIENTS = f"WITH {PATIENTS_CTE} SELECT {_SILVER_SELECT_LIST} FROM patients"

GENERALIZED_LINES = (
    f"WITH {LINE_RECORDS_CTE} SELECT {_SILVER_SELECT_LIST} FROM line_records"
)

STRICTLY_GENERALIZED_PATIENTS = f"""
WITH {PATIENTS_CTE}
SELECT id, marital, race, ethnicity, gender, state,
       CASE WHEN regexp_full_match(zip, ' *[0-9]{{5}}(-[0-9]{{4}})? *') THEN left(ltrim(zip), 3) END AS zip, {_AMOUNT_EXPRS},
       CASE WHEN {BIRTH_BUCKET} < 1935 THEN 1935 ELSE {BIRTH_BUCKET} END AS birth_year_bucket
FROM patients
"""

GENERALIZED_ENCOUNTERS = f"""
WITH {PATIENTS_CTE}, {PARSED_ENCOUNTERS_CTE}
SELECT id AS encounter_token, patient AS patient_token, year(start)::INT AS start_year,
       (stop::DATE - start::DATE)::INT AS stay_days, encounterclass, code, reasoncode,
       {as_number("total_claim_cost")} AS total_claim_cost
FROM timed WHERE patient IN (SELECT id FROM patients)
"""

UNSHIFTED_ENCOUNTERS = f"""
WITH {PATIENTS_CTE}, {PARSED_ENCOUNTERS_CTE}
SELECT patient AS patient_token, start::DATE AS start_date, stop::DATE AS stop_date, encounterclass, code, reasoncode
FROM timed WHERE patient IN (SELECT id FROM patients)
"""

TOKENIZATION_RUNS = f"""
WITH {PATIENTS_CTE}
SELECT id AS source_id, id AS token, min(run) AS minted_in_run
FROM (SELECT id, 1 AS run FROM patients UNION ALL SELECT id, 2 FROM patient_updates) WHERE id IS NOT NULL GROUP BY id
"""

ROWS_PER_PATIENT = f"""
WITH {PATIENTS_CTE}
SELECT known AS source_id, known AS token,
       (SELECT count(*) FROM raw_encounters WHERE patient = known) AS encounter_rows,
       (SELECT count(*) FROM raw_conditions WHERE patient = known) AS condition_rows,
       (SELECT count(*) FROM raw_claims WHERE patient = known) AS claim_rows
FROM (SELECT DISTINCT id AS known FROM patients WHERE id IS NOT NULL)
"""

ENCOUNTER_DEMOGRAPHICS = f"""
WITH {PATIENTS_CTE}
SELECT e.id AS encounter_id, encounterclass, gender, race, ethnicity, state, left(zip, 3) AS zip,
       {BIRTH_BUCKET} AS birth_year_bucket
FROM raw_encounters e JOIN patients p ON e.patient = p.id
"""

ANALYST_COLUMNS = "SELECT id, gender, race, ethnicity, state, zip, birth_year_bucket FROM released_patients"

FINANCE_COLUMNS = (
    "SELECT id, income, healthcare_expenses, healthcare_coverage FROM released_patients"
)
