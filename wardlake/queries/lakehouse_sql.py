"""DuckDB reference SQL for the end-to-end pipeline totals."""

from wardlake.queries.readmissions_sql import PREVIOUS_ENCOUNTER_CTE
from wardlake.queries.shared_sql import (
    IS_MALFORMED,
    PATIENTS_CTE,
    as_date,
    build_latest_updates_sql,
)

RUN_TOTALS = f"""
WITH {PATIENTS_CTE}, {PREVIOUS_ENCOUNTER_CTE},
silver AS (SELECT id FROM patients ANTI JOIN erasure_requests USING (id)),
pairs AS (SELECT * FROM after_previous JOIN silver ON patient = id)
SELECT 'quarantine_rows' AS metric, count(*) AS total FROM raw_patients WHERE {IS_MALFORMED}
UNION ALL SELECT unnest(['silver_rows', 'consent_rows', 'demographics_rows', 'financials_rows']), count(*)
FROM silver
UNION ALL SELECT 'erased_rows', count(*) FROM patients SEMI JOIN erasure_requests USING (id)
UNION ALL SELECT 'gold_encounters', count(encounter_id) FROM pairs
UNION ALL SELECT 'gold_readmissions', count(*) FROM pairs WHERE is_readmission = 1
"""

_DEMOGRAPHIC_SELECT_LIST = (
    f"id, gender, race, ethnicity, state, year({as_date('birthdate')}) // 5 AS cohort"
)

PUBLISHED_METRICS = f"""
WITH {PATIENTS_CTE},
loaded AS (SELECT {_DEMOGRAPHIC_SELECT_LIST} FROM patients),
news AS (SELECT {_DEMOGRAPHIC_SELECT_LIST} FROM {build_latest_updates_sql("true")}),
updated AS (FROM news UNION ALL FROM loaded ANTI JOIN news USING (id)),
silver AS (SELECT 'load' AS phase, * FROM loaded UNION ALL SELECT 'update', * FROM updated
           UNION ALL SELECT 'erase', * FROM updated ANTI JOIN erasure_requests USING (id)),
gold AS (SELECT s.* EXCLUDE id, count(e.id) AS encounters FROM silver s JOIN raw_encounters e ON patient = s.id
         GROUP BY ALL),
phases AS (SELECT unnest(['load', 'update', 'erase']) AS phase)
SELECT phase, unnest(['patients', 'vw_patient_demographics', 'vw_patient_financials']) AS object_name,
       count(silver.phase) AS row_count, count(DISTINCT id) + count(silver.phase) - count(id) AS total
FROM phases LEFT JOIN silver USING (phase) GROUP BY phase
UNION ALL
SELECT phase, 'readmission_summary', count(encounters), coalesce(sum(encounters), 0)::BIGINT
FROM phases LEFT JOIN gold USING (phase) GROUP BY phase
"""
