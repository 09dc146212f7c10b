"""DuckDB SQL that computes the expected results of the readmission queries."""

from wardlake.queries.shared_sql import (
    BIRTH_BUCKET,
    PATIENTS_CTE,
    STAYS_CTE,
    PARSED_ENCOUNTERS_CTE,
    build_readmission_flags_cte,
    as_number,
    as_timestamp,
)

PREVIOUS_ENCOUNTER_CTE = f"""{PARSED_ENCOUNTERS_CTE}, after_previous AS (
    SELECT id AS encounter_id, patient, start, stop,
           lag(stop) OVER (PARTITION BY patient ORDER BY start NULLS FIRST, id NULLS FIRST, stop NULLS FIRST)
               AS prev_stop,
           (start::DATE - prev_stop::DATE)::INT AS days_since_last,
           coalesce(days_since_last <= 30, false)::INT AS is_readmission
    FROM timed WHERE patient IS NOT NULL)"""
_FLAGGED_STAYS_CTE = f"{STAYS_CTE}, {build_readmission_flags_cte('stays')}"
_READMISSIONS_CTE = f"""{STAYS_CTE}, followed AS (
    SELECT s.*, coalesce(later.start::DATE - s.stop::DATE <= 30, false)::INT AS returned
    FROM stays s ASOF LEFT JOIN (SELECT DISTINCT patient, start FROM stays) later
        ON s.patient = later.patient AND s.stop < later.start)"""
_DEMOGRAPHICS_CTE = f"""{PATIENTS_CTE}, people AS (
    SELECT id AS patient, min(gender) AS gender, min(race) AS race, min(state) AS state
    FROM patients GROUP BY id)"""

PREVIOUS_ENCOUNTER_FLAGS = f"WITH {PREVIOUS_ENCOUNTER_CTE} SELECT * FROM after_previous"

DEMOGRAPHIC_SUMMARY = f"""
WITH {PATIENTS_CTE}, {PREVIOUS_ENCOUNTER_CTE}
SELECT gender, race, ethnicity, state, {BIRTH_BUCKET} AS birth_year_bucket,
       count(encounter_id) AS total_encounters, sum(is_readmission)::BIGINT AS readmissions_30d,
       (20000 * readmissions_30d + total_encounters) // nullif(2 * total_encounters, 0) / 100
           AS readmission_rate
FROM after_previous JOIN patients ON patient = id GROUP BY 1, 2, 3, 4, 5
"""

INPATIENT_FLAGS = f"""
WITH {STAYS_CTE}, inpatient AS (
    SELECT DISTINCT id AS encounter_id, patient, start, stop FROM stays
    WHERE lower(trim(encounterclass, ' ')) = 'inpatient'),
{build_readmission_flags_cte("inpatient")}
SELECT * FROM flagged
"""

CONSENTED_RATES = f"""
WITH {_DEMOGRAPHICS_CTE}, {_FLAGGED_STAYS_CTE}, decisions AS (
    SELECT patient, last(consent_given ORDER BY consent_date, event_id) AS consents FROM consent_events
    WHERE consent_given IS NOT NULL AND consent_date IS NOT NULL GROUP BY patient)
SELECT gender, race, count(DISTINCT patient) AS patients, count(*) AS stays,
       sum(is_readmission)::BIGINT AS readmissions, 100 * avg(is_readmission) AS readmission_rate
FROM flagged JOIN people USING (patient) LEFT JOIN decisions USING (patient)
WHERE coalesce(consents, true) AND patient NOT IN (SELECT id FROM erasure_requests)
GROUP BY 1, 2
"""

MONTHLY_TREND = f"""
WITH {_FLAGGED_STAYS_CTE}, months AS (
    SELECT lower(trim(encounterclass, ' ')) AS encounterclass, date_trunc('month', start)::DATE AS start_month,
           count(*) AS stays, sum(is_readmission)::BIGINT AS readmissions
    FROM flagged GROUP BY 1, 2)
SELECT *, 100 * readmissions / stays AS readmission_rate,
       100 * sum(readmissions) OVER last_year / sum(stays) OVER last_year AS trailing_rate
FROM months
WINDOW last_year AS (PARTITION BY encounterclass ORDER BY start_month RANGE INTERVAL 11 MONTHS PRECEDING)
"""

RATES_WITH_SUBTOTALS = f"""
WITH {_DEMOGRAPHICS_CTE}, {_FLAGGED_STAYS_CTE}
SELECT grouping(gender, race, state)::INT AS level_no, gender, race, state,
       CASE WHEN count(DISTINCT patient) >= 11 THEN count(DISTINCT patient) END AS patients,
       CASE WHEN count(DISTINCT patient) >= 11 THEN count(*) END AS stays,
       CASE WHEN count(DISTINCT patient) >= 11 THEN sum(is_readmission)::BIGINT END AS readmissions,
       CASE WHEN count(DISTINCT patient) >= 11 THEN 100 * avg(is_readmission) END AS readmission_rate,
       count(DISTINCT patient) < 11 AS suppressed
FROM flagged JOIN people USING (patient) GROUP BY CUBE (gender, race, state) HAVING count(*) > 0
"""

READMISSIONS_BY_CONDITION = f"""
WITH {_READMISSIONS_CTE}
SELECT c.code, count(*) AS stays, count(DISTINCT s.patient) AS patients,
       sum(returned)::BIGINT AS returns_30d, 100 * avg(returned) AS return_rate
FROM followed s JOIN (SELECT DISTINCT encounter, patient, code FROM raw_conditions WHERE code IS NOT NULL) c
    ON s.id = c.encounter AND s.patient = c.patient
GROUP BY c.code
"""

READMISSIONS_BY_ORGANIZATION = f"""
WITH {_READMISSIONS_CTE}
SELECT organization, count(*) AS stays, sum(returned)::BIGINT AS observed_returns,
       sum(usual) AS expected_returns, observed_returns / nullif(expected_returns, 0) AS observed_to_expected
FROM (SELECT *, avg(returned) OVER (PARTITION BY lower(trim(encounterclass, ' ')), reasoncode) AS usual
      FROM followed)
GROUP BY organization
"""

COST_BY_PAYER = f"""
WITH {_FLAGGED_STAYS_CTE}, bills AS (
    SELECT payer, year({as_timestamp("billed_at")})::INT AS billed_year, {as_number("amount")} AS billed,
           EXISTS (FROM flagged f WHERE is_readmission = 1 AND f.id = c.encounter AND f.patient = c.patient)
               AS readmitted
    FROM (SELECT DISTINCT * EXCLUDE (status) FROM raw_claims) c)
SELECT payer, billed_year, count(*) AS claims, sum(billed) AS total_amount,
       count(*) FILTER (readmitted) AS readmission_claims,
       coalesce(sum(billed) FILTER (readmitted), 0) AS readmission_amount
FROM bills WHERE billed IS NOT NULL GROUP BY 1, 2
"""

EPISODES_OF_CARE = f"""
WITH {_FLAGGED_STAYS_CTE}
SELECT patient, episode_no::INT AS episode_no, min(start) AS episode_start, max(stop) AS episode_stop,
       count(*) AS stays
FROM (SELECT *, count(DISTINCT start) FILTER (coalesce(gap_days > 30, true))
                    OVER (PARTITION BY patient ORDER BY start) AS episode_no FROM flagged)
GROUP BY 1, 2
"""


def _build_monthly_counts_sql(condition: str) -> str:
    return f"""(
        WITH landed AS (SELECT * FROM stays WHERE {condition}), {build_readmission_flags_cte("landed")}
        SELECT date_trunc('month', start)::DATE AS start_month, count(*) AS stay_count,
               sum(is_readmission)::BIGINT AS readmissions
        FROM flagged GROUP BY 1)"""


RESTATED_MONTHS = f"""
WITH {STAYS_CTE}
SELECT start_month, coalesce(early.stay_count, 0) AS old_stays,
       coalesce(early.readmissions, 0) AS old_readmissions,
       late.stay_count AS new_stays, late.readmissions AS new_readmissions
FROM {_build_monthly_counts_sql("true")} late
LEFT JOIN {_build_monthly_counts_sql("loaded_on <= DATE '2025-06-30'")} early USING (start_month)
WHERE old_stays <> new_stays OR old_readmissions <> new_readmissions
"""
