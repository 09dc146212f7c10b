"""DuckDB reference SQL for the versioned table queries. Results are computed without stored versions."""

from wardlake.queries.shared_sql import (
    PATIENT_FIELDS,
    PATIENTS_CTE,
    as_date,
    build_latest_updates_sql,
    quote_columns,
    union_all,
)

_TIME_TRAVEL_FILTER = "delivered_on <= DATE '2026-02-04'"


def _build_merged_patients_sql(condition: str) -> str:
    return f"""(
        SELECT {quote_columns(PATIENT_FIELDS)}, update_id FROM {build_latest_updates_sql(condition)}
        UNION ALL SELECT p.*, NULL FROM patients p ANTI JOIN {build_latest_updates_sql(condition)} u ON p.id = u.id)"""


MERGED_PATIENTS = (
    f"WITH {PATIENTS_CTE} SELECT * FROM {_build_merged_patients_sql('true')}"
)

EARLIER_VERSIONS = f"""
WITH {PATIENTS_CTE}
SELECT 'version' AS read_as, 1 AS version, id, update_id, marital, city, zip, income
FROM {_build_merged_patients_sql("false")}
UNION ALL
SELECT 'date', (SELECT 1 + count(DISTINCT delivered_on) FROM patient_updates WHERE {_TIME_TRAVEL_FILTER})::INT,
       id, update_id, marital, city, zip, income
FROM {_build_merged_patients_sql(_TIME_TRAVEL_FILTER)}
"""

# All history columns except the commit timestamp.
DELIVERY_METRICS = """
WITH news AS (
    SELECT delivered_on, id, count(*) AS received, max(update_id) AS newest,
           max(newest) OVER (PARTITION BY id ORDER BY delivered_on ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS held
    FROM patient_updates GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY delivered_on))::INT AS version, *,
       (sum(inserted) OVER (ORDER BY delivered_on))::BIGINT AS total_patients
FROM (SELECT delivered_on, sum(received)::BIGINT AS received_rows,
             sum(if(id IS NULL, received, 0))::BIGINT AS rejected_rows, count(id) FILTER (held IS NULL) AS inserted,
             count(id) FILTER (newest > held) AS updated, count(id) FILTER (newest <= held) AS stale
      FROM news GROUP BY 1)
"""

_UPDATED_FIELDS = union_all(
    f"""SELECT id, '{name}', 'update', earlier."{name}", later."{name}" FROM earlier JOIN later USING (id)
        WHERE earlier."{name}" IS DISTINCT FROM later."{name}" """
    for name in PATIENT_FIELDS[1:]
)
FIELD_CHANGES = f"""
WITH earlier AS {build_latest_updates_sql(_TIME_TRAVEL_FILTER)}, later AS {build_latest_updates_sql()}
SELECT id, 'id' AS column_name, 'insert' AS change_type, NULL AS old_value, id AS new_value
FROM later ANTI JOIN earlier USING (id)
UNION ALL {_UPDATED_FIELDS}
"""

RETAINED_VERSIONS = """
WITH versions AS (
    SELECT (row_number() OVER (ORDER BY delivered_on))::INT AS version, delivered_on,
           max(delivered_on) OVER () - delivered_on > 30 AS expired
    FROM (SELECT DISTINCT delivered_on FROM patient_updates)),
content AS (
    SELECT DISTINCT version, u.id FROM versions v JOIN patient_updates u ON u.delivered_on <= v.delivered_on
    WHERE u.id IS NOT NULL AND NOT EXISTS (
        FROM erasure_requests r WHERE r.id = u.id AND coalesce(requested_on <= v.delivered_on, true)))
SELECT version, delivered_on, expired, CASE WHEN NOT expired THEN count(id) END AS patients,
       CASE WHEN NOT expired THEN count(*) FILTER (id IN (SELECT id FROM erasure_requests)) END
           AS awaiting_erasure
FROM versions LEFT JOIN content USING (version) GROUP BY 1, 2, 3
"""

DELIVERY_VALIDATION_OUTCOMES = f"""
WITH verdicts AS (
    SELECT delivered_on, count(*) AS row_count, concat_ws(',',
        CASE WHEN count({as_date("birthdate")}) < count(*) THEN 'birth_year_bucket_complete' END,
        CASE WHEN bool_or(gender NOT IN ('M', 'F')) THEN 'gender_domain' END,
        CASE WHEN count(id) < count(*) THEN 'id_complete' END,
        CASE WHEN 100 * count(race) <= 99 * count(*) THEN 'race_complete' END,
        CASE WHEN bool_or(NOT regexp_full_match(left(zip, 3), '[0-9]+')) THEN 'zip_format' END
    ) AS failed_rules, failed_rules = '' AS published
    FROM patient_updates GROUP BY delivered_on)
SELECT *, (SELECT count(DISTINCT id) FROM patient_updates u JOIN verdicts p USING (delivered_on)
           WHERE p.published AND u.delivered_on <= v.delivered_on) AS silver_patients
FROM verdicts v
"""

MIGRATED_RELEASE = "SELECT * FROM released_patients"

EVOLVED_RELEASE = """
SELECT id, marital, race, ethnicity, gender, birthplace, city, state, county, fips, zip AS zip3,
       healthcare_expenses, healthcare_coverage, income, birth_year_bucket::BIGINT AS birth_year_bucket,
       NULL::DATE AS reviewed_on
FROM released_patients
"""

RECOVERY_PHASES = union_all(
    f"""SELECT '{phase}' AS phase, {version} AS version, count(*) AS patients,
               min(update_id) AS min_update_id, max(update_id) AS max_update_id
        FROM {build_latest_updates_sql(_TIME_TRAVEL_FILTER if version == 1 else "true")}"""
    for phase, version in {
        "before": 1,
        "after_crash": 1,
        "after_restart": 2,
        "after_resubmit": 2,
    }.items()
)

_RETRACTED_DELIVERY_DATE = "DATE '2026-02-02'"

PATIENTS_AFTER_RETRACTION = f"""
WITH {PATIENTS_CTE}
SELECT p.*, coalesce(u.delivered_on = {_RETRACTED_DELIVERY_DATE}, false) AS restored
FROM {_build_merged_patients_sql(f"delivered_on != {_RETRACTED_DELIVERY_DATE}")} p
ANTI JOIN erasure_requests r ON p.id = r.id
LEFT JOIN {build_latest_updates_sql("true")} u ON p.id = u.id
"""
