"""DuckDB SQL that computes the expected final results of the streaming jobs as batch queries over the full tables."""

from wardlake.queries.shared_sql import (
    ACCESS_RECORDS_CTE,
    STAYS_CTE,
    PARSED_ENCOUNTERS_CTE,
    build_readmission_flags_cte,
    as_timestamp,
    build_latest_updates_sql,
)

LIVE_PATIENTS = f"""
SELECT id, update_id, delivered_on, gender, state, zip, income
FROM {build_latest_updates_sql()} ANTI JOIN erasure_requests USING (id)
"""

READMISSIONS_PER_PATIENT = f"""
WITH {STAYS_CTE}, {build_readmission_flags_cte("(SELECT DISTINCT id, patient, start, stop FROM stays)")}
SELECT patient, count(*) AS stays, sum(is_readmission)::BIGINT AS readmissions, max(stop) AS last_stop,
       max(start) FILTER (is_readmission = 1) AS last_readmission
FROM flagged GROUP BY patient
"""

DAILY_QUALITY_METRICS = f"""
WITH {PARSED_ENCOUNTERS_CTE}
SELECT loaded_on, count(*) AS row_count, count(*) FILTER (id IS NULL OR patient IS NULL) AS missing_keys,
       count(*) FILTER (start IS NULL) AS bad_starts, count(*) FILTER (stop < start) AS reversed_stays,
       count(*) FILTER (id IS NULL OR patient IS NULL OR start IS NULL OR stop < start) AS bad_rows,
       100 * bad_rows >= row_count AS alert
FROM timed GROUP BY loaded_on
"""

MATCHED_CLAIMS = f"""
WITH {PARSED_ENCOUNTERS_CTE}, bills AS (
    SELECT DISTINCT id AS claim_id, patient, encounter, {as_timestamp("billed_at")} AS billed_at
    FROM raw_claims WHERE id IS NOT NULL),
pairs AS (
    SELECT b.*, e.id, e.start, billed_at BETWEEN e.start AND e.start + INTERVAL 720 HOURS AS timely
    FROM bills b LEFT JOIN timed e ON e.id = b.encounter AND e.patient = b.patient)
SELECT claim_id, patient, encounter, billed_at,
       CASE WHEN bool_or(timely) THEN 'matched' WHEN count(id) > 0 THEN 'untimely' ELSE 'no_encounter' END
           AS match_status,
       min(start) FILTER (timely) AS encounter_start
FROM pairs GROUP BY 1, 2, 3, 4
"""

HOURLY_ACCESS = f"""
WITH {ACCESS_RECORDS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, coalesce(bucket_name, '') AS bucket,
       coalesce(event, '') AS event, count(*) AS requests,
       count(*) FILTER (error_code = 'AccessDenied') AS denied, coalesce(sum(bytes), 0)::BIGINT AS bytes_out
FROM (SELECT DISTINCT identity, time_text, event_time, bucket_name, event, error_code, bytes
      FROM storage_records WHERE event_time IS NOT NULL)
GROUP BY 1, 2, 3
"""

ACCESS_SESSIONS = f"""
WITH {ACCESS_RECORDS_CTE}, accesses AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY arn ORDER BY event_time)
                                        + INTERVAL 30 MINUTES, true) AS opens
    FROM (SELECT DISTINCT identity, arn, time_text, event_time FROM storage_records
          WHERE arn IS NOT NULL AND event_time IS NOT NULL))
SELECT arn AS principal, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY arn ORDER BY event_time) AS session_no FROM accesses)
GROUP BY arn, session_no
"""
