"""DuckDB SQL reference implementations of the consent and erasure queries."""

from wardlake.queries.privacy_sql import PERSONS_CTE
from wardlake.queries.shared_sql import (
    IS_MALFORMED,
    PATIENTS_CTE,
    TEXT_FIELDS,
    PARSED_ENCOUNTERS_CTE,
    quote_columns,
)

_DAILY_CONSENT_CTE = """daily AS (
    SELECT patient, consent_date, consent_given FROM consent_events
    WHERE patient IS NOT NULL AND consent_given IS NOT NULL AND consent_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient, consent_date ORDER BY event_id DESC) = 1)"""

CONSENT_PERIODS = f"""
WITH {_DAILY_CONSENT_CTE}, turns AS (
    SELECT * FROM daily
    QUALIFY lag(consent_given) OVER (PARTITION BY patient ORDER BY consent_date) IS DISTINCT FROM consent_given)
SELECT patient, consent_date AS valid_from,
       lead(consent_date) OVER (PARTITION BY patient ORDER BY consent_date) AS valid_to,
       consent_given, valid_to IS NULL AS is_current
FROM turns
"""

CONSENT_AT_ENCOUNTERS = f"""
WITH {PARSED_ENCOUNTERS_CTE}, {_DAILY_CONSENT_CTE}, visits AS (SELECT id AS encounter_id, patient, start::DATE AS encounter_date FROM timed)
SELECT v.*,
       CASE WHEN consent_given THEN 'given' WHEN NOT consent_given THEN 'withdrawn'
            WHEN v.patient IS NULL OR encounter_date IS NULL THEN 'unknown' ELSE 'none' END AS consent_status,
       consent_date
FROM visits v ASOF LEFT JOIN daily d ON v.patient = d.patient AND v.encounter_date >= d.consent_date
"""

# All columns of the merged dimension except the last-updated timestamp.
CURRENT_CONSENT = f"""
WITH {PATIENTS_CTE}, {_DAILY_CONSENT_CTE},
latest AS (SELECT patient AS id, arg_max(consent_given, consent_date) AS given, max(consent_date) AS since
           FROM daily GROUP BY 1),
asked AS (SELECT id, true AS requested, min(requested_on) AS erasure_date FROM erasure_requests GROUP BY 1)
SELECT id, coalesce(given, true) AS consent_given, coalesce(since, DATE '2023-01-01') AS consent_date,
       coalesce(requested, false) AS erasure_requested, erasure_date
FROM (SELECT DISTINCT id FROM patients WHERE id IS NOT NULL) LEFT JOIN latest USING (id) LEFT JOIN asked USING (id)
"""

PATIENTS_AFTER_ERASURE = """
SELECT * EXCLUDE (maiden, drivers, address) FROM released_patients ANTI JOIN erasure_requests USING (id)
"""

ERASURE_CERTIFICATE = f"""
WITH {PATIENTS_CTE}, glued AS (
    SELECT list_transform([{quote_columns(TEXT_FIELDS["raw_patients"])}], lambda field: right(field, 36)) AS endings
    FROM raw_patients WHERE {IS_MALFORMED})
SELECT id, requested_on,
       (SELECT count(*) FROM patients t WHERE t.id = r.id) AS patient_rows,
       (SELECT count(*) FROM glued WHERE list_contains(endings, r.id)) AS quarantine_rows,
       (SELECT count(*) FROM patient_updates t WHERE t.id = r.id) AS update_rows,
       (SELECT count(*) FROM raw_encounters WHERE patient = r.id) AS encounter_rows,
       (SELECT count(*) FROM raw_conditions WHERE patient = r.id) AS condition_rows,
       (SELECT count(*) FROM raw_claims WHERE patient = r.id) AS claim_rows,
       (SELECT count(*) FROM consent_events WHERE patient = r.id) AS consent_rows
FROM (SELECT id, min(requested_on) AS requested_on FROM erasure_requests GROUP BY id) r
"""

REQUESTS_PER_PERSON = f"""
WITH RECURSIVE {PERSONS_CTE},
ids AS (
    SELECT id, coalesce(person_id, id) AS person_id, requested_on, named IS NOT NULL AS named
    FROM persons FULL JOIN (
        SELECT id, min(requested_on) AS requested_on, true AS named FROM erasure_requests GROUP BY id) USING (id))
SELECT id, person_id, min(requested_on) OVER person AS requested_on, named FROM ids
WINDOW person AS (PARTITION BY person_id) QUALIFY bool_or(named) OVER person
"""

LATE_ARRIVALS = """
SELECT id, table_name, requested_on, count(*) AS late_rows, max(arrived_on) AS last_arrival
FROM (SELECT 'patient_updates' AS table_name, id, delivered_on AS arrived_on FROM patient_updates
      UNION ALL SELECT 'raw_encounters', patient, loaded_on FROM raw_encounters
      UNION ALL SELECT 'consent_events', patient, received_at::DATE FROM consent_events)
JOIN (SELECT id, min(requested_on) AS requested_on FROM erasure_requests GROUP BY id) USING (id)
WHERE arrived_on > requested_on GROUP BY ALL
"""

PURGED_REQUESTS = """
WITH runs AS (SELECT make_date(2026, month::INT, 1) AS day FROM range(1, 5) months(month)),
due AS (SELECT id, least(min(coalesce(requested_on, DATE '2026-01-01')), DATE '2026-04-01') AS due
        FROM erasure_requests GROUP BY id),
handled AS (SELECT id, (SELECT min(day) FROM runs WHERE day >= due) AS handled_on,
                   (SELECT count(*) FROM released_patients p WHERE p.id = due.id) AS deleted_rows FROM due),
purged AS (SELECT *, (SELECT min(day) FROM runs WHERE day - handled_on > 30 AND deleted_rows > 0) AS purged_on
           FROM handled)
SELECT *, CASE WHEN deleted_rows = 0 THEN 'not_found' WHEN purged_on IS NULL THEN 'pending' ELSE 'purged' END AS status
FROM purged
"""
