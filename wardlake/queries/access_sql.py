"""DuckDB SQL reference implementations of the audit trail queries."""

from wardlake.queries.shared_sql import ACCESS_RECORDS_CTE

LATEST_EVENTS_OF_DAY = f"""
WITH {ACCESS_RECORDS_CTE}, of_day AS (
    SELECT time_text AS "time", event, coalesce(bucket_name, '') AS bucket, coalesce(arn, '') AS principal
    FROM storage_records WHERE starts_with(file_path, 'trail-logs/2026/03/30/'))
SELECT (row_number() OVER (ORDER BY "time" NULLS FIRST, event NULLS FIRST, bucket, principal))::INT AS row_no,
       *, (SELECT count(*) FROM documents WHERE starts_with(file_path, 'trail-logs/2026/03/30/')) AS log_files,
       (SELECT count(*) FROM of_day) AS storage_events
FROM (FROM of_day ORDER BY "time" DESC NULLS LAST, event DESC NULLS LAST, bucket DESC, principal DESC LIMIT 10)
"""

STORAGE_EVENTS = f"""
WITH {ACCESS_RECORDS_CTE}
SELECT file_path, record_no, log_date, time_text AS "time", event, coalesce(bucket_name, '') AS bucket,
       coalesce(arn, '') AS principal, key_name AS object_key, error_code
FROM storage_records
"""

TRAIL_COVERAGE = f"""
WITH {ACCESS_RECORDS_CTE}, calendar AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM documents)
SELECT log_date,
       (SELECT count(*) FROM documents t WHERE t.log_date = c.log_date) AS log_files,
       (SELECT count(*) FROM documents t WHERE t.log_date = c.log_date AND entries IS NULL) AS invalid_files,
       (SELECT count(*) FROM records t WHERE t.log_date = c.log_date) AS records,
       (SELECT count(*) FROM storage_records t WHERE t.log_date = c.log_date) AS storage_events,
       (SELECT count(*) FROM storage_records t WHERE t.log_date = c.log_date AND event_time < t.log_date)
           AS late_events,
       EXISTS (FROM storage_records t WHERE t.log_date = c.log_date) AS trail_active
FROM calendar c
"""

ACCESS_BY_PRINCIPAL = f"""
WITH {ACCESS_RECORDS_CTE}
SELECT coalesce(arn, '') AS principal, coalesce(regexp_extract(key_name, '^([^/]*)/', 1), '') AS lake_zone,
       event, count(*) AS requests, count(error_code) AS failed_requests,
       count(DISTINCT key_name) AS distinct_objects, coalesce(sum(bytes), 0)::BIGINT AS bytes_out,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM (SELECT DISTINCT identity, arn, key_name, event, error_code, bytes, time_text, event_time
      FROM storage_records WHERE bucket_name = 'care-lake')
GROUP BY ALL
"""

DIRECT_ACCESS = f"""
WITH {ACCESS_RECORDS_CTE}
SELECT arn AS principal, coalesce(key_name, '') AS object_key, count(*) AS violations,
       count(*) FILTER (event = 'GetObject') AS downloads,
       regexp_matches(object_key, '^(raw|quarantine)/') AS holds_phi, max(event_time) AS last_time
FROM (SELECT DISTINCT identity, arn, key_name, event, time_text, event_time FROM storage_records
      WHERE contains(arn, ':user/analyst-') AND error_code IS NULL AND bucket_name = 'care-lake')
GROUP BY 1, 2
"""

DENIED_ACTIONS = f"""
WITH {ACCESS_RECORDS_CTE}, attempts AS (
    SELECT DISTINCT identity, coalesce(arn, '') AS principal, coalesce(event_source, '') AS event_source,
           coalesce(event, '') AS event, error_code, time_text, event_time
    FROM records WHERE event_time IS NOT NULL)
SELECT *, (SELECT min(event_time) FROM attempts a
           WHERE a.principal = d.principal AND a.event_source = d.event_source AND a.event = d.event
             AND error_code IS NULL AND event_time > d.last_denied) AS resolved_at
FROM (SELECT principal, event_source, event, count(*) AS denials, min(event_time) AS first_denied,
             max(event_time) AS last_denied
      FROM attempts WHERE error_code = 'AccessDenied' GROUP BY ALL) d
"""

COPY_LINEAGE = f"""
WITH RECURSIVE {ACCESS_RECORDS_CTE}, copies AS MATERIALIZED (
    SELECT DISTINCT copy_source, bucket_name || '/' || key_name AS copy_target FROM storage_records
    WHERE event = 'CopyObject' AND error_code IS NULL AND copy_source IS NOT NULL
      AND NOT regexp_matches(copy_target, '^care-lake/(raw|quarantine)/')),
reached(object_name, hops, origin) USING KEY (object_name) AS (
    SELECT copy_target, 1, min(copy_source) FROM copies
    WHERE regexp_matches(copy_source, '^care-lake/(raw|quarantine)/') GROUP BY copy_target
    UNION ALL
    SELECT copy_target, min(hops) + 1, min(origin) FROM reached JOIN copies ON object_name = copy_source
    WHERE copy_target NOT IN (SELECT object_name FROM recurring.reached) GROUP BY copy_target)
SELECT * FROM reached
"""
