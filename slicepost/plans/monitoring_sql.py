"""DuckDB reference queries for the monitoring jobs."""

from slicepost.plans.common_sql import ACTIVE_CTE, KNOWN_REPORT_TYPES, SLICE_SIZES_CTE

STATUS_COUNTS = """count(*) FILTER (status = 'SUCCESS') AS success,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'DRY_RUN') AS dry_run"""

ATTEMPTS_CTE = """
attempts AS (
    SELECT recipient_id, delivered_at, bool_and(status = 'FAILED') AS failed
    FROM delivery_audit_log WHERE status IN ('SUCCESS', 'FAILED') GROUP BY ALL
)"""

RUN_HISTORY = """
WITH gaps AS (
    SELECT *,
        epoch_us(delivered_at) - epoch_us(lag(delivered_at) OVER (ORDER BY delivered_at)) AS gap
    FROM delivery_audit_log
), numbered AS (
    SELECT *,
        count(*) FILTER (gap IS NULL OR gap > 1800000000) OVER (ORDER BY delivered_at) AS run_no
    FROM gaps
)
SELECT run_no, min(delivered_at) AS started_at, max(delivered_at) AS ended_at,
    count(*) FILTER (status IN ('SUCCESS', 'DRY_RUN')) AS delivered,
    count(*) FILTER (status = 'FAILED') AS failed, count(*) AS total,
    count(DISTINCT recipient_id) AS recipients, bool_or(status = 'SUCCESS') AS was_live
FROM numbered GROUP BY run_no
"""

MISSED_DELIVERIES = f"""
WITH {ACTIVE_CTE}, log AS (
    SELECT *, (delivered_at AT TIME ZONE 'Europe/Stockholm')::DATE AS due_date
    FROM delivery_audit_log
), spans AS (
    SELECT recipient_id, min(due_date) AS first_day,
        CASE WHEN recipient_id IN (SELECT recipient_id FROM active)
            THEN (SELECT max(due_date) FROM log) ELSE max(due_date) END AS last_day
    FROM log GROUP BY recipient_id
), due AS (
    SELECT recipient_id, first_day + unnest(range(last_day - first_day + 1))::INT AS due_date
    FROM spans
)
SELECT recipient_id, due_date,
    count(DISTINCT delivery_id) FILTER (status = 'FAILED') AS failed_attempts,
    CASE WHEN failed_attempts > 0 THEN 'failed' ELSE 'not_attempted' END AS reason
FROM due LEFT JOIN log USING (recipient_id, due_date) WHERE isodow(due_date) <= 5
GROUP BY recipient_id, due_date HAVING count(*) FILTER (status IN ('SUCCESS', 'DRY_RUN')) = 0
"""

DUPLICATE_DELIVERIES = """
SELECT delivered_at::DATE AS delivery_date, email, report_type, region_filter, format,
    count(DISTINCT delivery_id) AS sends, count(DISTINCT recipient_id) AS recipient_ids,
    min(delivered_at) AS first_at, max(delivered_at) AS last_at
FROM delivery_audit_log WHERE status = 'SUCCESS' GROUP BY ALL HAVING sends >= 2
"""

FAILURE_STREAKS = f"""
WITH {ATTEMPTS_CTE}, numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (
        PARTITION BY recipient_id ORDER BY delivered_at DESC) AS streak
    FROM attempts
)
SELECT recipient_id, min(delivered_at) AS first_failed_at,
    max(delivered_at) FILTER (failed) AS last_failed_at, count(*) FILTER (failed) AS attempts,
    max(delivered_at) FILTER (NOT failed) AS recovered_at
FROM numbered GROUP BY recipient_id, streak HAVING count(*) FILTER (failed) >= 3
"""

FAILURE_CAUSES = r"""
WITH masked AS (
    SELECT *, list_transform(regexp_extract_all(error_message, '[^ \t\r\n]+'), lambda word:
        CASE WHEN contains(word, '@') THEN '<address>'
            ELSE regexp_replace(word, '[0-9]+', '#', 'g') END) AS words
    FROM delivery_audit_log WHERE status = 'FAILED'
)
SELECT CASE WHEN len(words) > 0 THEN array_to_string(words, ' ') ELSE '(none)' END AS cause,
    count(DISTINCT delivery_id) AS failures, count(DISTINCT recipient_id) AS recipients,
    min(delivered_at) AS first_at, max(delivered_at) AS last_at
FROM masked GROUP BY ALL
"""

DELIVERY_HEALTH_CUBE = f"""
SELECT grouping(week_start, report_type, format)::INT AS level, week_start, report_type, format,
    count(*) AS attempts, {STATUS_COUNTS}, count(DISTINCT recipient_id) AS recipients,
    failed / nullif(success + failed, 0) AS failure_rate,
    (sum(file_size_bytes) FILTER (status = 'SUCCESS'))::BIGINT AS bytes_sent,
    avg(execution_duration_ms) FILTER (status = 'SUCCESS') AS avg_duration_ms
FROM (SELECT *, date_trunc('week', delivered_at::DATE)::DATE AS week_start FROM delivery_audit_log)
GROUP BY CUBE (week_start, report_type, format) HAVING count(*) > 0
"""

DELIVERY_RECONCILIATION = f"""
WITH {SLICE_SIZES_CTE}
SELECT recipient_id, delivered_at, log.report_type, region_filter, row_count AS sent_rows,
    coalesce(size, 0) AS current_rows,
    CASE WHEN sent_rows IS NULL THEN 'unknown' WHEN current_rows > sent_rows THEN 'grown'
        WHEN current_rows < sent_rows THEN 'shrunk' ELSE 'same' END AS state
FROM delivery_audit_log log
LEFT JOIN sizes ON sizes.report_type = log.report_type AND filter_value = region_filter
WHERE status = 'SUCCESS' AND log.report_type IN {KNOWN_REPORT_TYPES}
QUALIFY row_number() OVER (PARTITION BY recipient_id ORDER BY delivered_at DESC, log.report_type,
    region_filter NULLS LAST, row_count NULLS LAST) = 1
"""

ROW_COUNT_ANOMALIES = """
WITH daily AS (
    SELECT report_type, region_filter, delivered_at::DATE AS delivery_date,
        max(row_count) AS day_rows
    FROM delivery_audit_log
    WHERE status IN ('SUCCESS', 'DRY_RUN') AND region_filter IS NOT NULL AND row_count IS NOT NULL
    GROUP BY ALL
)
SELECT *, quantile_disc(day_rows, 0.5) OVER five AS usual_rows,
    CASE WHEN day_rows < usual_rows * 0.5 THEN 'drop'
        WHEN day_rows > usual_rows * 1.5 THEN 'jump' END AS direction
FROM daily
WINDOW five AS (PARTITION BY report_type, region_filter ORDER BY delivery_date
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER five = 5 AND direction IS NOT NULL
"""

# Exact baselines for the three jobs that use approximate aggregation.

SORTED_DURATIONS = """
SELECT delivered_at::DATE AS delivery_date, format,
    list(execution_duration_ms ORDER BY execution_duration_ms) AS durations
FROM delivery_audit_log WHERE status = 'SUCCESS' AND execution_duration_ms IS NOT NULL GROUP BY ALL
"""

EXACT_ADDRESS_REACH = """
SELECT DISTINCT report_type, delivery_date, count(*) OVER today AS deliveries,
    count(DISTINCT email) OVER today AS day_addresses,
    count(DISTINCT email) OVER (so_far RANGE INTERVAL 6 DAYS PRECEDING) AS week_addresses,
    count(DISTINCT email) OVER so_far AS addresses_to_date
FROM (SELECT *, delivered_at::DATE AS delivery_date FROM delivery_audit_log)
WHERE status = 'SUCCESS'
WINDOW today AS (PARTITION BY report_type, delivery_date),
    so_far AS (PARTITION BY report_type ORDER BY delivery_date)
"""

ATTEMPTS_PER_ADDRESS = (
    "SELECT email, count(*) AS attempts FROM delivery_audit_log GROUP BY email"
)
