"""Expected results of the distribution runs at the default run time, as DuckDB SQL queries.

Queries whose names end in ``_FIGURES`` omit values that SQL cannot reproduce: rendered file
sizes, durations and filter error messages.
"""

from slicepost.plans.bursts_sql import UNKNOWN_REPORT_ERROR
from slicepost.plans.common_sql import (
    ACTIVE_CTE,
    ATTACHMENT_KIND,
    RECIPIENT_SIZES_CTES,
    label,
    filter_match_ctes,
)
from slicepost.plans.loading_sql import FEED_CTES
from slicepost.plans.recipients_sql import APPLY_RECIPIENT_REQUESTS

_DELIVERY_ID = "'DEL-20250401070000-' || recipient_id"

_SUBJECT = (
    f"{label('report_type')} || ' — ' || coalesce(filter_value, '-') || ' — April 2025'"
)

_ATTACHMENT_NAME = """report_type || '_' || coalesce(filter_value, '-') || '_20250401'
    || CASE format WHEN 'CSV' THEN '.csv' WHEN 'Excel' THEN '.xlsx' END"""

_ATTACHMENT_TYPE = """CASE format WHEN 'CSV' THEN 'application/octet-stream'
    WHEN 'Excel' THEN 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet' END"""

# Each active recipient's delivery outcome in a dry run and in a live run.
_RUN_CTES = f"""
{RECIPIENT_SIZES_CTES},
rendered AS (
    SELECT *, {_DELIVERY_ID} AS delivery_id, filter_value AS region_filter,
        coalesce(
            {UNKNOWN_REPORT_ERROR},
            CASE WHEN format = 'Excel' AND size > 1048575 THEN 'Sheet too large' END
        ) AS render_error,
        render_error IS NULL AND email IN (SELECT email FROM live_addresses) AS is_sent
    FROM sized
),
run AS (
    SELECT * REPLACE (CASE WHEN render_error IS NULL THEN row_count ELSE 0 END AS row_count),
        CASE WHEN is_sent THEN
            (SELECT left(min(error_text), 500) FROM mail_rejections m WHERE m.email = r.email)
        END AS send_error,
        CASE WHEN render_error IS NULL THEN 'DRY_RUN' ELSE 'FAILED' END AS dry_status
    FROM rendered r
),
live AS (
    SELECT *, CASE WHEN send_error IS NOT NULL THEN 'FAILED'
        WHEN is_sent THEN 'SUCCESS' ELSE dry_status END AS status
    FROM run
)"""

DISTRIBUTION_RUN_FIGURES = f"""
WITH {_RUN_CTES}
SELECT delivery_id, recipient_id, recipient_name, email, report_type, region_filter, format,
    row_count, dry_status AS status, render_error AS error_message,
    TIMESTAMPTZ '2025-04-01 07:00:00+00' AS delivered_at, 0 AS execution_duration_ms
FROM run
"""

AUDIT_RECORDS_FIGURES = DISTRIBUTION_RUN_FIGURES

AUDIT_APPEND = f"""
SELECT delivered_at::DATE AS delivery_date, status, count(*) AS audit_rows
FROM (SELECT delivered_at, status FROM delivery_audit_log
    UNION ALL SELECT delivered_at, status FROM ({DISTRIBUTION_RUN_FIGURES}))
GROUP BY ALL
"""

_FILTERED_RUN_QUERY = """
totals AS (SELECT row_no, count(*) AS size, sum(collected_eur) AS total FROM matches GROUP BY ALL),
outcomes AS (
    SELECT *, usable AND NOT (format = 'Excel' AND coalesce(size, 0) > 1048575) AS is_made
    FROM checked LEFT JOIN totals USING (row_no)
)
SELECT recipient_id, report_type, format,
    CASE WHEN is_made THEN 'DRY_RUN' ELSE 'FAILED' END AS status,
    CASE WHEN is_made THEN coalesce(size, 0) ELSE 0 END AS row_count,
    CASE WHEN is_made THEN total END AS total_collected
FROM outcomes
"""

DISTRIBUTION_RUN_BY_FILTERS_FIGURES = (
    f"WITH {filter_match_ctes(use_stored=True)}, {_FILTERED_RUN_QUERY}"
)

DISTRIBUTION_RUN_BY_COLUMN_FIGURES = (
    f"WITH {filter_match_ctes(use_stored=False)}, {_FILTERED_RUN_QUERY}"
)

DISTRIBUTION_RUN_LIVE_FIGURES = f"""
WITH {_RUN_CTES}
SELECT delivery_id, recipient_id, email, report_type, region_filter, format, row_count, status,
    send_error
FROM live
"""

DISTRIBUTION_RUN_RESTART = f"""
WITH {_RUN_CTES}
SELECT delivery_id, recipient_id, email, format, row_count,
    CASE WHEN is_sent THEN 'SUCCESS' ELSE dry_status END AS status,
    CASE WHEN is_sent AND format = 'CSV' THEN 1 WHEN is_sent THEN 2 END AS sent_in_attempt,
    is_sent::INT AS times_sent
FROM run
"""

DISTRIBUTION_CATCH_UP = f"""
WITH {_RUN_CTES}, last_day AS (
    SELECT recipient_id, status FROM delivery_audit_log
    WHERE delivered_at::DATE = (SELECT max(delivered_at)::DATE FROM delivery_audit_log)
)
SELECT delivery_id, recipient_id, email, report_type,
    CASE WHEN recipient_id IN (SELECT recipient_id FROM last_day WHERE status = 'FAILED')
        THEN 'failed' ELSE 'missed' END AS reason,
    row_count, dry_status AS status
FROM run
WHERE recipient_id NOT IN (SELECT recipient_id FROM last_day WHERE status IN ('SUCCESS', 'DRY_RUN'))
"""

DAILY_CYCLE = f"""
WITH {FEED_CTES},
sizes AS (
    SELECT report_type, region AS filter_value, count(*) AS size FROM (
        SELECT 'portfolio_summary' AS report_type, region FROM portfolio_data
        UNION ALL SELECT 'portfolio_summary', region FROM good
        UNION ALL SELECT 'collection_report', region FROM collection_report)
    GROUP BY ALL
)
SELECT recipient_id, recipient_name, email, report_type, filter_value AS region_filter, format,
    CASE WHEN is_made THEN coalesce(size, 0) ELSE 0 END AS row_count,
    CASE WHEN is_made THEN 'DRY_RUN' ELSE 'FAILED' END AS status
FROM (
    SELECT *, report_type IN ('portfolio_summary', 'collection_report')
        AND NOT (format = 'Excel' AND coalesce(size, 0) > 1048575) AS is_made
    FROM ({APPLY_RECIPIENT_REQUESTS}) LEFT JOIN sizes USING (report_type, filter_value)
    WHERE is_active
)
"""

REPORT_FAILURE_ISOLATION_FIGURES = f"""
WITH {RECIPIENT_SIZES_CTES},
exposures AS (
    SELECT 'client_exposure' AS report_type, region AS filter_value,
        count(DISTINCT client_name) AS clients, bool_or(total_cases = 0) AS raises
    FROM portfolio_data GROUP BY region
)
SELECT recipient_id, report_type, filter_value AS region_filter, format,
    CASE WHEN is_made THEN 'DRY_RUN' ELSE 'FAILED' END AS status,
    CASE WHEN is_made THEN listed ELSE 0 END AS row_count
FROM (
    SELECT *, coalesce(clients, row_count) AS listed,
        (is_known OR report_type = 'client_exposure') AND raises IS NOT TRUE
            AND NOT (format = 'Excel' AND listed > 1048575) AS is_made
    FROM sized LEFT JOIN exposures USING (report_type, filter_value)
)
"""

MAIL_CONTENT_AUDIT = f"""
WITH {_RUN_CTES},
names AS (
    SELECT report_type, region AS filter_value, sum(length(name))::BIGINT AS chars FROM (
        SELECT 'portfolio_summary' AS report_type, region, client_name AS name FROM portfolio_data
        UNION ALL SELECT 'collection_report', region, top_performer FROM collection_report)
    GROUP BY ALL
)
SELECT recipient_id, email, report_type, {ATTACHMENT_KIND} AS attachment,
    least(row_count, 100)::INT AS body_rows,
    CASE WHEN attachment = 'none' THEN 0 ELSE row_count END AS attached_rows,
    CASE WHEN attached_rows > 0 THEN filter_value END AS attached_region,
    CASE WHEN attached_rows > 0 THEN total_collected END AS attached_collected,
    CASE WHEN attached_rows > 0 THEN chars END AS name_chars
FROM run LEFT JOIN names USING (report_type, filter_value) WHERE is_sent
"""

RUN_SUMMARY = f"""
WITH {_RUN_CTES}
SELECT count(*) FILTER (status != 'FAILED') AS delivered,
    count(*) FILTER (status = 'FAILED') AS failed, count(*) AS total
FROM live
"""

OUTBOX_FIGURES = f"""
WITH {_RUN_CTES}
SELECT delivery_id, recipient_id, 'reports@sender.example' AS mail_from, email AS mail_to,
    {_SUBJECT} AS subject, {_ATTACHMENT_NAME} AS attachment_name,
    {_ATTACHMENT_TYPE} AS attachment_type, row_count
FROM run WHERE is_sent
"""

DISPATCH_OUTCOMES_FIGURES = f"""
WITH {_RUN_CTES} SELECT delivery_id, email, status, send_error FROM live WHERE is_sent
"""

FAILED_DELIVERIES = f"""
WITH {_RUN_CTES}
SELECT recipient_id, email, report_type,
    CASE WHEN is_sent THEN 'send' ELSE 'render' END AS failed_step, row_count,
    0::BIGINT AS file_size_bytes, coalesce(render_error, send_error) AS error_message
FROM live WHERE status = 'FAILED'
"""

DELIVERY_GATE = f"""
WITH {ACTIVE_CTE}
SELECT recipient_id, email, email IN (SELECT email FROM live_addresses) AS is_live FROM active
"""

FORMAT_ROUTING = f"""
WITH {ACTIVE_CTE}
SELECT recipient_id, format, {ATTACHMENT_KIND} AS attachment, {_ATTACHMENT_TYPE} AS attachment_type
FROM active
"""

SUBJECT_LINES = (
    f"WITH {ACTIVE_CTE} SELECT recipient_id, {_SUBJECT} AS subject FROM active"
)

ATTACHMENT_NAMES = rf"""
WITH {ACTIVE_CTE}
SELECT recipient_id, {_ATTACHMENT_NAME} AS attachment_name,
    regexp_replace(attachment_name, '[\p{{Cc}}\p{{Zl}}\p{{Zp}}/\\:*?"<>|]', '_', 'g') AS file_name
FROM active
"""

DELIVERY_IDS = (
    f"WITH {ACTIVE_CTE} SELECT recipient_id, {_DELIVERY_ID} AS delivery_id FROM active"
)

ERROR_MESSAGES = """
SELECT email, left(error_text, 500) AS error_message, length(error_text) > 500 AS was_cut
FROM mail_rejections
"""
