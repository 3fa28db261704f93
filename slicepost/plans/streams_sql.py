"""Expected final output tables of the streaming jobs, as DuckDB SQL queries."""

from slicepost.plans.common_sql import ACTIVE_CTE
from slicepost.plans.monitoring_sql import STATUS_COUNTS
from slicepost.plans.recipients_sql import replay_ctes

STREAM_AUDIT_INGEST = "SELECT DISTINCT * FROM delivery_audit_log"

STREAM_AUDIT_STATS = f"""
SELECT time_bucket(INTERVAL 5 MINUTES, delivered_at) AS window_start, report_type,
    count(*) AS total_deliveries, {STATUS_COUNTS},
    failed >= 3 AND failed * 5 >= total_deliveries AS alert
FROM delivery_audit_log GROUP BY window_start, report_type
"""

STREAM_RECIPIENT_STATUS = """
SELECT recipient_id, max(delivered_at) AS last_attempt_at, last_success_at,
    count(DISTINCT delivered_at) FILTER (status = 'FAILED'
        AND (last_success_at IS NULL OR delivered_at > last_success_at)) AS open_failures,
    open_failures >= 3 AS needs_attention
FROM (
    SELECT *, max(delivered_at) FILTER (status = 'SUCCESS') OVER (PARTITION BY recipient_id)
        AS last_success_at
    FROM delivery_audit_log
) GROUP BY recipient_id, last_success_at
"""

STREAM_FAILURE_RECOVERY = """
SELECT f.recipient_id, f.delivered_at AS failed_at, min(s.delivered_at) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(failed_at)) // 1000000 AS wait_seconds
FROM delivery_audit_log f
LEFT JOIN (FROM delivery_audit_log WHERE status = 'SUCCESS') s ON s.recipient_id = f.recipient_id
    AND s.delivered_at > f.delivered_at AND s.delivered_at <= f.delivered_at + INTERVAL 96 HOURS
WHERE f.status = 'FAILED' GROUP BY f.recipient_id, f.delivered_at
"""

STREAM_RECIPIENT_REQUESTS = f"""
WITH RECURSIVE {replay_ctes("SELECT *, 0 AS step FROM recipient_config")} SELECT * FROM survivors
"""

STREAM_PORTFOLIO_KPIS = """
SELECT region, sum(total_outstanding_eur) AS total_outstanding,
    sum(collected_eur) AS total_collected, avg(collection_rate) AS avg_collection_rate,
    sum(total_cases)::BIGINT AS total_cases, count(*) AS portfolios, max(month_date) AS latest_month
FROM portfolio_data GROUP BY region
"""

STREAM_BURST = f"""
WITH {ACTIVE_CTE}
SELECT recipient_id, email, f.* FROM active JOIN collection_report f ON f.region = filter_value
WHERE report_type = 'collection_report'
"""
