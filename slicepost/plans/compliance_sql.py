"""DuckDB SQL equivalents of the compliance jobs."""

from slicepost.plans.common_sql import SLICE_SIZES_CTE, filter_match_ctes

FILTER_LEAK_AUDIT = f"""
WITH {filter_match_ctes(use_stored=True)}, {SLICE_SIZES_CTE}
SELECT recipient_id, report_type, coalesce(size, 0) AS sent_rows,
    count(matches.region) AS allowed_rows,
    sent_rows - count(*) FILTER (matches.region = filter_value) AS leaked_rows,
    allowed_rows - count(*) FILTER (matches.region = filter_value) AS withheld_rows
FROM checked LEFT JOIN sizes USING (report_type, filter_value) LEFT JOIN matches USING (row_no)
WHERE usable AND len(filters_parsed) > 0
GROUP BY row_no, recipient_id, report_type, size
"""

DELIVERIES_AFTER_DELETE = """
SELECT recipient_id, delete_requested_at,
    max(delivered_at) FILTER (delivered_at <= delete_requested_at) AS last_sent_before,
    count(*) FILTER (delivered_at > delete_requested_at) AS sends_after,
    min(delivered_at) FILTER (delivered_at > delete_requested_at) AS first_sent_after,
    max(delivered_at) FILTER (delivered_at > delete_requested_at) AS last_sent_after
FROM (SELECT recipient_id, min(requested_at) AS delete_requested_at FROM recipient_requests
    WHERE action = 'delete' AND recipient_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT recipient_id, delivery_id, delivered_at FROM delivery_audit_log
    WHERE status = 'SUCCESS') USING (recipient_id)
GROUP BY ALL
"""

CLIENT_DISCLOSURES = """
SELECT client_name, count(DISTINCT region) AS regions, count(DISTINCT email) AS addresses,
    count(DISTINCT recipient_id) AS recipients, min(delivered_at) AS first_sent_at,
    max(delivered_at) AS last_sent_at
FROM (SELECT DISTINCT client_name, region, month_date FROM portfolio_data)
LEFT JOIN (FROM delivery_audit_log WHERE status = 'SUCCESS' AND report_type = 'portfolio_summary')
    ON region_filter = region AND month_date <= delivered_at::DATE
GROUP BY client_name
"""

AUDIT_REVIEW_SAMPLE = """
SELECT status,
    row_number() OVER (PARTITION BY status ORDER BY sha256('review:' || delivery_id), delivery_id)
        AS draw_no,
    delivery_id, min(delivered_at) AS delivered_at,
    count(*) OVER (PARTITION BY status) AS stratum_size
FROM delivery_audit_log GROUP BY status, delivery_id
QUALIFY draw_no <= (stratum_size + 99) // 100
"""

RECIPIENT_IDENTITY_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT recipient_id, nullif(lower(trim(email, ' ')), '') AS address FROM recipient_config
    UNION SELECT recipient_id, nullif(lower(trim(email, ' ')), '') FROM delivery_audit_log
), links AS MATERIALIZED (
    SELECT DISTINCT a.address, b.address AS neighbour FROM uses a JOIN uses b USING (recipient_id)
), reach (recipient_id, address) AS (
    SELECT * FROM uses
    UNION SELECT recipient_id, neighbour FROM reach JOIN links USING (address)
)
SELECT reach.recipient_id, min(coalesce(uses.recipient_id, reach.recipient_id)) AS group_id,
    greatest(count(DISTINCT uses.recipient_id), 1) AS group_recipients,
    count(DISTINCT address) AS group_addresses
FROM reach LEFT JOIN uses USING (address) GROUP BY reach.recipient_id
"""
