"""DuckDB reference queries for the audit log jobs."""

from slicepost.plans.recipients_sql import RECIPIENT_STATS

_ISO_FORMAT = "'%Y-%m-%dT%H:%M:%S'"
_DELIVERY_COLUMNS = "recipient_name, email, report_type, region_filter, format"

AUDIT_STATS = """
SELECT count(*) AS total_deliveries, sum((status = 'SUCCESS')::INT)::BIGINT AS success,
    sum((status = 'FAILED')::INT)::BIGINT AS failed,
    sum((status = 'DRY_RUN')::INT)::BIGINT AS dry_run
FROM delivery_audit_log
"""

LAST_DELIVERY = f"""
SELECT strftime(max(delivered_at), {_ISO_FORMAT}) AS last_delivery FROM delivery_audit_log
"""

OVERVIEW = f"""
SELECT * FROM ({RECIPIENT_STATS}) POSITIONAL JOIN ({AUDIT_STATS}) POSITIONAL JOIN ({LAST_DELIVERY})
"""

AUDIT_BY_STATUS = "SELECT * FROM delivery_audit_log WHERE status = 'FAILED'"

AUDIT_TOTAL = f"SELECT count(*) AS total FROM ({AUDIT_BY_STATUS})"


def _row_number_newest_first(tiebreaker_cols: str) -> str:
    order = ", ".join(f"{name} NULLS FIRST" for name in tiebreaker_cols.split(","))
    return f"row_number() OVER (ORDER BY log.delivered_at DESC, {order})"


def _page_query(page_name: str, condition: str, offset: int) -> str:
    display_cols = (
        f"delivery_id, {_DELIVERY_COLUMNS}, row_count, status, execution_duration_ms"
    )
    return f"""
    SELECT '{page_name}' AS page, {_row_number_newest_first(display_cols)} AS position, {display_cols},
        strftime(delivered_at, {_ISO_FORMAT}) AS delivered_at, count(*) OVER () AS total
    FROM delivery_audit_log log WHERE {condition}
    QUALIFY position BETWEEN {offset + 1} AND {offset + 100}"""


AUDIT_PAGES = " UNION ALL ".join(
    [_page_query("all", "true", 0), _page_query("failed", "status = 'FAILED'", 100)]
)

_RECENT_COLUMNS = (
    f"{_DELIVERY_COLUMNS}, row_count, file_size_bytes, status, execution_duration_ms"
)

RECENT_DELIVERIES = f"""
SELECT ({_row_number_newest_first(f"delivery_id, {_RECENT_COLUMNS}")})::INT AS position, delivered_at, {_RECENT_COLUMNS}
FROM delivery_audit_log log QUALIFY position <= 20
"""

DELIVERY_HISTORY = f"""
SELECT delivery_id, recipient_id, {_DELIVERY_COLUMNS}, status, delivered_at,
    (SELECT CASE bool_or(is_active) WHEN true THEN 'active' WHEN false THEN 'inactive'
        ELSE 'deleted' END FROM recipient_config c WHERE c.recipient_id = log.recipient_id)
        AS recipient_state,
    EXISTS (FROM recipient_config c WHERE c.recipient_id = log.recipient_id
        AND c.email = log.email) AS same_address,
    EXISTS (FROM recipient_config c WHERE c.recipient_id = log.recipient_id
        AND c.filter_value IS NOT DISTINCT FROM log.region_filter) AS same_filter
FROM delivery_audit_log log
"""

TIMESTAMP_FORMATS = f"""
SELECT delivery_id, date_trunc('second', delivered_at) AS logged_at,
    strftime(delivered_at, {_ISO_FORMAT}) AS iso_text, strftime(delivered_at, '%B %d, %Y') AS heading_text
FROM delivery_audit_log
"""
