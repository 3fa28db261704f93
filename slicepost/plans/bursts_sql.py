"""DuckDB SQL equivalents of the burst jobs."""

from slicepost.plans.common_sql import (
    ACTIVE_CTE,
    ATTACHMENT_KIND,
    KNOWN_REPORT_TYPES,
    RECIPIENT_SIZES_CTES,
    filter_match_ctes,
)

UNKNOWN_REPORT_ERROR = f"""CASE WHEN report_type NOT IN {KNOWN_REPORT_TYPES} THEN left(
    'Unknown report type: ''' || report_type
        || '''. Available: [''portfolio_summary'', ''collection_report'']', 500) END"""

_SOURCE_TABLE = """CASE report_type WHEN 'portfolio_summary' THEN 'portfolio_data'
    WHEN 'collection_report' THEN 'collection_report' END"""

BURST_BY_REGION = f"""
WITH {ACTIVE_CTE}
SELECT recipient_id, report_type, f.*
FROM active JOIN portfolio_data f ON f.region = filter_value
WHERE report_type = 'portfolio_summary'
UNION ALL BY NAME
SELECT recipient_id, report_type, f.*
FROM active JOIN collection_report f ON f.region = filter_value
WHERE report_type = 'collection_report'
"""

_SELECT_MATCHES = """
SELECT recipient_id, report_type, matches.* EXCLUDE (row_no)
FROM checked JOIN matches USING (row_no)
"""

BURST_BY_COLUMN = f"WITH {filter_match_ctes(use_stored=False)} {_SELECT_MATCHES}"

BURST_BY_FILTERS = f"WITH {filter_match_ctes(use_stored=True)} {_SELECT_MATCHES}"

BURST_MANIFEST = f"""
WITH {RECIPIENT_SIZES_CTES}
SELECT recipient_id, email, report_type, filter_value, {_SOURCE_TABLE} AS source_table,
    {ATTACHMENT_KIND} AS attachment, email IN (SELECT email FROM live_addresses) AS is_live,
    CASE WHEN is_known THEN row_count END AS row_count, latest_month
FROM sized
"""

SHARED_SLICES = f"""
WITH {RECIPIENT_SIZES_CTES}
SELECT report_type, filter_value, count(*) AS recipients, count(DISTINCT email) AS addresses,
    bool_or(format = 'CSV') AS needs_csv, bool_or(format = 'Excel') AS needs_workbook,
    max(row_count) AS row_count, sum(row_count)::BIGINT AS burst_rows
FROM sized WHERE is_known GROUP BY ALL
"""

REPORT_ROUTING = f"""
WITH {ACTIVE_CTE}
SELECT recipient_id, report_type, {_SOURCE_TABLE} AS source_table,
    {UNKNOWN_REPORT_ERROR} AS error_message
FROM active
"""

ADDRESS_DIGEST = f"""
WITH {RECIPIENT_SIZES_CTES}, entries AS (
    SELECT lower(trim(email, ' ')) AS address, report_type, filter_value,
        count(*) AS subscriptions, row_count, total_collected
    FROM sized WHERE is_known GROUP BY ALL
)
SELECT address,
    row_number() OVER (mailbox ORDER BY report_type, filter_value NULLS FIRST) AS position,
    * EXCLUDE (address), count(*) OVER mailbox AS digest_reports,
    (sum(row_count) OVER mailbox)::BIGINT AS digest_rows
FROM entries WINDOW mailbox AS (PARTITION BY address)
"""

MAILING_LIST_EXPANSION = f"""
WITH RECURSIVE {ACTIVE_CTE}, reached (recipient_id, address, hops) AS (
    SELECT recipient_id, email, 0 FROM active
    UNION
    SELECT recipient_id, member_address, hops + 1
    FROM reached JOIN mailing_lists ON list_address = address
    WHERE hops < (SELECT count(DISTINCT list_address) FROM mailing_lists)
)
SELECT recipient_id, address AS mailbox, min(hops) AS hops FROM reached
WHERE address NOT IN (SELECT list_address FROM mailing_lists) GROUP BY ALL
"""
