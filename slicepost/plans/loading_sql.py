"""Expected results of the loading jobs, in DuckDB SQL."""

from slicepost.plans.common_sql import ACTIVE_CTE, PORTFOLIO_COLUMNS, is_date, is_number
from slicepost.plans.loading import REPORT_TABLES

TABLE_ROW_COUNTS = """
SELECT 'recipient_config' AS table_name, count(*) AS row_count FROM recipient_config
UNION ALL SELECT 'portfolio_data', count(*) FROM portfolio_data
UNION ALL SELECT 'collection_report', count(*) FROM collection_report
"""

SETUP_AND_LOAD = TABLE_ROW_COUNTS

DATA_DICTIONARY_FIGURES = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, {position} AS position,
        count(*) AS row_count, count(*) - count({name}) AS null_rows,
        count(DISTINCT {name}) AS distinct_values
    FROM {table.name}"""
    for table in REPORT_TABLES
    for position, name in enumerate(table.columns, start=1)
)

TABLE_SCAN = "SELECT * FROM portfolio_data"

TABLE_LOAD = "SELECT * FROM collection_report"

_PORTFOLIO_KEY = "region, client_name, portfolio_type, month_date"

FEED_CTES = f"""
lines AS (
    SELECT DISTINCT *, CASE
        WHEN region IS NULL THEN 'region'
        WHEN client_name IS NULL THEN 'client_name'
        WHEN portfolio_type IS NULL THEN 'portfolio_type'
        WHEN regexp_full_match(total_cases, '-?[0-9]{{1,9}}') IS NOT TRUE THEN 'total_cases'
        WHEN {is_number("total_outstanding_eur")} IS NOT TRUE THEN 'total_outstanding_eur'
        WHEN {is_number("collected_eur")} IS NOT TRUE THEN 'collected_eur'
        WHEN {is_number("collection_rate")} IS NOT TRUE THEN 'collection_rate'
        WHEN regexp_full_match(avg_days_to_collect, '-?[0-9]{{1,9}}') IS NOT TRUE
            THEN 'avg_days_to_collect'
        WHEN {is_date("month_date")} IS NOT TRUE THEN 'month_date' END AS bad_column
    FROM portfolio_feed
),
good AS (
    SELECT line_id, sent_at, region, client_name, portfolio_type,
        try_cast(total_cases AS INT) AS total_cases,
        try_cast(total_outstanding_eur AS DOUBLE) AS total_outstanding_eur,
        try_cast(collected_eur AS DOUBLE) AS collected_eur,
        try_cast(collection_rate AS DOUBLE) AS collection_rate,
        try_cast(avg_days_to_collect AS INT) AS avg_days_to_collect,
        try_cast(month_date AS DATE) AS month_date
    FROM lines WHERE bad_column IS NULL
),
winners AS (
    SELECT {PORTFOLIO_COLUMNS} FROM good
    QUALIFY row_number() OVER (PARTITION BY {_PORTFOLIO_KEY} ORDER BY sent_at DESC, line_id DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS change FROM portfolio_data ANTI JOIN winners USING ({_PORTFOLIO_KEY})
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN portfolio_data USING ({_PORTFOLIO_KEY})
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN portfolio_data USING ({_PORTFOLIO_KEY})
)"""

PORTFOLIO_FEED_LOAD = f"""
WITH {FEED_CTES}
SELECT line_id, bad_column IS NULL AS accepted, bad_column, good.* EXCLUDE (line_id, sent_at)
FROM lines LEFT JOIN good USING (line_id)
"""

PORTFOLIO_FEED_UPSERT = f"WITH {FEED_CTES} SELECT * FROM merged"

CHANGED_REPORT_REFRESH = f"""
WITH {FEED_CTES}, {ACTIVE_CTE}
SELECT recipient_id, filter_value,
    (SELECT count(*) FROM winners t WHERE t.region = filter_value) AS changed_keys,
    (SELECT count(*) FROM portfolio_data t WHERE t.region = filter_value) AS rows_before,
    (SELECT count(*) FROM merged t WHERE t.region = filter_value) AS rows_after,
    (SELECT sum(total_outstanding_eur) FROM portfolio_data t WHERE t.region = filter_value)
        AS outstanding_before,
    (SELECT sum(total_outstanding_eur) FROM merged t WHERE t.region = filter_value)
        AS outstanding_after
FROM active
WHERE report_type = 'portfolio_summary' AND filter_value IN (SELECT region FROM winners)
"""

AUDIT_ARCHIVE = """
SELECT delivered_at::DATE AS delivery_date, status, sum(copies)::BIGINT AS source_rows,
    count(*) AS archived_rows, count(DISTINCT delivery_id) AS deliveries,
    sum(file_size_bytes)::BIGINT AS total_bytes
FROM (SELECT *, count(*) AS copies FROM delivery_audit_log GROUP BY ALL)
GROUP BY ALL
"""
