"""Expected results of the report jobs, as DuckDB SQL queries."""

from slicepost.plans.common_sql import (
    ACTIVE_CTE,
    REPORT_ROWS_CTES,
    RECIPIENT_SIZES_CTES,
)

PORTFOLIO_SUMMARY = f"WITH {REPORT_ROWS_CTES} SELECT * FROM portfolio_rows"

COLLECTION_PERFORMANCE = f"WITH {REPORT_ROWS_CTES} SELECT * FROM collection_rows"

PORTFOLIO_KPIS = f"""
WITH {ACTIVE_CTE}, kpis AS (
    SELECT region AS filter_value, sum(total_outstanding_eur) AS total_outstanding,
        sum(collected_eur) AS total_collected, avg(collection_rate) AS avg_collection_rate,
        sum(total_cases)::BIGINT AS total_cases, count(*) AS size
    FROM portfolio_data GROUP BY region
)
SELECT recipient_id, filter_value, total_outstanding, total_collected, avg_collection_rate,
    total_cases, coalesce(size, 0) AS portfolios
FROM active LEFT JOIN kpis USING (filter_value) WHERE report_type = 'portfolio_summary'
"""

COLLECTION_KPIS = f"""
WITH {ACTIVE_CTE}, kpis AS (
    SELECT region AS filter_value, sum(total_collected_eur) AS total_collected,
        avg(recovery_rate) AS avg_recovery_rate, sum(closed_cases)::BIGINT AS cases_closed,
        avg(avg_resolution_days) AS avg_resolution_days, count(*) AS size
    FROM collection_report GROUP BY region
)
SELECT recipient_id, filter_value, total_collected, avg_recovery_rate, cases_closed,
    avg_resolution_days, coalesce(size, 0) AS row_count
FROM active LEFT JOIN kpis USING (filter_value) WHERE report_type = 'collection_report'
"""

REPORT_ROW_COUNTS = f"""
WITH {RECIPIENT_SIZES_CTES} SELECT recipient_id, report_type, filter_value, row_count FROM sized WHERE is_known
"""

REPORT_PERCENTAGES = f"""
WITH {REPORT_ROWS_CTES} SELECT report_type, region, month_date, name, percent FROM report_rows
"""

REPORT_ORDER = f"WITH {REPORT_ROWS_CTES} SELECT * EXCLUDE (percent) FROM report_rows"

REPORT_ROW_POSITIONS = f"""
SELECT *, position <= 100 AS shown, position % 2 = 0 AS shaded FROM ({REPORT_ORDER})
"""

REPORT_TOP_ROWS = f"""
WITH {REPORT_ROWS_CTES}, {RECIPIENT_SIZES_CTES}
SELECT report_type, region, position::INT AS position, position % 2 = 0 AS shaded, month_date,
    name, amount_eur, row_count AS total_rows, row_count > 100 AS truncated
FROM report_rows
JOIN (SELECT DISTINCT report_type, filter_value AS region, row_count FROM sized)
    USING (report_type, region)
WHERE position <= 100
"""

CLIENT_EXPOSURE_REPORTS = f"""
WITH {ACTIVE_CTE}, clients AS (
    SELECT region AS filter_value, client_name, count(*) AS portfolios,
        sum(total_outstanding_eur::VARCHAR::DECIMAL(28, 2)) AS outstanding,
        sum(collected_eur::VARCHAR::DECIMAL(28, 2)) AS collected
    FROM portfolio_data GROUP BY ALL
), exposure AS (
    SELECT filter_value, 'Client Exposure' AS title,
        row_number() OVER (report ORDER BY outstanding DESC, client_name) AS position,
        client_name, portfolios, outstanding::DOUBLE AS outstanding_eur,
        collected::DOUBLE AS collected_eur, count(*) OVER report AS report_clients,
        (sum(outstanding) OVER report)::DOUBLE AS report_outstanding
    FROM clients WINDOW report AS (PARTITION BY filter_value)
)
SELECT recipient_id, exposure.* FROM active JOIN exposure USING (filter_value)
WHERE report_type = 'client_exposure'
"""

SUPPLIER_STATEMENTS = """
SELECT s_suppkey AS recipient_id, s_name AS recipient_name, 'Supplier Statement' AS title,
    count(l_suppkey) AS row_count, least(count(l_suppkey), 100)::INT AS shown_rows,
    sum(l_quantity) AS total_quantity, sum(l_extendedprice * (1 - l_discount)) AS net_revenue,
    avg(l_discount) AS avg_discount_rate, max(l_shipdate)::DATE AS last_ship_date
FROM supplier LEFT JOIN lineitem ON l_suppkey = s_suppkey
GROUP BY s_suppkey, s_name
"""
