"""DuckDB reference queries for the model jobs.

Queries whose names end in ``_FIGURES`` omit the prediction column. The tests validate that column
against an independent fit or by its accuracy on held-out rows.
"""

from slicepost.plans.common_sql import ATTACHMENT_KIND
from slicepost.plans.monitoring_sql import ATTEMPTS_CTE

COLLECTION_FORECAST = """
WITH monthly AS (
    SELECT region, 12 * year(month_date) + month(month_date) AS x, avg(total_collected_eur) AS y
    FROM collection_report GROUP BY ALL
), lines AS (
    SELECT region, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        count(*)::INT AS observed_months, max(x) + unnest([1, 2, 3]) AS ahead
    FROM monthly GROUP BY region HAVING count(*) >= 3
)
SELECT region, make_date((ahead - 1) // 12, (ahead - 1) % 12 + 1, 1) AS forecast_month,
    intercept + slope * ahead AS forecast_eur, observed_months
FROM lines
"""

PAYLOAD_SIZE_MODEL_FIGURES = f"""
SELECT {ATTACHMENT_KIND} AS attachment, row_count, count(*) AS deliveries,
    avg(file_size_bytes) AS mean_bytes
FROM delivery_audit_log
WHERE status IN ('SUCCESS', 'DRY_RUN') AND row_count IS NOT NULL AND file_size_bytes IS NOT NULL
GROUP BY ALL
"""

_ATTEMPTS_SPLIT_CTES = f"""
{ATTEMPTS_CTE}, split AS (
    SELECT *, delivered_at > max(delivered_at) OVER () - INTERVAL 14 DAYS AS held_out,
        lag(failed, 1, false) OVER (PARTITION BY recipient_id ORDER BY delivered_at) AS kind
    FROM attempts
)"""

DELIVERY_FAILURE_MODEL_FIGURES = f"""
WITH {_ATTEMPTS_SPLIT_CTES} SELECT recipient_id, delivered_at, failed FROM split WHERE held_out
"""

# Mean squared error of a baseline that predicts failure from the previous attempt's outcome only.
PREVIOUS_OUTCOME_ERROR = f"""
WITH {_ATTEMPTS_SPLIT_CTES}
SELECT avg((coalesce(risk, 0) - failed::INT) ** 2) AS error FROM split
LEFT JOIN (SELECT kind, avg(failed::INT) AS risk FROM split WHERE NOT held_out GROUP BY kind)
    USING (kind)
WHERE held_out
"""

_PORTFOLIO_SPLIT_CTE = """
split AS (
    SELECT *, month_date = max(month_date) OVER () AS held_out FROM portfolio_data
    WHERE collection_rate BETWEEN 0 AND 1
)"""

COLLECTION_RATE_MODEL_FIGURES = f"""
WITH {_PORTFOLIO_SPLIT_CTE}
SELECT region, client_name, portfolio_type, month_date, collection_rate FROM split WHERE held_out
"""

# Mean squared error of a baseline that predicts each region's mean rate.
REGION_MEAN_ERROR = f"""
WITH {_PORTFOLIO_SPLIT_CTE}, training AS (FROM split WHERE NOT held_out)
SELECT avg((coalesce(mean, (SELECT avg(collection_rate) FROM training)) - collection_rate) ** 2)
    AS error
FROM split
LEFT JOIN (SELECT region, avg(collection_rate) AS mean FROM training GROUP BY region) USING (region)
WHERE held_out
"""

REGION_PEER_GROUPS_FIGURES = """
SELECT region, avg(recovery_rate) AS avg_recovery_rate,
    avg(avg_resolution_days) AS avg_resolution_days
FROM collection_report WHERE recovery_rate BETWEEN 0 AND 1 GROUP BY region
"""
