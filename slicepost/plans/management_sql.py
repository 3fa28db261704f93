"""Expected results of the management reports, in DuckDB SQL."""

PORTFOLIO_ROLLUP = """
SELECT bit_count(grouping(month_date, region, portfolio_type))::INT AS level, month_date, region,
    portfolio_type, count(*) AS portfolios, count(DISTINCT client_name) AS clients,
    sum(total_cases)::BIGINT AS total_cases, sum(total_outstanding_eur) AS total_outstanding,
    sum(collected_eur) AS total_collected, avg(collection_rate) AS avg_collection_rate,
    total_collected / nullif(total_outstanding, 0) AS recovery_ratio
FROM portfolio_data GROUP BY ROLLUP (month_date, region, portfolio_type) HAVING count(*) > 0
"""

LATEST_PORTFOLIO_BALANCES = """
WITH latest AS (
    SELECT region, client_name, portfolio_type, month_date,
        max(total_outstanding_eur) AS balance_eur, lag(month_date) OVER months AS previous_month,
        lag(max(total_outstanding_eur)) OVER months AS previous_balance_eur
    FROM portfolio_data GROUP BY region, client_name, portfolio_type, month_date
    WINDOW months AS (PARTITION BY region, client_name, portfolio_type ORDER BY month_date)
    QUALIFY lead(month_date) OVER months IS NULL
)
SELECT *, balance_eur - previous_balance_eur AS change_eur,
    rank() OVER (PARTITION BY region ORDER BY balance_eur DESC) AS region_rank
FROM latest
"""

PORTFOLIO_BALANCE_PERCENTILES = """
SELECT region, count(*) AS portfolios, quantile_cont(total_outstanding_eur, 0.5) AS median_eur,
    quantile_cont(total_outstanding_eur, 0.9) AS p90_eur,
    quantile_cont(total_outstanding_eur, 0.99) AS p99_eur
FROM portfolio_data GROUP BY region
"""

COLLECTION_TREND = """
WITH monthly AS (
    SELECT region, date_trunc('month', month_date)::DATE AS month_date,
        sum(total_collected_eur) AS collected, sum(new_cases::BIGINT - closed_cases) AS net
    FROM collection_report GROUP BY ALL
), earlier AS (
    SELECT m.*, e.collected AS then_collected, e.net AS then_net,
        date_diff('month', e.month_date, m.month_date) AS age
    FROM monthly m JOIN monthly e ON e.region = m.region AND e.month_date <= m.month_date
)
SELECT region, month_date, collected,
    max(then_collected) FILTER (age = 1) AS previous_month_collected,
    max(then_collected) FILTER (age = 12) AS previous_year_collected,
    avg(then_collected) FILTER (age <= 2) AS trailing_mean, sum(then_net)::BIGINT AS backlog_change
FROM earlier GROUP BY ALL
"""

REGION_MONTH_SCORECARD = """
SELECT region, month_date, count(client_name) AS portfolios, sum(total_cases)::BIGINT AS open_cases,
    sum(total_outstanding_eur) AS outstanding_eur, count(top_performer) AS collection_rows,
    sum(closed_cases)::BIGINT AS closed_cases, sum(total_collected_eur) AS collected_eur,
    sum(total_collected_eur) / nullif(outstanding_eur, 0) AS cash_yield
FROM (FROM portfolio_data UNION ALL BY NAME FROM collection_report) GROUP BY region, month_date
"""
