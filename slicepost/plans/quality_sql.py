"""DuckDB reference queries for the data quality checks."""

from slicepost.plans.common_sql import (
    ACTIVE_CTE,
    KNOWN_REPORT_TYPES,
    PARSED_FILTERS_CTES,
    SLICE_SIZES_CTE,
)

_ISSUE_CONDITIONS = {
    "repeated_id": "(SELECT count(*) FROM listed o WHERE o.recipient_id = c.recipient_id) > 1",
    "unknown_report": f"report_type NOT IN {KNOWN_REPORT_TYPES}",
    "unknown_format": "format NOT IN ('PDF', 'CSV', 'Excel')",
    "bad_address": "email LIKE '% %' OR email LIKE '%@%@%' OR email NOT LIKE '_%@%_'",
    "bad_filters": "filters != '' AND NOT filters_valid",
    "empty_report": f"""report_type IN {KNOWN_REPORT_TYPES} AND NOT EXISTS (FROM sizes s
        WHERE s.report_type = c.report_type AND s.filter_value = c.filter_value)""",
    "double_subscription": """is_active AND EXISTS (FROM active o
        WHERE o.recipient_id != c.recipient_id AND o.email = c.email AND o.format = c.format
            AND o.report_type = c.report_type
            AND o.filter_value IS NOT DISTINCT FROM c.filter_value)""",
}

CONFIG_VALIDATION = (
    f"WITH {ACTIVE_CTE}, {SLICE_SIZES_CTE}, {PARSED_FILTERS_CTES} "
    + " UNION ALL ".join(
        f"""SELECT recipient_id, '{issue}' AS issue, count(*) AS config_rows
    FROM parsed c WHERE {condition} GROUP BY recipient_id"""
        for issue, condition in _ISSUE_CONDITIONS.items()
    )
)

FILTER_USAGE = f"""
WITH {PARSED_FILTERS_CTES}
SELECT report_type, c.column AS column_name, c.operator AS operator, count(*) AS conditions,
    count(DISTINCT recipient_id) AS recipients,
    count(DISTINCT recipient_id) FILTER (is_active) AS active_recipients,
    count(DISTINCT c.value) AS distinct_values
FROM (SELECT *, unnest(filters_parsed) AS c FROM parsed WHERE filters_valid) GROUP BY ALL
"""


def _profile_query(
    table: str,
    key_columns: str,
    rate_column: str,
    min_amount_expr: str,
    divisor_column: str,
) -> str:
    return f"""
    SELECT '{table}' AS table_name, region, count(*) AS total_rows,
        count(*) - count(DISTINCT whole) AS repeated_rows,
        count(DISTINCT ({key_columns})) FILTER (variants > 1) AS conflicting_keys,
        count(*) FILTER ({rate_column} < 0 OR {rate_column} > 1) AS bad_rates,
        count(*) FILTER ({min_amount_expr} < 0) AS negative_amounts,
        count(*) FILTER ({divisor_column} = 0) AS zero_divisors
    FROM (SELECT *, t AS whole, count(DISTINCT t) OVER (PARTITION BY region, {key_columns}) AS variants
        FROM {table} t)
    GROUP BY region"""


FACT_VALIDATION = " UNION ALL ".join(
    [
        _profile_query(
            "portfolio_data",
            "client_name, portfolio_type, month_date",
            "collection_rate",
            "least(total_outstanding_eur, collected_eur)",
            "total_outstanding_eur",
        ),
        _profile_query(
            "collection_report",
            "month_date",
            "recovery_rate",
            "total_collected_eur",
            "new_cases",
        ),
    ]
)

REGION_COVERAGE = f"""
WITH {ACTIVE_CTE}, {SLICE_SIZES_CTE}, regions AS (
    SELECT report_type, filter_value AS region, coalesce(size, 0) AS fact_rows,
        coalesce(wanted, 0) AS recipients
    FROM sizes FULL JOIN (SELECT report_type, filter_value, count(*) AS wanted FROM active
        WHERE report_type IN {KNOWN_REPORT_TYPES} AND filter_value IS NOT NULL GROUP BY ALL)
    USING (report_type, filter_value)
)
SELECT *,
    CASE WHEN fact_rows = 0 THEN 'no_data' WHEN recipients = 0 THEN 'unsubscribed'
        ELSE 'covered' END AS state,
    (SELECT filter_value FROM sizes s
        WHERE r.fact_rows = 0 AND s.report_type = r.report_type
            AND lower(trim(filter_value, ' ')) = lower(trim(r.region, ' '))
        ORDER BY size DESC, filter_value LIMIT 1) AS suggestion
FROM regions r
"""
