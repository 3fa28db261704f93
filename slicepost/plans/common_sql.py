"""DuckDB SQL fragments shared across job queries. The session time zone must be UTC."""

KNOWN_REPORT_TYPES = "('portfolio_summary', 'collection_report')"

RECIPIENT_COLUMNS = """recipient_id, recipient_name, email, company, region, report_type,
    filter_column, filter_value, filters, format, is_active, updated_at"""

PORTFOLIO_COLUMNS = """region, client_name, portfolio_type, total_cases, total_outstanding_eur,
    collected_eur, collection_rate, avg_days_to_collect, month_date"""

ATTACHMENT_KIND = (
    "CASE format WHEN 'CSV' THEN 'csv' WHEN 'Excel' THEN 'xlsx' ELSE 'none' END"
)


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded to one decimal place.

    The shortest decimal representation of the double is rounded half away from zero.
    """
    shortest_repr = f"({numerator}::DOUBLE / nullif({denominator}, 0) * 100)::VARCHAR"
    return f"round({shortest_repr}::DECIMAL(38, 20), 1)::VARCHAR::DOUBLE"


def label(expr: str) -> str:
    words = f"string_split(replace({expr}, '_', ' '), ' ')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def is_number(expr: str) -> str:
    return f"regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?')"


def is_date(expr: str) -> str:
    return f"""(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} >= '0001' AND try_cast({expr} AS DATE) IS NOT NULL)"""


ACTIVE_CTE = "active AS (SELECT * FROM recipient_config WHERE is_active)"

# The full rows of both reports, plus a union of their common columns.
REPORT_ROWS_CTES = f"""
portfolio_rows AS (
    SELECT row_number() OVER (
            PARTITION BY region
            ORDER BY total_outstanding_eur DESC, client_name, portfolio_type, total_cases,
                collected_eur, collection_rate, avg_days_to_collect, month_date
        ) AS position,
        *, {percent("collected_eur", "total_outstanding_eur")} AS recovery_pct
    FROM portfolio_data
),
collection_rows AS (
    SELECT row_number() OVER (
            PARTITION BY region
            ORDER BY month_date DESC, new_cases, closed_cases, total_collected_eur,
                recovery_rate, avg_resolution_days, top_performer
        ) AS position,
        *, {percent("closed_cases", "new_cases")} AS closure_pct
    FROM collection_report
),
report_rows AS (
    SELECT 'portfolio_summary' AS report_type, region, position, month_date, client_name AS name,
        total_outstanding_eur AS amount_eur, recovery_pct AS percent
    FROM portfolio_rows
    UNION ALL
    SELECT 'collection_report', region, position, month_date, top_performer,
        total_collected_eur, closure_pct
    FROM collection_rows
)"""

SLICE_SIZES_CTE = """
sizes AS (
    SELECT 'portfolio_summary' AS report_type, region AS filter_value, count(*) AS size,
        sum(collected_eur) AS total_collected, max(month_date) AS latest_month
    FROM portfolio_data GROUP BY region
    UNION ALL
    SELECT 'collection_report', region, count(*), sum(total_collected_eur), max(month_date)
    FROM collection_report GROUP BY region
)"""

# Active recipients joined to the row count of their report in a standard run.
RECIPIENT_SIZES_CTES = f"""
{ACTIVE_CTE}, {SLICE_SIZES_CTE},
sized AS (
    SELECT *, coalesce(size, 0) AS row_count, report_type IN {KNOWN_REPORT_TYPES} AS is_known
    FROM active LEFT JOIN sizes USING (report_type, filter_value)
)"""

# Parse each config row's filters if they are a JSON array. DuckDB accepts trailing commas, so
# a separate check rejects them.
PARSED_FILTERS_CTES = r"""
listed AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
        CASE WHEN json_valid(filters) AND regexp_matches(filters, '^\s*\[')
            AND NOT regexp_matches(
                regexp_replace(filters, '"(\\.|[^"\\])*"', 's', 'g'), ',\s*[\]}]')
            THEN json_extract(filters, '$[*]') END AS items
    FROM recipient_config
),
parsed AS (
    SELECT *,
        CASE WHEN len(list_filter(items, lambda i: coalesce(json_type(i), '') != 'OBJECT')) = 0
            THEN list_transform(items, lambda i: {
                'column': i ->> '$.column', 'operator': i ->> '$.operator', 'value': i ->> '$.value'
            }) ELSE [] END AS filters_parsed,
        coalesce(len(list_filter(items, lambda i:
            concat(json_type(i, '$.column'), json_type(i, '$.operator'), json_type(i, '$.value'))
                != repeat('VARCHAR', 3))) = 0, false) AS filters_valid
    FROM listed
)"""

_FILTER_COLUMNS = {
    "portfolio_summary": {
        "text": ["region", "client_name", "portfolio_type"],
        "date": ["month_date"],
        "number": [
            "total_cases",
            "total_outstanding_eur",
            "collected_eur",
            "collection_rate",
            "avg_days_to_collect",
        ],
    },
    "collection_report": {
        "text": ["region", "top_performer"],
        "date": ["month_date"],
        "number": [
            "new_cases",
            "closed_cases",
            "total_collected_eur",
            "recovery_rate",
            "avg_resolution_days",
        ],
    },
}


def filter_match_ctes(use_stored: bool) -> str:
    """Return CTEs that validate and apply each active recipient's filter conditions.

    ``checked`` flags whether a recipient's filters are valid, and ``matches`` holds the fact rows
    that satisfy every condition.
    """
    columns = [
        (report, name, data_type)
        for report, columns_by_type in _FILTER_COLUMNS.items()
        for data_type, names in columns_by_type.items()
        for name in names
    ]
    unpivot_sql = " UNION ALL ".join(
        f"SELECT report_type, fact_no, '{name}' AS name, {name}::VARCHAR AS cell "
        f"FROM facts WHERE report_type = '{report}'"
        for report, name, _ in columns
    )
    return f"""
{PARSED_FILTERS_CTES},
kinds (report_type, name, kind) AS (VALUES {", ".join(map(repr, columns))}),
wanted AS (
    SELECT *,
        NOT {use_stored} OR filters_valid OR coalesce(filters, '') = '' AS is_readable,
        CASE WHEN {use_stored} AND len(filters_parsed) > 0 THEN filters_parsed ELSE [{{
            'column': coalesce(nullif(filter_column, ''), 'region'),
            'operator': '=',
            'value': filter_value
        }}] END AS conditions
    FROM parsed WHERE is_active
),
tests AS (
    SELECT t.row_no, t.report_type, t.needed, k.name, k.kind, c.operator AS sign, c.value AS value,
        k.kind IS NOT NULL AND sign IN ('=', '!=', '<', '<=', '>', '>=') AND coalesce(
            CASE k.kind WHEN 'number' THEN {is_number("c.value")}
                WHEN 'date' THEN c.value IS NULL OR {is_date("c.value")} END, true) AS fits
    FROM (SELECT row_no, report_type, len(conditions) AS needed, unnest(conditions) AS c
        FROM wanted) t
    LEFT JOIN kinds k ON k.report_type = t.report_type AND k.name = c.column
),
checked AS (
    SELECT *, is_readable AND row_no NOT IN (SELECT row_no FROM tests WHERE NOT fits) AS usable
    FROM wanted
),
facts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS fact_no FROM (
        SELECT 'portfolio_summary' AS report_type, * FROM portfolio_data
        UNION ALL BY NAME SELECT 'collection_report' AS report_type, * FROM collection_report)
),
compared AS (
    SELECT row_no, fact_no, needed, sign,
        CASE WHEN kind = 'number' THEN try_cast(cell AS DOUBLE) < try_cast(value AS DOUBLE)
            ELSE cell < value END AS less,
        CASE WHEN kind = 'number' THEN try_cast(cell AS DOUBLE) = try_cast(value AS DOUBLE)
            ELSE cell = value END AS same
    FROM tests JOIN ({unpivot_sql}) USING (report_type, name)
    WHERE row_no IN (SELECT row_no FROM checked WHERE usable)
),
matches AS (
    SELECT row_no, region, month_date, coalesce(client_name, top_performer) AS name,
        coalesce(total_cases, new_cases) AS cases,
        coalesce(collected_eur, total_collected_eur) AS collected_eur
    FROM facts JOIN (
        SELECT row_no, fact_no FROM compared
        WHERE CASE sign WHEN '=' THEN same WHEN '!=' THEN NOT same WHEN '<' THEN less
            WHEN '<=' THEN less OR same WHEN '>' THEN NOT (less OR same) ELSE NOT less END
        GROUP BY row_no, fact_no, needed HAVING count(*) = needed
    ) USING (fact_no)
)"""
