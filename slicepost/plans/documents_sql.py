"""Expected results of the rendering jobs, in DuckDB SQL.

Queries whose names end in ``_FIGURES`` omit the columns that contain or measure a rendered
file. The tests verify those by reading the files back.
"""

from slicepost.plans.common_sql import (
    ACTIVE_CTE,
    REPORT_ROWS_CTES,
    RECIPIENT_SIZES_CTES,
    label,
)

# Maps (report type, CTE of report rows) to the value type of each column.
_LAYOUTS = {
    ("portfolio_summary", "portfolio_rows"): {
        "region": "text",
        "client_name": "text",
        "portfolio_type": "text",
        "total_cases": "integer",
        "total_outstanding_eur": "amount",
        "collected_eur": "amount",
        "collection_rate": "rate",
        "avg_days_to_collect": "integer",
        "month_date": "date",
        "recovery_pct": "rate",
    },
    ("collection_report", "collection_rows"): {
        "region": "text",
        "month_date": "date",
        "new_cases": "integer",
        "closed_cases": "integer",
        "total_collected_eur": "amount",
        "recovery_rate": "rate",
        "avg_resolution_days": "integer",
        "top_performer": "text",
        "closure_pct": "rate",
    },
}


def _slices_subquery(report_type: str, file_format: str | None = None) -> str:
    format_filter = f"AND format = '{file_format}'" if file_format else ""
    return f"""(SELECT DISTINCT report_type, filter_value FROM active
        WHERE report_type = '{report_type}' {format_filter})"""


def _format_cell(name: str, kind: str) -> str:
    format_exprs = {
        "integer": f"format('{{:,}}', {name})",
        "amount": f"format('{{:,.2f}}', {name})",
        "rate": f"format('{{:.1f}}%', CASE WHEN {name} < 1 THEN {name} * 100 ELSE {name} END)",
    }
    return f"coalesce({format_exprs.get(kind, name + '::VARCHAR')}, '-')"


def _format_csv_field(name: str, kind: str) -> str:
    if kind != "text":
        return f"coalesce({name}::VARCHAR, '')"
    return rf"""CASE WHEN regexp_matches({name}, '[",\r\n]')
        THEN '"' || replace({name}, '"', '""') || '"' ELSE {name} END"""


def _column_width(name: str, kind: str) -> str:
    value = name if kind in ("text", "date") else f"nullif({name}, 0)"
    return f"least(greatest(max(length({value}::VARCHAR)), {len(name)}) + 4, 30)::INT"


def _divide_half_even(dividend: str, divisor: str) -> str:
    quotient = f"(abs({dividend}) // ({divisor}))"
    twice_remainder = f"(abs({dividend}) % ({divisor}) * 2)"
    round_up = f"{twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {quotient} % 2 = 1)"
    return f"(sign({dividend}) * ({quotient} + ({round_up})::INT))::BIGINT"


def _sum_micros(column: str) -> str:
    return f"sum(({column}::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT)"


def _format_euros(column: str, count: str = "1") -> str:
    return f"format('€{{:,}}', {_divide_half_even(_sum_micros(column), f'{count} * 1000000')})"


def _rate(column: str) -> str:
    total = _sum_micros(column)
    divisor = "count(region) * 1000000"
    tenths = _divide_half_even(
        f"{total} * CASE WHEN {total} < {divisor} THEN 1000 ELSE 10 END", divisor
    )
    return f"({tenths} * 0.1)::VARCHAR || '%'"


_TILES = {
    ("portfolio_summary", "portfolio_data"): {
        "Total Outstanding": _format_euros("total_outstanding_eur"),
        "Total Collected": _format_euros("collected_eur"),
        "Avg Collection Rate": _rate("collection_rate"),
        "Total Cases": "format('{:,}', sum(total_cases)::BIGINT)",
        "Portfolios": "format('{:,}', count(region))",
    },
    ("collection_report", "collection_report"): {
        "Total Collected": _format_euros("total_collected_eur"),
        "Avg Recovery Rate": _rate("recovery_rate"),
        "Cases Closed": "format('{:,}', sum(closed_cases)::BIGINT)",
        "Avg Resolution Days": _format_euros("avg_resolution_days", "count(region)"),
    },
}

KPI_TILES = f"WITH {ACTIVE_CTE} " + " UNION ALL ".join(
    f"""SELECT report_type, filter_value, {position} AS position, '{name}' AS label,
        coalesce({display_expr}, '-') AS display
    FROM {_slices_subquery(report_type)} LEFT JOIN {table} ON region = filter_value GROUP BY ALL"""
    for (report_type, table), tiles in _TILES.items()
    for position, (name, display_expr) in enumerate(tiles.items(), start=1)
)

CELL_FORMATTING = f"WITH {REPORT_ROWS_CTES} " + " UNION ALL ".join(
    f"""SELECT '{report_type}' AS report_type,
        [{", ".join(map(_format_cell, layout, layout.values()))}] AS cells
    FROM {rows_cte}""" for (report_type, rows_cte), layout in _LAYOUTS.items()
)

CSV_ATTACHMENTS = f"WITH {ACTIVE_CTE}, {REPORT_ROWS_CTES} " + " UNION ALL ".join(
    f"""SELECT *, 0::BIGINT AS line_no, '{",".join(layout)}' AS line FROM {_slices_subquery(report_type, "CSV")}
    UNION ALL
    SELECT report_type, filter_value, position,
        concat_ws(',', {", ".join(map(_format_csv_field, layout, layout.values()))})
    FROM {_slices_subquery(report_type, "CSV")} JOIN {rows_cte} ON region = filter_value"""
    for (report_type, rows_cte), layout in _LAYOUTS.items()
)

ATTACHMENT_PREFLIGHT = f"""
WITH {RECIPIENT_SIZES_CTES},
files AS (
    SELECT report_type, filter_value, 'CSV' AS format, sum(strlen(line) + 2)::BIGINT AS csv_bytes
    FROM ({CSV_ATTACHMENTS}) GROUP BY ALL
)
SELECT recipient_id, s.report_type, s.filter_value, s.format, row_count, csv_bytes,
    CASE WHEN s.format = 'Excel' AND row_count > 1048575 THEN 'too_large'
        ELSE 'attached' END AS outcome
FROM sized s LEFT JOIN files f ON f.report_type = s.report_type AND f.format = s.format
    AND f.filter_value IS NOT DISTINCT FROM s.filter_value
WHERE is_known AND s.format IN ('CSV', 'Excel')
"""

COLUMN_WIDTHS = f"WITH {ACTIVE_CTE}, {REPORT_ROWS_CTES} " + " UNION ALL ".join(
    f"""SELECT report_type, filter_value, {position} AS position, {label(repr(name))} AS header,
        {_column_width(name, kind)} AS width
    FROM {_slices_subquery(report_type, "Excel")} LEFT JOIN {rows_cte} ON region = filter_value
    GROUP BY report_type, filter_value"""
    for (report_type, rows_cte), layout in _LAYOUTS.items()
    for position, (name, kind) in enumerate(layout.items(), start=1)
)

DISPLAY_LABELS = f"""
WITH {ACTIVE_CTE}
SELECT recipient_id, {label("report_type")} AS title,
    left(translate(title, '[]:*?/\\', ''), 31) AS sheet_name,
    {label("filter_column")} AS filter_label
FROM active
"""

REPORT_FOLDER_EXPORT = f"""
WITH {ACTIVE_CTE}, {REPORT_ROWS_CTES}
SELECT region, ((position + 999) // 1000)::INT AS file_no, count(*) AS row_count,
    max(total_outstanding_eur) AS max_outstanding, min(total_outstanding_eur) AS min_outstanding,
    sum(collected_eur) AS collected_total, sum(length(client_name))::BIGINT AS name_chars
FROM portfolio_rows JOIN {_slices_subquery("portfolio_summary")} ON region = filter_value GROUP BY ALL
"""

HTML_REPORTS_FIGURES = f"""
WITH {RECIPIENT_SIZES_CTES}
SELECT recipient_id, {label("report_type")} AS title,
    coalesce(filter_column, '-') || '=' || coalesce(filter_value, '-') AS filter_text,
    row_count AS total_rows, least(row_count, 100)::INT AS shown_rows, row_count > 100 AS truncated
FROM sized WHERE is_known
"""

REPORT_PREVIEW_FIGURES = f"""
WITH {RECIPIENT_SIZES_CTES}
SELECT recipient_id, recipient_name, email, report_type, filter_value, format, row_count
FROM sized WHERE is_known ORDER BY ALL NULLS FIRST LIMIT 1
"""

EXCEL_ATTACHMENTS_FIGURES = f"""
WITH {RECIPIENT_SIZES_CTES}
SELECT DISTINCT report_type, filter_value, {label("report_type")} AS sheet_name,
    row_count AS data_rows, total_collected AS collected_total, row_count > 1048575 AS too_large
FROM sized WHERE is_known AND format = 'Excel'
"""

PAYLOAD_SIZES_FIGURES = f"""
WITH {RECIPIENT_SIZES_CTES}
SELECT recipient_id, report_type, format, row_count FROM sized
WHERE is_known AND NOT (format = 'Excel' AND row_count > 1048575)
"""
