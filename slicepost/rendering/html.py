"""Render the HTML email body: header, KPI tiles, the first rows of the report and a footer.

The tiles and table are rendered once per slice. Only the surrounding text varies by recipient.
"""

from dataclasses import dataclass
from datetime import datetime
from html import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count, expr, least, lit

from slicepost.functions import sql
from slicepost.functions.deliveries import CSV, EXCEL_FORMAT
from slicepost.functions.numbers import is_free_text
from slicepost.functions.sql import Sql, escape_markup, literal, template
from slicepost.functions.text import label
from slicepost.functions.times import format_heading_date
from slicepost.operators.joins import plan_salting
from slicepost.rendering.parts import POSITION, FormatRenderer
from slicepost.reports.bursting import SLICE_KEY, BurstPlan, SlicedReport
from slicepost.reports.definition import SLICE_ID

# Maximum number of report rows shown in the email body.
MAX_BODY_ROWS = 100

_DOCUMENT_TEMPLATE = """\
<!DOCTYPE html>
<html lang="en">
<head><meta charset="utf-8"><title>{title}</title><style>{style}</style></head>
<body>
<header>
<p>{sender}, <time>{date}</time></p>
<h1>{title}</h1>
<h2>{selection}</h2>
<p>For {recipient_name} at {company}</p>
</header>
{content}</tbody>
</table>
{notes}<footer>Recipient {recipient_id}, filter {filter_text}</footer>
</body>
</html>
"""

_STYLE_TEMPLATE = """
body {{ font: 14px/1.45 Georgia, serif; color: #1f2a2e; margin: 2em }}
header {{ border-bottom: 3px double {accent}; margin-bottom: 1.5em }}
h1, dd {{ color: {accent} }}
dl.tile {{ display: inline-block; margin: 0 2.5em 1.5em 0 }}
dd {{ font-size: 1.6em; margin: 0 }}
table {{ border-spacing: 0 }}
th {{ border-bottom: 2px solid {accent}; text-align: left }}
th, td {{ padding: .3em .8em; white-space: pre-wrap }}
tr.shaded {{ background: {shade} }}
footer, p.note {{ color: #5c6b70; margin-top: 1.5em }}
"""

_TABLE_START_TEMPLATE = "{tiles}<table>\n<thead><tr>{headers}</tr></thead>\n<tbody>\n"
_TILE_TEMPLATE = '<dl class="tile"><dt>{label}</dt><dd>{display}</dd></dl>\n'
_ROW_TEMPLATE = "<tr{shading}><td>{cells}</td></tr>\n"
_TRUNCATION_NOTE_TEMPLATE = (
    '<p class="note">Only the first {shown} of {total} rows are shown.{rest}</p>\n'
)


@dataclass(frozen=True)
class Brand:
    """The sender's name and colours."""

    name: str = "Report Service"
    accent: str = "#0b5d63"
    shade: str = "#eaf3f3"


DEFAULT_BRAND = Brand()


def shown_rows(row_count: Column | str) -> Column:
    return least(row_count, lit(MAX_BODY_ROWS)).cast("int")


def is_shaded(position: Sql) -> Sql:
    return f"{position} % 2 = 0"


def opening(sliced: SlicedReport) -> Column:
    """Render the start of a slice's content: its KPI ``tiles`` and the table header."""
    tile_fields = {name: escape_markup(f"tile.{name}") for name in ("label", "display")}
    tiles = f"array_join(transform(tiles, tile -> {template(_TILE_TEMPLATE, **tile_fields)}), '')"
    headers = "".join(
        f"<th>{escape(label(field.name))}</th>" for field in sliced.fields
    )
    return expr(template(_TABLE_START_TEMPLATE, tiles=tiles, headers=literal(headers)))


def rendering(sliced: SlicedReport) -> FormatRenderer:
    """Build the renderer for the table rows that follow the ``opening``."""
    cells = [
        escape_markup(text) if is_free_text(field) else text
        for field, text in zip(sliced.fields, sliced.cells(), strict=True)
    ]
    shading = f"""if({is_shaded(POSITION)}, ' class="shaded"', '')"""
    row = template(
        _ROW_TEMPLATE,
        shading=shading,
        cells=sql.concat_with_separator("'</td><td>'", cells),
    )
    rows = expr(sql.concat_in_order("_table_row", POSITION))
    return FormatRenderer(
        f"{POSITION} <= {MAX_BODY_ROWS}", {"_table_row": row}, rows, is_file=False
    )


def slice_contents(sliced: SlicedReport) -> DataFrame:
    """Add each slice's HTML ``content`` to the ``summary``. Only displayed rows are shuffled."""
    renderer = rendering(sliced)
    table_bodies = (
        sliced.top_rows(MAX_BODY_ROWS, POSITION)
        .withColumns(
            {name: expr(expression) for name, expression in renderer.per_row.items()}
        )
        .groupBy(SLICE_ID)
        .agg(renderer.per_part.alias("content"))
    )
    summary = sliced.summary().join(table_bodies.hint("merge"), SLICE_ID, "left")
    return summary.withColumn("content", concat_ws("", opening(sliced), "content"))


def document(run_time: datetime, brand: Brand) -> Column:
    """Render the full document from a subscription and its slice's ``content`` and ``row_count``."""
    recipient_columns = (
        "selection",
        "recipient_name",
        "company",
        "recipient_id",
        "filter_text",
    )
    document_sql = template(
        _DOCUMENT_TEMPLATE,
        title=escape_markup("initcap(translate(report_type, '_', ' '))"),
        style=literal(_STYLE_TEMPLATE.format(accent=brand.accent, shade=brand.shade)),
        sender=literal(escape(brand.name)),
        date=format_heading_date(run_time),
        content="content",
        notes=_render_notes(),
        **{name: escape_markup(sql.coalesce_dash(name)) for name in recipient_columns},
    )
    return expr(document_sql)


def render_html_documents(
    burst: BurstPlan, run_time: datetime, brand: Brand = DEFAULT_BRAND
) -> DataFrame:
    """Return each valid subscription with its slice's summary and rendered ``html`` document."""
    recipient_counts = (
        burst.served().groupBy(*SLICE_KEY).agg(count("*").alias("recipients"))
    )
    salting = plan_salting(
        recipient_counts.withColumn("payload_rows", lit(MAX_BODY_ROWS)), SLICE_KEY
    )
    joined = salting.hand_out(
        burst.served(), salting.copy(burst.across_reports(slice_contents))
    )
    return joined.withColumn("html", document(run_time, brand)).drop("content")


def _render_notes() -> Sql:
    attachment_note = f"""CASE
        WHEN format = '{CSV}' THEN ' All are in the attached CSV file.'
        WHEN format = '{EXCEL_FORMAT}' THEN ' All are in the attached workbook.'
        ELSE '' END"""
    truncation_note = template(
        _TRUNCATION_NOTE_TEMPLATE,
        shown=f"'{MAX_BODY_ROWS}'",
        total="string(row_count)",
        rest=attachment_note,
    )
    return f"if(row_count > {MAX_BODY_ROWS}, {truncation_note}, '')"
