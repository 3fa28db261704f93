"""Render full reports as paginated PDF files.

Cell wrapping, line numbering and page layout all run in Spark. A report of any length is one file,
stored as ordered chunks with a bounded page count. Data pages are rendered once per slice; only the
cover page is rendered per recipient.

No fonts are embedded. Western European text uses Courier. All other text is stored as Unicode, so
it can be extracted unchanged, and is displayed in whichever font the viewer provides for it.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    length,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
)
from pyspark.sql.types import NumericType, StringType, StructField

from slicepost.functions import sql
from slicepost.functions.numbers import is_free_text
from slicepost.functions.sql import Sql, literal, template
from slicepost.functions.text import label, format_label
from slicepost.functions.times import format_heading_date
from slicepost.operators.joins import fan_out, lookup
from slicepost.operators.ordering import in_order, running_sum
from slicepost.operators.sizing import summarize_group_sizes
from slicepost.rendering import pdf_file
from slicepost.rendering.pdf_file import (
    LATIN_FONT,
    PAGE_HEIGHT,
    PAGE_WIDTH,
    UNICODE_FONT,
)
from slicepost.reports.bursting import SLICE_KEY, BurstPlan, SlicedReport
from slicepost.reports.definition import SLICE_ID
from slicepost.sources.storage import materialize

LINES_PER_PAGE = 54
PAGES_PER_CHUNK = 100

_PAGE_MARGIN = 30

# Width of a Courier character as a fraction of the font size.
_CHARACTER_WIDTH = 0.6

# Default column widths in characters. A longer header widens its column.
_TEXT_WIDTH, _NUMBER_WIDTH = 26, 14

_LATIN_CHAR_RANGES = r"\x20-\x7E\xA0-\xFF€"

# First ``chunk_no`` of each file section: the pages, the cover and xref table, and the trailer.
_PAGES, _INDEX, _ENDING = 1, 1 << 40, 1 << 41

_COVER_LINES = (
    "{title}",
    "{date}",
    "For {recipient_name} at {company}",
    "Recipient {recipient_id}",
    "Filter {filter_text}",
    "{row_count} rows",
    " ",
)


class PdfFiles(NamedTuple):
    """The valid subscriptions, each with its ``document_no`` and ``pages``, and their PDF chunks."""

    documents: DataFrame
    chunks: DataFrame


def render_pdf_documents(
    burst: BurstPlan, run_time: datetime, pages_per_chunk: int = PAGES_PER_CHUNK
) -> PdfFiles:
    """Render one PDF per valid subscription, as ``content`` chunks to join in ``chunk_no`` order."""
    summaries = materialize(
        burst.across_reports(
            lambda sliced: sliced.summary().select(*SLICE_KEY, "row_count", "tiles")
        )
    )
    pages = burst.across_reports(lambda sliced: _pages(sliced, sliced.own(summaries)))
    page_groups = materialize(_group_pages(pages, pages_per_chunk), documents=True)

    totals = page_groups.groupBy(*SLICE_KEY).agg(
        *(F.sum(c).alias(c) for c in ("_pages", "_bytes"))
    )
    documents = materialize(
        lookup(burst.served(), summaries.join(totals, SLICE_KEY, "left"), SLICE_KEY)
        .fillna(0, ["_pages", "_bytes"])
        .withColumns(
            {
                "document_no": monotonically_increasing_id(),
                "title": format_label("report_type"),
            }
        )
    )
    document_args = "_objects", "_pages", "_bytes", pages_per_chunk
    content_by_chunk_no = {
        0: lit(pdf_file.PREAMBLE),
        _INDEX: pdf_file.build_cover_chunk(*document_args),
        _ENDING: pdf_file.build_trailer(*document_args),
    }
    chunk_map = map_from_arrays(
        lit(list(content_by_chunk_no)), array(*content_by_chunk_no.values())
    )
    recipient_chunks = documents.withColumn(
        "_objects",
        pdf_file.build_cover_objects(
            _render_cover_text(run_time), "_pages", pages_per_chunk
        ),
    ).select("document_no", explode(chunk_map).alias("chunk_no", "content"))
    shared_chunks = fan_out(
        _build_shared_chunks(page_groups),
        documents.select(*SLICE_KEY, "document_no"),
        SLICE_KEY,
    )
    return PdfFiles(
        documents.withColumn("pages", col("_pages") + 1),
        recipient_chunks.union(shared_chunks.select(recipient_chunks.columns)),
    )


def _pages(sliced: SlicedReport, summaries: DataFrame) -> DataFrame:
    """Return one row per slice and ``page``, with the page's content stream in ``text``."""
    fields = sliced.fields
    widths = {
        f"_cell_{index}": _column_width(column) for index, column in enumerate(fields)
    }
    cell_exprs = [
        f"{_sanitize_cell(column, text)} AS {name}"
        for name, column, text in zip(widths, fields, sliced.cells(), strict=True)
    ]
    heights = ", ".join(
        f"ceil(length({name}) / {width})" for name, width in widths.items()
    )
    layout = (
        sliced.in_order(extent=summarize_group_sizes(summaries, "row_count"))
        .gather()
        .transform(lambda df: df.selectExpr("*", *cell_exprs))
        .transform(
            lambda df: df.selectExpr("*", f"int(greatest(1, {heights})) AS _height")
        )
        .accumulate(_end=running_sum("_height"))
    )

    wrapped_cells = [
        f"substr({name}, _step * {width} + 1, {width})"
        for name, width in widths.items()
    ]
    line_width = sum(widths.values()) + len(widths) - 1
    font_size = min(
        8.0, (PAGE_WIDTH - 2 * _PAGE_MARGIN) / (_CHARACTER_WIDTH * line_width)
    )
    heading = [
        f"concat({_sanitize_text(literal(sliced.report.title))}, ', page ', page)",
        _format_aligned_row(
            fields, (_sanitize_text(literal(label(column.name))) for column in fields)
        ),
        literal("-" * line_width),
    ]
    page_text = _text_block(
        font_size, 9, f"concat({', '.join(map(_show_text_operators, heading))}, lines)"
    )
    return (
        layout.marked.selectExpr("*", "explode(sequence(0, _height - 1)) AS _step")
        .selectExpr(
            *layout.unit,
            "_end - _height + _step AS line_no",
            f"{_show_text_operators(_format_aligned_row(fields, wrapped_cells))} AS line",
        )
        .groupBy(*layout.unit, expr(f"line_no DIV {LINES_PER_PAGE} + 1 AS page"))
        .agg(
            F.min("line_no").alias("line_no"),
            expr(sql.concat_in_order("line", "line_no")).alias("lines"),
        )
        # A page that spans two range buckets is still split across two rows, so merge them.
        .groupBy(SLICE_ID, "page")
        .agg(expr(sql.concat_in_order("lines", "line_no")).alias("lines"))
        .withColumns({"report_type": lit(sliced.report.name), "text": expr(page_text)})
    )


def _group_pages(pages: DataFrame, pages_per_group: int) -> DataFrame:
    return (
        pages.groupBy(
            *SLICE_KEY, expr(f"(page - 1) DIV {pages_per_group} AS gathering")
        )
        .agg(expr(sql.collect_in_order("text", "page")).alias("texts"))
        .withColumn(
            "bound", pdf_file.bound(col("gathering"), col("texts"), pages_per_group)
        )
        .selectExpr(*SLICE_KEY, "gathering", "size(texts) AS _pages", "bound.*")
        .withColumn("_bytes", length("objects"))
    )


def _build_shared_chunks(page_groups: DataFrame) -> DataFrame:
    """Build the chunks shared by a slice's recipients: its pages and their xref entries."""
    ordered = in_order(page_groups.drop("objects"), SLICE_KEY, ["gathering"])
    offsets_df = ordered.accumulate(_end=running_sum("_bytes")).rows()
    xref_entries = pdf_file.build_xref_entries("offsets", "_end - _bytes")
    page_chunks = page_groups.selectExpr(
        *SLICE_KEY, f"{_PAGES} + gathering AS chunk_no", "objects AS content"
    )
    return page_chunks.union(
        offsets_df.select(*SLICE_KEY, col("gathering") + _INDEX + 1, xref_entries)
    )


def _column_width(column: StructField) -> int:
    is_text = isinstance(column.dataType, StringType)
    return max(len(column.name), _TEXT_WIDTH if is_text else _NUMBER_WIDTH)


def _format_aligned_row(fields: Sequence[StructField], texts: Iterable[Sql]) -> Sql:
    def pad_cell(column: StructField, text: Sql) -> Sql:
        pad_func = "lpad" if isinstance(column.dataType, NumericType) else "rpad"
        return f"{pad_func}({text}, {_column_width(column)})"

    return f"rtrim({sql.concat_with_separator(literal(' '), map(pad_cell, fields, texts))})"


def _sanitize_cell(column: StructField, text: Sql) -> Sql:
    return _sanitize_text(text) if is_free_text(column) else text


def _sanitize_text(text: Sql) -> Sql:
    return f"translate({text}, '\\t\\r\\n', '   ')"


def _show_text_operators(line: Sql) -> Sql:
    """Build the PDF operators that advance one line and draw ``line``, switching fonts as needed."""

    def show_latin_text(text: Sql) -> Sql:
        escaped = sql.replace_each(text, {"\\": "\\\\", "(": "\\(", ")": "\\)"})
        return template("({text}) Tj ", text=escaped)

    font_switch_ops = f"{UNICODE_FONT} 1 Tf <{{code}}> Tj {LATIN_FONT} 1 Tf"
    marked_content = (
        f"/Span << /ActualText <FEFF{{code}}> >> BDC {font_switch_ops} EMC "
    )
    unicode_ops = template(marked_content, code="hex(encode(run, 'UTF-16BE'))")
    runs = f"regexp_extract_all({line}, {literal(f'[{_LATIN_CHAR_RANGES}]+|[^{_LATIN_CHAR_RANGES}]+')}, 0)"
    run_ops = f"if({sql.regex_matches('run', f'^[{_LATIN_CHAR_RANGES}]')}, {show_latin_text('run')}, {unicode_ops})"
    return template(
        "T* {runs}\n", runs=f"array_join(transform({runs}, run -> {run_ops}), '')"
    )


def _text_block(font_size: float, line_height: int, operators: Sql) -> Sql:
    """Build a page's content stream in the font's encoding: Latin-1 with the euro sign at 128."""
    # Set the font size in the text matrix so that a line can switch fonts without knowing the size.
    matrix = f"{font_size:.2f} 0 0 {font_size:.2f} {_PAGE_MARGIN} {PAGE_HEIGHT - _PAGE_MARGIN} Tm"
    prefix = f"BT {LATIN_FONT} 1 Tf {matrix} {line_height / font_size:.3f} TL\n"
    text = sql.replace_each(
        template(prefix + "{operators}ET", operators=operators), {"€": "\x80"}
    )
    return f"encode({text}, 'ISO-8859-1')"


def _render_cover_text(run_time: datetime) -> Sql:
    text_cols = ("title", "recipient_name", "company", "recipient_id", "filter_text")
    values = {
        "date": format_heading_date(run_time),
        **{name: sql.coalesce_dash(name) for name in text_cols},
        "row_count": "format_number(row_count, 0)",
    }
    heading = ", ".join(template(line, **values) for line in _COVER_LINES)
    lines = f"array({heading}) || transform(tiles, tile -> tile.label || ': ' || tile.display)"
    wrapped = f"regexp_extract_all({_sanitize_text('line')}, '.{{1,105}}', 0)"
    line_ops = f"transform(flatten(transform({lines}, line -> {wrapped})), line -> {_show_text_operators('line')})"
    return _text_block(12, 18, f"array_join({line_ops}, '')")
