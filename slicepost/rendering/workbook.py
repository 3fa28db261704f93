"""Render the rows and column widths of a single-sheet workbook as SpreadsheetML."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, struct, substring, translate, when
from pyspark.sql.types import DateType, DoubleType, FloatType, NumericType, StructField

from slicepost.functions import sql
from slicepost.functions.numbers import is_free_text
from slicepost.functions.sql import Sql, template
from slicepost.functions.text import label, format_label
from slicepost.rendering import xlsx_file
from slicepost.rendering.parts import POSITION, FormatRenderer, plain
from slicepost.rendering.xlsx_file import DATE_STYLE, column_letters

# XLSX format limits. One of a sheet's 2 ** 20 rows is reserved for the header.
MAX_DATA_ROWS = 1_048_575
_MAX_SHEET_NAME = 31

_WIDTH_PADDING = 4
_MAX_WIDTH = 30

# Excel stores dates as days since this epoch, which is only valid from March 1900 onward.
_DAY_ZERO = "DATE '1899-12-30'"
_FIRST_DAY = "DATE '1900-03-01'"

_NOT_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_MAY_NEED_ESCAPING = r"[&<>_\x00-\x1F\x{FFFE}\x{FFFF}]"

# Cell templates start at the reference's closing quote. Inline strings are never run as formulas.
_TEXT_CELL = '" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
_NUMBER_CELL = '"><v>{value}</v></c>'
_DATE_CELL = f'" s="{DATE_STYLE}{_NUMBER_CELL}'
_EMPTY_CELL = '"/>'


def sheet_name(report_type: Column | str) -> Column:
    return substring(
        translate(format_label(report_type), "[]:*?/\\", ""), 1, _MAX_SHEET_NAME
    )


def headers(fields: Sequence[StructField]) -> Sql:
    return f"array({sql.literal_list(label(column.name) for column in fields)})"


def exceeds_sheet_limit() -> Column:
    """Check whether a slice's ``row_count`` exceeds the worksheet row limit."""
    return col("row_count") > MAX_DATA_ROWS


def rendering(fields: Sequence[StructField], condition: Sql = "true") -> FormatRenderer:
    """Return a renderer that outputs deflated row ``data`` and the ``measures`` used by ``frame``.

    ``condition`` must be false for any slice where ``exceeds_sheet_limit`` is true.
    """
    lengths = {
        f"_length_{n}": text_length(field, plain(field))
        for n, field in enumerate(fields)
    }
    max_lengths = f"array({', '.join(f'max({name})' for name in lengths)})"
    xml = sql.concat_in_order("_sheet_row", POSITION)
    part = expr(f"struct({xml} AS xml, {max_lengths} AS longest)")
    per_row = {"_sheet_row": _render_row_xml(fields), **lengths}
    return FormatRenderer(condition, per_row, part, is_file=True, finish=_deflate_part)


def frame(measures: Sql, labels: Sql) -> Column:
    """Build a workbook's ``opening`` and ``closing`` bytes from its parts' ordered ``measures``."""
    max_lengths = f"""aggregate({measures}.longest, CAST(array() AS array<int>),
        (so_far, lengths) -> zip_with(so_far, lengths, (a, b) -> greatest(a, b)))"""
    columns = (labels, column_widths(labels, max_lengths), f"{measures}.stretch")
    return xlsx_file.frame(sheet_name("report_type"), *map(expr, columns))


def text_length(column: StructField, text: Sql) -> Sql:
    """Return the length of ``text`` for column sizing. Nulls and zeros do not affect the width."""
    if isinstance(column.dataType, NumericType):
        return f"if({sql.quoted(column.name)} = 0, 0, length({text}))"
    return f"length({text})"


def column_widths(labels: Sql, max_lengths: Sql) -> Sql:
    """Size each column to fit its label and its entry in the ``max_lengths`` array, if any."""
    width = f"least(greatest(length(label), needed) + {_WIDTH_PADDING}, {_MAX_WIDTH})"
    return f"zip_with({labels}, coalesce({max_lengths}, array()), (label, needed) -> {width})"


def _deflate_part(part: Column) -> Column:
    segment = xlsx_file.deflate_sheet_rows(part["xml"])
    measures = struct(
        segment["stretch"].alias("stretch"), part["longest"].alias("longest")
    )
    deflated = struct(segment["data"].alias("data"), measures.alias("measures"))
    return when(segment.isNotNull(), deflated)


def _render_row_xml(fields: Sequence[StructField]) -> Sql:
    """Render a row's XML, using the row number as separator since it ends every cell reference."""
    first_tag, *other_tags = (
        f'<c r="{column_letters(index)}' for index in range(len(fields))
    )
    cells = map(_render_cell_xml, fields, [*other_tags, "</row>"])
    row_prefix = map(sql.literal, ['<row r="', f'">{first_tag}'])
    return sql.concat_with_separator(f"string({POSITION} + 1)", [*row_prefix, *cells])


def _render_cell_xml(column: StructField, following: str) -> Sql:
    """Render the part of a cell element after its reference, and append ``following``."""

    def render_element(cell_template: str, content: Sql) -> Sql:
        return template(cell_template + following, value=content)

    value = sql.quoted(column.name)
    text = plain(column)
    if is_free_text(column):
        cell = render_element(_TEXT_CELL, _escape_xml(text))
    elif isinstance(column.dataType, DateType):
        date_cell = render_element(
            _DATE_CELL, f"string(datediff({value}, {_DAY_ZERO}))"
        )
        cell = f"if({value} >= {_FIRST_DAY}, {date_cell}, {render_element(_TEXT_CELL, text)})"
    else:
        cell = render_element(_NUMBER_CELL, text)
        if isinstance(column.dataType, (DoubleType, FloatType)):
            cell = f"if(abs({value}) < double('inf'), {cell}, {render_element(_TEXT_CELL, text)})"
    return f"coalesce({cell}, {sql.literal(_EMPTY_CELL + following)})"


def _escape_xml(text: Sql) -> Sql:
    """Escape text for XML, writing illegal characters as OOXML escapes such as ``_x0007_``."""
    underscores_escaped = sql.regex_replace(text, "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")
    xml_safe = sql.escape_as_char_codes(underscores_escaped, _NOT_IN_XML, "_x%04X_")
    escaped = sql.replace_each(sql.escape_markup(xml_safe), {"\r": "&#13;"})
    return f"if({sql.regex_matches(text, _MAY_NEED_ESCAPING)}, {escaped}, {text})"
