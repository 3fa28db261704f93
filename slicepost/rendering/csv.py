"""Render CSV with raw column names and values, minimal quoting and CRLF line endings."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, octet_length, regexp_extract_all
from pyspark.sql.types import StructField

from slicepost.functions import sql
from slicepost.functions.numbers import is_free_text, plain_text
from slicepost.functions.sql import Sql
from slicepost.rendering.parts import POSITION, FormatRenderer, plain

_LINE_END = "\r\n"

_NEEDS_QUOTES_PATTERN = r'[",\r\n]'

# Matches one record: any sequence of unquoted and quoted segments up to a line ending.
_RECORD_PATTERN = r'((?:[^"\r]++|"[^"]*+")*+)\r\n'


def header(fields: Sequence[StructField], line_end: str = _LINE_END) -> str:
    return ",".join(field.name for field in fields) + line_end


def rendering(
    fields: Sequence[StructField], condition: Sql = "true", line_end: str = _LINE_END
) -> FormatRenderer:
    """Build the renderer for the CSV records that follow the ``header``."""
    records = expr(sql.concat_in_order("_record", POSITION))
    return FormatRenderer(
        condition, {"_record": _record(fields, plain, line_end)}, records, is_file=True
    )


def record_bytes(fields: Sequence[StructField]) -> Column:
    """Return the size in bytes of a row's CSV record, including the line ending."""
    return octet_length(expr(_record(fields, plain_text, _LINE_END)))


def split_records(text: Column | str) -> Column:
    """Split CSV text into records without line endings, preserving quoted line breaks."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN))


def _record(
    fields: Sequence[StructField], to_text: Callable[[StructField], Sql], line_end: str
) -> Sql:
    joined_fields = sql.concat_with_separator(
        "','", (_format_field(field, to_text(field)) for field in fields)
    )
    return sql.template("{texts}" + line_end, texts=joined_fields)


def _format_field(field: StructField, text: Sql) -> Sql:
    if is_free_text(field):
        quoted = sql.template('"{text}"', text=sql.replace_each(text, {'"': '""'}))
        text = f"if({sql.regex_matches(text, _NEEDS_QUOTES_PATTERN)}, {quoted}, {text})"
    return f"coalesce({text}, '')"
