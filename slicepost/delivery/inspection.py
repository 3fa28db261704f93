"""Parsing of stored messages to extract the rows they actually contain.

Messages are decoded as a stream of chunks, so they can be of any size. Only workbooks are spooled
to a temporary file, because the ZIP central directory comes last. Each step processes a block of
rows, since per-line or per-cell Python calls would cost several times as much as the decoding.
"""

import base64
import csv
import io
import re
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from email.parser import BytesHeaderParser
from html import unescape
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from slicepost.delivery.outbox import iter_messages, in_message_order
from slicepost.functions.text import label

BODY = "body"

_RECORDS_PER_BATCH = 10_000
_RECORDS_PER_BLOCK = 1_000
_SHEET_BLOCK_BYTES = 1 << 18
_SHEET_ESCAPE = re.compile("_x([0-9A-F]{4})_")
_BOUNDARY = re.compile(
    rb'(?im)^Content-Type:\s*multipart/[^;]+;\s*boundary="?([^"\r\n]+)'
)

# The accepted column headers for each field.
_HeaderAliases = Sequence[set[str]]

# A block of consecutive rows: the row count, and each field's values (None if the table lacks it).
_RowBlock = tuple[int, list[Sequence[str] | None]]


def extract_table_rows(
    chunks: DataFrame, fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract every table row from the messages stored in ``chunks``.

    ``part`` is ``body`` or the attachment's file extension, and ``line_no`` is 0 for the header.
    ``fields`` maps each output column to candidate report columns. Its value is the cell text from
    whichever candidate the table contains.
    """
    headings = [{*names, *map(label, names)} for names in fields.values()]
    key_types = {"message_no": pa.int64(), "part": pa.string(), "line_no": pa.int64()}
    schema = pa.schema(key_types | dict.fromkeys(fields, pa.string()))

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Sequence]]:
        for first_chunk, contents in iter_messages(batches):
            for part, blocks in _parse_mime_tables(contents, headings):
                line_no = 0
                for row_count, field_values in blocks:
                    source_columns = [first_chunk["message_no"]] * row_count, [
                        part
                    ] * row_count
                    line_numbers = range(line_no, line_no + row_count)
                    yield [
                        *source_columns,
                        line_numbers,
                        *(column or [None] * row_count for column in field_values),
                    ]
                    line_no += row_count

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[] for _ in schema]
        for block in iter_blocks(batches):
            for column, values in zip(columns, block, strict=True):
                column.extend(values)
            if len(columns[0]) >= _RECORDS_PER_BATCH:
                yield pa.record_batch(columns, schema=schema)
                columns = [[] for _ in schema]
        if columns[0]:
            yield pa.record_batch(columns, schema=schema)

    fields_ddl = "".join(f", {name} string" for name in fields)
    return in_message_order(chunks).mapInArrow(
        decode_partition, f"message_no long, part string, line_no long{fields_ddl}"
    )


class _ByteStreamReader:
    """Buffered reader that consumes a chunked byte stream up to a given delimiter."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces = pieces
        self._held = b""

    def until(self, delimiter: bytes) -> Iterator[bytes]:
        while (
            delimiter not in self._held
            and (piece := next(self._pieces, None)) is not None
        ):
            yield self._held[: -len(delimiter)]
            self._held = self._held[-len(delimiter) :] + piece
        before, _, self._held = self._held.partition(delimiter)
        yield before

    def read(self, delimiter: bytes) -> bytes:
        return b"".join(self.until(delimiter))


class _MarkupDialect(NamedTuple):
    """Table syntax of a markup format.

    Attributes:
        row: The row tag name.
        cell: The regex template for a cell, with a placeholder for its text.
        text: The regex for the cell text.
        read: The function that unescapes the cell text.
    """

    row: str
    cell: str
    text: str
    read: Callable[[str], str]


def _unescape_sheet_text(text: str) -> str:
    return _SHEET_ESCAPE.sub(lambda match: chr(int(match[1], 16)), unescape(text))


_HTML = _MarkupDialect(
    "tr", "<t[dh]>{}</t[dh]>", "[^<]*+(?:<(?!/t[dh]>)[^<]*+)*+", unescape
)
_SHEET = _MarkupDialect(
    "row",
    "<c[^>]*+>(?:(?<=/>)|(?:<v>|<is><t[^>]*+>){}</(?:v|t></is)></c>)",
    "[^<]*+",
    _unescape_sheet_text,
)


def _rechunk_on_delimiter(pieces: Iterable[bytes], end: bytes) -> Iterator[bytes]:
    """Rechunk a byte stream so that every chunk, except possibly the last, ends with ``end``."""
    remainder = b""
    for piece in pieces:
        complete, separator, remainder = (remainder + piece).rpartition(end)
        if separator:
            yield complete + separator
    if remainder:
        yield remainder


def _parse_mime_tables(
    pieces: Iterator[bytes], headings: _HeaderAliases
) -> Iterator[tuple[str, Iterator[_RowBlock]]]:
    """Yield the name and row blocks of each base64-encoded part of a multipart message."""
    parsers = {
        BODY: _parse_html_blocks,
        "csv": _parse_csv_blocks,
        "xlsx": _parse_sheet_blocks,
    }
    reader = _ByteStreamReader(pieces)
    blank_line = b"\r\n\r\n"
    boundary = b"--" + _BOUNDARY.search(reader.read(blank_line))[1]
    reader.read(boundary)
    while headers := reader.read(blank_line).lstrip(b"-\r\n"):
        part_name = BODY
        if b"name" in headers:
            part_name = (
                BytesHeaderParser()
                .parsebytes(headers)
                .get_filename(BODY)
                .rpartition(".")[2]
            )
        content = map(
            base64.b64decode, _rechunk_on_delimiter(reader.until(boundary), b"\n")
        )
        yield part_name, parsers[part_name](content, headings)


def _find_column_indices(
    header: Sequence[str], headings: _HeaderAliases
) -> list[int | None]:
    return [
        next((i for i, name in enumerate(header) if name in aliases), None)
        for aliases in headings
    ]


def _parse_html_blocks(
    pieces: Iterator[bytes], headings: _HeaderAliases
) -> Iterator[_RowBlock]:
    return _parse_markup_blocks(pieces, headings, _HTML)


def _parse_csv_blocks(
    pieces: Iterator[bytes], headings: _HeaderAliases
) -> Iterator[_RowBlock]:
    csv.field_size_limit(2**31 - 1)
    lines = chain.from_iterable(map(io.BytesIO, _rechunk_on_delimiter(pieces, b"\n")))
    records, indices = csv.reader(map(bytes.decode, lines)), None
    while rows := list(islice(records, _RECORDS_PER_BLOCK)):
        indices = indices or _find_column_indices(rows[0], headings)
        yield len(rows), [
            None if i is None else [row[i] for row in rows] for i in indices
        ]


def _parse_sheet_blocks(
    pieces: Iterator[bytes], headings: _HeaderAliases
) -> Iterator[_RowBlock]:
    with tempfile.SpooledTemporaryFile(64 * io.DEFAULT_BUFFER_SIZE) as file:
        for piece in pieces:
            file.write(piece)
        with zipfile.ZipFile(file) as archive, archive.open(
            "xl/worksheets/sheet1.xml"
        ) as sheet:
            xml_chunks = iter(lambda: sheet.read(_SHEET_BLOCK_BYTES), b"")
            yield from _parse_markup_blocks(xml_chunks, headings, _SHEET)


def _parse_markup_blocks(
    pieces: Iterator[bytes], headings: _HeaderAliases, dialect: _MarkupDialect
) -> Iterator[_RowBlock]:
    """Parse each block's rows with a single regex that captures only the requested cells."""
    row_start = rf"<{dialect.row}\b[^>]*+>"
    row_end = f"</{dialect.row}>"
    skip_cell = dialect.cell.format(dialect.text)
    capture_cell = dialect.cell.format(f"({dialect.text})")
    row_pattern = None
    for block in map(bytes.decode, _rechunk_on_delimiter(pieces, row_end.encode())):
        if row_pattern is None:
            header = re.findall(
                capture_cell,
                block[re.search(row_start, block).end() : block.index(row_end)],
            )
            indices = _find_column_indices(_unescape_cells(header, dialect), headings)
            captured_indices = sorted({0, *indices} - {None})
            cell_patterns = (
                capture_cell if i in captured_indices else skip_cell
                for i in range(captured_indices[-1] + 1)
            )
            row_pattern = re.compile(row_start + "".join(cell_patterns))
        rows = row_pattern.findall(block)
        if len(rows) != block.count(row_end):
            raise ValueError("A message holds a table row whose cells cannot be read")
        if rows:
            columns = dict(
                zip(
                    captured_indices,
                    zip(*rows) if len(captured_indices) > 1 else [rows],
                    strict=True,
                )
            )
            yield len(rows), [
                None if i is None else _unescape_cells(columns[i], dialect)
                for i in indices
            ]


def _unescape_cells(texts: Sequence[str], dialect: _MarkupDialect) -> list[str]:
    return [
        dialect.read(text) if "&" in text or "_x" in text else text for text in texts
    ]
