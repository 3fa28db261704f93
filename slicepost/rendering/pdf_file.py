"""Build PDF objects and the cross-reference (xref) table without ever loading the whole file.

A file consists of the ``PREAMBLE``, *page groups* of consecutive pages, the cover chunk, each
group's xref entries and the trailer. Object numbers are derived from page numbers, so groups are
serialized independently, and only the cover and trailer differ between the recipients of a slice.
"""

import zlib
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from slicepost.functions.sql import Sql, template

# A4 landscape, in points.
PAGE_WIDTH, PAGE_HEIGHT = 842, 595

# Courier for Western European text, and a viewer-supplied Unicode font for everything else.
LATIN_FONT, UNICODE_FONT = "/F1", "/F2"

# Object numbers reserved before the first page group. All but the last two are in the preamble.
_CATALOG, _LATIN, _UNICODE, _GLYPHS, _LOOK, _CHARACTERS, _COVER, _TREE, _COVER_TEXT = (
    range(1, 10)
)


def _objects(first_id: int, contents: Sequence[str | bytes]) -> list[bytes]:
    encoded = (
        content.encode() if isinstance(content, str) else content
        for content in contents
    )
    return [
        b"%d 0 obj\n%b\nendobj\n" % id_and_body
        for id_and_body in enumerate(encoded, first_id)
    ]


def _build_stream_object(content: bytes) -> bytes:
    data = zlib.compress(content, 3)
    return b"<< /Filter /FlateDecode /Length %d >>\nstream\n%b\nendstream" % (
        len(data),
        data,
    )


def _build_page_object(parent_id: int, contents_id: int) -> str:
    return f"<< /Type /Page /Parent {parent_id} 0 R /Contents {contents_id} 0 R >>"


def _build_to_unicode_cmap() -> bytes:
    """Build the ToUnicode CMap, which tells text extractors that the font's codes are UTF-16."""
    entries = [
        f"<{high:02X}00> <{high:02X}FF> <{high:02X}00>\n"
        for high in (*range(0xD8), *range(0xE0, 256))
    ]
    blocks = (entries[start : start + 100] for start in range(0, len(entries), 100))
    ranges = "".join(
        f"{len(block)} beginbfrange\n{''.join(block)}endbfrange\n" for block in blocks
    )
    return (
        "/CIDInit /ProcSet findresource begin 12 dict begin begincmap\n"
        "/CIDSystemInfo << /Registry (Adobe) /Ordering (UCS) /Supplement 0 >> def\n"
        "/CMapName /Adobe-Identity-UCS def /CMapType 2 def\n"
        "3 begincodespacerange\n<0000> <D7FF>\n<D800DC00> <DBFFDFFF>\n<E000> <FFFF>\n"
        f"endcodespacerange\n{ranges}"
        "endcmap CMapName currentdict /CMap defineresource pop end end"
    ).encode()


_PREAMBLE_PARTS = [
    b"%PDF-1.5\n%\xe2\xe3\xcf\xd3\n",
    *_objects(
        _CATALOG,
        [
            f"<< /Type /Catalog /Pages {_TREE} 0 R >>",
            "<< /Type /Font /Subtype /Type1 /BaseFont /Courier /Encoding /WinAnsiEncoding >>",
            "<< /Type /Font /Subtype /Type0 /BaseFont /HeiseiKakuGo-W5 /Encoding /UniJIS-UTF16-H"
            f" /DescendantFonts [{_GLYPHS} 0 R] /ToUnicode {_CHARACTERS} 0 R >>",
            "<< /Type /Font /Subtype /CIDFontType0 /BaseFont /HeiseiKakuGo-W5 /DW 600"
            " /CIDSystemInfo << /Registry (Adobe) /Ordering (Japan1) /Supplement 5 >>"
            f" /FontDescriptor {_LOOK} 0 R >>",
            "<< /Type /FontDescriptor /FontName /HeiseiKakuGo-W5 /Flags 4 /ItalicAngle 0 /StemV 80"
            " /FontBBox [0 -250 1000 900] /Ascent 880 /Descent -120 /CapHeight 700 >>",
            _build_stream_object(_build_to_unicode_cmap()),
            _build_page_object(_TREE, _COVER_TEXT),
        ],
    ),
]

PREAMBLE = b"".join(_PREAMBLE_PARTS)

_PAGE_TREE_TEMPLATE = (
    f"{_TREE} 0 obj\n<< /Type /Pages /Count {{pages}} /Kids [{_COVER} 0 R{{kids}}] "
    f"/MediaBox [0 0 {PAGE_WIDTH} {PAGE_HEIGHT}] /Resources << /Font "
    f"<< {LATIN_FONT} {_LATIN} 0 R {UNICODE_FONT} {_UNICODE} 0 R >> >> >>\nendobj\n"
)

_XREF_ENTRY_FORMAT = "%010d 00000 n \n"


def bound(group_index: Column, page_texts: Column, pages_per_group: int) -> Column:
    """Serialize a page group's ordered content streams into PDF ``objects`` and their ``offsets``.

    Groups are numbered from 0, and all but the last have ``pages_per_group`` pages.
    """

    @arrow_udf("struct<objects:binary,offsets:array<bigint>>")
    def serialize_groups(group_indexes: pa.Array, texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"objects": pa.binary(), "offsets": pa.list_(pa.int64())}
        )
        node_ids = (
            _COVER_TEXT + 1 + n * (2 * pages_per_group + 1)
            for n in group_indexes.to_pylist()
        )
        return pa.array(
            [
                _serialize_page_group(node_id, pages.as_py())
                for node_id, pages in zip(node_ids, texts)
            ],
            result_type,
        )

    return serialize_groups(group_index, page_texts)


def build_xref_entries(offsets: Sql, preceding_bytes: Sql) -> Column:
    """Build a page group's xref entries, given the total size of the preceding groups."""
    entry = f"format_string('{_XREF_ENTRY_FORMAT}', {len(PREAMBLE)} + {preceding_bytes} + at)"
    return expr(f"binary(array_join(transform({offsets}, at -> {entry}), ''))")


def build_cover_objects(text: Sql, page_count: Sql, pages_per_group: int) -> Column:
    """Build an array of two objects: the page tree and the cover's ``text`` content stream."""
    node_ref = f"' ' || ({_COVER_TEXT + 1} + n * {2 * pages_per_group + 1}L) || ' 0 R'"
    page_groups = f"array_repeat(0, int(ceil({page_count} / {pages_per_group})))"
    kids = f"array_join(transform({page_groups}, (zero, n) -> {node_ref}), '')"
    page_tree = template(
        _PAGE_TREE_TEMPLATE, pages=f"string({page_count} + 1)", kids=kids
    )
    stream_header = template(
        f"{_COVER_TEXT} 0 obj\n<< /Length {{n}} >>\nstream\n",
        n=f"string(length({text}))",
    )
    return expr(
        f"array(binary({page_tree}), binary({stream_header}) || {text} || binary('\nendstream\nendobj\n'))"
    )


def build_cover_chunk(
    objects: Sql, page_count: Sql, page_bytes: Sql, pages_per_group: int
) -> Column:
    """Concatenate the cover ``objects`` and the xref table up to the first page group's entries."""
    preamble_entries = "".join(
        _XREF_ENTRY_FORMAT % offset
        for offset in accumulate(map(len, _PREAMBLE_PARTS[:-1]))
    )
    tree_offset = f"{len(PREAMBLE)} + {page_bytes}"
    xref_format = f"xref\n0 %d\n0000000000 65535 f \n{preamble_entries}{_XREF_ENTRY_FORMAT}{_XREF_ENTRY_FORMAT}"
    values = f"{_size(page_count, pages_per_group)}, {tree_offset}, {tree_offset} + length({objects}[0])"
    return expr(
        f"{objects}[0] || {objects}[1] || binary(format_string('{xref_format}', {values}))"
    )


def build_trailer(
    objects: Sql, page_count: Sql, page_bytes: Sql, pages_per_group: int
) -> Column:
    trailer = f"trailer\n<< /Size %d /Root {_CATALOG} 0 R >>\nstartxref\n%d\n%%%%EOF\n"
    xref_offset = (
        f"{len(PREAMBLE)} + {page_bytes} + length({objects}[0]) + length({objects}[1])"
    )
    return expr(
        f"binary(format_string('{trailer}', {_size(page_count, pages_per_group)}, {xref_offset}))"
    )


def _size(page_count: Sql, pages_per_group: int) -> Sql:
    return (
        f"{_COVER_TEXT + 1} + 2 * {page_count} + ceil({page_count} / {pages_per_group})"
    )


def _serialize_page_group(
    node_id: int, page_texts: list[bytes]
) -> tuple[bytes, list[int]]:
    stream_ids = range(node_id + 1, node_id + 2 * len(page_texts), 2)
    kids = " ".join(f"{stream_id + 1} 0 R" for stream_id in stream_ids)
    contents = [
        f"<< /Type /Pages /Parent {_TREE} 0 R /Count {len(stream_ids)} /Kids [{kids}] >>"
    ]
    for stream_id, text in zip(stream_ids, page_texts, strict=True):
        contents += _build_stream_object(text), _build_page_object(node_id, stream_id)
    objects = _objects(node_id, contents)
    return b"".join(objects), [0, *accumulate(map(len, objects[:-1]))]
