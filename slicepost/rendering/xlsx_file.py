"""Deflate and zip workbooks, the two steps that have no native Spark expression.

Each part of a sheet is deflated by the task that rendered it. Deflate streams that end with a sync
flush can be concatenated, so a file is those segments between a prefix and a suffix, both computed
from the segments' checksums and sizes without reading their data.
"""

import struct
import zlib
from collections.abc import Mapping, Sequence
from html import escape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Indexes into the cell formats (cellXfs) of _STYLES_XML.
_HEADER_STYLE = 1
DATE_STYLE = 2

# Identifiers defined by the Office Open XML standard (ECMA-376).
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SPREADSHEETML_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEETML_NS}">
<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>
<fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>
<font><b/><sz val="11"/><color rgb="FFFFFFFF"/><name val="Calibri"/></font></fonts>
<fills count="3"><fill><patternFill patternType="none"/></fill>
<fill><patternFill patternType="gray125"/></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FF0B5D63"/></patternFill></fill></fills>
<borders count="1"><border/></borders>
<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>
<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>
<xf numFmtId="0" fontId="1" fillId="2" borderId="0" xfId="0" applyFont="1" applyFill="1"
 applyAlignment="1"><alignment horizontal="center"/></xf>
<xf numFmtId="164" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/></cellXfs>
<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>
</styleSheet>"""

_SHEET_PATH = "xl/worksheets/sheet1.xml"

_FIXED_MEMBERS = {
    "[Content_Types].xml": f"""<Types xmlns="{_PACKAGE_NS}/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/{_SHEET_PATH}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
</Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/styles.xml": _STYLES_XML,
}

_FINAL_DEFLATE_BLOCK = b"\x03\x00"
_ZIP32_LIMIT = 0xFFFFFFFF
_CRC_XOR_MASK = 0xFFFFFFFF
_FIXED_DATE = (1 << 5) | 1  # 1980-01-01, fixed so that the output is deterministic


class SegmentInfo(NamedTuple):
    """A deflated segment's uncompressed ``crc`` and ``size``, and its compressed ``length``."""

    crc: int
    size: int
    length: int


class DeflatedSegment(NamedTuple):
    """A deflate stream without its final block, and the stream's metadata."""

    data: bytes
    stretch: SegmentInfo


def deflate_sheet_rows(xml: Column) -> Column:
    """Compress sheet row XML into a ``DeflatedSegment`` struct, or return null for empty input."""

    @arrow_udf(
        "struct<data:binary,stretch:struct<crc:bigint,size:bigint,length:bigint>>"
    )
    def deflate_rows(texts: pa.Array) -> pa.Array:
        info_type = pa.struct([(name, pa.int64()) for name in SegmentInfo._fields])
        result_type = pa.struct([("data", pa.binary()), ("stretch", info_type)])
        return pa.array(
            [deflate(raw) if raw else None for raw in texts.to_pylist()], result_type
        )

    return deflate_rows(xml.cast("binary"))


def frame(name: Column, labels: Column, widths: Column, segments: Column) -> Column:
    """Build the ``opening`` and ``closing`` bytes that wrap a sheet's row ``segments``, if any."""

    @arrow_udf("struct<opening:binary,closing:binary>")
    def build_envelopes(*columns: pa.Array) -> pa.Array:
        members_cache, envelopes = {}, []
        footer = deflate(b"</sheetData></worksheet>")
        for name, labels, widths, row_segments in zip(
            *(c.to_pylist() for c in columns), strict=True
        ):
            if name not in members_cache:
                members_cache[name] = _build_supporting_members(name)
            header = _deflate_xml(_build_sheet_header(labels, widths))
            sheet_segments = [
                header.stretch,
                *(SegmentInfo(**info) for info in row_segments or ()),
                footer.stretch,
            ]
            prefix, suffix = build_zip_envelope(
                _SHEET_PATH, sheet_segments, members_cache[name]
            )
            envelopes.append((prefix + header.data, footer.data + suffix))
        return pa.array(
            envelopes, pa.struct([("opening", pa.binary()), ("closing", pa.binary())])
        )

    return build_envelopes(name, labels, widths, segments)


def column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def deflate(raw: bytes) -> DeflatedSegment:
    compressor = zlib.compressobj(level=1, wbits=-zlib.MAX_WBITS)
    data = compressor.compress(raw) + compressor.flush(zlib.Z_SYNC_FLUSH)
    return DeflatedSegment(data, SegmentInfo(zlib.crc32(raw), len(raw), len(data)))


def build_zip_envelope(
    path: str,
    segments: Sequence[SegmentInfo],
    other_members: Mapping[str, DeflatedSegment],
) -> tuple[bytes, bytes]:
    """Return the bytes of a zip archive before and after the ``segments`` of its last member.

    The archive is built by hand because ``zipfile`` cannot write already deflated members.
    """
    prefix = directory = b""
    for name, member in other_members.items():
        header, entry = _build_zip_headers(name, member.stretch, len(prefix))
        prefix += header + member.data + _FINAL_DEFLATE_BLOCK
        directory += entry
    last_member = _combine_segments(segments)
    header, entry = _build_zip_headers(path, last_member, len(prefix))
    prefix = prefix + header
    directory = directory + entry
    count = len(other_members) + 1
    offset = len(prefix) + last_member.length + len(_FINAL_DEFLATE_BLOCK)
    end_record = struct.pack("<4H2IH", 0, 0, count, count, len(directory), offset, 0)
    return prefix, _FINAL_DEFLATE_BLOCK + directory + b"PK\x05\x06" + end_record


def _build_zip_headers(
    path: str, info: SegmentInfo, offset: int
) -> tuple[bytes, bytes]:
    """Build a member's local file header and its central directory entry."""
    name = path.encode()
    version = 20
    sizes = (info.length + len(_FINAL_DEFLATE_BLOCK), info.size)
    extra = b""
    if info.size >= _ZIP32_LIMIT:
        extra = struct.pack("<2H2Q", 1, 16, sizes[1], sizes[0])
        version, sizes = 45, (_ZIP32_LIMIT, _ZIP32_LIMIT)
    common_fields = struct.pack("<5H", version, 0, zlib.DEFLATED, 0, _FIXED_DATE)
    common_fields += struct.pack("<3I2H", info.crc, *sizes, len(name), len(extra))
    directory_fields = struct.pack("<3H2I", 0, 0, 0, 0, offset)
    entry = (
        b"PK\x01\x02"
        + struct.pack("<H", version)
        + common_fields
        + directory_fields
        + name
        + extra
    )
    return b"PK\x03\x04" + common_fields + name + extra, entry


def _combine_segments(segments: Sequence[SegmentInfo]) -> SegmentInfo:
    """Combine the CRCs and sizes of consecutive segments.

    CRC-32 is linear, so running it over zeros advances it past a segment without needing the data.
    """
    crc = size = length = 0
    for segment in segments:
        crc = (
            zlib.crc32(bytes(segment.size), crc ^ _CRC_XOR_MASK)
            ^ _CRC_XOR_MASK
            ^ segment.crc
        )
        size = size + segment.size
        length = length + segment.length
    return SegmentInfo(crc, size, length)


def _build_supporting_members(sheet_name: str) -> dict[str, DeflatedSegment]:
    workbook_xml = (
        f'<workbook xmlns="{_SPREADSHEETML_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<sheets><sheet name="{escape(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    members = _FIXED_MEMBERS | {"xl/workbook.xml": workbook_xml}
    return {path: _deflate_xml(xml) for path, xml in members.items()}


def _build_sheet_header(labels: list[str], widths: list[int]) -> str:
    columns = "".join(
        f'<col min="{number}" max="{number}" width="{width}" customWidth="1"/>'
        for number, width in enumerate(widths, start=1)
    )
    header_cells = "".join(
        f'<c r="{column_letters(index)}1" s="{_HEADER_STYLE}" t="inlineStr">'
        f"<is><t>{escape(text)}</t></is></c>"
        for index, text in enumerate(labels)
    )
    return f'<worksheet xmlns="{_SPREADSHEETML_NS}"><cols>{columns}</cols><sheetData><row r="1">{header_cells}</row>'


def _deflate_xml(xml: str) -> DeflatedSegment:
    return deflate((_XML_DECLARATION + xml).encode())
