"""Test helpers that parse rendered HTML, XLSX and PDF files using only the standard library."""

import io
import re
import zipfile
import zlib
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from operator import itemgetter
from xml.etree import ElementTree

_SPREADSHEETML_NAMESPACES = {
    "": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
}

# Matches a literal string in the Latin font or a UTF-16 hex string in the Unicode font.
_PDF_TEXT_RUN_PATTERN = r"\(((?:\\.|[^\\()])*)\) Tj|/F2 1 Tf <(\w+)> Tj"


def build_expected_portfolio_report(rows: list[dict], region: str | None) -> list[list]:
    """Compute the expected portfolio report rows for a region in plain Python."""

    def compute_recovery_rate(row: dict) -> float | None:
        if row["total_outstanding_eur"] == 0:
            return None
        percent = row["collected_eur"] / row["total_outstanding_eur"] * 100
        return (
            float(Decimal(repr(percent)).quantize(Decimal("0.1"), ROUND_HALF_UP)) + 0.0
        )

    region_rows = [row for row in rows if row["region"] == region]
    region_rows.sort(key=lambda row: (-row["total_outstanding_eur"], *row.values()))
    return [[*row.values(), compute_recovery_rate(row)] for row in region_rows]


class HtmlPage(HTMLParser):
    """Parse an HTML document into table rows and element texts grouped by tag."""

    def __init__(self, html: str):
        super().__init__()
        self.texts: dict[str, list[str]] = {}
        self.rows: list[list[str]] = []
        self.shaded: list[bool] = []
        self._open: list[str] = []
        self.feed(html)
        assert not self._open

    def handle_starttag(self, tag, attrs):
        if tag == "tr" and "tbody" in self._open:
            self.rows.append([])
            self.shaded.append(("class", "shaded") in attrs)
        if tag != "meta":
            self._open.append(tag)
            self.texts.setdefault(tag, []).append("")

    def handle_endtag(self, tag):
        assert self._open.pop() == tag
        if tag == "td":
            self.rows[-1].append(self.texts[tag][-1])

    def handle_data(self, data):
        if self._open:
            self.texts[self._open[-1]][-1] += data


@dataclass
class Sheet:
    name: str
    widths: list[int]
    rows: list[list]
    header_look: tuple[bool, str, str]


def read_workbook(content: bytes) -> Sheet:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        assert archive.testzip() is None
        members = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    (sheet_entry,) = members["xl/workbook.xml"].find(
        "sheets", _SPREADSHEETML_NAMESPACES
    )
    sheet = members["xl/worksheets/sheet1.xml"]
    styles = members["xl/styles.xml"]
    cell_formats = list(styles.find("cellXfs", _SPREADSHEETML_NAMESPACES))
    assert sheet.find(".//f", _SPREADSHEETML_NAMESPACES) is None

    def parse_cell(cell: ElementTree.Element):
        text = "".join(cell.itertext())
        if cell.get("t") == "inlineStr":
            return re.sub(
                "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text
            )
        if cell_formats[int(cell.get("s", 0))].get("numFmtId") != "0":
            return date(1899, 12, 30) + timedelta(days=int(text))
        return float(text) if text else None

    rows = list(sheet.find("sheetData", _SPREADSHEETML_NAMESPACES))
    assert [row[0].get("r") for row in rows] == [
        f"A{n}" for n in range(1, len(rows) + 1)
    ]
    header_format = cell_formats[int(rows[0][0].get("s"))]
    font = styles.find("fonts", _SPREADSHEETML_NAMESPACES)[
        int(header_format.get("fontId"))
    ]
    fill = styles.find("fills", _SPREADSHEETML_NAMESPACES)[
        int(header_format.get("fillId"))
    ]
    return Sheet(
        sheet_entry.get("name"),
        [
            int(column.get("width"))
            for column in sheet.find("cols", _SPREADSHEETML_NAMESPACES)
        ],
        [[parse_cell(cell) for cell in row] for row in rows],
        (
            font.find("b", _SPREADSHEETML_NAMESPACES) is not None,
            fill[0].get("patternType"),
            header_format[0].get("horizontal"),
        ),
    )


def read_pdf(content: bytes) -> list[list[str]]:
    """Return the text lines of each page, resolving objects via the xref table as a viewer does."""
    assert content.startswith(b"%PDF-")
    xref = content[int(re.search(rb"startxref\n(\d+)\n%%EOF\n\Z", content)[1]) :]
    assert xref.startswith(b"xref\n")
    offsets = [None, *map(int, re.findall(rb"(\d{10}) 00000 n \n", xref))]

    def resolve_reference(source: bytes, key: bytes) -> bytes:
        return get_object(int(re.search(key + rb" (\d+) 0 R", source)[1]))

    def get_object(object_number: int) -> bytes:
        assert content.startswith(b"%d 0 obj\n" % object_number, offsets[object_number])
        return content[offsets[object_number] :]

    def extract_lines(stream: bytes) -> list[str]:
        header = re.search(rb"<<(.*?)/Length (\d+) >>\nstream\n", stream)
        end = header.end() + int(header[2])
        assert stream.startswith(b"\nendstream", end)
        data = stream[header.end() : end]
        text = (zlib.decompress(data) if b"Flate" in header[1] else data).decode(
            "cp1252"
        )
        return [
            "".join(map(decode_text_run, re.finditer(_PDF_TEXT_RUN_PATTERN, line)))
            for line in re.findall(r"(?m)^T\* .*", text)
        ]

    def decode_text_run(match: re.Match) -> str:
        if match[2]:
            return bytes.fromhex(match[2]).decode("utf-16-be")
        return re.sub(r"\\(.)", r"\1", match[1])

    def collect_pages(node: bytes) -> list[bytes]:
        if re.search(rb"/Type /(\w+)", node)[1] == b"Page":
            return [node]
        child_ids = re.findall(rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", node)[1])
        pages = [
            page
            for child_id in child_ids
            for page in collect_pages(get_object(int(child_id)))
        ]
        assert int(re.search(rb"/Count (\d+)", node)[1]) == len(pages)
        return pages

    assert re.match(rb"(?s)xref\n0 (%d)\n.*/Size \1 " % len(offsets), xref)
    assert all(map(get_object, range(1, len(offsets))))
    page_tree = resolve_reference(resolve_reference(xref, b"/Root"), b"/Pages")
    assert re.match(
        rb"[^>]*/Encoding /\S+-UTF16-H [^>]*/ToUnicode",
        resolve_reference(page_tree, b"/F2"),
    )
    return [
        extract_lines(resolve_reference(page, b"/Contents"))
        for page in collect_pages(page_tree)
    ]


def assemble_files(chunks: list, *key_columns: str) -> dict:
    """Return each file's bytes by key, concatenating chunk ``content`` in ``chunk_no`` order."""
    files = {}
    for chunk in sorted(chunks, key=itemgetter("chunk_no")):
        files.setdefault(itemgetter(*key_columns)(chunk), []).append(chunk["content"])
    return {file_key: b"".join(contents) for file_key, contents in files.items()}
