"""Tests that parse rendered files and compare them with expected reports computed row by row."""

import csv
import io
import re
import zipfile
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from hypothesis import given, settings, strategies

from slicepost.functions.text import label
from slicepost.plans import DEFAULT_RUN_TIME, documents
from slicepost.plans.common import build_active_burst
from slicepost.rendering import html, pdf, workbook, xlsx_file
from slicepost.rendering.packages import FILE_KEY, render_reports
from slicepost.rendering.parts import render_parts
from slicepost.sources.storage import Folder
from slicepost.sources.tables import COLLECTIONS, PORTFOLIOS, RECIPIENTS
from tests.readers import (
    HtmlPage,
    build_expected_portfolio_report,
    read_pdf,
    read_workbook,
    assemble_files,
)
from tests.samples import (
    SPECIAL_CHARS_REGION,
    EDGE_CASE_TEXTS,
    make_collection,
    make_portfolio,
    recipient,
)
from tests.support import LARGE_SCALE_CONF, configured, get_executed_plan, write_tables

COLUMNS = [*PORTFOLIOS.columns, "recovery_pct"]

FACTS = [
    make_portfolio(
        total_cases=1200,
        total_outstanding_eur=31e6,
        collected_eur=62e5,
        collection_rate=1.0,
    ),
    make_portfolio(
        client_name="Birch", total_outstanding_eur=1600.0, collected_eur=100.0
    ),
    make_portfolio(client_name="Cedar", total_outstanding_eur=0.0, collected_eur=-56.0),
    *(
        make_portfolio(region=SPECIAL_CHARS_REGION, client_name=name)
        for name in EDGE_CASE_TEXTS
    ),
    *(make_portfolio(region="Hundred", total_cases=n) for n in range(100)),
    *(make_portfolio(region="Hundred One", total_cases=n // 2) for n in range(101)),
    *(
        make_portfolio(region="Large", total_outstanding_eur=n * 7 % 50 + 0.5)
        for n in range(400)
    ),
]
REGIONS = [
    "North",
    SPECIAL_CHARS_REGION,
    "Hundred",
    "Hundred One",
    "Large",
    "Nowhere",
    None,
]
HTML_INJECTION = '<b onclick="x">Zoë & co</b>'


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    region_formats = [
        (region, fmt) for region in REGIONS for fmt in ("PDF", "CSV", "Excel")
    ]
    recipients = [
        recipient(
            recipient_id, filter_value=region, format=fmt, recipient_name=HTML_INJECTION
        )
        for recipient_id, (region, fmt) in enumerate(region_formats, start=1)
    ]
    recipients.append(recipient(99, report_type="collection_report", format="HTML"))
    collection_rows = [
        make_collection(),
        make_collection(month_date=date(2025, 3, 1), avg_resolution_days=44),
    ]
    tables = {RECIPIENTS: recipients, PORTFOLIOS: FACTS, COLLECTIONS: collection_rows}
    return write_tables(tmp_path_factory.mktemp("rendering"), tables)


def render(spark, source, path):
    rendered = render_reports(
        build_active_burst(spark, source), DEFAULT_RUN_TIME, Folder(spark, str(path))
    )
    files = assemble_files(rendered.files.collect(), *FILE_KEY)
    return {
        (row.filter_value, row.format): SimpleNamespace(
            **row.asDict(), attachment=files.get(tuple(row[name] for name in FILE_KEY))
        )
        for row in rendered.recipients.collect()
    }


@pytest.fixture(
    scope="module",
    params=[{}, LARGE_SCALE_CONF],
    ids=["as small data", "as large data"],
)
def packages(request, spark, source, tmp_path_factory):
    with configured(spark, request.param):
        return render(spark, source, tmp_path_factory.mktemp("packages"))


def build_expected_csv(region):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [COLUMNS, *build_expected_portfolio_report(FACTS, region)]
    )
    return buffer.getvalue()


def test_body_shows_heading_tiles_formatted_rows_and_footer(packages):
    page = HtmlPage(packages["North", "PDF"].html)
    assert page.texts["h1"] == ["Portfolio Summary"]
    assert page.texts["h2"] == ["North"]
    assert page.texts["time"] == ["April 01, 2025"]
    assert dict(zip(page.texts["dt"], page.texts["dd"], strict=True)) == {
        "Total Outstanding": "€31,001,600",
        "Total Collected": "€6,200,044",
        "Avg Collection Rate": "50.0%",
        "Total Cases": "1,220",
        "Portfolios": "3",
    }
    assert page.texts["th"] == [label(name) for name in COLUMNS]
    assert ["|".join(row[1:]) for row in page.rows] == [
        "Alder|Consumer|1,200|31,000,000.00|6,200,000.00|1.0%|40|2025-02-01|20.0%",
        "Birch|Consumer|10|1,600.00|100.00|25.0%|40|2025-02-01|6.3%",
        "Cedar|Consumer|10|0.00|-56.00|25.0%|40|2025-02-01|-",
    ]
    assert page.shaded == [False, True, False]
    assert page.texts["footer"] == ["Recipient 1, filter region=North"]


def test_collection_body_lists_latest_month_first(packages):
    page = HtmlPage(packages["North", "HTML"].html)
    assert [row[1] for row in page.rows] == ["2025-03-01", "2025-02-01"]
    assert page.texts["dd"] == ["€10,000", "50.0%", "2", "€42"]


def test_body_escapes_html_in_data(packages):
    page = HtmlPage(packages[SPECIAL_CHARS_REGION, "PDF"].html)
    assert [row[1] for row in page.rows] == sorted(EDGE_CASE_TEXTS)
    assert f"For {HTML_INJECTION} at Example" in page.texts["p"]
    assert not {"b", "script", "co", "cö"} & page.texts.keys()


def test_truncation_note_appears_only_in_truncated_body(packages):
    def get_truncation_notes(region, fmt):
        return [
            text
            for text in HtmlPage(packages[region, fmt].html).texts["p"]
            if "rows" in text
        ]

    assert get_truncation_notes("Hundred", "CSV") == []
    assert get_truncation_notes("Hundred One", "PDF") == [
        "Only the first 100 of 101 rows are shown."
    ]
    assert get_truncation_notes("Hundred One", "Excel")[0].endswith(
        "All are in the attached workbook."
    )


def test_tiles_aggregate_full_slice_while_table_shows_first_rows(packages):
    page = HtmlPage(packages["Large", "PDF"].html)
    assert page.texts["dd"][-1] == "400"
    expected_rows = build_expected_portfolio_report(FACTS, "Large")[:100]
    assert [(row[0], row[4]) for row in page.rows] == [
        (row[0], f"{row[4]:.2f}") for row in expected_rows
    ]


def test_large_slice_without_attachment_is_truncated_with_body_unchanged(
    spark, tables, packages, tmp_path
):
    selected_packages = [packages["Large", "PDF"], packages["Hundred One", "CSV"]]
    config = [
        {name: getattr(package, name) for name in RECIPIENTS.columns}
        for package in selected_packages
    ]
    source = tables(recipient_config=config, portfolio_data=FACTS)
    with configured(spark, LARGE_SCALE_CONF):
        rendered = render(spark, source, tmp_path)
        sliced, _ = build_active_burst(spark, source).reports
        truncated = sliced.cut_short(sliced.slices().filter("NOT needs_csv"), 5)
        row_counts = dict(truncated.rows.groupBy("region").count().collect())
    assert row_counts == dict(Counter(row["region"] for row in FACTS), Large=5)
    assert rendered["Large", "PDF"].html == packages["Large", "PDF"].html
    assert rendered["Hundred One", "CSV"].attachment.decode() == build_expected_csv(
        "Hundred One"
    )


def test_facts_are_shuffled_once_without_broadcast_join(spark, source):
    with configured(spark, LARGE_SCALE_CONF):
        sliced, _ = build_active_burst(spark, source).reports
        plan = get_executed_plan(render_parts(sliced, content=html.rendering(sliced)))
    # Plans are printed depth-first, and the first branch ends at the fact table scan.
    plan_above_fact_scan = plan.partition("FileScan")[0]
    assert plan_above_fact_scan.count("Exchange hashpartitioning") == 1
    assert (
        "SortMergeJoin [slice_id" in plan_above_fact_scan
        and "_band" in plan_above_fact_scan
    )


def test_each_sheet_part_is_deflated_once(spark, source):
    sliced, _ = build_active_burst(spark, source).reports
    parts_df = render_parts(sliced, sheet=workbook.rendering(sliced.fields))
    assert (
        get_executed_plan(parts_df.select("sheet.data", "sheet.measures")).count(
            "deflate_rows("
        )
        == 1
    )


def test_empty_report_is_rendered(packages):
    page = HtmlPage(packages[None, "PDF"].html)
    assert (page.rows, page.texts["dd"]) == ([], ["-", "-", "-", "-", "0"])
    assert page.texts["footer"][0].endswith("region=-")


@pytest.mark.parametrize("region", REGIONS)
def test_csv_contains_full_slice(packages, region):
    assert packages[region, "CSV"].attachment.decode() == build_expected_csv(region)


@pytest.mark.parametrize("region", REGIONS)
def test_workbook_contains_full_slice(packages, region):
    sheet = read_workbook(packages[region, "Excel"].attachment)
    expected = [
        [label(name) for name in COLUMNS],
        *build_expected_portfolio_report(FACTS, region),
    ]
    assert sheet.rows == expected
    assert (sheet.name, sheet.header_look) == (
        "Portfolio Summary",
        (True, "solid", "center"),
    )
    max_lengths = [
        max(len(str(v)) for v in column if v) for column in zip(*expected, strict=True)
    ]
    assert sheet.widths == [min(length + 4, 30) for length in max_lengths]


def test_payload_size_is_utf8_body_plus_attachment_bytes(packages):
    for (_, fmt), package in packages.items():
        assert (package.attachment is not None) == (fmt in ("CSV", "Excel"))
        assert package.payload_bytes == len(package.html.encode()) + len(
            package.attachment or b""
        )


def test_row_limit_applies_only_to_excel_attachments(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr(workbook, "MAX_DATA_ROWS", 100)
    with configured(spark, LARGE_SCALE_CONF):
        packages = render(spark, source, tmp_path)
        preflight_rows = documents.attachment_preflight(spark, source).collect()

    assert {row.outcome for row in preflight_rows} == {"attached", "too_large"}
    for row in preflight_rows:
        package = packages[row.filter_value, row.format]
        assert (row.outcome == "attached") == (package.attachment is not None)
        assert row.csv_bytes == (
            package.attachment_bytes if row.format == "CSV" else None
        )

    assert packages["Hundred", "Excel"].error_message is None
    assert packages["Hundred One", "Excel"].error_message == "Sheet too large"
    assert packages["Hundred One", "PDF"].error_message is None


def test_recipient_join_prunes_file_content_columns(spark, source, folder):
    packages = render_reports(
        build_active_burst(spark, source), DEFAULT_RUN_TIME, folder
    )
    read_schemas = "".join(
        re.findall("ReadSchema: .*", get_executed_plan(packages.recipients))
    )
    assert "csv_bytes:" in read_schemas and not re.search(
        r"\b(csv|workbook):", read_schemas
    )


def test_excel_job_skips_only_workbooks_over_row_limit(spark, source, monkeypatch):
    monkeypatch.setattr(workbook, "MAX_DATA_ROWS", 100)
    files = documents.excel_attachments(spark, source).collect()
    assert {row.filter_value for row in files if row.too_large} == {
        "Hundred One",
        "Large",
    }
    for row in files:
        assert (row.workbook is None) == row.too_large
        if row.workbook:
            expected = [
                row.headers,
                *build_expected_portfolio_report(FACTS, row.filter_value),
            ]
            assert read_workbook(row.workbook).rows == expected


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.binary(max_size=300), max_size=6))
def test_independently_deflated_parts_unzip_as_one_member(chunks):
    parts = [xlsx_file.deflate(chunk) for chunk in chunks]
    header, trailer = xlsx_file.build_zip_envelope(
        "whole", [part.stretch for part in parts], {}
    )
    content = header + b"".join(part.data for part in parts) + trailer
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        assert archive.read("whole") == b"".join(chunks)


def test_sheet_over_4_gib_uses_zip64_size_fields():
    large_segment = xlsx_file.SegmentInfo(crc=0, size=5 << 27, length=0)
    envelope = xlsx_file.build_zip_envelope(
        "huge", [large_segment] * 8, {"other": xlsx_file.deflate(b"text")}
    )
    with zipfile.ZipFile(io.BytesIO(b"".join(envelope))) as archive:
        assert archive.getinfo("huge").file_size == 5 << 30
        assert archive.read("other") == b"text"


def test_preview_matches_email_body(spark, source, packages):
    package = packages["Large", "CSV"]
    (preview,) = documents.report_preview(spark, source, package.recipient_id).collect()
    assert preview.html == package.html
    assert preview.html_bytes == len(package.html.encode())


def test_single_pdf_contains_full_report(at_any_size, spark, source, folder):
    manifest_rows = documents.pdf_attachments(
        spark, source, folder.path, pages_per_chunk=3
    ).collect()
    files = assemble_files(
        spark.read.parquet((folder / "chunks").path).collect(), "document_no"
    )
    assert len(manifest_rows) == len(files) == len(REGIONS)
    lines_by_region = {}
    for row in manifest_rows:
        cover, *pages = read_pdf(files[row.document_no])
        assert (len(pages) + 1, len(files[row.document_no])) == (
            row.pages,
            row.pdf_bytes,
        )
        assert (
            f"For {HTML_INJECTION} at Example" in cover
            and f"{row.row_count} rows" in cover
        )
        assert all(len(page) <= pdf.LINES_PER_PAGE + 3 for page in pages)
        lines_by_region[row.filter_value] = [
            line for page in pages for line in page[3:]
        ]
        if row.filter_value == "North":
            assert "Total Outstanding: €31,001,600" in cover

    assert lines_by_region.keys() == set(REGIONS)
    assert lines_by_region["Nowhere"] == lines_by_region[None] == []
    balances = [line.split()[4] for line in lines_by_region["Large"]]
    assert balances == [
        f"{row[4]:.2f}" for row in build_expected_portfolio_report(FACTS, "Large")
    ]
    client_names = "".join(
        line[27:53] for line in lines_by_region[SPECIAL_CHARS_REGION]
    )
    assert "".join(client_names.split()) == "".join(
        "".join(sorted(EDGE_CASE_TEXTS)).split()
    )


def test_export_writes_one_sorted_slice_per_folder(
    at_any_size, spark, source, tmp_path
):
    documents.report_folder_export(
        spark, source, str(tmp_path / "export"), rows_per_file=30
    )
    rows_by_region = {}
    for report_dir in (tmp_path / "export").glob("*/report-*"):
        assert re.fullmatch(r"report-[\w-]+", report_dir.name, re.ASCII)
        rows = []
        for file_number, file in enumerate(sorted(report_dir.iterdir()), start=1):
            assert (int(file.stem), len(rows)) == (file_number, 30 * (file_number - 1))
            header, *records = csv.reader(
                io.StringIO(file.read_bytes().decode(), newline="")
            )
            assert header == PORTFOLIOS.columns
            rows += [(r[0], r[1], int(r[3]), float(r[4])) for r in records]
        rows_by_region[rows[0][0]] = rows
    assert rows_by_region == {
        region: [
            (r[0], r[1], r[3], r[4])
            for r in build_expected_portfolio_report(FACTS, region)
        ]
        for region in REGIONS[:5]
    }
