"""Jobs that render reports without sending them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    when,
    zeroifnull,
)

from slicepost.functions.deliveries import CSV, EXCEL_FORMAT, PDF
from slicepost.functions.numbers import format_cell, plain_text
from slicepost.functions.sql import collect_in_order, concat_in_order
from slicepost.functions.text import format_label
from slicepost.operators.joins import lookup, union_all
from slicepost.operators.sizing import summarize_group_sizes
from slicepost.plans import DEFAULT_RUN_TIME
from slicepost.plans.common import build_active_burst, read_active_recipients
from slicepost.rendering import csv, workbook
from slicepost.rendering.csv_folders import read_csv_folders, write_csv_folders
from slicepost.rendering.html import MAX_BODY_ROWS, render_html_documents, shown_rows
from slicepost.rendering.packages import render_reports
from slicepost.rendering.parts import render_parts
from slicepost.rendering.pdf import PAGES_PER_CHUNK, render_pdf_documents
from slicepost.reports.bursting import SLICE_KEY, SlicedReport, plan_burst
from slicepost.reports.catalog import PORTFOLIO_SUMMARY, STANDARD_REPORTS
from slicepost.reports.definition import SLICE_ID, Report
from slicepost.reports.subscriptions import has_known_report_type, decode_slice_id
from slicepost.sources.namespaces import Source, open_namespace, read_table
from slicepost.sources.storage import materialize, resolve_output_folder
from slicepost.sources.tables import PORTFOLIOS, Table


def html_reports(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write each active recipient's HTML email body to a table."""
    documents = render_html_documents(
        build_active_burst(spark, source), run_time
    ).select(
        "recipient_id",
        format_label("report_type").alias("title"),
        "filter_text",
        col("row_count").alias("total_rows"),
        shown_rows("row_count").alias("shown_rows"),
        (col("row_count") > MAX_BODY_ROWS).alias("truncated"),
        "html",
    )
    return resolve_output_folder(spark, "html", output_dir).write_documents(documents)


def report_preview(
    spark: SparkSession,
    source: Source,
    recipient_id: int | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Render one active recipient's email body (default: the first) without sending or logging."""
    recipient_cols = [
        "recipient_id",
        "recipient_name",
        "email",
        "report_type",
        "filter_value",
        "format",
    ]
    candidates = read_active_recipients(spark, source).filter(
        has_known_report_type(STANDARD_REPORTS)
    )
    if recipient_id is not None:
        candidates = candidates.filter(col("recipient_id") == recipient_id)
    recipient = materialize(
        candidates.orderBy(*recipient_cols, "company", "filter_column").limit(1)
    )
    report_type, filter_value = recipient.select(
        "report_type", "filter_value"
    ).first() or (None, None)
    report = next(
        (r for r in STANDARD_REPORTS if r.name == report_type), PORTFOLIO_SUMMARY
    )

    def read_slice(table: Table) -> DataFrame:
        # Filter on a literal so predicate pushdown can skip files and row groups.
        return read_table(spark, source, table).filter(
            col(report.burst_column) == lit(filter_value)
        )

    documents = render_html_documents(
        plan_burst(recipient, read_slice, [report], one_pass=True), run_time
    )
    html_bytes = octet_length("html").cast("long").alias("html_bytes")
    return documents.select(*recipient_cols, "row_count", "html", html_bytes)


def csv_attachments(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the CSV text of each slice requested as CSV, and return its records.

    The output table stores each file in parts; concatenate them in ``first_line`` order to
    reassemble it.
    """

    def render_with_header(sliced: SlicedReport) -> DataFrame:
        slices = sliced.slices().select(*SLICE_KEY)
        header = {"first_line": lit(0), "csv": lit(csv.header(sliced.fields))}
        records = render_parts(sliced, csv=csv.rendering(sliced.fields))
        return records.unionByName(slices.withColumns(header))

    parts = build_active_burst(spark, source, only_format=CSV).across_reports(
        render_with_header
    )
    written_parts = resolve_output_folder(spark, "csv", output_dir).write_documents(
        parts.select("report_type", decode_slice_id(), "first_line", "csv")
    )
    records = written_parts.select(
        "*", posexplode(csv.split_records("csv")).alias("offset", "line")
    )
    line_no = (col("first_line") + col("offset")).alias("line_no")
    return records.select("report_type", "filter_value", line_no, "line")


def excel_attachments(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a workbook for each slice requested as Excel that is within the sheet row limit."""
    burst = build_active_burst(spark, source, only_format=EXCEL_FORMAT)

    def build_sheet_metadata(sliced: SlicedReport) -> DataFrame:
        return sliced.figures().select(
            *SLICE_KEY,
            decode_slice_id(),
            workbook.sheet_name("report_type").alias("sheet_name"),
            expr(workbook.headers(sliced.fields)).alias("headers"),
            "row_count",
            col("total_collected").alias("collected_total"),
            workbook.exceeds_sheet_limit().alias("too_large"),
        )

    sheets = materialize(burst.across_reports(build_sheet_metadata))

    def render_sheet_parts(sliced: SlicedReport) -> DataFrame:
        within_limit = sliced.own(sheets).filter("NOT too_large")
        rendering = workbook.rendering(sliced.fields)
        size_stats = summarize_group_sizes(within_limit, "row_count")
        return render_parts(
            sliced, within_limit.select(SLICE_ID), size_stats, sheet=rendering
        )

    sheet_data = (
        burst.across_reports(render_sheet_parts)
        .groupBy(*SLICE_KEY)
        .agg(
            expr(concat_in_order("sheet.data", "first_line")).alias("data"),
            expr(collect_in_order("sheet.measures", "first_line")).alias("measures"),
        )
    )
    workbook_sql = (
        "if(too_large, NULL, frame.opening || coalesce(data, X'') || frame.closing)"
    )
    files = (
        sheets.join(sheet_data.hint("merge"), SLICE_KEY, "left")
        .withColumn("frame", workbook.frame("measures", "headers"))
        .select(*sheets.drop(SLICE_ID).columns, expr(workbook_sql).alias("workbook"))
        .withColumnRenamed("row_count", "data_rows")
    )
    return resolve_output_folder(spark, "workbooks", output_dir).write_documents(files)


def pdf_attachments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pages_per_chunk: int = PAGES_PER_CHUNK,
) -> DataFrame:
    """Write the full report as a PDF for each active recipient whose format is PDF.

    Returns the ``documents`` table, with one row per recipient. To reassemble a PDF, concatenate
    the ``content`` of its rows in the sibling ``chunks`` table in ``chunk_no`` order.
    """
    pdfs = render_pdf_documents(
        build_active_burst(spark, source, only_format=PDF), run_time, pages_per_chunk
    )
    output_folder = resolve_output_folder(spark, "pdf", output_dir)
    chunks = (output_folder / "chunks").write_documents(
        pdfs.chunks.withColumn("size", F.length("content"))
    )
    sizes = chunks.groupBy("document_no").agg(F.sum("size").alias("pdf_bytes"))
    metadata_cols = (
        "recipient_id",
        "report_type",
        "filter_value",
        "row_count",
        "pages",
        "document_no",
    )
    return (output_folder / "documents").write(
        pdfs.documents.join(sizes, "document_no").select(*metadata_cols, "pdf_bytes")
    )


def report_folder_export(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rows_per_file: int = 1000,
) -> DataFrame:
    """Write each subscribed portfolio report to its own folder as ordered CSV files.

    Returns per-file control totals, computed by reading the files back.
    """
    (sliced,) = build_active_burst(spark, source, [PORTFOLIO_SUMMARY]).reports
    output_folder = resolve_output_folder(spark, "export", output_dir)
    write_csv_folders(sliced, output_folder, rows_per_file)
    return (
        read_csv_folders(PORTFOLIOS, output_folder)
        .groupBy("region", "file_no")
        .agg(
            count("*").alias("row_count"),
            F.max("total_outstanding_eur").alias("max_outstanding"),
            F.min("total_outstanding_eur").alias("min_outstanding"),
            F.sum("collected_eur").alias("collected_total"),
            F.sum(F.length("client_name")).alias("name_chars"),
        )
    )


def payload_sizes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return the size in bytes of each active recipient's rendered body and attachment."""
    work_folder = resolve_output_folder(spark, "payloads", output_dir)
    packages = render_reports(build_active_burst(spark, source), run_time, work_folder)
    return packages.recipients.filter(col("error_message").isNull()).select(
        "recipient_id",
        "report_type",
        "format",
        "row_count",
        octet_length("html").cast("long").alias("html_bytes"),
        zeroifnull("attachment_bytes").alias("attachment_bytes"),
        "payload_bytes",
    )


def attachment_preflight(spark: SparkSession, source: Source) -> DataFrame:
    """Compute CSV file sizes and flag workbooks that exceed the sheet row limit before a run.

    Sizes are exact, but nothing is sorted or written.
    """
    recipients = read_active_recipients(spark, source).filter(
        col("format").isin(CSV, EXCEL_FORMAT)
    )
    burst = plan_burst(recipients, open_namespace(spark, source).read)

    def compute_csv_sizes(sliced: SlicedReport) -> DataFrame:
        slice_stats = sliced.figures(
            F.sum(csv.record_bytes(sliced.fields)).alias("records")
        )
        size = zeroifnull("records") + len(csv.header(sliced.fields).encode())
        return slice_stats.select(*SLICE_KEY, "row_count", size.alias("size"))

    csv_bytes = when(col("format") == CSV, col("size"))
    is_too_large = (col("format") == EXCEL_FORMAT) & workbook.exceeds_sheet_limit()
    outcome = when(is_too_large, "too_large").otherwise("attached")
    return lookup(
        burst.served(), burst.across_reports(compute_csv_sizes), SLICE_KEY
    ).select(
        "recipient_id",
        "report_type",
        "filter_value",
        "format",
        "row_count",
        csv_bytes.alias("csv_bytes"),
        outcome.alias("outcome"),
    )


def cell_formatting(spark: SparkSession, source: Source) -> DataFrame:
    """Return each row of the standard reports as an array of formatted cell values."""

    def format_rows(report: Report) -> DataFrame:
        rows = report.rows(read_table(spark, source, report.source))
        cells = array(*(expr(format_cell(field)) for field in rows.schema))
        return rows.select(lit(report.name).alias("report_type"), cells.alias("cells"))

    return union_all(map(format_rows, STANDARD_REPORTS))


def kpi_tiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the labeled, formatted KPI tiles of each subscribed report, in display order."""
    summaries = build_active_burst(spark, source).across_reports(
        lambda sliced: sliced.summary().select(
            "report_type", decode_slice_id(), "tiles"
        )
    )
    return _explode_with_position(summaries, "tiles")


def column_widths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the auto-fit width of each column in every requested workbook."""

    def compute_widths(sliced: SlicedReport) -> DataFrame:
        lengths = (
            workbook.text_length(field, plain_text(field)) for field in sliced.fields
        )
        max_lengths = array(*(expr(f"max({length})") for length in lengths))
        headers = workbook.headers(sliced.fields)
        columns = arrays_zip(
            expr(headers).alias("header"),
            expr(workbook.column_widths(headers, "longest")).alias("width"),
        )
        slice_stats = sliced.figures(max_lengths.alias("longest"))
        return slice_stats.select(
            "report_type", decode_slice_id(), columns.alias("columns")
        )

    burst = build_active_burst(spark, source, only_format=EXCEL_FORMAT)
    return _explode_with_position(burst.across_reports(compute_widths), "columns")


def display_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the display title, sheet name and filter label for each active recipient."""
    return read_active_recipients(spark, source).select(
        "recipient_id",
        format_label("report_type").alias("title"),
        workbook.sheet_name("report_type").alias("sheet_name"),
        format_label("filter_column").alias("filter_label"),
    )


def _explode_with_position(slices: DataFrame, array_col: str) -> DataFrame:
    exploded = slices.select("*", posexplode(array_col).alias("index", "entry"))
    position = (col("index") + 1).alias("position")
    return exploded.select("report_type", "filter_value", position, "entry.*")
