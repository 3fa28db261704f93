"""Render each recipient's email body and optional attachment.

Files are never assembled here. Each is rendered once per slice and stays split into parts, and
only its size is joined to the recipients.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, first, length, lit, octet_length, when
from pyspark.sql.types import NumericType, StructType

from slicepost.concurrency import map_concurrently
from slicepost.functions import sql
from slicepost.functions.deliveries import (
    CSV,
    EXCEL_FORMAT,
    select_by_format,
    payload_bytes,
)
from slicepost.operators.joins import plan_salting, union_all
from slicepost.operators.sizing import (
    GroupSizeStats,
    repartition_expensive_rows,
    max_rows_per_task,
)
from slicepost.rendering import csv, html, workbook
from slicepost.rendering.parts import render_parts
from slicepost.reports.bursting import SLICE_KEY, BurstPlan, SlicedReport
from slicepost.reports.definition import SLICE_ID
from slicepost.sources.storage import Folder, create_empty_df
from slicepost.sources.tables import BIGINT, BINARY, KPI_VALUES, STRING, optional

SHEET_TOO_LARGE = "Sheet too large"

# Columns that uniquely identify a file across all slices.
FILE_KEY = [*SLICE_KEY, "format"]

_NEEDS_FILE = "(needs_csv OR needs_workbook)"
_MAX_LINE_NO = 2**63 - 1

# The part with ``first_line`` 0 holds a slice's metrics. Any part may hold a chunk of each format.
_PARTS_SCHEMA = StructType(
    [
        *(optional(name, STRING) for name in (*SLICE_KEY, "content", "csv")),
        *(optional(name, BIGINT) for name in ("first_line", "recipients", "row_count")),
        *(optional(name, BIGINT) for name in ("csv_bytes", "workbook_bytes")),
        optional("kpis", KPI_VALUES),
        optional("workbook", BINARY),
    ]
)


class RenderedReports(NamedTuple):
    """The rendered reports for a set of subscriptions.

    Attributes:
        recipients: One row per subscription, with ``row_count``, the numeric ``kpis``, ``html``,
            ``attachment_bytes`` and ``payload_bytes``. Failed subscriptions have an
            ``error_message`` and no payload.
        files: The ``content`` chunks of each ``FILE_KEY``, to be read in ``chunk_no`` order.
    """

    recipients: DataFrame
    files: DataFrame


def render_reports(
    burst: BurstPlan,
    run_time: datetime,
    work_dir: Folder,
    brand: html.Brand = html.DEFAULT_BRAND,
) -> RenderedReports:
    """Render each slice once into ``work_dir`` and join the results to the subscriptions."""

    def render_report(sliced: SlicedReport) -> DataFrame:
        return render_slices(sliced, work_dir / sliced.report.name)

    parts = map_concurrently(work_dir.spark, render_report, burst.reports)
    return hand_out(burst.subscriptions, parts, run_time, brand)


def render_slices(sliced: SlicedReport, work_dir: Folder) -> DataFrame:
    """Render and write the parts of every slice of one report, in its requested formats."""
    headers_df = (work_dir / "heads").write(_build_slice_headers(sliced))
    rows_df = (work_dir / "rows").write_documents(
        _rows(sliced, headers_df.drop("report_type"))
    )
    boundaries_df = (work_dir / "frames").write(
        _build_workbook_boundary_parts(union_all([headers_df, rows_df]))
    )
    return union_all([headers_df, rows_df, boundaries_df]).select(_PARTS_SCHEMA.names)


def hand_out(
    subscriptions: DataFrame,
    rendered_parts: Sequence[DataFrame],
    run_time: datetime,
    brand: html.Brand,
) -> RenderedReports:
    """Join the rendered slices to the subscriptions that have no ``error_message``."""
    parts = union_all(
        [create_empty_df(subscriptions.sparkSession, _PARTS_SCHEMA), *rendered_parts]
    )
    slice_stats = parts.filter("first_line = 0 AND recipients > 0")
    salting = plan_salting(
        slice_stats.withColumn("payload_rows", lit(html.MAX_BODY_ROWS)), SLICE_KEY
    )
    agg_exprs = [
        f"{sql.concat_in_order('content', 'first_line')} AS content",
        *(f"sum({name}) AS {name}" for name in ("csv_bytes", "workbook_bytes")),
        *(f"first({name}, true) AS {name}" for name in ("row_count", "kpis")),
    ]
    bodies = salting.copy(parts).groupBy(*salting.unit).agg(*map(expr, agg_exprs))
    is_valid = col("error_message").isNull()
    personalized_df = _personalize(
        salting.hand_out(subscriptions.filter(is_valid), bodies), run_time, brand
    )
    unpivot_expr = f"stack(2, '{CSV}', binary(csv), '{EXCEL_FORMAT}', workbook) AS (format, content)"
    files = parts.selectExpr(*SLICE_KEY, "first_line AS chunk_no", unpivot_expr)
    return RenderedReports(
        union_all([personalized_df, subscriptions.filter(~is_valid)]), files.dropna()
    )


def _build_slice_headers(sliced: SlicedReport) -> DataFrame:
    """Build each slice's first part: its metrics, required formats and header content."""
    summary = sliced.summary()
    kpi_entries = ", ".join(
        f"{sql.literal(kpi.name)}, double({sql.quoted(kpi.name)})"
        for kpi in sliced.report.kpis
        if isinstance(summary.schema[kpi.name].dataType, NumericType)
    )
    needs_workbook = col("needs_workbook") & ~workbook.exceeds_sheet_limit()
    csv_header = when(col("needs_csv"), csv.header(sliced.fields))
    return summary.select(
        *SLICE_KEY,
        "recipients",
        "row_count",
        expr(f"CAST(map({kpi_entries}) AS map<string,double>) AS kpis"),
        "needs_csv",
        needs_workbook.alias("needs_workbook"),
        expr("0L AS first_line"),
        html.opening(sliced).alias("content"),
        csv_header.alias("csv"),
        octet_length(csv_header).alias("csv_bytes"),
        when(needs_workbook, expr(workbook.headers(sliced.fields))).alias("headers"),
    )


def _rows(sliced: SlicedReport, headers_df: DataFrame) -> DataFrame:
    """Render the parts that contain each slice's data rows."""
    max_file_rows, max_body_only_rows, total_rows = headers_df.selectExpr(
        f"coalesce(max(if({_NEEDS_FILE}, row_count, 0)), 0)",
        f"coalesce(max(if({_NEEDS_FILE}, 0, row_count)), 0)",
        "coalesce(sum(row_count), 0)",
    ).first()
    task_row_limit = max_rows_per_task(headers_df.sparkSession, total_rows)
    if max_body_only_rows > task_row_limit:
        oversized_df = headers_df.filter(
            f"row_count > {task_row_limit} AND NOT {_NEEDS_FILE}"
        )
        sliced = sliced.cut_short(oversized_df, html.MAX_BODY_ROWS)
    parts = render_parts(
        sliced,
        headers_df.select(SLICE_ID, "needs_csv", "needs_workbook"),
        GroupSizeStats(max_file_rows, total_rows),
        content=html.rendering(sliced),
        csv=csv.rendering(sliced.fields, "needs_csv"),
        sheet=workbook.rendering(sliced.fields, "needs_workbook"),
    )
    size_exprs = (
        "octet_length(csv) AS csv_bytes",
        "length(sheet.data) AS workbook_bytes",
    )
    return parts.selectExpr(
        "*", "sheet.data AS workbook", "sheet.measures", *size_exprs
    ).drop("sheet")


def _build_workbook_boundary_parts(parts: DataFrame) -> DataFrame:
    """Build the first and last part of each workbook."""
    measures = expr(sql.collect_in_order("measures", "first_line")).alias("measures")
    unpivot_expr = f"stack(2, 0L, frame.opening, {_MAX_LINE_NO}L, frame.closing)"
    return (
        repartition_expensive_rows(
            parts.filter("headers IS NOT NULL OR measures IS NOT NULL"), *SLICE_KEY
        )
        .groupBy(*SLICE_KEY)
        .agg(measures, first("headers", ignorenulls=True).alias("headers"))
        .withColumn("frame", workbook.frame("measures", "headers"))
        .selectExpr(*SLICE_KEY, f"{unpivot_expr} AS (first_line, workbook)")
        .withColumn("workbook_bytes", length("workbook"))
    )


def _personalize(
    joined_df: DataFrame, run_time: datetime, brand: html.Brand
) -> DataFrame:
    is_too_large = (col("format") == EXCEL_FORMAT) & workbook.exceeds_sheet_limit()
    return (
        joined_df.withColumns(
            {
                "error_message": when(is_too_large, SHEET_TOO_LARGE),
                "html": when(~is_too_large, html.document(run_time, brand)),
                "attachment_bytes": select_by_format(
                    col("csv_bytes"), col("workbook_bytes")
                ),
            }
        )
        .withColumn(
            "payload_bytes",
            payload_bytes(octet_length("html"), col("attachment_bytes")),
        )
        .drop("content", "csv_bytes", "workbook_bytes")
    )
