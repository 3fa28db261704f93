"""Column expressions for delivery statuses, formats, IDs, names and sizes."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    date_format,
    lit,
    nullif,
    regexp_replace,
    substring,
    translate,
    trim,
    when,
)

from slicepost.functions.text import concat_text, format_label, coalesce_dash
from slicepost.functions.times import iso_text, utc_date

# Delivery statuses written to the audit log.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
DRY_RUN = "DRY_RUN"

# Report formats a recipient can request. Values must match exactly.
PDF = "PDF"
CSV = "CSV"
EXCEL_FORMAT = "Excel"

# MIME types for the formats that have an attachment.
CSV_MIME_TYPE = "application/octet-stream"
XLSX_MIME_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"

MAX_ERROR_LENGTH = 500


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def is_delivered() -> Column:
    """Return whether the attempt produced its report. Dry runs count as delivered."""
    return has_status(SUCCESS, DRY_RUN)


def status_counts() -> list[Column]:
    """Return the ``success``, ``failed`` and ``dry_run`` count aggregates."""
    return [
        count_if(has_status(status)).alias(status.lower())
        for status in (SUCCESS, FAILED, DRY_RUN)
    ]


def select_by_format(csv_value: Column | str, excel_value: Column | str) -> Column:
    """Select a value by ``format``. Returns null for formats with no attachment, including PDF."""
    return when(col("format") == CSV, csv_value).when(
        col("format") == EXCEL_FORMAT, excel_value
    )


def attachment_kind() -> Column:
    return select_by_format("csv", "xlsx").otherwise("none")


def attachment_type() -> Column:
    return select_by_format(CSV_MIME_TYPE, XLSX_MIME_TYPE)


def attachment_name(run_time: Column) -> Column:
    """``portfolio_summary_North_20250401.csv``, or null for a format without an attachment."""
    date_str = date_format(utc_date(run_time), "yyyyMMdd")
    stem = concat_ws("_", "report_type", coalesce_dash("filter_value"), date_str)
    return concat_text(stem, select_by_format(".csv", ".xlsx"))


def subject_line(run_time: Column) -> Column:
    """``Portfolio Summary — North — April 2025``."""
    month = date_format(utc_date(run_time), "MMMM yyyy")
    return concat_ws(
        " — ", format_label("report_type"), coalesce_dash("filter_value"), month
    )


def delivery_id(run_time: Column) -> Column:
    """Build an ID like ``DEL-20250401070000-17``, shared by config rows with one recipient ID."""
    timestamp_str = translate(iso_text(run_time), "-T:", "")
    return concat_ws("-", lit("DEL"), timestamp_str, col("recipient_id").cast("string"))


def payload_bytes(*sizes: Column) -> Column:
    """Sum the sizes of a message's parts, treating nulls as 0."""
    return reduce(add, (coalesce(size.cast("long"), lit(0)) for size in sizes))


def truncate_error(message: Column | str) -> Column:
    """Truncate an error message to the audit log's length limit."""
    return substring(message, 1, MAX_ERROR_LENGTH)


def normalize_error(message: Column | str) -> Column:
    """Mask email addresses and numbers in an error message so similar failures group together."""
    collapsed = trim(regexp_replace(message, r"[ \t\r\n]+", " "))
    without_addresses = regexp_replace(
        collapsed, r"(?<![^ ])[^ @]*+@[^ ]*", "<address>"
    )
    masked = regexp_replace(without_addresses, "[0-9]+", "#")
    return coalesce(nullif(masked, lit("")), lit("(none)"))
