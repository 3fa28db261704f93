"""Jobs that compute report rows and KPIs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from slicepost.concurrency import map_concurrently
from slicepost.operators.joins import lookup, union_all
from slicepost.operators.ordering import with_row_number
from slicepost.plans import DEFAULT_RUN_TIME
from slicepost.plans.common import build_active_burst, read_active_recipients
from slicepost.rendering.html import (
    MAX_BODY_ROWS,
    render_html_documents,
    is_shaded,
    shown_rows,
)
from slicepost.rendering.packages import render_reports
from slicepost.reports.bursting import (
    SLICE_KEY,
    SlicedReport,
    plan_burst,
    count_slice_rows,
)
from slicepost.reports.catalog import (
    CLIENT_EXPOSURE,
    COLLECTION_REPORT,
    PORTFOLIO_SUMMARY,
    STANDARD_REPORTS,
    SUPPLIER_STATEMENT,
    get_common_column,
)
from slicepost.reports.definition import SLICE_ID, Report
from slicepost.reports.subscriptions import has_known_report_type
from slicepost.sources.namespaces import Source, open_namespace, read_table
from slicepost.sources.storage import resolve_output_folder
from slicepost.sources.tables import SUPPLIERS


def portfolio_summary(
    spark: SparkSession, source: Source, region: str | None = None
) -> DataFrame:
    """Return portfolio rows with recovery percentage, numbered by descending balance.

    Includes all regions unless ``region`` is given.
    """
    return _number_report_rows(spark, source, PORTFOLIO_SUMMARY, region)


def collection_performance(
    spark: SparkSession, source: Source, region: str | None = None
) -> DataFrame:
    """Return collection rows with closure percentage, numbered by descending month.

    Includes all regions unless ``region`` is given.
    """
    return _number_report_rows(spark, source, COLLECTION_REPORT, region)


def portfolio_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the five portfolio KPIs for each active portfolio recipient."""
    return _compute_recipient_kpis(spark, source, PORTFOLIO_SUMMARY).drop("row_count")


def collection_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the four collection KPIs and the row count for each active collection recipient."""
    return _compute_recipient_kpis(spark, source, COLLECTION_REPORT)


def report_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each active recipient's full report."""
    slice_sizes = count_slice_rows(open_namespace(spark, source).read)
    return (
        read_active_recipients(spark, source)
        .filter(has_known_report_type(STANDARD_REPORTS))
        .transform(lookup, slice_sizes, ["report_type", "filter_value"], "left")
        .select("recipient_id", "report_type", "filter_value", "row_count")
        .fillna({"row_count": 0})
    )


def report_percentages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each row's recovery or closure percentage, or null where the divisor is 0."""
    percentage_columns = {
        PORTFOLIO_SUMMARY: "recovery_pct",
        COLLECTION_REPORT: "closure_pct",
    }
    return union_all(
        report.rows(read_table(spark, source, report.source)).select(
            lit(report.name).alias("report_type"),
            "region",
            "month_date",
            get_common_column(report, "name"),
            col(column).alias("percent"),
        )
        for report, column in percentage_columns.items()
    )


def report_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fact row's position in its region's report, along with its sort value."""

    def get_row_positions(report: Report) -> DataFrame:
        return _number_report_rows(spark, source, report, None).select(
            lit(report.name).alias("report_type"),
            "region",
            "position",
            "month_date",
            get_common_column(report, "name"),
            get_common_column(report, "amount_eur"),
        )

    return union_all(map_concurrently(spark, get_row_positions, STANDARD_REPORTS))


def report_row_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Extend ``report_order`` with flags for whether each row is shown and shaded in the email."""
    return report_order(spark, source).withColumns(
        {
            "shown": col("position") <= MAX_BODY_ROWS,
            "shaded": expr(is_shaded("position")),
        }
    )


def report_top_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows shown in each subscribed report's email body, with its total row count."""

    def get_top_rows(sliced_report: SlicedReport) -> DataFrame:
        top_rows = sliced_report.top_rows(MAX_BODY_ROWS, "position")
        return top_rows.join(
            sliced_report.figures().select(*SLICE_KEY, "row_count"), SLICE_ID
        ).select(
            "report_type",
            "region",
            "position",
            expr(is_shaded("position")).alias("shaded"),
            "month_date",
            get_common_column(sliced_report.report, "name"),
            get_common_column(sliced_report.report, "amount_eur"),
            col("row_count").alias("total_rows"),
            (col("row_count") > MAX_BODY_ROWS).alias("truncated"),
        )

    return build_active_burst(spark, source).across_reports(get_top_rows)


def client_exposure_reports(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Render the client exposure report with the same renderers as the standard reports.

    Writes the email bodies and attachments, and returns each recipient's rows with the two KPIs.
    """
    output_folder = resolve_output_folder(spark, "client-exposure", output_dir)
    burst = build_active_burst(spark, source, [CLIENT_EXPOSURE])
    packages = render_reports(burst, run_time, output_folder).recipients
    (output_folder / "bodies").write_documents(
        packages.filter(has_known_report_type([CLIENT_EXPOSURE])).drop(SLICE_ID)
    )

    (sliced_report,) = burst.reports
    kpis = sliced_report.figures().select(
        SLICE_ID, "report_clients", "report_outstanding"
    )
    numbered_rows = sliced_report.in_order(kpis).number("position").rows()
    return sliced_report.per_recipient(
        numbered_rows, "recipient_id", "filter_value"
    ).select(
        "recipient_id",
        "filter_value",
        lit(CLIENT_EXPOSURE.title).alias("title"),
        "position",
        "client_name",
        "portfolios",
        "outstanding_eur",
        "collected_eur",
        "report_clients",
        "report_outstanding",
    )


def supplier_statements(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Render a statement of order lines for each supplier, using a separate source table."""
    namespace = open_namespace(spark, source)
    recipients = namespace.read(SUPPLIERS).select(
        col("s_suppkey").alias("recipient_id"),
        col("s_name").alias("recipient_name"),
        col("s_name").alias("company"),
        lit(SUPPLIER_STATEMENT.name).alias("report_type"),
        lit(SUPPLIER_STATEMENT.burst_column).alias("filter_column"),
        col("s_suppkey").cast("string").alias("filter_value"),
        lit("HTML").alias("format"),
    )
    burst = plan_burst(recipients, namespace.read, [SUPPLIER_STATEMENT])
    statements = render_html_documents(burst, run_time).select(
        "recipient_id",
        "recipient_name",
        lit(SUPPLIER_STATEMENT.title).alias("title"),
        "row_count",
        shown_rows("row_count").alias("shown_rows"),
        *(kpi.name for kpi in SUPPLIER_STATEMENT.kpis),
        "html",
    )
    return (
        resolve_output_folder(spark, "statements", output_dir)
        .write_documents(statements)
        .drop("html")
    )


def _number_report_rows(
    spark: SparkSession, source: Source, report: Report, value: str | None
) -> DataFrame:
    facts = read_table(spark, source, report.source)
    if value is not None:
        facts = facts.filter(col(report.burst_column) == value)
    report_rows = report.rows(facts)
    numbered_rows = with_row_number(
        report_rows, [report.burst_column], report.order(report_rows)
    )
    return numbered_rows.select("position", *report_rows.columns)


def _compute_recipient_kpis(
    spark: SparkSession, source: Source, report: Report
) -> DataFrame:
    (sliced_report,) = build_active_burst(spark, source, [report]).reports
    return lookup(
        sliced_report.subscriptions, sliced_report.figures(), SLICE_ID
    ).select(
        "recipient_id", "filter_value", *(kpi.name for kpi in report.kpis), "row_count"
    )
