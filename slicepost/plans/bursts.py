"""Report bursting jobs: assign rows to recipients and resolve delivery addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit

from slicepost.delivery.outbox import with_live_flag
from slicepost.functions.deliveries import (
    CSV,
    EXCEL_FORMAT,
    attachment_kind,
    truncate_error,
)
from slicepost.functions.text import normalize_text
from slicepost.operators.graphs import find_reachable_nodes
from slicepost.operators.joins import fan_out, lookup, union_all
from slicepost.operators.ordering import with_row_number
from slicepost.plans.common import build_active_burst, read_active_recipients
from slicepost.reports.bursting import SLICE_KEY, SlicedReport, count_slice_rows
from slicepost.reports.catalog import STANDARD_REPORTS, get_common_column
from slicepost.reports.definition import SLICE_ID
from slicepost.reports.subscriptions import (
    FilterMode,
    has_known_report_type,
    source_table,
    unknown_report_error,
)
from slicepost.sources.namespaces import Source, open_namespace, read_table
from slicepost.sources.storage import materialize, resolve_output_folder
from slicepost.sources.tables import LIVE_ADDRESS_ALLOWLIST, MAILING_LISTS, RECIPIENTS


def burst_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return each active recipient's rows from their report's source table, filtered by region."""

    def build_recipient_rows(sliced: SlicedReport) -> DataFrame:
        facts = sliced.rows.select(SLICE_ID, *sliced.report.source.columns)
        return sliced.per_recipient(facts, "recipient_id", "report_type")

    return build_active_burst(spark, source, one_pass=True).across_reports(
        build_recipient_rows
    )


def burst_by_column(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return each active recipient's rows, filtered on their configured filter column.

    Recipients with an invalid filter are excluded and written to ``output_dir``.
    """
    return _build_filtered_burst(spark, source, FilterMode.COLUMN, output_dir)


def burst_by_filters(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the rows that match all of each active recipient's stored filter conditions.

    Recipients with an invalid filter are excluded and written to ``output_dir``.
    """
    return _build_filtered_burst(spark, source, FilterMode.FILTERS, output_dir)


def burst_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize what a run would send to each active recipient, including empty reports."""
    burst = build_active_burst(spark, source)
    latest_month = F.max("month_date").alias("latest_month")
    slice_stats = burst.across_reports(
        lambda sliced: sliced.figures(latest_month).select(
            *SLICE_KEY, "row_count", "latest_month"
        )
    )
    subscriptions = with_live_flag(
        burst.subscriptions, read_table(spark, source, LIVE_ADDRESS_ALLOWLIST)
    )
    return lookup(subscriptions, slice_stats, SLICE_KEY, "left").select(
        "recipient_id",
        "email",
        "report_type",
        "filter_value",
        source_table(STANDARD_REPORTS).alias("source_table"),
        attachment_kind().alias("attachment"),
        "is_live",
        "row_count",
        "latest_month",
    )


def shared_slices(spark: SparkSession, source: Source) -> DataFrame:
    """Return row and recipient counts for each distinct report type and filter value."""
    key_cols = ["report_type", "filter_value"]
    slices = (
        read_active_recipients(spark, source)
        .filter(has_known_report_type(STANDARD_REPORTS))
        .groupBy(*key_cols)
        .agg(
            count("*").alias("recipients"),
            count_distinct("email").alias("addresses"),
            bool_or(col("format") == CSV).alias("needs_csv"),
            bool_or(col("format") == EXCEL_FORMAT).alias("needs_workbook"),
        )
    )
    return (
        slices.join(
            count_slice_rows(open_namespace(spark, source).read), key_cols, "left"
        )
        .fillna({"row_count": 0})
        .withColumn("burst_rows", col("row_count") * col("recipients"))
    )


def report_routing(spark: SparkSession, source: Source) -> DataFrame:
    """Return each active recipient's source table, or an error if the report type is unknown."""
    return read_active_recipients(spark, source).select(
        "recipient_id",
        "report_type",
        source_table(STANDARD_REPORTS).alias("source_table"),
        truncate_error(unknown_report_error(STANDARD_REPORTS)).alias("error_message"),
    )


def address_digest(spark: SparkSession, source: Source) -> DataFrame:
    """Group the distinct reports for each normalized email address into a numbered digest."""
    burst = build_active_burst(spark, source)
    slice_stats = burst.across_reports(
        lambda sliced: sliced.figures().select(
            *SLICE_KEY, "row_count", "total_collected"
        )
    )
    entries = materialize(
        burst.served()
        .groupBy(normalize_text("email").alias("address"), *SLICE_KEY, "filter_value")
        .agg(count("*").alias("subscriptions"))
        .transform(lookup, slice_stats, SLICE_KEY)
    )
    digest_totals = entries.groupBy("address").agg(
        count("*").alias("digest_reports"), F.sum("row_count").alias("digest_rows")
    )
    numbered_entries = with_row_number(
        entries, ["address"], ["report_type", "filter_value"]
    )
    return lookup(numbered_entries, digest_totals, "address").select(
        "address",
        "position",
        "report_type",
        "filter_value",
        "subscriptions",
        "row_count",
        "total_collected",
        "digest_reports",
        "digest_rows",
    )


def mailing_list_expansion(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each active recipient's address to mailboxes, expanding nested mailing lists."""
    members = read_table(spark, source, MAILING_LISTS).toDF("node", "other").distinct()
    lists = members.select(
        col("node").alias("other"), lit(True).alias("is_list")
    ).distinct()
    edges = materialize(lookup(members, lists, "other", "left"))
    origins = materialize(
        read_active_recipients(spark, source)
        .select("recipient_id", col("email").alias("other"))
        .distinct()
        .transform(lookup, lists, "other", "left")
        .withColumnRenamed("other", "origin")
    )
    is_list = col("is_list").isNotNull()

    # Resolve each list once regardless of recipient count, traversing only list-to-list edges.
    reachable_lists = find_reachable_nodes(
        origins.filter(is_list).select("origin").distinct(),
        edges.filter(is_list).select("node", "other"),
    )
    mailboxes = (
        fan_out(edges.filter(~is_list), reachable_lists, ["node"])
        .groupBy("origin", col("other").alias("mailbox"))
        .agg((F.min("hops") + 1).alias("hops"))
    )
    forwarded = fan_out(mailboxes, origins.filter(is_list), ["origin"])
    direct = origins.filter(~is_list).withColumns(
        {"mailbox": col("origin"), "hops": lit(0)}
    )
    resolved = union_all([direct, forwarded])
    return resolved.groupBy("recipient_id", "mailbox").agg(F.min("hops").alias("hops"))


def _build_filtered_burst(
    spark: SparkSession, source: Source, mode: FilterMode, output_dir: str | None
) -> DataFrame:
    burst = build_active_burst(spark, source, mode=mode, one_pass=True)
    rejected = burst.refused().select(
        *RECIPIENTS.columns, col("error_message").alias("reason")
    )
    resolve_output_folder(spark, "unusable-filters", output_dir).write(rejected)

    def build_recipient_rows(sliced: SlicedReport) -> DataFrame:
        common_cols = [
            get_common_column(sliced.report, name)
            for name in ("name", "cases", "collected_eur")
        ]
        facts = sliced.rows.select(SLICE_ID, "region", "month_date", *common_cols)
        return sliced.per_recipient(facts, "recipient_id", "report_type")

    return burst.across_reports(build_recipient_rows)
