"""Compliance jobs that audit which data was delivered to which recipients."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    sha2,
    substring,
    when,
    zeroifnull,
)

from slicepost.functions.deliveries import SUCCESS, has_status
from slicepost.functions.text import normalize_text, concat_text
from slicepost.operators.disclosures import summarise_disclosures
from slicepost.operators.graphs import connected_components
from slicepost.operators.joins import fan_out, lookup, union_all
from slicepost.operators.ordering import with_row_number
from slicepost.operators.recipient_edits import DELETE, has_action
from slicepost.plans.common import read_active_recipients
from slicepost.reports.bursting import SLICE_KEY, SlicedReport, Slicer, count_slice_rows
from slicepost.reports.catalog import PORTFOLIO_SUMMARY, STANDARD_REPORTS
from slicepost.reports.definition import SLICE_ID
from slicepost.reports.subscriptions import FilterMode, has_known_report_type
from slicepost.sources.namespaces import Source, open_namespace, read_table
from slicepost.sources.storage import materialize
from slicepost.sources.tables import AUDIT_LOG, PORTFOLIOS, RECIPIENTS, REQUESTS


def filter_leak_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the rows a standard run sends each recipient with those their filters allow."""
    read = open_namespace(spark, source).read
    slicer = Slicer.of(
        read_active_recipients(spark, source),
        STANDARD_REPORTS,
        FilterMode.FILTERS,
        True,
    )
    stored_filter_slicer = replace(
        slicer, subscriptions=slicer.subscriptions.filter("from_stored_list")
    )
    burst = stored_filter_slicer.burst(read, STANDARD_REPORTS)
    slice_sizes = count_slice_rows(read)

    def count_allowed_by_region(sliced: SlicedReport) -> DataFrame:
        region = col(sliced.report.burst_column).alias("filter_value")
        counts = sliced.rows.groupBy(SLICE_ID, region).agg(count("*").alias("both"))
        return counts.withColumn("report_type", lit(sliced.report.name))

    region_counts = materialize(burst.across_reports(count_allowed_by_region))
    allowed_totals = region_counts.groupBy(*SLICE_KEY).agg(
        F.sum("both").alias("allowed")
    )
    sent, allowed, overlap = (
        zeroifnull(name) for name in ("row_count", "allowed", "both")
    )
    return (
        burst.served()
        .transform(lookup, allowed_totals, SLICE_KEY, "left")
        .transform(lookup, region_counts, [*SLICE_KEY, "filter_value"], "left")
        .transform(lookup, slice_sizes, ["report_type", "filter_value"], "left")
        .select(
            "recipient_id",
            "report_type",
            sent.alias("sent_rows"),
            allowed.alias("allowed_rows"),
            (sent - overlap).alias("leaked_rows"),
            (allowed - overlap).alias("withheld_rows"),
        )
    )


def deliveries_after_delete(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize successful deliveries before and after each recipient's first delete request."""
    delete_requests = (
        read_table(spark, source, REQUESTS)
        .filter(has_action(DELETE) & col("recipient_id").isNotNull())
        .groupBy("recipient_id")
        .agg(F.min("requested_at").alias("delete_requested_at"))
    )
    sent_at = col("delivered_at")
    is_after_delete = sent_at > col("delete_requested_at")
    deliveries = read_table(spark, source, AUDIT_LOG).filter(has_status(SUCCESS))
    delivery_stats = (
        fan_out(
            deliveries.select("recipient_id", "delivery_id", sent_at),
            delete_requests,
            ["recipient_id"],
        )
        .distinct()
        .groupBy("recipient_id")
        .agg(
            F.max(when(~is_after_delete, sent_at)).alias("last_sent_before"),
            count_if(is_after_delete).alias("sends_after"),
            F.min(when(is_after_delete, sent_at)).alias("first_sent_after"),
            F.max(when(is_after_delete, sent_at)).alias("last_sent_after"),
        )
    )
    return delete_requests.join(delivery_stats, "recipient_id", "left").fillna(
        {"sends_after": 0}
    )


def client_disclosures(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize how many addresses and recipients were sent each client's data, and when."""
    audit_log = read_table(spark, source, AUDIT_LOG)
    deliveries = audit_log.filter(
        has_status(SUCCESS) & has_known_report_type([PORTFOLIO_SUMMARY])
    )
    return summarise_disclosures(read_table(spark, source, PORTFOLIOS), deliveries)


def audit_review_sample(
    spark: SparkSession, source: Source, one_in: int = 100, seed: str = "review:"
) -> DataFrame:
    """Return a deterministic sample of deliveries, stratified by status.

    Each stratum contributes the deliveries with the smallest hashes. A histogram of the first hash
    byte locates each cutoff, so little more than the sample itself needs to be sorted.
    """
    delivery_hash = sha2(concat_text(seed, col("delivery_id")), 256)
    deliveries = materialize(
        read_table(spark, source, AUDIT_LOG)
        .groupBy("status", "delivery_id")
        .agg(F.min("delivered_at").alias("delivered_at"))
        .withColumn("bin", substring(delivery_hash, 1, 2))
    )
    status_window = Window.partitionBy("status")
    sample_size = ceil(col("stratum_size") / one_in)
    candidate_bins = (
        deliveries.groupBy("status", "bin")
        .count()
        .withColumn("stratum_size", F.sum("count").over(status_window))
        .withColumn(
            "earlier", F.sum("count").over(status_window.orderBy("bin")) - col("count")
        )
        .filter(col("earlier") < sample_size)
    )
    candidates = materialize(
        deliveries.join(candidate_bins, ["status", "bin"]).withColumn(
            "draw", delivery_hash
        )
    )
    return (
        with_row_number(candidates, ["status"], ["draw", "delivery_id"], "draw_no")
        .filter(col("draw_no") <= sample_size)
        .select("status", "draw_no", "delivery_id", "delivered_at", "stratum_size")
    )


def recipient_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group recipient IDs that have ever shared an email address, directly or transitively."""
    address = nullif(normalize_text("email"), lit("")).alias("address")
    raw_emails = union_all(
        read_table(spark, source, table).select("recipient_id", "email")
        for table in (RECIPIENTS, AUDIT_LOG)
    ).distinct()
    recipient_addresses = materialize(
        raw_emails.select("recipient_id", address).distinct()
    )
    # Link each ID to the smallest ID for its address. This star graph avoids all-pairs edges.
    min_ids = recipient_addresses.groupBy("address").agg(
        F.min("recipient_id").alias("other")
    )
    edges = materialize(
        lookup(recipient_addresses, min_ids, "address", "left").select(
            col("recipient_id").alias("node"), "other"
        )
    )
    members = materialize(
        edges.groupBy("node")
        .agg(count_if(col("node") == col("other")).alias("owned"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_recipients"),
        F.sum("owned").alias("group_addresses"),
    )
    return lookup(members, groups, "component").select(
        col("node").alias("recipient_id"),
        "group_id",
        "group_recipients",
        "group_addresses",
    )
