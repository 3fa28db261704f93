"""Jobs for querying the audit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, lit, struct, when

from slicepost.functions.deliveries import DRY_RUN, FAILED, SUCCESS, has_status
from slicepost.functions.times import iso_text, format_long_date, truncate_to_seconds
from slicepost.operators.bands import Descending
from slicepost.operators.joins import null_safe_join, union_all
from slicepost.operators.ordering import page
from slicepost.operators.sizing import fits_broadcast
from slicepost.plans.recipients import recipient_stats
from slicepost.sources.namespaces import Source, read_table
from slicepost.sources.tables import AUDIT_LOG, RECIPIENTS

_WHO_AND_WHAT = ["recipient_name", "email", "report_type", "region_filter", "format"]


def overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row for the admin dashboard: recipient stats, delivery stats and last delivery."""
    delivery_stats = _compute_audit_stats(spark, source).select(struct("*")).scalar()
    recipient_stats_df = recipient_stats(spark, source)
    return recipient_stats_df.withColumn("log", delivery_stats).select(
        *recipient_stats_df.columns, "log.*"
    )


def audit_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of counts by status. All but the total are null for an empty log."""
    return _compute_audit_stats(spark, source).drop("last_delivery")


def last_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest delivery timestamp as a UTC string, or null for an empty log."""
    return _compute_audit_stats(spark, source).select("last_delivery")


def audit_by_status(
    spark: SparkSession, source: Source, status: str | None = FAILED
) -> DataFrame:
    """Return the audit rows with the given ``status``, or all rows if it is None or empty."""
    audit_df = read_table(spark, source, AUDIT_LOG)
    return audit_df.filter(has_status(status)) if status else audit_df


def audit_total(
    spark: SparkSession, source: Source, status: str | None = FAILED
) -> DataFrame:
    """Return the row count of ``audit_by_status``."""
    return audit_by_status(spark, source, status).agg(count("*").alias("total"))


def audit_page(
    spark: SparkSession,
    source: Source,
    status: str | None = None,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """Return one page of ``audit_by_status``, newest first, with the ``total`` count across pages.

    The sort order is deterministic, so consecutive pages never overlap or skip a row.
    """
    display_cols = [
        "delivery_id",
        *_WHO_AND_WHAT,
        "row_count",
        "status",
        "execution_duration_ms",
    ]
    audit_df = audit_by_status(spark, source, status).select(
        *display_cols, "delivered_at"
    )
    return page(
        audit_df, [Descending("delivered_at"), *display_cols], limit, offset
    ).select(
        "position",
        *display_cols,
        iso_text("delivered_at").alias("delivered_at"),
        audit_total(spark, source, status).scalar().alias("total"),
    )


def audit_pages(spark: SparkSession, source: Source, **pages: dict) -> DataFrame:
    """Return the union of several named pages, each given as keyword arguments for ``audit_page``.

    Defaults to the first page of ``all`` rows and the second page of ``failed`` rows.
    """
    pages = pages or {"all": {}, "failed": {"status": FAILED, "offset": 100}}
    return union_all(
        audit_page(spark, source, **page_kwargs).select(lit(name).alias("page"), "*")
        for name, page_kwargs in pages.items()
    )


def recent_deliveries(
    spark: SparkSession, source: Source, limit: int = 20
) -> DataFrame:
    """Return the latest audit rows, for checking the outcome of a run."""
    display_cols = [
        *_WHO_AND_WHAT,
        "row_count",
        "file_size_bytes",
        "status",
        "execution_duration_ms",
    ]
    audit_df = read_table(spark, source, AUDIT_LOG).select(
        "delivered_at", "delivery_id", *display_cols
    )
    latest_df = page(
        audit_df, [Descending("delivered_at"), "delivery_id", *display_cols], limit
    )
    return latest_df.select(col("position").cast("int"), "delivered_at", *display_cols)


def delivery_history(
    spark: SparkSession,
    source: Source,
    recipient_id: int | None = None,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Return each delivery's recipient, report, time and filter, with the recipient's current state."""
    audit_df = read_table(spark, source, AUDIT_LOG)
    if recipient_id is not None:
        audit_df = audit_df.filter(col("recipient_id") == recipient_id)
    if since is not None:
        audit_df = audit_df.filter(col("delivered_at") >= since)
    if before is not None:
        audit_df = audit_df.filter(col("delivered_at") < before)

    deliveries_df = audit_df.select(
        "delivery_id", "recipient_id", *_WHO_AND_WHAT, "status", "delivered_at"
    )
    config_df = read_table(spark, source, RECIPIENTS).select(
        "recipient_id", "email", col("filter_value").alias("region_filter"), "is_active"
    )
    if fits_broadcast(config_df):
        return _with_current_state(deliveries_df, broadcast(config_df))
    # Run the lookups on the distinct join keys, so that the full log is shuffled only once.
    join_keys = ["recipient_id", "email", "region_filter"]
    current_state_df = _with_current_state(
        audit_df.select(*join_keys).distinct(), config_df
    )
    return null_safe_join(deliveries_df, current_state_df, join_keys)


def timestamp_formats(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivery's timestamp formatted for the log, audit pages and report headings."""
    return read_table(spark, source, AUDIT_LOG).select(
        "delivery_id",
        truncate_to_seconds("delivered_at").alias("logged_at"),
        iso_text("delivered_at").alias("iso_text"),
        format_long_date("delivered_at").alias("heading_text"),
    )


def _with_current_state(audit_df: DataFrame, config_df: DataFrame) -> DataFrame:
    state = (
        when(bool_or("is_active"), "active")
        .otherwise("inactive")
        .alias("recipient_state")
    )
    states_df = config_df.groupBy("recipient_id").agg(state)
    audit_df = null_safe_join(audit_df, states_df, ["recipient_id"], "left")
    for flag, column in {
        "same_address": "email",
        "same_filter": "region_filter",
    }.items():
        current_df = config_df.select(
            "recipient_id", column, lit(True).alias(flag)
        ).distinct()
        audit_df = null_safe_join(
            audit_df, current_df, ["recipient_id", column], "left"
        )
    defaults = {
        "recipient_state": "deleted",
        "same_address": False,
        "same_filter": False,
    }
    return audit_df.fillna(defaults)


def _compute_audit_stats(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, AUDIT_LOG).agg(
        count("*").alias("total_deliveries"),
        *(
            F.sum(has_status(status).cast("int")).alias(status.lower())
            for status in (SUCCESS, FAILED, DRY_RUN)
        ),
        iso_text(F.max("delivered_at")).alias("last_delivery"),
    )
