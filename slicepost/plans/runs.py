"""Sandboxed distribution runs that need no network access and write to a separate audit table.

These jobs simulate a run against real tables. The scheduled entry point is ``run_distribution``.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when, zeroifnull

from slicepost.concurrency import map_concurrently
from slicepost.delivery.audit_log import read_log_with_overflow
from slicepost.delivery.inspection import BODY, extract_table_rows
from slicepost.delivery.outbox import READY, with_live_flag
from slicepost.delivery.run import (
    DistributionRun,
    run_summary_aggregates,
    run_distribution,
)
from slicepost.delivery.senders import make_noop_sender, make_rejecting_sender
from slicepost.functions import deliveries
from slicepost.functions.deliveries import (
    CSV,
    DRY_RUN,
    EXCEL_FORMAT,
    FAILED,
    SUCCESS,
    has_status,
)
from slicepost.functions.times import start_of_day, utc_date, truncate_to_seconds
from slicepost.operators.joins import lookup, null_safe_join
from slicepost.plans import DEFAULT_RUN_TIME
from slicepost.plans.common import read_active_recipients
from slicepost.plans.loading import LOADED_TABLES, portfolio_feed_load
from slicepost.plans.recipients import apply_recipient_requests
from slicepost.rendering.mime import sanitize_file_name
from slicepost.rendering.workbook import exceeds_sheet_limit
from slicepost.reports.bursting import count_slice_rows
from slicepost.reports.catalog import COMMON_COLUMN_MAPPING, STANDARD_REPORTS
from slicepost.reports.drills import FAULTY_REPORTS
from slicepost.reports.subscriptions import FilterMode, has_known_report_type
from slicepost.sources.namespaces import (
    FolderNamespace,
    Source,
    open_namespace,
    read_table,
)
from slicepost.sources.storage import materialize, resolve_output_folder
from slicepost.sources.tables import (
    AUDIT_LOG,
    LIVE_ADDRESS_ALLOWLIST,
    MAIL_REJECTIONS,
    WIDE_AUDIT_LOG,
    Table,
)


def distribution_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Execute a dry run: render and log each active recipient's report without sending it."""
    return (
        _build_sandbox_run(spark, source, output_dir, run_time)
        .execute()
        .select(AUDIT_LOG.columns)
    )


def distribution_run_by_filters(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    filter_mode: FilterMode = FilterMode.FILTERS,
) -> DataFrame:
    """Execute a dry run with stored filters applied. An invalid filter fails only its recipient."""
    run = _build_sandbox_run(
        spark, source, output_dir, run_time, filter_mode=filter_mode
    )
    return run.execute().select(
        "recipient_id",
        "report_type",
        "format",
        "status",
        "row_count",
        col("kpis")["total_collected"].alias("total_collected"),
        "error_message",
    )


def distribution_run_by_column(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Execute a dry run that filters on each recipient's configured column and value."""
    return distribution_run_by_filters(
        spark, source, output_dir, run_time, FilterMode.COLUMN
    )


def distribution_run_live(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Execute a live run with a stub sender that simulates the mail service's rejections."""
    return _execute_live_run(spark, source, output_dir, run_time).select(
        "delivery_id",
        "recipient_id",
        "email",
        "report_type",
        "region_filter",
        "format",
        "row_count",
        "status",
        "send_error",
        "file_size_bytes",
        "execution_duration_ms",
    )


def distribution_run_restart(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Simulate recovery: stop a live run after its CSV messages, resume it, then rerun it.

    Returns the audit table with the attempt that sent each message and its send count.
    """
    run = _build_sandbox_run(spark, source, output_dir, run_time, dry_run=False)
    run.send(make_noop_sender(), only=col("format") == CSV)
    # The run object holds only its arguments, so each call resumes from the persisted state.
    run.execute(make_noop_sender())
    results = run.execute(make_noop_sender())

    # Audit rows have no message number, but rows that share these keys have the same outcome.
    join_keys = ["recipient_id", "email", "report_type", "region_filter", "format"]
    times_sent = count_if(col("send_status") == SUCCESS).cast("int").alias("times_sent")
    metric_columns = ["row_count", "sent_in_attempt", "times_sent"]
    send_stats = (
        results.groupBy("message_no", *join_keys, "row_count")
        .agg(F.min("attempt").alias("sent_in_attempt"), times_sent)
        .groupBy(*join_keys)
        .agg(*(F.max(name).alias(name) for name in metric_columns))
    )
    return null_safe_join(
        run.audit.read(AUDIT_LOG).drop("row_count"), send_stats, join_keys
    ).select(
        "delivery_id",
        "recipient_id",
        "email",
        "format",
        "row_count",
        "status",
        "sent_in_attempt",
        "times_sent",
    )


def distribution_catch_up(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Execute a dry run for active recipients with no delivered report on the last logged day.

    Their audit rows are appended to a copy of the audit log.
    """
    audit_log = read_table(spark, source, AUDIT_LOG)
    last_day_start = audit_log.agg(
        start_of_day(utc_date(F.max("delivered_at")))
    ).scalar()
    last_day_counts = (
        audit_log.filter(col("delivered_at") >= last_day_start)
        .groupBy("recipient_id")
        .agg(*run_summary_aggregates())
    )
    pending = materialize(
        read_active_recipients(spark, source)
        .transform(lookup, last_day_counts, "recipient_id", "left")
        .filter(zeroifnull("delivered") == 0)
        .withColumn("reason", when(col("failed") > 0, "failed").otherwise("missed"))
    )
    run = _with_copied_audit_log(
        _build_sandbox_run(spark, source, output_dir, run_time, recipients=pending)
    )
    reasons = pending.select("recipient_id", "reason").distinct()
    return lookup(run.execute(), reasons, "recipient_id").select(
        "delivery_id",
        "recipient_id",
        "email",
        "report_type",
        "reason",
        "row_count",
        "status",
    )


def daily_cycle(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the feed, apply recipient requests and execute a dry run, all on a copy of the tables.

    The three steps share only the namespace, and each is idempotent.
    """
    sandbox = FolderNamespace(
        spark, resolve_output_folder(spark, "day", output_dir).path
    )

    def copy_if_missing(table: Table) -> None:
        if not sandbox.stored_schema(table):
            sandbox.append(table, read_table(spark, source, table))

    map_concurrently(spark, copy_if_missing, LOADED_TABLES)
    update_jobs = portfolio_feed_load, apply_recipient_requests
    map_concurrently(spark, lambda job: job(spark, sandbox, inbox=source), update_jobs)
    run_distribution(sandbox, run_time, state_dir=f"{sandbox.path}/_runs")
    audit_rows = read_log_with_overflow(sandbox).filter(
        col("delivered_at") == truncate_to_seconds(lit(run_time))
    )
    return audit_rows.select(
        "recipient_id",
        "recipient_name",
        "email",
        "report_type",
        "region_filter",
        "format",
        "row_count",
        "status",
    )


def report_failure_isolation(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Execute a dry run with two extra reports that raise, which must not fail other recipients."""
    reports = [*STANDARD_REPORTS, *FAULTY_REPORTS]
    run = _build_sandbox_run(spark, source, output_dir, run_time, reports=reports)
    run.execute()
    return read_log_with_overflow(run.audit).select(
        "recipient_id",
        "report_type",
        "region_filter",
        "format",
        "status",
        "row_count",
        "file_size_bytes",
        "error_message",
    )


def mail_content_audit(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Store a live run's messages unsent, then parse each one and summarize its actual contents."""
    run = _build_allowlisted_run(spark, source, output_dir, run_time)
    source_columns = {
        name: [mapping[name] for mapping in COMMON_COLUMN_MAPPING.values()]
        for name in ("name", "collected_eur")
    }
    body_filter, attachment_filter = (
        f"FILTER (WHERE part {op} '{BODY}' AND is_data)" for op in ("=", "!=")
    )
    agg_exprs = [
        f"coalesce(max(nullif(part, '{BODY}')), 'none') AS attachment",
        f"int(coalesce(sum(lines) {body_filter}, 0)) AS body_rows",
        f"coalesce(sum(lines) {attachment_filter}, 0) AS attached_rows",
        f"max(region) {attachment_filter} AS attached_region",
        f"sum(collected) {attachment_filter} AS attached_collected",
        f"sum(letters) {attachment_filter} AS name_chars",
    ]
    amount = f"if(part = '{BODY}', NULL, try_cast(collected_eur AS DOUBLE))"
    # max() on a string column forces a sort-based aggregation, so pre-aggregate the rows first.
    part_totals = (
        extract_table_rows(run.messages(), {"region": ["region"], **source_columns})
        .groupBy("message_no", "part", "region", expr("line_no > 0 AS is_data"))
        .agg(
            expr("count(*) AS lines"),
            expr(f"sum({amount}) AS collected"),
            expr("sum(length(name)) AS letters"),
        )
    )
    message_stats = part_totals.groupBy("message_no").agg(*map(expr, agg_exprs))
    recipients = run.outbox().select(
        "message_no", "recipient_id", "email", "report_type"
    )
    return recipients.join(message_stats, "message_no").drop("message_no")


def run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the summary counts of a live run without rendering any reports."""
    tables = open_namespace(spark, source)
    oversized = count_slice_rows(tables.read).filter(exceeds_sheet_limit())
    rejected = (
        tables.read(MAIL_REJECTIONS)
        .select("email", lit(True).alias("refused"))
        .distinct()
    )
    is_failed = (
        ~has_known_report_type(STANDARD_REPORTS)
        | ((col("format") == EXCEL_FORMAT) & exceeds_sheet_limit())
        | (col("is_live") & col("refused"))
    )
    status = when(is_failed, FAILED).when(col("is_live"), SUCCESS).otherwise(DRY_RUN)
    return (
        with_live_flag(
            read_active_recipients(spark, source), tables.read(LIVE_ADDRESS_ALLOWLIST)
        )
        .transform(lookup, rejected, "email", "left")
        .transform(lookup, oversized, ["report_type", "filter_value"], "left")
        .withColumn("status", status)
        .agg(*run_summary_aggregates())
    )


def outbox(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write each allowlisted recipient's message to an outbox without sending it."""
    run = _build_allowlisted_run(spark, source, output_dir, run_time)
    messages = run.outbox().filter(has_status(READY))
    return messages.select(
        "delivery_id",
        "recipient_id",
        "mail_from",
        col("email").alias("mail_to"),
        "subject",
        "attachment_name",
        "attachment_type",
        "row_count",
        "message_bytes",
    )


def dispatch_outcomes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return the send result and duration for each message dispatched in a live run."""
    dispatched = _execute_live_run(spark, source, output_dir, run_time).dropna(
        subset="send_status"
    )
    return dispatched.select(
        "delivery_id", "email", "status", "send_error", "duration_ms"
    )


def failed_deliveries(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return the failed deliveries of a live run, with the step at which each failed."""
    failures = _execute_live_run(spark, source, output_dir, run_time).filter(
        has_status(FAILED)
    )
    failed_step = (
        when(col("send_status").isNull(), "render")
        .otherwise("send")
        .alias("failed_step")
    )
    audit_columns = ["row_count", "file_size_bytes", "error_message"]
    return failures.select(
        "recipient_id", "email", "report_type", failed_step, *audit_columns
    )


def audit_records(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return the contents of a new audit table after one dry run."""
    run = _build_sandbox_run(spark, source, output_dir, run_time)
    run.execute()
    return read_log_with_overflow(run.audit)


def audit_append(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append a dry run to a copy of the audit log, and count its rows by date and status."""
    run = _with_copied_audit_log(
        _build_sandbox_run(spark, source, output_dir, run_time)
    )
    run.execute()
    delivery_date = utc_date("delivered_at").alias("delivery_date")
    return (
        run.audit.read(AUDIT_LOG)
        .groupBy(delivery_date, "status")
        .agg(count("*").alias("audit_rows"))
    )


def delivery_gate(
    spark: SparkSession, source: Source, dry_run: bool = False
) -> DataFrame:
    """Return whether live sending is enabled for each active recipient."""
    allowlist = None if dry_run else read_table(spark, source, LIVE_ADDRESS_ALLOWLIST)
    recipients = with_live_flag(read_active_recipients(spark, source), allowlist)
    return recipients.select("recipient_id", "email", "is_live")


def format_routing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the attachment type that each active recipient gets in addition to the HTML body."""
    return read_active_recipients(spark, source).select(
        "recipient_id",
        "format",
        deliveries.attachment_kind().alias("attachment"),
        deliveries.attachment_type().alias("attachment_type"),
    )


def subject_lines(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the email subject for each active recipient."""
    subject = deliveries.subject_line(lit(run_time))
    return read_active_recipients(spark, source).select(
        "recipient_id", subject.alias("subject")
    )


def attachment_names(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each active recipient's attachment name and the sanitized name used in the email."""
    name = deliveries.attachment_name(lit(run_time))
    attachments = read_active_recipients(spark, source).select(
        "recipient_id", name.alias("attachment_name")
    )
    return attachments.withColumn(
        "file_name", expr(sanitize_file_name("attachment_name"))
    )


def delivery_ids(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the delivery ID that a run logs for each active recipient."""
    delivery_id = deliveries.delivery_id(lit(run_time))
    return read_active_recipients(spark, source).select(
        "recipient_id", delivery_id.alias("delivery_id")
    )


def error_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each known rejection error as it would be logged, and whether it was truncated."""
    error_message = deliveries.truncate_error("error_text")
    return read_table(spark, source, MAIL_REJECTIONS).select(
        "email",
        error_message.alias("error_message"),
        (error_message != col("error_text")).alias("was_cut"),
    )


def _build_sandbox_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    run_time: datetime,
    **options,
) -> DistributionRun:
    output_path = resolve_output_folder(spark, "run", output_dir).path
    run = DistributionRun(
        open_namespace(spark, source), run_time, output_path, **options
    )
    return replace(run, audit=FolderNamespace(spark, output_path))


def _build_allowlisted_run(
    spark: SparkSession, source: Source, output_dir: str | None, run_time: datetime
) -> DistributionRun:
    allowlist = (
        read_table(spark, source, LIVE_ADDRESS_ALLOWLIST).select("email").distinct()
    )
    recipients = lookup(
        read_active_recipients(spark, source), allowlist, "email", "semi"
    )
    return _build_sandbox_run(
        spark, source, output_dir, run_time, dry_run=False, recipients=recipients
    )


def _execute_live_run(
    spark: SparkSession, source: Source, output_dir: str | None, run_time: datetime
) -> DataFrame:
    sender = make_rejecting_sender(read_table(spark, source, MAIL_REJECTIONS))
    return _build_sandbox_run(
        spark, source, output_dir, run_time, dry_run=False
    ).execute(sender)


def _with_copied_audit_log(run: DistributionRun) -> DistributionRun:
    run.audit.create(WIDE_AUDIT_LOG)
    if run.audit.read(AUDIT_LOG).isEmpty():
        run.audit.append(WIDE_AUDIT_LOG, run.tables.read(AUDIT_LOG))
    return run
