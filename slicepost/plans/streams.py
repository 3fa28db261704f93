"""Entry points that incrementally update the output tables of the streaming jobs.

Each function processes all available data in its source table, stops, and returns the job's output
table. When called again with the same ``output_dir``, it resumes from the checkpoint and processes
only newly appended files.
"""

from pyspark.sql import DataFrame, SparkSession

from slicepost.reports.catalog import COLLECTION_REPORT, PORTFOLIO_SUMMARY
from slicepost.sources.namespaces import Source, read_table
from slicepost.sources.storage import resolve_output_folder
from slicepost.sources.tables import RECIPIENTS
from slicepost.streaming.audit import (
    AuditIngest,
    AuditStats,
    FailureRecovery,
    RecipientStatus,
)
from slicepost.streaming.facts import LiveBurst, RunningKpis
from slicepost.streaming.recipients import RequestMerge


def stream_audit_ingest(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming audit rows into a deduplicated audit table."""
    return AuditIngest(
        resolve_output_folder(spark, "audit-ingest", output_dir)
    ).catch_up(source)


def stream_audit_stats(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count deliveries per five-minute window, with an alert flag for high failure rates."""
    return AuditStats(resolve_output_folder(spark, "audit-stats", output_dir)).catch_up(
        source
    )


def stream_recipient_status(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Track each recipient's last attempt, last success and failure count since that success."""
    return RecipientStatus(
        resolve_output_folder(spark, "recipient-status", output_dir)
    ).catch_up(source)


def stream_failure_recovery(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Match each failed delivery to the recipient's next success within four days, if any."""
    return FailureRecovery(
        resolve_output_folder(spark, "recovery", output_dir)
    ).catch_up(source)


def stream_recipient_requests(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply incoming update, toggle and delete requests to the existing recipients."""
    folder = resolve_output_folder(spark, "request-merge", output_dir)
    return RequestMerge(folder, read_table(spark, source, RECIPIENTS)).catch_up(source)


def stream_portfolio_kpis(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update the portfolio KPIs for each region as fact rows arrive."""
    folder = resolve_output_folder(spark, "running-kpis", output_dir)
    return RunningKpis(folder, PORTFOLIO_SUMMARY).catch_up(source)


def stream_burst(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Route each collection result to its subscribers as it arrives."""
    folder = resolve_output_folder(spark, "live-burst", output_dir)
    recipients = read_table(spark, source, RECIPIENTS)
    return LiveBurst(folder, COLLECTION_REPORT, recipients).catch_up(source)
