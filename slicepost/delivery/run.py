"""The distribution run: render, write the outbox, send, and append to the audit log.

Each step commits its output to the run's state folder and skips any work already completed there.
A run interrupted at any point can be resumed by rerunning it with the same arguments. In a run
without errors, the number of Spark jobs is independent of the number of recipients.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from slicepost.delivery.audit_log import append_to_log
from slicepost.delivery.dispatch import OUTCOMES, dispatch_messages
from slicepost.delivery.isolation import render_with_error_isolation
from slicepost.delivery.outbox import (
    CHUNKS,
    OUTBOX,
    READY,
    build_attachment_chunks,
    compose_outbox,
    build_first_chunks,
    with_live_flag,
)
from slicepost.delivery.senders import Sender
from slicepost.functions.deliveries import (
    FAILED,
    has_status,
    is_delivered,
    truncate_error,
)
from slicepost.functions.times import truncate_to_seconds
from slicepost.rendering.html import DEFAULT_BRAND, Brand
from slicepost.rendering.packages import hand_out
from slicepost.reports.catalog import STANDARD_REPORTS
from slicepost.reports.definition import Report
from slicepost.reports.subscriptions import FilterMode
from slicepost.sources.namespaces import Namespace
from slicepost.sources.storage import (
    Folder,
    create_empty_df,
    resolve_output_folder,
    scratch_scope,
)
from slicepost.sources.tables import LIVE_ADDRESS_ALLOWLIST, RECIPIENTS, WIDE_AUDIT_LOG
from slicepost.sources.versions import VersionStore


@dataclass(frozen=True)
class DistributionRun:
    """A single, resumable run of the report distribution.

    Attributes:
        tables: The namespace containing the recipients, fact tables and allowlist.
        run_time: The timestamp that identifies the run, used in its ids, subjects and audit rows.
        state_dir: The shared directory for run state.
        dry_run: Render and log everything but send nothing.
        filter_mode: Which recipient settings are used to filter the rows.
        reports: The supported report types. Recipients of any other type fail.
        recipients: The recipients to process. Defaults to all active recipients.
        audit: The namespace containing the audit log. Defaults to ``tables``.
        mail_from: The sender's address.
        brand: The name and colours used in the email body.
    """

    tables: Namespace
    run_time: datetime
    state_dir: str
    dry_run: bool = True
    filter_mode: FilterMode = FilterMode.REGION
    reports: Sequence[Report] = STANDARD_REPORTS
    recipients: DataFrame | None = None
    audit: Namespace | None = None
    mail_from: str = "reports@sender.example"
    brand: Brand = DEFAULT_BRAND

    def __post_init__(self):
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")

    def execute(self, sender: Sender | None = None) -> DataFrame:
        """Execute the remaining steps of the run and return its ``results``."""
        if not self.dry_run and sender is None:
            raise ValueError("A live run needs a sender")
        if self._versions("logging").committed():
            return self.results()
        # Create the audit table first, so that nothing is sent without a table to log it in.
        audit_namespace = self.audit or self.tables
        audit_namespace.create(WIDE_AUDIT_LOG)
        if not self.dry_run:
            self.send(sender)
        results = self.results()
        self._log(results, audit_namespace)
        return results

    def outbox(self) -> DataFrame:
        """Return the run's ``OUTBOX``. The first call renders and persists it; later calls read it."""
        versions = self._versions("plan")
        if not versions.committed():
            with scratch_scope(), versions.commit() as folder:
                self._plan(folder)
        return versions.latest(
            OUTBOX.name, create_empty_df(self.tables.spark, OUTBOX.schema)
        )

    def messages(self) -> DataFrame:
        """Return the full content of every outbox message as ``CHUNKS`` rows."""
        return build_first_chunks(self.outbox()).union(self._chunks())

    def send(self, sender: Sender, only: Column | None = None) -> None:
        """Send the messages that have no outcome yet, optionally filtered by ``only``."""
        send_filter = has_status(READY) if only is None else has_status(READY) & only
        pending_df = (
            self.outbox()
            .filter(send_filter)
            .join(self.outcomes(), "message_no", "anti")
        )
        versions = self._versions("sending")
        with versions.commit() as folder:
            receipts_folder = self.folder / "receipts"
            outcomes = dispatch_messages(
                pending_df, self._chunks(), sender, receipts_folder, versions.attempts()
            )
            (folder / OUTCOMES.name).write(outcomes)

    def outcomes(self) -> DataFrame:
        """Return the ``OUTCOMES`` of all send attempts so far."""
        return self._versions("sending").appended(OUTCOMES.name, OUTCOMES.schema)

    def results(self) -> DataFrame:
        """Return one row per recipient: the outbox joined to its outcomes, with all audit columns.

        ``row_count`` is 0 if the report could not be rendered, but is kept if only sending failed.
        """
        render_failed = col("error_message").isNotNull()
        status = coalesce("send_status", "status")
        audit_columns = {
            "status": status,
            "region_filter": col("filter_value"),
            "row_count": when(render_failed, 0).otherwise(col("row_count")),
            "file_size_bytes": when(status == FAILED, 0).otherwise(
                col("payload_bytes")
            ),
            "error_message": truncate_error(coalesce("error_message", "send_error")),
            "delivered_at": truncate_to_seconds(lit(self.run_time)),
            "execution_duration_ms": zeroifnull("duration_ms"),
            "kpis": when(~render_failed, col("kpis")),
        }
        return (
            self.outbox()
            .join(self.outcomes(), "message_no", "left")
            .withColumns(audit_columns)
        )

    @property
    def folder(self) -> Folder:
        """The state folder for this run. Dry runs and live runs never share a folder."""
        run_type = "dry" if self.dry_run else "live"
        name = f"{self.run_time.astimezone(UTC):%Y%m%d%H%M%S}-{run_type}-{self.filter_mode}"
        return Folder(self.tables.spark, self.state_dir) / name

    def _plan(self, work_folder: Folder) -> None:
        recipients = self.recipients
        if recipients is None:
            recipients = self.tables.read(RECIPIENTS).filter("is_active")
        allowlist = None if self.dry_run else self.tables.read(LIVE_ADDRESS_ALLOWLIST)
        flagged_recipients = with_live_flag(recipients, allowlist)
        subscriptions, parts = render_with_error_isolation(
            flagged_recipients,
            self.tables.read,
            self.reports,
            self.filter_mode,
            work_folder / "parts",
        )
        packages = hand_out(subscriptions, parts, self.run_time, self.brand)
        outbox_rows = compose_outbox(
            packages.recipients, self.run_time, self.mail_from, uuid.uuid4().hex
        )
        outbox = (work_folder / OUTBOX.name).write_documents(outbox_rows)
        if not self.dry_run:
            (work_folder / CHUNKS.name).write_documents(
                build_attachment_chunks(outbox, packages.files)
            )

    def _chunks(self) -> DataFrame:
        return self._versions("plan").appended(CHUNKS.name, CHUNKS.schema)

    def _log(self, results: DataFrame, audit_namespace: Namespace) -> None:
        """Append the run's audit rows exactly once."""
        versions = self._versions("logging")
        # An interrupted attempt may have appended some or all of the rows, so deduplicate on retry.
        is_current_run = col("delivered_at") == truncate_to_seconds(lit(self.run_time))
        dedup_filter = is_current_run if versions.attempts() else None
        with versions.commit():
            append_to_log(audit_namespace, results, dedup_filter)

    def _versions(self, step: str) -> VersionStore:
        return VersionStore(self.folder / step)


def run_distribution(
    tables: Namespace,
    run_time: datetime,
    dry_run: bool = True,
    *,
    sender: Sender | None = None,
    state_dir: str | None = None,
    **options,
) -> DataFrame:
    """Run the distribution end to end. ``options`` are passed to ``DistributionRun``.

    A live run requires ``state_dir``, since a restart relies on it to know what was already sent.
    """
    if state_dir is None and not dry_run:
        raise ValueError("A live run needs a state_dir")
    state_folder = resolve_output_folder(tables.spark, "runs", state_dir)
    return DistributionRun(
        tables, run_time, state_folder.path, dry_run, **options
    ).execute(sender)


def run_summary_aggregates() -> list[Column]:
    """Return the ``delivered``, ``failed`` and ``total`` aggregates for a run's results."""
    return [
        count_if(is_delivered()).alias("delivered"),
        count_if(has_status(FAILED)).alias("failed"),
        count("*").alias("total"),
    ]
