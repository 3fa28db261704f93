"""End-to-end tests of the distribution run against a fake mail service."""

import base64
import os
import random
import uuid
from collections import Counter
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from email import message_from_bytes, policy
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from slicepost.delivery.audit_log import append_to_log, read_log_with_overflow
from slicepost.delivery.inspection import extract_table_rows
from slicepost.delivery.run import (
    DistributionRun,
    run_summary_aggregates,
    run_distribution,
)
from slicepost.delivery.senders import Sender, make_pickup_sender, make_rejecting_sender
from slicepost.functions import numbers
from slicepost.plans import DEFAULT_RUN_TIME, documents, runs
from slicepost.rendering import mime
from slicepost.reports.catalog import (
    CLIENT_EXPOSURE,
    COLLECTION_REPORT,
    PORTFOLIO_SUMMARY,
)
from slicepost.reports.definition import Kpi, Report
from slicepost.reports.subscriptions import FilterMode
from slicepost.sources.namespaces import CatalogNamespace, FolderNamespace
from slicepost.sources.tables import (
    AUDIT_LOG,
    MAIL_REJECTIONS,
    PORTFOLIOS,
    WIDE_AUDIT_LOG,
)
from tests.readers import HtmlPage, read_workbook, assemble_files
from tests.samples import (
    SPECIAL_CHARS_REGION,
    at,
    make_collection,
    conditions,
    make_delivery,
    make_portfolio,
    recipient,
)
from tests.support import assert_same_rows, configured, frame, collect_rows

# Synthetic email header injection payload.
HEADER_INJECTION = "x\r\nBcc: spy@test.example"

RECIPIENT_ROWS = [
    recipient(1),
    recipient(2, format="CSV"),
    recipient(2, format="CSV"),
    recipient(3, format="Excel", filter_value=SPECIAL_CHARS_REGION),
    recipient(4, format="CSV", filter_value=HEADER_INJECTION, email=HEADER_INJECTION),
    recipient(5),
    recipient(6, report_type="unregistered"),
    recipient(7, is_active=False),
]
ALLOWLIST_ROWS = [
    {"email": row["email"]} for row in RECIPIENT_ROWS if row["recipient_id"] != 5
]
EXPECTED_MAIL = Counter(row["email"] for row in RECIPIENT_ROWS[:5])


class FakeMailService:
    """Fake mail service that writes each received message to a file."""

    def __init__(self, path: Path):
        self.path = path
        path.mkdir()

    def sender(self, before_send=lambda message: None) -> Sender:
        path = self.path

        def send(message):
            before_send(message)
            envelope = message.mail_to.encode() + b"\0" + message.content
            (path / uuid.uuid4().hex).write_bytes(envelope)

        return Sender(send)

    def received(self) -> list[tuple[str, bytes]]:
        envelopes = [file.read_bytes().split(b"\0") for file in self.path.iterdir()]
        return [(address.decode(), content) for address, content in envelopes]

    def addresses(self) -> Counter:
        return Counter(address for address, _ in self.received())


@pytest.fixture
def mailroom(tmp_path):
    return FakeMailService(tmp_path / "mailroom")


@pytest.fixture
def live_run(spark, tables, tmp_path):
    facts = [
        make_portfolio(),
        make_portfolio(client_name="Birch"),
        make_portfolio(region=SPECIAL_CHARS_REGION),
    ]
    source = tables(
        recipient_config=RECIPIENT_ROWS,
        portfolio_data=facts,
        live_addresses=ALLOWLIST_ROWS,
    )
    return DistributionRun(
        FolderNamespace(spark, source),
        DEFAULT_RUN_TIME,
        str(tmp_path / "run state"),
        dry_run=False,
        reports=[PORTFOLIO_SUMMARY],
        audit=FolderNamespace(spark, str(tmp_path / "audit")),
    )


def get_logged_statuses(run):
    return sorted(
        (row.recipient_id, row.status) for row in run.audit.read(AUDIT_LOG).collect()
    )


EXPECTED_AUDIT_LOG = [
    *((number, "SUCCESS") for number in (1, 2, 2, 3, 4)),
    (5, "DRY_RUN"),
    (6, "FAILED"),
]


def test_live_run_sends_well_formed_mail_only_to_allowlisted_addresses(
    live_run, mailroom
):
    live_run.execute(mailroom.sender())
    assert mailroom.addresses() == EXPECTED_MAIL
    assert get_logged_statuses(live_run) == EXPECTED_AUDIT_LOG

    parsed = [
        (to, message_from_bytes(raw, policy=policy.SMTP))
        for to, raw in mailroom.received()
    ]
    assert len({message["Message-ID"] for _, message in parsed}) == 5
    for _, message in parsed:
        assert not any(part.defects for part in message.walk())
        assert all("Bcc" not in part for part in message.walk())
        assert (message["From"], message["Date"].datetime) == (
            live_run.mail_from,
            DEFAULT_RUN_TIME,
        )
    assert (
        max(len(line) for _, raw in mailroom.received() for line in raw.split(b"\r\n"))
        < 100
    )

    messages_by_address = dict(parsed)
    body_only, with_csv, with_workbook = (
        messages_by_address[f"r{number}@test.example"] for number in (1, 2, 3)
    )
    assert len(HtmlPage(body_only.get_body().get_content()).rows) == 2
    assert list(body_only.iter_attachments()) == []
    (attachment,) = with_csv.iter_attachments()
    assert attachment.get_filename() == "portfolio_summary_North_20250401.csv"
    assert attachment.get_content_type() == "application/octet-stream"
    assert attachment.get_content().count(b"\r\n") == 3
    (attachment,) = with_workbook.iter_attachments()
    assert (
        with_workbook["Subject"]
        == f"Portfolio Summary — {SPECIAL_CHARS_REGION} — April 2025"
    )
    assert (
        attachment.get_filename()
        == "portfolio_summary_O'Hara_Bay, É & _Co__20250401.xlsx"
    )
    assert read_workbook(attachment.get_content()).rows[1][0] == SPECIAL_CHARS_REGION


def test_pickup_sender_writes_messages_to_folder(live_run, folder):
    live_run.execute(make_pickup_sender(folder))
    messages = [
        message_from_bytes(file.read_bytes())
        for file in Path(folder.path).glob("*.eml")
    ]
    assert Counter(message["To"] for message in messages) == {
        address.replace("\r\n", "  "): count for address, count in EXPECTED_MAIL.items()
    }


def test_dry_run_sends_nothing_and_does_not_block_live_run(live_run, mailroom):
    results = replace(live_run, dry_run=True).execute(mailroom.sender()).collect()
    assert not mailroom.received()
    assert Counter(row.status for row in results) == {"DRY_RUN": 6, "FAILED": 1}
    assert all(
        (row.file_size_bytes > 0) == (row.status == "DRY_RUN") for row in results
    )
    live_run.execute(mailroom.sender())
    assert mailroom.addresses() == EXPECTED_MAIL


def test_rejection_affects_only_its_recipient_and_is_not_retried(live_run, mailroom):
    def reject_first_recipient(message):
        if message.mail_to == "r1@test.example":
            raise OSError("é" * 600)

    results_df = live_run.execute(mailroom.sender(reject_first_recipient))
    (rejected,) = results_df.filter("recipient_id = 1").collect()
    assert (rejected.status, rejected.error_message) == ("FAILED", "é" * 500)
    assert (rejected.row_count, rejected.file_size_bytes) == (2, 0)
    live_run.execute(mailroom.sender())
    assert mailroom.addresses() == EXPECTED_MAIL - Counter(["r1@test.example"])


def test_restart_resumes_from_outbox_without_duplicates(live_run, mailroom, tables):
    live_run.send(mailroom.sender(), only=col("format") == "CSV")
    assert mailroom.addresses().total() == 3
    tables(
        recipient_config=[recipient(42)], live_addresses=[{"email": "r42@test.example"}]
    )
    for _ in range(2):
        replace(live_run).execute(mailroom.sender())
        assert mailroom.addresses() == EXPECTED_MAIL
        assert get_logged_statuses(live_run) == EXPECTED_AUDIT_LOG


def test_task_crash_during_send_does_not_duplicate_messages(
    spark, live_run, mailroom, tmp_path
):
    mail_dir = mailroom.path
    crash_marker = tmp_path / "died"

    def crash_once_midway(message):
        if len(list(mail_dir.iterdir())) == 3 and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)

    live_run.outbox()
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        live_run.execute(mailroom.sender(crash_once_midway))
    assert crash_marker.exists()
    assert mailroom.addresses() == EXPECTED_MAIL
    assert get_logged_statuses(live_run) == EXPECTED_AUDIT_LOG


def test_retry_after_partial_append_does_not_duplicate_audit_rows(
    live_run, mailroom, monkeypatch
):
    def append_partially_then_fail(table, df):
        FolderNamespace.append(
            live_run.audit, table, df.orderBy("recipient_id").limit(2)
        )
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(live_run.audit, "append", append_partially_then_fail)
        with pytest.raises(InterruptedError):
            live_run.execute(mailroom.sender())
    live_run.execute(mailroom.sender())
    assert get_logged_statuses(live_run) == EXPECTED_AUDIT_LOG


def test_appends_nothing_without_active_recipients(live_run, tables):
    tables(recipient_config=[recipient(1, is_active=False)])
    assert replace(live_run, dry_run=True).execute().count() == 0
    assert not list(Path(live_run.audit.path).rglob("part-*"))
    assert get_logged_statuses(live_run) == []


def test_custom_reports_support_stored_filters_and_all_renderers(live_run, tables):
    resolution_kpi = Kpi(
        "avg_resolution_days", "mean", "avg_resolution_days", numbers.ONE_DECIMAL
    )
    speed_report = replace(
        COLLECTION_REPORT,
        name="resolution_speed_by_region_and_month",
        kpis=[resolution_kpi],
    )
    min_cases_filter = conditions(("total_cases", ">=", "100"))
    config = [
        recipient(
            1, report_type="client_exposure", format="CSV", filters=min_cases_filter
        ),
        recipient(2, report_type=speed_report.name, format="Excel"),
        recipient(3, report_type=speed_report.name, filters=min_cases_filter),
    ]
    facts = [
        make_portfolio(total_cases=cases, region=f"Region {cases}")
        for cases in (20, 100, 300)
    ]
    tables(
        recipient_config=config,
        portfolio_data=facts,
        collection_report=[make_collection()],
        live_addresses=config,
    )
    run = replace(
        live_run,
        reports=[CLIENT_EXPOSURE, speed_report],
        filter_mode=FilterMode.FILTERS,
    )
    first, second, third = run.outbox().orderBy("recipient_id").collect()
    messages = assemble_files(run.messages().collect(), "message_no")

    body, attachment = message_from_bytes(
        messages[first.message_no], policy=policy.SMTP
    ).iter_parts()
    assert HtmlPage(body.get_content()).texts["footer"] == [
        "Recipient 1, filter total_cases>=100"
    ]
    assert attachment.get_content().splitlines()[1:] == [b"Alder,2,2000.0,500.0"]
    body, attachment = message_from_bytes(
        messages[second.message_no], policy=policy.SMTP
    ).iter_parts()
    assert HtmlPage(body.get_content()).texts["dd"] == ["41.0"]
    assert (
        read_workbook(attachment.get_content()).name
        == "Resolution Speed By Region And "
    )
    assert third.error_message == "Unknown filter column: 'total_cases'"


def test_report_supports_no_kpis_and_arbitrary_scalar_columns(live_run, tables):
    def add_boolean_column(df):
        return df.withColumn("it's {big}", col("total_cases") > 9)

    config = [recipient(1, report_type="bare", format="Excel")]
    facts = [make_portfolio(), make_portfolio(client_name="Birch", total_cases=1)]
    tables(recipient_config=config, portfolio_data=facts, live_addresses=config)
    report = Report(
        "bare", PORTFOLIOS, add_boolean_column, largest_first="client_name", kpis=[]
    )
    chunks = replace(live_run, reports=[report]).messages().collect()
    (message,) = assemble_files(chunks, "message_no").values()

    body, attachment = message_from_bytes(message, policy=policy.SMTP).iter_parts()
    assert [cells[-1] for cells in HtmlPage(body.get_content()).rows] == [
        "false",
        "true",
    ]
    sheet = read_workbook(attachment.get_content())
    assert [cells[-1] for cells in sheet.rows] == ["It's {big}", "false", "true"]
    with pytest.raises(ValueError, match="row_count"):
        replace(report, kpis=[Kpi("row_count", "count")])


def test_spark_action_count_is_independent_of_recipient_count(
    spark, live_run, tables, tmp_path
):
    df_class = type(spark.range(1))
    actions = [
        (df_class, "collect"),
        (df_class, "isEmpty"),
        (DataFrameWriter, "parquet"),
    ]

    def count_actions(num_recipients):
        config = [
            recipient(n, filter_value=f"R{n}", format="CSV")
            for n in range(num_recipients)
        ]
        tables(recipient_config=config, portfolio_data=[make_portfolio(region="R1")])
        run = replace(
            live_run, dry_run=True, state_dir=str(tmp_path / str(num_recipients))
        )
        with ExitStack() as stack:
            spies = [
                stack.enter_context(
                    mock.patch.object(
                        cls, name, autospec=True, side_effect=getattr(cls, name)
                    )
                )
                for cls, name in actions
            ]
            run.execute()
        return [spy.call_count for spy in spies]

    assert count_actions(10) == count_actions(1000)


def test_large_csv_attachment_is_delivered_intact(spark, live_run, mailroom, tables):
    def reject_oversized(message):
        if message.mail_to == "r2@test.example" and message.size > 25 << 20:
            raise OSError("552 too large")

    config = [recipient(number, format="CSV") for number in (1, 2)]
    names = [f"{number:05} Łódź {'x' * 2200}" for number in range(12_500)]
    facts = [make_portfolio(client_name=name) for name in names]
    source = tables(
        recipient_config=config, portfolio_data=facts, live_addresses=config
    )
    sent, rejected = (
        live_run.execute(mailroom.sender(reject_oversized)).orderBy("email").collect()
    )
    assert (sent.status, rejected.status, rejected.error_message) == (
        "SUCCESS",
        "FAILED",
        "552 too large",
    )

    ((_, raw),) = mailroom.received()
    body, attachment = message_from_bytes(raw, policy=policy.SMTP).iter_parts()
    records = (
        f"North,{name},Consumer,10,1000.0,250.0,0.25,40,2025-02-01,25.0"
        for name in names
    )
    expected = "\r\n".join(
        [",".join([*PORTFOLIOS.columns, "recovery_pct"]), *records, ""]
    ).encode()
    assert len(expected) > 25 << 20 and len(raw) == sent.message_bytes
    assert hash(attachment.get_content()) == hash(expected)
    assert body.get_content() == documents.report_preview(spark, source).first().html
    assert live_run.messages().agg(F.max(length("content"))).first()[0] < len(raw) / 2
    row_counts_df = (
        extract_table_rows(live_run.messages(), {})
        .filter("line_no > 0")
        .groupBy("part")
        .count()
    )
    assert dict(row_counts_df.collect()) == {"body": 200, "csv": 25_000}


def test_chunked_base64_matches_whole_file_encoding_for_any_chunk_size(spark):
    rng = random.Random(0)
    sizes = [0, 1, 2, 56, 57, 58, 114, 300]
    chunks = [
        (n, k, rng.randbytes(rng.choice(sizes) + (k == 0)))
        for n in range(60)
        for k in range(n % 9 + 1)
    ]
    chunks_df = spark.createDataFrame(chunks, "file int, chunk_no long, content binary")
    encoded = assemble_files(
        mime.encode_remaining_chunks(chunks_df, chunks_df, ["file"]).collect(), "file"
    )
    predicted_sizes_df = chunks_df.groupBy("file").agg(
        mime.remaining_chunks_bytes("sum(length(content))")
    )
    assert dict(predicted_sizes_df.collect()) == {
        file_id: len(text) for file_id, text in encoded.items()
    }
    for file_id, content in assemble_files(chunks_df.collect(), "file").items():
        assert encoded[file_id].partition(b"--")[0] == base64.encodebytes(
            content
        ).replace(b"\n", b"\r\n")


@pytest.mark.parametrize("declared", [WIDE_AUDIT_LOG, AUDIT_LOG], ids=["bigint", "int"])
def test_values_exceeding_int32_round_trip_with_either_log_schema(spark, declared):
    namespace = CatalogNamespace(spark, f"n{uuid.uuid4().hex}")
    namespace.create(declared)
    rows = [
        make_delivery(1, at()),
        *[make_delivery(2, at(), file_size_bytes=2**40)] * 2,
    ]
    for maybe_logged in (None, lit(True)):
        append_to_log(namespace, frame(spark, WIDE_AUDIT_LOG, rows), maybe_logged)
    assert_same_rows(collect_rows(read_log_with_overflow(namespace)), rows)
    stored_sizes = {
        size
        for (size,) in namespace.read(AUDIT_LOG).select("file_size_bytes").collect()
    }
    assert stored_sizes == {4000, 2**40 if declared is WIDE_AUDIT_LOG else None}


def test_predicted_summary_matches_actual_run(spark, live_run, odd_tables):
    namespace = FolderNamespace(spark, odd_tables)
    run = replace(
        live_run, tables=namespace, reports=[PORTFOLIO_SUMMARY, COLLECTION_REPORT]
    )
    run.execute(make_rejecting_sender(namespace.read(MAIL_REJECTIONS)))
    audit_df = run.audit.read(AUDIT_LOG)
    assert (
        audit_df.agg(*run_summary_aggregates()).collect()
        == runs.run_summary(spark, odd_tables).collect()
    )
    assert audit_df.schema.simpleString() == WIDE_AUDIT_LOG.schema.simpleString()


def test_sends_nothing_when_audit_log_is_not_appendable(live_run, mailroom):
    with pytest.raises(NotADirectoryError, match="delivery_audit_log"):
        replace(live_run, audit=None).execute(mailroom.sender())
    assert not mailroom.received()


def test_rejects_unsafe_run_configuration(live_run, mailroom):
    with pytest.raises(ValueError, match="sender"):
        live_run.execute()
    with pytest.raises(ValueError, match="state_dir"):
        run_distribution(
            live_run.tables, DEFAULT_RUN_TIME, False, sender=mailroom.sender()
        )
    with pytest.raises(ValueError, match="time zone"):
        replace(live_run, run_time=datetime(2025, 4, 1))
    with pytest.raises(ValueError, match="same name"):
        replace(live_run, reports=[PORTFOLIO_SUMMARY] * 2).outbox()
