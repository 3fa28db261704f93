"""Tests for how the streaming jobs handle late data, duplicates and restarts."""

import uuid

import pytest

from slicepost.plans import streams
from slicepost.reports.catalog import COLLECTION_REPORT, PORTFOLIO_SUMMARY
from slicepost.settings import MAX_BATCH_BYTES, STREAM_BUCKETS
from slicepost.sources.namespaces import CatalogNamespace, FolderNamespace
from slicepost.sources.tables import (
    AUDIT_LOG,
    COLLECTIONS,
    PORTFOLIOS,
    RECIPIENTS,
    REQUESTS,
)
from slicepost.streaming.audit import (
    AuditIngest,
    AuditStats,
    FailureRecovery,
    RecipientStatus,
)
from slicepost.streaming.facts import LiveBurst, RunningKpis
from slicepost.streaming.recipients import RequestMerge
from tests.samples import (
    at,
    make_collection,
    make_delivery,
    make_portfolio,
    recipient,
    make_request,
)
from tests.support import (
    get_all_jobs,
    assert_matches_sql,
    assert_same_rows,
    configured,
    frame,
    collect_rows,
)

STREAMING_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if job.run.__module__ == streams.__name__
}


def append_and_run(job, *rows):
    """Append rows to the job's source, process all available data, and return the output rows."""
    namespace = FolderNamespace(job.spark, (job.folder / "source").path)
    namespace.append(job.source, frame(job.spark, job.source, rows).coalesce(1))
    return collect_rows(job.catch_up(namespace))


def run_and_crash_after(job, method, monkeypatch, *rows):
    """Append rows and crash the job right after ``method``, before Spark commits the batch."""
    original_method = getattr(job, method)

    def call_then_crash(*args):
        original_method(*args)
        raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patcher.setattr(job, method, call_then_crash)
        append_and_run(job, *rows)


@pytest.fixture(scope="module")
def tables_in_three_files(spark, odd_tables, tmp_path_factory):
    source_namespace = FolderNamespace(spark, odd_tables)
    split_namespace = FolderNamespace(spark, str(tmp_path_factory.mktemp("split")))
    for table in (RECIPIENTS, REQUESTS, PORTFOLIOS, COLLECTIONS, AUDIT_LOG):
        split_namespace.append(table, source_namespace.read(table).repartition(3))
    return split_namespace


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_micro_batches_match_batch_result(
    spark, odd_tables, tables_in_three_files, folder, name
):
    with configured(spark, {MAX_BATCH_BYTES.key: "1"}):
        result_df = STREAMING_JOBS[name].run(spark, tables_in_three_files, folder.path)
    assert len((folder / "progress").glob("commits/*")) == 3
    assert_matches_sql(result_df.toArrow(), odd_tables, STREAMING_JOBS[name])


def test_restart_on_catalog_table_processes_only_new_rows(spark, folder):
    namespace = CatalogNamespace(spark, f"n{uuid.uuid4().hex}")
    namespace.create(PORTFOLIOS)
    for expected_count in (1, 2):
        namespace.append(PORTFOLIOS, frame(spark, PORTFOLIOS, [make_portfolio()]))
        assert (
            streams.stream_portfolio_kpis(spark, namespace, folder.path)
            .first()
            .portfolios
            == expected_count
        )


def test_ingest_deduplicates_across_restart_and_year_long_gap(folder, monkeypatch):
    job = AuditIngest(folder)
    first_row = make_delivery(1, at(), region_filter=None)
    next_year_row = make_delivery(2, at(days=365))
    same_id_row = first_row | {"row_count": None}
    run_and_crash_after(job, "write", monkeypatch, first_row, first_row)
    append_and_run(job, next_year_row)
    assert_same_rows(
        append_and_run(job, first_row, same_id_row),
        [first_row, next_year_row, same_id_row],
    )


@pytest.mark.parametrize("method", ["write", "take_batch"])
def test_replayed_batch_is_counted_once(folder, monkeypatch, method):
    job = RunningKpis(folder, PORTFOLIO_SUMMARY)
    run_and_crash_after(
        job, method, monkeypatch, make_portfolio(), make_portfolio(region="South")
    )
    result = append_and_run(job, make_portfolio(collection_rate=0.75))
    kpis_by_region = {
        row["region"]: (row["portfolios"], row["avg_collection_rate"]) for row in result
    }
    assert kpis_by_region == {"North": (2, 0.5), "South": (1, 0.25)}


def test_late_failure_triggers_alert_in_its_event_time_window(folder):
    job = AuditStats(folder)
    initial_rows = [make_delivery(n, at(minutes=n), "FAILED") for n in (0, 4, 5)] + [
        make_delivery(9, at(days=9))
    ]
    assert not any(row["alert"] for row in append_and_run(job, *initial_rows))
    result = append_and_run(job, make_delivery(3, at(seconds=299), "FAILED"))
    assert [(row["window_start"], row["failed"]) for row in result if row["alert"]] == [
        (at(), 3)
    ]


def test_late_success_clears_only_earlier_failures(folder):
    job = RecipientStatus(folder)
    (status,) = append_and_run(
        job, *(make_delivery(1, at(days=day), "FAILED") for day in (1, 2, 3, 3))
    )
    assert (status["open_failures"], status["needs_attention"]) == (3, True)
    (status,) = append_and_run(
        job, make_delivery(1, at(days=2)), make_delivery(1, at(days=3), "FAILED")
    )
    assert (status["open_failures"], status["last_success_at"]) == (1, at(days=2))


def test_failure_is_matched_to_success_regardless_of_arrival_order(folder):
    job = FailureRecovery(folder)
    append_and_run(
        job,
        make_delivery(1, at(hours=96)),
        make_delivery(2, at(), "FAILED"),
        make_delivery(2, at(days=3)),
    )
    append_and_run(
        job,
        make_delivery(1, at(), "FAILED"),
        make_delivery(1, at(seconds=-1), "FAILED"),
    )
    result = append_and_run(job, make_delivery(2, at(days=1)))
    assert {
        (row["recipient_id"], row["failed_at"]): row["wait_seconds"] for row in result
    } == {
        (1, at()): 96 * 3600,
        (1, at(seconds=-1)): None,
        (2, at()): 24 * 3600,
    }


def test_requests_apply_in_request_order_not_arrival_order(spark, folder):
    job = RequestMerge(
        folder, frame(spark, RECIPIENTS, [recipient(n) for n in (1, 2, 3)])
    )
    toggle_request = make_request(5, "toggle", 1)
    append_and_run(
        job,
        toggle_request,
        make_request(4, "update", 1, company="Later"),
        make_request(9, "delete", 3),
    )
    append_and_run(job, make_request(3, "bulk_toggle", is_active=False))
    result = append_and_run(
        job,
        toggle_request,
        make_request(1, "update", 1, company="Earlier", is_active=True),
    )
    assert_same_rows(
        result, [recipient(1, company="Later"), recipient(2, is_active=False)]
    )


# Jobs that output one row per key, as (job factory, source row factory for the nth key).
KEYED_JOBS = {
    "stats": (AuditStats, lambda n: make_delivery(1, at(hours=n))),
    "status": (RecipientStatus, lambda n: make_delivery(n, at(), "FAILED")),
    "kpis": (
        lambda folder: RunningKpis(folder, PORTFOLIO_SUMMARY),
        lambda n: make_portfolio(region=f"R{n}"),
    ),
    "requests": (
        lambda folder: RequestMerge(
            folder, frame(folder.spark, RECIPIENTS, map(recipient, range(30)))
        ),
        lambda n: make_request(n, "toggle", n),
    ),
}


@pytest.mark.parametrize("name", KEYED_JOBS)
def test_batch_rewrites_only_affected_buckets_and_expires_old_snapshots(
    spark, folder, name
):
    make_job, make_row = KEYED_JOBS[name]
    with configured(spark, {STREAM_BUCKETS.key: "4"}):
        job = make_job(folder)
    for batch_id, keys in enumerate([range(30), [7], [7], [7], [7]]):
        job.take_batch(
            job.transform(frame(spark, job.source, map(make_row, keys))), batch_id
        )
    snapshots = job.versions.folder.glob(f"*/{job.tables[0]}/bucket=*")
    assert [int(path[1:9]) for path in snapshots] == [1, 1, 1, 4, 5]
    assert len(job.versions.committed()) == 3 and job.table().count() == 30

    with configured(spark, {STREAM_BUCKETS.key: "9"}):
        restarted_job = make_job(folder)
    restarted_job.versions.expire((), "bucket")
    assert (restarted_job.bucket_count, restarted_job.table().count()) == (4, 30)


def test_routing_does_not_duplicate_replayed_batch(spark, folder, monkeypatch):
    config_df = frame(
        spark, RECIPIENTS, [recipient(1, report_type="collection_report"), recipient(2)]
    )
    job = LiveBurst(folder, COLLECTION_REPORT, config_df)
    run_and_crash_after(
        job,
        "take_batch",
        monkeypatch,
        make_collection(),
        make_collection(region="South"),
    )
    expected_row = {"recipient_id": 1, "email": "r1@test.example", **make_collection()}
    assert append_and_run(job, make_collection()) == [expected_row, expected_row]
