"""Tests for fault isolation: a broken report must fail only the affected recipients."""

from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JError
from pyspark.sql.functions import lit

from slicepost.delivery import isolation
from slicepost.delivery.run import run_distribution
from slicepost.plans import DEFAULT_RUN_TIME
from slicepost.reports.catalog import COLLECTION_REPORT, PORTFOLIO_SUMMARY
from slicepost.reports.definition import Kpi
from slicepost.reports.drills import DIVIDE_BY_ZERO_REPORT, MISSING_TABLE_REPORT
from slicepost.sources.namespaces import FolderNamespace
from slicepost.sources.tables import AUDIT_LOG
from tests.samples import make_portfolio, recipient
from tests.support import LARGE_SCALE_CONF, configured

FACTS = [
    make_portfolio(),
    make_portfolio(region="South"),
    make_portfolio(region="South", total_cases=0),
    make_portfolio(region="Unrequested", total_cases=0),
]


def variant(name, transform, **overrides):
    return replace(PORTFOLIO_SUMMARY, name=name, shape=transform, **overrides)


@pytest.fixture
def run(spark, tables, tmp_path):
    """Return a function that runs each report for North and South and returns the errors."""

    def run_and_collect_errors(reports, unsubscribed_reports=()):
        subscriptions = [
            (report.name, region) for report in reports for region in ("North", "South")
        ]
        config = [
            recipient(1, report_type=name, filter_value=region)
            for name, region in subscriptions
        ]
        source = tables(recipient_config=config, portfolio_data=FACTS)
        # Simulate a corrupt table with a file that is not valid Parquet.
        Path(source, "collection_report.parquet").write_text("not a table")
        audit = FolderNamespace(spark, str(tmp_path / "audit"))
        registered_reports = [*reports, *unsubscribed_reports]
        run_distribution(
            FolderNamespace(spark, source),
            DEFAULT_RUN_TIME,
            reports=registered_reports,
            audit=audit,
        )
        audit_log = {
            (row.report_type, row.region_filter): row
            for row in audit.read(AUDIT_LOG).collect()
        }
        for row in audit_log.values():
            actual = (
                row.status,
                row.row_count > 0,
                row.file_size_bytes > 0,
                row.execution_duration_ms,
            )
            assert actual == (
                ("FAILED", False, False, 0)
                if row.error_message
                else ("DRY_RUN", True, True, 0)
            )
        return [audit_log[subscription].error_message for subscription in subscriptions]

    return run_and_collect_errors


def extract_error_classes(errors):
    return [
        error and error.partition("]")[0].strip("[").partition(".")[0]
        for error in errors
    ]


def test_error_in_one_slice_fails_only_that_slice(spark, run):
    opaque_report = variant(
        "opaque", lambda df: df.filter("collected_eur / total_cases > 0")
    )
    with configured(spark, LARGE_SCALE_CONF):
        errors = run(
            [DIVIDE_BY_ZERO_REPORT, opaque_report, PORTFOLIO_SUMMARY],
            [MISSING_TABLE_REPORT],
        )
    assert extract_error_classes(errors) == [
        None,
        "DIVIDE_BY_ZERO",
        None,
        "DIVIDE_BY_ZERO",
        None,
        None,
    ]


def test_render_time_error_is_isolated(run):
    overflow_report = variant(
        "huge", lambda df: df.withColumn("n", lit(2**62)), kpis=[Kpi("all", "sum", "n")]
    )
    assert extract_error_classes(run([overflow_report])) == [
        None,
        "ARITHMETIC_OVERFLOW",
    ]


def test_report_build_error_fails_all_its_subscribers(run):
    unresolved_column_report = variant(
        "misspelt", lambda df: df.filter("no_such_column")
    )
    errors = run([MISSING_TABLE_REPORT, unresolved_column_report, COLLECTION_REPORT])
    error_classes = "PATH_NOT_FOUND", "UNRESOLVED_COLUMN", "FAILED_READ_FILE"
    assert extract_error_classes(errors) == [
        error_class for error_class in error_classes for _ in range(2)
    ]


def test_cluster_failure_aborts_the_run(run, monkeypatch):
    def raise_executor_lost(*args):
        raise Py4JError("ExecutorLostFailure")

    monkeypatch.setattr(isolation, "render_slices", raise_executor_lost)
    with pytest.raises(Py4JError):
        run([PORTFOLIO_SUMMARY])
