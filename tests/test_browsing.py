"""Tests for read-only job parameters and their pushdown to the Parquet scan."""

import re

from slicepost.plans import audit, bursts, documents, reports
from slicepost.sources.tables import PORTFOLIOS, RECIPIENTS
from tests.samples import (
    SPECIAL_CHARS_REGION,
    at,
    make_delivery,
    make_portfolio,
    recipient,
)
from tests.support import frame, get_executed_plan, write_tables

AUDIT_ROWS = [
    make_delivery(n % 3, at(days=n // 2), "FAILED" if n % 2 else "SUCCESS")
    for n in range(10)
]


def get_scanned_columns(df, table):
    scans = [line for line in get_executed_plan(df).splitlines() if "FileScan" in line]
    schemas = [re.search(r"FileScan parquet \[(.*?)\]", line)[1] for line in scans]
    columns_per_scan = [set(re.findall(r"(\w+)#", schema)) for schema in schemas]
    return [columns for columns in columns_per_scan if columns <= set(table.columns)]


def test_empty_status_applies_no_filter(spark, tables):
    source = tables(delivery_audit_log=AUDIT_ROWS)
    statuses = (None, "", "FAILED", "failed", "x' OR '1'='1")
    totals = [
        audit.audit_total(spark, source, status).first().total for status in statuses
    ]
    assert totals == [10, 10, 5, 0, 0]


def test_partial_last_page_includes_total_count(spark, tables):
    page_df = audit.audit_page(
        spark, tables(delivery_audit_log=AUDIT_ROWS), "FAILED", limit=3, offset=3
    )
    assert "TakeOrderedAndProject" in get_executed_plan(page_df)
    assert "EqualTo(status,FAILED)" in get_executed_plan(page_df)
    assert re.search(
        r"DataFilters: \[.*delivered_at#\d+ >= 2025-03-03", get_executed_plan(page_df)
    )
    assert sorted(
        (row.position, row.delivered_at, row.total) for row in page_df.collect()
    ) == [
        (4, "2025-03-04T06:00:00", 5),
        (5, "2025-03-03T06:00:00", 5),
    ]


def test_history_filters_by_recipient_and_time_range(spark, tables):
    source = tables(
        delivery_audit_log=AUDIT_ROWS,
        recipient_config=[recipient(1, filter_value="South")],
    )
    (row,) = audit.delivery_history(spark, source, 1, at(days=1), at(days=3)).collect()
    assert row.delivery_id == "DEL-20250305060000-1"
    assert (row.recipient_state, row.same_address, row.same_filter) == (
        "active",
        True,
        False,
    )


def test_region_filter_is_pushed_down_to_scan(spark, tables):
    source = tables(
        portfolio_data=[make_portfolio(), make_portfolio(region=SPECIAL_CHARS_REGION)],
        recipient_config=[recipient(1)],
    )
    assert reports.portfolio_summary(spark, source, SPECIAL_CHARS_REGION).count() == 1
    assert "EqualTo(region,North)" in get_executed_plan(
        reports.portfolio_summary(spark, source, "North")
    )
    assert "EqualTo(region,North)" in get_executed_plan(
        documents.report_preview(spark, source)
    )


def test_summaries_prune_unused_columns(spark, small_tables):
    assert (
        get_scanned_columns(bursts.burst_manifest(spark, small_tables), PORTFOLIOS)
        == [{"region", "month_date"}] * 2
    )
    assert get_scanned_columns(
        reports.portfolio_kpis(spark, small_tables), PORTFOLIOS
    ) == [
        {
            "region",
            "total_cases",
            "total_outstanding_eur",
            "collected_eur",
            "collection_rate",
        }
    ]


def test_unsubscribed_fact_partitions_are_pruned(spark, tmp_path):
    source = write_tables(tmp_path, {RECIPIENTS: [recipient(1)]})
    facts_df = frame(
        spark, PORTFOLIOS, [make_portfolio(), make_portfolio(region="South")]
    )
    facts_df.write.partitionBy("region").parquet(f"{source}/{PORTFOLIOS.name}.parquet")
    # This deliberately corrupt file fails the job unless its partition is pruned.
    (tmp_path / f"{PORTFOLIOS.name}.parquet/region=South/broken.parquet").write_bytes(
        b"broken"
    )
    assert reports.portfolio_kpis(spark, source).first().portfolios == 1
