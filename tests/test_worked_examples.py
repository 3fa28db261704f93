"""Test edge cases of the analytical jobs on small synthetic inputs with hand-computed results."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from slicepost.plans.index import JOBS
from tests.samples import (
    TABLES,
    at,
    make_collection,
    conditions,
    make_delivery,
    make_feed_line,
    make_portfolio,
    recipient,
    make_request,
)
from tests.support import assert_same_rows, collect_rows, write_tables

SUMMARY = "portfolio_summary"
RESULTS = "collection_report"
JAN, FEB, MAR, APR, MAY, JUN, JUL = (date(2025, month, 1) for month in range(1, 8))
PRIOR_YEAR_FEB = date(2024, 2, 1)

# Maps each job name to (input rows by table name, expected output rows).
EXAMPLES = {}


def example(build):
    EXAMPLES[build.__name__] = build()


def march_date(day):
    return date(2025, 3, day)


@example
def run_history():
    second_run_at = at(minutes=60, seconds=1)
    log = [
        make_delivery(1, at(), "DRY_RUN"),
        make_delivery(1, at(minutes=30), "SKIPPED"),
    ]
    log += [
        make_delivery(2, second_run_at),
        make_delivery(2, second_run_at),
        make_delivery(3, second_run_at, "FAILED"),
    ]
    return {"delivery_audit_log": log}, [
        (1, at(), at(minutes=30), 1, 0, 2, 1, False),
        (2, second_run_at, second_run_at, 2, 1, 3, 2, True),
    ]


@example
def missed_deliveries():
    # Wednesday 23:30 UTC is already Thursday in Stockholm.
    thursday = at(days=2, hours=17.5)
    failure = make_delivery(1, at(days=4), "FAILED")
    log = [
        make_delivery(1, thursday),
        failure,
        failure,
        make_delivery(2, thursday),
        make_delivery(3, at(days=7)),
    ]
    config = [recipient(1), recipient(2, is_active=False), recipient(4)]
    return {"delivery_audit_log": log, "recipient_config": config}, [
        (1, march_date(7), 1, "failed"),
        (1, march_date(10), 0, "not_attempted"),
    ]


@example
def duplicate_deliveries():
    shared_fields = {"email": "a@test.example", "region_filter": None}
    log = [
        make_delivery(n, at(hours=hours), **shared_fields)
        for n, hours in ((1, 0), (2, 17), (1, 18))
    ]
    log += [
        make_delivery(3, at()),
        make_delivery(3, at()),
        make_delivery(3, at(hours=1), "DRY_RUN"),
    ]
    return {"delivery_audit_log": log}, [
        (
            march_date(3),
            "a@test.example",
            SUMMARY,
            None,
            "PDF",
            2,
            2,
            at(),
            at(hours=17),
        )
    ]


@example
def failure_streaks():
    log = [
        make_delivery(n, at(days=day), "FAILED")
        for n in (1, 2, 3)
        for day in (0, 0, 2, 3)
    ]
    log += [
        make_delivery(1, at(days=1), "DRY_RUN"),
        make_delivery(1, at(days=9)),
        make_delivery(2, at(days=3)),
    ]
    return {"delivery_audit_log": log}, [
        (1, at(), at(days=3), 3, at(days=9)),
        (3, at(), at(days=3), 3, None),
    ]


@example
def failure_causes():
    messages = ["550 5.1 <a1@x>\r\ngone", " 4 17.22\tb@y gone ", None, " \t"]
    log = [
        make_delivery(n, at(days=n), "FAILED", error_message=message)
        for n, message in enumerate(messages)
    ]
    return {"delivery_audit_log": log * 2}, [
        ("# #.# <address> gone", 2, 2, at(), at(days=1)),
        ("(none)", 2, 2, at(days=2), at(days=3)),
    ]


@example
def delivery_health_cube():
    sunday_night = at(days=6, hours=17.9)
    log = [
        make_delivery(1, at()),
        make_delivery(1, at(), file_size_bytes=None, execution_duration_ms=None),
    ]
    log += [
        make_delivery(2, sunday_night, status)
        for status in ("FAILED", "DRY_RUN", "SKIPPED")
    ]
    keys_by_bit = {4: march_date(3), 2: SUMMARY, 1: "PDF"}
    metrics = 5, 2, 1, 1, 2, 1 / 3, 4000, 100.0
    return {"delivery_audit_log": log}, [
        (
            grouping_id,
            *(None if grouping_id & bit else key for bit, key in keys_by_bit.items()),
            *metrics,
        )
        for grouping_id in range(8)
    ]


@example
def delivery_reconciliation():
    logged_counts = [(1, None), (1, 2), (2, 1), (3, 3), (4, None)]
    log = [
        make_delivery(recipient_id, at(), row_count=row_count)
        for recipient_id, row_count in logged_counts
    ]
    log += [
        make_delivery(1, at(days=-1), row_count=0),
        make_delivery(2, at(days=1), "FAILED"),
    ]
    expected_states = [
        (1, 2, "same"),
        (2, 1, "grown"),
        (3, 3, "shrunk"),
        (4, None, "unknown"),
    ]
    return {"delivery_audit_log": log, "portfolio_data": [make_portfolio()] * 2}, [
        (recipient_id, at(), SUMMARY, "North", row_count, 2, state)
        for recipient_id, row_count, state in expected_states
    ]


@example
def row_count_anomalies():
    log = [
        make_delivery(
            1, at(days=2 * step), region_filter=str(latest_count), row_count=row_count
        )
        for latest_count in (4, 5, 15, 16)
        for step, row_count in enumerate([10, 9, 11, 0, 99, latest_count])
    ]
    return {"delivery_audit_log": log}, [
        (SUMMARY, "4", march_date(13), 4, 10, "drop"),
        (SUMMARY, "16", march_date(13), 16, 10, "jump"),
    ]


@example
def filter_leak_audit():
    config = [
        recipient(1, filters=conditions(("total_cases", ">=", "10"))),
        recipient(2),
    ]
    config += [
        config[0] | {"recipient_id": 3, "filter_value": None},
        recipient(4, filters="[{"),
    ]
    facts = [
        make_portfolio(),
        make_portfolio(total_cases=9),
        *[make_portfolio(region="South")] * 2,
    ]
    return {"recipient_config": config, "portfolio_data": facts}, [
        (1, SUMMARY, 2, 3, 1, 2),
        (3, SUMMARY, 0, 3, 0, 3),
    ]


@example
def deliveries_after_delete():
    requests = [
        make_request(n, "delete", recipient_id)
        for n, recipient_id in ((5, 1), (9, 1), (6, 2), (7, None))
    ]
    log = [make_delivery(1, at(minutes=minute)) for minute in (5, 6, 6, 30)]
    return {"recipient_requests": requests, "delivery_audit_log": log}, [
        (1, at(minutes=5), at(minutes=5), 2, at(minutes=6), at(minutes=30)),
        (2, at(minutes=6), None, 0, None, None),
    ]


@example
def client_disclosures():
    facts = [
        make_portfolio(),
        make_portfolio(region="South", month_date=march_date(4)),
        make_portfolio(region="East"),
    ]
    facts.append(make_portfolio(client_name="", month_date=APR))
    deliveries = [
        (1, "North", 0),
        (1, "South", 1),
        (2, "South", 0),
        (3, "South", 1),
        (4, None, 2),
    ]
    log = [
        make_delivery(n, at(days=day), region_filter=region)
        for n, region, day in deliveries
    ]
    log.append(make_delivery(5, at(), email="r1@test.example"))
    return {"portfolio_data": facts, "delivery_audit_log": log}, [
        ("Alder", 3, 2, 3, at(), at(days=1)),
        ("", 1, 0, 0, None, None),
    ]


@example
def audit_review_sample():
    stratum_sizes = {"SUCCESS": 101, "FAILED": 100, "SKIPPED": 1}
    log = []
    expected = []
    for (status, stratum_size), sample_size in zip(
        stratum_sizes.items(), (2, 1, 1), strict=True
    ):
        ids = sorted(
            map(str, range(stratum_size)),
            key=lambda n: hashlib.sha256(b"review:" + n.encode()).digest(),
        )
        log += [
            make_delivery(1, at(days=day), status, delivery_id=n)
            for n in sorted(ids)
            for day in (1, 0)
        ]
        expected += [
            (status, index + 1, ids[index], at(), stratum_size)
            for index in range(sample_size)
        ]
    return {"delivery_audit_log": log}, expected


@example
def recipient_identity_groups():
    config = [
        recipient(n, email=email)
        for n, email in ((3, " A@x "), (2, "b@x"), (7, " "), (8, ""))
    ]
    log = [make_delivery(5, at(), "FAILED", email=email) for email in ("a@x", "B@x")]
    return {"recipient_config": config, "delivery_audit_log": log}, [
        *((recipient_id, 2, 3, 2) for recipient_id in (2, 3, 5)),
        (7, 7, 1, 0),
        (8, 8, 1, 0),
    ]


@example
def config_validation():
    shared_fields = {"email": "same@test.example", "filter_value": None}
    config = [
        recipient(1),
        recipient(1),
        recipient(2, **shared_fields),
        recipient(3, **shared_fields),
    ]
    config.append(
        recipient(4, report_type="other", format="csv", email="a@b@c", filters="{}")
    )
    config.append(recipient(5, email="r1@test.example", is_active=False, filters=""))
    return {"recipient_config": config, "portfolio_data": [make_portfolio()]}, [
        (1, "repeated_id", 2),
        *(
            (n, issue, 1)
            for n in (2, 3)
            for issue in ("empty_report", "double_subscription")
        ),
        *(
            (4, issue, 1)
            for issue in (
                "unknown_report",
                "unknown_format",
                "bad_address",
                "bad_filters",
            )
        ),
    ]


@example
def filter_usage():
    filters_json = conditions(("size", "~", "1"), ("size", "~", "2"))
    config = [recipient(1, filters=filters_json)] * 2 + [
        recipient(2, filters=filters_json, is_active=False)
    ]
    config.append(recipient(3, filters=filters_json[:-1] + ', {"column": "size"}]'))
    return {"recipient_config": config}, [(SUMMARY, "size", "~", 6, 2, 1, 2)]


@example
def fact_validation():
    invalid_row = make_portfolio(
        collection_rate=1.01, collected_eur=-1.0, total_outstanding_eur=0.0
    )
    facts = [
        invalid_row,
        invalid_row,
        make_portfolio(collection_rate=1.0),
        make_portfolio(month_date=JAN, collection_rate=0.0),
    ]
    return {"portfolio_data": facts, RESULTS: [make_collection(new_cases=0)]}, [
        ("portfolio_data", "North", 4, 1, 1, 2, 2, 2),
        (RESULTS, "North", 1, 0, 0, 0, 0, 1),
    ]


@example
def region_coverage():
    facts = [make_portfolio(region=name) for name in ("Öst", "öst", "öst")]
    config = [
        recipient(1, filter_value=value) for value in ("Öst", " ÖST ", "West", None)
    ]
    return {"portfolio_data": facts, "recipient_config": config}, [
        (SUMMARY, "Öst", 1, 1, "covered", None),
        (SUMMARY, "öst", 2, 0, "unsubscribed", None),
        (SUMMARY, " ÖST ", 0, 1, "no_data", "öst"),
        (SUMMARY, "West", 0, 1, "no_data", None),
    ]


@example
def portfolio_rollup():
    card_row = make_portfolio(
        portfolio_type="Card", total_outstanding_eur=0.0, collection_rate=1.0
    )
    totals = 3, 1, 30, 2000.0, 750.0, 0.5, 0.375
    return {"portfolio_data": [make_portfolio(), make_portfolio(), card_row]}, [
        (0, FEB, "North", "Consumer", 2, 1, 20, 2000.0, 500.0, 0.25, 0.25),
        (0, FEB, "North", "Card", 1, 1, 10, 0.0, 250.0, 1.0, None),
        (1, FEB, "North", None, *totals),
        (2, FEB, None, None, *totals),
        (3, None, None, None, *totals),
    ]


@example
def latest_portfolio_balances():
    balances = [
        ("A", PRIOR_YEAR_FEB, 9),
        ("A", FEB, 4),
        ("A", FEB, 5),
        ("B", JAN, 5),
        ("C", FEB, 1),
    ]
    facts = [
        make_portfolio(client_name=c, month_date=m, total_outstanding_eur=b)
        for c, m, b in balances
    ]
    return {"portfolio_data": facts}, [
        ("North", "A", "Consumer", FEB, 5.0, PRIOR_YEAR_FEB, 9.0, -4.0, 1),
        ("North", "B", "Consumer", JAN, 5.0, None, None, None, 1),
        ("North", "C", "Consumer", FEB, 1.0, None, None, None, 3),
    ]


@example
def portfolio_balance_percentiles():
    facts = [
        make_portfolio(total_outstanding_eur=balance) for balance in (110, -10, 0, 10)
    ]
    return {"portfolio_data": [*facts, make_portfolio(region="South")]}, [
        ("North", 4, 5.0, 80.0, 107.0),
        ("South", 1, 1000.0, 1000.0, 1000.0),
    ]


@example
def collection_trend():
    monthly_amounts = [(PRIOR_YEAR_FEB, 1), (JAN, 10), (FEB, 15), (FEB, 15), (APR, 50)]
    return {
        RESULTS: [
            make_collection(month_date=m, total_collected_eur=eur)
            for m, eur in monthly_amounts
        ]
    }, [
        ("North", PRIOR_YEAR_FEB, 1.0, None, None, 1.0, 15),
        ("North", JAN, 10.0, None, None, 10.0, 30),
        ("North", FEB, 30.0, 10.0, 1.0, 20.0, 60),
        ("North", APR, 50.0, None, None, 40.0, 75),
    ]


@example
def region_month_scorecard():
    facts = [make_portfolio(), make_portfolio(), make_portfolio(month_date=JAN)]
    return {
        "portfolio_data": facts,
        RESULTS: [make_collection()] * 3 + [make_collection(month_date=MAR)],
    }, [
        ("North", JAN, 1, 10, 1000.0, 0, None, None, None),
        ("North", FEB, 2, 20, 2000.0, 3, 3, 15000.0, 7.5),
        ("North", MAR, 0, None, None, 1, 1, 5000.0, None),
    ]


@example
def collection_forecast():
    monthly_amounts = [(JAN, 40), (FEB, 20), (FEB, 40), (APR, 10)]
    collection_rows = [
        make_collection(month_date=month, total_collected_eur=eur)
        for month, eur in monthly_amounts
    ]
    collection_rows += [
        make_collection(region="South", month_date=month) for month in (JAN, FEB, FEB)
    ]
    return {RESULTS: collection_rows}, [
        ("North", MAY, 0.0, 3),
        ("North", JUN, -10.0, 3),
        ("North", JUL, -20.0, 3),
    ]


@example
def address_digest():
    config = [recipient(1, email=" A@x"), recipient(2, email="a@x", format="CSV")]
    config += [
        recipient(3, email="a@X", filter_value=None),
        recipient(4, is_active=False),
    ]
    return {"recipient_config": config, "portfolio_data": [make_portfolio()] * 2}, [
        ("a@x", 1, SUMMARY, None, 1, 0, None, 2, 2),
        ("a@x", 2, SUMMARY, "North", 2, 2, 500.0, 2, 2),
    ]


@example
def shared_slices():
    config = [recipient(1, format="csv")] * 2 + [recipient(2, format="Excel")]
    config += [
        recipient(3, filter_value=None, format="CSV"),
        recipient(4, report_type="other"),
    ]
    return {"recipient_config": config, "portfolio_data": [make_portfolio()] * 2}, [
        (SUMMARY, "North", 3, 2, False, True, 2, 6),
        (SUMMARY, None, 1, 1, True, False, 0, 0),
    ]


@example
def changed_report_refresh():
    config = [
        recipient(n, filter_value=name)
        for n, name in enumerate(["North", "New", "South"])
    ]
    facts = [
        make_portfolio(),
        make_portfolio(),
        make_portfolio(client_name="Birch"),
        make_portfolio(region="South"),
    ]
    feed = [
        make_feed_line(1),
        make_feed_line(2, total_outstanding_eur="7"),
        make_feed_line(3, region="New"),
    ]
    feed.append(make_feed_line(4, region="South", total_cases="1.5"))
    return {
        "recipient_config": config,
        "portfolio_data": facts,
        "portfolio_feed": feed,
    }, [
        (0, "North", 1, 3, 2, 3000.0, 1007.0),
        (1, "New", 1, 0, 1, None, 1000.0),
    ]


@example
def distribution_catch_up():
    log = [
        make_delivery(1, at(), "DRY_RUN"),
        make_delivery(2, at(), "FAILED"),
        make_delivery(3, at(hours=-7)),
    ]
    config = [recipient(1), recipient(2), recipient(3, report_type="other")]
    return {
        "delivery_audit_log": log,
        "recipient_config": config,
        "portfolio_data": [make_portfolio()],
    }, [
        ("DEL-20250401070000-2", 2, "r2@test.example", SUMMARY, "failed", 1, "DRY_RUN"),
        ("DEL-20250401070000-3", 3, "r3@test.example", "other", "missed", 0, "FAILED"),
    ]


@example
def run_summary():
    config = [
        recipient(1),
        recipient(1),
        recipient(2),
        recipient(3),
        recipient(4, report_type="x"),
    ]
    rejections = [
        {"email": f"r{n}@test.example", "error_text": "no"} for n in (1, 1, 2)
    ]
    allowlist = [recipient(1), recipient(1), recipient(3)]
    return {
        "recipient_config": config,
        "live_addresses": allowlist,
        "mail_rejections": rejections,
    }, [(2, 3, 5)]


@example
def supplier_statements():
    line_item = {
        "l_orderkey": 1,
        "l_suppkey": 1,
        "l_quantity": 2.0,
        "l_extendedprice": 100.0,
    }
    discounted_item = line_item | {
        "l_discount": 0.1,
        "l_shipdate": datetime(2025, 1, 1, 23, 59),
    }
    line_items = [*[line_item] * 100, discounted_item, line_item | {"l_suppkey": None}]
    return {
        "supplier": [{"s_suppkey": 1, "s_name": "One"}, {"s_suppkey": 2}],
        "lineitem": line_items,
    }, [
        (1, "One", "Supplier Statement", 101, 100, 202.0, 90.0, 0.1, JAN),
        (2, None, "Supplier Statement", 0, 0, None, None, None, None),
    ]


@example
def overview():
    config = [
        recipient(1),
        recipient(1),
        recipient(2, is_active=False, report_type="x", region="hq"),
    ]
    log = [
        make_delivery(1, at()),
        make_delivery(1, at(), "FAILED"),
        make_delivery(1, at(seconds=1.9), "SKIPPED"),
    ]
    return {"recipient_config": config, "delivery_audit_log": log}, [
        (3, 2, 2, 2, 3, 1, 1, 0, "2025-03-03T06:00:01")
    ]


# Jobs whose output tables are also read back and verified.
WRITER_JOBS = ("changed_report_refresh", "distribution_catch_up", "supplier_statements")


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    return tmp_path_factory.mktemp("examples")


@pytest.fixture(scope="module")
def results(spark, work):
    def run_job(name):
        input_tables, _ = EXAMPLES[name]
        source = write_tables(
            work / name, {table: input_tables.get(table.name, ()) for table in TABLES}
        )
        output_args = [str(work / name / "output")] if name in WRITER_JOBS else []
        return collect_rows(JOBS[name](spark, source, *output_args))

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    rows, (_, expected) = results[name].result(), EXAMPLES[name]
    assert_same_rows(
        rows, [dict(zip(rows[0], values, strict=True)) for values in expected]
    )


def test_report_refresh_writes_html_with_updated_metrics(spark, results, work):
    output_df = spark.read.parquet(str(work / "changed_report_refresh" / "output"))
    html_by_recipient = dict(output_df.select("recipient_id", "html").collect())
    assert (
        html_by_recipient.keys() == {0, 1} and "<dd>€1,007</dd>" in html_by_recipient[0]
    )


def test_supplier_statements_are_written(spark, results, work):
    output_df = spark.read.parquet(str(work / "supplier_statements" / "output"))
    html_by_recipient = dict(output_df.select("recipient_id", "html").collect())
    assert (
        "first 100 of 101 rows" in html_by_recipient[1]
        and "<td>" not in html_by_recipient[2]
    )


def test_catch_up_appends_to_audit_log_copy(spark, results, work):
    path = work / "distribution_catch_up" / "output" / "delivery_audit_log.parquet"
    log = sorted(
        collect_rows(spark.read.parquet(str(path))), key=lambda row: row["delivery_id"]
    )
    assert_same_rows(
        log[:3], EXAMPLES["distribution_catch_up"][0]["delivery_audit_log"]
    )
    appended = [(row["recipient_id"], row["status"]) for row in log[3:]]
    assert appended == [(2, "DRY_RUN"), (3, "FAILED")]
