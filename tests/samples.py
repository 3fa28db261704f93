"""Test data builders. All names, addresses, numbers and malformed strings are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta

from slicepost.sources import tables as t

TABLES = (
    t.RECIPIENTS,
    t.PORTFOLIOS,
    t.COLLECTIONS,
    t.AUDIT_LOG,
    t.REQUESTS,
    t.PORTFOLIO_FEED,
    t.LIVE_ADDRESS_ALLOWLIST,
    t.MAIL_REJECTIONS,
    t.MAILING_LISTS,
    t.SUPPLIERS,
    t.ORDER_LINES,
)

MONDAY = datetime(2025, 3, 3, 6, tzinfo=UTC)

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'Birch, "B" & <Cö>',
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "=1+1",
    "back\\slash (bracket",
    "Ωμλ 𝒱 Łódź Αθήνα",
    "～ wide",
    "bell\x07 and _x0041_",
    "</td><script>alert('x')</script>",
    "long " * 260,
]

SPECIAL_CHARS_REGION = "O'Hara/Bay, É & <Co>"


def at(**offset) -> datetime:
    return MONDAY + timedelta(**offset)


def conditions(*triples: tuple[str, str, str]) -> str:
    return json.dumps(
        [dict(zip(("column", "operator", "value"), c, strict=True)) for c in triples]
    )


def recipient(number: int, **changes) -> dict:
    return {
        "recipient_id": number,
        "recipient_name": f"Recipient {number}",
        "email": f"r{number}@test.example",
        "company": "Example",
        "region": "HQ",
        "report_type": "portfolio_summary",
        "filter_column": "region",
        "filter_value": "North",
        "filters": "[]",
        "format": "PDF",
        "is_active": True,
        "updated_at": None,
    } | changes


def make_portfolio(**changes) -> dict:
    return {
        "region": "North",
        "client_name": "Alder",
        "portfolio_type": "Consumer",
        "total_cases": 10,
        "total_outstanding_eur": 1000.0,
        "collected_eur": 250.0,
        "collection_rate": 0.25,
        "avg_days_to_collect": 40,
        "month_date": date(2025, 2, 1),
    } | changes


def make_collection(**changes) -> dict:
    return {
        "region": "North",
        "month_date": date(2025, 2, 1),
        "new_cases": 16,
        "closed_cases": 1,
        "total_collected_eur": 5000.0,
        "recovery_rate": 0.5,
        "avg_resolution_days": 41,
        "top_performer": "Agent A",
    } | changes


def make_delivery(
    number: int, timestamp: datetime, status: str = "SUCCESS", **changes
) -> dict:
    return {
        "delivery_id": f"DEL-{timestamp:%Y%m%d%H%M%S}-{number}",
        "recipient_id": number,
        "recipient_name": f"Recipient {number}",
        "email": f"r{number}@test.example",
        "report_type": "portfolio_summary",
        "region_filter": "North",
        "format": "PDF",
        "row_count": 10,
        "file_size_bytes": 4000,
        "status": status,
        "error_message": None,
        "delivered_at": timestamp,
        "execution_duration_ms": 100,
    } | changes


def make_request(
    number: int, action: str, target_id: int | None = None, **fields
) -> dict:
    base_fields = {"request_id": number, "action": action, "recipient_id": target_id}
    return base_fields | {"requested_at": at(minutes=number)} | fields


def create(number: int, **fields) -> dict:
    required = ("recipient_name", "email", "company", "region", "report_type", "format")
    return make_request(
        number,
        "create",
        **{name: recipient(number)[name] for name in required} | fields,
    )


def make_feed_line(number: int, **changes) -> dict:
    string_fields = {name: str(value) for name, value in make_portfolio().items()}
    return {"line_id": number, "sent_at": at(minutes=number), **string_fields} | changes


def odd_tables() -> dict[t.Table, list[dict]]:
    """Build all tables with skewed keys, duplicates, ties, nulls, edge-case text and bad filters."""
    rng = random.Random(7)
    tables = {
        t.RECIPIENTS: _make_edge_case_recipients(rng),
        t.PORTFOLIOS: _make_edge_case_portfolios(rng),
        t.COLLECTIONS: _make_edge_case_collections(rng),
        t.AUDIT_LOG: _make_edge_case_audit_log(rng),
        t.REQUESTS: make_random_requests(
            rng, 160, targets=[None, 1, 1, 1, *range(1, 75)]
        ),
        t.PORTFOLIO_FEED: _make_edge_case_feed(),
        t.LIVE_ADDRESS_ALLOWLIST: [
            {"email": f"r{n}@test.example"} for n in range(1, 60) if n % 5
        ],
        t.MAIL_REJECTIONS: [
            {"email": "r2@test.example", "error_text": "550 no such user"},
            {"email": "r2@test.example", "error_text": "451 try\nlater"},
            {"email": "r3@test.example", "error_text": "𝒱" * 600},
            {"email": "r5@test.example", "error_text": "never reached"},
            {"email": "r6@test.example", "error_text": ""},
        ],
        t.MAILING_LISTS: _make_edge_case_mailing_lists(),
        t.ORDER_LINES: _make_edge_case_order_lines(rng),
    }
    with_duplicates = {table: rows + rows[::7] for table, rows in tables.items()}
    suppliers = [
        {"s_suppkey": n, "s_name": name}
        for n, name in enumerate(["A & B", None, "Idle"])
    ]
    return with_duplicates | {t.SUPPLIERS: suppliers}


def make_random_requests(rng: random.Random, count: int, targets: list) -> list[dict]:
    actions = (
        ["create"] * 3
        + ["update"] * 6
        + ["toggle"] * 6
        + ["bulk_toggle", "delete", "UPDATE"]
    )
    requests = []
    for number in range(count):
        action = rng.choice(actions)
        fields = {
            "requested_at": at(minutes=rng.randrange(count // 2)),
            "recipient_id": rng.choice(targets),
            "email": rng.choice([None, "", "a@test.example", "b@test.example"]),
            "filter_column": rng.choice([None, "", "client_name"]),
            "filter_value": rng.choice([None, None, "", "South", 'Q"é𝒱\\\n/']),
            "filters": rng.choice([None, None, "", "[]", "[ ]", "[{broken"]),
            "is_active": rng.choice([None, True, True, False]),
        }
        base_request = (
            create(number) if action == "create" else make_request(number, action)
        )
        requests.append(base_request | fields)
    return requests


def _make_edge_case_recipients(rng: random.Random) -> list[dict]:
    filters = [
        None,
        "",
        " [ ] ",
        conditions(("region", "=", "South")),
        conditions(("portfolio_type", "=", "Card"), ("total_cases", ">=", "100")),
        conditions(("total_cases", ">=", "100"), ("portfolio_type", "=", "Card")),
        conditions(("region", "=", "North"), ("region", "=", "South")),
        conditions(
            ("total_outstanding_eur", ">", "1600"),
            ("total_outstanding_eur", "<=", "9000"),
        ),
        conditions(("collected_eur", "<", "0")),
        conditions(("collected_eur", "=", "-0")),
        conditions(("month_date", ">=", "2025-01-01")),
        conditions(("client_name", ">", "～")),
        conditions(("region", "!=", "North"), ("region", "!=", "Hundred")),
        conditions(("region", "=", "x' OR '1'='1")),
        conditions(("Region", "=", "North")),
        conditions(("region", "like", "N%")),
        conditions(("total_cases", ">", "1e2")),
        conditions(("total_cases", ">", "5\n")),
        conditions(("month_date", "=", "2025-02-30")),
        conditions(("region", "=", "North")) + " trailing",
        conditions(("region", "=", "North")) + "]",
        conditions(("region", "=", "North"))[1:-1],
        conditions(("region", "=", "North"))[:-2],
        conditions(("region", "=", "North")).replace('"', "'"),
        conditions(("region", "=", "North")).replace("}", ",}"),
        conditions(("region", "=", "North")).replace("}", ', "note": [1, {}]}'),
        '[{"column": "total_cases", "operator": ">", "value": 5}]',
        '[{"column": "region", "operator": "="}]',
        "[null]",
        "[1]",
    ]
    column_filters = [
        ("portfolio_type", "Card"),
        ("total_cases", "100.0"),
        ("total_cases", "many"),
        ("total_cases", None),
        ("month_date", "2025-01-01"),
        ("month_date", "2025-1-1"),
        ("no_such_column", "North"),
        ("", "North"),
        (None, "South"),
    ]
    values = [
        None,
        "",
        "north",
        " North",
        "Nowhere",
        "Hundred",
        "Hundred One",
        SPECIAL_CHARS_REGION,
    ]
    overrides = [
        *({"filters": text} for text in filters),
        *(
            {"filter_column": column, "filter_value": value}
            for column, value in column_filters
        ),
        *({"filter_value": value} for value in values * 2),
        *(
            {"filter_value": v, "report_type": "collection_report"}
            for v in ["North"] * 4 + values
        ),
        {"report_type": "client_exposure"},
        {"report_type": "client_exposure", "filter_value": None},
        {"report_type": "Portfolio_Summary"},
        {"report_type": "a_very_long_name_" * 40},
        {"email": "R1@Test.Example ", "format": "csv"},
        {"email": "no-at-sign", "is_active": False},
        {"email": "r1@test.example", "format": "CSV"},
        {"email": "", "recipient_id": 4, "is_active": False},
        {"recipient_id": 4, "recipient_name": EDGE_CASE_TEXTS[-2], "company": "A & B"},
    ]
    formats = ["PDF", "CSV", "Excel"]
    return [
        recipient(
            number, format=formats[number % 3], region=rng.choice(["HQ", "hq", "Å"])
        )
        | override
        for number, override in enumerate(overrides, start=1)
    ]


def _make_edge_case_portfolios(rng: random.Random) -> list[dict]:
    row_counts = {
        "North": 240,
        "Hundred": 87,
        "Hundred One": 89,
        "South": 9,
        "north ": 2,
        "": 1,
    }
    regions = [
        name
        for name, count in (row_counts | {SPECIAL_CHARS_REGION: 5}).items()
        for _ in range(count)
    ]
    rows = [
        make_portfolio(
            region=region,
            client_name=rng.choice(["Alder"] * 6 + EDGE_CASE_TEXTS),
            portfolio_type=rng.choice(["Consumer", "Card"]),
            total_cases=rng.choice([0, 20, 100, 1234567, -3]),
            total_outstanding_eur=rng.choice(
                [0.0, 0.0, 1600.0, 2000.005, 31000000.0, 8999.99]
            ),
            collected_eur=rng.choice([0.0, 100.0, -56.125, 10.0, 2000.0, 0.015]),
            collection_rate=rng.choice([0.0, 0.0625, 0.005, 0.75, 1.0, 61.0, -0.2]),
            avg_days_to_collect=rng.randrange(120),
            month_date=rng.choice(
                [date(2024, 2, 1), *(date(2025, m, 1) for m in (1, 2, 4))]
            ),
        )
        for region in regions
    ]
    return (
        rows + [make_portfolio(month_date=date(2025, 3, 12), client_name="Late")] * 60
    )


def _make_edge_case_collections(rng: random.Random) -> list[dict]:
    return [
        make_collection(
            region=rng.choice(
                ["North"] * 5 + ["South", "East", "West", "", SPECIAL_CHARS_REGION]
            ),
            month_date=date(
                rng.choice([2024, 2025]), rng.randint(1, 6), rng.choice([1, 1, 15])
            ),
            new_cases=rng.choice([0, 16, 200, 2_000_000_000]),
            closed_cases=rng.choice([0, 1, 250, -2_000_000_000]),
            total_collected_eur=rng.choice([0.0, -56.5, 2500.5, 12345678.9]),
            recovery_rate=rng.choice([0.0, 0.2505, 0.9, 1.0, 55.0]),
            avg_resolution_days=rng.randrange(90),
            top_performer=rng.choice(EDGE_CASE_TEXTS),
        )
        for _ in range(90)
    ]


def _make_edge_case_audit_log(rng: random.Random) -> list[dict]:
    errors = [
        None,
        "",
        " \t",
        "550 <a@b.example> unknown",
        "Timeout after\r\n30s",
        "code 4.2.1",
    ]
    rows = []
    for _ in range(700):
        recipient_id = rng.choice([1] * 8 + [2, 3, 4, 5, 6, 7, 8, 9, 73, 900, 901, 902])
        delivered_at = at(
            days=rng.randrange(30),
            minutes=rng.choice([0, 0, 1, 5, 35, 66, 17 * 60 + 30, 18 * 60]),
            microseconds=rng.choice([0] * 9 + [1]),
        )
        shared_emails = {
            5: "r6@test.example",
            900: " R6@test.example",
            901: " ",
            902: "",
        }
        default_email = f"r{recipient_id}@test.example"
        rows.append(
            make_delivery(
                recipient_id,
                delivered_at,
                rng.choice(
                    ["SUCCESS"] * 4 + ["FAILED"] * 5 + ["DRY_RUN", "SKIPPED", "success"]
                ),
                email=rng.choice(
                    [default_email, shared_emails.get(recipient_id, default_email)]
                ),
                report_type=rng.choice(
                    ["portfolio_summary"] * 4 + ["collection_report", "other"]
                ),
                region_filter=rng.choice(["North"] * 3 + [None, "South", "Hundred"]),
                format=rng.choice(["PDF", "PDF", "CSV", "Excel"]),
                row_count=rng.choice([None, 0, 50, 100, 100, 150, 151]),
                file_size_bytes=rng.choice([None, 4000, 9000, 2_000_000_000]),
                error_message=rng.choice(errors),
                execution_duration_ms=rng.choice([None, rng.randrange(900)]),
            )
        )
    return rows


def _make_edge_case_feed() -> list[dict]:
    overrides = [
        {"client_name": "New"},
        {"client_name": "New", "total_cases": "11"},
        {"client_name": "New", "total_cases": "12 "},
        {"client_name": "Late", "month_date": "2025-03-12", "sent_at": MONDAY},
        {
            "client_name": "Late",
            "month_date": "2025-03-12",
            "sent_at": MONDAY,
            "total_cases": "-0",
        },
        {"region": "Nowhere", "client_name": ""},
        {"region": None, "total_cases": None},
        {"total_cases": "1234567890"},
        {"total_cases": "٣"},
        {"total_outstanding_eur": "12 480,50"},
        {"collected_eur": "NaN"},
        {"collected_eur": "5."},
        {"collection_rate": "61%"},
        {"avg_days_to_collect": "4\n"},
        {"month_date": "2025-02-30"},
        {"month_date": "0000-01-01"},
        {"month_date": "2025-02-01T00"},
    ]
    return [
        make_feed_line(number, **override) for number, override in enumerate(overrides)
    ]


def _make_edge_case_mailing_lists() -> list[dict]:
    chain = ["r1", *(f"list{depth}" for depth in range(11))]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((name, f"box-{name}") for name in chain),
        ("list10", "list2"),
        ("list0", "box-list9"),
        ("r2", "r2"),
        ("r3", "list7"),
        ("r3", "r4"),
    ]
    return [
        {
            "list_address": f"{name}@test.example",
            "member_address": f"{member}@test.example",
        }
        for name, member in edges
    ]


def _make_edge_case_order_lines(rng: random.Random) -> list[dict]:
    return [
        {
            "l_orderkey": order_key,
            "l_suppkey": rng.choice([0, 0, 0, 0, 1, None, 99]),
            "l_quantity": rng.choice([None, 1.0, 17.0]),
            "l_extendedprice": rng.choice([None, 99.95, 1200.0]),
            "l_discount": rng.choice([None, 0.0, 0.07]),
            "l_shipdate": rng.choice(
                [None, datetime(1998, 1, 1, 23, 30), datetime(1997, 5, 5)]
            ),
        }
        for order_key in range(200)
    ]
