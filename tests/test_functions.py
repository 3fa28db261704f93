import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, struct
from pyspark.sql.types import StructField, StructType

from slicepost.functions import deliveries, filters, numbers, sql, text, times
from slicepost.plans import DEFAULT_RUN_TIME
from slicepost.reports.catalog import CLIENT_EXPOSURE
from slicepost.reports.definition import SLICE_ID, Kpi
from slicepost.sources.tables import DOUBLE, PORTFOLIOS, RECIPIENTS
from tests.samples import conditions, make_portfolio, recipient
from tests.support import configured, frame

X = "x"
DOUBLE_FIELD = StructField(X, DOUBLE)


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    column = expr(expression) if isinstance(expression, str) else expression
    return [result for (result,) in df.select(column).collect()]


@pytest.fixture(scope="module")
def doubles():
    rng = random.Random(1)
    ties = [step / 200 for step in range(-600, 600)]
    random_values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-5, 15), 8) for _ in range(3000)
    ]
    return [*ties, *random_values, 31000000.0, 1e-7, 70859993527041.6]


def test_safe_percent_rounds_half_away_from_zero_and_handles_zero_divisor(spark):
    percent = numbers.safe_percent("100", X)
    divisors = [1600.0, -1600.0, 0.0, 50.0]
    assert evaluate(spark, "double", divisors, percent) == [6.3, -6.3, None, 200]


def test_amount_rounding_uses_exact_binary_value(spark, doubles):
    formatted = evaluate(
        spark, "double", doubles, numbers.format_double(X, numbers.AMOUNT)
    )
    assert formatted == [f"{value:,.2f}" for value in doubles]


def test_fast_paths_match_decimal_rounding(spark, doubles):
    values = [*doubles, *(step / 10_000 for step in range(-2000, 12_000))]
    formatted = evaluate(
        spark, "double", values, numbers.format_double(X, numbers.RATE)
    )
    assert formatted == [
        f"{value * 100 if value < 1 else value:.1f}%" for value in values
    ]

    percent_pair = struct(
        numbers.safe_percent(X, "100"), F.round(col(X) / 100 * 100, 1)
    )
    assert all(
        repr(a) == repr(b) for a, b in evaluate(spark, "double", values, percent_pair)
    )
    matches_decimal_cast = (
        f"{numbers.to_exact_decimal(DOUBLE_FIELD)} = CAST({X} AS DECIMAL(38, 6))"
    )
    assert all(evaluate(spark, "double", values, matches_decimal_cast))


def test_sql_literal_round_trips_special_characters(spark):
    constant = "it's \\ ${spark.app.name} {x} `é` \r\n"
    expression = sql.template(
        "{{{value}}}: {x}", value=sql.literal(constant), x=sql.quoted(X)
    )
    assert evaluate(spark, "string", ["a", None], expression) == [
        f"{{{constant}}}: a",
        None,
    ]


def test_plain_text_is_the_shortest_decimal_without_an_exponent(spark, doubles):
    doubles = [
        *doubles,
        2e23,
        -2e23,
        1e23,
        2.82879384806159e17,
        1e16,
        2.0**62,
        1.7976931348623157e308,
    ]
    formatted = evaluate(spark, "double", doubles, numbers.plain_text(DOUBLE_FIELD))
    assert [Decimal(value) for value in formatted] == [
        Decimal(repr(value)) for value in doubles
    ]
    assert all("." in value and "E" not in value for value in formatted)


def test_formatting_handles_non_finite_values(spark):
    expression = f"array({numbers.plain_text(DOUBLE_FIELD)}, {numbers.format_double(X, numbers.AMOUNT)})"
    assert all(
        all(formatted)
        for formatted in evaluate(spark, "double", [math.nan, -math.inf], expression)
    )


@pytest.mark.parametrize(
    ("style", "expected"),
    [
        (None, ["0.50", "1.00", "1,234.50", "-"]),
        (numbers.RATE, ["50.0%", "1.0%", "1234.5%", "-"]),
        (numbers.FRACTION, ["50.0%", "100.0%", "123450.0%", "-"]),
        (numbers.PERCENT, ["0.5%", "1.0%", "1234.5%", "-"]),
        (numbers.ONE_DECIMAL, ["0.5", "1.0", "1,234.5", "-"]),
        (numbers.EUROS, ["€0", "€1", "€1,234", "-"]),
    ],
)
def test_cell_styles(spark, style, expected):
    cell = numbers.format_cell(DOUBLE_FIELD, style)
    assert evaluate(spark, "double", [0.5, 1.0, 1234.5, None], cell) == expected


def test_exact_mean_rounding_distinguishes_ties_from_near_ties(spark):
    billion = 10**9
    totals = [
        Decimal(total)
        for total in ("2500000000", "2500000000.000001", "3500000000", "-1")
    ]
    mean = numbers.format_exact(X, str(billion), numbers.EUROS)
    assert evaluate(spark, "decimal(38,6)", totals, mean) == ["€2", "€3", "€4", "€0"]


@pytest.mark.parametrize(
    ("values", "shown"),
    [
        ([1.0, 1e40], f"€{10**40:,}"),
        ([9e31, 9e31], f"€{18 * 10**31:,}"),
        ([1.0, math.inf], "€∞"),
    ],
)
def test_sums_handle_decimal_overflow(spark, values, shown):
    total = Kpi("total", "sum", X).text(StructType([DOUBLE_FIELD]))
    assert evaluate(spark, "double", values, total) == [shown]
    facts_df = frame(
        spark, PORTFOLIOS, [make_portfolio(collected_eur=value) for value in values]
    )
    exposure_df = CLIENT_EXPOSURE.rows(facts_df.withColumn(SLICE_ID, col("region")))
    assert exposure_df.first().collected_eur == sum(values)


def test_parse_strict_returns_null_for_malformed_values(spark):
    values = [
        "-12",
        "12\n",
        " 12",
        "1e3",
        "1.5",
        "1234567890",
        "2024-02-29",
        "2025-02-29",
    ]
    parse_exprs = (
        expr(text.parse_strict(X, data_type)) for data_type in ("int", "double", "date")
    )
    parsed = evaluate(spark, "string", values, struct(*parse_exprs))
    all_null = (None, None, None)
    assert [tuple(row) for row in parsed] == [
        (-12, -12.0, None),
        all_null,
        all_null,
        all_null,
        (None, 1.5, None),
        (None, 1234567890.0, None),
        (None, None, date(2024, 2, 29)),
        all_null,
    ]


def test_spark_and_python_label_formatting_match(spark):
    names = ["total_outstanding_eur", "Portfolio_SUMMARY", "x"]
    expected = ["Total Outstanding Eur", "Portfolio Summary", "X"]
    assert evaluate(spark, "string", names, text.format_label(X)) == expected
    assert [text.label(name) for name in names] == expected


def test_filters_must_be_a_single_strict_json_array(spark):
    valid_json = conditions(("region", "=", "North"))
    # The malformed inputs are synthetic test data.
    cases = {
        valid_json: (1, True),
        f" {valid_json}\n": (1, True),
        "[]": (0, True),
        '[{"column": "a", "operator": "=", "value": 5}]': (1, False),
        '[{"column": "a"}, {}]': (2, False),
        valid_json + "]": (0, False),
        valid_json + ', "x"': (0, False),
        valid_json[1:-1]: (0, False),
        valid_json.replace('"', "'"): (0, False),
        '"[]"': (0, False),
        "[null]": (0, False),
        "[[]]": (0, False),
        "[], []": (0, False),
        "null": (0, False),
        valid_json[:-1] + ", 1]": (0, False),
        '[{"column": "a", "operator": "=", "value": null}]': (1, False),
        '[{"column": "a", "operator": "=", "value": 5, "value": ""}]': (1, True),
        "": (0, False),
        None: (0, False),
    }
    parsed = filters.read_filters(X)
    parse_summary = struct(size(parsed["conditions"]), parsed["complete"])
    assert [
        tuple(row) for row in evaluate(spark, "string", cases, parse_summary)
    ] == list(cases.values())


@pytest.mark.parametrize("zone", ["UTC", "Europe/Stockholm", "Pacific/Kiritimati"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    # 02:30 falls in Stockholm's daylight saving gap on this date.
    timestamps = [
        datetime(2025, 3, 30, 2, 30, 5, 999999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    conversions = struct(
        times.iso_text(X), times.format_long_date(X), times.local_date(X, "CET")
    )
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert [
            tuple(row) for row in evaluate(spark, "timestamp", timestamps, conversions)
        ] == [
            ("2025-03-30T02:30:05", "March 30, 2025", date(2025, 3, 30)),
            ("1969-12-31T23:30:00", "December 31, 1969", date(1970, 1, 1)),
        ]


def test_delivery_ids_subjects_and_attachment_names(spark):
    rows = [recipient(2, format="CSV"), recipient(3, format="csv", filter_value=None)]
    column_builders = (
        deliveries.delivery_id,
        deliveries.subject_line,
        deliveries.attachment_name,
    )
    run_time = lit(DEFAULT_RUN_TIME)
    result_df = frame(spark, RECIPIENTS, rows).select(
        *(build(run_time) for build in column_builders)
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (
            "DEL-20250401070000-2",
            "Portfolio Summary — North — April 2025",
            "portfolio_summary_North_20250401.csv",
        ),
        ("DEL-20250401070000-3", "Portfolio Summary — - — April 2025", None),
    ]


def test_normalize_error_masks_addresses_and_numbers(spark):
    errors = [" 550 5.1.1\t<a1@b.example>:  unknown\r\n", " \n", None]
    normalized = evaluate(spark, "string", errors, deliveries.normalize_error(X))
    assert normalized == ["# #.#.# <address> unknown", "(none)", "(none)"]
