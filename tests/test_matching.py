import operator
import random
from collections import Counter
from datetime import date

import pytest

from slicepost.functions.filters import CONDITIONS_SCHEMA
from slicepost.operators.matching import (
    find_candidates,
    first_validation_error,
    match_filters,
)
from slicepost.plans import bursts
from slicepost.settings import MAX_BROADCAST_BYTES
from slicepost.sources.tables import PORTFOLIOS
from tests.samples import conditions, make_portfolio, recipient
from tests.support import configured, frame, get_executed_plan

COMPARISON_OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

VALUES = {
    "region": ["", "North", "Northern Isles", "Northern Isles ", "north", "～", "𝒱"],
    "client_name": ["Alder", "Birch"],
    "portfolio_type": ["Card", "Consumer"],
    "total_cases": [-5, 0, 20, 100, 101, 2_000_000_000],
    "collected_eur": [-1e25, -0.0, 0.0, 0.001, 1000.0, 1000.01, 1e25],
    "month_date": [
        date(1900, 1, 1),
        date(2025, 1, 1),
        date(2025, 1, 2),
        date(2500, 1, 1),
    ],
}


def make_random_case(seed):
    rng = random.Random(seed)
    rows = [
        make_portfolio(
            avg_days_to_collect=row_id, **{c: rng.choice(v) for c, v in VALUES.items()}
        )
        for row_id in range(150)
    ]

    def make_condition(column):
        return (
            column,
            rng.choice(list(COMPARISON_OPERATORS)),
            rng.choice(VALUES[column]),
        )

    filters = [
        [make_condition(c) for c in rng.choices(list(VALUES), k=3)] for _ in range(60)
    ]
    filters += [
        [make_condition(c) for _ in range(n)]
        for c in VALUES
        for n in (1, 2)
        for _ in range(12)
    ]
    filters.append([(column, "=", rows[0][column]) for column in VALUES])
    out_of_range = {"total_cases": (-1e30, 1e30), "client_name": ("", "Z")}
    filters += [
        [(c, op, value)]
        for c, bounds in out_of_range.items()
        for value in bounds
        for op in "<>"
    ]
    return rows, filters


def format_filter_value(value):
    return f"{value:f}" if isinstance(value, float) else str(value)


def make_input_dfs(spark, rows, filters):
    filter_rows = [
        (n, [(c, op, format_filter_value(v)) for c, op, v in f])
        for n, f in enumerate(filters)
    ]
    filters_df = spark.createDataFrame(
        filter_rows, f"filter_no int, conditions {CONDITIONS_SCHEMA}"
    )
    return frame(spark, PORTFOLIOS, rows), filters_df


def run_filter_matching(spark, rows, filters):
    matches_df = match_filters(*make_input_dfs(spark, rows, filters), "filter_no")
    return matches_df.select("filter_no", "avg_days_to_collect")


def brute_force_matches(rows, filters):
    return Counter(
        (filter_no, row["avg_days_to_collect"])
        for filter_no, predicates in enumerate(filters)
        for row in rows
        if all(
            COMPARISON_OPERATORS[op](row[column], value)
            for column, op, value in predicates
        )
    )


def test_match_filters_equals_brute_force(at_any_size, spark):
    rows, filters = make_random_case(1)
    matches_df = run_filter_matching(spark, rows, filters)
    assert Counter(map(tuple, matches_df.collect())) == brute_force_matches(
        rows, filters
    )
    assert "NestedLoop" not in get_executed_plan(matches_df)


def test_mixed_broadcast_and_shuffle_matching_equals_brute_force(spark):
    rows, filters = make_random_case(2)
    with configured(spark, {MAX_BROADCAST_BYTES.key: "20000"}):
        matches = run_filter_matching(spark, rows, filters).collect()
    assert Counter(map(tuple, matches)) == brute_force_matches(rows, filters)


def between(column, low, high):
    return [(column, ">=", low), (column, "<", high)]


SELECTIVE_FILTERS = {
    "equality and range": lambda n: [
        ("portfolio_type", "=", f"Type {n % 4}"),
        *between("total_outstanding_eur", 1e9 + n * 0.24, 1e9 + n * 0.24 + 0.2),
    ],
    "wide and narrow range": lambda n: between("total_cases", 0, 90)
    + between("avg_days_to_collect", n, n + 5),
    "two middling ranges": lambda n: [
        *between("total_cases", n % 97, n % 97 + 2),
        *between("avg_days_to_collect", n * 20, n * 20 + 500),
    ],
    "texts that begin alike": lambda n: between(
        "client_name", f"Client number {n:04}", f"Client number {n + 1:04}"
    ),
    "open-ended texts": lambda n: [
        ("client_name", ">", f"Client number {23_990 + n % 10}")
    ],
}


@pytest.mark.parametrize("shape", SELECTIVE_FILTERS)
def test_candidate_count_is_proportional_to_match_count(spark, shape):
    rows = [
        make_portfolio(
            client_name=f"Client number {n:05}",
            portfolio_type=f"Type {n % 4}",
            total_cases=n % 97,
            total_outstanding_eur=1e9 + n / 100,
            avg_days_to_collect=n,
        )
        for n in range(24_000)
    ]
    filters = [SELECTIVE_FILTERS[shape](n) for n in range(1000)]
    candidates_df = find_candidates(*make_input_dfs(spark, rows, filters), "filter_no")
    candidate_count, match_count = candidates_df.selectExpr(
        "count(*)", "count_if(_matches)"
    ).first()
    assert match_count > 4000 and candidate_count <= len(rows) + 3 * match_count


def test_invalid_filters_are_written_with_rejection_reason(spark, tables, folder):
    config = [recipient(1), recipient(2, filters=conditions(("size", "=", "1")))]
    source = tables(recipient_config=config, portfolio_data=[make_portfolio()])
    assert bursts.burst_by_filters(spark, source, folder.path).count() == 1
    rejected_df = spark.read.parquet(folder.path).select("recipient_id", "reason")
    assert rejected_df.collect() == [(2, "Unknown filter column: 'size'")]


def test_empty_filter_list_returns_no_matches(spark):
    assert run_filter_matching(spark, [make_portfolio()], []).collect() == []


def test_validation_errors_identify_the_invalid_condition(spark):
    cases = {
        ("region", "=", "'; DROP TABLE x"): None,
        ("Region", "=", "North"): "Unknown filter column: 'Region'",
        ("region", "==", "North"): "Unknown filter operator: '=='",
        (
            "total_cases",
            ">",
            "1e2",
        ): "Filter value does not fit column total_cases: '1e2'",
        (
            "month_date",
            "<",
            "2025-2-1",
        ): "Filter value does not fit column month_date: '2025-2-1'",
    }
    filters_df = spark.createDataFrame(
        [([case],) for case in cases], f"conditions {CONDITIONS_SCHEMA}"
    )
    errors = filters_df.select(
        first_validation_error("conditions", PORTFOLIOS.schema)
    ).collect()
    assert [error for (error,) in errors] == list(cases.values())
