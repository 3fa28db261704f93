from datetime import date
from itertools import product

from slicepost.plans.management import portfolio_rollup
from tests.samples import make_portfolio
from tests.support import (
    get_all_jobs,
    assert_matches_sql,
    collect_rows,
    count_shuffled_rows,
)


def test_counts_distinct_clients_at_every_level_including_null_keys(spark, tables):
    columns = "month_date", "region", "portfolio_type", "client_name"
    values = (
        [date(2025, 1, 1), None],
        ["North", None],
        ["Consumer", None],
        ["Alder", "Birch", None],
    )
    rows = [make_portfolio(**dict(zip(columns, row))) for row in product(*values)]
    result = collect_rows(portfolio_rollup(spark, tables(portfolio_data=rows * 2)))
    counts = sorted((row["level"], row["portfolios"], row["clients"]) for row in result)
    assert counts == [(0, 6, 2)] * 8 + [(1, 12, 2)] * 4 + [(2, 24, 2)] * 2 + [
        (3, 48, 2)
    ]


def test_rows_are_not_reshuffled_per_rollup_level(spark, tables):
    rows = [
        make_portfolio(
            region=f"Region {n // 4}",
            client_name=f"Client {n % 50}",
            portfolio_type=portfolio_type,
        )
        for n, portfolio_type in product(range(1_000), ("Card", "Consumer"))
    ]
    source = tables(portfolio_data=rows)
    result_df = portfolio_rollup(spark, source)
    assert_matches_sql(result_df.toArrow(), source, get_all_jobs()["portfolio_rollup"])
    assert len(rows) <= count_shuffled_rows(result_df) < 1.2 * len(rows)


def test_skewed_and_small_groups_match_reference_sql(spark, tables, at_any_size):
    columns = "region", "portfolio_type", "client_name", "collection_rate"
    values = ["Card", "Consumer", None], ["Alder", "Birch", None], [0.5, 0.1, None]
    regions = [None] * 20 + ["North"] * 20 + ["South", "East", "West"]
    rows = [
        make_portfolio(**dict(zip(columns, row))) for row in product(regions, *values)
    ]
    rows.append(
        make_portfolio(month_date=None, client_name=None, total_outstanding_eur=0.0)
    )
    source = tables(portfolio_data=rows)
    result = portfolio_rollup(spark, source).toArrow()
    assert_matches_sql(result, source, get_all_jobs()["portfolio_rollup"])
