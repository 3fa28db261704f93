"""Tests for upserting feed records into the fact table."""

from collections import Counter

import pytest

from slicepost.operators import feed
from slicepost.settings import MAX_BROADCAST_BYTES
from slicepost.sources.tables import PORTFOLIOS
from tests.samples import make_portfolio
from tests.support import (
    assert_same_rows,
    configured,
    frame,
    collect_rows,
    count_shuffled_rows,
)


def test_upsert_does_not_shuffle_unchanged_rows(spark):
    facts = [make_portfolio(client_name=f"Client {n}") for n in range(10_000)]
    updates = [make_portfolio(client_name=f"Client {n}") for n in range(9_950, 10_030)]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = feed.upsert(
            frame(spark, PORTFOLIOS, facts), frame(spark, PORTFOLIOS, updates)
        )
        change_counts = Counter(row["change"] for row in collect_rows(merged_df))
    assert change_counts == {"kept": 9_950, "updated": 50, "inserted": 30}
    assert 0 < count_shuffled_rows(merged_df) < len(facts) / 10


@pytest.mark.parametrize("filter_bytes", [0, 256, 1 << 20])
def test_upsert_is_exact_for_any_key_filter_size(spark, filter_bytes):
    facts = [make_portfolio(client_name=f"Client {n}") for n in range(300)]
    facts += [
        make_portfolio(client_name=None),
        make_portfolio(region=None, client_name="Client 0"),
    ]
    updated_rows = [row | {"total_cases": 7} for row in facts[:100]]
    new_row = make_portfolio(region="South")
    with configured(spark, {MAX_BROADCAST_BYTES.key: str(filter_bytes)}):
        updates_df = frame(spark, PORTFOLIOS, [*updated_rows, new_row])
        merged_rows = collect_rows(
            feed.upsert(frame(spark, PORTFOLIOS, facts * 2), updates_df)
        )
    rows_by_change = {
        "kept": facts[100:] * 2,
        "updated": updated_rows,
        "inserted": [new_row],
    }
    expected = [
        row | {"change": change}
        for change, rows in rows_by_change.items()
        for row in rows
    ]
    assert_same_rows(merged_rows, expected)
