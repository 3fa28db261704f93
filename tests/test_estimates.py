"""Validate sketches and models against exact results, reference fits and holdout data."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest

from slicepost.plans import monitoring, monitoring_sql, predictions, predictions_sql
from tests.samples import at, make_collection, make_delivery, make_portfolio
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def source(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, *key_cols):
    return {tuple(row[name] for name in key_cols): row for row in rows}


def test_duration_percentiles_are_within_rank_tolerance(spark, source):
    key_cols = ("delivery_date", "format")
    exact = index_by_key(
        run_sql(source, monitoring_sql.SORTED_DURATIONS).to_pylist(), *key_cols
    )
    estimated = index_by_key(
        collect_rows(monitoring.approx_duration_percentiles(spark, source)), *key_cols
    )
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        durations, size = exact[group]["durations"], row["deliveries"]
        assert size == len(durations)
        for name, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            indices = range(
                bisect_left(durations, row[name]), bisect_right(durations, row[name])
            )
            assert any(
                abs(index + 1 - quantile * size) <= 0.005 * size + 1
                for index in indices
            )


def assert_reach_is_close(spark, source):
    key_cols = ("report_type", "delivery_date")
    exact = index_by_key(
        run_sql(source, monitoring_sql.EXACT_ADDRESS_REACH).to_pylist(), *key_cols
    )
    estimated = index_by_key(
        collect_rows(monitoring.approx_address_reach(spark, source)), *key_cols
    )
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        assert row["deliveries"] == exact[group]["deliveries"]
        for name in ("day_addresses", "week_addresses", "addresses_to_date"):
            assert row[name] == pytest.approx(exact[group][name], rel=0.05)


def assert_heavy_hitters_found(spark, source):
    attempt_counts = run_sql(source, monitoring_sql.ATTEMPTS_PER_ADDRESS).to_pylist()
    exact = {row["email"]: row["attempts"] for row in attempt_counts}
    total = sum(exact.values())
    heavy_hitters = monitoring.approx_busiest_addresses(spark, source).collect()
    assert {row.email for row in heavy_hitters} >= {
        a for a, n in exact.items() if n >= 0.01 * total
    }
    for email, estimate, total_attempts in heavy_hitters:
        assert total_attempts == total
        assert exact[email] >= 0.005 * total >= abs(estimate - exact[email])


def test_address_reach_is_within_five_percent(spark, source):
    assert_reach_is_close(spark, source)


def test_busiest_addresses_include_all_heavy_hitters(spark, source):
    assert_heavy_hitters_found(spark, source)


def test_sketches_stay_accurate_beyond_capacity(spark, tables):
    hot_key_rows = (
        [make_delivery(-1, at())] * 9000
        + [make_delivery(-2, at())] * 510
        + [make_delivery(-3, at())] * 240
    )
    source = tables(
        delivery_audit_log=hot_key_rows
        + [make_delivery(n, at(days=n % 9)) for n in range(40_000)]
    )
    assert_reach_is_close(spark, source)
    assert_heavy_hitters_found(spark, source)


def assert_least_squares(fitted_pdf):
    for _, group_pdf in fitted_pdf.groupby("attachment"):
        row_counts = group_pdf["row_count"].to_numpy(float)
        features = np.column_stack(
            [np.ones(len(group_pdf)), np.minimum(row_counts, 100), row_counts]
        )
        weights = np.sqrt(group_pdf["deliveries"].to_numpy(float))
        coefficients = np.linalg.lstsq(
            features * weights[:, None], group_pdf["mean_bytes"] * weights
        )[0]
        np.testing.assert_allclose(
            group_pdf["predicted_bytes"], features @ coefficients, rtol=1e-8
        )


def test_payload_size_model_matches_least_squares_fit(spark, source):
    assert_least_squares(predictions.payload_size_model(spark, source).toPandas())


def test_payload_size_model_handles_collinear_features(spark, tables):
    row_counts_by_format = {
        "CSV": [1, 5, 90, 100],
        "Excel": [100, 300, 900],
        "PDF": [7, 7],
    }
    audit_rows = [
        make_delivery(
            1,
            at(),
            format=file_format,
            row_count=row_count,
            file_size_bytes=row_count**2 + index,
        )
        for file_format, row_counts in row_counts_by_format.items()
        for index, row_count in enumerate(row_counts)
    ]
    fitted_pdf = predictions.payload_size_model(
        spark, tables(delivery_audit_log=audit_rows)
    ).toPandas()
    assert len(fitted_pdf) == 8
    assert_least_squares(fitted_pdf)


def test_failure_model_beats_previous_outcome_baseline_on_holdout_weeks(
    spark, medium_tables
):
    scored_pdf = predictions.delivery_failure_model(spark, medium_tables).toPandas()
    baseline_mse = run_sql(medium_tables, predictions_sql.PREVIOUS_OUTCOME_ERROR)[
        "error"
    ][0].as_py()
    assert scored_pdf["risk"].between(0, 1).all()
    assert ((scored_pdf["risk"] - scored_pdf["failed"]) ** 2).mean() < baseline_mse


def test_failure_model_has_no_target_leakage(spark, tables):
    def predict_latest_risk(status):
        history = [
            make_delivery(1, at(days=d), "FAILED" if d % 3 else "SUCCESS")
            for d in range(20)
        ]
        source = tables(
            delivery_audit_log=[*history, make_delivery(1, at(days=40), status)]
        )
        (prediction,) = predictions.delivery_failure_model(spark, source).collect()
        return prediction.risk

    assert predict_latest_risk("FAILED") == pytest.approx(
        predict_latest_risk("SUCCESS")
    )


def test_collection_rate_model_beats_region_mean_baseline_on_holdout_month(
    spark, medium_tables
):
    scored_pdf = predictions.collection_rate_model(spark, medium_tables).toPandas()
    baseline_mse = run_sql(medium_tables, predictions_sql.REGION_MEAN_ERROR)["error"][
        0
    ].as_py()
    assert scored_pdf["expected_rate"].between(0, 1).all()
    assert (
        (scored_pdf["expected_rate"] - scored_pdf["collection_rate"]) ** 2
    ).mean() < 0.8 * baseline_mse


def test_collection_rate_model_handles_unseen_categories(spark, tables):
    unseen_row = make_portfolio(
        region="New", portfolio_type="New", total_cases=-1, month_date=date(2025, 3, 1)
    )
    rows = [
        make_portfolio(),
        unseen_row | {"collection_rate": 1.0, "total_outstanding_eur": float("nan")},
    ]
    (prediction,) = predictions.collection_rate_model(
        spark, tables(portfolio_data=rows)
    ).collect()
    assert prediction.expected_rate == pytest.approx(0.25)


@pytest.mark.parametrize("name", ["medium_tables", "odd_tables"])
def test_peer_groups_are_compact_converged_and_ordered(request, spark, name):
    regions_pdf = predictions.region_peer_groups(
        spark, request.getfixturevalue(name)
    ).toPandas()
    features = regions_pdf[["avg_recovery_rate", "avg_resolution_days"]].to_numpy()
    points = (features - features.mean(0)) / features.std(0)
    labels = regions_pdf["peer_group"] - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.4 * (points**2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


@pytest.mark.parametrize(
    ("days", "expected"), [([5, 5, 5], [1, 1, 1]), ([9, 5, 9], [2, 1, 2])]
)
def test_peer_group_count_is_capped_by_distinct_feature_vectors(
    spark, tables, days, expected
):
    rows = [
        make_collection(region=f"R{n}", avg_resolution_days=d)
        for n, d in enumerate(days)
    ]
    clustered_df = predictions.region_peer_groups(spark, tables(collection_report=rows))
    assert [row.peer_group for row in sorted(clustered_df.collect())] == expected
