import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from slicepost.operators import ordering
from slicepost.operators.bands import BAND, Descending
from slicepost.settings import MIN_SPLIT_ROWS
from tests.support import LARGE_SCALE_CONF, configured, get_executed_plan


@pytest.fixture(scope="module")
def values():
    """Return skewed (group, value) pairs: two large groups, one null, and half the values tied."""
    rng = random.Random(3)
    groups = [None] * 4 + ["large"] * 4 + ["b", "c"]
    return [
        (rng.choice(groups), rng.choice([7, rng.randrange(50)])) for _ in range(1500)
    ]


@pytest.fixture
def rows(spark, values):
    return spark.createDataFrame(values, "name string, value int")


def get_sorted_group_values(values, name):
    return sorted(value for group, value in values if group == name)


def test_row_numbers_match_per_group_sort(at_any_size, rows, values):
    numbered_rows = ordering.with_row_number(
        rows, ["name"], [Descending("value")]
    ).collect()
    expected = [
        (name, value, position)
        for name in {name for name, _ in values}
        for position, value in enumerate(
            reversed(get_sorted_group_values(values, name)), start=1
        )
    ]
    assert Counter(map(tuple, numbered_rows)) == Counter(expected)


def test_ties_share_a_rank(at_any_size, rows, values):
    ranked_rows = ordering.with_rank(rows, ["name"], ["value"], "rank").collect()
    sorted_by_group = {
        name: get_sorted_group_values(values, name) for name in dict(values)
    }
    expected = [
        (name, value, sorted_by_group[name].index(value) + 1) for name, value in values
    ]
    assert Counter(map(tuple, ranked_rows)) == Counter(expected)


def test_running_aggregates_span_bands_and_ignore_nulls(spark):
    amounts = [None, None, 5, *([None] * 200), *range(40, 0, -1), None]
    df = spark.createDataFrame(list(enumerate(amounts)), "step int, amount int")
    with configured(spark, LARGE_SCALE_CONF):
        running_aggs = ordering.in_order(df, [], ["step"]).accumulate(
            total=ordering.running_sum("amount"),
            lowest_before=ordering.running_min("amount", inclusive=False),
        )
        assert running_aggs.marked.select(BAND).distinct().count() > 1
        result = sorted(running_aggs.rows().collect())

    def ignore_nulls(agg_func):
        return lambda acc, x: (
            x if acc is None else acc if x is None else agg_func((acc, x))
        )

    assert [row.total for row in result] == list(accumulate(amounts, ignore_nulls(sum)))
    expected_mins = list(accumulate([None, *amounts[:-1]], ignore_nulls(min)))
    assert [row.lowest_before for row in result] == expected_mins


def test_duplicate_rows_are_spread_across_bands(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=16).select(
        lit("a").alias("name"), lit(1)
    )
    with configured(spark, LARGE_SCALE_CONF):
        banded_df = ordering.in_order(
            duplicates_df.toDF("name", "value"), ["name"], ["value"]
        ).marked
        band_sizes = [row["count"] for row in banded_df.groupBy(BAND).count().collect()]
    assert sum(band_sizes) == 8000
    assert max(band_sizes) <= 2000


def test_join_keeps_only_matching_groups(at_any_size, spark, rows, values):
    groups_df = spark.createDataFrame(
        [("large", 1), ("b", 2), ("absent", 3)], "name string, tag int"
    )
    joined_df = (
        ordering.in_order(rows, ["name"], ["value"])
        .join(groups_df)
        .number("position")
        .rows()
    )
    max_positions = joined_df.groupBy("name", "tag").max("position").collect()
    assert set(max_positions) == {
        ("large", 1, len(get_sorted_group_values(values, "large"))),
        ("b", 2, len(get_sorted_group_values(values, "b"))),
    }


def test_bands_handle_mixed_sort_directions_nulls_and_special_floats(spark):
    rng = random.Random(5)
    numbers = [None, float("nan"), float("-inf"), -0.0, 0.0, 1.5]
    data = [
        (rng.choice(numbers), rng.choice([None, "", "é", "𝒱"]), n) for n in range(600)
    ]
    df = spark.createDataFrame(data, "number double, text string, step int")
    reference_window = Window.orderBy(desc("number"), "text", desc("step"))
    with configured(spark, LARGE_SCALE_CONF):
        sort_keys = [Descending("number"), "text", Descending("step")]
        numbered_rows = (
            ordering.with_row_number(df, [], sort_keys)
            .select("step", "position")
            .collect()
        )
    assert set(numbered_rows) == set(
        df.select("step", row_number().over(reference_window)).collect()
    )


def test_skewed_group_is_spread_across_partitions_in_one_shuffle(spark):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    df = spark.range(30_000).withColumn("name", skewed_key)
    with configured(spark, LARGE_SCALE_CONF):
        numbered_df = ordering.with_row_number(df, ["name"], ["id"])
        partition_sizes = (
            numbered_df.groupBy(spark_partition_id()).agg(count("position")).collect()
        )
        assert (
            get_executed_plan(numbered_df).count("Exchange hashpartitioning(name") == 1
        )
    assert max(size for _, size in partition_sizes) < 0.2 * 30_000


def test_row_numbers_are_correct_across_thousands_of_bands(spark):
    df = spark.range(40_000).withColumn("name", lit("a"))
    with configured(
        spark, {MIN_SPLIT_ROWS.key: "2", "spark.sql.shuffle.partitions": "5000"}
    ):
        numbered_df = ordering.in_order(df, ["name"], ["id"]).number("position").marked
        max_band, mismatch_count = numbered_df.selectExpr(
            f"max({BAND})", "count_if(position != id + 1)"
        ).first()
    assert max_band > 9000
    assert mismatch_count == 0


def test_top_n_applies_limit_before_shuffle(rows):
    top_df = ordering.top_n_per_group(rows, ["name"], ["value"], 3)
    assert "row_number(), 3, Partial" in get_executed_plan(top_df)
    assert top_df.count() == 12


def test_pagination_has_no_overlaps_or_gaps(at_any_size, rows, values):
    pages = [
        ordering.page(rows, ["value"], 600, offset).collect()
        for offset in (0, 600, 1200)
    ]
    paged_rows = sorted((row.position, row.value) for page in pages for row in page)
    assert paged_rows == list(enumerate(sorted(value for _, value in values), start=1))


@pytest.mark.parametrize("limit", [0, 2, 9])
def test_pagination_respects_null_ordering(spark, limit):
    df = spark.createDataFrame([(2,), (None,), (1,), (2,)], "value int")
    for sort_key, expected in (
        ("value", [None, 1, 2, 2]),
        (Descending("value"), [2, 2, 1, None]),
    ):
        first_page = sorted(
            ordering.page(df, [sort_key], limit).collect(), key=lambda row: row.position
        )
        assert [row.value for row in first_page] == expected[:limit]


def test_negative_offset_raises(rows):
    with pytest.raises(ValueError, match="negative"):
        ordering.page(rows, ["value"], 10, -1)
