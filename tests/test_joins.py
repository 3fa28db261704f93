from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, when

from slicepost.operators import joins
from tests.support import LARGE_SCALE_CONF, configured, get_executed_plan

LEFT = [("hot", n % 50) for n in range(400)] + [("cold", 1), ("lonely", 2), (None, 3)]
RIGHT_ROWS = [("hot", n) for n in range(60)] + [
    ("cold", 4),
    ("cold", 4),
    ("unused", 5),
    (None, 6),
]
EXPECTED_PAIRS = Counter(
    (a, x, y) for a, x in LEFT for b, y in RIGHT_ROWS if a == b and a is not None
)


def make_join_inputs(spark):
    return (
        spark.createDataFrame(LEFT, "key string, x int"),
        spark.createDataFrame(RIGHT_ROWS, "key string, y int"),
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_fan_out_returns_each_matching_pair_once(at_any_size, spark):
    joined_df = joins.fan_out(*make_join_inputs(spark), ["key"]).select("key", "x", "y")
    assert Counter(map(tuple, joined_df.collect())) == EXPECTED_PAIRS


def test_fan_out_broadcasts_only_within_size_limit(spark):
    assert "SortMergeJoin" not in get_executed_plan(
        joins.fan_out(*make_join_inputs(spark), ["key"])
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert "SortMergeJoin" in get_executed_plan(
            joins.fan_out(*make_join_inputs(spark), ["key"])
        )


def test_balanced_join_spreads_hot_key_across_partitions(spark):
    with configured(spark, LARGE_SCALE_CONF):
        assert (
            largest_task_share(joins.balanced_join(*make_join_inputs(spark), ["key"]))
            < 0.35
        )


def test_salting_spreads_hot_payload_across_partitions(spark):
    recipients_df = make_join_inputs(spark)[0]
    payloads_df = spark.createDataFrame(
        [("hot", "big"), ("cold", "small")], "key string, file string"
    )
    with configured(spark, LARGE_SCALE_CONF):
        key_counts_df = recipients_df.groupBy("key").agg(count("*").alias("recipients"))
        salting_plan = joins.plan_salting(
            key_counts_df.withColumn("payload_rows", lit(1)), ["key"]
        )
        joined_df = salting_plan.hand_out(recipients_df, salting_plan.copy(payloads_df))
        assert Counter(row.file for row in joined_df.collect()) == {
            "big": 400,
            "small": 1,
        }
        assert largest_task_share(joined_df) < 0.35


def test_lookup_uses_skew_join_between_aggregations_on_the_join_key(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(0, 90_000, numPartitions=8).withColumn("key", skewed_key)
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, LARGE_SCALE_CONF | skew_join_conf):
        min_ids_df = df.groupBy("key").agg(F.min("id").alias("first"))
        id_ranges_df = (
            joins.lookup(df, min_ids_df, "key")
            .groupBy("key")
            .agg(expr("max(id - first)"))
        )
        assert dict(id_ranges_df.collect())[0] == 89_997
        assert "skew=true" in get_executed_plan(id_ranges_df)


def test_candidate_duplicates_include_all_rows_with_duplicate_keys(at_any_size, spark):
    df = make_join_inputs(spark)[1].union(
        spark.createDataFrame([(None, 7)], "key string, y int")
    )
    key_counts = Counter(
        row.key for row in joins.filter_candidate_duplicates(df, ["key"]).collect()
    )
    assert key_counts == {"hot": 60, "cold": 2, None: 2}


def test_null_safe_join_matches_null_keys(spark):
    matched_df = joins.null_safe_join(*make_join_inputs(spark), ["key"]).filter(
        col("key").isNull()
    )
    assert matched_df.collect() == [(None, 3, 6)]
