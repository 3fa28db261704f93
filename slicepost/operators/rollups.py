"""Rollups with an exact distinct count.

Spark's built-in rollup replicates each row for every level, and with a distinct count it shuffles
nearly all of those copies along with every measure. Here the rows of small groups are shuffled once
for the two finest levels. Large groups are aggregated map-side, so only their distinct values are
shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    first,
    lit,
    pmod,
    rank,
    row_number,
    when,
    xxhash64,
)

from slicepost.operators.joins import union_all
from slicepost.operators.sizing import (
    get_shuffle_partitions,
    max_rows_per_task,
    num_tasks_for_expensive_rows,
)

# Group sizes are measured per hash bucket, so the number of counts does not depend on the data.
_BUCKETS_PER_TASK = 16


def rollup_with_distinct(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    distinct_col: str,
    output_col: str,
) -> DataFrame:
    """Roll up ``aggregates`` over two or more ``keys``.

    ``level`` is the number of keys rolled up, and ``output_col`` holds the distinct count of
    ``distinct_col``. Empty input produces no grand total row.
    """
    spark = df.sparkSession
    bucket = pmod(
        xxhash64(*keys[:-1]), lit(_BUCKETS_PER_TASK * get_shuffle_partitions(spark))
    )
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    skew_threshold = max_rows_per_task(spark, total_rows)
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )

    agg_exprs = [agg.alias(column) for column, agg in aggregates.items()]
    partial_dfs = []
    for level in range(len(keys) + 1):
        level_df = df.filter(is_skewed) if level < 2 else df
        grouped = level_df.groupBy(
            lit(level).alias("level"), *keys[: len(keys) - level]
        )
        partial_dfs += [
            grouped.agg(*agg_exprs),
            grouped.agg(count_distinct(distinct_col).alias(output_col)),
        ]
    merge_aggs = (
        first(column, ignorenulls=True).alias(column)
        for column in (*aggregates, output_col)
    )
    large_groups_df = union_all(partial_dfs).groupBy("level", *keys).agg(*merge_aggs)

    repartitioned_df = df.filter(~is_skewed).repartition(
        num_tasks_for_expensive_rows(spark, total_rows), *keys[:-1]
    )
    small_groups_df = (
        _expand_to_finest_levels(repartitioned_df, keys, distinct_col)
        .groupBy("level", *keys)
        .agg(*agg_exprs, count_if("_is_new").alias(output_col))
    )
    return small_groups_df.unionByName(large_groups_df)


def _expand_to_finest_levels(
    df: DataFrame, keys: Sequence[str], distinct_col: str
) -> DataFrame:
    """Replicate each row for ``level`` 0 and 1.

    ``_is_new`` flags one row per group and non-null ``distinct_col`` value.
    """
    *parent_keys, finest_key = keys
    window = Window.partitionBy(*parent_keys, distinct_col).orderBy(finest_key)
    ranked_df = df.withColumns(
        {"_place": row_number().over(window), "_rank": rank().over(window)}
    )
    is_finest = col("level") == 0
    is_first = col("_place") == when(is_finest, col("_rank")).otherwise(1)
    return ranked_df.withColumn("level", expr("explode(array(0, 1))")).withColumns(
        {
            finest_key: when(is_finest, col(finest_key)),
            "_is_new": is_first & col(distinct_col).isNotNull(),
        }
    )
