"""Size estimates for choosing join and partitioning strategies."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from slicepost.functions.sql import Sql, quoted
from slicepost.settings import MAX_BROADCAST_BYTES, MIN_SPLIT_ROWS

# A group within both of these limits delays a stage by less time than splitting it would take.
_HARMLESS_FRACTION = 1 / 8
_HARMLESS_ROWS = 300_000

# Minimum and approximate maximum rows per task when each row is expensive to process.
_FEWEST_COSTLY_ROWS = 10_000
_MOST_COSTLY_ROWS = 250_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class GroupSizeStats(NamedTuple):
    """The row count of the ``largest`` group and the ``total`` across all groups."""

    largest: float
    total: float


def summarize_group_sizes(
    groups_df: DataFrame, size_col: Column | str
) -> GroupSizeStats:
    """Return the maximum and sum of ``size_col`` in a DataFrame with one row per group."""
    largest, total = groups_df.agg(F.max(size_col), F.sum(size_col)).first()
    return GroupSizeStats(largest or 0, total or 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def max_rows_per_task(
    spark: SparkSession, total_rows: float, tolerance: float = 1.0
) -> float:
    """Return the per-task row limit for an input of ``total_rows``, scaled by ``tolerance``.

    The shuffle partition count bounds the number of groups that can exceed this limit, so the list
    of skewed groups is small enough to broadcast at any data size.
    """
    tolerable_rows = min(total_rows * _HARMLESS_FRACTION, _HARMLESS_ROWS)
    rows_per_task = max(total_rows / get_shuffle_partitions(spark), tolerable_rows)
    return max(MIN_SPLIT_ROWS.get(spark), rows_per_task * tolerance)


def num_tasks_for_expensive_rows(spark: SparkSession, num_rows: float) -> int:
    """Return the number of tasks to use for rows that are expensive to process.

    Adaptive query execution sizes tasks by input bytes, which gives too few tasks for such rows.
    """
    num_cores = spark.sparkContext.defaultParallelism
    max_tasks = max(get_shuffle_partitions(spark), 8 * num_cores)
    num_tasks = max(
        min(num_rows / _FEWEST_COSTLY_ROWS, num_cores),
        min(num_rows / _MOST_COSTLY_ROWS, max_tasks),
        1,
    )
    return (
        math.ceil(num_tasks)
        if num_tasks <= num_cores
        else round(num_tasks / num_cores) * num_cores
    )


def estimate_row_bytes(schema: StructType) -> Sql:
    """Return SQL that estimates a row's uncompressed size in memory."""
    size_exprs = [f"{16 + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
    return f"({' + '.join(size_exprs)})"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether it is small enough to broadcast.

    File sizes are not a reliable estimate, because repetitive text compresses twentyfold.
    """
    size_bytes = df.selectExpr(f"sum({estimate_row_bytes(df.schema)})").first()[0] or 0
    return size_bytes <= MAX_BROADCAST_BYTES.get(df.sparkSession)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 8 MB, unless the session already sets a limit.

    When rows hold whole documents, Spark's default allocates hundreds of megabytes of new buffers
    in every task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(8 << 20))


def repartition_expensive_rows(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition small but expensive rows into one partition per core, or more for large inputs.

    Sizing partitions by bytes would put all of the rows in a single task.
    """
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        num_tasks_for_expensive_rows(spark, df.count()),
    )
    return df.repartition(num_tasks, *partition_cols)
