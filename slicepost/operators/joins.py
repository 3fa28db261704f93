"""Skew-resistant joins for data in which one key holds a large share of the rows.

In a lookup join each row has at most one match, and adaptive query execution (AQE) can split the
skewed partitions. That does not help many-to-many joins, where a small input can produce a huge
output. Those joins are broadcast if a size check allows it; otherwise their hot keys are salted.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    least,
    lit,
    spark_partition_id,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from slicepost.functions.sql import quoted
from slicepost.operators.sizing import (
    summarize_group_sizes,
    fits_broadcast,
    repartition_expensive_rows,
    max_rows_per_task,
)
from slicepost.settings import MAX_BROADCAST_BYTES
from slicepost.sources.storage import materialize

# The Bloom filter is a table of 64-bit words. This many keys per word gives ~1% false positives.
_KEYS_PER_WORD, _BYTES_PER_WORD = 4, 32


@dataclass(frozen=True)
class SaltingPlan:
    """The few ``hot`` values of ``keys``, each with the number of ``shards`` to split it into.

    One side of a join is salted across the shards and the other is replicated to all of them, so
    each pair of rows is joined exactly once. The shard number is stored in ``column``.
    """

    keys: Sequence[str]
    hot: DataFrame | None
    column: str = "_shard"

    @property
    def unit(self) -> list[str]:
        """The columns to join or group by."""
        return [*self.keys] if self.hot is None else [*self.keys, self.column]

    def deal(self, rows: DataFrame) -> DataFrame:
        if self.hot is None:
            return rows
        # Unlike a random salt, a hash is deterministic across task retries. Including the
        # partition ID spreads out duplicate rows.
        atomic_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salted_df = rows.withColumn(
            "_salt", xxhash64(spark_partition_id(), *atomic_cols)
        )
        return self._with_shard(salted_df, "pmod(_salt, coalesce(_shards, 1))").drop(
            "_salt"
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        if self.hot is None:
            return rows
        return self._with_shard(rows, "explode(sequence(0L, coalesce(_shards, 1) - 1))")

    def hand_out(self, rows: DataFrame, replicated_df: DataFrame) -> DataFrame:
        """Join small ``rows`` to large ``replicated_df`` without broadcasting or sorting it."""
        salted_df = (
            rows if self.hot is None else self.deal(repartition_expensive_rows(rows))
        )
        return (
            salted_df.hint("shuffle_hash")
            .join(replicated_df, self.unit)
            .drop(self.column)
        )

    def _with_shard(self, rows: DataFrame, shard_expr: str) -> DataFrame:
        shard_counts = self.hot.select(
            *self.keys, col("shards").cast("long").alias("_shards")
        )
        joined_df = rows.join(broadcast(shard_counts), list(self.keys), "left")
        return joined_df.withColumn(self.column, expr(shard_expr)).drop("_shards")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with one row per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A table just grouped by the key would prevent that,
    so the keys are wrapped in a no-op expression that hides their partitioning from the optimizer.
    """
    keys = [on] if isinstance(on, str) else list(on)
    opaque_keys = {key: expr(f"greatest({quoted(key)}, {quoted(key)})") for key in keys}
    return rows.join(table.withColumns(opaque_keys), keys, how).withColumns(opaque_keys)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    aliases = {key: f"_partner_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def filter_candidate_duplicates(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return rows with duplicate ``key_cols``, plus rare false positives from hash collisions.

    Only hashes are counted, so an expensive duplicate check can skip all other rows.
    """
    hashed_df = rows.withColumn("_hash", xxhash64(*key_cols))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    return hashed_df.join(duplicate_hashes, "_hash", "semi").drop("_hash")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and non-matches.

    Only the possible matches need to be joined. The keys are broadcast as a Bloom filter of bounded
    size, so too many keys raise the false positive rate but never cause false negatives.
    """
    key_hash = xxhash64(
        *(col(key).cast(rows.schema[key].dataType) for key in keys.columns)
    )
    max_words = MAX_BROADCAST_BYTES.get(rows.sparkSession) // _BYTES_PER_WORD
    num_words = max(min(keys.count() // _KEYS_PER_WORD, max_words), 1)
    word_index = expr(f"pmod(shiftright(_hash, 18), {num_words})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (0, 6, 12)
    )
    bloom_filter = materialize(
        keys.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(expr(f"bit_or({bitmask}) AS _bits"))
    )
    probed_df = rows.withColumn("_hash", key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return probed_df.filter(might_match).select(rows.columns), probed_df.filter(
        ~might_match
    ).select(rows.columns)


def fan_out(large: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, broadcasting ``small`` if it fits and salting if not."""
    return (broadcast_join if fits_broadcast(small) else balanced_join)(
        large, small, keys
    )


def broadcast_join(
    large: DataFrame, measured: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return large.join(broadcast(measured), list(keys))


def balanced_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a shuffle inner join, limiting each key's output in a task to one task's share.

    Each hot key is spread over a grid of cells by salting each side and replicating the other.
    """
    tagged_dfs = [
        left.select(*keys, lit(1.0).alias("left")),
        right.select(*keys, lit(1.0).alias("right")),
    ]
    key_stats = materialize(
        union_all(tagged_dfs)
        .groupBy(*keys)
        .agg(
            *(coalesce(F.sum(side), lit(1.0)).alias(side) for side in ("left", "right"))
        )
        .withColumn("work", col("left") * col("right"))
    )
    hot_keys = _find_hot_keys(key_stats)
    if hot_keys is None:
        return left.join(right, list(keys))
    # Square cells minimise row replication.
    num_cells = col("cells")
    grid_width = least(num_cells, ceil(sqrt(num_cells * col("left") / col("right"))))
    left_plan = SaltingPlan(keys, hot_keys.withColumn("shards", grid_width), "_across")
    right_plan = SaltingPlan(
        keys, hot_keys.withColumn("shards", ceil(num_cells / grid_width)), "_down"
    )
    salt_cols = [left_plan.column, right_plan.column]
    left = right_plan.copy(left_plan.deal(left))
    right = left_plan.copy(right_plan.deal(right))
    return left.join(right.hint("merge"), [*keys, *salt_cols]).drop(*salt_cols)


def plan_salting(key_stats: DataFrame, keys: Sequence[str]) -> SaltingPlan:
    """Build a salting plan for joining large payloads to many recipients.

    ``key_stats`` has one row per key, with its ``recipients`` and ``payload_rows`` counts.
    """
    hot_keys = _find_hot_keys(
        key_stats.withColumn("work", expr("double(recipients) * payload_rows"))
    )
    if hot_keys is not None:
        hot_keys = hot_keys.withColumn("shards", least("cells", "recipients"))
    return SaltingPlan(keys, hot_keys)


def _find_hot_keys(key_stats: DataFrame) -> DataFrame | None:
    """Return the keys with too much ``work`` for one task, or None if there are none.

    The ``cells`` column holds the number of cells to split each key into.
    """
    max_work, total_work = summarize_group_sizes(key_stats, "work")
    task_limit = max_rows_per_task(key_stats.sparkSession, total_work)
    if max_work <= task_limit:
        return None
    # Size cells at a quarter of the limit, since several may hash to the same task.
    return key_stats.filter(col("work") > task_limit).withColumn(
        "cells", ceil(col("work") / task_limit * 4)
    )
