"""Pack document chunks into training sequences with hierarchical best-fit-decreasing bin packing.

Each group of chunks is packed independently, largest first. Nearly full sequences are final.
Underfull sequences from several groups become the items of a parent group at the next level.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from slicepost.llm.corpus import broadcast_join_if_small, unique_column_name
from slicepost.sources.storage import materialize


def pack(
    chunks: DataFrame,
    capacity: int,
    fill_threshold: float = 0.99,
    group_items: int = 100_000,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Every row is packed, including duplicates. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, and other columns are preserved. A null length counts as zero, and a length above
    ``capacity`` raises an error. At every level, a task packs about ``group_items`` items at once.
    """

    def pack_group(items: pa.Table) -> pa.Table:
        items = items.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = items["size"].to_numpy()
        bin_ids, offsets = best_fit(sizes.tolist(), capacity)
        bin_sizes = np.bincount(bin_ids, sizes)[bin_ids].astype(np.int64)
        columns = [
            items["group"],
            items["item"],
            items["item"].take(bin_ids),
            offsets,
            bin_sizes,
        ]
        return pa.table(columns, ["group", "item", "bin", "offset", "size"])

    id_col = unique_column_name(chunks, "item")
    unassigned = chunks.drop("sequence_id", "offset")
    indexed = materialize(
        unassigned.withColumn(id_col, monotonically_increasing_id()), documents=True
    )
    num_groups = max(math.ceil(indexed.count() / group_items), 1)
    items = indexed.select(
        pmod(xxhash64(id_col), lit(num_groups)).alias("group"),
        col(id_col).alias("item"),
        coalesce(col("length").cast("long"), lit(0)).alias("size"),
    )
    levels = []
    schema = "group long, item long, bin long, offset long, size long"
    while True:
        levels.append(
            materialize(items.groupBy("group").applyInArrow(pack_group, schema))
        )
        underfull = levels[-1].filter(
            f"item = bin AND size < {fill_threshold * capacity}"
        )
        num_parents = math.ceil(underfull.count() / group_items)
        if not 0 < num_parents < num_groups:
            break
        num_groups = num_parents
        items = underfull.select(
            (col("group") % num_parents).alias("group"), "item", "size"
        )

    assignments = levels.pop().select("item", "bin", "offset")
    for level in reversed(levels):
        assignments = level.join(
            assignments.toDF("bin", "outer", "shift"), "bin", "left"
        ).selectExpr(
            "item",
            "coalesce(outer, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    assignments = materialize(assignments.toDF(id_col, "sequence_id", "offset"))
    return broadcast_join_if_small(indexed, assignments, id_col, "inner").drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and chunk ``lengths``."""
    chunks = array_sort(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(chunks["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), chunks["length"].alias("lengths")
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item to the fullest bin that can hold it.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(f"A piece of {max(sizes)} tokens does not fit into {capacity}")
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    bin_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    for item, size in enumerate(sizes):
        bin_id, free_size = item, capacity
        if (best_idx := bisect_left(free_sizes, size)) < len(free_sizes):
            free_size = free_sizes[best_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_idx]
        bin_ids[item], offsets[item] = bin_id, capacity - free_size
        if not bins_by_free_size[free_size - size]:
            insort(free_sizes, free_size - size)
        bins_by_free_size[free_size - size].append(bin_id)
    return bin_ids, offsets
