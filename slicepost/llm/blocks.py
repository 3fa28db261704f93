"""Partition a corpus into blocks of a few megabytes for multi-pass processing.

Block assignment is deterministic, so every pass and every task retry sees the same texts in the
same order. A block number and an offset therefore form a compact address into the corpus, and all
passes in a query reuse a single shuffle of the texts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from slicepost.llm.arrays import ROW_BYTES, runs
from slicepost.llm.corpus import broadcast_join_if_small, select_texts
from slicepost.sources.storage import materialize

BLOCK_BYTES = 4 << 20


class TextBlock(NamedTuple):
    """The deduplicated ``texts`` of a block, sorted by their ``ranks``.

    A text's rank is its minimum ``doc_id``, with nulls last. ``doc_ids``, ``text_of_row`` and
    ``is_later_copy`` have one element per row of the block.
    """

    number: int
    texts: pa.Array
    ranks: np.ndarray
    doc_ids: pa.ChunkedArray
    text_of_row: np.ndarray
    is_later_copy: np.ndarray

    def rows(self, **columns: np.ndarray | pa.Array) -> pa.Table:
        """Build a table from ``columns``, adding a ``block`` column with this block's number."""
        table = pa.table(columns)
        return table.append_column(
            "block", pa.array(np.full(len(table), self.number, np.int32))
        )


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus of size ``n_bytes`` whose ``rows`` are each assigned to a ``block``."""

    rows: DataFrame
    n_bytes: int

    def map(self, func: Callable[[TextBlock], pa.Table], schema: str) -> DataFrame:
        def process_block(block_rows: pa.Table) -> pa.Table:
            return func(_open(block_rows))

        return self.rows.groupBy("block").applyInArrow(process_block, schema)

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[TextBlock, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Like ``map``, but cogroup each block with the matching rows of ``other_df``."""

        def process_block(block_rows: pa.Table, other_rows: pa.Table) -> pa.Table:
            return func(_open(block_rows), other_rows)

        return (
            self.rows.groupBy("block")
            .cogroup(other_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def partition_into_blocks(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> BlockedCorpus:
    """Hash-partition by text so duplicates share a block and count once, salting skewed keys."""
    texts_df = select_texts(docs_df).withColumn("hash", xxhash64("text"))
    total_size = F.sum(octet_length("text") + ROW_BYTES).alias("size")
    hash_sizes_df = materialize(texts_df.groupBy("hash").agg(total_size))
    n_bytes = hash_sizes_df.agg(F.sum("size")).first()[0] or 0
    num_blocks = max(
        math.ceil(n_bytes / block_bytes),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    salt_counts_df = hash_sizes_df.select(
        "hash", ceil(col("size") * 4 / block_bytes).alias("shares")
    )
    salt = pmod(xxhash64("doc_id"), col("shares"))
    block_number = (
        pmod(xxhash64("hash", salt), lit(num_blocks)).cast("int").alias("block")
    )
    salted_df = broadcast_join_if_small(
        texts_df, salt_counts_df.filter("shares > 1"), "hash", "left"
    )
    return BlockedCorpus(salted_df.select(block_number, "doc_id", "text"), n_bytes)


def merge_windows_into_spans(
    window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge windows with consecutive start positions and return each span's start and length."""
    run_starts, run_lengths = runs(window_starts - np.arange(len(window_starts)))
    return window_starts[run_starts], run_lengths + width - 1


def _open(rows: pa.Table) -> TextBlock:
    ranked = rows.append_column(
        "rank", rows["doc_id"].fill_null(np.iinfo(np.int64).max)
    )
    ordered = ranked.sort_by([("rank", "ascending"), ("text", "ascending")])
    encoded = ordered["text"].combine_chunks().dictionary_encode()
    text_indices = encoded.indices.to_numpy()
    row_ranks = ordered["rank"].to_numpy()
    ranks = row_ranks[np.unique(text_indices, return_index=True)[1]]
    block_number = rows["block"][0].as_py()
    is_duplicate = row_ranks > ranks[text_indices]
    return TextBlock(
        block_number,
        encoded.dictionary,
        ranks,
        ordered["doc_id"],
        text_indices,
        is_duplicate,
    )
