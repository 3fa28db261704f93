"""A distributed count-min sketch that scales with the corpus and is never held in one process.

To distinguish one occurrence from two, a sketch needs more counters than keys, so its rows are
sharded. Each block builds a sparse sketch of its own keys, using three or four bytes per nonzero
counter. Each shard sums its part of all block sketches and returns to each block the totals for
only the counters that block updated. A hot key that fills a block still takes just one entry.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slicepost.llm.arrays import (
    GOLDEN_RATIO_64,
    buffers_to_binary_array,
    mix64,
    counts_to_offsets,
    runs,
    texts_to_buffers,
)
from slicepost.llm.blocks import TextBlock, BlockedCorpus

_SHARD_BITS = 23
_SHARD_MASK = (1 << _SHARD_BITS) - 1


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch of ``depth`` rows of ``width`` counters that saturate at ``ceiling`` (at most 255).

    Estimates never undercount unless the true count exceeds the ceiling.
    """

    depth: int
    width: int
    ceiling: int

    def merged_counts(
        self, corpus: BlockedCorpus, key_func: Callable[[TextBlock], np.ndarray]
    ) -> DataFrame:
        """Sketch the 64-bit keys of all blocks and return the merged counters, keyed by block."""

        def merge_shard(partial_sketches: pa.Table) -> pa.Table:
            return self._merge(partial_sketches)

        schema = "shard long, counters binary, block int"
        sketches_df = corpus.map(
            lambda block: self._sketch(block, key_func(block)), schema
        )
        return sketches_df.groupBy("shard").applyInArrow(merge_shard, schema)

    def estimates(self, keys: np.ndarray, merged_counters: pa.Table) -> np.ndarray:
        """Estimate the corpus-wide count of a block's ``keys`` from its ``merged_counters``."""
        counter_indices = np.unique(self._cells(keys), return_inverse=True)[1]
        totals = texts_to_buffers(merged_counters.sort_by("shard")["counters"])[0]
        return totals[counter_indices].reshape(self.depth, len(keys)).min(axis=0)

    @property
    def _entry_bytes(self) -> int:
        return math.ceil((_SHARD_BITS + (self.ceiling - 1).bit_length()) / 8)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        return (
            (rows * self.width + mix64(keys + rows * GOLDEN_RATIO_64) % self.width)
            .view(np.int64)
            .ravel()
        )

    def _sketch(self, block: TextBlock, keys: np.ndarray) -> pa.Table:
        cells, counts = np.unique(self._cells(keys), return_counts=True)
        entries = (
            np.minimum(counts, self.ceiling) - 1
        ) << _SHARD_BITS | cells & _SHARD_MASK
        packed = (
            entries.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : self._entry_bytes]
        )
        shard_starts, shard_sizes = runs(cells >> _SHARD_BITS)
        counters = buffers_to_binary_array(
            packed, counts_to_offsets(shard_sizes * self._entry_bytes)
        )
        return block.rows(shard=cells[shard_starts] >> _SHARD_BITS, counters=counters)

    def _merge(self, partial_sketches: pa.Table) -> pa.Table:
        packed, offsets = texts_to_buffers(partial_sketches["counters"])
        padded = np.zeros((len(packed) // self._entry_bytes, 4), np.uint8)
        padded[:, : self._entry_bytes] = packed.reshape(-1, self._entry_bytes)
        entries = padded.view("<u4").ravel()
        cells = entries & _SHARD_MASK
        totals = np.zeros(cells.max() + 1, np.float32)
        np.add.at(totals, cells, ((entries >> _SHARD_BITS) + 1).astype(np.float32))
        capped_totals = np.minimum(totals[cells], self.ceiling).astype(np.uint8)
        counters = buffers_to_binary_array(capped_totals, offsets // self._entry_bytes)
        return pa.table(
            {
                "shard": partial_sketches["shard"],
                "counters": counters,
                "block": partial_sketches["block"],
            }
        )
