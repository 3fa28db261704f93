"""Remove word n-grams that appear in an earlier document, using a count-min sketch prefilter.

The first pass adds every window of words to the sketch. The sketch can only overestimate, so a
window with a count of one is unique and can be skipped. The second pass groups the remaining
windows by a 128-bit hash to find the first document containing each, and the third pass removes
them from later documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rtrim

from slicepost.llm.arrays import (
    GOLDEN_RATIO_64,
    buffers_to_binary_array,
    covered,
    mix64,
    counts_to_offsets,
    concat_ranges,
    runs,
)
from slicepost.llm.blocks import (
    BLOCK_BYTES,
    TextBlock,
    partition_into_blocks,
    merge_windows_into_spans,
)
from slicepost.llm.count_min import CountMinSketch
from slicepost.llm.words import hash_windows, split_words


def remove_repeated_words(
    docs: DataFrame,
    window: int = 13,
    counters_per_byte: float = 2.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation, always against the
    original input. Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the remaining words joined by single spaces. ``counters_per_byte`` sets the sketch
    width. It and ``block_bytes`` affect performance only, not the result.

    Null text has no words. Rows with the same id, such as duplicate rows, are not deduplicated
    against each other, and null ids sort last. Texts are never truncated. Other columns are
    ignored, and empty input gives empty output.
    """
    blocks = partition_into_blocks(docs, block_bytes)
    sketch = CountMinSketch(
        depth=2, width=int(blocks.n_bytes * counters_per_byte) + 1, ceiling=2
    )
    candidates = blocks.map_with(
        sketch.merged_counts(blocks, partial(_compute_window_keys, window)),
        partial(_find_candidate_windows, window, sketch),
        "key long, check long, rank long, start int, length int, block int",
    )
    first_rank = F.min("rank").over(Window.partitionBy("key", "check"))
    repeats = candidates.withColumn("first", first_rank).filter(
        "rank IS NULL OR rank > first"
    )
    deduplicated = blocks.map_with(
        repeats.select("block", "start", "length"),
        partial(_remove_repeats, window),
        "doc_id long, n_words long, n_removed long, text binary",
    )
    return deduplicated.withColumn("text", rtrim(col("text").cast("string")))


def _compute_window_keys(window: int, block: TextBlock) -> np.ndarray:
    words = split_words(block.texts)
    return hash_windows(words.hashes(), words.windows(window)[1], window)


def _find_candidate_windows(
    window: int, sketch: CountMinSketch, block: TextBlock, counts: pa.Table
) -> pa.Table:
    """Return candidate duplicate windows, each from the first document in the block containing it.

    Occurrences in the block's later documents are confirmed duplicates. They are emitted as merged
    spans with a null rank and unique keys, so a very common passage does not create a hot key.
    """
    words = split_words(block.texts)
    hashes, (text_indices, window_starts) = words.hashes(), words.windows(window)
    keys = hash_windows(hashes, window_starts, window)
    is_candidate = sketch.estimates(keys, counts) > 1
    keys = keys[is_candidate]
    window_starts = window_starts[is_candidate]
    ranks = block.ranks[text_indices[is_candidate]]
    check_hashes = hash_windows(mix64(hashes + GOLDEN_RATIO_64), window_starts, window)

    order = np.lexsort((check_hashes, keys))
    run_starts, run_lengths = runs(keys[order], check_hashes[order])
    in_first_doc = np.empty(len(order), bool)
    in_first_doc[order] = ranks[order] == np.repeat(
        ranks[order[run_starts]], run_lengths
    )
    candidates = block.rows(
        key=keys[in_first_doc].view(np.int64),
        check=check_hashes[in_first_doc].view(np.int64),
        rank=ranks[in_first_doc],
        start=window_starts[in_first_doc].astype(np.int32),
        length=np.full(in_first_doc.sum(), window, np.int32),
    )
    span_starts, span_lengths = merge_windows_into_spans(
        window_starts[~in_first_doc], window
    )
    duplicates = block.rows(
        key=span_starts,
        check=np.full(len(span_starts), block.number),
        rank=pa.nulls(len(span_starts), pa.int64()),
        start=span_starts.astype(np.int32),
        length=span_lengths.astype(np.int32),
    )
    return pa.concat_tables([candidates, duplicates])


def _remove_repeats(window: int, block: TextBlock, repeats: pa.Table) -> pa.Table:
    """Drop the ``repeats`` spans and return each row's remaining words, each followed by a space."""
    words = split_words(block.texts)
    spans = repeats["start"].to_numpy(), repeats["length"].to_numpy()
    kept_indices = np.flatnonzero(~covered(len(words.starts), *spans))
    sizes = words.stops[kept_indices] - words.starts[kept_indices] + 1
    data = words.data.take(
        concat_ranges(words.starts[kept_indices], sizes), mode="clip"
    )
    byte_offsets = counts_to_offsets(sizes)
    data[byte_offsets[1:] - 1] = ord(" ")
    # Append an empty text for exact duplicates to map to if they have at least `window` words.
    text_offsets = np.append(
        np.searchsorted(kept_indices, words.offsets), len(kept_indices)
    )
    n_words = words.counts[block.text_of_row]
    text_indices = np.where(
        block.is_later_copy & (n_words >= window), len(block.texts), block.text_of_row
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": n_words,
            "n_removed": n_words - np.diff(text_offsets)[text_indices],
            "text": buffers_to_binary_array(data, byte_offsets[text_offsets]).take(
                text_indices
            ),
        }
    )
