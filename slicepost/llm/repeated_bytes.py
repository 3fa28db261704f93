"""Exact substring deduplication across documents using partitioned suffix arrays.

A corpus-wide suffix array does not fit on one machine, so suffixes are partitioned such that
identical windows share a bucket. The bucket key is the window's anchor (minimizer): the smallest
hash among its substrings of about half the window length. Adjacent windows usually share an anchor
and are shuffled together as one fragment. Anchors unique to one document need no bucket. Within a
bucket, a suffix array makes identical windows adjacent, which identifies the earliest document
containing each window.

Very frequent anchors would cause skew. Their fragments are bucketed by content hash instead, then
deduplicated and exploded into individual windows for a second shuffle and sort.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from slicepost.llm.arrays import (
    GOLDEN_RATIO_64,
    buffers_to_binary_array,
    covered,
    mix64,
    sliding_uint64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    runs,
    texts_to_buffers,
)
from slicepost.llm.blocks import (
    BLOCK_BYTES,
    TextBlock,
    partition_into_blocks,
    merge_windows_into_spans,
)
from slicepost.llm.count_min import CountMinSketch
from slicepost.llm.suffix_array import build_suffix_arrays
from slicepost.llm.words import hash_spans

# Each document adds ceil(occurrences / _OCCURRENCES_PER_COUNT) to an anchor's load.
_OCCURRENCES_PER_COUNT = 16

# Skew threshold: anchors that reach this load are not used as bucket keys.
_CROWDED = 255

# Batch sizes in bytes for hashing text and for sorting fragments.
_HASHED_BYTES, _SORTED_BYTES = 1 << 15, 1 << 20

# ``place`` packs the block number (high 32 bits) and the offset in that block (low 32 bits).
# A row with a null ``fragment`` is a confirmed duplicate span.
_ROWS = pa.schema(
    {
        "load": pa.int32(),
        "bucket": pa.int64(),
        "rank": pa.int64(),
        "fragment": pa.binary(),
        "place": pa.int64(),
        "length": pa.int32(),
    }
)
_SCHEMA = from_arrow_schema(_ROWS)


class _Fragments(NamedTuple):
    """Fragments of a block's ``data``, each a run of ``windows`` consecutive windows."""

    data: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    ranks: np.ndarray

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors, repeated once per unit of load, and each fragment's index in them."""
        order = np.argsort(self.anchors + self.ranks.view(np.uint64) * GOLDEN_RATIO_64)
        run_lengths = runs(self.anchors[order], self.ranks[order])[1]
        is_counted = concat_ranges(0, run_lengths) % _OCCURRENCES_PER_COUNT == 0
        anchor_idx = np.empty_like(order)
        anchor_idx[order] = np.cumsum(is_counted) - 1
        return self.anchors[order[is_counted]], anchor_idx


def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Substrings are compared as UTF-8 bytes and never cross document boundaries. Returns each row's
    ``doc_id``, ``n_bytes``, maximal ``removed`` spans (``start``, ``stop``) and ``kept`` bytes.
    ``kept`` is binary because a removal may split a character. ``window`` must be at least 8.

    Null text is treated as empty. Rows that share an id, such as duplicate rows, are not
    deduplicated against each other, and null ids sort last. Texts are never truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    if window < 8:
        raise ValueError("window must be at least 8 bytes")
    blocks = partition_into_blocks(docs, block_bytes)
    sketch = CountMinSketch(
        depth=1, width=blocks.n_bytes * 512 // window + 1, ceiling=_CROWDED
    )
    counts = sketch.merged_counts(
        blocks, lambda block: _build_fragments(window, block).counted()[0]
    )
    fragments = _partition_by_bucket(
        blocks.map_with(
            counts, partial(_bucket_candidate_fragments, window, sketch), _SCHEMA
        )
    )
    windows = _partition_by_bucket(
        fragments.mapInArrow(partial(_explode_skewed_fragments, window), _SCHEMA)
    )
    find_repeats = partial(_find_repeats, window)
    spans = fragments.mapInArrow(find_repeats, _SCHEMA).union(
        windows.mapInArrow(find_repeats, _SCHEMA)
    )
    return blocks.map_with(
        spans.selectExpr(
            "int(place >> 32) AS block", f"place & {2**32 - 1} AS start", "length"
        ),
        partial(_remove_repeats, window),
        "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary",
    )


def _partition_by_bucket(rows: DataFrame) -> DataFrame:
    """Repartition by bucket and sort each partition by load, bucket and rank.

    Sorting by load batches similarly sized buckets together, since the longest bucket determines
    how many steps a suffix sort takes.
    """
    return rows.repartition("bucket").sortWithinPartitions("load", "bucket", "rank")


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor (minimizer hash) of every window in ``data``."""
    gram_size = max(window // 16, 1) * 8
    uint64_hashes = mix64(sliding_uint64(data).copy())
    num_grams = len(data) - gram_size + 1
    hashes = uint64_hashes[:num_grams].copy()
    for step in range(8, gram_size, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += uint64_hashes[step : step + num_grams]
    width = 1
    while (step := min(width, window - gram_size + 1 - width)) > 0:
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _build_fragments(window: int, block: TextBlock) -> _Fragments:
    data, offsets = texts_to_buffers(block.texts)
    boundaries = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - window + 1, _HASHED_BYTES):
        batch_anchors = _compute_anchors(
            data[start : start + _HASHED_BYTES + window - 1], window
        )
        run_starts, run_lengths = runs(batch_anchors)
        # Split long runs, since periodic text can keep the same anchor indefinitely.
        num_splits = (run_lengths + window - 1) // window
        run_starts = (
            np.repeat(run_starts, num_splits) + concat_ranges(0, num_splits) * window
        )
        boundaries.append(start + run_starts)
        anchors.append(batch_anchors[run_starts])
    boundaries = np.concatenate(boundaries)
    anchors = np.concatenate(anchors)

    starts = np.sort(np.concatenate([boundaries, offsets]))
    starts, stops = starts[:-1], starts[1:]
    text_idx = np.searchsorted(offsets[1:-1], starts, side="right")
    num_windows = np.minimum(stops, offsets[text_idx + 1] - window + 1) - starts
    starts, text_idx, num_windows = (
        values[num_windows > 0] for values in (starts, text_idx, num_windows)
    )
    anchors = anchors[np.searchsorted(boundaries, starts, side="right") - 1]
    return _Fragments(data, anchors, starts, num_windows, block.ranks[text_idx])


def _bucket_candidate_fragments(
    window: int, sketch: CountMinSketch, block: TextBlock, counts: pa.Table
) -> pa.Table:
    """Return the block's fragments whose anchor may recur, with that anchor's ``load``."""
    data, *fields = block_fragments = _build_fragments(window, block)
    counted_anchors, anchor_idx = block_fragments.counted()
    loads = sketch.estimates(counted_anchors, counts)[anchor_idx]
    buckets, starts, num_windows, ranks, loads = (
        values[loads > 1] for values in (*fields, loads)
    )
    lengths = num_windows + window - 1
    is_skewed = loads == _CROWDED
    buckets[is_skewed] = hash_spans(
        data, starts[is_skewed], (starts + lengths)[is_skewed]
    )
    fragments = _extract_byte_ranges(data, starts, lengths)
    positions = block.number << 32 | starts
    rows = pa.record_batch(
        [loads, buckets.view(np.int64), ranks, fragments, positions, lengths],
        schema=_ROWS,
    )
    return pa.Table.from_batches(_deduplicate_fragments_locally(window, rows))


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    splits = np.array_split(np.arange(len(starts)), lengths.sum() // _SORTED_BYTES + 1)
    buffer = np.concatenate(
        [data[concat_ranges(starts[idx], lengths[idx])] for idx in splits]
    )
    return buffers_to_binary_array(buffer, counts_to_offsets(lengths))


def _deduplicate_fragments_locally(
    window: int, rows: pa.RecordBatch
) -> list[pa.RecordBatch]:
    """Replace fragments that match a lower-ranked row with duplicate spans before the shuffle."""
    encoded = rows["fragment"].dictionary_encode()
    ranks = rows["rank"].to_numpy()
    fragment_ids = encoded.indices.to_numpy()
    min_rank = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(min_rank, fragment_ids, ranks)
    is_duplicate = ranks > min_rank[fragment_ids]
    return [
        rows.filter(~is_duplicate),
        _spans(window, _window_positions(window, rows.filter(is_duplicate))),
    ]


def _window_positions(window: int, rows: pa.RecordBatch) -> np.ndarray:
    return concat_ranges(
        rows["place"].to_numpy(), rows["length"].to_numpy() - window + 1
    )


def _spans(window: int, positions: np.ndarray) -> pa.RecordBatch:
    starts, lengths = merge_windows_into_spans(positions, window)
    load, rank, fragment = (
        pa.nulls(len(starts), _ROWS.field(i).type) for i in (0, 2, 3)
    )
    return pa.record_batch(
        [load, starts, rank, fragment, starts, lengths], schema=_ROWS
    )


def _find_repeats(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from fragments that are grouped by bucket and sorted by rank."""
    carryover = []
    slice_size = _SORTED_BYTES // window + 1
    for batch in batches:
        batch = batch.cast(_ROWS)
        yield batch.filter(batch["fragment"].is_null())
        batch = batch.drop_null()
        for start in range(0, len(batch), slice_size):
            rows = pa.concat_batches([*carryover, batch.slice(start, slice_size)])
            (run_starts, run_lengths), ranks = (
                runs(rows["bucket"].to_numpy()),
                rows["rank"].to_numpy(),
            )
            is_multi_doc = np.repeat(
                ranks[run_starts] != ranks[run_starts + run_lengths - 1], run_lengths
            )
            if is_multi_doc.any():
                yield _find_repeated_windows(window, rows.filter(is_multi_doc))
            # The last bucket may continue in the next slice, which needs only its distinct fragments.
            carryover = [_deduplicate_fragments(rows.slice(run_starts[-1]))[0]]


def _deduplicate_fragments(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the first row for each distinct fragment, and each input row's index into them."""
    fragment_ids = rows["fragment"].dictionary_encode().indices.to_numpy()
    return rows.take(np.unique(fragment_ids, return_index=True)[1]), fragment_ids


def _find_repeated_windows(window: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Find duplicate spans in ``rows`` using a suffix array of each bucket's distinct fragments."""
    distinct_rows, fragment_ids = _deduplicate_fragments(rows)
    data, offsets = texts_to_buffers(distinct_rows["fragment"])
    bucket_offsets = np.append(
        offsets[runs(distinct_rows["bucket"].to_numpy())[0]], len(data)
    )
    suffixes = build_suffix_arrays(data, bucket_offsets)
    suffix_fragment_ids = counts_to_segment_ids(np.diff(offsets))[suffixes]
    in_bounds = suffixes + window <= offsets[suffix_fragment_ids + 1]
    suffixes = suffixes[in_bounds]
    ranks = distinct_rows["rank"].to_numpy()[suffix_fragment_ids[in_bounds]]
    substrings = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))
    run_starts, run_lengths = runs(substrings[suffixes])
    min_rank = np.zeros(len(data), np.int64)
    min_rank[suffixes] = np.repeat(np.minimum.reduceat(ranks, run_starts), run_lengths)

    num_windows = rows["length"].to_numpy() - window + 1
    is_duplicate = (
        np.repeat(rows["rank"].to_numpy(), num_windows)
        > min_rank[concat_ranges(offsets[fragment_ids], num_windows)]
    )
    return _spans(window, _window_positions(window, rows)[is_duplicate])


def _explode_skewed_fragments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate fragments with skewed anchors and explode them into individual windows.

    Filtering here rather than with a DataFrame filter lets both sorts reuse the same shuffle.
    """
    for batch in batches:
        skewed_rows = batch.cast(_ROWS).filter(pc.equal(batch["load"], _CROWDED))
        deduped_rows, _ = _deduplicate_fragments_locally(window, skewed_rows)
        yield from _deduplicate_fragments_locally(
            window, _explode_windows(window, deduped_rows)
        )


def _explode_windows(window: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Explode ``rows`` into one fragment per window, bucketed by content hash."""
    data, offsets = texts_to_buffers(rows["fragment"])
    num_windows = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1], num_windows)
    ranks = np.repeat(rows["rank"].to_numpy(), num_windows)
    buckets = hash_spans(data, starts, starts + window).view(np.int64)
    ones = np.ones_like(starts)
    fragments = _extract_byte_ranges(data, starts, ones * window)
    positions = _window_positions(window, rows)
    return pa.record_batch(
        [ones, buckets, ranks, fragments, positions, ones * window], schema=_ROWS
    )


def _remove_repeats(window: int, block: TextBlock, repeats: pa.Table) -> pa.Table:
    data, offsets = texts_to_buffers(block.texts)
    is_removed = covered(
        len(data), repeats["start"].to_numpy(), repeats["length"].to_numpy()
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_removed[1:] != is_removed[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_removed)
    stops = np.flatnonzero(is_boundary[1:] & is_removed) + 1
    span_offsets = np.searchsorted(starts, offsets)
    kept_bytes = buffers_to_binary_array(
        data[~is_removed], offsets - counts_to_offsets(stops - starts)[span_offsets]
    )

    text_idx = block.text_of_row
    n_bytes = np.diff(offsets)[text_idx]
    is_full_duplicate = block.is_later_copy & (n_bytes >= window)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    removed_spans = _build_span_lists(
        span_offsets, starts - text_starts, stops - text_starts
    ).take(text_idx)
    full_spans = _build_span_lists(
        np.arange(len(text_idx) + 1), np.zeros_like(n_bytes), n_bytes
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": n_bytes,
            "removed": pc.if_else(is_full_duplicate, full_spans, removed_spans),
            "kept": pc.if_else(is_full_duplicate, b"", kept_bytes.take(text_idx)),
        }
    )


def _build_span_lists(
    offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
