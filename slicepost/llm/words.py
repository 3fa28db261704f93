"""Vectorised word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from slicepost.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_uint64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    texts_to_buffers,
)

# Lookup tables from byte to character class. A word is a run of bytes of the same non-zero class.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
WORDS_AND_SYMBOLS = bytes(map(sum, zip(NON_WHITESPACE, ALPHANUMERIC)))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:stops[i]]``. ``offsets`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.stops)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return counts_to_segment_ids(counts), concat_ranges(self.offsets[:-1], counts)


def split_words(
    texts: pa.Array | pa.ChunkedArray, class_table: bytes = NON_WHITESPACE
) -> WordSpans:
    data, offsets = texts_to_buffers(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    in_word = byte_classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    stops = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return WordSpans(data, starts, stops, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each span. Spans must be non-empty."""
    chunks = sliding_uint64(data)
    lengths = stops - starts
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    byte_offsets = concat_ranges(1, tail_counts) << 3
    span_indices = np.repeat(long_spans, tail_counts)
    tail_chunks = (
        chunks[starts[span_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    tail_chunks += byte_offsets.view(np.uint64) * GOLDEN_RATIO_64
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_chunks), counts_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)


def hash_windows(
    hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Combine word ``hashes`` into one hash per ``width``-word window at ``window_starts``."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined[window_starts])
