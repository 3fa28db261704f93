"""HyperMinHash sketches over word shingles.

Each bucket stores its minimum hash in a compact floating-point encoding: the number of leading
zeros and the ten bits after the first set bit (Yu and Weber, "HyperMinHash: MinHash in LogLog
Space", 2017). A register is a quarter the size of the hash it encodes.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slicepost.llm.arrays import GOLDEN_RATIO_64, buffers_to_binary_array, mix64, runs
from slicepost.llm.words import hash_windows, split_words

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_MOST_ZEROS = 31
REGISTERS, REGISTER_BYTES = 1 << _BUCKET_BITS, 2

# Flags an empty bucket's register, which is copied from another bucket (densification) so that LSH
# banding also works for short texts.
_BORROWED_FLAG = 1 << 15

# The probability that two sets exactly at the threshold share no band, and the number of standard
# errors by which their estimated similarity may fall below the threshold.
_MISSED, _TOLERANCE = 1e-8, 6.5

SKETCH_SCHEMA = "n_shingles: long, digest: binary, registers: binary"


def sketch(shingle_words: int, with_shingles: bool, texts: pa.Array) -> pa.Array:
    """Compute each text's shingle count, 128-bit set digest, registers and, optionally, shingles.

    ASCII letters are lower-cased. A text with fewer than ``shingle_words`` words is one shingle.
    """
    text_ids, shingles = _hash_shingles(texts, shingle_words)
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    row_offsets = np.arange(len(texts) + 1)
    prefix_sums = [
        np.append(np.uint64(0), hashes.cumsum())
        for hashes in (shingles, mix64(shingles + GOLDEN_RATIO_64))
    ]
    digests = np.column_stack(
        [np.diff(prefix_sum[offsets]) for prefix_sum in prefix_sums]
    )
    registers = _compute_registers(len(texts), text_ids, shingles)
    fields = {
        "n_shingles": np.diff(offsets),
        "digest": buffers_to_binary_array(digests, row_offsets * 16),
        "registers": buffers_to_binary_array(
            registers, row_offsets * REGISTERS * REGISTER_BYTES
        ),
    }
    if with_shingles:
        fields["shingles"] = pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to each other set, correcting for chance collisions."""
    matches = np.count_nonzero(
        (other_registers == registers) & (registers < _BORROWED_FLAG), axis=1
    )
    occupied = np.count_nonzero(other_registers & registers < _BORROWED_FLAG, axis=1)
    # Model the two minima as independent exponentials, quantised with a fixed relative step.
    load_factor = (size + other_sizes) / REGISTERS
    relative_step = 1 / (2 * math.log(2) * (1 << _MANTISSA_BITS))
    collision_prob = (
        relative_step
        * size
        * other_sizes
        / (size + other_sizes) ** 2
        * (1 - (1 + load_factor) * np.exp(-load_factor))
    )
    return (matches - REGISTERS * collision_prob) / occupied


def min_candidate_estimate(threshold: float) -> float:
    """Return the lowest similarity estimate at which a pair may still meet ``threshold``."""
    std_error = math.sqrt(threshold * (1 - threshold) / REGISTERS)
    return threshold - _TOLERANCE * std_error - 1 / REGISTERS


def choose_band_width(threshold: float) -> int:
    """Return the widest LSH band whose miss rate at ``threshold`` is at most ``_MISSED``, or 1."""
    widths = range(1, REGISTERS // 8 + 1)
    return max(
        (n for n in widths if (1 - threshold**n) ** (REGISTERS // n) <= _MISSED),
        default=1,
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct shingle, sorted by index and then hash."""
    words = split_words(pc.ascii_lower(texts))
    hashes, (text_ids, window_starts) = words.hashes(), words.windows(width)
    shingles = hash_windows(hashes, window_starts, width)
    for start, stop in pairwise(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)).tolist()
    ):
        shingles[start:stop].sort()

    short_ids = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_hashes = np.zeros(len(short_ids), np.uint64)
    for position in range(width - 1):
        has_word = words.counts[short_ids] > position
        short_hashes[has_word] = mix64(
            short_hashes[has_word]
            + hashes[words.offsets[short_ids[has_word]] + position]
        )
    insert_at = np.searchsorted(text_ids, short_ids)
    text_ids = np.insert(text_ids, insert_at, short_ids)
    shingles = np.insert(shingles, insert_at, short_hashes)
    distinct_indices = runs(text_ids, shingles)[0]
    return text_ids[distinct_indices], shingles[distinct_indices]


def _compute_registers(
    n_texts: int, text_ids: np.ndarray, shingles: np.ndarray
) -> np.ndarray:
    register_ids = text_ids << _BUCKET_BITS | (shingles >> 64 - _BUCKET_BITS).view(
        np.int64
    )
    min_indices = runs(register_ids)[0]
    fraction, exponent = np.frexp(
        (shingles[min_indices] << _BUCKET_BITS >> 11 | 1) / 2.0**53
    )
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    raw_registers = np.full(n_texts * REGISTERS, _BORROWED_FLAG, "<u2")
    raw_registers[register_ids[min_indices]] = (
        np.minimum(-exponent, _MOST_ZEROS) << _MANTISSA_BITS | mantissa
    )

    # Densify: each empty bucket copies the first non-empty register in its own probe order, which
    # is the same for all texts.
    probe_orders = (
        mix64(np.arange(1, REGISTERS**2 + 1, dtype=np.uint64))
        .reshape(REGISTERS, -1)
        .argsort(0)
    )
    registers = raw_registers.copy()
    has_shingles = np.bincount(text_ids, minlength=n_texts) > 0
    empty_ids = np.flatnonzero(
        (raw_registers == _BORROWED_FLAG) & np.repeat(has_shingles, REGISTERS)
    )
    for source_buckets in probe_orders:
        buckets = empty_ids & REGISTERS - 1
        probed = raw_registers[empty_ids - buckets + source_buckets[buckets]]
        registers[empty_ids] = probed | _BORROWED_FLAG
        empty_ids = empty_ids[probed == _BORROWED_FLAG]
    return registers
