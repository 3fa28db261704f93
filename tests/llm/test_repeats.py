"""Tests for word- and byte-level substring deduplication against a brute-force reference."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from slicepost.llm import repeated_bytes
from slicepost.llm.arrays import covered, counts_to_offsets
from slicepost.llm.blocks import partition_into_blocks
from slicepost.llm.count_min import CountMinSketch
from slicepost.llm.repeated_bytes import remove_repeated_bytes
from slicepost.llm.repeated_words import remove_repeated_words
from slicepost.llm.suffix_array import build_suffix_arrays
from slicepost.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    counted,
    documents,
    replace_words,
    generate_text,
)
from tests.support import get_executed_plan

PASSAGE = generate_text("passage", 60, "cc")


def corpus():
    rng = random.Random(1)
    base = generate_text("base", 200)
    texts = [replace_words(base, rng.sample(range(200), 4), n) for n in range(20)]
    texts += [
        f"{generate_text(n, n % 7)} {PASSAGE} {generate_text(-n, 3)}"
        for n in range(400)
    ]
    texts += [base, base, "short copy", "short copy", base.replace(" ", "\t\n")]
    texts += [
        "ab " * 3000,
        "ab " * 17,
        "a" * 49,
        "a" * 50,
        "a" * 5000,
        "\0" * 60,
        "\0" * 55,
    ]
    texts += [" ".join(PASSAGE.split()[:count]) for count in (12, 13)]
    texts += ["".join(rng.choices("ab ", k=300)) for _ in range(20)]
    texts += [f"{generate_text('long', 60_000)} {base}"]
    rng.shuffle(texts)
    duplicate_id_rows = (
        [(-5, generate_text("tie", 30))] * 2
        + [(-5, generate_text("tie", 31))]
        + [(None, generate_text("null", 30))] * 2
    )
    return [*enumerate(texts), *EDGE_CASE_ROWS, *duplicate_id_rows, (None, base)]


def compute_expected_removals(rows, window):
    """Yield each ID, sequence and mask of elements within an n-gram seen in an earlier document."""
    seen_ngrams = set()
    for _, group in groupby(
        sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)), lambda r: r[0]
    ):
        group_ngrams = set()
        for doc_id, items in group:
            removal_mask = [False] * len(items)
            for start in range(len(items) - window + 1):
                group_ngrams.add(ngram := items[start : start + window])
                if ngram in seen_ngrams:
                    removal_mask[start : start + window] = [True] * window
            yield doc_id, items, removal_mask
        seen_ngrams |= group_ngrams


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 20_000},
        {"window": 3, "counters_per_byte": 0.001, "block_bytes": 50_000},
    ],
    ids=["default", "small blocks", "overloaded sketch"],
)
def test_remove_repeated_words_matches_brute_force(spark, options):
    rows = corpus()
    tokenized_rows = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    expected = Counter(
        (
            doc_id,
            len(words),
            sum(removal_mask),
            b" ".join(
                w for w, removed in zip(words, removal_mask) if not removed
            ).decode(),
        )
        for doc_id, words, removal_mask in compute_expected_removals(
            tokenized_rows, options.get("window", 13)
        )
    )
    assert counted(remove_repeated_words(documents(spark, rows), **options)) == expected


@pytest.mark.parametrize(
    "window, block_bytes", [(50, 4 << 20), (50, 20_000), (19, 100_000)]
)
def test_remove_repeated_bytes_matches_brute_force(
    spark, monkeypatch, window, block_bytes
):
    monkeypatch.setattr(repeated_bytes, "_SORTED_BYTES", block_bytes // 4)
    rows, expected = corpus(), Counter()
    for doc_id, data, removal_mask in compute_expected_removals(
        [(i, (text or "").encode()) for i, text in rows], window
    ):
        boundaries = np.flatnonzero(np.diff([False, *removal_mask, False])).tolist()
        retained_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        expected[
            doc_id,
            len(data),
            tuple(zip(boundaries[::2], boundaries[1::2])),
            retained_bytes,
        ] += 1
    result = remove_repeated_bytes(
        documents(spark, rows), window, block_bytes
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    )
    assert actual == expected


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_all_passes_reuse_single_text_shuffle(spark, remove):
    result = remove(documents(spark, corpus()))
    result.collect()
    final_plan = get_executed_plan(result).partition("Initial Plan")[0]
    assert (
        final_plan.count("FlatMapCoGroupsInArrow")
        == final_plan.count("FlatMapGroupsInArrow")
        == 2
    )
    assert final_plan.count("Scan") - final_plan.count("FileScan") == 1


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_handles_empty_input_and_null_text(spark, remove):
    assert remove(documents(spark, [])).count() == 0
    assert [row[:2] for row in remove(documents(spark, [(1, None)])).collect()] == [
        (1, 0)
    ]


def test_heavily_duplicated_text_does_not_skew_blocks(at_any_size, spark):
    rows = [(n, PASSAGE if n % 2 else generate_text(n, 100)) for n in range(2000)]
    block_sizes_df = (
        partition_into_blocks(documents(spark, rows), 50_000)
        .rows.groupBy("block")
        .count()
    )
    assert max(count for _, count in block_sizes_df.collect()) < 200


def test_merged_sketches_never_underestimate_and_rarely_overestimate(spark):
    rows = [(n, f"{generate_text(n, 50)} only{n}") for n in range(200)]
    blocks = partition_into_blocks(documents(spark, rows), 5_000)
    sketch = CountMinSketch(depth=2, width=20_000_000, ceiling=200)

    def hash_words(block):
        return split_words(block.texts).hashes()

    def estimate_counts(block, merged_counts):
        words = " ".join(block.texts.to_pylist()).split()
        return pa.table(
            {
                "word": words,
                "n": sketch.estimates(hash_words(block), merged_counts).astype(int),
            }
        )

    estimates_df = blocks.map_with(
        sketch.merged_counts(blocks, hash_words), estimate_counts, "word string, n long"
    )
    true_counts = Counter(word for _, text in rows for word in text.split())
    errors = [
        count - min(true_counts[word], 200)
        for word, count in estimates_df.distinct().collect()
    ]
    assert (
        len(errors) == len(true_counts)
        and min(errors) == 0
        and sum(map(bool, errors)) <= 1
    )


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.text("ab\0é", max_size=40).map(str.encode), max_size=6)
)
def test_suffix_arrays_match_naive_sort(texts):
    offsets = counts_to_offsets(np.array([len(text) for text in texts], int))
    expected = [
        offset + start
        for offset, text in zip(offsets, texts)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.tuples(strategies.integers(0, 20), strategies.integers(1, 10))
    )
)
def test_coverage_mask_matches_union_of_spans(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    covered_positions = {
        pos for start, length in spans for pos in range(start, start + length)
    }
    assert covered(30, starts, lengths).tolist() == [
        pos in covered_positions for pos in range(30)
    ]
