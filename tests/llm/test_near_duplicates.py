import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slicepost.llm import hyperminhash, near_duplicates
from slicepost.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    counted,
    documents,
    replace_words,
    generate_text,
)
from tests.support import LARGE_SCALE_CONF, configured


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows, threshold_pct):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(
        [s for s in shingle_sets if s[1] and s[0] is not None], 2
    ):
        if labels[id_a] != labels[id_b] and 100 * len(a & b) >= threshold_pct * len(
            a | b
        ):
            low, high = sorted([labels[id_a], labels[id_b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return Counter(
        (i, len(shingle_set), labels[i], labels[i] == i)
        for i, shingle_set in shingle_sets
    )


def corpus():
    rng = random.Random(3)
    base = generate_text("base", 150)
    excluded_base = generate_text("absent", 120)
    texts = [
        base,
        base,
        base.upper(),
        "É a b",
        "é A  b",
        "é a b",
        "b a é",
        "x y " * 9,
        "x y " * 30,
    ]
    texts += [
        replace_words(base, rng.sample(range(150), rng.randint(1, 5)), n)
        for n in range(80)
    ]
    texts += [
        replace_words(excluded_base, [rng.randrange(120), n % 3], n % 40)
        for n in range(60)
    ]
    texts += [make_numbered_words(6 * step, 6 * step + 100) for step in range(30)]
    # Boundary cases: Jaccard similarity of exactly 0.85 and just below it.
    texts += [
        make_numbered_words(1000, 1104),
        make_numbered_words(1000, 1089),
        make_numbered_words(2000, 2104),
        make_numbered_words(2000, 2088),
    ]
    texts += [
        f"{make_numbered_words(5000, 5013)} {generate_text(n, n % 4)}"
        for n in range(40)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, base), (905, "ANOTHER text")]


@pytest.mark.parametrize(
    "settings, weight", [({}, 500_000), (LARGE_SCALE_CONF, 12_000)]
)
def test_groups_match_brute_force(spark, settings, weight):
    rows = corpus()
    with configured(spark, settings):
        groups_df = near_duplicate_groups(
            documents(spark, rows), 0.85, block_weight=weight
        )
        assert counted(groups_df) == brute_force_clusters(rows, 85)


def test_skewed_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def spy_tiles(members, weight):
        tiles_df = original_tiles(members, weight)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    rng = random.Random(5)
    base = generate_text("hot", 150)
    original_tiles = near_duplicates._tiles
    tile_row_counts = []
    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    edits = [rng.sample(range(150), n % 2 * 5 + 1) for n in range(1500)]
    rows = [
        *((n, replace_words(base, positions, n)) for n, positions in enumerate(edits)),
        (1500, base),
    ]
    groups_df = near_duplicate_groups(documents(spark, rows), 0.85, block_weight=20_000)
    assert groups_df.filter("doc_id % 2 = 0 AND component_id = 0").count() == 751
    assert tile_row_counts[0] < 4 * len(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text("long", 150_000)
    rows = [
        *EDGE_CASE_ROWS,
        (5, long_text),
        (3, replace_words(long_text, [7], "a")),
        (3, replace_words(long_text, [7], "a")),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert counted(deduplicated_df).keys() <= counted(docs_df).keys()
    expected_ids = [3, 900, 901, 902, 903, 904, None, None, -(2**63)]
    assert counted(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "size, shared", [(20, 17), (400, 200), (5000, 4600), (5000, 0)]
)
def test_jaccard_estimates_are_unbiased(size, shared):
    starts = [n * 20_000 + shift for n in range(60) for shift in (0, size - shared)]
    sketches = hyperminhash.sketch(
        1, False, pa.array([make_numbered_words(n, n + size) for n in starts])
    )
    registers = np.frombuffer(b"".join(sketches.field("registers").to_pylist()), "<u2")
    estimates = [
        hyperminhash.estimate_jaccard(left, size, right[None], np.array([size]))[0]
        for left, right in registers.reshape(60, 2, -1)
    ]
    exact_jaccard = shared / (2 * size - shared)
    assert np.mean(estimates) == pytest.approx(
        exact_jaccard, abs=0.012 if shared else 0.0004
    )
    assert min(estimates) > hyperminhash.min_candidate_estimate(exact_jaccard)
