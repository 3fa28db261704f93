import math
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from slicepost.llm.packing import assemble_sequences, best_fit, pack
from slicepost.llm.queries import default_tokenizer_path
from slicepost.llm.tokens import tokenize_into_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import configured

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　aé7!'字",
    "  ",
    " a",
    "'s",
    "'ll",
    "<|endoftext|>",
    "—",
    "«",
]


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def validate_sequence_lengths(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return its piece lengths."""
    sequences = defaultdict(list)
    for row in sorted(
        packed_df.collect(), key=lambda row: (row.offset, row.length or 0)
    ):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length or 0)
    assert all(sum(lengths) <= capacity for lengths in sequences.values())
    return list(sequences.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    tokenizer_path = str(Path(default_tokenizer_path()).with_name(name))
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(2000)
    ]
    rows = [
        *enumerate([*texts, " a" * 15, " a" * 16, " a" * 31, generate_text(0, 30_000)]),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        stops = range((len(ids) - 1) % 16 + 1, len(ids) + 1, 16)
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected[doc_id, piece_index, start, stop - start, ids[start:stop]] += 1
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        pieces = tokenize_into_pieces(
            documents(spark, rows), tokenizer_path, end_id=2, capacity=16
        ).collect()
    assert (
        Counter((*row[:4], tuple(decode_token_ids(row.ids))) for row in pieces)
        == expected
    )


def test_all_null_input_yields_only_eos_token(spark):
    (piece,) = tokenize_into_pieces(
        documents(spark, [(1, None)]), default_tokenizer_path(), 2, 16
    ).collect()
    assert decode_token_ids(piece.ids) == [2]


def test_best_fit_picks_fullest_bin_that_fits():
    bin_ids, offsets = best_fit([7, 6, 3, 3, 2, 1], capacity=10)
    assert (bin_ids.tolist(), offsets.tolist()) == (
        [0, 1, 0, 1, 4, 1],
        [0, 0, 7, 6, 0, 9],
    )
    with pytest.raises(ValueError, match="does not fit"):
        best_fit([11], capacity=10)


def test_merges_underfilled_bins_across_groups(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 40) for _ in range(600)]
    pieces_df = spark.createDataFrame([(n,) for n in lengths], "length long")
    sequences = validate_sequence_lengths(pack(pieces_df, 1000, group_items=10), 1000)
    assert sorted(n for sequence in sequences for n in sequence) == sorted(lengths)
    assert len(sequences) <= math.ceil(sum(lengths) / 1000) + 3


def test_merging_terminates_when_no_pieces_fit_together(spark):
    pieces_df = spark.range(100).selectExpr("600 AS length")
    assert (
        len(validate_sequence_lengths(pack(pieces_df, 1000, group_items=10), 1000))
        == 100
    )


def test_preserves_columns_of_edge_case_pieces(spark):
    rows = [
        (4, "x", "x", "old"),
        (4, "x", "x", "old"),
        (None, None, "y", "old"),
        (8, "z", "z", ""),
    ]
    pieces_df = spark.createDataFrame(
        rows, "length int, item string, bin string, offset string"
    )
    packed_df = pack(pieces_df, 8)
    assert sorted(map(sum, validate_sequence_lengths(packed_df, 8))) == [8, 8]
    assert Counter(row[:3] for row in packed_df.collect()) == Counter(
        row[:3] for row in rows
    )
    assert pack(pieces_df.limit(0), 8).count() == 0


def test_assembled_sequences_round_trip_to_pieces(spark):
    docs_df = documents(spark, [(n, generate_text(n, n)) for n in range(40)])
    packed_df = pack(
        tokenize_into_pieces(docs_df, default_tokenizer_path(), end_id=2, capacity=64),
        64,
    )
    unpacked_pieces = [
        decode_token_ids(ids)[stop - length : stop]
        for _, ids, lengths in assemble_sequences(packed_df).collect()
        for length, stop in zip(lengths, accumulate(lengths))
    ]
    assert sorted(unpacked_pieces) == sorted(
        decode_token_ids(row.ids) for row in packed_df.collect()
    )
