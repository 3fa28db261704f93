import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from slicepost.llm.crf import forward_backward, compute_potentials
from slicepost.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    counted,
    documents,
    generate_text,
)

LANGUAGES = list(SYLLABLES)


def make_labelled_docs(doc_ids, num_words):
    return [
        (n, generate_text(n, num_words, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        *EDGE_CASE_ROWS,
        (950, None, "zz"),
        (951, "12 34", "zz"),
        (None, "text", "yy"),
    ]
    return train_language_model(
        documents(spark, make_labelled_docs(range(150), 80) + invalid_rows)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9])
    scores = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        positions, paths = range(start, stop), list(
            product(range(3), repeat=stop - start)
        )
        path_weights = np.exp(
            [
                scores[positions, p].sum() + sum(transitions[t] for t in pairwise(p))
                for p in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    messages = forward_backward(compute_potentials(scores), transitions, offsets)
    assert messages.marginals() == pytest.approx(marginals, abs=1e-5)
    assert messages.expected_transitions() == pytest.approx(transition_counts, abs=1e-5)


def test_identifies_language_of_unseen_short_texts(spark, model):
    rows = make_labelled_docs(range(1000, 1150), 5)
    predictions_df = identify_languages(
        documents(spark, [row[:2] for row in rows]), model
    )
    assert model.languages == LANGUAGES
    assert counted(predictions_df, "doc_id", "lang") == Counter(
        (n, lang) for n, _, lang in rows
    )


def test_learns_every_labelled_language(spark):
    # Synthetic languages, each with its own three-letter alphabet.
    def make_row(n):
        rng = random.Random(n)
        letters = [chr(0x4E00 + n % 110 * 3 + k) for k in range(3)]
        return (
            n,
            " ".join("".join(rng.choices(letters, k=2)) for _ in range(60)),
            f"l{n % 110}",
        )

    model = train_language_model(documents(spark, map(make_row, range(220))))
    rows = list(map(make_row, range(220, 330)))
    held_out_df = documents(spark, rows)
    assert len(model.languages) == 110
    predictions_df = identify_languages(held_out_df, model)
    assert counted(predictions_df, "doc_id", "lang") == Counter(
        (n, lang) for n, _, lang in rows
    )
    assert drop_unidentified(held_out_df, model).count() == 110


def test_code_switching_is_labelled_per_word(spark, model):
    text = " 42 ".join(
        [
            generate_text(1, 10, "bb"),
            generate_text(2, 100_000, "aa"),
            generate_text(3, 30, "cc").upper(),
        ]
    )
    (prediction,) = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert prediction.segments == [
        ("bb", 0, 10),
        ("aa", 10, 100_000),
        ("cc", 100_010, 30),
    ]
    assert (prediction.lang, prediction.score) == ("aa", pytest.approx(1, abs=0.01))
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 €"), (2, "字")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    for (doc_id, text), row in zip(rows, predictions, strict=True):
        assert (row.doc_id, row.lang != "und") == (
            doc_id,
            any(map(str.isalpha, text or "")),
        )
        assert 0 <= row.score <= 1 and (row.score == 0) == (row.lang == "und")


def test_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(generate_text(0, 20, lang) for lang in LANGUAGES)
    clean_rows = [
        (1, generate_text(1, 20)),
        (1, generate_text(1, 20)),
        (None, generate_text(2, 20, "cc")),
    ]
    filtered_df = drop_unidentified(
        documents(spark, [*clean_rows, (2, mixed_text), (3, None), (4, "7")]), model
    )
    assert counted(filtered_df) == counted(documents(spark, clean_rows))


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "a"), (2, "")])
    assert counted(identify_languages(docs_df, empty_model), "lang", "score") == {
        ("und", 0.0): 2
    }
    assert counted(drop_unidentified(docs_df, empty_model), "doc_id") == {(1,): 1}
    assert identify_languages(documents(spark, []), model).count() == 0
    assert (
        identify_languages(documents(spark, [(1, None)]), model).first().lang == "und"
    )
