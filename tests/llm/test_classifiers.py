"""Tests for the quality and toxicity classifiers, based on their accuracy on held-out texts."""

import random
from collections import Counter

import numpy as np
import pytest

from slicepost.llm.quality import FtrlParams, score_quality, train_quality_model
from slicepost.llm.queries import toxicity_scores
from slicepost.llm.sparse import SparseRows
from slicepost.llm.toxicity import (
    fit_non_negative_risk,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["grobnik", "snarfle", "blixxer", "vorpish", "quagmod", "zintrop"]


def junk(seed):
    words = generate_text(seed, 80).split()
    repeated_words = [word for word in words[:10] for _ in range(8)]
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(repeated_words)][
        seed % 3
    ]


def toxic(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for insult in rng.choices(TOXIC_WORDS, k=3):
        words.insert(
            rng.randrange(len(words)), rng.choice([insult, insult.upper() + "!"])
        )
    return " ".join(words)


def make_quality_samples(doc_ids, make_bad_text):
    return [
        (n, make_bad_text(n) if n % 5 == 0 else generate_text(n, 80)) for n in doc_ids
    ]


@pytest.fixture(scope="module")
def quality_model(spark):
    labels = [(n, int(n % 5 > 0)) for n in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (7777, 0),
    ]
    docs_df = documents(spark, make_quality_samples(range(300), junk) + EDGE_CASE_ROWS)
    return train_quality_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    positive_ids = [(n,) for n in (*range(0, 900, 15), 0, None, 7777)]
    docs_df = documents(spark, make_quality_samples(range(900), toxic) + EDGE_CASE_ROWS)
    return train_toxicity_model(
        docs_df, spark.createDataFrame(positive_ids, "doc_id long"), prior=0.2
    )


def test_quality_model_separates_junk_from_prose(spark, quality_model):
    scores_df = score_quality(
        documents(spark, make_quality_samples(range(1000, 1300), junk)), quality_model
    )
    assert all(
        (score >= 0.3) == (doc_id % 5 > 0) for doc_id, score in scores_df.collect()
    )


def test_toxicity_model_learns_when_most_positives_are_unlabelled(
    spark, toxicity_model
):
    scores_df = score_toxicity(
        documents(spark, make_quality_samples(range(1000, 1300), toxic)), toxicity_model
    )
    assert (
        sum(
            (score >= 0.7) != (doc_id % 5 == 0) for doc_id, score in scores_df.collect()
        )
        <= 3
    )


def test_toxicity_model_keeps_all_discriminative_terms(spark):
    toxic_prefix = " ".join(f"w{n}" for n in range(2500))
    rows = [
        (n, f"{toxic_prefix} {toxic(n)}" if n < 20 else generate_text(n, 80))
        for n in range(200)
    ]
    model = train_toxicity_model(
        documents(spark, rows), spark.range(20).toDF("doc_id"), 0.1
    )
    assert len(model.terms) >= 2500


def test_duplicates_of_long_toxic_text_do_not_affect_scores(spark, tmp_path):
    def compute_scores(num_copies):
        long_text = f"{generate_text(0, 5000, 'bb')} {toxic(0)}"
        folder = tmp_path / str(num_copies)
        rows = make_quality_samples(range(900), toxic) + [
            (1000 + 5 * n, long_text) for n in range(num_copies)
        ]
        labels = [(n, int(n % 5 == 0)) for n, _ in rows if n % 2 == 0]
        documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
            f"{folder}/labels.parquet"
        )
        held_out_df = toxicity_scores(spark, str(folder)).filter(
            "held_out AND doc_id < 900"
        )
        return dict(held_out_df.select("doc_id", "score").collect())

    many_copies_scores = compute_scores(450)
    assert (
        sum(
            (score >= 0.7) != (doc_id % 5 == 0)
            for doc_id, score in many_copies_scores.items()
        )
        <= 3
    )
    assert many_copies_scores == pytest.approx(compute_scores(10))


@pytest.mark.parametrize(
    "kind, score", [("quality", score_quality), ("toxicity", score_toxicity)]
)
def test_scores_all_edge_case_rows(request, spark, kind, score):
    model = request.getfixturevalue(f"{kind}_model")
    scored_rows = score(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert dict(scored_rows)[900] == dict(scored_rows)[901]
    assert score(documents(spark, []), model).count() == 0


def test_long_texts_are_scored_without_truncation(spark, quality_model, toxicity_model):
    clean_prefix = generate_text(0, 20_000)
    texts = [
        f"{clean_prefix} {' '.join(map(make_bad_text, range(0, 6000, 3)))}"
        for make_bad_text in (junk, toxic)
    ]
    docs_df = documents(spark, enumerate(texts))
    assert dict(score_quality(docs_df, quality_model).collect())[0] < 0.3
    assert dict(score_toxicity(docs_df, toxicity_model).collect())[1] > 0.7


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_models_trained_without_labels_return_neutral_scores(spark, rows):
    train_df = documents(spark, rows)
    test_df = documents(spark, [(1, "text")])
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    assert (
        score_quality(test_df, train_quality_model(train_df, labels_df)).first().score
        == 0.5
    )
    assert (
        score_toxicity(test_df, train_toxicity_model(train_df, labels_df, 0.1))
        .first()
        .score
        == 0
    )


def test_single_ftrl_step_matches_hand_computed_weights():
    example = SparseRows(1, np.array([0, 0]), np.array([3, 4]), np.array([1.0, 0.1]))
    weights = FtrlParams(alpha=1, beta=1, l1=0.1, l2=0.5, epochs=1).fit(
        example, np.array([1.0])
    )
    assert weights[[3, 4, -1]] == pytest.approx([0.2, 0, 0.2])


def test_non_negative_risk_limits_overfitting():
    indices = np.arange(100)
    one_hot_features = SparseRows(100, indices, indices, np.full(100, 3.0))
    is_positive = indices < 10
    weights, bias = fit_non_negative_risk(
        one_hot_features, 100, is_positive, indices >= 0, prior=0.5
    )
    scores = 1 / (1 + np.exp(-one_hot_features.dot(weights) - bias))
    # Memorising the ten labelled positives would give a negative-class risk of 0.1 - 0.5.
    assert scores.mean() - 0.5 * scores[is_positive].mean() > -0.15
