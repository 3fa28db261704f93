"""Detect and mask PII using weak supervision, without hand-labelled examples.

Labeling functions vote on every candidate span in the corpus. Expectation-maximisation (EM) over
the vote pattern counts estimates each function's accuracy, which converts votes to soft labels.
The soft labels train a span classifier that also uses shape and context features.
"""

import zlib
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, rand

from slicepost.llm.arrays import sigmoid
from slicepost.llm.corpus import sample_per_group, make_text_udf, select_texts
from slicepost.llm.pii_candidates import KINDS, LABELERS, Candidate, find_candidates
from slicepost.llm.sparse import Adagrad, sparse_rows_from_lists
from slicepost.sources.storage import materialize

_NUM_FEATURES = 1 << 16

# Prior accuracy of each labeling function, and the prior's weight as a pseudo-count of votes.
# The first function also validates checksums, so it gets a higher prior.
_PRIOR_ACCURACY = np.array([0.97] + [0.85] * (len(LABELERS) - 1))
_PRIOR_VOTES = 20

# Soft label for candidates on which every labeling function abstains.
_NO_VOTE_PROBABILITY = 0.02

_EM_STEPS, _FIT_STEPS, _PENALTY = 100, 200, 0.1

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "base": pa.bool_(),
        "score": pa.float64(),
    }
)
_EVIDENCE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int32()),
        "features": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class PiiModel:
    """PII classifier ``weights`` and estimated labeling function ``reliabilities`` by name."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in the full text, sorted by kind and then start offset.

        Offsets are in code points and end-exclusive. Valid email addresses, IP addresses, card
        numbers and phone numbers are ``base`` spans, returned regardless of ``score``. Other spans
        must be accepted by the classifier. Null text yields no spans.
        """
        fields = "kind: string, start: long, end: long, base: boolean, score: double"
        return make_text_udf(self._spans, f"array<struct<{fields}>>")(text)

    def masked(self, text: Column | str) -> Column:
        """Replace PII spans with placeholders such as ``<EMAIL>``.

        Overlapping spans share one placeholder. Null text stays null.
        """
        return make_text_udf(self._masked, "string")(text)

    def _accepted(self, candidates: list[Candidate]) -> list[tuple]:
        scored = (
            (span, sigmoid(self.weights[_extract_features(span)].sum()))
            for span in candidates
        )
        return [
            (span.kind, span.start, span.end, span.base, float(score))
            for span, score in scored
            if span.base or score > 0.5
        ]

    def _spans(self, texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        for row, candidates in find_candidates(texts):
            spans[row] = sorted(
                self._accepted(candidates), key=lambda s: (KINDS.index(s[0]), s[1])
            )
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    def _masked(self, texts: pa.Array) -> pa.Array:
        replace_mask = np.zeros(len(texts), bool)
        masked_texts = []
        for row, candidates in find_candidates(texts):
            text, parts, cursor = texts[row].as_py(), [], 0
            for kind, start, end, *_ in sorted(
                self._accepted(candidates), key=lambda s: s[1]
            ):
                if start >= cursor:
                    parts += text[cursor:start], f"<{kind.upper()}>"
                cursor = max(cursor, end)
            replace_mask[row] = True
            masked_texts.append("".join(parts) + text[cursor:])
        return pc.replace_with_mask(
            texts, pa.array(replace_mask), pa.array(masked_texts, texts.type)
        )


def train_pii_model(
    docs: DataFrame, examples_per_pattern: int = 500, max_examples: int = 50_000
) -> PiiModel:
    """Estimate labeling function accuracies on all candidates and fit the classifier on a sample.

    The sample is stratified by kind and vote pattern so that rare patterns are represented, with
    at most ``examples_per_pattern`` spans per stratum and ``max_examples`` in total. If the sample
    is empty, the model accepts only base spans.
    """
    fields = "kind: string, votes: array<int>, features: array<int>"
    evidence = make_text_udf(_evidence, f"array<struct<{fields}>>")("text").alias(
        "evidence"
    )
    spans = select_texts(docs).select(evidence).select(inline("evidence"))
    spans = materialize(spans.withColumn("lot", rand(0)))
    pattern_counts = spans.groupBy("votes").count().toArrow()
    accuracy = estimate_reliabilities(
        _to_vote_matrix(pattern_counts),
        pattern_counts["count"].to_numpy(),
        _PRIOR_ACCURACY,
    )

    num_strata = max(spans.select("kind", "votes").distinct().count(), 1)
    max_per_stratum = min(examples_per_pattern, max_examples // num_strata)
    sample = sample_per_group(
        spans, ["kind", "votes"], max_per_stratum, col("lot")
    ).toArrow()
    votes = _to_vote_matrix(sample)
    examples = sparse_rows_from_lists(sample["features"])
    soft_labels = np.where(
        votes.any(axis=1), _posterior(votes, accuracy), _NO_VOTE_PROBABILITY
    )
    optimizer = Adagrad(_NUM_FEATURES, rate=0.3)
    for _ in range(_FIT_STEPS):
        residuals = sigmoid(examples.dot(optimizer.weights)) - soft_labels
        optimizer.step(
            examples.gradient(residuals, _NUM_FEATURES) + _PENALTY * optimizer.weights
        )
    labeler_names = (labeler.__name__ for labeler in LABELERS)
    return PiiModel(dict(zip(labeler_names, accuracy.tolist())), optimizer.weights)


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, computed only from its full text.

    Duplicate rows and null ids are processed like any other row. Other columns are ignored.
    """
    return select_texts(docs).select("doc_id", model.spans("text").alias("spans"))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeling function's accuracy with EM, excluding abstentions.

    ``votes`` has one row per vote pattern, and ``counts`` holds the pattern frequencies. The class
    prior is uniform, so estimates depend on the data only through agreement between functions.
    """
    accuracy = prior
    for _ in range(_EM_STEPS):
        posterior = _posterior(votes, accuracy)
        correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        accuracy = (correct + _PRIOR_VOTES * prior) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
    return accuracy


def _posterior(votes: np.ndarray, accuracy: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ np.log(accuracy / (1 - accuracy)))


def _to_vote_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))
    )


def _evidence(texts: pa.Array) -> pa.Array:
    evidence = [[]] * len(texts)
    for row, candidates in find_candidates(texts):
        evidence[row] = [
            (span.kind, _apply_labelers(span), _extract_features(span))
            for span in candidates
        ]
    return pa.array(evidence, pa.list_(_EVIDENCE_TYPE))


def _apply_labelers(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def _extract_features(span: Candidate) -> list[int]:
    """Return hashed vote, shape and context features. The raw span value is never a feature."""
    votes = _apply_labelers(span)
    char_classes = (
        "9" if char.isdigit() else "a" if char.isalpha() else char
        for char in span.value
    )
    span_features = [
        "any",
        f"votes {votes}",
        f"length {len(span.value).bit_length()}",
        f"shape {''.join(char_class for char_class, _ in groupby(char_classes))}",
        *(f"before {word}" for word in span.before[-2:]),
        *(f"after {word}" for word in span.after[:1]),
    ]
    vote_features = [
        f"{labeler.__name__} {vote}" for labeler, vote in zip(LABELERS, votes) if vote
    ]
    names = [
        *(f"{span.kind} {feature}" for feature in span_features),
        *(vote_features or ["no votes"]),
    ]
    return [zlib.crc32(name.encode()) % _NUM_FEATURES for name in names]
