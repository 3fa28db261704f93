"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm toxic texts but rarely label clean ones. Given the class prior (the toxic
fraction of the corpus), the loss on clean texts is the loss on the whole corpus minus the prior
times the loss on toxic texts. Keeping this estimate non-negative prevents overfitting to the
confirmed examples (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator",
2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, every, lit, sqrt, xxhash64

from slicepost.llm.arrays import mix64, counts_to_segment_ids, sigmoid, slices
from slicepost.llm.corpus import sample_by_id, make_text_udf, select_texts, join_texts
from slicepost.llm.sparse import (
    Adagrad,
    SparseRows,
    sparse_rows_from_lists,
    term_frequencies,
)
from slicepost.llm.words import ALPHANUMERIC, hash_spans, split_words
from slicepost.sources.storage import materialize

_HASH_BITS = 30

# Word prefixes of these lengths approximate stems, so rare word forms share features.
_STEM_BYTES = (4, 6)

# Scale features so that one occurrence in a page of text is about 1, and clip them at 3.
_SCALE, _GREATEST_VALUE = 30.0, 3.0

# Feature selection thresholds: the minimum number of confirmed texts containing a term, and the
# z-score by which the term must be over-represented in them.
_FEWEST_HITS, _SIGNIFICANCE = 3, 3.5

_STEPS, _PENALTY, _DROPOUT = 200, 0.05, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with sorted, hashed ``terms``, their ``weights`` and a ``bias``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score the full text's toxicity from 0 to 1. Null and empty texts get sigmoid(bias)."""
        return make_text_udf(self._score, "double")(text)

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _extract_known_terms(self.terms, texts).dot(self.weights) + self.bias
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 40_000,
) -> ToxicityModel:
    """Train on ``docs``, deduplicated by text, with the ``confirmed`` toxic ids as positives.

    ``prior`` is the toxic fraction of the distinct texts. A text is confirmed if any duplicate of
    it is. Training samples at most ``max_confirmed`` confirmed texts and ``max_unlabelled`` of all
    texts, and uses every word and stem significantly over-represented in the confirmed ones.
    Null, unknown and duplicate ids have no effect. If no text is confirmed, every score is 0.
    """
    texts = _with_text_hash(docs)
    hashes = materialize(texts.drop("text"))
    hash_as_id = col("hash").alias("doc_id")
    text_ids = hashes.select(hash_as_id).distinct()
    toxic_hashes = hashes.join(confirmed.select("doc_id"), "doc_id", "semi")
    positives = sample_by_id(toxic_hashes.select(hash_as_id).distinct(), max_confirmed)
    labels = (
        positives.withColumn("confirmed", lit(True))
        .union(
            sample_by_id(text_ids, max_unlabelled).withColumn("confirmed", lit(False))
        )
        .groupBy("doc_id")
        .agg(
            bool_or("confirmed").alias("confirmed"),
            (~every("confirmed")).alias("unlabelled"),
        )
    )
    sample = join_texts(labels, texts.select(hash_as_id, "text"))
    confirmed_rate = sample.agg(avg(col("confirmed").cast("int"))).first()[0]
    if not confirmed_rate:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)

    terms = _select_significant_terms(sample, confirmed_rate)
    encode_udf = make_text_udf(
        partial(_encode_texts, terms), "struct<term: array<long>, value: array<double>>"
    )
    encoded = sample.withColumn("row", encode_udf("text"))
    table = (
        encoded.select("doc_id", "confirmed", "unlabelled", "row.*")
        .toArrow()
        .sort_by("doc_id")
    )
    examples = sparse_rows_from_lists(table["term"], table["value"])
    labels = table["confirmed"].to_numpy(), table["unlabelled"].to_numpy()
    return ToxicityModel(
        terms, *fit_non_negative_risk(examples, len(terms), *labels, prior)
    )


def estimate_toxic_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Return the ``toxic`` fraction of the distinct labelled texts, or 0 if there are none.

    A text with several labels, under one id or many, counts once with its mean label.
    """
    labelled = _with_text_hash(docs).join(labels.select("doc_id", "toxic"), "doc_id")
    mean_labels = labelled.groupBy("hash").agg(avg("toxic").alias("toxic"))
    return mean_labels.agg(avg("toxic")).first()[0] or 0.0


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and toxicity ``score``, based only on its full text.

    Duplicate rows and null ids are scored like any other row, and other columns are ignored.
    """
    return select_texts(docs).select("doc_id", model.score("text").alias("score"))


def fit_non_negative_risk(
    examples: SparseRows,
    n_features: int,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk with sigmoid loss.

    Weights are constrained to be non-negative, so benign words cannot offset toxic ones. Each step
    applies feature dropout, so that texts with only a few toxic terms are still detected.
    """
    toxic_sample_weights = prior * is_positive / is_positive.sum()
    clean_sample_weights = is_unlabelled / is_unlabelled.sum() - toxic_sample_weights
    weight_opt = Adagrad(n_features, 0.5)
    bias_opt = Adagrad(1, 1.0)
    rng = np.random.default_rng(0)
    for _ in range(_STEPS):
        keep_mask = rng.random(len(examples.row)) > _DROPOUT
        masked_examples = examples._replace(value=examples.value * keep_mask)
        scores = sigmoid(masked_examples.dot(weight_opt.weights) + bias_opt.weights)
        # A negative risk on the clean class indicates overfitting, so use gradient ascent on it.
        sample_weights = (
            clean_sample_weights - toxic_sample_weights
            if clean_sample_weights @ scores >= 0
            else -clean_sample_weights
        )
        logit_grads = sample_weights * scores * (1 - scores)
        weight_opt.step(
            masked_examples.gradient(logit_grads, n_features)
            + _PENALTY / is_unlabelled.sum() * weight_opt.weights
        )
        np.maximum(weight_opt.weights, 0, out=weight_opt.weights)
        bias_opt.step(logit_grads.sum())
    return weight_opt.weights.astype(float), float(bias_opt.weights[0])


def _with_text_hash(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and add a ``hash`` of the text for deduplication."""
    return (
        select_texts(docs)
        .filter(col("doc_id").isNotNull())
        .withColumn("hash", xxhash64("text"))
    )


def _extract_terms(texts: pa.Array) -> SparseRows:
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    text_indices = counts_to_segment_ids(words.counts)
    rows, hashes = [text_indices], [words.hashes()]
    for stem_length in _STEM_BYTES:
        long_words = np.flatnonzero(words.stops - words.starts >= stem_length)
        rows.append(text_indices[long_words])
        hashes.append(
            mix64(
                hash_spans(
                    words.data,
                    words.starts[long_words],
                    words.starts[long_words] + stem_length,
                )
            )
        )
    return term_frequencies(
        len(texts), np.concatenate(rows), np.concatenate(hashes), _HASH_BITS
    )


def _extract_known_terms(terms: np.ndarray, texts: pa.Array) -> SparseRows:
    term_freqs = _extract_terms(texts)
    term_indices = (
        pc.index_in(term_freqs.feature, pa.array(terms)).fill_null(-1).to_numpy()
    )
    is_known = term_indices >= 0
    values = np.minimum(_SCALE * term_freqs.value[is_known], _GREATEST_VALUE)
    return SparseRows(
        term_freqs.count, term_freqs.row[is_known], term_indices[is_known], values
    )


def _encode_texts(terms: np.ndarray, texts: pa.Array) -> pa.Array:
    rows = _extract_known_terms(terms, texts)
    columns = rows.feature.astype(np.int64), rows.value
    lists = [
        pa.ListArray.from_arrays(rows.offsets.astype(np.int32), column)
        for column in columns
    ]
    return pa.StructArray.from_arrays(lists, ["term", "value"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices(batch["text"], 2 << 20):
            term_freqs = _extract_terms(batch["text"][chunk])
            is_confirmed = batch["confirmed"][chunk].to_numpy(zero_copy_only=False)
            terms, term_indices, text_counts = np.unique(
                term_freqs.feature, return_inverse=True, return_counts=True
            )
            confirmed_counts = np.bincount(
                term_indices[is_confirmed[term_freqs.row]], minlength=len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "texts": text_counts, "hits": confirmed_counts}
            )


def _select_significant_terms(sample: DataFrame, confirmed_rate: float) -> np.ndarray:
    """Select the terms over-represented in confirmed texts, using the Wilson score lower bound."""
    by_term = sample.mapInArrow(
        _count_terms, "term long, texts long, hits long"
    ).groupBy("term")
    n_texts = F.sum("texts")
    n_confirmed = F.sum("hits")
    z = _SIGNIFICANCE
    margin = z * sqrt(n_confirmed * (n_texts - n_confirmed) / n_texts + z**2 / 4)
    lower_bounds = by_term.agg(
        ((n_confirmed + z**2 / 2 - margin) / (n_texts + z**2)).alias("bound"),
        n_confirmed.alias("hits"),
    )
    significant = lower_bounds.filter(
        (col("bound") > confirmed_rate) & (col("hits") >= _FEWEST_HITS)
    )
    return np.sort(significant.select("term").toArrow()["term"].to_numpy())
