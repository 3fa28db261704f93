"""Document quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Uses the FTRL-Proximal (follow-the-regularised-leader) update from McMahan et al., "Ad Click
Prediction: a View from the Trenches" (2013). Shards are trained in parallel on the executors, and
only the average of their sparse weights is collected to the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod

from slicepost.llm.arrays import ROW_BYTES, mix64, sigmoid
from slicepost.llm.corpus import (
    get_mean_labels,
    sample_by_id,
    make_text_udf,
    select_texts,
    join_texts,
)
from slicepost.llm.sparse import SparseRows, term_frequencies
from slicepost.llm.words import WORDS_AND_SYMBOLS, hash_windows, split_words

_HASH_BITS = 18
_BIAS_INDEX = 1 << _HASH_BITS
_NGRAMS, _ECHOES = (1, 2), (2, 3)
_SHARD_BYTES = 4 << 20


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate ``alpha``, smoothing ``beta``, L1, L2 and epochs."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 3

    def fit(self, examples: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Fit the model and return one weight per hashed feature, followed by the bias."""
        z, grad_sq_sums = np.zeros((2, _BIAS_INDEX + 1))
        offsets = examples.offsets
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(examples.count):
                row_slice = slice(offsets[row], offsets[row + 1])
                indices = np.append(examples.feature[row_slice], _BIAS_INDEX)
                values = np.append(examples.value[row_slice], 1.0)
                old_sums = grad_sq_sums[indices]
                weights = self._weights(z[indices], old_sums)
                gradient = (sigmoid(weights @ values) - labels[row]) * values
                grad_sq_sums[indices] = new_sums = old_sums + gradient**2
                z[indices] += (
                    gradient
                    - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha * weights
                )
        return self._weights(z, grad_sq_sums)

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality.

        Null and empty texts are scored using only the bias term.
        """
        return make_text_udf(self._score, "double")(text)

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(ngram_features(texts).dot(self.weights) + self.weights[_BIAS_INDEX])
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    params: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) for at most ``max_examples`` documents.

    Null labels and labels with a null or unknown id are skipped. Multiple labels for one id are
    averaged. With no usable labels, the model scores every text 0.5.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        weights = params.fit(ngram_features(shard["text"]), shard["label"].to_numpy())
        nonzero = np.flatnonzero(weights)
        return pa.table({"feature": nonzero, "weight": weights[nonzero] * len(shard)})

    examples = join_texts(
        sample_by_id(get_mean_labels(labels, "quality", docs), max_examples), docs
    )
    num_examples, total_bytes = examples.agg(
        count("*"), F.sum(octet_length("text") + ROW_BYTES)
    ).first()
    weights = np.zeros(_BIAS_INDEX + 1)
    if num_examples:
        shard_id = pmod(F.hash("doc_id"), lit(math.ceil(total_bytes / _SHARD_BYTES)))
        shard_weights = examples.groupBy(shard_id).applyInArrow(
            fit_shard, "feature long, weight double"
        )
        sums = (
            shard_weights.groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
        weights[sums["feature"].to_numpy()] = sums["weight"].to_numpy() / num_examples
    return QualityModel(weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and quality ``score``, computed only from its full text.

    Duplicate rows and null ids are scored like any other row. Other columns are ignored.
    """
    return select_texts(docs).select("doc_id", model.score("text").alias("score"))


def ngram_features(texts: pa.Array | pa.ChunkedArray) -> SparseRows:
    """Extract hashed unigram and bigram features.

    Case is preserved and runs of symbols count as words, since both signal low-quality text.
    Bigrams and trigrams whose first and last words match also count towards a wildcard feature,
    so that repetition is learned once rather than per word.
    """
    words = split_words(texts, WORDS_AND_SYMBOLS)
    hashes, rows, terms = words.hashes(), [], []
    for n in _NGRAMS:
        text_idx, starts = words.windows(n)
        rows.append(text_idx)
        terms.append(hash_windows(hashes, starts, n))
    for n in _ECHOES:
        text_idx, starts = words.windows(n)
        rows.append(text_idx[hashes[starts] == hashes[starts + n - 1]])
        terms.append(mix64(np.full(len(rows[-1]), n, np.uint64)))
    return term_frequencies(
        len(texts), np.concatenate(rows), np.concatenate(terms), _HASH_BITS
    )
