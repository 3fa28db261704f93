"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are affixes, byte n-grams and lexicon membership. Training labels are only available
per document, so the CRF learns transitions from synthetic code-switched text, built by
concatenating phrases from different documents. A document is assigned the language with the
highest expected word count under the forward-backward marginals.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
)

from slicepost.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_uint64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    runs,
    slices,
    texts_to_buffers,
)
from slicepost.llm.corpus import (
    lot,
    sample_per_group,
    make_text_udf,
    select_texts,
    unique_column_name,
    join_texts,
)
from slicepost.llm.crf import (
    non_initial_positions,
    forward_backward,
    compute_potentials,
)
from slicepost.llm.sparse import Adagrad, SparseRows
from slicepost.llm.words import hash_spans

UNDETERMINED = "und"

_HASH_BITS = 18
_NGRAMS, _AFFIXES = (2, 3), (1, 2, 3, 4)

# Minimum occurrences in a language's training phrases for a word to be added to its lexicon.
_LEXICON_COUNT = 3

# Matches up to twelve words. Scripts without spaces are split every 24 characters.
_PHRASE_PATTERN = r"(?:\S{1,24}\s?){1,12}"
_CHAIN_PHRASES = 4
_BATCH_PHRASES = 128
_EPOCHS = 3

_RESULT_SCHEMA = (
    "struct<lang: string, score: double,"
    " segments: array<struct<lang: string, first_word: long, n_words: long>>>"
)


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens: ``word`` indexes ``vocabulary`` and ``offsets`` delimits texts."""

    vocabulary: pa.Array
    word: np.ndarray
    offsets: np.ndarray


class _Lexicon(NamedTuple):
    """Hashed ``words``, each with a hash of the set of languages whose lexicon contains it."""

    words: np.ndarray
    listings: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. ``weights`` has one row of feature weights per entry in ``languages``."""

    languages: list[str]
    lexicon: _Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Predict a text's ``lang``, its ``score`` (the expected fraction of words in that
        language) and its ``segments`` (runs of consecutive words in one language).

        Only words containing a letter are counted. Null texts and texts without such words return
        ``und`` with score 0, as do all texts if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_SCHEMA)
        slice_bytes = (12 << 20) // max(len(self.languages), 4)
        return make_text_udf(self._identify, _RESULT_SCHEMA, slice_bytes)(text)

    def _identify(self, texts: pa.Array) -> pa.Array:
        vocabulary, word_ids, offsets = _tokenize(texts)
        potentials = np.empty((len(vocabulary), len(self.languages)), np.float32)
        for batch in slices(vocabulary):
            features = _extract_features(vocabulary[batch], self.lexicon)
            potentials[batch] = compute_potentials(
                np.column_stack([features.dot(w) for w in self.weights])
            )
        marginals = forward_backward(
            potentials.take(word_ids, 0), self.transitions, offsets
        ).marginals()

        lang_names = pa.array([*self.languages, UNDETERMINED])
        word_counts = np.diff(offsets)
        text_ids = counts_to_segment_ids(word_counts)
        labels = marginals.argmax(axis=1)
        expected_counts = np.column_stack(
            [np.bincount(text_ids, probs, len(texts)) for probs in marginals.T]
        )
        best_lang = np.where(
            word_counts > 0, expected_counts.argmax(axis=1), len(self.languages)
        )
        score = np.minimum(
            expected_counts.max(axis=1) / np.maximum(word_counts, 1), 1.0
        )
        run_starts, run_lengths = runs(text_ids, labels)
        segments = pa.StructArray.from_arrays(
            [
                lang_names.take(labels[run_starts]),
                run_starts - offsets[text_ids[run_starts]],
                run_lengths,
            ],
            ["lang", "first_word", "n_words"],
        )
        segment_lists = pa.ListArray.from_arrays(
            np.searchsorted(run_starts, offsets).astype(np.int32), segments
        )
        return pa.StructArray.from_arrays(
            [lang_names.take(best_lang), score, segment_lists],
            ["lang", "score", "segments"],
        )


def train_language_model(
    docs: DataFrame,
    documents_per_language: int = 500,
    max_phrases: int = 12_000,
    min_phrases_per_language: int = 120,
) -> LanguageModel:
    """Train a model on the ``lang`` labels of ``docs``, skipping rows with a null label or id.

    Samples ``documents_per_language`` documents per language, then ``max_phrases`` phrases from
    anywhere in their texts, split evenly across languages. The per-language quota is never less
    than ``min_phrases_per_language``, even if the total then exceeds ``max_phrases``.
    """
    labelled = docs.select("doc_id", col("lang").cast("string")).dropna()
    n_languages = labelled.select("lang").distinct().count()
    sampled_docs = sample_per_group(
        labelled, ["lang"], documents_per_language, lot("doc_id", "lang")
    )
    phrase_cols = posexplode(regexp_extract_all("text", lit(_PHRASE_PATTERN), 0)).alias(
        "place", "phrase"
    )
    phrases = join_texts(sampled_docs, docs).select("lang", "doc_id", phrase_cols)
    valid_phrases = phrases.filter(col("phrase").rlike(r"\p{L}"))
    quota = max(max_phrases // max(n_languages, 1), min_phrases_per_language)
    sampled_phrases = sample_per_group(
        valid_phrases, ["lang"], quota, lot(*valid_phrases.columns)
    ).toArrow()
    sorted_phrases = sampled_phrases.sort_by(
        [(name, "ascending") for name in ("lang", "doc_id", "place")]
    )
    return _fit_crf(
        sorted_phrases.take(np.random.default_rng(0).permutation(len(sorted_phrases)))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``LanguageModel.identify`` fields for its text.

    Duplicate rows and null ids are preserved, and other columns are ignored. Ties between languages
    are broken alphabetically.
    """
    predictions = select_texts(docs).select(
        "doc_id", model.identify("text").alias("found")
    )
    return predictions.select("doc_id", "found.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least ``min_score`` in a known language, preserving all columns.

    If the model has no languages, only texts without any letters are dropped.
    """
    text = col("text").cast("string")
    if not model.languages:
        return docs.filter(text.rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs, "found")
    is_identified = (F.size(f"{prediction_col}.segments") > 0) & (
        col(f"{prediction_col}.score") >= min_score
    )
    return (
        docs.withColumn(prediction_col, model.identify(text))
        .filter(is_identified)
        .drop(prediction_col)
    )


def _tokenize(texts: pa.Array) -> _Tokens:
    """Split on whitespace, strip non-letters and lower-case each word, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    vocabulary = pc.utf8_lower(
        pc.replace_substring_regex(encoded.dictionary, r"\PL+", "")
    )
    word_ids = encoded.indices.to_numpy()
    non_empty = np.flatnonzero((pc.binary_length(vocabulary).to_numpy() > 0)[word_ids])
    offsets = counts_to_offsets(token_lists.value_lengths().to_numpy())
    return _Tokens(vocabulary, word_ids[non_empty], np.searchsorted(non_empty, offsets))


def _hash_words(vocabulary: pa.Array) -> np.ndarray:
    data, offsets = texts_to_buffers(vocabulary)
    return hash_spans(np.append(data, np.uint8(0)), offsets[:-1], offsets[1:])


def _extract_features(vocabulary: pa.Array, lexicon: _Lexicon) -> SparseRows:
    data, offsets = texts_to_buffers(vocabulary)
    byte_windows = sliding_uint64(data)
    lengths = np.diff(offsets)
    feature_groups = []
    for size in _NGRAMS:
        counts = np.maximum(lengths - size + 1, 0)
        feature_groups.append(
            (
                counts_to_segment_ids(counts),
                byte_windows[concat_ranges(offsets[:-1], counts)] % (1 << 8 * size),
            )
        )
    for size in _AFFIXES:
        eligible_ids = np.flatnonzero(lengths >= size)
        for starts in offsets[eligible_ids], offsets[eligible_ids + 1] - size:
            feature_groups.append(
                (eligible_ids, byte_windows[starts] % (1 << 8 * size))
            )
    lexicon_matches = pc.index_in(_hash_words(vocabulary), pa.array(lexicon.words))
    lexicon_indices = lexicon_matches.fill_null(-1).to_numpy()
    known_ids = np.flatnonzero(lexicon_indices >= 0)
    feature_groups.extend(
        (known_ids, values[lexicon_indices[known_ids]]) for values in lexicon
    )

    hashed_features = [
        ((values + (group_id << 40)) * GOLDEN_RATIO_64 >> 64 - _HASH_BITS).view(
            np.int64
        )
        for group_id, (_, values) in enumerate(feature_groups)
    ]
    rows = np.concatenate([word_ids for word_ids, _ in feature_groups])
    return SparseRows(len(vocabulary), rows, np.concatenate(hashed_features))


def _build_lexicon(phrases: pa.Array, labels: np.ndarray, n_languages: int) -> _Lexicon:
    vocabulary, word_ids, offsets = _tokenize(phrases)
    word_hashes, hash_ids = np.unique(_hash_words(vocabulary), return_inverse=True)
    pairs = hash_ids[word_ids] * n_languages + np.repeat(labels, np.diff(offsets))
    pairs, counts = np.unique(pairs, return_counts=True)
    frequent_ids, lang_ids = np.divmod(pairs[counts >= _LEXICON_COUNT], n_languages)
    run_starts = runs(frequent_ids)[0]
    return _Lexicon(
        word_hashes[frequent_ids[run_starts]],
        np.add.reduceat(mix64(lang_ids.astype(np.uint64) + 1), run_starts),
    )


def _fit_crf(sample: pa.Table) -> LanguageModel:
    """Maximise the conditional likelihood of phrase sequences. Expects a shuffled ``sample``."""
    languages = sorted(sample["lang"].unique().to_pylist())
    phrases = sample["phrase"].combine_chunks()
    labels = pc.index_in(sample["lang"], pa.array(languages, pa.string())).to_numpy()
    n_languages = len(languages)
    lexicon = _build_lexicon(phrases, labels, n_languages)
    weights = Adagrad((1 << _HASH_BITS, n_languages), rate=0.1, damping=1.0)
    transitions = Adagrad((n_languages, n_languages), rate=0.5)
    for start in list(range(0, len(phrases), _BATCH_PHRASES)) * _EPOCHS:
        batch = slice(start, start + _BATCH_PHRASES)
        vocabulary, word_ids, offsets = _tokenize(phrases[batch])
        targets = np.eye(n_languages)[np.repeat(labels[batch], np.diff(offsets))]
        chain_offsets = np.append(offsets[:-1:_CHAIN_PHRASES], len(word_ids))
        features = _extract_features(vocabulary.take(word_ids), lexicon)
        active_features, local_ids = np.unique(features.feature, return_inverse=True)
        features = features._replace(feature=local_ids)

        scores = np.column_stack(
            [features.dot(row) for row in weights.weights[active_features].T]
        )
        messages = forward_backward(
            compute_potentials(scores), transitions.weights, chain_offsets
        )
        errors, non_initial = messages.marginals() - targets, non_initial_positions(
            chain_offsets
        )
        weights.step(
            np.column_stack(
                [features.gradient(error, len(active_features)) for error in errors.T]
            ),
            active_features,
        )
        transitions.step(
            messages.expected_transitions()
            - targets[non_initial - 1].T @ targets[non_initial]
        )
    return LanguageModel(
        languages, lexicon, weights.weights.T.copy(), transitions.weights
    )
