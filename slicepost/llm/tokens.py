"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
)
from tokenizers import Tokenizer

from slicepost.llm.arrays import (
    buffers_to_binary_array,
    counts_to_offsets,
    runs,
    texts_to_buffers,
)
from slicepost.llm.corpus import make_text_udf, select_texts

ID_BYTES = 4

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_WORDS_PER_CALL = 128

# Each task caches token ids for the first N distinct words it sees, which covers the common ones.
_WORD_CACHE_SIZE = 300_000


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it if it exceeds ``capacity`` tokens.

    The first piece holds the remainder. Returns ``doc_id``, ``piece``, its ``start`` in the
    document, its ``length``, and its ``ids`` as little-endian 32-bit integers. Null and empty texts
    produce only ``end_id``. Duplicate rows and null ids are tokenized like any other row, and other
    columns are ignored. ``tokenizer_file`` is a ``tokenizers`` JSON file, read only on the driver.
    """
    encoder = _CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    encoded = make_text_udf(encoder.encode, "binary", 4 << 20)("text")
    ids = concat(encoded, lit(end_id.to_bytes(ID_BYTES, "little"))).alias("ids")
    last_index = expr(f"length(ids) div {ID_BYTES} - 1")
    piece = col("piece")
    stop = last_index % capacity + 1 + piece.cast("long") * capacity
    start = greatest(stop - capacity, lit(0))
    piece_indices = sequence(lit(0), floor(last_index / capacity).cast("int"))
    return (
        select_texts(docs)
        .select("doc_id", ids)
        .withColumn("piece", explode(piece_indices))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (stop - start).alias("length"),
            "ids",
        )
        .withColumn(
            "ids", expr(f"substring(ids, start * {ID_BYTES} + 1, length * {ID_BYTES})")
        )
    )


class _CachingEncoder:
    """A tokenizer wrapper that loads lazily, once per task, and caches token ids by word."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_word = _splits_at_spaces(json.loads(tokenizer_json))
        self._tokenizer = self._token_bytes = None
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            return pa.array(
                [self._ids([text]).tobytes() for text in texts.to_pylist()], pa.binary()
            )
        data, offsets = texts_to_buffers(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        word_offsets = np.sort(
            np.concatenate([spaces[~_IS_SPACE_LEAD_BYTE[data[spaces + 1]]], offsets])
        )
        word_offsets = word_offsets[runs(word_offsets)[0]]
        n_cached = len(self._known_words)
        words = pa.concat_arrays(
            [self._known_words, buffers_to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._word_ids(words.dictionary[n_cached:])]
        )
        self._known_words = words.dictionary[:_WORD_CACHE_SIZE]
        self._known_ids = ids[:_WORD_CACHE_SIZE]
        id_data, id_offsets = texts_to_buffers(ids.take(words.indices[n_cached:]))
        return buffers_to_binary_array(
            id_data, id_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary uses one character per byte, so token length equals byte length.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids(self, texts: list[str]) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        encoded = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        return np.fromiter(chain.from_iterable(encoded), "<u4")

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, batching many words into each tokenizer call."""
        data, offsets = texts_to_buffers(words)
        starts = offsets[:-1]
        has_space_prefix = (data[starts] == ord(" ")) & ~_IS_SPACE_LEAD_BYTE[
            data.take(starts + 1, mode="clip")
        ]
        continues_batch = (
            has_space_prefix
            & (np.diff(offsets) > 1)
            & (np.arange(len(words)) % _WORDS_PER_CALL > 0)
        )
        batches = buffers_to_binary_array(
            data, np.append(starts[~continues_batch], len(data))
        ).cast(pa.string())
        ids = self._ids(batches.to_pylist())
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), offsets
        )
        return buffers_to_binary_array(ids, token_offsets * ID_BYTES)


def _splits_at_spaces(config: dict) -> bool:
    """Check that a space before a visible character starts a new token in any context."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                ("unk_token", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config.get("added_tokens", ())
        )
    )
