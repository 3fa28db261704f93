"""Jobs that run the corpus operators with production settings on a folder of tables.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``). Classifier jobs hold out one fold
of ids so that their output can also be used for evaluation. Large outputs are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from slicepost.llm.corpus import in_fold, read_documents, read_table
from slicepost.llm.decontamination import flag_contamination
from slicepost.llm.language import identify_languages, train_language_model
from slicepost.llm.near_duplicates import near_duplicate_groups
from slicepost.llm.packing import pack
from slicepost.llm.pii import find_personal_data, train_pii_model
from slicepost.llm.pii_candidates import BASE_KINDS
from slicepost.llm.quality import score_quality, train_quality_model
from slicepost.llm.repeated_bytes import remove_repeated_bytes
from slicepost.llm.repeated_words import remove_repeated_words
from slicepost.llm.tokens import tokenize_into_pieces
from slicepost.llm.toxicity import (
    score_toxicity,
    estimate_toxic_prior,
    train_toxicity_model,
)

SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2


def default_tokenizer_path() -> str:
    """Return the path to the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    return flag_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a decision threshold of 0.3, holding out a fifth of the ids."""
    docs = read_documents(spark, folder)
    held_out = in_fold(5, 0)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _to_predictions(score_quality(docs, model), held_out, 0.3)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, folder), threshold=0.85)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, folder)
    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(docs, train_pii_model(docs)).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return counts and a digest."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document toxicity with a decision threshold of 0.7, holding out a third of the ids.

    Negative labels are used only to estimate the toxic class prior over distinct corpus texts.
    """
    docs = read_documents(spark, folder)
    held_out = in_fold(3, 1)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    prior = estimate_toxic_prior(docs, labels)
    model = train_toxicity_model(
        docs.filter(~held_out), labels.filter("toxic = 1"), prior
    )
    return _to_predictions(score_toxicity(docs, model), held_out, 0.7)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack tokenized documents into sequences and return each chunk's position and checksum."""
    docs = read_documents(spark, folder)
    tokenizer_path = tokenizer_file or default_tokenizer_path()
    chunks = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents and return counts and a digest."""
    deduped = remove_repeated_words(read_table(spark, folder, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and count its monolingual segments.

    A third of the ids is held out.
    """
    docs = read_documents(spark, folder)
    held_out = in_fold(3, 1)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        size("segments").alias("n_segments"),
    )


def _to_predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
