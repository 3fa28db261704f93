"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from slicepost.llm.corpus import read_documents, read_table
from slicepost.llm.decontamination import drop_contaminated
from slicepost.llm.language import drop_unidentified, train_language_model
from slicepost.llm.near_duplicates import drop_near_duplicates
from slicepost.llm.packing import pack
from slicepost.llm.pii import train_pii_model
from slicepost.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    default_tokenizer_path,
)
from slicepost.llm.tokens import tokenize_into_pieces
from slicepost.sources.storage import resolve_output_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not at least half in one language.

    The language model is trained on the documents' own ``lang`` column, which may be null.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (similarity threshold 0.8).

    Rows with no words or no id never match another row and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose own text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. All rows are kept, and null text stays null."""
    masked_df = docs.withColumn(
        "text", train_pii_model(docs).masked(col("text").cast("string"))
    )
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into chunks and assign them positions in the training sequences."""
    token_chunks = tokenize_into_pieces(
        docs, default_tokenizer_path(), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack(token_chunks, SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to a folder named after its stage."""
    folder = resolve_output_folder(spark, "corpus", output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            docs = (folder / name).write_documents(stage(spark, docs, sf_dir))
    return docs
