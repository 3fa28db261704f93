"""Corpus readers and the sampling, join and UDF helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    crc32,
    row_number,
    xxhash64,
)

from slicepost.llm.arrays import release_memory, slices
from slicepost.operators.joins import lookup
from slicepost.operators.sizing import fits_broadcast
from slicepost.sources.storage import materialize

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table. A single file may be unsplittable, so repartition it by ID."""
    docs_df = read_table(spark, folder, "documents")
    return docs_df.repartition("doc_id") if len(docs_df.inputFiles()) == 1 else docs_df


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check that the ID string's CRC-32 modulo ``num_folds`` is ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_mean_labels(
    labels_df: DataFrame, label_col: str, docs_df: DataFrame
) -> DataFrame:
    """Return the mean of ``label_col`` as ``label`` for each labeled ``doc_id`` in ``docs_df``."""
    non_null_df = labels_df.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    means_df = non_null_df.groupBy("doc_id").agg(avg("label").alias("label"))
    return means_df.join(docs_df.select("doc_id").distinct(), "doc_id", "semi")


def lot(*columns: str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def sample_by_id(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by lowest ID hash. ``df`` must be narrow with unique IDs."""
    df = materialize(df)
    candidates_df = df.filter(_sample_prefilter(lot("doc_id"), limit, df.count()))
    return candidates_df.orderBy(lot("doc_id"), "doc_id").limit(limit)


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], limit: int, sample_key: Column
) -> DataFrame:
    """Sample up to ``limit`` rows per group by lowest ``sample_key``.

    The number of groups must be bounded because their row counts are broadcast.
    """
    with_counts_df = df.join(
        broadcast(df.groupBy(*group_cols).count()), list(group_cols)
    )
    candidates_df = with_counts_df.filter(
        _sample_prefilter(sample_key, limit, col("count"))
    )
    ranked_df = candidates_df.withColumn(
        "count", row_number().over(Window.partitionBy(*group_cols).orderBy(sample_key))
    )
    return ranked_df.filter(col("count") <= limit).drop("count")


def _sample_prefilter(
    sample_key: Column, limit: int, row_count: Column | int
) -> Column:
    """Build a predicate that keeps about twice ``limit`` rows, bounding the size of the sort."""
    return sample_key * row_count <= 2 * limit + 50


def join_texts(sample_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded ``sample_df``, taking the minimum if an ID has several."""
    joined_df = select_texts(docs_df).join(broadcast(sample_df), "doc_id")
    return materialize(
        joined_df.groupBy(*sample_df.columns).agg(F.min("text").alias("text")), True
    )


def broadcast_join_if_small(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Join a large ``df`` to a materialized ``lookup_df``, broadcast if small to skip a shuffle."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    return lookup(df, lookup_df, on, how)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_bytes: int = 1 << 20
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to whole texts in slices of bounded size.

    The JVM and Python each hold several copies of a batch, so this also sets an Arrow batch size
    suited to documents, unless the session already configures one.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, "8m")

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slices(texts, slice_bytes):
                yield func(texts[batch_slice])
            release_memory()

    # Mark as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
