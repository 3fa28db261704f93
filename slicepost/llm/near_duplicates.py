"""Near-duplicate detection with HyperMinHash LSH, verified by exact Jaccard similarity.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Sets that match on a band of registers share a bucket. Buckets with the same most central member
   are merged into one *cell*, so a cluster of near duplicates is compared once, not once per band.
3. Within a cell, pairs with a high enough estimated similarity are compared exactly. Tasks process
   tiles of bounded size and return only the edges of a spanning forest.
4. Members of an oversized cell are first compared with its centre. Those that match it need not be
   compared with each other, and those with too many unique shingles to match anything are pruned.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from slicepost.llm import hyperminhash
from slicepost.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    release_memory,
    runs,
    texts_to_buffers,
)
from slicepost.llm.corpus import broadcast_join_if_small, make_text_udf, select_texts
from slicepost.llm.hyperminhash import REGISTER_BYTES, REGISTERS, SKETCH_SCHEMA
from slicepost.operators.graphs import connected_components
from slicepost.operators.joins import lookup
from slicepost.sources.storage import materialize

# Fixed overhead added to each set's shingle count, which bounds the number of sets per tile.
_SET_WEIGHT = 1_000

_SET = ["doc_id", "digest"]


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_weight: int = 500_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles,
    with ASCII letters lower-cased, is at least ``threshold``. Each connected component is
    identified by its smallest id, which is the one kept. ``block_weight`` is roughly half the
    number of shingles per tile and affects only performance.

    Texts are never truncated. Null texts and texts without words match nothing. Rows with a null id
    also match nothing; they are kept and have no component. Rows with the same id share a
    component. Other columns are ignored, and empty input returns an empty result.
    """
    texts = select_texts(docs)
    min_jaccard = Fraction(str(threshold))
    sketches = materialize(_compute_sketches(texts, shingle_words, with_shingles=False))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sketches = valid_sketches.groupBy("digest", "registers").agg(
        F.min("doc_id").alias("doc_id")
    )
    cells = materialize(_cells(distinct_sketches, threshold))
    candidates = broadcast_join_if_small(
        texts, cells.select("doc_id"), "doc_id", "semi"
    )
    shingle_sets = materialize(
        _compute_sketches(candidates, shingle_words, with_shingles=True), documents=True
    )

    representatives = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("other")
    )
    exact_edges = lookup(valid_sketches, representatives, "digest").select(
        col("doc_id").alias("node"), "other"
    )
    labels = connected_components(
        exact_edges.union(
            _find_duplicate_edges(cells, shingle_sets, min_jaccard, block_weight)
        )
    )
    min_ids = labels.groupBy("component").agg(F.min("node").alias("name"))
    doc_components = lookup(labels, min_ids, "component").select(
        col("node").alias("doc_id"), "name"
    )
    component_id = coalesce("name", "doc_id")
    return lookup(sketches, doc_components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Deduplicate to one row per ``near_duplicate_groups`` component, preserving all columns.

    If several rows share the kept id, an arbitrary one is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, **options).filter("doc_id IS NOT NULL")
    duplicates = materialize(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    deduped = broadcast_join_if_small(
        docs, duplicates.select("doc_id"), "doc_id", "anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            broadcast_join_if_small(
                docs, repeated_ids, "doc_id", "semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduped.select(*(deduped[f"`{name}`"] for name in docs.columns))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, with_shingles: bool
) -> DataFrame:
    schema = (
        f"{SKETCH_SCHEMA}, shingles: array<long>" if with_shingles else SKETCH_SCHEMA
    )
    sketch_fn = partial(hyperminhash.sketch, shingle_words, with_shingles)
    sketch = make_text_udf(sketch_fn, f"struct<{schema}>")("text")
    return texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")


def _cells(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return (``cell``, ``doc_id``) pairs such that documents sharing an LSH band share a cell."""
    band_bytes = hyperminhash.choose_band_width(threshold) * REGISTER_BYTES
    band_starts = sequence(
        lit(1), lit(REGISTERS * REGISTER_BYTES - band_bytes + 1), lit(band_bytes)
    )
    bucket = xxhash64("start", substring("registers", "start", band_bytes)).alias(
        "bucket"
    )
    bands = sketches.withColumn("start", explode(band_starts)).select("doc_id", bucket)
    shared_buckets = materialize(bands.groupBy("bucket").count().filter("count > 1"))
    collisions = materialize(
        broadcast_join_if_small(bands, shared_buckets, "bucket", "inner")
    )
    centrality = collisions.groupBy("doc_id").agg(F.sum("count").alias("centrality"))
    centre = max_by("doc_id", struct("centrality", "doc_id")).alias("cell")
    centres = collisions.join(centrality, "doc_id").groupBy("bucket").agg(centre)
    return lookup(collisions, centres, "bucket").select("cell", "doc_id").distinct()


def _meets_threshold(min_jaccard: Fraction, shared, union):
    """Check ``shared / union >= min_jaccard`` exactly, for columns or arrays of shingle counts."""
    return shared * min_jaccard.denominator >= union * min_jaccard.numerator


def _find_duplicate_edges(
    cells: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction, block_weight: int
) -> DataFrame:
    """Return enough verified edges (``node``, ``other``) to connect each cell's near duplicates."""

    def find_edges(rows: pa.Table) -> pa.Table:
        edges = _build_spanning_forests(min_jaccard, rows)
        release_memory()
        return edges

    weight = (col("n_shingles") + _SET_WEIGHT).alias("weight")
    members = cells.join(shingle_sets.select(*_SET, weight).distinct(), "doc_id")
    oversized_flags = members.groupBy("cell").agg(
        (F.sum("weight") > block_weight).alias("crowded")
    )
    members = materialize(
        lookup(members, oversized_flags, "cell").withColumn("settled", lit(False))
    )
    shingle_sets = shingle_sets.dropDuplicates(_SET)
    if not members.filter("crowded").isEmpty():
        pruned = _prune_large_buckets(
            members.filter("crowded"), shingle_sets, min_jaccard
        ).select(*members.columns)
        members = materialize(members.filter("NOT crowded").union(pruned))

    tiles = _tiles(members, block_weight)
    total_weight = tiles.agg(F.sum("weight")).first()[0] or 0
    task_id = pmod(xxhash64("tile"), lit(math.ceil(total_weight / block_weight) + 1))
    tiles_by_task = (
        tiles.join(shingle_sets, _SET).withColumn("task", task_id).groupBy("task")
    )
    forest_edges = tiles_by_task.applyInArrow(find_edges, "node long, other long")
    return forest_edges.union(members.filter("settled").select("doc_id", "cell"))


def _prune_large_buckets(
    members: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Mark members that match their cell's centre as ``settled``, and drop any that can't match."""
    centres = shingle_sets.select(
        col("doc_id").alias("cell"), col("shingles").alias("centre")
    )
    centres = centres.join(
        members.select("cell").distinct(), "cell", "semi"
    ).dropDuplicates(["cell"])
    size = col("n_shingles")
    n_extra = F.size("extra").cast("long")
    compared = materialize(
        lookup(members.join(shingle_sets, _SET), centres, "cell")
        .withColumn("extra", array_except("shingles", "centre"))
        .withColumn(
            "settled",
            _meets_threshold(min_jaccard, size - n_extra, F.size("centre") + n_extra),
        )
        .drop("shingles", "centre", "registers")
    )
    extra_shingles = compared.select("cell", *_SET, explode("extra").alias("shingle"))
    shingle_counts = extra_shingles.groupBy("cell", "shingle").agg(
        F.count("*").alias("holders"), *(F.min(name).alias(name) for name in _SET)
    )
    unique_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("cell", *_SET)
        .agg(F.count("*").alias("private"))
    )
    min_sizes = compared.groupBy("cell").agg(F.min(size).alias("smallest"))
    member_stats = lookup(
        compared.join(unique_counts, ["cell", *_SET], "left"), min_sizes, "cell"
    )
    n_unique = coalesce("private", lit(0))
    min_union = n_unique + greatest(size - n_unique, col("smallest"))
    return member_stats.filter(
        col("settled") | _meets_threshold(min_jaccard, size - n_unique, min_union)
    )


def _tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each cell into blocks, and pair each unsettled block with every block."""

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_weight)

    is_settled = col("settled")
    set_hash = xxhash64(*_SET)
    block_counts = members.groupBy("cell").agg(
        count_blocks(~is_settled).alias("open"), count_blocks(is_settled).alias("shut")
    )
    n_unsettled = col("open")
    n_settled = col("shut")
    block = when(is_settled, n_unsettled + pmod(set_hash, n_settled)).otherwise(
        pmod(set_hash, n_unsettled)
    )
    paired_blocks = sequence(
        lit(0), when(is_settled, n_unsettled).otherwise(n_unsettled + n_settled) - 1
    )
    low = least("block", "partner").alias("low")
    high = greatest("block", "partner").alias("high")
    return (
        lookup(members, block_counts.filter("open > 0"), "cell")
        .withColumn("block", block)
        .withColumn("partner", explode(paired_blocks))
        .select(struct("cell", low, high).alias("tile"), "block", "weight", *_SET)
    )


def _build_spanning_forests(min_jaccard: Fraction, rows: pa.Table) -> pa.Table:
    """Build a spanning forest of verified edges per tile, within one block or between two."""
    tile_cols = ["tile.cell", "tile.low", "tile.high"]
    rows = rows.flatten().sort_by(
        [(name, "ascending") for name in (*tile_cols, "block", "doc_id")]
    )
    doc_ids, sizes, block_ids = (
        rows[name].to_numpy() for name in ("doc_id", "n_shingles", "block")
    )
    registers = (
        texts_to_buffers(rows["registers"])[0].view("<u2").reshape(-1, REGISTERS)
    )
    encoded = rows["shingles"].combine_chunks().flatten().dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    offsets = counts_to_offsets(sizes)
    last_seen_row = np.full(len(encoded.dictionary), -1)
    components = np.arange(len(rows))
    min_estimate = hyperminhash.min_candidate_estimate(float(min_jaccard))

    def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        row_sketch = (registers[row], sizes[row])
        candidate_sketches = (registers[candidates], sizes[candidates])
        candidates = candidates[
            hyperminhash.estimate_jaccard(*row_sketch, *candidate_sketches)
            >= min_estimate
        ]
        last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        shared = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            _meets_threshold(
                min_jaccard, shared, sizes[row] + sizes[candidates] - shared
            )
        ]

    edges = []
    for start, count in zip(*runs(*(rows[name].to_numpy() for name in tile_cols))):
        stop = start + count
        tile_components = components[start:stop]
        last_block_start = start + np.argmax(
            block_ids[start:stop] == block_ids[stop - 1]
        )
        for row in range(
            start, last_block_start if last_block_start > start else stop - 1
        ):
            candidates = np.arange(max(row + 1, last_block_start), stop)
            matches = verify_candidates(
                row, candidates[components[candidates] != components[row]]
            )
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            tile_components[np.isin(tile_components, matched_components)] = components[
                row
            ]
            edges.extend((row, match) for match in matches[first_indices])
    src_ids, dst_ids = doc_ids[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"node": src_ids, "other": dst_ids})
