"""Connected components and reachability over edge tables.

Each pass is materialized to shared storage, which truncates the lineage and limits the work lost
on an executor failure to one pass.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from slicepost.operators.joins import balanced_join, broadcast_join, lookup, union_all
from slicepost.operators.sizing import fits_broadcast
from slicepost.sources.storage import materialize

_HOPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected ``edges`` (``node``, ``other``) with their ``component``.

    The label is one of the component's nodes. Nodes that have only self-loops are omitted.

    Each pass merges every node into the node with the lowest hashed priority within two hops.
    The graph shrinks by a constant factor per pass, so even long chains take a logarithmic
    number of passes (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
    Contractions", 2018). Neighbours are aggregated, never collected into adjacency lists. Before
    each pass, every batch of edges is contracted into star graphs, which puts all nodes connected
    within that batch at most two hops apart.
    """
    leaders_by_pass = []
    edges = materialize(_deduplicate_edges(edges))
    for seed in count():
        if edges.isEmpty():
            break
        leaders = materialize(
            _choose_leaders(
                edges.mapInArrow(_contract_local_components, edges.schema), seed
            )
        )
        leaders_by_pass.append(leaders)
        edges = materialize(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "node", leaders), "other", leaders)
            )
        )

    # Resolve labels in reverse order so that each join is no larger than its own pass.
    labels = edges.select("node", col("other").alias("leader"))
    for leaders in reversed(leaders_by_pass):
        labels = _relabel_nodes(leaders, "leader", labels)
    return labels.select("node", col("leader").alias("component"))


def find_reachable_nodes(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each distinct ``origin``, with the minimum ``hops``.

    ``edges`` are directed from ``node`` to ``other``. An origin reaches itself in 0 hops. The
    search is breadth-first and expands only pairs first visited at the current maximum depth, so
    it also terminates on cyclic graphs.
    """
    frontier = origins.select(
        "origin", col("origin").alias("node"), lit(0).alias("hops")
    )
    visited = [frontier]
    # Zero-cost self-loops carry the nodes reached by earlier hops through each join.
    self_loops = edges.selectExpr("other AS node", "other", "0 AS cost").distinct()
    weighted_edges = materialize(
        edges.selectExpr("node", "other", "1 AS cost").union(self_loops)
    )
    join_fn = broadcast_join if fits_broadcast(weighted_edges) else balanced_join
    for depth in count(_HOPS_PER_PASS, _HOPS_PER_PASS):
        distances = frontier
        for _ in range(_HOPS_PER_PASS):
            distances = (
                join_fn(distances, weighted_edges, ["node"])
                .groupBy("origin", col("other").alias("node"))
                .agg(F.min(col("hops") + col("cost")).alias("hops"))
            )
        visited.append(
            materialize(distances.join(union_all(visited), ["origin", "node"], "anti"))
        )
        frontier = visited[-1].filter(col("hops") == depth)
        if frontier.isEmpty():
            return union_all(visited)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the smallest node in its connected component within the batch."""
    for batch in batches:
        nodes, endpoints = np.unique(np.concatenate(batch.columns), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch([nodes, nodes[roots]], schema=batch.schema)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def min_by_hash(column: str) -> Column:
        return min_by(column, xxhash64(lit(seed), column)).alias("leader")

    endpoints = array("node", "other")
    # Emit each edge in both directions, plus a self-loop for each endpoint.
    neighbours = edges.select(
        explode(endpoints).alias("centre"), endpoints.alias("ends")
    ).select(col("centre").alias("node"), explode("ends").alias("other"))
    one_hop_leaders = neighbours.groupBy("node").agg(min_by_hash("other"))
    return (
        _relabel_nodes(neighbours, "other", one_hop_leaders)
        .groupBy("node")
        .agg(min_by_hash("other"))
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    mapping = leaders.select(col("node").alias(column), col("leader").alias("_renamed"))
    new_label = coalesce("_renamed", column)
    return (
        lookup(df, mapping, column, "left")
        .withColumn(column, new_label)
        .drop("_renamed")
    )
