from collections import defaultdict

import pytest

from slicepost.operators.graphs import connected_components, find_reachable_nodes
from tests.support import configured

EDGE_SCHEMA = "node bigint, other bigint"


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_chains_stars_and_cycles_each_form_one_component(spark, batch_rows):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *cycle, (5000, 5000), (6000, None)], EDGE_SCHEMA
    )
    nodes_by_component = defaultdict(set)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        for node, component in connected_components(edges_df).collect():
            nodes_by_component[component].add(node)
    expected = [{-1, -2, -3}, set(range(301)), set(range(1000, 1200))]
    assert sorted(nodes_by_component.values(), key=min) == expected
    assert all(label in nodes for label, nodes in nodes_by_component.items())


def test_reachable_nodes_have_minimum_hop_count_with_shortcuts_and_cycles(spark):
    ring = [(n, (n + 1) % 14) for n in range(14)]
    edges_df = spark.createDataFrame([*ring, (1, 4), (3, 3)], EDGE_SCHEMA)
    origins_df = spark.createDataFrame([(0,), (99,)], "origin bigint")
    expected = [(0, node, node if node < 4 else node - 2) for node in range(14)] + [
        (99, 99, 0)
    ]
    assert sorted(find_reachable_nodes(origins_df, edges_df).collect()) == expected
