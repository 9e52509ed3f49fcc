"""Tests for graph algorithms, using pure-Python results as the reference."""

import random
from collections import Counter

import pytest

from tallyhouse.operators import graph
from tallyhouse.operators.graph import connected_components, page_rank
from tests.build import create_df
from tests.compare import assert_rows_equal

EDGE_SCHEMA = "source int, target int"


def expected_ranks(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_degree)) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, scores[node], out_degree[node], in_degree[node]) for node in nodes]


def test_page_rank_with_hub_split_across_buckets(spark):
    rng = random.Random(1)
    edges = [
        (rng.choice([0, rng.randrange(20)]), rng.randrange(5, 40)) for _ in range(150)
    ]
    ranks_df = page_rank(
        create_df(spark, edges, EDGE_SCHEMA), iterations=4, links_per_lane=3
    )
    assert_rows_equal(ranks_df, expected_ranks(edges, 4))


def test_connected_components_with_long_path_star_and_degenerate_edges(spark):
    path = random.Random(2).sample(range(100, 228), 128)
    star = [(9, leaf) for leaf in range(1, 30) if leaf != 9]
    edges = [
        *zip(path, path[1:]),
        *star,
        (51, 50),
        (50, 51),
        (51, 50),
        (60, 60),
        (None, 70),
    ]
    expected = (
        [(node, 100) for node in path]
        + [(node, 1) for node in range(1, 30)]
        + [(50, 50), (51, 50)]
    )
    assert_rows_equal(
        connected_components(create_df(spark, edges, EDGE_SCHEMA)), expected
    )


def test_connected_components_skips_iteration_for_star_graphs(spark, monkeypatch):
    monkeypatch.delattr(graph, "_large_star")
    components_df = connected_components(
        create_df(spark, [(1, 2), (3, 1), (1, 3), (8, 7)], EDGE_SCHEMA)
    )
    assert_rows_equal(components_df, [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)])


@pytest.mark.parametrize(
    "algorithm",
    [connected_components, lambda edges_df: page_rank(edges_df, iterations=2)],
)
def test_empty_graph_returns_no_nodes(spark, algorithm):
    assert algorithm(create_df(spark, [], EDGE_SCHEMA)).isEmpty()
