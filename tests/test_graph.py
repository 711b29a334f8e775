"""Test the graph operators against breadth-first search and check their iteration counts."""

import random

import pytest

from quayside.operators import graph
from quayside.workspace import create_local_df
from tests.expected.scripts import components, depths, hops
from tests.helpers import assert_rows


def generate_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def build_path_graph(num_nodes):
    nodes = random.Random(0).sample(range(num_nodes), num_nodes)
    return list(zip(nodes, nodes[1:]))


GRAPHS = {
    "sparse": generate_random_edges(1, 60, 70),
    "acyclic": [tuple(sorted(edge)) for edge in generate_random_edges(2, 30, 70)],
    "cycle with tails": [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 4),
        (4, 5),
        (6, 5),
        (7, 7),
        (6, 8),
    ],
    "hub": [(leaf, 20) for leaf in range(10)] + [(20, leaf) for leaf in range(10, 20)],
}


def assert_graph_algorithms(spark, edges):
    edges_df = create_local_df(spark, edges, "source int, target int")
    nodes = {node for edge in edges for node in edge}
    expected_depths = depths(
        {
            node: {source for source, target in edges if target == node != source}
            for node in nodes
        }
    )
    expected_roots = [
        (node, min(component))
        for node, component in components(nodes, edges).items()
        if node != min(component)
    ]
    assert_rows(graph.compute_shortest_hops(edges_df), hops(edges))
    assert_rows(
        graph.compute_node_depths(edges_df),
        [(node, expected_depths.get(node)) for node in nodes],
    )
    assert_rows(graph.find_component_roots(edges_df), expected_roots)


@pytest.mark.parametrize("name", GRAPHS)
def test_graph_algorithms_match_reference(spark, name):
    assert_graph_algorithms(spark, GRAPHS[name])


@pytest.mark.usefixtures("as_if_huge")
def test_high_degree_nodes_are_split_across_tasks(spark):
    assert_graph_algorithms(spark, GRAPHS["hub"])


def test_long_path_converges_in_few_iterations(spark, monkeypatch):
    labels = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda *args: labels.append(args[1]) or original_materialize(*args),
    )
    assert_graph_algorithms(spark, build_path_graph(200))
    assert max(map(labels.count, labels)) <= 14


def test_resolved_nodes_are_pruned_from_state_on_ladder_graph(spark, monkeypatch):
    state_dfs = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda *args: state_dfs.append(original_materialize(*args)) or state_dfs[-1],
    )
    edges = [
        (node, node + offset)
        for node in range(8)
        for offset in (1, 2)
        if node + offset < 8
    ]
    assert_rows(
        graph.compute_node_depths(
            create_local_df(spark, edges, "source int, target int")
        ),
        zip(range(8), range(8)),
    )
    sizes = [state_df.count() for state_df in state_dfs]
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[-1] <= 2
