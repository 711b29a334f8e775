"""Test nearest-neighbour vector search against a brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from quayside.llm import neighbours, routing
from quayside.llm.neighbours import build_index, recall_by_probes, search
from tests.llm.corpus import documents


def vectors(spark, rows):
    return documents(spark, rows, "vec_id bigint, embedding array<float>")


def generate_clustered_points(num_points, num_clusters=20, dimensions=12):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(num_clusters, dimensions))[
        np.arange(num_points) % num_clusters
    ]
    points = (centres + 0.4 * rng.normal(size=centres.shape)) * rng.uniform(
        0.7, 1.3, (num_points, 1)
    )
    return points.astype(np.float32).astype(float)


def group_by_query(results_df):
    results = defaultdict(list)
    for row in sorted(results_df.collect()):
        results[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(results[row.query_id])
    return results


def find_exact_neighbours(points, query_id, k):
    scores = (points * points[query_id]).cumsum(axis=1)[:, -1]
    return [
        (vec_id, scores[vec_id])
        for vec_id in np.argsort(-scores, kind="stable")
        if vec_id != query_id
    ][:k]


@pytest.fixture(scope="module")
def indexed(spark):
    """Return clustered points (a third of them identical), a query DataFrame and the index."""
    points = generate_clustered_points(3000)
    points[1::3] = points[1]
    vectors_df = vectors(spark, enumerate(points.tolist()))
    return (
        points,
        vectors_df.where("vec_id % 20 = 0"),
        build_index(vectors_df, sample_rows=1500),
    )


def test_reaches_target_recall_without_exhaustive_search(indexed):
    points, queries_df, index = indexed
    assert index.sizes.sum() == len(points)
    assert recall_by_probes(index, queries_df, 20)[len(index.sizes) // 2] >= 0.95
    results = group_by_query(search(index, queries_df))
    hits = [
        len(set(results[query_id]) & set(find_exact_neighbours(points, query_id, 20)))
        for query_id in range(0, len(points), 20)
    ]
    assert np.mean(hits) >= 0.9 * 20


def test_probing_all_partitions_with_small_tiles_is_exact(indexed, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 60)
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 200)
    points, queries_df, index = indexed
    results = group_by_query(search(index, queries_df, k=7, probes=len(index.sizes)))
    assert results == {
        query_id: find_exact_neighbours(points, query_id, 7)
        for query_id in range(0, len(points), 20)
    }


def test_invalid_duplicate_and_short_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [1.0, 1.0]),
        (2, [-5.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = vectors(spark, [*rows, *enumerate(invalid_vectors, 10)])
    assert group_by_query(search(build_index(vectors_df), vectors_df)) == {
        0: [(1, 3.0), (2, 3.0)],
        1: [(0, 3.0), (2, 3.0)],
        2: [(0, 3.0), (1, 3.0)],
    }


def test_empty_tables(spark, indexed):
    _, queries_df, index = indexed
    assert search(index, vectors(spark, [])).collect() == []
    assert search(build_index(vectors(spark, [])), queries_df).collect() == []


def test_graph_partitions_are_balanced_with_small_edge_cut():
    points = generate_clustered_points(1000)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    graph = routing.neighbour_graph(unit_vectors, 10)
    partition_ids = routing.partition_graph(graph, unit_vectors, 10)
    assert np.bincount(partition_ids).max() <= math.ceil(routing.IMBALANCE * 100)
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15
