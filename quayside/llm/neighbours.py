"""Approximate maximum inner product search over learned partitions (:mod:`quayside.llm.routing`).

Each vector is indexed in its most probable partition. A query probes several of its most probable partitions and
searches them exhaustively. The probe count is calibrated against brute-force search, so the recall target also holds
on unclustered data, which just needs more probes.

Input tables have ``vec_id`` and ``embedding`` columns. Rows are dropped if the id is null, or if the vector is null,
all zero or has a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically greatest
vector. Shorter vectors are zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    row_number,
)

from quayside.llm.arrays import list_array, lengths_to_segment_ids, ranges
from quayside.llm.frames import TILE_COLUMNS, bounded_sample, assign_tiles
from quayside.llm.routing import Router, fit_router
from quayside.workspace import materialize

# Approximate number of queries and vectors a task compares at a time, regardless of partition size.
TILE_QUERIES, TILE_VECTORS = 2048, 1024
# Partitions probed in the first pass. Its results set a score threshold that prunes most rows from later probes.
INITIAL_PROBES = 3
_SAMPLE_ROWS_PER_PARTITION = 32
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, part bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A partitioned vector index.

    ``vectors`` is a materialized table of ``vec_id``, ``embedding`` and ``part``; ``sizes`` holds partition row counts.
    """

    vectors: DataFrame
    router: Router
    sizes: np.ndarray


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda component: coalesce(F.abs(component) < math.inf, lit(False))
    )
    rows = vectors.where(
        isnotnull("vec_id")
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    return rows.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    embeddings = pa.chunked_array(rows["embedding"]).combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _find_nearest(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates that meet its score threshold (the ``bar`` column).

    Candidates are shortlisted by matrix multiplication, with a tolerance for rounding error. Their scores are then
    recomputed in component order, so identical vectors tie exactly regardless of which task processes them.
    """
    query_matrix = _to_matrix(queries, dimensions)
    candidate_matrix = _to_matrix(candidates, dimensions)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    thresholds = queries["bar"].to_numpy()
    products = query_matrix @ candidate_matrix.T
    not_self = query_ids[:, None] != vec_ids
    if len(vec_ids) > k:
        thresholds = np.maximum(
            thresholds,
            np.partition(np.where(not_self, products, -np.inf), -k, axis=1)[:, -k],
        )
    tolerances = (
        1e-12 * np.abs(query_matrix) @ np.abs(candidate_matrix).max(axis=0, initial=0)
    )
    query_idx, vec_idx = np.nonzero(
        not_self & (products >= (thresholds - tolerances)[:, None])
    )
    scores = np.zeros(len(query_idx))
    for component in range(dimensions):
        scores += (
            query_matrix[query_idx, component] * candidate_matrix[vec_idx, component]
        )
    order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    found = {
        "vec_id": vec_ids[vec_idx[top_k]],
        "part": candidates["part"].to_numpy()[vec_idx[top_k]],
        "score": scores[top_k],
    }
    return pa.table({"query_id": query_ids[query_idx[top_k]], **found})


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.withColumn("rank", rank).where(col("rank") <= k)


def build_index(vectors: DataFrame, sample_rows: int = 8192) -> VectorIndex:
    """Index all valid rows, learning the partitions from a hash-based sample of at most ``sample_rows`` rows.

    The partition count is a quarter of the square root of the row count, capped by what the sample size supports.
    """
    valid_vectors = materialize(_clean_vectors(vectors), "vectors")
    num_rows, dimensions = valid_vectors.agg(
        F.count("*"), coalesce(F.max(F.size("embedding")), lit(1))
    ).first()
    sample = _to_matrix(
        bounded_sample(valid_vectors, sample_rows, "vec_id").toArrow(), dimensions
    )
    # Deduplicate the sample: identical vectors would fill multiple partitions that no classifier can distinguish.
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    num_partitions = max(
        min(math.isqrt(num_rows) // 4, len(sample) // _SAMPLE_ROWS_PER_PARTITION), 1
    )
    router = fit_router(sample, num_partitions)

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "part", pa.array(router.ranking(_to_matrix(batch, dimensions))[:, 0])
            )

    indexed = materialize(
        valid_vectors.mapInArrow(
            assign_partitions, f"{valid_vectors.schema.toDDL()}, part bigint"
        ),
        "index",
    )
    sizes = np.zeros(num_partitions, np.int64)
    for partition_id, size in indexed.groupBy("part").count().collect():
        sizes[partition_id] = size
    return VectorIndex(indexed, router, sizes)


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, sample_queries: int = 256
) -> np.ndarray:
    """Return recall@k for 1, 2, ... probes, measured against brute force on up to ``sample_queries`` queries."""
    sample = (
        bounded_sample(_clean_vectors(queries), sample_queries, "vec_id")
        .withColumn("bar", lit(-math.inf))
        .toArrow()
    )
    sample, dimensions = sample.sort_by("vec_id"), index.router.dimensions

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest(sample, batch, dimensions, k).to_batches()

    ground_truth = _rank_top_k(
        index.vectors.mapInArrow(search_batches, _CANDIDATE_SCHEMA), k
    ).toArrow()
    if not ground_truth.num_rows:
        return np.ones(len(index.sizes))
    partition_ranks = np.argsort(
        index.router.ranking(_to_matrix(sample, dimensions)), axis=1
    )
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    probe_idx = partition_ranks[query_idx, ground_truth["part"].to_numpy()]
    return (
        np.bincount(probe_idx, minlength=len(index.sizes)).cumsum()
        / ground_truth.num_rows
    )


def _probe_partitions(
    index: VectorIndex, queries: DataFrame, k: int, completed_probes: int, probes: int
) -> DataFrame:
    """Search each query's top ``probes`` partitions, skipping the first ``completed_probes``.

    Candidates must meet the query's score threshold (``bar``). Each non-zero probe count is increased per query until
    those partitions contain more than ``k`` rows.
    """
    router, sizes = index.router, index.sizes

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranking = router.ranking(_to_matrix(batch, router.dimensions))
            min_probes = np.minimum(
                (sizes[ranking].cumsum(axis=1) <= k).sum(axis=1) + 1, len(sizes)
            )
            start, end = (
                np.maximum(min(count, len(sizes)), min_probes * (count > 0))
                for count in (completed_probes, probes)
            )
            partition_ids = ranking[
                lengths_to_segment_ids(end - start), ranges(start, end - start)
            ]
            yield batch.append_column("parts", list_array(partition_ids, end - start))

    def search_tile(query_tile: pa.Table, vector_tile: pa.Table) -> pa.Table:
        return _find_nearest(query_tile, vector_tile, router.dimensions, k)

    routed = queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, parts array<bigint>"
    )
    routed = materialize(routed, "routes").select(
        *queries.columns, explode("parts").alias("part")
    )
    query_tiles, vector_tiles = assign_tiles(
        routed, index.vectors, ["part"], TILE_QUERIES, TILE_VECTORS
    )
    return (
        query_tiles.groupBy("part", *TILE_COLUMNS)
        .cogroup(vector_tiles.groupBy("part", *TILE_COLUMNS))
        .applyInArrow(search_tile, _CANDIDATE_SCHEMA)
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    probes: int | None = None,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each query searches ``probes`` partitions, by default the fewest that reach ``recall`` in :func:`recall_by_probes`.
    The row with the query's own id is excluded, and fewer than ``k`` results are returned only if the index has no
    more. Scores are exact double-precision inner products. Ranks start at 1, with ties broken by the smaller
    ``vec_id``. An empty index or query set produces an empty result.
    """
    if k < 1 or not 0 < recall <= 1 or (probes is not None and probes < 1):
        raise ValueError(
            "k and probes must be positive, and recall above 0 and at most 1"
        )
    queries = materialize(_clean_vectors(queries), "queries")
    probes = probes or int(np.argmax(recall_by_probes(index, queries, k) >= recall)) + 1
    found = _rank_top_k(
        _probe_partitions(
            index,
            queries.withColumn("bar", lit(-math.inf)),
            k,
            0,
            min(probes, INITIAL_PROBES),
        ),
        k,
    )
    if probes > INITIAL_PROBES:
        found = materialize(found, "found")
        thresholds = found.where(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bar"
        )
        new_candidates = _probe_partitions(
            index, queries.join(thresholds, "vec_id"), k, INITIAL_PROBES, probes
        )
        found = _rank_top_k(found.drop("rank").union(new_candidates), k)
    return found.select("query_id", "rank", "vec_id", "score")
