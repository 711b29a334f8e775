"""Learned partitioning of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020), fitted on a bounded sample.

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A small neural network
is then trained to predict how any vector's neighbours are distributed across the partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import softmax

GRAPH_DEGREE = 15
# Maximum partition size as a multiple of the mean.
IMBALANCE = 1.05
HIDDEN_UNITS = 128
_CENTROID_STEPS, _PROPAGATION_STEPS = 8, 12
_TRAINING_STEPS = 1200
_BATCH = 256
_LEARNING_RATE = 0.01


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. A query's norm does not affect its inner product ranking."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each vector's ``degree`` nearest neighbours by inner product, excluding itself."""
    scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
    neighbour_batches = []
    for start in range(0, len(scaled), _BATCH):
        products = scaled[start : start + _BATCH] @ scaled.T
        np.fill_diagonal(products[:, start:], -np.inf)
        neighbour_batches.append(
            np.argpartition(-products, degree, axis=1)[:, :degree].copy()
        )
    return np.concatenate(neighbour_batches)


def _assign_balanced(affinity: np.ndarray) -> np.ndarray:
    """Assign each row to its best partition (column) with spare capacity. Higher-affinity rows take priority."""
    n_rows, n_partitions = affinity.shape
    labels = np.empty(n_rows, np.int64)
    unassigned = np.arange(n_rows)
    capacity = np.full(n_partitions, math.ceil(IMBALANCE * n_rows / n_partitions))
    while unassigned.size:
        scores = np.where(capacity > 0, affinity[unassigned], -np.inf)
        order = np.lexsort((-scores.max(axis=1), scores.argmax(axis=1)))
        unassigned = unassigned[order]
        preferred = scores.argmax(axis=1)[order]
        fits = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < capacity[preferred]
        )
        labels[unassigned[fits]] = preferred[fits]
        capacity -= np.bincount(preferred[fits], minlength=n_partitions)
        unassigned = unassigned[~fits]
    return labels


def _edge_counts(
    sources: np.ndarray, target_labels: np.ndarray, n_nodes: int, n_partitions: int
) -> np.ndarray:
    return np.bincount(
        sources * n_partitions + target_labels, minlength=n_nodes * n_partitions
    ).reshape(n_nodes, n_partitions)


def partition_graph(
    graph: np.ndarray, unit_vectors: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign nodes to balanced partitions by size-constrained label propagation, initialised with balanced k-means."""
    n_nodes = len(graph)
    one_hot = np.eye(n_partitions, dtype=np.float32)
    centroids = unit_vectors[:n_partitions]
    for _ in range(_CENTROID_STEPS):
        labels = _assign_balanced(similarity := unit_vectors @ centroids.T)
        sums = one_hot[labels].T @ unit_vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
    sources = np.repeat(np.arange(n_nodes), graph.shape[1])
    targets = graph.ravel()
    candidates = [labels]
    for _ in range(_PROPAGATION_STEPS):
        counts = _edge_counts(
            sources, labels[targets], n_nodes, n_partitions
        ) + _edge_counts(targets, labels[sources], n_nodes, n_partitions)
        candidates.append(
            labels := _assign_balanced(counts + one_hot[labels] / 2 + similarity / 4)
        )
    return min(
        candidates,
        key=lambda candidate: (candidate[sources] != candidate[targets]).sum(),
    )


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer. ``layers`` holds two weight matrices, each followed by its biases."""

    layers: list[np.ndarray]

    @property
    def dimensions(self) -> int:
        return len(self.layers[0])

    def _forward(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(unit_vectors @ self.layers[0] + self.layers[1], 0)
        return hidden, hidden @ self.layers[2] + self.layers[3]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        return np.argsort(
            -self._forward(_normalize_vectors(vectors).astype(float))[1],
            axis=1,
            kind="stable",
        )

    def train(
        self, unit_vectors: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise cross-entropy against the ``targets`` distributions, using Adam with linear learning rate decay."""
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in self.layers] for _ in range(2)
        )
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.integers(len(unit_vectors), size=_BATCH)
            hidden, logits = self._forward(unit_vectors[batch])
            grad_logits = (softmax(logits) - targets[batch]) / _BATCH
            grad_hidden = grad_logits @ self.layers[2].T * (hidden > 0)
            gradients = (
                unit_vectors[batch].T @ grad_hidden,
                grad_hidden.sum(axis=0),
                hidden.T @ grad_logits,
                grad_logits.sum(axis=0),
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for layer, gradient, m, v in zip(
                self.layers, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                layer -= step_size * m / (np.sqrt(v) + 1e-8)


def fit_router(sample: np.ndarray, n_partitions: int) -> Router:
    """Fit a router on a sample of at least ``n_partitions`` vectors, which must be finite, non-zero and shuffled."""
    n_rows = len(sample)
    unit_vectors = _normalize_vectors(sample)
    rng = np.random.default_rng(0)
    layers = [
        rng.normal(size=(sample.shape[1], HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(size=(HIDDEN_UNITS, n_partitions)) / HIDDEN_UNITS,
        np.zeros(n_partitions),
    ]
    router = Router([layer.astype(np.float32) for layer in layers])
    if n_partitions > 1:
        graph = neighbour_graph(sample, min(GRAPH_DEGREE, n_rows - 1))
        neighbour_labels = partition_graph(graph, unit_vectors, n_partitions)[
            np.column_stack([np.arange(n_rows), graph])
        ]
        counts = _edge_counts(
            np.repeat(np.arange(n_rows), neighbour_labels.shape[1]),
            neighbour_labels.ravel(),
            n_rows,
            n_partitions,
        )
        router.train(
            unit_vectors, (counts / neighbour_labels.shape[1]).astype(np.float32), rng
        )
    return router
