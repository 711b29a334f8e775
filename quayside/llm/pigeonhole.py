"""Hamming-distance self-join of 64-bit fingerprints by the generalised pigeonhole principle (Qin et al., "GPH", 2018).

Split the bits into m partitions and assign each a threshold of at least -1. If the thresholds sum to radius - m + 1,
any two fingerprints within the radius are within the threshold in at least one partition. Thresholds are allocated per
fingerprint, so a partition with a skewed bucket can be skipped in exchange for a wider search in another. The cost
estimates behind this allocation only affect performance; they never cause a match to be missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, collect_list, when

from quayside.llm.arrays import (
    lengths_to_offsets,
    ranges,
    slices_by_weight,
    to_bits,
    to_uint64,
)
from quayside.llm.frames import TILE_COLUMNS, sum_over_tasks, assign_tiles
from quayside.workspace import materialize

# Approximate cost of shuffling one probe, measured in candidate comparisons.
PROBE_COST = 50
# Skewed buckets are split into tiles of roughly this many probes and members.
TILE_SIDE = 512
_PAIR_BATCH_SIZE = 1 << 20
# Candidate counts are exact for pieces of this many bits; the pieces of a wider partition are assumed independent.
_PIECE_BITS = 16


def flip_masks(bits: Sequence[int], max_flips: int) -> np.ndarray:
    """Return every bitmask with at most ``max_flips`` of ``bits`` set."""
    subsets = (
        subset for size in range(max_flips + 1) for subset in combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def probe_count(width: int, threshold: int) -> int:
    """Count the ``width``-bit values within Hamming distance ``threshold`` of a given value."""
    return sum(math.comb(width, flips) for flips in range(threshold + 1))


def partition_count(num_fingerprints: int, radius: int) -> int:
    """Return the lowest-cost partition count for random bits. Larger inputs favour fewer, wider partitions."""

    def estimate_cost(num_parts: int) -> float:
        probes = sum(
            probe_count(64 // num_parts, (radius + 1 + part) // num_parts - 1)
            for part in range(num_parts)
        )
        return probes * (PROBE_COST + num_fingerprints / 2 ** (64 / num_parts))

    return min(range(1, radius + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, num_parts: int
) -> list[list[int]]:
    """Build evenly sized bit partitions, greedily adding the bit most correlated with those already selected.

    ``cooccurrence[i, j]`` counts how many of the ``total`` fingerprints have both bits set. Correlated bits are
    concentrated in a few partitions, which can then be skipped when probing.
    """
    joint = cooccurrence / max(total, 1)
    covariance = joint - np.outer(joint.diagonal(), joint.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    correlation = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(correlation, 0)
    remaining, partitions = list(range(64)), []
    for part in range(num_parts):
        bits = []
        for _ in range((64 + part) // num_parts):
            bits.append(
                remaining.pop(
                    int(
                        correlation[np.ix_(remaining, bits or remaining)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost valid thresholds for each fingerprint by dynamic programming over the partitions.

    ``costs[part, t + 1, i]`` is the cost of threshold t (from -1 to the radius) for fingerprint i in that partition.
    """
    num_parts, num_choices, count = costs.shape
    min_costs, backpointers = costs[0], [
        np.broadcast_to(np.arange(num_choices)[:, None], (num_choices, count))
    ]
    for part in range(1, num_parts):
        options = [
            costs[part, : budget + 1] + min_costs[budget::-1]
            for budget in range(num_choices)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    thresholds = np.empty((num_parts, count), np.int64)
    remaining = np.full(count, num_choices - 1)
    for part in reversed(range(num_parts)):
        budget = backpointers[part][remaining, np.arange(count)]
        thresholds[part], remaining = budget - 1, remaining - budget
    return thresholds


def _pieces(partitions: Sequence[list[int]]) -> list[tuple[int, list[int]]]:
    return [
        (part, bits[start : start + _PIECE_BITS])
        for part, bits in enumerate(partitions)
        for start in range(0, len(bits), _PIECE_BITS)
    ]


def _piece_values(bits: np.ndarray, piece: list[int]) -> np.ndarray:
    return bits[:, piece] @ (1 << np.arange(len(piece)))


def _distance_distribution(frequencies: np.ndarray, radius: int) -> np.ndarray:
    """Return the fraction of fingerprints at each exact Hamming distance from each possible piece value."""
    table = np.zeros((radius + 1, len(frequencies)), np.float32)
    values = np.arange(len(frequencies))
    table[0] = frequencies
    for bit in range(_PIECE_BITS):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the fixed-size lookup tables used to estimate candidate counts."""

    partitions: list[list[int]]
    shares: list[np.ndarray]
    total: int
    radius: int

    @staticmethod
    def of(fingerprints: DataFrame, radius: int) -> ProbePlan:
        def update_cooccurrence(counters: np.ndarray, batch: pa.RecordBatch) -> None:
            bits = to_bits(to_uint64(batch["fingerprint"])).astype(float)
            counters += (bits.T @ bits).ravel().astype(np.int64)

        total = fingerprints.count()
        cooccurrence = sum_over_tasks(
            fingerprints, update_cooccurrence, 64 * 64
        ).reshape(64, 64)
        partitions = group_correlated_bits(
            cooccurrence, total, partition_count(total, radius)
        )
        pieces = _pieces(partitions)

        def count_values(counters: np.ndarray, batch: pa.RecordBatch) -> None:
            bits = to_bits(to_uint64(batch["fingerprint"]))
            for index, (_, piece) in enumerate(pieces):
                np.add.at(
                    counters, (index << _PIECE_BITS) + _piece_values(bits, piece), 1
                )

        histograms = sum_over_tasks(
            fingerprints, count_values, len(pieces) << _PIECE_BITS
        ).reshape(len(pieces), -1)
        distributions = [
            _distance_distribution(histogram / max(total, 1), radius)
            for histogram in histograms
        ]
        return ProbePlan(partitions, distributions, total, radius)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the combined candidate and probe costs, in the shape :func:`allocate_thresholds` expects."""
        bits = to_bits(fingerprints)
        distances = range(self.radius + 1)
        counts = np.zeros((len(self.partitions), len(distances), len(fingerprints)))
        counts[:, 0] = self.total
        for (part, piece), table in zip(
            _pieces(self.partitions), self.shares, strict=True
        ):
            frequencies = table[:, _piece_values(bits, piece)]
            counts[part] = [
                (counts[part, : d + 1] * frequencies[d::-1]).sum(axis=0)
                for d in distances
            ]
        probes = np.array(
            [
                [probe_count(len(partition), d) for d in distances]
                for partition in self.partitions
            ],
            float,
        )
        return np.pad(
            counts.cumsum(axis=1) + PROBE_COST * probes[:, :, None],
            ((0, 0), (1, 0), (0, 0)),
        )

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each fingerprint, yield a member row per partition and a probe row per bucket within its thresholds."""

        def build_postings(
            part: int, fingerprints: np.ndarray, threshold: int, is_probe: bool
        ) -> pa.RecordBatch:
            bits = self.partitions[part]
            buckets = (
                fingerprints[:, None] & np.uint64(sum(1 << bit for bit in bits))
            ) ^ flip_masks(bits, threshold)
            return pa.record_batch(
                {
                    "part": np.full(buckets.size, part, np.int32),
                    "bucket": buckets.ravel().view(np.int64),
                    "fingerprint": np.repeat(fingerprints, buckets.shape[1]).view(
                        np.int64
                    ),
                    "is_probe": np.full(buckets.size, is_probe),
                }
            )

        for batch in batches:
            fingerprints = to_uint64(batch["fingerprint"])
            for part, thresholds in enumerate(
                allocate_thresholds(self.costs(fingerprints))
            ):
                yield build_postings(part, fingerprints, 0, False)
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    yield build_postings(
                        part, fingerprints[thresholds == threshold], threshold, True
                    )


def _spanning_edges(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a spanning forest that links each node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.stack([sources, targets]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {"source": nodes[non_roots], "target": nodes[parents[non_roots]]}
    )


def find_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Every candidate is verified on all
    64 bits, but each task returns only a spanning forest of its matches, so dense clusters don't expand to all pairs.
    """
    if not 0 <= radius < 64:
        raise ValueError("the bit distance must be from 0 to 63")
    fingerprints = fingerprints.select("fingerprint")
    plan = ProbePlan.of(fingerprints, radius)
    postings = fingerprints.mapInArrow(
        plan.postings, "part int, bucket bigint, fingerprint bigint, is_probe boolean"
    )
    postings = materialize(postings, "postings")
    is_probe = col("is_probe")
    keys = ["part", "bucket"]
    probes, members = assign_tiles(
        postings.where(is_probe), postings.where(~is_probe), keys, TILE_SIDE, TILE_SIDE
    )
    tiles = (
        probes.unionByName(members)
        .groupBy(*keys, *TILE_COLUMNS)
        .agg(
            collect_list(when(is_probe, col("fingerprint"))).alias("probes"),
            collect_list(when(~is_probe, col("fingerprint"))).alias("members"),
        )
        # Every pair is found from both sides, so only the direction with the larger probe is needed.
        .where(array_max("probes") > array_min("members"))
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probe_fps, member_fps = (
                batch[side].flatten().to_numpy() for side in ("probes", "members")
            )
            probe_counts, sizes = (
                batch[side].value_lengths().to_numpy() for side in ("probes", "members")
            )
            starts = np.repeat(lengths_to_offsets(sizes)[:-1], probe_counts)
            sizes = np.repeat(sizes, probe_counts)
            for chunk in slices_by_weight(sizes, _PAIR_BATCH_SIZE):
                left = np.repeat(probe_fps[chunk], sizes[chunk])
                right = member_fps[ranges(starts[chunk], sizes[chunk])]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= radius
                ) & (left > right)
                yield _spanning_edges(left[is_match], right[is_match])

    return tiles.select("probes", "members").mapInArrow(
        verify_candidates, "source bigint, target bigint"
    )
