"""NumPy and Arrow array utilities that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Odd multipliers from SplitMix64: its increment and its two finalizer constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def extend_hash(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash by one item. The hash of a single-item sequence is the item itself."""
    mixed = hashes * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed += items
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> 31)


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` consecutive items."""
    hashes = items
    for step in range(1, size):
        hashes = extend_hash(hashes[:-1], items[step:])
    return hashes


def to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a Spark ``bigint`` column as unsigned 64-bit integers."""
    return column.to_numpy().view(np.uint64)


def to_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        np.ascontiguousarray(values).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little").view(np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For integers, sorting is several times faster than ``np.unique``'s hashing."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in ``sorted_values``, or -1 if absent. Searches in sorted order for cache locality."""
    order = np.argsort(queries)
    indices = np.full(len(queries), -1)
    if len(sorted_values):
        indices[order] = np.searchsorted(sorted_values[:-1], queries[order])
        indices[sorted_values[indices] != queries] = -1
    return indices


def find_all(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``queries`` and ``sorted_values`` for every pair of equal values."""
    starts = np.searchsorted(sorted_values, queries)
    counts = np.searchsorted(sorted_values, queries, "right") - starts
    return lengths_to_segment_ids(counts), ranges(starts, counts)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split ``weights`` into consecutive slices, each summing to less than ``limit`` excluding its last element."""
    boundaries = np.flatnonzero(is_run_start(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(weights)])
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
