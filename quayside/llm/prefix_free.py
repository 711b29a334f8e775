"""Prefix-free parsing (Boucher et al., 2019) of the bytes within a single task.

A *trigger* is a window whose minimum rolling hash is at its first or last position. This depends only on the window's
bytes and occurs at least once every ``gap`` positions. A *phrase* runs from one trigger to the end of the next.
No phrase suffix that contains a full trigger is a proper prefix of another, so the text's suffixes can be sorted by
their leading phrase suffix and then by the *parse* (the sequence of phrases) from that trigger onwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    is_run_start,
    ranges,
)

# Number of bytes covered by the rolling hash.
_HASHED_BYTES = 8
# Scan for triggers in blocks small enough to fit in the CPU cache.
_BLOCK_BYTES = 1 << 16


def slice_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    text = data.tobytes()
    return [
        text[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, slice_spans(data, starts, ends)),
        np.uint64,
        len(starts),
    )


def _dictionary_ranks(strings: list[bytes]) -> list[int]:
    ranks = {string: rank for rank, string in enumerate(sorted(set(strings)))}
    return [ranks[string] for string in strings]


@dataclass(frozen=True)
class Contexts:
    """One byte span per trigger, covering all target-length substrings that have it as their first trigger."""

    texts: np.ndarray
    starts: np.ndarray
    triggers: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser tuned for finding repeated substrings of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if self.gap < 1:
            raise ValueError(f"repeats must be at least {_HASHED_BYTES + 3} bytes long")

    @property
    def gap(self) -> int:
        """Maximum distance between triggers: the largest that leaves a full phrase in every target-length substring."""
        return (self.length - _HASHED_BYTES) // 3

    @property
    def window(self) -> int:
        return self.gap + _HASHED_BYTES

    @property
    def stem(self) -> int:
        """Minimum number of bytes from the first trigger of a target-length substring to its end."""
        return self.length - self.gap + 1

    def triggers(self, data: np.ndarray) -> np.ndarray:
        positions = [np.empty(0, np.int64)]
        for start in range(0, len(data) - self.window + 1, _BLOCK_BYTES):
            block = data[start : start + _BLOCK_BYTES + self.window - 1]
            ngrams = np.ndarray(
                len(block) - _HASHED_BYTES + 1, np.uint64, block, strides=(1,)
            )
            hashes = (ngrams * GOLDEN_RATIO_64 >> 32).astype(np.uint32)
            minima, width = hashes, 1
            while step := min(width, self.gap + 1 - width):
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            positions.append(
                start
                + np.flatnonzero(
                    (minima == hashes[: -self.gap]) | (minima == hashes[self.gap :])
                )
            )
        return np.concatenate(positions)

    def contexts(self, data: np.ndarray, offsets: np.ndarray) -> Contexts:
        """Return the contexts of the texts delimited by ``offsets``. Each target-length substring is in exactly one."""
        triggers = self.triggers(data)
        text_indices = np.searchsorted(offsets, triggers, "right") - 1
        starts = np.maximum(np.append(0, triggers + 1)[:-1], offsets[text_indices])
        ends = np.minimum(triggers + self.length, offsets[text_indices + 1])
        is_valid = ends - starts >= self.length
        return Contexts(
            text_indices[is_valid], starts[is_valid], triggers[is_valid], ends[is_valid]
        )

    def _parse_suffix_array(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context indices sorted by parse, and their first triggers in the same order."""
        triggers = self.triggers(data)
        first_indices = np.searchsorted(triggers, offsets[:-1])
        counts = (
            np.searchsorted(triggers, offsets[1:] - self.window, "right")
            - first_indices
        )
        starts = triggers[ranges(first_indices, counts)]
        bounds = lengths_to_offsets(counts)
        ends = np.roll(starts, -1) + self.window
        ends[bounds[1:] - 1] = offsets[1:]
        parse = _dictionary_ranks(slice_spans(data, starts, ends))
        suffixes = [parse[start:stop] for start, stop in pairwise(bounds.tolist())]
        order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__))
        return order, triggers[first_indices[order]]

    def _shared_with_previous(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each span and its predecessor."""
        rows = sliding_window_view(np.pad(data, (0, self.length)), self.length)[starts]
        mismatches = rows[1:] != rows[:-1]
        sizes = ends - starts
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self.length)
        return np.append(0, np.minimum(lcp, np.minimum(sizes[1:], sizes[:-1])))

    def corpus_order(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sort the target-length substrings of the contexts delimited by ``offsets``.

        Yields their start positions and a mask of those that differ from their predecessor. Equal substrings have their
        first trigger at the same distance, so there is one sorted batch per distance. Dictionary suffixes are ranked by
        induced sorting, working backwards from the triggers. Substrings that start with the same dictionary suffix are
        ordered by the parse, which also gives the length of their remaining common prefix.
        """
        order, triggers = self._parse_suffix_array(data, offsets)
        starts, ends = offsets[order], offsets[order + 1]
        lcp = self._shared_with_previous(data, triggers, ends)
        suffix_ranks = np.array(
            _dictionary_ranks(slice_spans(data, triggers, triggers + self.window))
        )
        parse_ranks = np.arange(len(order))
        for distance in range(self.gap):
            positions = triggers[parse_ranks] - distance
            valid_indices = np.flatnonzero(positions + self.length <= ends[parse_ranks])
            sorted_indices = valid_indices[
                np.argsort(suffix_ranks[valid_indices], kind="stable")
            ]
            continuation_ids = np.cumsum(lcp < self.length - distance)[
                parse_ranks[sorted_indices]
            ]
            yield positions[sorted_indices], is_run_start(
                suffix_ranks[sorted_indices]
            ) | is_run_start(continuation_ids)

            can_extend = positions > starts[parse_ranks]
            sort_keys = (
                data[positions[can_extend] - 1].astype(np.int64) * len(order)
                + suffix_ranks[can_extend]
            )
            parse_ranks = parse_ranks[can_extend]
            suffix_ranks = np.unique(sort_keys, return_inverse=True)[1]
