"""Detect benchmark items in documents, so that a model isn't evaluated on its training data.

Words are lowercased runs of letters and digits, and each occurrence of a shingle is weighted by the total length of
its words. A window with the same word count as an item slides over every document, one word at a time. It matches if

* their SimHash fingerprints are within a Hamming radius. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds
  all such pairs, because they must be within radius // m in at least one of m blocks; and
* the exact weighted Jaccard similarity of their shingles meets a threshold.

A window is pruned before fingerprinting if too little of its weight occurs in items of its size to meet the threshold.
This skips nearly all of a clean corpus without missing any matches. Documents are never shuffled.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, xxhash64

from quayside.llm import arrays
from quayside.llm.frames import doc_id, valid_text
from quayside.llm.pigeonhole import flip_masks, probe_count
from quayside.llm.texts import Words, map_texts, string_array, text_bytes
from quayside.workspace import materialize

# Approximate text size of each benchmark block sent to the tasks. Each block requires one pass over the documents.
BLOCK_BYTES = 8 << 20
_WINDOW_BATCH_SIZE = 256
_MATCH_FIELDS = ("item_id", "first_word", "n_words", "distance")
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [*((name, pa.int64()) for name in _MATCH_FIELDS), ("similarity", pa.float64())]
    )
)
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class MatchCriteria:
    """Criteria for treating a window as a near-duplicate of a benchmark item.

    At a similarity of 0.8, fingerprints differ by 10 bits on average and by more than 19 in about 0.1% of cases.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or not 0 <= self.radius < 64
        ):
            raise ValueError(
                "shingles need a word, the similarity must be above 0 and the radius from 0 to 63"
            )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return the word hashes, cumulative word byte offsets, and word offsets of the texts."""
    data, offsets = text_bytes(texts)
    words = Words.of(
        string_array(data.tobytes().translate(_PUNCTUATION_TO_SPACES), offsets)
    )
    words = words.respelled(
        pc.replace_substring_regex(
            pc.utf8_lower(words.spellings), r"[^\pL\pM\pN]+", " "
        )
    )
    sizes = pc.binary_length(words.spellings).to_numpy()[words.codes]
    return (
        words.spelling_hashes()[words.codes],
        arrays.lengths_to_offsets(sizes),
        arrays.lengths_to_offsets(words.lengths),
    )


@dataclass(frozen=True)
class _Shingles:
    hashes: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of(word_hashes: np.ndarray, byte_offsets: np.ndarray, size: int) -> _Shingles:
        return _Shingles(
            arrays.window_hashes(word_hashes, size),
            byte_offsets[size:] - byte_offsets[:-size],
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash using prefix sums over the shingles covered by any window."""
        span_starts, span_ends = arrays.merge_spans(starts, ends)
        covered = arrays.ranges(span_starts, span_ends - span_starts)
        signs = 2 * arrays.to_bits(self.hashes[covered]).view(np.int8) - 1
        prefix_sums = np.zeros((len(covered) + 1, 64), np.int32)
        np.cumsum(
            signs * self.weights[covered, None].astype(np.int32),
            axis=0,
            out=prefix_sums[1:],
        )
        indices = np.searchsorted(covered, starts)
        return arrays.from_bits(
            prefix_sums[indices + ends - starts] - prefix_sums[indices] > 0
        )

    def bag(self, start: int, end: int) -> Counter:
        bag = Counter()
        for shingle, weight in zip(
            self.hashes[start:end].tolist(),
            self.weights[start:end].tolist(),
            strict=True,
        ):
            bag[shingle] += weight
        return bag


class HammingIndex:
    """A fingerprint index for exact Hamming radius search. Picks the block count with the lowest estimated cost."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        def estimate_cost(blocks: int) -> float:
            return (
                blocks
                * probe_count(64 // blocks, radius // blocks)
                * (1 + len(fingerprints) / 2 ** (64 / blocks))
            )

        widths = (
            64 + np.arange(blocks := min(range(2, 65), key=estimate_cost))
        ) // blocks
        flips = [flip_masks(range(width), radius // blocks) for width in widths]
        self.fingerprints = fingerprints
        self.radius = radius
        self.shifts = arrays.lengths_to_offsets(widths)[:-1].astype(np.uint64)
        self.masks = (2**widths - 1).astype(np.uint64)
        self.flips = np.concatenate(flips)
        self.flipped_blocks = arrays.lengths_to_segment_ids(
            np.array([*map(len, flips)])
        )
        keys = self._block_keys(fingerprints).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.holders = order // blocks

    def _block_keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints[:, None] >> self.shifts & self.masks
            | np.arange(len(self.masks), dtype=np.uint64) << 32
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, stored fingerprint index and Hamming distance of every pair within the radius."""
        probe_keys = self._block_keys(queries)[:, self.flipped_blocks] ^ self.flips
        probe_idx, key_idx = arrays.find_all(self.keys, probe_keys.ravel())
        candidates = arrays.distinct(
            probe_idx // len(self.flips) * len(self.fingerprints)
            + self.holders[key_idx]
        )
        query_idx, stored_idx = np.divmod(candidates, len(self.fingerprints))
        distances = np.bitwise_count(queries[query_idx] ^ self.fingerprints[stored_idx])
        within_radius = distances <= self.radius
        return (
            query_idx[within_radius],
            stored_idx[within_radius],
            distances[within_radius],
        )


def _batch_windows(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
        yield starts[offset : offset + _WINDOW_BATCH_SIZE], ends[
            offset : offset + _WINDOW_BATCH_SIZE
        ]


class _SizeClass:
    """A group of benchmark items with ``length`` shingles each."""

    def __init__(
        self, item_ids: list[int | None], shingles: _Shingles, criteria: MatchCriteria
    ) -> None:
        self.item_ids = item_ids
        self.shingles = shingles
        self.min_similarity = criteria.min_similarity
        self.length = len(shingles.hashes) // len(item_ids)
        starts = np.arange(len(item_ids)) * self.length
        fingerprints = [
            shingles.fingerprints(*batch)
            for batch in _batch_windows(starts, starts + self.length)
        ]
        self.index = HammingIndex(np.concatenate(fingerprints), criteria.radius)

    def windows(
        self, hits: np.ndarray, cum_weights: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate windows in which ``hits`` have enough weight to meet the similarity threshold.

        ``hits`` are the positions where this class's shingles occur, and ``bounds`` holds the start and end position
        of each hit's text. A text shorter than the items is treated as a single window.
        """
        min_starts = np.maximum(hits - self.length + 1, bounds[0])
        max_starts = np.maximum(np.minimum(hits, bounds[1] - self.length), bounds[0])
        span_starts, span_ends = arrays.merge_spans(min_starts, max_starts + 1)
        starts = arrays.ranges(span_starts, span_ends - span_starts)
        next_hit = np.searchsorted(hits, starts)
        ends = np.minimum(starts + self.length, bounds[1][next_hit])
        cum_hit_weights = arrays.lengths_to_offsets(
            cum_weights[hits + 1] - cum_weights[hits]
        )
        hit_weights = (
            cum_hit_weights[np.searchsorted(hits, ends)] - cum_hit_weights[next_hit]
        )
        is_candidate = (
            hit_weights / (cum_weights[ends] - cum_weights[starts])
            >= self.min_similarity
        )
        return starts[is_candidate], ends[is_candidate]

    def matches(
        self, text: _Shingles, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the similarity, start, end, Hamming distance and item id of each window that matches an item."""
        for batch_starts, batch_ends in _batch_windows(starts, ends):
            for window, item, distance in zip(
                *self.index.search(text.fingerprints(batch_starts, batch_ends)),
                strict=True,
            ):
                window_bag = text.bag(batch_starts[window], batch_ends[window])
                item_bag = self.shingles.bag(
                    item * self.length, (item + 1) * self.length
                )
                overlap = (window_bag & item_bag).total()
                if (
                    similarity := overlap
                    / (window_bag.total() + item_bag.total() - overlap)
                ) >= self.min_similarity:
                    yield similarity, batch_starts[window], batch_ends[
                        window
                    ], distance, self.item_ids[item]


def _build_size_classes(
    items: pa.Table, criteria: MatchCriteria
) -> dict[int, list[_SizeClass]]:
    """Build size classes keyed by shingle size. An item with fewer words than a shingle becomes one shorter shingle."""
    word_hashes, byte_offsets, offsets = _hash_words(items["text"].combine_chunks())
    counts = np.diff(offsets)
    classes = defaultdict(list)
    shingles_by_size = {}
    for count in np.unique(counts[counts > 0]).tolist():
        size = min(count, criteria.shingle_words)
        members = np.flatnonzero(counts == count)
        if size not in shingles_by_size:
            shingles_by_size[size] = _Shingles.of(word_hashes, byte_offsets, size)
        idx = arrays.ranges(offsets[members], np.full(len(members), count - size + 1))
        shingles = _Shingles(
            shingles_by_size[size].hashes[idx],
            shingles_by_size[size].weights[idx].astype(np.int32),
        )
        classes[size].append(
            _SizeClass(items["item_id"].take(members).to_pylist(), shingles, criteria)
        )
    return dict(classes)


def _build_matcher(
    classes: dict[int, list[_SizeClass]],
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that returns each text's best window for every item it contains. Ties keep the first window."""
    lookups = {}
    for size, group in classes.items():
        class_hashes = [
            arrays.distinct(size_class.shingles.hashes) for size_class in group
        ]
        order = np.argsort(all_hashes := np.concatenate(class_hashes))
        class_ids = arrays.lengths_to_segment_ids(np.array([*map(len, class_hashes)]))[
            order
        ]
        lookups[size] = (
            pd.Index(arrays.distinct(all_hashes)),
            all_hashes[order],
            class_ids,
        )

    def match(texts: pa.Array) -> pa.Array:
        word_hashes, byte_offsets, offsets = _hash_words(texts)
        best_matches = [{} for _ in range(len(texts))]
        for size, (hash_index, sorted_hashes, class_ids) in lookups.items():
            shingles = _Shingles.of(word_hashes, byte_offsets, size)
            hits = np.flatnonzero(hash_index.get_indexer(shingles.hashes) >= 0)
            text_indices = np.searchsorted(offsets, hits, "right") - 1
            bounds = np.stack(
                [offsets[text_indices], offsets[text_indices + 1] - size + 1]
            )
            hit_idx, hash_idx = arrays.find_all(sorted_hashes, shingles.hashes[hits])
            cum_weights = arrays.lengths_to_offsets(shingles.weights)
            for class_id in arrays.distinct(class_ids[hash_idx]):
                class_hits = hit_idx[
                    (class_ids[hash_idx] == class_id) & (hits < bounds[1])[hit_idx]
                ]
                size_class = classes[size][class_id]
                windows = size_class.windows(
                    hits[class_hits], cum_weights, bounds[:, class_hits]
                )
                for similarity, start, end, distance, item_id in size_class.matches(
                    shingles, *windows
                ):
                    text_idx = np.searchsorted(offsets, start, "right") - 1
                    if similarity > best_matches[text_idx].get(item_id, (0,))[-1]:
                        window = int(start - offsets[text_idx]), int(
                            end - start + size - 1
                        )
                        best_matches[text_idx][item_id] = (
                            item_id,
                            *window,
                            int(distance),
                            similarity,
                        )
        return pa.array(
            [list(matches.values()) for matches in best_matches], _MATCHES_TYPE
        )

    return match


def _matches_by_block(
    benchmark: DataFrame, criteria: MatchCriteria
) -> Iterator[Column]:
    """Yield one column per benchmark block, containing the matches found in a document's ``text``."""
    items = benchmark.select(col("item_id").cast("bigint"), valid_text()).distinct()
    num_blocks = (
        1 + (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0) // BLOCK_BYTES
    )
    result_type = f"array<struct<{', '.join(f'{name}: bigint' for name in _MATCH_FIELDS)}, similarity: double>>"
    for block in range(num_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        classes = _build_size_classes(block_items.sort_by("text"), criteria)
        yield map_texts(
            lambda classes=classes: _build_matcher(classes), result_type, valid_text()
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The columns are ``doc_id``, ``item_id``, the best window's ``first_word`` (zero-based) and ``n_words``, the
    fingerprints' Hamming ``distance`` and the ``similarity``. Clean documents produce no rows. Texts and items that
    are null or have no words never match. Null ids are reported as null. Duplicate documents are reported once per
    occurrence, while items are deduplicated. If either input is empty, the result is empty.
    """
    match_dfs = (
        docs.select(doc_id(), matches.alias("matches"))
        for matches in _matches_by_block(benchmark, criteria)
    )
    return reduce(lambda acc, df: acc.union(df), match_dfs).select(
        "doc_id", inline("matches")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows of ``docs`` that have no :func:`find_contamination` match, preserving all columns."""
    for block, matches in enumerate(_matches_by_block(benchmark, criteria)):
        # Materialize between passes so a task never holds multiple benchmark blocks in memory.
        docs = (materialize(docs, "clean") if block else docs).where(
            F.size(matches) == 0
        )
    return docs
