"""Test benchmark contamination detection against brute-force fingerprinting and comparison of every window."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from quayside.llm import decontamination
from quayside.llm.arrays import to_bits, window_hashes
from quayside.llm.decontamination import (
    HammingIndex,
    MatchCriteria,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import bag
from tests.llm.corpus import EDGE_CASE_ROWS, LONG_TEXT, documents, generate_text

BENCHMARK_ITEMS = [
    (item_id, generate_text(f"item {item_id}", num_words))
    for item_id, num_words in enumerate([14, 14, 30, 60, 120])
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[0],
    (5, "two words"),
    (6, None),
    (7, " ?! "),
    (None, generate_text("item without id", 20)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, "item_id bigint, text string")


def changed(text, *positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(text.split())
    )


CONTAMINATED_TEXTS = [
    BENCHMARK_ITEMS[0][1],
    f"{generate_text(1, 30)}\n{BENCHMARK_ITEMS[1][1].upper().replace(' ', ', ')}! {BENCHMARK_ITEMS[2][1].replace(' ', '—')} {generate_text(2, 9)}",
    f"{generate_text(3, 20)} {changed(BENCHMARK_ITEMS[3][1], 30)} {generate_text(4, 20)} {BENCHMARK_ITEMS[3][1]}",
    f"{generate_text(5, 20)} {changed(BENCHMARK_ITEMS[4][1], 10, 70)}",
    f"{changed(BENCHMARK_ITEMS[4][1], *range(0, 120, 12))} {generate_text(6, 5)}",
    " ".join(BENCHMARK_ITEMS[4][1].split()[:110]),
    " ".join(BENCHMARK_ITEMS[3][1].split()[:30]),
    " ".join(BENCHMARK_ITEMS[3][1].split()[30:]),
    f"these two words, and {BENCHMARK_ITEMS[-1][1]}",
    "two",
    "words",
]


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def compute_shingles_and_simhash(words, shingle_size):
    hashes = window_hashes(
        np.array(
            [xxhash.xxh3_64_intdigest(word.encode()) for word in words], np.uint64
        ),
        shingle_size,
    )
    weights, shingles = [], Counter()
    for start in range(len(hashes)):
        weights.append(len("".join(words[start : start + shingle_size]).encode()))
        shingles[tuple(words[start : start + shingle_size])] += weights[-1]
    return shingles, np.array(weights) @ (2 * to_bits(hashes).astype(int) - 1) > 0


def brute_force_window_matches(rows, criteria):
    for doc_id, text in rows:
        for item_id, item_text in dict.fromkeys(BENCHMARK_ITEMS):
            doc_words = tokenize(text)
            item_words = tokenize(item_text)
            matches = []
            shingle_size = min(len(item_words), criteria.shingle_words)
            window_size = min(len(item_words), len(doc_words))
            if not item_words or window_size < shingle_size:
                continue
            item_shingles, item_bits = compute_shingles_and_simhash(
                item_words, shingle_size
            )
            for start in range(len(doc_words) - window_size + 1):
                shingles, bits = compute_shingles_and_simhash(
                    doc_words[start : start + window_size], shingle_size
                )
                similarity = (shingles & item_shingles).total() / (
                    shingles | item_shingles
                ).total()
                distance = (bits != item_bits).sum()
                if (
                    similarity >= criteria.min_similarity
                    and distance <= criteria.radius
                ):
                    matches.append(
                        (doc_id, item_id, start, window_size, distance, similarity)
                    )
            if matches:
                yield max(matches, key=lambda match: match[-1])


@pytest.mark.parametrize(
    "likeness",
    [MatchCriteria(), MatchCriteria(shingle_words=2, min_similarity=0.4, radius=11)],
)
def test_finds_best_matching_window(spark, likeness):
    rows = list(enumerate(CONTAMINATED_TEXTS))
    expected = list(brute_force_window_matches(rows, likeness))
    assert {0, 1, 2, 3, 5, 8} <= {match[0] for match in expected}
    assert bag(
        find_contamination(documents(spark, rows), benchmark(spark), likeness).collect()
    ) == bag(expected)


def test_edge_case_rows_with_multi_block_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 700)
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[2][1]),
        (1, BENCHMARK_ITEMS[3][1]),
        (1, BENCHMARK_ITEMS[3][1]),
        (9008, f"{LONG_TEXT} {BENCHMARK_ITEMS[4][1]}"),
    ]
    docs_df = documents(spark, contaminated_rows + EDGE_CASE_ROWS)
    matches_df = find_contamination(docs_df, benchmark(spark)).select(
        "doc_id", "item_id", "first_word"
    )
    assert bag(matches_df.collect()) == bag(
        [(None, 2, 0), (1, 3, 0), (1, 3, 0), (9008, 4, 60_000)]
    )
    assert bag(drop_contaminated(docs_df, benchmark(spark)).collect()) == bag(
        documents(spark, EDGE_CASE_ROWS).collect()
    )


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert drop_contaminated(
        documents(spark, enumerate(CONTAMINATED_TEXTS)), benchmark(spark, [])
    ).count() == len(CONTAMINATED_TEXTS)


@pytest.mark.parametrize(
    ("count", "radius"), [(1, 0), (3, 19), (2000, 3), (2000, 19), (50, 40)]
)
def test_hamming_index_finds_all_fingerprints_within_radius(count, radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=count, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + extra_bits])
        for extra_bits in (0, 1) * 50
    ]
    queries = rng.choice(fingerprints, 100) ^ np.array(flip_masks, np.uint64)
    query_indices, match_indices, _ = HammingIndex(fingerprints, radius).search(queries)
    assert np.array_equal(
        [query_indices, match_indices],
        np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius),
    )
