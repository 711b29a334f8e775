"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from quayside.llm import pigeonhole
from quayside.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from quayside.workspace import create_local_df, materialize
from tests.helpers import bag
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_hamming_pairs(values, radius):
    return [
        (left, right)
        for left, right in product(values, repeat=2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def perturb_text(text, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(rng.randint(1, 3)):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


ROWS = [
    (100 * base + variant, perturb_text(generate_text(base, 400), variant))
    for base in range(4)
    for variant in range(25)
]
ROWS += [
    *EDGE_CASE_ROWS,
    (None, generate_text(0, 400)),
    (7000, generate_text(0, 400).replace("an", "AN")),
]


def expected_groups():
    simhashes = [fingerprint(text) for _, text in ROWS]
    components = find_connected_components(
        simhashes, find_hamming_pairs(set(simhashes), 3)
    )
    for (doc_id, _), simhash in zip(ROWS, simhashes):
        member_ids = [
            row[0]
            for row, other in zip(ROWS, simhashes)
            if other in components[simhash] and row[0] is not None
        ]
        yield doc_id, simhash, min(member_ids, default=None), min(components[simhash])


def test_groups_match_connected_components(spark):
    expected = [row[:3] for row in expected_groups()]
    assert (
        len({(simhash, group) for _, simhash, group in expected})
        > len({group for *_, group in expected}) + 20
    )
    assert bag(near_duplicate_groups(documents(spark, ROWS)).collect()) == bag(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    min_id_by_group = {group: (min_id,) for *_, min_id, group in expected_groups()}
    assert bag(deduplicated_df.select("doc_id").collect()) == bag(
        min_id_by_group.values()
    )


def test_shuffles_texts_once_when_too_large_for_broadcast_join(
    spark, as_if_huge, capsys
):
    drop_near_duplicates(
        materialize(documents(spark, EDGE_CASE_ROWS), "documents")
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (1, 2)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("radius", "parts"), [(3, 4), (3, 2), (6, 3)])
def test_unequal_thresholds_and_tiled_buckets_preserve_connectivity(
    spark, monkeypatch, radius, parts
):
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 0.001)
    monkeypatch.setattr(pigeonhole, "TILE_SIDE", 3)
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: parts)
    rng, values = random.Random(radius), set()
    for centre in [
        rng.getrandbits(num_bits) for num_bits in (20, 64) for _ in range(30)
    ]:
        for _ in range(6):
            flipped_bits = rng.sample(range(64), rng.randint(0, radius + 1))
            values.add(to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits)))
    fingerprints_df = create_local_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )

    costs = pigeonhole.ProbePlan.of(fingerprints_df, radius).costs(
        np.array(list(values)).view(np.uint64)
    )
    assert len(np.unique(pigeonhole.allocate_thresholds(costs), axis=1).T) > 1
    edges = pigeonhole.find_hamming_edges(fingerprints_df, radius).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_hamming_pairs(values, radius)
    )


def test_threshold_allocation_is_valid_and_minimizes_cost():
    costs = np.random.default_rng(0).random((4, 5, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 4 + 1).all()
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    min_costs = np.min(
        [costs[range(4), allocation].sum(axis=0) for allocation in valid_allocations],
        axis=0,
    )
    assert np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    ) == pytest.approx(min_costs)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, 4::4] = bits[:, :1]
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert list(range(0, 64, 4)) in map(sorted, partitions)
    assert sorted(bit for partition in partitions for bit in partition) == list(
        range(64)
    )


def test_larger_corpora_use_wider_bit_partitions():
    assert [pigeonhole.partition_count(10**power, 3) for power in (4, 8, 10)] == [
        4,
        3,
        2,
    ]
