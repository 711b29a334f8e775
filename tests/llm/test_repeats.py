"""Test repeated substring removal against a brute-force reference that counts every substring."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import counting, repeats
from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.prefix_free import PrefixFreeParser, slice_spans
from quayside.llm.repeats import remove_repeats
from quayside.workspace import materialize
from tests.helpers import bag
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def get_substrings(text, length):
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def brute_force_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        substring for text in texts for substring in get_substrings(text, length)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for start, substring in enumerate(get_substrings(text, length)):
            if counts[substring] > 1:
                removed[start : start + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.item)
            if is_removed
        ]
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], bytes(
            np.frombuffer(text, "u1")[~removed]
        )


def test_removes_only_repeats_of_at_least_200_bytes(spark):
    passage = generate_text("passage", 80)
    letters = "".join(random.Random(0).choices("abcdefghij", k=700))
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id)} {passage} {generate_text(-doc_id, 40)}",
        )
        for doc_id in range(1, 9)
    ]
    rows += [
        (10, f"<{letters[:200]}>"),
        (11, f"[{letters[:200]}]"),
        (12, f"<{letters[200:399]}>"),
    ]
    rows += [
        (13, f"[{letters[200:399]}]"),
        (14, letters[400:550]),
        (15, letters[550:]),
        (16, letters[400:]),
    ]
    rows += [
        (17, "a" * 200),
        (18, "b" * 201),
        (19, "xyz" * 300),
        (20, f"{generate_text('own', 50)} - {generate_text('own', 50)}"),
    ]
    rows += [
        (21, "é" + "東" * 70),
        (22, "ĩ" + "東" * 70),
        (None, f"no id {passage}"),
        *EDGE_CASE_ROWS,
    ]
    assert bag(remove_repeats(documents(spark, rows)).collect()) == bag(
        brute_force_remove_repeats(rows, 200)
    )


@pytest.mark.parametrize("false_passes", [0, 1], ids=["stems joined", "stems filtered"])
def test_sliced_stems_and_saturated_filter_match_brute_force(
    spark, monkeypatch, false_passes
):
    monkeypatch.setattr(repeats, "MAX_FALSE_PASSES", false_passes)
    monkeypatch.setattr(repeats, "SLICE_CONTEXTS", 2)
    monkeypatch.setattr(counting, "MAX_FILTER_CELLS", 1)
    rng = random.Random(1)
    blocks = ["".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(12)]
    rows = [
        (doc_id, "".join(rng.choices(blocks, k=rng.randint(0, 12))))
        for doc_id in range(150)
    ]
    assert bag(remove_repeats(documents(spark, rows), 23).collect()) == bag(
        brute_force_remove_repeats(rows, 23)
    )


def test_prunes_documents_without_repeats_when_filter_is_saturated(spark, monkeypatch):
    materialized = {}

    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(counting, "MAX_FILTER_CELLS", 1)
    monkeypatch.setattr(repeats, "materialize", materialize_spy)
    passage = generate_text("passage", 1000)
    rows = [
        (1, f"{generate_text(1, 90)} {passage}"),
        (None, f"{passage} {generate_text(2, 90)}"),
        (3, "a" * 900),
        *EDGE_CASE_ROWS,
    ]
    assert bag(remove_repeats(documents(spark, rows)).collect()) == bag(
        brute_force_remove_repeats(rows, 200)
    )
    assert bag(materialized["suspects"].select("document.doc_id").collect()) == bag(
        [(1,), (None,), (3,), (9007,), (9007,)]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 100))]], ids=["no rows", "no repeats"]
)
def test_nothing_to_remove(spark, rows):
    assert bag(remove_repeats(documents(spark, rows)).collect()) == bag(
        brute_force_remove_repeats(rows, 200)
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", min_size=32, max_size=90), min_size=1, max_size=6),
    st.integers(11, 32),
)
def test_corpus_order_lists_each_occurrence_once_and_groups_equal_substrings(
    texts, length
):
    parser = PrefixFreeParser(length)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    contexts = parser.contexts(data, lengths_to_offsets([len(text) for text in texts]))
    context_bytes = b"".join(slice_spans(data, contexts.starts, contexts.ends))
    substring_counts = []
    for positions, is_group_start in parser.corpus_order(
        np.frombuffer(context_bytes, np.uint8),
        lengths_to_offsets(contexts.ends - contexts.starts),
    ):
        substrings = [context_bytes[pos : pos + length] for pos in positions]
        assert substrings == sorted(substrings)
        assert is_group_start.tolist() == [
            current != previous
            for previous, current in zip([None, *substrings], substrings)
        ]
        substring_counts += Counter(substrings).items()
    assert sorted(substring_counts) == sorted(
        Counter(
            substring
            for text in texts
            for substring in get_substrings(text.encode(), length)
        ).items()
    )
