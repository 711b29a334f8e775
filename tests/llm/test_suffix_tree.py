"""Test the suffix tree against a recursive reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from quayside.llm import counting, suffix_tree
from quayside.llm.suffix_tree import fit_suffix_tree, score_with_suffix_tree
from tests.llm.corpus import EDGE_CASE_ROWS, documents

BOUNDARY_TOKEN = b" "


def tokens_of(text):
    return (BOUNDARY_TOKEN, *(text or "").encode().lower().split(), BOUNDARY_TOKEN)


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth, min_count, min_divergence=3.0, discount=0.75):
        self.max_depth = max_depth
        self.min_count = min_count
        self.discount = discount
        self.following = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for pos in range(1, len(tokens)):
                for depth in range(min(max_depth, pos) + 1):
                    self.following[tokens[pos - depth : pos]][tokens[pos]] += 1
        self.totals = {
            context: counts.total() for context, counts in self.following.items()
        }
        self.root = self.following[()]
        self.states = {
            context
            for context in self.following
            if context and self.gain(context) >= min_divergence
        }
        self.probability = cache(self.probability)

    def listed(self, context):
        return {
            token: count
            for token, count in self.following[context].items()
            if count >= self.min_count
        }

    def gain(self, context):
        if not (frequent_counts := self.listed(context)):
            return 0
        total = self.totals[context]
        backoff_context = context[1:]
        outcomes = [
            (
                count,
                self.following[backoff_context][token] / self.totals[backoff_context],
            )
            for token, count in frequent_counts.items()
        ]
        outcomes.append(
            (
                total - sum(frequent_counts.values()),
                1 - sum(prob for _, prob in outcomes),
            )
        )
        return sum(
            count * math.log(count / total / prob) for count, prob in outcomes if count
        ) / len(frequent_counts)

    def probability(self, context, token):
        if not context:
            return (self.root[token] + 1) / (
                self.totals.get((), 0) + len(self.root) + 1
            )
        if context not in self.states:
            return self.probability(context[1:], token)
        discounted_probs = {
            next_token: (count - self.discount) / self.totals[context]
            for next_token, count in self.listed(context).items()
        }
        if token in discounted_probs:
            return discounted_probs[token]
        backoff_mass = 1 - sum(
            self.probability(context[1:], next_token) for next_token in discounted_probs
        )
        return (
            (1 - sum(discounted_probs.values()))
            * self.probability(context[1:], token)
            / backoff_mass
        )

    def result(self, text):
        tokens = tokens_of(text)

        def score(depth):
            transitions = (
                (tokens[max(pos - depth, 0) : pos], tokens[pos])
                for pos in range(1, len(tokens))
            )
            return sum(
                math.log10(self.probability(*transition)) for transition in transitions
            )

        in_vocab_count = sum(token in self.root for token in tokens[1:])
        return (
            len(tokens) - 1,
            in_vocab_count,
            self.totals.get((), 0),
            score(0),
            score(self.max_depth),
        )


def generate_phrases(seed):
    """Generate a mix of independent words and phrases whose last word depends on the previous one to three words."""
    choices = [
        "Red car stops",
        "blue car goes",
        "a b c d",
        "x b c e",
        *(f"w{i}" for i in range(30)),
    ]
    return " ".join(random.Random(seed).choices(choices, k=40))


TRAINING_ROWS = [(i, generate_phrases(i)) for i in range(80)] + EDGE_CASE_ROWS
HELD_OUT_ROWS = [
    (100 + i, generate_phrases(f"unseen {i}") + " novel") for i in range(10)
]


def assert_scores(scores_df, reference, rows):
    expected = sorted(
        ((doc_id, *reference.result(text)) for doc_id, text in rows),
        key=lambda row: (str(row[0]), row[1:]),
    )
    actual = sorted(scores_df.collect(), key=lambda row: (str(row[0]), row[1:]))
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


def test_scores_use_longest_matching_context(spark):
    reference = ReferenceSuffixTree(
        [text for _, text in TRAINING_ROWS], max_depth=3, min_count=4
    )
    assert {(b"red",), (b"red", b"car"), (b"a", b"b", b"c")} <= reference.states
    assert (b"a", b"b") not in reference.states
    for context in reference.states:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.root, b"unknown"]
        ) == pytest.approx(1)
    assert all(
        reference.result(text)[-1] > reference.result(text)[-2]
        for _, text in HELD_OUT_ROWS
    )

    tree = fit_suffix_tree(documents(spark, TRAINING_ROWS), min_count=4)
    assert_scores(
        score_with_suffix_tree(documents(spark, TRAINING_ROWS + HELD_OUT_ROWS), tree),
        reference,
        TRAINING_ROWS + HELD_OUT_ROWS,
    )


def test_tree_too_large_to_broadcast_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "SHARED_NGRAMS", 20)
    monkeypatch.setattr(suffix_tree, "NUMBERED_WORDS", 20)
    monkeypatch.setattr(counting, "MAX_FILTER_CELLS", 2)
    monkeypatch.setattr(counting, "BUCKET_TUPLES", 2_000)
    monkeypatch.setattr(counting, "FAN_OUT", 3)
    tree = fit_suffix_tree(documents(spark, TRAINING_ROWS), max_depth=2, min_count=4)
    reference = ReferenceSuffixTree(
        [text for _, text in TRAINING_ROWS], max_depth=2, min_count=4
    )
    assert_scores(
        score_with_suffix_tree(documents(spark, TRAINING_ROWS + HELD_OUT_ROWS), tree),
        reference,
        TRAINING_ROWS + HELD_OUT_ROWS,
    )


def test_empty_tables(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert score_with_suffix_tree(documents(spark, []), tree).collect() == []
    assert score_with_suffix_tree(documents(spark, [(1, "a b")]), tree).collect() == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]
