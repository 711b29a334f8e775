"""Test that sequence packing round-trips exactly and uses close to the minimum number of sequences."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.packing import (
    assemble_sequences,
    exact_patterns,
    fit_repeats,
    pack,
    plan_packing,
)
from quayside.llm.tokens import _Encoder, tokenize_and_split
from tests.helpers import bag
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

WHITESPACE_TEXT = "  a  b \n c\n\n d \t e \N{NO-BREAK SPACE} f \N{IDEOGRAPHIC SPACE}g 'll we're 12  34 <|endoftext|> “x” é  "
ROWS = [(doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(60)] + [
    (60, WHITESPACE_TEXT),
    *EDGE_CASE_ROWS,
]
ROWS += [(61, " a" * 126), (62, " a" * 127), (63, " a" * 128)]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_chunks(tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in ROWS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    chunks_df = tokenize_and_split(
        documents(spark, ROWS), get_tokenizer_path(name), 128
    )
    assert bag(chunks_df.collect()) == bag(compute_expected_chunks(name, 128))


def test_per_word_encoding_matches_full_text_encoding_for_any_separator():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = _Encoder(Path(get_tokenizer_path()).read_text("utf-8"), by_word=True)
    fragments = st.sampled_from(
        [*" \n\t.,!?:;'-é1東\xa0\x1c", "s", "ll", "The", " a", "...", "<|endoftext|>"]
    )

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(st.lists(fragments, max_size=30).map("".join), min_size=1, max_size=5)
    )
    def assert_encodings_match(texts):
        actual = [
            np.frombuffer(token_ids, "<u4").tolist()
            for token_ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_chunks_round_trip_through_packed_sequences(spark):
    packed_df = pack(
        tokenize_and_split(documents(spark, ROWS), get_tokenizer_path(), 128), 128
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    unpacked_chunks = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in rows
    ]
    assert bag(unpacked_chunks) == bag(
        compute_expected_chunks("byte_bpe_50k.json", 128)
    )
    assert max(map(len, sequences.values())) == 4 * 128
    assert len(sequences) <= sum(row.length for row in rows) // 128 + 2


def test_skewed_lengths_and_column_name_collisions(spark):
    rows = [(3, "old", 1)] * 3000 + [(length, "old", 2) for length in range(1, 11)]
    chunks_df = documents(spark, rows, "length int, offset string, number int")
    packed_df = pack(chunks_df, 10)
    sequences = defaultdict(list)
    assert packed_df.columns == [*chunks_df.columns, "sequence_id"]
    for row in packed_df.collect():
        sequences[row.sequence_id] += range(row.offset, row.offset + row.length)
    assert all(
        sorted(offsets) == list(range(len(offsets))) and len(offsets) <= 10
        for offsets in sequences.values()
    )
    assert sum(map(len, sequences.values())) == 9055


def test_empty_input_and_invalid_chunk_lengths(spark):
    assert (
        pack(tokenize_and_split(documents(spark, []), get_tokenizer_path())).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(documents(spark, [(0,), (5,), (11,), (None,)], "length int"), 10)


def assert_plan_matches_histogram(plan, histogram):
    planned_counts = Counter()
    for lengths, count in plan:
        assert count > 0 and 0 < sum(lengths) < len(histogram)
        for length in lengths:
            planned_counts[length] += count
    assert planned_counts == {
        length: count for length, count in enumerate(histogram) if count
    }


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=40)
)
def test_plan_matches_length_histogram(counts):
    assert_plan_matches_histogram(plan_packing(np.array([0, *counts])), [0, *counts])


@pytest.mark.parametrize("capacity", [2048, 5000])
def test_plan_has_negligible_padding(capacity):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(capacity / 3), 1, 200_000).astype(int)
        % capacity
        + 1
    )
    plan = plan_packing(histogram := np.bincount(lengths, minlength=capacity + 1))
    assert_plan_matches_histogram(plan, histogram)
    assert sum(count for _, count in plan) < 1.002 * lengths.sum() / capacity


def test_least_squares_finds_optimal_packing_that_best_fit_misses():
    histogram = np.bincount([51, 26, 23] * 600 + [44, 29, 27] * 300, minlength=101)
    assert fit_repeats(exact_patterns(100), histogram).sum() == pytest.approx(
        900, abs=2
    )
    assert sum(count for _, count in plan_packing(histogram)) == 900
