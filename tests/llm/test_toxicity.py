"""Test toxicity scoring on held-out and obfuscated text. The insults and obfuscations are synthetic test data."""

import math
import random
from itertools import groupby, product

import pytest

from quayside.llm.deobfuscation import (
    ORDER,
    Decoder,
    candidate_decodings,
    deobfuscate_text,
)
from quayside.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import bag
from tests.llm.corpus import EDGE_CASE_ROWS, LONG_TEXT, documents, generate_text

INSULTS = ("dimwit", "buffoon", "slob")
OBFUSCATIONS = {
    "d1mw1t": "dimwit",
    "DIIIIMWIT!!!": "dimwit",
    "d i m w i t": "dimwit",
    "d.i.m.w.i.t": "dimwit",
    "8uff00n": "buffoon",
    "bufffooooon": "buffoon",
    "$l0b": "slob",
    "5 l 0 b,": "slob",
    "sl\N{CYRILLIC SMALL LETTER O}b": "slob",
    "sl\N{ZERO WIDTH SPACE}ob": "slob",
}


def labels(spark, rows):
    return documents(spark, rows, "doc_id bigint, toxic int")


def generate_document(doc_id):
    insults = (
        random.Random(doc_id).sample(INSULTS, 1 + doc_id % 3 // 2)
        if doc_id % 4 == 0
        else []
    )
    return " ".join(
        [generate_text(doc_id, 20), *insults, generate_text(-doc_id - 1, 20)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, generate_document(doc_id)) for doc_id in range(300)]
    duplicates = [
        (doc_id, f"{generate_document(0)} quokka") for doc_id in range(1000, 1030)
    ]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    label_rows += [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
        (9002, 0),
        (9007, 0),
        (9007, 0),
        (123456, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + duplicates + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


def test_classifies_held_out_documents(spark, model):
    scores_df = score_toxicity(
        documents(
            spark, [(doc_id, generate_document(doc_id)) for doc_id in range(400, 500)]
        ),
        model,
    )
    assert all(
        (score >= 0.5) == (doc_id % 4 == 0) for doc_id, score in scores_df.collect()
    )


def test_neutral_words_in_duplicated_toxic_document_are_not_cues(model):
    assert set(INSULTS) <= model.cues.keys()
    assert "quokka" not in model.cues


def test_obfuscated_insults_are_decoded_and_detected(spark, model):
    docs_df = documents(
        spark,
        [
            (doc_id, f"Herde {obfuscated} lumor.")
            for doc_id, obfuscated in enumerate(OBFUSCATIONS)
        ],
    )
    decoded = dict(
        docs_df.select("doc_id", deobfuscate_text(model.characters)).collect()
    )
    assert decoded == {
        doc_id: f"herde {word} lumor"
        for doc_id, word in enumerate(OBFUSCATIONS.values())
    }
    assert drop_toxic(docs_df, model).collect() == []


@pytest.mark.parametrize("token", ["5l0b", "d1m!", "a n k a", "c0rr", "*r-"])
def test_viterbi_finds_minimum_cost_decoding(model, token):
    costs = {}
    for path in product(
        *(
            candidate_decodings(character, len(list(run)))
            for character, run in groupby(token)
        )
    ):
        words = "".join(decoding for decoding, _ in path).split()
        cost = sum(cost for _, cost in path)
        for padded in (f" {word} " for word in words):
            transitions = (
                (padded[max(pos - ORDER + 1, 0) : pos], padded[pos])
                for pos in range(1, len(padded))
            )
            cost -= sum(
                math.log(model.characters.probability(*transition))
                for transition in transitions
            )
        costs[" ".join(words)] = min(cost, costs.get(" ".join(words), math.inf))
    assert Decoder(model.characters).decode(token) == min(costs, key=costs.get)


def test_keeps_edge_case_rows_and_scores_long_text_without_truncation(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} dimwit"), (2, "x1" * 5_000 + " slob")],
    )
    assert bag(drop_toxic(docs_df, model).collect()) == bag(
        documents(spark, EDGE_CASE_ROWS).collect()
    )
    scores = score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert [score for _, score in scores] == pytest.approx(
        [model.leak] * len(EDGE_CASE_ROWS)
    )


def test_model_without_training_data_flags_nothing(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert drop_toxic(documents(spark, [(1, "d1mw1t")]), model).count() == 1
