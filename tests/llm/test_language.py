"""Test language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest

from quayside.llm.arrays import softmax
from quayside.llm.language import (
    FtrlParams,
    fit_language_model,
    fit_temperature,
    identify_languages,
)
from tests.helpers import bag
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": (*SYLLABLES[:12], "sch", "ung", "ß", "pf", "keit"),
    "cc": ("да", "нет", "ко", "ш", "ви"),
    "dd": ("東", "京", "の", "は", "語"),
}


def create_labelled_df(spark, rows):
    return documents(spark, rows, "doc_id bigint, text string, lang string")


def texts(seed, docs_per_language, word_count_fn):
    labels = [
        lang for lang, count in zip(LANGUAGES, docs_per_language) for _ in range(count)
    ]
    return [
        (i, generate_text(f"{seed} {i}", word_count_fn(i), LANGUAGES[lang]), lang)
        for i, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = texts("training", (3000, 700, 40, 2), lambda i: 1 + i % 20)
    rows += [(*row, "aa") for row in EDGE_CASE_ROWS] + [
        (1, "no language", None),
        (2, "123", "no letters"),
    ]
    return fit_language_model(create_labelled_df(spark, rows), max_examples=2000)


def evaluate_predictions(spark, model, rows):
    predictions = sorted(
        identify_languages(create_labelled_df(spark, rows), model).collect()
    )
    return np.array(
        [pred.lang_pred == row[2] for pred, row in zip(predictions, rows)]
    ), np.array([pred.score for pred in predictions])


def test_identifies_held_out_texts_despite_class_imbalance(spark, model):
    is_correct, _ = evaluate_predictions(
        spark, model, texts("held out", (50,) * 4, lambda _: 30)
    )
    assert model.languages == list(LANGUAGES)
    assert is_correct.mean() >= 0.99


def test_scores_are_calibrated_on_ambiguous_texts(spark, model):
    is_correct, scores = evaluate_predictions(
        spark, model, texts("short", (1000, 1000), lambda i: 1 + i % 20)
    )
    assert 0.85 < is_correct.mean() < 1
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.04)
    assert scores[~is_correct].mean() < scores[is_correct].mean() - 0.1


def test_edge_case_rows(spark, model):
    predictions = identify_languages(documents(spark, EDGE_CASE_ROWS), model).collect()
    has_letters = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert bag((row.doc_id, row.lang_pred != "und") for row in predictions) == bag(
        has_letters
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )


def test_empty_and_single_example_training_sets(spark):
    docs_df = documents(spark, [(1, "text")])
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert identify_languages(docs_df, empty_model).collect() == [(1, "und", 0.0)]
    assert identify_languages(
        docs_df, fit_language_model(create_labelled_df(spark, [(1, "x", "aa")]))
    ).collect() == [(1, "aa", 1.0)]


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=400)
    examples = [
        (np.array([label, 2 + rng.integers(200)]), np.ones(2, np.float32))
        for label in labels
    ]
    assert FtrlParams(l1=0).fit(examples, labels, 202, 2).any(axis=1).sum() > 100
    assert np.flatnonzero(
        FtrlParams(l1=1).fit(examples, labels, 202, 2).any(axis=1)
    ).tolist() == [0, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
