"""Toxicity scoring that is robust to obfuscated spellings.

Texts are first normalised by :mod:`quayside.llm.deobfuscation`. The score is a noisy-OR over the *cues* in the
normalised text: words and word prefixes learned from labels, each with an independent probability of making a text
toxic. As a result, an insult has the same weight regardless of text length, and benign words don't raise the score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    ln,
    xxhash64,
    zeroifnull,
)

from quayside.llm.arrays import (
    distinct,
    list_array,
    lengths_to_segment_ids,
    window_hashes,
)
from quayside.llm.deobfuscation import CharacterModel, Decoder, fit_character_model
from quayside.llm.frames import bounded_sample, doc_id, valid_text
from quayside.llm.texts import Words, map_texts
from quayside.workspace import materialize

# Word prefixes of these lengths are also features (marked with a trailing hyphen), so that inflected forms match.
STEM_LETTERS = (4, 5)
_FAMILY_SHINGLE_WORDS = 5
_EM_STEPS = 100
# Prior on a cue's probability, expressed as toxic and clean pseudo-counts.
_PRIOR_TOXIC, _PRIOR_CLEAN = 0.25, 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model. ``cues`` maps each cue to its toxicity probability; ``leak`` is the probability with no cues."""

    characters: CharacterModel
    cues: dict[str, float]
    leak: float


def _extract_features(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the feature vocabulary and a (feature type, spelling) matrix of indices into it, with -1 for none."""
    word_lengths = pc.utf8_length(words.spellings)
    feature_arrays = [words.spellings]
    for stem_length in STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.spellings, 0, stem_length), "", "-"
        )
        feature_arrays.append(
            pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)
        )
    encoded = pa.concat_arrays(feature_arrays).dictionary_encode()
    return encoded.dictionary, encoded.indices.fill_null(-1).to_numpy().reshape(
        len(feature_arrays), len(words.spellings)
    )


def _text_feature_pairs(
    words: Words, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature id) pairs as two arrays, ignoring ids of -1."""
    positions = np.flatnonzero((feature_ids >= 0).any(axis=0)[words.codes])
    matched_ids = feature_ids[:, words.codes[positions]]
    return np.divmod(
        distinct(((words.owners()[positions] << 32) + matched_ids)[matched_ids >= 0]),
        1 << 32,
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash (MinHash), shared by its duplicates and most near-duplicates."""
    words = Words.of(texts)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    hashes = words.spelling_hashes()[words.codes]
    text_ids = words.owners()
    shingles = window_hashes(hashes, _FAMILY_SHINGLE_WORDS).view(np.int64)
    valid_starts = np.flatnonzero(
        text_ids[: len(shingles)] == text_ids[_FAMILY_SHINGLE_WORDS - 1 :]
    )
    np.minimum.at(min_hashes, text_ids[valid_starts], shingles[valid_starts])
    return pa.array(min_hashes, mask=words.lengths < _FAMILY_SHINGLE_WORDS)


def _build_examples(
    docs: DataFrame, labels: DataFrame, char_model: CharacterModel, max_examples: int
) -> DataFrame:
    """Build training examples with the ``features`` and ``toxic`` label of each sampled text.

    Texts are deduplicated; otherwise rare words in a heavily duplicated toxic text would be mistaken for cues.
    """

    def make_featurizer() -> Callable[[pa.Array], pa.Array]:
        decoder = Decoder(char_model)

        def featurize(texts: pa.Array) -> pa.Array:
            vocabulary, feature_ids = _extract_features(words := decoder.restore(texts))
            text_ids, matched_ids = _text_feature_pairs(words, feature_ids)
            return list_array(
                vocabulary.take(matched_ids),
                np.bincount(text_ids, minlength=len(texts)),
            )

        return featurize

    doc_labels = labels.select(doc_id(), col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = materialize(
        doc_labels.join(docs.select(doc_id()).distinct(), "doc_id", "left_semi"),
        "labels",
    )
    sample = broadcast(bounded_sample(doc_labels, max_examples, "doc_id"))
    dedup_key = coalesce(
        map_texts(lambda: _min_hashes, "bigint", col("text")), xxhash64("text")
    )
    labelled = (
        docs.select(doc_id(), valid_text())
        .join(sample, "doc_id")
        .withColumn("family", dedup_key)
    )
    row_number = F.row_number().over(
        Window.partitionBy("family", "toxic").orderBy("doc_id", "text")
    )
    deduplicated = labelled.withColumn("place", row_number).where("place = 1")
    return deduplicated.select(
        "toxic",
        map_texts(make_featurizer, "array<string>", col("text")).alias("features"),
    )


def _select_cues(
    examples: DataFrame, base_rate: float, min_evidence: float, max_cues: int
) -> pa.Table:
    """Select features whose toxic rate is well above ``base_rate``, with their document frequency in ``texts``."""
    counts = examples.select("toxic", explode("features").alias("cue")).groupBy("cue")
    counts = counts.agg(count("*").alias("texts"), count_if("toxic").alias("toxic"))
    n_toxic = col("toxic")
    n_clean = col("texts") - col("toxic")
    rate = col("toxic") / col("texts")
    evidence = n_toxic * ln(rate / base_rate) + zeroifnull(
        n_clean * ln((1 - rate) / (1 - base_rate))
    )
    candidates = counts.where((rate > (1 + base_rate) / 2) & (evidence >= min_evidence))
    return (
        candidates.orderBy(evidence.desc(), "cue")
        .limit(max_cues)
        .select("cue", "texts")
        .toArrow()
    )


def fit_noisy_or(
    toxic_cue_ids: list[list[int]], cue_doc_counts: np.ndarray, texts: int
) -> tuple[np.ndarray, float]:
    """Estimate the cue and leak probabilities by expectation maximisation over the toxic texts' cue lists.

    A rare cue that only co-occurs with stronger ones shrinks to the prior, which is too low to flag a text alone.
    """
    leak_id = len(cue_doc_counts)
    cause_ids = np.array(
        [cause_id for cue_ids in toxic_cue_ids for cause_id in (*cue_ids, leak_id)],
        np.int64,
    )
    text_ids = lengths_to_segment_ids(
        np.array([len(cue_ids) + 1 for cue_ids in toxic_cue_ids], np.int64)
    )
    probs = np.full(leak_id + 1, 0.5)
    exposures = np.append(cue_doc_counts, texts) + _PRIOR_TOXIC + _PRIOR_CLEAN
    for _ in range(_EM_STEPS):
        text_probs = -np.expm1(np.bincount(text_ids, np.log1p(-probs)[cause_ids]))
        probs = (
            probs * np.bincount(cause_ids, 1 / text_probs[text_ids], leak_id + 1)
            + _PRIOR_TOXIC
        ) / exposures
    return probs[:-1], float(probs[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    min_evidence: float = 8.0,
    max_cues: int = 5_000,
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the cues on those present in ``labels`` (``doc_id``, ``toxic``).

    Cues are fitted on at most ``max_examples`` labelled ids, sampled by hash. A cue needs a log-likelihood ratio of
    at least ``min_evidence`` nats, and the top ``max_cues`` are kept. Label rows with a null are ignored, and an id
    with conflicting labels is treated as toxic. Without toxic examples there are no cues and every score is low.
    """
    char_model = fit_character_model(docs)
    examples = materialize(
        _build_examples(docs, labels, char_model, max_examples), "examples"
    )
    n_texts, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
    cues = _select_cues(examples, (n_toxic + 1) / (n_texts + 2), min_evidence, max_cues)
    cue_names = cues["cue"].combine_chunks()

    def encode_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cue_ids = pc.index_in(batch["features"].flatten(), cue_names)
            text_ids = (
                batch["features"]
                .value_parent_indices()
                .filter(cue_ids.is_valid())
                .to_numpy()
            )
            yield pa.record_batch(
                {
                    "cues": list_array(
                        cue_ids.drop_null(), np.bincount(text_ids, None, len(batch))
                    )
                }
            )

    toxic_cue_ids = (
        examples.where("toxic")
        .mapInArrow(encode_cues, "cues array<int>")
        .toArrow()["cues"]
        .to_pylist()
    )
    probs, leak = fit_noisy_or(
        sorted(map(sorted, toxic_cue_ids)), cues["texts"].to_numpy(), n_texts
    )
    return ToxicityModel(
        char_model, dict(zip(cue_names.to_pylist(), probs.tolist(), strict=True)), leak
    )


def toxicity(model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that the ``text`` column is toxic."""

    def make_scorer() -> Callable[[pa.Array], pa.Array]:
        decoder = Decoder(model.characters)
        cue_names = pa.array(list(model.cues), pa.string())
        log_p_clean = np.log1p(-np.array(list(model.cues.values())))

        def score(texts: pa.Array) -> pa.Array:
            vocabulary, feature_ids = _extract_features(words := decoder.restore(texts))
            cue_ids = np.append(
                pc.index_in(vocabulary, cue_names).fill_null(-1).to_numpy(), -1
            )
            text_ids, matched_ids = _text_feature_pairs(words, cue_ids[feature_ids])
            return pa.array(
                1
                - np.exp(
                    math.log1p(-model.leak)
                    + np.bincount(text_ids, log_p_clean[matched_ids], len(texts))
                )
            )

        return score

    return map_texts(make_scorer, "double", valid_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the toxicity ``score`` of its full text.

    Texts that are null, empty or have no cues get the model's leak probability. Rows are scored independently, so
    null ids and duplicate rows are allowed. Empty input produces empty output.
    """
    return docs.select(doc_id(), toxicity(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, preserving all columns."""
    return docs.where(toxicity(model) < threshold)
