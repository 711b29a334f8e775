"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Text is lower-cased and each run of non-letters is collapsed to one space. N-grams of one to three characters are
hashed into a fixed number of features. Weights are trained with follow-the-regularised-leader (FTRL; McMahan et al.,
2013), whose elastic-net penalty keeps them sparse. Scores are calibrated by temperature scaling on held-out examples
(Guo et al., 2017).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from quayside.llm.arrays import list_array, is_run_start, softmax, struct_array
from quayside.llm.frames import doc_id, lot, sum_over_tasks, valid_text
from quayside.llm.texts import iter_chunks, code_points, map_texts, to_list
from quayside.operators.skew import broadcast_if_small

UNDETERMINED = "und"
FEATURE_BITS = 18
LONGEST_NGRAM = 3
# Hold out every nth example of each language for temperature calibration.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.05, 20, 241)
# The 32-bit multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)

# A text's distinct feature indices and their values.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: the learning rate and its smoothing term, L1 and L2 penalties, and number of epochs."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self,
        examples: Sequence[SparseVector],
        labels: np.ndarray,
        num_features: int,
        num_classes: int,
    ) -> np.ndarray:
        """Train on the examples and return a weight matrix of shape ``(num_features, num_classes)``."""
        z_sums, squared_grad_sums = np.zeros((2, num_features, num_classes), np.float32)

        def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
            return (z.clip(-self.l1, self.l1) - z) / (
                (self.beta + sqrt_n) / self.alpha + self.l2
            )

        for _ in range(self.epochs):
            for (indices, values), label in zip(examples, labels, strict=True):
                z, n = z_sums.take(indices, axis=0), squared_grad_sums.take(
                    indices, axis=0
                )
                weights = compute_weights(z, sqrt_n := np.sqrt(n))
                error = softmax(values[None] @ weights)[0] - (
                    np.arange(num_classes) == label
                )
                gradient = np.outer(values, error)
                squared_grad_sums[indices] = n = n + gradient**2
                z_sums[indices] = (
                    z + gradient - (np.sqrt(n) - sqrt_n) / self.alpha * weights
                )
        return compute_weights(z_sums, np.sqrt(squared_grad_sums))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss, or 1 if there are no examples.

    Labels are smoothed with one uniform pseudo-example; otherwise perfect accuracy would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    num_classes = logits.shape[1]
    targets = (len(labels) * np.eye(num_classes)[labels] + 1 / num_classes) / (
        len(labels) + 1
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda t: -(targets * np.log(softmax(logits / t) + 1e-300)).sum(),
        )
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``weights`` has a non-zero row per entry in ``features`` and a column per language."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def _build_ngram_counter() -> Callable[[str], SparseVector]:
    """Build a function that counts a text's hashed n-grams. A text without letters yields an empty vector."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    hash_lookup = (
        np.where(
            np.strings.isalpha(all_code_points.view("U1")), all_code_points, ord(" ")
        )
        * _MULTIPLIER
    )
    space_hash = hash_lookup[ord(" ")]

    def count_ngrams(text: str) -> SparseVector:
        char_hashes = hash_lookup.take(code_points(f" {text.lower()} "))
        char_hashes = char_hashes[
            (char_hashes != space_hash) | is_run_start(char_hashes)
        ]
        ngrams = [char_hashes if len(char_hashes) > 1 else char_hashes[:0]]
        for prefix_length in range(1, LONGEST_NGRAM):
            prefix_hashes = ngrams[-1][:-1]
            ngrams.append(
                ((prefix_hashes ^ prefix_hashes >> 15) + char_hashes[prefix_length:])
                * _MULTIPLIER
            )
        features = np.concatenate(ngrams) >> (32 - FEATURE_BITS)
        features.sort()
        run_starts = np.flatnonzero(is_run_start(features))
        return (
            features[run_starts].astype(np.int32),
            np.append(run_starts, len(features))[1:] - run_starts,
        )

    return count_ngrams


def _tf_idf(term_counts: SparseVector, idf: np.ndarray) -> SparseVector:
    """Return the L2-normalised TF-IDF vector, using log-scaled term frequencies."""
    features, counts = term_counts
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def update_counters(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        count_ngrams = _build_ngram_counter()
        counters[-1] += len(batch)
        for chunk in iter_chunks([batch]):
            np.add.at(
                counters,
                np.concatenate(
                    [count_ngrams(text)[0] for text in to_list(chunk["text"])]
                ),
                1,
            )

    counters = sum_over_tasks(texts, update_counters, (1 << FEATURE_BITS) + 1)
    return (1 + np.log((1 + counters[-1]) / (1 + counters[:-1]))).astype(np.float32)


def _stratified_sample(
    labelled: DataFrame, idf: np.ndarray, max_examples: int
) -> pa.Table:
    """Return vectors and labels for up to ``max_examples`` distinct texts, shuffled and roughly balanced by ``lang``."""
    sample_keys = labelled.select("lang", lot("lang", "text").alias("lot")).distinct()
    lang_stats = sample_keys.groupBy("lang").agg(
        count("*").alias("texts"), F.min("lot").alias("least")
    )
    lang_stats = broadcast_if_small(lang_stats)
    # Approximate each text's rank within its language. Ranks start at exactly 0, so every language is sampled.
    approx_rank = (lot("lang", "text") - col("least")) * col("texts")
    sampled = labelled.join(lang_stats, "lang").select(
        "lang", "text", approx_rank.alias("turn")
    )
    sampled = sampled.where(
        col("turn") < max_examples / max(lang_stats.count(), 1)
    ).distinct()

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_ngrams = None
        for chunk in iter_chunks(batches):
            count_ngrams = count_ngrams or _build_ngram_counter()
            features, values = zip(
                *(_tf_idf(count_ngrams(text), idf) for text in to_list(chunk["text"])),
                strict=True,
            )
            lengths = np.array([*map(len, features)])
            vectors = [
                list_array(np.concatenate(arrays), lengths)
                for arrays in (features, values)
            ]
            yield pa.record_batch(
                [chunk["lang"], chunk["turn"], *vectors],
                ["lang", "turn", "features", "values"],
            )

    vectors = sampled.mapInArrow(
        vectorize, "lang string, turn double, features array<int>, values array<float>"
    )
    return vectors.orderBy("turn", "lang").limit(max_examples).toArrow()


def fit_language_model(
    docs: DataFrame, max_examples: int = 6_000, optimizer: FtrlParams = FtrlParams()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. Document frequencies are computed over all rows.

    The weights and temperature are fitted on up to ``max_examples`` full texts, sampled by hash and balanced across
    languages. The sample is deduplicated and excludes rows with a null language or no letters. If no examples remain,
    the model has no languages.
    """
    idf = _inverse_document_frequencies(docs.select(valid_text()))
    labelled = docs.select(col("lang").cast("string"), valid_text()).where(
        isnotnull("lang")
    )
    sample = _stratified_sample(
        labelled.where(col("text").rlike(r"\p{L}")), idf, max_examples
    )
    if not sample.num_rows:
        return LanguageModel(
            [], idf, np.empty(0, np.int32), np.empty((0, 0), np.float32), 1.0
        )

    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    features, values = (
        sample[name].combine_chunks() for name in ("features", "values")
    )
    seen = np.bincount(features.flatten(), minlength=len(idf)) > 0
    reindexed = (np.cumsum(seen, dtype=np.int32) - 1)[features.flatten()]
    offsets = features.offsets.to_numpy()[1:-1]
    examples = list(
        zip(
            np.split(reindexed, offsets),
            np.split(values.flatten().to_numpy(), offsets),
            strict=True,
        )
    )
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True

    training, calibration = (
        [examples[row] for row in np.flatnonzero(mask)]
        for mask in (~is_holdout, is_holdout)
    )
    weights = optimizer.fit(training, labels[~is_holdout], seen.sum(), len(languages))
    temperature = fit_temperature(
        np.array([values @ weights[indices] for indices, values in calibration]),
        labels[is_holdout],
    )
    is_nonzero = weights.any(axis=1)
    return LanguageModel(
        languages.tolist(),
        idf,
        np.flatnonzero(seen)[is_nonzero],
        weights[is_nonzero],
        temperature,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each full text, returning ``doc_id``, ``lang_pred`` and its probability as ``score``.

    Ties are broken by the model's language order. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Rows are processed independently, so null ids and duplicate rows are
    allowed. Empty input produces an empty result.
    """

    def build_predictor() -> Callable[[pa.Array], pa.Array]:
        count_ngrams = _build_ngram_counter()
        lang_codes = pa.array([*model.languages, UNDETERMINED])
        row_lookup = np.full(len(model.idf), len(model.features))
        row_lookup[model.features] = np.arange(len(model.features))
        weights = np.pad(model.weights / model.temperature, ((0, 1), (0, 0)))

        def predict(texts: pa.Array) -> pa.Array:
            vectors = [
                _tf_idf(count_ngrams(text), model.idf) for text in to_list(texts)
            ]
            labels = np.full(len(texts), len(model.languages))
            scores = np.zeros(len(texts))
            if model.languages:
                logits = np.array(
                    [
                        values @ weights.take(row_lookup.take(indices), axis=0)
                        for indices, values in vectors
                    ],
                    float,
                )
                has_letters = np.array([len(indices) > 0 for indices, _ in vectors])
                labels[has_letters] = logits.argmax(axis=1)[has_letters]
                scores[has_letters] = softmax(logits).max(axis=1)[has_letters]
            return struct_array(lang_pred=lang_codes.take(labels), score=scores)

        return predict

    prediction = map_texts(
        build_predictor, "struct<lang_pred: string, score: double>", valid_text()
    )
    return docs.select(doc_id(), prediction.alias("guess")).select("doc_id", "guess.*")
