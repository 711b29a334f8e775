"""Language-model scoring with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

Each text is tokenized into words (split on ASCII whitespace, A-Z lowercased) followed by an end token. The root of the
tree is the add-one smoothed unigram distribution of the training tokens. A longer context becomes a state only if its
next-token distribution diverges from that of its suffix, and each token is predicted by the longest state that is a
suffix of its history. A state assigns discounted relative frequencies to its frequent next tokens. For all other
tokens it backs off, distributing the remaining probability mass in proportion to the next shorter state.

In log space this is a sum: one weight for each state that is a suffix of the history, and one for each such state
with an explicit entry for the token. The tree is therefore stored as a table of n-gram weights, which grows with the
corpus, and a text's score is the sum over its n-grams. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    ln,
    log10,
    log2,
    monotonically_increasing_id,
    nvl2,
    octet_length,
    when,
    zeroifnull,
)

from quayside.llm.arrays import (
    extend_hash,
    find,
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_uint64,
)
from quayside.llm.counting import BloomFilter, count_tuples
from quayside.llm.frames import doc_id, raw_text
from quayside.llm.texts import Words, iter_chunks
from quayside.workspace import materialize

# Broadcast at most this many of the most frequent n-grams (48 MiB); the rest are looked up with a join.
SHARED_NGRAMS = 1 << 21
# When counting n-grams, shuffle at most this many of the most frequent words as small integer IDs instead of hashes.
NUMBERED_WORDS = 1 << 19
# Sentinel used as the context before a text's first word and as its end token. A space can never be a word.
_BOUNDARY = np.uint64(xxhash.xxh3_64_intdigest(b" "))
# Conservative estimate for sizing the word count buckets; natural text has far fewer distinct words.
_BYTES_PER_DISTINCT_WORD = 16


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. ``weights`` has each n-gram's ``key``, ``count`` and ``weight``, and unigram ``base`` weights."""

    weights: DataFrame
    train_tokens: int
    vocabulary: int
    max_depth: int


@dataclass(frozen=True)
class _Tokens:
    """Texts concatenated into one token sequence, with a boundary token before and after each text."""

    hashes: np.ndarray  # one hash per distinct token
    codes: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> _Tokens:
        words = Words.of(pc.ascii_lower(texts))
        boundaries = np.repeat(lengths_to_offsets(words.lengths), 2)[1:-1]
        codes = np.insert(words.codes, boundaries, len(words.spellings))
        return _Tokens(
            np.append(words.spelling_hashes(), _BOUNDARY), codes, words.lengths + 2
        )

    def predicted(self) -> np.ndarray:
        """Return a mask of the positions to predict, which excludes only each text's start boundary."""
        mask = np.ones(len(self.codes), bool)
        mask[lengths_to_offsets(self.lengths)[:-1]] = False
        return mask

    def ngrams(
        self, filters: Sequence[BloomFilter]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and keys of n-grams (n = 2, 3, ...) whose prefix and suffix pass their filter."""
        tokens = self.hashes[self.codes]
        is_predicted = self.predicted()
        ends, keys = np.arange(len(tokens)), tokens
        for order, bloom_filter in enumerate(filters, 1):
            matches = np.flatnonzero(
                bloom_filter.may_hold(self.hashes)[self.codes]
                if order == 1
                else bloom_filter.may_hold(keys)
            )
            ends = ends[matches]
            extendable = np.flatnonzero((np.diff(ends) == 1) & is_predicted[ends[1:]])
            ends = ends[extendable] + 1
            keys = extend_hash(keys[matches[extendable]], tokens[ends])
            yield ends, keys


def _count_tokens(texts: DataFrame) -> DataFrame:
    def extract_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            tokens = _Tokens.of(chunk["text"])
            yield tokens.hashes[tokens.codes[tokens.predicted()]][None]

    def build_batch(tuples: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"key": tuples[0].view(np.int64), "count": counts})

    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return count_tuples(
        texts,
        extract_tokens,
        build_batch,
        "key bigint, count bigint",
        n_bytes // _BYTES_PER_DISTINCT_WORD,
    )


def _count_ngrams(
    texts: DataFrame,
    filters: Sequence[BloomFilter],
    top_hashes: np.ndarray,
    min_count: int,
    expected_count: int,
) -> DataFrame:
    """Count the frequent n-grams one order above the last filter, including their context and suffix keys."""
    order = len(filters) + 1

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        word_index = pd.Index(top_hashes)
        for chunk in iter_chunks(batches):
            tokens = _Tokens.of(chunk["text"])
            word_ids = word_index.get_indexer(tokens.hashes)
            symbols = np.where(word_ids >= 0, word_ids.astype(np.uint64), tokens.hashes)
            *_, (ends, _) = tokens.ngrams(filters)
            yield symbols[tokens.codes[ends + np.arange(1 - order, 1)[:, None]]]

    def build_batch(tuples: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        is_frequent = counts >= min_count
        words = np.ascontiguousarray(tuples[:, is_frequent])
        is_word_id = words < len(top_hashes)
        words[is_word_id] = top_hashes[words[is_word_id]]
        parts = {"key": words, "context": words[:-1], "suffix": words[1:]}
        keys = {
            name: reduce(extend_hash, part).view(np.int64)
            for name, part in parts.items()
        }
        return pa.record_batch({**keys, "count": counts[is_frequent]})

    return count_tuples(
        texts,
        extract_ngrams,
        build_batch,
        "key bigint, context bigint, suffix bigint, count bigint",
        expected_count,
    )


def _top_count_predicate(ngrams: DataFrame, limit: int) -> Column:
    """Build a predicate selecting at most ``limit`` top rows by ``count``, using a histogram of about 500 buckets."""
    bucket = floor(8 * log2("count"))
    for bucket_id, n_rows in sorted(
        ngrams.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= n_rows
        if limit < 0:
            return bucket > bucket_id
    return lit(True)


def _grow_level(
    ngrams: DataFrame, lower_order: DataFrame, min_divergence: float, discount: float
) -> DataFrame:
    """Add the relative frequency (``share``) and smoothed ``probability`` of each n-gram's last token.

    N-grams whose context passes the divergence test also get its ``backoff`` and their own ``weight``. The test uses
    the Kullback-Leibler divergence from the suffix, multiplied by the context's count. All tokens without an explicit
    entry are pooled into one outcome.
    """
    suffixes = lower_order.selectExpr(
        "key AS suffix", "share AS suffix_share", "probability AS suffix_probability"
    )
    totals = lower_order.selectExpr("key AS context", "count AS total")
    ngrams = materialize(ngrams.join(suffixes, "suffix").drop("suffix"), "ngrams")
    count, total = col("count"), col("total")

    def remaining_mass(column: str) -> Column:
        return greatest(1 - F.sum(column), lit(1e-15))

    contexts = ngrams.groupBy("context").agg(
        F.count("*").alias("listed"),
        F.sum(count).alias("seen"),
        F.sum(count * ln(count / col("suffix_share"))).alias("log_ratio"),
        remaining_mass("suffix_share").alias("other_share"),
        remaining_mass("suffix_probability").alias("other_probability"),
    )
    other_count = total - col("seen")
    divergence = (
        col("log_ratio")
        + zeroifnull(other_count * ln(other_count / col("other_share")))
        - total * ln(total)
    )
    backoff = (
        (other_count + discount * col("listed")) / total / col("other_probability")
    )
    is_state = divergence >= min_divergence * col("listed")
    contexts = contexts.join(totals, "context").select(
        "context", total, when(is_state, backoff).alias("backoff")
    )

    discounted_prob = (count - discount) / total
    suffix_prob = col("suffix_probability")
    return ngrams.join(materialize(contexts, "contexts"), "context").select(
        "key",
        "count",
        "context",
        "backoff",
        (count / total).alias("share"),
        nvl2("backoff", discounted_prob, suffix_prob).alias("probability"),
        zeroifnull(log10(discounted_prob / suffix_prob / col("backoff"))).alias(
            "weight"
        ),
    )


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 10,
    min_divergence: float = 3.0,
    discount: float = 0.75,
) -> SuffixTree:
    """Fit a tree with contexts of up to ``max_depth`` tokens on all of ``docs``, scanning the texts once per depth.

    A context has an explicit entry for each token that follows it at least ``min_count`` times. It becomes a state if
    it improves the training log-likelihood by at least ``min_divergence`` nats per entry. Null text is treated as
    empty, and duplicate rows are all counted. Empty input gives a tree with an empty vocabulary.
    """
    if max_depth < 0 or min_count < 1 or not 0 < discount < 1:
        raise ValueError(
            "max_depth must not be negative, min_count must be positive and discount between 0 and 1"
        )
    texts = docs.select(raw_text())
    tokens = materialize(_count_tokens(texts), "tokens")
    train_tokens, vocab_size = tokens.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    top_tokens = tokens.where(_top_count_predicate(tokens, NUMBERED_WORDS)).toArrow()
    top_hashes = to_uint64(top_tokens.sort_by([("count", "descending")])["key"])

    count = col("count")
    level = tokens.withColumns(
        {
            "share": count / train_tokens,
            "probability": (count + 1) / (train_tokens + vocab_size + 1),
        }
    )
    terms = tokens.select(
        "key", count, log10(count + 1).alias("weight"), log10(count + 1).alias("base")
    )
    filters = []
    for _ in range(max_depth):
        frequent = level.where(count >= min_count)
        n_occurrences = frequent.agg(F.sum(count)).first()[0]
        if not n_occurrences:
            break
        filters.append(BloomFilter.of(frequent))
        ngrams = _count_ngrams(
            texts, tuple(filters), top_hashes, min_count, n_occurrences
        )
        level = materialize(
            _grow_level(ngrams, level, min_divergence, discount), "level"
        )
        states = (
            level.where(isnotnull("backoff")).select("context", "backoff").distinct()
        )
        terms = terms.union(level.select("key", count, "weight", lit(0.0)))
        terms = terms.union(
            states.select("context", lit(0), log10("backoff"), lit(0.0))
        )
    weights = terms.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("count", "weight", "base"))
    )
    return SuffixTree(
        materialize(weights, "weights"), train_tokens, vocab_size, len(filters)
    )


def _sum_shared_weights(
    docs: DataFrame, tree: SuffixTree, is_broadcast: Column
) -> DataFrame:
    """Sum each text's broadcast n-gram weights, and collect the remaining keys that may be in the tree as ``others``."""
    table = (
        tree.weights.where(is_broadcast)
        .select("key", "weight", "base")
        .toArrow()
        .sort_by("key")
    )
    # Keys missing from the broadcast table get index -1, which selects the appended zero.
    values = (np.append(table[name].to_numpy(), 0.0) for name in ("weight", "base"))
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (table["key"].to_numpy(), *values)
    )
    bloom_filter = BloomFilter.of(tree.weights)
    depth = tree.max_depth

    def sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights, base_weights = broadcast_weights.value
        for chunk in iter_chunks(batches):
            tokens, n_rows = _Tokens.of(chunk["text"]), len(chunk)
            position_to_text = lengths_to_segment_ids(tokens.lengths)
            is_predicted = tokens.predicted()
            codes, text_indices = (
                tokens.codes[is_predicted],
                position_to_text[is_predicted],
            )
            key_indices = find(keys, tokens.hashes.view(np.int64))
            n_known = np.bincount(
                text_indices, (key_indices >= 0)[codes], n_rows
            ).astype(np.int64)
            base, weight = (
                np.bincount(text_indices, table[key_indices][codes], n_rows)
                for table in (base_weights, weights)
            )
            needs_join = ((key_indices < 0) & bloom_filter.may_hold(tokens.hashes))[
                codes
            ]
            unmatched = [(text_indices[needs_join], tokens.hashes[codes[needs_join]])]
            for ends, ngrams in tokens.ngrams([bloom_filter] * depth):
                candidates = np.flatnonzero(bloom_filter.may_hold(ngrams))
                text_indices, ngrams = (
                    position_to_text[ends[candidates]],
                    ngrams[candidates],
                )
                key_indices = find(keys, ngrams.view(np.int64))
                weight += np.bincount(text_indices, weights[key_indices], n_rows)
                unmatched.append(
                    (text_indices[key_indices < 0], ngrams[key_indices < 0])
                )
            text_indices, ngrams = map(np.concatenate, zip(*unmatched, strict=True))
            join_keys = list_array(
                ngrams[np.argsort(text_indices)].view(np.int64),
                np.bincount(text_indices, minlength=n_rows),
            )
            sums = {
                "n_tokens": tokens.lengths - 1,
                "n_known": n_known,
                "base": base,
                "weight": weight,
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **sums, "others": join_keys}
            )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base double, weight double, others array<bigint>"
    return docs.select(doc_id(), raw_text()).mapInArrow(sum_weights, schema)


def score_with_suffix_tree(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Compute each text's log10 probability under the full tree (``score``) and its unigram root (``base_score``).

    Returns one row per input row, including duplicates and rows with a null ID. Each also has ``doc_id``,
    ``n_tokens``, ``n_known`` (the number of tokens seen in training) and ``train_tokens``. Null or blank text is
    scored as a single end token. Texts are never truncated or shuffled; only the keys of rarer n-grams are shuffled.
    """
    is_broadcast = _top_count_predicate(tree.weights, SHARED_NGRAMS)
    sums = _sum_shared_weights(docs, tree, is_broadcast)
    sums = materialize(sums.withColumn("row", monotonically_increasing_id()), "sums")
    rare_sums = (
        sums.select("row", explode("others").alias("key"))
        .join(tree.weights.where(~is_broadcast), "key")
        .groupBy("row")
        .agg(
            count_if(col("base") > 0).alias("rare_known"),
            F.sum("base").alias("rare_base"),
            F.sum("weight").alias("rare_weight"),
        )
    )
    oov_baseline = col("n_tokens") * -math.log10(
        tree.train_tokens + tree.vocabulary + 1
    )
    return sums.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        (oov_baseline + col("base") + zeroifnull("rare_base")).alias("base_score"),
        (oov_baseline + col("weight") + zeroifnull("rare_weight")).alias("score"),
    )
