"""Restore words obfuscated with look-alike symbols, spacing or repeated letters.

Each observed token is modeled as the output of a noisy channel. Its characters define a lattice of candidate letters,
each with a cost, and the Viterbi algorithm finds the decoding that minimizes channel cost plus negative log-likelihood
under a character language model of the corpus. Letters that are spelled out one by one are decoded together.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from quayside.llm.arrays import GOLDEN_RATIO_64, list_array, lengths_to_offsets
from quayside.llm.frames import sum_over_tasks, valid_text
from quayside.llm.texts import Words, iter_chunks, code_points, map_texts, to_list

# Each character is predicted from the previous ORDER - 1 in its word. N-gram counts use 2 ** TABLE_BITS hash buckets.
ORDER = 4
TABLE_BITS = 21

# Maps digits, symbols and Cyrillic homoglyphs to the letters they commonly replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "¢": "c",
    "€": "e",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
}
# Characters inserted between the letters of an obfuscated word.
SEPARATORS = " *-._~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

# Cost of each channel operation, in nats. A doubled letter is far more often normal spelling than obfuscation.
_SUBSTITUTION_COST = _STRETCH = _SPACING = _PUNCTUATION = 2.0
_DOUBLING_COST = _NUMBER = 6.0
_UNKNOWN_SYMBOL_COST = 9.0
# Minimum number of consecutive single-character tokens to consider as one spelled-out word.
_MIN_SPELLED_OUT = 3
# Minimum interpolation weight of the next shorter context, no matter how frequent the longer context is.
_MIN_BACKOFF = 0.05
_CACHE_SIZE = 1 << 17
# An alphabetic token has only one decoding unless it has a repeated letter or adjacent Latin and Cyrillic letters.
_SUSPICIOUS_LETTERS = re.compile(r"(.)\1|[a-z][а-і]|[а-і][a-z]")
_LETTER = re.compile(r"[^\W\d_]")

Arcs = tuple[tuple[str, str, float], ...]


@dataclass(frozen=True)
class CharacterModel:
    """A language model over within-word character n-gram counts. A space marks each word boundary."""

    counts: np.ndarray

    def _count(self, ngram: str) -> float:
        hashed = 0
        for character in ngram:
            hashed = (hashed + ord(character)) * int(
                GOLDEN_RATIO_64
            ) & 0xFFFF_FFFF_FFFF_FFFF
        return self.counts.item(hashed >> (64 - TABLE_BITS))

    def probability(self, context: str, character: str) -> float:
        backoff_prob = self.probability(context[1:], character) if context else 1 / 256
        if not (context_count := self._count(context)):
            return backoff_prob
        weight = (1 - _MIN_BACKOFF) * context_count / (context_count + 2)
        return (
            weight * min(self._count(context + character) / context_count, 1)
            + (1 - weight) * backoff_prob
        )


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a model on all alphabetic words in ``docs``. If there are none, all characters are equally likely."""

    def count_ngrams(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_chunks([batch]):
            words = Words.of(pc.ascii_lower(chunk["text"]))
            vocab = pc.utf8_lower(
                pc.ascii_trim(words.spellings, "\"'(),.:;?!")
            ).dictionary_encode()
            is_alpha = pc.utf8_is_alpha(vocab.dictionary).to_numpy(zero_copy_only=False)
            word_counts = np.bincount(
                vocab.indices.to_numpy()[words.codes], minlength=len(is_alpha)
            )[is_alpha]
            vocab = vocab.dictionary.filter(is_alpha)
            points = code_points(" ".join(["", *to_list(vocab), ""])).astype(np.uint64)
            weights = np.append(
                0, np.repeat(word_counts, pc.utf8_length(vocab).to_numpy() + 1)
            )
            counters[0] += weights.sum()
            hashes = points * GOLDEN_RATIO_64
            for size in range(1, ORDER + 1):
                np.add.at(
                    counters, (hashes >> (64 - TABLE_BITS)).view(np.int64), weights
                )
                weights = weights[1:] * (
                    (points[size - 1 : -1] != ord(" ")) | (size == 1)
                )
                hashes = (hashes[:-1] + points[size:]) * GOLDEN_RATIO_64

    return CharacterModel(
        sum_over_tasks(docs.select(valid_text()), count_ngrams, 1 << TABLE_BITS).astype(
            np.float32
        )
    )


def candidate_decodings(character: str, times: int) -> tuple[tuple[str, float], ...]:
    """Return the candidate decodings and channel costs for a run of one character. A space marks a word boundary."""
    letters = [(letter, _SUBSTITUTION_COST) for letter in LOOKALIKES.get(character, "")]
    if character.isalpha():
        letters.append((character, 0.0))
    repetition_cost = 0.0 if times == 1 else _DOUBLING_COST if times == 2 else _STRETCH
    options = [(letter, cost + repetition_cost) for letter, cost in letters]
    options += [
        (2 * letter, cost + _STRETCH * (times > 2))
        for letter, cost in letters
        if times > 1
    ]
    if not character.isalpha():
        options.append(
            (
                " ",
                (
                    0.0
                    if character == " "
                    else _NUMBER if character.isdigit() else _PUNCTUATION
                ),
            )
        )
        # Dropping a space costs nothing: between single letters it doesn't indicate a word boundary.
        options.append(
            (
                "",
                (
                    0.0
                    if character == " "
                    else _SPACING if character in SEPARATORS else _UNKNOWN_SYMBOL_COST
                ),
            )
        )
    return tuple(options)


def _build_arcs(model: CharacterModel, state: str, character: str, times: int) -> Arcs:
    """Return (decoding, next state, total cost) for each decoding of a run. A state is a word's trailing letters."""
    arcs = []
    for decoding, cost in candidate_decodings(character, times):
        context = state
        for letter in decoding if (state, decoding) != (" ", " ") else "":
            cost -= math.log(model.probability(context, letter))
            context = " " if letter == " " else (context + letter)[1 - ORDER :]
        arcs.append((decoding, sys.intern(context), cost))
    return tuple(arcs)


def _viterbi(arcs: Callable[[str, str, int], Arcs], token: str) -> str:
    """Decode a lowercase token into words by finding the minimum-cost path through its lattice."""
    paths = {" ": (0.0, None)}
    for character, run in groupby(token + " "):
        times, next_paths = min(len(tuple(run)), 3), {}
        for state, (path_cost, backpointer) in paths.items():
            for decoding, next_state, cost in arcs(state, character, times):
                if (
                    next_state not in next_paths
                    or path_cost + cost < next_paths[next_state][0]
                ):
                    next_paths[next_state] = path_cost + cost, (backpointer, decoding)
        paths = next_paths
    backpointer, parts = paths[" "][1], []
    while backpointer:
        backpointer, decoding = backpointer
        parts.append(decoding)
    return " ".join("".join(reversed(parts)).split())


class Decoder:
    """Deobfuscates texts. Results are kept in bounded LRU caches, so each task creates its own instance.

    The caches hold no reference back to the decoder, so they are freed as soon as the task ends.
    """

    def __init__(self, model: CharacterModel) -> None:
        arcs = lru_cache(_CACHE_SIZE)(partial(_build_arcs, model))
        self.decode = lru_cache(_CACHE_SIZE)(partial(_viterbi, arcs))

    def restore_token(self, token: str) -> str:
        if token.isalpha() and not _SUSPICIOUS_LETTERS.search(token):
            return token
        return self.decode(token) if _LETTER.search(token) else ""

    def restore(self, texts: pa.Array) -> Words:
        """Return the deobfuscated, lowercased words of each text. Tokens with no letters are dropped."""
        tokens = Words.of(pc.ascii_lower(texts))
        vocab = pc.utf8_lower(pc.ascii_trim(tokens.spellings, "\"',.:;?"))
        observed = to_list(vocab)
        codes = tokens.codes.copy()
        restored = [*map(self.restore_token, observed), ""]
        empty_code = len(observed)
        for start, end in _find_spelled_out_runs(
            tokens, pc.utf8_length(vocab).to_numpy() == 1
        ):
            restored.append(
                self.restore_token(
                    " ".join(observed[code] for code in codes[start:end])
                )
            )
            codes[start], codes[start + 1 : end] = len(restored) - 1, empty_code
        return Words(vocab, codes, tokens.lengths).respelled(
            pa.array(restored, pa.string())
        )


def _find_spelled_out_runs(
    tokens: Words, is_single_char: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Return the spans of at least ``_MIN_SPELLED_OUT`` consecutive single-character tokens within a text."""
    single_char_mask = is_single_char[tokens.codes]
    continues_run = np.zeros(len(single_char_mask) + 1, bool)
    continues_run[1:-1] = single_char_mask[1:] & single_char_mask[:-1]
    continues_run[lengths_to_offsets(tokens.lengths)] = False
    runs = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2) + [0, 1]
    return map(tuple, runs[runs[:, 1] - runs[:, 0] >= _MIN_SPELLED_OUT].tolist())


def deobfuscate_text(model: CharacterModel) -> Column:
    """Return the ``text`` column as space-separated deobfuscated words. Null becomes an empty string."""

    def init_task() -> Callable[[pa.Array], pa.Array]:
        decoder = Decoder(model)

        def restore(texts: pa.Array) -> pa.Array:
            words = decoder.restore(texts)
            return pc.binary_join(
                list_array(words.spellings.take(words.codes), words.lengths), " "
            )

        return restore

    return map_texts(init_task, "string", valid_text())
