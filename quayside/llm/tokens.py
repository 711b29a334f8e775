"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quayside.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from quayside.llm.frames import doc_id, valid_text
from quayside.llm.texts import iter_chunks, string_array, text_bytes, to_list

ID_TYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 1 << 19
_WORD_BATCH_SIZE = 1 << 12
# Lookup table of the bytes that may start a UTF-8 whitespace character.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Trailing punctuation is split off so that a word has the same cache entry with or without it.
_PUNCTUATION = "!,.:;?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def _encodes_words_independently(config: dict) -> bool:
    """Return whether tokens are guaranteed not to cross :func:`_word_boundaries`, as in plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not any(
            config["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in added_tokens
        )
        and not any(
            char in token["content"] for token in added_tokens for char in _PUNCTUATION
        )
    )


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, spaces before words and punctuation after letters."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    punctuation = np.flatnonzero(_IS_PUNCTUATION.take(data[1:])) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_MAY_START_WHITESPACE[data[spaces + 1]]]] = True
    is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = is_boundary[
        offsets
    ] = True
    return np.flatnonzero(is_boundary)


class _Encoder:
    """Tokenizer wrapper that produces identical IDs, caching them per distinct word when it is safe to do so."""

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token has one character per byte, so its string length is its byte length.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), [*map(len, vocabulary)]
        ).astype(np.int64)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, then cache and return their token IDs.

        Words are concatenated for encoding, which is twice as fast, and the IDs are split back by byte offset. Two
        words are concatenated only if there would still be a word boundary between them.
        """
        data, word_offsets = text_bytes(words)
        should_split = ~np.isin(word_offsets, _word_boundaries(data, word_offsets[:0]))
        should_split[::_WORD_BATCH_SIZE] = True
        strings = to_list(string_array(data, word_offsets[should_split]))
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        id_offsets = ID_TYPE.itemsize * np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        ids_per_word = string_array(ids, id_offsets).cast(pa.large_binary())
        self._known.update(zip(to_list(words), to_list(ids_per_word), strict=True))
        return ids_per_word

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token IDs, serialized as bytes."""
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in to_list(texts)
            )
            return pa.array(
                [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
                pa.large_binary(),
            )
        data, offsets = text_bytes(texts)
        boundaries = _word_boundaries(data, offsets)
        words = string_array(data, boundaries).dictionary_encode()
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        ids = pa.array(
            list(map(self._known.get, to_list(words.dictionary))), pa.binary()
        )
        new_ids = self._learn(words.dictionary.filter(ids.is_null())).cast(pa.binary())
        ids = pc.replace_with_mask(ids, ids.is_null(), new_ids).take(words.indices)
        return pc.binary_join(
            list_array(ids, np.diff(np.searchsorted(boundaries, offsets))), b""
        )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    Only a text's first piece may be shorter. Each output row has ``doc_id``, ``piece`` (zero-based), ``start`` (the
    token offset in the text), ``length`` and ``ids`` (packed little-endian 32-bit integers). ``tokenizer_path`` is a
    local JSON file in the ``tokenizers`` library format; executors don't need access to it.

    Null or empty text produces one piece containing only ``end_id``. Rows are processed independently, so null
    document IDs and duplicate rows are allowed. Empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a piece must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = _encodes_words_independently(json.loads(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_chunks(batches):
            encoder = encoder or _Encoder(tokenizer_json, by_word)
            data, offsets = text_bytes(encoder.encode(chunk["text"]))
            ids = np.insert(data.view(ID_TYPE), offsets[1:] // ID_TYPE.itemsize, end_id)
            n_full, remainder = np.divmod(
                np.diff(offsets) // ID_TYPE.itemsize, capacity
            )
            text_indices = lengths_to_segment_ids(n_full + 1)
            piece_indices = ranges(np.zeros_like(n_full), n_full + 1)
            lengths = np.where(
                piece_indices == 0, remainder[text_indices] + 1, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(text_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": remainder[text_indices]
                    + 1
                    + piece_indices * capacity
                    - lengths,
                    "length": lengths,
                    "ids": string_array(
                        ids, ID_TYPE.itemsize * lengths_to_offsets(lengths)
                    ).cast(pa.binary()),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(doc_id(), valid_text()).mapInArrow(tokenize_batches, schema)
