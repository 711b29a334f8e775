"""Helpers for processing Arrow text batches in bounded memory. Texts are never split, and null is treated as empty."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quayside.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    slices_by_weight,
)

# Bytes of text a task processes at a time. A single text larger than this is processed whole.
CHUNK_BYTES = 2 << 20


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    yield from slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES
    )
    # Workers are reused, so Arrow's memory pool would otherwise hold on to memory between jobs.
    pa.default_memory_pool().release_unused()


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Iterate over the rows of ``batches`` in chunks sized by their ``text`` column."""
    return (batch[rows] for batch in batches for rows in _chunk_slices(batch["text"]))


def map_texts(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    text: Column,
) -> Column:
    """Transform ``text`` in chunks with an Arrow UDF. ``transform_factory`` creates the transform once per task."""

    @arrow_udf(result_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [transform(texts[rows]) for rows in _chunk_slices(texts)]
            )

    return transform_batches(text)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from bytes and offsets. Inverse of :func:`text_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list(strings: pa.Array) -> list:
    """Convert to a Python list. Equivalent to ``to_pylist``, but several times faster."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, dictionary-encoded so that each distinct word is processed only once."""

    spellings: pa.Array
    codes: np.ndarray  # index into ``spellings`` for each word, in text order
    lengths: np.ndarray  # word count per text

    @staticmethod
    def of(texts: pa.Array) -> Words:
        """Split texts into words on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        lengths = word_lists.value_lengths().to_numpy()
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        empty_counts = np.diff(
            np.searchsorted(empty_indices, lengths_to_offsets(lengths))
        )
        return Words(
            encoded.dictionary, np.delete(codes, empty_indices), lengths - empty_counts
        )

    def respelled(self, replacements: pa.Array) -> Words:
        """Return the same texts with each dictionary entry replaced by the zero or more words of its replacement."""
        new_words = Words.of(replacements)
        counts = new_words.lengths[self.codes]
        codes = new_words.codes[
            ranges(lengths_to_offsets(new_words.lengths)[self.codes], counts)
        ]
        return Words(
            new_words.spellings,
            codes,
            np.diff(lengths_to_offsets(counts)[lengths_to_offsets(self.lengths)]),
        )

    def spelling_hashes(self) -> np.ndarray:
        distinct_words = to_list(self.spellings.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.lengths)
