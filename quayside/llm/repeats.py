"""Exact substring deduplication of a corpus, using suffix arrays over a prefix-free parse.

The parser (:mod:`quayside.llm.prefix_free`) splits texts into *contexts*, one per trigger. Identical substrings fall in
contexts with the same *stem*, the first bytes of the parse starting at that trigger. The corpus suffix order can
therefore be partitioned by stem, and most of it never needs to be computed:

1. A unique stem has no duplicates, so only its hash is shuffled. Tasks identify repeated stems with a bounded-size
   Bloom filter, or with a join if there are too many for the filter.
2. A context that occurs more than once is a duplicate in its entirety. All of its copies are collapsed into one row.
3. The remaining contexts are sorted per stem, along with one copy of each repeated context. The suffix arrays of the
   dictionary and the parse order all their substrings, so duplicates end up adjacent.
4. A stem with too many distinct contexts for one task is sorted in slices. Distinct substrings are then matched
   across slices.

Contexts, and substrings from different slices, are compared by 128-bit hash. All other comparisons are byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    first,
    inline,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from quayside.llm.arrays import (
    find,
    list_array,
    merge_spans,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slices_by_weight,
    struct_array,
)
from quayside.llm.counting import BloomFilter, count_tuples
from quayside.llm.frames import document_key, raw_text
from quayside.llm.prefix_free import PrefixFreeParser, slice_spans, span_hashes
from quayside.llm.texts import iter_chunks, string_array, text_bytes
from quayside.workspace import materialize

# Approximate number of contexts of one stem that are sorted together.
SLICE_CONTEXTS = 4096
# Maximum Bloom filter false positive rate. Above it, a join is cheaper than processing the extra contexts.
MAX_FALSE_PASSES = 0.2

_DOCUMENT_FIELD = "document struct<doc_id: bigint, text_hash: bigint>"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the bytes covered by any span."""
    boundaries = np.concatenate(
        [[0], np.column_stack(merge_spans(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return string_array(data, offsets).cast(pa.binary())


def _flatten_spans(
    lists: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text span lists into text indices and start and end offsets in the concatenated bytes."""
    spans = lists.flatten()
    text_indices = lengths_to_segment_ids(lists.value_lengths().fill_null(0).to_numpy())
    return text_indices, *(
        spans.field(name).to_numpy() + offsets[text_indices]
        for name in ("start", "end")
    )


def _merge_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert :func:`_flatten_spans` offsets back to per-text offsets, merging overlapping and adjacent spans."""
    # Pad each text by one position so that spans never merge across texts.
    padding = np.searchsorted(offsets, starts, "right") - 1
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_spans(starts + padding, ends + padding)
    text_indices = np.searchsorted(padded_offsets, starts, "right") - 1
    return (
        text_indices,
        starts - padded_offsets[text_indices],
        ends - padded_offsets[text_indices],
    )


def _find_repeated_stems(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return a materialized table with the ``key`` of every stem that occurs more than once."""

    def extract_stem_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            data, offsets = text_bytes(chunk["text"])
            triggers = parser.contexts(data, offsets).triggers
            yield span_hashes(data, triggers, triggers + parser.stem)[None]

    def build_batch(stems: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"key": stems[0, counts > 1].view(np.int64)})

    size = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    stems = count_tuples(
        texts.select("text"),
        extract_stem_hashes,
        build_batch,
        "key bigint",
        2 * size // parser.gap,
    )
    return materialize(stems, "stems")


def _join_repeated_stems(
    texts: DataFrame,
    parser: PrefixFreeParser,
    repeated_stems: DataFrame,
    bloom_filter: BloomFilter,
) -> DataFrame:
    """Return the texts that contain any of ``repeated_stems``, with the matching keys in a ``stems`` column.

    Both joins have a materialized side, so adaptive query execution can split partitions skewed by a frequent stem or
    a heavily duplicated row.
    """

    def extract_lookup_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            data, offsets = text_bytes(chunk["text"])
            parsed = parser.contexts(data, offsets)
            stem_hashes = span_hashes(
                data, parsed.triggers, parsed.triggers + parser.stem
            )
            keys = pa.table(
                {
                    "asker": chunk["asker"].take(parsed.texts),
                    "key": stem_hashes.view(np.int64),
                }
            )
            keys = keys.filter(pa.array(bloom_filter.may_hold(stem_hashes))).group_by(
                ["asker", "key"], use_threads=False
            )
            yield from keys.aggregate([]).to_batches()

    # Hash collisions are harmless: colliding documents only gain each other's stems, which are also repeated.
    texts = texts.withColumn("asker", xxhash64("document"))
    keys = texts.select("asker", "text").mapInArrow(
        extract_lookup_keys, "asker bigint, key bigint"
    )
    matches = (
        keys.join(repeated_stems, "key", "left_semi")
        .groupBy("asker")
        .agg(collect_set("key").alias("stems"))
    )
    return texts.join(materialize(matches, "own_stems"), "asker").drop("asker")


def _find_candidates(
    texts: DataFrame, parser: PrefixFreeParser, repeated_stems: DataFrame
) -> DataFrame:
    """Return documents with ``contexts`` whose stem may repeat. All other bytes are zeroed so they compress well."""
    bloom_filter = BloomFilter.of(repeated_stems)
    if bloom_filter.false_passes() > MAX_FALSE_PASSES:
        texts, bloom_filter = (
            _join_repeated_stems(texts, parser, repeated_stems, bloom_filter),
            None,
        )

    def may_repeat(stem_hashes: np.ndarray, chunk: pa.RecordBatch) -> np.ndarray:
        if bloom_filter is None:
            return (
                find(
                    np.sort(chunk["stems"].flatten().to_numpy()),
                    stem_hashes.view(np.int64),
                )
                >= 0
            )
        return bloom_filter.may_hold(stem_hashes)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            data, offsets = text_bytes(chunk["text"])
            parsed = parser.contexts(data, offsets)
            stem_hashes = span_hashes(
                data, parsed.triggers, parsed.triggers + parser.stem
            )
            is_candidate = may_repeat(stem_hashes, chunk)
            text_indices = parsed.texts[is_candidate]
            starts = parsed.starts[is_candidate]
            ends = parsed.ends[is_candidate]
            contexts = struct_array(
                start=starts - offsets[text_indices],
                end=ends - offsets[text_indices],
                stem=stem_hashes[is_candidate].view(np.int64),
                context=span_hashes(data, starts, ends).view(np.int64),
            )
            counts = np.bincount(text_indices, minlength=len(chunk))
            masked_text = _binary_array(
                data * _coverage_mask(len(data), starts, ends), offsets
            )
            columns = {
                "document": chunk["document"],
                "text": masked_text,
                "contexts": list_array(contexts, counts),
            }
            yield pa.record_batch(columns).filter(pa.array(counts > 0))

    contexts_type = (
        "array<struct<start: bigint, end: bigint, stem: bigint, context: bigint>>"
    )
    return texts.mapInArrow(
        extract_candidates, f"{_DOCUMENT_FIELD}, text binary, contexts {contexts_type}"
    )


def _find_unresolved_contexts(candidates: DataFrame) -> DataFrame:
    """Return, by document, the contexts that occur ``once`` and one copy of each other context sharing their stems.

    Each context includes ``in_stem``, the number of distinct contexts with its stem.
    """
    # Any occurrence will do, and ``first`` takes all four values from the same row.
    location_aggs = [
        first(name).alias(name) for name in ("doc_id", "text_hash", "start", "end")
    ]
    occurrences = candidates.select("document.*", inline("contexts"))
    contexts = occurrences.groupBy("stem", "context").agg(
        (count("*") == 1).alias("once"), *location_aggs
    )
    contexts = materialize(contexts, "contexts")
    stems = (
        contexts.groupBy("stem")
        .agg(count("*").alias("in_stem"), F.max("once").alias("is_open"))
        .where("is_open")
    )
    unresolved = contexts.join(materialize(stems, "stems"), "stem")
    context = struct("start", "end", "stem", "context", "once", "in_stem")
    by_document = unresolved.groupBy(struct("doc_id", "text_hash").alias("document"))
    return by_document.agg(collect_list(context).alias("unsettled"))


def _slice_contexts(candidates: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Group the ``contexts`` to sort, with their bytes, into slices per stem. ``is_part`` flags multi-slice stems."""

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            data, offsets = text_bytes(chunk["text"])
            text_indices, starts, ends = _flatten_spans(chunk["unsettled"], offsets)
            text = pa.array(slice_spans(data, starts, ends), pa.binary())
            metadata = chunk["unsettled"].flatten()
            yield pa.record_batch(
                {
                    "document": chunk["document"].take(text_indices),
                    "text": text,
                    "about": metadata,
                }
            )

    to_sort = unresolved.withColumn(
        "unsettled", F.filter("unsettled", lambda context: context["in_stem"] > 1)
    )
    texts = candidates.select("document", "text").dropDuplicates(["document"])
    schema = f"{_DOCUMENT_FIELD}, text binary, about {unresolved.schema['unsettled'].dataType.elementType.simpleString()}"
    contexts = (
        texts.join(to_sort, "document")
        .mapInArrow(extract_bytes, schema)
        .select("document", "text", "about.*")
    )
    n_slices = ceil(col("in_stem") / SLICE_CONTEXTS)
    by_slice = contexts.groupBy(
        "stem", pmod("context", n_slices), (n_slices > 1).alias("is_part")
    )
    slices = by_slice.agg(
        collect_list(struct("document", "start", "once", "text")).alias("contexts")
    )
    return slices.select("contexts", "is_part")


def _find_adjacent_duplicates(
    slices: pa.RecordBatch, parser: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in ``slices``, then the distinct substrings of multi-slice stems with a ``digest``."""
    contexts = pa.RecordBatch.from_struct_array(slices["contexts"].flatten())
    data, offsets = text_bytes(contexts["text"])
    positions, is_group_start = map(
        np.concatenate, zip(*parser.corpus_order(data, offsets), strict=True)
    )
    context_starts = contexts["start"].to_numpy()

    def build_batch(
        context_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        digests: pa.Array,
    ) -> pa.RecordBatch:
        span = {
            "start": context_starts[context_indices] + starts,
            "end": context_starts[context_indices] + ends,
        }
        return pa.record_batch(
            {
                "document": contexts["document"].take(context_indices),
                **span,
                "digest": digests,
            }
        )

    duplicate_starts = np.sort(
        positions[~(is_group_start & np.roll(is_group_start, -1))]
    )
    context_indices, starts, ends = _merge_spans_by_text(
        duplicate_starts, duplicate_starts + parser.length, offsets
    )
    yield build_batch(
        context_indices, starts, ends, pa.nulls(len(context_indices), pa.binary())
    ).filter(contexts["once"].take(context_indices))

    slice_bytes = np.diff(
        offsets[lengths_to_offsets(slices["contexts"].value_lengths().to_numpy())]
    )
    is_multi_slice = np.repeat(
        slices["is_part"].to_numpy(zero_copy_only=False), slice_bytes
    )
    distinct_starts = positions[is_group_start & is_multi_slice[positions]]
    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[start : start + parser.length])
        for start in distinct_starts.tolist()
    ]
    context_indices = np.searchsorted(offsets, distinct_starts, "right") - 1
    starts = distinct_starts - offsets[context_indices]
    yield build_batch(
        context_indices, starts, starts + parser.length, pa.array(digests, pa.binary())
    )


def _find_spans_by_sorting(slices: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    def scan_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_weight(
                batch["contexts"].value_lengths().to_numpy(), SLICE_CONTEXTS
            ):
                yield from _find_adjacent_duplicates(batch[rows], parser)

    scanned = materialize(
        slices.mapInArrow(
            scan_slices, f"{_DOCUMENT_FIELD}, start bigint, end bigint, digest binary"
        ),
        "spans",
    )
    # Each slice emits a substring only once, so window partition size is bounded by the number of slices.
    hashed = scanned.where("digest IS NOT NULL").withColumn(
        "slices", count("*").over(Window.partitionBy("digest"))
    )
    spans = scanned.where("digest IS NULL").union(
        hashed.where("slices > 1").drop("slices")
    )
    return spans.groupBy("document").agg(
        collect_list(struct("start", "end")).alias("from_order")
    )


def _find_repeated_spans(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return unordered, possibly overlapping ``spans`` covering exactly the repeated substrings per ``document``."""
    candidates = materialize(
        _find_candidates(texts, parser, _find_repeated_stems(texts, parser)), "suspects"
    )
    unresolved = materialize(_find_unresolved_contexts(candidates), "unsettled")
    sort_matches = _find_spans_by_sorting(
        _slice_contexts(candidates, unresolved), parser
    )
    # Pack each span into one integer: ``array_except`` takes linear time on numbers but quadratic time on structs.
    pack_span = "one -> shiftleft(one.start, 32) + one.end"
    unpack_span = (
        "one -> named_struct('start', shiftright(one, 32), 'end', one & 4294967295)"
    )
    all_spans = candidates.selectExpr(
        "document", f"transform(contexts, {pack_span}) AS every"
    ).dropDuplicates(["document"])
    unique_spans = unresolved.selectExpr(
        "document",
        f"transform(filter(unsettled, one -> one.once), {pack_span}) AS single",
    )
    duplicate_spans = expr(
        f"transform(array_except(every, coalesce(single, array())), {unpack_span})"
    )
    joined = all_spans.join(unique_spans, "document", "left").join(
        sort_matches, "document", "left"
    )
    return joined.select(
        "document",
        concat(duplicate_spans, coalesce("from_order", array())).alias("spans"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs at another position in ``docs``.

    Each output row has ``doc_id``, the original UTF-8 length ``n_bytes``, the maximal removed ``spans`` (``start`` and
    ``end``, zero-based and half-open) and the remaining bytes in ``kept``, which may be cut mid-character. All
    occurrences are removed, including overlapping ones and those within a single text. Matches never cross texts.

    Null text is treated as empty. Duplicate rows count as copies of each other and are all returned. IDs may be null
    or duplicated, and empty input gives empty output. Texts are shuffled once to remove the spans, and a second time
    if there are too many repeated stems for the Bloom filter.
    """
    texts = docs.select(document_key(), raw_text().cast("binary").alias("text"))

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            data, offsets = text_bytes(chunk["text"])
            _, starts, ends = _flatten_spans(chunk["spans"], offsets)
            remaining_bytes = data[~_coverage_mask(len(data), starts, ends)]
            sizes = np.diff(offsets)
            text_indices, starts, ends = _merge_spans_by_text(starts, ends, offsets)
            removed_sizes = np.bincount(text_indices, ends - starts, len(chunk)).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": sizes,
                    "spans": list_array(
                        struct_array(start=starts, end=ends),
                        np.bincount(text_indices, None, len(chunk)),
                    ),
                    "kept": _binary_array(
                        remaining_bytes, lengths_to_offsets(sizes - removed_sizes)
                    ),
                }
            )

    texts_with_spans = texts.join(
        _find_repeated_spans(texts, PrefixFreeParser(min_bytes)), "document", "left"
    )
    schema = f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary"
    return texts_with_spans.select("document.doc_id", "text", "spans").mapInArrow(
        remove_spans, schema
    )
