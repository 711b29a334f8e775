"""Distributed counting of per-word tuples, such as n-grams, and a Bloom filter for tracking frequent ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from quayside.llm.arrays import extend_hash, is_run_start, to_uint64

# Approximate number of tuples a task holds in memory, both before and after the shuffle.
BUCKET_TUPLES = 1 << 19
# Maximum buckets a task writes to, so blocks stay large enough to be efficient. More buckets take multiple shuffles.
FAN_OUT = 1 << 12
# Maximum number of 64-bit cells in a Bloom filter (32 MiB).
MAX_FILTER_CELLS = 1 << 22
_KEYS_PER_CELL = 3
# Offsets of the six-bit fields of a key that select its bits within a cell.
_BIT_SHIFTS = (40, 46, 52, 58)
_BLOCK_SCHEMA = "bucket bigint, parcel binary, height bigint, width bigint"


def _merge_counts(tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of duplicate tuples and return the merged table and its hashes, sorted by hash.

    Each table column is one tuple, with its count in the last row.
    """
    table = np.concatenate(tables, axis=1)
    hashes = reduce(extend_hash, table[:-1])
    order = np.argsort(hashes)
    run_starts = np.flatnonzero(is_run_start(hashes[order]))
    merged = table.take(order[run_starts], axis=1)
    merged[-1] = np.add.reduceat(table[-1, order], run_starts)
    return merged, hashes[order[run_starts]]


def _batch_tables(tables: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    buffer, size = [], 0
    for table in tables:
        buffer.append(table)
        size += table.shape[1]
        if size >= BUCKET_TUPLES:
            yield buffer
            buffer, size = [], 0
    if size:
        yield buffer


def _serialize_table(table: np.ndarray) -> bytes:
    """Byte-shuffle and compress a table. Grouping bytes by significance makes leading zeros compress well."""
    planes = np.ascontiguousarray(table).view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def _deserialize_table(parcel: bytes, rows: int, columns: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(parcel, 8 * rows * columns, "zstd"), np.uint8
    ).reshape(8, -1)
    return np.stack(planes, axis=1).view(np.uint64).reshape(rows, columns)


def _build_blocks(
    tables: Iterable[np.ndarray], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch of tuples and serialize it into one block per bucket. A bucket is a hash range."""
    for batch in _batch_tables(tables):
        table, hashes = _merge_counts(batch)
        bucket_ids = ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)
        boundaries = np.append(
            np.flatnonzero(is_run_start(bucket_ids)), len(bucket_ids)
        )
        blocks = [
            _serialize_table(table[:, start:stop])
            for start, stop in pairwise(boundaries)
        ]
        shape = {
            "height": np.full(len(blocks), len(table)),
            "width": np.diff(boundaries),
        }
        yield pa.record_batch(
            {"bucket": bucket_ids[boundaries[:-1]], "parcel": blocks, **shape}
        )


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        _deserialize_table(row["parcel"], row["height"], row["width"])
        for batch in batches
        for row in batch.to_pylist()
    )


def _rebucket_blocks(
    blocks_df: DataFrame, num_salts: int, num_buckets: int
) -> DataFrame:
    """Repartition blocks into ``num_buckets`` finer buckets, salting each current bucket into ``num_salts`` groups."""

    def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _build_blocks(_read_blocks(batches), num_buckets)

    salted_df = blocks_df.withColumn("lane", pmod(xxhash64("parcel"), lit(num_salts)))
    return salted_df.groupBy("bucket", "lane").applyInArrow(rebucket, _BLOCK_SCHEMA)


def count_tuples(
    df: DataFrame,
    extract: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    finalize: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    expected_distinct: int,
) -> DataFrame:
    """Count the tuples of 64-bit integers that ``extract`` yields from ``df`` as matrix columns.

    Tasks pre-aggregate map-side, so frequent tuples don't skew the shuffle, and emit one compressed block per hash
    bucket, which is far smaller than individual rows. ``finalize`` receives a bucket's distinct tuples and their
    counts and returns rows matching ``schema``. ``expected_distinct``, a rough bound on the number of distinct tuples,
    sets the number of buckets. Tuples are identified by a 64-bit hash; single-element tuples must already be hashes.
    """
    num_buckets = max(
        expected_distinct // BUCKET_TUPLES,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    current_buckets = min(num_buckets, FAN_OUT)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_counts = (
            np.vstack([tuples, np.ones(tuples.shape[1], np.uint64)])
            for tuples in extract(batches)
        )
        return _build_blocks(unit_counts, min(num_buckets, FAN_OUT))

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = []
        for tables in _batch_tables(_read_blocks(batches)):
            totals = [_merge_counts(totals + tables)[0]]
        yield finalize(totals[0][:-1], totals[0][-1].view(np.int64))

    blocks_df = df.mapInArrow(pre_aggregate, _BLOCK_SCHEMA)
    while current_buckets < num_buckets:
        num_salts = num_buckets // current_buckets
        current_buckets = min(current_buckets * FAN_OUT, num_buckets)
        blocks_df = _rebucket_blocks(blocks_df, num_salts, current_buckets)
    return blocks_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit hashes, with a size cap so it can be sent to every task regardless of key count.

    It has no false negatives. With far more keys than cells the false positive rate is high, which only costs time.
    """

    cells: np.ndarray

    @staticmethod
    def of(keys: DataFrame) -> BloomFilter:
        """Build a filter from the ``key`` column. ``keys`` is read twice, so it should be materialized."""
        size = min(1 << (keys.count() // _KEYS_PER_CELL).bit_length(), MAX_FILTER_CELLS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        by_cell = keys.groupBy(
            col("key").bitwiseAND(size - 1).cast("int").alias("cell")
        )
        cell_masks = by_cell.agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
        cells = np.zeros(size, np.uint64)
        cells[cell_masks["cell"].to_numpy()] = to_uint64(cell_masks["bits"])
        return BloomFilter(cells)

    def false_passes(self) -> float:
        """Return the filter's expected false positive rate."""
        popcount_histogram = np.bincount(np.bitwise_count(self.cells), minlength=65)
        return float(
            popcount_histogram
            @ (np.arange(65) / 64) ** len(_BIT_SHIFTS)
            / len(self.cells)
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells[keys.view(np.int64) & (len(self.cells) - 1)]
        return (
            reduce(
                np.bitwise_and, (cells >> (keys >> shift & 63) for shift in _BIT_SHIFTS)
            )
            & 1
        ) == 1
