"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    crc32,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from quayside.operators.skew import (
    TASK_BYTES,
    broadcast_if_small,
    get_default_parallelism,
    estimate_input_bytes,
)
from quayside.workspace import materialize

TILE_COLUMNS = ("tile_row", "tile_column")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def raw_text() -> Column:
    """Return ``text`` as stored, for byte-level operators. Null becomes an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, for character-level operators."""
    return make_valid_utf8(raw_text()).alias("text")


def document_key() -> Column:
    """Return a composite key that handles duplicate and null ids. Rows with the same id and text share a key."""
    return struct(doc_id(), xxhash64(raw_text()).alias("text_hash")).alias("document")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def lot(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest :func:`lot`. Pre-filtering limits the rows any one task sorts."""
    candidates_df = df.where(lot(*keys) < (2 * limit + 100) / max(df.count(), 1))
    return candidates_df.orderBy(lot(*keys), *keys).limit(limit)


def rebalance_small_table(df: DataFrame) -> DataFrame:
    """Rewrite a small table with few files as one file per core. Other tables have enough splits and are unchanged.

    Repartitioning alone isn't enough, because Spark pushes even expensive filters below the shuffle.
    """
    if estimate_input_bytes(df) > TASK_BYTES or len(
        df.inputFiles()
    ) >= get_default_parallelism(df):
        return df
    return materialize(df.repartition(get_default_parallelism(df)), "spread")


def sum_over_tasks(
    df: DataFrame, update: Callable[[np.ndarray, pa.RecordBatch], None], size: int
) -> np.ndarray:
    """Aggregate a counter array over ``df``. Each task fills a local array with ``update``, and Spark sums them."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for batch in batches:
            update(counters, batch)
        nonzero_idx = np.flatnonzero(counters)
        yield pa.record_batch({"cell": nonzero_idx, "amount": counters[nonzero_idx]})

    partial_df = df.mapInArrow(aggregate_partition, "cell bigint, amount bigint")
    summed = partial_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[summed["cell"].to_numpy()] = summed["amount"].to_numpy()
    return totals


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_left_rows: int,
    max_right_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` to both sides, splitting each join key's rows into tiles that one task can compare.

    Every left/right pair with the same key shares exactly one tile, and a tile holds at most about ``max_left_rows``
    and ``max_right_rows`` rows. Only rows of keys over these limits are replicated. Rows are salted by a hash of their
    content, so they must be distinct.
    """
    keys_df = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    grid_sizes_df = keys_df.groupBy(*keys).agg(
        ceil(count_if("is_left") / max_left_rows).alias("tile_rows"),
        ceil(count_if(~col("is_left")) / max_right_rows).alias("tile_columns"),
    )
    grid_sizes_df = broadcast_if_small(
        grid_sizes_df.where("tile_rows > 1 OR tile_columns > 1")
    )

    def add_tile_columns(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.join(grid_sizes_df, list(keys), "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), greatest(f"{salt_col}s", lit(1))).alias(
                salt_col
            ),
            explode(sequence(lit(0), greatest(f"{replica_col}s", lit(1)) - 1)).alias(
                replica_col
            ),
        )

    return add_tile_columns(left, *TILE_COLUMNS), add_tile_columns(
        right, *reversed(TILE_COLUMNS)
    )
