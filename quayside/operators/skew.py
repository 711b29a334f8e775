"""Skew-aware joins, running totals and repartitioning for writes."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from quayside.workspace import create_local_df, to_arrow_table, materialize

# Below this input size no key can overload a task, so skew detection is skipped.
SMALL_INPUT_BYTES = 6 << 20
# Spark reads inputs below this size in only one or two splits.
FEW_SPLITS_BYTES = 6 << 20
# Approximate partition size targeted by adaptive query execution (AQE).
TASK_BYTES = 64 << 20

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20

# A key is hot if it has more than HOT_KEY_ROWS rows and more than HOT_KEY_SHARE of the rows of all such keys.
# The share threshold bounds the number of hot keys, which are broadcast.
HOT_KEY_ROWS = 50_000
HOT_KEY_SHARE = 1e-4


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the largest source of ``rows`` from plan statistics. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores for expensive work. Larger inputs already have enough splits."""
    return (
        rows.repartition(get_default_parallelism(rows), *keys)
        if estimate_input_bytes(rows) < FEW_SPLITS_BYTES
        else rows
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize ``lookup_df`` and add a broadcast hint if it is small; otherwise leave it for a shuffle join.

    The planner can't tell that an aggregate of a large table is small, and would shuffle the other side first.
    Materializing also lets AQE split the join's skewed partitions.
    """
    materialized_df = materialize(lookup_df, "lookup")
    if estimate_input_bytes(materialized_df) > BROADCAST_BYTES:
        return materialized_df
    # File size is a poor estimate of in-memory size, so measure the rows of a small table directly.
    size = zeroifnull(F.sum(octet_length(struct("*").cast("string"))))
    return _broadcast_within_limits(
        materialized_df, *materialized_df.coalesce(1).agg(F.count("*"), size).first()
    )


def create_lookup_df(
    spark: SparkSession, rows: Collection[Sequence], schema: str
) -> DataFrame:
    """Create a lookup DataFrame from configuration rows, with a broadcast hint if it is small enough."""
    arrow_table, spark_schema = to_arrow_table(rows, schema)
    return _broadcast_within_limits(
        spark.createDataFrame(arrow_table, spark_schema),
        arrow_table.num_rows,
        arrow_table.nbytes,
    )


def _broadcast_within_limits(lookup_df: DataFrame, rows: int, size: int) -> DataFrame:
    return (
        broadcast(lookup_df)
        if rows <= BROADCAST_ROWS and size <= BROADCAST_BYTES
        else lookup_df
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str], weight: int = 1) -> list[Row]:
    """Return the keys that would overload a task, each with its row count. Only the key columns are read.

    ``weight`` is the cost of one input row relative to a typical row.
    """
    if estimate_input_bytes(rows) * weight < SMALL_INPUT_BYTES:
        return []
    counts_df = rows.groupBy(*keys).count().where(col("count") * weight > HOT_KEY_ROWS)
    # The single-partition window receives at most one key per HOT_KEY_ROWS rows.
    shares_df = counts_df.withColumn(
        "_share", col("count") / F.sum("count").over(Window.partitionBy(lit(0)))
    )
    return shares_df.where(col("_share") > HOT_KEY_SHARE).drop("_share").collect()


def _with_shard_count(
    rows: DataFrame, keys: Sequence[str], hot_keys: Sequence[Row]
) -> DataFrame:
    """Add each key's shard count as ``_shards``, with just enough shards in total to keep all cores busy."""
    rows_per_shard = max(
        HOT_KEY_ROWS,
        sum(row["count"] for row in hot_keys) / (4 * get_default_parallelism(rows)),
    )
    shard_counts = [
        (*key, math.ceil(count / rows_per_shard)) for *key, count in hot_keys
    ]
    schema = rows.select(
        *(col(key).alias(f"_hot_{key}") for key in keys), lit(1).alias("_shards")
    ).schema
    shard_counts_df = broadcast(
        create_local_df(rows.sparkSession, shard_counts, schema)
    )
    joined_df = rows.join(
        shard_counts_df, [equal_null(key, f"_hot_{key}") for key in keys], "left"
    )
    return joined_df.select(*rows.columns, coalesce("_shards", lit(1)).alias("_shards"))


def _with_salt(
    rows: DataFrame, keys: Sequence[str], hot_keys: Sequence[Row]
) -> DataFrame:
    """Add a ``_salt`` column, which is 0 for keys that are not hot.

    The salt depends on row content and input split rather than row order, so it is deterministic across task retries.
    """
    hashed_df = rows.withColumn("_salt", xxhash64(spark_partition_id(), *rows.columns))
    return (
        _with_shard_count(hashed_df, keys, hot_keys)
        .withColumn("_salt", expr("int(pmod(_salt, _shards))"))
        .drop("_shards")
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` to distribute them across tasks.

    Only the lookup rows of hot keys are replicated.
    """
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return rows.join(lookup_df, list(keys), how)
    salt_values = expr("explode(sequence(0, _shards - 1))")
    replicated_df = (
        _with_shard_count(lookup_df, keys, hot_keys)
        .withColumn("_salt", salt_values)
        .drop("_shards")
    )
    return (
        _with_salt(rows, keys, hot_keys)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def repartition_for_write(
    rows: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` to write few files per partition, while splitting large partitions across tasks.

    If there is enough data for a full task per core, AQE rebalances it by size. That would leave cores idle on
    smaller inputs, so those are repartitioned explicitly, with hot keys salted. If given, ``like`` is used to
    detect the hot keys: it should have a similar key distribution and be cheaper to compute.
    """
    like = rows if like is None else like
    if estimate_input_bytes(like) >= TASK_BYTES * get_default_parallelism(rows):
        return rows.hint("rebalance", *keys)
    if hot_keys := find_hot_keys(like, keys):
        return (
            _with_salt(rows, keys, hot_keys)
            .repartition(2 * get_default_parallelism(rows), *keys, "_salt")
            .drop("_salt")
        )
    return rows.repartition(get_default_parallelism(rows), *keys)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: dict[str, str],
    weight: int = 1,
) -> DataFrame:
    """Add running totals: ``totals`` maps each output column to the column summed over the key's preceding rows.

    Keys must not be null and ``order_by`` must have no ties. If a key is hot, the rows are evenly range-partitioned;
    each range is summed independently, and only the range totals go through a single window.
    """

    def with_prefix_sums(
        df: DataFrame,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        prefix: str = "",
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sums = {
            prefix + name: zeroifnull(F.sum(value_col).over(window))
            for name, value_col in totals.items()
        }
        return df.withColumns(sums)

    if not find_hot_keys(rows, keys, weight):
        return with_prefix_sums(spread(rows, *keys), keys, order_by)
    range_keys = [*keys, "_range"]
    num_ranges = max(
        4 * get_default_parallelism(rows),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    ranged_df = rows.repartitionByRange(num_ranges, *keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged_df = materialize(ranged_df, "ranges")
    range_totals_df = ranged_df.groupBy(*range_keys).agg(
        *(F.sum(value_col).alias(value_col) for value_col in set(totals.values()))
    )
    offsets_df = with_prefix_sums(range_totals_df, keys, ["_range"], "_offset_").drop(
        *totals.values()
    )
    summed_df = with_prefix_sums(
        ranged_df.join(offsets_df, range_keys), range_keys, order_by
    )
    return summed_df.select(
        *rows.columns,
        *((col(name) + col(f"_offset_{name}")).alias(name) for name in totals),
    )
