"""Compact each raw date's small files into a few large files without headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    countDistinct,
    equal_null,
    isnotnull,
    least,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from quayside.functions.dates import DATE_KEYS, exec_date
from quayside.operators.fields import get_header_line_counts, is_data_line
from quayside.operators.skew import broadcast_if_small, get_default_parallelism
from quayside.plans.proof import assert_no_mismatches
from quayside.sources.folders import create_partition_writer, fill_null_partition_keys
from quayside.sources.landing import LINE_END
from quayside.sources.specs import RawSpec
from quayside.workspace import create_local_df, materialize

TARGET_FILE_BYTES = 256 << 20
# The target file size may be reduced to this minimum when larger files would leave cores idle.
SMALLEST_SPLIT_BYTES = 8 << 20

_PARTITION_KEYS = ["interface", *DATE_KEYS]
_STAT_COLUMNS = ("line_count", "line_bytes", "checksum")
_TOTAL_COLUMNS = ("files_before", "files_after", "line_count", "line_bytes")


def _compute_partition_stats(
    lines: DataFrame, file_col: str, text: Column
) -> DataFrame:
    """Return each partition's file count and the count, size and order-independent checksum of non-null ``text``."""
    text_hash = when(isnotnull(text), F.hash(text))
    file_stats_df = lines.groupBy(*_PARTITION_KEYS, file_col).agg(
        count(text).alias("line_count"),
        F.sum(octet_length(text)).alias("line_bytes"),
        F.sum(text_hash).cast("decimal(19,0)").alias("checksum"),
    )
    return file_stats_df.groupBy(*_PARTITION_KEYS).agg(
        count("*").alias("files"), *(F.sum(name).alias(name) for name in _STAT_COLUMNS)
    )


def compact(
    lines: DataFrame,
    specs: Sequence[RawSpec],
    output_path: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write data lines to ``output_path``, partitioned by interface, year, month and day, and return per-date stats.

    A large date is split across tasks to target files of ``file_bytes``, but its file count never increases. The
    output is read back, and the job fails if any line was lost or changed. A rerun overwrites the dates it writes.
    """
    spark = lines.sparkSession
    lines = lines.join(get_header_line_counts(spark, specs), "interface")
    input_stats_df = materialize(
        _compute_partition_stats(
            lines, "file_id", when(is_data_line(), col("line_text"))
        ),
        "before_compaction",
    )
    total_bytes = input_stats_df.agg(F.sum("line_bytes")).first()[0]
    if total_bytes is None:
        stats_schema = ", ".join(
            f"{name} bigint" for name in (*_TOTAL_COLUMNS, "distinct_lines")
        )
        return create_local_df(
            spark, [], f"interface string, exec_date string, {stats_schema}"
        )

    file_bytes = min(
        file_bytes,
        max(total_bytes // (2 * get_default_parallelism(lines)), SMALLEST_SPLIT_BYTES),
    )
    shard_count = least(
        "files", ceil((col("line_bytes") + col("line_count")) / file_bytes)
    )
    compacted_df = (
        lines.where(is_data_line())
        .join(
            broadcast_if_small(
                input_stats_df.select(*_PARTITION_KEYS, shard_count.alias("shards"))
            ),
            _PARTITION_KEYS,
        )
        .withColumn("shard", pmod(xxhash64("file_id", "line_no"), "shards"))
        .repartition(
            max(get_default_parallelism(lines), total_bytes // file_bytes),
            *_PARTITION_KEYS,
            "shard",
        )
        .select("line_text", *_PARTITION_KEYS)
    )
    create_partition_writer(compacted_df, output_path, _PARTITION_KEYS).text(
        output_path, lineSep=LINE_END
    )

    written_df = (
        spark.read.schema(compacted_df.schema)
        .text(output_path, lineSep=LINE_END)
        .select("*", "_metadata.file_name")
    )
    written_df = fill_null_partition_keys(written_df, _PARTITION_KEYS)
    output_stats_df = _compute_partition_stats(
        written_df, "file_name", col("line_text")
    ).withColumnRenamed("files", "files_after")
    expected_df = input_stats_df.select(
        *_PARTITION_KEYS,
        col("files").alias("files_before"),
        struct(*_STAT_COLUMNS).alias("expected"),
    )
    comparison_df = materialize(
        expected_df.join(output_stats_df, _PARTITION_KEYS, "left").fillna(
            {"line_count": 0}
        ),
        "after_compaction",
    )
    assert_no_mismatches(
        comparison_df.where(~equal_null("expected", struct(*_STAT_COLUMNS))),
        "compaction lost or changed lines",
    )

    totals_df = comparison_df.groupBy("interface", exec_date()).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    distinct_counts_df = written_df.groupBy("interface", exec_date()).agg(
        countDistinct("line_text").alias("distinct_lines")
    )
    return totals_df.join(distinct_counts_df, ["interface", "exec_date"])
