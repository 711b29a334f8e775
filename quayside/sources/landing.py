"""Read the landing area's file listing and the lines of its delimited files as DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    substr,
    xxhash64,
)

from quayside.functions.dates import DATE_KEYS
from quayside.functions.layout import RAW_FOLDER, dated_key_parts
from quayside.functions.text import percent_decode
from quayside.operators.skew import broadcast_if_small
from quayside.sources import paths
from quayside.sources.environment import Environment
from quayside.sources.files import list_files
from quayside.workspace import make_scratch_path, store

LINE_END = "\n"


def list_landed_files(
    spark: SparkSession, environment: Environment, interfaces: Iterable[str]
) -> DataFrame:
    """List the interfaces' files, including empty ones, using the ``landed_files`` schema. No file is opened."""
    folders = [RAW_FOLDER % interface for interface in interfaces]
    files_df = list_files(spark, environment.root, folders, parallel_levels=3)
    if (
        not paths.sees_all_names(spark, environment.root)
        and not files_df.where(col("path").rlike("[^ -~]")).isEmpty()
    ):
        raise RuntimeError(
            "Spark would skip landed files whose names aren't ASCII; start it in a UTF-8 locale"
        )
    return files_df.selectExpr(
        "xxhash64(path) AS file_id", "path AS object_key", "size_bytes", "modified_at"
    )


def assert_no_hidden_files(
    spark: SparkSession, environment: Environment, interfaces: Collection[str]
) -> None:
    """Raise if Spark would silently skip any of the interfaces' files because of non-ASCII names."""
    if interfaces and not paths.sees_all_names(spark, environment.root):
        list_landed_files(spark, environment, interfaces)


def scan_lines(spark: SparkSession, folders: Collection[str]) -> DataFrame:
    """Recursively read all files under ``folders`` as text. Use :func:`line_text` to extract each line."""
    return spark.read.text(
        sorted(map(paths.escape_glob, folders)),
        lineSep=LINE_END,
        recursiveFileLookup=True,
    )


def line_text() -> Column:
    """Return the scanned line without its LF or CRLF terminator. Any other CR is preserved."""
    return expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
    )


def _object_key(spark: SparkSession, environment: Environment) -> Column:
    """Return the ``file_path`` column relative to the environment root."""
    return substr(
        percent_decode("file_path"),
        lit(len(paths.qualify_path(spark, environment.root)) + 2),
    )


def number_rows(
    df: DataFrame, *file_columns: Column, scratch: str | None = None
) -> DataFrame:
    """Add a per-file ``row_no`` to a file scan, along with any ``file_columns`` derived from ``file_path``.

    Large files are still read in multiple splits; the window only runs over per-split row counts. The scan is
    materialized first, in the new directory ``scratch`` if given, because a rescan might split the files differently.
    """
    split_keys = ["file_path", "file_block_start"]
    scan_df = df.select(
        "*",
        *(f"_metadata.{key}" for key in split_keys),
        monotonically_increasing_id().alias("_id"),
    )
    scan_df = store(scan_df, scratch or make_scratch_path(df.sparkSession, "scanned"))
    window = (
        Window.partitionBy("file_path")
        .orderBy("file_block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_offset = coalesce(F.sum("_rows").over(window), lit(0)) - col("_first_id") + 1
    splits_df = (
        scan_df.groupBy(*split_keys)
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first_id"))
        .select(*split_keys, row_offset.alias("_shift"), *file_columns)
    )
    numbered_df = scan_df.join(broadcast_if_small(splits_df), split_keys).withColumn(
        "row_no", col("_id") + col("_shift")
    )
    return numbered_df.drop(*split_keys, "_id", "_shift")


def read_landed_lines(
    spark: SparkSession,
    environment: Environment,
    folders: Collection[str],
    scratch: str | None = None,
) -> DataFrame:
    """Read all lines in the date directories, including blank lines and headers, using the ``landed_lines`` schema.

    Numbering the lines materializes a full copy, so this is meant for inspection. Loads use :mod:`quayside.sources.raw`.
    """
    object_key = _object_key(spark, environment)
    file_columns = xxhash64(object_key).alias("file_id"), *dated_key_parts(object_key)
    lines_df = number_rows(scan_lines(spark, folders), *file_columns, scratch=scratch)
    return lines_df.select(
        "file_id", col("row_no").alias("line_no"), "interface", *DATE_KEYS, line_text()
    )
