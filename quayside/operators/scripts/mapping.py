"""Map legacy scripts to interfaces using the mapping sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    countDistinct,
    isnull,
    lit,
    octet_length,
    struct,
    trim,
    when,
)

from quayside.functions.layout import SCRIPTS_FOLDER
from quayside.functions.text import ascii_lower, is_non_empty
from quayside.workspace import materialize

_FILE_KEY = ["subdirectory", "file_name"]


def _is_complete() -> Column:
    return (
        is_non_empty("interface")
        & is_non_empty("subdirectory")
        & is_non_empty("file_name")
    )


def winning_rows(sheet_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Keep the last valid sheet row per interface and file name, and materialize the result.

    Partial aggregation deduplicates rows before any shuffle, and AQE handles skew from files mapped by many rows.
    """
    mappings_df = (
        sheet_df.where(_is_complete())
        .groupBy("interface", *_FILE_KEY)
        .agg(F.max("row_no").alias("row_no"))
    )
    valid_df = mappings_df.join(files_df.select(*_FILE_KEY), _FILE_KEY)
    latest_df = valid_df.groupBy("interface", "file_name").agg(
        F.max(struct("row_no", "subdirectory")).alias("last")
    )
    return materialize(
        latest_df.select("interface", "file_name", "last.*"), "winning_rows"
    )


def map_scripts_to_interfaces(
    sheet_df: DataFrame, files_df: DataFrame, latest_df: DataFrame | None = None
) -> DataFrame:
    """Return ``interface``, ``file_name`` and ``body`` per script. Bodies are joined last to shuffle them only once."""
    latest_df = winning_rows(sheet_df, files_df) if latest_df is None else latest_df
    return latest_df.join(files_df, _FILE_KEY).select("interface", "file_name", "body")


def classify_sheet_rows(
    sheet_df: DataFrame, files_df: DataFrame, latest_df: DataFrame
) -> DataFrame:
    """Classify each sheet row as ``incomplete``, ``missing``, ``replaced`` by a later row, or ``copied``."""
    sizes_df = files_df.select(
        *_FILE_KEY, coalesce(octet_length("body"), lit(0)).cast("bigint").alias("size")
    )
    latest_df = latest_df.select("row_no", lit(True).alias("copied"))
    is_copied = col("copied")
    outcome = (
        when(is_copied, "copied")
        .when(~_is_complete(), "incomplete")
        .when(isnull("size"), "missing")
        .otherwise("replaced")
    )
    joined_df = sheet_df.join(sizes_df, _FILE_KEY, "left").join(
        latest_df, "row_no", "left"
    )
    return joined_df.select(
        "row_no",
        "interface",
        *_FILE_KEY,
        outcome.alias("outcome"),
        when(
            is_copied, concat_ws("/", lit(SCRIPTS_FOLDER), "interface", "file_name")
        ).alias("target_path"),
        when(is_copied, col("size")).alias("body_bytes"),
    )


def find_unmapped_scripts(sheet_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Find files that are mapped to no interface or to more than one.

    For each unmapped file, report the first sheet row that matches it after trimming and lowercasing.
    """
    normalized_keys = {f"loose_{name}": ascii_lower(trim(name)) for name in _FILE_KEY}
    counts_df = (
        sheet_df.where(is_non_empty("interface"))
        .groupBy(*_FILE_KEY)
        .agg(countDistinct("interface").alias("claims"))
    )
    near_matches_df = (
        sheet_df.withColumns(normalized_keys)
        .groupBy(*normalized_keys)
        .agg(F.min("row_no").alias("near_row_no"))
    )
    problems_df = (
        files_df.select(*_FILE_KEY)
        .join(counts_df, _FILE_KEY, "left")
        .where(~col("claims").eqNullSafe(1))
    )
    is_unmapped = isnull("claims")
    return (
        problems_df.withColumns(normalized_keys)
        .join(near_matches_df, list(normalized_keys), "left")
        .select(
            *_FILE_KEY,
            when(is_unmapped, "unmapped").otherwise("shared").alias("problem"),
            coalesce("claims", lit(0)).alias("interface_count"),
            when(is_unmapped, col("near_row_no")).alias("near_row_no"),
        )
    )
