"""File I/O for SQL scripts: the mapping sheet, the legacy script pool and per-interface directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    substring_index,
)

from quayside.functions.text import percent_decode
from quayside.operators.skew import spread
from quayside.sources.files import list_files, read_files, write_files
from quayside.sources.landing import number_rows
from quayside.workspace import materialize

# Mapping sheet headers and their output column names.
SHEET_HEADINGS = {
    "Interface": "interface",
    "Subdirectorio": "subdirectory",
    "Metadata Files Without Duplicates": "file_name",
}
# Use a null sentinel that never appears in the data, so quoted empty cells stay empty and only missing ones are null.
SHEET_CSV_OPTIONS = {"sep": ";", "header": True, "escape": '"', "nullValue": "\x00"}


def read_mapping_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a semicolon-delimited sheet with a header row, using the ``mapping_sheet`` schema.

    Rows are numbered in file order. A sheet split across multiple files must define its order in a ``row_no`` column.
    """
    sheet_df = spark.read.options(**SHEET_CSV_OPTIONS).csv(path, multiLine=True)
    if "row_no" not in sheet_df.columns:
        if len(sheet_df.inputFiles()) > 1:
            raise ValueError("a mapping sheet in several files needs a row_no column")
        sheet_df = number_rows(sheet_df)
    columns = (col(header).alias(name) for header, name in SHEET_HEADINGS.items())
    return sheet_df.select(col("row_no").cast("bigint"), *columns)


def read_script_pool(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root`` using the ``script_files`` schema. Each file is opened only once."""
    files_df = read_files(
        list_files(spark, root, [""], parallel_levels=3), root
    ).select(
        regexp_extract("path", "(?s)^(.*)/", 1).alias("subdirectory"),
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("body"),
    )
    return materialize(files_df, "script_pool")


def _sanitize_path_segment(column_name: str) -> Column:
    """Percent-encode a name from the sheet as a single, non-hidden path segment to prevent path traversal."""
    segment = col(column_name)
    for char in "%/\\:\x00":
        segment = replace(segment, lit(char), lit(f"%{ord(char):02X}"))
    return regexp_replace(segment, r"^\.", "%2E")


def write_script_folders(scripts_df: DataFrame, root: str) -> None:
    """Write each ``body`` to ``<root>/<interface>/<file_name>``. A null body produces an empty file."""
    path = concat_ws(
        "/", _sanitize_path_segment("interface"), _sanitize_path_segment("file_name")
    )
    write_files(
        spread(
            scripts_df.select(path.alias("path"), col("body").alias("content")), "path"
        ),
        root,
    )


def read_script_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``interface``, ``file_name`` and ``body`` of each script in the interface directories under ``root``."""

    def decode_segment(position: int) -> Column:
        segment = split_part("path", lit("/"), lit(position))
        return coalesce(percent_decode(segment), segment)

    files_df = list_files(spark, root, [""], parallel_levels=2).where(
        col("path").rlike(r"^[^./][^/]*/[^./][^/]*\z")
    )
    return read_files(files_df, root).select(
        decode_segment(1).alias("interface"),
        decode_segment(2).alias("file_name"),
        col("content").alias("body"),
    )
