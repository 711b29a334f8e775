"""Data quality checks for problems in delivered files that row counts don't reveal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    isnull,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from quayside.functions.dates import exec_date
from quayside.functions.text import ascii_lower, is_blank
from quayside.operators.fields import (
    TABLE,
    get_header_line_counts,
    is_data_line,
    field_count,
    pieces,
    join_raw_specs,
)
from quayside.operators.listing import date_partitions, dated_files
from quayside.operators.skew import salted_join
from quayside.sources.specs import RawSpec
from quayside.workspace import materialize

# Number of 60-bit words (15 hex digits each) in a file fingerprint.
_FINGERPRINT_WORDS = 3


def find_malformed_lines(lines: DataFrame, specs: Sequence[RawSpec]) -> DataFrame:
    """Return the data lines whose field count differs from their raw table's spec."""
    with_field_counts = (
        join_raw_specs(lines, specs)
        .where(is_data_line())
        .withColumns(
            {"expected_fields": size("field_names"), "found_fields": field_count()}
        )
    )
    fault = (
        when(is_blank("line_text"), "blank")
        .when(col("found_fields") < col("expected_fields"), "too_few")
        .otherwise("too_many")
    )
    return with_field_counts.where("found_fields != expected_fields").select(
        *TABLE,
        "file_id",
        "line_no",
        exec_date(),
        "expected_fields",
        "found_fields",
        fault.alias("fault"),
        "line_text",
    )


def header_drift(lines: DataFrame, specs: Sequence[RawSpec]) -> DataFrame:
    """Return the files whose last header line doesn't match the field names of their interface's first raw table."""
    specs = [spec for spec in specs if spec.table_no == 1 and spec.header_lines >= 1]
    candidate_headers = lines.where(
        col("line_no").isin([spec.header_lines for spec in specs])
    )
    mismatched_headers = (
        join_raw_specs(candidate_headers, specs)
        .where("line_no = header_lines")
        .withColumns(
            {
                "found": transform(pieces(), ascii_lower),
                "declared": transform("field_names", ascii_lower),
            }
        )
        .where("found != declared")
        .withColumns(
            {
                "missing_names": sort_array(array_except("declared", "found")),
                "extra_names": sort_array(array_except("found", "declared")),
            }
        )
    )
    missing_count = size("missing_names")
    drift = (
        when(missing_count + size("extra_names") == 0, "reordered")
        .when(missing_count == size("declared"), "no_header")
        .otherwise("changed")
    )
    return mismatched_headers.select(
        "file_id",
        "interface",
        exec_date(),
        "missing_names",
        "extra_names",
        drift.alias("drift"),
    )


def find_duplicate_files(lines: DataFrame, specs: Sequence[RawSpec]) -> DataFrame:
    """Return the files that contain data and duplicate an earlier file from the same interface.

    Files are compared by a 180-bit fingerprint: the XOR of the truncated SHA-256 digests of their numbered lines.
    XOR is order-independent, so no file has to be assembled in one task and only one row per file is shuffled.
    """
    word_cols = [f"word_{index}" for index in range(_FINGERPRINT_WORDS)]
    digest = sha2(concat_ws(":", "line_no", "line_text"), 256)
    digest_words = {
        name: conv(substring("digest", 15 * index + 1, 15), 16, 10).cast("bigint")
        for index, name in enumerate(word_cols)
    }
    fingerprint_aggs = [bit_xor(name).alias(name) for name in word_cols]
    files = (
        lines.withColumn("digest", digest)
        .withColumns(digest_words)
        .groupBy("interface", "file_id", exec_date())
        .agg(
            count("*").alias("line_count"),
            F.max("line_no").alias("line_no"),
            *fingerprint_aggs,
        )
        .groupBy("interface", "file_id")
        .agg(
            F.min("exec_date").alias("exec_date"),
            F.sum("line_count").alias("line_count"),
            F.max("line_no").alias("line_no"),
            *fingerprint_aggs,
        )
        .join(get_header_line_counts(lines.sparkSession, specs), "interface", "left")
        .fillna({"header_lines": 0})
        .where(is_data_line())
    )
    files = materialize(files, "fingerprints")
    content_keys = ["interface", "line_count", *word_cols]
    originals = (
        files.groupBy(*content_keys)
        .agg(
            F.min(struct("file_id", "exec_date")).alias("first"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return (
        salted_join(files, originals, content_keys)
        .where("file_id > first.file_id")
        .selectExpr(
            "interface",
            "file_id",
            "first.file_id AS first_file_id",
            "exec_date",
            "first.exec_date AS first_exec_date",
            "line_count",
        )
    )


def find_incomplete_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the files whose listed size differs from the bytes read, or whose line numbers have gaps."""
    read_stats = lines.groupBy("file_id").agg(
        F.sum(octet_length("line_text") + 1).alias("read_bytes"),
        count("*").alias("line_count"),
        ((F.min("line_no") != 1) | (F.max("line_no") != count("*"))).alias("has_gaps"),
    )
    return (
        dated_files(listing)
        .select("file_id", "interface", "exec_date", "size_bytes")
        .join(read_stats, "file_id", "left")
        .fillna({"read_bytes": 0, "line_count": 0, "has_gaps": False})
        .where("read_bytes != size_bytes OR has_gaps")
    )


def empty_partitions(
    listing: DataFrame, lines: DataFrame, specs: Sequence[RawSpec]
) -> DataFrame:
    """Return the date partitions with no data lines, classified as ``no_lines`` or ``header_only``."""
    stats = lines.groupBy("interface", exec_date()).agg(
        count("*").alias("lines"), F.max("line_no").alias("line_no")
    )
    has_no_lines = isnull("lines")
    return (
        date_partitions(listing)
        .join(get_header_line_counts(listing.sparkSession, specs), "interface")
        .join(stats, ["interface", "exec_date"], "left")
        .where(has_no_lines | ~is_data_line())
        .select(
            "interface",
            "exec_date",
            "file_count",
            zeroifnull("lines").alias("line_count"),
            when(has_no_lines, "no_lines").otherwise("header_only").alias("cause"),
            (col("recency") == 1).alias("is_latest"),
        )
    )
