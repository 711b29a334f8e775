"""Streaming monitors for the landing area: partition arrivals, delivery sessions and line quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, size, to_date, window

from quayside.functions.dates import format_date, exec_date
from quayside.operators.fields import TABLE, is_data_line, field_count, join_raw_specs
from quayside.operators.listing import dated_files
from quayside.operators.selection import is_latest_date
from quayside.sources.specs import RawSpec
from quayside.streaming.tables import AggregateTable

SESSION_GAP_MINUTES = 30


def aggregate_partition_arrivals(listing_df: DataFrame, folder: str) -> AggregateTable:
    """Aggregate each date partition's size and files that arrived after its date, and flag each interface's latest."""
    partitions_df = (
        dated_files(listing_df)
        .groupBy("interface", "exec_date")
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("modified_at").alias("first_landed"),
            F.max("modified_at").alias("last_landed"),
            count_if(format_date(to_date("modified_at")) > col("exec_date")).alias(
                "late_files"
            ),
        )
    )
    return AggregateTable(
        partitions_df,
        folder,
        lambda df: df.withColumn("is_latest", is_latest_date("interface")),
    )


def sessionize_deliveries(
    listing_df: DataFrame, folder: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> AggregateTable:
    """Sessionize each interface's files into deliveries, with at most ``gap_minutes`` between consecutive arrivals.

    Files are pre-aggregated in tumbling windows of that length, which never span two sessions, and adjacent windows
    are merged afterwards. A session window would instead sort all files of a high-volume interface in one task.
    """
    windowed_df = (
        dated_files(listing_df)
        .groupBy("interface", window("modified_at", f"{gap_minutes} minutes"))
        .agg(
            F.min("modified_at").alias("started_at"),
            F.max("modified_at").alias("ended_at"),
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("exec_date").alias("oldest_date"),
            F.max("exec_date").alias("newest_date"),
        )
    )

    def merge_windows(df: DataFrame) -> DataFrame:
        interface_window = Window.partitionBy("interface").orderBy("started_at")
        session_cutoff = lag("ended_at").over(interface_window) + expr(
            f"INTERVAL {gap_minutes} MINUTES"
        )
        return (
            df.withColumn("starts_delivery", col("started_at") > session_cutoff)
            .withColumn("delivery", count_if("starts_delivery").over(interface_window))
            .groupBy("interface", "delivery")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("file_count").alias("file_count"),
                F.sum("total_bytes").alias("total_bytes"),
                F.min("oldest_date").alias("oldest_date"),
                F.max("newest_date").alias("newest_date"),
            )
            .drop("delivery")
        )

    return AggregateTable(windowed_df, folder, merge_windows)


def line_counts(
    lines_df: DataFrame, specs: Sequence[RawSpec], folder: str
) -> AggregateTable:
    """Maintain running counts of header, data and malformed lines per raw table and date."""
    counts_df = (
        join_raw_specs(lines_df, specs)
        .groupBy(*TABLE, exec_date())
        .agg(
            count_if(~is_data_line()).alias("header_count"),
            count_if(is_data_line()).alias("data_count"),
            count_if(is_data_line() & (field_count() != size("field_names"))).alias(
                "malformed_count"
            ),
        )
    )
    return AggregateTable(
        counts_df, folder, lambda df: df.withColumn("is_empty", col("data_count") == 0)
    )
