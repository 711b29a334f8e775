"""Strict movement load that quarantines rows the lenient load would silently corrupt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from quayside.functions.dates import exec_date
from quayside.operators.loading import MOVEMENTS, build_load_metadata_columns
from quayside.operators.movements import rejection_reasons
from quayside.operators.selection import label_snapshots, get_latest_dates
from quayside.plans.proof import assert_no_mismatches
from quayside.sources.environment import Environment
from quayside.sources.folders import replace_partitions
from quayside.sources.lists import RunLists
from quayside.sources.ods import FEED_KEYS
from quayside.workspace import materialize


def _count_by_date(df: DataFrame) -> DataFrame:
    return df.groupBy("interface", "exec_date").count()


def _diff_counts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the interfaces and dates whose counts differ, with left minus right as ``count``."""
    signed_counts_df = left_df.union(right_df.withColumn("count", -col("count")))
    return (
        signed_counts_df.groupBy("interface", "exec_date")
        .agg(F.sum("count").alias("count"))
        .where("count != 0")
    )


def load_movements_strictly(
    raw_df: DataFrame, run_lists: RunLists, environment: Environment, insert_date: str
) -> DataFrame:
    """Write valid selected movements as typed rows, and quarantine invalid ones as raw text with their ``reasons``.

    Both tables are written under ``strict/<insert_date>`` and read back. The job fails unless their row counts add
    up to the selected row count for every date. Returns the quarantined rows.
    """
    output_path = environment.path(f"strict/{insert_date}")
    selected_df = (
        raw_df.where(run_lists.is_copied())
        .where(MOVEMENTS.condition)
        .withColumn("exec_date", exec_date())
    )
    checked_df = selected_df.withColumn("reasons", rejection_reasons())
    is_valid = size("reasons") == 0

    invalid_df = materialize(checked_df.where(~is_valid), "rejected")
    quarantined_df = replace_partitions(
        invalid_df, f"{output_path}/quarantine", ["interface"]
    )
    expected_counts_df = materialize(
        _diff_counts(_count_by_date(selected_df), _count_by_date(quarantined_df)),
        "clean_counts",
    )

    labelled_df = label_snapshots(checked_df, get_latest_dates(expected_counts_df))
    output_columns = [
        "interface",
        *MOVEMENTS.typed(),
        *build_load_metadata_columns(run_lists, insert_date),
    ]
    valid_df = labelled_df.where(is_valid).select(*output_columns)
    written_df = replace_partitions(
        valid_df,
        f"{output_path}/movements",
        FEED_KEYS,
        like=labelled_df.select(*output_columns),
    )
    assert_no_mismatches(
        _diff_counts(expected_counts_df, _count_by_date(written_df)),
        "clean and rejected rows don't add up to the wanted ones",
    )
    return quarantined_df
