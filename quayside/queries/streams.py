"""Streaming jobs that process all available data in a source table and return their output table.

Pass the same ``folder`` again to resume and process only the files that have arrived since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.queries.loads import TRIAL_DAY
from quayside.sources.catalog import ensure_databases
from quayside.sources.environment import Environment
from quayside.sources.lists import read_run_lists
from quayside.sources.specs import read_raw_specs
from quayside.sources.tables import stream_table
from quayside.streaming import feeds, landing
from quayside.workspace import make_scratch_path


def stream_partition_arrivals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track the landing area's date partitions, their sizes, and the latest partition of each interface."""
    files_df = stream_table(spark, data_dir, "landed_files")
    return landing.aggregate_partition_arrivals(
        files_df, folder or make_scratch_path(spark, "arrivals")
    ).catch_up()


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize landed files into deliveries, so that a load can start after an inactivity gap."""
    files_df = stream_table(spark, data_dir, "landed_files")
    return landing.sessionize_deliveries(
        files_df, folder or make_scratch_path(spark, "deliveries")
    ).catch_up()


def stream_validate_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count header, data and malformed lines per raw table and date."""
    lines_df = stream_table(spark, data_dir, "landed_lines")
    specs = read_raw_specs(spark, data_dir)
    return landing.line_counts(
        lines_df, specs, folder or make_scratch_path(spark, "line_counts")
    ).catch_up()


def stream_load_movements(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream movements into the ODS, dropping exact duplicates, and return the table's main columns."""
    raw_df = stream_table(spark, data_dir, "et_movements")
    run_lists = read_run_lists(spark, data_dir)
    loader = feeds.MovementStreamLoader(
        raw_df, run_lists, TRIAL_DAY, folder or make_scratch_path(spark, "movements")
    )
    movements_df = loader.catch_up()
    environment = Environment.trial(spark)
    ensure_databases(spark, environment)
    loader.publish_view(environment.ods_table("movements"))
    return movements_df.drop(
        "card_number", "currency", "instalments", "movement_type", "concept"
    )


def stream_upsert_accounts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the account stream and return the current state of every account."""
    raw_df = stream_table(spark, data_dir, "et_accounts")
    run_lists = read_run_lists(spark, data_dir)
    return feeds.CurrentAccounts(
        raw_df, run_lists, folder or make_scratch_path(spark, "accounts")
    ).catch_up()
