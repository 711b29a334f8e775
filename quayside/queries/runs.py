"""Jobs that analyze ``run_reports``, the report entries from previous validator runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import run_history
from quayside.sources.tables import read_table


def partition_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each step and partition, including regressions and changed counts."""
    return run_history.get_latest_step_status(
        read_table(spark, data_dir, "run_reports")
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per validator run."""
    return run_history.run_summary(read_table(spark, data_dir, "run_reports"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps with consecutive failures and report when they recovered."""
    return run_history.find_failure_streaks(read_table(spark, data_dir, "run_reports"))
