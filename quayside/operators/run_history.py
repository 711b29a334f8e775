"""Aggregations over the report entries of all previous runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    desc,
    expr,
    isnotnull,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from quayside.operators.skew import with_running_totals
from quayside.sources.reports import KO, ODS_REPORT, OK

STEP_KEY = ["report_type", "interface", "operation", "exec_date"]

# Chronological sort key for entries; null timestamps sort as the oldest.
_ORDER_COLUMNS = ["logged_at", "entry_id"]


def _has_status(status: str) -> Column:
    return col("status") == status


def _reported_row_count() -> Column:
    """Return the reported row count, or null if the entry was unsuccessful or the count is not numeric."""
    is_numeric = col("row_count").rlike(r"^[0-9]{1,15}\z")
    return when(
        _has_status(OK) & is_numeric, col("row_count").try_cast("bigint")
    ).alias("counted")


def _deduplicate_entries(entries_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``entry_id`` and ``columns``, deduplicating entries that were delivered more than once."""
    return entries_df.select("entry_id", *columns).distinct()


def get_latest_step_status(entries_df: DataFrame) -> DataFrame:
    """Return the latest status and the last two row counts for each step and partition."""
    entries_df = _deduplicate_entries(
        entries_df, *STEP_KEY, "logged_at", "run_id", "status", _reported_row_count()
    )
    latest_entry = F.max(struct(*_ORDER_COLUMNS, "status", "run_id"))
    status_df = entries_df.groupBy(*STEP_KEY).agg(
        count("*").alias("attempts"),
        count_if(_has_status(KO)).alias("failures"),
        latest_entry["status"].alias("last_status"),
        latest_entry["run_id"].alias("last_run_id"),
        (latest_entry["status"].eqNullSafe(KO) & (count_if(_has_status(OK)) > 0)).alias(
            "regressed"
        ),
    )
    # Spark keeps each step's top two rows within each input task before the shuffle, so hot keys don't cause skew.
    latest_first_window = Window.partitionBy(*STEP_KEY).orderBy(
        *map(desc, _ORDER_COLUMNS)
    )
    counts_df = (
        entries_df.where(isnotnull("counted"))
        .withColumn("age", row_number().over(latest_first_window))
        .where("age <= 2")
        .groupBy(*STEP_KEY)
        .agg(
            expr("max(counted) FILTER (WHERE age = 1) AS last_count"),
            expr("max(counted) FILTER (WHERE age = 2) AS previous_count"),
        )
    )
    return status_df.join(counts_df, STEP_KEY, "left")


def run_summary(entries_df: DataFrame) -> DataFrame:
    """Summarize each run's time range, interfaces, successes, failures, row count and most frequent error."""
    run_key = ["run_id", "report_type"]
    entries_df = _deduplicate_entries(
        entries_df,
        *run_key,
        "interface",
        "status",
        "logged_at",
        "error_text",
        _reported_row_count(),
    )
    summary_df = entries_df.groupBy(*run_key).agg(
        count("*").alias("entries"),
        count_if(_has_status(OK)).alias("ok_entries"),
        count_if(_has_status(KO)).alias("ko_entries"),
        countDistinct("interface").alias("interfaces"),
        countDistinct(when(_has_status(KO), col("interface"))).alias(
            "failed_interfaces"
        ),
        zeroifnull(F.sum("counted")).alias("rows_counted"),
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
    )
    error_counts_df = (
        entries_df.where(_has_status(KO) & isnotnull("error_text"))
        .groupBy(*run_key, "error_text")
        .count()
    )
    top_error = min_by("error_text", struct(-col("count"), "error_text"))
    return summary_df.join(
        error_counts_df.groupBy(*run_key).agg(top_error.alias("top_error")),
        run_key,
        "left",
    )


def find_failure_streaks(entries_df: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive failures per step, with the recovery time if there is one."""
    attempts_df = entries_df.where(isnotnull("logged_at") & col("status").isin(OK, KO))
    attempts_df = _deduplicate_entries(
        attempts_df,
        *STEP_KEY,
        "logged_at",
        "error_text",
        _has_status(OK).cast("int").alias("succeeded"),
    )
    # Gaps and islands: a streak and the success that ends it have the same number of preceding successes.
    running_totals_df = with_running_totals(
        attempts_df, STEP_KEY, _ORDER_COLUMNS, {"successes_before": "succeeded"}
    )
    is_failure = col("succeeded") == 0
    failure_entry = when(is_failure, struct(*_ORDER_COLUMNS, "error_text"))
    streaks_df = running_totals_df.groupBy(*STEP_KEY, "successes_before").agg(
        count_if(is_failure).alias("failures"),
        F.min(failure_entry).alias("first"),
        F.max(failure_entry).alias("last"),
        F.max(when(~is_failure, col("logged_at"))).alias("recovered_at"),
    )
    return streaks_df.where("failures >= 2").selectExpr(
        "first.entry_id AS first_entry_id",
        *STEP_KEY,
        "failures",
        "first.logged_at AS first_failed_at",
        "last.logged_at AS last_failed_at",
        "last.error_text AS last_error",
        "recovered_at",
    )


def get_completed_ods_steps(entries_df: DataFrame) -> DataFrame:
    """Return the ``interface``, ``operation`` and ``exec_date`` of ODS steps whose latest entry is a success."""
    grouped_steps = entries_df.where(col("report_type") == ODS_REPORT).groupBy(
        "interface", "operation", "exec_date"
    )
    return (
        grouped_steps.agg(max_by("status", struct(*_ORDER_COLUMNS)).alias("status"))
        .where(_has_status(OK))
        .drop("status")
    )
