"""Pipe-delimited CSV reports with a header row, read by users and by subsequent runs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when, xxhash64

from quayside.sources import paths
from quayside.sources.environment import Environment

OK = "OK"
KO = "KO"
NOT_APPLICABLE = "*"

RAW_REPORT = "ET"
ODS_REPORT = "ODS"

# Operation labels used in the warehouse reports. Downstream consumers match on these exact strings.
CREATE_RAW = "CREATE EXTERNAL %d"
ATTACH_DATE = "ALTER TABLE"
CREATE_ODS = "CREATE ODS %d"
INSERT = "INSERT %d"
NO_SOURCE_FILES = "No hay ficheros de datos en origen para esta interface"
NO_RAW_CREATE = "No hay CREATE EXTERNAL para esta interface"
NO_ODS_CREATE = "No hay CREATE ODS para esta interface"
NO_INSERT = "No hay INSERT para esta interface"

# The directory for each run report type, and the columns of each metadata report.
RUN_REPORTS = {RAW_REPORT: "report_EXTERNAL", ODS_REPORT: "report_ODS"}
METADATA_REPORTS = {
    "external_fields": ("interface", "external_field"),
    "ods_fields": ("interface", "table_name", "ods_field", "ods_type"),
    "encripted_fields": ("interface", "encripted_field"),
    "ddl_wrong": ("interface", "status"),
    "stored_wrong": ("interface", "status"),
    "insert_wrong": ("interface", "status"),
}

_CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching landed file timestamps.

    Steps capture it before reading, so files that arrive later are never considered loaded.
    """
    return datetime.now(UTC).replace(tzinfo=None)


def write_metadata_report(rows: DataFrame, environment: Environment, name: str) -> None:
    """Write a metadata report in parallel, since it grows with the corpus. Each part file has its own header."""
    report_df = rows.select(*METADATA_REPORTS[name]).hint("rebalance")
    report_df.write.options(**_CSV_OPTIONS).csv(
        f"{environment.reports_folder}/{name}", mode="overwrite"
    )


def run_report_path(
    environment: Environment, report_type: str, run_date: str, scope: str
) -> str:
    name = RUN_REPORTS[report_type]
    return f"{environment.reports_folder}/{name}/{name}_{run_date}_{scope}"


def write_run_report(report_df: DataFrame, path: str, was_executed: Column) -> None:
    """Write a run report as a single file. It has one row per table and date, regardless of data volume.

    ``was_executed`` is true for entries whose statement ran, whether it succeeded or failed.
    """
    formatted_df = report_df.select(
        col("report_type").alias("type"),
        "interface",
        col("exec_date").alias("partition"),
        "operation",
        "status",
        when(was_executed, "executed")
        .otherwise("not executed")
        .alias("action_realized"),
        col("error_text").alias("error"),
        col("logged_at").cast("string").alias("date_gbr"),
        col("row_count").cast("string").alias("count"),
    ).fillna(NOT_APPLICABLE)
    sorted_df = formatted_df.repartition(1).sortWithinPartitions(
        "interface", "operation", desc("partition")
    )
    sorted_df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_run_reports(spark: SparkSession, environment: Environment) -> DataFrame:
    """Read all of an environment's run reports using the ``run_reports`` schema. Each file represents one run."""
    columns = (
        "report_type",
        "interface",
        "exec_date",
        "operation",
        "status",
        "action_realized",
        "error_text",
        "logged_at",
        "row_count",
    )
    pattern = f"{paths.escape_glob(environment.reports_folder)}/{{{','.join(RUN_REPORTS.values())}}}/*"
    df = (
        spark.read.schema(", ".join(f"{name} string" for name in columns))
        .options(**_CSV_OPTIONS)
        .csv(pattern)
    )
    run_id = xxhash64("_metadata.file_path")
    df = df.select(
        xxhash64(run_id, *columns).alias("entry_id"), run_id.alias("run_id"), *columns
    )
    return df.withColumn("logged_at", col("logged_at").try_cast("timestamp_ntz"))
