"""Schemas and readers for the input tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import paths

_DATE_PARTITION_SCHEMA = (
    "dat_exec_year string, dat_exec_month string, dat_exec_day string"
)

# Explicit schemas avoid type inference, so date keys keep their leading zeros even when read from partition paths.
SCHEMAS = {
    "interface_lists": "interface string, list_name string",
    "raw_specs": "interface string, table_no int, field_delimiter string, header_lines int, field_names array<string>",
    "ods_specs": (
        "interface string, table_no int, raw_table_no int, "
        "ods_columns array<struct<column_name: string, column_type: string, was_encrypted: boolean>>, "
        "write_mode string, filter_field string, filter_value string"
    ),
    "catalog_partitions": f"interface string, table_no int, {_DATE_PARTITION_SCHEMA}, folder string",
    "landed_files": "file_id bigint, object_key string, size_bytes bigint, modified_at timestamp_ntz",
    "landed_lines": f"file_id bigint, line_no int, interface string, {_DATE_PARTITION_SCHEMA}, line_text string",
    "et_movements": (
        "row_id bigint, interface string, periodid string, movement_id string, account_id string, "
        "card_number string, booked_at string, amount string, currency string, instalments string, "
        f"movement_type string, concept string, {_DATE_PARTITION_SCHEMA}"
    ),
    "et_accounts": (
        "row_id bigint, interface string, periodid string, account_id string, holder_name string, tax_code string, "
        f"account_status string, credit_limit string, opened_on string, {_DATE_PARTITION_SCHEMA}"
    ),
    "ods_movements": (
        "interface string, movement_id string, account_id string, card_number string, booked_at timestamp_ntz, "
        "amount decimal(12,2), currency string, instalments int, movement_type string, concept string, "
        "insert_date string, snapshot string, exec_date string, country string"
    ),
    "run_reports": (
        "entry_id bigint, run_id bigint, report_type string, interface string, exec_date string, operation string, "
        "status string, action_realized string, error_text string, logged_at timestamp_ntz, row_count string"
    ),
    "mapping_sheet": "row_no bigint, interface string, subdirectory string, file_name string",
    "script_files": "subdirectory string, file_name string, body string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, so that a backlog is processed in bounded micro-batches."""
    path = f"{data_dir}/{name}.parquet"
    if not paths.is_folder(spark, path):
        # The file stream source accepts a directory or a glob, but not a path to a single file.
        path = f"{data_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
