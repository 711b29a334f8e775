"""Jobs that inspect and maintain the landing area and its raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quayside.functions.dates import DATE_KEYS, exec_date
from quayside.operators import deliveries, fields, listing
from quayside.operators.selection import (
    DateSelection,
    is_latest_date,
    known_dates,
    select_dates,
)
from quayside.plans import tables
from quayside.plans.compaction import compact
from quayside.sources.environment import Environment
from quayside.sources.folders import replace_partitions
from quayside.sources.lists import read_run_lists
from quayside.sources.specs import read_ods_specs, read_raw_specs
from quayside.sources.tables import read_table
from quayside.workspace import materialize

# One example of each kind of date selection that a run can request.
REQUESTS = {
    "all": DateSelection("all"),
    "latest": DateSelection("latest"),
    "since": DateSelection("20220115"),
    "single": DateSelection(single_date="20220301"),
    "single_historic": DateSelection(single_date="20220105", snapshot="HISTORIC"),
    "single_since": DateSelection("20220115", single_date="20220110"),
}


def _read_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines")


def partitions_from_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each interface's date partitions from the object listing alone."""
    return listing.date_partitions(_read_file_listing(spark, data_dir))


def route_files_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each landed file's expected location from its name and compare it with the actual location."""
    return listing.route_by_name(
        _read_file_listing(spark, data_dir), read_run_lists(spark, data_dir)
    )


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an interface usually delivers but no file landed."""
    return listing.missing_deliveries(_read_file_listing(spark, data_dir))


def partitions_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitions for the next run: dates never loaded, or with files that arrived after their load."""
    reports_df = read_table(spark, data_dir, "run_reports")
    return listing.partitions_to_reload(
        _read_file_listing(spark, data_dir), reports_df, read_run_lists(spark, data_dir)
    )


def interface_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listed interface has the files, tables and INSERTs that a run needs."""
    specs = read_raw_specs(spark, data_dir), read_ods_specs(spark, data_dir)
    return listing.interface_readiness(
        _read_file_listing(spark, data_dir), read_run_lists(spark, data_dir), *specs
    )


def select_partitions(
    spark: SparkSession, data_dir: str, requests: Mapping[str, DateSelection] = REQUESTS
) -> DataFrame:
    """Return the dates that each request selects for each listed interface, with their planned snapshot labels."""
    interfaces = read_run_lists(spark, data_dir).run
    known_dates_df = materialize(
        known_dates(_read_lines(spark, data_dir)), "known_dates"
    )
    plan_dfs = (
        select_dates(known_dates_df, interfaces, selection).select(
            lit(name).alias("request"), "*"
        )
        for name, selection in requests.items()
    )
    return reduce(DataFrame.union, plan_dfs)


def raw_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each date partition present in the attached raw tables."""
    keys = ["interface", *DATE_KEYS]
    raw_dfs = (
        read_table(spark, data_dir, name).select(lit(name).alias("raw_table"), *keys)
        for name in ("et_movements", "et_accounts")
    )
    counts_df = (
        reduce(DataFrame.union, raw_dfs)
        .groupBy("raw_table", *keys)
        .agg(exec_date(), count("*").alias("row_count"))
    )
    return counts_df.withColumn("is_latest", is_latest_date("raw_table", "interface"))


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every deployed raw and ODS table in trial databases, and list the resulting columns."""
    specs = [*read_raw_specs(spark, data_dir), *read_ods_specs(spark, data_dir)]
    return tables.ensure_tables(spark, Environment.trial(spark), specs)


def repair_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every unregistered date folder, and report partitions that are stale or have a mismatched location."""
    registered_df = read_table(spark, data_dir, "catalog_partitions")
    specs = read_raw_specs(spark, data_dir)
    return tables.repair_partitions(
        _read_file_listing(spark, data_dir),
        registered_df,
        Environment.trial(spark),
        specs,
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of every raw table, with all fields as strings."""
    return fields.parse_raw_rows(
        _read_lines(spark, data_dir), read_raw_specs(spark, data_dir)
    )


def empty_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the landed date partitions that would load no rows, with the reason for each."""
    specs = read_raw_specs(spark, data_dir)
    return deliveries.empty_partitions(
        _read_file_listing(spark, data_dir), _read_lines(spark, data_dir), specs
    )


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with too few or too many fields, partitioned by interface, and return them."""
    malformed_df = deliveries.find_malformed_lines(
        _read_lines(spark, data_dir), read_raw_specs(spark, data_dir)
    )
    folder = Environment.trial(spark).path("quarantine/lines")
    return replace_partitions(
        materialize(malformed_df, "malformed"), folder, ["interface"]
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose header no longer matches the declared fields."""
    return deliveries.header_drift(
        _read_lines(spark, data_dir), read_raw_specs(spark, data_dir)
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that an interface already delivered under another name or date."""
    return deliveries.find_duplicate_files(
        _read_lines(spark, data_dir), read_raw_specs(spark, data_dir)
    )


def incomplete_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were not read in full."""
    return deliveries.find_incomplete_files(
        _read_file_listing(spark, data_dir), _read_lines(spark, data_dir)
    )


def compact_raw_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each raw date partition into a few headerless files, and verify that no data line is lost or changed."""
    return compact(
        _read_lines(spark, data_dir),
        read_raw_specs(spark, data_dir),
        Environment.trial(spark).path("compacted"),
    )
