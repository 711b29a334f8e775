"""Jobs that load landed lines into empty trial ODS tables according to their specs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.layout import HISTORIC, ODS_KEYS
from quayside.operators import protection
from quayside.operators.fields import TABLE, build_ods_value_rows
from quayside.operators.loading import build_transfer_rows
from quayside.operators.selection import DateSelection
from quayside.operators.skew import broadcast_if_small
from quayside.plans import ods_validation
from quayside.plans.ods_load import OdsRun, has_failed, load_tables
from quayside.plans.proof import assert_no_mismatches
from quayside.sources.environment import Environment
from quayside.sources.journal import Journal
from quayside.sources.lists import read_run_lists
from quayside.sources.ods import OdsTable
from quayside.sources.specs import loadable, read_ods_specs
from quayside.sources.tables import read_table

# Trial runs use a fixed load date so that results are reproducible and comparable.
TRIAL_DAY = "2022-02-01"
# This key is public, so tokens generated with it are not secure.
TRIAL_KEY = b"rehearsal"


def create_trial_run(
    spark: SparkSession, data_dir: str, selection: DateSelection
) -> OdsRun:
    return OdsRun(
        Environment.trial(spark), read_run_lists(spark, data_dir), selection, TRIAL_DAY
    )


def _validate(
    spark: SparkSession, data_dir: str, selection: DateSelection
) -> DataFrame:
    lines_df = read_table(spark, data_dir, "landed_lines")
    specs = read_ods_specs(spark, data_dir)
    return ods_validation.validate_ods(
        create_trial_run(spark, data_dir, selection), lines_df, specs
    ).drop("table_no", "action")


def load_ods_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw date of the listed interfaces and return the ODS validation report."""
    return _validate(spark, data_dir, DateSelection("all"))


def load_ods_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only each listed interface's latest date and return the ODS validation report."""
    return _validate(spark, data_dir, DateSelection("latest"))


def load_ods_since(
    spark: SparkSession, data_dir: str, since: str = "20220115"
) -> DataFrame:
    """Load dates on or after ``since``, e.g. after an outage, and return the ODS validation report."""
    return _validate(spark, data_dir, DateSelection(since))


def load_ods_single_date(
    spark: SparkSession, data_dir: str, day: str = "20220110"
) -> DataFrame:
    """Load the given date as LATEST, as in a scheduled daily run, and return the ODS validation report."""
    return _validate(spark, data_dir, DateSelection(single_date=day))


def load_ods_historic_date(
    spark: SparkSession, data_dir: str, day: str = "20220105"
) -> DataFrame:
    """Backfill one date as HISTORIC and return the ODS validation report."""
    return _validate(spark, data_dir, DateSelection(single_date=day, snapshot=HISTORIC))


def resume_ods_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a full load, skipping the partitions that earlier reports mark as complete."""
    run = replace(
        create_trial_run(spark, data_dir, DateSelection("all")),
        journal=Journal.fresh(spark),
    )
    lines_df = read_table(spark, data_dir, "landed_lines")
    reports_df = read_table(spark, data_dir, "run_reports")
    return ods_validation.resume_ods_load(
        run, lines_df, read_ods_specs(spark, data_dir), reports_df
    )


def load_ods_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every loadable table, listed or not, and return each row's typed values with its source file and line."""
    run = create_trial_run(spark, data_dir, DateSelection("all"))
    specs = [
        spec
        for spec in loadable(read_ods_specs(spark, data_dir))
        if spec.interface not in run.lists.no_copy
    ]
    lines_df = read_table(spark, data_dir, "landed_lines")
    outcomes_df = load_tables(run, lines_df, specs)
    assert_no_mismatches(outcomes_df.where(has_failed()), "not every table was loaded")
    values_df = build_ods_value_rows(lines_df, specs).join(
        broadcast_if_small(outcomes_df), [*TABLE, "exec_date"]
    )
    return values_df.select(*TABLE, "file_id", "line_no", "ods_values", *ODS_KEYS)


def protect_encrypted_columns(
    spark: SparkSession, data_dir: str, key: bytes = TRIAL_KEY
) -> DataFrame:
    """Load tables with formerly encrypted columns, tokenizing those with ``key``, and return each line's tokens."""
    run = create_trial_run(spark, data_dir, DateSelection("all"))
    lines_df = read_table(spark, data_dir, "landed_lines")
    included_specs = [
        spec
        for spec in read_ods_specs(spark, data_dir)
        if spec.interface not in run.lists.no_copy
    ]
    specs = protection.filter_encrypted_specs(included_specs)
    outcomes_df = load_tables(
        run, lines_df, [protection.build_tokenized_spec(spec, key) for spec in specs]
    )
    assert_no_mismatches(
        outcomes_df.where(has_failed()).drop("error_text"), "not every table was loaded"
    )
    return protection.compute_line_tokens(lines_df, specs, key)


def load_fixed_width_feed(
    spark: SparkSession, data_dir: str, interface: str = "57010"
) -> DataFrame:
    """Load the transfer feed's unparsed fixed-width lines into a typed ODS table and return its contents."""
    lines_df = read_table(spark, data_dir, "landed_lines").where(
        col("interface") == interface
    )
    transfers_df = build_transfer_rows(
        lines_df, read_run_lists(spark, data_dir), DateSelection("all"), TRIAL_DAY
    )
    table = OdsTable.shaped_like(
        transfers_df, Environment.trial(spark), "transfers", ODS_KEYS
    )
    table.overwrite(transfers_df)
    return table.read()
