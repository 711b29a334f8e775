"""Jobs for the card-movement and account feeds. Jobs that modify the existing ODS work on a trial copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from quayside.functions.dates import exec_date
from quayside.functions.layout import HISTORIC
from quayside.operators import accounts, movements
from quayside.operators.loading import ACCOUNTS, MOVEMENTS
from quayside.operators.selection import DateSelection
from quayside.operators.skew import repartition_for_write
from quayside.plans import maintenance
from quayside.plans.quarantine import load_movements_strictly
from quayside.queries.loads import TRIAL_DAY
from quayside.sources.environment import Environment
from quayside.sources.folders import replace_partitions
from quayside.sources.journal import Journal
from quayside.sources.lists import read_run_lists
from quayside.sources.ods import FEED_KEYS, OdsTable
from quayside.sources.tables import read_table
from quayside.workspace import store


def _read_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "et_movements")


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "et_accounts")


def _ods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ods_movements")


def _build_movement_rows(
    spark: SparkSession, data_dir: str, selection: DateSelection
) -> DataFrame:
    return MOVEMENTS.ods_rows(
        _read_movements(spark, data_dir),
        read_run_lists(spark, data_dir),
        selection,
        TRIAL_DAY,
    )


def _create_trial_table(df: DataFrame, name: str = "movements") -> OdsTable:
    """Create a trial table from ``df``. The table is external, like those the validator creates."""
    environment = Environment.trial(df.sparkSession)
    table = OdsTable.shaped_like(df, environment, name, location=environment.path(name))
    table.overwrite(df)
    return table


def _partition_totals(table: OdsTable, metadata_df: DataFrame) -> DataFrame:
    """Return the row count and total amount per partition, left-joined with ``metadata_df``."""
    totals_df = (
        table.read()
        .groupBy(*FEED_KEYS)
        .agg(count("*").alias("row_count"), F.sum("amount").alias("amount_sum"))
    )
    return totals_df.join(metadata_df, list(FEED_KEYS), "left")


def load_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dates into the typed movement ODS table and return its contents."""
    movements_df = _build_movement_rows(spark, data_dir, DateSelection("all"))
    return _create_trial_table(movements_df).read().select(*movements_df.columns)


def load_accounts_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed's latest extract into the typed account ODS table and return its contents."""
    run_lists = read_run_lists(spark, data_dir)
    accounts_df = ACCOUNTS.ods_rows(
        _read_accounts(spark, data_dir), run_lists, DateSelection("latest"), TRIAL_DAY
    )
    return (
        _create_trial_table(accounts_df, "accounts").read().select(*accounts_df.columns)
    )


def reload_movements_since(
    spark: SparkSession, data_dir: str, since: str = "20211227"
) -> DataFrame:
    """Overwrite the existing ODS for dates on or after ``since`` and return totals per partition."""
    table = _create_trial_table(_ods(spark, data_dir))
    movements_df = _build_movement_rows(spark, data_dir, DateSelection(since))
    table.overwrite(movements_df)
    reloaded_df = movements_df.select(
        *FEED_KEYS, lit(True).alias("reloaded")
    ).distinct()
    return _partition_totals(table, reloaded_df).fillna({"reloaded": False})


def append_movements_date(
    spark: SparkSession, data_dir: str, day: str = "20211222"
) -> DataFrame:
    """Append one raw date to the existing ODS as HISTORIC and return totals per partition."""
    table = _create_trial_table(_ods(spark, data_dir))
    movements_df = _build_movement_rows(
        spark, data_dir, DateSelection(single_date=day, snapshot=HISTORIC)
    )
    table.append(movements_df)
    totals_df = _partition_totals(table, movements_df.groupBy(*FEED_KEYS).count())
    return totals_df.select(
        *FEED_KEYS,
        "row_count",
        zeroifnull("count").alias("appended_count"),
        "amount_sum",
    )


def upsert_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert redelivered and corrected movements into the existing ODS and return each row with its origin."""
    table = _create_trial_table(_ods(spark, data_dir))
    run_lists = read_run_lists(spark, data_dir)
    merged_df = maintenance.merge_movements(
        table,
        _read_movements(spark, data_dir),
        run_lists,
        TRIAL_DAY,
        Journal.fresh(spark),
    )
    return merged_df.select(
        *movements.MOVEMENT_KEY,
        "account_id",
        "booked_at",
        "amount",
        "insert_date",
        "exec_date",
        "country",
        "origin",
    )


def demote_stale_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demote stale ODS partitions so each interface has one LATEST date, and return totals per partition."""
    table = _create_trial_table(_ods(spark, data_dir))
    demoted_df = maintenance.demote_stale_latest(table).withColumn("demoted", lit(True))
    return _partition_totals(table, demoted_df).fillna({"demoted": False})


def ods_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the partition folders of the existing ODS and audit their counts and labels."""
    environment = Environment.trial(spark)
    ods_df = _ods(spark, data_dir)
    folder = environment.path("movements")
    repartition_for_write(ods_df, FEED_KEYS).write.partitionBy(*FEED_KEYS).parquet(
        folder
    )
    table = OdsTable.shaped_like(ods_df, environment, "movements", location=folder)
    table.register_folders()
    return movements.ods_partition_counts(table.read(), read_run_lists(spark, data_dir))


def quarantine_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only valid movements and return the quarantined rows with their rejection reasons."""
    run_lists = read_run_lists(spark, data_dir)
    rejected_df = load_movements_strictly(
        _read_movements(spark, data_dir), run_lists, Environment.trial(spark), TRIAL_DAY
    )
    return rejected_df.select(
        "row_id", "interface", "exec_date", "movement_id", "reasons"
    )


def load_movements_with_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each movement to its account's state as of that date, and write the result partitioned by date."""
    raw_df = _read_movements(spark, data_dir)
    joined_df = accounts.movements_with_account(
        raw_df, _read_accounts(spark, data_dir), read_run_lists(spark, data_dir)
    )
    folder = Environment.trial(spark).path("movements_with_account")
    return replace_partitions(
        joined_df, folder, ["exec_date"], like=raw_df.select(exec_date())
    )


def raw_vs_ods_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between raw and ODS for each date."""
    run_lists = read_run_lists(spark, data_dir)
    return movements.reconcile_counts(
        _read_movements(spark, data_dir), _ods(spark, data_dir), run_lists
    )


def raw_vs_ods_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual movements that are missing, extra or different in the ODS compared with raw."""
    run_lists = read_run_lists(spark, data_dir)
    return movements.reconcile_rows(
        _read_movements(spark, data_dir), _ods(spark, data_dir), run_lists
    )


def repeated_movement_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate movement keys and classify them as repeats, corrections or conflicts."""
    return movements.find_duplicate_movement_keys(_read_movements(spark, data_dir))


def orphan_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per date, the movements whose account is missing, unknown or not yet delivered."""
    return accounts.orphan_movements(
        _read_movements(spark, data_dir), _read_accounts(spark, data_dir)
    )


def account_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts added, removed or changed in each feed's latest extract."""
    return accounts.snapshot_changes(_read_accounts(spark, data_dir))


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 account history, with one validity period per account version."""
    periods_df = accounts.validity_periods(_read_accounts(spark, data_dir))
    return store(periods_df, Environment.trial(spark).path("account_history"))
