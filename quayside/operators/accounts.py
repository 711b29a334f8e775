"""Change detection, history and movement lookups for accounts, which are delivered as full extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from quayside.functions.dates import exec_date
from quayside.functions.layout import HISTORIC, LATEST
from quayside.functions.text import is_non_empty, names_where
from quayside.operators.loading import ACCOUNTS, MOVEMENTS
from quayside.operators.selection import known_dates
from quayside.operators.skew import broadcast_if_small, salted_join
from quayside.sources.lists import RunLists

ACCOUNT_KEY = ["interface", "account_id"]


def filter_accounts_with_id(accounts: DataFrame) -> DataFrame:
    """Filter raw account rows to those with a non-empty id and add ``exec_date``."""
    return accounts.where(is_non_empty("account_id")).withColumn(
        "exec_date", exec_date()
    )


def snapshot_changes(accounts: DataFrame) -> DataFrame:
    """Return the accounts ``added``, ``removed`` or ``changed`` between each feed's two latest extracts."""
    latest_first_window = Window.partitionBy("interface").orderBy(desc("exec_date"))
    last_two_extracts = (
        known_dates(accounts)
        .select(
            "interface",
            lead("exec_date").over(latest_first_window).alias("old_date"),
            col("exec_date").alias("new_date"),
            row_number().over(latest_first_window).alias("recency"),
        )
        .where("recency = 1")
        .withColumn("exec_date", explode(array("old_date", "new_date")))
    )
    string_cols = ("holder_name", "tax_code", "account_status")
    typed_cols = ("credit_limit", "opened_on")
    state = struct(*string_cols, *ACCOUNTS.typed(*typed_cols))
    state_aggs = (
        max_by(
            state, when(col("exec_date") == col(f"{side}_date"), col("row_id"))
        ).alias(side)
        for side in ("old", "new")
    )
    compared = (
        filter_accounts_with_id(accounts)
        .join(broadcast_if_small(last_two_extracts), ["interface", "exec_date"])
        .groupBy(*ACCOUNT_KEY, "old_date", "new_date")
        .agg(*state_aggs)
    )
    in_both = isnotnull("old") & isnotnull("new")
    change_flags = {
        name: in_both & ~equal_null(f"old.{name}", f"new.{name}")
        for name in string_cols + typed_cols
    }
    return compared.where(~equal_null("old", "new")).select(
        *ACCOUNT_KEY,
        "old_date",
        "new_date",
        when(in_both, "changed")
        .when(isnull("old"), "added")
        .otherwise("removed")
        .alias("change_kind"),
        names_where(change_flags).alias("changed_columns"),
        col("old.credit_limit").alias("old_limit"),
        col("new.credit_limit").alias("new_limit"),
    )


def _latest_states(accounts: DataFrame, *keys: str) -> DataFrame:
    """Return the status and typed credit limit of the last ingested row per ``keys`` and ``exec_date``."""
    state = struct(*ACCOUNTS.typed("account_status", "credit_limit"))
    return (
        filter_accounts_with_id(accounts)
        .groupBy(*keys, "exec_date")
        .agg(max_by(state, "row_id").alias("state"))
    )


def validity_periods(accounts: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per account and run of consecutive extracts with an unchanged state.

    Rows are deduplicated first, so the window processes at most one row per account and extract.
    """
    date_window = Window.partitionBy("interface").orderBy("exec_date")
    extracts = known_dates(accounts).withColumns(
        {
            "extract_no": row_number().over(date_window),
            "next_date": lead("exec_date").over(date_window),
        }
    )
    # Gaps and islands: the extract number minus the per-state row number is constant within a run.
    state_row_number = row_number().over(
        Window.partitionBy(*ACCOUNT_KEY, "state").orderBy("extract_no")
    )
    periods = (
        _latest_states(accounts, *ACCOUNT_KEY)
        .join(broadcast_if_small(extracts), ["interface", "exec_date"])
        .withColumn("run", col("extract_no") - state_row_number)
        .groupBy(*ACCOUNT_KEY, "state", "run")
        .agg(
            F.min("exec_date").alias("valid_from"),
            max_by("next_date", "extract_no").alias("valid_to"),
            count("*").cast("int").alias("extract_count"),
        )
    )
    snapshot = when(isnull("valid_to"), LATEST).otherwise(HISTORIC)
    return periods.select(
        *ACCOUNT_KEY,
        "valid_from",
        "valid_to",
        "state.*",
        "extract_count",
        snapshot.alias("snapshot"),
    )


def movements_with_account(
    movements: DataFrame, accounts: DataFrame, run_lists: RunLists
) -> DataFrame:
    """Enrich each loadable movement with its account's latest state on or before the movement's date.

    The as-of lookup runs on a timeline with at most two rows per account and date. The movements then need a
    single equi-join, which is salted to spread skewed accounts across tasks.
    """
    join_keys = ["account_id", "exec_date"]
    selected = MOVEMENTS.wanted(movements, run_lists).select(
        "row_id", "interface", *join_keys, *MOVEMENTS.typed("amount")
    )
    dated_state = struct(col("exec_date").alias("account_date"), "state.*")
    versions = _latest_states(accounts, "account_id").withColumn("state", dated_state)
    lookup_keys = (
        selected.where(is_non_empty("account_id")).select(*join_keys).distinct()
    )
    as_of_window = Window.partitionBy("account_id").orderBy("exec_date")
    as_of_states = (
        versions.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("account", F.max("state").over(as_of_window))
        .where(isnull("state"))
        .drop("state")
    )
    return salted_join(selected, as_of_states, join_keys, "left").select(
        *selected.columns, "account.*"
    )


def orphan_movements(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count movements per interface and date whose account is missing, unknown or first seen in a later extract."""
    first_dates = (
        filter_accounts_with_id(accounts)
        .groupBy("account_id")
        .agg(F.min("exec_date").alias("first_date"))
    )
    movement_counts = movements.groupBy("interface", exec_date(), "account_id").count()
    is_unknown = is_non_empty("account_id") & isnull("first_date")
    conditions = {
        "row_count": lit(True),
        "no_account": ~is_non_empty("account_id"),
        "unknown_account": is_unknown,
        "early_account": col("first_date") > col("exec_date"),
    }
    count_aggs = (
        F.sum(when(cond, col("count")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    )
    joined = movement_counts.join(first_dates, "account_id", "left")
    return joined.groupBy("interface", "exec_date").agg(
        *count_aggs, count_if(is_unknown).alias("unknown_ids")
    )
