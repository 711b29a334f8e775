"""Maintenance operations for ODS tables. Each can be interrupted at any point and safely rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quayside.functions.layout import HISTORIC, LATEST, ODS_KEYS
from quayside.operators.movements import MOVEMENT_KEY, get_latest_versions
from quayside.operators.selection import is_latest_date
from quayside.operators.skew import broadcast_if_small, salted_join
from quayside.sources.journal import Journal
from quayside.sources.lists import RunLists
from quayside.sources.ods import OdsTable
from quayside.workspace import materialize


def demote_stale_latest(table: OdsTable) -> DataFrame:
    """Keep one LATEST date per interface and move older ones to HISTORIC, overwriting the matching partitions.

    Rows are copied before their source partition is dropped, so an interruption loses no data. Returns the keys of
    the HISTORIC partitions that were written.
    """
    feed_keys = [key for key in table.keys if key not in ODS_KEYS]
    latest_df = (
        table.read().where(col("snapshot") == LATEST).select(*table.keys).distinct()
    )
    stale_df = (
        latest_df.withColumn("is_newest", is_latest_date(*feed_keys))
        .where("NOT is_newest")
        .drop("is_newest")
    )
    stale_df = materialize(stale_df, "stale")
    if not stale_df.isEmpty():
        table.overwrite(
            table.read_partitions(stale_df).withColumn("snapshot", lit(HISTORIC))
        )
        table.drop(stale_df)
    return stale_df.withColumn("snapshot", lit(HISTORIC))


def merge_movements(
    table: OdsTable,
    raw_df: DataFrame,
    run_lists: RunLists,
    insert_date: str,
    journal: Journal,
) -> DataFrame:
    """Upsert raw movements into ``table``, keeping only the latest version of each incoming movement.

    Only partitions that gain or lose a row are rewritten. Their full new contents are checkpointed in the journal
    before any is modified, so a restart simply repeats the write. Returns the table with each row's ``origin``.
    """
    versions_df = journal.keep(
        "versions",
        lambda: get_latest_versions(raw_df, table.read(), run_lists, insert_date),
    )
    updated_keys_df = versions_df.where("origin = 'updated'").select(*MOVEMENT_KEY)

    def get_affected_partitions() -> DataFrame:
        existing_keys_df = table.read().select(*table.keys, "movement_id")
        replaced_df = salted_join(
            existing_keys_df, updated_keys_df, MOVEMENT_KEY, "left_semi"
        )
        return (
            replaced_df.select(*table.keys)
            .union(versions_df.select(*table.keys))
            .distinct()
        )

    def get_unchanged_rows() -> DataFrame:
        return salted_join(
            table.read_partitions(affected_partitions_df),
            updated_keys_df,
            MOVEMENT_KEY,
            "left_anti",
        )

    def publish() -> None:
        table.overwrite(merged_df.drop("origin"))
        table.drop(
            affected_partitions_df.subtract(merged_df.select(*table.keys).distinct())
        )

    affected_partitions_df = journal.keep("touched", get_affected_partitions)
    merged_df = versions_df.unionByName(
        journal.keep("remaining", get_unchanged_rows), allowMissingColumns=True
    )
    journal.run_once("published", publish)
    unaffected_df = table.read().join(
        broadcast_if_small(affected_partitions_df), list(table.keys), "left_anti"
    )
    return merged_df.unionByName(unaffected_df, allowMissingColumns=True).fillna(
        {"origin": "kept"}
    )
