"""Validation, deduplication and raw-to-ODS reconciliation of card movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    expr,
    isnull,
    length,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from quayside.functions.dates import exec_date
from quayside.functions.layout import LATEST
from quayside.functions.text import is_blank, is_non_empty, names_where
from quayside.functions.typed import ColumnType
from quayside.operators.loading import MOVEMENTS, build_load_metadata_columns
from quayside.operators.selection import known_dates, label_snapshots, get_latest_dates
from quayside.operators.skew import broadcast_if_small, salted_join
from quayside.sources.lists import RunLists
from quayside.sources.ods import FEED_KEYS

MOVEMENT_KEY = ["interface", "movement_id"]

_DATE_KEY = ["interface", "exec_date"]


def rejection_reasons() -> Column:
    """Return the names of a raw movement's invalid columns.

    A column is invalid if it is required but blank, or if the lenient cast would null or truncate it.
    """
    violations = {name: is_blank(name) for name in ("movement_id", "account_id")}
    types = {
        name: ColumnType.parse(declaration)
        for name, declaration in MOVEMENTS.column_types.items()
    }
    for name in ("booked_at", "amount", "instalments"):
        violations[name] = ~is_blank(name) & isnull(types[name].convert(col(name)))
    for name in ("currency", "concept"):
        violations[name] = length(name) > types[name].max_length
    return names_where(violations)


def get_latest_versions(
    raw_df: DataFrame, ods_df: DataFrame, run_lists: RunLists, insert_date: str
) -> DataFrame:
    """Return the latest raw version of each movement as an ODS row to upsert, unless the ODS has a newer one.

    ``origin`` is ``updated`` if the movement already exists in the ODS, otherwise ``inserted``.
    """
    batch_df = MOVEMENTS.wanted(raw_df, run_lists).where(is_non_empty("movement_id"))
    # Spark applies the rank limit within each input task before the shuffle, so hot keys don't cause skew.
    latest_first_window = Window.partitionBy(*MOVEMENT_KEY).orderBy(
        desc("exec_date"), desc("row_id")
    )
    latest_df = batch_df.withColumn(
        "rank", row_number().over(latest_first_window)
    ).where("rank = 1")
    existing_df = ods_df.groupBy(*MOVEMENT_KEY).agg(
        F.max("exec_date").alias("stored_date")
    )
    upserts_df = latest_df.join(existing_df, MOVEMENT_KEY, "left").where(
        "stored_date IS NULL OR stored_date <= exec_date"
    )

    labelled_df = label_snapshots(
        upserts_df,
        get_latest_dates(batch_df.select(*_DATE_KEY).union(ods_df.select(*_DATE_KEY))),
    )
    origin = when(isnull("stored_date"), "inserted").otherwise("updated")
    return labelled_df.select(
        "interface",
        *MOVEMENTS.typed(),
        *build_load_metadata_columns(run_lists, insert_date),
        origin.alias("origin"),
    )


def find_duplicate_movement_keys(raw_df: DataFrame) -> DataFrame:
    """Classify duplicate keys as ``identical``, ``corrected`` on a later date, or in ``conflict`` on the same date.

    Duplicates are detected on the key columns first, so values are compared only for duplicated keys.
    """
    value_columns = ["account_id", "booked_at", "amount", "currency"]
    keyed_df = raw_df.where(is_non_empty("movement_id")).select(
        *MOVEMENT_KEY, *value_columns, exec_date()
    )
    duplicate_keys_df = (
        keyed_df.groupBy(*MOVEMENT_KEY).count().where("count > 1").drop("count")
    )
    version_counts_df = (
        salted_join(keyed_df, duplicate_keys_df, MOVEMENT_KEY, "left_semi")
        .groupBy(*keyed_df.columns)
        .count()
    )
    key_stats_df = version_counts_df.groupBy(*MOVEMENT_KEY).agg(
        F.sum("count").alias("copies"),
        countDistinct(struct(*value_columns)).alias("versions"),
        F.min("exec_date").alias("first_date"),
        F.max("exec_date").alias("last_date"),
        (count("*") > countDistinct("exec_date")).alias("conflicts"),
    )
    duplicate_kind = (
        when(col("versions") == 1, "identical")
        .when(col("conflicts"), "conflict")
        .otherwise("corrected")
    )
    return key_stats_df.withColumn("repeat_kind", duplicate_kind).drop("conflicts")


def ods_partition_counts(ods_df: DataFrame, run_lists: RunLists) -> DataFrame:
    """Return counts per ODS partition with per-date totals, flagging stale snapshot labels and wrong countries."""
    partitions_df = ods_df.groupBy(*FEED_KEYS).agg(
        count("*").alias("row_count"),
        count("insert_date").alias("loaded_count"),
        countDistinct("insert_date").alias("load_days"),
    )
    latest_date = when(col("snapshot") == LATEST, col("exec_date"))
    is_stale = latest_date < F.max(latest_date).over(Window.partitionBy("interface"))
    date_window = Window.partitionBy(*_DATE_KEY)
    return partitions_df.withColumn(
        "stale_latest", coalesce(is_stale, lit(False))
    ).select(
        *FEED_KEYS,
        "row_count",
        "loaded_count",
        F.sum("loaded_count").over(date_window).alias("date_count"),
        "load_days",
        count("*").over(date_window).alias("date_copies"),
        "stale_latest",
        (col("country") != run_lists.country()).alias("wrong_country"),
    )


def reconcile_counts(
    raw_df: DataFrame, ods_df: DataFrame, run_lists: RunLists
) -> DataFrame:
    """Return raw and ODS row counts and total amounts per date, with a ``verdict`` based on the counts."""
    should_load = expr(MOVEMENTS.condition) & run_lists.is_copied()
    raw_totals_df = raw_df.groupBy("interface", exec_date()).agg(
        count("*").alias("raw_count"),
        count_if(should_load).alias("wanted_count"),
        F.sum(when(should_load, *MOVEMENTS.typed("amount"))).alias("wanted_amount"),
    )
    ods_totals_df = ods_df.groupBy(*_DATE_KEY).agg(
        count("*").alias("ods_count"), F.sum("amount").alias("ods_amount")
    )
    metric_columns = (
        "raw_count",
        "wanted_count",
        "ods_count",
        "wanted_amount",
        "ods_amount",
    )
    actual_count = col("ods_count")
    expected_count = col("wanted_count")
    verdict = (
        when(col("raw_count") == 0, "no_raw")
        .when(actual_count == expected_count, "match")
        .when(actual_count == 0, "not_loaded")
        .when(actual_count < expected_count, "short")
        .otherwise("surplus")
    )
    joined_df = raw_totals_df.join(ods_totals_df, _DATE_KEY, "full").select(
        *_DATE_KEY, *(zeroifnull(name).alias(name) for name in metric_columns)
    )
    return joined_df.withColumn("verdict", verdict)


def reconcile_rows(
    raw_df: DataFrame, ods_df: DataFrame, run_lists: RunLists
) -> DataFrame:
    """Return movements whose row counts differ between raw and ODS, for dates present in both."""
    compare_columns = ("movement_id", "account_id", "booked_at", "amount")
    common_dates_df = broadcast_if_small(
        known_dates(raw_df).join(ods_df.select(*_DATE_KEY).distinct(), _DATE_KEY)
    )
    raw_rows_df = MOVEMENTS.wanted(raw_df, run_lists).join(
        common_dates_df, _DATE_KEY, "left_semi"
    )
    ods_rows_df = ods_df.join(common_dates_df, _DATE_KEY, "left_semi")
    return (
        raw_rows_df.select(
            *_DATE_KEY, *MOVEMENTS.typed(*compare_columns), lit(True).alias("is_raw")
        )
        .union(ods_rows_df.select(*_DATE_KEY, *compare_columns, lit(False)))
        .groupBy(*_DATE_KEY, *compare_columns)
        .agg(
            count_if("is_raw").alias("raw_copies"),
            count_if(~col("is_raw")).alias("ods_copies"),
        )
        .where("raw_copies != ods_copies")
    )
