"""Scalability tests for scans and shuffles in query plans, and for data skew handling."""

import re
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from quayside import queries, workspace
from quayside.functions.dates import DATE_KEYS
from quayside.operators import skew
from quayside.operators.loading import ACCOUNTS, MOVEMENTS
from quayside.operators.movements import get_latest_versions
from quayside.operators.selection import DateSelection
from quayside.sources import paths
from quayside.sources.lists import RunLists
from quayside.sources.tables import read_table

JOBS = queries.discover_jobs()
ROWS = 30_000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark, as_if_huge, monkeypatch):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    return spark.range(ROWS).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    )


def get_max_partition_share(df):
    return (
        max(count for _, count in df.groupBy(spark_partition_id()).count().collect())
        / ROWS
    )


@pytest.mark.parametrize(
    "name", ["read_raw_tables", "header_drift", "route_files_by_name"]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(
    spark, sample_dir, plan_of, name
):
    assert not re.search(
        r"\bExchange|Python|Arrow|NestedLoop|Cartesian",
        plan_of(JOBS[name](spark, sample_dir)),
    )


def test_snapshot_labelling_avoids_shuffle(spark, sample_dir, plan_of):
    df = MOVEMENTS.ods_rows(
        read_table(spark, sample_dir, "et_movements"),
        RunLists(),
        DateSelection("all"),
        "",
    )
    assert not re.search(r"\bExchange|Window", plan_of(df))


@pytest.mark.parametrize(
    "selection", [DateSelection("latest"), DateSelection(single_date="20220127")]
)
def test_date_filters_are_pushed_down(spark, sample_dir, plan_of, selection):
    df = ACCOUNTS.wanted(
        read_table(spark, sample_dir, "et_accounts"), RunLists(), selection
    )
    assert re.search(
        r"PushedFilters: .*In\(dat_exec_day.*In\(dat_exec_month", plan_of(df)
    )


def test_start_date_filter_is_pushed_down_and_handles_variable_width_keys(
    spark, sample_dir, plan_of
):
    selection = DateSelection("20220115")
    df = ACCOUNTS.wanted(
        read_table(spark, sample_dir, "et_accounts"), RunLists(), selection
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(dat_exec_year,2022.*OrEqual\(dat_exec_day,15",
        plan_of(df),
    )
    dates = ("20211231", "20220114", "20220115", "202201150", "20220201", "2023")
    keys = [
        (text[:i], text[i:j], text[j:])
        for text in dates
        for i, j in combinations(range(10), 2)
    ]
    filtered_df = workspace.create_local_df(
        spark, keys, ", ".join(f"{key} string" for key in DATE_KEYS)
    ).where(selection.candidates())
    assert sorted(filtered_df.collect()) == sorted(
        key for key in keys if "".join(key) >= "20220115"
    )


@pytest.mark.parametrize("name", ["volume_anomalies", "empty_partitions"])
def test_line_counts_prune_text_column(spark, sample_dir, plan_of, name):
    assert "line_text" not in plan_of(JOBS[name](spark, sample_dir))


def test_latest_records_use_partial_window_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    raw_df, ods_df = (
        read_table(spark, sample_dir, name)
        for name in ("et_movements", "ods_movements")
    )
    for df in (
        get_latest_versions(raw_df, ods_df, RunLists(), ""),
        JOBS["partition_status_board"](spark, sample_dir),
    ):
        assert re.search(r"row_number\(\), \d, Partial", plan_of(df))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(0, ROWS, 2).selectExpr("id AS key", "-id AS value")
    joined_df = skew.salted_join(skewed, lookup_df, ["key"], how)
    assert sorted(joined_df.collect(), key=repr) == sorted(
        skewed.join(lookup_df, "key", how).collect(), key=repr
    )
    assert get_max_partition_share(joined_df) < 0.25


def test_repartition_for_write_spreads_hot_key_across_tasks(skewed, monkeypatch):
    monkeypatch.setattr(skew, "TASK_BYTES", 1 << 30)
    repartitioned_df = skew.repartition_for_write(skewed, ["key"])
    assert repartitioned_df.count() == ROWS
    assert get_max_partition_share(repartitioned_df) < 0.2


def test_skewed_running_totals_match_window_sum_and_balance_partitions(skewed):
    df = skewed.fillna(-1).withColumn("amount", col("id") % 5)
    totals_df = skew.with_running_totals(df, ["key"], ["id"], {"before": "amount"})
    running_total = F.sum("amount").over(Window.partitionBy("key").orderBy("id"))
    assert sorted(totals_df.collect()) == sorted(
        df.withColumn("before", running_total - col("amount")).collect()
    )
    assert get_max_partition_share(totals_df) < 0.3


def test_lookup_is_broadcast_only_within_row_limit(spark, skewed, plan_of, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    for row_count, is_broadcast in ((10, True), (11, False)):
        lookup_df = skew.broadcast_if_small(spark.range(row_count).toDF("key"))
        assert lookup_df.count() == row_count
        assert (
            "BroadcastHashJoin" in plan_of(skewed.join(lookup_df, "key"))
        ) == is_broadcast


def test_lookup_over_byte_limit_is_not_broadcast(spark, skewed, plan_of, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 50_000)
    wide_df = skew.create_lookup_df(
        spark, [(1, ["x" * 60_000])], "key bigint, values array<string>"
    )
    for lookup_df in (wide_df, skew.broadcast_if_small(wide_df)):
        assert "BroadcastHashJoin" not in plan_of(skewed.join(lookup_df, "key"))


def test_share_threshold_limits_hot_keys(skewed, monkeypatch):
    assert {key for key, _ in skew.find_hot_keys(skewed, ["key"])} == {0, None}
    monkeypatch.setattr(skew, "HOT_KEY_SHARE", 0.5)
    assert skew.find_hot_keys(skewed, ["key"]) == [(0, ROWS // 3)]


def test_collect_metadata_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_METADATA_ROWS", 3)
    with pytest.raises(ValueError, match="more than 3 tables"):
        workspace.collect_metadata(spark.range(4), "tables")


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = workspace.materialize(spark.range(0, 1, 1, 1), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_cleanup_removes_temporary_folder_and_preserves_existing_paths(spark, tmp_path):
    with workspace.temporary_folder(spark, "copy") as folder:
        workspace.store(spark.range(1), folder)
    assert not paths.exists(spark, folder)
    reserved_paths = paths.ReservedPaths(spark)
    reserved_paths.reserve(str(tmp_path))
    reserved_paths.release(str(tmp_path))
    assert tmp_path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
