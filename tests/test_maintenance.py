"""Test maintenance of the movements ODS table for idempotency, crash recovery and partition isolation."""

import pytest

from quayside.functions.dates import DATE_KEYS
from quayside.operators.loading import MOVEMENTS
from quayside.operators.selection import DateSelection
from quayside.plans import maintenance
from quayside.plans.quarantine import load_movements_strictly
from quayside.sources.journal import Journal
from quayside.sources.lists import read_run_lists
from quayside.sources.ods import OdsTable
from quayside.sources.tables import read_table
from tests.expected import feeds as expected
from tests.expected.data import LOAD_DATE, load
from tests.helpers import Stop, assert_rows, simulate_crash, read_data_files

CRASH_POINTS = [("overwrite", "before"), ("overwrite", "after"), ("drop", "after")]


@pytest.fixture
def table(spark, odd_dir, environment):
    movements_df = read_table(spark, odd_dir, "ods_movements")
    table = OdsTable.shaped_like(
        movements_df, environment, "movements", location=environment.path("movements")
    )
    table.overwrite(movements_df)
    return table


@pytest.fixture
def raw(spark, odd_dir):
    return read_table(spark, odd_dir, "et_movements")


@pytest.fixture
def lists(spark, odd_dir):
    return read_run_lists(spark, odd_dir)


def get_segment_files(environment, path_segment):
    files = {
        name: content
        for name, content in read_data_files(environment.root).items()
        if path_segment in name
    }
    assert files
    return files


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_demotion_recovers_from_crash_and_is_idempotent(
    odd_dir, environment, table, stop
):
    unaffected_files = get_segment_files(environment, "/snapshot=latest/")
    with simulate_crash(OdsTable, *stop), pytest.raises(Stop):
        maintenance.demote_stale_latest(table)
    maintenance.demote_stale_latest(table)
    files = read_data_files(environment.root)
    table.register_folders()
    assert maintenance.demote_stale_latest(table).isEmpty()
    assert read_data_files(environment.root) == files
    assert get_segment_files(environment, "/snapshot=latest/") == unaffected_files
    assert_rows(
        table.read().groupBy(*table.keys).count(),
        [row[:5] for row in expected.demote_stale_latest(load(odd_dir))],
    )


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_merge_recovers_from_crash(
    spark, odd_dir, environment, table, raw, lists, stop
):
    unaffected_files = get_segment_files(environment, "/interface=9/")
    journal = Journal.fresh(spark)
    with simulate_crash(OdsTable, *stop), pytest.raises(Stop):
        maintenance.merge_movements(table, raw, lists, LOAD_DATE, journal)
    merged_df = maintenance.merge_movements(table, raw, lists, LOAD_DATE, journal)
    columns = (
        "interface",
        "movement_id",
        "account_id",
        "booked_at",
        "amount",
        "insert_date",
        "exec_date",
        "country",
    )
    assert_rows(
        merged_df.select(*columns, "origin"), expected.upsert_movements(load(odd_dir))
    )
    table.register_folders()
    assert_rows(
        table.read().select(*columns),
        [row[:-1] for row in expected.upsert_movements(load(odd_dir))],
    )
    assert get_segment_files(environment, "/interface=9/") == unaffected_files


def test_merge_is_idempotent(spark, table, raw, lists):
    maintenance.merge_movements(table, raw, lists, LOAD_DATE, Journal.fresh(spark))
    first_merge_rows = table.read().collect()
    maintenance.merge_movements(table, raw, lists, LOAD_DATE, Journal.fresh(spark))
    assert_rows(table.read(), first_merge_rows)


def test_loading_raw_date_partitions_is_idempotent(
    spark, odd_dir, environment, raw, lists, tmp_path
):
    raw.where("dat_exec_year != ''").write.partitionBy(*DATE_KEYS).parquet(
        f"{tmp_path}/et_movements.parquet"
    )
    ods_df = MOVEMENTS.ods_rows(
        read_table(spark, str(tmp_path), "et_movements"),
        lists,
        DateSelection("all"),
        LOAD_DATE,
    )
    table = OdsTable.shaped_like(ods_df, environment, "movements")
    for _ in range(2):
        table.overwrite(ods_df)
        assert_rows(
            table.read().select(*ods_df.columns),
            [row for row in expected.load_movements(load(odd_dir)) if row[-2]],
        )


def test_strict_load_preserves_raw_values_of_rejected_rows(
    spark, odd_dir, environment, raw, lists
):
    rejected_df = load_movements_strictly(raw, lists, environment, LOAD_DATE)
    assert_rows(
        rejected_df.select(*raw.columns),
        raw.join(rejected_df, "row_id", "left_semi").collect(),
    )
    valid_df = spark.read.parquet(environment.path(f"strict/{LOAD_DATE}/movements"))
    assert 0 < valid_df.count() == len(load(odd_dir).wanted) - rejected_df.count()
