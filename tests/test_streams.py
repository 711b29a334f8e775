"""Streams that are fed out of order, stopped and restarted."""

import pytest
from pyspark.errors import StreamingQueryException

from quayside.queries import streams
from quayside.sources.lists import read_run_lists
from quayside.sources.tables import stream_table
from quayside.streaming import tables
from quayside.streaming.feeds import MovementStreamLoader
from quayside.workspace import create_local_df
from tests.expected import streams as expected
from tests.expected.data import LOAD_DATE, Data
from tests.helpers import Stop, assert_rows, simulate_crash
from tests.odd_data import generate_edge_case_tables, write_table, write_tables

SOURCES = {
    "stream_partition_arrivals": "landed_files",
    "stream_delivery_sessions": "landed_files",
    "stream_validate_lines": "landed_lines",
    "stream_load_movements": "et_movements",
    "stream_upsert_accounts": "et_accounts",
}


@pytest.mark.parametrize("name", SOURCES)
def test_the_table_is_right_after_every_batch_and_restart(spark, tmp_path, name):
    inputs = generate_edge_case_tables()
    rows = inputs.pop(SOURCES[name])
    data_dir = write_tables(tmp_path, inputs)

    def catch_up():
        return getattr(streams, name)(spark, data_dir, str(tmp_path / "state"))

    for part, stop in enumerate([None, "before", "after", None]):
        write_table(tmp_path, SOURCES[name], rows[part::4], part)
        if stop:
            with simulate_crash(tables.Versions, "publish", stop), pytest.raises(
                StreamingQueryException, match=Stop.__name__
            ):
                catch_up()
        assert_rows(catch_up(), getattr(expected, name)(Data(data_dir)))
    assert_rows(catch_up(), getattr(expected, name)(Data(data_dir)))


def test_a_running_stream_takes_a_backlog_in_several_batches(spark, tmp_path):
    inputs = generate_edge_case_tables()
    rows = inputs.pop("et_movements")
    data_dir = write_tables(tmp_path, inputs)
    for part in range(3):
        write_table(tmp_path, "et_movements", rows[part::3], part)
    raw = stream_table(spark, data_dir, "et_movements", files_per_batch=1)
    load = MovementStreamLoader(
        raw, read_run_lists(spark, data_dir), LOAD_DATE, str(tmp_path / "state")
    )
    query = load.start(processingTime="0 seconds")
    try:
        query.processAllAvailable()
        table = load.read().drop(
            "card_number", "currency", "instalments", "movement_type", "concept"
        )
        assert_rows(table, expected.stream_load_movements(Data(data_dir)))
    finally:
        query.stop()
    assert load.versions.newest() == 2
    load.publish_view("streamed_movements")
    assert_rows(spark.table("streamed_movements"), load.read().collect())


def test_only_versions_of_the_same_run_are_removed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 1)
    rows = create_local_df(spark, [(1,)], "value int")
    tables.Versions(spark, str(tmp_path), rows.schema).publish(0, rows)
    restarted = tables.Versions(spark, str(tmp_path), rows.schema)
    for version in (1, 2, 3):
        restarted.publish(version, rows)
    assert sorted(path.name for path in tmp_path.glob("[0-9]*")) == [
        "0",
        "0.done",
        "3",
        "3.done",
    ]
