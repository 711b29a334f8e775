"""Test the stored output of loads and validators, including reruns, crash recovery and corrupt input files."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from quayside.operators.selection import DateSelection
from quayside.plans import compaction, ods_load
from quayside.plans.ods_load import OdsRun, load_tables
from quayside.plans.ods_validation import resume_ods_load, validate_ods
from quayside.plans.proof import ReconciliationError
from quayside.sources import catalog
from quayside.sources.journal import Journal
from quayside.sources.landing import list_landed_files, read_landed_lines
from quayside.sources.lists import RunLists, read_run_lists
from quayside.sources.ods import OdsTable
from quayside.sources.specs import (
    OdsColumn,
    OdsSpec,
    RawSpec,
    read_ods_specs,
    read_raw_specs,
)
from quayside.sources.tables import SCHEMAS, read_table
from quayside.workspace import create_local_df
from tests.expected.data import folder, load
from tests.expected.loads import load_ods_all
from tests.helpers import (
    Stop,
    assert_rows,
    local_path,
    simulate_crash,
    read_data_files,
    write_texts,
)

DAY, DAY_BEFORE = "2022-02-01", "2022-01-31"
RAW_SPEC = RawSpec("1", 1, ";", 1, ("periodid", "Amount", "at"))
COLUMNS = (
    OdsColumn("PeriodId", "int"),
    OdsColumn("at", "timestamp"),
    OdsColumn("AMOUNT", "decimal(4,1)"),
)
OVERWRITE_SPEC = OdsSpec("1", 1, COLUMNS, RAW_SPEC, "overwrite")
APPEND_SPEC = OdsSpec("1", 2, COLUMNS, RAW_SPEC, "append")
ROWS = [
    (datetime(2022, 3, 27, 2, 30), Decimal("1.3"), DAY, "HISTORIC", "20220103", "ES"),
    (None, None, DAY, "LATEST", "20220104", "ES"),
]
EARLIER_ROWS = [(*row[:2], DAY_BEFORE, *row[3:]) for row in ROWS]


@pytest.fixture
def lines(spark):
    lines_by_day = {
        "03": ["header", "1;1.25;2022-03-27 02:30:00"],
        "04": ["header", "1;1000;never"],
        "05": ["header"],
    }
    rows = [
        (int(day), line_no, "1", "2022", "01", day, text)
        for day in lines_by_day
        for line_no, text in enumerate(lines_by_day[day], 1)
    ]
    return create_local_df(spark, rows, SCHEMAS["landed_lines"])


@pytest.fixture
def run(environment):
    return OdsRun(
        environment,
        RunLists(run=frozenset("1"), es=frozenset("1")),
        DateSelection("all"),
        DAY,
    )


def stored(spark, run, spec):
    return OdsTable.for_spec(spark, run.environment, spec).read()


def test_reload_respects_spec_write_mode(spark, run, lines):
    for _ in range(2):
        validate_ods(run, lines, [OVERWRITE_SPEC, APPEND_SPEC])
    assert stored(spark, run, OVERWRITE_SPEC).columns == [
        "at",
        "amount",
        "insert_date",
        "snapshot",
        "exec_date",
        "country",
    ]
    assert_rows(stored(spark, run, OVERWRITE_SPEC), ROWS)
    assert_rows(stored(spark, run, APPEND_SPEC), ROWS * 2)


def test_backfill_does_not_rewrite_other_partitions(spark, run, lines):
    load_tables(run, lines, [OVERWRITE_SPEC])
    files_before = read_data_files(run.environment.ods_folder(OVERWRITE_SPEC))
    load_tables(
        replace(
            run, selection=DateSelection(single_date="20220103", snapshot="HISTORIC")
        ),
        lines,
        [OVERWRITE_SPEC],
    )
    files_after = read_data_files(run.environment.ods_folder(OVERWRITE_SPEC))
    assert [
        name.rpartition("/")[0] for name in files_before if name in files_after
    ] == ["snapshot=LATEST/exec_date=20220104/country=ES"]
    assert_rows(stored(spark, run, OVERWRITE_SPEC), ROWS)


def test_empty_load_is_reported_despite_existing_rows(run, lines):
    load_tables(run, lines, [OVERWRITE_SPEC])
    outcomes_df = load_tables(
        run, lines, [replace(OVERWRITE_SPEC, filter_field="periodid", filter_value="2")]
    )
    assert {row.action for row in outcomes_df.collect()} == {"empty"}


def test_one_failing_table_does_not_stop_the_others(spark, run, lines):
    report_df = validate_ods(
        run,
        lines,
        [
            replace(OVERWRITE_SPEC, condition="assert_true(at = '') IS NULL"),
            APPEND_SPEC,
        ],
    )
    assert_rows(
        report_df.where("operation = 'INSERT 1'").select("status"), [("KO",)] * 3
    )
    (error_text,) = {
        row.error_text for row in report_df.where("operation = 'INSERT 1'").collect()
    }
    assert "is not true" in error_text and "\n" not in error_text
    assert_rows(stored(spark, run, APPEND_SPEC), ROWS)


@pytest.mark.parametrize(
    "stop",
    [
        (OdsTable, "overwrite", "before"),
        (OdsTable, "overwrite", "after"),
        (Journal, "store", "after"),
    ],
)
def test_restart_appends_rows_exactly_once(spark, run, lines, stop):
    specs = [OVERWRITE_SPEC, APPEND_SPEC]
    empty_report_df = create_local_df(spark, [], SCHEMAS["run_reports"])
    load_tables(replace(run, insert_date=DAY_BEFORE), lines, specs)
    journaled_run = replace(run, journal=Journal.fresh(spark))
    with simulate_crash(*stop), pytest.raises(Stop):
        resume_ods_load(journaled_run, lines, specs, empty_report_df)
    outcomes = resume_ods_load(journaled_run, lines, specs, empty_report_df).collect()
    with simulate_crash(OdsTable, "overwrite", "before"):
        assert_rows(
            resume_ods_load(journaled_run, lines, specs, empty_report_df), outcomes
        )
    assert_rows(stored(spark, run, OVERWRITE_SPEC), ROWS)
    assert_rows(stored(spark, run, APPEND_SPEC), EARLIER_ROWS + ROWS)


def test_resume_replaces_unreported_rows_from_unjournaled_append(spark, run, lines):
    load_tables(replace(run, insert_date=DAY_BEFORE), lines, [APPEND_SPEC])
    with simulate_crash(OdsTable, "append", "after"), pytest.raises(Stop):
        validate_ods(run, lines, [APPEND_SPEC])
    empty_report_df = create_local_df(spark, [], SCHEMAS["run_reports"])
    resume_ods_load(
        replace(run, journal=Journal.fresh(spark)),
        lines,
        [APPEND_SPEC],
        empty_report_df,
    )
    assert_rows(stored(spark, run, APPEND_SPEC), EARLIER_ROWS + ROWS)


def test_skips_sort_when_lines_are_partitioned_by_interface(
    spark, odd_dir, run, tmp_path
):
    read_table(spark, odd_dir, "landed_lines").write.partitionBy("interface").parquet(
        f"{tmp_path}/landed_lines.parquet"
    )
    lines_df = read_table(spark, str(tmp_path), "landed_lines")
    specs = read_ods_specs(spark, odd_dir)
    with simulate_crash(ods_load, "_sort_by_interface", "before"):
        report_df = validate_ods(
            replace(run, lists=read_run_lists(spark, odd_dir)), lines_df, specs
        )
    assert_rows(report_df.drop("table_no", "action"), load_ods_all(load(odd_dir)))


def test_resume_writes_only_pending_dates_and_preserves_snapshot_labels(
    spark, run, lines
):
    completed_entries = [
        (1, 1, "ODS", "1", "20220104", "INSERT 1", "OK", None, None, None, "1")
    ]
    spec = replace(OVERWRITE_SPEC, filter_field="periodid", filter_value="1")
    resume_ods_load(
        replace(run, journal=Journal.fresh(spark)),
        lines,
        [spec],
        create_local_df(spark, completed_entries, SCHEMAS["run_reports"]),
    )
    assert_rows(stored(spark, run, spec), ROWS[:1])


def test_line_numbers_are_consecutive_across_file_splits(spark, environment):
    texts = ["" if i % 7 == 0 else f"line é {i}" for i in range(500)]
    date_folder = environment.date_folder("1", "2022", "01", "03")
    write_texts(local_path(date_folder), {"a+b %.csv": "\n".join(texts) + "\n"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        lines_df = read_landed_lines(spark, environment, [date_folder])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    joined_df = lines_df.join(
        list_landed_files(spark, environment, ["1", "absent"]), "file_id"
    )
    assert_rows(joined_df.select("line_no", "line_text"), enumerate(texts, 1))


def test_compaction_splits_large_date_partitions_and_overwrites_output(
    spark, odd_dir, tmp_path
):
    lines_df = read_table(spark, odd_dir, "landed_lines")
    specs = read_raw_specs(spark, odd_dir)
    output_dir = str(tmp_path / "out")
    split_stats = compaction.compact(
        lines_df, specs, output_dir, file_bytes=100
    ).collect()
    assert any(row.files_after > 1 for row in split_stats)
    assert all(1 <= row.files_after <= row.files_before for row in split_stats)
    default_stats = compaction.compact(lines_df, specs, output_dir).collect()
    files = read_data_files(output_dir)
    assert (
        len(files)
        == sum(row.files_after for row in default_stats)
        < sum(row.files_after for row in split_stats)
    )
    assert sum(content.count(b"\n") for content in files.values()) == sum(
        row.line_count for row in default_stats
    )


def test_compaction_fails_on_reconciliation_mismatch(spark, tmp_path):
    lines_df = create_local_df(
        spark, [(1, 2, "1", "2022", "01", "03", "two\nlines")], SCHEMAS["landed_lines"]
    )
    with pytest.raises(ReconciliationError):
        compaction.compact(lines_df, [RAW_SPEC], str(tmp_path / "out"))
