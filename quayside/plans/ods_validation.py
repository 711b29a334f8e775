"""ODS validation: create the typed tables, load the selected dates, count the loaded rows and report each step."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, isnull, lit, when

from quayside.functions.dates import exec_date
from quayside.functions.text import is_in
from quayside.operators.loading import build_typed_rows
from quayside.operators.run_history import get_completed_ods_steps
from quayside.operators.scripts.deployment import DeployedSpec
from quayside.operators.skew import broadcast_if_small
from quayside.plans.file_load import load_attached_files
from quayside.plans.ods_load import EMPTY, FAILED, LOADED, SKIPPED, OdsRun, load_tables
from quayside.plans.script_load import run_scripts
from quayside.plans.tables import create_table
from quayside.session import create_lenient_session
from quayside.sources import catalog, reports
from quayside.sources.reports import KO, NOT_APPLICABLE, OK
from quayside.sources.specs import OdsSpec, loadable
from quayside.workspace import create_local_df, run_concurrently

_STEP_SCHEMA = "interface string, table_no int, operation string, status string, error_text string, logged_at timestamp_ntz"
_ENTRY_COLUMNS = (
    "report_type",
    "interface",
    "table_no",
    "exec_date",
    "operation",
    "status",
    "error_text",
)


class _TableSetupResult(NamedTuple):
    """A table's CREATE timestamp, its CREATE error and any error that prevents loading. Errors are None on success."""

    spec: OdsSpec
    logged_at: datetime
    create_fault: str | None
    load_fault: str | None


def _build_setup_entries(
    run: OdsRun, interface: str, setup_results: Sequence[_TableSetupResult]
) -> Iterator[tuple]:
    """Yield report entries for an interface's CREATE statements and for INSERTs that are not attempted."""
    for spec, logged_at, error, _ in setup_results:
        yield interface, spec.table_no, reports.CREATE_ODS % spec.table_no, (
            KO if error else OK
        ), error, logged_at
    now = reports.utc_now()
    if not setup_results:
        yield interface, None, reports.NO_ODS_CREATE, KO, "no ODS table is declared", now

    results_with_insert = [
        result for result in setup_results if result.spec.write_mode is not None
    ]
    if interface in run.lists.no_copy:
        yield interface, 1, reports.INSERT % 1, OK, "the interface is listed as having no source files", now
    elif not results_with_insert:
        yield interface, None, reports.NO_INSERT, KO, "no INSERT is declared", now
    else:
        for spec, *_, error in results_with_insert:
            if error:
                yield interface, spec.table_no, reports.INSERT % spec.table_no, KO, error, now


def _build_load_entries(outcomes_df: DataFrame) -> DataFrame:
    """Convert :func:`load_tables` outcomes to report entries. A date that loads no rows counts as a failure."""
    action = col("action")
    error_text = (
        when(action == EMPTY, "the partition holds no rows after the load")
        .when(action == SKIPPED, "an earlier run has loaded the partition")
        .when(action == FAILED, col("error_text"))
    )
    return outcomes_df.withColumns(
        {
            "report_type": lit(reports.ODS_REPORT),
            "operation": format_string(reports.INSERT, "table_no"),
            "status": when(action.isin(LOADED, SKIPPED), OK).otherwise(KO),
            "error_text": error_text,
        }
    )


def _write_report(run: OdsRun, steps_df: DataFrame) -> None:
    was_executed = coalesce(col("action") != SKIPPED, isnull("error_text"))
    reports.write_run_report(steps_df, run.report_path, was_executed)


def _validate(
    spark: SparkSession,
    run: OdsRun,
    specs: Sequence[OdsSpec],
    load_fn: Callable[[list[OdsSpec]], DataFrame],
    from_catalog: bool = False,
) -> DataFrame:
    def set_up_table(spec: OdsSpec) -> _TableSetupResult:
        logged_at = reports.utc_now()
        create_error = create_table(spark, run.environment, spec)
        load_error = spec.load_fault or create_error
        if (
            not load_error
            and from_catalog
            and not spark.catalog.tableExists(
                run.environment.raw_table(spec.raw_table_name)
            )
        ):
            load_error = f"its raw table {spec.raw_table_name} is not in the catalog"
        return _TableSetupResult(spec, logged_at, create_error, load_error)

    catalog.ensure_databases(spark, run.environment)
    selected_specs = [spec for spec in specs if spec.interface in run.lists.run]
    setup_results = run_concurrently(spark, set_up_table, selected_specs)
    results_by_interface = defaultdict(list)
    for result in setup_results:
        results_by_interface[result.spec.interface].append(result)
    entries = (
        entry
        for interface in run.lists.run
        for entry in _build_setup_entries(
            run, interface, results_by_interface[interface]
        )
    )
    undated_df = create_local_df(spark, entries, _STEP_SCHEMA)
    loadable_specs = [
        spec
        for spec, *_, error in setup_results
        if not error and spec.interface not in run.lists.no_copy
    ]
    outcomes_df = load_fn(loadable_specs)

    if from_catalog or run.selection.newest_only:
        inserts = [
            (spec.interface, spec.table_no, reports.INSERT % spec.table_no)
            for spec in loadable_specs
        ]
        no_data_failure = (
            KO,
            "its raw table has no line on any selected date",
            reports.utc_now(),
        )
        no_data_df = create_local_df(
            spark, [(*insert, *no_data_failure) for insert in inserts], _STEP_SCHEMA
        )
        undated_df = undated_df.union(
            no_data_df.join(outcomes_df, ["interface", "table_no"], "left_anti")
        )
    undated_df = undated_df.withColumns(
        {"report_type": lit(reports.ODS_REPORT), "exec_date": lit(NOT_APPLICABLE)}
    )
    steps_df = _build_load_entries(outcomes_df).unionByName(
        undated_df, allowMissingColumns=True
    )
    _write_report(run, steps_df)
    return steps_df.select(
        *_ENTRY_COLUMNS, "snapshot", "country", "row_count", "action"
    )


def validate_ods(run: OdsRun, lines: DataFrame, specs: Sequence[OdsSpec]) -> DataFrame:
    """Create the ODS tables of the run's interfaces, load them from ``lines``, then write and return the report."""
    return _validate(lines.sparkSession, run, specs, partial(load_tables, run, lines))


def validate_ods_from_files(
    spark: SparkSession, run: OdsRun, specs: Sequence[OdsSpec]
) -> DataFrame:
    """Like :func:`validate_ods`, but read the catalog's raw tables. Specs may contain legacy SQL or full queries.

    A table fails in every mode if its raw table is missing or has no date to load.
    """
    lenient_spark = create_lenient_session(spark)
    run = replace(
        run, journal=run.journal and replace(run.journal, spark=lenient_spark)
    )

    def load(loadable_specs: list[OdsSpec]) -> DataFrame:
        script_specs = [
            spec for spec in loadable_specs if isinstance(spec, DeployedSpec)
        ]
        declarative_specs = [
            spec for spec in loadable_specs if not isinstance(spec, DeployedSpec)
        ]
        return run_scripts(lenient_spark, run, script_specs).union(
            load_attached_files(lenient_spark, run, declarative_specs)
        )

    report_df = _validate(lenient_spark, run, specs, load, from_catalog=True)
    # The caller's session may have cached stale file listings for these tables.
    for table in (run.environment.ods_table(spec.table_name) for spec in specs):
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
    return report_df


def get_loaded_lines(
    run: OdsRun, lines: DataFrame, spec: OdsSpec, report_df: DataFrame
) -> DataFrame:
    """Return the rows that :func:`validate_ods` reports as loaded into a table, with ``file_id`` and ``line_no``."""
    matches_interface = is_in({spec.interface})
    is_loaded = col("action") == LOADED
    loaded_df = report_df.where(
        matches_interface
        & is_loaded
        & (col("operation") == reports.INSERT % spec.table_no)
    )
    metadata_df = loaded_df.select(
        "interface",
        lit(run.insert_date).alias("insert_date"),
        "snapshot",
        "exec_date",
        "country",
    )
    typed_df = build_typed_rows(
        lines.where(matches_interface).withColumn("exec_date", exec_date()),
        spec,
        "file_id",
        "line_no",
    )
    return typed_df.join(broadcast_if_small(metadata_df), "exec_date")


def resume_ods_load(
    run: OdsRun, lines: DataFrame, specs: Sequence[OdsSpec], entries_df: DataFrame
) -> DataFrame:
    """Resume an interrupted load, skipping dates whose latest report entry is a success.

    ``run`` must have the interrupted load's parameters, including ``insert_date``, which distinguishes its appended
    but unreported rows from older ones. Snapshot labels match those of an uninterrupted load. Each table is recorded
    in the journal on completion, so this job is also restartable. Returns the outcome for each table and date.
    """
    if run.journal is None:
        raise ValueError("resuming needs a journal")
    loadable_specs = [
        spec for spec in loadable(specs) if spec.interface in run.lists.to_load
    ]
    outcomes_df = load_tables(
        run, lines, loadable_specs, get_completed_ods_steps(entries_df)
    )
    _write_report(run, _build_load_entries(outcomes_df))
    return outcomes_df.drop("error_text", "logged_at")
