"""Load ODS tables from landed lines and read back the resulting row counts.

Tables are loaded concurrently, each in a single write covering all its dates. If every table would have to scan the
lines of all interfaces, the lines are first partitioned by interface and then need no further shuffle. Dates and
their outcomes stay on the cluster; the driver only collects each table's first and latest date.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from quayside.functions.dates import exec_date, is_on_or_after, is_in_dates
from quayside.functions.layout import HISTORIC
from quayside.functions.text import is_in
from quayside.operators.loading import build_typed_rows
from quayside.operators.selection import DateSelection, select_dates
from quayside.operators.skew import (
    FEW_SPLITS_BYTES,
    broadcast_if_small,
    repartition_for_write,
    estimate_input_bytes,
    create_lookup_df,
)
from quayside.sources import catalog, reports
from quayside.sources.environment import Environment
from quayside.sources.folders import is_partitioned_by
from quayside.sources.journal import Journal
from quayside.sources.lists import RunLists
from quayside.sources.ods import OdsTable
from quayside.sources.specs import OdsSpec
from quayside.workspace import (
    SPARK_ERRORS,
    summarize_error,
    create_local_df,
    materialize,
    run_concurrently,
    temporary_folder,
)

_log = logging.getLogger(__name__)

# Possible load outcomes for a table and date.
LOADED = "loaded"
EMPTY = "empty"
SKIPPED = "skipped"
FAILED = "failed"

OUTCOME_SCHEMA = (
    "interface string, table_no int, exec_date string, action string, "
    "snapshot string, country string, row_count bigint, error_text string, logged_at timestamp_ntz"
)
_TABLE_KEY = ["interface", "table_no"]
_PARTITION_KEY = [*_TABLE_KEY, "exec_date"]
_LOADED_PARTITION_SCHEMA = "interface string, table_no int, exec_date string, snapshot string, country string, row_count bigint"


def has_failed() -> Column:
    return col("action") == FAILED


@dataclass(frozen=True)
class OdsRun:
    """Parameters of an ODS load. With a ``journal``, the load can be safely restarted, even in append mode."""

    environment: Environment
    lists: RunLists
    selection: DateSelection = DateSelection()
    insert_date: str = field(default_factory=lambda: str(date.today()))
    journal: Journal | None = None

    @property
    def report_path(self) -> str:
        scope = self.selection.report_scope
        return reports.run_report_path(
            self.environment, reports.ODS_REPORT, self.insert_date, scope
        )

    def section(self, name: str) -> OdsRun:
        """Return a copy of this run scoped to the named journal section."""
        return replace(self, journal=self.journal and self.journal.section(name))

    def kept(
        self, step: str, build: Callable[[], DataFrame], unless: Column | None = None
    ) -> DataFrame:
        """Return the result of ``build``, checkpointed in the journal (if any) so a restart gets the same rows."""
        return self.journal.keep(step, build, unless) if self.journal else build()


@dataclass(frozen=True)
class PendingDates:
    """The dates still to load for a table: ``first`` is the earliest, and ``all`` holds every ``exec_date``.

    ``newest`` is the date that gets the run's snapshot label. A previous run may already have loaded it.
    """

    first: str
    newest: str
    all: DataFrame


def _build_load_plan(
    run: OdsRun, lines: DataFrame, specs: Sequence[OdsSpec], finished: DataFrame | None
) -> DataFrame:
    """Return each table's selected dates with ``has_data`` and ``finished``, in one scan that skips the line text."""
    interfaces = {spec.interface for spec in specs}
    candidates_df = lines.where(is_in(interfaces) & run.selection.candidates())
    landed_dates_df = candidates_df.groupBy("interface", exec_date()).agg(
        F.max("line_no").alias("last_line")
    )
    dates = select_dates(landed_dates_df, interfaces, run.selection)
    if run.selection.single_date:
        dates = dates.join(landed_dates_df, ["interface", "exec_date"], "left")
    tables = [
        (
            spec.interface,
            spec.table_no,
            reports.INSERT % spec.table_no,
            spec.raw.header_lines,
        )
        for spec in specs
    ]
    schema = "interface string, table_no int, operation string, header_lines int"
    plan_df = dates.join(
        create_lookup_df(lines.sparkSession, tables, schema), "interface"
    )
    is_finished = lit(False)
    if finished is not None:
        plan_df = plan_df.join(
            finished.withColumn("reported", lit(True)), finished.columns, "left"
        )
        is_finished = isnotnull("reported")
    has_data = (col("last_line") > col("header_lines")).eqNullSafe(True)
    return plan_df.select(
        *_PARTITION_KEY, has_data.alias("has_data"), is_finished.alias("finished")
    )


def _get_pending_dates(
    plan_df: DataFrame, specs: Sequence[OdsSpec]
) -> dict[OdsSpec, PendingDates]:
    """Return the pending dates of each table that has unfinished dates with data lines."""
    pending_date = when(~col("finished"), col("exec_date"))
    date_ranges = (
        plan_df.where("has_data")
        .groupBy(*_TABLE_KEY)
        .agg(F.min(pending_date), F.max("exec_date"))
        .collect()
    )
    bounds_by_table = {
        (interface, table_no): bounds
        for interface, table_no, *bounds in date_ranges
        if bounds[0] is not None
    }

    def get_table_dates(spec: OdsSpec) -> DataFrame:
        is_pending = is_in({spec.interface}) & expr(
            f"table_no = {spec.table_no} AND has_data AND NOT finished"
        )
        return plan_df.where(is_pending).select("exec_date")

    spec_bounds = (
        (spec, bounds_by_table.get((spec.interface, spec.table_no))) for spec in specs
    )
    return {
        spec: PendingDates(*bounds, get_table_dates(spec))
        for spec, bounds in spec_bounds
        if bounds
    }


def _filter_required_lines(
    run: OdsRun, lines: DataFrame, pending: dict[OdsSpec, PendingDates]
) -> DataFrame:
    """Keep each interface's lines from its first pending date on. Later finished dates may determine which is LATEST."""
    first_dates = {}
    for spec, dates in pending.items():
        first_dates[spec.interface] = min(
            dates.first, first_dates.get(spec.interface, dates.first)
        )
    distinct_dates = set(first_dates.values())
    partition_filter = (
        is_in_dates(distinct_dates)
        if run.selection.newest_only
        else is_on_or_after(min(distinct_dates, default=""))
    )
    return (
        lines.where(is_in(first_dates) & run.selection.candidates() & partition_filter)
        .join(
            create_lookup_df(
                lines.sparkSession,
                first_dates.items(),
                "interface string, first_date string",
            ),
            "interface",
        )
        .where(exec_date() >= col("first_date"))
        .select(exec_date(), "line_no", "line_text", "interface")
    )


def _sort_by_interface(lines: DataFrame, staging_path: str) -> DataFrame:
    """Write the lines to ``staging_path``, partitioned by interface and clustered by date, and read them back."""
    # Repartitioning a small input by date as well would only create more small files.
    keys = (
        ["interface"]
        if estimate_input_bytes(lines) < FEW_SPLITS_BYTES
        else ["interface", "exec_date"]
    )
    repartition_for_write(lines, keys).write.partitionBy("interface").parquet(
        staging_path
    )
    return lines.sparkSession.read.schema(lines.schema).parquet(staging_path)


def write_dates(
    run: OdsRun,
    spec: OdsSpec,
    rows: DataFrame,
    dates: PendingDates,
    clustered: bool = False,
    is_resumed: bool = False,
) -> DataFrame:
    """Write typed ``rows`` with load metadata and return row counts for the matching partitions in the date range."""
    table = OdsTable.for_spec(rows.sparkSession, run.environment, spec)
    snapshot = when(col("exec_date") == dates.newest, run.selection.snapshot).otherwise(
        HISTORIC
    )
    country = lit(run.lists.country_of(spec.interface))
    in_date_range = col("exec_date").between(dates.first, dates.newest)
    is_target_partition = (
        in_date_range & (col("snapshot") == snapshot) & (col("country") == country)
    )

    def filter_pending_dates(df: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(dates.all), "exec_date", "left_semi")

    def read_existing_rows() -> DataFrame:
        """Read the pending partitions. On resume, exclude rows the interrupted load wrote but never reported."""
        stored_df = filter_pending_dates(table.read().where(is_target_partition))
        return (
            stored_df.where(~col("insert_date").eqNullSafe(run.insert_date))
            if is_resumed
            else stored_df
        )

    metadata_columns = {
        "insert_date": lit(run.insert_date),
        "snapshot": snapshot,
        "country": country,
    }
    rows = (filter_pending_dates(rows) if is_resumed else rows).withColumns(
        metadata_columns
    )
    if spec.write_mode == "overwrite":
        table.overwrite(rows, clustered=clustered)
    elif run.journal is None:
        table.append(rows, clustered=clustered)
    else:
        # Appending is not idempotent, so overwrite with the checkpointed existing rows plus the new rows.
        existing_df = run.kept(f"before/{spec.table_name}", read_existing_rows)
        table.overwrite(existing_df.unionByName(rows), clustered=clustered)

    counts_df = (
        table.read()
        .where(is_target_partition)
        .groupBy(*table.keys)
        .agg(count("*").alias("row_count"))
    )
    return counts_df.withColumns(
        {"interface": lit(spec.interface), "table_no": lit(spec.table_no)}
    )


def write_filled_dates(
    run: OdsRun,
    spec: OdsSpec,
    rows: DataFrame,
    pending: DataFrame,
    clustered: bool = False,
    is_resumed: bool = False,
) -> DataFrame:
    """Run :func:`write_dates` when some ``pending`` dates may have no rows. Those dates are omitted from the counts."""
    non_empty_dates_df = materialize(
        rows.select("exec_date").distinct(), "filled_dates"
    )
    first_date, latest_date = (
        non_empty_dates_df.coalesce(1)
        .agg(F.min("exec_date"), F.max("exec_date"))
        .first()
    )
    if latest_date is None:
        return create_local_df(rows.sparkSession, [], _LOADED_PARTITION_SCHEMA)
    dates = PendingDates(
        first_date,
        latest_date,
        non_empty_dates_df.join(pending, "exec_date", "left_semi"),
    )
    return write_dates(run, spec, rows, dates, clustered, is_resumed).join(
        non_empty_dates_df, "exec_date"
    )


def build_load_outcomes(plan_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Join planned dates and their ``error_text`` to the loaded partitions. Only this join reveals empty dates."""
    was_pending = expr("has_data AND NOT finished")
    loaded_columns = {
        name: when(was_pending, col(name))
        for name in ("snapshot", "country", "row_count")
    }
    action = (
        when(isnotnull("row_count"), LOADED)
        .when(col("finished"), SKIPPED)
        .when(isnotnull("error_text"), FAILED)
        .otherwise(EMPTY)
    )
    joined_df = plan_df.join(loaded_df, _PARTITION_KEY, "left").withColumns(
        loaded_columns
    )
    return joined_df.select(
        *_PARTITION_KEY,
        action.alias("action"),
        *loaded_columns,
        "error_text",
        "logged_at",
    )


def failures(
    spark: SparkSession,
    specs: Sequence[OdsSpec],
    dates: Sequence[str],
    error: Exception,
) -> DataFrame:
    """Log ``error`` and return a failed outcome for each table and date."""
    _log.warning(
        "%s not loaded: %s",
        ", ".join(spec.table_name for spec in specs),
        summarize_error(error),
    )
    failure_values = (
        FAILED,
        None,
        None,
        None,
        summarize_error(error),
        reports.utc_now(),
    )
    failed_partitions = [
        (spec.interface, spec.table_no, day)
        for spec in specs
        for day in dates or [reports.NOT_APPLICABLE]
    ]
    return create_local_df(
        spark,
        [(*partition, *failure_values) for partition in failed_partitions],
        OUTCOME_SCHEMA,
    )


def load_tables(
    run: OdsRun,
    lines: DataFrame,
    specs: Sequence[OdsSpec],
    finished: DataFrame | None = None,
    listed_at: datetime | None = None,
) -> DataFrame:
    """Load the selected dates of loadable ``specs``; one table's failure doesn't stop the others.

    Returns one :data:`OUTCOME_SCHEMA` row per table and date. Loaded dates include their partition's ``snapshot``,
    ``country`` and ``row_count``; failed dates include ``error_text``. To resume a load, ``finished`` lists the steps
    to skip, by ``interface``, ``operation`` and ``exec_date``. ``listed_at`` is when the source files were listed.
    """
    spark = lines.sparkSession
    logged_at = lit(str(listed_at or reports.utc_now())).cast("timestamp_ntz")
    journal = run.journal or Journal.fresh(spark)
    catalog.ensure_databases(spark, run.environment)
    plan_df = journal.keep(
        "dates",
        lambda: _build_load_plan(run, lines, specs, finished).withColumn(
            "logged_at", logged_at
        ),
    )
    planned_dates = _get_pending_dates(plan_df, specs)
    steps = {spec: f"arrived/{spec.table_name}" for spec in planned_dates}
    pending = {
        spec: dates
        for spec, dates in planned_dates.items()
        if not journal.is_done(steps[spec])
    }
    required_lines = _filter_required_lines(run, lines, pending)
    use_staging = len(
        {spec.interface for spec in pending}
    ) > 1 and not is_partitioned_by(lines, "interface")

    def load_table(spec: OdsSpec) -> str | None:
        try:
            rows = build_typed_rows(required_lines.where(is_in({spec.interface})), spec)
            write_fn, dates = (
                (write_filled_dates, pending[spec].all)
                if spec.is_filtered
                else (write_dates, pending[spec])
            )
            journal.store(
                steps[spec],
                write_fn(run, spec, rows, dates, use_staging, finished is not None),
            )
        except SPARK_ERRORS as error:
            _log.warning(
                "%s was not loaded: %s", spec.table_name, summarize_error(error)
            )
            return summarize_error(error)
        return None

    with temporary_folder(spark, "lines_by_interface") as staging_path:
        if use_staging:
            required_lines = _sort_by_interface(required_lines, staging_path)
        errors = {
            spec: error
            for spec, error in zip(
                pending, run_concurrently(spark, load_table, pending)
            )
            if error
        }
    error_rows = [
        (spec.interface, spec.table_no, error) for spec, error in errors.items()
    ]
    plan_df = plan_df.join(
        create_lookup_df(
            spark, error_rows, "interface string, table_no int, error_text string"
        ),
        _TABLE_KEY,
        "left",
    )
    checkpoint_paths = [
        journal.path(step) for spec, step in steps.items() if spec not in errors
    ]
    return build_load_outcomes(
        plan_df, spark.read.schema(_LOADED_PARTITION_SCHEMA).parquet(*checkpoint_paths)
    )
