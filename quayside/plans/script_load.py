"""Load ODS tables by running their deployed INSERTs as written, including any joins, aggregations and unions.

Spark runs each INSERT's query once per raw date, with that date's parameters, batching several dates per job. The
loader handles only the write: the LATEST label depends on which dates return rows, so the results are staged first,
then cast to the table's types by position and written together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched

from pyspark.errors import PySparkValueError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, lit

from quayside.functions.dates import DATE_KEYS, split_date
from quayside.functions.layout import RAW_PREFIX
from quayside.functions.text import fold_name, quote_text
from quayside.operators.scripts.deployment import DeployedSpec
from quayside.plans.file_load import select_attached_dates
from quayside.plans.ods_load import (
    OUTCOME_SCHEMA,
    OdsRun,
    failures,
    has_failed,
    build_load_outcomes,
    write_filled_dates,
)
from quayside.plans.scripts import run_insert
from quayside.sources import reports
from quayside.sources.landing import assert_no_hidden_files
from quayside.sources.raw import RawTable
from quayside.sources.specs import OdsColumn
from quayside.workspace import (
    SPARK_ERRORS,
    create_local_df,
    materialize,
    temporary_folder,
    union_concurrently,
    make_unique_name,
)

DATES_PER_JOB = 8
_PLAN_SCHEMA = (
    "interface string, table_no int, exec_date string, "
    "has_data boolean, finished boolean, error_text string, logged_at timestamp_ntz"
)


def _select_raw_dates(
    spark: SparkSession, run: OdsRun, spec: DeployedSpec
) -> list[str]:
    name = run.environment.raw_table(spec.raw_table_name)
    if table := RawTable.in_catalog(spark, name):
        return select_attached_dates(table, table.partitions_by_date(), run.selection)
    dates_df = spark.table(name).select(*DATE_KEYS).distinct()
    return run.selection.among(
        dates_df.agg(collect_set(concat_ws("", *DATE_KEYS))).first()[0]
    )


def _source(spark: SparkSession, run: OdsRun, name: str) -> Callable[[str], DataFrame]:
    """Return a function that reads the full table ``name`` in the run's environment, optimized for one date's query.

    That date is a separate union branch, so Spark prunes the branch with all other files if the query filters on it.
    """
    name = (
        run.environment.raw_table(name)
        if name.startswith(RAW_PREFIX)
        else run.environment.ods_table(name)
    )
    if not (table := RawTable.in_catalog(spark, name)):
        return lambda _: spark.table(name)
    partitions = table.partitions_by_date()
    full_df = table.rows(
        [
            partition
            for date_partitions in partitions.values()
            for partition in date_partitions
        ]
    )

    def read_for_date(day: str) -> DataFrame:
        date_filter = " AND ".join(
            f"{key} = {quote_text(value)}"
            for key, value in zip(DATE_KEYS, split_date(day))
        )
        return (
            table.rows(partitions[day])
            .where(date_filter)
            .union(full_df.where(f"NOT ({date_filter})"))
        )

    return read_for_date


def _cast_to_column_type(value: Column, value_type: str, column: OdsColumn) -> Column:
    cast_via_string = value_type == "string" or column.type.is_text
    converted = (
        column.type.convert(value.cast("string"))
        if cast_via_string
        else value.try_cast(column.type.storage)
    )
    return converted.alias(fold_name(column.name))


def _select_rows_for_date(
    spark: SparkSession,
    run: OdsRun,
    spec: DeployedSpec,
    sources: dict[str, Callable[[str], DataFrame]],
    day: str,
) -> DataFrame:
    """Run the INSERT's query for one date and return ``spec.kept_columns`` plus ``exec_date``."""
    views = {name: make_unique_name("source") for name in sources}
    try:
        for name, source in sources.items():
            source(day).createTempView(views[name])
        ctes = ", ".join(f"{name} AS (TABLE {view})" for name, view in views.items())
        query = f"WITH {ctes} ({spec.query}\n)" if views else spec.query
        country = run.lists.country_of(spec.interface)
        df = run_insert(
            spark, query, day, run.selection.snapshot, country, run.insert_date
        )
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
    # The query may select the load date as an extra last column; the loader populates that column itself.
    if len(df.columns) - len(spec.columns) not in (0, 1):
        raise PySparkValueError(
            f"its INSERT selects {len(df.columns)} values for {len(spec.columns) + 1} columns"
        )
    df = df.toDF(*(f"value_{index}" for index in range(len(df.columns))))
    mappings = (
        (*field, column)
        for field, column in zip(df.dtypes, spec.columns)
        if column in spec.kept_columns
    )
    typed_columns = (
        _cast_to_column_type(col(name), value_type, column)
        for name, value_type, column in mappings
    )
    return df.select(*typed_columns, lit(day).alias("exec_date"))


def _run_script(spark: SparkSession, run: OdsRun, spec: DeployedSpec) -> DataFrame:
    started_at = reports.utc_now()
    dates = []
    plan_rows = []
    try:
        if not (dates := _select_raw_dates(spark, run, spec)):
            return create_local_df(spark, [], OUTCOME_SCHEMA)
        sources = {name: _source(spark, run, name) for name in spec.warehouse_tables}
        with temporary_folder(spark, "selected") as folder:
            for days in batched(dates, DATES_PER_JOB):
                batch_df = reduce(
                    DataFrame.union,
                    (
                        _select_rows_for_date(spark, run, spec, sources, day)
                        for day in days
                    ),
                )
                batch_df.write.parquet(folder, mode="append")
                plan_rows += [
                    (spec.interface, spec.table_no, day, True, False, None, started_at)
                    for day in days
                ]
            plan_df = create_local_df(spark, plan_rows, _PLAN_SCHEMA)
            written_df = write_filled_dates(
                run, spec, spark.read.schema(batch_df.schema).parquet(folder), plan_df
            )
        return materialize(build_load_outcomes(plan_df, written_df), "outcomes")
    except SPARK_ERRORS as error:
        return failures(spark, [spec], dates, error)


def _batch_by_dependencies(
    specs: Sequence[DeployedSpec],
) -> Iterator[list[DeployedSpec]]:
    """Yield batches of specs in topological order. Break dependency cycles by yielding one table at a time."""
    pending = {
        fold_name(spec.table_name): spec
        for spec in sorted(specs, key=lambda spec: spec.table_name)
    }
    while pending:
        ready = [
            name
            for name, spec in pending.items()
            if pending.keys().isdisjoint({*spec.warehouse_tables} - {name})
        ]
        yield [pending.pop(name) for name in ready or list(pending)[:1]]


def run_scripts(
    spark: SparkSession, run: OdsRun, specs: Sequence[DeployedSpec]
) -> DataFrame:
    """Run the scripts and return outcomes in the same format as :func:`quayside.plans.ods_load.load_tables`.

    A failure in one script doesn't stop the others.
    """
    assert_no_hidden_files(spark, run.environment, {spec.interface for spec in specs})

    def load_table(spec: DeployedSpec) -> DataFrame:
        table_run = run.section(spec.table_name)
        return table_run.kept(
            "outcomes", lambda: _run_script(spark, table_run, spec), unless=has_failed()
        )

    outcome_dfs = (
        union_concurrently(spark, load_table, batch, OUTCOME_SCHEMA)
        for batch in _batch_by_dependencies(specs)
    )
    return reduce(
        DataFrame.union, outcome_dfs, create_local_df(spark, [], OUTCOME_SCHEMA)
    )
