"""Load ODS tables directly from the files of raw table partitions registered in the catalog."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence, Set
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.operators.selection import DateSelection
from quayside.plans.ods_load import (
    OUTCOME_SCHEMA,
    OdsRun,
    failures,
    has_failed,
    load_tables,
)
from quayside.sources import reports
from quayside.sources.landing import assert_no_hidden_files
from quayside.sources.raw import Attached, RawTable
from quayside.sources.specs import OdsSpec, RawSpec
from quayside.workspace import SPARK_ERRORS, union_concurrently


def select_attached_dates(
    table: RawTable, partitions: Mapping[str, Set[Attached]], selection: DateSelection
) -> list[str]:
    """Return the selected dates in ``partitions``. With ``newest_only``, return only the latest non-empty date."""
    if not selection.newest_only:
        return selection.among(partitions)
    return list(
        islice(
            (
                day
                for day in sorted(partitions, reverse=True)
                if table.has_lines(partitions[day])
            ),
            1,
        )
    )


def _load_from_raw_table(
    spark: SparkSession, run: OdsRun, raw_spec: RawSpec, specs: Sequence[OdsSpec]
) -> DataFrame:
    listed_at, dates = reports.utc_now(), []
    try:
        table = RawTable.for_spec(spark, run.environment, raw_spec)
        partitions = table.partitions_by_date()
        dates = select_attached_dates(table, partitions, run.selection)
        lines = table.lines(
            [partition for day in dates for partition in partitions[day]]
        )
        return load_tables(
            run,
            lines.withColumn("interface", lit(raw_spec.interface)),
            specs,
            listed_at=listed_at,
        )
    except SPARK_ERRORS as error:
        return failures(spark, specs, dates, error)


def load_attached_files(
    spark: SparkSession, run: OdsRun, specs: Sequence[OdsSpec]
) -> DataFrame:
    """Run :func:`quayside.plans.ods_load.load_tables` on the files in the landing area.

    Raw tables are read concurrently, for the selected dates only. An unreadable file fails only its own interface.
    """
    assert_no_hidden_files(spark, run.environment, {spec.interface for spec in specs})
    specs_by_raw_table = defaultdict(list)
    for spec in specs:
        specs_by_raw_table[spec.raw].append(spec)

    def load(raw_spec: RawSpec) -> DataFrame:
        table_run = run.section(raw_spec.table_name)
        return table_run.kept(
            "outcomes",
            lambda: _load_from_raw_table(
                spark, table_run, raw_spec, specs_by_raw_table[raw_spec]
            ),
            unless=has_failed(),
        )

    return union_concurrently(spark, load, specs_by_raw_table, OUTCOME_SCHEMA)
