"""Restartable end-to-end migration: organize and convert scripts, attach partitions, load tables and report."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.functions.layout import ODS_PREFIX, numbered_name
from quayside.functions.text import is_in
from quayside.operators.scripts import deployment
from quayside.operators.scripts.corpus import AUDIT_SCHEMA, Corpus
from quayside.plans.ods_load import LOADED, OdsRun, has_failed
from quayside.plans.ods_validation import validate_ods_from_files
from quayside.plans.raw_validation import validate_raw
from quayside.plans.scripts import convert, organize, organized_corpus
from quayside.sources.specs import RawSpec


def migrate(
    run: OdsRun, sheet: DataFrame, files_df: DataFrame, audit_schema: str = AUDIT_SCHEMA
) -> DataFrame:
    """Migrate the run's interfaces from legacy scripts and landing files to loaded ODS tables.

    Returns the ODS validation report. A restart with the same journal skips completed stages and does not duplicate
    rows, but retries tables whose load raised an error.
    """
    if run.journal is None:
        raise ValueError("a migration needs a journal")
    spark = sheet.sparkSession
    journal = run.journal
    environment = run.environment
    interfaces = run.lists.to_load

    @cache
    def get_corpus() -> Corpus:
        return organized_corpus(spark, environment, audit_schema)

    @cache
    def get_raw_specs() -> list[RawSpec]:
        return deployment.raw_specs(get_corpus().only(interfaces))

    def attach_partitions() -> None:
        specs, selection = get_raw_specs(), run.selection
        validate_raw(
            spark,
            environment,
            interfaces,
            specs,
            selection,
            run_date=run.insert_date,
            stop_at_fault=False,
        )

    def load_ods_tables() -> DataFrame:
        specs = deployment.ods_specs(get_corpus().only(interfaces), get_raw_specs())
        return validate_ods_from_files(spark, run.section("tables"), specs)

    journal.run_once(
        "organize",
        lambda: organize(sheet.where(is_in(interfaces)), files_df, environment),
    )
    journal.run_once("convert", lambda: convert(get_corpus(), environment))
    journal.run_once("attach", attach_partitions)
    return journal.keep("load", load_ods_tables, unless=has_failed())


def get_loaded_partitions(report_df: DataFrame) -> DataFrame:
    """Return the partitions marked as loaded in an ODS validation report, with their table names and row counts."""
    table_name = numbered_name(ODS_PREFIX, "table_no").alias("table_name")
    loaded_df = report_df.where(col("action") == LOADED)
    return loaded_df.select(
        "interface", table_name, "exec_date", "snapshot", "country", "row_count"
    )
