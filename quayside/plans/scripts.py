"""Organize the legacy scripts by interface, convert them, and run those that had to be ported in full."""

from __future__ import annotations

import re
from functools import partial
from operator import call

from pyspark.errors import PySparkValueError
from pyspark.sql import DataFrame, SparkSession

from quayside.functions.dates import split_date
from quayside.operators.scripts import catalogue
from quayside.operators.scripts.conversion import (
    ConversionTarget,
    build_converted_scripts,
)
from quayside.operators.scripts.corpus import AUDIT_SCHEMA, Corpus
from quayside.operators.scripts.deployment import build_converted_corpus
from quayside.operators.scripts.mapping import (
    map_scripts_to_interfaces,
    classify_sheet_rows,
    winning_rows,
)
from quayside.sources.environment import Environment
from quayside.sources.reports import write_metadata_report
from quayside.sources.scripts import read_script_folders, write_script_folders
from quayside.workspace import materialize, run_concurrently

_PARAMETER_PATTERN = r"\$\{(\w+)\}"


def organize(
    sheet_df: DataFrame,
    files_df: DataFrame,
    environment: Environment,
    row_limit: int | None = None,
) -> DataFrame:
    """Copy each mapped script into its interface's folder, and return every sheet row's outcome.

    Set ``row_limit`` to process only the first rows of the sheet as a trial run.
    """
    if row_limit is not None:
        sheet_df = sheet_df.orderBy("row_no").limit(row_limit)
    selected_df = winning_rows(sheet_df, files_df)
    write_script_folders(
        map_scripts_to_interfaces(sheet_df, files_df, selected_df),
        environment.scripts_folder,
    )
    return classify_sheet_rows(sheet_df, files_df, selected_df)


def organized_corpus(
    spark: SparkSession, environment: Environment, audit_schema: str = AUDIT_SCHEMA
) -> Corpus:
    """Build a corpus from the scripts in the environment's interface folders. Each file is read only once."""
    scripts_df = materialize(
        read_script_folders(spark, environment.scripts_folder), "scripts"
    )
    return Corpus.of(scripts_df, audit_schema).stored()


def read_deployed_corpus(spark: SparkSession, environment: Environment) -> Corpus:
    """Read the environment's current converted scripts, including any manual corrections."""
    scripts_df = materialize(
        read_script_folders(spark, environment.converted_folder), "scripts"
    )
    return build_converted_corpus(scripts_df).stored()


def convert(
    corpus: Corpus, environment: Environment, target: ConversionTarget | None = None
) -> DataFrame:
    """Write the converted scripts, one folder per interface, and the six metadata reports; return the scripts.

    The scripts reference the environment's databases and folders unless a different ``target`` is given.
    """
    target = target or ConversionTarget(
        environment.root, environment.raw_database, environment.ods_database
    )

    def write_scripts() -> DataFrame:
        scripts_df = materialize(build_converted_scripts(corpus, target), "converted")
        files_df = scripts_df.selectExpr(
            "interface", "output_file AS file_name", "script_text AS body"
        )
        write_script_folders(files_df, environment.converted_folder)
        return scripts_df

    reports = {name: build(corpus) for name, build in catalogue.REPORTS.items()}
    report_writers = [
        partial(write_metadata_report, df, environment, name)
        for name, df in reports.items()
    ]
    return run_concurrently(
        corpus.scripts.sparkSession, call, [write_scripts, *report_writers]
    )[0]


def run_insert(
    spark: SparkSession,
    sql_text: str,
    day: str,
    snapshot: str,
    country: str,
    insert_date: str,
) -> DataFrame:
    """Run a converted or ported statement for the raw date ``day``.

    A placeholder that makes up an entire string literal is bound as a named parameter. Other placeholders are
    substituted into the SQL text, so their values must be plain words or numbers.
    """
    params = {
        "VSNAPSHOT": snapshot,
        "VODATE": day,
        "VCOUNTRY": country,
        "Vinsert_DATE": insert_date,
    }
    params.update(zip(("VODATE_YYYY", "VODATE_MM", "VODATE_DD"), split_date(day)))

    def substitute(match: re.Match) -> str:
        if not re.fullmatch(r"\w+(-\w+)*", params.get(match[1], "")):
            raise PySparkValueError(f"there is no plain value for {match[0]}")
        return params[match[1]]

    return spark.sql(
        re.sub(
            _PARAMETER_PATTERN,
            substitute,
            re.sub(f"'{_PARAMETER_PATTERN}'", r":\1", sql_text),
        ),
        params,
    )
