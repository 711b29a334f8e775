"""Command-line interface with one subcommand per migration stage and one for the built-in jobs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence, Set
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quayside import queries
from quayside.functions.layout import HISTORIC, LATEST
from quayside.operators.scripts import deployment
from quayside.operators.scripts.corpus import AUDIT_SCHEMA
from quayside.operators.selection import DateSelection
from quayside.plans import migration, scripts, tables
from quayside.plans.ods_load import OdsRun
from quayside.plans.ods_validation import validate_ods_from_files
from quayside.plans.raw_validation import validate_raw
from quayside.sources import kept_catalog, paths
from quayside.sources.environment import STAGES, Environment
from quayside.sources.journal import Journal
from quayside.sources.lists import RunLists, read_interface_list, split_list
from quayside.sources.reports import KO
from quayside.sources.scripts import read_mapping_sheet, read_script_pool
from quayside.sources.specs import OdsSpec, RawSpec, read_ods_specs, read_raw_specs

_log = logging.getLogger(__name__)

# Exit code returned when a validation report contains KO entries.
STEPS_FAILED = 1

Command = Callable[[SparkSession, Namespace], int]


def _build_environment(spark: SparkSession, options: Namespace) -> Environment:
    return Environment.of_stage(options.env, paths.qualify_path(spark, options.root))


def _build_selection(options: Namespace) -> DateSelection:
    return DateSelection(
        options.partitions,
        options.single_date or None,
        getattr(options, "snapshot", LATEST),
    )


def _load_specs(
    spark: SparkSession, options: Namespace, interfaces: Set[str]
) -> tuple[list[RawSpec], list[OdsSpec]]:
    """Load the interfaces' raw and ODS specs from spec tables, converted scripts or legacy scripts."""
    if options.specs:
        all_specs = read_raw_specs(spark, options.specs), read_ods_specs(
            spark, options.specs
        )
        raw_specs, ods_specs = (
            [spec for spec in specs if spec.interface in interfaces]
            for specs in all_specs
        )
        return raw_specs, ods_specs
    environment = _build_environment(spark, options)
    if options.converted:
        corpus = scripts.read_deployed_corpus(spark, environment).only(interfaces)
    else:
        corpus = scripts.organized_corpus(
            spark, environment, options.audit_schema
        ).only(interfaces)
    raw_specs = deployment.raw_specs(corpus)
    return raw_specs, (
        deployment.deployed_specs if options.converted else deployment.ods_specs
    )(corpus, raw_specs)


def _build_ods_run(spark: SparkSession, options: Namespace) -> OdsRun:
    interfaces = read_interface_list(spark, options.interfaces)
    lists = RunLists(interfaces, options.es, options.pt, options.no_copy)
    journal = Journal(spark, options.journal) if options.journal else None
    return OdsRun(
        _build_environment(spark, options),
        lists,
        _build_selection(options),
        str(options.run_date),
        journal,
    )


def _summarize(report: DataFrame) -> int:
    status_counts = dict(report.groupBy("status").count().collect())
    print(
        ", ".join(
            f"{count} {status}" for status, count in sorted(status_counts.items())
        )
    )
    return STEPS_FAILED if KO in status_counts else 0


def _with_catalog_persistence(command: Command) -> Command:
    """Persist the catalog in the environment's directory between commands when there is no metastore."""

    @wraps(command)
    def wrapper(spark: SparkSession, options: Namespace) -> int:
        if not kept_catalog.is_in_memory_catalog(spark):
            return command(spark, options)
        environment = _build_environment(spark, options)
        _log.warning(
            "the catalog is in memory; tables are kept under %s, for these commands only",
            environment.root,
        )
        kept_catalog.restore(spark, environment)
        try:
            return command(spark, options)
        finally:
            kept_catalog.save(spark, environment)

    return wrapper


def _organize(spark: SparkSession, options: Namespace) -> int:
    """Sort the legacy scripts into one folder per interface."""
    sheet = read_mapping_sheet(spark, options.sheet)
    pool = read_script_pool(spark, options.pool)
    scripts.organize(
        sheet, pool, _build_environment(spark, options), options.first_rows
    ).groupBy("outcome").count().show()
    return 0


def _convert(spark: SparkSession, options: Namespace) -> int:
    """Convert the organized scripts and write the six metadata reports."""
    environment = _build_environment(spark, options)
    converted_df = scripts.convert(
        scripts.organized_corpus(spark, environment, options.audit_schema), environment
    )
    print(f"{converted_df.count()} scripts written to {environment.converted_folder}")
    return 0


@_with_catalog_persistence
def _validate_raw(spark: SparkSession, options: Namespace) -> int:
    """Create the raw tables, attach the landed dates, count and report."""
    environment = _build_environment(spark, options)
    interfaces = read_interface_list(spark, options.interfaces)
    specs, _ = _load_specs(spark, options, interfaces)
    report = validate_raw(
        spark,
        environment,
        interfaces,
        specs,
        _build_selection(options),
        run_date=str(options.run_date),
    )
    return _summarize(report)


@_with_catalog_persistence
def _load_ods(spark: SparkSession, options: Namespace) -> int:
    """Create the ODS tables, load the attached dates, count and report."""
    run = _build_ods_run(spark, options)
    _, specs = _load_specs(spark, options, run.lists.run)
    return _summarize(validate_ods_from_files(spark, run, specs))


@_with_catalog_persistence
def _repair(spark: SparkSession, options: Namespace) -> int:
    """Register the partition folders of the raw and ODS tables."""
    raw_specs, ods_specs = _load_specs(
        spark, options, read_interface_list(spark, options.interfaces)
    )
    tables.recover_partitions(
        spark, _build_environment(spark, options), [*raw_specs, *ods_specs]
    )
    return 0


@_with_catalog_persistence
def _migrate(spark: SparkSession, options: Namespace) -> int:
    """Organize, convert, attach and load in one run that can be restarted."""
    sheet = read_mapping_sheet(spark, options.sheet)
    pool = read_script_pool(spark, options.pool)
    return _summarize(
        migration.migrate(
            _build_ods_run(spark, options), sheet, pool, options.audit_schema
        )
    )


def _run_job(spark: SparkSession, options: Namespace) -> int:
    """Run a ready-made job on a folder of input tables."""
    result_df = queries.discover_jobs()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    return 0


def _build_parser() -> ArgumentParser:
    env_args, legacy_args, interface_args, spec_args, date_args, ods_args = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    env_args.add_argument(
        "--root", required=True, help="the folder that holds the environments"
    )
    env_args.add_argument("--env", choices=STAGES, default="dev")
    env_args.add_argument(
        "--audit-schema",
        default=AUDIT_SCHEMA,
        help="legacy statements that name it are left out",
    )
    legacy_args.add_argument(
        "--sheet",
        required=True,
        help="the mapping sheet, a semicolon-separated CSV with header",
    )
    legacy_args.add_argument(
        "--pool",
        required=True,
        help="the folder that the sheet's subdirectories are in",
    )
    interface_args.add_argument(
        "--interfaces",
        default="interfaces.csv",
        help="a CSV without header; its first column counts",
    )
    spec_source_group = spec_args.add_mutually_exclusive_group()
    spec_source_group.add_argument(
        "--converted", action="store_true", help="run the converted scripts as written"
    )
    spec_source_group.add_argument(
        "--specs", help="define tables by raw_specs and ods_specs in this folder"
    )
    date_args.add_argument(
        "--partitions",
        default="latest",
        help="all, latest, or the first YYYYMMDD date to take",
    )
    date_args.add_argument(
        "--single-date",
        help="take only this YYYYMMDD date, whether or not it has landed",
    )
    date_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="the load date; default today",
    )
    ods_args.add_argument(
        "--snapshot",
        choices=(LATEST, HISTORIC),
        default=LATEST,
        help="the label of a single date",
    )
    for name, description in {
        "es": "of Spain",
        "pt": "of Portugal",
        "no-copy": "without source files",
    }.items():
        ods_args.add_argument(
            f"--{name}",
            type=split_list,
            default="",
            help=f"comma-separated interfaces {description}",
        )

    parser = ArgumentParser(
        "quayside", description="Load landed file feeds into a typed ODS and prove it."
    )
    parser.add_argument(
        "--ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    journal_help = (
        "a folder that records progress; give it again to restart the same run"
    )
    add_command("organize", _organize, env_args, legacy_args).add_argument(
        "--first-rows", type=int, help="try only the sheet's top"
    )
    add_command("convert", _convert, env_args)
    add_command(
        "validate-raw", _validate_raw, env_args, interface_args, spec_args, date_args
    )
    add_command(
        "load-ods", _load_ods, env_args, interface_args, spec_args, date_args, ods_args
    ).add_argument("--journal", help=journal_help)
    add_command("repair", _repair, env_args, interface_args, spec_args)
    migrate_parser = add_command(
        "migrate", _migrate, env_args, legacy_args, interface_args, date_args, ods_args
    )
    migrate_parser.add_argument("--journal", required=True, help=journal_help)
    job_parser = add_command("job", _run_job)
    job_parser.add_argument(
        "name",
        choices=sorted(queries.discover_jobs()),
        metavar="name",
        help="one of: %(choices)s",
    )
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without one, its top is shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "partitions" in options:
        try:
            _build_selection(options)
        except ValueError as error:
            parser.error(str(error))
    spark = (
        SparkSession.builder.appName("quayside")
        .config("spark.ui.enabled", options.ui)
        .getOrCreate()
    )
    return options.command(spark, options)
