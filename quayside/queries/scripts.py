"""Jobs that analyze and convert the legacy scripts. All read ``mapping_sheet`` and ``script_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.operators.scripts import (
    catalogue,
    conversion,
    corpus,
    encryption,
    lineage,
    mapping,
    porting,
    review,
)
from quayside.operators.scripts.corpus import Corpus
from quayside.plans.scripts import convert, organized_corpus
from quayside.sources.environment import Environment
from quayside.sources.reports import write_metadata_report
from quayside.sources.scripts import write_script_folders
from quayside.sources.tables import read_table
from quayside.workspace import materialize, store


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "mapping_sheet"), read_table(
        spark, data_dir, "script_files"
    )


def _read_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.map_scripts_to_interfaces(*_read_inputs(spark, data_dir))


def _read_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus.of(_read_scripts(spark, data_dir))


def _write_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    report_df = materialize(
        catalogue.REPORTS[name](_read_corpus(spark, data_dir)), name
    )
    write_metadata_report(report_df, Environment.trial(spark), name)
    return report_df


def unmapped_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scripts that are unmapped or mapped to multiple interfaces, with the likely intended sheet row."""
    return mapping.find_unmapped_scripts(*_read_inputs(spark, data_dir))


def script_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every statement, classified as raw CREATE, ODS CREATE, INSERT or other, with its table number."""
    statements_df = _read_corpus(spark, data_dir).statements
    return statements_df.select(
        "interface", "file_name", "position", "kind", "table_no", "statement"
    )


def script_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each interface's scripts and statements to size its migration, and check that they pair up."""
    return corpus.count_script_contents(_read_scripts(spark, data_dir))


def raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of the fields in every legacy raw table."""
    return _write_report(spark, data_dir, "external_fields")


def ods_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of the fields and types in every ODS table after conversion."""
    return _write_report(spark, data_dir, "ods_fields")


def encrypted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of the fields that legacy INSERTs encrypt and converted ones don't."""
    return _write_report(spark, data_dir, "encripted_fields")


def ddl_wrong(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of the DDL scripts missing a raw table or an ODS table."""
    return _write_report(spark, data_dir, "ddl_wrong")


def stored_wrong(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of the ODS tables that declare no storage format."""
    return _write_report(spark, data_dir, "stored_wrong")


def insert_wrong(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of the INSERTs with no source table reference to rewrite."""
    return _write_report(spark, data_dir, "insert_wrong")


def convert_raw_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw CREATE to the target layout and include the spec needed to read its files."""
    return conversion.convert_raw_creates(_read_corpus(spark, data_dir)).drop(
        "file_name"
    )


def convert_ods_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each ODS CREATE to the target layout."""
    return conversion.convert_ods_creates(_read_corpus(spark, data_dir)).drop(
        "file_name"
    )


def convert_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each INSERT to a parameterized single-partition load without encryption."""
    return conversion.convert_inserts(_read_corpus(spark, data_dir)).drop("file_name")


def convert_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organize the scripts into interface folders, convert them, and write the new scripts and the six reports."""
    environment = Environment.trial(spark)
    write_script_folders(_read_scripts(spark, data_dir), environment.scripts_folder)
    return convert(
        organized_corpus(spark, environment), environment, conversion.ConversionTarget()
    )


def port_inserts_to_strict_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add explicit casts to each INSERT so that it runs under strict typing, preserving joins and aggregations."""
    return porting.port_inserts(_read_corpus(spark, data_dir).stored())


def insert_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each INSERT's select list matches the target ODS table's columns by position."""
    return review.check_insert_columns(_read_corpus(spark, data_dir))


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each ODS column to its raw source fields and report whether the legacy load encrypted it."""
    return review.column_lineage(_read_corpus(spark, data_dir).stored())


def lossy_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find INSERTs that would lose joins, aggregations or unions in automatic conversion."""
    return review.find_lossy_inserts(_read_corpus(spark, data_dir))


def unloaded_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw fields that are never loaded into the ODS."""
    return review.find_unloaded_raw_fields(_read_corpus(spark, data_dir))


def field_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ODS field names that are declared with conflicting types."""
    return review.find_field_type_conflicts(_read_corpus(spark, data_dir))


def _read_declared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        encryption.declared_fields(_read_corpus(spark, data_dir)), "declared_fields"
    )


def encryption_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that an interface leaves unencrypted although most others encrypt them."""
    return encryption.find_encryption_gaps(_read_declared_fields(spark, data_dir))


def predict_encrypted_fields(
    spark: SparkSession,
    data_dir: str,
    holdout_pattern: str = r"[05]\z",
    model_folder: str | None = None,
) -> DataFrame:
    """Train a model to predict encryption from field names, and score the interfaces matching ``holdout_pattern``.

    The model is saved to ``model_folder`` so that ``encryption.score_fields`` can score new scripts.
    """
    fields_df = _read_declared_fields(spark, data_dir)
    is_holdout = col("interface").rlike(holdout_pattern)
    model = encryption.train_encryption_model(fields_df.where(~is_holdout))
    saved_model = store(
        model, model_folder or Environment.trial(spark).path("models/encryption")
    )
    return encryption.score_fields(fields_df.where(is_holdout), saved_model)


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source-to-target dependencies between legacy tables."""
    return lineage.table_lineage(_read_scripts(spark, data_dir))


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each table, list all downstream tables that must be reloaded if its load fails."""
    return lineage.downstream_impact(_read_scripts(spark, data_dir))


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's level in the load order and identify tables blocked by a circular dependency."""
    return lineage.table_load_order(_read_scripts(spark, data_dir))


def migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the interfaces that must be migrated together."""
    return lineage.migration_groups(_read_scripts(spark, data_dir))
