"""File-based snapshots of an environment's tables and partitions, for sessions with an in-memory catalog.

Used when no metastore is available. Each save writes a full, versioned snapshot, so commands must not run
concurrently. Only the latest snapshot is read, so older ones can be expired by a retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import isnull

from quayside.sources import catalog, paths
from quayside.sources.environment import Environment
from quayside.sources.journal import Journal
from quayside.workspace import (
    create_local_df,
    run_concurrently,
    materialize_rows,
    iter_concurrently,
    iter_row_groups,
)

RAW, ODS = "raw", "ods"
TABLE = ["layer", "table_name"]

# Each table has one entry for its definition and one per partition.
_ENTRY_SCHEMA = "layer string, table_name string, definition string, partition array<string>, location string"
_SAVED_ENTRY_SCHEMA = f"{_ENTRY_SCHEMA}, folder string"


def is_in_memory_catalog(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory"


def _qualify_table_name(environment: Environment, layer: str, name: str) -> str:
    return environment.raw_table(name) if layer == RAW else environment.ods_table(name)


def _get_saved_versions(
    spark: SparkSession, environment: Environment
) -> tuple[Journal, int]:
    """Return the snapshot journal and its latest completed version (0 if there is none)."""
    journal = Journal(spark, environment.path("catalog"))
    return journal, max(map(int, journal.finished_steps()), default=0)


def _build_catalog_entries(
    spark: SparkSession, environment: Environment, layer: str, name: str
) -> Iterator[tuple]:
    table = _qualify_table_name(environment, layer, name)
    metadata = catalog.describe_table(spark, table)
    if keys := metadata.get("partition_columns"):
        definition = {
            "columns": [
                column for column in spark.table(table).dtypes if column[0] not in keys
            ],
            "keys": keys,
            "storage": catalog.storage_clause(
                metadata["provider"], metadata.get("storage_properties", {})
            ),
            "location": metadata["location"],
        }
        yield layer, name, json.dumps(definition), None, None
        for partition, location in catalog.get_partition_locations(spark, table, keys):
            yield layer, name, None, partition, unquote(location)


def save(
    spark: SparkSession,
    environment: Environment,
    declared_folders_df: DataFrame | None = None,
) -> None:
    """Snapshot the metadata of the partitioned raw and ODS tables and their partitions under the environment root.

    The catalog makes every location absolute. Pass ``declared_folders_df`` to also record the ``folder`` as
    originally declared, joined on ``layer``, ``table_name`` and ``partition``.
    """
    catalog.ensure_databases(spark, environment)
    databases = {RAW: environment.raw_database, ODS: environment.ods_database}
    tables = [
        (layer, name)
        for layer, database in databases.items()
        for name in catalog.list_table_names(spark, database)
    ]
    table_entries = iter_concurrently(
        spark,
        lambda table: list(_build_catalog_entries(spark, environment, *table)),
        tables,
    )
    entries_df = materialize_rows(
        spark, chain.from_iterable(table_entries), _ENTRY_SCHEMA, "catalog"
    )
    if declared_folders_df is not None:
        entries_df = entries_df.join(declared_folders_df, [*TABLE, "partition"], "left")
    journal, latest_version = _get_saved_versions(spark, environment)
    journal.store(str(latest_version + 1), entries_df)


def restore(spark: SparkSession, environment: Environment) -> DataFrame:
    """Restore missing tables and partitions from the latest snapshot, and return all of its partition entries."""
    journal, latest_version = _get_saved_versions(spark, environment)
    if not latest_version:
        return create_local_df(spark, [], _SAVED_ENTRY_SCHEMA).drop("definition")
    entries_df = spark.read.schema(_SAVED_ENTRY_SCHEMA).parquet(
        paths.escape_glob(journal.path(str(latest_version)))
    )

    def restore_table(group: tuple[tuple, list[Row]]) -> None:
        table = _qualify_table_name(environment, *group[0])
        rows = group[1]
        definition = json.loads(next(row.definition for row in rows if row.definition))
        catalog.ensure_table(spark, table, **definition)
        locations = (
            (row.partition, row.location) for row in rows if not row.definition
        )
        catalog.add_partitions(spark, table, definition["keys"], locations)

    catalog.ensure_databases(spark, environment)
    run_concurrently(spark, restore_table, iter_row_groups(entries_df, *TABLE))
    return entries_df.where(isnull("definition")).drop("definition")
