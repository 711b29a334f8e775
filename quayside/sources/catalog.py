"""Idempotent catalog operations. Creating an object that already exists preserves it and its data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched

from pyspark.sql import SparkSession

from quayside.functions.text import fold_name, quote_name, quote_text
from quayside.sources import paths
from quayside.sources.environment import Environment
from quayside.sources.folders import HIVE_DEFAULT_PARTITION, key_value

# Partition values, in the order of the table's partition columns.
Partition = tuple[str, ...]

PARTITIONS_PER_STATEMENT = 500


def ensure_databases(spark: SparkSession, environment: Environment) -> None:
    for database in (environment.raw_database, environment.ods_database):
        location = quote_text(environment.path(f"databases/{database}"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {location}"
        )


def ensure_table(
    spark: SparkSession,
    table: str,
    columns: Iterable[tuple[str, str]],
    keys: Sequence[str],
    storage: str,
    location: str | None,
) -> None:
    """Create the table if it doesn't exist, with ``(name, type)`` columns and string partition columns ``keys``."""
    all_columns = [*columns, *((key, "string") for key in keys)]
    columns_ddl = ", ".join(
        f"{quote_name(fold_name(name))} {column_type}"
        for name, column_type in all_columns
    )
    statement = f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING {storage} PARTITIONED BY ({', '.join(keys)})"
    if location:
        paths.make_folder(spark, location)
        statement += f" LOCATION {quote_text(location)}"
    spark.sql(statement)


def storage_clause(provider: str, options: Mapping[str, object]) -> str:
    options_sql = ", ".join(
        f"{quote_text(name)} {quote_text(str(value))}"
        for name, value in options.items()
    )
    return f"{provider} OPTIONS ({options_sql})" if options else provider


def list_table_names(spark: SparkSession, database: str) -> list[str]:
    tables = spark.sql(f"SHOW TABLES IN {quote_name(database)}").collect()
    return [row.tableName for row in tables if not row.isTemporary]


def describe_table(spark: SparkSession, table: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])


def has_files(spark: SparkSession, table: str) -> bool:
    """Return whether the table location contains any files or directories."""
    return paths.has_children(spark, describe_table(spark, table)["location"])


def register_folders(spark: SparkSession, table: str) -> None:
    """Register every partition directory found under the table location."""
    if has_files(spark, table):
        spark.catalog.recoverPartitions(table)


def get_table_columns(spark: SparkSession, table: str) -> list[tuple[str, str, bool]]:
    """Return ``(name, type, is_partition_key)`` for each column of a catalog table.

    All warehouse timestamps are timezone-naive, so Spark's ``_ntz`` suffix is stripped to match the declared type.
    """
    keys = describe_table(spark, table).get("partition_columns", [])
    return [
        (name, dtype.removesuffix("_ntz"), name in keys)
        for name, dtype in spark.table(table).dtypes
    ]


def list_partitions(spark: SparkSession, table: str) -> set[Partition]:
    return {
        tuple(map(key_value, name.split("/")))
        for (name,) in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }


def get_partition_locations(
    spark: SparkSession, table: str, keys: Sequence[str]
) -> Iterator[tuple[Partition, str]]:
    """Yield each partition and its location URI. Uses the JVM catalog to avoid one SQL statement per partition."""
    session_state = spark._jsparkSession.sessionState()
    identifier = session_state.sqlParser().parseTableIdentifier(table)
    partitions = session_state.catalog().listPartitions(
        identifier, spark._jvm.scala.Option.empty()
    )
    partition_iter = partitions.iterator()
    for _ in range(partitions.size()):
        partition = partition_iter.next()
        values = map(partition.spec().apply, keys)
        location = partition.location().toString().replace(":///", ":/", 1).rstrip("/")
        yield tuple(
            "" if value == HIVE_DEFAULT_PARTITION else value for value in values
        ), location


def _partition_clause(keys: Sequence[str], partition: Partition) -> str:
    """Build a PARTITION clause. Values are always quoted because an unquoted 01 would be registered as 1."""
    values = (
        f"{key} = {quote_text(value or HIVE_DEFAULT_PARTITION)}"
        for key, value in zip(keys, partition, strict=True)
    )
    return f"PARTITION ({', '.join(values)})"


def _alter_in_batches(
    spark: SparkSession, statement: str, separator: str, clauses: Iterable[str]
) -> None:
    for batch in batched(clauses, PARTITIONS_PER_STATEMENT):
        spark.sql(f"{statement} {separator.join(batch)}")


def add_partitions(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    locations: Iterable[tuple[Partition, str]],
) -> None:
    """Register each partition at its given location."""
    clauses = (
        f"{_partition_clause(keys, partition)} LOCATION {quote_text(path)}"
        for partition, path in locations
    )
    _alter_in_batches(spark, f"ALTER TABLE {table} ADD IF NOT EXISTS", " ", clauses)


def drop_partitions(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    partitions: Iterable[Partition],
) -> None:
    """Drop partitions and delete their data.

    Dropping an external table's partition leaves its files in place, so a repair or an append would restore the
    rows. To prevent this, external partitions are first truncated with an empty overwrite.
    """
    is_external = describe_table(spark, table)["type"] == "EXTERNAL"
    null_columns = ", ".join("NULL" for _ in spark.table(table).drop(*keys).columns)

    def truncate_if_external(clause: str) -> str:
        if is_external:
            target = f"{table} WITH (partitionOverwriteMode = 'static') {clause}"
            spark.sql(f"INSERT OVERWRITE {target} SELECT {null_columns} WHERE false")
        return clause

    clauses = (
        truncate_if_external(_partition_clause(keys, partition))
        for partition in partitions
    )
    _alter_in_batches(spark, f"ALTER TABLE {table} DROP IF EXISTS", ", ", clauses)
