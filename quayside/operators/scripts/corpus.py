"""Parsing of SQL scripts into statements, with sequence numbers that match CREATEs to INSERTs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from quayside.functions.sqltext import mask_literals, split_statements
from quayside.functions.text import is_in
from quayside.operators.skew import spread, with_running_totals
from quayside.workspace import materialize

# Script kinds; each value is also the file name substring that identifies the kind.
DDL_SCRIPT = "_ddl"
INSERT_SCRIPT = "_ins"

# Statement kinds.
RAW_CREATE = "raw_create"
ODS_CREATE = "ods_create"
INSERT = "insert"
OTHER = "other"

# Statements on the legacy audit schema are not migrated.
AUDIT_SCHEMA = "audit_log"

# Parsing one script costs about as much as loading this many rows.
_SCRIPT_WEIGHT = 10


def _is_ddl() -> Column:
    return col("script_kind") == DDL_SCRIPT


def parse_scripts(scripts_df: DataFrame, audit_schema: str = AUDIT_SCHEMA) -> DataFrame:
    """Return one row per script, with its ``script_kind`` (null for other files) and its ``statements``.

    ``picked`` holds the indexes of its CREATEs or INSERTs; ``table_count`` counts its ODS CREATEs or INSERTs.
    """
    file_name = col("file_name")
    script_kind = when(file_name.contains(DDL_SCRIPT), DDL_SCRIPT).when(
        file_name.contains(INSERT_SCRIPT), INSERT_SCRIPT
    )
    keyword = when(_is_ddl(), "CREATE").otherwise("INSERT")

    def index_if_migratable(statement: Column, index: Column) -> Column:
        return when(
            statement.contains(keyword) & ~statement.contains(audit_schema), index
        )

    return (
        spread(scripts_df, "file_name", "interface")
        .withColumn("script_kind", script_kind)
        .withColumn(
            "statements", split_statements(when(isnotnull("script_kind"), col("body")))
        )
        .withColumn(
            "picked", array_compact(transform("statements", index_if_migratable))
        )
        .withColumn(
            "table_count", greatest(size("picked") - _is_ddl().cast("int"), lit(0))
        )
        .drop("body")
    )


def count_script_contents(scripts_df: DataFrame) -> DataFrame:
    """Count scripts, tables and INSERTs per interface, and flag whether the DDL and INSERT counts match."""
    is_insert = col("script_kind") == INSERT_SCRIPT
    counts_df = (
        parse_scripts(scripts_df)
        .groupBy("interface")
        .agg(
            count_if(_is_ddl()).alias("ddl_scripts"),
            count_if(is_insert).alias("insert_scripts"),
            count_if(isnull("script_kind")).alias("other_scripts"),
            count_if(_is_ddl() & (size("picked") > 0)).alias("raw_tables"),
            F.sum(when(_is_ddl(), col("table_count")).otherwise(0)).alias("ods_tables"),
            F.sum(when(is_insert, col("table_count")).otherwise(0)).alias("inserts"),
        )
    )
    return counts_df.withColumn(
        "paired", expr("ddl_scripts = insert_scripts AND ods_tables = inserts")
    )


@dataclass(frozen=True)
class Corpus:
    """Parsed and numbered DDL and INSERT scripts for any number of interfaces."""

    scripts: DataFrame

    @classmethod
    def of(cls, scripts_df: DataFrame, audit_schema: str = AUDIT_SCHEMA) -> Corpus:
        """Build a corpus from rows of ``interface``, ``file_name`` and ``body``.

        Sequence numbers are assigned per interface and script kind, in file name order.
        """
        parsed_df = (
            parse_scripts(scripts_df, audit_schema)
            .where(isnotnull("script_kind"))
            .withColumn("one", lit(1))
        )
        total_columns = {"scripts_before": "one", "tables_before": "table_count"}
        numbered_df = with_running_totals(
            parsed_df,
            ["interface", "script_kind"],
            ["file_name"],
            total_columns,
            _SCRIPT_WEIGHT,
        )
        return cls(
            numbered_df.withColumn("script_no", expr("int(scripts_before + 1)")).drop(
                "one", "scripts_before"
            )
        )

    def stored(self) -> Corpus:
        """Return a materialized copy of the corpus, so downstream queries don't parse the scripts again."""
        return Corpus(materialize(self.scripts, "corpus"))

    def only(self, interfaces: Collection[str]) -> Corpus:
        return Corpus(self.scripts.where(is_in(interfaces)))

    @property
    def ddl_scripts(self) -> DataFrame:
        return self.scripts.where(_is_ddl())

    @cached_property
    def statements(self) -> DataFrame:
        """One row per statement, with its ``position``, ``kind`` and ``table_no``.

        ``statement`` holds the SQL text, and ``sealed`` holds the same text with literals masked.
        """
        rank = col("rank")
        is_raw_create = _is_ddl() & (rank == 1)
        statement_kind = (
            when(rank == 0, OTHER)
            .when(is_raw_create, RAW_CREATE)
            .when(_is_ddl(), ODS_CREATE)
            .otherwise(INSERT)
        )
        ods_table_no = col("tables_before") + rank - _is_ddl().cast("int")
        table_no = when(is_raw_create, col("script_no")).when(rank > 0, ods_table_no)
        return (
            self.scripts.select(
                "*", posexplode("statements").alias("index", "statement")
            )
            .withColumn("rank", array_position("picked", col("index")))
            .select(
                "interface",
                "file_name",
                "script_kind",
                "script_no",
                (col("index") + 1).alias("position"),
                statement_kind.alias("kind"),
                table_no.cast("int").alias("table_no"),
                "statement",
                mask_literals("statement").alias("sealed"),
            )
        )

    @property
    def raw_creates(self) -> DataFrame:
        return self._statements_of(DDL_SCRIPT, RAW_CREATE)

    @property
    def ods_creates(self) -> DataFrame:
        return self._statements_of(DDL_SCRIPT, ODS_CREATE)

    @property
    def inserts(self) -> DataFrame:
        return self._statements_of(INSERT_SCRIPT, INSERT)

    def _statements_of(self, script_kind: str, statement_kind: str) -> DataFrame:
        """Filter statements by kind. The ``script_kind`` filter is redundant but avoids parsing the other scripts."""
        return self.statements.where(
            (col("script_kind") == script_kind) & (col("kind") == statement_kind)
        )
