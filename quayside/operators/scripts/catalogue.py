"""The six migration metadata reports, covering declared fields, encrypted fields and invalid scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
)

from quayside.functions import clauses
from quayside.functions.layout import ODS_PREFIX, numbered_name
from quayside.operators.scripts.corpus import Corpus

# Substring that identifies a legacy raw table name.
RAW_TABLE_MARKER = "_source"

# Status strings, exactly as they appear in the warehouse's reports.
NO_RAW_TABLE = "NO EXTERNAL TABLE en ddl %s"
NO_ODS_TABLE = "NO ODS TABLE en ddl %s"
NO_STORAGE_FORMAT = "NO STORED AS"
NO_SOURCE = "insert_KO"


def raw_fields(corpus: Corpus) -> DataFrame:
    """Return one row per declared field of each raw table."""
    fields_df = corpus.raw_creates.select(
        "interface", "table_no", posexplode(clauses.declared_columns("sealed"))
    )
    return fields_df.selectExpr(
        "interface", "table_no", "pos + 1 AS position", "col.name AS external_field"
    )


def ods_fields(corpus: Corpus) -> DataFrame:
    """Return one row per column of each ODS table with its declared type, excluding the period column."""
    fields_df = corpus.ods_creates.select(
        "interface",
        numbered_name(ODS_PREFIX, "table_no").alias("table_name"),
        posexplode(clauses.drop_period_column(clauses.declared_columns("sealed"))),
    )
    return fields_df.selectExpr(
        "interface",
        "table_name",
        "pos + 1 AS position",
        "col.name AS ods_field",
        "col.type AS ods_type",
    )


def encrypted_fields(corpus: Corpus) -> DataFrame:
    """Return one row per encrypt call in an INSERT, with the field it encrypts."""
    calls_df = corpus.inserts.select(
        "interface", "table_no", posexplode(clauses.encrypted_arguments("sealed"))
    )
    return calls_df.select(
        "interface",
        col("table_no").alias("insert_no"),
        (col("pos") + 1).alias("call_no"),
        clauses.encrypted_field("col").alias("encripted_field"),
    )


def ddl_wrong(corpus: Corpus) -> DataFrame:
    """Return DDL scripts whose first CREATE is not a raw table, or that declare no ODS table after it."""
    first_create = coalesce(get("statements", get("picked", 0)), lit(""))
    status = when(
        ~first_create.contains(RAW_TABLE_MARKER),
        format_string(NO_RAW_TABLE, "script_no"),
    ).when(col("table_count") == 0, format_string(NO_ODS_TABLE, "script_no"))
    return corpus.ddl_scripts.select(
        "interface", "file_name", status.alias("status")
    ).where(isnotnull("status"))


def stored_wrong(corpus: Corpus) -> DataFrame:
    """Return ODS tables that declare no storage format."""
    invalid_df = corpus.ods_creates.where(~col("statement").rlike("(?i)stored"))
    return invalid_df.select(
        "interface", "table_no", "file_name", lit(NO_STORAGE_FORMAT).alias("status")
    )


def insert_wrong(corpus: Corpus) -> DataFrame:
    """Return INSERTs that contain no FROM or WHERE keyword followed by a space."""
    invalid_df = corpus.inserts.where(~col("statement").rlike("(?i)where |from "))
    return invalid_df.select(
        "interface",
        col("table_no").alias("insert_no"),
        "file_name",
        lit(NO_SOURCE).alias("status"),
    )


REPORTS = {
    "external_fields": raw_fields,
    "ods_fields": ods_fields,
    "encripted_fields": encrypted_fields,
    "ddl_wrong": ddl_wrong,
    "stored_wrong": stored_wrong,
    "insert_wrong": insert_wrong,
}
