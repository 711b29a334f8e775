"""Static checks to run on legacy scripts before relying on their automatic conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    countDistinct,
    desc,
    exists,
    flatten,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from quayside.functions import clauses
from quayside.functions.layout import LEGACY_COLUMNS
from quayside.functions.sqltext import keyword, phrase_pattern, words
from quayside.functions.text import ascii_lower
from quayside.operators.scripts.catalogue import ods_fields
from quayside.operators.scripts.corpus import Corpus

_TABLE_KEY = ["interface", "table_no"]
_SCRIPT_KEY = ["interface", "script_no"]


def _raw_field_names(corpus: Corpus) -> DataFrame:
    return corpus.raw_creates.select(
        *_SCRIPT_KEY, clauses.declared_columns("sealed")["name"].alias("fields")
    )


def _pair_columns_with_select_items(corpus: Corpus, how: str) -> DataFrame:
    """Join each ODS table's ``columns``, on table number, to the INSERT ``items`` that populate them by position."""
    column_names = clauses.drop_period_column(clauses.declared_columns("sealed"))[
        "name"
    ]
    tables_df = corpus.ods_creates.select(*_TABLE_KEY, column_names.alias("columns"))
    inserts_df = corpus.inserts.select(
        *_TABLE_KEY, "script_no", clauses.column_items("sealed").alias("items")
    )
    return tables_df.join(inserts_df, _TABLE_KEY, how)


def check_insert_columns(corpus: Corpus) -> DataFrame:
    """Check, for each table number, that the INSERT's select list matches the table's column count and order."""

    def is_name_mismatch(column: Column, item: Column) -> Column:
        name = clauses.item_name(item)
        return (name != "") & (name != ascii_lower(column))

    comparison_df = _pair_columns_with_select_items(corpus, "full").select(
        *_TABLE_KEY,
        array_size("columns").alias("column_count"),
        array_size("items").alias("item_count"),
        array_position(zip_with("columns", "items", is_name_mismatch), True)
        .cast("int")
        .alias("mismatch"),
    )
    verdict = (
        when(isnull("column_count"), "no_create")
        .when(isnull("item_count"), "no_insert")
        .when(col("column_count") != col("item_count"), "count_differs")
        .when(col("mismatch") > 0, "order_differs")
        .otherwise("ok")
    )
    first_mismatch = when(verdict == "order_differs", col("mismatch"))
    return comparison_df.withColumns(
        {"verdict": verdict, "first_mismatch": first_mismatch}
    ).drop("mismatch")


def column_lineage(corpus: Corpus) -> DataFrame:
    """Return each ODS column with its raw source fields and whether the legacy load encrypted it."""

    def build_lineage(column: Column, item: Column) -> Column:
        source_fields = F.filter(
            clauses.referenced_names(item), lambda name: array_contains("fields", name)
        )
        lineage = struct(
            column.alias("ods_field"),
            sort_array(array_distinct(source_fields)).alias("source_fields"),
            item.rlike(rf"(?i){clauses.ENCRYPT_FUNCTION}\(").alias("was_encrypted"),
        )
        return when(isnotnull(column) & isnotnull(item), lineage)

    raw_fields_df = _raw_field_names(corpus).withColumn(
        "fields", transform("fields", ascii_lower)
    )
    tables_df = _pair_columns_with_select_items(corpus, "inner").join(
        raw_fields_df, _SCRIPT_KEY, "left"
    )
    lineage_df = tables_df.select(
        *_TABLE_KEY,
        posexplode(array_compact(zip_with("columns", "items", build_lineage))),
    )
    return lineage_df.selectExpr(*_TABLE_KEY, "pos + 1 AS position", "col.*")


def find_lossy_inserts(corpus: Corpus) -> DataFrame:
    """Find INSERTs with logic that automatic conversion would drop: JOIN, GROUP BY, UNION or multiple source tables."""
    masked_sql = col("sealed")
    inserts_df = corpus.inserts.select(
        "interface",
        col("table_no").alias("insert_no"),
        "file_name",
        regexp_count(masked_sql, lit(keyword("JOIN"))).alias("join_count"),
        masked_sql.rlike(phrase_pattern("GROUP", "BY")).alias("has_group_by"),
        masked_sql.rlike(keyword("UNION")).alias("has_union"),
        clauses.source_tables("sealed").alias("source_tables"),
    )
    return inserts_df.where(
        "join_count > 0 OR has_group_by OR has_union OR size(source_tables) > 1"
    )


def find_unloaded_raw_fields(corpus: Corpus) -> DataFrame:
    """Find raw fields that are not selected by any INSERT in the matching script."""
    selected_df = (
        corpus.inserts.select(
            *_SCRIPT_KEY, clauses.select_items("sealed").alias("items")
        )
        .groupBy(*_SCRIPT_KEY)
        .agg(
            # collect_list is bounded here: the tokens come from one script, which already fit in a single row.
            array_distinct(
                flatten(collect_list(words(array_join("items", " "))))
            ).alias("words"),
            bool_or(exists("items", lambda item: item.rlike(r"(?:^|\.)\*\z"))).alias(
                "selects_all"
            ),
        )
    )
    used_names = concat(lit(list(LEGACY_COLUMNS)), coalesce("words", array()))
    tables_df = (
        _raw_field_names(corpus)
        .join(selected_df, _SCRIPT_KEY, "left")
        .where("selects_all IS NOT TRUE")
        .withColumn(
            "unused", array_except(transform("fields", ascii_lower), used_names)
        )
        .withColumn(
            "reason", when(isnull("words"), "no_insert").otherwise("not_selected")
        )
    )
    unused_df = tables_df.select("*", posexplode_outer("fields")).where(
        array_contains("unused", ascii_lower("col"))
    )
    return unused_df.selectExpr(
        "interface",
        "script_no AS table_no",
        "pos + 1 AS position",
        "col AS field_name",
        "reason",
    )


def find_field_type_conflicts(corpus: Corpus) -> DataFrame:
    """Find ODS field names declared with more than one type, and flag the most common type for each."""
    declarations_df = (
        ods_fields(corpus)
        .groupBy(
            ascii_lower("ods_field").alias("field_name"),
            ascii_lower("ods_type").alias("field_type"),
        )
        .agg(
            count("*").alias("column_count"),
            countDistinct("interface").alias("interface_count"),
            F.min("interface").alias("first_interface"),
        )
    )
    # Window partitions stay small: one row per distinct type, regardless of how many tables declare the field.
    field_window = Window.partitionBy("field_name")
    is_most_common = (
        row_number().over(field_window.orderBy(desc("column_count"), "field_type")) == 1
    )
    ranked_df = declarations_df.withColumns(
        {"is_usual": is_most_common, "types": count("*").over(field_window)}
    )
    return ranked_df.where("types > 1").drop("types")
