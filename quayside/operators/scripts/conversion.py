"""Conversion of legacy SQL statements for the target warehouse.

Nothing is patched in place: the properties of each statement are extracted, and new SQL is rendered from them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    lower,
    nullif,
    nullifzero,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from quayside.functions import clauses
from quayside.functions.dates import DATE_KEYS
from quayside.functions.layout import (
    DATE_FOLDER,
    LEGACY_DATE_COLUMN,
    ODS_FOLDER,
    ODS_KEYS,
    ODS_PREFIX,
    RAW_FOLDER,
    RAW_PREFIX,
    number_suffix,
    numbered_name,
)
from quayside.functions.sqltext import collapse_whitespace, unseal
from quayside.functions.text import ascii_lower, null_if_empty
from quayside.operators.scripts.corpus import DDL_SCRIPT, INSERT_SCRIPT, Corpus

# Placeholders that the warehouse's scheduler substitutes when it runs a converted script.
INSERT_DATE_PARAMETER = "'${Vinsert_DATE}'"
EXEC_DATE_PARAMETER = "'${VODATE}'"
TARGET_PARTITION = f"PARTITION (snapshot = '${{VSNAPSHOT}}', exec_date = {EXEC_DATE_PARAMETER}, country = '${{VCOUNTRY}}')"
SOURCE_PARTITION = "dat_exec_year = '${VODATE_YYYY}' AND dat_exec_month = '${VODATE_MM}' AND dat_exec_day = '${VODATE_DD}'"
ATTACHED_DATE = ("${VDAT_EXEC_YEAR}", "${VDAT_EXEC_MONTH}", "${VDAT_EXEC_DAY}")

# File name prefixes for converted scripts; all but the last are followed by the interface name.
RAW_CREATE_FILE = "create_external_"
ODS_CREATE_FILE = "create_ods_"
INSERT_FILE = "insert_"
RAW_REPAIR_FILE = "msck_external_"
ODS_REPAIR_FILE = "msck_ods_"
ATTACH_FILE = "alter_table"

INSERT_DATE_COLUMN = "insert_date varchar(12)"


@dataclass(frozen=True)
class ConversionTarget:
    """Root path and databases for converted scripts. By default, table names are unqualified and locations relative."""

    root: str | None = None
    raw_database: str | None = None
    ods_database: str | None = None

    def raw_table(self, name: Column | str) -> Column:
        return concat_ws(".", lit(self.raw_database), name)

    def ods_table(self, name: Column | str) -> Column:
        return concat_ws(".", lit(self.ods_database), name)

    def location(self, folder: Column | str) -> Column:
        return format_string("LOCATION '%s'", concat_ws("/", lit(self.root), folder))


def lines(*parts: Column | str) -> Column:
    """Join ``parts`` (columns or string literals) with newlines, skipping nulls."""
    return concat_ws("\n", *map(lit, parts))


def format_indented_list(items: Column | str) -> Column:
    return concat(lit("  "), array_join(items, ",\n  "))


def build_insert_prefix(write_mode: Column, table: Column) -> Column:
    """Build an INSERT into the run's partition of ``table``, up to and including the SELECT keyword."""
    mode_keyword = when(write_mode == "overwrite", "OVERWRITE").otherwise("INTO")
    return lines(
        format_string("INSERT %s TABLE %s", mode_keyword, table),
        TARGET_PARTITION,
        "SELECT",
    )


def _optional_clause(prefix: str, value: Column | str, suffix: str = "") -> Column:
    return concat(lit(prefix), value, lit(suffix))


def _partitioned_by_clause(partition_keys: tuple[str, ...]) -> str:
    return f"PARTITIONED BY ({', '.join(f'{key} string' for key in partition_keys)})"


def convert_raw_creates(
    corpus: Corpus, target: ConversionTarget = ConversionTarget()
) -> DataFrame:
    """Convert each raw CREATE to an all-string external table partitioned by year, month and day.

    The result includes the options needed to read the table's files. The file format is preserved in full,
    even if the raw reader does not support it.
    """
    header_property = _optional_clause(
        "'skip.header.line.count'='",
        nullifzero(clauses.header_lines("sealed")).cast("string"),
        "'",
    )
    specs_df = corpus.raw_creates.select(
        "interface",
        "file_name",
        "table_no",
        numbered_name(RAW_PREFIX, "table_no").alias("table_name"),
        format_string(RAW_FOLDER, "interface").alias("table_location"),
        clauses.declared_columns("sealed")["name"].alias("field_names"),
        lit(list(DATE_KEYS)).alias("partition_keys"),
        clauses.field_delimiter("sealed").alias("field_delimiter"),
        clauses.header_lines("sealed").alias("header_lines"),
        unseal(clauses.row_format("sealed")).alias("row_format"),
        nullif(clauses.storage_format("sealed"), lit("TEXTFILE")).alias(
            "storage_format"
        ),
        null_if_empty(
            concat_ws(", ", header_property, clauses.format_properties("sealed"))
        ).alias("properties"),
    )
    sql_text = lines(
        format_string(
            "CREATE EXTERNAL TABLE IF NOT EXISTS %s (", target.raw_table("table_name")
        ),
        format_indented_list(
            transform(
                "field_names", lambda name: concat(lit("`"), name, lit("` string"))
            )
        ),
        ")",
        _partitioned_by_clause(DATE_KEYS),
        coalesce(
            "row_format",
            _optional_clause(
                "ROW FORMAT DELIMITED FIELDS TERMINATED BY '", "field_delimiter", "'"
            ),
        ),
        _optional_clause("STORED AS ", "storage_format"),
        target.location("table_location"),
        _optional_clause("TBLPROPERTIES (", "properties", ")"),
    )
    return specs_df.withColumn("sql_text", sql_text).drop(
        "row_format", "storage_format", "properties"
    )


def convert_ods_creates(
    corpus: Corpus, target: ConversionTarget = ConversionTarget()
) -> DataFrame:
    """Convert each ODS CREATE to its new name, location and partitioning.

    Adds the ``insert_date`` column and drops the period column.
    """

    def build_column_defs(quote: str) -> Column:
        def format_column_def(column: Column) -> Column:
            return ascii_lower(
                concat(lit(quote), column["name"], lit(quote + " "), column["type"])
            )

        return array_append(transform("kept", format_column_def), INSERT_DATE_COLUMN)

    tables_df = corpus.ods_creates.withColumn(
        "declared", clauses.declared_columns("sealed")
    ).withColumns(
        {
            "kept": clauses.drop_period_column("declared"),
            "table_name": numbered_name(ODS_PREFIX, "table_no"),
            "table_location": format_string(ODS_FOLDER, "interface"),
            "storage_format": clauses.storage_format("sealed"),
        }
    )
    sql_text = lines(
        format_string(
            "CREATE TABLE IF NOT EXISTS %s (", target.ods_table("table_name")
        ),
        format_indented_list(build_column_defs("`")),
        ")",
        _partitioned_by_clause(ODS_KEYS),
        _optional_clause("STORED AS ", "storage_format"),
        target.location("table_location"),
    )
    return tables_df.select(
        "interface",
        "file_name",
        "table_no",
        "table_name",
        "table_location",
        build_column_defs("").alias("column_defs"),
        (size("kept") < size("declared")).alias("dropped_period"),
        lit(list(ODS_KEYS)).alias("partition_keys"),
        "storage_format",
        sql_text.alias("sql_text"),
    )


def plain_items(items: Column | str) -> Column:
    """Strip encrypt calls, collapse whitespace and unmask literals in masked select items or conditions."""
    return transform(
        items,
        lambda item: unseal(collapse_whitespace(clauses.strip_encrypt_calls(item))),
    )


def get_non_date_conditions(insert_column: str) -> Column:
    """Return an INSERT's masked WHERE conditions, excluding those on the legacy partition date."""
    return F.filter(
        clauses.where_conditions(insert_column),
        lambda condition: ~unseal(condition).rlike(clauses.LEGACY_DATE),
    )


def _from_clause(table: Column, alias: Column, expressions: Column) -> Column:
    """Build the raw table's FROM clause, adding the legacy alias and date column if ``expressions`` uses them."""
    subquery_template = (
        f"FROM (SELECT *, {EXEC_DATE_PARAMETER} AS `{LEGACY_DATE_COLUMN}` FROM %s) %s"
    )
    used_alias = when(
        lower(expressions).contains(concat(lower(alias), lit("."))), alias
    )
    return when(
        expressions.rlike(clauses.LEGACY_DATE),
        format_string(subquery_template, table, coalesce(used_alias, lit("raw"))),
    ).otherwise(concat_ws(" ", lit("FROM"), table, used_alias))


def convert_inserts(
    corpus: Corpus, target: ConversionTarget = ConversionTarget()
) -> DataFrame:
    """Convert each INSERT to load one raw date into one ODS partition. Joins, grouping and unions are dropped."""

    def convert_item(masked_item: Column, plain_item: Column) -> Column:
        return when(
            clauses.is_legacy_date(masked_item), INSERT_DATE_PARAMETER
        ).otherwise(plain_item)

    parsed_clauses = {
        "items": clauses.items_after_period("sealed"),
        "conditions": get_non_date_conditions("sealed"),
    }
    inserts_df = corpus.inserts.withColumns(parsed_clauses).select(
        "interface",
        "file_name",
        col("table_no").alias("insert_no"),
        numbered_name(ODS_PREFIX, "table_no").alias("target_table"),
        numbered_name(RAW_PREFIX, "script_no").alias("source_table"),
        clauses.write_mode("sealed").alias("write_mode"),
        zip_with("items", plain_items("items"), convert_item).alias("select_items"),
        transform(
            "conditions", lambda condition: unseal(collapse_whitespace(condition))
        ).alias("other_conditions"),
        array_join(plain_items("conditions"), " AND ").alias("condition"),
        clauses.source_alias("sealed").alias("alias"),
    )
    sql_text = lines(
        build_insert_prefix(col("write_mode"), target.ods_table("target_table")),
        format_indented_list("select_items"),
        _from_clause(
            target.raw_table("source_table"),
            col("alias"),
            concat_ws(" ", "select_items", "condition"),
        ),
        f"WHERE {SOURCE_PARTITION}",
        when(col("condition") != "", _optional_clause("  AND (", "condition", ")")),
    )
    return inserts_df.withColumn("sql_text", sql_text).drop("condition", "alias")


def build_converted_scripts(
    corpus: Corpus, target: ConversionTarget = ConversionTarget()
) -> DataFrame:
    """Return one row per target warehouse script: CREATEs, INSERTs and scripts that register partitions."""

    def build_file_name(prefix: str, number_column: str) -> Column:
        return concat(numbered_name(prefix, number_column), lit(".sql"))

    def build_single_statement_scripts(
        statements_df: DataFrame, *files: tuple[Column, Column]
    ) -> DataFrame:
        scripts = (
            struct(
                name.alias("output_file"), concat(text, lit(";\n")).alias("script_text")
            )
            for name, text in files
        )
        return statements_df.select(
            "interface",
            "file_name",
            lit(1).alias("statement_count"),
            inline(array(*scripts)),
        )

    raw_table = target.raw_table("table_name")
    partition_spec = ", ".join(
        f"{key} = '{value}'" for key, value in zip(DATE_KEYS, ATTACHED_DATE)
    )
    add_partition_sql = lines(
        format_string("ALTER TABLE %s", raw_table),
        f"ADD PARTITION ({partition_spec})",
        target.location(
            format_string(DATE_FOLDER % ("%s", *ATTACHED_DATE), "interface")
        ),
    )
    raw_scripts_df = build_single_statement_scripts(
        convert_raw_creates(corpus, target),
        (build_file_name(RAW_CREATE_FILE, "table_no"), col("sql_text")),
        (
            format_string(f"{ATTACH_FILE}%s.sql", number_suffix("table_no")),
            add_partition_sql,
        ),
        (
            build_file_name(RAW_REPAIR_FILE, "table_no"),
            format_string("MSCK REPAIR TABLE %s", raw_table),
        ),
    )
    ods_table = target.ods_table(numbered_name(ODS_PREFIX, "table_no"))
    ods_repair_scripts_df = build_single_statement_scripts(
        corpus.ods_creates,
        (
            build_file_name(ODS_REPAIR_FILE, "table_no"),
            format_string("MSCK REPAIR TABLE %s", ods_table),
        ),
    )

    # collect_list is safe here: each group holds one script's statements, so it is no larger than its source row.
    script_key = ["interface", "file_name"]
    bodies_df = (
        convert_ods_creates(corpus, target)
        .select(*script_key, "table_no", "sql_text")
        .union(
            convert_inserts(corpus, target).select(*script_key, "insert_no", "sql_text")
        )
        .select(
            *script_key,
            struct("table_no", concat("sql_text", lit(";\n")).alias("text")).alias(
                "statement"
            ),
        )
        .groupBy(*script_key)
        .agg(
            array_join(sort_array(collect_list("statement"))["text"], "").alias("body")
        )
    )
    script_kind = col("script_kind")
    output_file = when(
        script_kind == DDL_SCRIPT, build_file_name(ODS_CREATE_FILE, "script_no")
    ).otherwise(build_file_name(INSERT_FILE, "script_no"))
    ods_scripts_df = (
        corpus.scripts.where((script_kind == INSERT_SCRIPT) | (size("picked") > 0))
        .join(bodies_df, script_key, "left")
        .select(
            *script_key,
            col("table_count").alias("statement_count"),
            output_file.alias("output_file"),
            coalesce("body", lit("")).alias("script_text"),
        )
    )
    return reduce(
        DataFrame.unionByName, [raw_scripts_df, ods_repair_scripts_df, ods_scripts_df]
    ).select(
        "interface",
        "output_file",
        col("file_name").alias("source_file"),
        "statement_count",
        "script_text",
    )
