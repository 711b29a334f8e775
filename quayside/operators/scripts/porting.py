"""Port complete legacy INSERTs, including joins and aggregations, to run on Spark under strict typing.

The legacy engine implicitly casts each selected value to its target column's type, but Spark does not. The legacy
query is therefore kept as a subquery, and an outer SELECT casts its values by position using the same rules as every
other load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    col,
    concat,
    concat_ws,
    element_at,
    format_string,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
    zip_with,
)

from quayside.functions import clauses
from quayside.functions.casts import (
    build_cast_sql,
    may_fail_strict_typing,
    with_lenient_casts,
    with_lenient_join_keys,
)
from quayside.functions.dates import DATE_KEYS
from quayside.functions.layout import (
    LEGACY_DATE_COLUMN,
    ODS_PREFIX,
    RAW_PREFIX,
    numbered_name,
)
from quayside.functions.sqltext import (
    MARKER,
    SPACE,
    keyword,
    mark_top_level,
    once,
    rewrite_matches,
    unseal,
)
from quayside.functions.text import ascii_lower
from quayside.operators.scripts.conversion import (
    EXEC_DATE_PARAMETER,
    INSERT_DATE_PARAMETER,
    SOURCE_PARTITION,
    ConversionTarget,
    format_indented_list,
    build_insert_prefix,
    lines,
)
from quayside.operators.scripts.corpus import Corpus

# The parameter that legacy scripts use in their partition filter.
LEGACY_DATE_PARAMETER = "'${run_date}'"


def _replace_source_table(
    masked_sql: Column, legacy_table: Column, replacement: Column
) -> Column:
    """Replace ``legacy_table`` with ``replacement`` in the query's FROM and JOIN clauses."""

    def rewrite_source(source: Column) -> Column:
        table = lower(regexp_extract(source, rf"{clauses.TABLE_NAME}\z", 0))
        return when(
            table == legacy_table,
            concat(regexp_extract(source, rf"^\w++{SPACE}++", 0), replacement),
        )

    return rewrite_matches(
        masked_sql,
        f"{keyword('FROM', 'JOIN')}{SPACE}++{clauses.TABLE_NAME}",
        rewrite_source,
    )


def _finalize_query(
    masked_sql: Column, value_names: Column, date_is_field: Column
) -> Column:
    """Unmask the query's literals and replace the legacy partition column and parameter with the execution date.

    As a constant, the date can't be ambiguous in a join or missing from a GROUP BY. After a UNION, the column name
    refers to another table and is left unchanged. UNION branches are cast to string, or Spark would coerce one
    branch to the other's types.
    """
    union_pattern = (
        rf"^(?:{keyword('UNION')}(?:{SPACE}++{keyword('ALL', 'DISTINCT')})?{SPACE}*+)?"
    )
    string_casts = array_join(
        transform(value_names, lambda name: format_string("string(%s)", name)), ", "
    )

    def finalize_branch(branch: Column, index: Column) -> Column:
        fragments = transform(
            split(branch, rf"(?<!\.)(?<!(?i:AS) ){clauses.LEGACY_DATE}"), unseal
        )
        with_exec_date = array_join(fragments, EXEC_DATE_PARAMETER)
        return when((index == 0) & ~date_is_field, with_exec_date).otherwise(
            unseal(branch)
        )

    def cast_branch(branch: Column) -> Column:
        parts = (
            regexp_extract(branch, union_pattern, 0),
            string_casts,
            regexp_replace(branch, union_pattern, ""),
        )
        return format_string(
            "%sSELECT %s FROM (\n%s\n) AS branch (%s)",
            *parts,
            array_join(value_names, ", "),
        )

    def concat_branches(branches: Column) -> Column:
        return array_join(
            when(size(branches) > 1, transform(branches, cast_branch)).otherwise(
                branches
            ),
            "\n",
        )

    query = once(
        transform(
            split(mark_top_level(masked_sql, keyword("UNION")), MARKER), finalize_branch
        ),
        concat_branches,
    )
    return replace(query, lit(LEGACY_DATE_PARAMETER), lit(EXEC_DATE_PARAMETER))


def _value_name(_item: Column, index: Column) -> Column:
    return format_string("v%s", index + 1)


def _join_table_metadata(corpus: Corpus) -> DataFrame:
    """Return each INSERT with the aliases of its ``values``, their target ``columns``, and its raw table metadata."""
    raw_tables_df = corpus.raw_creates.select(
        "interface",
        "script_no",
        clauses.created_table("sealed").alias("legacy_raw"),
        transform(clauses.declared_columns("sealed")["name"], ascii_lower).alias(
            "raw_fields"
        ),
    )
    columns = clauses.drop_period_column(clauses.declared_columns("sealed"))
    ods_tables_df = corpus.ods_creates.select(
        "interface", "table_no", columns.alias("columns")
    )

    def get_alias_if_loaded(item: Column, index: Column) -> Column:
        return when(
            (index >= col("period_items")) & ~clauses.is_legacy_date(item),
            _value_name(item, index),
        )

    insert_exprs = {
        "items": clauses.select_items("sealed"),
        "period_items": clauses.has_partition_clause("sealed").cast("int"),
        "sources": clauses.source_tables("sealed"),
        "query": clauses.strip_encrypt_calls(
            regexp_extract("sealed", f"(?s){keyword('SELECT')}.*", 0)
        ),
    }
    return (
        corpus.inserts.withColumns(insert_exprs)
        .withColumn("values", array_compact(transform("items", get_alias_if_loaded)))
        .join(raw_tables_df, ["interface", "script_no"], "left")
        .join(ods_tables_df, ["interface", "table_no"], "left")
    )


def _build_strict_sql(target: ConversionTarget) -> Column:
    # Name the CTE over the raw partition after the legacy table, so qualified column references still resolve.
    cte_name = substring_index("legacy_raw", ".", -1)
    raw_fields = col("raw_fields")
    date_is_field = array_contains(raw_fields, LEGACY_DATE_COLUMN)
    date_column = when(
        ~date_is_field, f"{EXEC_DATE_PARAMETER} AS `{LEGACY_DATE_COLUMN}`"
    )

    query = with_lenient_join_keys(
        with_lenient_casts(col("query"), raw_fields), raw_fields
    )
    value_names = transform("items", _value_name)
    query = _finalize_query(
        _replace_source_table(query, col("legacy_raw"), cte_name),
        value_names,
        date_is_field,
    )
    # Rows added by a UNION have their own legacy date and are only loaded by the run for that date.
    has_union_dates = col("sealed").rlike(keyword("UNION")) & clauses.is_legacy_date(
        element_at("items", -1)
    )
    date_filter = format_string(
        f"WHERE %s = {EXEC_DATE_PARAMETER}", element_at(value_names, -1)
    )

    def cast_value(value: Column, column: Column) -> Column:
        cast_sql = build_cast_sql(value, ascii_lower(column["type"]))
        return format_string("%s AS `%s`", cast_sql, ascii_lower(column["name"]))

    select_list = array_append(
        zip_with("values", "columns", cast_value),
        f"{INSERT_DATE_PARAMETER} AS insert_date",
    )
    return lines(
        format_string("WITH %s AS (", cte_name),
        concat_ws(
            ", ", lit(f"  SELECT * EXCEPT ({', '.join(DATE_KEYS)})"), date_column
        ),
        format_string(
            "  FROM %s", target.raw_table(numbered_name(RAW_PREFIX, "script_no"))
        ),
        f"  WHERE {SOURCE_PARTITION}",
        ")",
        build_insert_prefix(
            clauses.write_mode("sealed"),
            target.ods_table(numbered_name(ODS_PREFIX, "table_no")),
        ),
        format_indented_list(select_list),
        "FROM (",
        query,
        format_string(") AS legacy (%s)", array_join(value_names, ", ")),
        when(has_union_dates & ~date_is_field, date_filter),
    )


def port_inserts(
    corpus: Corpus, target: ConversionTarget = ConversionTarget()
) -> DataFrame:
    """Return one row per INSERT, with strictly typed ``sql_text`` that loads one partition of its converted ODS table.

    ``status`` is ``ported`` on success, or ``needs_review`` if SQL was generated but may still fail on invalid values.
    Otherwise it explains why ``sql_text`` is null: ``no_create``, ``no_source`` (the INSERT doesn't read its
    interface's raw table) or ``count_differs``. ``other_tables`` lists the tables still read by their legacy names.
    """
    status = (
        when(isnull("columns") | isnull("legacy_raw"), "no_create")
        .when(~array_contains("sources", col("legacy_raw")), "no_source")
        .when(
            (size("values") != size("columns")) | (size("items") == 0), "count_differs"
        )
        .when(may_fail_strict_typing(col("query"), col("raw_fields")), "needs_review")
        .otherwise("ported")
    )
    inserts_df = _join_table_metadata(corpus).withColumn("status", status)
    return inserts_df.select(
        "interface",
        col("table_no").alias("insert_no"),
        "file_name",
        numbered_name(ODS_PREFIX, "table_no").alias("target_table"),
        array_except("sources", array("legacy_raw")).alias("other_tables"),
        "status",
        when(
            col("status").isin("ported", "needs_review"), _build_strict_sql(target)
        ).alias("sql_text"),
    )
