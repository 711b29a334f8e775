"""Column expressions that parse legacy CREATE and INSERT statements whose string literals have been masked.

Parameters named ``create`` or ``insert`` take the name of the column that holds the masked statement.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)
from pyspark.sql.utils import get_active_spark_context

from quayside.functions.layout import LEGACY_DATE_COLUMN, PERIOD_COLUMN
from quayside.functions.sqltext import (
    MARKER,
    SPACE,
    call_arguments,
    first_parentheses,
    keyword,
    mark_top_level,
    phrase_pattern,
    collapse_whitespace,
    split_at_markers,
    unseal,
    unwrap_calls,
    words,
)
from quayside.functions.text import ascii_lower, null_if_empty

ENCRYPT_FUNCTION = "encrypt"
LEGACY_DATE = f"`(?i:{LEGACY_DATE_COLUMN})`"
TABLE_NAME = r"[\w.]++"

_NAME = r"^[^ \t\r\n]*+"
_LITERAL = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
_QUOTING_SERDE = r"[\w.]*OpenCSVSerde"
_AFTER_WHERE = ("GROUP", "ORDER", "UNION", "LIMIT")
_AFTER_TABLE = (
    "WHERE",
    "JOIN",
    "LEFT",
    "RIGHT",
    "FULL",
    "INNER",
    "CROSS",
    "LATERAL",
    "HAVING",
    *_AFTER_WHERE,
)


def _cache_per_context(build: Callable[[str], Column]) -> Callable[[str], Column]:
    """Cache expressions per SparkContext: each takes hundreds of JVM calls to build and isn't bound to a DataFrame."""
    cached = lru_cache(maxsize=4)(lambda _context, name: build(name))
    return wraps(build)(lambda name: cached(get_active_spark_context(), name))


@_cache_per_context
def created_table(create: str) -> Column:
    """Return the lowercase table name from a CREATE statement, or null if missing."""
    pattern = f"{keyword('TABLE')}(?:{SPACE}++{phrase_pattern('IF', 'NOT', 'EXISTS')})?+(?:{SPACE}++({TABLE_NAME}))?"
    return lower(null_if_empty(regexp_extract(create, pattern, 1)))


@_cache_per_context
def declared_columns(create: str) -> Column:
    """Return each column's ``name`` and ``type``, as written in a CREATE statement's first parenthesized list."""

    def strip_comment(column_def: Column) -> Column:
        return unseal(
            regexp_replace(column_def, f"(?s)({_NAME}.*?){keyword('COMMENT')}.*", "$1")
        )

    def parse_column_def(column_def: Column) -> Column:
        return struct(
            replace(regexp_extract(column_def, _NAME, 0), lit("`")).alias("name"),
            regexp_replace(column_def, f"{_NAME}|{SPACE}++", "").alias("type"),
        )

    column_defs = split_at_markers(mark_top_level(first_parentheses(create), ","), ",")
    return transform(transform(column_defs, strip_comment), parse_column_def)


def drop_period_column(columns: Column | str) -> Column:
    return F.filter(
        columns, lambda column: ascii_lower(column["name"]) != PERIOD_COLUMN
    )


@_cache_per_context
def field_delimiter(create: str) -> Column:
    """Return the FIELDS TERMINATED BY value without unescaping it, or null if missing."""
    literal = regexp_extract(
        create, f"{phrase_pattern('FIELDS', 'TERMINATED', 'BY')}{SPACE}*+('[^']*+)?", 1
    )
    return substr(unseal(null_if_empty(literal)), lit(2))


@_cache_per_context
def header_lines(create: str) -> Column:
    """Return the number of header lines per file from the table properties, defaulting to 0."""
    line_count = regexp_extract(
        unseal(create),
        rf"'skip\.header\.line\.count'{SPACE}*+={SPACE}*+'([0-9]{{1,9}})'",
        1,
    )
    return coalesce(line_count.try_cast("int"), lit(0))


def property_value(create: str, name: str) -> Column:
    """Return the value of the table or SerDe property ``name`` without unescaping it, or null if missing."""
    literal = regexp_extract(
        unseal(create),
        rf"""(['"]){re.escape(name)}\1{SPACE}*+={SPACE}*+({_LITERAL})""",
        2,
    )
    return substr(null_if_empty(literal), lit(2), length(literal) - 2)


@_cache_per_context
def row_format(create: str) -> Column:
    """Return the full ROW FORMAT clause with literals still masked, or null if missing."""
    pattern = rf"(?s){phrase_pattern('ROW', 'FORMAT')}.*?(?={keyword('STORED', 'LOCATION', 'TBLPROPERTIES', 'PARTITIONED')}|\z)"
    return null_if_empty(collapse_whitespace(regexp_extract(create, pattern, 0)))


@_cache_per_context
def format_properties(create: str) -> Column:
    """Return the table properties that affect file parsing, as written, excluding the header line count."""
    properties = unseal(regexp_extract(create, f"(?s){keyword('TBLPROPERTIES')}.*", 0))
    key_pattern = r"(?:skip\.footer\.line\.count|serialization\.[\w.]++|[a-z]++\.delim|[a-z]++Char)"
    return regexp_extract_all(
        properties, lit(rf"""(['"]){key_pattern}\1{SPACE}*+={SPACE}*+{_LITERAL}"""), 0
    )


@_cache_per_context
def has_quoted_fields(create: str) -> Column:
    return coalesce(
        unseal(row_format(create)).rlike(rf"{keyword('SERDE')} ?'{_QUOTING_SERDE}'"),
        lit(False),
    )


@_cache_per_context
def unsupported_format(create: str) -> Column:
    """Return the first file format option in a raw table's DDL that the raw reader doesn't support, or null."""
    supported_properties = (
        r"""(?:separator|quote)Char['"]""",
        r"""skip\.footer\.line\.count\W++0['"]""",
        r"""serialization\.encoding\W++(?i:UTF-?8)['"]""",
    )
    unsupported_patterns = (
        rf"{keyword('SERDE')} ?'(?!{_QUOTING_SERDE}')[^']*+'",
        rf"(?:{phrase_pattern('ESCAPED', 'BY')}|{phrase_pattern('NULL', 'DEFINED', 'AS')}) ?{_LITERAL}",
        rf"{phrase_pattern('LINES', 'TERMINATED', 'BY')} ?+(?!'\\n'){_LITERAL}",
        rf"""(['"])(?!{'|'.join(supported_properties)})[\w.]++\1{SPACE}*+={SPACE}*+{_LITERAL}""",
        "STORED AS (?!TEXTFILE).*",
    )
    stored_as_clause = concat(lit("STORED AS "), storage_format(create))
    format_clauses = concat_ws(
        " ", unseal(row_format(create)), format_properties(create), stored_as_clause
    )
    return null_if_empty(
        regexp_extract(format_clauses, "|".join(unsupported_patterns), 0)
    )


@_cache_per_context
def storage_format(create: str) -> Column:
    return upper(
        null_if_empty(
            regexp_extract(
                create, rf"{phrase_pattern('STORED', 'AS')}{SPACE}*+(\w*+)", 1
            )
        )
    )


@_cache_per_context
def target_table(insert: str) -> Column:
    """Return the lowercase name of an INSERT statement's target table, or null if missing."""
    return lower(
        null_if_empty(
            regexp_extract(insert, f"{keyword('TABLE')}(?:{SPACE}++({TABLE_NAME}))?", 1)
        )
    )


@_cache_per_context
def source_tables(insert: str) -> Column:
    """Return the sorted, distinct, lowercase table names that follow FROM or JOIN at any nesting depth."""
    names = regexp_extract_all(
        insert, lit(f"{keyword('FROM', 'JOIN')}(?={SPACE}++({TABLE_NAME}))"), 1
    )
    return sort_array(array_distinct(transform(names, lambda name: lower(name))))


@_cache_per_context
def source_alias(insert: str) -> Column:
    """Return the column qualifier for an INSERT statement's first source: its alias, falling back to the table name."""
    source_pattern = rf"{MARKER}{keyword('FROM')}{SPACE}++(?:{TABLE_NAME}|\([^()]*+\))"
    alias_pattern = (
        rf"(?:{SPACE}++(?:{keyword('AS')}{SPACE}++)?(?!{keyword(*_AFTER_TABLE)})\w++)?"
    )
    clause = regexp_extract(
        mark_top_level(insert, keyword("FROM")), source_pattern + alias_pattern, 0
    )
    return null_if_empty(regexp_extract(clause, r"\w++\z", 0))


@_cache_per_context
def write_mode(insert: str) -> Column:
    return when(rlike(insert, lit(keyword("OVERWRITE"))), "overwrite").otherwise(
        "append"
    )


@_cache_per_context
def select_items(insert: str) -> Column:
    """Return the select items between the first SELECT and the next top-level FROM."""
    marked = mark_top_level(insert, f",|{keyword('FROM')}")
    return split_at_markers(
        regexp_extract(
            marked, rf"(?s){keyword('SELECT')}(.*?)(?:{MARKER}(?i:FROM)|\z)", 1
        ),
        ",",
    )


@_cache_per_context
def has_partition_clause(insert: str) -> Column:
    return (
        upper(regexp_extract(insert, keyword("PARTITION", "SELECT"), 0)) == "PARTITION"
    )


@_cache_per_context
def items_after_period(insert: str) -> Column:
    """Return the select items without the period column, which comes first if the INSERT has a PARTITION clause."""
    return F.slice(
        select_items(insert),
        has_partition_clause(insert).cast("int") + 1,
        length(insert),
    )


def is_legacy_date(item: Column) -> Column:
    return item.rlike(rf"^{LEGACY_DATE}\z")


@_cache_per_context
def column_items(insert: str) -> Column:
    """Return the select items that populate ODS columns, excluding the period and the legacy partition date."""
    return F.filter(items_after_period(insert), lambda item: ~is_legacy_date(item))


def item_name(item: Column) -> Column:
    """Return a select item's lowercase output name, or an empty string for an unaliased expression."""
    return lower(
        regexp_extract(
            replace(item, lit("`")), rf"(?:^|{keyword('AS')}{SPACE}++)(\w++)\z", 1
        )
    )


def referenced_names(item: Column | str) -> Column:
    """Return a select item's lowercase tokens that may be column references, excluding function names and aliases."""
    without_aliases = regexp_replace(item, rf"({keyword('AS')})\W++\w++", "$1 ")
    return words(regexp_replace(without_aliases, r"(?<!\w)\w++\(", "("))


@_cache_per_context
def where_conditions(insert: str) -> Column:
    """Return the predicates of the first top-level WHERE clause, split on top-level AND."""
    marked = mark_top_level(insert, keyword("WHERE", "AND", *_AFTER_WHERE))
    clause = regexp_extract(
        marked,
        rf"(?s){MARKER}{keyword('WHERE')}(.*?)(?:{MARKER}{keyword(*_AFTER_WHERE)}|\z)",
        1,
    )
    return split_at_markers(clause, keyword("AND"))


@_cache_per_context
def encrypted_arguments(insert: str) -> Column:
    return call_arguments(insert, ENCRYPT_FUNCTION)


def encrypted_field(argument: Column | str) -> Column:
    """Return an encrypted argument's field name: its last alias, falling back to its first non-function identifier."""
    alias = regexp_extract(argument, rf"(?s)^.*{keyword('AS')}\W*+(\w*+)", 1)
    first_identifier = regexp_extract(argument, r"(?<!\w)[A-Za-z_]\w*+(?!\()", 0)
    return coalesce(null_if_empty(alias), null_if_empty(first_identifier))


def strip_encrypt_calls(masked_sql: Column) -> Column:
    return unwrap_calls(masked_sql, ENCRYPT_FUNCTION)
