"""Text utilities shared by all jobs. Case conversion is ASCII-only, so results are locale-independent."""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    replace,
    translate,
    trim,
    try_url_decode,
    when,
)

WHITE_SPACE = " \t\r\n"

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fold_name(name: str) -> str:
    """Normalize a field, column or type name for case-insensitive comparison."""
    return name.translate(_TO_LOWER)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_non_empty(text: Column | str) -> Column:
    """Return whether ``text`` is neither null nor empty. The result is never null."""
    return isnotnull(text) & (octet_length(text) > 0)


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only spaces. The result is never null."""
    return isnull(text) | (trim(text) == "")


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def trim_white_space(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    return array_remove(
        array(*(when(cond, name).otherwise("") for name, cond in conditions.items())),
        "",
    )


def percent_decode(text: Column | str) -> Column:
    """Decode ``%XX`` escapes in a path, preserving plus signs. Return null if an escape is malformed."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def quote_name(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote ``text`` as a SQL string literal, protecting it from escape processing and variable substitution."""
    return (
        "'"
        + "".join(
            f"\\u{ord(char):04x}" if char in "'\\$" or char < " " else char
            for char in text
        )
        + "'"
    )


def is_in(values: Collection[str], name: str = "interface") -> Column:
    """Return whether column ``name`` is in ``values``. Uses SQL to make one JVM call instead of one per value."""
    return expr(
        f"{name} IN ({', '.join(map(quote_text, sorted(values)))})"
        if values
        else "false"
    )
