"""Split delimited lines into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)


def delimiter_pattern(delimiter: str) -> str:
    """Escape the delimiter so that the JVM can split on it using its non-regex fast path."""
    return "\\" + delimiter if delimiter in ".$|()[{^?*+\\" else delimiter


def split_fields(
    line: Column | str, delimiter: str, quote: str | None = None
) -> Column:
    """Split a line into untrimmed fields. Backslashes are literal, as are quotes unless ``quote`` is set.

    A field is quoted if it starts with ``quote`` and the next undoubled quote precedes a delimiter or the end of line.
    Its enclosing quotes are stripped, embedded delimiters kept and doubled quotes unescaped. Other fields are unchanged.
    """
    if quote is None:
        return split(line, delimiter_pattern(delimiter))
    sep_pattern, quote_pattern = (
        rf"\x{{{ord(character):x}}}" for character in (delimiter, quote)
    )
    quoted_field = f"(?:{quote_pattern}[^{quote_pattern}]*+{quote_pattern})++"

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit(2 * quote), lit(quote)
        )
        return when(
            field.startswith(quote) & field.rlike(rf"^{quoted_field}\z"), unescaped
        ).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(delimiter)),
        lit(f"({quoted_field}|[^{sep_pattern}]*+){sep_pattern}"),
        1,
    )
    return transform(fields, unquote)
