"""Column expressions for parsing hand-written, possibly malformed SQL.

Regular expressions alone aren't enough: string literals can contain anything, and parentheses nest to any depth.
:func:`mask_literals` encodes literals as punctuation that no pattern searches for, and :func:`unseal` decodes any
fragment of the masked text. Nesting is handled by tracking the running parenthesis depth.
Functions with a ``sealed`` parameter take and return the masked text of a single statement.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    unhex,
    when,
    zip_with,
)

from quayside.functions.text import trim_white_space

SPACE = r"[ \t\r\n]"

# Inserted before top-level matches. Semicolons terminate statements, so a masked statement never contains one.
MARKER = ";"

_QUOTED = "'[^']*+'?"
_HEX_DIGITS = "0123456789ABCDEF"
_MASK_DIGITS = "!#$%&+/:<=>?@^|~"


def keyword(*words: str) -> str:
    """Build a case-insensitive regex that matches any of ``words`` as a whole word."""
    return rf"(?<!\w)(?i:{'|'.join(words)})(?!\w)"


def phrase_pattern(*words: str) -> str:
    """Build a regex that matches the keywords in order, separated by whitespace."""
    return f"{SPACE}++".join(map(keyword, words))


def trim_items(items: Column) -> Column:
    """Trim whitespace from each array element and drop empty strings."""
    return array_remove(transform(items, trim_white_space), "")


def split_statements(script: Column | str) -> Column:
    """Split a script into statements, stripping ``--`` comments. A null script yields an empty array."""
    code = regexp_replace(coalesce(script, lit("")), rf"({_QUOTED})|--[^\n]*+", "$1")
    return trim_items(regexp_extract_all(code, lit(f"(?:[^;']++|{_QUOTED})++"), 0))


def _transform_literals(text: Column | str, func: Callable[[Column], Column]) -> Column:
    def transform_if_literal(segment: Column, index: Column) -> Column:
        return when(index % 2 == 1, func(segment)).otherwise(segment)

    return array_join(transform(split(text, "'"), transform_if_literal), "'")


def mask_literals(text: Column | str) -> Column:
    return _transform_literals(
        text, lambda literal: translate(F.hex(literal), _HEX_DIGITS, _MASK_DIGITS)
    )


def unseal(sealed: Column | str) -> Column:
    return _transform_literals(
        sealed,
        lambda literal: unhex(translate(literal, _MASK_DIGITS, _HEX_DIGITS)).cast(
            "string"
        ),
    )


def words(sealed: Column | str) -> Column:
    """Return the word tokens outside string literals, in lowercase."""
    return transform(
        regexp_extract_all(sealed, lit(r"\w++"), 0), lambda word: lower(word)
    )


def collapse_whitespace(sealed: Column) -> Column:
    return trim(regexp_replace(sealed, f"{SPACE}++", " "))


def rewrite_matches(
    sealed: Column, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Replace each match of ``pattern`` with ``rewrite(match)``, keeping the original if the result is null."""

    def rewrite_if_match(segment: Column, index: Column) -> Column:
        return coalesce(when(index % 2 == 1, rewrite(segment)), segment)

    return array_join(
        transform(
            split(regexp_replace(sealed, pattern, f"{MARKER}$0{MARKER}"), MARKER),
            rewrite_if_match,
        ),
        "",
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; inside a lambda, Spark would re-evaluate it per element."""
    return get(transform(array(value), func), 0)


def _with_paren_depths(
    sealed: Column | str, func: Callable[[Column, Column], Column]
) -> Column:
    """Split the text before each parenthesis and call ``func(segments, depths)`` with each segment's nesting depth."""

    # Accumulate depths in a string, in reverse order: appending to an array would copy it element by element.
    def prepend_depth(acc: Column, segment: Column) -> Column:
        delta = (
            when(segment.startswith("("), 1)
            .when(segment.startswith(")"), -1)
            .otherwise(0)
        )
        depth = greatest(substring_index(acc, ",", 1).cast("int") + delta, lit(0))
        return concat_ws(",", depth.cast("string"), acc)

    def apply_with_depths(segments: Column) -> Column:
        reversed_depths = split(aggregate(segments, lit("0"), prepend_depth), ",")
        depths = reverse(F.slice(reversed_depths, 1, size(segments))).cast("array<int>")
        return once(depths, lambda evaluated_depths: func(segments, evaluated_depths))

    return once(split(sealed, "(?=[()])"), apply_with_depths)


def _paren_span(depths: Column, open_index: Column) -> Column:
    """Count the segments from ``open_index`` up to the matching closing parenthesis, or return 0 if it is unclosed."""
    return array_position(
        F.slice(depths, open_index + 2, size(depths)), get(depths, open_index) - 1
    ).cast("int")


def _paren_contents(segments: Column, open_index: Column, span: Column) -> Column:
    return substr(array_join(F.slice(segments, open_index + 1, span), ""), lit(2))


def _open_paren_indexes(segments: Column, name_pattern: str) -> Column:
    """Return the indexes of segments that open a parenthesis immediately after ``name_pattern``."""

    def index_if_call(segment: Column, index: Column) -> Column:
        return when(
            segment.startswith("(")
            & get(segments, index - 1).rlike(name_pattern + r"\z"),
            index,
        )

    return array_compact(transform(segments, index_if_call))


def mark_top_level(sealed: Column | str, pattern: str) -> Column:
    """Insert :data:`MARKER` before each match of ``pattern`` outside all parentheses."""

    def mark(segment: Column, depth: Column) -> Column:
        return when(
            depth == 0, regexp_replace(segment, pattern, MARKER + "$0")
        ).otherwise(segment)

    return _with_paren_depths(
        sealed,
        lambda segments, depths: array_join(zip_with(segments, depths, mark), ""),
    )


def split_at_markers(marked: Column, pattern: str) -> Column:
    """Split on marked matches of ``pattern`` and remove any remaining markers."""
    return trim_items(
        transform(
            split(marked, MARKER + pattern), lambda item: replace(item, lit(MARKER))
        )
    )


def first_parentheses(sealed: Column | str) -> Column:
    """Return the contents of the first parentheses, or an empty string if they are missing or unclosed."""

    def extract_contents(segments: Column, depths: Column) -> Column:
        open_index = array_position(depths, 1).cast("int") - 1
        return when(
            open_index >= 0,
            _paren_contents(segments, open_index, _paren_span(depths, open_index)),
        ).otherwise("")

    return _with_paren_depths(sealed, extract_contents)


def call_arguments(sealed: Column | str, name: str) -> Column:
    """Return the argument text of each call to ``name``, ignoring case. Unclosed calls run to the end of the text."""

    def extract_arguments(segments: Column, depths: Column) -> Column:
        def extract_argument(open_index: Column) -> Column:
            span = _paren_span(depths, open_index)
            return _paren_contents(
                segments, open_index, when(span > 0, span).otherwise(size(segments))
            )

        return transform(_open_paren_indexes(segments, f"(?i){name}"), extract_argument)

    return _with_paren_depths(sealed, extract_arguments)


def unwrap_calls(sealed: Column, name: str) -> Column:
    """Replace each call to the function ``name`` with its argument, leaving unclosed calls unchanged."""

    def unwrap(segments: Column, depths: Column) -> Column:
        def strip_calls(open_indexes: Column, close_indexes: Column) -> Column:
            def strip_segment(segment: Column, index: Column) -> Column:
                paren_len = (
                    array_contains(open_indexes, index)
                    | array_contains(close_indexes, index)
                ).cast("int")
                name_len = when(
                    array_contains(open_indexes, index + 1), len(name)
                ).otherwise(0)
                return substr(
                    segment, paren_len + 1, length(segment) - paren_len - name_len
                )

            return array_join(transform(segments, strip_segment), "")

        def unwrap_at(open_indexes: Column) -> Column:
            close_indexes = transform(
                open_indexes, lambda index: index + _paren_span(depths, index)
            )
            return once(
                close_indexes,
                lambda evaluated_indexes: strip_calls(open_indexes, evaluated_indexes),
            )

        return once(
            F.filter(
                _open_paren_indexes(segments, keyword(name)),
                lambda index: _paren_span(depths, index) > 0,
            ),
            unwrap_at,
        )

    return when(
        sealed.rlike(keyword(name) + r"\("), _with_paren_depths(sealed, unwrap)
    ).otherwise(sealed)
