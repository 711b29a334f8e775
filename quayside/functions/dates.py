"""Partition date helpers. Dates stay strings to preserve leading zeros and allow partitions with invalid dates."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    date_format,
    explode,
    length,
    substring,
    when,
)

from quayside.functions.text import is_in
from quayside.functions.typed import cast_value

DATE_KEYS = ("dat_exec_year", "dat_exec_month", "dat_exec_day")


def exec_date() -> Column:
    """Concatenate a raw row's year, month and day partition keys."""
    return concat(*DATE_KEYS).alias("exec_date")


def date_keys(text: Column | str) -> list[Column]:
    """Split a YYYYMMDD column into year, month and day partition columns."""
    parts = substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    return [part.alias(key) for part, key in zip(parts, DATE_KEYS)]


def split_date(text: str) -> tuple[str, str, str]:
    """Split a YYYYMMDD string into year, month and day partition values."""
    return text[:4], text[4:6], text[6:]


def parse_date(text: Column | str) -> Column:
    """Parse a YYYYMMDD column, returning null unless the value is a valid eight-digit date."""
    return when(length(text) == 8, cast_value(concat_ws("-", *date_keys(text)), "date"))


def filter_valid_dates(dates_df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``exec_date`` and add the parsed date as ``day``.

    Uses ``explode`` because a filter would be pushed below the upstream aggregate and evaluated for every source row.
    """
    return dates_df.withColumn(
        "day", explode(array_compact(array(parse_date("exec_date"))))
    )


def format_date(date_col: Column | str) -> Column:
    return date_format(date_col, "yyyyMMdd")


def is_real_date(text: str) -> bool:
    if not re.fullmatch("[0-9]{8}", text):
        return False
    try:
        date(*map(int, split_date(text)))
    except ValueError:
        return False
    return True


def is_in_dates(dates: Collection[str]) -> Column:
    """Build a predicate that matches raw rows on any of ``dates``.

    The per-key predicates are implied by the final one, regardless of key width. They are included because only they
    can be pushed down to a Parquet scan when the date keys are data columns rather than partition directories.
    """
    years = {text[:end] for text in dates for end in range(len(text) + 1)}
    months = {year[start:] for year in years for start in range(len(year) + 1)}
    days = {text[start:] for text in dates for start in range(len(text) + 1)}
    pushdown_filter = (
        is_in(years, "dat_exec_year")
        & is_in(days, "dat_exec_day")
        & is_in(months, "dat_exec_month")
    )
    return pushdown_filter & is_in(dates, f"concat({', '.join(DATE_KEYS)})")


def is_on_or_after(start_date: str) -> Column:
    """Match raw rows on or after ``start_date``. As in :func:`is_in_dates`, implied per-key bounds enable pushdown."""
    year, month, day = split_date(start_date)
    pushdown_filter = col("dat_exec_day") >= day
    for key, min_value in (("dat_exec_month", month), ("dat_exec_year", year)):
        is_proper_prefix = is_in(
            {min_value[:end] for end in range(len(min_value))}, key
        )
        pushdown_filter = (
            (col(key) > min_value)
            | ((col(key) == min_value) & pushdown_filter)
            | is_proper_prefix
        )
    return pushdown_filter & (exec_date() >= start_date)
