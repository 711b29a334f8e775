"""Warehouse conventions for table names, directories, partition keys and snapshot labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, rlike, substring_index, when

from quayside.functions.dates import DATE_KEYS

RAW_PREFIX = "et_"
ODS_PREFIX = "ods_"

# Paths relative to the environment root; the first placeholder is the interface.
RAW_FOLDER = "DM/%s/"
DATE_FOLDER = RAW_FOLDER + "dat_exec_year=%s/dat_exec_month=%s/dat_exec_day=%s/"
ODS_FOLDER = "ODS/%s/"
SCRIPTS_FOLDER = "scripts"

ODS_KEYS = ("snapshot", "exec_date", "country")
LATEST = "LATEST"
HISTORIC = "HISTORIC"

# Legacy warehouse columns omitted from the ODS: the monthly period and the partition date.
PERIOD_COLUMN = "periodid"
LEGACY_DATE_COLUMN = "date"
LEGACY_COLUMNS = (PERIOD_COLUMN, LEGACY_DATE_COLUMN)

_DATED_KEY = "^" + DATE_FOLDER % ("([^/]+)", "([0-9]{4})", "([0-9]{2})", "([0-9]{2})")


def table_name(prefix: str, interface: str, number: int) -> str:
    """Build a table name, adding a numeric suffix for all but the interface's first table."""
    return prefix + interface + ("" if number == 1 else f"_{number}")


def number_suffix(number_col: str) -> Column:
    return when(col(number_col) == 1, "").otherwise(
        concat(lit("_"), col(number_col).cast("string"))
    )


def numbered_name(prefix: str, number_col: str) -> Column:
    """Build the column equivalent of :func:`table_name` from the ``interface`` column and ``number_col``."""
    return concat(lit(prefix), "interface", number_suffix(number_col))


def is_dated_key(object_key: Column | str) -> Column:
    """Return whether a landed object's key is under a date partition directory of any interface."""
    return rlike(object_key, lit(_DATED_KEY))


def dated_key_parts(object_key: Column | str) -> list[Column]:
    """Extract the interface, year, month and day from path segments 2 to 5 of a date-partitioned object key."""

    def extract_segment_value(level: int, separator: str) -> Column:
        return substring_index(substring_index(object_key, "/", level), separator, -1)

    partition_cols = (
        extract_segment_value(level, "=").alias(name)
        for level, name in enumerate(DATE_KEYS, 3)
    )
    return [extract_segment_value(2, "/").alias("interface"), *partition_cols]
