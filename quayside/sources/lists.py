"""The four interface lists that configure a run."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quayside.functions.text import is_in
from quayside.sources.tables import read_table
from quayside.workspace import collect_metadata

UNKNOWN_COUNTRY = "XX"


@dataclass(frozen=True)
class RunLists:
    """Interfaces to process, interfaces by country, and interfaces with no source files to load."""

    run: frozenset[str] = frozenset()
    es: frozenset[str] = frozenset()
    pt: frozenset[str] = frozenset()
    no_copy: frozenset[str] = frozenset()

    @classmethod
    def from_entries(cls, entries_df: DataFrame) -> RunLists:
        """Build the lists from ``interface`` and ``list_name`` columns, ignoring null and empty interfaces."""
        rows = collect_metadata(
            entries_df.where(col("interface") != ""), "list entries"
        )
        list_names = [field.name for field in fields(cls)]
        return cls(
            **{
                name: frozenset(row.interface for row in rows if row.list_name == name)
                for name in list_names
            }
        )

    @property
    def to_load(self) -> frozenset[str]:
        return self.run - self.no_copy

    def country_of(self, interface: str) -> str:
        """Return the interface's country code. PT takes precedence if it is on both country lists."""
        return (
            "PT"
            if interface in self.pt
            else "ES" if interface in self.es else UNKNOWN_COUNTRY
        )

    def country(self) -> Column:
        """Return an expression equivalent to :meth:`country_of` for the ``interface`` column."""
        return (
            when(is_in(self.pt), "PT")
            .when(is_in(self.es), "ES")
            .otherwise(UNKNOWN_COUNTRY)
        )

    def is_copied(self) -> Column:
        return ~is_in(self.no_copy)


def split_list(argument: str) -> frozenset[str]:
    """Parse a comma-separated argument into a set of interface names."""
    return frozenset(filter(None, argument.split(",")))


def read_interface_list(spark: SparkSession, path: str) -> frozenset[str]:
    """Read interface names from the first column of a headerless CSV file."""
    entries_df = (
        spark.read.schema("interface string")
        .csv(path, escape='"')
        .where(col("interface") != "")
    )
    return frozenset(
        row.interface for row in collect_metadata(entries_df, "list entries")
    )


def read_run_lists(spark: SparkSession, data_dir: str) -> RunLists:
    return RunLists.from_entries(read_table(spark, data_dir, "interface_lists"))
