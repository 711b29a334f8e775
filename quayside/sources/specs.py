"""Table specs that define how an interface's files are parsed and loaded into its ODS tables.

There is one spec per catalog table, so specs are treated as configuration and held on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.layout import LEGACY_COLUMNS, ODS_PREFIX, RAW_PREFIX, table_name
from quayside.functions.text import fold_name
from quayside.functions.typed import ColumnType
from quayside.sources.tables import read_table
from quayside.workspace import collect_metadata

STORAGE_FORMATS = ("parquet", "orc")


def _find_naming_error(names: Sequence[str | None]) -> str | None:
    if not names:
        return "no columns are declared"
    if None in names:
        return "a column has no name"
    if len(set(map(fold_name, names))) < len(names):
        return "a column name is repeated"
    return None


@dataclass(frozen=True)
class RawSpec:
    """Spec for an all-string table over an interface's delimited files. Fields may be enclosed in ``quote``.

    ``unsupported_clause`` holds a clause of the declared file format that is not supported, if any.
    """

    interface: str
    table_no: int
    field_delimiter: str
    header_lines: int
    field_names: tuple[str, ...]
    quote: str | None = None
    unsupported_clause: str | None = None

    @property
    def table_name(self) -> str:
        return table_name(RAW_PREFIX, self.interface, self.table_no)

    @property
    def fault(self) -> str | None:
        """The validation error that prevents creating the table, or None if the spec is valid."""
        if len(self.field_delimiter) != 1:
            return "the delimiter is not one character"
        if self.quote is not None and (
            len(self.quote) != 1 or self.quote == self.field_delimiter
        ):
            return "the quote is not one character other than the delimiter"
        if self.unsupported_clause:
            return f"its files can't be read as declared: {self.unsupported_clause}"
        return _find_naming_error(self.field_names)

    def index_of(self, name: str) -> int | None:
        """Return the zero-based index of the named field, or None if it doesn't exist."""
        normalized_names = [fold_name(field) for field in self.field_names]
        return (
            normalized_names.index(fold_name(name))
            if fold_name(name) in normalized_names
            else None
        )


@dataclass(frozen=True)
class OdsColumn:
    """A typed column, populated from the raw field of the same name or a SQL ``expression`` over the raw fields."""

    name: str
    declared_type: str
    was_encrypted: bool = False
    expression: str | None = None

    @property
    def type(self) -> ColumnType | None:
        return ColumnType.parse(self.declared_type)


@dataclass(frozen=True)
class OdsSpec:
    """Spec for a typed table and the INSERT that loads it from ``raw``. There is no INSERT if ``write_mode`` is None.

    A record is loaded if its ``filter_field`` equals ``filter_value`` and it satisfies the SQL ``condition``; both
    filters are optional. Expressions and the condition may qualify fields with ``source_alias``.
    """

    interface: str
    table_no: int
    columns: tuple[OdsColumn, ...]
    raw: RawSpec | None
    write_mode: str | None = "overwrite"
    filter_field: str | None = None
    filter_value: str | None = None
    condition: str | None = None
    source_alias: str | None = None
    storage_format: str = "parquet"

    @property
    def table_name(self) -> str:
        return table_name(ODS_PREFIX, self.interface, self.table_no)

    @property
    def raw_table_name(self) -> str:
        return self.raw.table_name

    @property
    def kept_columns(self) -> list[OdsColumn]:
        return [
            column
            for column in self.columns
            if fold_name(column.name) not in LEGACY_COLUMNS
        ]

    @property
    def is_filtered(self) -> bool:
        return self.filter_field is not None or self.condition is not None

    def accepts(self, column_type: ColumnType) -> bool:
        return column_type.is_standard

    @property
    def fault(self) -> str | None:
        """The validation error that prevents creating the table, or None if the spec is valid."""
        if self.storage_format not in STORAGE_FORMATS:
            return f"it can't be stored as {self.storage_format}"
        for column in self.columns:
            if column.type is None or not self.accepts(column.type):
                return f"unknown type {column.declared_type}"
        return _find_naming_error([column.name for column in self.columns])

    @property
    def load_fault(self) -> str | None:
        """The validation error that prevents loading the table, or None if it can be loaded."""
        if self.fault:
            return "its ODS table could not be created"
        if self.write_mode is None:
            return "it has no INSERT"
        if self.raw is None or self.raw.fault:
            return "its raw table is missing" + (
                f": {self.raw.fault}" if self.raw else ""
            )
        required_fields = [
            column.name for column in self.kept_columns if column.expression is None
        ] + [self.filter_field]
        missing_fields = [
            name
            for name in required_fields
            if name is not None and self.raw.index_of(name) is None
        ]
        return (
            f"its raw table has no field {missing_fields[0]}"
            if missing_fields
            else None
        )


def filter_valid_specs(specs: Sequence[RawSpec]) -> list[RawSpec]:
    return [spec for spec in specs if not spec.fault]


def loadable(specs: Sequence[OdsSpec]) -> list[OdsSpec]:
    return [spec for spec in specs if not spec.load_fault]


def parse_raw_specs(df: DataFrame) -> list[RawSpec]:
    specs = [
        RawSpec(
            row.interface,
            row.table_no,
            row.field_delimiter,
            row.header_lines,
            tuple(row.field_names),
        )
        for row in collect_metadata(df, "raw tables")
    ]
    return sorted(specs, key=lambda spec: (spec.interface, spec.table_no))


def parse_ods_specs(df: DataFrame, raw_specs: Sequence[RawSpec]) -> list[OdsSpec]:
    raw_specs_by_key = {(spec.interface, spec.table_no): spec for spec in raw_specs}
    specs = []
    for row in collect_metadata(df, "ODS tables"):
        column_defs = [column or (None, None, None) for column in row.ods_columns]
        columns = tuple(
            OdsColumn(name, column_type, bool(encrypted))
            for name, column_type, encrypted in column_defs
        )
        raw_spec = raw_specs_by_key.get((row.interface, row.raw_table_no))
        specs.append(
            OdsSpec(
                row.interface,
                row.table_no,
                columns,
                raw_spec,
                row.write_mode,
                row.filter_field,
                row.filter_value,
            )
        )
    return sorted(specs, key=lambda spec: (spec.interface, spec.table_no))


def read_raw_specs(spark: SparkSession, data_dir: str) -> list[RawSpec]:
    return parse_raw_specs(read_table(spark, data_dir, "raw_specs"))


def read_ods_specs(spark: SparkSession, data_dir: str) -> list[OdsSpec]:
    return parse_ods_specs(
        read_table(spark, data_dir, "ods_specs"), read_raw_specs(spark, data_dir)
    )
