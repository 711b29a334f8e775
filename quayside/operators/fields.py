"""Parse landed lines into fields using their specs. Each operator covers all tables in one scan, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    replace,
    size,
    split,
    transform,
    when,
)

from quayside.functions.dates import DATE_KEYS, exec_date
from quayside.functions.delimited import delimiter_pattern
from quayside.functions.text import fold_name, is_in
from quayside.functions.typed import cast_value
from quayside.operators.skew import create_lookup_df
from quayside.sources.specs import OdsSpec, RawSpec, loadable, filter_valid_specs
from quayside.workspace import create_local_df

TABLE = ["interface", "table_no"]


def is_data_line() -> Column:
    return col("line_no") > col("header_lines")


def pieces() -> Column:
    """Split ``line_text`` into tokens on the delimiter, treating quotes and backslashes as literal characters."""
    return split("line_text", col("delimiter_pattern"))


def field_count() -> Column:
    """Count the tokens that :func:`pieces` would return, without splitting the line."""
    return length("line_text") - length(replace("line_text", "field_delimiter")) + 1


def field_values() -> Column:
    """Return one value per declared field, padding with nulls and dropping extra tokens."""
    declared_count = size("field_names")
    return F.slice(
        concat(pieces(), array_repeat(lit(None).cast("string"), declared_count)),
        1,
        declared_count,
    )


def _join_specs(lines: DataFrame, rows: Sequence[Sequence], schema: str) -> DataFrame:
    filtered = lines.where(is_in({row[0] for row in rows}))
    return filtered.join(
        create_lookup_df(lines.sparkSession, rows, f"interface string, {schema}"),
        "interface",
    )


def join_raw_specs(lines: DataFrame, specs: Sequence[RawSpec]) -> DataFrame:
    """Join each line, including headers, to every valid raw table spec for its interface."""
    specs = filter_valid_specs(specs)
    first_field_ids = accumulate((len(spec.field_names) for spec in specs), initial=0)
    rows = [
        (
            spec.interface,
            spec.table_no,
            spec.field_delimiter,
            delimiter_pattern(spec.field_delimiter),
            spec.header_lines,
            spec.field_names,
            first_field_id,
        )
        for spec, first_field_id in zip(specs, first_field_ids)
    ]
    schema = (
        "table_no int, field_delimiter string, delimiter_pattern string, header_lines int, "
        "field_names array<string>, first_field_id int"
    )
    return _join_specs(lines, rows, schema)


def get_header_line_counts(spark: SparkSession, specs: Sequence[RawSpec]) -> DataFrame:
    """Return ``header_lines`` per ``interface``, taken from its first raw table spec even if that spec is invalid."""
    rows = [(spec.interface, spec.header_lines) for spec in specs if spec.table_no == 1]
    return create_lookup_df(spark, rows, "interface string, header_lines int")


def parse_raw_rows(lines: DataFrame, specs: Sequence[RawSpec]) -> DataFrame:
    """Parse data lines into rows of ``field_values`` for every valid raw table."""
    data_lines = join_raw_specs(lines, specs).where(is_data_line())
    return data_lines.select(
        *TABLE, "file_id", "line_no", exec_date(), field_values().alias("field_values")
    )


def declared_fields(spark: SparkSession, specs: Sequence[RawSpec]) -> DataFrame:
    """Return the fields of all valid raw tables. ``field_id`` is a compact join key for :func:`explode_raw_values`."""
    fields = [
        (spec.interface, spec.table_no, position, name)
        for spec in filter_valid_specs(specs)
        for position, name in enumerate(spec.field_names, 1)
    ]
    rows = [(field_id, *field) for field_id, field in enumerate(fields)]
    return create_local_df(
        spark,
        rows,
        "field_id int, interface string, table_no int, position int, field_name string",
    )


def explode_raw_values(lines: DataFrame, specs: Sequence[RawSpec]) -> DataFrame:
    """Explode each data line into one row per declared field, with ``field_id``, ``value`` and the date keys."""
    data_lines = join_raw_specs(lines, specs).where(is_data_line())
    exploded = data_lines.select(
        "first_field_id", *DATE_KEYS, posexplode(field_values())
    )
    return exploded.selectExpr(
        "first_field_id + pos AS field_id", "col AS value", *DATE_KEYS
    )


def _get_shared_scan_specs(specs: Sequence[OdsSpec]) -> list[OdsSpec]:
    """Return the loadable specs. Raise if any uses custom SQL, which is table-specific and can't share a scan."""
    specs = loadable(specs)
    if any(
        spec.condition or any(column.expression for column in spec.columns)
        for spec in specs
    ):
        raise ValueError(
            "only specs that fill their columns by name can be evaluated together"
        )
    return specs


def filter_loadable_lines(lines: DataFrame, specs: Sequence[OdsSpec]) -> DataFrame:
    """Join each data line to every loadable ODS table whose filter it passes, adding ``pieces`` and ``columns``.

    Each column has its ``index`` in ``pieces``, its lower-cased ``type`` and its ``column_id`` in :func:`kept_columns`.
    """
    specs = _get_shared_scan_specs(specs)
    rows = []
    for spec, first_column_id in zip(
        specs, accumulate((len(spec.kept_columns) for spec in specs), initial=0)
    ):
        raw_spec = spec.raw
        columns = [
            (
                column_id,
                raw_spec.index_of(column.name),
                fold_name(column.declared_type),
                column.was_encrypted,
            )
            for column_id, column in enumerate(spec.kept_columns, first_column_id)
        ]
        filter_index = (
            None if spec.filter_field is None else raw_spec.index_of(spec.filter_field)
        )
        rows.append(
            (
                spec.interface,
                spec.table_no,
                delimiter_pattern(raw_spec.field_delimiter),
                raw_spec.header_lines,
                filter_index,
                spec.filter_value,
                columns,
            )
        )
    schema = (
        "table_no int, delimiter_pattern string, header_lines int, filter_index int, filter_value string, "
        "columns array<struct<column_id: int, index: int, type: string, was_encrypted: boolean>>"
    )
    matches_filter = isnull("filter_index") | (
        get(pieces(), "filter_index") == col("filter_value")
    )
    return (
        _join_specs(lines, rows, schema)
        .where(is_data_line() & matches_filter)
        .withColumn("pieces", pieces())
    )


def kept_columns(spark: SparkSession, specs: Sequence[OdsSpec]) -> DataFrame:
    """Return the declared metadata for the output columns of every loadable ODS table."""
    columns = [
        (
            spec.interface,
            spec.table_no,
            column.name,
            column.declared_type,
            column.was_encrypted,
        )
        for spec in _get_shared_scan_specs(specs)
        for column in spec.kept_columns
    ]
    schema = "column_id int, interface string, table_no int, column_name string, column_type string, was_encrypted boolean"
    return create_local_df(
        spark,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        schema,
    )


def explode_column_values(lines: DataFrame, specs: Sequence[OdsSpec]) -> DataFrame:
    """Explode each loadable line into one row per output column, with that column's raw source ``value``."""
    exploded = filter_loadable_lines(lines, specs).select(
        "pieces", exec_date(), inline("columns")
    )
    return exploded.withColumn("value", get("pieces", "index")).drop("pieces", "index")


def cast_and_format(
    value: Column, column_type: Column, specs: Sequence[OdsSpec]
) -> Column:
    """Cast ``value`` to ``column_type`` and back to a string. The type must be one declared in ``specs``."""
    declared_types = {
        fold_name(column.declared_type)
        for spec in loadable(specs)
        for column in spec.kept_columns
    }
    converted = when(column_type == "string", value)
    for declared_type in sorted(declared_types - {"string"}):
        converted = converted.when(
            column_type == declared_type,
            cast_value(value, declared_type).try_cast("string"),
        )
    return converted


def build_ods_value_rows(lines: DataFrame, specs: Sequence[OdsSpec]) -> DataFrame:
    """Build the rows of every loadable ODS table, with the typed values formatted as strings in ``ods_values``."""
    values = transform(
        "columns",
        lambda column: cast_and_format(
            get("pieces", column["index"]), column["type"], specs
        ),
    )
    return filter_loadable_lines(lines, specs).select(
        *TABLE, "file_id", "line_no", values.alias("ods_values"), exec_date()
    )
