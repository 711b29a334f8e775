"""Convert raw text to typed ODS rows using a table spec, a feed schema or a fixed-width layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, substring, trim, when

from quayside.functions.dates import parse_date
from quayside.functions.delimited import split_fields
from quayside.functions.layout import LEGACY_DATE_COLUMN
from quayside.functions.text import fold_name, null_if_empty, quote_name
from quayside.functions.typed import cast_columns
from quayside.operators.selection import (
    DateSelection,
    filter_by_selection,
    with_snapshot,
)
from quayside.sources.lists import RunLists
from quayside.sources.specs import OdsSpec

LOAD_METADATA_COLUMNS = ("insert_date", "snapshot", "exec_date", "country")


def build_typed_rows(
    lines: DataFrame, spec: OdsSpec, *passthrough_cols: str
) -> DataFrame:
    """Parse an interface's lines into one table's typed output columns, plus ``exec_date``.

    ``lines`` must have ``line_no``, ``line_text`` and ``exec_date``. SQL in the spec can reference the raw fields,
    and the line's date under the legacy partition column name. ``passthrough_cols`` are copied to the output as is.
    """
    raw_spec = spec.raw
    field_exprs = [
        f"get(_pieces, {index}) AS {quote_name(name)}"
        for index, name in enumerate(raw_spec.field_names)
    ]
    if raw_spec.index_of(LEGACY_DATE_COLUMN) is None:
        field_exprs.append(f"exec_date AS {quote_name(LEGACY_DATE_COLUMN)}")
    parsed = (
        lines.where(f"line_no > {raw_spec.header_lines}")
        .withColumn(
            "_pieces",
            split_fields("line_text", raw_spec.field_delimiter, raw_spec.quote),
        )
        .selectExpr(
            *field_exprs,
            f"struct({', '.join(['exec_date', *passthrough_cols])}) AS _line",
        )
        .alias(spec.source_alias or raw_spec.table_name)
    )

    def get_field(name: str) -> Column:
        return col(quote_name(raw_spec.field_names[raw_spec.index_of(name)]))

    if spec.filter_field is not None:
        parsed = parsed.where(get_field(spec.filter_field) == lit(spec.filter_value))
    if spec.condition is not None:
        parsed = parsed.where(spec.condition)
    typed_cols = []
    for column in spec.kept_columns:
        raw_value = (
            get_field(column.name)
            if column.expression is None
            else expr(column.expression).cast("string")
        )
        typed_cols.append(column.type.convert(raw_value).alias(fold_name(column.name)))
    return parsed.select(*typed_cols, "_line.*")


@dataclass(frozen=True)
class Feed:
    """ODS column types and row filter for a group of interfaces whose attached raw tables share a schema."""

    column_types: dict[str, str]
    condition: str

    def wanted(
        self,
        raw: DataFrame,
        run_lists: RunLists,
        selection: DateSelection = DateSelection("all"),
    ) -> DataFrame:
        """Return the raw rows to load. The date selection is applied before the feed's filter condition."""
        return filter_by_selection(raw.where(run_lists.is_copied()), selection).where(
            self.condition
        )

    def typed(self, *names: str) -> list[Column]:
        """Cast the named columns to their declared types, or all columns if none are named."""
        return cast_columns(
            {name: self.column_types[name] for name in names or self.column_types}
        )

    def ods_rows(
        self,
        raw: DataFrame,
        run_lists: RunLists,
        selection: DateSelection,
        insert_date: str,
    ) -> DataFrame:
        snapshot_rows = with_snapshot(self.wanted(raw, run_lists, selection), selection)
        return snapshot_rows.select(
            "interface",
            *self.typed(),
            *build_load_metadata_columns(run_lists, insert_date),
        )


MOVEMENTS = Feed(
    {
        "movement_id": "string",
        "account_id": "string",
        "card_number": "string",
        "booked_at": "timestamp",
        "amount": "decimal(12,2)",
        "currency": "varchar(3)",
        "instalments": "int",
        "movement_type": "string",
        "concept": "varchar(40)",
    },
    "movement_type != 'TEST'",
)

ACCOUNTS = Feed(
    {
        "account_id": "string",
        "holder_name": "varchar(18)",
        "tax_code": "string",
        "account_status": "string",
        "credit_limit": "decimal(12,2)",
        "opened_on": "date",
    },
    "account_status != 'CLOSED'",
)


def build_load_metadata_columns(run_lists: RunLists, insert_date: str) -> list[Column]:
    """Build the :data:`LOAD_METADATA_COLUMNS` appended to every ODS row. Requires an existing ``snapshot`` column."""
    return [
        lit(insert_date).alias("insert_date"),
        col("snapshot"),
        col("exec_date"),
        run_lists.country().alias("country"),
    ]


# Start and end character positions (1-based, inclusive) of each field in a transfer line.
TRANSFER_LAYOUT = {
    "transfer_id": (1, 12),
    "account_id": (13, 23),
    "value_date": (24, 31),
    "sign": (32, 32),
    "cents": (33, 43),
    "payee": (44, 73),
}


def parse_fixed_width_fields(layout: dict[str, tuple[int, int]]) -> dict[str, Column]:
    """Slice ``line_text`` into named fixed-width fields. Short lines produce truncated or empty values."""
    return {
        name: substring("line_text", start, end - start + 1)
        for name, (start, end) in layout.items()
    }


def build_transfer_rows(
    lines: DataFrame, run_lists: RunLists, selection: DateSelection, insert_date: str
) -> DataFrame:
    """Build typed ODS rows from the headerless, fixed-width lines of a transfer feed."""
    fields = parse_fixed_width_fields(TRANSFER_LAYOUT)
    signed_cents = concat(fields["sign"], fields["cents"])
    cents = when(
        signed_cents.rlike(r"^[+-][0-9]{11}\z"), signed_cents.try_cast("decimal(11,0)")
    )

    def trim_to_null(name: str) -> Column:
        return null_if_empty(trim(fields[name])).alias(name)

    return with_snapshot(filter_by_selection(lines, selection), selection).select(
        "file_id",
        "line_no",
        trim_to_null("transfer_id"),
        trim_to_null("account_id"),
        parse_date(fields["value_date"]).alias("value_date"),
        (cents / 100).cast("decimal(11,2)").alias("amount"),
        trim_to_null("payee"),
        *build_load_metadata_columns(run_lists, insert_date),
    )
