"""Scripts, legacy or converted, as the specs that the validators run."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    format_string,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from quayside.functions import clauses
from quayside.functions.casts import coerce_text_to_double
from quayside.functions.layout import ODS_PREFIX, RAW_PREFIX, table_name
from quayside.functions.sqltext import SPACE, keyword, mask_literals, unseal
from quayside.functions.text import ascii_lower, fold_name, null_if_empty
from quayside.functions.typed import ColumnType
from quayside.operators.scripts.conversion import (
    INSERT_FILE,
    ODS_CREATE_FILE,
    RAW_CREATE_FILE,
    plain_items,
    get_non_date_conditions,
)
from quayside.operators.scripts.corpus import DDL_SCRIPT, INSERT_SCRIPT, Corpus
from quayside.sources.specs import OdsColumn, OdsSpec, RawSpec
from quayside.workspace import collect_metadata

DEFAULT_DELIMITER = "\x01"

# Takes the first place in a DDL script whose raw table isn't deployed with it.
_PLACEHOLDER_RAW_CREATE = "CREATE nothing"
_WAREHOUSE_TABLE_PATTERN = rf"({keyword('FROM', 'JOIN')}{SPACE}++)(?:`?\w++`?\.)?`?((?i:{RAW_PREFIX}|{ODS_PREFIX})\w++)`?(?!\.)"
_INSERT_PREFIX_PATTERN = (
    rf"{keyword('INSERT')}{SPACE}++{keyword('INTO', 'OVERWRITE')}{SPACE}++(?:{keyword('TABLE')}{SPACE}++)?"
    rf"(?:`?\w++`?\.)?`?(\w++)`?(?:{SPACE}*+{keyword('PARTITION')}{SPACE}*+\([^()]*+\))?"
)
_ESCAPE_PATTERN = re.compile(
    r"\\(?:u(?P<hex>[0-9A-Fa-f]{4})|(?P<octal>[0-7]{3})|(?P<char>.))"
)


@dataclass(frozen=True)
class ScriptSpec(OdsSpec):
    """An ODS spec drawn from a CREATE and the INSERT of the same number, which fills it by position."""

    insert_fault: str | None = None

    def accepts(self, column_type: ColumnType) -> bool:
        return True

    @property
    def load_fault(self) -> str | None:
        return self.insert_fault or super().load_fault


@dataclass(frozen=True)
class DeployedSpec(ScriptSpec):
    """An ODS table whose INSERT is run as written, once for each date of the raw table ``raw_table_no``.

    ``query`` is the INSERT without its target. It names its ``warehouse_tables`` without a database, so that it can
    be run in any environment.
    """

    query: str | None = None
    raw_table_no: int = 1
    warehouse_tables: tuple[str, ...] = ()

    @property
    def raw_table_name(self) -> str:
        return table_name(RAW_PREFIX, self.interface, self.raw_table_no)

    @property
    def load_fault(self) -> str | None:
        """Its raw table need not be declared by a script, as long as the catalog has it."""
        is_faulty = (
            self.insert_fault
            or self.fault
            or self.write_mode is None
            or (self.raw and self.raw.fault)
        )
        return super().load_fault if is_faulty else None


def _unescape(written: str) -> str:
    def character(escape: re.Match) -> str:
        if escape["char"]:
            return "\t" if escape["char"] == "t" else escape["char"]
        return chr(int(escape["hex"], 16) if escape["hex"] else int(escape["octal"], 8))

    return _ESCAPE_PATTERN.sub(character, written)


def raw_specs(corpus: Corpus) -> list[RawSpec]:
    is_quoted = clauses.has_quoted_fields("sealed")
    separator = coalesce(clauses.property_value("sealed", "separatorChar"), lit(","))
    tables = corpus.raw_creates.where(
        col("statement") != _PLACEHOLDER_RAW_CREATE
    ).select(
        "interface",
        "table_no",
        coalesce(
            when(is_quoted, separator),
            clauses.field_delimiter("sealed"),
            lit(DEFAULT_DELIMITER),
        ),
        clauses.header_lines("sealed"),
        clauses.declared_columns("sealed")["name"],
        when(
            is_quoted, coalesce(clauses.property_value("sealed", "quoteChar"), lit('"'))
        ),
        clauses.unsupported_format("sealed"),
    )
    return [
        RawSpec(
            interface,
            table_no,
            _unescape(delimiter),
            header,
            tuple(names),
            quote and _unescape(quote),
            clause,
        )
        for interface, table_no, delimiter, header, names, quote, clause in collect_metadata(
            tables, "raw tables"
        )
    ]


def _build_ods_spec(table: Row, raw: RawSpec | None) -> ScriptSpec:
    declared = table.columns or []
    items = table.items or []
    fault = None
    if table.write_mode and not table.has_source:
        fault = "its INSERT reads no table"
    elif table.write_mode and len(items) != len(declared):
        fault = f"its INSERT selects {len(items)} values for {len(declared)} columns"
    expressions = items if len(items) == len(declared) else [None] * len(declared)
    columns = tuple(
        OdsColumn(name, kind, expression=item)
        for (name, kind), item in zip(declared, expressions)
    )
    return ScriptSpec(
        table.interface,
        table.table_no,
        columns,
        raw,
        table.write_mode,
        condition=table.condition,
        source_alias=table.alias,
        storage_format=table.storage_format or "parquet",
        insert_fault=fault,
    )


def _build_deployed_spec(table: Row, raw: RawSpec | None) -> DeployedSpec:
    fault = None
    name = table_name(ODS_PREFIX, table.interface, table.table_no)
    if table.write_mode and fold_name(table.target) != fold_name(name):
        fault = f"its INSERT doesn't write to {name}"
    elif table.write_mode and "${VSNAPSHOT}" in table.query:
        fault = "its INSERT uses the snapshot label outside the PARTITION clause, before that is known"
    return DeployedSpec(
        table.interface,
        table.table_no,
        tuple(OdsColumn(*column) for column in table.columns or ()),
        raw,
        table.write_mode,
        storage_format=table.storage_format or "parquet",
        insert_fault=fault,
        query=table.query,
        raw_table_no=table.script_no or 1,
        warehouse_tables=tuple(
            sorted(set(map(fold_name, table.warehouse_tables or ())))
        ),
    )


def build_converted_corpus(scripts: DataFrame) -> Corpus:
    """Converted scripts as a corpus. The raw and ODS CREATEs with one suffix form a DDL script of that number again."""
    stem = regexp_extract(
        "file_name", f"^({RAW_CREATE_FILE}|{ODS_CREATE_FILE}|{INSERT_FILE})", 1
    )
    ending = substr("file_name", length(concat(stem, "interface")) + 1)
    number = coalesce(regexp_extract(ending, "^_([0-9]+)", 1).try_cast("int"), lit(1))
    kind = when(stem == INSERT_FILE, INSERT_SCRIPT).otherwise(DDL_SCRIPT)
    has_raw_create = bool_or(col("part.file_name").startswith(RAW_CREATE_FILE))
    stand_in = when(
        ~has_raw_create & (first("kind") == DDL_SCRIPT), _PLACEHOLDER_RAW_CREATE
    )
    paired = (
        scripts.where((stem != "") & ending.rlike(r"^(?:_[0-9]+)?\.sql\z"))
        .select(
            "interface",
            number.alias("number"),
            kind.alias("kind"),
            struct("file_name", "body").alias("part"),
        )
        .groupBy(
            "interface",
            "number",
            format_string("%010d%s", "number", "kind").alias("file_name"),
        )
        .agg(
            concat_ws("\n;", stand_in, sort_array(collect_list("part"))["body"]).alias(
                "body"
            )
        )
    )
    return Corpus(Corpus.of(paired).scripts.withColumn("script_no", col("number")))


def _pair_creates_with_inserts(
    corpus: Corpus, raw_tables: list[RawSpec], columns: Column, **insert_parts: Column
) -> Iterator[tuple[Row, RawSpec | None]]:
    """Each table number's CREATE and INSERT, and the raw table numbered like the INSERT's script."""
    fields = transform(clauses.declared_columns("sealed")["name"], ascii_lower)
    raw_fields = corpus.raw_creates.select(
        "interface", "script_no", fields.alias("fields")
    )
    inserts = corpus.inserts.join(
        raw_fields, ["interface", "script_no"], "left"
    ).select(
        "interface",
        "table_no",
        "script_no",
        clauses.write_mode("sealed").alias("write_mode"),
        *(part.alias(name) for name, part in insert_parts.items()),
    )
    stored_as = lower(clauses.storage_format("sealed")).alias("storage_format")
    tables = corpus.ods_creates.select(
        "interface", "table_no", columns.alias("columns"), stored_as
    )
    raw_by_number = {(spec.interface, spec.table_no): spec for spec in raw_tables}
    for table in collect_metadata(
        tables.join(inserts, ["interface", "table_no"], "full"), "ODS tables"
    ):
        yield table, raw_by_number.get((table.interface, table.script_no))


def ods_specs(corpus: Corpus, raw_tables: list[RawSpec]) -> list[OdsSpec]:
    """What automatic conversion makes of legacy scripts: their select lists and conditions, on one raw table each."""

    def runnable(pieces: Column) -> Column:
        return transform(
            plain_items(pieces),
            lambda one: unseal(
                coerce_text_to_double(mask_literals(one), col("fields"))
            ),
        )

    tables = _pair_creates_with_inserts(
        corpus,
        raw_tables,
        clauses.drop_period_column(clauses.declared_columns("sealed")),
        has_source=size(clauses.source_tables("sealed")) > 0,
        alias=clauses.source_alias("sealed"),
        items=runnable(clauses.column_items("sealed")),
        condition=null_if_empty(
            array_join(runnable(get_non_date_conditions("sealed")), " AND ")
        ),
    )
    return [_build_ods_spec(*table) for table in tables]


def deployed_specs(corpus: Corpus, raw_tables: list[RawSpec]) -> list[DeployedSpec]:
    """The tables of a :func:`converted_corpus`, each with its whole INSERT."""
    query = regexp_replace(
        regexp_replace("sealed", _INSERT_PREFIX_PATTERN, ""),
        _WAREHOUSE_TABLE_PATTERN,
        "$1$2",
    )
    tables = _pair_creates_with_inserts(
        corpus,
        raw_tables,
        F.filter(
            clauses.declared_columns("sealed"),
            lambda column: ascii_lower(column["name"]) != "insert_date",
        ),
        target=regexp_extract("sealed", _INSERT_PREFIX_PATTERN, 1),
        query=unseal(coerce_text_to_double(query, col("fields"))),
        warehouse_tables=regexp_extract_all("sealed", lit(_WAREHOUSE_TABLE_PATTERN), 2),
    )
    return [_build_deployed_spec(*table) for table in tables]
