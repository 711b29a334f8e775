"""In-memory input tables and helpers shared by the reference implementations."""

import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

LOAD_DATE = "2022-02-01"
PARTITION_PATH_PATTERN = re.compile(
    r"DM/([^/]+)/dat_exec_year=([0-9]{4})/dat_exec_month=([0-9]{2})/dat_exec_day=([0-9]{2})/"
)


def lower(text):
    return "".join(char.lower() if char.isascii() else char for char in text)


def blank(text):
    return text is None or not text.strip(" ")


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_interface_date(rows):
    return group_by(rows, lambda row: (row.interface, row.exec_date))


def total(values):
    values = [value for value in values if value is not None]
    return sum(values) if values else None


def real_day(text):
    try:
        return (
            date(int(text[:4]), int(text[4:6]), int(text[6:]))
            if re.fullmatch("[0-9]{8}", text)
            else None
        )
    except ValueError:
        return None


def format_date(day):
    return f"{day.year:04}{day.month:02}{day.day:02}"


def suffix(table_no):
    return "" if table_no == 1 else f"_{table_no}"


def folder(interface, year, month, day):
    return f"DM/{interface}/dat_exec_year={year}/dat_exec_month={month}/dat_exec_day={day}/"


def get_snapshot_label(exec_date, dates):
    return "LATEST" if exec_date == max(dates) else "HISTORIC"


def typed(text, data_type):
    data_type = lower(data_type)
    type_args = [int(number) for number in re.findall("[0-9]+", data_type)]
    if text is None or data_type == "string":
        return text
    if data_type.startswith("varchar"):
        return text[: type_args[0]]
    text = text.strip(" ")
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
            else None
        )
    if data_type.startswith("decimal"):
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
            return None
        value = Decimal(text).quantize(
            Decimal(1).scaleb(-type_args[1]), ROUND_HALF_UP, Context(prec=20_000)
        )
        return (
            (value if value else value.copy_abs())
            if value.copy_abs() < 10 ** (type_args[0] - type_args[1])
            else None
        )
    pattern = r"(\d{4})-(\d\d)-(\d\d)" + (
        "" if data_type == "date" else r" (\d\d):(\d\d):(\d\d)"
    )
    match = re.fullmatch(pattern, text, re.ASCII)
    try:
        return match and (date if data_type == "date" else datetime)(
            *map(int, match.groups())
        )
    except ValueError:
        return None


def _are_valid_column_names(names):
    return (
        bool(names)
        and None not in names
        and len({lower(name) for name in names}) == len(names)
    )


def _is_supported_type(data_type):
    data_type = lower(data_type or "")
    if match := re.fullmatch(r"varchar\(([0-9]+)\)", data_type):
        return int(match[1]) >= 1
    if match := re.fullmatch(r"decimal\(([0-9]+),([0-9]+)\)", data_type):
        return 1 <= int(match[1]) <= 38 and int(match[2]) <= int(match[1])
    return data_type in ("string", "int", "bigint", "date", "timestamp")


class Data:
    """Expose each input table as a lazily loaded list of rows. Raw rows also get a derived ``exec_date``."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def __getattr__(self, name):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]
        for row in rows:
            if hasattr(row, "dat_exec_year"):
                row.keys = (row.dat_exec_year, row.dat_exec_month, row.dat_exec_day)
                row.exec_date = "".join(row.keys)
        setattr(self, name, rows)
        return rows

    @cache
    def listed(self, name):
        return {
            row.interface
            for row in self.interface_lists
            if row.list_name == name and row.interface
        }

    def country(self, interface):
        return (
            "PT"
            if interface in self.listed("pt")
            else "ES" if interface in self.listed("es") else "XX"
        )

    @cached_property
    def dated_files(self):
        matches = (
            (file, PARTITION_PATH_PATTERN.match(file.object_key))
            for file in self.landed_files
        )
        return [
            SimpleNamespace(
                **vars(file),
                interface=match[1],
                keys=match.groups()[1:],
                exec_date="".join(match.groups()[1:]),
            )
            for file, match in matches
            if match
        ]

    @cached_property
    def lines_of(self):
        return group_by(self.landed_lines, lambda line: line.interface)

    @cached_property
    def sound_raw(self):
        valid_specs = [
            spec
            for spec in self.raw_specs
            if len(spec.field_delimiter) == 1
            and _are_valid_column_names(spec.field_names)
        ]
        return {(spec.interface, spec.table_no): spec for spec in valid_specs}

    @cached_property
    def headers(self):
        return {
            spec.interface: spec.header_lines
            for spec in self.raw_specs
            if spec.table_no == 1
        }

    def data_lines(self, raw_spec):
        """Return a ``(line, fields)`` pair for each data line of a raw spec."""
        field_count = len(raw_spec.field_names)
        lines = (
            line
            for line in self.lines_of[raw_spec.interface]
            if line.line_no > raw_spec.header_lines
        )
        return [
            (
                line,
                (line.line_text.split(raw_spec.field_delimiter) + [None] * field_count)[
                    :field_count
                ],
            )
            for line in lines
        ]

    @staticmethod
    def is_sound(ods_spec):
        columns = [column or {} for column in ods_spec.ods_columns]
        names = [column.get("column_name") for column in columns]
        return _are_valid_column_names(names) and all(
            _is_supported_type(column["column_type"]) for column in columns
        )

    @staticmethod
    def kept(ods_spec):
        columns = (SimpleNamespace(**column) for column in ods_spec.ods_columns)
        return [
            column
            for column in columns
            if lower(column.column_name) not in ("periodid", "date")
        ]

    def is_loadable(self, ods_spec):
        raw_spec = self.sound_raw.get((ods_spec.interface, ods_spec.raw_table_no))
        if (
            not self.is_sound(ods_spec)
            or ods_spec.write_mode is None
            or raw_spec is None
        ):
            return False
        required_fields = [column.column_name for column in self.kept(ods_spec)] + [
            ods_spec.filter_field
        ] * (ods_spec.filter_field is not None)
        return {lower(name) for name in required_fields} <= {
            lower(name) for name in raw_spec.field_names
        }

    @cached_property
    def loadable(self):
        return [spec for spec in self.ods_specs if self.is_loadable(spec)]

    def passing(self, ods_spec):
        """Return the lines that match an ODS spec's filter, each with its fields keyed by lowercase name."""
        raw_spec = self.sound_raw[ods_spec.interface, ods_spec.raw_table_no]
        names = [lower(name) for name in raw_spec.field_names]
        rows = [
            (line, dict(zip(names, values)))
            for line, values in self.data_lines(raw_spec)
        ]
        if ods_spec.filter_field is None:
            return rows
        filter_value = ods_spec.filter_value
        return [
            (line, fields)
            for line, fields in rows
            if filter_value is not None
            and fields[lower(ods_spec.filter_field)] == filter_value
        ]

    @cached_property
    def wanted(self):
        included_rows = (
            row
            for row in self.et_movements
            if row.interface not in self.listed("no_copy")
        )
        return [row for row in included_rows if row.movement_type not in (None, "TEST")]


load = cache(Data)
