"""Expected results for the spec-driven load jobs."""

import hmac
import re
from collections import Counter
from decimal import Decimal

from tests.expected.data import (
    LOAD_DATE,
    blank,
    group_by,
    get_snapshot_label,
    lower,
    real_day,
    typed,
)
from tests.expected.landing import get_exec_dates
from tests.expected.runs import deduplicate_and_sort


def _count_passing_rows(data, spec):
    return Counter(line.exec_date for line, _ in data.passing(spec))


def _build_load_report(data, select_dates, snapshot=None):
    null_details = (None, None, None)
    for interface in data.listed("run"):
        specs = [spec for spec in data.ods_specs if spec.interface == interface]
        insert_specs = [spec for spec in specs if spec.write_mode is not None]
        steps = [
            (f"CREATE ODS {spec.table_no}", "OK" if data.is_sound(spec) else "KO")
            for spec in specs
        ]
        steps = steps or [("No hay CREATE ODS para esta interface", "KO")]
        if interface in data.listed("no_copy"):
            steps, insert_specs = [*steps, ("INSERT 1", "OK")], []
        elif not insert_specs:
            steps.append(("No hay INSERT para esta interface", "KO"))
        yield from (("ODS", interface, "*", *step, *null_details) for step in steps)
        for spec in insert_specs:
            operation = f"INSERT {spec.table_no}"
            exec_dates = (
                select_dates(get_exec_dates(data.lines_of[interface], interface))
                if data.is_loadable(spec)
                else ["*"]
            )
            row_counts = (
                _count_passing_rows(data, spec) if data.is_loadable(spec) else Counter()
            )
            loaded_dates = [
                exec_date for exec_date in exec_dates if row_counts[exec_date]
            ]
            for exec_date in exec_dates:
                outcome = (
                    (
                        "OK",
                        snapshot or get_snapshot_label(exec_date, loaded_dates),
                        data.country(interface),
                        row_counts[exec_date],
                    )
                    if row_counts[exec_date]
                    else ("KO", *null_details)
                )
                yield "ODS", interface, exec_date, operation, *outcome


def load_ods_all(data):
    return _build_load_report(data, lambda exec_dates: exec_dates)


def load_ods_latest(data):
    return _build_load_report(data, lambda exec_dates: exec_dates[-1:] or ["*"])


def load_ods_since(data):
    return _build_load_report(
        data,
        lambda exec_dates: [
            exec_date for exec_date in exec_dates if exec_date >= "20220115"
        ],
    )


def load_ods_single_date(data):
    return _build_load_report(data, lambda _: ["20220110"])


def load_ods_historic_date(data):
    return _build_load_report(data, lambda _: ["20220105"], "HISTORIC")


def resume_ods_load(data):
    entries_by_step = group_by(
        data.run_reports,
        lambda entry: (
            entry.report_type,
            entry.interface,
            entry.operation,
            entry.exec_date,
        ),
    )
    for spec in data.loadable:
        if spec.interface not in data.listed("run") - data.listed("no_copy"):
            continue
        row_counts = _count_passing_rows(data, spec)
        for exec_date in get_exec_dates(data.lines_of[spec.interface], spec.interface):
            history = deduplicate_and_sort(
                entries_by_step[
                    "ODS", spec.interface, f"INSERT {spec.table_no}", exec_date
                ]
            )
            if history and history[-1].status == "OK":
                yield spec.interface, spec.table_no, exec_date, "skipped", None, None, None
            elif row_counts[exec_date]:
                yield (
                    spec.interface,
                    spec.table_no,
                    exec_date,
                    "loaded",
                    get_snapshot_label(exec_date, row_counts),
                    data.country(spec.interface),
                    row_counts[exec_date],
                )
            else:
                yield spec.interface, spec.table_no, exec_date, "empty", None, None, None


def load_ods_rows(data):
    def format_value(value):
        return (
            None
            if value is None
            else format(value, "f") if isinstance(value, Decimal) else str(value)
        )

    for spec in data.loadable:
        row_counts, columns = _count_passing_rows(data, spec), data.kept(spec)
        for line, fields in (
            data.passing(spec) if spec.interface not in data.listed("no_copy") else ()
        ):
            values = [
                format_value(
                    typed(fields[lower(column.column_name)], column.column_type)
                )
                for column in columns
            ]
            partition_values = (
                get_snapshot_label(line.exec_date, row_counts),
                line.exec_date,
                data.country(spec.interface),
            )
            yield spec.interface, spec.table_no, line.file_id, line.line_no, values, *partition_values


def protect_encrypted_columns(data):
    for spec in data.loadable:
        for line, fields in (
            data.passing(spec) if spec.interface not in data.listed("no_copy") else ()
        ):
            for column_name in (
                column.column_name for column in data.kept(spec) if column.was_encrypted
            ):
                plaintext = fields[lower(column_name)]
                token = (
                    None
                    if blank(plaintext)
                    else hmac.new(
                        b"rehearsal", plaintext.encode(), "sha256"
                    ).hexdigest()
                )
                row_key = spec.interface, spec.table_no, line.file_id, line.line_no
                yield *row_key, column_name, line.exec_date, blank(plaintext), token


def load_fixed_width_feed(data):
    exec_dates = get_exec_dates(data.landed_lines, "57010")
    for line in data.lines_of["57010"]:
        text = line.line_text
        transfer_id, account_id, payee = (
            field.strip(" ") or None for field in (text[:12], text[12:23], text[43:73])
        )
        amount = (
            Decimal(text[31:43]) / 100
            if re.fullmatch("[+-][0-9]{11}", text[31:43])
            else None
        )
        load_metadata = (
            LOAD_DATE,
            get_snapshot_label(line.exec_date, exec_dates),
            line.exec_date,
            data.country("57010"),
        )
        yield line.file_id, line.line_no, transfer_id, account_id, real_day(
            text[23:31]
        ), amount, payee, *load_metadata
