"""Expected contents of the streaming sink tables after all input has been processed."""

from datetime import timedelta

from tests.expected.data import (
    LOAD_DATE,
    group_by_interface_date,
    format_date,
    group_by,
    typed,
)
from tests.expected.feeds import (
    AMOUNT_TYPE,
    with_partition_values,
    get_movement_values,
    get_latest_dates,
    get_latest_row,
)


def stream_partition_arrivals(data):
    latest_dates = get_latest_dates(data.dated_files)
    for (interface, exec_date), files in group_by_interface_date(
        data.dated_files
    ).items():
        arrival_times = [file.modified_at for file in files]
        late_file_count = sum(
            format_date(arrival_time) > exec_date for arrival_time in arrival_times
        )
        yield (
            interface,
            exec_date,
            len(files),
            sum(file.size_bytes for file in files),
            min(arrival_times),
            max(arrival_times),
            late_file_count,
            exec_date == latest_dates[interface],
        )


def stream_delivery_sessions(data):
    for interface, files in group_by(
        data.dated_files, lambda file: file.interface
    ).items():
        sessions = []
        for file in sorted(files, key=lambda file: file.modified_at):
            if not sessions or file.modified_at - sessions[-1][
                -1
            ].modified_at > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(file)
        for session_files in sessions:
            exec_dates = [file.exec_date for file in session_files]
            yield (
                interface,
                session_files[0].modified_at,
                session_files[-1].modified_at,
                len(session_files),
                sum(file.size_bytes for file in session_files),
                min(exec_dates),
                max(exec_dates),
            )


def stream_validate_lines(data):
    for table_key, spec in data.sound_raw.items():
        for (_, exec_date), lines in group_by_interface_date(
            data.lines_of[spec.interface]
        ).items():
            data_lines = [
                line.line_text for line in lines if line.line_no > spec.header_lines
            ]
            malformed_count = sum(
                text.count(spec.field_delimiter) != len(spec.field_names) - 1
                for text in data_lines
            )
            yield *table_key, exec_date, len(lines) - len(data_lines), len(
                data_lines
            ), malformed_count, not data_lines


def stream_load_movements(data):
    deduplicated_rows = {
        tuple(value for name, value in vars(row).items() if name != "row_id"): row
        for row in data.wanted
    }
    return [
        (*get_movement_values(row), LOAD_DATE, *partition_values)
        for row, partition_values in with_partition_values(
            data, list(deduplicated_rows.values())
        )
    ]


def stream_upsert_accounts(data):
    for key, rows in group_by(
        (row for row in data.et_accounts if row.account_id),
        lambda row: (row.interface, row.account_id),
    ).items():
        latest_row = get_latest_row(rows)
        attributes = (
            typed(latest_row.holder_name, "varchar(18)"),
            latest_row.account_status,
            typed(latest_row.credit_limit, AMOUNT_TYPE),
            typed(latest_row.opened_on, "date"),
        )
        yield *key, *attributes, min(
            row.exec_date for row in rows
        ), latest_row.exec_date, data.country(latest_row.interface)
