"""Expected results for the landing zone jobs."""

import re
from datetime import timedelta

from tests.expected.data import (
    PARTITION_PATH_PATTERN,
    blank,
    group_by_interface_date,
    format_date,
    folder,
    group_by,
    get_snapshot_label,
    lower,
    real_day,
    suffix,
)


def get_exec_dates(rows, interface):
    return sorted({row.exec_date for row in rows if row.interface == interface})


def partitions_from_paths(data):
    partitions = group_by_interface_date(data.dated_files)
    for (interface, exec_date), files in partitions.items():
        recency_rank = sum(
            other_interface == interface and other_date >= exec_date
            for other_interface, other_date in partitions
        )
        yield (
            interface,
            exec_date,
            len(files),
            sum(file.size_bytes for file in files),
            max(file.modified_at for file in files),
            recency_rank,
        )


def route_files_by_name(data):
    for file in data.landed_files:
        file_name = file.object_key.rpartition("/")[2]
        match = re.match("F([0-9]+)_([A-Z][A-Z])_([0-9]{8})_", file_name)
        if not match or not real_day(match[3]):
            yield file.file_id, None, None, None, None, None, "unreadable"
            continue
        interface, country, exec_date = match.groups()
        target_key = (
            folder(interface, exec_date[:4], exec_date[4:6], exec_date[6:]) + file_name
        )
        status = (
            "in_place"
            if target_key == file.object_key
            else (
                "misfiled" if PARTITION_PATH_PATTERN.match(file.object_key) else "stray"
            )
        )
        yield file.file_id, interface, country, exec_date, target_key, country != data.country(
            interface
        ), status


def missing_deliveries(data):
    deliveries = {
        (interface, real_day(day))
        for interface, day in group_by_interface_date(data.dated_files)
        if real_day(day)
    }
    for interface, interface_deliveries in group_by(
        deliveries, lambda delivery: delivery[0]
    ).items():
        delivery_dates = {day for _, day in interface_deliveries}
        num_days = (max(day for _, day in deliveries) - min(delivery_dates)).days + 1
        for weekday_dates in group_by(
            (min(delivery_dates) + timedelta(offset) for offset in range(num_days)),
            lambda day: day.weekday(),
        ).values():
            delivered_count = len(delivery_dates.intersection(weekday_dates))
            for missing_date in (
                set(weekday_dates) - delivery_dates
                if delivered_count > len(weekday_dates) / 2
                else ()
            ):
                yield (
                    interface,
                    format_date(missing_date),
                    format_date(
                        max(day for day in delivery_dates if day < missing_date)
                    ),
                    len(weekday_dates),
                    delivered_count,
                )


def partitions_to_reload(data):
    successful_loads = group_by_interface_date(
        entry
        for entry in data.run_reports
        if (entry.report_type, entry.operation, entry.status)
        == ("ODS", "INSERT 1", "OK")
    )
    for key, files in group_by_interface_date(data.dated_files).items():
        last_loaded_at = max(
            (entry.logged_at for entry in successful_loads[key] if entry.logged_at),
            default=None,
        )
        new_files = [
            file
            for file in files
            if last_loaded_at is None or file.modified_at > last_loaded_at
        ]
        if new_files and key[0] in data.listed("run") - data.listed("no_copy"):
            metrics = (
                len(new_files),
                sum(file.size_bytes for file in new_files),
                max(file.modified_at for file in new_files),
            )
            yield *key, last_loaded_at, *metrics, (
                "late_files" if last_loaded_at else "never_loaded"
            )


def interface_readiness(data):
    for interface in data.listed("run"):
        ods_specs = [spec for spec in data.ods_specs if spec.interface == interface]
        counts = {
            "no_files": len(get_exec_dates(data.dated_files, interface)),
            "no_raw_create": sum(
                spec.interface == interface for spec in data.raw_specs
            ),
            "no_ods_create": len(ods_specs),
            "no_insert": sum(spec.write_mode is not None for spec in ods_specs),
        }
        loadable_count = sum(map(data.is_loadable, ods_specs))
        statuses = ["no_copy"] * (interface in data.listed("no_copy")) + [
            name for name, count in counts.items() if not count
        ]
        statuses += ["faulty_spec" if loadable_count < counts["no_insert"] else "ready"]
        yield interface, data.country(
            interface
        ), *counts.values(), loadable_count, statuses[0]


def select_partitions(data):
    for interface in data.listed("run"):
        available_dates = get_exec_dates(data.lines_of[interface], interface)
        requests = {
            "all": available_dates,
            "latest": available_dates[-1:],
            "since": [day for day in available_dates if day >= "20220115"],
            "single": ["20220301"],
        }
        yield from (
            (request, interface, day, get_snapshot_label(day, days))
            for request, days in requests.items()
            for day in days
        )
        yield "single_historic", interface, "20220105", "HISTORIC"


def raw_partition_counts(data):
    for table in ("et_movements", "et_accounts"):
        for interface, rows in group_by(
            getattr(data, table), lambda row: row.interface
        ).items():
            latest_date = max(row.exec_date for row in rows)
            for partition_values, partition_rows in group_by(
                rows, lambda row: row.keys
            ).items():
                yield table, interface, *partition_values, "".join(
                    partition_values
                ), len(partition_rows), "".join(partition_values) == latest_date


def ensure_tables(data):
    def describe_table(spec, prefix, columns, partition_columns):
        schema = [(lower(name), data_type, False) for name, data_type in columns] + [
            (name, "string", True) for name in partition_columns
        ]
        for position, column in enumerate(schema, 1):
            yield spec.interface, spec.table_no, prefix + spec.interface + suffix(
                spec.table_no
            ), position, *column

    for spec in data.sound_raw.values():
        columns = [(name, "string") for name in spec.field_names]
        yield from describe_table(
            spec, "et_", columns, ["dat_exec_year", "dat_exec_month", "dat_exec_day"]
        )
    for spec in filter(data.is_sound, data.ods_specs):
        columns = [
            (
                column.column_name,
                re.sub("varchar.*", "string", lower(column.column_type)),
            )
            for column in data.kept(spec)
        ]
        yield from describe_table(
            spec,
            "ods_",
            [*columns, ("insert_date", "string")],
            ["snapshot", "exec_date", "country"],
        )


def repair_partitions(data):
    for table_key in data.sound_raw:
        files_by_partition = group_by(
            (file for file in data.dated_files if file.interface == table_key[0]),
            lambda file: file.keys,
        )
        registered_locations = {
            row.keys: row.folder
            for row in data.catalog_partitions
            if (row.interface, row.table_no) == table_key
        }
        for partition_values in files_by_partition.keys() | registered_locations.keys():
            expected_location = folder(table_key[0], *partition_values)
            file_count = len(files_by_partition[partition_values])
            if partition_values not in registered_locations:
                yield *table_key, *partition_values, "added", expected_location, file_count
            else:
                status = (
                    "stale"
                    if not file_count
                    else (
                        "kept"
                        if registered_locations[partition_values] == expected_location
                        else "misplaced"
                    )
                )
                yield *table_key, *partition_values, status, registered_locations[
                    partition_values
                ], file_count


def read_raw_tables(data):
    for table_key, spec in data.sound_raw.items():
        yield from (
            (*table_key, line.file_id, line.line_no, line.exec_date, values)
            for line, values in data.data_lines(spec)
        )


def empty_partitions(data):
    lines_by_partition = group_by_interface_date(data.landed_lines)
    for interface, exec_date, file_count, _, _, recency_rank in partitions_from_paths(
        data
    ):
        lines = lines_by_partition[interface, exec_date]
        if interface in data.headers and all(
            line.line_no <= data.headers[interface] for line in lines
        ):
            yield interface, exec_date, file_count, len(lines), (
                "header_only" if lines else "no_lines"
            ), recency_rank == 1


def malformed_lines(data):
    for table_key, spec in data.sound_raw.items():
        for line, values in data.data_lines(spec):
            field_count = line.line_text.count(spec.field_delimiter) + 1
            error_type = (
                "blank"
                if blank(line.line_text)
                else "too_few" if field_count < len(values) else "too_many"
            )
            if field_count != len(values):
                yield *table_key, line.file_id, line.line_no, line.exec_date, len(
                    values
                ), field_count, error_type, line.line_text


def header_drift(data):
    for line in data.landed_lines:
        spec = data.sound_raw.get((line.interface, 1))
        if spec and line.line_no == spec.header_lines >= 1:
            header_fields = [
                lower(field) for field in line.line_text.split(spec.field_delimiter)
            ]
            declared_fields = list(map(lower, spec.field_names))
            missing = sorted(set(declared_fields) - set(header_fields))
            extra = sorted(set(header_fields) - set(declared_fields))
            drift_type = (
                "reordered"
                if not missing + extra
                else "no_header" if len(missing) == len(declared_fields) else "changed"
            )
            if header_fields != declared_fields:
                yield line.file_id, line.interface, line.exec_date, missing, extra, drift_type


def resent_files(data):
    originals_by_content = {}
    for (interface, file_id), lines in sorted(
        group_by(data.landed_lines, lambda line: (line.interface, line.file_id)).items()
    ):
        if any(line.line_no > data.headers.get(interface, 0) for line in lines):
            exec_date = min(line.exec_date for line in lines)
            content = frozenset((line.line_no, line.line_text) for line in lines)
            original_id, original_date = originals_by_content.setdefault(
                (interface, content), (file_id, exec_date)
            )
            if original_id != file_id:
                yield interface, file_id, original_id, exec_date, original_date, len(
                    lines
                )


def incomplete_files(data):
    lines_by_file = group_by(data.landed_lines, lambda line: line.file_id)
    for file in data.dated_files:
        lines = lines_by_file[file.file_id]
        bytes_read = sum(len(line.line_text.encode()) + 1 for line in lines)
        has_gaps = sorted(line.line_no for line in lines) != list(
            range(1, len(lines) + 1)
        )
        if has_gaps or bytes_read != file.size_bytes:
            yield file.file_id, file.interface, file.exec_date, file.size_bytes, bytes_read, len(
                lines
            ), has_gaps


def compact_raw_partitions(data):
    for (interface, exec_date), lines in group_by_interface_date(
        data.landed_lines
    ).items():
        data_lines = [
            line.line_text
            for line in lines
            if interface in data.headers and line.line_no > data.headers[interface]
        ]
        if data_lines:
            yield (
                interface,
                exec_date,
                len({line.file_id for line in lines}),
                len(data_lines),
                len("".join(data_lines).encode()),
                len(set(data_lines)),
            )


def validate_raw(data, select_dates):
    """Yield the raw validation report. ``select_dates`` picks from an interface's landed dates, or returns None if it has none."""
    registered_partitions = {
        (row.interface, row.table_no, *row.keys) for row in data.catalog_partitions
    }
    lines_by_partition = group_by_interface_date(data.landed_lines)
    for interface in data.listed("run"):
        exec_dates = select_dates(get_exec_dates(data.dated_files, interface))
        specs = sorted(
            (spec for spec in data.raw_specs if spec.interface == interface),
            key=lambda spec: spec.table_no,
        )
        if exec_dates is None:
            yield "ET", interface, 0, "*", "No hay ficheros de datos en origen para esta interface", "KO", None
            continue
        if not specs:
            yield "ET", interface, 0, "*", "No hay CREATE EXTERNAL para esta interface", "KO", None
        for spec in specs:
            table_key = (interface, spec.table_no)
            yield "ET", *table_key, "*", f"CREATE EXTERNAL {spec.table_no}", (
                "OK" if table_key in data.sound_raw else "KO"
            ), None
            if table_key not in data.sound_raw:
                break
            for exec_date in exec_dates:
                row_count = sum(
                    line.line_no > spec.header_lines
                    for line in lines_by_partition[interface, exec_date]
                )
                outcome = (
                    ("KO", None)
                    if (*table_key, exec_date[:4], exec_date[4:6], exec_date[6:])
                    in registered_partitions
                    else ("OK", row_count)
                )
                yield "ET", *table_key, exec_date, "ALTER TABLE", *outcome
