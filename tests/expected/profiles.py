"""Expected results for the profiling jobs. For jobs that produce estimates, only the exact columns are included."""

from collections import Counter
from datetime import timedelta
from statistics import median

from tests.expected.data import (
    blank,
    group_by_interface_date,
    group_by,
    lower,
    real_day,
    typed,
)
from tests.expected.feeds import amount


def fields(data):
    """Yield each raw field's table key, position and name, along with its (line, value) pairs."""
    for table_key, spec in data.sound_raw.items():
        rows = data.data_lines(spec)
        for index, name in enumerate(spec.field_names):
            yield (*table_key, index + 1, name), [
                (line, values[index]) for line, values in rows
            ]


def _iter_column_values(data):
    for spec in data.loadable:
        rows = data.passing(spec)
        for column in data.kept(spec):
            yield spec, column, [
                (line, values[lower(column.column_name)]) for line, values in rows
            ]


def raw_field_profile(data):
    for field_key, rows in fields(data):
        value_counts = Counter(value for _, value in rows if not blank(value))
        null_count = sum(value is None for _, value in rows)
        most_common = min(
            value_counts.items(),
            key=lambda item: (-item[1], item[0]),
            default=(None, None),
        )
        length_range = min(map(len, value_counts), default=None), max(
            map(len, value_counts), default=None
        )
        yield *field_key, len(rows), null_count, len(
            rows
        ) - null_count - value_counts.total(), len(
            value_counts
        ), *length_range, *most_common


def suggest_column_types(data):
    for field_key, rows in fields(data):
        values = [value for _, value in rows if not blank(value)]
        suggestion = (
            (f"varchar({max(map(len, values))})", 0) if values else ("string", 0)
        )
        for data_type in (
            ("int", "bigint", "decimal(18,2)", "date", "timestamp") if values else ()
        ):
            cast_failures = sum(typed(value, data_type) is None for value in values)
            if cast_failures * 20 <= len(values):
                suggestion = data_type, cast_failures
                break
        yield *field_key, len(values), *suggestion


def cast_loss_report(data):
    for spec, column, rows in _iter_column_values(data):
        values, data_type = [value for _, value in rows], column.column_type
        invalid_values = [
            value
            for value in values
            if not blank(value) and typed(value, data_type) is None
        ]
        truncated_count = (
            sum(typed(value, data_type) != value for value in values)
            if lower(data_type).startswith("varchar")
            else 0
        )
        counts = (
            len(values),
            sum(map(blank, values)),
            len(invalid_values),
            truncated_count,
        )
        yield spec.interface, spec.table_no, column.column_name, data_type, *counts, min(
            invalid_values, default=None
        )


def plaintext_exposure(data):
    for spec, column, rows in _iter_column_values(data):
        if column.was_encrypted and spec.interface not in data.listed("no_copy"):
            exec_dates = [line.exec_date for line, value in rows if not blank(value)]
            metrics = (
                len(exec_dates),
                len({value for _, value in rows if not blank(value)}),
                min(exec_dates, default=None),
                max(exec_dates, default=None),
            )
            yield spec.interface, spec.table_no, column.column_name, data.country(
                spec.interface
            ), *metrics


def period_values(data):
    for (*field_key, name), rows in fields(data):
        non_blank_rows = [(line, value) for line, value in rows if not blank(value)]
        rows_by_period = group_by(
            non_blank_rows, lambda row: "".join(row[0].keys[:2])
        ) | group_by(non_blank_rows, lambda _: "all")
        yield from (
            ((*field_key, period, name), [value for _, value in period_rows])
            for period, period_rows in rows_by_period.items()
        )


def approx_field_cardinality(data):
    return [(*key, len(values)) for key, values in period_values(data)]


def sorted_amounts(data):
    amounts = {
        key: [value for value in map(amount, rows) if value is not None]
        for key, rows in group_by_interface_date(data.et_movements).items()
    }
    return {key: sorted(values) for key, values in amounts.items() if values}


def approx_amount_quantiles(data):
    return [
        (*key, len(values), values[0], values[-1])
        for key, values in sorted_amounts(data).items()
    ]


def volumes(data):
    return {
        key: len(lines)
        for key, lines in group_by_interface_date(data.landed_lines).items()
        if real_day(key[1])
    }


def volume_anomalies(data):
    line_counts = {
        (interface, real_day(exec_date)): count
        for (interface, exec_date), count in volumes(data).items()
    }
    for (interface, exec_date), count in volumes(data).items():
        lookback_keys = (
            (interface, real_day(exec_date) - timedelta(lag_days))
            for lag_days in (7, 14, 21, 28)
        )
        history = [line_counts[key] for key in lookback_keys if key in line_counts]
        baseline = median(history) if len(history) > 1 else None
        status = (
            "unknown"
            if baseline is None
            else (
                "low"
                if count < baseline / 2
                else "high" if count > baseline * 2 else "normal"
            )
        )
        yield interface, exec_date, count, len(history), baseline, status


def forecast_daily_volumes(data):
    training_interfaces = {
        interface for interface, exec_date in volumes(data) if exec_date < "20220124"
    }
    return [
        (*key, count)
        for key, count in volumes(data).items()
        if key[0] in training_interfaces and key[1] >= "20220124"
    ]
