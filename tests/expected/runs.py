"""Expected results for the run report jobs."""

import re
from collections import Counter
from datetime import datetime

from tests.expected.data import group_by


def deduplicate_and_sort(entries):
    unique_entries = {entry.entry_id: entry for entry in entries}.values()
    return sorted(
        unique_entries,
        key=lambda entry: (entry.logged_at or datetime.min, entry.entry_id),
    )


def _group_by_step(entries):
    return group_by(
        deduplicate_and_sort(entries),
        lambda entry: (
            entry.report_type,
            entry.interface,
            entry.operation,
            entry.exec_date,
        ),
    )


def _get_successful_row_counts(entries):
    return [
        int(entry.row_count)
        for entry in entries
        if entry.status == "OK" and re.fullmatch("[0-9]{1,15}", entry.row_count or "")
    ]


def partition_status_board(data):
    for step, entries in _group_by_step(data.run_reports).items():
        statuses = [entry.status for entry in entries]
        row_counts = [None, None, *_get_successful_row_counts(entries)]
        has_regressed = statuses[-1] == "KO" and "OK" in statuses
        yield (
            *step,
            len(entries),
            statuses.count("KO"),
            statuses[-1],
            entries[-1].run_id,
            has_regressed,
            row_counts[-1],
            row_counts[-2],
        )


def run_summary(data):
    for run_key, entries in group_by(
        deduplicate_and_sort(data.run_reports),
        lambda entry: (entry.run_id, entry.report_type),
    ).items():
        failed_entries = [entry for entry in entries if entry.status == "KO"]
        timestamps = [entry.logged_at for entry in entries if entry.logged_at] or [None]
        error_counts = Counter(
            entry.error_text for entry in failed_entries if entry.error_text is not None
        )
        most_common_error = min(
            ((-count, text) for text, count in error_counts.items()), default=(0, None)
        )[1]
        interface_counts = (
            len({entry.interface for entry in subset})
            for subset in (entries, failed_entries)
        )
        success_count = sum(entry.status == "OK" for entry in entries)
        yield *run_key, len(entries), success_count, len(
            failed_entries
        ), *interface_counts, sum(_get_successful_row_counts(entries)), timestamps[
            0
        ], timestamps[
            -1
        ], most_common_error


def failure_streaks(data):
    for step, entries in _group_by_step(
        entry
        for entry in data.run_reports
        if entry.logged_at and entry.status in ("OK", "KO")
    ).items():
        streak = []
        for entry in [*entries, None]:
            if entry and entry.status == "KO":
                streak.append(entry)
                continue
            if len(streak) > 1:
                first_failure = streak[0]
                last_failure = streak[-1]
                yield (
                    first_failure.entry_id,
                    *step,
                    len(streak),
                    first_failure.logged_at,
                    last_failure.logged_at,
                    last_failure.error_text,
                    entry and entry.logged_at,
                )
            streak = []
