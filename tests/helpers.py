"""Test helpers for comparing results, simulating job crashes and inspecting output files."""

import csv
import io
from collections import Counter
from pathlib import Path
from unittest import mock

# Columns holding free-form text or approximate values; these are covered by dedicated tests.
NONDETERMINISTIC_COLUMNS = (
    *("error_text", "sql_text", "script_text", "files_after"),
    *("score", "expected_lines", "distinct_estimate", "p05", "p50", "p95"),
)


def bag(rows):
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_rows(result_df, expected):
    """Assert that deterministic columns match the expected rows in any order, and failed rows have an error message."""
    rows = result_df.collect()
    columns = result_df.columns
    if {"report_type", "status", "error_text"} <= set(columns):
        assert all(row.error_text for row in rows if row.status == "KO")
    actual_counts = bag(
        [
            value
            for name, value in zip(columns, row)
            if name not in NONDETERMINISTIC_COLUMNS
        ]
        for row in rows
    )
    expected_counts = bag(expected)
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )


class Stop(Exception):
    """Raised to simulate the job process being killed."""


def simulate_crash(target, name, when):
    """Return a context manager that crashes a job just ``before`` or just ``after`` it calls ``target.name``."""
    original = getattr(target, name)

    def crash(*args, **kwargs):
        if when == "after":
            original(*args, **kwargs)
        raise Stop

    return mock.patch.object(target, name, crash)


def split_quoted_fields(line, delimiter):
    """Yield the optionally double-quoted fields of a delimited line, parsing character by character."""
    start = 0
    while start <= len(line):
        end = start + 1
        while end < len(line) and (line[end] != '"' or line[end + 1 : end + 2] == '"'):
            end += 2 if line[end] == '"' else 1
        if line[start : start + 1] == line[end : end + 1] == '"' and line[
            end + 1 : end + 2
        ] in ("", delimiter):
            yield line[start + 1 : end].replace('""', '"')
            start = end + 2
        else:
            yield (field := line[start:].partition(delimiter)[0])
            start += len(field) + 1


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def write_texts(root, texts):
    for name, text in texts.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def read_data_files(uri):
    """Return the contents of each data file under a directory, keyed by relative path."""
    root = local_path(uri)
    files = (
        path
        for path in root.rglob("*")
        if path.is_file() and path.suffix != ".crc" and path.name != "_SUCCESS"
    )
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def read_report(uri):
    """Return the header and rows of a pipe-delimited report."""
    parts = [
        list(csv.reader(io.StringIO(content.decode()), delimiter="|"))
        for content in read_data_files(uri).values()
    ]
    return parts[0][0], [row for part in parts for row in part[1:]]
