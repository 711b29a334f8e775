"""Reconciliation check that jobs use to verify their output."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MAX_EXAMPLES = 5


class ReconciliationError(RuntimeError):
    """Raised when the data read back differs from the expected output."""


def assert_no_mismatches(mismatches_df: DataFrame, message: str) -> None:
    if examples := mismatches_df.take(_MAX_EXAMPLES):
        raise ReconciliationError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )
