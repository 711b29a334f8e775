"""Select the dates that a run processes and determine which one is labelled LATEST."""

from __future__ import annotations

from collections.abc import Collection, Set
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quayside.functions.dates import (
    DATE_KEYS,
    exec_date,
    is_on_or_after,
    is_real_date,
    is_in_dates,
)
from quayside.functions.layout import HISTORIC, LATEST
from quayside.functions.text import is_in
from quayside.operators.skew import broadcast_if_small, create_lookup_df
from quayside.workspace import collect_metadata, create_local_df


@dataclass(frozen=True)
class DateSelection:
    """The dates to process. ``mode`` is ``all``, ``latest``, or an inclusive YYYYMMDD start date.

    A ``single_date`` is selected whether or not its data has landed, unless it is before the start date.
    Only a single date can be loaded with ``snapshot`` HISTORIC.
    """

    mode: str = "latest"
    single_date: str | None = None
    snapshot: str = LATEST

    def __post_init__(self) -> None:
        if self.mode not in ("all", "latest") and not is_real_date(self.mode):
            raise ValueError(
                f"the mode must be all, latest or a real YYYYMMDD date, not {self.mode!r}"
            )
        if self.single_date is not None and not is_real_date(self.single_date):
            raise ValueError(
                f"the single date must be a real YYYYMMDD date, not {self.single_date!r}"
            )
        if self.snapshot not in (LATEST, HISTORIC):
            raise ValueError(
                f"the snapshot must be {LATEST} or {HISTORIC}, not {self.snapshot!r}"
            )
        if self.snapshot == HISTORIC and self.single_date is None:
            raise ValueError(f"only a single date can be loaded as {HISTORIC}")

    @property
    def since(self) -> str:
        """The start date, or an empty string (which sorts before every date) if there is no lower bound."""
        return "" if self.mode in ("all", "latest") else self.mode

    @property
    def named_dates(self) -> list[str]:
        """A list containing ``single_date``, or an empty list if it is unset or before the start date."""
        return (
            [self.single_date]
            if self.single_date and self.single_date >= self.since
            else []
        )

    @property
    def newest_only(self) -> bool:
        return self.mode == "latest" and self.single_date is None

    @property
    def report_scope(self) -> str:
        return "latest" if self.mode == "latest" else "all"

    def candidates(self) -> Column:
        """Return a predicate for candidate raw rows, using only the date bounds known without reading the data."""
        if self.single_date:
            return is_in_dates(self.named_dates)
        return is_on_or_after(self.since) if self.since else lit(True)

    def among(self, available_dates: Collection[str]) -> list[str]:
        """Return the dates to process, in ascending order, given a table's ``available_dates``."""
        if self.single_date:
            return self.named_dates
        eligible_dates = sorted(date for date in available_dates if date >= self.since)
        return eligible_dates[-1:] if self.newest_only else eligible_dates


def _snapshot_label(latest_date: Column) -> Column:
    return (
        when(col("exec_date") == latest_date, LATEST)
        .otherwise(HISTORIC)
        .alias("snapshot")
    )


def is_latest_date(*keys: str) -> Column:
    """Check whether ``exec_date`` is the latest for ``keys``.

    This uses a window function, so apply it to one row per date rather than to the full dataset.
    """
    return col("exec_date") == F.max("exec_date").over(Window.partitionBy(*keys))


def known_dates(raw_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``interface`` and ``exec_date`` in the raw data."""
    return raw_df.select("interface", exec_date()).distinct()


def get_latest_dates(df: DataFrame) -> DataFrame:
    """Return the ``newest_date`` per ``interface``. Avoids a string ``max`` aggregate, which would sort all rows."""
    dates_df = (
        df.select("interface", "exec_date")
        .distinct()
        .withColumn("is_newest", is_latest_date("interface"))
    )
    return dates_df.where("is_newest").selectExpr(
        "interface", "exec_date AS newest_date"
    )


def select_dates(
    dates_df: DataFrame, interfaces: Set[str], selection: DateSelection
) -> DataFrame:
    """Return the ``interface``, ``exec_date`` and planned ``snapshot`` of each selected date.

    ``dates_df`` has one row per interface and date; its other columns are preserved. It isn't read for a single date.
    """
    if selection.single_date:
        rows = [
            (interface, date, selection.snapshot)
            for interface in interfaces
            for date in selection.named_dates
        ]
        return create_local_df(
            dates_df.sparkSession,
            rows,
            "interface string, exec_date string, snapshot string",
        )
    eligible_df = dates_df.where(
        is_in(interfaces) & (col("exec_date") >= selection.since)
    )
    latest_date = F.max("exec_date").over(Window.partitionBy("interface"))
    labelled_df = eligible_df.select("*", _snapshot_label(latest_date))
    return (
        labelled_df.where(col("snapshot") == LATEST)
        if selection.newest_only
        else labelled_df
    )


def filter_by_dates(raw_df: DataFrame, dates: Set[tuple[str, str]]) -> DataFrame:
    """Filter raw rows to the given (interface, date) pairs and add ``exec_date``. Other date partitions are pruned."""
    lookup_df = create_lookup_df(
        raw_df.sparkSession, dates, "interface string, exec_date string"
    )
    pruned_df = raw_df.where(is_in_dates({date for _, date in dates})).withColumn(
        "exec_date", exec_date()
    )
    return pruned_df.join(lookup_df, ["interface", "exec_date"], "left_semi")


def filter_by_selection(raw_df: DataFrame, selection: DateSelection) -> DataFrame:
    """Filter raw rows to the selected dates, replacing the three date keys with ``exec_date``."""
    if not selection.newest_only:
        return (
            raw_df.where(selection.candidates())
            .withColumn("exec_date", exec_date())
            .drop(*DATE_KEYS)
        )
    latest_dates = collect_metadata(get_latest_dates(known_dates(raw_df)), "interfaces")
    return filter_by_dates(raw_df, set(map(tuple, latest_dates))).drop(*DATE_KEYS)


def with_snapshot(df: DataFrame, selection: DateSelection) -> DataFrame:
    """Add ``snapshot`` to the rows being loaded. If the latest date has no rows, an earlier one is labelled LATEST."""
    if selection.single_date or selection.newest_only:
        return df.withColumn("snapshot", lit(selection.snapshot))
    return label_snapshots(df, get_latest_dates(df))


def label_snapshots(df: DataFrame, latest_dates_df: DataFrame) -> DataFrame:
    """Label rows LATEST or HISTORIC based on their interface's ``newest_date``.

    Uses a join because a window would shuffle all of an interface's rows to a single task.
    """
    joined_df = df.join(broadcast_if_small(latest_dates_df), "interface")
    return joined_df.select(*df.columns, _snapshot_label(col("newest_date")))
