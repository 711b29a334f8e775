"""Daily volume metrics, anomaly detection and forecasting for each interface."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    isnull,
    least,
    posexplode,
    size,
    sort_array,
    unix_date,
    when,
)

from quayside.functions.dates import exec_date, filter_valid_dates

HISTORY_WEEKS = 4

# A volume is anomalous if it is above or below the baseline by more than this factor.
ANOMALY_FACTOR = 2


def daily_volumes(lines: DataFrame) -> DataFrame:
    """Return the ``line_count`` per ``interface`` and valid ``exec_date``, with the parsed date as ``day``."""
    return filter_valid_dates(
        lines.groupBy("interface", exec_date()).agg(count("*").alias("line_count"))
    )


def volume_anomalies(volumes_df: DataFrame) -> DataFrame:
    """Classify each volume against the median for the same weekday in the preceding weeks."""
    weekday_window = Window.partitionBy("interface", F.weekday("day")).orderBy(
        unix_date("day")
    )
    history_window = weekday_window.rangeBetween(-7 * HISTORY_WEEKS, -7)
    history_days = size("history")
    middle_pair_sum = get("history", ((history_days - 1) / 2).cast("int")) + get(
        "history", (history_days / 2).cast("int")
    )
    line_count = col("line_count")
    baseline = col("baseline")
    verdict = (
        when(isnull(baseline), "unknown")
        .when(line_count < baseline / ANOMALY_FACTOR, "low")
        .when(line_count > baseline * ANOMALY_FACTOR, "high")
        .otherwise("normal")
    )
    return (
        volumes_df.withColumn(
            "history", sort_array(collect_list(line_count).over(history_window))
        )
        .select(
            "interface",
            "exec_date",
            line_count,
            history_days.alias("history_days"),
            when(history_days >= 2, middle_pair_sum / 2).alias("baseline"),
        )
        .withColumn("verdict", verdict)
    )


def train_volume_model(volumes_df: DataFrame) -> DataFrame:
    """Compute ``expected_lines`` per ``interface`` and ``weekday``.

    The estimate is the mean of that weekday's volumes, after clipping outliers to the normal range.
    A weekday without history falls back to the mean over all days.
    """
    median = F.median("line_count").over(
        Window.partitionBy("interface", F.weekday("day"))
    )
    clipped_count = least(
        greatest("line_count", median / ANOMALY_FACTOR), median * ANOMALY_FACTOR
    )
    weekday_means = (
        coalesce(
            avg(when(F.weekday("day") == weekday, col("tempered"))), avg("tempered")
        )
        for weekday in range(7)
    )
    means_df = (
        volumes_df.withColumn("tempered", clipped_count)
        .groupBy("interface")
        .agg(array(*weekday_means).alias("week"))
    )
    return means_df.select(
        "interface", posexplode("week").alias("weekday", "expected_lines")
    )


def forecast_volumes(volumes_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return actual and expected line counts for the interfaces in the model."""
    scored_df = volumes_df.withColumn("weekday", F.weekday("day")).join(
        model_df, ["interface", "weekday"]
    )
    return scored_df.select(
        "interface",
        "exec_date",
        col("line_count").alias("actual_lines"),
        "expected_lines",
    )
