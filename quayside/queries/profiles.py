"""Jobs that profile the values, types and volumes of the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.dates import DATE_KEYS
from quayside.operators import profiling, volumes
from quayside.operators.skew import spread
from quayside.sources.environment import Environment
from quayside.sources.folders import replace_partitions
from quayside.sources.lists import read_run_lists
from quayside.sources.specs import read_ods_specs, read_raw_specs
from quayside.sources.tables import read_table
from quayside.workspace import materialize, store


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "landed_lines"), "interface", *DATE_KEYS)


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field's missing values, distinct values, lengths and most frequent value."""
    return profiling.profile_raw_fields(
        _read_lines(spark, data_dir), read_raw_specs(spark, data_dir)
    )


def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer an ODS type for each raw field from its landed values."""
    return profiling.suggest_column_types(
        _read_lines(spark, data_dir), read_raw_specs(spark, data_dir)
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each ODS column that the load silently nulls or truncates."""
    return profiling.cast_loss_report(
        _read_lines(spark, data_dir), read_ods_specs(spark, data_dir)
    )


def plaintext_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the formerly encrypted values that are loaded into the ODS as plaintext."""
    run_lists = read_run_lists(spark, data_dir)
    return profiling.plaintext_exposure(
        _read_lines(spark, data_dir), read_ods_specs(spark, data_dir), run_lists
    )


def approx_field_cardinality(
    spark: SparkSession, data_dir: str, sketch_folder: str | None = None
) -> DataFrame:
    """Estimate the distinct count of each raw field, per month and overall.

    Sketches are partitioned by date. When reusing an earlier ``sketch_folder``, ``data_dir`` only needs the new dates.
    """
    sketches_df = profiling.build_cardinality_sketches(
        _read_lines(spark, data_dir), read_raw_specs(spark, data_dir)
    )
    folder = sketch_folder or Environment.trial(spark).path("field_sketches")
    return profiling.estimate_cardinality(
        replace_partitions(materialize(sketches_df, "sketches"), folder, DATE_KEYS)
    )


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in each raw field, such as placeholders, defaults and hot keys."""
    return profiling.find_frequent_values(
        _read_lines(spark, data_dir), read_raw_specs(spark, data_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of movement amounts per feed and date."""
    return profiling.amount_quantiles(read_table(spark, data_dir, "et_movements"))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies by comparing each delivery's line count with the same weekday in recent weeks."""
    return volumes.volume_anomalies(
        volumes.daily_volumes(read_table(spark, data_dir, "landed_lines"))
    )


def forecast_daily_volumes(
    spark: SparkSession,
    data_dir: str,
    forecast_start: str = "20220124",
    model_folder: str | None = None,
) -> DataFrame:
    """Train on volumes before ``forecast_start`` and return forecast and actual volumes from that date on.

    The model is saved to ``model_folder`` so that ``volumes.forecast_volumes`` can score additional dates.
    """
    volumes_df = materialize(
        volumes.daily_volumes(read_table(spark, data_dir, "landed_lines")), "volumes"
    )
    is_training = col("exec_date") < forecast_start
    model = volumes.train_volume_model(volumes_df.where(is_training))
    saved_model = store(
        model, model_folder or Environment.trial(spark).path("models/volumes")
    )
    return volumes.forecast_volumes(volumes_df.where(~is_training), saved_model)
