"""Field-level profiling of landed data. Each profile scans the lines once for all tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    countDistinct,
    count_if,
    explode,
    expr,
    format_string,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    percentile_approx,
    struct,
    when,
)

from quayside.functions.dates import DATE_KEYS, exec_date
from quayside.functions.text import is_blank
from quayside.functions.typed import cast_value
from quayside.operators.fields import (
    TABLE,
    explode_column_values,
    declared_fields,
    kept_columns,
    explode_raw_values,
    cast_and_format,
)
from quayside.operators.loading import MOVEMENTS
from quayside.sources.lists import RunLists
from quayside.sources.specs import OdsSpec, RawSpec

FIELD_KEY = [*TABLE, "position", "field_name"]

# Candidate types, narrowest first, and the percentage of a field's values that must cast successfully.
SUGGESTED_TYPES = ("int", "bigint", "decimal(18,2)", "date", "timestamp")
MIN_TYPE_MATCH_PERCENT = 95

# 2^14 registers give a standard error below 1 percent.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# With this many counters a frequent-items sketch overestimates by less than 0.2 percent of a field's values,
# so the threshold finds every value above 2 percent and none below 1 percent.
MAX_TRACKED_VALUES = 1500
FREQUENT_VALUE_THRESHOLD = 0.015


def _join_stats_to_declared(
    declared_df: DataFrame,
    stats_df: DataFrame,
    join_key: str,
    count_columns: Sequence[str],
) -> DataFrame:
    """Left-join statistics to the declared fields or columns, filling nulls in ``count_columns`` with 0."""
    return (
        declared_df.join(stats_df, join_key, "left")
        .fillna(0, list(count_columns))
        .drop(join_key)
    )


def profile_raw_fields(lines_df: DataFrame, specs: Sequence[RawSpec]) -> DataFrame:
    """Profile each raw field: missing and blank counts, exact distinct count, length range and most frequent value.

    The last three consider only non-blank values.
    """
    frequencies_df = (
        explode_raw_values(lines_df, specs).groupBy("field_id", "value").count()
    )
    frequency = col("count")
    blank = is_blank("value")
    missing = isnull("value")
    non_blank_value = when(~blank, col("value"))
    most_frequent = F.min(when(~blank, struct((-frequency).alias("rank"), "value")))
    stats_df = frequencies_df.groupBy("field_id").agg(
        F.sum(frequency).alias("value_count"),
        F.sum(when(missing, frequency)).alias("missing_count"),
        F.sum(when(blank & ~missing, frequency)).alias("blank_count"),
        count(non_blank_value).alias("distinct_count"),
        F.min(length(non_blank_value)).alias("min_length"),
        F.max(length(non_blank_value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rank"]).alias("top_count"),
    )
    count_columns = ("value_count", "missing_count", "blank_count", "distinct_count")
    return _join_stats_to_declared(
        declared_fields(lines_df.sparkSession, specs),
        stats_df,
        "field_id",
        count_columns,
    )


def suggest_column_types(lines_df: DataFrame, specs: Sequence[RawSpec]) -> DataFrame:
    """Infer the narrowest type that matches nearly all values of each raw field, and count the mismatches."""
    match_counts = array(
        *(count(cast_value("value", data_type)) for data_type in SUGGESTED_TYPES)
    )
    stats_df = (
        explode_raw_values(lines_df, specs)
        .where(~is_blank("value"))
        .groupBy("field_id")
        .agg(
            count("*").alias("value_count"),
            F.max(length("value")).alias("longest"),
            match_counts.alias("fits"),
        )
    )
    total = col("value_count")

    def build_suggestion(data_type: Column | str, match_count: Column) -> Column:
        return struct(
            lit(data_type).alias("suggested_type"),
            (total - match_count).alias("misfit_count"),
        )

    suggestion = when(total == 0, build_suggestion("string", total))
    for index, data_type in enumerate(SUGGESTED_TYPES):
        match_count = get("fits", index)
        suggestion = suggestion.when(
            100 * match_count >= MIN_TYPE_MATCH_PERCENT * total,
            build_suggestion(data_type, match_count),
        )
    suggestion = suggestion.otherwise(
        build_suggestion(format_string("varchar(%s)", "longest"), total)
    )
    fields_df = _join_stats_to_declared(
        declared_fields(lines_df.sparkSession, specs),
        stats_df,
        "field_id",
        ["value_count"],
    )
    return fields_df.withColumn("best", suggestion).select(
        *FIELD_KEY, "value_count", "best.*"
    )


def cast_loss_report(lines_df: DataFrame, specs: Sequence[OdsSpec]) -> DataFrame:
    """Count the raw values that the lenient cast nulls or truncates, per ODS column."""
    raw_value = col("value")
    typed_value = col("typed")
    failed_value = when(~is_blank(raw_value) & isnull(typed_value), raw_value)
    is_truncated = col("type").startswith("varchar") & (typed_value != raw_value)
    count_columns = ("value_count", "blank_count", "failed_count", "cut_count")
    stats_df = (
        explode_column_values(lines_df, specs)
        .withColumn("typed", cast_and_format(raw_value, col("type"), specs))
        # min() on a string forces a sort-based aggregate. Grouping by the failed value first avoids sorting all values.
        .groupBy("column_id", failed_value.alias("failed"))
        .agg(
            count("*").alias("value_count"),
            count_if(is_blank(raw_value)).alias("blank_count"),
            count_if(is_truncated).alias("cut_count"),
        )
        .withColumn("failed_count", when(isnotnull("failed"), col("value_count")))
        .groupBy("column_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.min("failed").alias("first_failed"),
        )
    )
    return _join_stats_to_declared(
        kept_columns(lines_df.sparkSession, specs), stats_df, "column_id", count_columns
    ).drop("was_encrypted")


def plaintext_exposure(
    lines_df: DataFrame, specs: Sequence[OdsSpec], run_lists: RunLists
) -> DataFrame:
    """Count the plaintext values that reach each formerly encrypted ODS column, without exposing the values."""
    specs = [
        spec
        for spec in specs
        if spec.interface not in run_lists.no_copy
        and any(column.was_encrypted for column in spec.columns)
    ]
    stats_df = (
        explode_column_values(lines_df, specs)
        .where(col("was_encrypted") & ~is_blank("value"))
        .groupBy("column_id")
        .agg(
            count("*").alias("exposed_count"),
            countDistinct("value").alias("distinct_count"),
            F.min("exec_date").alias("first_date"),
            F.max("exec_date").alias("last_date"),
        )
    )
    columns_df = kept_columns(lines_df.sparkSession, specs).where("was_encrypted")
    columns_df = columns_df.select(
        "column_id", *TABLE, "column_name", run_lists.country().alias("country")
    )
    return _join_stats_to_declared(
        columns_df, stats_df, "column_id", ["exposed_count", "distinct_count"]
    )


def build_cardinality_sketches(
    lines_df: DataFrame, specs: Sequence[RawSpec]
) -> DataFrame:
    """Count the non-blank values per raw field and date, and build a mergeable HyperLogLog ``sketch`` of them."""
    sketches_df = (
        explode_raw_values(lines_df, specs)
        .where(~is_blank("value"))
        .groupBy("field_id", *DATE_KEYS)
        .agg(
            count("*").alias("value_count"),
            hll_sketch_agg("value", SKETCH_PRECISION).alias("sketch"),
        )
    )
    return sketches_df.join(
        declared_fields(lines_df.sparkSession, specs), "field_id"
    ).drop("field_id")


def estimate_cardinality(sketches_df: DataFrame) -> DataFrame:
    """Estimate each field's distinct count per month and over ``all`` dates.

    Uses only the output of :func:`build_cardinality_sketches`.
    """
    periods = array(concat("dat_exec_year", "dat_exec_month"), lit("all"))
    total = F.sum("value_count")
    estimate = least(
        greatest(hll_sketch_estimate(hll_union_agg("sketch")), lit(1)), total
    )
    return (
        sketches_df.withColumn("period", explode(periods))
        .groupBy(*TABLE, "position", "period", "field_name")
        .agg(total.alias("value_count"), estimate.alias("distinct_estimate"))
    )


def find_frequent_values(lines_df: DataFrame, specs: Sequence[RawSpec]) -> DataFrame:
    """Find values that make up about 2 percent or more of a raw field, using a fixed-size frequent-items sketch."""
    top_k = int(1 / FREQUENT_VALUE_THRESHOLD) * 2
    top_values_df = (
        explode_raw_values(lines_df, specs)
        .where(isnotnull("value"))
        .groupBy("field_id")
        .agg(
            count("*").alias("value_count"),
            expr(f"approx_top_k(value, {top_k}, {MAX_TRACKED_VALUES})").alias("top"),
        )
    )
    return (
        top_values_df.select(
            "field_id",
            "value_count",
            inline("top").alias("field_value", "count_estimate"),
        )
        .where(col("count_estimate") >= FREQUENT_VALUE_THRESHOLD * col("value_count"))
        .join(declared_fields(lines_df.sparkSession, specs), "field_id")
        .select(
            *TABLE,
            "position",
            "field_value",
            "field_name",
            "value_count",
            "count_estimate",
        )
    )


def amount_quantiles(movements_df: DataFrame) -> DataFrame:
    """Compute the exact range and approximate quantiles of the parseable amounts, per interface and date."""
    amounts_df = movements_df.select(
        "interface", exec_date(), *MOVEMENTS.typed("amount")
    )
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    summary_df = amounts_df.groupBy("interface", "exec_date").agg(
        count("amount").alias("amount_count"),
        F.min("amount").alias("min_amount"),
        *(get(quantiles, index).alias(name) for index, name in enumerate(QUANTILES)),
        F.max("amount").alias("max_amount"),
    )
    return summary_df.where("amount_count > 0")
