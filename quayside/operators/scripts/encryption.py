"""Find the fields that legacy loads encrypt, detect likely gaps, and model the probability of encryption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_replace,
    transform,
)

from quayside.functions import clauses
from quayside.functions.sqltext import words
from quayside.functions.text import ascii_lower
from quayside.operators.scripts.corpus import Corpus
from quayside.operators.skew import salted_join

# Smoothing weights: the pseudo-count given to the prior, which is the estimate from the next more general level.
STEM_SMOOTHING = 0.5
NAME_SMOOTHING = 4.0


def declared_fields(corpus: Corpus) -> DataFrame:
    """Return each interface's distinct lowercase raw fields, with ``was_encrypted`` set if any INSERT encrypts them."""
    field_names = transform(clauses.declared_columns("sealed")["name"], ascii_lower)
    encrypted_tokens = words(array_join(clauses.encrypted_arguments("sealed"), " "))
    declared_df = corpus.raw_creates.select(
        "interface",
        explode(field_names).alias("field_name"),
        lit(False).alias("in_call"),
    )
    encrypted_df = corpus.inserts.select(
        "interface", explode(encrypted_tokens), lit(True)
    )
    return (
        declared_df.union(encrypted_df)
        .groupBy("interface", "field_name")
        .agg(
            F.max("in_call").alias("was_encrypted"),
            F.min("in_call").alias("undeclared"),
        )
        .where("NOT undeclared")
        .drop("undeclared")
    )


def _count_field_usage(fields_df: DataFrame) -> DataFrame:
    return fields_df.groupBy("field_name").agg(
        count("*").alias("declaring_count"),
        count_if("was_encrypted").alias("encrypting_count"),
    )


def find_encryption_gaps(fields_df: DataFrame) -> DataFrame:
    """Return the :func:`declared_fields` left in plaintext although most interfaces with that field encrypt it."""
    usually_encrypted_df = _count_field_usage(fields_df).where(
        "2 * encrypting_count > declaring_count"
    )
    gaps_df = salted_join(
        fields_df.where("NOT was_encrypted"), usually_encrypted_df, ["field_name"]
    )
    return gaps_df.select(
        "interface", "field_name", "declaring_count", "encrypting_count"
    )


def _field_name_stem() -> Column:
    """Strip the leading qualifier and numeric suffix from ``field_name``, e.g. ``payee_iban_2`` becomes ``iban``."""
    return regexp_replace(
        regexp_replace("field_name", r"_?[0-9]+\z", ""), "^[^_]*_", ""
    )


def train_encryption_model(fields_df: DataFrame) -> DataFrame:
    """Estimate the ``probability`` of encryption per ``level`` and ``feature`` from :func:`declared_fields`.

    Each name's encryption rate is smoothed towards its stem's rate, which is smoothed towards the overall rate, so
    estimates for rare names rely on similar names. The model is a DataFrame because it grows with the vocabulary.
    """
    name_counts_df = _count_field_usage(fields_df).withColumn(
        "stem", _field_name_stem()
    )
    overall_rate = fields_df.agg(
        (count_if("was_encrypted") + 0.5) / (count("*") + 1)
    ).first()[0]

    def smooth_rate(
        encrypted_count: Column,
        total_count: Column,
        prior: Column | float,
        weight: float,
    ) -> Column:
        return (encrypted_count + weight * prior) / (total_count + weight)

    stem_rates_df = name_counts_df.groupBy("stem").agg(
        smooth_rate(
            F.sum("encrypting_count"),
            F.sum("declaring_count"),
            overall_rate,
            STEM_SMOOTHING,
        ).alias("by_stem")
    )
    name_rate = smooth_rate(
        col("encrypting_count"), col("declaring_count"), col("by_stem"), NAME_SMOOTHING
    )
    return (
        salted_join(name_counts_df, stem_rates_df, ["stem"])
        .select(
            lit("name").alias("level"),
            col("field_name").alias("feature"),
            name_rate.alias("probability"),
        )
        .union(stem_rates_df.select(lit("stem"), "stem", "by_stem"))
        .union(
            fields_df.sparkSession.range(0, 1, 1, 1).select(
                lit("overall"), lit(""), lit(overall_rate)
            )
        )
    )


def score_fields(fields_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add a ``score`` column with the probability of encryption from the most specific matching model level."""

    def select_level(level: str, join_key: str) -> DataFrame:
        return model_df.where(col("level") == level).selectExpr(
            f"feature AS {join_key}", f"probability AS by_{level}"
        )

    overall_rate = model_df.where("level = 'overall'").first().probability
    scored_df = salted_join(
        fields_df, select_level("name", "field_name"), ["field_name"], "left"
    ).withColumn("stem", _field_name_stem())
    scored_df = salted_join(scored_df, select_level("stem", "stem"), ["stem"], "left")
    return scored_df.select(
        *fields_df.columns,
        coalesce("by_name", "by_stem", lit(overall_rate)).alias("score"),
    )
