"""Build packed training sequences from raw documents: clean, deduplicate, decontaminate, pseudonymize and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` holds the
auxiliary tables. Every stage except the last preserves its input columns. See each stage's operator for how it
handles null or empty text, null ids, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.frames import rebalance_small_table
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.pseudonyms import pseudonymize_text
from quayside.llm.queries import (
    build_packing_manifest,
    get_pseudonym_key,
    read_corpus_table,
)
from quayside.llm.toxicity import drop_toxic, fit_toxicity
from quayside.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pseudonymize_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal numbers, dates and email local parts. Recompute ``n_chars``, as dates can change length."""
    docs = docs.withColumn("text", pseudonymize_text(get_pseudonym_key(spark)))
    if (n_chars_type := dict(docs.dtypes).get("n_chars")) not in ("int", "bigint"):
        return docs
    return docs.withColumn(
        "n_chars", coalesce(length("text"), "n_chars").cast(n_chars_type)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pseudonyms", pseudonymize_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = rebalance_small_table(read_corpus_table(spark, sf_dir))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
