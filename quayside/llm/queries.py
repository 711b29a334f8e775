"""Predefined corpus jobs with the signature ``job(spark, data_dir) -> DataFrame``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Each job processes its entire table. Jobs that train a model
exclude one fold of the documents from training and flag it as ``held_out``, so that generalisation can be measured.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, octet_length, sha2, size

from quayside.llm.decontamination import find_contamination
from quayside.llm.frames import in_fold
from quayside.llm.language import fit_language_model, identify_languages
from quayside.llm.licenses import scan_licenses
from quayside.llm.near_duplicates import near_duplicate_groups
from quayside.llm.neighbours import build_index, search
from quayside.llm.packing import pack
from quayside.llm.pseudonyms import pseudonymize
from quayside.llm.repeats import remove_repeats
from quayside.llm.suffix_tree import fit_suffix_tree, score_with_suffix_tree
from quayside.llm.tokens import tokenize_and_split
from quayside.llm.toxicity import fit_toxicity, score_toxicity

# Spark redacts config values from its logs when the key contains "secret".
KEY_SETTING = "spark.quayside.pseudonyms.secret"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, falling back to an insecure default meant for test runs."""
    if not (key := spark.conf.get(KEY_SETTING, None)):
        logging.getLogger(__name__).warning(
            "%s is not set, so anybody can undo these pseudonyms", KEY_SETTING
        )
    return (key or "rehearsal").encode()


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed position of each document chunk. A checksum replaces the token ids to avoid shuffling them."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0)
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a suffix tree trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(7, 2)
    scores = score_with_suffix_tree(docs, fit_suffix_tree(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its position."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its near-duplicate group at Hamming radius 3."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal stats and a hash of the retained text."""
    return remove_repeats(read_corpus_table(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, replacement count and replacement spans."""
    pseudonymized = pseudonymize(
        read_corpus_table(spark, data_dir), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", size("spans").alias("n_replaced"), "spans"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels of four of five folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    scores = score_toxicity(
        docs,
        fit_toxicity(
            docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
        ),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of every chunk."""
    return build_packing_manifest(read_corpus_table(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.where(col("vec_id") % 20 == 0), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
