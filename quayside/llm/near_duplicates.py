"""Near-duplicate detection with SimHash (Charikar, 2002), linking documents by fingerprint Hamming distance.

Text is split on ASCII whitespace, with A-Z lower-cased. Each shingle's words are joined by spaces and hashed with
XXH64; a text with too few words forms a single shingle. A fingerprint bit is set if over half of the hashes set it.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, row_number, struct, to_json

from quayside.llm.arrays import from_bits, to_bits
from quayside.llm.frames import document_key, raw_text
from quayside.llm.pigeonhole import find_hamming_edges
from quayside.llm.texts import map_texts, to_list
from quayside.operators.graph import find_component_roots
from quayside.operators.skew import salted_join
from quayside.workspace import materialize, make_unique_name

HASH_SEED = 42


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    return to_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a full, non-null text as a ``bigint``, or 0 if it has no words."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            from_bits(
                np.stack([_majority_bits(doc, shingle_words) for doc in to_list(texts)])
            ).view("i8")
        )

    return map_texts(lambda: compute_fingerprints, "bigint", text.cast("binary"))


def _build_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``fingerprint``, each fingerprint's ``group``, and each group's ``first`` document."""
    rows = docs.select(
        document_key(), simhash(raw_text(), shingle_words).alias("fingerprint")
    )
    rows = materialize(rows, "fingerprints")
    null_ids_last = struct(isnull("document.doc_id").alias("lacks_id"), "document")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(null_ids_last).alias("first")), "distinct"
    )
    roots = find_component_roots(find_hamming_edges(distinct, max_distance)).toDF(
        "fingerprint", "leader"
    )
    grouped = distinct.join(roots, "fingerprint", "left").withColumn(
        "group", coalesce("leader", "fingerprint")
    )
    canonical_docs = grouped.groupBy("group").agg(
        F.min("first")["document"].alias("first")
    )
    return (
        rows,
        grouped.select("fingerprint", "group"),
        materialize(canonical_docs, "firsts"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts have fingerprint 0 and are linked like any other text. Duplicate rows are preserved. Rows with
    null ids are still grouped, and ``component_id`` is null only if every id in the group is null. Empty input produces
    an empty result.
    """
    rows, grouped, canonical_docs = _build_groups(docs, shingle_words, max_distance)
    labels = grouped.join(canonical_docs, "group").select(
        "fingerprint", col("first.doc_id").alias("component_id")
    )
    rows = rows.select("document.doc_id", "fingerprint")
    return salted_join(rows, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns.

    Null ids sort last. Ties on id are broken by text hash, and any remaining ties are broken arbitrarily.
    """
    *_, canonical_docs = _build_groups(docs, shingle_words, max_distance)
    key_col = make_unique_name("document")
    rank_col = make_unique_name("place")
    # Materialized and computed structs differ in type. JSON join keys have the same type, avoiding a second shuffle.
    keyed = docs.withColumn(key_col, to_json(document_key()))
    canonical_keys = canonical_docs.select(to_json("first").alias(key_col))
    # Spark also applies this window limit before the shuffle, so a heavily duplicated row doesn't become a hot key.
    ranked = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(isnull("text")))
    )
    return (
        ranked.where(col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )
