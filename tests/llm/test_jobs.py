"""Test the built-in corpus jobs and pipeline using on-disk tables. The insult, card number and date are synthetic."""

import zlib

import pytest

import corpus_pipeline
from quayside.llm import queries
from quayside.llm.frames import rebalance_small_table
from quayside.workspace import create_local_df, materialize
from tests.helpers import bag
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

CARD_NUMBER = "4111111111111111"
BENCHMARK_ITEM = generate_text("item", 25)
CLEAN_ROWS = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(60)] + [
    (60, f"{generate_text(60, 30)} {CARD_NUMBER}")
]
TOXIC_ROWS = [
    (doc_id, f"{generate_text(doc_id, 30)} dimwit") for doc_id in range(100, 112)
]
OBFUSCATED_ROWS = [(200, f"{generate_text(200, 30)} d1mw1t")]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[1][1]),
    (301, CLEAN_ROWS[2][1].replace("an ", "AN\n")),
    (302, CLEAN_ROWS[3][1] + " more"),
]
CONTAMINATED_ROWS = [
    (400, f"{generate_text(400, 40)} {BENCHMARK_ITEM} {generate_text(401, 40)}")
]


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_affects_only_expected_rows(spark, tmp_path):
    rows = (
        CLEAN_ROWS
        + TOXIC_ROWS
        + OBFUSCATED_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS
        + EDGE_CASE_ROWS
    )
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_ROWS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_ROWS
    ]
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(1, BENCHMARK_ITEM)])
    docs_df, before, removed_by_stage = (
        queries.read_corpus_table(spark, data_dir),
        bag(rows),
        {},
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        output_df = materialize(stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        after = bag(output_df.select("doc_id", "text").collect())
        docs_df, before, removed_by_stage[name] = output_df, after, before - after
    blank_rows = [row for row in EDGE_CASE_ROWS if not (row[1] or "").strip()]
    assert removed_by_stage == {
        "toxicity": bag(TOXIC_ROWS + OBFUSCATED_ROWS),
        "near_duplicates": bag(
            [*DUPLICATE_ROWS, *blank_rows[1:], (9007, generate_text("twice", 60))]
        ),
        "decontamination": bag(CONTAMINATED_ROWS),
        "pseudonyms": bag(CLEAN_ROWS[-1:]),
    }
    first_chunks_df = pack(spark, docs_df, data_dir).where("piece = 0").select("doc_id")
    assert bag(first_chunks_df.collect()) == bag(
        (doc_id,) for doc_id, _ in before.elements()
    )


def test_pseudonymization_updates_character_counts(spark):
    texts = [f"born on May {day}, 1984" for day in range(1, 10)]
    rows = [(doc_id, text, len(text)) for doc_id, text in enumerate(texts)] + [
        (None, None, 0)
    ]
    docs_df = documents(spark, rows, "doc_id bigint, text string, n_chars bigint")
    pseudonymized_df = corpus_pipeline.pseudonymize_personal_data(spark, docs_df, "")
    counts = [(row.n_chars, len(row.text or "")) for row in pseudonymized_df.collect()]
    assert pseudonymized_df.dtypes == docs_df.dtypes
    assert (
        all(n_chars == text_length for n_chars, text_length in counts)
        and len(set(counts)) > 2
    )


def test_rebalancing_single_file_table_is_idempotent_and_preserves_rows(
    spark, data_root
):
    docs_df = queries.read_corpus_table(spark, f"{data_root}/sf0.001")
    rebalanced_df = rebalance_small_table(docs_df)
    assert len(rebalanced_df.inputFiles()) == spark.sparkContext.defaultParallelism
    assert bag(rebalanced_df.collect()) == bag(docs_df.collect())
    assert rebalance_small_table(rebalanced_df) is rebalanced_df


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []


EXPECTED_SCHEMAS = {
    "suffix_tree_scores": (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    "simhash_groups": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "repeated_passages": "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "document_licenses": "doc_id:bigint,license:string,dice:double,licenses:array<string>",
    "document_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
}
FOLDS = {
    "suffix_tree_scores": (7, 2),
    "toxicity_scores": (5, 0),
    "document_languages": (4, 2),
}


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_jobs_return_one_row_per_document(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    result_df = getattr(queries, name)(spark, data_dir)
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[name]}>"
    rows = result_df.collect()
    assert bag(row[:1] for row in rows) == bag(
        queries.read_corpus_table(spark, data_dir).select("doc_id").collect()
    )
    if name in FOLDS:
        num_folds, held_out_fold = FOLDS[name]
        assert all(
            row.held_out
            == (zlib.crc32(b"%d" % row.doc_id) % num_folds == held_out_fold)
            for row in rows
        )
