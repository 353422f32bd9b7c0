from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from clusterframe.llm.support.tables import stored
from clusterframe.sources.tables import read_table
from tests.llm.corpora import (
    make_documents_df,
    get_input_dirs,
    to_sorted_tuples,
    make_edge_case_rows,
    random_text,
)

# Synthetic test data, including all-caps spam, a near-duplicate and a document that quotes another.
CLEAN_DOCS = [(doc_id, random_text(120, doc_id)) for doc_id in range(60)]
LOW_QUALITY_DOCS = [
    (doc_id, random_text(60, doc_id).upper().replace(" ", "!! "))
    for doc_id in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1] + " more"),
    (201, f"{random_text(90, 201)}\n{random_text(55, 1)}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in CLEAN_DOCS[:40] + LOW_QUALITY_DOCS[:20]
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    make_documents_df(spark, CLEAN_DOCS + LOW_QUALITY_DOCS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


def run_stages(spark, rows, corpus_dir):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs = docs.selectExpr("*", "1 AS n_words", "2 AS rest")
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs[1:]]


def test_stages_filter_deduplicate_and_pack_corpus_with_edge_cases(spark, folder):
    filtered, deduped, trimmed, pieces = run_stages(
        spark,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + make_edge_case_rows(30_000),
        folder,
    )

    def get_regular_docs(rows):
        return sorted(
            (row.doc_id, row.text) for row in rows if row.doc_id in range(1000)
        )

    assert get_regular_docs(filtered) == CLEAN_DOCS + DUPLICATE_DOCS
    assert get_regular_docs(deduped) == CLEAN_DOCS + DUPLICATE_DOCS[1:]
    assert get_regular_docs(trimmed) == [*CLEAN_DOCS, (201, random_text(90, 201))]
    assert all(row.n_chars == len(row.text) for row in trimmed if row.text)
    assert {(row.score, row.n_words, row.rest) for row in trimmed} == {("extra", 1, 2)}
    assert sum(piece.piece == 0 for piece in pieces) == len(trimmed)


def apply_stage(spark, stage_name, rows, corpus_dir):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    result_df = dict(corpus_pipeline.STAGES)[stage_name](spark, docs, corpus_dir)
    assert stage_name == "best_fit_packing" or result_df.dtypes == docs.dtypes
    return result_df


def test_quality_threshold_is_inclusive(spark, folder, scores_by_text):
    rows = [(1, "0.3"), (1, "0.3"), (None, "0.3"), (2, "0.29999999999999993")]
    filtered_df = apply_stage(spark, "quality_classifier", rows, folder)
    assert to_sorted_tuples(filtered_df.select("doc_id", "text")) == to_sorted_tuples(
        rows[:3]
    )


def test_near_dedup_drops_only_exact_duplicates_from_edge_case_rows(spark, folder):
    deduped_df = apply_stage(spark, "minhash_near_dedup", make_edge_case_rows(), folder)
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == to_sorted_tuples(
        set(make_edge_case_rows())
    )


def test_substring_dedup_preserves_edge_case_rows_and_removes_later_copies(
    spark, folder
):
    passage = random_text(60, seed=2001)
    later_rows = [
        (3000, passage),
        (3001, f"{passage} and more"),
        (3002, None),
        (3003, ""),
    ]
    deduped_df = apply_stage(
        spark, "substring_dedup", make_edge_case_rows() + later_rows, folder
    )
    remaining_rows = [*make_edge_case_rows(), (3001, "and more"), *later_rows[2:]]
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in remaining_rows
    ]
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text", "n_chars")
    ) == to_sorted_tuples(expected)


def test_packing_preserves_token_counts_of_edge_case_rows(spark, folder, library_ids):
    pieces_df = apply_stage(
        spark, "best_fit_packing", make_edge_case_rows(30_000), folder
    )
    encode = library_ids(corpus_pipeline.TOKENIZER)
    expected = Counter()
    for doc_id, text in make_edge_case_rows(30_000):
        expected[doc_id] += len(encode(text)) + 1
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == expected


def test_empty_input_returns_no_rows_at_every_stage(spark, folder):
    assert run_stages(spark, [], folder) == [[]] * 4


def test_pipeline_packs_most_documents_and_deletes_intermediate_tables(
    spark, data_dir, new_tables
):
    pieces_df = corpus_pipeline.run(spark, data_dir)
    assert new_tables() == get_input_dirs(pieces_df) and len(new_tables()) == 1
    num_packed_docs = pieces_df.filter("piece = 0").count()
    assert (
        0.6 < num_packed_docs / read_table(spark, data_dir, "documents").count() < 0.9
    )
