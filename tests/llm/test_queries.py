"""Tests for the built-in corpus jobs on the provided tables."""

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import avg, expr

from clusterframe.llm import queries, queries_sql, read_ranks, tokenizer_file
from clusterframe.llm.bpe import SPLIT_PATTERN
from clusterframe.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.llm.brute_force import compute_simhash, split_words
from tests.llm.corpora import (
    INVALID_VECTORS,
    make_documents_df,
    make_embeddings_df,
    to_sorted_tuples,
)

SQL_BY_JOB = {
    queries.nearest_embeddings: queries_sql.TOP_INNER_PRODUCTS,
    queries.duplicate_embeddings: queries_sql.COSINE_COMPONENTS,
    queries.repeated_passages: queries_sql.WORDS_OUTSIDE_REPEATS,
    queries.duplicate_documents: queries_sql.JACCARD_COMPONENTS,
    queries.embedding_codes: queries_sql.PRODUCT_CODES,
    queries.training_triples: queries_sql.HARD_NEGATIVES,
}


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").collect()
    return {row.doc_id: row.text or "" for row in rows}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_bpe_round_trip_digests_match_tiktoken(spark, data_dir, texts):
    ranks = read_ranks(tokenizer_file(queries.MULTILINGUAL_RANKS))
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = encoding.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, data_dir)
    ) == to_sorted_tuples(expected)


def test_context_improves_language_model_scores_on_held_out_documents(
    spark, data_dir, texts
):
    rows = queries.language_model_scores(spark, data_dir).collect()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    num_train_tokens = sum(
        len(split_words(texts[doc_id])) + 1 for doc_id in texts.keys() - held_out_ids
    )
    assert len(rows) == len(texts) and {row.train_tokens for row in rows} == {
        num_train_tokens
    }
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert np.mean(gains) > 0
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in rows
    )


def test_page_texts_extracts_article_content(spark, data_dir):
    expected = []
    for page in read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_sorted_tuples(queries.page_texts(spark, data_dir)) == to_sorted_tuples(
        expected
    )


def test_predicts_held_out_quality_labels(spark, data_dir, texts):
    scores_df = queries.quality_scores(spark, data_dir)
    labelled_df = scores_df.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert scores_df.count() == len(texts)
    assert labelled_df.agg(avg(expr("int(predicted = quality)"))).first()[0] >= 0.9


def test_quality_threshold_is_inclusive(spark, tmp_path, scores_by_text):
    docs = make_documents_df(spark, [(1, "0.3"), (2, "0.29999999999999993")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores_df = queries.quality_scores(spark, str(tmp_path))
    assert to_sorted_tuples(scores_df.select("doc_id", "predicted")) == [(1, 1), (2, 0)]


def test_token_counts_and_packed_pieces_match_reference_tokenizer(
    spark, data_dir, texts, library_ids
):
    ids_by_doc = dict(zip(texts, map(library_ids(queries.TOKENIZER), texts.values())))
    expected_counts = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            len(ids_by_doc[doc_id]),
            len(ids_by_doc[doc_id]) > 1024,
        )
        for doc_id in ids_by_doc
    ]
    assert to_sorted_tuples(
        queries.document_token_counts(spark, data_dir)
    ) == to_sorted_tuples(expected_counts)

    pieces = queries.packed_sequences(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids) + 1 for token_ids in ids_by_doc.values()
    )
    for piece in pieces:
        token_ids = np.array([*ids_by_doc[piece.doc_id], 2], "<u4")[piece.start :][
            : piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(token_ids.tobytes())


@pytest.mark.parametrize("job", [queries.embedding_codes, queries.training_triples])
def test_job_matches_reference_sql_with_null_labels_and_invalid_vectors(
    spark, tmp_path, job
):
    vectors = np.random.default_rng(0).integers(-3, 4, (400, 8)) / 100
    rows = [
        (vec_id, vector, vec_id % 4 or None)
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    embeddings_df = make_embeddings_df(spark, rows + INVALID_VECTORS).select(
        "vec_id", "embedding", "label"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_sql(job(spark, str(tmp_path)), SQL_BY_JOB[job], str(tmp_path))


def test_fingerprints_and_neighbours_match_brute_force(spark, data_dir, texts):
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in texts.items()}
    expected = []
    for doc_id, fingerprint in fingerprints.items():
        neighbours = [
            other_id
            for other_id, bits in fingerprints.items()
            if (fingerprint ^ bits).bit_count() <= 3
        ]
        expected.append((doc_id, fingerprint, len(neighbours) - 1, min(neighbours)))
    rows = queries.document_fingerprints(spark, data_dir).collect()
    actual = (
        (doc_id, bits % 2**64, *neighbour_stats)
        for doc_id, bits, *neighbour_stats in rows
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
