"""Test that results are unchanged when part of the shuffle output is lost and recomputed."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from clusterframe.llm import (
    bpe_encode,
    build_segment_index,
    build_sliced_index,
    count_tokens,
    embedding_duplicates,
    near_duplicates,
    pack_documents,
    read_ranks,
    remove_duplicate_spans,
    simhash,
    tokenizer_file,
    train_codebooks,
    train_language_model,
    train_quality_model,
    with_neighbours,
)
from tests.llm.corpora import (
    make_documents_df,
    make_embeddings_df,
    to_sorted_tuples,
    random_text,
)


def encode(docs):
    return bpe_encode(
        docs, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), block_bytes=2000
    )


def score_at_shards(docs):
    return train_language_model(docs, shards=3).score(docs, max_broadcast_bytes=0)


def score_through_relays(docs):
    return train_language_model(docs, shards=3).score(
        docs, max_broadcast_bytes=0, fan_out=2
    )


def pack(docs):
    return pack_documents(
        docs, tokenizer_file("byte_bpe_50k.json"), 2, capacity=64, open_bins=8
    )


def drop_one_output_per_shuffle(spark):
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    shuffles = env.mapOutputTracker().shuffleStatuses().valuesIterator()
    while shuffles.hasNext():
        if (shuffle := shuffles.next()).numAvailableMapOutputs():
            shuffle.removeMapOutput(0, env.blockManager().shuffleServerId())
    env.mapOutputTracker().incrementEpoch()


@pytest.mark.parametrize(
    "operator",
    [encode, score_at_shards, score_through_relays, pack, remove_duplicate_spans],
)
def test_result_is_unchanged_after_executor_loss(spark, operator):
    docs = make_documents_df(
        spark,
        [(doc_id, random_text(doc_id % 90, doc_id % 50)) for doc_id in range(200)],
    )
    result_df = operator(docs.repartition(4))
    expected = to_sorted_tuples(result_df)
    drop_one_output_per_shuffle(spark)
    assert to_sorted_tuples(result_df) == expected


def search(_, vectors):
    return build_sliced_index(vectors, block_bytes=4000).search(
        vectors, 3, side_bytes=20_000
    )


def mine(_, vectors):
    return build_segment_index(vectors, block_bytes=4000).hard_negatives(
        vectors, side_bytes=90_000
    )


def compress(_, vectors):
    return train_codebooks(vectors, entries=8, rounds=1).encode(vectors)


def link_vectors(_, vectors):
    return embedding_duplicates(vectors, 0.99, leaf_size=32, task_values=800)


def link_texts(docs, _):
    return near_duplicates(docs)


def classify(docs, _):
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    return train_quality_model(docs, labels_df, shard_examples=80, passes=1).score(docs)


def count(docs, _):
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), chunk_chars=300)


def fingerprint(docs, _):
    return with_neighbours(simhash(docs))


@pytest.mark.parametrize(
    "operator",
    [search, mine, compress, link_vectors, link_texts, classify, count, fingerprint],
)
def test_result_is_unchanged_by_shuffle_loss_before_each_write(
    spark, monkeypatch, operator
):
    samples = np.random.default_rng(0).normal(size=(2, 100, 8))
    paired_vectors = np.vstack([samples[0], samples[0] + samples[1] / 100]).tolist()
    vectors = make_embeddings_df(
        spark,
        [(vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(paired_vectors)],
    )
    docs = make_documents_df(
        spark,
        [(doc_id, random_text(doc_id % 90, doc_id % 50)) for doc_id in range(200)],
    )
    input_dfs = docs.repartition(4), vectors.repartition(4)
    expected = to_sorted_tuples(operator(*input_dfs))

    def recompute_after_shuffle_loss(df):
        df.toArrow()
        drop_one_output_per_shuffle(spark)
        return spark.createDataFrame(df.toArrow(), df.schema)

    def write_after_shuffle_loss(writer, path, original_write=DataFrameWriter.parquet):
        original_write(recompute_after_shuffle_loss(writer._df).write, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_shuffle_loss)
    assert (
        to_sorted_tuples(recompute_after_shuffle_loss(operator(*input_dfs))) == expected
    )
