import math
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from clusterframe.llm import Ftrl, train_quality_model
from clusterframe.llm.support.words import Words, mix64, rolling_hashes, assign_shards
from tests.llm.brute_force import make_ngrams, split_words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    random_text,
)


def make_synthetic_text(doc_id: int) -> str:
    """Return clean text, or one of three kinds of corrupted text for every fourth ID."""
    words = random_text(40, doc_id).split()
    corrupted_variants = (
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
        words[:1] * 40,
    )
    return " ".join(words if doc_id % 4 else corrupted_variants[doc_id % 3])


def make_labels_df(spark, doc_ids, extra_rows=()):
    rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in doc_ids]
    return spark.createDataFrame([*rows, *extra_rows], "doc_id long, quality int")


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(
        spark, [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(600)]
    )


def test_model_trained_on_bounded_sample_classifies_held_out_documents(spark, docs):
    labels_df = make_labels_df(spark, [*range(400), *range(1000, 9000)])
    model = train_quality_model(docs, labels_df, max_examples=200, shard_examples=80)
    scores = model.score(docs.filter("doc_id >= 400")).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 4 > 0) for row in scores)


def test_model_is_independent_of_partitioning(spark, docs):
    baseline_model, repartitioned_model = (
        train_quality_model(
            df, make_labels_df(spark, range(90)), shard_examples=40, passes=2
        )
        for df in (docs, docs.repartition(5))
    )
    np.testing.assert_array_equal(baseline_model.weights, repartitioned_model.weights)


def reference_features(text: str, buckets: int) -> dict[int, float]:
    """Return the bias plus word and word-shape unigram and bigram features, reusing only the library's hashing."""
    words, counts = split_words(text), Counter([0])
    char_classes = [
        re.sub("[A-Z]", "A", re.sub("[a-z]", "a", word)).encode() for word in words
    ]
    repeat_flags = [word == previous for word, previous in zip(words, [None, *words])]
    shapes = [
        classes[0] << 9 | classes[-1] << 1 | is_repeat
        for classes, is_repeat in zip(char_classes, repeat_flags)
    ]
    for tokens in (
        Words.of(pa.array(words, pa.string())).hashes(),
        mix64(np.uint64(shapes)),
    ):
        for ngram in make_ngrams(tokens, 1) + make_ngrams(tokens, 2):
            counts[
                1
                + assign_shards(
                    rolling_hashes(np.array(ngram), len(ngram)), buckets - 1
                ).item()
            ] += 1
    return {
        bucket: math.sqrt(count / counts.total()) for bucket, count in counts.items()
    } | {0: 1.0}


def reference_weight(z: float, n: float, ftrl: Ftrl) -> float:
    soft_thresholded = math.copysign(max(abs(z) - ftrl.l1, 0), z)
    return -soft_thresholded / ((ftrl.beta + math.sqrt(n)) / ftrl.alpha + ftrl.l2)


def reference_score(features: dict[int, float], z, n, ftrl: Ftrl) -> float:
    margin = sum(
        reference_weight(z[bucket], n[bucket], ftrl) * value
        for bucket, value in features.items()
    )
    return 1 / (1 + math.exp(-margin))


def reference_training_pass(examples, z, n, ftrl: Ftrl):
    z, n = z.copy(), n.copy()
    for features, label in examples:
        error = reference_score(features, z, n, ftrl) - label
        for bucket, value in features.items():
            gradient = error * value
            sigma = (
                math.sqrt(n[bucket] + gradient**2) - math.sqrt(n[bucket])
            ) / ftrl.alpha
            z[bucket] += gradient - sigma * reference_weight(z[bucket], n[bucket], ftrl)
            n[bucket] += gradient**2
    return z, n


def test_three_passes_over_three_shards_match_reference_ftrl(spark, docs):
    ftrl, (z, n) = Ftrl(l1=0.02), np.zeros((2, 1 << 12))
    features = [
        reference_features(make_synthetic_text(doc_id), len(z)) for doc_id in range(100)
    ]
    for pass_index in range(3):
        # Spark's xxhash64 of the pass index and document ID determines each example's shard and order.
        seed, shards = xxh64_intdigest(struct.pack("<i", pass_index), 42), defaultdict(
            list
        )
        hashes = np.uint64(
            [
                xxh64_intdigest(struct.pack("<q", example_id), seed)
                for example_id in range(75)
            ]
        )
        for hash_value, doc_id in sorted(
            zip(hashes.view(np.int64).tolist(), range(75))
        ):
            shards[hash_value % 3].append((features[doc_id], doc_id % 4 > 0))
        z, n = np.mean(
            [
                reference_training_pass(examples, z, n, ftrl)
                for examples in shards.values()
            ],
            axis=0,
        )

    labels_df = make_labels_df(spark, range(75))
    model = train_quality_model(
        docs, labels_df, shard_examples=25, passes=3, bits=12, ftrl=ftrl
    )
    expected_weights = [
        reference_weight(*accumulators, ftrl) for accumulators in zip(z, n)
    ]
    np.testing.assert_allclose(model.weights, expected_weights, atol=1e-5)
    assert 100 < np.count_nonzero(expected_weights) < np.count_nonzero(n)
    for row in model.score(docs.filter("doc_id < 100")).collect():
        assert row.score == pytest.approx(
            reference_score(features[row.doc_id], z, n, ftrl), abs=1e-5
        )


def test_single_update_matches_manual_calculation(spark):
    ftrl = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25)
    docs = make_documents_df(spark, [(1, "")])
    labels_df = make_labels_df(spark, [1])
    model = train_quality_model(docs, labels_df, passes=1, ftrl=ftrl)
    # Only the bias is active. Its gradient is -0.5, so z = -0.5 and n = 0.25.
    assert model.weights[0] == pytest.approx((0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25))
    assert not model.weights[1:].any()


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    edge_case_labels = [
        (None, 1),
        (2000, None),
        (2000, 1),
        (2001, 0),
        (2001, 1),
        (2002, 7),
        (2002, 1),
    ]
    scored_df = train_quality_model(
        docs, make_labels_df(spark, range(1000, 1013), edge_case_labels)
    ).score(docs)
    assert scored_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 < row.score < 1 for row in rows
    )
    text_score_pairs = {(row.text or "", row.score) for row in rows}
    assert len(text_score_pairs) == len(dict(text_score_pairs))


def test_handles_empty_inputs(spark, docs):
    model = train_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, []), passes=1
    )
    assert {row.score for row in model.score(docs).collect()} == {0.5}
    assert model.score(make_documents_df(spark, [])).isEmpty()
