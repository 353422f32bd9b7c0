import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from clusterframe.llm import LanguageModel, train_language_model
from clusterframe.llm.count_filter import build_filter, probe_levels
from clusterframe.llm.count_shards import COUNT_SCHEMA, ShardCounts, build_shards
from clusterframe.llm.language_model import token_probabilities
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    random_text,
)

END_TOKEN = None


def tokenize(text):
    return [*split_words(text, lower=True), END_TOKEN]


def make_sequential_text(seed: int) -> str:
    """Generate runs of consecutive numbers, so that each word strongly predicts the next."""
    starts = random.Random(seed).sample(range(200), 10)
    return " ".join(f"n{start + step}" for start in starts for step in range(8))


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, unseen_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(1.7, len(keys))
    cells = build_filter(keys, counts)
    bounds = np.array([0, len(cells)])
    level_errors = probe_levels(cells, bounds, keys) - (1 + np.floor(np.log2(counts)))
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02
    assert (probe_levels(cells, bounds, unseen_keys) > 0).mean() < 0.02


@pytest.mark.parametrize("error_rate", [0.5, 0.012, 2e-4, 2e-6])
def test_false_positive_rate_does_not_exceed_error_rate(error_rate):
    rng = np.random.default_rng(0)
    keys, unseen_keys = (
        rng.integers(0, 2**64, count, np.uint64) for count in (50_000, 3_000_000)
    )
    cells = build_filter(keys, np.full(len(keys), 3), error_rate)
    bounds = np.array([0, len(cells)])
    assert probe_levels(cells, bounds, keys).min() == 2
    assert (probe_levels(cells, bounds, unseen_keys) > 0).mean() <= error_rate


@pytest.mark.parametrize("error_rate", [0.012, 1 / 20_000])
def test_probabilities_given_rare_context_sum_to_about_one(spark, error_rate):
    contexts = {"once": 1, "twice": 2, "tenfold": 10}
    texts = [random_text(60_000, 0, vocabulary=20_000)]
    texts += [
        f"{word} {random_text(1, seed)}"
        for word in contexts
        for seed in range(contexts[word])
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    model = train_language_model(docs_df, shards=3, error_rate=error_rate)
    vocabulary = sorted({word for text in texts for word in text.split()})
    counts = ShardCounts.gather(model.shards, np.int64)

    def get_next_word_probs(context, false_positive_mass):
        bigrams = pa.array([f"{context} {word}" for word in vocabulary])
        return token_probabilities(
            bigrams, counts.look_up, model.smoothing(false_positive_mass)
        )[0][1::3]

    for context in contexts:
        assert 0.8 < get_next_word_probs(context, 0.5).sum() < 1.6
        # With no cap on false-positive mass, the error rate must be low enough for the vocabulary.
        assert (get_next_word_probs(context, math.inf).sum() < 1.6) == (
            error_rate < 0.012
        )
    assert (get_next_word_probs("once", 0.5).max() >= 1 / 9) == (error_rate < 0.012)


@pytest.mark.parametrize("order", [1, 3])
def test_edge_case_base_scores_are_exact_with_and_without_broadcast(spark, order):
    training_rows = make_edge_case_rows()
    rows = training_rows + [(i, random_text(30, i, vocabulary=9000)) for i in range(20)]
    model = train_language_model(
        make_documents_df(spark, training_rows), order, shards=5
    )
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    assert (model.tokens, model.types) == (counts.total(), len(counts))

    def make_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (model.tokens + model.types + 1))
            for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score, rel=1e-10),
        )

    actual = to_sorted_tuples(model.score(make_documents_df(spark, rows)))
    assert [row[:4] for row in actual] == to_sorted_tuples(
        make_expected_row(*row) for row in rows
    )
    assert all(-math.inf < row[4] < 0 for row in actual)
    assert (
        to_sorted_tuples(
            model.score(make_documents_df(spark, rows), max_broadcast_bytes=0)
        )
        == actual
    )


@pytest.mark.parametrize("fan_out", [2, 3])
def test_multi_stage_shuffle_preserves_model_and_scores(spark, fan_out):
    docs_df = make_documents_df(spark, make_edge_case_rows(20_000)).repartition(4)
    direct_model = train_language_model(docs_df, shards=7)
    multi_stage_model = train_language_model(docs_df, shards=7, fan_out=fan_out)
    assert to_sorted_tuples(multi_stage_model.shards) == to_sorted_tuples(
        direct_model.shards
    )
    scores_df = multi_stage_model.score(docs_df, max_broadcast_bytes=0, fan_out=fan_out)
    assert to_sorted_tuples(scores_df) == to_sorted_tuples(direct_model.score(docs_df))


def test_multi_stage_counts_can_exceed_32_bits(spark):
    counts_df = spark.createDataFrame([(0, True, [5], [2**31 - 1])] * 3, COUNT_SCHEMA)
    shards_df = build_shards(counts_df, steps=[2, 4]).select("shard", "tokens", "types")
    assert to_sorted_tuples(shards_df) == [
        (0, 3 * (2**31 - 1), 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_scores_match_smoothed_quantised_counts(spark):
    texts = [make_sequential_text(seed) for seed in range(120)]
    model = train_language_model(make_documents_df(spark, list(enumerate(texts[:100]))))
    unigram_counts = Counter(token for text in texts[:100] for token in tokenize(text))
    bigram_counts = Counter(
        bigram
        for text in texts[:100]
        for bigram in pairwise([END_TOKEN, *tokenize(text)])
    )

    def quantise_count(count):
        return count and 0.75 * 2 ** count.bit_length() - 0.5

    def compute_probability(context, word):
        unigram_prob = (quantise_count(unigram_counts[word]) + 1) / (
            unigram_counts.total() + len(unigram_counts) + 1
        )
        context_count = quantise_count(unigram_counts[context])
        backoff = 8 * max(context_count, 1) ** 0.75
        return (
            quantise_count(bigram_counts[context, word]) + backoff * unigram_prob
        ) / (context_count + backoff)

    for row in model.score(
        make_documents_df(spark, list(enumerate(texts))[100:])
    ).collect():
        bigrams = pairwise([END_TOKEN, *tokenize(texts[row.doc_id])])
        expected = sum(math.log10(compute_probability(*bigram)) for bigram in bigrams)
        assert row.score == pytest.approx(expected, rel=0.05)
        assert row.score > 0.6 * row.base_score


def test_filter_grows_with_corpus_and_can_be_reloaded(spark, tmp_path):
    small_model, large_model = (
        train_language_model(make_documents_df(spark, [(0, random_text(num_words, 0))]))
        for num_words in (5000, 50_000)
    )
    assert large_model.filter_bytes > 5 * small_model.filter_bytes
    large_model.shards.write.parquet(str(tmp_path / "model"))
    loaded_model = LanguageModel.of(spark.read.parquet(str(tmp_path / "model")))
    docs_df = make_documents_df(spark, [(1, random_text(50, 1))])
    assert to_sorted_tuples(loaded_model.score(docs_df)) == to_sorted_tuples(
        large_model.score(docs_df)
    )


def test_handles_empty_inputs(spark):
    model = train_language_model(make_documents_df(spark, []), shards=2)
    assert model.score(make_documents_df(spark, [])).isEmpty()
    for broadcast_threshold in (0, 1000):
        scores_df = model.score(
            make_documents_df(spark, [(1, "a b")]),
            max_broadcast_bytes=broadcast_threshold,
        )
        assert to_sorted_tuples(scores_df) == [(1, 3, 0, 0.0, 0.0)]
