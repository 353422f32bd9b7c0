"""An n-gram language model with counts stored in a log-frequency Bloom filter.

Tokens are the words of a text with A-Z lowercased, followed by one end token, which is also the
context of the first word. Every n-gram of the training texts is counted, keyed by its 64-bit hash.

    P(w | h) = (c(h, w) + m(h) P(w | shorter h)) / (c(h) + m(h))      m(h) = 8 max(c(h), 1)^0.75
    P(w)     = (c(w) + 1) / (N + V + 1)

This is Witten-Bell interpolation with Heaps' law in place of the number of distinct successors, so
it only needs counts, all of which come from probing the filter. Exact unigram counts are also
stored, as a baseline for measuring the effect of context and quantisation.

After any context, each of the V words can be a false positive, and uncorrected these would outweigh
all true counts. False positives are therefore limited to a probability budget that is split across
the vocabulary. A count's contribution is capped by its word's share of the budget divided by the
false positive rate.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from clusterframe.errors import require
from clusterframe.llm.count_filter import (
    PROBE_ERROR,
    expected_counts,
    false_positive_rates,
)
from clusterframe.llm.count_shards import (
    COUNT_SCHEMA,
    PROBE_SCHEMA,
    ShardCounts,
    answer_probes,
    build_shards,
    partition_counts,
    partition_probes,
    read_replies,
)
from clusterframe.llm.support.batches import (
    Batches,
    repartition_by_keys,
    map_cogroups,
    map_groups,
    map_partitions,
    numbered,
    rebatch_by_bytes,
)
from clusterframe.llm.support.scopes import tidy
from clusterframe.llm.support.tables import (
    column,
    count_parts,
    plan_shuffle_stages,
    ensure_materialized,
    stored,
    estimate_num_tasks,
    select_texts,
)
from clusterframe.llm.support.words import GOLDEN_GAMMA, Words, combine_hashes
from clusterframe.sources.tables import estimate_source_bytes

_END_TOKEN_HASH = GOLDEN_GAMMA
_BACKOFF_SCALE, _BACKOFF_POWER = 8.0, 0.75

# Stored input bytes per filter shard, and text bytes per batch whose n-grams are combined.
_SHARD_BYTES = 8 << 20
_COUNT_BATCH_BYTES = 6 << 20
_SCORE_BATCH_BYTES = 2 << 20

# A batch is partitioned across at most this many shards; more need extra shuffle stages.
_FAN_OUT = 4096

# Probes are larger than their texts, so scoring runs in passes, freeing disk space after each.
_TURNS = 2

_SCORE_SCHEMA = "id long, n_tokens long, n_known long, base_score double, score double"


class Smoothing(NamedTuple):
    """Smoothing parameters that a task needs along with the counts. `outcomes` is N + V + 1."""

    order: int
    outcomes: int
    vocabulary: int
    error_rate: float
    false_mass: float


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Write `shards` as a table to save it, and load that table with `of`."""

    shards: DataFrame
    shard_count: int
    order: int
    error_rate: float
    tokens: int
    types: int
    filter_bytes: int

    @classmethod
    def of(cls, shards: DataFrame) -> Self:
        """Load a model from its table of shards."""
        sums = F.sum("tokens"), F.sum("types"), F.sum("filter_bytes")
        settings = F.max("order"), F.max("error_rate")
        return cls(shards, *shards.agg(count("*"), *settings, *sums).first())

    def smoothing(self, false_mass: float) -> Smoothing:
        """Return the smoothing parameters to send to the tasks."""
        require(false_mass > 0, "false_mass must be positive")
        vocab_size = self.types + 1
        outcomes = self.tokens + vocab_size
        return Smoothing(self.order, outcomes, vocab_size, self.error_rate, false_mass)

    @tidy
    def score(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        max_broadcast_bytes: int = 160 << 20,
        fan_out: int = _FAN_OUT,
        false_mass: float = 0.5,
    ) -> DataFrame:
        """Return `(id_col, n_tokens, n_known, base_score, score)`; scores are log10 probabilities.

        `n_known` counts the tokens seen in training, and `base_score` comes from the exact add-one
        unigram model. A model within `max_broadcast_bytes` is broadcast. For a larger one, probes
        are shuffled to the shards, in multiple stages if there are more than `fan_out` shards. The
        result is the same either way. False positives add, on average, at most `false_mass` to the
        sum of the probabilities after a context, for each order above the first.

        Every input row produces one output row, even if its id is null or duplicated. A null or
        empty text is scored as just the end token, and long texts are not truncated. Other columns
        are ignored, and empty input gives an empty result.
        """
        docs = docs.select(column(id_col), column(text_col))
        smoothing = self.smoothing(false_mass)
        count_dtype = np.min_scalar_type(self.tokens)
        if (
            self.filter_bytes + self.types * (8 + count_dtype.itemsize)
            <= max_broadcast_bytes
        ):
            counts = ShardCounts.gather(self.shards, count_dtype)
            broadcast_counts = docs.sparkSession.sparkContext.broadcast(tuple(counts))
            score_fn = partial(
                _score_locally, shared=broadcast_counts, smoothing=smoothing
            )
            scores = map_partitions(
                select_texts(docs, id_col, text_col), score_fn, _SCORE_SCHEMA
            )
        else:
            texts = select_texts(ensure_materialized(docs), id_col, text_col)
            stages = plan_shuffle_stages(self.shard_count, fan_out)
            pass_id = pmod(xxhash64("id"), lit(_TURNS))
            *earlier_passes, last_pass = (
                self._score_at_shards(texts.filter(pass_id == i), smoothing, stages)
                for i in range(_TURNS)
            )
            scores = reduce(DataFrame.union, map(stored, earlier_passes), last_pass)
        return scores.withColumnRenamed("id", id_col)

    def _score_at_shards(
        self, texts: DataFrame, smoothing: Smoothing, stages: list[int]
    ) -> DataFrame:
        """Score each block of texts by fetching the levels of its distinct keys from the shards."""
        num_tasks = estimate_num_tasks(texts, _TURNS * _SHARD_BYTES)
        blocks = map_partitions(
            texts, _split_into_blocks, "block long, id long, text string"
        )
        blocks = repartition_by_keys(blocks, ["block"], num_tasks)
        probe_fn = partial(_build_probes, order=self.order, ranges=stages[0])
        probes = map_groups(blocks, ["block"], probe_fn, PROBE_SCHEMA, num_tasks)
        replies = answer_probes(self.shards, probes, stages, num_tasks)
        score_fn = partial(_score_replies, smoothing=smoothing)
        return map_cogroups(blocks, replies, ["block"], score_fn, _SCORE_SCHEMA)


@tidy
def train_language_model(
    docs: DataFrame,
    order: int = 2,
    text_col: str = "text",
    shards: int | None = None,
    fan_out: int = _FAN_OUT,
    error_rate: float = PROBE_ERROR,
) -> LanguageModel:
    """Count all n-grams of up to `order` tokens in `docs`; the filter grows with their number.

    The filter's false positive rate is at most `error_rate`. Each factor of 80 below the default
    costs 12 more bits per n-gram. At a rate of 1 / vocabulary size, even a single occurrence of a
    rare word after a rare context gets its full weight.

    Every row is counted, including duplicates; a null or empty text adds one end token. With empty
    input the model has no vocabulary and scores every text 0. By default, `shards` is derived from
    the input size. More than `fan_out` shards need an extra shuffle, which does not change the
    model.
    """
    require(order >= 1, "order must be at least 1")
    require(0 < error_rate < 1, "error_rate must lie between 0 and 1")
    docs = ensure_materialized(docs.select(column(text_col).alias("text")))
    texts = select_texts(docs.withColumn("id", xxhash64("text")), "id", "text").select(
        "text"
    )
    shards = shards or count_parts(
        estimate_source_bytes(texts) * max(order - 1, 1), _SHARD_BYTES
    )
    stages = plan_shuffle_stages(shards, fan_out)
    count_fn = partial(_count_batches, order=order, ranges=stages[0])
    shards_df = build_shards(
        map_partitions(texts, count_fn, COUNT_SCHEMA), stages, error_rate
    )
    settings = {"order": lit(order), "error_rate": lit(error_rate)}
    return LanguageModel.of(stored(shards_df.withColumns(settings)))


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys and text offsets. Row `n - 1` holds the n-gram ending at each token."""
    words = Words.of(texts, lower=True)
    offsets = words.offsets + np.arange(len(texts) + 1)
    keys = np.empty((order, offsets[-1]), np.uint64)
    keys[0] = np.insert(words.hashes(), words.offsets[1:], _END_TOKEN_HASH)
    for row in range(1, order):
        keys[row] = combine_hashes(
            _lag_within_text(keys[row - 1], offsets, _END_TOKEN_HASH) + np.uint64(row),
            keys[0],
        )
    return keys, offsets


def _lag_within_text(
    values: np.ndarray, offsets: np.ndarray, default: np.integer
) -> np.ndarray:
    """Lag `values` by one token, using `default` for the first token of each text."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = default
    return shifted


def _count_batches(batches: Batches, order: int, ranges: int) -> Iterator[tuple]:
    for batch in rebatch_by_bytes(batches, "text", _COUNT_BATCH_BYTES):
        for row, keys in enumerate(_ngram_keys(batch["text"], order)[0]):
            yield partition_counts(
                *np.unique(keys, return_counts=True), row == 0, ranges
            )


def token_probabilities(
    texts: pa.Array, lookup_fn: Callable, smoothing: Smoothing
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's conditional probability and exact count, and the text offsets.

    `lookup_fn` takes sorted distinct keys and returns their levels and exact counts.
    """
    keys, offsets = _ngram_keys(texts, smoothing.order)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    levels, exact_counts = lookup_fn(unique_keys)
    levels = levels[inverse]
    exact_counts = exact_counts[inverse[0]]

    probability = (expected_counts(levels[0]) + 1) / smoothing.outcomes
    for row in range(1, smoothing.order):
        context_levels = _lag_within_text(levels[row - 1], offsets, levels[0, -1])
        # An n-gram is no more frequent than its prefix or suffix, which removes many false positives.
        levels[row] = np.minimum(
            levels[row], np.minimum(context_levels, levels[row - 1])
        )
        context_counts = expected_counts(context_levels)
        backoff = _BACKOFF_SCALE * np.maximum(context_counts, 1) ** _BACKOFF_POWER
        # Split half the budget uniformly and half by probability. Each level gets half the rest.
        budget = smoothing.false_mass * (probability + 1 / smoothing.vocabulary) / 2
        cap = np.ldexp(budget, -levels[row]) / false_positive_rates(
            levels[row], smoothing.error_rate
        )
        count_term = np.minimum(
            expected_counts(levels[row]) / (context_counts + backoff), cap
        )
        probability = count_term + backoff / (context_counts + backoff) * probability
    return np.minimum(probability, 1), exact_counts, offsets


def _score_batch(
    batch: pa.RecordBatch, lookup_fn: Callable, smoothing: Smoothing
) -> tuple:
    probability, exact_counts, offsets = token_probabilities(
        batch["text"], lookup_fn, smoothing
    )
    base_log_probs = np.log10((exact_counts + 1) / smoothing.outcomes)
    log_probs = np.log10(probability)
    sums = (
        np.add.reduceat(terms, offsets[:-1])
        for terms in (np.sign(exact_counts), base_log_probs, log_probs)
    )
    return batch["id"], np.diff(offsets), *sums


def _score_locally(
    batches: Batches, shared: Broadcast, smoothing: Smoothing
) -> Iterator[tuple]:
    for batch in rebatch_by_bytes(batches, "text", _SCORE_BATCH_BYTES):
        yield _score_batch(batch, ShardCounts(*shared.value).look_up, smoothing)


def _split_into_blocks(batches: Batches) -> Iterator[tuple]:
    for block_id, batch in numbered(
        rebatch_by_bytes(batches, "text", _SCORE_BATCH_BYTES)
    ):
        yield np.full(len(batch), block_id), batch["id"], batch["text"]


def _build_probes(block: Batches, order: int, ranges: int) -> Iterator[tuple]:
    batch = pa.concat_batches(list(block))
    yield partition_probes(
        _ngram_keys(batch["text"], order)[0], batch["block"][0].as_py(), ranges
    )


def _score_replies(
    block: pa.RecordBatch, replies: pa.RecordBatch, smoothing: Smoothing
) -> Iterator[tuple]:
    yield _score_batch(block, lambda _: read_replies(replies), smoothing)
