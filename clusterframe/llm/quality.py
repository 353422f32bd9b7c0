"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Features are n-grams of words and of word shapes, valued at the square root of their relative
frequency. Shards of the examples are trained in parallel with the per-coordinate updates of
McMahan et al. (2013), and their optimizer states are averaged after every pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, xxhash64

from clusterframe.errors import require
from clusterframe.functions.arrays import nondeterministic_arrow_udf
from clusterframe.llm.support.batches import (
    Batches,
    limit_arrow_batches,
    map_shards,
    rebatch_by_bytes,
)
from clusterframe.llm.support.scopes import tidy
from clusterframe.llm.support.tables import (
    column,
    count_parts,
    ensure_materialized,
    stored,
    text_or_empty,
)
from clusterframe.llm.support.words import Words, mix64, rolling_hashes, assign_shards
from clusterframe.sources.small import broadcast_if_small

_BATCH_BYTES = 1 << 20

# Every task holds the full model in memory: 32 MB of weights at this limit.
_MAX_BITS = 22


@dataclass(frozen=True)
class Ftrl:
    """L1/L2 penalties and the learning rate `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.005
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the sums of adjusted gradients `z` and squared gradients `n`."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class _Features(NamedTuple):
    """CSR feature matrix: text `t` has the `indices` and `values` at `offsets[t]:offsets[t + 1]`."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """One weight per hash bucket for n-grams of up to `ngrams` words. Index 0 is the bias."""

    weights: np.ndarray
    ngrams: int

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add the predicted probability of label 1 to `docs` as `output_col`, without a shuffle.

        The score depends only on the full text, so identical texts get identical scores. Null or
        empty text is scored by the bias alone. All rows and columns are preserved, except that an
        existing `output_col` is overwritten.
        """
        limit_arrow_batches(docs.sparkSession)
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        ngrams = self.ngrams

        @nondeterministic_arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            margins = [np.empty(0)]
            for batch in rebatch_by_bytes(
                [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
            ):
                indices, values, offsets = _extract_features(
                    batch["text"], len(broadcast_weights.value), ngrams
                )
                margins.append(
                    np.add.reduceat(
                        broadcast_weights.value[indices] * values, offsets[:-1]
                    )
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        return docs.withColumn(output_col, predict_probability(text_or_empty(text_col)))


@tidy
def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 20_000,
    shard_examples: int = 1_000,
    passes: int = 4,
    ngrams: int = 2,
    bits: int = 18,
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model to predict the binary `label_col` of `labels` from `docs`, joined on id.

    At most `max_examples` labelled documents are sampled, by a hash of their ids. Null ids and
    labels other than 0 and 1 are dropped. Duplicate ids collapse to one example with the mean label
    and the lexicographically greatest text. Null text is treated as empty. With no examples, every
    text scores 0.5. The model does not depend on how the inputs are partitioned.
    """
    require(1 <= bits <= _MAX_BITS, f"bits must lie between 1 and {_MAX_BITS}")
    texts = docs.select(column(id_col).cast("long"), text_or_empty(text_col)).toDF(
        "id", "text"
    )
    numeric_labels = labels.select(
        column(id_col).cast("long"), column(label_col).cast("double")
    )
    examples = stored(
        _sample_examples(
            ensure_materialized(texts), numeric_labels.toDF("id", "label"), max_examples
        )
    )
    num_shards = count_parts(examples.count(), shard_examples)

    state = np.zeros((2, 1 << bits), np.float32)
    for epoch in range(passes):
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
        shuffle_key = xxhash64(lit(epoch), "id")
        shard_states = map_shards(
            examples.withColumn("shard", pmod(shuffle_key, lit(num_shards))),
            "shard",
            partial(_train_shard, start=broadcast_state, ngrams=ngrams, ftrl=ftrl),
            "part int, shard long, state binary",
            num_shards,
            order=[shuffle_key],
        )
        mean_states = map_shards(
            shard_states,
            "part",
            _average_shard_params,
            "part int, state binary",
            2,
            order=["shard"],
        )
        for row in mean_states.collect():
            state[row.part] = np.frombuffer(row.state, np.float32)
        broadcast_state.destroy()
    return QualityModel(ftrl.weights(*state), ngrams)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labels before joining the texts, so that only the sampled texts are shuffled."""
    labels = (
        labels.filter("label IN (0, 1)").groupBy("id").agg(avg("label").alias("label"))
    )
    matched_labels = labels.join(texts.select("id").distinct(), "id")
    sampled_labels = matched_labels.orderBy(xxhash64("id")).limit(max_examples)
    joined = texts.join(broadcast_if_small(sampled_labels), "id")
    return joined.groupBy("id", "label").agg(F.max("text").alias("text"))


def _train_shard(
    batches: Batches, start: Broadcast, ngrams: int, ftrl: Ftrl
) -> Iterator[tuple]:
    """Apply one FTRL update per example in a shard and yield the resulting state."""
    state = start.value.astype(np.float64)
    z, n = state
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        shard = batch["shard"][0].as_py()
        features = _extract_features(batch["text"], len(z), ngrams)
        for label, (begin, end) in zip(
            batch["label"].to_numpy(), pairwise(features.offsets)
        ):
            indices = features.indices[begin:end]
            values = features.values[begin:end]
            old_n = n[indices]
            weights = ftrl.weights(z[indices], old_n)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            n[indices] = new_n = old_n + gradient**2
            z[indices] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / ftrl.alpha * weights
            )
    yield [0, 1], [shard] * 2, [sums.astype(np.float32).tobytes() for sums in state]


def _average_shard_params(batches: Batches) -> Iterator[tuple]:
    """Average `z` or `n` across shards, so that only one model is collected to the driver."""
    total, count = 0.0, 0
    for batch in batches:
        for state in batch["state"]:
            total += np.frombuffer(state.as_buffer(), np.float32).astype(np.float64)
        count += len(batch)
    yield batch["part"][:1], [(total / count).astype(np.float32).tobytes()]


def _extract_features(texts: pa.Array, buckets: int, ngrams: int) -> _Features:
    words = Words.of(texts)
    hashes = words.hashes()
    shapes = _word_shape_features(words, hashes)
    flat_indices = [np.arange(len(texts)) * buckets]
    for length in range(1, ngrams + 1):
        window_starts, row_indices = words.windows(length)
        for tokens in (hashes, shapes):
            indices = 1 + assign_shards(
                rolling_hashes(tokens, length)[window_starts], buckets - 1
            )
            flat_indices.append(row_indices * buckets + indices)
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    row_indices, indices = np.divmod(flat_indices, buckets)
    values = np.sqrt(counts / np.bincount(row_indices, counts)[row_indices])
    bias_positions = np.flatnonzero(indices == 0)
    values[bias_positions] = 1
    return _Features(indices, values, np.append(bias_positions, len(flat_indices)))


def _word_shape_features(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last character classes and whether it repeats the previous word.

    These features generalise to words not seen in training.
    """
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09", b"\x80\xff"):
        char_classes[first : last + 1] = first
    is_repeat = np.append(hashes == np.roll(hashes, 1), False)
    is_repeat[words.offsets] = False
    boundary_classes = (
        char_classes[words.data[words.starts]] << 9
        | char_classes[words.data[words.ends - 1]] << 1
    )
    return mix64(boundary_classes | is_repeat[:-1])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
