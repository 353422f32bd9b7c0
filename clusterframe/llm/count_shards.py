"""Range-partitioned counts of 64-bit keys, with one Bloom filter per shard.

Counts and probes are shuffled as one row per batch and key range. With millions of shards each row
would hold a single key, so a batch is partitioned into a bounded number of ranges. An intermediate
stage merges the rows from many batches for each range and repartitions them into finer ranges.
`steps` lists the number of ranges at each stage, ending with the number of shards.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, octet_length

from clusterframe.llm.count_filter import PROBE_ERROR, build_filter, probe_levels
from clusterframe.llm.support.batches import (
    Batches,
    to_list_array,
    repartition_by_keys,
    flat,
    map_cogroups,
    map_partitions,
    map_shards,
    lengths_to_offsets,
    rebatch_by_bytes,
    run_starts,
)
from clusterframe.llm.support.compression import compress, decompress
from clusterframe.llm.support.words import shard_runs

COUNT_SCHEMA = "shard int, are_words boolean, keys array<long>, counts array<int>"
PROBE_SCHEMA = "shard int, block long, gaps binary"

_SUM_SCHEMA = "shard int, are_words boolean, keys array<long>, counts array<long>"
_SHARD_SCHEMA = (
    "shard int, cells binary, words binary, counts binary, tokens long, types long"
)
_BUNDLE_SCHEMA = "shard int, block long, askers array<long>, gaps array<binary>"
_REPLY_SCHEMA = "shard int, block long, reply binary"

# Batch sizes for merging keys and for bundling probes.
_MERGE_BATCH_BYTES = 8 << 20
_BUNDLE_BYTES = 8 << 20

_EMPTY_COUNTS = np.empty(0, np.uint64), np.empty(0, np.int64)


class ShardCounts(NamedTuple):
    """In-memory filters, sorted word keys and exact word counts for consecutive shards."""

    cells: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_shard(cls, cells: bytes, words: bytes, counts: bytes) -> Self:
        """Deserialize one row of the shard table."""
        cells = np.frombuffer(cells, np.uint64)
        words = np.frombuffer(words, np.uint64)
        return cls(
            cells, np.array([0, len(cells)]), words, np.frombuffer(counts, np.int64)
        )

    @classmethod
    def gather(cls, shards: DataFrame, count_type: np.dtype) -> Self:
        """Collect all shards to the driver, one partition at a time.

        The caller must check that they fit in memory.
        """
        sizes = np.array(
            sorted(shards.select("shard", "filter_bytes", "types").collect())
        )
        bounds = lengths_to_offsets(sizes[:, 1] // 8)
        word_bounds = lengths_to_offsets(sizes[:, 2])
        cells = np.empty(bounds[-1], np.uint64)
        words = np.empty(word_bounds[-1], np.uint64)
        counts = np.empty(word_bounds[-1], count_type)
        for row in shards.toLocalIterator():
            shard = cls.of_shard(row.cells, row.words, row.counts)
            cells[slice(*bounds[row.shard : row.shard + 2])] = shard.cells
            word_slice = slice(*word_bounds[row.shard : row.shard + 2])
            words[word_slice], counts[word_slice] = shard.words, shard.counts
        return cls(cells, bounds, words, counts)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's filter level and exact count (0 unless the key is a known word)."""
        exact_counts = np.zeros(len(keys), np.int64)
        if len(self.words):
            indices = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
            found = self.words[indices] == keys
            exact_counts[found] = self.counts[indices[found]]
        return probe_levels(self.cells, self.bounds, keys), exact_counts


def partition_counts(
    keys: np.ndarray, counts: np.ndarray, are_words: bool, ranges: int
) -> tuple:
    """Range-partition sorted, distinct `keys` and their counts into `COUNT_SCHEMA` rows."""
    shard_ids, offsets = shard_runs(keys, ranges)
    list_columns = to_list_array(keys.view(np.int64), offsets), to_list_array(
        counts, offsets
    )
    return shard_ids, np.full(len(shard_ids), are_words), *list_columns


def build_shards(
    counts_df: DataFrame, steps: Sequence[int], error_rate: float = PROBE_ERROR
) -> DataFrame:
    """Build one row per shard, including empty shards, from counts in `steps[0]` key ranges."""
    num_ranges, *remaining_steps = steps
    if remaining_steps:
        repartition = partial(_repartition_counts, ranges=remaining_steps[0])
        repartitioned = map_shards(
            counts_df, "shard", repartition, _SUM_SCHEMA, num_ranges
        )
        return build_shards(repartitioned, remaining_steps, error_rate)
    shard_ids = counts_df.sparkSession.range(num_ranges).select(
        col("id").cast("int").alias("shard")
    )
    counts_df = counts_df.unionByName(shard_ids, allowMissingColumns=True)
    build = partial(_build_shard, error_rate=error_rate)
    shards = map_shards(counts_df, "shard", build, _SHARD_SCHEMA, num_ranges)
    return shards.withColumn("filter_bytes", octet_length("cells"))


def partition_probes(keys: np.ndarray, block: int, ranges: int) -> tuple:
    """Deduplicate and range-partition `keys` into `PROBE_SCHEMA` rows, delta-encoded to save space."""
    keys = _distinct(keys)
    shard_ids, offsets = shard_runs(keys, ranges)
    deltas = [
        compress(np.diff(shard_keys, prepend=np.uint64(0)))
        for shard_keys in np.split(keys, offsets[1:-1])
    ]
    return shard_ids, np.full(len(shard_ids), block), deltas


def answer_probes(
    shards: DataFrame, probes: DataFrame, steps: Sequence[int], num_tasks: int
) -> DataFrame:
    """Look up probes that are partitioned into `steps[0]` key ranges.

    The replies are repartitioned by block into `num_tasks` partitions.
    """
    num_ranges, *remaining_steps = steps
    order = [asc_nulls_first("block")]
    if remaining_steps:
        bundles = map_shards(
            probes, "shard", _bundle_probes, _BUNDLE_SCHEMA, num_ranges, order
        )
        bundles = repartition_by_keys(bundles, ["block"], num_tasks)
        next_probes = map_partitions(
            bundles,
            partial(_repartition_probes, ranges=remaining_steps[0]),
            PROBE_SCHEMA,
        )
        bundle_replies = answer_probes(shards, next_probes, remaining_steps, num_tasks)
        replies = map_cogroups(
            bundles, bundle_replies, ["block"], _unbundle_replies, _REPLY_SCHEMA
        )
    else:
        filters = shards.select("shard", "cells", "words", "counts")
        filters_and_probes = filters.unionByName(probes, allowMissingColumns=True)
        replies = map_shards(
            filters_and_probes,
            "shard",
            _answer_shard_probes,
            _REPLY_SCHEMA,
            num_ranges,
            order,
        )
    return repartition_by_keys(replies, ["block"], num_tasks)


def read_replies(replies: pa.RecordBatch) -> np.ndarray:
    """Return a two-row array of the levels and exact counts for one block's sorted, distinct keys."""
    payloads = map(decompress, replies.sort_by("shard")["reply"].to_pylist())
    return np.hstack([np.array(payload, np.int64) for payload in payloads])


def _repartition_counts(batches: Batches, ranges: int) -> Iterator[tuple]:
    for batch in rebatch_by_bytes(batches, "keys", _MERGE_BATCH_BYTES):
        for are_words in (True, False):
            yield partition_counts(
                *_merge_counts(*_EMPTY_COUNTS, batch, are_words), are_words, ranges
            )


def _build_shard(batches: Batches, error_rate: float) -> Iterator[tuple]:
    word_counts = ngram_counts = _EMPTY_COUNTS
    for batch in rebatch_by_bytes(batches, "keys", _MERGE_BATCH_BYTES):
        shard_id = batch["shard"][:1]
        word_counts = _merge_counts(*word_counts, batch, are_words=True)
        ngram_counts = _merge_counts(*ngram_counts, batch, are_words=False)
    keys, counts = word_counts
    cells = build_filter(
        *map(np.concatenate, zip(word_counts, ngram_counts)), error_rate
    )
    binary_columns = ([values.tobytes()] for values in (cells, keys, counts))
    yield shard_id, *binary_columns, [counts.sum()], [len(keys)]


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, batch: pa.RecordBatch, are_words: bool
) -> tuple[np.ndarray, np.ndarray]:
    new_rows = batch.filter(pc.equal(batch["are_words"], are_words))
    keys = np.concatenate([keys, flat(new_rows["keys"]).view(np.uint64)])
    order = np.argsort(keys)
    keys = keys[order]
    counts = np.concatenate([counts, flat(new_rows["counts"])])[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts, starts)


def _answer_shard_probes(batches: Batches) -> Iterator[tuple]:
    """Load the shard from the group's first row, then look up the probes batch by batch."""
    shard = None
    for batch in batches:
        if shard is None:
            shard = ShardCounts.of_shard(
                **batch[:1].select(["cells", "words", "counts"]).to_pylist()[0]
            )
            batch = batch[1:]
        if len(batch):
            yield batch["shard"], batch["block"], _encode_replies(
                batch["gaps"], shard.look_up
            )


def _bundle_probes(probes: Batches) -> Iterator[tuple]:
    """Combine many blocks' probes for one key range into bundles, each with a new block id."""
    for bundle_index, batch in enumerate(
        rebatch_by_bytes(probes, "gaps", _BUNDLE_BYTES)
    ):
        shard_id = batch["shard"][0].as_py()
        offsets = np.array([0, len(batch)])
        list_columns = to_list_array(batch["block"], offsets), to_list_array(
            batch["gaps"], offsets
        )
        yield [shard_id], [shard_id << 32 | bundle_index], *list_columns


def _repartition_probes(bundles: Batches, ranges: int) -> Iterator[tuple]:
    for batch in bundles:
        for block, deltas in zip(batch["block"].to_pylist(), batch["gaps"]):
            yield partition_probes(
                np.concatenate(_decode_probe_keys(deltas.values)), block, ranges
            )


def _unbundle_replies(
    bundle: pa.RecordBatch, replies: pa.RecordBatch
) -> Iterator[tuple]:
    results = read_replies(replies)
    source_blocks = bundle["askers"].flatten()

    def look_up(keys: np.ndarray) -> np.ndarray:
        return results[:, np.searchsorted(_distinct(keys), keys)]

    shard_ids = pa.repeat(bundle["shard"][0], len(source_blocks))
    yield shard_ids, source_blocks, _encode_replies(bundle["gaps"].flatten(), look_up)


def _encode_replies(deltas: pa.Array, look_up: Callable) -> list[bytes]:
    """Return compressed levels and exact counts for each payload of delta-encoded keys."""
    keys = _decode_probe_keys(deltas)
    results = np.stack(look_up(np.concatenate(keys)))
    split_indices = lengths_to_offsets(list(map(len, keys)))[1:-1]
    return [compress(*reply) for reply in np.split(results, split_indices, axis=1)]


def _decode_probe_keys(deltas: pa.Array) -> list[np.ndarray]:
    return [np.cumsum(*decompress(payload)) for payload in deltas.to_pylist()]


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys, axis=None)
    return keys[run_starts(keys)]
