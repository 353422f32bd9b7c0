"""Find candidate duplicate spans and the earlier documents to compare them with.

Word windows are sharded by fingerprint. A window whose fingerprint also occurs in a document with a
smaller id is a repeat of that source document. Each batch is deduplicated this way before the
shuffle, so even a window shared by a third of the corpus is shuffled only once per batch.

Windows are stored as the columns of a matrix with rows (fingerprint, id, first word). Repeats hold
the source id instead of the fingerprint. Both are shuffled as compressed payloads, one per batch
and shard.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from clusterframe.llm.support.batches import (
    Batches,
    map_partitions,
    map_shards,
    numbered,
    rebatch_by_bytes,
    run_starts,
)
from clusterframe.llm.support.compression import compress, decompress
from clusterframe.llm.support.tables import plan_shuffle_stages, estimate_num_tasks
from clusterframe.llm.support.words import (
    Words,
    combine_hashes,
    rolling_hashes,
    assign_shards,
)

# On-disk input bytes per window shard and per repeat shard.
_WINDOW_SHARD_BYTES = 4 << 20
_REPEAT_SHARD_BYTES = 32 << 20

# Maximum number of shards a batch is split into, to avoid tiny payloads. Higher shard counts use
# multiple shuffle stages.
_FAN_OUT = 16_384

_TEXT_BYTES = 4 << 20
_PAYLOAD_BYTES = 12 << 20

# Windows that a document shares with the same source are merged within buckets of this many words.
_SPAN_WORDS = 256

_PAYLOAD_SCHEMA = "shard int, batch long, windows binary, repeats binary"
_CANDIDATE_SPAN_SCHEMA = "id long, source long, first int, last int"


def find_candidate_spans(texts_df: DataFrame, window: int) -> DataFrame:
    """Return `(id, source, first, last)` spans containing windows that may also occur in `source`.

    Every window that occurs under a smaller id is covered by a span with such an id as its source.
    """
    shard_counts = plan_shuffle_stages(
        estimate_num_tasks(texts_df, _WINDOW_SHARD_BYTES), _FAN_OUT
    )
    payloads_df = map_partitions(
        texts_df,
        partial(_emit_window_hashes, window=window, shards=shard_counts[0]),
        _PAYLOAD_SCHEMA,
    )
    for input_shards, output_shards in pairwise(shard_counts):
        shard_fn = partial(_deduplicate_and_reshard, shards=output_shards)
        payloads_df = map_shards(
            payloads_df,
            "shard",
            shard_fn,
            _PAYLOAD_SCHEMA,
            input_shards,
            order=["batch"],
        )

    shards = estimate_num_tasks(texts_df, _REPEAT_SHARD_BYTES)
    shard_fn = partial(_find_repeats, shards=shards)
    schema = "shard int, repeats binary"
    repeats_df = map_shards(
        payloads_df, "shard", shard_fn, schema, shard_counts[-1], order=["batch"]
    )
    spans_df = map_shards(
        repeats_df, "shard", _merge_repeats_into_spans, _CANDIDATE_SPAN_SCHEMA, shards
    )
    span_groups = spans_df.groupBy("id", "source", floor(col("first") / _SPAN_WORDS))
    merged_df = span_groups.agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return merged_df.select("id", "source", "first", "last")


def _emit_window_hashes(batches: Batches, window: int, shards: int) -> Iterator[tuple]:
    for batch_id, batch in numbered(rebatch_by_bytes(batches, "text", _TEXT_BYTES)):
        words = Words.of(batch["text"])
        starts, rows = words.windows(window)
        hashes = rolling_hashes(words.hashes(), window)[starts].view(np.int64)
        windows = np.stack(
            [hashes, batch["id"].to_numpy()[rows], starts - words.offsets[rows]]
        )
        yield _build_payloads(batch_id, *_deduplicate_windows(windows), shards)


def _deduplicate_and_reshard(batches: Batches, shards: int) -> Iterator[tuple]:
    for batch_id, batch in numbered(
        rebatch_by_bytes(batches, "windows", _PAYLOAD_BYTES)
    ):
        windows, repeats = _deduplicate_windows(_decompress_payloads(batch["windows"]))
        yield _build_payloads(
            batch_id,
            windows,
            np.hstack([repeats, _decompress_payloads(batch["repeats"])]),
            shards,
        )


def _find_repeats(batches: Batches, shards: int) -> Iterator[tuple]:
    earliest = np.empty((3, 0), np.int64)
    for batch in rebatch_by_bytes(batches, "windows", _PAYLOAD_BYTES):
        earliest, repeats = _deduplicate_windows(
            np.hstack([earliest, _decompress_payloads(batch["windows"])])
        )
        repeats = np.hstack([repeats, _decompress_payloads(batch["repeats"])])
        yield _partition_by_shard(
            repeats, combine_hashes(*repeats[:2].view(np.uint64)), shards
        )


def _merge_repeats_into_spans(batches: Batches) -> Iterator[tuple]:
    for batch in rebatch_by_bytes(batches, "repeats", 2 << 20):
        repeats = _decompress_payloads(batch["repeats"])
        source_ids, ids, starts = repeats.take(np.lexsort(repeats[::-1]), axis=1)
        runs = run_starts(ids, source_ids, starts // _SPAN_WORDS)
        yield ids[runs], source_ids[runs], starts[runs], np.maximum.reduceat(
            starts, runs
        )


def _deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows with the smallest id for each fingerprint, and the rest as repeats."""
    hashes, ids, _ = windows
    order = np.argsort(hashes)
    runs = run_starts(hashes[order])
    source_ids = np.empty_like(ids)
    source_ids[order] = np.minimum.reduceat(ids[order], runs).repeat(
        np.diff(runs, append=len(ids))
    )
    repeats = windows.compress(source_ids < ids, axis=1)
    repeats[0] = source_ids[source_ids < ids]
    return windows.compress(source_ids == ids, axis=1), repeats


def _build_payloads(
    batch_id: int, windows: np.ndarray, repeats: np.ndarray, shards: int
) -> tuple:
    """Partition windows into per-shard payloads and spread the known repeats evenly across them."""
    shard_ids, window_payloads = _partition_by_shard(
        windows, windows[0].view(np.uint64), shards
    )
    offsets = np.linspace(0, repeats.shape[1], len(shard_ids) + 1).astype(np.int64)
    repeat_payloads = [
        _compress_matrix(repeats[:, start:stop]) for start, stop in pairwise(offsets)
    ]
    return (
        shard_ids,
        np.full(len(shard_ids), batch_id),
        window_payloads,
        repeat_payloads,
    )


def _partition_by_shard(
    matrix: np.ndarray, hashes: np.ndarray, shards: int
) -> tuple[np.ndarray, list[bytes]]:
    """Partition the matrix columns by hash, returning shard ids and their compressed payloads.

    Text order is preserved within each shard because it compresses best.
    """
    shard_ids = assign_shards(hashes, shards)
    order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    shard_ids, matrix = shard_ids[order], matrix.take(order, axis=1)
    starts = run_starts(shard_ids)
    runs = pairwise([*starts, len(shard_ids)])
    return shard_ids[starts], [
        _compress_matrix(matrix[:, start:stop]) for start, stop in runs
    ]


def _compress_matrix(matrix: np.ndarray) -> bytes:
    return compress(*matrix.view(np.uint64)) if matrix.size else b""


def _decompress_payloads(payloads: pa.Array) -> np.ndarray:
    matrices = [
        np.array(decompress(payload), np.uint64)
        for payload in payloads.to_pylist()
        if payload
    ]
    return np.hstack([np.empty((3, 0), np.uint64), *matrices]).view(np.int64)
