"""Mini-batches for several upcoming updates, sampled in one scan and cached per update.

Sampling a batch unpacks every point, however small the batch is. Sampling depends only on the seed
and the point id, never on the model, so one scan can sample the batches for many updates. Each
update then reads only its own points, with a task count sized to match.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import xxhash64

from clusterframe.functions import packing
from clusterframe.functions.arrays import from_matrix
from clusterframe.functions.draws import uniform_array
from clusterframe.operators.blocks import (
    BlockAggregate,
    PointBlocks,
    persist_blocks,
    slots_by_group,
)

# Maximum batches per scan. Their sampling fractions must also sum to at most 1 per group.
_MAX_BATCHES = 128

# Presampling costs an extra write of the batches, which is not worthwhile for fewer updates.
_MIN_UPDATES = 3

# Approximate number of coordinates a task buffers before packing, and later scores per update.
_TASK_VALUES = 1 << 20


class BatchSpec(NamedTuple):
    """A sample of `group`: the points whose uniform random value for `seed` is below `fraction`."""

    group: int
    fraction: float
    seed: int


class PresampledBatches:
    """A cache of batches presampled from `blocks`. Use as a context manager to release it.

    Lineage is preserved, so batches lost with an executor are recomputed with the same points.
    """

    def __init__(self, blocks: PointBlocks):
        self._blocks = blocks
        self._drawn: PointBlocks | None = None
        self._slots: dict[BatchSpec, int] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._release()

    def holds(self, batches: Iterable[BatchSpec]) -> bool:
        """Return whether all `batches` are cached."""
        return all(batch in self._slots for batch in batches)

    def draw(self, updates: Iterable[Sequence[BatchSpec]]) -> None:
        """Replace the cache with batches for as many `updates` as fit, unless too few do."""
        selected, num_updates = self._fitting(updates)
        if num_updates < _MIN_UPDATES:
            return
        self._release()
        blocks = self._blocks
        sizes = [
            math.ceil(batch.fraction * blocks.sizes[batch.group]) for batch in selected
        ]
        source_df = blocks.of_groups(batch.group for batch in selected).drop("kept")
        frame = source_df.mapInArrow(
            partial(_sample_blocks, selected), packing.BLOCK_SCHEMA
        )
        num_tasks = math.ceil(sum(sizes) / num_updates * blocks.dim / _TASK_VALUES)
        num_tasks = max(num_tasks, blocks.spark.sparkContext.defaultParallelism)
        if 2 * num_tasks <= blocks.tasks:
            frame = frame.repartition(num_tasks, xxhash64("ids"))
        else:
            num_tasks = blocks.tasks
        persist_blocks(frame)
        self._drawn = replace(
            blocks, frame=frame, sizes=dict(enumerate(sizes)), tasks=num_tasks
        )
        self._slots = {batch: slot for slot, batch in enumerate(selected)}

    def totals(
        self, batches: Sequence[BatchSpec], aggregates: Sequence[BlockAggregate]
    ) -> list[np.ndarray]:
        """Sum each aggregate over its batch, returning zeros for an empty batch."""
        pairs = zip(batches, aggregates, strict=True)
        sums = self._drawn.totals(
            [agg._replace(group=self._slots[batch]) for batch, agg in pairs]
        )
        return [
            np.zeros((agg.rows, agg.width)) + total
            for agg, total in zip(aggregates, sums)
        ]

    def _fitting(
        self, updates: Iterable[Sequence[BatchSpec]]
    ) -> tuple[list[BatchSpec], int]:
        """Return (distinct batches, update count) for the leading updates that fit in one scan."""
        selected, fractions, num_updates = {}, defaultdict(list), 0
        for batches in updates:
            new_batches = [
                batch for batch in dict.fromkeys(batches) if batch not in selected
            ]
            for batch in new_batches:
                fractions[batch.group].append(batch.fraction)
            if (
                len(selected) + len(new_batches) > _MAX_BATCHES
                or max(map(math.fsum, fractions.values())) > 1
            ):
                break
            selected |= dict.fromkeys(new_batches)
            num_updates += 1
        return list(selected), num_updates

    def _release(self) -> None:
        if self._drawn:
            self._drawn.release()
        self._drawn, self._slots = None, {}


def _sample_blocks(
    wanted: Sequence[BatchSpec], rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample and pack the batches, using each batch's index in `wanted` as its block group."""
    return packing.pack_batches(_coalesce_into_blocks(_sample_points(wanted, rows)))


def _sample_points(
    wanted: Sequence[BatchSpec], rows: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    group_slots = slots_by_group(wanted)
    for block in map(packing.unpack, packing.iter_packed_rows(rows)):
        for slot in group_slots[block.group]:
            _, fraction, seed = wanted[slot]
            indices = np.flatnonzero(uniform_array(block.ids, seed) < fraction)
            slots = np.full(len(indices), slot)
            yield block.vectors_of(indices), block.ids[indices], block.weights[
                indices
            ], slots


def _coalesce_into_blocks(samples: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Concatenate samples from many blocks so that even tiny batches pack into full blocks."""

    def concat_samples(chunks: list[tuple]) -> pa.RecordBatch:
        vectors, *other_columns = map(np.concatenate, zip(*chunks))
        return pa.record_batch(
            [from_matrix(vectors), *other_columns], ["vector", "id", "weight", "group"]
        )

    buffer, num_values = [], 0
    for sample in samples:
        buffer.append(sample)
        num_values += sample[0].size
        if num_values >= _TASK_VALUES:
            yield concat_samples(buffer)
            buffer, num_values = [], 0
    if num_values:
        yield concat_samples(buffer)
