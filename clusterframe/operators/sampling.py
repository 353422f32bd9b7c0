"""Single-scan bottom-k sampling by random key, used by all seeding methods."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from clusterframe.functions.arrays import from_matrix, to_matrix
from clusterframe.functions.draws import uniform_array
from clusterframe.functions.packing import Block
from clusterframe.operators.blocks import PointBlocks, slots_by_group
from clusterframe.sources.small import (
    max_broadcast_rows,
    require_within_broadcast_limit,
)

_SCHEMA = (
    "slot long, key double, id long, weight double, vector array<double>, mass double"
)

# Per-task samples are merged on the executors with a fan-in of about _MERGE_FAN_IN, until they
# total at most _MAX_UNMERGED_POINTS points or only one sample per request remains.
_MERGE_FAN_IN = 256
_MAX_UNMERGED_POINTS = 10_000


class SampleRequest(NamedTuple):
    """A request for the `size` points of a group that have the lowest keys.

    `keys` maps a block to one key per point (infinite for ineligible points) and the block's
    contribution to the total mass, which must be 0 if no point is eligible.
    """

    group: int
    size: int
    keys: Callable[[Block], tuple[np.ndarray, float]]

    @classmethod
    def uniform(cls, group: int, size: int, seed: int) -> Self:
        """Create a request for a uniform sample without replacement."""
        return cls(group, size, lambda block: (uniform_array(block.ids, seed), 0.0))


class Sample(NamedTuple):
    """Sampled points sorted by key, with the total mass of the source population."""

    keys: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    mass: float

    def take(self, rows: np.ndarray) -> Self:
        """Select the given rows, preserving the total mass."""
        return type(self)(*(column[rows] for column in self[:-1]), self.mass)

    def lowest(self, size: int) -> Self:
        """Return the `size` points with the lowest keys, breaking ties by lowest id."""
        return self.take(np.lexsort((self.ids, self.keys))[:size])


def draw_samples(blocks: PointBlocks, draws: Sequence[SampleRequest]) -> list[Sample]:
    """Draw all requested samples in one scan. No task emits more points than requested."""
    blocks.require_ids()
    max_size = max(request.size for request in draws)
    require_within_broadcast_limit(blocks.spark, max_size, "points to draw", blocks.dim)
    group_slots = slots_by_group(draws)

    def sample_partition(task_blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        reservoirs = [_Reservoir(request) for request in draws]
        for block in task_blocks:
            for slot in group_slots[block.group]:
                reservoirs[slot].consider(block)
        for slot, reservoir in enumerate(reservoirs):
            if reservoir.count:
                yield _to_record_batch(slot, reservoir.sample())

    max_points = min(_MAX_UNMERGED_POINTS, max_broadcast_rows(blocks.spark, blocks.dim))
    merge = partial(_tree_merge_samples, draws, blocks.tasks, max_points)
    table = blocks.scan(group_slots, sample_partition, _SCHEMA, merge)
    slots = table["slot"].to_numpy()
    masses = table["mass"].to_numpy()
    columns = [table[name].to_numpy() for name in ("key", "id", "weight")]
    collected = Sample(
        *columns, to_matrix(table["vector"]).reshape(-1, blocks.dim), 0.0
    )
    end_offsets = np.bincount(slots, minlength=len(draws)).cumsum()
    rows_by_slot = np.split(np.argsort(slots, kind="stable"), end_offsets[:-1])
    return [
        collected.take(rows)
        .lowest(request.size)
        ._replace(mass=float(masses[rows].sum()))
        for request, rows in zip(draws, rows_by_slot)
    ]


class _Reservoir:
    """A per-task buffer of the points that may still be in a request's bottom-k sample."""

    def __init__(self, request: SampleRequest):
        self.count = 0
        self._draw = request
        self._pieces: list[Sample] = []
        self._mass = 0.0
        self._cutoff = np.finfo(np.float64).max

    def consider(self, block: Block) -> None:
        keys, mass = self._draw.keys(block)
        candidate_rows, size = np.flatnonzero(keys <= self._cutoff), self._draw.size
        if len(candidate_rows) > size:
            self._cutoff = np.partition(keys[candidate_rows], size - 1)[size - 1]
            candidate_rows = candidate_rows[keys[candidate_rows] <= self._cutoff]
        columns = (
            column[candidate_rows] for column in (keys, block.ids, block.weights)
        )
        self._pieces.append(Sample(*columns, block.vectors_of(candidate_rows), mass))
        self._mass += mass
        self.count += len(candidate_rows)
        if self.count >= 2 * self._draw.size:
            bottom_k = self.sample()
            self._pieces, self._cutoff, self.count = (
                [bottom_k],
                bottom_k.keys[-1],
                self._draw.size,
            )

    def sample(self) -> Sample:
        columns = map(np.concatenate, zip(*(chunk[:-1] for chunk in self._pieces)))
        return Sample(*columns, self._mass).lowest(self._draw.size)


def _to_record_batch(slot: int, sample: Sample) -> pa.RecordBatch:
    """Build one row per point. The mass is stored in the first row, which is filtered out last."""
    mass = np.zeros(len(sample.ids))
    mass[0] = sample.mass
    columns = [np.full(len(mass), slot), *sample[:3], from_matrix(sample.vectors), mass]
    return pa.record_batch(columns, ["slot", "key", "id", "weight", "vector", "mass"])


def _tree_merge_samples(
    draws: Sequence[SampleRequest], tasks: int, max_points: int, samples: DataFrame
) -> DataFrame:
    """Tree-merge the per-task samples until the result is small enough to collect."""
    max_branches = max(1, max_points // sum(request.size for request in draws))
    if tasks <= max_branches:
        return samples
    sample_size = expr(
        f"array({', '.join(str(request.size) for request in draws)})[slot]"
    )
    samples = samples.withColumn("branch", spark_partition_id())
    branch_window = Window.partitionBy("slot", "branch")
    mass = when(col("place") == 1, F.sum("mass").over(branch_window)).otherwise(0)
    while tasks > max_branches:
        tasks = -(-tasks // _MERGE_FAN_IN)
        samples = (
            samples.withColumn("branch", pmod(F.hash("branch"), lit(tasks)))
            .withColumn("place", row_number().over(branch_window.orderBy("key", "id")))
            .withColumn("mass", mass)
            .filter(col("place") <= sample_size)
        )
    return samples
