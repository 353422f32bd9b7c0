"""The sampling phase of k-means|| (Bahmani et al., 2012), with one scan per sampling round.

A point is selected if u < l * dist2 / total, i.e. if its key u / dist2 is below l / total. The keys
do not depend on the total, so a single scan finds both the total and the points with the lowest
keys. Each distinct vector is compared only with candidates near its spatial cell. In long runs on
large tables, its nearest candidate is cached every few rounds, so only newer ones are searched.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from clusterframe.errors import require
from clusterframe.functions.draws import (
    DEFAULT_SEED,
    derive_seed,
    require_ids,
    uniform,
    uniform_array,
)
from clusterframe.functions.newcomers import NearestCentroids, NewcomerSearch
from clusterframe.functions.packing import Block
from clusterframe.functions.race import first_pick_seed, time_left
from clusterframe.model import Centroids
from clusterframe.operators.blocks import BlockAggregate, PointBlocks
from clusterframe.operators.sampling import SampleRequest, Sample, draw_samples
from clusterframe.operators.scoring import nearest_distance
from clusterframe.operators.seeding.settings import Seeding
from clusterframe.sources.small import require_within_broadcast_limit

_MAX_EMPTY_ATTEMPTS = 200

# Safety margin: a scan fetches this many standard deviations above the expected sample size.
_SPARE_DEVIATIONS = 6

# Caching the nearest candidates copies the cached blocks, so it is only worthwhile given a minimum
# number of rounds since the last refresh, rounds remaining and points per core.
_ROUNDS_PER_NOTE = 4
_ROUNDS_AFTER_NOTE = 2
_NOTED_POINTS_PER_CORE = 100_000

# Cache one run per this many dimensions, keeping the cache columns much smaller than the vectors.
_DIMS_PER_CACHE_ENTRY = 6


class Candidates(NamedTuple):
    """Distinct vectors in lexicographic order, each with its round and assigned point count."""

    vectors: np.ndarray
    round_nos: np.ndarray
    weights: np.ndarray


def oversample_round(
    points: DataFrame,
    centroids: DataFrame | Centroids,
    oversampling: float,
    round_no: int = 1,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    features_col: str = "features",
) -> DataFrame:
    """Add `dist2`, `probability` = min(1, oversampling * dist2 / total) and the `kept` flag."""
    require(oversampling > 0, "oversampling must be positive")
    require_ids(points, id_col)
    scored_df = nearest_distance(points, centroids, features_col)
    total_cost = scored_df.agg(F.sum("dist2")).first()[0]
    raw_probability = (
        oversampling * col("dist2") / total_cost if total_cost else lit(0.0)
    )
    return scored_df.withColumn(
        "probability", least(lit(1.0), raw_probability)
    ).withColumn(
        "kept", uniform(id_col, _round_seed(seed, round_no, 0)) < col("probability")
    )


def draw_candidates(
    blocks: PointBlocks, seedings: Sequence[Seeding]
) -> list[Candidates]:
    """Sample and weight the candidates for all seedings in shared scans."""
    initial_requests = [
        SampleRequest.uniform(seeding.group, 1, first_pick_seed(seeding.seed))
        for seeding in seedings
    ]
    runs = list(map(_OversamplingRun, seedings, draw_samples(blocks, initial_requests)))
    while active := [run for run in runs if run.rounds_left > 0]:
        _cache_nearest_candidates(blocks, runs)
        for run, sample in zip(
            active, draw_samples(blocks, [run.draw() for run in active])
        ):
            run.absorb(sample)
            require_within_broadcast_limit(
                blocks.spark, len(run.vectors), "candidates", blocks.dim
            )
    for run in runs:
        run.seeding.require_enough(len(run.vectors), "distinct vectors")
    counts = blocks.totals([run.weighing() for run in runs])
    blocks.forget_notes()
    return [run.candidates(run_counts) for run, run_counts in zip(runs, counts)]


class _OversamplingRun:
    """Sampling state of one k-means|| run, with its candidates in insertion order."""

    def __init__(self, seeding: Seeding, initial_sample: Sample):
        self.seeding = seeding
        self.group = seeding.group
        self.vectors = initial_sample.vectors
        self._round_nos = [0]
        self._budget = seeding.rounds or None
        self._all_covered = False
        self._empty_attempts = 0
        self._note: str | None = None
        self._noted = 1
        margin = _SPARE_DEVIATIONS * math.sqrt(seeding.oversampling + 1)
        self._sample_size = math.ceil(seeding.oversampling + margin)

    @property
    def rounds_left(self) -> float:
        """The planned rounds remaining or, if greater, the expected rounds to reach k candidates."""
        if self._all_covered:
            return 0
        if self._budget is None:
            return math.inf
        num_missing = self.seeding.k - len(self.vectors)
        return max(
            self._budget - self._round_nos[-1], num_missing / self.seeding.oversampling
        )

    @property
    def wants_note(self) -> bool:
        """Whether caching each vector's nearest candidate now is worth the cost."""
        is_stale = (
            self._round_nos[-1] - self._round_nos[self._noted - 1] >= _ROUNDS_PER_NOTE
        )
        return is_stale and self.rounds_left >= _ROUNDS_AFTER_NOTE

    def noted_as(self, note: str | None) -> None:
        """Record the cache key under which the blocks store the result of `nearest`, if any."""
        self._note, self._noted = note, len(self.vectors)

    def nearest(self) -> Callable[[Block], NearestCentroids]:
        """Return a per-block nearest-candidate search that breaks ties in lexicographic order."""
        ranks = _lexicographic_order(self.vectors).argsort()
        search = NewcomerSearch(self.vectors, ranks, self._noted if self._note else 0)
        return partial(_find_nearest, search, self._note)

    def draw(self) -> SampleRequest:
        """Build the next round's sample request, using a new seed after an empty attempt."""
        seed = _round_seed(
            self.seeding.seed, self._round_nos[-1] + 1, self._empty_attempts
        )
        key_fn = partial(_sampling_keys, self.nearest(), seed)
        return SampleRequest(self.group, self._sample_size, key_fn)

    def absorb(self, sample: Sample) -> None:
        """Add the sampled points that pass the threshold, or prepare to retry the round."""
        require(
            sample.mass < math.inf, "squared distances overflow; standardize the points"
        )
        if self._budget is None:
            self._budget = math.ceil(math.log(sample.mass)) if sample.mass > 1 else 1
        selected = sample.vectors[sample.keys * sample.mass < self.seeding.oversampling]
        if sample.mass == 0:
            self._all_covered = True
        elif len(selected) == self._sample_size:
            self._sample_size *= (
                2  # Possibly truncated: retry the same seed with a larger sample.
            )
        elif len(selected):
            self._add(np.unique(selected, axis=0))
        else:
            self._empty_attempts += 1
            require(
                self._empty_attempts < _MAX_EMPTY_ATTEMPTS,
                "oversampling is too small to draw",
            )

    def weighing(self) -> BlockAggregate:
        """Build an aggregate counting the points nearest to each candidate, in insertion order."""
        count = len(self.vectors)
        return BlockAggregate(
            self.group, count, partial(_count_nearest, self.nearest(), count)
        )

    def candidates(self, counts: np.ndarray) -> Candidates:
        """Return the sorted candidates, weighted by the counts from `weighing`."""
        order = _lexicographic_order(self.vectors)
        round_nos = np.array(self._round_nos, np.int32)
        return Candidates(
            self.vectors[order], round_nos[order], counts[order, 0].astype(np.int64)
        )

    def _add(self, vectors: np.ndarray) -> None:
        self.vectors = np.concatenate([self.vectors, vectors])
        self._round_nos += [self._round_nos[-1] + 1] * len(vectors)
        self._empty_attempts = 0


def _cache_nearest_candidates(
    blocks: PointBlocks, runs: Sequence[_OversamplingRun]
) -> None:
    """Cache the nearest candidates for the runs with the most work left, if a refresh is due."""
    num_cores = blocks.spark.sparkContext.defaultParallelism
    runs_by_work = sorted(
        runs, key=lambda run: -len(run.vectors) * (run.rounds_left + 1)
    )
    runs_to_cache = runs_by_work[: max(1, blocks.dim // _DIMS_PER_CACHE_ENTRY)]
    num_points = sum(blocks.sizes[run.group] for run in runs_to_cache if run.wants_note)
    if num_points < max(
        num_cores * _NOTED_POINTS_PER_CORE, sum(blocks.sizes.values()) / 2
    ):
        return
    cache_keys = {run: f"run {i}" for i, run in enumerate(runs_to_cache)}
    blocks.annotate(
        partial(
            _compute_cache_columns,
            [(cache_keys[run], run.group, run.nearest()) for run in runs_to_cache],
        )
    )
    for run in runs:
        run.noted_as(cache_keys.get(run))


def _compute_cache_columns(
    wanted: Sequence[tuple], block: Block
) -> dict[str, np.ndarray]:
    columns = {}
    for key, group, nearest in wanted:
        if group == block.group:
            positions, dist2 = nearest(block)
            columns |= {
                f"{key} positions": positions.astype(np.int32),
                f"{key} dist2": dist2,
            }
    return columns


def _find_nearest(
    search: NewcomerSearch, note: str | None, block: Block
) -> NearestCentroids:
    columns = (
        block.notes[f"{note} {field}"].to_numpy() for field in NearestCentroids._fields
    )
    return search(block.cloud, NearestCentroids(*columns) if note else None)


def _lexicographic_order(vectors: np.ndarray) -> np.ndarray:
    """Return the row indices that sort `vectors` lexicographically."""
    order = np.argsort(vectors[:, 0])
    first_dim_is_unique = np.diff(vectors[order, 0]).all()
    return order if first_dim_is_unique else np.lexsort(vectors.T[::-1])


def _count_nearest(
    nearest: Callable[[Block], NearestCentroids], count: int, block: Block
) -> np.ndarray:
    return np.bincount(nearest(block).positions[block.places], minlength=count)


def _sampling_keys(
    nearest: Callable[[Block], NearestCentroids], seed: int, block: Block
) -> tuple[np.ndarray, float]:
    dist2 = nearest(block).dist2[block.places]
    return time_left(uniform_array(block.ids, seed), dist2), dist2.sum()


def _round_seed(seed: int, round_no: int, attempt: int) -> int:
    return derive_seed(seed, "oversample", round_no, attempt)
