"""Exact k-means++ in a few scans instead of one per centroid.

Seeds are selected by an exponential race (Makarychev, Reddy and Shan, 2020); see `functions.race`.
Masses never increase, so a point's arrival time at its current rate is a lower bound on its actual
arrival time. Each scan therefore fetches the points with the earliest arrival times, and the driver
selects seeds from these candidates until an unfetched point could arrive first. The result does not
depend on how many points a scan fetches.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from clusterframe.functions.distances import paired_dist2, row_slices
from clusterframe.functions.packing import Block
from clusterframe.functions.race import (
    first_pick_seed,
    is_usable_mass,
    point_masses,
    draw_exponential_budgets,
    time_left,
)
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.sampling import SampleRequest, Sample, draw_samples
from clusterframe.operators.seeding.settings import SelectedSeeds, Seeding
from clusterframe.sources.small import max_broadcast_rows

# Coordinates per slice, sized to stay in the CPU cache while all race intervals are replayed.
_VALUES_PER_SLICE = 1 << 15


def pick_plus_plus(
    blocks: PointBlocks, seedings: Sequence[Seeding]
) -> list[SelectedSeeds]:
    """Run k-means++ for all seedings in shared scans.

    The first seed is sampled uniformly, ignoring weights. A group with fewer than k distinct
    vectors yields one seed per distinct vector.
    """
    initial_requests = [
        SampleRequest.uniform(seeding.group, 1, first_pick_seed(seeding.seed))
        for seeding in seedings
    ]
    max_rows = max_broadcast_rows(blocks.spark, blocks.dim)
    races = [
        _ExponentialRace(seeding, initial_sample, min(seeding.rows_held, max_rows))
        for seeding, initial_sample in zip(
            seedings, draw_samples(blocks, initial_requests)
        )
    ]
    while active := [race for race in races if not race.finished]:
        for race, candidates in zip(
            active, draw_samples(blocks, [r.draw() for r in active])
        ):
            race.run_among(candidates)
    return [race.picks() for race in races]


class _RaceInterval(NamedTuple):
    """The interval from one seed selection to the next. The last interval has no duration yet."""

    centroid: np.ndarray
    by_mass: bool = True
    duration: float = 0.0

    def rates(self, weights: np.ndarray, dist2: np.ndarray) -> np.ndarray:
        return (
            point_masses(weights, dist2)
            if self.by_mass
            else (dist2 > 0).astype(np.float64)
        )


class _ExponentialRace:
    """State of one k-means++ run. Tasks replay its intervals to recompute each point's budget."""

    def __init__(self, seeding: Seeding, initial_sample: Sample, num_candidates: int):
        self._seeding = seeding
        self._contenders = num_candidates
        self._legs = [_RaceInterval(initial_sample.vectors[0])]
        self._ids = [initial_sample.ids[0]]
        self._masses: list[float | None] = [None]
        self._exhausted = False

    @property
    def finished(self) -> bool:
        return self._exhausted or len(self._legs) == self._seeding.k

    def picks(self) -> SelectedSeeds:
        vectors = np.array([interval.centroid for interval in self._legs])
        return SelectedSeeds(np.array(self._ids), vectors, self._masses)

    def draw(self) -> SampleRequest:
        """Build a request for the points with the earliest arrival times at their current rates."""
        key_fn = partial(_arrival_times, tuple(self._legs), self._seeding.seed)
        return SampleRequest(self._seeding.group, self._contenders, key_fn)

    def run_among(self, candidates: Sample) -> None:
        """Select as many seeds from `candidates` as possible without another scan."""
        by_mass = bool(is_usable_mass(candidates.mass))
        if by_mass != self._legs[-1].by_mass:
            self._legs[-1] = self._legs[-1]._replace(by_mass=by_mass)
            return  # These candidates were fetched with the other weighting mode.
        self._exhausted = not len(candidates.ids)
        # No unfetched point can arrive earlier than the last fetched candidate.
        time_bound = (
            candidates.keys[-1] if len(candidates.ids) == self._contenders else np.inf
        )
        budgets = draw_exponential_budgets(candidates.ids, self._seeding.seed)
        dist2 = _consume_budgets(
            self._legs, budgets, candidates.weights, candidates.vectors
        )
        times = candidates.keys
        while not self.finished:
            min_idx = times.argmin()
            if times[min_idx] > time_bound or times[min_idx] == np.inf:
                return
            time_bound -= times[min_idx]
            budgets -= self._legs[-1].rates(candidates.weights, dist2) * times[min_idx]
            self._legs[-1] = self._legs[-1]._replace(duration=times[min_idx])
            self._legs.append(_RaceInterval(candidates.vectors[min_idx], by_mass))
            self._ids.append(candidates.ids[min_idx])
            self._masses.append(point_masses(candidates.weights, dist2)[min_idx])
            dist2 = np.minimum(
                dist2, paired_dist2(candidates.vectors, candidates.vectors[min_idx])
            )
            rates = self._legs[-1].rates(candidates.weights, dist2)
            if candidates.mass == np.inf or (
                by_mass and not is_usable_mass(rates.sum())
            ):
                return  # Another scan is needed to determine the weighting mode.
            times = time_left(budgets, rates)


def _consume_budgets(
    legs: Sequence[_RaceInterval],
    budgets: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
) -> np.ndarray:
    """Reduce `budgets` in place for each interval; return squared distances to the nearest seed."""
    dist2 = np.inf
    for interval in legs:
        dist2 = np.minimum(dist2, paired_dist2(vectors, interval.centroid))
        if interval.duration:
            budgets -= interval.rates(weights, dist2) * interval.duration
    return dist2


def _arrival_times(
    legs: Sequence[_RaceInterval], seed: int, block: Block
) -> tuple[np.ndarray, float]:
    dist2 = np.empty(len(block.ids))
    budgets = draw_exponential_budgets(block.ids, seed)
    for chunk in row_slices(len(dist2), len(legs[0].centroid), _VALUES_PER_SLICE):
        dist2[chunk] = _consume_budgets(
            legs, budgets[chunk], block.weights[chunk], block.vectors_of(chunk)
        )
    times = time_left(budgets, legs[-1].rates(block.weights, dist2))
    with np.errstate(over="ignore"):
        return times, point_masses(block.weights, dist2).sum()
