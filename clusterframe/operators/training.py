"""Lloyd and mini-batch training, with at most one scan of the cached points per update.

The scan that evaluates a model also computes the sums for its next update, so the cost history and
early stopping add no overhead. Any number of runs can share the same scans. Mini-batch updates
read only their batches, several of which are presampled in one scan, and defer cost evaluation to
a later scan that evaluates several models at once.
"""

import logging
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clusterframe.errors import require
from clusterframe.functions.draws import DEFAULT_SEED
from clusterframe.functions.packing import WHOLE_TABLE
from clusterframe.model import (
    NO_EARLY_STOPPING,
    STOP_ON_COST,
    Centroids,
    StopRule,
    require_same_dim,
)
from clusterframe.operators.batches import BatchSpec, PresampledBatches
from clusterframe.operators.blocks import BlockAggregate, PointBlocks
from clusterframe.operators.totals import ClusterTotals
from clusterframe.operators.updates import batch_seed
from clusterframe.sources.small import create_local_dataframe

log = logging.getLogger(__name__)

# Per-run limits on snapshots pending cost evaluation: their count and their total coordinates.
# One snapshot is always allowed, regardless of its size.
_WAITING_MODELS, _WAITING_VALUES = 16, 1 << 19


class Step(NamedTuple):
    """One update: its row count, resulting cost (if evaluated) and centroids (if traced)."""

    batch_rows: int
    cost: float | None
    vectors: np.ndarray | None


class RunSnapshot(NamedTuple):
    """Run state after `updates` updates, with the `trailing` mean if a convergence check is due."""

    updates: int
    vectors: np.ndarray
    n_seen: np.ndarray
    trailing: np.ndarray | None = None


@dataclass(frozen=True, eq=False)
class Fit:
    """A trained model.

    `totals` aggregates all points under the final `centroids`; `steps` begins with the initial
    model. `stop_reason` is `cost`, `movement` or `budget`. `n_seen` is the cumulative number of
    batch points assigned to each centroid in mini-batch training.
    """

    seeds: np.ndarray
    centroids: Centroids
    totals: ClusterTotals
    steps: Sequence[Step]
    stop_reason: str
    n_seen: np.ndarray

    @property
    def updates(self) -> int:
        return len(self.steps) - 1

    @property
    def cost(self) -> float:
        return self.totals.cost

    def history(self, spark: SparkSession) -> DataFrame:
        """Return (iteration, cost) for each update; iteration 0 is the initial model."""
        rows = (
            {"iteration": index, "cost": step.cost}
            for index, step in enumerate(self.steps)
        )
        return create_local_dataframe(spark, rows, "iteration int, cost double")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster, with the run-level metrics repeated on each row."""
        return self.centroids.to_frame(
            spark,
            seed=self.seeds,
            n=self.totals.counts,
            n_seen=self.n_seen,
            total_weight=self.totals.weights,
            total_cost=self.totals.costs,
            updates=self.updates,
            cost=self.cost,
            stop_reason=self.stop_reason,
        )


class Run(ABC):
    """A training run that requests aggregates from each scan and updates its state from them.

    With `trace`, the centroids and cost are recorded at every step.
    """

    def __init__(
        self,
        start: Centroids,
        iterations: int = 10,
        stop: StopRule | None = STOP_ON_COST,
        group: int = WHOLE_TABLE,
        trace: bool = False,
        models_remembered: int = 2,
    ):
        require(iterations >= 0, "iterations cannot be negative")
        self.start = start
        self.group = group
        self.is_random = False
        self.fit: Fit | None = None
        self._iterations = iterations
        self._stop = stop or NO_EARLY_STOPPING
        self._trace = trace
        self._n_seen = np.zeros(start.k, np.int64)
        self._steps: list[Step] = []
        self._recent: deque[np.ndarray] = deque(maxlen=models_remembered)
        self._move_to(start.vectors, batch_rows=0)

    @abstractmethod
    def measures(self, whole: bool) -> dict[str, BlockAggregate]:
        """Return the next scan's aggregates by name; unless `whole`, they cover only the batch."""

    @abstractmethod
    def advance(self, results: dict[str, ClusterTotals]) -> None:
        """Apply the next update, or finish the run by setting `fit`."""

    def coming_batches(self) -> Iterator[BatchSpec | None]:
        """Yield the batch for each upcoming scan, or None where a full scan is required."""
        yield None

    @property
    def can_stop_early(self) -> bool:
        """Whether early stopping is enabled, so costs should be evaluated as early as possible."""
        return self._stop != NO_EARLY_STOPPING

    @property
    def _newest(self) -> np.ndarray:
        return self._recent[-1]

    @property
    def _updates(self) -> int:
        return len(self._steps) - 1

    def _move_to(self, vectors: np.ndarray, batch_rows: int) -> None:
        self._recent.append(vectors)
        self._steps.append(
            Step(int(batch_rows), None, vectors if self._trace else None)
        )

    def _conclude(
        self, snapshot: RunSnapshot, totals: ClusterTotals, reason: str | None
    ) -> None:
        """Record the snapshot's cost, and finish there on a stop reason or the iteration limit."""
        updates = snapshot.updates
        self._steps[updates] = self._steps[updates]._replace(cost=totals.cost)
        if reason or updates == self._iterations:
            self.fit = Fit(
                self.start.vectors,
                self.start.moved_to(snapshot.vectors),
                totals,
                self._steps[: updates + 1],
                reason or "budget",
                snapshot.n_seen,
            )
            log.info(
                "%s: %d updates, cost %g", self.fit.stop_reason, updates, totals.cost
            )


class LloydRun(Run):
    """Moves each centroid to the mean of its assigned points; empty clusters are unchanged."""

    def measures(self, whole: bool) -> dict[str, BlockAggregate]:
        return {"all": ClusterTotals.measure(self.group, self._newest)}

    def advance(self, results: dict[str, ClusterTotals]) -> None:
        totals, reason = results["all"], None
        if self._updates:
            prev = self._recent[-2]
            prev_cost = self._steps[-2].cost
            reason = self._stop.reason(
                self._updates, prev, self._newest, prev_cost, totals.cost
            )
        self._conclude(
            RunSnapshot(self._updates, self._newest, self._n_seen), totals, reason
        )
        if not self.fit:
            self._move_to(totals.means(self._newest), totals.counts.sum())


class MiniBatchRun(Run):
    """Moves each centroid toward its mean in a new random batch at rate 1 / sqrt(n_seen + 1).

    After more than `patience + 1` updates, the stop rule compares the latest model, on all points,
    with the mean of the last `patience + 1` models.

    Costs affect only when training stops, not the updates themselves. The run therefore defers
    them, evaluates them together, and rolls back to the first snapshot that meets the stop rule.
    Convergence checks are batched in groups of 1, 2, 4 and so on, which keeps the number of wasted
    checks below the number of necessary ones.
    """

    def __init__(
        self,
        start: Centroids,
        iterations: int = 10,
        stop: StopRule | None = STOP_ON_COST,
        group: int = WHOLE_TABLE,
        trace: bool = False,
        fraction: float = 0.1,
        patience: int = 3,
        seed: int = DEFAULT_SEED,
    ):
        require(0 < fraction <= 1, f"fraction must be in (0, 1], not {fraction}")
        require(patience >= 0, "patience cannot be negative")
        super().__init__(
            start, iterations, stop, group, trace, models_remembered=patience + 1
        )
        self.is_random = fraction < 1
        self._fraction = fraction
        self._seed = seed
        self._waiting: list[RunSnapshot] = []
        self._scored = 0
        self._await_cost()

    def measures(self, whole: bool) -> dict[str, BlockAggregate]:
        build_aggregate = partial(ClusterTotals.measure, self.group)
        aggregates = {}
        if self._updates < self._iterations:
            seed = batch_seed(self._seed, self._updates + 1)
            aggregates["batch"] = build_aggregate(
                self._newest, fraction=self._fraction, seed=seed
            )
        if whole and self._waiting:
            aggregates["costs"] = ClusterTotals.measure_series(
                self.group, self._waiting_models
            )
        return aggregates

    def coming_batches(self) -> Iterator[BatchSpec | None]:
        num_pending = len(self._waiting)
        num_evaluated = self._scored
        for update in range(self._updates + 1, self._iterations + 1):
            if num_pending < self._most_waiting(num_evaluated):
                yield BatchSpec(
                    self.group, self._fraction, batch_seed(self._seed, update)
                )
            else:
                yield None
                num_pending, num_evaluated = 0, num_evaluated + num_pending
            num_pending += self._needs_cost(update)
        yield None

    def advance(self, results: dict[str, ClusterTotals]) -> None:
        if "costs" in results:
            model_totals = iter(results["costs"].split(len(self._waiting_models)))
            while self._waiting and not self.fit:
                self._judge(self._waiting.pop(0), model_totals)
        if not self.fit:
            batch, prev = results["batch"], self._newest
            self._n_seen = self._n_seen + batch.counts
            damping = np.sqrt(self._n_seen + 1)[:, None]
            self._move_to(
                prev + (batch.means(prev) - prev) / damping, batch.counts.sum()
            )
            self._await_cost()

    @property
    def _waiting_models(self) -> list[np.ndarray]:
        models = (
            model
            for state in self._waiting
            for model in (state.vectors, state.trailing)
        )
        return [model for model in models if model is not None]

    def _await_cost(self) -> None:
        if self._needs_cost(self._updates):
            trailing = (
                np.mean(self._recent, axis=0)
                if self._is_tested(self._updates)
                else None
            )
            self._waiting.append(
                RunSnapshot(self._updates, self._newest, self._n_seen, trailing)
            )

    def _judge(
        self, snapshot: RunSnapshot, model_totals: Iterator[ClusterTotals]
    ) -> None:
        totals, reason = next(model_totals), None
        if snapshot.trailing is not None:
            costs = next(model_totals).cost, totals.cost
            reason = self._stop.reason(
                snapshot.updates, snapshot.trailing, snapshot.vectors, *costs
            )
        self._scored += 1
        self._conclude(snapshot, totals, reason)

    def _most_waiting(self, num_evaluated: int) -> int:
        limit = max(1, min(_WAITING_MODELS, _WAITING_VALUES // self.start.vectors.size))
        return (
            limit if self._stop == NO_EARLY_STOPPING else min(limit, num_evaluated + 1)
        )

    def _is_tested(self, updates: int) -> bool:
        is_check_due = self._stop.on_movement or self._stop.tests_cost(updates)
        return is_check_due and updates > self._recent.maxlen

    def _needs_cost(self, updates: int) -> bool:
        return self._trace or updates == self._iterations or self._is_tested(updates)


def train(blocks: PointBlocks, runs: Sequence[Run]) -> list[Fit]:
    """Train all runs to completion using shared scans."""
    for run in runs:
        require_same_dim(blocks.dim, run.start.dim)
        if run.is_random:
            blocks.require_ids()
    with PresampledBatches(blocks) as cache:
        while active := [run for run in runs if not run.fit]:
            batches = [next(run.coming_batches()) for run in active]
            if all(batches) and not cache.holds(batches):
                cache.draw(filter(all, zip(*(run.coming_batches() for run in active))))
            cached = cache.holds(batches)
            # Batched cost evaluation is cheaper, so avoid adding it to every scan another run needs.
            cost_due = (
                all(batches) or not batch or run.can_stop_early
                for run, batch in zip(active, batches)
            )
            requests = [
                run.measures(whole=due and not cached)
                for run, due in zip(active, cost_due)
            ]
            aggregates = [
                aggregate for request in requests for aggregate in request.values()
            ]
            totals = iter(
                cache.totals(batches, aggregates)
                if cached
                else blocks.totals(aggregates)
            )
            for run, request in zip(active, requests):
                run.advance(
                    {name: ClusterTotals.read(next(totals)) for name in request}
                )
    return [run.fit for run in runs]


def fit_lloyd(
    points: DataFrame,
    centroids: DataFrame | Centroids,
    iterations: int = 10,
    stop: StopRule | None = STOP_ON_COST,
    weight_col: str | None = None,
    features_col: str = "features",
) -> Fit:
    """Run Lloyd's algorithm from the given centroids; `stop=None` runs all `iterations`.

    With `weight_col`, means and costs are weighted, and invalid weights are treated as 0.
    """
    run = LloydRun(Centroids.of(centroids), iterations, stop)
    with PointBlocks.pack(points, features_col, weight_col=weight_col) as blocks:
        return train(blocks, [run])[0]


def fit_minibatch(
    points: DataFrame,
    centroids: DataFrame | Centroids,
    iterations: int = 10,
    fraction: float = 0.1,
    patience: int = 3,
    track_cost: bool = False,
    stop: StopRule | None = STOP_ON_COST,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    features_col: str = "features",
) -> Fit:
    """Run mini-batch k-means from the given centroids; see `MiniBatchRun`.

    Costs are always evaluated on all points, with several evaluations sharing a scan and part of
    the computation. Small batches save the most time with `stop=None` or infrequent convergence
    checks, and with `track_cost` disabled.
    """
    start = Centroids.of(centroids)
    run = MiniBatchRun(
        start, iterations, stop, WHOLE_TABLE, track_cost, fraction, patience, seed
    )
    with PointBlocks.pack(
        points, features_col, id_col if run.is_random else None
    ) as blocks:
        return train(blocks, [run])[0]


def model_costs(blocks: PointBlocks, models: dict[int, Centroids]) -> dict[int, float]:
    """Return the cost of each group's model on that group's points, omitting empty groups."""
    runs = [
        LloydRun(models[group], 0, group=group)
        for group in blocks.sizes
        if group in models
    ]
    return {run.group: fit.cost for run, fit in zip(runs, train(blocks, runs))}
