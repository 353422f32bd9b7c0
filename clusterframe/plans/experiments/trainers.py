"""Compare Lloyd and mini-batch training: cost curves and runtime by partition count."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from clusterframe.functions.draws import DEFAULT_SEED, derive_seed
from clusterframe.model import Centroids
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.seeding import Seeding, choose_seeds
from clusterframe.operators.training import LloydRun, MiniBatchRun, train
from clusterframe.plans.experiments.trials import build_report

_CURVE_COLUMNS = """
    trainer string, batch_fraction double, iteration int,
    centroids array<array<double>>, batch_rows bigint, cost double
"""
_TIMING_COLUMNS = """
    partitions int, caching_seconds double, lloyd_seconds double, minibatch_seconds double,
    lloyd_cost double, minibatch_cost double
"""


def compare_updates(
    points: DataFrame,
    start: DataFrame | Centroids | Seeding,
    batch_fractions: Sequence[float],
    iterations: int = 50,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
) -> DataFrame:
    """Report the centroids and cost at each iteration of Lloyd and mini-batch training.

    All runs are initialized from `start`: either explicit centroids or a `Seeding` to select them.
    """
    with PointBlocks.pack(points, id_col=id_col) as blocks:
        if isinstance(start, Seeding):
            [start] = choose_seeds(blocks, [start])
        seeds = Centroids.of(start)
        runs = {("lloyd", 1.0): LloydRun(seeds, iterations, stop=None, trace=True)}
        for fraction in batch_fractions:
            run_seed = derive_seed(seed, fraction)
            runs["minibatch", fraction] = MiniBatchRun(
                seeds,
                iterations,
                stop=None,
                trace=True,
                fraction=fraction,
                seed=run_seed,
            )
        fits = train(blocks, list(runs.values()))
    rows = (
        {
            "trainer": trainer,
            "batch_fraction": fraction,
            "iteration": iteration,
            "centroids": list(step.vectors),
            "batch_rows": step.batch_rows,
            "cost": step.cost,
        }
        for (trainer, fraction), fit in zip(runs, fits)
        for iteration, step in enumerate(fit.steps)
    )
    return build_report(points, rows, _CURVE_COLUMNS)


def time_by_partitions(
    points: DataFrame,
    centroids: DataFrame | Centroids,
    partition_counts: Sequence[int],
    iterations: int = 10,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
) -> DataFrame:
    """Measure caching and training time, in seconds, for each partition count.

    Costs are also reported, to confirm that partitioning affects only the runtime.
    """
    seeds, rows = Centroids.of(centroids), []
    for partitions in partition_counts:
        runs = {
            "lloyd": LloydRun(seeds, iterations, stop=None),
            "minibatch": MiniBatchRun(
                seeds, iterations, stop=None, fraction=fraction, seed=seed
            ),
        }
        start_time = time.perf_counter()
        with PointBlocks.pack(points, id_col=id_col, partitions=partitions) as blocks:
            row = {
                "partitions": partitions,
                "caching_seconds": time.perf_counter() - start_time,
            }
            for name, run in runs.items():
                start_time = time.perf_counter()
                [fit] = train(blocks, [run])
                row |= {
                    f"{name}_seconds": time.perf_counter() - start_time,
                    f"{name}_cost": fit.cost,
                }
        rows.append(row)
    return build_report(points, rows, _TIMING_COLUMNS)
