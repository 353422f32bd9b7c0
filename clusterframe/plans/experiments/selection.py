"""Model selection: choose the number of clusters and the best of several restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clusterframe.functions.draws import DEFAULT_SEED, derive_seed
from clusterframe.model import DEFAULT_MAX_ITERATIONS
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.seeding import Seeding
from clusterframe.operators.training import Fit
from clusterframe.plans.experiments.trials import (
    MODEL_COLUMNS,
    Method,
    Trial,
    summarize_fit,
    build_report,
    run_trials,
)


def cost_by_k(
    points: DataFrame,
    k_values: Sequence[int],
    lk_ratio: float = 2.0,
    rounds: int = 5,
    iterations: int = DEFAULT_MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
) -> DataFrame:
    """Train one model per k with k-means|| seeding and report its cost, to help choose k."""
    method = Method("parallel", lk_ratio, rounds)
    with PointBlocks.pack(points, id_col=id_col) as blocks:
        fits = run_trials(
            blocks, [Trial(method.seeding(k, seed), iterations) for k in k_values]
        )
    rows = (
        {"k": fit.centroids.k, "cost": fit.cost, **summarize_fit(fit)} for fit in fits
    )
    return build_report(
        points, rows, f"k int, {MODEL_COLUMNS}, updates int, cost double"
    )


def best_of_restarts(
    points: DataFrame,
    k: int,
    restarts: int,
    iterations: int = DEFAULT_MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
) -> tuple[Fit, DataFrame]:
    """Train with random restarts. Return the lowest-cost fit and a report with one row per run."""
    trials = [
        Trial(
            Seeding("random", k, seed=derive_seed(seed, "restart", run_no)), iterations
        )
        for run_no in range(1, restarts + 1)
    ]
    with PointBlocks.pack(points, id_col=id_col) as blocks:
        fits = run_trials(blocks, trials)
    best_fit = min(fits, key=lambda fit: fit.cost)
    rows = (
        {
            "run_no": run_no,
            "cost": fit.cost,
            "is_best": fit is best_fit,
            **summarize_fit(fit),
        }
        for run_no, fit in enumerate(fits, 1)
    )
    schema_ddl = (
        f"run_no int, {MODEL_COLUMNS}, updates int, cost double, is_best boolean"
    )
    return best_fit, build_report(points, rows, schema_ddl)
