"""Experiments that compare initialization methods and k-means|| oversampling settings."""

from collections.abc import Sequence
from itertools import product
from time import perf_counter

from pyspark.sql import DataFrame

from clusterframe.functions.draws import DEFAULT_SEED
from clusterframe.model import DEFAULT_MAX_ITERATIONS, Centroids
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.seeding import choose_seeds
from clusterframe.operators.training import LloydRun, model_costs, train
from clusterframe.plans.experiments.trials import (
    MODEL_COLUMNS,
    Method,
    Trial,
    models_by_group,
    summarize_fit,
    build_report,
    run_trials,
)

_BASELINE = Method("plus_plus")

_COMPARISON_COLUMNS = f"""
    method string, lk_ratio double, {MODEL_COLUMNS}, updates int, seed_cost double,
    final_cost double, true_cost double, init_seconds double, update_seconds double
"""
_SWEEP_COLUMNS = f"""
    method string, lk_ratio double, rounds int, {MODEL_COLUMNS},
    final_cost double, baseline_cost double
"""


def compare_inits(
    points: DataFrame,
    k: int,
    methods: Sequence[str],
    rounds: int = 5,
    iterations: int = DEFAULT_MAX_ITERATIONS,
    truth: DataFrame | Centroids | None = None,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    group_col: str | None = None,
) -> DataFrame:
    """Report the cost and runtime of initialization and Lloyd training for each method.

    A method is `random`, `plus_plus` or `parallel_<lk_ratio>`. `truth` holds the ground-truth
    centroids used for `true_cost`, and includes `group_col` if that is set. Runs share one cache
    but execute sequentially in separate scans, so each is timed in isolation.
    """
    parsed_methods = {name: Method.parse(name, rounds) for name in methods}
    true_models = {} if truth is None else models_by_group(truth, group_col)
    rows = []
    with PointBlocks.pack(points, id_col=id_col, group_col=group_col) as blocks:
        true_costs = model_costs(blocks, true_models)
        for group, (name, method) in product(blocks.sizes, parsed_methods.items()):
            init_start = perf_counter()
            [initial_centroids] = choose_seeds(blocks, [method.seeding(k, seed, group)])
            init_end = perf_counter()
            [fit] = train(
                blocks, [LloydRun(initial_centroids, iterations, group=group)]
            )
            timings = {
                "init_seconds": init_end - init_start,
                "update_seconds": perf_counter() - init_end,
            }
            params = {"group": group, "method": name, "lk_ratio": method.lk_ratio}
            rows.append(
                params
                | timings
                | summarize_fit(fit)
                | {"true_cost": true_costs.get(group)}
            )
    return build_report(points, rows, _COMPARISON_COLUMNS, group_col)


def sweep_oversampling(
    points: DataFrame,
    k: int,
    lk_ratios: Sequence[float],
    rounds: Sequence[int],
    iterations: int = DEFAULT_MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    group_col: str | None = None,
) -> DataFrame:
    """Report the final cost of k-means|| over a parameter grid, with k-means++ as the baseline.

    Here a `rounds` value of 0 disables sampling: the model is one random point, left untrained.
    """

    def build_trial(group: int, method: Method) -> Trial:
        if method == _BASELINE or method.rounds:
            return Trial(method.seeding(k, seed, group), iterations)
        return Trial(
            method._replace(method="random").seeding(1, seed, group), iterations=0
        )

    grid = [
        Method("parallel", float(ratio), count)
        for ratio in lk_ratios
        for count in rounds
    ]
    with PointBlocks.pack(points, id_col=id_col, group_col=group_col) as blocks:
        configs = [
            (group, method) for group in blocks.sizes for method in (*grid, _BASELINE)
        ]
        fits = dict(
            zip(
                configs,
                run_trials(blocks, [build_trial(*config) for config in configs]),
            )
        )
    rows = (
        {
            "group": group,
            "baseline_cost": fits[group, _BASELINE].cost,
            **method._asdict(),
            **summarize_fit(fit),
        }
        for (group, method), fit in fits.items()
    )
    return build_report(points, rows, _SWEEP_COLUMNS, group_col)
