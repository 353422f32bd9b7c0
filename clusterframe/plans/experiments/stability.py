"""Measure cluster stability across independently seeded runs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, inline, struct, transform

from clusterframe.errors import require
from clusterframe.functions.draws import DEFAULT_SEED, derive_seed
from clusterframe.model import DEFAULT_MAX_ITERATIONS
from clusterframe.operators.blocks import PointBlocks
from clusterframe.plans.experiments.trials import Method, Trial, run_trials
from clusterframe.sources.scratch import checkpoint_dataframe


def cluster_stability(
    points: DataFrame,
    k: int,
    num_runs: int = 3,
    lk_ratio: float = 10.0,
    rounds: int = 5,
    iterations: int = DEFAULT_MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
) -> DataFrame:
    """Train `num_runs` models and return (run_no, cluster_id, seed, centroid, n, stability).

    Clusters are compared by the Jaccard similarity of their points. A cluster's `stability` is its
    highest similarity in each other run, averaged over those runs. It is null for an empty cluster.
    """
    require(num_runs >= 2, "stability needs at least two runs")
    method = Method("parallel", lk_ratio, rounds)
    run_seeds = [
        derive_seed(seed, "stability", run_no) for run_no in range(1, num_runs + 1)
    ]
    with PointBlocks.pack(points, id_col=id_col) as blocks:
        fits = run_trials(
            blocks, [Trial(method.seeding(k, s), iterations) for s in run_seeds]
        )
        crosstab = checkpoint_dataframe(
            blocks.cross_tabulate([fit.centroids for fit in fits])
        )

    centroid_dfs = (
        fit.centroids.to_frame(
            blocks.spark, run_no=run_no, seed=fit.seeds, n=fit.totals.counts
        )
        for run_no, fit in enumerate(fits, 1)
    )
    clusters = reduce(DataFrame.union, centroid_dfs)
    keys = ["run_no", "cluster_id"]
    other_keys = ["run", "id"]
    sizes = clusters.select(*keys, "n")
    memberships = transform(
        "clusters", lambda cluster, index: struct(index + 1, cluster)
    )
    intersections = (
        crosstab.select("*", inline(memberships).alias(*keys))
        .select(*keys, inline(memberships).alias(*other_keys), "n")
        .filter("run_no != run")
        .groupBy(*keys, *other_keys)
        .agg(F.sum("n").alias("shared"))
    )
    stability = (
        intersections.join(sizes, keys)
        .join(sizes.toDF(*other_keys, "other_n"), other_keys)
        .groupBy(*keys, "run")
        .agg(expr("max(shared / (n + other_n - shared)) AS overlap"))
        .groupBy(*keys)
        .agg(avg("overlap").alias("stability"))
    )
    return clusters.join(stability, keys, "left").select(
        *keys, "seed", "centroid", "n", "stability"
    )
