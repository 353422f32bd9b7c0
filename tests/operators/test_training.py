from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from clusterframe import (
    Centroids,
    InvalidInput,
    Seeding,
    StopRule,
    TooFewPoints,
    fit_lloyd,
    fit_minibatch,
    gaussian_mixture,
    lloyd_step,
    minibatch_step,
)
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.totals import ClusterTotals
from clusterframe.operators.training import LloydRun, MiniBatchRun, train
from clusterframe.plans.clustering import seed_and_train
from tests import brute_force
from tests.compare import assert_close
from tests.frames import make_blobs, collect_columns, make_points_df

AFTER_ONE_UPDATE = [[5 / 3, 1], [10, 1], [100, 100]]


def test_empty_cluster_centroid_is_unchanged(tiny, tiny_seeds):
    assert_close(
        collect_columns(lloyd_step(tiny, tiny_seeds), "cluster_id")["centroid"],
        AFTER_ONE_UPDATE,
    )


def test_high_dimensional_vectors_are_generated_scaled_and_averaged(spark):
    points, centroids = gaussian_mixture(spark, n_per_cluster=20, k=3, dim=1536)
    vectors = collect_columns(points, "id")["features"]
    assert_close(vectors.std(axis=0), 1)
    updated = collect_columns(lloyd_step(points, centroids), "cluster_id")["centroid"]
    assert_close(updated, vectors.reshape(3, 20, -1).mean(axis=1))


def test_history_starts_with_initial_cost(spark, tiny, tiny_seeds):
    fit = fit_lloyd(tiny, tiny_seeds)
    assert_close(
        collect_columns(fit.history(spark), "iteration")["cost"],
        [6.8, 62 / 15, 62 / 15],
    )
    assert_close(fit.centroids.vectors, AFTER_ONE_UPDATE)


@pytest.mark.parametrize(
    ("iterations", "stop", "outcome"),
    [
        (10, StopRule(), (2, "cost")),
        (2, StopRule(), (2, "cost")),
        (1, StopRule(), (1, "budget")),
        (0, StopRule(), (0, "budget")),
        (10, StopRule(tol=0.5), (1, "cost")),
        (10, StopRule(check_every=3), (3, "cost")),
        (10, StopRule(tol=0, on_movement=True), (2, "movement")),
        (4, None, (4, "budget")),
    ],
)
def test_stop_rules(tiny, tiny_seeds, iterations, stop, outcome):
    fit = fit_lloyd(tiny, tiny_seeds, iterations, stop)
    assert (fit.updates, fit.stop_reason) == outcome


def test_weights_are_equivalent_to_repeated_points(spark):
    vectors = make_blobs(40)
    weights = np.arange(40) % 4
    seeds = Centroids.numbered(vectors[:4])
    weighted_fit = fit_lloyd(
        make_points_df(spark, vectors, copies=weights), seeds, weight_col="copies"
    )
    repeated = np.repeat(vectors, weights, axis=0)
    outcome = weighted_fit.centroids.vectors, weighted_fit.updates, weighted_fit.cost
    brute_force.assert_trained(repeated, seeds.vectors, *outcome)


def test_invalid_input_raises_without_leaking_cached_rdds(spark, tiny, tiny_seeds):
    cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())
    with pytest.raises(InvalidInput, match="positive weight"):
        fit_lloyd(
            tiny.selectExpr("features", "-id AS weight"),
            tiny_seeds,
            weight_col="weight",
        )
    with pytest.raises(TooFewPoints):
        fit_lloyd(tiny.filter("id < 0"), tiny_seeds)
    with pytest.raises(InvalidInput, match="2 dimensions, the model has 1"):
        fit_lloyd(tiny, Centroids.numbered([[0]]))
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_minibatch_learning_rate_accounts_for_current_batch(tiny, tiny_seeds):
    first_step = minibatch_step(tiny, tiny_seeds, fraction=1.0).checkpoint()
    second_step = collect_columns(
        minibatch_step(tiny, first_step, fraction=1.0), "cluster_id"
    )
    expected_first = [[5 / 6, 0.5], [10, 3**-0.5], [100, 100]]
    expected_second = [[1.148304, 0.688982], [10, 0.766365], [100, 100]]
    assert_close(collect_columns(first_step, "cluster_id")["centroid"], expected_first)
    np.testing.assert_allclose(second_step["centroid"], expected_second, atol=1e-6)
    assert second_step["n_seen"].tolist() == [6, 4, 0]


def test_minibatch_training_matches_individual_steps(spark):
    vectors = make_blobs(300)
    points = make_points_df(spark, vectors)
    state = Centroids.numbered(vectors[:4])
    fit = fit_minibatch(points, state, 3, fraction=0.2, track_cost=True, seed=5)
    for iteration in (1, 2, 3):
        state = minibatch_step(points, state, 0.2, iteration, seed=5).checkpoint()
    expected = collect_columns(state, "cluster_id")
    assert_close(fit.centroids.vectors, expected["centroid"])
    assert (fit.n_seen == expected["n_seen"]).all()
    for step in fit.steps:
        assert_close(step.cost, brute_force.cost(vectors, step.vectors))


@pytest.fixture
def blocks_with_reads(spark):
    """Yield point blocks and a function that returns the number of full scans so far."""
    points_read = spark.sparkContext.accumulator(0)

    def count_points(batches):
        for batch in batches:
            points_read.add(sum(batch["size"].to_pylist()))
            yield batch

    with PointBlocks.pack(
        make_points_df(spark, make_blobs(3000)), id_col="id", partitions=4
    ) as blocks:
        instrumented_df = blocks.frame.mapInArrow(count_points, blocks.frame.schema)
        yield replace(blocks, frame=instrumented_df), lambda: points_read.value / 3000


@pytest.mark.parametrize(
    ("fraction", "iterations", "stop", "whole_reads"),
    [
        (0.1, 10, None, 2),
        (0.001, 10, None, 2),
        (0.25, 8, None, 3),
        (0.5, 4, None, 5),
        (0.01, 12, StopRule(tol=1e-12, check_every=6), 3),
        (0.1, 7, StopRule(tol=1e-12), 3),
        (0.05, 19, StopRule(tol=1e-12), 5),
    ],
)
def test_batch_prefetching_reduces_scans_without_changing_results(
    blocks_with_reads, fraction, iterations, stop, whole_reads
):
    (blocks, get_scan_count), vectors = blocks_with_reads, make_blobs(3000)
    run = MiniBatchRun(
        Centroids.numbered(vectors[:4]), iterations, stop, fraction=fraction
    )
    [fit] = train(blocks, [run])
    assert (fit.updates, get_scan_count()) == (iterations, whole_reads)
    steps = brute_force.minibatch(
        np.arange(3000), vectors, vectors[:4], fraction, iterations
    )
    centroids, n_seen = list(steps)[-1]
    assert_close(fit.centroids.vectors, centroids)
    assert (fit.n_seen == n_seen).all()


def test_traced_costs_are_batched_when_training_alongside_lloyd(
    blocks_with_reads, monkeypatch
):
    (blocks, _), vectors = blocks_with_reads, make_blobs(3000)
    seeds = Centroids.numbered(vectors[:4])
    model_counts = []
    original_measure = ClusterTotals.measure_series

    def measure_spy(group, models):
        model_counts.append(len(models))
        return original_measure(group, models)

    monkeypatch.setattr(ClusterTotals, "measure_series", measure_spy)
    _, fit = train(
        blocks, [LloydRun(seeds, 5, None), MiniBatchRun(seeds, 5, None, trace=True)]
    )
    assert model_counts == [6]
    for step in fit.steps:
        assert_close(step.cost, brute_force.cost(vectors, step.vectors))


def test_traced_run_computes_all_costs_in_one_scan(blocks_with_reads):
    (blocks, get_scan_count), vectors = blocks_with_reads, make_blobs(3000)
    [fit] = train(
        blocks, [MiniBatchRun(Centroids.numbered(vectors[:4]), 10, None, trace=True)]
    )
    assert (fit.updates, get_scan_count()) == (10, 2)
    for step in fit.steps:
        assert_close(step.cost, brute_force.cost(vectors, step.vectors))


@pytest.mark.parametrize("last", [5, 6, 9, 11])
def test_run_rolls_back_to_first_model_that_meets_stop_rule(blocks_with_reads, last):
    (blocks, _), vectors = blocks_with_reads, make_blobs(3000)
    steps = brute_force.minibatch(np.arange(3000), vectors, vectors[:4], 0.02, last)
    models, seen_counts = zip(
        *((model.copy(), n_seen.copy()) for model, n_seen in steps)
    )
    cost = partial(brute_force.cost, vectors)
    *earlier_gains, final_gain = (
        1
        - cost(models[update - 1]) / cost(np.mean(models[update - 4 : update], axis=0))
        for update in range(5, last + 1)
    )
    stop = StopRule(tol=final_gain + 1e-9)
    assert all(gain > stop.tol > 0 for gain in earlier_gains)
    [fit] = train(
        blocks, [MiniBatchRun(Centroids.numbered(vectors[:4]), 40, stop, fraction=0.02)]
    )
    assert (fit.updates, fit.stop_reason) == (last, "cost") and (
        fit.n_seen == seen_counts[-1]
    ).all()
    assert_close(fit.centroids.vectors, models[-1])
    assert_close([step.cost for step in fit.steps[5:]], list(map(cost, models[4:])))
    assert_close(fit.cost, cost(models[-1]))


def test_large_models_do_not_defer_cost_evaluation():
    run = MiniBatchRun(Centroids.numbered(np.zeros((1024, 512))), 3, None, trace=True)
    assert list(run.coming_batches()) == [None] * 4


def test_shared_sampling_across_groups_matches_reference_and_releases_cache(spark):
    vectors = make_blobs(3000)
    groups = np.arange(3000) % 3
    seeds = Centroids.numbered(vectors[:4])
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    settings = [(0, 0.1, 5), (0, 0.1, 3), (0, 0.05, 4), (2, 0.2, 5)]
    runs = [
        MiniBatchRun(seeds, n, None, group, fraction=frac)
        for group, frac, n in settings
    ]
    points = make_points_df(spark, vectors, site=groups)
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    with PointBlocks.pack(
        points, id_col="id", group_col="site", partitions=num_partitions
    ) as blocks:
        cached_before = set(get_cached_rdds())
        fits = train(blocks, runs)
        assert set(get_cached_rdds()) <= cached_before
    for (group, fraction, updates), fit in zip(settings, fits):
        ids = np.flatnonzero(groups == group)
        steps = brute_force.minibatch(
            ids, vectors[ids], seeds.vectors, fraction, updates
        )
        assert_close(fit.centroids.vectors, list(steps)[-1][0])


def test_minibatch_checks_convergence_only_after_patience_window(tiny):
    fit = fit_minibatch(tiny, Centroids.numbered(AFTER_ONE_UPDATE), fraction=1.0)
    assert (fit.updates, fit.stop_reason) == (5, "cost")


def test_minibatch_sampling_requires_id_col(tiny, tiny_seeds):
    with PointBlocks.pack(tiny) as blocks, pytest.raises(InvalidInput, match="id_col"):
        train(blocks, [MiniBatchRun(tiny_seeds)])


@pytest.mark.parametrize("updates", [2, 4], ids=["drawn one by one", "drawn ahead"])
def test_empty_batch_is_a_no_op(tiny, tiny_seeds, updates):
    fit = fit_minibatch(tiny, tiny_seeds, updates, fraction=1e-12)
    assert (fit.centroids.vectors == tiny_seeds.vectors).all() and not fit.n_seen.any()


@pytest.mark.parametrize(
    "partitions", [1, 16], ids=["collected", "merged by a shuffle"]
)
def test_shared_scans_keep_groups_isolated(spark, broadcast_bound, partitions):
    vectors = make_blobs(600, k=6)
    groups = np.arange(600) % 3
    points = make_points_df(spark, vectors, site=groups)
    runs = [
        LloydRun(Centroids.numbered(vectors[:k]), 100, group=group)
        for group, k in [(0, 2), (0, 5), (2, 3)]
    ]
    blocks = PointBlocks.pack(points, group_col="site", partitions=partitions)
    with blocks, broadcast_bound(20):
        assert (blocks.sizes, blocks.tasks) == ({0: 200, 1: 200, 2: 200}, partitions)
        fits = train(blocks, runs)
    for run, fit in zip(runs, fits):
        outcome = fit.centroids.vectors, fit.updates, fit.cost
        brute_force.assert_trained(vectors[groups == run.group], fit.seeds, *outcome)


def test_large_single_partition_input_is_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    points = (
        spark.range(0, cores << 20, 1, 1)
        .filter("id < 150000")
        .selectExpr("array(id) features")
    )
    with PointBlocks.pack(points) as blocks:
        assert blocks.sizes == {0: 150_000} and 2 * blocks.tasks >= cores


@pytest.mark.parametrize("updates", [2, 3], ids=["drawn one by one", "drawn ahead"])
def test_cache_eviction_before_every_scan_does_not_change_results(
    spark, monkeypatch, updates
):
    def fit():
        with PointBlocks.pack(
            make_points_df(spark, make_blobs(300)), id_col="id"
        ) as blocks:
            trainer = partial(MiniBatchRun, iterations=updates)
            return seed_and_train(blocks, Seeding("parallel", 4, 5, rounds=7), trainer)

    def evict_and_scan(blocks, *args, original_scan=PointBlocks.scan):
        jsc = spark.sparkContext._jsc
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return original_scan(blocks, *args)

    expected = fit()
    monkeypatch.setattr(PointBlocks, "scan", evict_and_scan)
    assert_close(fit().centroids.vectors, expected.centroids.vectors)


def test_each_update_is_one_spark_job(spark, tiny, tiny_seeds):
    sc = spark.sparkContext
    with PointBlocks.pack(tiny) as blocks:
        sc.setJobGroup("four updates", "")
        train(blocks, [LloydRun(tiny_seeds, 4, stop=None)])
        sc.setJobGroup("other work", "")
    assert len(sc.statusTracker().getJobIdsForGroup("four updates")) == 4 + 1
