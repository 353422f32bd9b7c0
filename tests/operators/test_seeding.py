from collections import Counter
from functools import partial
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

from clusterframe import (
    Centroids,
    InvalidInput,
    Seeding,
    TooFewPoints,
    init_parallel,
    init_plus_plus,
    init_random,
    oversample_round,
    seed_candidates,
)
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.sampling import SampleRequest, draw_samples
from clusterframe.operators.seeding import choose_seeds, oversampling
from clusterframe.operators.seeding.methods import reduce_candidates
from clusterframe.operators.seeding.oversampling import Candidates
from clusterframe.operators.seeding.plus_plus import pick_plus_plus
from clusterframe.operators.segments import Segments
from clusterframe.sources.scratch import get_checkpoint_dir
from tests import brute_force
from tests.compare import assert_close
from tests.frames import make_blobs, collect_columns, make_points_df

WEIGHTED_INITIALIZERS = [
    init_plus_plus,
    partial(seed_candidates, oversampling=3),
    partial(init_parallel, oversampling=3),
]


def sample_seeds_in_memory(vectors, k, weights, seed):
    seed_indices = Segments(vectors, np.array([0])).pick_plus_plus(
        k, np.arange(len(vectors)), weights, seed
    )
    return seed_indices[0].tolist()


def test_seed_sampling_matches_kmeans_plus_plus_distribution():
    vectors = np.array([[0.0], [1.0], [3.0], [7.0]])
    weights = np.array([1.0, 5.0, 2.0, 0.5])
    trials = 100_000
    segments = Segments(np.tile(vectors, (trials, 1)), np.arange(trials) * 4)
    seed_indices = segments.pick_plus_plus(
        3, np.arange(4 * trials), np.tile(weights, trials), seed=1
    )
    counts = Counter(map(tuple, (seed_indices % 4).tolist()))
    for order in permutations(range(4), 3):
        probability = 1 / 4
        for position in (1, 2):
            masses = (
                weights
                * brute_force.nearest(vectors, vectors[list(order[:position])])[1]
            )
            probability *= masses[order[position]] / masses.sum()
        assert (
            abs(counts[order] - trials * probability)
            < 5 * (trials * probability) ** 0.5
        )


@pytest.mark.parametrize("fetched", [1, 7, 10_000])
def test_seeds_are_independent_of_fetch_size(spark, broadcast_bound, fetched):
    vectors = make_blobs(400)
    weights = np.random.default_rng(1).pareto(1, 400)
    points = make_points_df(spark, vectors, w=weights)
    with broadcast_bound(fetched), PointBlocks.pack(
        points, id_col="id", weight_col="w"
    ) as blocks:
        results = pick_plus_plus(
            blocks, [Seeding("plus_plus", 9, seed=seed) for seed in range(20)]
        )
    for seed, selected in enumerate(results):
        assert selected.ids.tolist() == sample_seeds_in_memory(
            vectors, 9, weights, seed
        )


@pytest.mark.parametrize("weight", [0.0, 1e-30, 1e308])
def test_degenerate_weights_fall_back_to_uniform_distinct_seeds(spark, weight):
    vectors = np.repeat(np.arange(0.0, 60, 10), 3)[:, None]
    weights = np.full(18, weight)
    weights[0] = 1.0
    seeds = collect_columns(
        init_plus_plus(make_points_df(spark, vectors, w=weights), 6, "w"), "cluster_id"
    )
    assert sorted(seeds["centroid"].ravel()) == [0, 10, 20, 30, 40, 50]
    assert seeds["id"].tolist() == sample_seeds_in_memory(vectors, 6, weights, 42)


def test_sampling_probabilities_are_capped_at_one(tiny):
    result = collect_columns(
        oversample_round(tiny, Centroids.numbered([[0, 0]]), 3), "id"
    )
    assert_close(result["probability"], [0, 12 / 234, 1, 1, 78 / 234])
    assert result["kept"][[0, 2, 3]].tolist() == [False, True, True]


def test_nothing_is_sampled_when_all_distances_are_zero(spark):
    result_df = oversample_round(
        make_points_df(spark, [[1], [1]]), Centroids.numbered([[1]]), 3
    )
    assert [(row.probability, row.kept) for row in result_df.collect()] == [
        (0, False)
    ] * 2


def test_candidates_match_individual_oversampling_rounds(spark):
    points = make_points_df(spark, make_blobs(500))
    candidates = collect_columns(
        seed_candidates(points, 5, oversampling=8, rounds=7), "cluster_id"
    )
    for round_no in (1, 2, 6, 7):
        previous = Centroids.numbered(
            candidates["centroid"][candidates["round_no"] < round_no]
        )
        sampled = collect_columns(
            oversample_round(points, previous, 8, round_no).filter("kept")
        )["features"]
        assert (
            np.unique(sampled, axis=0)
            == candidates["centroid"][candidates["round_no"] == round_no]
        ).all()


def test_sampling_rounds_reuse_one_cache_without_checkpointing(spark, scan_log):
    vectors = make_blobs(6000, dim=4, k=30)
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    points = make_points_df(spark, vectors)
    files_before = set(checkpoint_dir.rglob("*"))
    candidates = collect_columns(
        seed_candidates(points, 5, oversampling=60, rounds=20), "cluster_id"
    )
    assert scan_log == [1] * 22 and set(checkpoint_dir.rglob("*")) == files_before
    previous = Centroids.numbered(candidates["centroid"][candidates["round_no"] < 20])
    sampled = collect_columns(
        oversample_round(points, previous, 60, 20).filter("kept")
    )["features"]
    assert (
        np.unique(sampled, axis=0)
        == candidates["centroid"][candidates["round_no"] == 20]
    ).all()
    assert (
        candidates["weight"] == brute_force.sizes(vectors, candidates["centroid"])
    ).all()


@pytest.fixture
def notes_on_small_tables(monkeypatch):
    """Return a function that enables block annotations for small tables.

    The function returns a list that records the number of new candidates in each search.
    """

    def enable_annotations():
        search_sizes = []
        original_search = oversampling.NewcomerSearch

        def search_spy(centroids, ranks, num_known):
            search_sizes.append(len(centroids) - num_known)
            return original_search(centroids, ranks, num_known)

        monkeypatch.setattr(oversampling, "_NOTED_POINTS_PER_CORE", 1)
        monkeypatch.setattr(oversampling, "NewcomerSearch", search_spy)
        return search_sizes

    return enable_annotations


def test_annotations_skip_known_candidates_and_survive_cache_eviction(
    spark, monkeypatch, notes_on_small_tables
):
    points = make_points_df(
        spark, make_blobs(4000, dim=12, k=30), site=np.arange(4000) % 2
    )
    seedings = [Seeding("parallel", 5, 30, rounds=10, group=group) for group in (0, 1)]
    jsc = spark.sparkContext._jsc
    cached_before = set(jsc.getPersistentRDDs())

    def sample_candidates():
        with PointBlocks.pack(
            points, id_col="id", group_col="site", partitions=2
        ) as blocks:
            return oversampling.draw_candidates(blocks, seedings)

    def annotate_and_evict(blocks, annotate_fn, original_annotate=PointBlocks.annotate):
        original_annotate(blocks, annotate_fn)
        [rdd_id] = set(jsc.getPersistentRDDs()) - cached_before
        jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)

    expected = sample_candidates()
    search_sizes = notes_on_small_tables()
    monkeypatch.setattr(PointBlocks, "annotate", annotate_and_evict)
    np.testing.assert_equal(sample_candidates(), expected)
    assert max(search_sizes) < 0.6 * len(expected[0].vectors)
    assert set(jsc.getPersistentRDDs()) <= cached_before


def test_candidate_reduction_uses_weighted_seeding_and_unweighted_means():
    # The distant candidate has zero weight, so only the uniform first draw can select it.
    vectors = np.array([[-10.0, 0], [10, 0], [1, 19]])
    weights = np.array([1000, 1000, 0])
    candidates = Candidates(vectors, np.zeros(3), weights)
    seedings = (Seeding("parallel", 2, 1, seed=seed) for seed in range(600))
    outcomes = Counter(
        str(sorted(reduce_candidates(candidates, seeding).tolist()))
        for seeding in seedings
    )
    # Two thirds of runs start with one high-weight candidate and must then select the other.
    # With unweighted seeding, only a third would select both.
    assert 360 < outcomes["[[-10.0, 0.0], [5.5, 9.5]]"] < 440


def test_no_candidates_are_lost_when_fetch_size_is_too_small(spark, monkeypatch):
    points = make_points_df(spark, make_blobs(500))
    expected = seed_candidates(points, 5, oversampling=20, rounds=2).collect()
    monkeypatch.setattr(
        "clusterframe.operators.seeding.oversampling._SPARE_DEVIATIONS", -3
    )
    assert seed_candidates(points, 5, oversampling=20, rounds=2).collect() == expected


def test_samples_merge_across_multiple_levels(spark, broadcast_bound, monkeypatch):
    monkeypatch.setattr("clusterframe.operators.sampling._MERGE_FAN_IN", 3)
    points = make_points_df(spark, make_blobs(200))
    top_ids_request = SampleRequest(
        0, 7, lambda block: (-1.0 * block.ids, len(block.ids))
    )
    with broadcast_bound(7), PointBlocks.pack(
        points, id_col="id", partitions=11
    ) as blocks:
        [sample] = draw_samples(blocks, [top_ids_request])
    assert sample.ids.tolist() == list(range(199, 192, -1)) and sample.mass == 200


def test_weights_break_ties_by_rank_across_many_sampling_rounds(spark):
    vectors = np.random.default_rng(0).integers(0, 25, (3000, 2)).astype(float)
    candidates = collect_columns(
        seed_candidates(make_points_df(spark, vectors), 5, 4, rounds=19), "cluster_id"
    )
    assert set(candidates["round_no"]) == set(range(20))
    assert (
        candidates["weight"] == brute_force.sizes(vectors, candidates["centroid"])
    ).all()


def test_weights_from_annotations_break_ties_by_rank(spark, notes_on_small_tables):
    vectors = np.random.default_rng(0).integers(0, 40, (6000, 2)).astype(float)
    search_sizes = notes_on_small_tables()
    seeding = Seeding("parallel", 5, 20, rounds=10)
    with PointBlocks.pack(
        make_points_df(spark, vectors), id_col="id", partitions=2
    ) as blocks:
        [candidates] = oversampling.draw_candidates(blocks, [seeding])
    assert search_sizes[-1] == (candidates.round_nos > 8).sum()
    assert (candidates.weights == brute_force.sizes(vectors, candidates.vectors)).all()


def test_sampling_continues_until_there_are_k_candidates(spark):
    candidates = collect_columns(
        seed_candidates(
            make_points_df(spark, make_blobs(50)), 6, oversampling=0.7, rounds=1
        )
    )
    last_round = candidates["round_no"].max()
    assert (
        (candidates["round_no"] < last_round).sum() < 6 <= len(candidates["round_no"])
    )
    assert set(candidates["round_no"]) == set(range(last_round + 1))


def test_sampling_stops_when_every_point_is_a_candidate(spark):
    points = make_points_df(spark, [[10], [10], [10], [0]])
    candidates = collect_columns(
        seed_candidates(points, 2, oversampling=5, rounds=1000), "cluster_id"
    )
    assert candidates["centroid"].ravel().tolist() == [0, 10] and candidates[
        "weight"
    ].tolist() == [1, 3]


@pytest.mark.parametrize("method", WEIGHTED_INITIALIZERS)
def test_too_few_distinct_vectors_fail_fast(spark, method):
    with pytest.raises(TooFewPoints, match="2 centroids from 1 distinct"):
        method(make_points_df(spark, [[1, 1]] * 5), 2)


def test_random_init_allows_duplicate_vectors_but_requires_k_points(spark):
    points = make_points_df(spark, [[1, 1]] * 5)
    assert init_random(points, 2).select("id").distinct().count() == 2
    with pytest.raises(TooFewPoints, match="6 centroids from 5 points"):
        init_random(points, 6)


@pytest.mark.parametrize(
    "settings", [("farthest", 3), ("random", 0), ("parallel", 3, 0.0)]
)
def test_rejects_invalid_seeding_settings(settings):
    with pytest.raises(InvalidInput):
        Seeding(*settings)


def test_seeds_are_independent_of_partitioning_and_merge_strategy(
    spark, broadcast_bound
):
    points = make_points_df(spark, make_blobs(900))
    seedings = [
        Seeding("random", 6),
        Seeding("plus_plus", 6),
        Seeding("parallel", 6, 12, 2),
    ]
    seedings.append(Seeding("plus_plus", 3, seed=1))
    results = []
    for partitions, broadcast_limit in ((1, 10_000), (4, 10_000), (16, 60)):
        blocks = PointBlocks.pack(points, id_col="id", partitions=partitions)
        with blocks, broadcast_bound(broadcast_limit):
            results.append(
                [seeds.vectors.tolist() for seeds in choose_seeds(blocks, seedings)]
            )
    assert results[0] == results[1] == results[2]
    assert (
        collect_columns(init_random(points, 6), "cluster_id")["centroid"].tolist()
        == results[0][0]
    )
