import numpy as np
import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from clusterframe import (
    Centroids,
    InvalidInput,
    ModelTooLarge,
    RecordModel,
    assign_clusters,
    baseline_cost,
    centroid_distances,
    cluster_sizes,
    cluster_stats,
    clustering_cost,
    fit_lloyd,
    label_centroids,
    nearest_distance,
)
from clusterframe.operators import blocks
from clusterframe.operators.approximate import approx_assign_clusters
from clusterframe.operators.quality import cluster_silhouette
from clusterframe.operators.scoring import model_slices
from clusterframe.queries.inputs import mixture_points
from clusterframe.sources.small import MAX_BYTES_SETTING
from clusterframe.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_close, assert_same_table
from tests.frames import (
    make_blobs,
    collect_columns,
    get_physical_plan,
    make_points_df,
    session_setting,
)


def test_distances_are_squared_and_ties_break_by_lowest_id(tiny, tiny_seeds):
    distances = collect_columns(
        centroid_distances(tiny, tiny_seeds), "id", "cluster_id"
    )["dist2"]
    assert distances.reshape(5, 3)[[1, 4]].tolist() == [
        [4, 104, 19604],
        [26, 26, 18826],
    ]
    assigned = collect_columns(assign_clusters(tiny, tiny_seeds), "id")
    assert assigned["cluster_id"].tolist() == [0, 0, 1, 1, 0]
    nearest = collect_columns(nearest_distance(tiny, tiny_seeds), "id")
    assert nearest["dist2"].tolist() == [0, 4, 0, 4, 26]


def test_aggregates_include_empty_clusters(spark, tiny, tiny_seeds):
    assert tuple(clustering_cost(tiny, tiny_seeds).first()) == (5, 34, 6.8)
    assert collect_columns(cluster_sizes(tiny, tiny_seeds), "cluster_id")[
        "n"
    ].tolist() == [3, 2, 0]
    stats = collect_columns(
        cluster_stats(tiny, tiny_seeds.to_frame(spark)), "cluster_id"
    )
    assert stats["vector_sum"].tolist() == [[5, 3], [20, 2], [0, 0]]


def test_baseline_uses_nearest_class_mean_regardless_of_label(tiny):
    means = collect_columns(label_centroids(tiny), "cluster_id")
    assert means["centroid"].tolist() == [[0, 0], [6.25, 1.25]]
    assert_close(tuple(baseline_cost(tiny, "label").first()), (2, 5, 7.175))


def test_assignment_matches_mllib(spark):
    points = make_points_df(spark, make_blobs(300)).withColumn(
        "vector", array_to_vector("features")
    )
    model = KMeans(k=7, seed=1, maxIter=3, featuresCol="vector").fit(points)
    assigned_df = assign_clusters(
        model.transform(points), Centroids.numbered(model.clusterCenters())
    )
    assert assigned_df.filter("prediction != cluster_id").isEmpty()


def test_assignment_uses_one_arrow_pass_without_shuffle_or_join(tiny, tiny_seeds):
    plan = get_physical_plan(assign_clusters(tiny, tiny_seeds))
    assert plan.count("ArrowEvalPython") == 1
    assert not any(node in plan for node in ("Exchange", "Join", "BatchEvalPython"))


def test_model_over_broadcast_limit_is_applied_in_slices(spark, broadcast_bound):
    rng = np.random.default_rng(0)
    points = make_points_df(spark, rng.integers(0, 4, (60, 2)))
    model = (
        Centroids.numbered(rng.integers(0, 4, (11, 2)))
        .to_frame(spark)
        .orderBy("centroid")
    )
    operators = (
        assign_clusters,
        approx_assign_clusters,
        centroid_distances,
        cluster_silhouette,
    )
    for operator in operators:
        with broadcast_bound(4):
            sliced = operator(points, model).toArrow()
        assert_same_table(sliced, operator(points, model).toArrow())


def test_saved_model_over_broadcast_limit_scores_correctly(
    spark, odd_archive, odd_model, broadcast_bound, tmp_path
):
    centroids = Centroids.numbered(make_blobs(100, dim=41))
    RecordModel(odd_model.encoder, centroids, centroids.to_frame(spark)).save(
        str(tmp_path)
    )
    with broadcast_bound(60):
        sliced = RecordModel.load(spark, str(tmp_path)).assign(odd_archive.records)
    assert_same_table(
        sliced.toArrow(), assign_clusters(odd_archive.points, centroids).toArrow()
    )


def test_byte_limit_applies_to_high_dimensional_models(spark, monkeypatch):
    vectors = make_blobs(200, dim=1536)
    merge_calls = []
    original_merge = blocks._merge_sums
    monkeypatch.setattr(
        blocks,
        "_merge_sums",
        lambda sums: merge_calls.append(1) or original_merge(sums),
    )
    points = make_points_df(spark, vectors)
    model = Centroids.numbered(vectors[:10])
    model_df = model.to_frame(spark)
    expected_fit = fit_lloyd(points, model, 1)
    assert not merge_calls
    with session_setting(spark, MAX_BYTES_SETTING, 50_000):
        assert [model_slice.k for model_slice in model_slices(model_df)] == [4, 4, 2]
        sliced = assign_clusters(points, model_df).toArrow()
        assert_close(
            fit_lloyd(points, model, 1).centroids.vectors,
            expected_fit.centroids.vectors,
        )
        with pytest.raises(ModelTooLarge):
            fit_lloyd(points, model_df)
    assert merge_calls
    assert_same_table(sliced, assign_clusters(points, model).toArrow())


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0]), (0, [2.0])], [(0, [1.0]), (1, [1.0, 2.0])]]
)
def test_rejects_empty_duplicate_id_and_ragged_models(spark, tiny, rows):
    with pytest.raises(InvalidInput):
        assign_clusters(
            tiny, spark.createDataFrame(rows, "cluster_id long, centroid array<double>")
        )


@pytest.mark.parametrize(
    ("vector", "message"),
    [([1, 2, 3], "3 dimensions, the model has 2"), ([1, np.nan], "non-finite")],
)
def test_invalid_points_fail_the_job(spark, tiny_seeds, vector, message):
    with pytest.raises(PythonException, match=message):
        assign_clusters(make_points_df(spark, [vector]), tiny_seeds).collect()


def test_clustering_cost_raises_on_empty_input(tiny, tiny_seeds):
    with pytest.raises(SparkRuntimeException, match="no valid points"):
        clustering_cost(tiny.filter("id < 0"), tiny_seeds).collect()


@pytest.mark.parametrize("dim", [2, 12, 60])
def test_approximate_search_meets_error_bound_on_unclustered_data(spark, dim):
    rng = np.random.default_rng(dim)
    vectors = np.tile(rng.normal(size=(4000, dim)), (2, 1))
    centroids = rng.normal(size=(2000, dim))
    points = make_points_df(spark, vectors)
    model = Centroids.numbered(centroids)
    actual = collect_columns(approx_assign_clusters(points, model), "id")
    exact_ids, exact_dist2 = brute_force.nearest(vectors[:4000], centroids)
    assert (actual["cluster_id"][:4000] == actual["cluster_id"][4000:]).all()
    assert (actual["cluster_id"][:4000] == exact_ids).mean() >= 0.95
    assert actual["dist2"].mean() <= 1.02 * exact_dist2.mean()


@pytest.mark.parametrize("allowed", [0, 0.02])
def test_approximate_search_meets_error_bound_for_outliers(spark, data_dir, allowed):
    model = Centroids.of(read_table(spark, data_dir, "fine_centroids"))
    rng = np.random.default_rng(0)
    vectors = model.vectors[rng.integers(0, 20, 60_000)] + rng.normal(
        0, 1e-3, (60_000, 15)
    )
    vectors[:30] = collect_columns(mixture_points(spark, data_dir))["features"][:450:15]
    actual = collect_columns(
        approx_assign_clusters(make_points_df(spark, vectors), model, allowed), "id"
    )
    outlier_dist2 = brute_force.nearest(vectors[:30], model.vectors)[1]
    exact_dist2 = np.concatenate(
        [outlier_dist2, brute_force.nearest(vectors[30:], model.vectors[:20])[1]]
    )
    assert (actual["dist2"] <= (1 + allowed + 1e-12) * exact_dist2).all()
