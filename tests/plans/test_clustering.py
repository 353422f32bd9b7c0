import numpy as np
import pytest
from pyspark.sql.functions import lit

from clusterframe import (
    Centroids,
    InvalidInput,
    RecordModel,
    Seeding,
    TooFewPoints,
    cluster_records,
    cluster_vectors,
)
from clusterframe.plans import detection
from clusterframe.plans.clustering import fit_resumable, refit
from clusterframe.plans.detection import (
    classify,
    fit_classifier,
    fit_outlier_model,
    flag_outliers,
)
from clusterframe.plans.experiments import (
    compare_inits,
    sweep_oversampling,
    time_by_partitions,
)
from clusterframe.plans.rebuilding import rebuild_model
from clusterframe.queries.inputs import feed
from clusterframe.sources.versioned import VersionedFolder
from tests.compare import assert_close, assert_same_table
from tests.frames import make_blobs, collect_columns, get_physical_plan, make_points_df


def test_saved_model_reproduces_assignments(spark, odd_archive, tmp_path):
    _, results = cluster_records(odd_archive, "conn_id", str(tmp_path), k=4, rounds=2)
    rescored_df = RecordModel.load(spark, f"{tmp_path}/model").assign(
        odd_archive.records
    )
    assert_same_table(
        results.read("assignments").toArrow(),
        rescored_df.select("conn_id", "cluster_id", "dist2").toArrow(),
    )
    assert results.read("quarantine").count() == 4


def test_k_above_distinct_record_count_raises_without_writing(odd_archive, tmp_path):
    with pytest.raises(TooFewPoints):
        cluster_records(odd_archive, "conn_id", str(tmp_path), k=100)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"k": 2, "seeding": "farthest"}, "unknown seeding"),
        ({"seeding": "random"}, "give k"),
        ({"seeding": Centroids.numbered([[1, 2, 3]])}, "2 dimensions, the model has 3"),
        ({"k": 6, "seeding": "plus_plus"}, "6 centroids from 5"),
    ],
)
def test_cluster_vectors_rejects_invalid_seeding_without_writing(
    tiny, tmp_path, settings, message
):
    with pytest.raises(InvalidInput, match=message):
        cluster_vectors(tiny, "id", str(tmp_path), **settings)
    assert not list(tmp_path.iterdir())


def test_rebuilt_model_scores_new_categories(
    spark, odd_dir, odd_archive, odd_model, tmp_path
):
    messages = feed(spark, odd_dir)
    rebuild_model(odd_model, odd_archive.records, messages, str(tmp_path))
    rejected_df = RecordModel.load(spark, f"{tmp_path}/model").rejects(messages)
    assert {row.msg_id for row in rejected_df.collect()} == {55, 56}
    assert VersionedFolder(spark, f"{tmp_path}/current").read("quarantine").count() == 6
    unseen_category_df = messages.withColumn("service", lit("unheard of"))
    with pytest.raises(TooFewPoints, match="none of the current records"):
        rebuild_model(
            odd_model,
            odd_archive.records.limit(0),
            unseen_category_df,
            f"{tmp_path}/other",
        )


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path):
    vectors = make_blobs(200, k=9)
    points = make_points_df(spark, vectors)
    seeds = Centroids.numbered(vectors[:3])
    run_dir = str(tmp_path / "broken")
    checkpoints = VersionedFolder(spark, str(tmp_path / "broken"))
    fit_resumable(points, seeds, 2, run_dir)
    initial_versions = checkpoints.versions()
    seeds.to_frame(spark, n=0, iteration=3).write.parquet(
        f"{run_dir}/v0000000003-half/centroids"
    )
    resumed = fit_resumable(points, seeds, 4, run_dir).toArrow()
    final_versions = checkpoints.versions()
    assert initial_versions.items() <= final_versions.items()
    assert_same_table(
        resumed, fit_resumable(points, seeds, 4, str(tmp_path / "unbroken")).toArrow()
    )
    assert_same_table(fit_resumable(points, seeds, 4, run_dir).toArrow(), resumed)
    for other_seeds, iterations in (
        (vectors[:2], 5),
        (vectors[3:6], 5),
        (vectors[3:6], 4),
    ):
        with pytest.raises(InvalidInput, match="another model"):
            fit_resumable(points, Centroids.numbered(other_seeds), iterations, run_dir)
    assert checkpoints.versions() == final_versions


def test_refit_saves_new_version_and_preserves_previous(
    spark, odd_archive, odd_model, tmp_path
):
    odd_model.save(str(tmp_path))
    fit = refit(odd_model, odd_archive.points.filter("conn_id > 40"), str(tmp_path))
    old, new = (
        RecordModel.load(spark, str(tmp_path), version).centroids
        for version in (0, None)
    )
    assert (old.vectors == odd_model.centroids.vectors).all() and (
        old.ids == new.ids
    ).all()
    assert (new.vectors == fit.centroids.vectors).all() and (
        new.vectors != old.vectors
    ).any()


def test_cluster_labels_and_thresholds_are_saved_with_model(
    spark, odd_archive, tmp_path
):
    records = odd_archive.records
    encoder = odd_archive.encoder
    seeding = Seeding("plus_plus", 30)
    fit_classifier(records, encoder, seeding, "conn_id").save(f"{tmp_path}/names")
    fit_outlier_model(records, encoder, seeding, "conn_id", 0.9).save(
        f"{tmp_path}/limit"
    )
    classified = collect_columns(
        classify(RecordModel.load(spark, f"{tmp_path}/names"), records.dropna())
    )
    flagged = collect_columns(
        flag_outliers(RecordModel.load(spark, f"{tmp_path}/limit"), records)
    )
    assert (classified["predicted_label"] == classified["label"]).mean() > 0.9
    assert flagged["threshold"][0] == np.quantile(
        flagged["dist2"], 0.9, method="inverted_cdf"
    )


def test_outlier_threshold_uses_materialized_distances(odd_archive, monkeypatch):
    plans = []
    monkeypatch.setattr(
        detection,
        "distance_at_place",
        lambda df, *_: plans.append(get_physical_plan(df)) or 0.0,
    )
    fit_outlier_model(
        odd_archive.records, odd_archive.encoder, Seeding("random", 2), "conn_id"
    )
    assert "ExistingRDD[dist2" in plans[0] and "Arrow" not in plans[0]


@pytest.mark.parametrize("method", ["farthest", "parallel", "parallel_x", "random_2"])
def test_compare_inits_rejects_unknown_method(tiny, method):
    with pytest.raises(InvalidInput, match="unknown method"):
        compare_inits(tiny, 2, ["random", method])


def test_compare_inits_times_init_and_update_phases(tiny):
    row = compare_inits(tiny, 2, ["parallel_1.5"], rounds=1).first()
    assert row.init_seconds > 0 and row.update_seconds > 0 and row.true_cost is None


def test_sweep_with_zero_rounds_uses_one_random_seed_point(tiny):
    row, baseline = sweep_oversampling(tiny, 2, [1], [0]).orderBy("method").collect()
    assert row.baseline_cost == baseline.final_cost
    assert_close(row.final_cost, 20.8 if row.centroids == [[5, 1]] else 46.8)


def test_partition_count_does_not_affect_cost(spark):
    points = make_points_df(spark, make_blobs(500))
    seeds = Centroids.numbered(make_blobs(4))
    report = collect_columns(time_by_partitions(points, seeds, [2, 36], iterations=2))
    assert report["partitions"].tolist() == [2, 36]
    for trainer in ("lloyd", "minibatch"):
        assert_close(*report[f"{trainer}_cost"])
        assert (report[f"{trainer}_seconds"] > 0).all()
