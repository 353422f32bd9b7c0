from pathlib import Path

import pytest

from clusterframe.cli import main, get_builtin_jobs
from clusterframe.sources.versioned import VersionedFolder


def test_train_then_score_lines(spark, odd_dir, tmp_path):
    train_args = [
        "--k",
        "3",
        "--rounds",
        "1",
        "--batch-fraction",
        "0.5",
        "--updates",
        "2",
    ]
    main(["train", f"{odd_dir}/net_connections.parquet", str(tmp_path), *train_args])
    lines_path = f"{odd_dir}/connection_lines.parquet"
    main(["score-lines", f"{tmp_path}/model", lines_path, f"{tmp_path}/lines"])
    output = VersionedFolder(spark, f"{tmp_path}/lines")
    assert {row.cluster_id for row in output.read("scores").collect()} <= {0, 1, 2}
    reasons = {row.reason for row in output.read("quarantine").collect()}
    assert reasons == {"empty", "field_count", "bad_number", "unseen_category"}


def test_generate_then_train_and_score_vectors(spark, odd_dir, tmp_path):
    main(["generate", f"{tmp_path}/mixture", "--k", "3", "--no-standardize"])
    mixture_path = VersionedFolder(spark, f"{tmp_path}/mixture").path()
    column_args = ["--vector-col", "features", "--id-col"]
    for init_args in (
        ["--k", "3", "--seeding", "plus_plus"],
        ["--start", f"{mixture_path}/centres"],
    ):
        main(
            [
                "train",
                f"{mixture_path}/points",
                str(tmp_path),
                *column_args,
                "id",
                *init_args,
            ]
        )
    assignments_df = (
        VersionedFolder(spark, f"{tmp_path}/results").read("assignments").orderBy("id")
    )
    assert [row.cluster_id for row in assignments_df.collect()] == sorted(
        [0, 1, 2] * 50
    )

    edge_case_path = f"{odd_dir}/mixture_points.parquet"
    main(
        [
            "score",
            f"{tmp_path}/model",
            edge_case_path,
            f"{tmp_path}/scores",
            *column_args,
            "point_id",
        ]
    )
    output = VersionedFolder(spark, f"{tmp_path}/scores")
    scored_df = output.read("assignments")
    rejected_df = output.read("quarantine")
    assert (
        0
        < rejected_df.count()
        == spark.read.parquet(edge_case_path).count() - scored_df.count()
    )


def test_builtin_job_writes_output(spark, odd_dir, tmp_path):
    main(["run", "cluster_stats", odd_dir, "--output", f"{tmp_path}/stats"])
    assert spark.read.parquet(f"{tmp_path}/stats").count() == 6


def test_missing_model_exits_with_error_message(spark, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="no complete version"):
        main(
            [
                "score",
                str(tmp_path),
                f"{odd_dir}/net_connections.parquet",
                f"{tmp_path}/out",
            ]
        )


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert all(
        job.__doc__ and f"`{name}`" in guide for name, job in get_builtin_jobs().items()
    )
