import numpy as np

from clusterframe.operators.preparation import prepare_dataset
from clusterframe.operators.training import train
from clusterframe.plans.experiments import compare_scaling
from tests.compare import assert_close
from tests.frames import collect_columns, get_physical_plan


def test_compare_scaling_trains_both_variants_from_one_scan(spark, monkeypatch):
    scan_counts = []

    def spy_train(blocks, runs):
        scan_counts.append(
            get_physical_plan(blocks.frame)
            .split("== Initial Plan ==")[0]
            .count("Range (")
        )
        return train(blocks, runs)

    monkeypatch.setattr("clusterframe.plans.experiments.truth.train", spy_train)
    records = spark.range(60).selectExpr(
        "id % 2 * 100 + id % 3 AS size", "string(id % 2) AS label"
    )
    result = collect_columns(
        compare_scaling(prepare_dataset(records, ["size"], "label")), "standardized"
    )
    assert scan_counts == [1] and result["purity"].tolist() == [1, 1]
    assert_close(result["cost"], np.array([2 / 3, 2 / 3 / (2500 + 2 / 3)]))
