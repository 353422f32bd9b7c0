import numpy as np
import pytest

from clusterframe import InvalidInput, TooFewPoints
from clusterframe.plans.experiments.folds import cross_validate, with_folds
from clusterframe.plans.experiments.trials import Method, run_trials
from clusterframe.queries.experiments import cross_validate_clustering
from clusterframe.queries.inputs_sql import is_complete_sql
from clusterframe.sources.schemas import (
    CONNECTION_FEATURES,
    CONNECTION_CATEGORICAL_COLS,
)
from tests import brute_force
from tests.compare import assert_close, connect_duckdb
from tests.frames import collect_columns, get_physical_plan

SCHEMA = "id long, kind string, rate double, label string"


def test_duplicate_features_share_a_fold_assigned_in_min_id_order(spark):
    rows = [(9, "a", 0.0), (1, "a", -0.0), (2, "A", 0.0), (3, None, 0.0)]
    rows += [(4, "a", 1.0), (5, "", 1.0)]
    records = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    actual = collect_columns(with_folds(records, ["kind", "rate"], "id", 3), "id")
    assert dict(zip(actual["id"], actual["fold"])) == {1: 0, 2: 1, 4: 2, 5: 0, 9: 0}


def test_held_out_fold_is_excluded_from_preprocessing_and_training(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        is_complete = is_complete_sql(CONNECTION_FEATURES, CONNECTION_CATEGORICAL_COLS)
        records = connection.sql(
            f"FROM net_connections WHERE {is_complete} ORDER BY conn_id"
        ).df()
    folds = (
        records.groupby(list(CONNECTION_FEATURES), sort=False).ngroup().to_numpy() % 5
    )
    rows = cross_validate_clustering(spark, data_dir).collect()
    assert [row.fold for row in rows] == list(range(5)) and any(
        row.unseen_n for row in rows
    )
    for row in rows:
        train_mask = folds != row.fold
        encoded = records[list(CONNECTION_FEATURES)].copy()
        for name in CONNECTION_CATEGORICAL_COLS:
            categories = sorted(set(encoded[name][train_mask]))
            encoded[name] = encoded[name].map(
                {value: code for code, value in enumerate(categories)}
            )
        values = encoded.to_numpy(float)
        scales = np.where(
            np.ptp(values[train_mask], axis=0), values[train_mask].std(axis=0), 1
        )
        points = (values - values[train_mask].mean(axis=0)) / scales
        test_mask = ~train_mask & ~np.isnan(points).any(axis=1)

        expected_counts = (
            train_mask.sum(),
            test_mask.sum(),
            (~train_mask & ~test_mask).sum(),
        )
        assert (row.train_n, row.test_n, row.unseen_n) == expected_counts
        assert row.k == len(row.seeds) == records["label"][train_mask].nunique()
        brute_force.assert_trained(
            points[train_mask], row.seeds, row.centroids, None, row.train_cost
        )
        assert_close(row.test_cost, brute_force.cost(points[test_mask], row.centroids))


@pytest.mark.parametrize(
    ("labels", "error", "message"),
    [
        ([None, None, "c"], InvalidInput, "has a label"),
        ("abc", TooFewPoints, "2 centroids"),
    ],
)
def test_rejects_invalid_training_records(spark, labels, error, message):
    rows = [(i, "a", float(i // 2), label) for i, label in enumerate(labels)]
    with pytest.raises(error, match=message):
        cross_validate(
            spark.createDataFrame(rows, SCHEMA), ["kind", "rate"], "label", "id", 2
        )


def test_single_scan_encoding_matches_per_fold_encoding(spark, monkeypatch):
    kinds = ["a", "B", "", "\u00e9"] * 15 + ["only once", "Z"]
    rows = [(i, kind, i**1.5, "xy"[i % 2]) for i, kind in enumerate(kinds)]
    records = spark.createDataFrame(rows, SCHEMA)
    scan_counts = []

    def run_trials_spy(blocks, trials):
        scan_counts.append(
            get_physical_plan(blocks.frame)
            .split("== Initial Plan ==")[0]
            .count("FileScan")
        )
        return run_trials(blocks, trials)

    def run_cross_validation():
        folds = cross_validate(
            records, ["rate", "kind"], "label", "id", 3, Method("random")
        )
        return collect_columns(folds, "fold")

    monkeypatch.setattr(
        "clusterframe.plans.experiments.folds.run_trials", run_trials_spy
    )
    single_scan_result = run_cross_validation()
    monkeypatch.setattr(
        "clusterframe.operators.categories.Dictionary.needs_shuffle", True
    )
    per_fold_result = run_cross_validation()
    assert scan_counts == [1, 3] and single_scan_result["unseen_n"].sum() == 2
    for name, values in single_scan_result.items():
        assert_close(values, per_fold_result[name])
