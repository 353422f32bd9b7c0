import math

import pytest

from clusterframe import Centroids, RecordModel, TooFewPoints, prepare_dataset
from clusterframe.plans.repair import repair_records
from clusterframe.sources.versioned import VersionedFolder

SCHEMA = "id long, kind string, size int, rate double"
COMPLETE_ROWS = [
    (0, "b", 1, 0.0),
    (1, "a", 2, 0.0),
    (2, "b", 10, 8.0),
    (3, "b", 13, 9.0),
]


@pytest.fixture(scope="module")
def model(spark):
    """Return an unscaled model whose third cluster contains no complete records."""
    records = spark.createDataFrame(COMPLETE_ROWS, SCHEMA)
    dataset = prepare_dataset(records, ["kind", "size", "rate"], standardize=False)
    centroids = Centroids.numbered([[0, 1, 0], [1, 11, 8], [1, 50, 8]])
    return RecordModel(dataset.encoder, centroids, centroids.to_frame(spark))


def test_imputes_only_missing_values_from_non_empty_clusters(spark, model, tmp_path):
    expected_by_input = {
        (4, None, None, math.nan): (4, "a", 1.5, 0.0, 3, 0, 0.0),
        (5, "a", 50, math.inf): (5, "a", 50.0, 8.5, 1, 1, 1 + 39.0**2),
        (6, "new", None, 7.0): (6, "new", 11.5, 7.0, 1, 1, 1.0),
        (7, "new", 6, 4.0): (7, "new", 6.0, 4.0, 0, 0, 41.0),
    }
    records = spark.createDataFrame([*COMPLETE_ROWS, *expected_by_input], SCHEMA)
    repaired_df = repair_records(model, records, str(tmp_path)).read("records")
    assert repaired_df.columns == [*records.columns, "gaps", "cluster_id", "dist2"]
    rows = sorted(map(tuple, repaired_df.collect()))
    assert [row[:5] for row in rows[:4]] == [(*row, 0) for row in COMPLETE_ROWS]
    assert rows[4:] == list(expected_by_input.values())


def test_no_complete_records_raises_without_publishing(spark, model, tmp_path):
    with pytest.raises(TooFewPoints):
        repair_records(
            model, spark.createDataFrame([(0, None, 1, 0.0)], SCHEMA), str(tmp_path)
        )
    assert not VersionedFolder(spark, str(tmp_path)).versions()
