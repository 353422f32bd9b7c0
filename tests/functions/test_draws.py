import numpy as np
import pytest

from clusterframe import InvalidInput
from clusterframe.functions.draws import (
    derive_seed,
    sample_rows,
    uniform,
    uniform_array,
)
from tests.frames import collect_columns


def test_spark_and_numpy_generate_same_random_values(spark):
    ids = np.array([-(2**63), -1, 0, 1, 2**40, 2**63 - 1])
    df = spark.createDataFrame([(key,) for key in ids.tolist()], "id long")
    for seed in (0, derive_seed(42, "anything")):
        actual = collect_columns(df.withColumn("u", uniform("id", seed)), "id")["u"]
        assert (actual == uniform_array(ids, seed)).all()


def test_draws_are_uniform_and_independent_across_rows_and_seeds():
    ids = np.arange(200_000)
    first, second = (
        uniform_array(ids, derive_seed(42, "batch", step)) for step in (1, 2)
    )
    assert 0 < first.min() and first.max() < 1
    assert np.abs(np.histogram(first, 20)[0] - 10_000).max() < 500
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01
    assert abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.01


def test_sample_is_independent_of_partitioning(spark):
    single_df, multi_df = (
        sample_rows(spark.range(0, 500, 1, n), "id", 0.2, 7) for n in (1, 16)
    )
    assert sorted(single_df.collect()) == sorted(multi_df.collect())


@pytest.mark.parametrize(
    ("id_col", "fraction"), [("label", 0.5), ("absent", 0.5), ("id", 0), ("id", 2)]
)
def test_sampling_requires_integer_ids_and_valid_fraction(tiny, id_col, fraction):
    with pytest.raises(InvalidInput):
        sample_rows(tiny, id_col, fraction, 1)
