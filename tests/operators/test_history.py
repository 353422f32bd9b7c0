import pytest

from clusterframe import StopRule, check_convergence, cost_history
from clusterframe.operators.history import assignment_changes, estimate_costs
from tests.compare import assert_close, assert_same_table
from tests.frames import collect_columns


@pytest.fixture(scope="module")
def versions(spark):
    """Return four model versions: initial, improved, unchanged, and reverted to the initial one."""
    initial = [[0.0, 0.0], [10.0, 0.0]]
    improved = [[5 / 3, 1.0], [10.0, 1.0]]
    rows = [
        (iteration, cluster_id, centroid)
        for iteration, model in enumerate([initial, improved, improved, initial])
        for cluster_id, centroid in enumerate(model)
    ]
    schema = "iteration int, cluster_id long, centroid array<double>"
    return spark.createDataFrame(rows, schema).checkpoint()


def test_cost_increase_counts_as_converged(tiny, versions):
    result = collect_columns(check_convergence(tiny, versions), "iteration")
    assert_close(result["rel_improvement"], [20 / 51, 0, -20 / 31])
    assert result["by_cost"].tolist() == [False, True, True]
    assert result["by_movement"].tolist() == [False, True, False]


@pytest.mark.parametrize(
    ("rule", "converged"),
    [
        (StopRule(tol=0.5), [True, True, True]),
        (StopRule(check_every=3), [False, False, True]),
        (StopRule(tol=0, on_movement=True), [False, True, False]),
        (StopRule(tol=0), [False, False, False]),
    ],
)
def test_convergence_criteria_can_be_tuned_or_disabled(tiny, versions, rule, converged):
    result = collect_columns(check_convergence(tiny, versions, rule), "iteration")
    assert result["converged"].tolist() == converged


@pytest.mark.parametrize("operator", [cost_history, assignment_changes])
def test_versions_over_broadcast_limit_are_scored_sequentially(
    tiny, versions, broadcast_bound, operator
):
    with broadcast_bound(5):
        sequential = operator(tiny, versions).toArrow()
    assert_same_table(sequential, operator(tiny, versions).toArrow())


def test_empty_sample_returns_null_estimates(tiny, versions):
    estimates = estimate_costs(tiny, versions, 1e-12).drop("iteration").collect()
    assert list(map(tuple, estimates)) == [(0, None, None)] * 4
