"""Check that single-scan jobs produce scalable physical plans."""

import re

import pytest

from clusterframe.queries import inspection, preparation, scoring, training
from tests.frames import get_physical_plan, session_setting

SLOW_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def plan(spark, odd_dir):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", 10_000):
        yield lambda job: get_physical_plan(job(spark, odd_dir))


@pytest.mark.parametrize(
    "job",
    [
        scoring.centroid_distances,
        scoring.cluster_sizes,
        scoring.baseline_cost_connections,
        scoring.snapshot_cost_history,
        scoring.assignment_changes,
        training.lloyd_step,
        training.minibatch_step,
        training.cluster_each_host,
        inspection.cluster_profiles,
        inspection.cluster_exemplars,
        inspection.cluster_silhouette,
        inspection.farthest_connections,
    ],
    ids=lambda job: job.__name__,
)
def test_table_is_scanned_and_scored_once(plan, job):
    plan_text = plan(job)
    assert len(re.findall("FileScan.*(mixture_points|net_connections)", plan_text)) == 1
    assert len(re.findall("ArrowEvalPython|MapInArrow (?!contenders)", plan_text)) == 1
    assert not any(node in plan_text for node in SLOW_PLAN_OPERATORS)


def test_unused_columns_are_pruned(plan):
    assert "ReadSchema: struct<features:array<float>>" in plan(scoring.clustering_cost)


def test_encoding_pushes_down_filter_and_avoids_shuffle(plan):
    plan_text = plan(preparation.assemble_features)
    assert (
        "PushedFilters: [IsNotNull(duration)" in plan_text
        and "started_at" not in plan_text
    )
    assert (
        plan_text.count("BroadcastHashJoin") == 3
        and "hashpartitioning" not in plan_text
    )


def test_encoding_long_tail_services_avoids_shuffle(plan, broadcast_bound):
    with broadcast_bound(9):
        plan_text = plan(preparation.assemble_features)
    assert (
        "PushedFilters: [IsNotNull(duration)" in plan_text
        and "started_at" not in plan_text
    )
    assert "rare_code(" in plan_text and "hashpartitioning" not in plan_text


def test_minibatch_is_sampled_before_scoring(plan):
    plan_text = plan(training.minibatch_step)
    assert plan_text.index("ArrowEvalPython") < plan_text.index("xxhash64")


def test_farthest_connections_avoids_global_sort(plan):
    plan_text = plan(inspection.farthest_connections)
    assert (
        "TakeOrderedAndProject(limit=100" in plan_text
        and "rangepartitioning" not in plan_text
    )
