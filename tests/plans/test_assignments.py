import pytest

from clusterframe.plans.assignments import AssignmentTable
from clusterframe.queries.inputs import feed
from clusterframe.queries.serving_sql import CURRENT_ASSIGNMENTS
from clusterframe.sources import versioned
from tests.compare import assert_matches_sql, assert_same_table
from tests.frames import get_physical_plan


def test_merge_is_unaffected_by_ordering_duplicates_and_compaction(
    spark, odd_dir, odd_archive, odd_model, tmp_path
):
    messages = feed(spark, odd_dir)
    table = AssignmentTable(odd_model, str(tmp_path), max_pending_merges=1)
    table.create(odd_archive.records)
    for batch_filter in ("msg_id > 25", "msg_id > 10", "msg_id <= 25"):
        table.merge(messages.filter(batch_filter))
    assert len(list(tmp_path.glob("*/full"))) == 2
    assert_matches_sql(table.read().drop("received_at"), CURRENT_ASSIGNMENTS, odd_dir)
    reasons = sorted((row.msg_id, row.reason) for row in table.quarantine().collect())
    assert reasons == [(54, "unseen_category"), (55, "incomplete"), (56, "incomplete")]


def test_interrupted_merge_leaves_table_unchanged(
    spark, odd_dir, odd_archive, odd_model, tmp_path
):
    table = AssignmentTable(odd_model, str(tmp_path))
    table.create(odd_archive.records)
    snapshot = table.read().toArrow()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(versioned, "create_marker", lambda *_: 1 / 0)
        table.merge(feed(spark, odd_dir))
    assert_same_table(table.read().toArrow(), snapshot)
    table.merge(feed(spark, odd_dir))
    assert_matches_sql(table.read().drop("received_at"), CURRENT_ASSIGNMENTS, odd_dir)
    plan = get_physical_plan(table.read())
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        2,
        1,
        0,
    )
