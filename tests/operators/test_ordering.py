import re

from clusterframe import shuffle_rows
from clusterframe.operators.ordering import (
    latest_per_key,
    rank_rows,
    shuffle_with_positions,
)
from tests.frames import collect_columns, get_physical_plan, session_setting


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(splits, partitions, seed=1):
        shuffled = shuffle_rows(
            spark.range(0, 300, 1, splits), seed, partitions=partitions
        )
        return [row.id for row in shuffled.collect()]

    assert (
        get_shuffled_ids(1, 1)
        == get_shuffled_ids(16, 5)
        != get_shuffled_ids(1, 1, seed=2)
    )


def test_positions_match_row_order_after_single_shuffle(spark):
    numbered = shuffle_with_positions(spark.range(40), partitions=64)
    assert get_physical_plan(numbered).count("+- Exchange") == 1
    result = collect_columns(numbered)
    assert result["shuffle_pos"].tolist() == list(range(40))
    assert result["id"].tolist() == [
        row.id for row in shuffle_rows(spark.range(40)).collect()
    ]


def test_ranks_continue_across_partitions(spark):
    df = spark.range(0, 900, 1, 7).selectExpr("id % 3 AS kind", "-id AS value")
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        ranked = rank_rows(df, "value", "place", by=["kind"])
    assert (
        collect_columns(ranked, "kind", "value")["place"].tolist()
        == list(range(300)) * 3
    )


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    df = spark.createDataFrame(
        [(1, None), (1, 5), (1, 5), (2, None)], "key int, version int"
    )
    latest = latest_per_key(df, "key", ["version"])
    assert "Partial" in get_physical_plan(latest)
    assert sorted(map(tuple, latest.collect())) == [(1, 5), (2, None)]


def test_sort_task_count_scales_with_input_size(spark):
    plans = (
        get_physical_plan(shuffle_rows(spark.range(n_rows)))
        for n_rows in (1000, 1 << 30, 1 << 40)
    )
    task_counts = [
        int(re.search(r"Exchange .*, (\d+)\), REPARTITION", plan)[1]) for plan in plans
    ]
    assert task_counts == [8, 256, 262_144]
