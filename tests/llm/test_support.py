import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from clusterframe.llm.support.batches import rebatch_by_bytes
from clusterframe.llm.support.components import connected_components
from clusterframe.llm.support.compression import compress, decompress
from clusterframe.llm.support.skew import with_group_representatives, replicate_to_tiles
from clusterframe.llm.support.successors import with_successors
from clusterframe.llm.support.tables import ensure_materialized, estimate_num_tasks
from clusterframe.llm.support.words import Words, rolling_hashes
from clusterframe.sources.scratch import get_checkpoint_dir
from clusterframe.sources.tables import read_table
from tests.llm.brute_force import find_connected_components, make_ngrams, split_words
from tests.llm.corpora import make_documents_df, to_sorted_tuples

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "Z", "[", "É", "\x00", " ", "\t", "\r", "\x0e", "long" * 15]
)


@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=1),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_window_hashes_are_equal_iff_words_are_equal(texts, window_size):
    words = Words.of(pa.array(texts, pa.string()), lower=True)
    hashes = rolling_hashes(words.hashes(), window_size)[
        words.windows(window_size)[0]
    ].tolist()
    ngrams = [
        ngram
        for text in texts
        for ngram in make_ngrams(split_words(text, lower=True), window_size)
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@given(st.lists(st.lists(st.integers(0, 2**40))))
@settings(deadline=None)
def test_compression_round_trip(lists):
    arrays = decompress(compress(*(np.array(values, np.int64) for values in lists)))
    assert [values.tolist() for values in arrays] == lists


def test_rebatching_is_independent_of_input_batch_size():
    table = pa.table({"text": ["x" * (i * 37 % 500) for i in range(200)]})
    batch_sizes = [
        list(map(len, rebatch_by_bytes(table.to_batches(size), "text", 2000)))
        for size in (1, 7, 200)
    ]
    assert batch_sizes[0] == batch_sizes[1] == batch_sizes[2]
    assert sum(batch_sizes[0]) == 200 and max(batch_sizes[0]) < 15


@pytest.mark.parametrize("task_edges", [60, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, task_edges):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(150)] + [
        (999, node) for node in range(200, 500)
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(100)]
    components_df = connected_components(
        spark.createDataFrame(edges, "id long, other long"), task_edges
    )
    assert to_sorted_tuples(components_df) == to_sorted_tuples(
        find_connected_components(e for e in edges if e[0] != e[1]).items()
    )


def test_group_representatives_use_salting_for_hot_keys(spark):
    members_df = spark.range(3000).select(
        "id", expr("if(id < 2000, 0, id)").alias("key")
    )
    result_df = with_group_representatives(members_df.hint("shuffle_merge"), "key")
    assert "salt" in result_df._jdf.queryExecution().executedPlan().toString()
    assert to_sorted_tuples(result_df.groupBy("key", "hub", "size").count()) == [
        (0, 0, 2000, 2000)
    ]


def test_tiles_pair_leading_blocks_with_all_blocks(spark):
    blocks_df = spark.range(4).toDF("block")
    tile_counts_df = (
        replicate_to_tiles(blocks_df, lit(4), leading=lit(2))
        .groupBy("low", "high")
        .count()
    )
    expected = [
        (low, high, 1 + (low != high)) for low in range(2) for high in range(low, 4)
    ]
    assert to_sorted_tuples(tile_counts_df) == expected


@pytest.mark.parametrize("ranges", [1, 7, 200])
def test_successors_cross_range_boundaries_with_skewed_ids(spark, ranges):
    doc_ids = [
        None,
        None,
        -(2**62),
        *sorted([*range(40), 0, 17, 17]),
        *(9**n for n in range(2, 19)),
    ]
    rows = [(doc_id, f"text {position:02}") for position, doc_id in enumerate(doc_ids)]
    actual = with_successors(
        make_documents_df(spark, rows[::-1]), ranges=ranges
    ).collect()
    expected = [
        (*row, next_text) for row, (_, next_text) in zip(rows, rows[1:] + rows[:1])
    ]
    assert to_sorted_tuples(
        (row.id, row.text, row.next_text) for row in actual
    ) == to_sorted_tuples(expected)
    text_by_position = {row.place: row.text for row in actual}
    assert all(text_by_position[row.next_place] == row.next_text for row in actual)


def test_estimates_one_task_for_empty_input_of_unknown_size(spark):
    assert (
        estimate_num_tasks(
            ensure_materialized(spark.createDataFrame([(1,)]).limit(0)), 1 << 20
        )
        == 1
    )


def test_materializes_only_inputs_with_nondeterministic_order(spark, data_dir):
    scan_df = read_table(spark, data_dir, "documents").filter("doc_id > 3")
    assert ensure_materialized(scan_df) is scan_df
    assert all(
        get_checkpoint_dir(spark) in path
        for path in ensure_materialized(scan_df.distinct()).inputFiles()
    )
