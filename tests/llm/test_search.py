import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clusterframe.llm import build_sliced_index
from clusterframe.llm.bit_slices import SlicedBlock
from clusterframe.llm.search import _search_tile, _build_sliced_blocks
from tests.llm.brute_force import clamped_dot_product, quantise
from tests.llm.corpora import make_embeddings_df, to_sorted_tuples


@given(
    st.integers(1, 150),
    st.integers(1, 6),
    st.sampled_from([1, 3, 50, 2**40]),
    st.integers(0, 99),
)
@settings(deadline=None, max_examples=60)
def test_bit_sliced_top_k_matches_brute_force(num_rows, dims, max_magnitude, seed):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_magnitude, max_magnitude, (count, dims))
        for count in (num_rows, 3)
    )
    candidate_mask = rng.random((3, num_rows)) < 0.9
    expected = []
    for query_index, weights in enumerate(queries.tolist()):
        scores = [clamped_dot_product(weights, vector) for vector in vectors.tolist()]
        exact_scores = vectors.astype(object) @ np.array(weights, object)
        top_rows = sorted(
            np.flatnonzero(candidate_mask[query_index]),
            key=lambda row: -exact_scores[row],
        )[:5]
        expected += [(query_index, row, scores[row]) for row in sorted(top_rows)]
    assert (
        list(zip(*SlicedBlock.of(vectors).top_rows(queries, candidate_mask, 5)))
        == expected
    )


@pytest.mark.parametrize("k", [4, 1000])
def test_search_matches_brute_force_with_ties_and_edge_cases(spark, k):
    vectors = np.random.default_rng(0).integers(-2, 3, (200, 4)) / 50
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())]
    valid_rows = rows + [
        rows[3],
        (300, [], 0),
        (301, [0.5], 0),
        (302, [0.1] * 900, 0),
        (303, [1e9], 0),
    ]
    valid_rows += [(320 + i, [1e30, i * 1e25], 0) for i in range(6)] + [
        (330, [-1e308], 0)
    ]
    invalid_rows = [
        (None, [1.0], 0),
        (310, None, 0),
        (311, [1.0, None], 0),
        (312, [math.nan], 0),
    ]
    invalid_rows += [(313, [-math.inf], 0)]
    embeddings_df = make_embeddings_df(spark, valid_rows + invalid_rows)

    quantised = [(vec_id, quantise(vector, 64)) for vec_id, vector, _ in valid_rows]
    expected = []
    for query_id, query in dict(quantised).items():
        candidates = (row for row in quantised if row[0] != query_id)
        scored = (
            (-clamped_dot_product(query, vector), candidate_id)
            for candidate_id, vector in candidates
        )
        for rank, (negated_score, candidate_id) in enumerate(sorted(scored)[:k], 1):
            expected.append((query_id, rank, candidate_id, -negated_score))
    index = build_sliced_index(embeddings_df, block_bytes=2000)
    assert to_sorted_tuples(
        index.search(embeddings_df, k, side_bytes=4000 * k)
    ) == to_sorted_tuples(expected)


def search_in_one_task(vectors, query_ids, k, block_bytes):
    batch = pa.record_batch({"id": np.arange(len(vectors)), "vector": vectors})
    columns = zip(*_build_sliced_blocks([batch], block_bytes))
    column_names = ["block", "bytes", "ids", "lows", "slices"]
    blocks = pa.record_batch(
        [[value for [value] in column] for column in columns], column_names
    )
    queries = batch.take(query_ids).append_column("query", pa.array(query_ids))
    result_columns = zip(*_search_tile(blocks, queries, k, exclude_own_id=True))
    return len(blocks), list(
        zip(*(np.concatenate(column).tolist() for column in result_columns))
    )


@pytest.mark.parametrize("block_bytes", [8 << 20, 1 << 18])
def test_tile_search_returns_top_k_without_padding_to_longest_vector(
    monkeypatch, block_bytes
):
    monkeypatch.setattr("clusterframe.llm.search.numbered", enumerate)
    rng = np.random.default_rng(0)
    vectors = [*rng.integers(-30, 30, (10_000, 64))]
    vectors[5000] = np.append(vectors[5000], rng.random(99_936) < 0.01)
    tracemalloc.start()
    num_blocks, actual = search_in_one_task(
        vectors, np.arange(0, 10_000, 1000), 3, block_bytes
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 100 << 20 and num_blocks > 1

    truncated_vectors = np.array([vector[:64] for vector in vectors])
    expected = []
    for query_id in range(0, 10_000, 1000):
        scores = truncated_vectors @ truncated_vectors[query_id]
        top_rows = [row for row in np.argsort(-scores, stable=True) if row != query_id][
            :3
        ]
        expected += [(query_id, query_id, row, scores[row]) for row in top_rows]
    assert sorted(actual) == sorted(expected)


def test_empty_index_or_queries_return_no_rows(spark):
    embeddings_df = make_embeddings_df(spark, [(1, [1.0], 0), (2, [1.0], 0)])
    empty_df = make_embeddings_df(spark, [])
    assert build_sliced_index(empty_df).search(embeddings_df, 3).isEmpty()
    assert build_sliced_index(embeddings_df).search(empty_df, 3).isEmpty()
