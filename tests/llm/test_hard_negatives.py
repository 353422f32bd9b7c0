import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clusterframe.llm import build_segment_index, segment_bounds
from clusterframe.llm.segment_bounds import (
    SegmentedVectors,
    score_bounds,
    find_pairs_in_score_range,
)
from tests.llm.brute_force import clamped_dot_product, quantise
from tests.llm.corpora import INVALID_VECTORS, make_embeddings_df, to_sorted_tuples

LENGTHS = (32, 8, 2)


def brute_force(anchors, rows, max_positives=5, max_negatives=3):
    rows = [(vec_id, quantise(vector, 256), label) for vec_id, vector, label in rows]
    for anchor_id, anchor_vector, anchor_label in anchors:
        anchor_vector = quantise(anchor_vector, 256)
        ranked = sorted(
            (-clamped_dot_product(anchor_vector, vector), vec_id, label)
            for vec_id, vector, label in rows
        )
        positives = [
            (vec_id, -sort_key)
            for sort_key, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -sort_key)
            for sort_key, vec_id, label in ranked
            if label != anchor_label
        ]
        for positive_id, positive_score in positives[:max_positives]:
            hard_negatives = [
                row
                for row in negatives
                if 50 * positive_score <= 100 * row[1] <= 95 * positive_score
            ]
            for rank, (negative_id, negative_score) in enumerate(
                hard_negatives[:max_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


@given(st.sampled_from([1, 3, 200, 2**30, 2**61]), st.booleans(), st.integers(0, 99))
@settings(deadline=None, max_examples=40)
def test_bounds_contain_score_and_tighten_at_each_level(
    max_abs, piecewise_constant, seed
):
    vectors = np.random.default_rng(seed).integers(-max_abs, max_abs, (12, 64))
    vectors = np.repeat(vectors[:, :2], 32, axis=1) if piecewise_constant else vectors
    segmented = SegmentedVectors.of(vectors, LENGTHS)
    rows, columns = np.indices((12, 12)).reshape(2, -1)
    scores = (vectors.astype(object) @ vectors.T.astype(object)).ravel()
    previous_radii = np.inf
    for level in range(3):
        centres, radii = score_bounds(segmented, segmented, level, rows, columns)
        assert (centres - radii <= scores).all() and (scores <= centres + radii).all()
        assert (radii <= 1.001 * previous_radii).all()
        previous_radii = radii


def test_prunes_most_pairs_of_smooth_vectors_before_scoring(monkeypatch):
    vectors = np.random.default_rng(0).integers(-9, 10, (500, 64)).cumsum(axis=1)
    left = SegmentedVectors.of(vectors[:40], LENGTHS)
    right = SegmentedVectors.of(vectors, LENGTHS)
    scores = left.vectors @ right.vectors.T
    min_scores, max_scores = np.sort(scores, axis=1)[:, [-12, -3]].T
    pair_counts = []
    original_pair_products = segment_bounds._pair_products

    def spy_pair_products(first, second, rows, columns):
        pair_counts.append(len(rows))
        return original_pair_products(first, second, rows, columns)

    monkeypatch.setattr(segment_bounds, "_pair_products", spy_pair_products)
    rows, columns, actual = find_pairs_in_score_range(
        left, right, np.ones((40, 500), bool), min_scores, max_scores
    )
    in_range = (scores >= min_scores[:, None]) & (scores <= max_scores[:, None])
    assert (
        np.array_equal([rows, columns], np.nonzero(in_range))
        and (actual == scores[in_range]).all()
    )
    assert pair_counts[-1] < 1.5 * in_range.sum() < scores.size / 20


@given(
    st.sampled_from([1, 200, 2**20]),
    st.booleans(),
    st.sampled_from([0.0, 0.03, 0.2, 1.0]),
    st.integers(0, 99),
)
@settings(deadline=None, max_examples=100)
def test_finds_all_in_range_pairs_at_any_mask_density(
    max_abs, piecewise_constant, mask_density, seed
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-max_abs, max_abs + 1, (60, 64))
    segmented = SegmentedVectors.of(
        np.repeat(vectors[:, :2], 32, axis=1) if piecewise_constant else vectors,
        LENGTHS,
    )
    scores = segmented.vectors @ segmented.vectors.T
    mask = rng.random((60, 60)) < mask_density
    min_scores, max_scores = np.sort(scores, axis=1)[:, [40, 50]].T
    rows, columns, actual = find_pairs_in_score_range(
        segmented, segmented, mask, min_scores, max_scores
    )
    in_range = mask & (scores >= min_scores[:, None]) & (scores <= max_scores[:, None])
    assert (
        np.array_equal([rows, columns], np.nonzero(in_range))
        and (actual == scores[in_range]).all()
    )


def test_finds_positives_with_skewed_labels(spark):
    vectors = (np.random.default_rng(0).integers(-9, 10, (420, 4)) / 100).tolist()
    rows = [
        (vec_id, vector, vec_id % 150 if vec_id % 3 else 0)
        for vec_id, vector in enumerate(vectors)
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = build_segment_index(
        embeddings_df, 256, (4, 2), block_bytes=1000
    ).hard_negatives(embeddings_df)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(brute_force(rows, rows))


@pytest.mark.parametrize(("positives", "negatives"), [(5, 3), (2, 500)])
def test_triplets_match_brute_force_with_ties_and_edge_cases(
    spark, positives, negatives
):
    vectors = (np.random.default_rng(0).integers(-3, 4, (300, 6)) / 200).tolist()
    rows = [
        (vec_id, vector, max(vec_id % 6, 2)) for vec_id, vector in enumerate(vectors)
    ]
    edge_cases = [
        (400, [], 2),
        (401, [0.02], 3),
        (402, [0.01] * 50_000, 4),
        (403, [0.01] * 70, 5),
    ]
    edge_cases += [
        (404, [0.1] * 6, 9),
        (405, [1e30, 1.0], 2),
        (406, [1e308], 2),
        (407, [-1e16], 3),
    ]
    invalid_rows = [*INVALID_VECTORS, (None, [0.01] * 6, 2), (410, [0.01] * 6, None)]
    anchors = rows[::10] + edge_cases
    rows = rows + edge_cases + rows[:30]

    index = build_segment_index(
        make_embeddings_df(spark, rows + invalid_rows), 256, (4, 2), block_bytes=2000
    )
    anchors_df = make_embeddings_df(spark, anchors + anchors[:3] + invalid_rows)
    result_df = index.hard_negatives(
        anchors_df, positives, negatives, side_bytes=150_000
    )
    expected = to_sorted_tuples(brute_force(anchors, rows, positives, negatives))
    assert to_sorted_tuples(result_df) == expected and len(expected) > 400


def test_score_range_bounds_are_inclusive(spark):
    scores = enumerate([100, -100, 49, 50, 95, 96, -70], 1)
    embeddings_df = make_embeddings_df(
        spark, [(vec_id, [score / 256], int(vec_id > 2)) for vec_id, score in scores]
    )
    result_df = build_segment_index(embeddings_df).hard_negatives(
        make_embeddings_df(spark, [(0, [1 / 256], 0)])
    )
    assert to_sorted_tuples(result_df) == [(0, 1, 1, 5, 100, 95), (0, 1, 2, 4, 100, 50)]


def test_handles_empty_inputs(spark):
    embeddings_df = make_embeddings_df(spark, [(1, [1.0], 0), (2, [1.0], 0)])
    empty_df = make_embeddings_df(spark, [])
    assert build_segment_index(empty_df).hard_negatives(embeddings_df).isEmpty()
    assert build_segment_index(embeddings_df).hard_negatives(empty_df).isEmpty()
