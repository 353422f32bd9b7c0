import math

import numpy as np
from pyspark.sql.functions import avg

from clusterframe.llm import embedding_duplicates, forest
from clusterframe.llm.forest import build_forest, trees_needed
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import make_embeddings_df, to_sorted_tuples


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_pairs(count: int, cosines, seed: int = 0) -> np.ndarray:
    """Return random vectors, followed by one neighbor of each at the given cosine similarity."""
    bases, noise = map(unit, np.random.default_rng(seed).normal(size=(2, count, 32)))
    orthogonal = unit(noise - (noise * bases).sum(axis=1, keepdims=True) * bases)
    cosines = np.resize(cosines, (count, 1))
    return np.vstack(
        [bases, 3 * (cosines * bases + np.sqrt(1 - cosines**2) * orthogonal)]
    )


def brute_force(vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(np.argwhere(adjacency).tolist())
    link_counts = enumerate(adjacency.sum(axis=1).tolist())
    return [
        (i, n_links, components.get(i, i), components.get(i, i) == i)
        for i, n_links in link_counts
    ]


def table(spark, vectors, labels):
    return make_embeddings_df(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )


def test_links_match_brute_force_with_duplicates_and_cluster_over_leaf_size(spark):
    pairs = make_vector_pairs(600, [0.9299, 0.96, 0.99])
    dense_cluster = pairs[0] + np.random.default_rng(1).normal(0, 0.01, (400, 32))
    vectors = np.vstack([pairs, dense_cluster, np.tile(pairs[1], (300, 1))])
    labels = (np.arange(len(vectors)) % 7 == 3).astype(int)
    result = embedding_duplicates(
        table(spark, vectors, labels), label_col="label", leaf_size=64
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(brute_force(vectors, labels))


def test_recall_just_above_threshold_in_deep_trees(spark):
    vectors = make_vector_pairs(4000, 0.9301)
    result = embedding_duplicates(
        table(spark, vectors, np.zeros(8000, int)), leaf_size=32
    )
    assert 0.995 <= result.agg(avg("n_links")).first()[0] <= 1


def test_top_levels_fitted_on_all_points_match_single_task_leaves(spark, byte_bound):
    dense_cluster = np.random.default_rng(2).normal(9, 0.01, (300, 32))
    vectors = np.vstack([make_vector_pairs(300, 0.99), dense_cluster])
    points = table(spark, vectors, np.arange(900) // 890)
    points = points.selectExpr(
        "vec_id AS point", "bigint(label) AS root", "embedding AS vector"
    )
    single_task_rows = to_sorted_tuples(build_forest(points, 2, 890, 40, 999, 4))
    # The two roots fit within this byte limit, but the trees' top levels are applied in chunks.
    with byte_bound(150):
        assert (
            to_sorted_tuples(build_forest(points, 2, 890, 40, 250, 4))
            == single_task_rows
        )
    assert (
        len(single_task_rows) > 2 * 900
        and len({leaf for _, leaf, _ in single_task_rows}) > 30
    )


def test_top_levels_fitted_on_samples_preserve_recall_and_store_no_vectors(
    spark, monkeypatch
):
    stored_columns = []
    original_stored = forest.stored
    monkeypatch.setattr(
        forest,
        "stored",
        lambda df: stored_columns.append(df.columns) or original_stored(df),
    )
    monkeypatch.setattr(forest, "_SAMPLE_PER_TASK", 64)
    dense_cluster = np.random.default_rng(2).normal(9, 0.01, (700, 32))
    vectors = np.vstack([make_vector_pairs(6000, 0.9301), dense_cluster])
    embeddings = table(spark, vectors, np.zeros(len(vectors), int))
    result = embedding_duplicates(embeddings, leaf_size=64, task_values=200 * 32)
    link_counts = np.array([n_links for _, n_links, *_ in sorted(result.collect())])
    assert 0.995 <= link_counts[:12_000].mean() and link_counts[:12_000].max() == 1
    assert (link_counts[12_000:] == 699).all()
    # The roots are stored first, then the top levels after each of at least two sampling rounds.
    assert len(stored_columns) >= 3 and {*stored_columns[-1]} == {
        "top",
        "node",
        "kind",
        "size",
        "cut",
    }


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.0000000001], 0)]
    result = embedding_duplicates(make_embeddings_df(spark, rows), threshold=0.8)
    assert to_sorted_tuples(result) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_tree_count_grows_with_group_size():
    assert [
        trees_needed(size, 1024, 0.93, 1e-4) for size in (1000, 10**4, 10**9)
    ] == [1, 6, 30]


def test_handles_edge_case_rows(spark):
    base, scaled = [1.0, 2.0], [1e300, 2e300]
    unmatched = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 0.0],
    ]
    rows = [(10 + i, vector, 0) for i, vector in enumerate(unmatched)]
    rows += [
        (20, base, None),
        (21, base, None),
        (22, base, 1),
        (23, [0.0, 0.0], 0),
        (None, base, 0),
    ]
    duplicates = [(1, base, 0), (1, base, 0), (2, scaled, 0)]
    result = embedding_duplicates(
        make_embeddings_df(spark, rows + duplicates), label_col="label"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    assert to_sorted_tuples(result) == to_sorted_tuples(
        [*expected, *[(1, 2, 1, True)] * 2, (2, 2, 1, False)]
    )
    assert embedding_duplicates(make_embeddings_df(spark, [])).isEmpty()
