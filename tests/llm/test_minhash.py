import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clusterframe.llm import drop_near_duplicates, minhash, near_duplicates
from clusterframe.llm.prefix_filter import (
    cross_component_postings,
    build_prefix_postings,
    tile_members,
)
from clusterframe.llm.sketches import MinHashSketcher, intersection_sizes
from tests.llm.brute_force import find_connected_components, make_ngrams, split_words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    random_text,
)


def brute_force(rows, threshold_percent, length):
    shingle_sets = []
    for doc_id, text in rows:
        words = split_words(text, lower=True)
        shingle_sets.append((doc_id, set(make_ngrams(words, min(length, len(words))))))
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    component_by_id = find_connected_components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in pairs
        if 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    )
    for doc_id, shingles in shingle_sets:
        component = component_by_id.get(doc_id, doc_id) if shingles else doc_id
        yield doc_id, len(shingles), component, component == doc_id


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("percent", "length", "block"),
    [(85, 3, 20_000), (80, 5, 200_000), (80, 5, 1 << 19)],
    ids=["many blocks", "few blocks", "one block"],
)
def test_near_duplicates_match_brute_force_on_chained_edits(
    spark, percent, length, block
):
    rng = random.Random(0)
    texts = [random_text(150, seed) for seed in range(3)]
    while len(texts) < 400:
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(8), rng))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = near_duplicates(
        make_documents_df(spark, rows), percent / 100, length, block_shingles=block
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force(rows, percent, length)
    )


def make_templated_pages(count: int, suffix_length_fn) -> list[str]:
    """Return pages with a shared 300-word prefix and a page-specific suffix."""
    return [
        f"{random_text(300, -1)} {random_text(suffix_length_fn(seed), seed + 2)}"
        for seed in range(count)
    ]


@pytest.fixture
def full_comparisons(monkeypatch):
    """Record how many rows are sent for full comparison in each star round, then in the tile stage."""
    counts = []
    original_confirm_stars = minhash._confirm_stars
    original_tile_members = minhash.tile_members

    def confirm_stars_spy(stars, *args):
        counts.append(stars.filter("id != hub").select("id", "hub").distinct().count())
        return original_confirm_stars(stars, *args)

    def tile_members_spy(*args):
        members_df = original_tile_members(*args)
        counts.append(members_df.count())
        return members_df

    monkeypatch.setattr(minhash, "_confirm_stars", confirm_stars_spy)
    monkeypatch.setattr(minhash, "tile_members", tile_members_spy)
    return counts


@pytest.mark.parametrize(
    ("own_words", "most_further"),
    [(lambda seed: 50, 40), (lambda seed: 5 + seed % 90, 500)],
    ids=["all below the threshold", "on both sides of it"],
)
def test_templated_pages_avoid_all_pairs_comparison(
    spark, full_comparisons, own_words, most_further
):
    rng = random.Random(0)
    texts = make_templated_pages(500, own_words)
    rows = list(
        enumerate(texts + [apply_random_edits(text, 2, rng) for text in texts[7::25]])
    )
    result_df = near_duplicates(
        make_documents_df(spark, rows), 0.85, 3, block_shingles=20_000
    )
    expected = to_sorted_tuples(brute_force(rows, 85, 3))
    assert (
        to_sorted_tuples(result_df) == expected
        and sum(not is_kept for *_, is_kept in expected) >= 20
    )
    assert sum(full_comparisons[1:]) <= most_further


def test_tiles_alone_cover_all_similar_pairs(spark):
    rng, threshold = random.Random(0), Fraction(3, 5)
    sets = [set(rng.sample(range(12), rng.randrange(1, 9))) for _ in range(120)]
    rows = [
        (doc_id % 5, doc_id, sorted(shingles)) for doc_id, shingles in enumerate(sets)
    ]
    shingles_df = spark.createDataFrame(rows, "lot long, id long, shingles array<long>")
    labels_df = spark.range(40).selectExpr("id", "0L AS component")
    tiles = defaultdict(dict)
    for row in tile_members(
        cross_component_postings(
            build_prefix_postings(shingles_df, threshold, 4), labels_df
        ),
        3000,
    ).collect():
        tiles[row.low, row.high][row.id] = row.block
    candidate_pairs = {
        (left_id, right_id)
        for tile, block_by_id in tiles.items()
        for left_id, right_id in combinations(sorted(block_by_id), 2)
        if {block_by_id[left_id], block_by_id[right_id]} == set(tile)
    }
    pairs = [
        (left_id, right_id)
        for left_id, right_id in combinations(range(120), 2)
        if right_id >= 40
    ]
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    assert (
        len(similar_pairs) > 100
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < len(pairs) / 2
    )


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(EDGE_CASE_TEXTS, 3000),
        (2500, random_text(190_000, seed=2000)),
    ]
    rows += [(1, "Two words"), (2, "two\nWORDS"), (3, "two"), (4, "É"), (5, "é")]
    rows += [
        (6, random_text(22, 6)),
        (7, random_text(19, 6)),
        (8, random_text(22, 8)),
        (9, random_text(18, 8)),
    ]
    actual = to_sorted_tuples(near_duplicates(make_documents_df(spark, rows), 0.85, 3))
    assert actual == to_sorted_tuples(brute_force(rows, 85, 3))
    assert {(7, 17, 6, False), (9, 16, 9, True)} < set(actual)


def test_keeps_one_row_per_duplicate_group_with_all_columns(spark):
    text = random_text(100, 0)
    expected = [
        (1, text),
        (3, None),
        (4, None),
        (None, text),
        (None, text),
        (5, "a"),
        (5, "b"),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [*expected, (1, text), (2, text + " more")])
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [6, 60, 6000])
def test_sketches_estimate_jaccard_similarity_across_set_sizes(size):
    sketcher, estimates = MinHashSketcher(), []
    for hashes in np.random.default_rng(0).integers(0, 2**64, (300, size), np.uint64):
        left = np.sort(hashes[: size * 5 // 6])
        right = np.sort(hashes[size // 6 :])
        estimates.append((sketcher.sketch(left) == sketcher.sketch(right)).mean())
    assert (
        np.mean(estimates) == pytest.approx(2 / 3, abs=0.01)
        and np.std(estimates) < 0.045
    )


def test_intersection_sizes():
    left = pa.array([[1, 2, 3], [3, 4], [9]])
    right = pa.array([[2, 3, 4], [7]])
    assert intersection_sizes(left, right, same=False).tolist() == [
        [2, 0],
        [2, 0],
        [0, 0],
    ]
    assert intersection_sizes(left, left, same=True)[0, 1:].tolist() == [1, 0]
