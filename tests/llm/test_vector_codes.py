import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clusterframe import InvalidInput
from clusterframe.llm import Codebooks, train_codebooks
from clusterframe.llm.part_trie import SubvectorTrie
from tests.frames import get_physical_plan
from tests.llm.brute_force import quantise
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    INVALID_VECTORS,
    make_embeddings_df,
    to_sorted_tuples,
    add_conflicting_columns,
)


def nearest(part, book):
    distances = (
        ((np.array(book, object) - np.array(part, object)) ** 2).sum(axis=1).tolist()
    )
    return distances.index(min(distances)), min(distances)


def brute_force(rows, n_parts, width, n_entries, n_rounds):
    """Return reference codebooks and `(vec_id, code, error)` tuples for valid rows sorted by id."""
    vectors = [quantise(vector, 1024) + [0] * n_parts * width for _, vector, _ in rows]
    subspaces = [
        [vector[i * width :][:width] for vector in vectors] for i in range(n_parts)
    ]
    codebooks = [subvectors[:n_entries] for subvectors in subspaces]
    for codebook, subvectors in zip(codebooks * n_rounds, subspaces * n_rounds):
        assignments = [nearest(part, codebook)[0] for part in subvectors]
        for entry in set(assignments):
            members = [
                part
                for part, assignment in zip(subvectors, assignments)
                if assignment == entry
            ]
            codebook[entry] = [sum(values) // len(members) for values in zip(*members)]
    encoded_rows = []
    for (vec_id, _, _), vector, *subvectors in zip(rows, vectors, *subspaces):
        code, errors = zip(*map(nearest, subvectors, codebooks))
        error = sum(errors) + sum(value**2 for value in vector[n_parts * width :])
        encoded_rows.append((vec_id, bytes(code), min(error, 2**63 - 1)))
    return codebooks, encoded_rows


@given(
    st.sampled_from([1, 2, 40, 300]),
    st.integers(1, 7),
    st.sampled_from([1, 2, 30, 2**20, 2**28, 2**61]),
    st.integers(0, 99),
)
@settings(deadline=None, max_examples=30)
def test_trie_finds_exact_nearest_entry(rows, width, max_abs, seed):
    rng = np.random.default_rng(seed)
    subvectors, codebook = (
        rng.integers(-max_abs, max_abs, (count, width)) for count in (rows, 256)
    )
    trie, leaf_indices = SubvectorTrie.of(subvectors)
    assert trie.leaves.tolist() == sorted(
        map(list, set(map(tuple, subvectors.tolist())))
    )
    assignments, distances = (
        values[leaf_indices].tolist() for values in trie.nearest(codebook)
    )
    assert list(zip(assignments, distances)) == [
        nearest(part, codebook) for part in subvectors
    ]


def test_trie_stores_common_prefix_lengths():
    trie, leaf_indices = SubvectorTrie.of(
        np.array([[1, 2, 4], [-1, 2, 3], [1, 2, 3], [1, 5, 3], [1, 2, 4]])
    )
    assert trie.shares.tolist() == [0, 0, 2, 1] and leaf_indices.tolist() == [
        2,
        0,
        1,
        3,
        2,
    ]


@pytest.mark.parametrize(("entries", "rounds"), [(9, 3), (256, 1), (5, 0)])
def test_codes_match_brute_force_with_ties_duplicates_and_edge_cases(
    spark, entries, rounds
):
    vectors = (np.random.default_rng(0).integers(-3, 3, (150, 6)) / 700).tolist()
    vectors[2::3] = [vectors[1]] * 50
    vectors += [[], [0.5], [0.01] * 100_000, [1e30, -1e308, 0.0, 0.0, 0.1, 0.2]]
    rows = [(i - 5, vector, None) for i, vector in enumerate(vectors)]
    rows = [rows[0], *rows, (None, [0.25] * 6, 1)]
    embeddings = make_embeddings_df(spark, (rows + INVALID_VECTORS)[::-1])

    expected_codebooks, expected_codes = brute_force(rows, 3, 2, entries, rounds)
    codebooks = train_codebooks(embeddings, parts=3, entries=entries, rounds=rounds)
    assert codebooks.entries.tolist() == expected_codebooks
    assert to_sorted_tuples(codebooks.encode(embeddings)) == to_sorted_tuples(
        expected_codes
    )
    assert "Exchange" not in get_physical_plan(codebooks.encode(embeddings))


def test_saved_codebooks_round_trip_their_entries_losslessly(spark, tmp_path):
    vectors = (np.random.default_rng(1).integers(-900, 900, (20, 5)) / 1024).tolist()
    embeddings = make_embeddings_df(
        spark, [(i, vector, 7) for i, vector in enumerate(vectors)]
    )
    train_codebooks(embeddings, parts=2, rounds=1).to_frame(spark).write.parquet(
        f"{tmp_path}/books"
    )
    codebooks = Codebooks.of(spark.read.parquet(f"{tmp_path}/books"))
    decoded = codebooks.decode(codebooks.encode(embeddings, label_col="label")).drop(
        "code"
    )
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (i, 0, 7, [*vector, 0.0]) for i, vector in enumerate(vectors)
    )

    # Synthetic invalid codes that these codebooks could not have produced.
    invalid_codes = [(None,), (b"",), (b"\x00\x00\x00",), (b"\x00\x14",)]
    decoded = codebooks.decode(
        add_conflicting_columns(spark.createDataFrame(invalid_codes, "code binary"))
    )
    assert decoded.columns == ["code", *CONFLICTING_COLUMNS, "embedding"]
    assert to_sorted_tuples(decoded.select("embedding")) == [(None,)] * 4


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS], ids=len)
def test_codebooks_and_codes_are_empty_without_valid_vectors(spark, rows):
    codebooks = train_codebooks(make_embeddings_df(spark, rows))
    assert (
        codebooks.entries.size == 0
        and codebooks.encode(make_embeddings_df(spark, rows)).isEmpty()
    )


def test_rejects_more_than_256_entries(spark):
    with pytest.raises(InvalidInput, match="between 1 and 256"):
        train_codebooks(make_embeddings_df(spark, []), entries=257)
