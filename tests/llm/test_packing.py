import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clusterframe.llm import assemble_sequences, pack_documents, tokenizer_file
from clusterframe.llm.packing import OpenBins
from tests.llm.corpora import make_documents_df, to_sorted_tuples, make_edge_case_rows

TOKENIZER = "byte_bpe_50k.json"


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_open_bins_match_reference_best_fit(lengths, max_open_bins):
    bins, free_spaces = OpenBins(20, max_open_bins), []
    for index, length in enumerate(lengths):
        space = min((space for space in free_spaces if space >= length), default=20)
        if space < 20 or len(free_spaces) == max_open_bins:
            free_spaces.remove(space if space < 20 else min(free_spaces))
        free_spaces += [space - length] * (space > length)
        assert bins.place(length, index)[1] == 20 - space
        assert bins.count == len(free_spaces) <= max_open_bins


@pytest.mark.parametrize("open_bins", [2, 4096])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, library_ids, open_bins):
    rows = make_edge_case_rows(20_000) + [
        (count, " the" * count) for count in (62, 63, 64, 127, 128)
    ]
    pieces_df = pack_documents(
        make_documents_df(spark, rows), tokenizer_file(TOKENIZER), 2, 64, open_bins
    )
    encode, expected = library_ids(TOKENIZER), []
    for doc_id, text in rows:
        token_ids = np.array([*encode(text), 2], "<u4")
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -64))):
            start = max(end - 64, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    actual = pieces_df.collect()
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)

    sequences = defaultdict(bytes)
    for row in sorted(actual, key=lambda row: row.offset):
        assert (
            len(sequences[row.sequence_id]) == 4 * row.offset <= 4 * (64 - row.length)
        )
        sequences[row.sequence_id] += row.ids
    assert (
        dict(assemble_sequences(pieces_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_sequence_count_is_near_optimal(spark):
    rng = random.Random(0)
    token_counts = [int(rng.lognormvariate(4.5, 1)) for _ in range(6000)]
    docs = make_documents_df(spark, [(None, " the" * count) for count in token_counts])
    pieces_df = pack_documents(
        docs, tokenizer_file(TOKENIZER), 2, capacity=256, open_bins=512
    )
    assert (
        pieces_df.select("sequence_id").distinct().count()
        < 1.005 * (sum(token_counts) + 6000) / 256
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        make_documents_df(spark, []), tokenizer_file(TOKENIZER), 2
    ).isEmpty()
