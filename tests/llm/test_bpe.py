import sys
from itertools import batched

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clusterframe import InvalidInput
from clusterframe.llm import (
    bpe_decode,
    bpe_encode,
    read_ranks,
    token_table,
    tokenizer_file,
)
from clusterframe.llm.bpe import merge_word
from clusterframe.llm.pre_tokens import SPLIT_PATTERN
from tests.frames import get_physical_plan
from tests.llm.corpora import (
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def make_tiktoken_encoding(ranks, pattern):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_match_tiktoken(ranks):
    unsplit_encoding = make_tiktoken_encoding(ranks, r"[\s\S]+")

    @given(st.text("aein t.é日", min_size=1, max_size=60) | st.text(min_size=1))
    @settings(deadline=None, max_examples=500)
    def check(word):
        assert merge_word(word.encode(), ranks) == unsplit_encoding.encode_ordinary(
            word
        )

    check()


@pytest.mark.parametrize("block_bytes", [300, 8 << 20])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks, block_bytes):
    rows = make_edge_case_rows() + [(i, random_text(40, i)) for i in range(50)]
    encoded_df = bpe_encode(
        make_documents_df(spark, rows).repartition(3), ranks, block_bytes=block_bytes
    )
    encode = make_tiktoken_encoding(ranks, SPLIT_PATTERN).encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        bpe_decode(encoded_df, token_table(spark, ranks))
    ) == to_sorted_tuples(expected)


def test_splitting_matches_tiktoken_for_all_assigned_characters(spark, ranks):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_chars = regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", all_chars)
    # The apostrophe starts a contraction after a letter or digit, but attaches to any other symbol.
    texts = ["'s ".join(batch) for batch in batched(assigned_chars, 500)]
    encoded_df = bpe_encode(make_documents_df(spark, list(enumerate(texts))), ranks)
    encode = make_tiktoken_encoding(ranks, SPLIT_PATTERN).encode_ordinary
    assert dict(encoded_df.collect()) == dict(enumerate(map(encode, texts)))


def test_reuses_exchange_to_split_texts_only_once(spark, ranks):
    encoded_df = bpe_encode(
        make_documents_df(spark, make_edge_case_rows()).repartition(3), ranks
    )
    encoded_df.collect()
    assert "ReusedExchange" in get_physical_plan(encoded_df)


def test_null_and_unknown_ids_decode_to_null(spark, ranks):
    rows = [
        (0, None),
        (1, []),
        (2, [None]),
        (3, [ranks[b"a"], 99_999]),
        (4, [ranks[b"a"]] * 2),
    ]
    encoded_df = add_conflicting_columns(
        spark.createDataFrame(rows, "key int, tokens array<int>")
    )
    decoded_df = bpe_decode(encoded_df, token_table(spark, ranks), "tokens").select(
        "key", "decoded"
    )
    assert to_sorted_tuples(decoded_df) == [
        (0, None),
        (1, b""),
        (2, None),
        (3, None),
        (4, b"aa"),
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe_decode(
        bpe_encode(make_documents_df(spark, []), ranks), token_table(spark, ranks)
    ).isEmpty()


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(InvalidInput, match="every byte"):
        bpe_encode(make_documents_df(spark, []), {b"a": 0})
