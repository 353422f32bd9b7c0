import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from clusterframe.llm import count_tokens, tokenizer_file
from clusterframe.llm.support.encoders import encoder_factory
from tests.llm.corpora import make_documents_df, to_sorted_tuples, make_edge_case_rows

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]

# Synthetic fragments that stress chunk boundaries: tokenizers merge, split or special-case them.
SPACES = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u0085",
    "\u1680",
    "\u2028",
    "\u205f",
    "\u3000",
]
PIECES = [*SPACES, "the", "ing", "'", "'ll", "12", "...", "日本", "🦀", "e\u0301"]
PIECES += ["<|endoftext|>", "<|"]
TEXTS = st.lists(st.sampled_from(PIECES) | st.text(max_size=2)).map("".join)


def test_word_cache_does_not_change_token_ids(library_ids):
    encoder = encoder_factory(tokenizer_file(TOKENIZERS[0]))()
    reference_encode = library_ids(TOKENIZERS[0])

    @given(st.lists(TEXTS, min_size=1))
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunked_token_counts_match_full_text_counts(spark, library_ids, name):
    rng = random.Random(0)
    reference_encode = library_ids(name)
    rows = make_edge_case_rows(20_000) + [
        (size, "".join(rng.choices(PIECES, k=size))) for size in range(600)
    ]
    docs = make_documents_df(spark, rows)
    counts = count_tokens(docs, tokenizer_file(name), chunk_chars=100, overlap_chars=64)
    expected = [
        (doc_id, len((text or "").encode()), len(reference_encode(text)))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(counts) == to_sorted_tuples(expected)


def test_malformed_utf8_counts_as_replacement_character(spark):
    docs = spark.range(1).select(col("id").alias("doc_id"), lit(b"a\xff").alias("text"))
    assert to_sorted_tuples(count_tokens(docs, tokenizer_file(TOKENIZERS[0]))) == [
        (0, 4, 2)
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        make_documents_df(spark, []), tokenizer_file(TOKENIZERS[0])
    ).isEmpty()
