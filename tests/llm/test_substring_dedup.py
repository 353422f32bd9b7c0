import numpy as np
import pyarrow as pa
import pytest

from clusterframe.llm import duplicate_spans, remove_duplicate_spans
from clusterframe.llm.factoring import ReferenceBlock
from clusterframe.llm.substring_dedup import (
    _split_into_pieces,
    _build_block_assignments,
)
from tests.llm.brute_force import make_ngrams, split_words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    random_text,
)


def brute_force(rows, window):
    first = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for run in make_ngrams(split_words(text), window):
            first.setdefault(run, doc_id)
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for place, run in enumerate(make_ngrams(words, window)):
            if doc_id is not None and first[run] < doc_id:
                removed.update(range(place, place + window))
        kept = [word for place, word in enumerate(words) if place not in removed]
        yield doc_id, kept, len(words), len(removed)


def assert_equals_brute_force(docs, rows, window):
    cut = remove_duplicate_spans(docs, window).select(
        "doc_id", "text", "n_words", "n_removed"
    )
    found = [
        (doc_id, split_words(text), *counts) for doc_id, text, *counts in cut.collect()
    ]
    assert to_sorted_tuples(found) == to_sorted_tuples(brute_force(rows, window))


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3000), (4, 9), (13, 2)])
def test_chance_repeats_that_overlap_in_every_way(spark, window, vocabulary):
    rows = [
        (seed * 7 % 101, random_text(seed * 3 % 170, seed, vocabulary))
        for seed in range(120)
    ]
    assert_equals_brute_force(make_documents_df(spark, rows), rows, window)


def test_many_shards_are_reached_in_several_shuffles(spark, monkeypatch):
    monkeypatch.setattr("clusterframe.llm.window_directory._WINDOW_SHARD_BYTES", 1000)
    monkeypatch.setattr("clusterframe.llm.window_directory._FAN_OUT", 3)
    rows = [(seed - 100, random_text(100, seed, vocabulary=9)) for seed in range(200)]
    assert_equals_brute_force(make_documents_df(spark, rows).repartition(4), rows, 5)


def test_odd_rows_a_long_copy_and_a_passage_in_most_documents(spark):
    hot = random_text(300, seed=-1)
    rows = [
        *make_edge_case_rows(),
        *enumerate(EDGE_CASE_TEXTS, 3000),
        (2500, "new " + random_text(150_000, seed=2000)),
    ]
    rows += [(2002, random_text(20, seed=2001)), (2600, random_text(70, seed=2003))]
    rows += [
        (number, f"{random_text(9, number)} {hot}\n{random_text(5, -number)}")
        for number in range(2, 990)
    ]
    assert_equals_brute_force(make_documents_df(spark, rows).repartition(6), rows, 13)


def test_the_copies_of_a_hot_source_are_sent_in_portions(spark, monkeypatch):
    for name, value in {
        "_BLOCK_WORDS": 500,
        "_WORDS_PER_COPY": 200,
        "_PORTION_COPIES": 5,
    }.items():
        monkeypatch.setattr(f"clusterframe.llm.substring_dedup.{name}", value)
    hot = random_text(40, seed=-1)
    rows = [
        (number // 2, f"{random_text(6, number + 2)} {hot}") for number in range(150)
    ]
    assert_equals_brute_force(make_documents_df(spark, rows), rows, 13)


def test_no_list_of_duties_grows_with_the_repeats_of_a_source(spark):
    routes = spark.range(1, 20_000).selectExpr(
        "id", "0L AS source", "0 AS start", "50 AS end"
    )
    loads = spark.range(1).selectExpr("id AS source", "5000L AS copies")
    portions = (
        _build_block_assignments(routes, loads, blocks=1000).filter("id = 0").collect()
    )
    assert max(len(row.duties) for row in portions) == 64
    assert sorted(duty.block for row in portions for duty in row.duties) == list(
        range(1000)
    )


def test_many_copies_of_a_long_source_leave_in_small_batches():
    duties = [{"block": block, "start": None, "end": None} for block in range(64)]
    source = {
        "id": 1,
        "digest": 0,
        "text": random_text(50_000, seed=1),
        "duties": duties,
    }
    batches = [
        texts
        for *_, texts in _split_into_pieces([pa.RecordBatch.from_pylist([source])])
    ]
    assert sum(map(len, batches)) == 64
    assert max(sum(map(len, texts)) for texts in batches) < 2 << 20


def test_other_text_and_columns_are_left_as_they_are(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ty\n\na  b\nc\tz "),
        (3, "x\na b c\n"),
        (4, "a b c"),
        (5, None),
    ]
    cut = remove_duplicate_spans(
        make_documents_df(spark, rows).selectExpr("*", "0 AS N_WORDS"), window=3
    )
    assert cut.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "n_removed",
    ]
    expected = [(1, "a b c"), (2, " x\ty\n\nz "), (3, "x"), (4, ""), (5, None)]
    assert to_sorted_tuples(cut.select("doc_id", "text")) == expected


def test_spans_name_their_sources(spark):
    rows = [(1, "a b c d e"), (2, "p q r"), (3, "x a b c d y p q r")]
    assert to_sorted_tuples(duplicate_spans(make_documents_df(spark, rows), 3)) == [
        (3, 1, 5, 1),
        (3, 6, 9, 2),
    ]


def test_a_copy_across_the_end_of_a_factor_is_found():
    block = ReferenceBlock(np.array([1, 2]), pa.array(["a b c d", "c d e"]), window=3)
    factors = block.factors(np.array([3]), pa.array(["a b c d e"]))
    assert list(factors) == [(0, 0, 4, 1), (0, 2, 5, 2)]


def test_an_empty_table_gives_no_rows(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).isEmpty()
