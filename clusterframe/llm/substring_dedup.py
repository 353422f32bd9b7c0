"""Substring deduplication using relative Lempel-Ziv factorization against reference blocks.

Documents are partitioned into reference blocks, and each document is factorized against the earlier
documents of every block that can provide a long match. To avoid searching all blocks,
`window_directory` first maps each window's fingerprint to an earlier source document. Candidate
passages are then shuffled to the blocks of their sources, where they are factorized word by word.

Words are delimited by ASCII whitespace and compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from clusterframe.errors import require
from clusterframe.functions.arrays import nondeterministic_arrow_udf
from clusterframe.llm.factoring import ReferenceBlock
from clusterframe.llm.support.batches import (
    Batches,
    repartition_by_keys,
    map_partitions,
    map_shards,
    rebatch_by_bytes,
)
from clusterframe.llm.support.scopes import tidy
from clusterframe.llm.support.tables import (
    column,
    count_parts,
    ensure_materialized,
    stored,
    estimate_num_tasks,
    text_or_empty,
    select_texts,
)
from clusterframe.llm.support.words import Words
from clusterframe.llm.window_directory import find_candidate_spans
from clusterframe.sources.small import broadcast_if_small

# Target stored input size per reference block. Duplicate text can compress to almost nothing, so
# blocks are also sized by the number of duplicate words.
_BLOCK_BYTES = 8 << 20
_BLOCK_WORDS = 1 << 20

# A source document is replicated to one more block per this many words factorized against it.
_WORDS_PER_COPY = 1 << 18

# Maximum replicas of a source emitted by one task, and the target size of each output batch.
_PORTION_COPIES = 64
_PIECE_BYTES = 1 << 20


@tidy
def duplicate_spans(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `(id_col, start, end, source_id)` for word spans found in an earlier document.

    The `start:end` spans may overlap. Together they cover exactly the sequences of `window` words
    that occur in a document with a smaller id. See `remove_duplicate_spans` for edge cases.
    """
    docs = ensure_materialized(docs.select(column(id_col), column(text_col)))
    spans = _factorize_corpus(select_texts(docs, id_col, text_col), window)
    return spans.drop("digest").distinct().toDF(id_col, "start", "end", "source_id")


@tidy
def remove_duplicate_spans(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Windows are matched against the original texts. The first occurrence is kept, as are repeats
    within a single document. Whitespace following a removed word is also removed; other text is
    unchanged. Adds `n_words` (before removal) and `n_removed`, replacing columns with those names.

    All rows and other columns are preserved. Null and empty texts have no words and are unchanged.
    Rows that share an id are not deduplicated against each other, and rows with a null id are
    neither modified nor used as sources. Empty input produces empty output.
    """
    docs = ensure_materialized(docs)
    spans = _factorize_corpus(select_texts(docs, id_col, text_col), window)
    removals = spans.groupBy("id", "digest").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    removals = stored(removals.toDF("cut_id", "digest", "spans"))

    # Rename columns by position to avoid name collisions with `removals`.
    col_names = [name.lower() for name in docs.columns]
    df = docs.toDF(*(f"c{i}" for i in range(len(col_names))))
    id_alias, text_alias = (
        f"c{col_names.index(name.lower())}" for name in (id_col, text_col)
    )
    text = text_or_empty(text_alias)
    join_condition = (col(id_alias).cast("long") == removals.cut_id) & (
        xxhash64(text) == removals.digest
    )
    remove_spans_udf = nondeterministic_arrow_udf(
        "text string, n_words long, n_removed long"
    )(_remove_spans)
    df = df.join(removals, join_condition, "left").withColumn(
        "cut", remove_spans_udf(text, "spans")
    )
    df = df.withColumn(text_alias, coalesce("cut.text", text_alias))
    output_cols = [
        col(f"c{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in ("n_words", "n_removed")
    ]
    return df.select(*output_cols, "cut.n_words", "cut.n_removed")


def _factorize_corpus(texts: DataFrame, window: int) -> DataFrame:
    """Return `(id, digest, start, end, source)` spans; `digest` distinguishes texts sharing an id."""
    require(window >= 1, "window must be at least 1")
    texts = texts.filter(isnotnull("id"))
    # A candidate span extends to the end of its last window.
    candidates = stored(find_candidate_spans(texts, window)).select(
        "id", "source", col("first").alias("start"), (col("last") + window).alias("end")
    )
    source_stats = candidates.groupBy("source").agg(
        expr("sum(end - start)").alias("words")
    )
    source_stats = source_stats.withColumn(
        "copies", ceil(col("words") / _WORDS_PER_COPY)
    )
    extra_chunks = ceil(col("copies") / _PORTION_COPIES) - 1
    repeated_words, num_extra_chunks = source_stats.agg(
        F.sum("words"), F.sum(extra_chunks)
    ).first()
    blocks = max(
        estimate_num_tasks(texts, _BLOCK_BYTES),
        count_parts(repeated_words or 0, _BLOCK_WORDS),
    )

    assignments = _build_block_assignments(candidates, source_stats, blocks)
    assigned_docs = texts.join(assignments.filter("portion = 0"), "id")
    if num_extra_chunks:
        hot_sources = broadcast_if_small(
            source_stats.filter(extra_chunks > 0).selectExpr("source AS id")
        )
        hot_chunks = texts.join(hot_sources, "id").join(
            assignments.filter("portion > 0"), "id"
        )
        assigned_docs = assigned_docs.union(
            repartition_by_keys(hot_chunks, ["id", "portion"], num_extra_chunks)
        )
    pieces = map_partitions(
        assigned_docs.withColumn("digest", xxhash64("text")),
        _split_into_pieces,
        "block long, id long, digest long, start int, text binary",
    )
    factorize = partial(_factorize_block, window=window)
    schema = "id long, digest long, start int, end int, source long"
    return map_shards(
        pieces, "block", factorize, schema, blocks, order=[isnotnull("start"), "id"]
    )


def _build_block_assignments(
    candidates: DataFrame, source_stats: DataFrame, blocks: int
) -> DataFrame:
    """List the word spans each document sends to each block.

    A null span sends the whole document as a reference. The replica count of a hot source grows
    with the corpus, so its assignments are split into chunks, one per row.
    """
    replicated_sources = source_stats.filter("copies > 1").select("source", "copies")
    candidates = candidates.join(
        broadcast_if_small(replicated_sources), "source", "left"
    )
    replica = pmod(xxhash64("id"), least(coalesce("copies", lit(1)), lit(blocks)))
    block = (pmod(xxhash64("source"), lit(blocks)) + replica) % blocks
    candidates = candidates.withColumns(
        {"block": block, "portion": floor(replica / _PORTION_COPIES)}
    )
    passages = candidates.selectExpr("id", "0L AS portion", "block", "start", "end")
    references = candidates.selectExpr("source AS id", "portion", "block").distinct()
    assignments = passages.unionByName(references, allowMissingColumns=True)
    sorted_assignments = sort_array(collect_list(struct("block", "start", "end")))
    return assignments.groupBy("id", "portion").agg(sorted_assignments.alias("duties"))


def _split_into_pieces(batches: Batches) -> Iterator[tuple]:
    """Yield document pieces in size-bounded batches, even if one document produces many pieces."""
    pieces, buffered_bytes = [], 0
    for piece in chain.from_iterable(
        map(_extract_pieces, rebatch_by_bytes(batches, "text", 256 << 10))
    ):
        pieces.append(piece)
        buffered_bytes += len(piece[-1])
        if buffered_bytes >= _PIECE_BYTES:
            yield tuple(zip(*pieces))
            pieces, buffered_bytes = [], 0
    if pieces:
        yield tuple(zip(*pieces))


def _extract_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
    words = Words.of(batch["text"])
    for row, doc in enumerate(batch.drop_columns("text").to_pylist()):
        doc_start, doc_end = words.offsets[row : row + 2]
        for block, start, end in _merge_block_assignments(doc["duties"]):
            span_start, span_end = (
                (doc_start, doc_end)
                if start is None
                else (doc_start + start, doc_start + end)
            )
            if span_start < doc_end:
                text = words.data[
                    words.starts[span_start] : words.ends[min(span_end, doc_end) - 1]
                ]
                yield block, doc["id"], doc["digest"], start, text.tobytes()


def _merge_block_assignments(assignments: list[dict]) -> list[list]:
    """Convert sorted assignments to `[block, start, end]`, merging overlaps within each block."""
    merged = []
    for block, start, end in map(itemgetter("block", "start", "end"), assignments):
        last = merged[-1] if merged else None
        if last and last[0] == block and last[1] is not None and start <= last[2]:
            last[2] = max(last[2], end)
        else:
            merged.append([block, start, end])
    return merged


def _factorize_block(batches: Batches, window: int) -> Iterator[tuple]:
    """Index the references, which must come first, then factorize the streamed passages."""
    split_batches = filter(
        len, chain.from_iterable(map(_split_references_and_passages, batches))
    )
    for is_reference, group in groupby(
        split_batches, lambda part: part["start"].null_count > 0
    ):
        if is_reference:
            references = pa.concat_batches(list(group))
            block = ReferenceBlock(
                references["id"].to_numpy(), references["text"], window
            )
            continue
        for batch in rebatch_by_bytes(group, "text", 1 << 20):
            factors = list(block.factors(batch["id"].to_numpy(), batch["text"]))
            row_indices, starts, ends, sources = (
                np.array(factors, np.int64).reshape(-1, 4).T
            )
            matched = batch.drop_columns("text").take(row_indices)
            offsets = matched["start"].to_numpy()
            yield matched["id"], matched[
                "digest"
            ], offsets + starts, offsets + ends, sources


def _split_references_and_passages(
    batch: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    num_references = batch["start"].null_count
    return batch[:num_references], batch[num_references:]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each cleaned text (null if it has no spans) with its original and removed word counts."""
    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    cleaned_texts = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)):
        text = texts[row].as_buffer().to_pybytes()
        starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
        starts = np.append(
            starts - starts[0] + len(text) - len(text.lstrip()), len(text)
        )
        segments, next_word, next_byte = [], 0, 0
        for start, end in sorted(spans[row].as_py()):
            if end > next_word:
                segments.append(text[next_byte : starts[start]])
                removed_counts[row] += end - max(start, next_word)
                next_word, next_byte = end, starts[end]
        cleaned = b"".join([*segments, text[next_byte:]])
        cleaned_texts[row] = (
            cleaned.rstrip() if next_word == word_counts[row] else cleaned
        )
    columns = [pa.array(cleaned_texts, pa.string()), word_counts, removed_counts]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
