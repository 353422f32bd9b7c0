"""Exact token counting, with large documents distributed across tasks as overlapping chunks.

Each chunk of a large document is tokenized independently, with offsets. Adjacent chunks are merged
at a boundary that both report within their overlap, away from the chunk edges. No token spans such
a boundary, and tokenization after it is independent of the preceding text, so the left chunk is
correct up to the boundary and the right chunk from there on. If two adjacent chunks share no
boundary, the document is retried with larger chunks and overlaps, eventually as a single chunk.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    bool_and,
    col,
    isnotnull,
    isnull,
    lead,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    try_element_at,
    when,
)

from clusterframe.errors import require
from clusterframe.llm.support.batches import (
    Batches,
    repartition_by_keys,
    map_partitions,
    rebatch_by_bytes,
)
from clusterframe.llm.support.encoders import Boundaries, Encoder, encoder_factory
from clusterframe.llm.support.scopes import tidy
from clusterframe.llm.support.tables import (
    column,
    count_parts,
    ensure_materialized,
    stored,
    estimate_num_tasks,
    select_texts,
)

_BATCH_BYTES = 4 << 20
_OVERLAP_GROWTH_FACTOR = 8

# Bytes of uncompressed text per task, regardless of its size on disk.
_TASK_BYTES = 4 << 20


@tidy
def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return `(id_col, n_bytes, n_tokens)` per document, using a `.json` or `.model` tokenizer.

    Counts match the tokenizer's library. No special tokens are added, and special token strings in
    the text get the library's default handling. Each input row produces one output row, even if its
    id is null or duplicated. Null and empty texts count as 0. Chunks that share several boundaries
    are merged at the first. Other columns are ignored, and empty input produces empty output.
    """
    require(
        0 < overlap_chars <= chunk_chars,
        "overlap_chars must lie between 1 and chunk_chars",
    )
    opener = encoder_factory(tokenizer_path)
    texts_df = select_texts(
        ensure_materialized(docs.select(column(id_col), column(text_col))),
        id_col,
        text_col,
    )
    texts_df = texts_df.withColumn("n_bytes", octet_length("text").cast("long"))
    needs_chunking = col("n_bytes") > chunk_chars + overlap_chars
    count_fn = partial(_count_document_tokens, opener=opener)
    counts_df = map_partitions(
        texts_df.filter(~needs_chunking), count_fn, "id long, n_bytes long, n long"
    )

    pending_df = stored(
        texts_df.filter(needs_chunking).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    while not pending_df.isEmpty():
        merged_df = stored(
            _merge_chunk_counts(
                _encode_chunks(pending_df, opener, chunk_chars, overlap_chars)
            )
        )
        aligned_df = pending_df.join(merged_df.filter("aligned"), "serial")
        counts_df = counts_df.union(aligned_df.select("id", "n_bytes", "n"))
        if (unaligned_df := merged_df.filter("NOT aligned")).isEmpty():
            break
        pending_df = stored(pending_df.join(unaligned_df, "serial", "left_semi"))
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap_chars)
    return counts_df.toDF(id_col, "n_bytes", "n_tokens")


def _count_document_tokens(
    batches: Batches, opener: Callable[[], Encoder]
) -> Iterator[tuple]:
    encoder = None
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        encoder = encoder or opener()
        yield batch["id"], batch["n_bytes"], encoder.encode(
            batch["text"]
        ).value_lengths()


def _encode_chunks(
    docs: DataFrame, opener: Callable[[], Encoder], stride: int, overlap: int
) -> DataFrame:
    """Split documents into overlapping chunks and tokenize them.

    Returns each chunk's token count and the token offset of every boundary in its two overlaps.
    """

    def split_into_chunks(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for serial, text in zip(batch["serial"].to_pylist(), batch["text"]):
                text = text.as_py()
                for start in range(0, max(len(text) - overlap, 1), stride):
                    yield [serial], [start], [text[start : start + stride + overlap]]

    def tokenize_chunks(batches: Batches) -> Iterator[tuple]:
        encoder = None
        for batch in batches:
            encoder, rows = encoder or opener(), []
            for start, text in zip(batch["start"].to_pylist(), batch["text"]):
                boundaries = encoder.boundaries(text.as_py())
                head, tail = (
                    _boundaries_in_range(
                        boundaries,
                        low + encoder.margin,
                        low + overlap - encoder.margin,
                        start,
                    )
                    for low in (0, stride)
                )
                rows.append((boundaries.tokens, head, tail))
            yield batch["serial"], batch["start"], *zip(*rows)

    chunks_df = map_partitions(
        docs, split_into_chunks, "serial long, start int, text string"
    )
    num_tasks = count_parts(docs.agg(F.sum("n_bytes")).first()[0], _TASK_BYTES)
    return map_partitions(
        repartition_by_keys(
            chunks_df,
            ["serial", "start"],
            max(num_tasks, estimate_num_tasks(docs, _TASK_BYTES)),
        ),
        tokenize_chunks,
        "serial long, start int, tokens long, head map<int, long>, tail map<int, long>",
    )


def _boundaries_in_range(
    boundaries: Boundaries, low: int, high: int, chunk_start: int
) -> list[tuple[int, int]]:
    """Return `(document position, token offset)` for a chunk's boundaries in `[low, high)`."""
    in_range = slice(*np.searchsorted(boundaries.positions, [low, high]))
    positions = boundaries.positions[in_range] + chunk_start
    return list(zip(positions.tolist(), boundaries.tokens_before[in_range].tolist()))


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Aggregate chunk token counts into one `(serial, n, aligned)` row per document.

    In each overlap, the left chunk is counted up to the shared boundary and the right one after it.
    """
    next_head = lead("head").over(Window.partitionBy("serial").orderBy("start"))
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next")))
    net_tokens = try_element_at("tail", boundary) - try_element_at("next", boundary)
    chunk_tokens = when(isnull("next"), col("tokens")).otherwise(net_tokens)
    counts_df = chunks_df.withColumn("next", next_head).select(
        "serial", chunk_tokens.alias("share")
    )
    is_aligned = bool_and(isnotnull("share")).alias("aligned")
    return counts_df.groupBy("serial").agg(F.sum("share").alias("n"), is_aligned)
