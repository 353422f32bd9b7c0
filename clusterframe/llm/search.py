"""Exact top-k search by integer inner product, on a bit-sliced index.

The index is a materialized table of blocks, each holding vectors of similar length. Every query
partition is paired with every index partition in a task of bounded size, which emits at most `k`
rows per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from clusterframe.errors import require
from clusterframe.llm.bit_slices import SlicedBlock
from clusterframe.llm.support.batches import (
    Batches,
    map_partitions,
    numbered,
    rebatch_by_bytes,
)
from clusterframe.llm.support.integers import (
    GREATEST_LONG,
    max_abs,
    bucket_by_length,
    pad_vectors,
    quantise_vectors,
)
from clusterframe.llm.support.scopes import tidy
from clusterframe.llm.support.searches import (
    SIDE_BYTES,
    TopKResults,
    top_k_per_query,
    search_tiles,
    batch_queries,
)
from clusterframe.llm.support.tables import count_parts, stored

# Score queries in groups whose bitmaps total about this many words, so that they stay in CPU cache.
_WORKING_WORDS = 16_384

# Maximum number of queries, and of total vector components, per scan of the blocks.
_SQUAD_QUERIES, _SQUAD_VALUES = 512, 1 << 18

_BLOCK_SCHEMA = (
    "block long, bytes long, ids array<long>, lows array<long>, slices binary"
)


@dataclass(frozen=True)
class SlicedIndex:
    """A table of bit-sliced `blocks` of vectors quantised as `floor(scale * x)`."""

    blocks: DataFrame
    scale: float

    @tidy
    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        exclude_own_id: bool = True,
        side_bytes: int = SIDE_BYTES,
    ) -> DataFrame:
        """Return each query's top `k` matches by inner product as `(query_id, rank, id_col, score)`.

        Scores are clamped to the range of a long before ranking. Ties go to the smaller id, and a
        query with fewer than `k` candidates returns all of them. Each task holds about `side_bytes`
        of the index, plus the same amount of queries and their results.

        Queries are quantised and filtered as in `build_sliced_index`, then deduplicated. Different
        vectors that share an id are ranked separately. Other columns are ignored. The result is
        empty if there are no queries or the index is empty.
        """
        require(k >= 1, "k must be at least 1")
        query_vectors = quantise_vectors(
            queries, id_col, vector_col, self.scale
        ).filter("id IS NOT NULL")
        query_vectors = stored(
            query_vectors.distinct().withColumn("query", monotonically_increasing_id())
        )
        search_fn = partial(_search_tile, k=k, exclude_own_id=exclude_own_id)
        schema = "query long, query_id long, id long, score long"
        candidates = search_tiles(
            self.blocks, query_vectors, search_fn, schema, k, side_bytes
        )
        top_k = top_k_per_query(candidates, ["query"], k)
        return top_k.select("query_id", "rank", col("id").alias(id_col), "score")


@tidy
def build_sliced_index(
    vectors: DataFrame,
    scale: float = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_bytes: int = 8 << 20,
) -> SlicedIndex:
    """Quantise and index every row, in blocks of about `block_bytes` before slicing.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Scaled
    components saturate just below 2 ** 62. Shorter vectors are treated as zero-padded without being
    stored at full width. Duplicate rows are all indexed.
    """
    quantised = quantise_vectors(vectors, id_col, vector_col, scale).filter(
        "id IS NOT NULL"
    )
    blocks = map_partitions(
        quantised, partial(_build_sliced_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    return SlicedIndex(stored(blocks), scale)


def _build_sliced_blocks(batches: Batches, block_bytes: int) -> Iterator[tuple]:
    rebatched = rebatch_by_bytes(batches, "vector", block_bytes)
    for block_id, rows in numbered(
        bucket for batch in rebatched for bucket in bucket_by_length(batch)
    ):
        rows = rows.sort_by("id")
        block = SlicedBlock.of(pad_vectors(rows["vector"]))
        ids = rows["id"].to_numpy()
        size_bytes = ids.nbytes + block.lows.nbytes + block.slices.nbytes
        yield [block_id], [size_bytes], [ids], [block.lows], [block.slices.tobytes()]


def _search_tile(
    blocks: pa.RecordBatch, queries: pa.RecordBatch, k: int, exclude_own_id: bool
) -> Iterator[tuple]:
    for query_batch in batch_queries(queries, _SQUAD_QUERIES, _SQUAD_VALUES):
        query_vectors = pad_vectors(query_batch["vector"])
        query_ids = query_batch["id"].to_numpy()
        top_k = TopKResults()
        for ids, block in _read_blocks(blocks, query_vectors.shape[1]):
            chunk_size = count_parts(_WORKING_WORDS, block.slices[0].size)
            candidates = []
            for start in range(0, len(query_batch), chunk_size):
                query_chunk = query_vectors[
                    start : start + chunk_size, : len(block.lows)
                ]
                allowed = (query_ids[start : start + chunk_size, None] != ids) | (
                    not exclude_own_id
                )
                query_indices, rows, scores = block.top_rows(query_chunk, allowed, k)
                if max_abs(scores) >= GREATEST_LONG:
                    # Clamping can make a row outside the top k tie with one inside, so score all rows.
                    query_indices, rows, scores = block.top_rows(
                        query_chunk, allowed, len(ids)
                    )
                candidates.append((start + query_indices, ids[rows], scores))
            top_k = top_k.merged(TopKResults(*map(np.concatenate, zip(*candidates))), k)
        yield query_batch["query"].take(top_k.askers), query_ids[
            top_k.askers
        ], top_k.ids, top_k.scores


def _read_blocks(
    blocks: pa.RecordBatch, dims: int
) -> Iterator[tuple[np.ndarray, SlicedBlock]]:
    """Yield each block's ids and first `dims` dimensions, the only ones the queries use."""
    for ids, lows, slices in zip(blocks["ids"], blocks["lows"], blocks["slices"]):
        ids = ids.values.to_numpy()
        lows = lows.values.to_numpy()
        words = np.frombuffer(slices.as_py(), "<u8").reshape(
            len(lows), -1, count_parts(len(ids), 64)
        )
        yield ids, SlicedBlock(lows[:dims], words[:dims])
