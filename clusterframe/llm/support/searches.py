"""Exact search utilities that compare every query with every index block in size-bounded tiles.

Index blocks are bucketed by `stripe` and queries by `lane`; a task searches one query bucket against
one index bucket. Buckets are sized in bytes and made as large as a task allows, because each side is
shuffled once per bucket of the other side. Neither side is ever broadcast.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from clusterframe.llm.support.batches import MAX_TASKS, map_cogroups
from clusterframe.llm.support.integers import bucket_by_length
from clusterframe.llm.support.tables import count_parts

# Target size of an index bucket, and of a query bucket including its results.
SIDE_BYTES = 32 << 20

_ROW_BYTES = 32

# Small searches use extra query buckets to keep all cores busy, down to this bucket size.
_MIN_QUERIES_PER_BUCKET = 64


class TopKResults(NamedTuple):
    """Scored ids, sorted by query index (`askers`), then score descending, then id ascending."""

    askers: np.ndarray = np.empty(0, np.int64)
    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)

    def merged(self, other: Self, k: int) -> Self:
        """Merge with `other`, which may be unsorted, and return the top `k` results per query."""
        query_indices, ids, scores = map(np.concatenate, zip(self, other))
        order = np.lexsort((ids, ~scores, query_indices))
        combined = self._make(values[order] for values in (query_indices, ids, scores))
        in_top_k = combined.places() < k
        return self._make(values[in_top_k] for values in combined)

    def places(self) -> np.ndarray:
        """Return the zero-based rank of each result within its query."""
        return np.arange(len(self.askers)) - np.searchsorted(self.askers, self.askers)


def search_tiles(
    blocks: DataFrame,
    queries: DataFrame,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[tuple]],
    schema: str,
    results_per_query: int,
    side_bytes: int,
) -> DataFrame:
    """Apply `func` to the `(block, bytes, ...)` and `(query, vector, ...)` rows of every tile."""
    query_bytes = size("vector").cast("long") * 8 + _ROW_BYTES * (1 + results_per_query)
    num_queries, total_bytes = queries.agg(count("*"), F.sum(query_bytes)).first()
    index_buckets = count_parts(blocks.agg(F.sum("bytes")).first()[0] or 0, side_bytes)
    cores_per_bucket = count_parts(
        blocks.sparkSession.sparkContext.defaultParallelism, index_buckets
    )
    query_buckets = max(
        count_parts(total_bytes or 0, side_bytes),
        min(cores_per_bucket, count_parts(num_queries, _MIN_QUERIES_PER_BUCKET)),
    )

    def partition_by_tile(
        rows: DataFrame, index_bucket: Column, query_bucket: Column
    ) -> DataFrame:
        bucketed = rows.select(
            "*", index_bucket.alias("stripe"), query_bucket.alias("lane")
        )
        partition_id = (
            col("stripe").cast("long") * query_buckets + col("lane")
        ) % MAX_TASKS
        tiled = bucketed.withColumn("task", partition_id.cast("int"))
        return tiled.repartitionById(
            min(index_buckets * query_buckets, MAX_TASKS), "task"
        )

    return map_cogroups(
        partition_by_tile(
            blocks,
            _round_robin_bucket("block", index_buckets),
            _explode_buckets(query_buckets),
        ),
        partition_by_tile(
            queries,
            _explode_buckets(index_buckets),
            _round_robin_bucket("query", query_buckets),
        ),
        ["task", "stripe", "lane"],
        func,
        schema,
    )


def top_k_per_query(
    candidates: DataFrame, query_cols: Iterable[str], k: int
) -> DataFrame:
    """Return each query's top `k` rows by `score` with their `rank`, breaking ties by lowest `id`."""
    rank = row_number().over(
        Window.partitionBy(*query_cols).orderBy(desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def batch_queries(
    queries: pa.RecordBatch, rows: int, max_elements: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of up to `rows` queries, limited to roughly `max_elements` after padding."""
    for group in bucket_by_length(queries):
        width = group["vector"].value_lengths().to_numpy().max(initial=1)
        batch_size = min(rows, count_parts(max_elements, width))
        for start in range(0, len(group), batch_size):
            yield group.slice(start, batch_size)


def _round_robin_bucket(key: str, num_buckets: int) -> Column:
    """Assign buckets round-robin, relying on keys being sequential within their source partition."""
    position = pmod(xxhash64(shiftright(key, 32)), lit(num_buckets)) + col(key)
    return (position % num_buckets).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))
