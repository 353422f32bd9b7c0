"""Points cached as small matrices, for algorithms that scan them many times.

Converting rows to Arrow costs several times more than scoring them, so it is done once: each cached
row holds a compressed block of points that a task decodes into a matrix in one step. Every scan
builds a new plan from that cache, so lineage grows only when blocks are annotated, and a lost
partition is recomputed from the source. Any number of models can share one scan.
"""

import gc
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    posexplode,
    size,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructField, StructType

from clusterframe.errors import TooFewPoints, require
from clusterframe.functions import packing
from clusterframe.functions.arrays import from_matrix
from clusterframe.functions.draws import require_ids
from clusterframe.functions.packing import (
    BLOCK_SCHEMA,
    WHOLE_TABLE,
    Block,
    BatchTransform,
)
from clusterframe.functions.rings import RingSearch
from clusterframe.functions.vectors import collect_vector
from clusterframe.model import Centroids, require_same_dim
from clusterframe.operators.ordering import gather, spread
from clusterframe.operators.scoring import MATCH_SCHEMA
from clusterframe.operators.validation import sanitize_weight
from clusterframe.session import session_defaults, session_settings
from clusterframe.sources.small import collect_model, max_broadcast_rows

# Block rows would fill 64 MB Arrow batches; small batches transfer to Python twice as fast.
_SMALL_BATCHES_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

# A scan without a shuffle has nothing to re-optimize, so AQE only adds latency.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}

# With one block per cached batch, a group filter prunes the other blocks without reading them.
_CACHE_BY_BLOCK_CONF = {"spark.sql.inMemoryColumnarStorage.batchSize": "1"}

# Above this many points per task, leaving cores idle costs more than repartitioning and repacking.
_REPACK_POINTS_PER_TASK = 100_000


class BlockAggregate(NamedTuple):
    """An aggregate that computes a `rows` by `width` array per block and sums it over one group."""

    group: int
    rows: int
    compute: Callable[[Block], np.ndarray]
    width: int = 1


@dataclass(eq=False)
class PointBlocks:
    """A cached DataFrame of blocks. Use as a context manager to release the cache.

    `sizes` is the point count per group, and `tasks` is the maximum partition count of any group.
    """

    frame: DataFrame
    sizes: dict[int, int]
    dim: int
    tasks: int
    has_ids: bool
    kept: Sequence[StructField] = ()
    has_notes: bool = False

    @classmethod
    def pack(
        cls,
        points: DataFrame,
        features_col: str = "features",
        id_col: str | None = None,
        weight_col: str | None = None,
        group_col: str | None = None,
        keep: Sequence[str] = (),
        partitions: int | None = None,
        variants: Sequence[BatchTransform] = (),
        extra: Sequence[Column] = (),
    ) -> Self:
        """Validate, pack and cache `points`.

        Random sampling requires `id_col`. The integers in `group_col` identify datasets that are
        clustered independently but scanned together; rows are not repartitioned by group. `keep`
        lists passthrough columns to store for `assign`. Without `partitions`, small input splits
        are coalesced, and a large table is shuffled only if most cores would be idle.

        With `variants`, the points are read once and the output of each transform is packed
        instead. The `extra` columns are passed to the transforms as a struct and are not stored.
        """
        columns = [col(features_col).alias("vector")]
        if id_col:
            require_ids(points, id_col)
            columns.append(col(id_col).cast("long").alias("id"))
        if weight_col:
            columns.append(sanitize_weight(weight_col).alias("weight"))
        if group_col:
            columns.append(col(group_col).cast("long").alias("group"))
        if keep:
            columns.append(struct(*keep).alias("kept"))
        if extra:
            columns.append(struct(*extra).alias("extra"))
        rows = points.select(columns)
        passthrough_fields = [points.schema[name] for name in keep]
        cache = partial(cls._cache, kept=passthrough_fields, variants=variants)
        if partitions:
            return cache(rows.repartition(partitions))
        blocks = cache(gather(spread(rows), len(variants) or 1))
        num_cores = blocks.spark.sparkContext.defaultParallelism
        has_large_partitions = (
            sum(blocks.sizes.values()) > blocks.tasks * _REPACK_POINTS_PER_TASK
        )
        if has_large_partitions and 2 * blocks.tasks < num_cores:
            blocks.release()
            return cache(rows.repartition(num_cores))
        return blocks

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self.frame.unpersist()

    def annotate(self, annotate_fn: Callable[[Block], dict[str, np.ndarray]]) -> None:
        """Cache the columns `annotate_fn` computes per block, exposed as `notes` in later scans.

        The old cache is unpersisted once its replacement is fully materialized.
        """
        annotate_partition = partial(packing.with_notes, annotate_fn)
        frame = self.frame.mapInArrow(
            annotate_partition, f"{BLOCK_SCHEMA}, notes binary"
        )
        try:
            with session_settings(self.spark, _SMALL_BATCHES_CONF | _DISABLE_AQE_CONF):
                persist_blocks(frame).count()
        except Exception:
            frame.unpersist()
            raise
        self.release()
        self.frame, self.has_notes = frame, True

    def forget_notes(self) -> None:
        """Exclude the `notes` column from subsequent scans."""
        self.has_notes = False

    def require_ids(self) -> None:
        """Raise if the points have no ids, since they would all get the same random value."""
        require(
            self.has_ids, "random draws need points that were packed with an id_col"
        )

    def of_groups(self, groups: Iterable[int]) -> DataFrame:
        """Return the cached blocks of the given groups."""
        requested = set(groups)
        require(
            requested <= self.sizes.keys(),
            f"no points in groups {requested - self.sizes.keys()}",
        )
        if len(requested) == len(self.sizes):
            return self.frame
        return self.frame.filter(f"`group` IN ({', '.join(map(str, requested))})")

    def scan(
        self,
        groups: Iterable[int],
        partition_fn: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> pa.Table:
        """Apply `partition_fn` to each partition's blocks of `groups` and collect the summary rows.

        The caller must bound the row count, if necessary by aggregating on the executors with
        `merge_fn`.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # A Python worker runs GC after every task, and traversing the imported libraries takes
            # longer than a short scan. Freeze them once to exclude them from later collections.
            if not gc.get_freeze_count():
                gc.freeze()
            return partition_fn(map(packing.unpack, packing.iter_packed_rows(batches)))

        unused_cols = ["kept"] if self.has_notes else ["kept", "notes"]
        summaries = (
            self.of_groups(groups)
            .drop(*unused_cols)
            .mapInArrow(process_partition, schema)
        )
        result = merge_fn(summaries) if merge_fn else summaries
        aqe_conf = _DISABLE_AQE_CONF if result is summaries else {}
        with session_settings(self.spark, _SMALL_BATCHES_CONF), session_defaults(
            self.spark, aqe_conf
        ):
            return result.toArrow()

    def totals(self, aggregates: Sequence[BlockAggregate]) -> list[np.ndarray]:
        """Sum each aggregate over the blocks of its group, in a single scan.

        Per-task partial sums are collected directly if they fit within the broadcast limit.
        Otherwise they are merged with a shuffle first.
        """
        group_slots = slots_by_group(aggregates)

        def sum_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(float)
            for block in blocks:
                for slot in group_slots[block.group]:
                    sums[slot] += aggregates[slot].compute(block).ravel()
            if sums:
                yield pa.record_batch({"slot": list(sums), "sums": list(sums.values())})

        num_partial_rows = self.tasks * sum(agg.rows for agg in aggregates)
        max_rows = max_broadcast_rows(self.spark, max(agg.width for agg in aggregates))
        merge_fn = _merge_sums if num_partial_rows > max_rows else None
        table = self.scan(
            group_slots, sum_partition, "slot long, sums array<double>", merge_fn
        )
        totals = [0.0] * len(aggregates)
        for slot, sums in zip(table["slot"].to_numpy(), table["sums"].to_numpy()):
            totals[slot] += sums.reshape(aggregates[slot].rows, -1)
        return totals

    def assign(self, model: Centroids, group: int = WHOLE_TABLE) -> DataFrame:
        """Return each cached point's passthrough columns with its `cluster_id` and `dist2`."""
        require(bool(self.kept), "name the columns to assign in `keep` when packing")
        require_same_dim(self.dim, model.dim)
        search, ids = RingSearch(model.vectors), model.ids

        def assign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in packing.iter_packed_rows(batches):
                block = packing.unpack(row)
                indices, dist2 = (
                    result[block.places] for result in search(block.cloud)
                )
                assigned = packing.unpack_passthrough_columns(row).append_column(
                    "cluster_id", ids[indices]
                )
                yield assigned.append_column("dist2", dist2)

        schema = StructType(
            [*self.kept, MATCH_SCHEMA["cluster_id"], MATCH_SCHEMA["dist2"]]
        )
        return self.of_groups([group]).mapInArrow(assign_partition, schema)

    def cross_tabulate(
        self, models: Sequence[Centroids], group: int = WHOLE_TABLE
    ) -> DataFrame:
        """Return (clusters, n), the point count per combination of cluster ids across `models`."""
        searches = [(RingSearch(model.vectors), model.ids) for model in models]

        def count_combinations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in map(packing.unpack, packing.iter_packed_rows(batches)):
                assignments = [ids[search(block.cloud)[0]] for search, ids in searches]
                combinations, n = _count_rows(assignments, np.bincount(block.places))
                yield pa.record_batch({"clusters": from_matrix(combinations), "n": n})

        schema = "clusters array<long>, n long"
        counts = self.of_groups([group]).mapInArrow(count_combinations, schema)
        return counts.groupBy("clusters").agg(F.sum("n").alias("n"))

    @classmethod
    def _cache(
        cls,
        rows: DataFrame,
        kept: Sequence[StructField],
        variants: Sequence[BatchTransform],
    ) -> Self:
        pack = (
            partial(packing.pack_variants, variants)
            if variants
            else packing.pack_batches
        )
        frame = persist_blocks(rows.mapInArrow(pack, BLOCK_SCHEMA))
        try:
            return cls(frame, *_compute_block_stats(frame), "id" in rows.columns, kept)
        except Exception:
            frame.unpersist()
            raise


def persist_blocks(frame: DataFrame) -> DataFrame:
    """Mark a DataFrame of blocks for caching, one block per batch so scans can prune by group."""
    with session_settings(frame.sparkSession, _CACHE_BY_BLOCK_CONF):
        return frame.persist()


def slots_by_group(requests: Sequence) -> dict[int, list[int]]:
    """Map each `group` to the indices of its requests."""
    slots = defaultdict(list)
    for slot, request in enumerate(requests):
        slots[request.group].append(slot)
    return slots


def _count_rows(
    columns: Sequence[np.ndarray], counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of `columns` and the sum of `counts` for each."""
    order = np.lexsort(columns)
    rows = np.column_stack(columns)[order]
    starts = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
    return rows[starts], np.add.reduceat(counts[order], starts)


def _compute_block_stats(frame: DataFrame) -> tuple[dict[int, int], int, int]:
    """Materialize the cache and return group sizes, dimension and maximum partitions per group."""
    stats_df = (
        frame.withColumn("task", spark_partition_id())
        .groupBy("group", "dim")
        .agg(F.sum("size").alias("size"), size(collect_set("task")).alias("tasks"))
    )
    stats = collect_model(stats_df, "groups").sort_by("group").to_pydict()
    dims = sorted(set(stats["dim"]))
    if not dims:
        raise TooFewPoints("there are no valid points")
    require(len(dims) == 1, f"the vectors have different lengths: {dims}")
    return dict(zip(stats["group"], stats["size"])), dims[0], max(stats["tasks"])


def _merge_sums(partial: DataFrame) -> DataFrame:
    """Merge partial sums into one row per slot, summing per element to parallelize each slot."""
    return (
        partial.select("slot", posexplode("sums").alias("cell", "value"))
        .groupBy("slot", "cell")
        .agg(F.sum("value").alias("value"))
        .groupBy("slot")
        .agg(collect_vector("value", "cell").alias("sums"))
    )
