"""Train one small model per group, for many groups with highly skewed sizes.

Groups are counted first. Small groups are shuffled by key and clustered within tasks, many per
batch. Large groups stay distributed and are trained with shared scans. Both paths make the same
random draws, so the size threshold affects only performance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.types import StructType

from clusterframe.errors import TooFewPoints
from clusterframe.functions.arrays import from_matrix, to_matrix
from clusterframe.functions.draws import DEFAULT_SEED, require_ids
from clusterframe.model import (
    NO_EARLY_STOPPING,
    STOP_ON_COST,
    Centroids,
    StopRule,
    vector_dim,
)
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.ordering import rank_rows
from clusterframe.operators.seeding import Seeding
from clusterframe.operators.seeding.plus_plus import pick_plus_plus
from clusterframe.operators.segments import Segments
from clusterframe.operators.training import LloydRun, train
from clusterframe.sources.scratch import checkpoint_dataframe, new_folder
from clusterframe.sources.small import (
    broadcast_if_small,
    create_local_dataframe,
    max_broadcast_rows,
)

_MODEL_SCHEMA = (
    "cluster_id long, seed_id long, centroid array<double>, n long, total_cost double"
)


@dataclass(frozen=True)
class _Settings:
    seeding: Seeding
    iterations: int
    stop: StopRule
    max_task_rows: int


def cluster_each_group(
    points: DataFrame,
    group_col: str,
    k: int,
    iterations: int = 10,
    stop: StopRule | None = STOP_ON_COST,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    features_col: str = "features",
    max_task_rows: int = 50_000,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run k-means++ seeding and Lloyd iterations for each non-null value of `group_col`.

    Returns (group, cluster_id, seed_id, centroid, n, total_cost). A group with fewer than `k`
    distinct vectors gets one cluster per distinct vector. No task holds more than `max_task_rows`
    rows of a group. If given, `sized_by` is used to count group sizes: it should include the
    points and be cheaper to scan, such as their source table.
    """
    require_ids(points, id_col)
    seeding = Seeding("plus_plus", k, seed=seed)
    settings = _Settings(seeding, iterations, stop or NO_EARLY_STOPPING, max_task_rows)
    rows = points.filter(col(group_col).isNotNull()).select(
        col(group_col).alias("key"),
        col(id_col).cast("long").alias("id"),
        col(features_col).alias("features"),
    )
    count_source = points if sized_by is None else sized_by
    group_sizes = count_source.groupBy(col(group_col).alias("key")).count()
    large_groups = checkpoint_dataframe(
        group_sizes.filter(f"key IS NOT NULL AND count > {max_task_rows}")
    )
    if large_groups.isEmpty():
        models = _cluster_small_groups(rows, settings)
    else:
        models = _cluster_uneven_groups(rows, large_groups, settings)
    return models.withColumnRenamed("key", group_col)


def _cluster_uneven_groups(
    rows: DataFrame, large_groups: DataFrame, settings: _Settings
) -> DataFrame:
    """Cluster small and large groups separately.

    One pass stages `rows` partitioned by `is_large`, so each path reads only its own partition.
    """
    spark = rows.sparkSession
    path = new_folder(rows.sparkSession, "group-members")
    slots = broadcast_if_small(rank_rows(large_groups, "key", "slot"))
    flagged = rows.join(slots, "key", "left").withColumn(
        "is_large", isnotnull("slot").cast("int")
    )
    flagged.write.partitionBy("is_large").parquet(path)
    staged = spark.read.schema(flagged.schema).parquet(path)
    small_group_models = _cluster_small_groups(
        staged.filter("is_large = 0").select(rows.columns), settings
    )
    if (large_group_rows := staged.filter("is_large = 1")).isEmpty():
        return small_group_models
    large_group_models = _cluster_large_groups(
        large_group_rows, large_groups.count(), settings
    )
    return small_group_models.unionByName(
        large_group_models.join(slots, "slot").drop("slot", "count")
    )


def _cluster_large_groups(
    rows: DataFrame, num_groups: int, settings: _Settings
) -> DataFrame:
    """Train the groups, indexed by `slot`, in batches that fit within the broadcast limit."""
    spark = rows.sparkSession
    scratch_dir = new_folder(rows.sparkSession, "large-groups")
    broadcast_limit = max_broadcast_rows(spark, vector_dim(rows, "features"))
    groups_per_batch = max(1, broadcast_limit // settings.seeding.rows_held)
    num_batches = -(-num_groups // groups_per_batch)
    rows = rows.withColumn("wave", expr(f"slot div {groups_per_batch}"))
    if num_batches > 1:
        rows.write.partitionBy("wave").parquet(f"{scratch_dir}/members")
        rows = spark.read.parquet(f"{scratch_dir}/members")
    for batch_idx in range(num_batches):
        try:
            clusters = _train_group_batch(
                rows.filter(col("wave") == batch_idx), settings
            )
        except TooFewPoints:
            clusters = []  # These groups were large only in the `sized_by` table.
        models = create_local_dataframe(spark, clusters, f"slot long, {_MODEL_SCHEMA}")
        models.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/models")
    return spark.read.parquet(f"{scratch_dir}/models")


def _train_group_batch(rows: DataFrame, settings: _Settings) -> list[dict]:
    # Salting splits each group into bounded chunks, so each task processes only a few groups.
    salt = expr(f"pmod(xxhash64(id), count div {settings.max_task_rows} + 1)")
    salted = rows.repartition("slot", salt).sortWithinPartitions("slot")
    with PointBlocks.pack(salted, id_col="id", group_col="slot") as blocks:
        seeds_by_group = pick_plus_plus(
            blocks, [settings.seeding.on_group(slot) for slot in blocks.sizes]
        )
        runs = [
            LloydRun(
                Centroids.numbered(seeds.vectors),
                settings.iterations,
                settings.stop,
                slot,
            )
            for slot, seeds in zip(blocks.sizes, seeds_by_group)
        ]
        fits = train(blocks, runs)
    return [
        {
            "slot": run.group,
            "cluster_id": cluster_id,
            "seed_id": seed_id,
            "centroid": fit.centroids.vectors[cluster_id],
            "n": fit.totals.counts[cluster_id],
            "total_cost": fit.totals.costs[cluster_id],
        }
        for run, seeds, fit in zip(runs, seeds_by_group, fits)
        for cluster_id, seed_id in enumerate(seeds.ids)
    ]


def _cluster_small_groups(rows: DataFrame, settings: _Settings) -> DataFrame:
    schema = StructType([rows.schema["key"], *StructType.fromDDL(_MODEL_SCHEMA)])
    column_names = schema.names
    seeding = settings.seeding

    def cluster_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches):
            starts = _group_starts(batch["key"])
            ids = batch["id"].to_numpy()
            groups = Segments(to_matrix(batch["features"]), starts)
            seed_indices = groups.pick_plus_plus(
                seeding.k, ids, np.ones(len(ids)), seeding.seed
            )
            centroids, sizes, costs = groups.refine(
                seed_indices, settings.iterations, settings.stop
            )
            has_seed = seed_indices >= 0
            group_indices, cluster_ids = np.nonzero(has_seed)
            id_arrays = [
                batch["key"].take(starts[group_indices]),
                cluster_ids,
                ids[seed_indices[has_seed]],
            ]
            stat_arrays = [
                from_matrix(centroids[has_seed]),
                sizes[has_seed],
                costs[has_seed],
            ]
            yield pa.record_batch(id_arrays + stat_arrays, column_names)

    partitioned = rows.repartition("key").sortWithinPartitions("key", "id")
    return partitioned.mapInArrow(cluster_groups, schema)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted input so that no group spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = _group_starts(batch["key"])[-1]
        if last_group_start or (buffer and buffer[-1]["key"][0] != batch["key"][0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _group_starts(keys: pa.Array) -> np.ndarray:
    key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    return np.append(0, np.flatnonzero(key_changed) + 1)
