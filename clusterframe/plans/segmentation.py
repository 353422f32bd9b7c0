"""Segment record owners, such as hosts, by the cluster distribution of their records.

Records are pre-aggregated by owner and cluster before any shuffle, so high-volume owners do not
cause data skew.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, map_from_entries, struct

from clusterframe.functions.draws import DEFAULT_SEED
from clusterframe.model import DEFAULT_MAX_ITERATIONS, Centroids
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.scoring import assign_clusters
from clusterframe.operators.seeding import Seeding
from clusterframe.operators.seeding.plus_plus import pick_plus_plus
from clusterframe.operators.training import LloydRun, train
from clusterframe.plans.saved_model import RecordModel
from clusterframe.sources.versioned import VersionedFolder


@dataclass(frozen=True, eq=False)
class SegmentModel:
    """A record-level model (`records`) and a `segments` table of owner profile centroids."""

    records: RecordModel
    segments: DataFrame

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> Self:
        """Load the given version from `model_dir`, defaulting to the latest complete version."""
        folder = VersionedFolder(spark, model_dir)
        version = max(folder.versions(), default=0) if version is None else version
        return cls(
            RecordModel.load(spark, model_dir, version),
            folder.read("segments", version),
        )

    def save(self, model_dir: str) -> None:
        """Publish both models as the next version in `model_dir`."""
        self.records.save(model_dir, segments=self.segments.coalesce(1))

    def assign(self, records: DataFrame, owner_col: str) -> DataFrame:
        """Compute owner profiles from `records` and add the nearest `segment_id` and `dist2`."""
        profiles = compute_owner_profiles(self.records, records, owner_col)
        centroids = self.segments.selectExpr("segment_id AS cluster_id", "centroid")
        assigned = assign_clusters(profiles, centroids, "profile")
        return assigned.withColumnRenamed("cluster_id", "segment_id")


class Segmentation(NamedTuple):
    """The saved model and the results folder containing the `owners` table."""

    model: SegmentModel
    results: VersionedFolder


def compute_owner_profiles(
    model: RecordModel, records: DataFrame, owner_col: str
) -> DataFrame:
    """Return each owner's cluster distribution as (owner_col, n, profile).

    `profile` holds the fraction of the owner's `n` records in each cluster, ordered by cluster id.
    Records that have a null owner or cannot be scored are excluded.
    """
    assigned = model.assign(records.filter(col(owner_col).isNotNull()))
    counts_map = map_from_entries(collect_list(struct("cluster_id", "count"))).alias(
        "counts"
    )
    cluster_counts = assigned.groupBy(owner_col, "cluster_id").count()
    owner_counts = cluster_counts.groupBy(owner_col).agg(
        F.sum("count").alias("n"), counts_map
    )
    ids_sql = ", ".join(
        f"{cluster_id}L" for cluster_id in Centroids.of(model.centroids).ids
    )
    fractions = expr(
        f"transform(array({ids_sql}), cluster -> coalesce(counts[cluster], 0) / n)"
    )
    return owner_counts.select(owner_col, "n", fractions.alias("profile"))


def segment_owners(
    model: RecordModel,
    records: DataFrame,
    owner_col: str,
    output_dir: str,
    k: int = 10,
    seed: int = DEFAULT_SEED,
) -> Segmentation:
    """Cluster equally weighted owner profiles and publish to `output_dir`/model and /results.

    The integer ids in `owner_col` are the sampling keys for k-means++. With fewer than `k` distinct
    profiles, each becomes a segment. `seed_owner` is the owner whose profile seeded the segment.
    """
    spark = records.sparkSession
    passthrough_cols = [owner_col, "n", "profile"]
    profiles = compute_owner_profiles(model, records, owner_col)
    results = VersionedFolder(spark, f"{output_dir}/results")
    with PointBlocks.pack(
        profiles, "profile", owner_col, keep=passthrough_cols
    ) as blocks:
        [seeds] = pick_plus_plus(blocks, [Seeding("plus_plus", k, seed=seed)])
        [fit] = train(
            blocks,
            [LloydRun(Centroids.numbered(seeds.vectors), DEFAULT_MAX_ITERATIONS)],
        )
        segments = fit.centroids.to_frame(
            spark, seed_owner=seeds.ids, owners=fit.totals.counts
        )
        segment_model = SegmentModel(
            model, segments.withColumnRenamed("cluster_id", "segment_id")
        )
        segment_model.save(f"{output_dir}/model")
        owners = blocks.assign(fit.centroids).withColumnRenamed(
            "cluster_id", "segment_id"
        )
        results.publish(owners=owners)
    return Segmentation(segment_model, results)
