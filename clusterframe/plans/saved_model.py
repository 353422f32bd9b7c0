"""Models that can be saved and reloaded for scoring.

A model that exceeds the broadcast threshold is loaded as a DataFrame and applied in slices.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from clusterframe.model import Centroids, held_if_small, model_dim, require_same_dim
from clusterframe.operators.encoding import Encoder
from clusterframe.operators.scoring import assign_clusters
from clusterframe.operators.validation import invalid_points, valid_points
from clusterframe.sources.versioned import VersionedFolder


@dataclass(frozen=True, eq=False)
class RecordModel:
    """A model for raw records: centroids together with the dictionary and scaler they depend on.

    `clusters` holds the `centroids` as a DataFrame, along with any per-cluster metadata.
    """

    encoder: Encoder
    centroids: Centroids | DataFrame
    clusters: DataFrame

    def __post_init__(self):
        require_same_dim(len(self.encoder.features), model_dim(self.centroids))

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> Self:
        """Load the given version from `model_dir`, defaulting to the latest complete version."""
        path = VersionedFolder(spark, model_dir).path(version)
        clusters = spark.read.parquet(f"{path}/centroids")
        return cls(Encoder.read(spark, path), held_if_small(clusters), clusters)

    def save(self, model_dir: str, **extra_tables: DataFrame) -> None:
        """Publish the model and any `extra_tables` as the next version in `model_dir`."""
        _publish_model(self, model_dir, **self.encoder.tables(), **extra_tables)

    def score(self, records: DataFrame) -> DataFrame:
        """Return all records with a `status`; `ok` rows also get features, cluster_id and dist2."""
        return assign_clusters(
            self.encoder.transform(records), self.centroids, strict=False
        )

    def assign(self, records: DataFrame) -> DataFrame:
        """Return only the records that can be scored, with their features, cluster_id and dist2."""
        return assign_clusters(
            self.encoder.vectors(records), self.centroids, strict=False
        )

    def rejects(self, records: DataFrame) -> DataFrame:
        """Return the records that cannot be scored, with all input columns and a `reason`."""
        return self.encoder.rejects(records)


@dataclass(frozen=True, eq=False)
class VectorModel:
    """A model for DataFrames that already have feature vectors in `features_col`."""

    centroids: Centroids | DataFrame
    clusters: DataFrame
    features_col: str = "features"

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        version: int | None = None,
        features_col: str = "features",
    ) -> Self:
        """Load the given version from `model_dir`, defaulting to the latest complete version."""
        clusters = VersionedFolder(spark, model_dir).read("centroids", version)
        return cls(held_if_small(clusters), clusters, features_col)

    def save(self, model_dir: str) -> None:
        """Publish the model as the next version in `model_dir`, retaining earlier versions."""
        _publish_model(self, model_dir)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a valid vector, with their cluster_id and dist2."""
        points = valid_points(rows, model_dim(self.centroids), self.features_col)
        return assign_clusters(points, self.centroids, self.features_col)

    def rejects(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have an invalid vector, with all input columns and a `reason`."""
        return invalid_points(rows, model_dim(self.centroids), self.features_col)


def _publish_model(
    model: RecordModel | VectorModel, model_dir: str, **extra_tables: DataFrame
) -> None:
    is_small = isinstance(model.centroids, Centroids)
    clusters = model.clusters.coalesce(1) if is_small else model.clusters
    VersionedFolder(clusters.sparkSession, model_dir).publish(
        centroids=clusters, **extra_tables
    )
