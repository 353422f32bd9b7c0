"""Cluster-based classification and outlier detection for new records."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clusterframe.errors import require
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.encoding import Encoder
from clusterframe.operators.inspection import distance_at_place
from clusterframe.operators.quality import majority_labels
from clusterframe.operators.seeding import Seeding
from clusterframe.plans.clustering import seed_and_train
from clusterframe.plans.saved_model import RecordModel
from clusterframe.sources.scratch import checkpoint_dataframe
from clusterframe.sources.small import broadcast_if_small


def fit_classifier(
    records: DataFrame,
    encoder: Encoder,
    seeding: Seeding,
    id_col: str,
    label_col: str = "label",
) -> RecordModel:
    """Cluster the records without using labels, then assign each cluster its majority label."""
    with PointBlocks.pack(
        encoder.vectors(records), id_col=id_col, keep=[label_col]
    ) as blocks:
        centroids = seed_and_train(blocks, seeding).centroids
        labels = checkpoint_dataframe(
            majority_labels(blocks.assign(centroids), label_col)
        )
    clusters = centroids.to_frame(records.sparkSession).join(
        labels, "cluster_id", "left"
    )
    return RecordModel(
        encoder, centroids, clusters.withColumnRenamed(label_col, "predicted_label")
    )


def classify(model: RecordModel, records: DataFrame) -> DataFrame:
    """Return the records that can be scored, with their cluster's `predicted_label`."""
    labels = model.clusters.select("cluster_id", "predicted_label")
    return model.assign(records).join(broadcast_if_small(labels), "cluster_id", "left")


def fit_outlier_model(
    records: DataFrame,
    encoder: Encoder,
    seeding: Seeding,
    id_col: str,
    quantile: float = 0.99,
) -> RecordModel:
    """Cluster normal records and use the given `quantile` of `dist2` as the outlier threshold."""
    require(0 < quantile <= 1, f"quantile must be in (0, 1], not {quantile}")
    with PointBlocks.pack(
        encoder.vectors(records), id_col=id_col, keep=[id_col]
    ) as blocks:
        centroids = seed_and_train(blocks, seeding).centroids
        num_points = sum(blocks.sizes.values())
        distances = checkpoint_dataframe(blocks.assign(centroids).select("dist2"))
    threshold = distance_at_place(
        distances, math.ceil(quantile * num_points), num_points
    )
    clusters = centroids.to_frame(records.sparkSession, threshold=threshold)
    return RecordModel(encoder, centroids, clusters)


def flag_outliers(model: RecordModel, records: DataFrame) -> DataFrame:
    """Score valid records, setting `unusual` where `dist2` exceeds the model's `threshold`."""
    threshold = lit(model.clusters.first().threshold)
    return model.assign(records).withColumns(
        {"threshold": threshold, "unusual": col("dist2") > threshold}
    )
