"""Retrain a model when new messages contain unseen categories that it cannot encode."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clusterframe.errors import TooFewPoints
from clusterframe.model import Centroids
from clusterframe.operators.ordering import latest_per_key
from clusterframe.operators.preparation import prepare_dataset
from clusterframe.operators.validation import incomplete_records, is_complete
from clusterframe.plans.clustering import Clustering, cluster_records
from clusterframe.plans.saved_model import RecordModel
from clusterframe.sources.schemas import MESSAGE_ORDER_COLS
from clusterframe.sources.small import broadcast_if_small
from clusterframe.sources.versioned import VersionedFolder


def rebuild_model(
    old_model: RecordModel, archive: DataFrame, messages: DataFrame, output_dir: str
) -> Clustering:
    """Refit the dictionary, scaler and centroids on the current record of each connection.

    The current record is the latest complete message, falling back to the archive row. Each old
    cluster keeps its id and is initialized at the recomputed mean of its current records. Empty
    clusters are dropped.

    Writes the current `records` and a `quarantine` of incomplete rows to `output_dir`/current.
    `cluster_records` writes `output_dir`/model and `output_dir`/results. The assignments also
    include `msg_id` and `old_cluster_id`; the latter is null if the record has a category that the
    old model had not seen.
    """
    features = old_model.encoder.features
    key_cols = ["conn_id", "msg_id"]
    complete_messages = messages.filter(is_complete(messages, features))
    updates = latest_per_key(complete_messages, "conn_id", MESSAGE_ORDER_COLS)
    updated_ids = broadcast_if_small(updates.select("conn_id"))
    unchanged = archive.filter(is_complete(archive, features)).join(
        updated_ids, "conn_id", "left_anti"
    )
    records = updates.unionByName(unchanged, allowMissingColumns=True).select(
        *key_cols, *features
    )
    scored = old_model.score(records)

    current_folder = VersionedFolder(archive.sparkSession, f"{output_dir}/current")
    current_folder.publish(
        records=scored.select(
            *key_cols, *features, col("cluster_id").alias("old_cluster_id")
        ),
        quarantine=incomplete_records(messages, features)
        .distinct()
        .unionByName(incomplete_records(archive, features), allowMissingColumns=True),
    )
    dataset = prepare_dataset(
        current_folder.read("records"), features, "old_cluster_id"
    )
    means = dataset.class_table().selectExpr("label AS cluster_id", "centroid")
    if means.isEmpty():
        raise TooFewPoints("the old model can score none of the current records")
    return cluster_records(
        dataset,
        "conn_id",
        output_dir,
        seeding=Centroids.of(means),
        keep=["msg_id", "old_cluster_id"],
    )
