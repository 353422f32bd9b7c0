"""Online learning on a stream of vectors: incremental scaler fitting and mini-batch k-means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from clusterframe.operators.scaling import fit_scaler
from clusterframe.operators.updates import minibatch_step
from clusterframe.streaming.sinks import publish_after_each_batch, results, start


def stream_scaler(
    points: DataFrame,
    output_dir: str,
    group_cols: Sequence[str] = (),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish a scaler fitted on all points seen so far. State is a few values per dimension."""
    return publish_after_each_batch(
        fit_scaler(points, group_cols), output_dir, trigger_interval
    )


def stream_minibatch(
    points: DataFrame,
    centroids: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply one mini-batch update per micro-batch and publish (cluster_id, centroid, n_seen).

    Version 0 is the initial model. Batch b reads version b and publishes version b + 1. Updates
    are idempotent: a batch replayed after a failure is skipped if its output is already published.
    """
    initial_state = centroids.select(
        col("cluster_id").cast("long"),
        col("centroid").cast("array<double>"),
        lit(0).cast("long").alias("n_seen"),
    )
    schema = initial_state.schema
    if not (model_store := results(points.sparkSession, output_dir)).has(0):
        model_store.publish(0, table=initial_state)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions = results(batch_df.sparkSession, output_dir)
        if versions.has(batch_id + 1):
            return
        state = batch_df.sparkSession.read.schema(schema).parquet(
            f"{versions.path(batch_id)}/table"
        )
        updated_state = minibatch_step(batch_df, state, fraction=1.0)
        versions.publish(batch_id + 1, table=updated_state.select(schema.names))

    return start(
        points.writeStream.foreachBatch(process_batch), output_dir, trigger_interval
    )
