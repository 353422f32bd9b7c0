"""Start streaming queries and publish their results exactly once."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clusterframe.errors import require
from clusterframe.session import session_defaults
from clusterframe.sources.versioned import VersionedFolder

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval`; if unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def publish_after_each_batch(
    agg_df: DataFrame,
    output: str,
    interval: str | None,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Publish `finalize(agg_df)` as one version per batch. See `read_latest_published`."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Idempotent: a batch replayed after a crash publishes the same table as the same version.
        results(batch.sparkSession, output).publish(batch_id, table=finalize(batch))

    return start(
        agg_df.writeStream.outputMode("complete").foreachBatch(publish),
        output,
        interval,
    )


def publish_revisions(
    agg_df: DataFrame,
    output: str,
    interval: str | None,
    get_latest: Callable[[DataFrame], DataFrame],
    snapshot_every: int,
) -> StreamingQuery:
    """Publish only the aggregate rows updated by each batch, as a `revisions` table.

    Every `snapshot_every` batches, the version also includes a `snapshot`: `get_latest` applied to
    all rows so far. Duplicate rows must not affect its result. See `read_revisions`.
    """
    require(snapshot_every >= 1, "snapshot_every must be at least 1")

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = results(batch.sparkSession, output)
        with folder.new_version(batch_id) as version:
            batch.write.parquet(f"{version}/revisions")
            if (batch_id + 1) % snapshot_every == 0:
                df = folder.spark.read.parquet(
                    *_paths_since_snapshot(folder), f"{version}/revisions"
                )
                get_latest(df).write.parquet(f"{version}/snapshot")

    return start(
        agg_df.writeStream.outputMode("update").foreachBatch(publish), output, interval
    )


def results(spark: SparkSession, output: str) -> VersionedFolder:
    """Return the folder of a stream's published results, versioned by batch id."""
    return VersionedFolder(spark, f"{output}/published")


def read_latest_published(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest table published to `output`."""
    return results(spark, output).read("table")


def read_revisions(spark: SparkSession, output: str) -> DataFrame:
    """Read only the latest snapshot from `publish_revisions` and the revisions written since."""
    if not (paths := _paths_since_snapshot(results(spark, output))):
        raise FileNotFoundError(f"no revisions have been published in {output}")
    return spark.read.parquet(*paths)


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use RocksDB for streams started in this context, unless a state store is already configured.

    State that grows with the number of messages would not fit in executor heap memory.
    """
    return session_defaults(spark, _ROCKSDB_SETTINGS)


def _paths_since_snapshot(folder: VersionedFolder) -> list[str]:
    snapshots = folder.table_paths("snapshot")
    paths = folder.table_paths("revisions") | snapshots
    min_version = max(snapshots, default=0)
    return [path for version, path in paths.items() if version >= min_version]
