"""Score a stream of connection messages with a saved model.

Each message is counted once, no matter how late or how often it arrives. This rules out a
watermark, so Spark keeps every message id in state. Only the id and the score go through the
deduplication shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, struct
from pyspark.sql.streaming import StreamingQuery

from clusterframe.functions.vectors import quoted
from clusterframe.plans.saved_model import RecordModel
from clusterframe.streaming.sinks import (
    publish_revisions,
    read_revisions,
    start,
    use_rocksdb_state_store,
)

_SCORED_SCHEMA = "msg_id long, conn_id long, cluster_id long, dist2 double, message string, status string"


def stream_assignments(
    messages: DataFrame, model: RecordModel, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append cluster assignments to a table and quarantine messages that cannot be scored.

    Both outputs share one file sink, so they commit atomically and exactly once.
    """
    message_json = f"to_json(struct({', '.join(map(quoted, messages.columns))}))"
    scored = model.score(messages).selectExpr(
        "msg_id",
        "conn_id",
        "cluster_id",
        "dist2",
        f"if(status = 'ok', null, {message_json}) AS message",
        "status",
    )
    writer = (
        _deduplicate_messages(scored)
        .writeStream.format("parquet")
        .partitionBy("status")
    )
    with use_rocksdb_state_store(messages.sparkSession):
        return start(writer.option("path", f"{output}/scored"), output, interval)


def read_assignments(spark: SparkSession, output: str) -> DataFrame:
    """Read the (msg_id, conn_id, cluster_id, dist2) rows written by `stream_assignments`."""
    return _scored(spark, output).filter("status = 'ok'").drop("status", "message")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read quarantined rows as (msg_id, reason, message); `message` is the full row as JSON."""
    rejected = _scored(spark, output).filter("status != 'ok'")
    return rejected.selectExpr("msg_id", "status AS reason", "message")


def stream_hourly_costs(
    messages: DataFrame,
    model: RecordModel,
    output: str,
    interval: str | None = None,
    snapshot_every: int = 32,
) -> StreamingQuery:
    """Maintain the table read by `read_hourly_costs`. Each batch writes only the updated hours.

    A full snapshot is also written every `snapshot_every` batches, so a reader opens at most that
    many tables.
    """
    # Avoid date_trunc: it uses the session time zone and shifts hours around DST transitions.
    hour = (
        "timestampadd(HOUR, hour(started_at), CAST(date(started_at) AS timestamp_ntz))"
    )
    hourly_costs = (
        model.assign(messages.filter("started_at IS NOT NULL"))
        .selectExpr("msg_id", f"{hour} AS hour_start", "cluster_id", "dist2")
        .transform(_deduplicate_messages)
        .groupBy("hour_start", "cluster_id")
        .agg(
            count("*").alias("n"),
            avg("dist2").alias("cost"),
            F.max("dist2").alias("max_dist2"),
        )
    )
    with use_rocksdb_state_store(messages.sparkSession):
        return publish_revisions(
            hourly_costs, output, interval, _get_latest_revisions, snapshot_every
        )


def read_hourly_costs(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest (highest `n`) revisions as (hour_start, cluster_id, n, cost, max_dist2)."""
    return _get_latest_revisions(read_revisions(spark, output))


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    by_hour = revisions.groupBy("hour_start", "cluster_id")
    latest = by_hour.agg(F.max(struct("n", "cost", "max_dist2")).alias("figures"))
    return latest.select("hour_start", "cluster_id", "figures.*")


def _deduplicate_messages(scored: DataFrame) -> DataFrame:
    """Deduplicate on `msg_id`, adding a map-side pass that Structured Streaming does not do."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["msg_id"].to_numpy(), return_index=True)[1]
            )

    return scored.mapInArrow(deduplicate_batches, scored.schema).dropDuplicates(
        ["msg_id"]
    )


def _scored(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(_SCORED_SCHEMA).parquet(f"{output}/scored")
