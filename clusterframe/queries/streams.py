"""Streaming queries that run until all stored messages or points have been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clusterframe.operators.validation import valid_points
from clusterframe.plans.saved_model import RecordModel
from clusterframe.queries.inputs import MIXTURE_DIM, save_class_model
from clusterframe.sources.schemas import CONNECTION_MESSAGE_SCHEMA, MIXTURE_POINT_SCHEMA
from clusterframe.sources.scratch import new_folder
from clusterframe.sources.tables import read_table, stream_table
from clusterframe.streaming import learning, means, scoring
from clusterframe.streaming.replay import replay_by_day
from clusterframe.streaming.sinks import read_latest_published


def stream_assign_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming message to a cluster exactly once, using the saved class means."""
    output_dir = new_folder(spark, "stream-assignments")
    scoring.stream_assignments(
        *_load_feed_and_model(spark, data_dir), output_dir
    ).awaitTermination()
    return scoring.read_assignments(spark, output_dir)


def stream_hourly_cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly volume and cost per cluster, including late-arriving messages."""
    output_dir = new_folder(spark, "stream-hourly")
    scoring.stream_hourly_costs(
        *_load_feed_and_model(spark, data_dir), output_dir
    ).awaitTermination()
    return scoring.read_hourly_costs(spark, output_dir)


def stream_cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size and mean from the latest message per connection."""
    output_dir = new_folder(spark, "stream-means")
    means.stream_cluster_means(
        *_load_feed_and_model(spark, data_dir), output_dir
    ).awaitTermination()
    return read_latest_published(spark, output_dir)


def stream_minibatch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from the initial centroids with one mini-batch update per day of data."""
    output_dir = new_folder(spark, "stream-minibatch")
    initial_centroids = read_table(spark, data_dir, "start_centroids")

    def train(stream_df: DataFrame) -> StreamingQuery:
        return learning.stream_minibatch(
            valid_points(stream_df, MIXTURE_DIM), initial_centroids, output_dir
        )

    source_df = read_table(spark, data_dir, "mixture_points")
    replay_by_day(
        source_df, MIXTURE_POINT_SCHEMA, "created_at", f"{output_dir}/replay", train
    )
    return read_latest_published(spark, output_dir)


def stream_running_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean and scale per mixture and dimension as points arrive."""
    output_dir = new_folder(spark, "stream-scaler")
    stream_df = stream_table(spark, data_dir, "mixture_points", MIXTURE_POINT_SCHEMA)
    points = valid_points(stream_df, MIXTURE_DIM)
    learning.stream_scaler(points, output_dir, ["mixture"]).awaitTermination()
    return read_latest_published(spark, output_dir)


def _load_feed_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordModel]:
    messages = stream_table(
        spark, data_dir, "connection_feed", CONNECTION_MESSAGE_SCHEMA
    )
    return messages, RecordModel.load(spark, save_class_model(spark, data_dir))
