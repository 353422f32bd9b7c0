"""Input loaders shared by the query jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clusterframe.model import Centroids, held_if_small, model_dim, require_same_dim
from clusterframe.operators.preparation import Dataset, prepare_dataset
from clusterframe.operators.scaling import GroupScaler
from clusterframe.operators.validation import valid_points
from clusterframe.plans.saved_model import RecordModel
from clusterframe.sources.schemas import (
    CONNECTION_FEATURES,
    CONNECTION_MESSAGE_SCHEMA,
    CONNECTION_RECORD_SCHEMA,
)
from clusterframe.sources.scratch import new_folder
from clusterframe.sources.tables import check_schema, read_table

MIXTURE_DIM = 15
MIXTURE_K = 50
EMBEDDING_DIM = 64


class ScaledMixtures(NamedTuple):
    """Points and true centres, standardized with the statistics of each mixture's points."""

    points: DataFrame
    centres: DataFrame


def mixture_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, unscaled points of all mixtures."""
    return valid_points(read_table(spark, data_dir, "mixture_points"), MIXTURE_DIM)


def scaled_mixtures(spark: SparkSession, data_dir: str) -> ScaledMixtures:
    """Load and standardize the valid points and the centres (mixture, cluster_id, centroid)."""
    points = mixture_points(spark, data_dir).select("point_id", "mixture", "features")
    centres = read_table(spark, data_dir, "mixture_centres").selectExpr(
        "mixture", "centre_id AS cluster_id", "centre AS centroid"
    )
    scaler = GroupScaler.fit(points, "mixture", MIXTURE_DIM)
    centres = scaler.standardize(
        valid_points(centres, MIXTURE_DIM, "centroid"), "centroid"
    )
    return ScaledMixtures(scaler.standardize(points), centres)


def start_model(spark: SparkSession, data_dir: str) -> Centroids | DataFrame:
    """Load the initial centroids for the mixture points; raise if empty or of wrong dimension."""
    model = held_if_small(read_table(spark, data_dir, "start_centroids"))
    require_same_dim(MIXTURE_DIM, model_dim(model))
    return model


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows that have a valid `embedding`."""
    return valid_points(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_DIM, "embedding"
    )


def load_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive of connection records and validate its schema."""
    return check_schema(
        read_table(spark, data_dir, "net_connections"), CONNECTION_RECORD_SCHEMA
    )


def archive(spark: SparkSession, data_dir: str) -> Dataset:
    """Load the archive and fit its category dictionary, scaler and class means."""
    return prepare_dataset(
        load_connections(spark, data_dir), CONNECTION_FEATURES, "label"
    )


def unlabelled_archive(spark: SparkSession, data_dir: str) -> Dataset:
    """Load the archive without class means, for jobs that need only the dictionary and scaler."""
    return prepare_dataset(load_connections(spark, data_dir), CONNECTION_FEATURES)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the connection update messages, including duplicates, and validate their schema."""
    return check_schema(
        read_table(spark, data_dir, "connection_feed"), CONNECTION_MESSAGE_SCHEMA
    )


def class_model(dataset: Dataset) -> RecordModel:
    """Build a model that uses the class means as centroids."""
    clusters = dataset.class_table()
    means = held_if_small(clusters) if dataset.classes is None else dataset.class_means
    return RecordModel(dataset.encoder, means, clusters)


def save_class_model(spark: SparkSession, data_dir: str) -> str:
    """Save the archive's class means, dictionary and scaler, and return the model directory."""
    model_dir = new_folder(spark, "model")
    class_model(archive(spark, data_dir)).save(model_dir)
    return model_dir
