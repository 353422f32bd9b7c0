"""Ingestion, validation, encoding and scaling jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from clusterframe.functions.vectors import vector_of
from clusterframe.operators import encoding, scaling
from clusterframe.operators.categories import (
    Dictionary,
    encode_categories,
    fit_dictionary,
)
from clusterframe.operators.validation import is_complete, text_features
from clusterframe.plans import loading
from clusterframe.queries import inputs
from clusterframe.sources.mixture import gaussian_mixture
from clusterframe.sources.schemas import (
    CONNECTION_FEATURES,
    CONNECTION_LINE_SCHEMA,
    CONNECTION_NUMERIC_COLS,
    CONNECTION_CATEGORICAL_COLS,
)
from clusterframe.sources.scratch import new_folder
from clusterframe.sources.tables import read_table
from clusterframe.sources.versioned import VersionedFolder


def ingest_connection_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exported text lines into a typed table and return each line's parse result."""
    lines_df = read_table(spark, data_dir, "connection_lines")
    output = loading.ingest_lines(
        lines_df, CONNECTION_LINE_SCHEMA, new_folder(spark, "ingested")
    )
    accepted_df = output.read_all("records").select(
        "line_id",
        lit("ok").alias("status"),
        *CONNECTION_CATEGORICAL_COLS,
        vector_of(CONNECTION_NUMERIC_COLS).alias("numbers"),
        "label",
    )
    rejected_df = output.read_all("quarantine").selectExpr(
        "line_id", "reason AS status"
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def prepare_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as shuffled, standardized vectors, with its dictionary and scaler."""
    records_df = inputs.load_connections(spark, data_dir)
    output_dir = new_folder(spark, "prepared")
    output = loading.prepare_records(
        records_df, CONNECTION_FEATURES, "conn_id", "label", output_dir
    )
    return output.read("vectors").select("conn_id", "label", "features")


def prepare_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each mixture's points and apply the same scaler to its ground-truth centres."""
    points_df, centres_df = inputs.scaled_mixtures(spark, data_dir)
    return points_df.selectExpr(
        "'point' AS kind", "point_id AS id", "mixture", "features"
    ).union(centres_df.selectExpr("'centre'", "cluster_id", "mixture", "centroid"))


def generate_gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a 50-component Gaussian mixture sized to the mixture table and save its centres."""
    n_per_cluster = -(
        -read_table(spark, data_dir, "mixture_points").count() // inputs.MIXTURE_K
    )
    mixture = gaussian_mixture(
        spark,
        n_per_cluster,
        inputs.MIXTURE_K,
        inputs.MIXTURE_DIM,
        variance=10,
        standardize=False,
    )
    VersionedFolder.fresh(spark, "mixture").publish(centres=mixture.centres.coalesce(1))
    return mixture.points_with_centres().selectExpr(
        "id AS point_id", "label AS component", "centre", "features"
    )


def shuffle_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records in a reproducible random order and return each record's position."""
    records_df = inputs.load_connections(spark, data_dir)
    output = loading.write_shuffled(
        records_df, "conn_id", new_folder(spark, "shuffled")
    )
    return output.read("records").select("conn_id", "label", "shuffle_pos")


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and frequency of every value of each categorical feature."""
    records_df = inputs.load_connections(spark, data_dir)
    complete_df = records_df.filter(is_complete(records_df, CONNECTION_FEATURES))
    return fit_dictionary(complete_df, CONNECTION_CATEGORICAL_COLS).table


def encode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode the customer segment (low cardinality) and name (unique per row)."""
    customers_df = read_table(spark, data_dir, "customer")
    return encode_categories(
        customers_df.select("c_custkey", "c_name", "c_mktsegment")
    )[0]


def encode_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a dictionary of the archive's endpoints, then use it to encode the feed.

    An endpoint is a host and service pair, so cardinality grows with the archive. Unseen
    endpoints and those with a null host or service are encoded as null.
    """
    endpoint = concat("host_id", lit(":"), "service").alias("endpoint")
    dictionary = fit_dictionary(
        inputs.load_connections(spark, data_dir).select(endpoint), ["endpoint"]
    )
    output = VersionedFolder.fresh(spark, "endpoints")
    output.publish(dictionary=dictionary.table)
    messages_df = inputs.feed(spark, data_dir).select("msg_id", "conn_id", endpoint)
    return (
        Dictionary.of(output.read("dictionary"))
        .encode(messages_df, ["endpoint"])
        .distinct()
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categorical features and assemble an unscaled vector for each complete record."""
    records_df = inputs.load_connections(spark, data_dir)
    complete_df = records_df.filter(is_complete(records_df, CONNECTION_FEATURES))
    encoded_df, _ = encode_categories(
        complete_df, text_features(records_df, CONNECTION_FEATURES)
    )
    vectors_df = encoding.assemble_features(encoded_df, CONNECTION_FEATURES)
    return vectors_df.select("conn_id", "label", "features")


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and scale of each feature in the archive."""
    return (
        inputs.unlabelled_archive(spark, data_dir)
        .encoder.tables()["scaler"]
        .drop("is_text")
    )


def standardize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the archive's dictionary and scaler, then use them to standardize each feed message."""
    output = VersionedFolder.fresh(spark, "encoder")
    output.publish(**inputs.unlabelled_archive(spark, data_dir).encoder.tables())
    messages_df = encoding.Encoder.read(spark, output.path()).transform(
        inputs.feed(spark, data_dir)
    )
    return messages_df.select("msg_id", "conn_id", "status", "features").dropDuplicates(
        ["msg_id"]
    )


def standardize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each embedding dimension to zero mean and unit variance so none dominates."""
    points_df = inputs.load_embeddings(spark, data_dir).selectExpr(
        "vec_id", "embedding AS features"
    )
    return scaling.standardize(points_df, scaling.fit_scaler(points_df))


def validate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the mixture table into valid and quarantined rows, and return the quarantined ones."""
    points_df = read_table(spark, data_dir, "mixture_points")
    output = loading.validate_points(
        points_df, inputs.MIXTURE_DIM, new_folder(spark, "validated")
    )
    return output.read("quarantine").select("point_id", "reason", "n_values")
