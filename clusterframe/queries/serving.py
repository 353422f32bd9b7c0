"""Serving jobs that apply saved models to new connections."""

from pyspark.sql import DataFrame, SparkSession

from clusterframe.functions.vectors import dist2, vector_of
from clusterframe.operators.ordering import latest_per_key
from clusterframe.operators.seeding import Seeding
from clusterframe.plans import detection
from clusterframe.plans.assignments import AssignmentTable
from clusterframe.plans.clustering import cluster_records, refit
from clusterframe.plans.rebuilding import rebuild_model
from clusterframe.plans.repair import repair_records
from clusterframe.plans.saved_model import RecordModel
from clusterframe.plans.scoring import score_lines, score_records
from clusterframe.queries import inputs
from clusterframe.sources.schemas import (
    CONNECTION_LINE_SCHEMA,
    CONNECTION_NUMERIC_COLS,
    CONNECTION_CATEGORICAL_COLS,
    MESSAGE_ORDER_COLS,
)
from clusterframe.sources.scratch import new_folder
from clusterframe.sources.small import broadcast_if_small
from clusterframe.sources.tables import read_table


def score_connection_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score exported text lines against the saved class means and return a result for each line."""
    lines_df = read_table(spark, data_dir, "connection_lines")
    model_dir = inputs.save_class_model(spark, data_dir)
    output = score_lines(
        lines_df, CONNECTION_LINE_SCHEMA, model_dir, new_folder(spark, "scored-lines")
    )
    scored_df = output.read("scores").selectExpr(
        "line_id", "'ok' AS status", "cluster_id", "dist2"
    )
    rejected_df = output.read("quarantine").select("line_id", "status")
    return scored_df.unionByName(rejected_df, allowMissingColumns=True)


def score_connection_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the archive, then score the feed using only the saved model."""
    output_dir = new_folder(spark, "scored-records")
    cluster_records(inputs.archive(spark, data_dir), "conn_id", output_dir)
    model = RecordModel.load(spark, f"{output_dir}/model")
    feed_df = inputs.feed(spark, data_dir)
    output = score_records(
        feed_df, model, "msg_id", f"{output_dir}/scores", keep=["conn_id"]
    )
    scored_df = output.read("assignments").selectExpr("*", "'ok' AS status")
    rejected_df = output.read("quarantine").selectExpr(
        "msg_id", "conn_id", "reason AS status"
    )
    results_df = scored_df.unionByName(
        rejected_df, allowMissingColumns=True
    ).dropDuplicates(["msg_id"])
    centroids_df = broadcast_if_small(model.clusters.select("cluster_id", "centroid"))
    return results_df.join(centroids_df, "cluster_id", "left").select(
        "msg_id", "conn_id", "status", "cluster_id", "centroid", "dist2"
    )


def rebuild_connection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the dictionary, scaler and clusters on archive and feed; reassign every connection."""
    previous_model = RecordModel.load(spark, inputs.save_class_model(spark, data_dir))
    source_dfs = inputs.load_connections(spark, data_dir), inputs.feed(spark, data_dir)
    return rebuild_model(
        previous_model, *source_dfs, new_folder(spark, "rebuilt")
    ).results.read("assignments")


def repair_incomplete_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full archive with missing values imputed from the nearest class mean's cluster."""
    archive = inputs.archive(spark, data_dir)
    output_dir = new_folder(spark, "repaired")
    output = repair_records(inputs.class_model(archive), archive.records, output_dir)
    numeric_vector = vector_of(CONNECTION_NUMERIC_COLS).alias("numbers")
    result_cols = "conn_id", "gaps", "cluster_id", "dist2"
    return output.read("records").select(
        *result_cols, *CONNECTION_CATEGORICAL_COLS, numeric_vector
    )


def upsert_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's assignments, upsert the feed, and return the resulting table."""
    archive = inputs.archive(spark, data_dir)
    table = AssignmentTable(
        inputs.class_model(archive), new_folder(spark, "assignments")
    )
    table.create(archive.records)
    table.merge(inputs.feed(spark, data_dir))
    return table.read().drop("received_at")


def warm_start_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved class means on each connection's latest message and save a new version."""
    model_dir = inputs.save_class_model(spark, data_dir)
    model = RecordModel.load(spark, model_dir)
    messages_df = model.encoder.vectors(inputs.feed(spark, data_dir))
    fit = refit(
        model, latest_per_key(messages_df, "conn_id", MESSAGE_ORDER_COLS), model_dir
    )
    squared_shift = dist2("centroid", "seed").alias("shift2")
    return fit.to_frame(spark).select(
        "cluster_id", "centroid", "n", squared_shift, "updates"
    )


def classify_feed_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 clusters on the archive, label each by majority class, and classify the feed."""
    archive = inputs.unlabelled_archive(spark, data_dir)
    seeding = Seeding("parallel", k=100, oversampling=200, rounds=5)
    model = detection.fit_classifier(
        archive.records, archive.encoder, seeding, "conn_id"
    )
    model.save(new_folder(spark, "classifier"))
    classified_df = detection.classify(model, inputs.feed(spark, data_dir))
    return classified_df.select("msg_id", "cluster_id", "predicted_label").distinct()


def flag_unusual_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 50 clusters on normal traffic and flag messages beyond its 99th-percentile distance."""
    archive = inputs.unlabelled_archive(spark, data_dir)
    normal_df = archive.records.filter("label = 'normal'")
    seeding = Seeding("parallel", k=50, oversampling=100, rounds=5)
    model = detection.fit_outlier_model(normal_df, archive.encoder, seeding, "conn_id")
    model.save(new_folder(spark, "outlier-model"))
    flagged_df = detection.flag_outliers(model, inputs.feed(spark, data_dir))
    return flagged_df.select("msg_id", "dist2", "threshold", "unusual").dropDuplicates(
        ["msg_id"]
    )
