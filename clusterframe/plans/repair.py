"""Impute missing values from each record's nearest cluster, based on its remaining features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, struct, when

from clusterframe.errors import TooFewPoints
from clusterframe.functions.distances import PartialDistanceSearch
from clusterframe.functions.vectors import quoted
from clusterframe.operators.encoding import Encoder
from clusterframe.operators.scoring import assign_clusters
from clusterframe.operators.validation import count_missing_features, is_complete
from clusterframe.plans.saved_model import RecordModel
from clusterframe.sources.scratch import checkpoint_dataframe
from clusterframe.sources.small import broadcast_if_small
from clusterframe.sources.versioned import VersionedFolder


def repair_records(
    model: RecordModel, records: DataFrame, output_dir: str
) -> VersionedFolder:
    """Publish all `records` with missing values imputed, adding `gaps`, `cluster_id` and `dist2`.

    `gaps` counts the missing (null or non-finite) features. A record that the model cannot score is
    assigned to the nearest cluster that has scored records, ignoring missing values and unseen
    categories. Numeric features are imputed with the mean of those scored records and categorical
    features with their mode, breaking ties by ascending byte order. Numeric features are cast to
    double; nothing else changes, and the records are not shuffled.
    """
    spark = records.sparkSession
    encoder = model.encoder
    folder = VersionedFolder(spark, output_dir)
    with folder.new_version() as version_dir:
        path = f"{version_dir}/records"
        _select_output_columns(model.assign(records), encoder, lit(0)).write.parquet(
            path
        )
        fill_values = checkpoint_dataframe(
            _compute_fill_values(spark.read.parquet(path), encoder)
        )
        if fill_values.isEmpty():
            raise TooFewPoints("the model can score none of the records")

        unscored = encoder.vectors_with_gaps(model.rejects(records).drop("reason"))
        nonempty_clusters = model.clusters.join(fill_values, "cluster_id", "left_semi")
        assigned = assign_clusters(
            unscored, nonempty_clusters, strict=False, searcher=PartialDistanceSearch
        )
        assigned = assigned.join(broadcast_if_small(fill_values), "cluster_id")
        imputed = assigned.withColumn(
            "gaps", count_missing_features(records, encoder.features)
        ).withColumns(
            {
                name: _impute_feature(records, name, dim)
                for dim, name in enumerate(encoder.features)
            }
        )
        imputed = imputed.drop(*map(_fill_column_name, range(len(encoder.features))))
        _select_output_columns(imputed, encoder, col("gaps")).write.mode(
            "append"
        ).parquet(path)
    return folder


def _compute_fill_values(scored: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per cluster with each feature's fill value, named by `_fill_column_name`."""
    features = dict(enumerate(encoder.features))
    categoricals = {
        dim: name for dim, name in features.items() if name in encoder.texts
    }
    means = [
        avg(quoted(features[dim])).alias(_fill_column_name(dim))
        for dim in features
        if dim not in categoricals
    ]
    fill_values = (
        scored.groupBy("cluster_id").agg(count("*").alias("n"), *means).drop("n")
    )
    return (
        fill_values.join(_compute_modes(scored, categoricals), "cluster_id")
        if categoricals
        else fill_values
    )


def _compute_modes(scored: DataFrame, categoricals: dict[int, str]) -> DataFrame:
    structs = (
        f"struct({dim} AS dim, string({quoted(categoricals[dim])}) AS value)"
        for dim in categoricals
    )
    unpivoted = scored.selectExpr("cluster_id", f"inline(array({', '.join(structs)}))")
    counts = unpivoted.groupBy("cluster_id", "dim", "value").count()
    sort_key = struct(-col("count"), "value")
    return counts.groupBy("cluster_id").agg(
        *(
            F.min(when(col("dim") == dim, sort_key)).value.alias(_fill_column_name(dim))
            for dim in categoricals
        )
    )


def _impute_feature(records: DataFrame, name: str, dim: int) -> Column:
    valid_value = when(is_complete(records, [name]), col(quoted(name)))
    return coalesce(valid_value, _fill_column_name(dim))


def _fill_column_name(dim: int) -> str:
    return f"_fill_{dim}"


def _select_output_columns(
    rows: DataFrame, encoder: Encoder, missing_count: Column
) -> DataFrame:
    result_cols = [missing_count.alias("gaps"), "cluster_id", "dist2"]
    numeric_cols = set(encoder.features) - set(encoder.texts)
    input_cols = rows.drop("features", "gaps", "cluster_id", "dist2").columns
    exprs = (
        f"double({quoted(name)})" if name in numeric_cols else quoted(name)
        for name in input_cols
    )
    return rows.select(
        *(expr(sql).alias(name) for sql, name in zip(exprs, input_cols)), *result_cols
    )
