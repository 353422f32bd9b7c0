"""Summarize cluster contents. Every operator expects `cluster_id` and `dist2` columns."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    percentile_approx,
    posexplode,
    row_number,
    stddev_pop,
)

from clusterframe.functions.vectors import quoted, string_array, vector_of

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def cluster_profiles(assignments: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return (cluster_id, feature, n, mean, deviation, lowest, highest) for numeric columns."""
    values = posexplode(vector_of(map(quoted, cols))).alias("dim", "value")
    return (
        assignments.select("cluster_id", values)
        .groupBy("cluster_id", "dim")
        .agg(
            string_array(cols)[col("dim")].alias("feature"),
            F.count("*").alias("n"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("deviation"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .withColumn("deviation", expr("if(lowest = highest, 0, deviation)"))
        .drop("dim")
    )


def cluster_exemplars(
    assignments: DataFrame, features: Sequence[str], count: int = 5, id_col: str = "id"
) -> DataFrame:
    """Find the `count` distinct records closest to each cluster's centroid.

    Returns (cluster_id, place, id, copies, dist2). Records are deduplicated on `features`,
    keeping the lowest id.
    """

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = _dense_ranks(
                batch["cluster_id"].to_numpy(), batch["dist2"].to_numpy()
            )
            yield batch.filter(ranks < count)

    feature_struct = expr(f"struct({', '.join(map(quoted, features))}) AS _record")
    projected = assignments.select("cluster_id", "dist2", feature_struct, id_col)
    rank = row_number().over(Window.partitionBy("cluster_id").orderBy("dist2", id_col))
    # Prune before the shuffle: a record cannot be in the top `count` if its cluster has that many
    # smaller distinct distances in the same batch. All duplicates of a top record are retained.
    return (
        projected.mapInArrow(filter_candidates, projected.schema)
        .groupBy("cluster_id", "_record")
        .agg(
            *(F.min(name).alias(name) for name in (id_col, "dist2")),
            F.count("*").alias("copies"),
        )
        .select("cluster_id", rank.alias("place"), id_col, "copies", "dist2")
        .filter(col("place") <= count)
    )


def farthest_points(
    assignments: DataFrame, count: int, id_col: str = "id"
) -> DataFrame:
    """Return the `count` rows with the largest `dist2`, ranked from 1 in `place`."""
    sort_keys = desc("dist2"), col(id_col)
    rank = row_number().over(Window.orderBy(*sort_keys))
    return assignments.orderBy(*sort_keys).limit(count).select(rank.alias("place"), "*")


def distance_quantiles(
    assignments: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each cluster's `n` and named `dist2` quantiles, estimated in bounded memory."""
    values = percentile_approx("dist2", list(quantiles.values()), _QUANTILE_ACCURACY)
    quantile_cols = (values[idx].alias(name) for idx, name in enumerate(quantiles))
    return assignments.groupBy("cluster_id").agg(
        F.count("*").alias("n"), *quantile_cols
    )


def distance_at_place(assignments: DataFrame, rank: int, n: int) -> float:
    """Return the exact `rank`-th smallest `dist2` of `n` rows, independent of partitioning.

    Each iteration brackets the value with approximate quantiles, narrowing the search to about
    0.1% of the remaining rows.
    """
    dist2 = col("dist2")
    while True:
        margin = 2 / _QUANTILE_ACCURACY + 1 / n
        quantiles = [max(0.0, rank / n - margin), min(1.0, rank / n + margin)]
        low, high = assignments.agg(
            percentile_approx(dist2, quantiles, _QUANTILE_ACCURACY)
        ).first()[0]
        low_rank, high_rank = assignments.agg(
            count_if(dist2 <= low), count_if(dist2 < high)
        ).first()
        if not low_rank < rank <= high_rank:
            return low if rank <= low_rank else high
        assignments = assignments.filter((low < dist2) & (dist2 < high))
        rank, n = rank - low_rank, high_rank - low_rank


def distinct_vectors(
    records: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each group's `n` and approximate `distinct_vectors`, which caps its centroid count."""
    sketch = hll_sketch_agg(_fingerprint(features), _SKETCH_BITS)
    estimate = least(hll_sketch_estimate(sketch), F.count("*"))
    return records.groupBy(*by).agg(
        F.count("*").alias("n"), estimate.alias("distinct_vectors")
    )


def cluster_drift(clusters: DataFrame, **periods: DataFrame) -> DataFrame:
    """Return each cluster's `<period>_n`, `<period>_share` and `<period>_cost` for all periods."""
    report = clusters.select("cluster_id")
    for period, assignments in periods.items():
        count_col, share_col, cost_col = (
            f"{period}_{metric}" for metric in ("n", "share", "cost")
        )
        # The unpartitioned window is safe: there is only one row per cluster.
        total_count = F.sum(F.count("*")).over(Window.partitionBy())
        metrics = assignments.groupBy("cluster_id").agg(
            F.count("*").alias(count_col),
            (F.count("*") / total_count).alias(share_col),
            avg("dist2").alias(cost_col),
        )
        report = report.join(metrics, "cluster_id", "left").fillna(
            0, [count_col, share_col]
        )
    return report


def _fingerprint(features: Sequence[str]) -> Column:
    return expr(f"xxhash64({', '.join(map(quoted, features))})")


def _dense_ranks(cluster_ids: np.ndarray, dist2: np.ndarray) -> np.ndarray:
    """Return each row's zero-based dense rank by distance within its cluster."""
    order = np.lexsort((dist2, cluster_ids))
    cluster_ids = cluster_ids[order]
    dist2 = dist2[order]
    cumulative_changes = np.append(0, np.cumsum(dist2[1:] != dist2[:-1]))
    ranks = np.empty(len(order), np.intp)
    ranks[order] = (
        cumulative_changes
        - cumulative_changes[np.searchsorted(cluster_ids, cluster_ids)]
    )
    return ranks
