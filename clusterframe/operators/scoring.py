"""Compute point-to-centroid distances without a shuffle join.

The model is captured in the scoring function's closure, which Spark broadcasts. A model that
exceeds the broadcast limit is applied in slices, with each row tracking its best match so far.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least
from pyspark.sql.types import DoubleType, LongType, StructType

from clusterframe.functions.arrays import nondeterministic_arrow_udf, to_matrix
from clusterframe.functions.cells import pruned_search
from clusterframe.functions.distances import (
    NearestSearch,
    CentroidSearch,
    dist2_matrix,
    row_slices,
)
from clusterframe.model import Centroids, model_dim, require_same_dim
from clusterframe.operators.ordering import spread
from clusterframe.sources.scratch import checkpoint_dataframe
from clusterframe.sources.small import collect_if_small, max_broadcast_rows

# Match structs are ordered by distance and then by id, so the minimum is the nearest centroid.
MATCH_SCHEMA = StructType().add("dist2", DoubleType()).add("cluster_id", LongType())

# With at least this many centroids, scoring a row costs more than shuffling it to an idle core.
LARGE_MODEL_THRESHOLD = 256

_PAIRS_PER_BATCH = 1 << 18


def match_array(
    dist2: np.ndarray, ids: np.ndarray, mask: pa.Array | None = None
) -> pa.Array:
    """Build an Arrow array of `MATCH_SCHEMA` structs, null where `mask` is true."""
    return pa.StructArray.from_arrays([dist2, ids], ["dist2", "cluster_id"], mask=mask)


def match_nearest_centroid(
    search: CentroidSearch, ids: np.ndarray, features_col: str, strict: bool = True
) -> Column:
    """Return each vector's nearest centroid as `MATCH_SCHEMA`; `ids` holds the cluster ids."""

    @nondeterministic_arrow_udf(MATCH_SCHEMA)
    def nearest_centroid(vectors: pa.Array) -> pa.Array:
        null_mask = vectors.is_null()
        valid_mask = ~null_mask.to_numpy(zero_copy_only=False)
        dist2 = np.zeros(len(vectors))
        nearest_idx = np.zeros(len(vectors), np.intp)
        points = to_matrix(vectors if strict else vectors.drop_null(), finite=strict)
        if len(points):
            require_same_dim(points.shape[1], search.dim)
            nearest_idx[valid_mask], dist2[valid_mask] = search(points)
        return match_array(dist2, ids[nearest_idx], null_mask)

    return nearest_centroid(features_col)


def assign_clusters(
    points: DataFrame,
    centroids: DataFrame | Centroids,
    features_col: str = "features",
    strict: bool = True,
    searcher: Callable[[np.ndarray], CentroidSearch] = pruned_search,
) -> DataFrame:
    """Add each point's nearest `cluster_id` (lowest id on ties) and squared distance `dist2`.

    If `strict`, a null or non-finite vector fails the job. Otherwise null vectors produce nulls,
    which allows for rows that could not be encoded. Apply filters before this call, not after.
    """
    for slice_idx, model in enumerate(model_slices(centroids)):
        match = match_nearest_centroid(
            searcher(model.vectors), model.ids, features_col, strict
        )
        if slice_idx:
            # Checkpoint so executors hold one slice at a time; not possible for streaming input.
            points = points if points.isStreaming else checkpoint_dataframe(points)
            points = points.withColumn("_match", least("_match", match))
        else:
            points = spread(points) if model.k >= LARGE_MODEL_THRESHOLD else points
            points = points.withColumn("_match", match)
    return unpack_match(points)


def unpack_match(points: DataFrame) -> DataFrame:
    """Flatten the `_match` struct into `cluster_id` and `dist2` columns."""
    columns = {name: col(f"_match.{name}") for name in ("cluster_id", "dist2")}
    return points.withColumns(columns).drop("_match")


def nearest_distance(
    points: DataFrame, centroids: DataFrame | Centroids, features_col: str = "features"
) -> DataFrame:
    """Add `dist2`, the squared distance from each point to its nearest centroid."""
    return assign_clusters(points, centroids, features_col).drop("cluster_id")


def assign_within_groups(
    points: DataFrame,
    centroids: DataFrame,
    group_col: str,
    features_col: str = "features",
) -> DataFrame:
    """Like `assign_clusters`, but with a separate model per value of the integer `group_col`.

    Points in groups without centroids are dropped.
    """
    models = Centroids.by_key(centroids, group_col)
    searches = {
        group: (NearestSearch(model.vectors), model.ids)
        for group, model in models.items()
    }

    @nondeterministic_arrow_udf(MATCH_SCHEMA)
    def nearest_centroid_in_group(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        group_ids = groups.to_numpy()
        matrix = to_matrix(vectors)
        dist2 = np.empty(len(matrix))
        cluster_ids = np.empty(len(matrix), np.int64)
        for group in np.unique(group_ids):
            group_mask, (search, ids) = group_ids == group, searches[group]
            require_same_dim(matrix.shape[1], search.dim)
            nearest_idx, dist2[group_mask] = search(matrix[group_mask])
            cluster_ids[group_mask] = ids[nearest_idx]
        return match_array(dist2, cluster_ids)

    match = nearest_centroid_in_group(group_col, features_col)
    scorable_df = points.filter(col(group_col).isin(list(models)))
    return unpack_match(scorable_df.withColumn("_match", match))


def centroid_distances(
    points: DataFrame,
    centroids: DataFrame | Centroids,
    id_col: str = "id",
    features_col: str = "features",
) -> DataFrame:
    """Return one (id, cluster_id, dist2) row per point-centroid pair."""
    features_df = spread(points.select(id_col, features_col))
    distance_dfs = (
        _distance_table(features_df, model) for model in model_slices(centroids)
    )
    return reduce(DataFrame.unionByName, distance_dfs)


def model_slices(centroids: DataFrame | Centroids) -> Iterator[Centroids]:
    """Split the model into slices that fit the broadcast limit; one is almost always enough."""
    if isinstance(centroids, Centroids):
        return iter([centroids])
    return map(
        Centroids.from_arrow, table_slices(centroids.select("cluster_id", "centroid"))
    )


def table_slices(clusters: DataFrame) -> Iterator[pa.Table]:
    """Collect a DataFrame with one row per `centroid` in slices that fit the broadcast limit."""
    full_table = collect_if_small(clusters)
    if full_table is not None:
        yield full_table
        return
    dim = model_dim(clusters)
    row_width = sum(
        dim if dtype.startswith("array") else 1 for _, dtype in clusters.dtypes
    )
    max_rows = max_broadcast_rows(clusters.sparkSession, row_width)
    for rows in batched(clusters.toLocalIterator(), max_rows):
        yield pa.Table.from_pylist([row.asDict() for row in rows])


def _distance_table(points: DataFrame, model: Centroids) -> DataFrame:
    schema = StructType(
        [points.schema[0], MATCH_SCHEMA["cluster_id"], MATCH_SCHEMA["dist2"]]
    )
    ids = model.ids
    vectors = model.vectors
    names = schema.names

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in row_slices(batch.num_rows, len(ids), _PAIRS_PER_BATCH):
                point_ids = batch.column(0)[chunk]
                matrix = to_matrix(batch.column(1)[chunk])
                require_same_dim(matrix.shape[1], vectors.shape[1])
                repeated_ids = point_ids.take(
                    np.repeat(np.arange(len(point_ids)), len(ids))
                )
                dist2 = dist2_matrix(matrix, vectors).ravel()
                yield pa.record_batch(
                    [repeated_ids, np.tile(ids, len(point_ids)), dist2], names
                )

    return points.mapInArrow(compute_distances, schema)
