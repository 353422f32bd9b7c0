"""Near-duplicate embedding detection using a forest index and connected components.

Exact duplicates are collapsed first. The tasks that build the trees compare vectors within each
leaf and emit only those with a candidate match. Pairs are never materialized as rows: verification
tasks count each link in the first leaf its two vectors share, and return one edge per vector.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    first,
    forall,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from clusterframe.errors import require
from clusterframe.llm.forest import (
    COSINE_ROUNDING,
    build_forest,
    scaled_matrix,
    trees_needed,
)
from clusterframe.llm.support.batches import Batches, flat, map_groups, run_starts
from clusterframe.llm.support.components import (
    connected_components,
    label_local_components,
)
from clusterframe.llm.support.scopes import tidy
from clusterframe.llm.support.skew import salted_join, replicate_to_tiles
from clusterframe.llm.support.tables import (
    column,
    ensure_materialized,
    stored,
    estimate_num_tasks,
)

_TASK_BYTES = 32 << 20


@tidy
def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    miss: float = 1e-4,
    leaf_size: int = 1024,
    task_values: int = 1 << 22,
) -> DataFrame:
    """Find near-duplicates by linking vectors whose cosine similarity is at least `threshold`.

    Returns `(id_col, n_links, component_id, kept)` for every row. `n_links` is the number of other
    rows directly linked to it, `component_id` is the smallest id in its connected component, and
    `kept` marks the rows with that id. Every link is verified in double precision. The number of
    trees is chosen so that a pair at the threshold is missed with probability `miss`. A single task
    splits nodes of up to `task_values` vector components. For larger nodes, splits are fitted on a
    sample of at most that many components, or of 1,024 vectors, and then applied to all rows.

    Only vectors with the same length and, if `label_col` is set, the same label are compared. A row
    has no links and is kept if its id, label or vector is null, or if the vector is empty, all zero
    or contains a null or non-finite value. Duplicate rows link to each other, and rows with the
    same id form one graph node. Other columns are ignored, and empty input produces empty output.
    """
    require(
        0 < threshold < 1 and 0 < miss < 1,
        "threshold and miss must lie between 0 and 1",
    )
    rows_df = _with_root_and_digest(vectors, id_col, vector_col, label_col)
    digest_groups = rows_df.filter(isnotnull("digest")).groupBy("digest")
    points_df = digest_groups.agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("root").alias("root"),
        first("vector").alias("vector"),
    )
    points_df = stored(points_df.withColumn("point", monotonically_increasing_id()))

    roots_df = points_df.groupBy("root", size("vector").alias("dim")).count()
    maxima = (
        roots_df.filter(col("count") > leaf_size)
        .agg(F.max("count"), F.max("dim"))
        .first()
    )
    max_root_size, max_dim = (value or 1 for value in maxima)
    num_trees = trees_needed(max_root_size, leaf_size, threshold, miss)
    num_tasks = estimate_num_tasks(points_df, _TASK_BYTES // num_trees)
    prefilter = partial(_may_have_near_duplicate, threshold=threshold)
    leaves_df = build_forest(
        points_df,
        num_trees,
        max_root_size,
        leaf_size,
        task_values // max_dim,
        num_tasks,
        prefilter,
    )
    matches_df = stored(
        _compare_leaves(points_df, leaves_df, threshold, leaf_size, num_tasks)
    )

    link_counts_df = matches_df.groupBy("point").agg(F.sum("links").alias("links"))
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    digests_df = points_df.join(link_counts_df, "point", "left")
    digests_df = digests_df.select(
        "digest", col("id").alias("other"), n_links.alias("n_links")
    )
    rows_df = stored(
        salted_join(rows_df.select("id", "digest"), digests_df, "digest", "id", "left")
    )
    edges_df = matches_df.select("id", "other").union(rows_df.select("id", "other"))
    labelled_df = rows_df.join(connected_components(edges_df), "id", "left")
    component_id = coalesce(when(isnotnull("other"), col("component")), "id")
    return labelled_df.select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _with_root_and_digest(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Add each row's tree `root` and, for valid rows, a `digest` identifying exact duplicates."""
    label = column(label_col) if label_col else lit(0)
    selected_df = vectors.select(column(id_col).cast("long"), label, column(vector_col))
    rows_df = ensure_materialized(selected_df.toDF("id", "label", "vector"))
    is_valid = (
        isnotnull("id")
        & isnotnull("label")
        & forall("vector", lambda value: F.abs(value) < float("inf"))
        & exists("vector", lambda value: value != 0)
    )
    digest = struct(
        *(xxhash64(lit(salt), "label", "vector").alias(salt) for salt in "ab")
    )
    root = xxhash64("label", size("vector"))
    return rows_df.withColumns({"digest": when(is_valid, digest), "root": root})


def _may_have_near_duplicate(units: np.ndarray, threshold: float) -> np.ndarray:
    return (units @ units.T >= threshold - COSINE_ROUNDING).sum(axis=1) > 1


def _compare_leaves(
    points_df: DataFrame,
    leaves_df: DataFrame,
    threshold: float,
    leaf_size: int,
    num_tasks: int,
) -> DataFrame:
    """Compare the vectors within each leaf, splitting large leaves into multiple tiles.

    Returns one `(point, id, links, other)` row per tile and linked point.
    """
    point_leaves_df = leaves_df.groupBy("point").agg(
        collect_list(struct("leaf", "size")).alias("homes")
    )
    members_df = points_df.join(point_leaves_df, "point").select(
        "point",
        "id",
        "copies",
        "vector",
        col("homes.leaf").alias("leaves"),
        inline("homes"),
    )
    num_blocks = ceil(col("size") / leaf_size)
    members_df = members_df.filter("size > 1").withColumn(
        "block", pmod(xxhash64("point"), num_blocks)
    )
    return map_groups(
        replicate_to_tiles(members_df, num_blocks, leading=num_blocks),
        ["leaf", "low", "high"],
        partial(_compare_tile, threshold=threshold),
        "point long, id long, links long, other long",
        num_tasks,
        order=["id"],
    )


def _compare_tile(batches: Batches, threshold: float) -> Iterator[tuple]:
    tile = pa.concat_batches(list(batches))
    leaf_id, low, high = (tile[name][0].as_py() for name in ("leaf", "low", "high"))
    matrix, norms = scaled_matrix(tile["vector"])
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    is_linked = (
        matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    if low == high:
        is_linked = np.triu(is_linked, 1)

    rows_by_leaf = _earlier_leaves(
        tile["leaves"].take(left), is_linked.any(axis=1), leaf_id
    )
    columns_by_leaf = _earlier_leaves(
        tile["leaves"].take(right), is_linked.any(axis=0), leaf_id
    )
    for shared_leaf in rows_by_leaf.keys() & columns_by_leaf.keys():
        is_linked[np.ix_(rows_by_leaf[shared_leaf], columns_by_leaf[shared_leaf])] = (
            False
        )

    rows, columns = np.nonzero(is_linked)
    left = left[rows]
    right = right[columns]
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    component_ids = tile["id"].take(label_local_components(len(tile), left, right))
    if len(matched := np.flatnonzero(link_counts)):
        yield tile["point"].take(matched), tile["id"].take(matched), link_counts[
            matched
        ], component_ids.take(matched)


def _earlier_leaves(
    leaves: pa.Array, row_mask: np.ndarray, leaf_id: int
) -> dict[int, np.ndarray]:
    """Map each leaf id below `leaf_id` to the indices of its rows selected by `row_mask`."""
    row_indices = leaves.value_parent_indices().to_numpy()
    leaf_ids = flat(leaves)
    earlier = np.flatnonzero(row_mask[row_indices] & (leaf_ids < leaf_id))
    earlier = earlier[np.argsort(leaf_ids[earlier])]
    starts = run_starts(leaf_ids[earlier])
    return dict(
        zip(
            leaf_ids[earlier[starts]].tolist(),
            np.split(row_indices[earlier], starts[1:]),
        )
    )
