"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from clusterframe.llm.support.batches import Batches, map_partitions
from clusterframe.llm.support.skew import salted_join
from clusterframe.llm.support.tables import stored

# Distributed contraction stops at this many edges (8 MB), which fit in a single task.
_TASK_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_task_edges: int = _TASK_EDGES
) -> DataFrame:
    """Return `(id, component)` for every node linked to a different node by an `(id, other)` edge.

    Each component is labelled with its minimum id. The number of rounds is logarithmic in the node
    count regardless of graph diameter, and each round is materialized in the shared folder.
    """
    return _contract(edges, max_task_edges, depth=0)


def label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the minimum node index in its component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        labels_differ = labels[src] != labels[dst]
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
    return labels


def _contract(edges: DataFrame, max_task_edges: int, depth: int) -> DataFrame:
    endpoints = greatest("id", "other").alias("id"), least("id", "other").alias("other")
    edges = stored(edges.filter("id != other").select(*endpoints).distinct())
    if edges.count() <= max_task_edges:
        return stored(
            map_partitions(
                edges.coalesce(1), _label_partition, "id long, component long"
            )
        )

    groups = stored(_merge_neighbours(edges, depth))
    for endpoint, opposite in (("id", "other"), ("other", "id")):
        joined = salted_join(edges, groups.toDF(endpoint, "group"), endpoint, opposite)
        edges = joined.select(col("group").alias(endpoint), opposite)
    components = _contract(edges, max_task_edges, depth + 1).toDF("group", "component")
    labelled = salted_join(groups, components, "group", "id", "left")
    return stored(
        labelled.select("id", coalesce("component", "group").alias("component"))
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return `(id, group)`, mapping nodes that pick the same random neighbour to their minimum id."""
    endpoints = array("id", "other")
    adjacency = edges.select(explode(endpoints).alias("id"), endpoints.alias("ends"))
    adjacency = adjacency.select("id", explode("ends").alias("near"))
    selected = adjacency.groupBy("id").agg(
        min_by("near", xxhash64(lit(seed), "near")).alias("pick")
    )
    group_ids = selected.groupBy("pick").agg(F.min("id").alias("group"))
    return salted_join(selected, group_ids, "pick", "id").select("id", "group")


def _label_partition(batches: Batches) -> Iterator[tuple]:
    if batches := list(batches):
        endpoints = np.concatenate(
            [values.to_numpy() for values in pa.concat_batches(batches).columns]
        )
        ids, node_indices = np.unique(endpoints, return_inverse=True)
        yield ids, ids[label_local_components(len(ids), *np.split(node_indices, 2))]
