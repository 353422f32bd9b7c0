"""A forest of random-projection spill trees (Dasgupta and Sinha, 2013).

Each node projects its unit vectors onto its own random direction and builds a histogram. One bin is
chosen as the split: vectors below it go left, those above it go right, and those inside it spill to
both children.

Nodes too large for a single task form the top trees, whose splits are fitted on a sample and
broadcast. One scan then routes every vector through all top trees, and one shuffle sends it, in
half precision, to the tasks that split the subtrees. No intermediate vectors are materialized.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clusterframe.functions.arrays import to_matrix
from clusterframe.functions.draws import DEFAULT_SEED, uniform
from clusterframe.llm.support.batches import (
    Batches,
    to_binary_array,
    get_binary_buffers,
    flat,
    map_groups,
    map_partitions,
)
from clusterframe.llm.support.tables import count_parts, stored
from clusterframe.llm.support.words import combine_hashes
from clusterframe.sources.small import max_broadcast_bytes

# Maximum rounding error in the cosine similarity of two half-precision unit vectors.
COSINE_ROUNDING = 2e-3

# The width of a bin, and therefore of the spill region, in standard deviations of a projection.
_SPILL_FRACTION = 0.2

# A split must reduce the number of pairs to at most this fraction. No split of a cluster of
# near-duplicates does, so such a cluster remains one large leaf.
_MAX_SPLIT_FRACTION = 0.8

# A node samples _SAMPLE_PER_TASK vectors for every `task_points` it holds, capped at
# max(task_points, _TARGET_SAMPLE_SIZE). Fitting a split requires at least _MIN_SAMPLE_SIZE.
_SAMPLE_PER_TASK = 256
_TARGET_SAMPLE_SIZE = 1024
_MIN_SAMPLE_SIZE = 32

_DIRECTIONS = 1 << 16
_ROUTED_VALUES = 1 << 20

# A top-tree node is split (_CUT), unsplittable (_CLUMP) or still undersampled (_OPEN).
# Nodes below the top tree are subtrees (_SUBTREE).
_SUBTREE, _CUT, _CLUMP, _OPEN = range(4)
_TOP_TREE_SCHEMA = "top long, node long, kind int, size long, cut int"
_TOP_TREE_NODE_BYTES = 24
_ROUTED_SCHEMA = "point long, top long, node long, kind int, size long, unit binary"

# Maps the unit vectors of a leaf to a boolean mask.
LeafFilter = Callable[[np.ndarray], np.ndarray]


def trees_needed(points: int, leaf_size: int, cosine: float, miss_prob: float) -> int:
    """Estimate the trees needed to miss a pair at `cosine` with probability at most `miss_prob`.

    A pair is missed if every tree separates it. Assumes uniformly distributed vector directions.
    """
    normal = NormalDist()
    distance = math.sqrt(max(2 - 2 * cosine, 1e-12))
    gap = _SPILL_FRACTION / distance
    separation_prob = (
        2 * normal.pdf(0) * distance * (normal.pdf(gap) - gap * normal.cdf(-gap))
    )
    depth = math.ceil(
        math.log(max(points / leaf_size, 1), 2 / (1 + _SPILL_FRACTION * normal.pdf(0)))
    )
    tree_miss_prob = 1 - (1 - separation_prob) ** depth
    return (
        math.ceil(math.log(miss_prob, tree_miss_prob))
        if tree_miss_prob > miss_prob
        else 1
    )


def build_forest(
    points: DataFrame,
    num_trees: int,
    max_root_size: int,
    leaf_size: int,
    task_points: int,
    tasks: int,
    screen: LeafFilter | None = None,
) -> DataFrame:
    """Return `(point, leaf, size)` for every leaf that a `(point, root, vector)` row reaches.

    A task that holds all vectors of a leaf keeps only those selected by `screen`. The size of a
    leaf larger than `task_points` is estimated from the sample.
    """
    tree_ids = transform(
        sequence(lit(1), lit(num_trees)), lambda i: xxhash64("root", i)
    )
    points = points.withColumn("tops", tree_ids)
    task_points = max(task_points, leaf_size)
    top_trees = None
    if max_root_size > task_points:
        roots = points.groupBy("root").count().filter(col("count") > task_points)
        top_trees = _fit_top_trees(
            points, roots.withColumn("top", explode(tree_ids)), task_points, tasks
        )

    # Unsplittable nodes are already leaves, so salt them across tasks and drop their vectors.
    is_unsplittable = col("kind") == _CLUMP
    salt = when(
        is_unsplittable, pmod(xxhash64("point"), ceil(col("size") / task_points))
    )
    routed = _route_points(points, top_trees).withColumns(
        {"portion": salt.otherwise(0), "unit": when(~is_unsplittable, col("unit"))}
    )
    split_fn = partial(_split_subtree, leaf_size=leaf_size, screen=screen)
    schema = "point long, leaf long, size long"
    return map_groups(routed.drop("top"), ["node", "portion"], split_fn, schema, tasks)


def scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors, scaled by powers of two so squares cannot overflow, and their norms."""
    matrix = to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _fit_top_trees(
    points: DataFrame, roots: DataFrame, task_points: int, tasks: int
) -> DataFrame:
    """Sample each open node and fit the splits below it, until no open nodes remain.

    With a typical `task_points`, one pass splits a root into about a thousand subtrees.
    """
    top_trees = stored(
        roots.selectExpr(
            "top", "top AS node", f"{_OPEN} AS kind", "count AS size", "0 AS cut"
        )
    )
    rand = uniform("point", DEFAULT_SEED)
    base_rate = min(_SAMPLE_PER_TASK / task_points, 1.0)
    rate = least(
        lit(base_rate), try_divide(lit(max(task_points, _TARGET_SAMPLE_SIZE)), "size")
    )
    is_open = col("kind") == _OPEN
    fit = partial(_fit_splits, task_points=task_points)
    while not top_trees.filter(is_open).isEmpty():
        sample = _route_points(points.filter(rand < base_rate), top_trees).filter(
            is_open & (rand < rate)
        )
        fitted = map_groups(
            sample.withColumn("rate", rate), ["node"], fit, _TOP_TREE_SCHEMA, tasks
        )
        top_trees = stored(top_trees.filter(~is_open).union(fitted))
    return top_trees


def _route_points(points: DataFrame, top_trees: DataFrame | None) -> DataFrame:
    """Route each point through the top trees, returning a row for each unsplit node it reaches.

    Top trees that exceed the broadcast limit are sharded by tree, with one scan per shard.
    """
    spark, broadcasts = points.sparkSession, [None]
    if top_trees is not None:
        num_shards = count_parts(
            top_trees.count() * _TOP_TREE_NODE_BYTES, max_broadcast_bytes(spark) // 2
        )
        shards = (
            top_trees.filter(pmod("top", lit(num_shards)) == i)
            for i in range(num_shards)
        )
        tables = (shard.drop("top").toArrow().sort_by("node") for shard in shards)
        broadcasts = [
            spark.sparkContext.broadcast(table.combine_chunks()) for table in tables
        ]

    def route_shard(shard_id: int, shared: Broadcast | None) -> DataFrame:
        tree_ids = F.filter(
            "tops", lambda tree: pmod(tree, lit(len(broadcasts))) == shard_id
        )
        rows = points.select("point", "vector", tree_ids.alias("tops"))
        return map_partitions(
            rows, partial(_route_batches, shared=shared), _ROUTED_SCHEMA
        )

    return reduce(
        DataFrame.union, (route_shard(*args) for args in enumerate(broadcasts))
    )


class _Projector:
    """Projects vectors onto slices of one Gaussian sequence, using the node id as the offset."""

    def __init__(self, dim: int):
        noise = np.random.default_rng(DEFAULT_SEED).standard_normal(
            _DIRECTIONS + dim, np.float32
        )
        self._directions = sliding_window_view(noise, dim)

    def bins(self, nodes: np.ndarray | int, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's projection bin, given a single node or one node per vector."""
        projections = np.vecdot(unit_vectors, self._directions[nodes % _DIRECTIONS])
        return np.floor(projections / _SPILL_FRACTION).astype(np.int64)


def _child_ids(nodes: np.ndarray | int, side: int) -> np.ndarray:
    return combine_hashes(
        np.array(nodes, np.int64, ndmin=1).view(np.uint64), np.uint64(side)
    ).view(np.int64)


def _find_best_split(bins: np.ndarray) -> int | None:
    """Return the split bin that minimizes candidate pairs, or None if it removes too few."""
    histogram = np.bincount(bins - bins.min())
    left_sizes = np.cumsum(histogram)
    pair_counts = left_sizes**2 + (len(bins) - left_sizes + histogram) ** 2
    is_splittable = pair_counts.min() <= _MAX_SPLIT_FRACTION * len(bins) ** 2
    return int(bins.min() + pair_counts.argmin()) if is_splittable else None


def _split_node(
    node: int, rows: np.ndarray, bins: np.ndarray, split_bin: int
) -> list[tuple]:
    masks = {1: bins <= split_bin, 2: bins >= split_bin}
    return [(_child_ids(node, side).item(), rows[mask]) for side, mask in masks.items()]


def _read_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return (
        get_binary_buffers(batch["unit"])[0]
        .view(np.float16)
        .reshape(len(batch), -1)
        .astype(np.float32)
    )


def _route_batches(batches: Batches, shared: Broadcast | None) -> Iterator[tuple]:
    top_trees = shared.value if shared and len(shared.value) else None
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        num_trees = batch["tops"].value_lengths().to_numpy().max(initial=1)
        for dim in np.unique(dims).tolist():
            rows = batch.filter(dims == dim)
            projector = _Projector(dim)
            chunk_size = count_parts(_ROUTED_VALUES, dim * int(num_trees))
            for start in range(0, len(rows), chunk_size):
                yield from _descend(rows.slice(start, chunk_size), top_trees, projector)


def _descend(
    batch: pa.RecordBatch, top_trees: pa.Table | None, projector: _Projector
) -> Iterator[tuple]:
    """Route vectors of the same dimension down all their trees at once, level by level."""
    matrix, norms = scaled_matrix(batch["vector"])
    unit_vectors = (matrix / norms[:, None]).astype(np.float16)
    packed = to_binary_array(
        unit_vectors, np.arange(len(unit_vectors) + 1) * unit_vectors[0].nbytes
    )
    unit_vectors = unit_vectors.astype(np.float32)
    rows, tree_ids = batch["tops"].value_parent_indices().to_numpy(), flat(
        batch["tops"]
    )
    nodes = tree_ids
    while len(rows):
        kinds, sizes, split_bins = _lookup_nodes(top_trees, nodes)
        done = kinds != _CUT
        node_columns = (values[done] for values in (tree_ids, nodes, kinds, sizes))
        yield batch["point"].take(rows[done]), *node_columns, packed.take(rows[done])

        active = np.flatnonzero(~done)
        bins = projector.bins(nodes[active], unit_vectors[rows[active]])
        left, right = (
            active[bins <= split_bins[active]],
            active[bins >= split_bins[active]],
        )
        rows, tree_ids = (
            np.append(values[left], values[right]) for values in (rows, tree_ids)
        )
        nodes = np.append(_child_ids(nodes[left], 1), _child_ids(nodes[right], 2))


def _lookup_nodes(top_trees: pa.Table | None, nodes: np.ndarray) -> list[np.ndarray]:
    """Return each node's kind, size and split bin; zeros for subtrees, which `top_trees` omits."""
    if top_trees is None:
        return [np.zeros(len(nodes), np.int32)] * 3
    node_ids, *columns = (values.to_numpy() for values in top_trees.columns)
    indices = np.minimum(np.searchsorted(node_ids, nodes), len(node_ids) - 1)
    return [
        np.where(node_ids[indices] == nodes, values[indices], _SUBTREE)
        for values in columns
    ]


def _fit_splits(batches: Batches, task_points: int) -> Iterator[tuple]:
    sample = pa.concat_batches(list(batches))
    tree_id, node, rate = (sample[name][0].as_py() for name in ("top", "node", "rate"))
    unit_vectors = _read_unit_vectors(sample)
    projector = _Projector(unit_vectors.shape[1])
    stack = [(node, np.arange(len(unit_vectors)))]
    fitted = []
    while stack:
        node, rows = stack.pop()
        if (size := round(len(rows) / rate)) <= task_points:
            continue
        bins = projector.bins(node, unit_vectors[rows])
        if len(rows) < min(_MIN_SAMPLE_SIZE, size):
            fitted.append((tree_id, node, _OPEN, size, 0))
        elif (split_bin := _find_best_split(bins)) is None:
            fitted.append((tree_id, node, _CLUMP, size, 0))
        else:
            fitted.append((tree_id, node, _CUT, size, split_bin))
            stack += _split_node(node, rows, bins, split_bin)
    if fitted:
        yield tuple(zip(*fitted))


def _split_subtree(
    batches: Batches, leaf_size: int, screen: LeafFilter | None
) -> Iterator[tuple]:
    batch = pa.concat_batches(list(batches))
    if batch["kind"][0].as_py() == _CLUMP:
        yield batch["point"], batch["node"], batch["size"]
        return
    unit_vectors = _read_unit_vectors(batch)
    projector = (
        _Projector(unit_vectors.shape[1]) if len(unit_vectors) > leaf_size else None
    )
    stack = [(batch["node"][0].as_py(), np.arange(len(unit_vectors)))]
    while stack:
        node, rows = stack.pop()
        if len(rows) > leaf_size:
            bins = projector.bins(node, unit_vectors[rows])
            if (split_bin := _find_best_split(bins)) is not None:
                stack += _split_node(node, rows, bins, split_bin)
                continue
        elif screen:
            rows = rows[screen(unit_vectors[rows])]
        yield batch["point"].take(rows), np.full(len(rows), node), np.full(
            len(rows), len(rows)
        )
