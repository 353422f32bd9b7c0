"""Random, k-means++ and k-means|| seeding, for one DataFrame or many runs with shared scans."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clusterframe.functions.arrays import to_matrix
from clusterframe.functions.draws import DEFAULT_SEED, derive_seed, require_ids, uniform
from clusterframe.model import STOP_ON_COST, Centroids, vector_dim
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.sampling import SampleRequest, draw_samples
from clusterframe.operators.seeding.oversampling import Candidates, draw_candidates
from clusterframe.operators.seeding.plus_plus import pick_plus_plus
from clusterframe.operators.seeding.settings import Seeding
from clusterframe.operators.segments import Segments
from clusterframe.sources.small import (
    max_broadcast_rows,
    require_within_broadcast_limit,
)

# Maximum number of Lloyd iterations when reclustering the k-means|| candidates.
_CANDIDATE_UPDATES = 10


def init_random(
    points: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    features_col: str = "features",
) -> DataFrame:
    """Sample exactly `k` points uniformly without replacement, as (cluster_id, centroid, id)."""
    seeding = Seeding("random", k, seed=seed)
    require_ids(points, id_col)
    sort_key = uniform(id_col, _sample_seed(seeding)).alias("_key")
    keyed_df = points.select(sort_key, id_col, features_col)
    require_within_broadcast_limit(
        points.sparkSession, k, "centroids", vector_dim(points, features_col)
    )
    sample = keyed_df.orderBy("_key", col(id_col)).limit(k).toArrow()
    seeding.require_enough(sample.num_rows, "points")
    centroids = Centroids.numbered(to_matrix(sample[features_col]))
    return centroids.to_frame(
        points.sparkSession, **{id_col: sample[id_col].to_numpy()}
    )


def init_plus_plus(
    points: DataFrame,
    k: int,
    weight_col: str | None = None,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    features_col: str = "features",
) -> DataFrame:
    """Run k-means++ on all points and return (cluster_id, centroid, id, mass) in selection order.

    Each centroid after the first is selected with probability proportional to its `mass`: its
    weight times its squared distance to the nearest centroid already selected.
    """
    seeding = Seeding("plus_plus", k, seed=seed)
    with PointBlocks.pack(points, features_col, id_col, weight_col) as blocks:
        [seeds] = pick_plus_plus(blocks, [seeding])
    seeding.require_enough(len(seeds.ids), "distinct vectors")
    columns = {id_col: seeds.ids, "mass": pa.array(seeds.masses, pa.float64())}
    return Centroids.numbered(seeds.vectors).to_frame(points.sparkSession, **columns)


def seed_candidates(
    points: DataFrame,
    k: int,
    oversampling: float,
    rounds: int = 0,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    features_col: str = "features",
) -> DataFrame:
    """Return the weighted k-means|| candidates as (cluster_id, centroid, round_no, weight).

    Sampling stops once `rounds` rounds have run and there are at least `k` candidates, or when
    every point equals a candidate. If `rounds` is 0, the log of the initial total cost is used.
    """
    seeding = Seeding("parallel", k, oversampling, rounds, seed)
    with PointBlocks.pack(points, features_col, id_col) as blocks:
        [candidates] = draw_candidates(blocks, [seeding])
    return Centroids.numbered(candidates.vectors).to_frame(
        points.sparkSession, round_no=candidates.round_nos, weight=candidates.weights
    )


def init_parallel(
    points: DataFrame,
    k: int,
    oversampling: float,
    rounds: int = 0,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    features_col: str = "features",
) -> DataFrame:
    """Run k-means||, reducing the `seed_candidates` to `k` rows of (cluster_id, centroid)."""
    seeding = Seeding("parallel", k, oversampling, rounds, seed)
    with PointBlocks.pack(points, features_col, id_col) as blocks:
        [seeds] = choose_seeds(blocks, [seeding])
    return seeds.to_frame(points.sparkSession)


def choose_seeds(blocks: PointBlocks, seedings: Sequence[Seeding]) -> list[Centroids]:
    """Return the initial centroids for each seeding.

    Seedings with the same method share scans, in batches sized to fit the broadcast limit.
    """
    num_centroids = sum(seeding.k for seeding in seedings)
    require_within_broadcast_limit(blocks.spark, num_centroids, "centroids", blocks.dim)
    seed_vectors: dict[Seeding, np.ndarray] = {}
    for method, init_fn in (
        ("random", _init_random),
        ("plus_plus", _init_kmeans_plus_plus),
        ("parallel", _init_kmeans_parallel),
    ):
        method_seedings = [seeding for seeding in seedings if seeding.method == method]
        for batch in _batch_seedings(
            method_seedings, max_broadcast_rows(blocks.spark, blocks.dim)
        ):
            seed_vectors.update(zip(batch, init_fn(blocks, batch)))
    return [Centroids.numbered(seed_vectors[seeding]) for seeding in seedings]


def _batch_seedings(
    seedings: Sequence[Seeding], max_rows: int
) -> Iterator[list[Seeding]]:
    batch, num_rows = [], 0
    for seeding in seedings:
        if batch and num_rows + seeding.rows_held > max_rows:
            yield batch
            batch, num_rows = [], 0
        batch.append(seeding)
        num_rows += seeding.rows_held
    if batch:
        yield batch


def _init_random(blocks: PointBlocks, seedings: Sequence[Seeding]) -> list[np.ndarray]:
    requests = [
        SampleRequest.uniform(seeding.group, seeding.k, _sample_seed(seeding))
        for seeding in seedings
    ]
    samples = draw_samples(blocks, requests)
    for seeding, sample in zip(seedings, samples):
        seeding.require_enough(len(sample.ids), "points")
    return [sample.vectors for sample in samples]


def _init_kmeans_plus_plus(
    blocks: PointBlocks, seedings: Sequence[Seeding]
) -> list[np.ndarray]:
    results = pick_plus_plus(blocks, seedings)
    for seeding, seeds in zip(seedings, results):
        seeding.require_enough(len(seeds.ids), "distinct vectors")
    return [seeds.vectors for seeds in results]


def _init_kmeans_parallel(
    blocks: PointBlocks, seedings: Sequence[Seeding]
) -> list[np.ndarray]:
    return list(map(reduce_candidates, draw_candidates(blocks, seedings), seedings))


def reduce_candidates(candidates: Candidates, seeding: Seeding) -> np.ndarray:
    """Reduce the candidates to k centroids: weighted k-means++, then unweighted Lloyd updates."""
    segment = Segments(candidates.vectors, np.zeros(1, np.intp))
    ids = np.arange(len(candidates.vectors))
    seed = derive_seed(seeding.seed, "candidates")
    seed_rows = segment.pick_plus_plus(seeding.k, ids, candidates.weights, seed)
    centroids, _, _ = segment.refine(seed_rows, _CANDIDATE_UPDATES, STOP_ON_COST)
    return centroids[0]


def _sample_seed(seeding: Seeding) -> int:
    return derive_seed(seeding.seed, "random seeds")
