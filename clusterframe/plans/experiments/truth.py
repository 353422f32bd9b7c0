"""Evaluate clustering against ground truth: generating centres or class labels."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clusterframe.functions.arrays import from_matrix, to_matrix
from clusterframe.functions.distances import NearestSearch, paired_dist2
from clusterframe.functions.draws import DEFAULT_SEED
from clusterframe.model import DEFAULT_MAX_ITERATIONS, Centroids
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.preparation import Dataset
from clusterframe.operators.quality import label_agreement
from clusterframe.operators.scaling import Scaler
from clusterframe.operators.training import LloydRun, train
from clusterframe.plans.experiments.trials import (
    Method,
    Trial,
    models_by_group,
    build_report,
    run_trials,
)


def centre_recovery(
    points: DataFrame,
    truth: DataFrame | Centroids,
    k: int,
    lk_ratio: float = 2.0,
    rounds: int = 5,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    group_col: str | None = None,
) -> DataFrame:
    """Train independently of `truth`, then match each true centre to its nearest fitted centroid.

    `dist2` is the squared distance to that centroid and `gap2` is the squared distance to the
    nearest other true centre. A centre is `recovered` if the centroid is less than half as far away
    as that other centre.
    """
    true_centres = models_by_group(truth, group_col)
    method = Method("parallel", lk_ratio, rounds)
    with PointBlocks.pack(points, id_col=id_col, group_col=group_col) as blocks:
        groups = [group for group in blocks.sizes if group in true_centres]
        trials = [
            Trial(method.seeding(k, seed, group), DEFAULT_MAX_ITERATIONS)
            for group in groups
        ]
        fits = run_trials(blocks, trials)
    rows = (
        row | {"group": group}
        for group, fit in zip(groups, fits)
        for row in _match_centres(true_centres[group], fit.centroids)
    )
    schema_ddl = "centre_id long, gap2 double, centroid array<double>, dist2 double, recovered boolean"
    return build_report(points, rows, schema_ddl, group_col)


def compare_scaling(dataset: Dataset, label_col: str = "label") -> DataFrame:
    """Train from the class means with and without standardization; report agreement with labels."""
    variants = dict(enumerate([dataset.unscaled(), dataset]))
    scale_fns = [
        partial(_scale_batch, variant.encoder.scaler, group)
        for group, variant in variants.items()
    ]
    runs = [
        LloydRun(variant.class_means, DEFAULT_MAX_ITERATIONS, group=group)
        for group, variant in variants.items()
    ]
    with PointBlocks.pack(
        variants[0].points, keep=[label_col], variants=scale_fns
    ) as blocks:
        rows = [
            label_agreement(blocks.assign(fit.centroids, group), label_col)
            .first()
            .asDict()
            | {
                "standardized": variants[group] is dataset,
                "updates": fit.updates,
                "cost": fit.cost,
            }
            for group, fit in zip(variants, train(blocks, runs))
        ]
    schema_ddl = (
        "standardized boolean, updates int, cost double, purity double, nmi double"
    )
    return build_report(dataset.records, rows, schema_ddl)


def _scale_batch(scaler: Scaler, group: int, raw: pa.RecordBatch) -> pa.RecordBatch:
    vectors = scaler.apply(to_matrix(raw["vector"]))
    groups = np.full(raw.num_rows, group)
    return pa.record_batch(
        {"vector": from_matrix(vectors), "group": groups, "kept": raw["kept"]}
    )


def _match_centres(centres: Centroids, fitted: Centroids) -> Iterator[dict]:
    indices, distances = NearestSearch(fitted.vectors)(centres.vectors)
    for centre_id, centre, index, dist2 in zip(
        centres.ids, centres.vectors, indices, distances
    ):
        gap2 = (
            np.partition(paired_dist2(centres.vectors, centre), 1)[1]
            if centres.k > 1
            else None
        )
        yield {
            "centre_id": centre_id,
            "gap2": gap2,
            "centroid": fitted.vectors[index],
            "dist2": dist2,
            "recovered": gap2 is not None and dist2 < gap2 / 4,
        }
