"""Cross-validation of preprocessing and clustering, keeping duplicate records in the same fold."""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, when, xxhash64

from clusterframe.errors import require
from clusterframe.functions.arrays import from_matrix, to_matrix
from clusterframe.functions.draws import DEFAULT_SEED
from clusterframe.functions.vectors import quoted
from clusterframe.model import DEFAULT_MAX_ITERATIONS
from clusterframe.operators.blocks import PointBlocks
from clusterframe.operators.encoding import BatchEncoder, Encoder
from clusterframe.operators.ordering import rank_rows
from clusterframe.operators.preparation import prepare_folds
from clusterframe.operators.training import model_costs
from clusterframe.operators.validation import is_complete
from clusterframe.plans.experiments.trials import (
    MODEL_COLUMNS,
    Method,
    Trial,
    summarize_fit,
    build_report,
    run_trials,
)
from clusterframe.sources.versioned import VersionedFolder

_COLUMNS = f"""
    fold int, k int, train_n bigint, test_n bigint, unseen_n bigint, {MODEL_COLUMNS},
    train_cost double, test_cost double
"""

# Salt the fold join to spread a hot key over this many tasks, which Spark may split further.
_NUM_SALTS = 256


def with_folds(
    records: DataFrame, features: Sequence[str], id_col: str, folds: int
) -> DataFrame:
    """Return the complete records with a `fold` column; identical features share a fold.

    Distinct feature combinations are identified by two 64-bit hashes and assigned to folds
    round-robin, in order of their minimum ID.
    """
    feature_cols = list(map(quoted, features))
    # Spark can sort on a numeric key prefix without reading the rows, but not on a struct.
    hash_cols = {
        f"_pattern_{suffix}": xxhash64(lit(suffix), *feature_cols) for suffix in "ab"
    }
    join_keys = hash_cols | {"_salt": pmod(F.hash(id_col), lit(_NUM_SALTS))}
    salted = records.filter(is_complete(records, features)).withColumns(join_keys)
    distinct_hashes = salted.groupBy(*hash_cols).agg(
        F.min(id_col).alias("least_id"), collect_set("_salt").alias("salts")
    )
    fold_lookup = rank_rows(distinct_hashes, "least_id", "number").selectExpr(
        *hash_cols, "explode(salts) AS _salt", f"int(number % {folds}) AS fold"
    )
    return salted.join(fold_lookup, list(join_keys)).drop(*join_keys)


def cross_validate(
    records: DataFrame,
    features: Sequence[str],
    label_col: str,
    id_col: str,
    folds: int = 5,
    method: Method = Method("parallel", lk_ratio=10.0, rounds=5),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per fold with the model fit on the other folds and its train and test costs.

    Category encodings, scaling and `k` (the number of labels) come from the training records only.
    `unseen_n` counts held-out records with an unseen category. The remaining `test_n` records
    determine `test_cost`, which is null if there are none. All folds are initialized, trained and
    evaluated in shared scans. The job fails if a fold's training records have no labels, or fewer
    distinct vectors than labels.
    """
    require(folds >= 2, "cross-validation needs at least two folds")
    staging = VersionedFolder.fresh(records.sparkSession, "folds")
    projected = records.select(*map(quoted, [id_col, label_col, *features]))
    staging.publish(records=with_folds(projected, features, id_col, folds))
    fold_records = staging.read("records")
    datasets = prepare_folds(fold_records, features, label_col, "fold", folds)
    trials = [
        Trial(method.seeding(dataset.class_means.k, seed, fold), DEFAULT_MAX_ITERATIONS)
        for fold, dataset in enumerate(datasets)
    ]
    with _pack_folds(
        fold_records, id_col, [dataset.encoder for dataset in datasets]
    ) as blocks:
        fits = run_trials(blocks, trials)
        costs = model_costs(
            blocks, {group: fit.centroids for group, fit in enumerate(fits, folds)}
        )
    total = sum(blocks.sizes[fold] for fold in range(folds)) // (folds - 1)
    rows = []
    for fold, fit in enumerate(fits):
        sizes = {
            "train_n": blocks.sizes[fold],
            "test_n": blocks.sizes.get(fold + folds, 0),
        }
        counts = {
            "fold": fold,
            "k": fit.centroids.k,
            "unseen_n": total - sum(sizes.values()),
        }
        scores = {"train_cost": fit.cost, "test_cost": costs.get(fold + folds)}
        rows.append(counts | sizes | scores | summarize_fit(fit))
    return build_report(records, rows, _COLUMNS)


def _pack_folds(
    fold_records: DataFrame, id_col: str, encoders: Sequence[Encoder]
) -> PointBlocks:
    """Encode and pack the records for each fold, in one scan if the dictionaries can be broadcast.

    A fold's training points go in group `fold`, and its held-out points in group `fold + folds`.
    """
    folds, fold_dfs = len(encoders), []
    if not any(encoder.dictionary.needs_shuffle for encoder in encoders):
        numeric, categorical = encoders[0].uncoded()
        variants = [
            partial(_fold_points, encoder.for_batches(), fold, folds)
            for fold, encoder in enumerate(encoders)
        ]
        records = fold_records.withColumn("_numbers", numeric)
        return PointBlocks.pack(
            records,
            "_numbers",
            id_col,
            group_col="fold",
            variants=variants,
            extra=categorical,
        )
    for fold, encoder in enumerate(encoders):
        group = when(col("fold") == fold, fold + folds).otherwise(fold).alias("group")
        fold_dfs.append(encoder.vectors(fold_records).select(id_col, "features", group))
    return PointBlocks.pack(
        reduce(DataFrame.union, fold_dfs), id_col=id_col, group_col="group"
    )


def _fold_points(
    encoder: BatchEncoder, fold: int, folds: int, records: pa.RecordBatch
) -> pa.RecordBatch:
    categorical = records["extra"].flatten() if encoder.categories else []
    indices, vectors = encoder.vectors(to_matrix(records["vector"]), categorical)
    group = np.where(records["group"].to_numpy()[indices] == fold, fold + folds, fold)
    columns = {
        "vector": from_matrix(vectors),
        "id": records["id"].take(indices),
        "group": group,
    }
    return pa.record_batch(columns)
