"""Fit the preprocessing needed to cluster a table of mixed-type records.

A single scan aggregates values by label, feature and, for text features, category. That profile is
enough to derive the dictionary, the scaler (including category codes) and each class's mean vector,
which would otherwise take one scan each. If there are too many classes to collect to the driver,
the scaler statistics are aggregated in Spark and class means are computed lazily.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, posexplode, var_pop, when

from clusterframe.errors import TooFewPoints, require
from clusterframe.functions.arrays import from_matrix
from clusterframe.functions.vectors import quoted, string_array, vector_of
from clusterframe.model import Centroids
from clusterframe.operators.aggregates import label_centroids
from clusterframe.operators.categories import Dictionary, collect_categories
from clusterframe.operators.encoding import Encoder
from clusterframe.operators.scaling import Scaler
from clusterframe.operators.validation import (
    incomplete_records,
    is_complete,
    text_features,
)
from clusterframe.sources.scratch import checkpoint_dataframe
from clusterframe.sources.small import (
    broadcast_if_small,
    collect_if_small,
    collect_model,
)

# Partial moments for one label and feature. Multiple rows may share the same (label, dim).
_MOMENT_COLUMNS = ["label", "dim", "n", "mean", "variance"]


@dataclass(frozen=True, eq=False)
class ClassStats:
    """Sorted non-null labels, with their record counts and unscaled mean vectors."""

    labels: pa.Array
    sizes: np.ndarray
    means: np.ndarray


@dataclass(frozen=True, eq=False)
class Dataset:
    """Records and their fitted encoder. `classes` is None if there are too many to collect."""

    records: DataFrame
    encoder: Encoder
    label_col: str | None
    classes: ClassStats | None

    @cached_property
    def points(self) -> DataFrame:
        """The complete records, with their encoded `features` vectors."""
        return self.encoder.vectors(self.records)

    @property
    def rejects(self) -> DataFrame:
        """The incomplete records, with the rejection reason."""
        return incomplete_records(self.records, self.encoder.features)

    @property
    def class_means(self) -> Centroids:
        """One centroid per class, scaled like `points` and numbered in label order."""
        if self.classes is None:
            return Centroids.of(self.class_table())
        require(len(self.classes.labels) > 0, "no complete record has a label")
        return Centroids.numbered(self.encoder.scaler.apply(self.classes.means))

    def class_table(self) -> DataFrame:
        """Return the class means as a table of (cluster_id, label, n, centroid)."""
        if self.classes is None:
            return self._many_classes
        columns = {
            "cluster_id": np.arange(len(self.classes.labels)),
            "label": self.classes.labels,
            "n": self.classes.sizes,
            "centroid": from_matrix(self.encoder.scaler.apply(self.classes.means)),
        }
        return self.records.sparkSession.createDataFrame(pa.table(columns))

    def unscaled(self) -> Self:
        """Return a copy with the same records and category codes but no standardization."""
        return replace(self, encoder=self.encoder.unscaled())

    @cached_property
    def _many_classes(self) -> DataFrame:
        return label_centroids(self.points, self.label_col)


def prepare_dataset(
    records: DataFrame,
    features: Sequence[str],
    label_col: str | None = None,
    standardize: bool = True,
) -> Dataset:
    """Fit category codes, scaling and class means on the records whose features are all valid.

    Text features are identified from the schema. Unlabelled records still contribute to the
    category codes and scaling.
    """
    text_cols = text_features(records, features)
    profile = checkpoint_dataframe(_profile(records, features, text_cols, label_col))
    dataset = _fit_dataset(records, features, label_col, profile)
    return dataset if standardize else dataset.unscaled()


def prepare_folds(
    records: DataFrame,
    features: Sequence[str],
    label_col: str,
    fold_col: str,
    num_folds: int,
) -> list[Dataset]:
    """Prepare each fold's training set (all other folds) like `prepare_dataset`, sharing one scan."""
    text_cols = text_features(records, features)
    fold = col(fold_col)
    profile = checkpoint_dataframe(
        _profile(records, features, text_cols, label_col, by=[fold_col])
    )
    return [
        _fit_dataset(
            records.filter(fold != holdout),
            features,
            label_col,
            profile.filter(fold != holdout),
        )
        for holdout in range(num_folds)
    ]


def _fit_dataset(
    records: DataFrame,
    features: Sequence[str],
    label_col: str | None,
    profile: DataFrame,
) -> Dataset:
    text_cols = text_features(records, features)
    local_profile = collect_categories(profile)
    if local_profile is None:
        dictionary, label_moments = _encode_large_profile(profile)
        moments = collect_if_small(label_moments)
    else:
        dictionary, moments = _encode_small_profile(records.sparkSession, local_profile)
    has_few_classes = moments is not None
    if not has_few_classes:
        moments = collect_model(_pool_labels(label_moments), "features")
    if not moments.num_rows:
        raise TooFewPoints("no record has all its features")
    scaler, classes = _summarize(moments, len(features))
    encoder = Encoder(tuple(features), tuple(text_cols), dictionary, scaler)
    return Dataset(records, encoder, label_col, classes if has_few_classes else None)


def _profile(
    records: DataFrame,
    features: Sequence[str],
    text_cols: Sequence[str],
    label_col: str | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute text category counts and numeric feature moments, grouped by label and `by`.

    Zeros often make up most of the values, so they are skipped in all but the first feature. Its
    count then determines how many zeros were skipped in the others.
    """
    text_dims = {dim: name for dim, name in enumerate(features) if name in text_cols}
    values = vector_of("1" if name in text_cols else quoted(name) for name in features)
    when_clauses = " ".join(f"WHEN {dim} THEN text_{dim}" for dim in text_dims)
    # Spark's fast aggregation hash map does not support null keys, so numeric features use an
    # empty string as a placeholder category.
    category = expr(f"CASE dim {when_clauses} ELSE '' END" if text_cols else "''")
    is_constant = F.min("value") == F.max("value")
    return (
        records.filter(is_complete(records, features))
        .select(
            *by,
            expr(quoted(label_col) if label_col else "string(null)").alias("label"),
            *(
                expr(f"string({quoted(name)}) AS text_{dim}")
                for dim, name in text_dims.items()
            ),
            posexplode(values).alias("dim", "value"),
        )
        .filter("value != 0 OR dim = 0")
        .groupBy(*by, "label", "dim", category.alias("category"))
        .agg(
            F.count("*").alias("n"),
            when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
            when(is_constant, 0.0).otherwise(var_pop("value")).alias("variance"),
        )
        .withColumns(
            {
                "category": when(col("dim").isin(list(text_dims)), col("category")),
                "feature": string_array(features)[col("dim")],
            }
        )
    )


def _encode_small_profile(
    spark: SparkSession, profile: pa.Table
) -> tuple[Dictionary, pa.Table]:
    """Build the dictionary and moments on the driver, using each category's code as its value."""
    is_text = pc.is_valid(profile["category"])
    counts = profile.filter(is_text)
    dictionary = Dictionary.from_collected_counts(spark, counts)
    encoded = counts.join(
        dictionary.commonest.drop_columns("n"), ["feature", "category"]
    )
    encoded = encoded.drop_columns("mean").append_column(
        "mean", encoded["code"].cast(pa.float64())
    )
    tables = [
        profile.filter(pc.invert(is_text)).select(_MOMENT_COLUMNS),
        encoded.select(_MOMENT_COLUMNS),
    ]
    return dictionary, pa.concat_tables(tables, promote_options="default")


def _encode_large_profile(profile: DataFrame) -> tuple[Dictionary, DataFrame]:
    """Build the dictionary and moments in Spark, with one row of moments per label and feature."""
    counts = profile.filter("category IS NOT NULL")
    dictionary = Dictionary.from_counts(counts)
    weighted_code = col("n").cast("decimal(16, 0)") * col("code")
    sums = (
        counts.join(dictionary.table.drop("n"), ["feature", "category"])
        .groupBy("label", "dim")
        .agg(
            F.sum("n").alias("n"),
            F.sum(weighted_code).alias("total"),
            F.sum(weighted_code * col("code")).alias("squares"),
        )
    )
    # The sums are exact. Shift by the code nearest the mean to keep the variance numerically stable.
    code_moments = sums.withColumn("shift", expr("int(round(total / n))")).selectExpr(
        "label",
        "dim",
        "n",
        "double(total) / n AS mean",
        "double(squares - shift * (2 * total - cast(n AS decimal(16, 0)) * shift)) / n"
        " - pow(double(total) / n - shift, 2) AS variance",
    )
    moments = (
        profile.filter("category IS NULL")
        .select(*_MOMENT_COLUMNS)
        .unionByName(code_moments)
    )
    return dictionary, checkpoint_dataframe(moments)


def _pool_labels(moments: DataFrame) -> DataFrame:
    """Merge moments across labels into one row per feature, with a null label."""
    mean_sql = "if(min(mean) = max(mean), min(mean), sum(n * mean) / sum(n))"
    feature_means = moments.groupBy("dim").agg(expr(mean_sql).alias("centre"))
    pooled = (
        moments.join(broadcast_if_small(feature_means), "dim")
        .groupBy("dim", "centre")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(n * (variance + pow(mean - centre, 2))) / sum(n)").alias(
                "variance"
            ),
        )
    )
    return pooled.selectExpr(
        "string(null) AS label", "dim", "n", "centre AS mean", "variance"
    )


class _Moments(NamedTuple):
    """The count, mean and population variance of several sets of values."""

    n: np.ndarray
    mean: np.ndarray
    variance: np.ndarray

    def pooled(self, key: np.ndarray, num_keys: int) -> Self:
        """Merge the moments of sets that share a key, for keys in `range(num_keys)`."""
        order = np.lexsort((*self, key))
        key, n, mean, variance = (column[order] for column in (key, *self))
        # Shift by one of each key's means so the result is exact when all values are equal.
        shift = np.zeros(num_keys)
        shift[key] = mean
        count = np.bincount(key, n, num_keys).astype(np.int64)
        weight = n / count[key]
        pooled_mean = shift + np.bincount(key, weight * (mean - shift[key]), num_keys)
        pooled_variance = np.bincount(
            key, weight * (variance + (mean - pooled_mean[key]) ** 2), num_keys
        )
        return type(self)(count, pooled_mean, pooled_variance)

    def padded_with_zeros(self, n: np.ndarray) -> Self:
        """Return the moments after zero-padding each set to `n` values."""
        observed_fraction = self.n / n
        padding_fraction = (n - self.n) / n
        variance = observed_fraction * (
            self.variance + padding_fraction * self.mean * self.mean
        )
        return type(self)(n, observed_fraction * self.mean, variance)


def _summarize(table: pa.Table, dim: int) -> tuple[Scaler, ClassStats]:
    """Build the scaler and class statistics from partial moments.

    Moments are merged by (label, feature), with the null label last, and then by feature.
    """
    labels = pc.unique(table["label"]).sort()
    group_key = (
        pc.index_in(table["label"], labels).to_numpy() * dim + table["dim"].to_numpy()
    )
    partial_moments = _Moments(*(table[name].to_numpy() for name in _Moments._fields))
    label_moments = partial_moments.pooled(group_key, len(labels) * dim)
    label_moments = label_moments.padded_with_zeros(
        np.repeat(label_moments.n[::dim], dim)
    )
    feature_moments = label_moments.pooled(np.tile(np.arange(dim), len(labels)), dim)
    scale = np.where(
        feature_moments.variance == 0, 1.0, np.sqrt(feature_moments.variance)
    )
    k = len(labels) - labels.null_count
    classes = ClassStats(
        labels[:k], label_moments.n[::dim][:k], label_moments.mean.reshape(-1, dim)[:k]
    )
    return Scaler(int(feature_moments.n[0]), feature_moments.mean, scale), classes
