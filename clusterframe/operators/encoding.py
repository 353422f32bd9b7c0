"""Encode mixed-type records as feature vectors using a fitted dictionary and scaler."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when

from clusterframe.errors import require
from clusterframe.functions import sorted_texts
from clusterframe.functions.distances import row_slices
from clusterframe.functions.vectors import (
    without_whole_stage_codegen,
    quoted,
    scaled_terms,
    vector_of,
)
from clusterframe.operators.categories import (
    DICTIONARY_SCHEMA,
    Dictionary,
    code_column,
    has_codes,
)
from clusterframe.operators.scaling import Scaler
from clusterframe.operators.validation import is_complete, text_features
from clusterframe.sources.small import collect_model, create_local_dataframe

_SCALER_SCHEMA = (
    "dim int, feature string, n bigint, mean double, scale double, is_text boolean"
)


def assemble_features(records: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Assemble numeric `cols` into a `features` vector. Null or non-finite values fail the job."""
    text_cols = text_features(records, cols)
    require(not text_cols, f"pass {text_cols} through encode_categories first")
    vector = when(is_complete(records, cols), vector_of(map(quoted, cols))).otherwise(
        raise_error(
            "a feature is null or not finite; filter the records by is_complete first"
        )
    )
    return records.withColumn("features", without_whole_stage_codegen(vector))


class BatchEncoder(NamedTuple):
    """An executor-side `Encoder`, which lets several encoders share one scan of the records."""

    categories: dict[int, Broadcast]
    scaler: Scaler

    def vectors(
        self, numeric_values: np.ndarray, text_arrays: Sequence[pa.Array]
    ) -> tuple[np.ndarray, ...]:
        """Encode `Encoder.uncoded` columns, returning the indices and vectors of encodable rows."""
        values = numeric_values.copy()
        is_encoded = np.ones(len(numeric_values), bool)
        for (dim, entries), text_array in zip(
            self.categories.items(), text_arrays, strict=True
        ):
            codes = (
                sorted_texts.binary_search(entries.value, text_array)
                .fill_null(-1)
                .to_numpy()
            )
            values[:, dim] = codes
            is_encoded &= codes >= 0
        indices = np.flatnonzero(is_encoded)
        for chunk in row_slices(len(indices), values.shape[1]):
            values[: len(indices)][chunk] = self.scaler.apply(values[indices[chunk]])
        return indices, values[: len(indices)]


@dataclass(frozen=True, eq=False)
class Encoder:
    """A fitted encoder that maps batch or streaming records into a model's feature space."""

    features: tuple[str, ...]
    texts: tuple[str, ...]
    dictionary: Dictionary
    scaler: Scaler

    def vectors(self, records: DataFrame) -> DataFrame:
        """Add the `features` column, dropping records that cannot be encoded."""
        complete_df = self._checked(records).filter(is_complete(records, self.features))
        encoded_df = self.dictionary.with_codes(complete_df, self.texts).filter(
            has_codes(self.texts)
        )
        return encoded_df.withColumn("features", self._vector()).drop(
            *map(code_column, self.texts)
        )

    def vectors_with_gaps(self, records: DataFrame) -> DataFrame:
        """Add `features` to all records, with null or non-finite elements for invalid values."""
        encoded_df = self.dictionary.with_codes(self._checked(records), self.texts)
        return encoded_df.withColumn("features", self._vector()).drop(
            *map(code_column, self.texts)
        )

    def transform(self, records: DataFrame) -> DataFrame:
        """Add a `status` to every record, and `features` where the status is `ok`.

        The status is `incomplete` if a feature is null or not finite, otherwise `unseen_category`
        if a text value is not in the dictionary.
        """
        status = (
            when(~is_complete(self._checked(records), self.features), "incomplete")
            .when(~has_codes(self.texts), "unseen_category")
            .otherwise("ok")
        )
        return (
            self.dictionary.with_codes(records, self.texts)
            .withColumn("status", without_whole_stage_codegen(status))
            .withColumn("features", when(col("status") == "ok", self._vector()))
            .drop(*map(code_column, self.texts))
        )

    def rejects(self, records: DataFrame) -> DataFrame:
        """Return records that cannot be encoded, with all columns and their status as `reason`."""
        is_complete_row = is_complete(self._checked(records), self.features)
        reason = when(is_complete_row, "unseen_category").otherwise("incomplete")
        return (
            self.dictionary.with_codes(records, self.texts)
            .filter(~(is_complete_row & has_codes(self.texts)))
            .withColumn("reason", without_whole_stage_codegen(reason))
            .drop(*map(code_column, self.texts))
        )

    def uncoded(self) -> tuple[Column, list[Column]]:
        """Return the unscaled vector with text features zeroed, and the text columns as binary.

        Assumes that the records are complete.
        """
        numeric_vector = vector_of(
            "0" if name in self.texts else quoted(name) for name in self.features
        )
        text_cols = (
            expr(f"binary(string({quoted(name)})) AS text_{dim}")
            for dim, name in enumerate(self.features)
            if name in self.texts
        )
        return without_whole_stage_codegen(numeric_vector), list(text_cols)

    def for_batches(self) -> BatchEncoder:
        """Return an equivalent `BatchEncoder` for the `uncoded` columns.

        Not supported if the dictionary `needs_shuffle`.
        """
        names_by_dim = {
            dim: name for dim, name in enumerate(self.features) if name in self.texts
        }
        categories = {
            dim: self.dictionary.broadcast(name) for dim, name in names_by_dim.items()
        }
        return BatchEncoder(categories, self.scaler)

    def unscaled(self) -> Self:
        """Return a copy with the same dictionary and an identity scaler."""
        return replace(self, scaler=Scaler.identity(self.scaler.n, len(self.features)))

    def tables(self) -> dict[str, DataFrame]:
        """Return the `dictionary` and `scaler` tables, which `read` expects in one directory."""
        rows = (
            {
                "dim": dim,
                "feature": name,
                "n": self.scaler.n,
                "mean": self.scaler.mean[dim],
                "scale": self.scaler.scale[dim],
                "is_text": name in self.texts,
            }
            for dim, name in enumerate(self.features)
        )
        entries = self.dictionary.table
        return {
            "dictionary": (
                entries if self.dictionary.long_tailed else entries.coalesce(1)
            ),
            "scaler": create_local_dataframe(
                entries.sparkSession, rows, _SCALER_SCHEMA
            ).coalesce(1),
        }

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder from the `tables` saved under `path`."""
        scaler_df = spark.read.schema(_SCALER_SCHEMA).parquet(f"{path}/scaler")
        scaler = collect_model(scaler_df, "features").sort_by("dim")
        return cls(
            tuple(scaler["feature"].to_pylist()),
            tuple(scaler.filter(scaler["is_text"])["feature"].to_pylist()),
            Dictionary.of(
                spark.read.schema(DICTIONARY_SCHEMA).parquet(f"{path}/dictionary")
            ),
            Scaler.from_arrow(scaler),
        )

    def _checked(self, records: DataFrame) -> DataFrame:
        text_cols = tuple(text_features(records, self.features))
        require(
            text_cols == self.texts,
            f"the text features should be {self.texts}, not {text_cols}",
        )
        return records

    def _vector(self) -> Column:
        columns = [
            code_column(name) if name in self.texts else name for name in self.features
        ]
        return scaled_terms(map(quoted, columns), self.scaler.mean, self.scaler.scale)
