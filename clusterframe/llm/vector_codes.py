"""Product quantisation in exact integer arithmetic, compressing each subvector to one byte.

Training counts the distinct subvectors once and materializes them in lexicographic order, so those
with a common prefix share a batch. Each iteration traverses a `SubvectorTrie` per batch, assigns
each leaf to its nearest codebook entry and adds it to that entry's sum, weighted by its count.
Spark aggregates the partial sums, and only the updated codebooks are collected. Encoding uses the
same trie search and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    lit,
    posexplode,
    size,
)

from clusterframe.errors import require
from clusterframe.functions.arrays import from_matrix
from clusterframe.llm.part_trie import SubvectorTrie
from clusterframe.llm.support.batches import (
    MAX_TASKS,
    Batches,
    to_binary_array,
    to_list_array,
    get_binary_buffers,
    flat,
    map_partitions,
    lengths_to_offsets,
    rebatch_by_bytes,
    run_starts,
)
from clusterframe.llm.support.integers import (
    GREATEST_LONG,
    clamp_to_int64,
    max_abs,
    pad_vectors,
    quantise_vectors,
)
from clusterframe.llm.support.scopes import tidy
from clusterframe.llm.support.tables import (
    column,
    ensure_materialized,
    stored,
    estimate_num_tasks,
)
from clusterframe.sources.small import collect_model, require_within_broadcast_limit

_MAX_ENTRIES = 256
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 32 << 20

# Enough precision to sum the largest component over any number of rows without overflow.
_SUM_TYPE = pa.decimal128(38, 0)
_SUM_SCHEMA = "position int, entry int, copies long, sums array<decimal(38, 0)>"


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Product quantisation codebooks.

    `entries` has axes (subvector, entry, component). Components are quantised as `floor(scale * x)`.
    """

    entries: np.ndarray
    scale: float

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Load codebooks from a non-empty DataFrame produced by `to_frame`."""
        table = collect_model(df, "codebook entries")
        require(table.num_rows > 0, "the table holds no codebooks")
        table = table.sort_by([("position", "ascending"), ("entry", "ascending")])
        entries = pad_vectors(table["components"].combine_chunks())
        shape = len(table["position"].unique()), -1, entries.shape[1]
        return cls(entries.reshape(shape), table["scale"][0].as_py())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the codebooks as a `(position, entry, components, scale)` DataFrame for saving."""
        positions, entries = np.indices(self.entries.shape[:2]).reshape(2, -1)
        components = from_matrix(self.entries[positions, entries])
        table = pa.table(
            {"position": positions, "entry": entries, "components": components}
        )
        return spark.createDataFrame(table).withColumn("scale", lit(float(self.scale)))

    def encode(
        self,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        label_col: str | None = None,
    ) -> DataFrame:
        """Encode vectors as `(id_col, code, error)`, plus `label` if `label_col` is set.

        The code has one byte per subvector: the index of the nearest entry, with ties going to the
        lower index. The error is the squared distance between the quantised vector and its
        reconstruction, clamped to a long. Shorter vectors are zero-padded. The extra components of
        longer vectors are treated as decoding to zero, so they count towards the error.

        Rows whose vector is null or contains a null or non-finite component are dropped. Every
        other row produces one output row, even if its id is null or duplicated. Other columns are
        ignored. No shuffle is required.
        """
        label_cols = {"label": column(label_col)} if label_col else {}
        quantised_df = quantise_vectors(
            vectors, id_col, vector_col, self.scale, **label_cols
        )
        codebooks_bc = vectors.sparkSession.sparkContext.broadcast(self.entries)
        extra_fields = "".join(
            f", {name} {dtype}" for name, dtype in quantised_df.dtypes[2:]
        )
        schema = f"id long, code binary, error long{extra_fields}"
        encoded_df = map_partitions(
            quantised_df, partial(_encode_batches, shared=codebooks_bc), schema
        )
        return encoded_df.withColumnRenamed("id", id_col)

    def decode(
        self, rows: DataFrame, code_col: str = "code", output_col: str = "embedding"
    ) -> DataFrame:
        """Add `output_col` with the vector reconstructed from each code, on the original scale.

        Codes that are null, have the wrong length or reference an unknown entry decode to null.
        All rows and columns are preserved, except that an existing `output_col` is overwritten.
        """
        codebooks_bc = rows.sparkSession.sparkContext.broadcast(
            self.entries / self.scale
        )
        parts, entries, sub_dim = self.entries.shape

        @arrow_udf("array<double>")
        def decode_vectors(codes: pa.Array) -> pa.Array:
            data, offsets = get_binary_buffers(codes.fill_null(b""))
            valid_length_rows = np.flatnonzero(np.diff(offsets) == parts)
            entry_ids = data[offsets[valid_length_rows, None] + np.arange(parts)]
            in_range = (entry_ids < entries).all(axis=1)
            is_valid = np.isin(np.arange(len(codes)), valid_length_rows[in_range])
            values = codebooks_bc.value[np.arange(parts), entry_ids[in_range]].ravel()
            return pc.if_else(
                is_valid,
                to_list_array(values, lengths_to_offsets(is_valid * parts * sub_dim)),
                None,
            )

        return rows.withColumn(output_col, decode_vectors(column(code_col)))


@tidy
def train_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = _MAX_ENTRIES,
    rounds: int = 4,
    scale: float = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Train a codebook for each of `parts` contiguous, equal-length subvectors, using all rows.

    Codebooks are initialized from the `entries` vectors with the smallest ids, or from all vectors
    if there are fewer. Each iteration assigns every subvector to its nearest entry, with ties going
    to the lower index, and updates each entry to the floored mean of its subvectors. Entries with
    no assignments are left unchanged.

    Invalid rows are dropped as in `Codebooks.encode`, and scaled components saturate just below
    2 ** 62. The total dimension is the most common vector length (the shorter on a tie), rounded up
    to a multiple of `parts`. Duplicate rows all count. Null ids sort last, and rows with the same
    id are ordered by vector. Other columns are ignored, and empty input produces empty codebooks.
    """
    require(
        parts >= 1 and rounds >= 0, "parts must be at least 1, and rounds at least 0"
    )
    require(
        1 <= entries <= _MAX_ENTRIES, f"entries must lie between 1 and {_MAX_ENTRIES}"
    )
    spark = vectors.sparkSession
    source_df = ensure_materialized(vectors.select(column(id_col), column(vector_col)))
    quantised_df = quantise_vectors(source_df, id_col, vector_col, scale)
    lengths_df = (
        quantised_df.groupBy(size("vector").alias("length"))
        .count()
        .filter("length > 0")
    )
    most_common = lengths_df.orderBy(desc("count"), "length").first()
    sub_dim = -(-most_common.length // parts) if most_common else 1
    require_within_broadcast_limit(spark, parts * entries, "codebook entries", sub_dim)

    padded = concat("vector", array_repeat(lit(0), parts * sub_dim - size("vector")))
    quantised_df = quantised_df.withColumn(
        "vector", F.slice(padded, 1, parts * sub_dim)
    )
    codebooks = (
        _first_vectors(quantised_df, entries)
        .reshape(-1, parts, sub_dim)
        .swapaxes(0, 1)
        .copy()
    )
    if not rounds or not codebooks.size:
        return Codebooks(codebooks, scale)

    subvectors = array(
        *(F.slice("vector", 1 + i * sub_dim, sub_dim) for i in range(parts))
    )
    key_cols = ["position", "part"]
    counts_df = (
        quantised_df.select(posexplode(subvectors).alias(*key_cols))
        .groupBy(*key_cols)
        .count()
    )
    partitioned_df = counts_df.repartitionByRange(
        min(estimate_num_tasks(source_df, _TASK_BYTES), MAX_TASKS), *key_cols
    )
    distinct_df = stored(partitioned_df.sortWithinPartitions(*key_cols))
    for _ in range(rounds):
        codebooks_bc = spark.sparkContext.broadcast(codebooks)
        sums_df = map_partitions(
            distinct_df, partial(_sum_by_entry, shared=codebooks_bc), _SUM_SCHEMA
        )
        *indices, means = (
            values.to_numpy() for values in _floored_means(sums_df).toArrow().columns
        )
        codebooks[*indices] = means
        codebooks_bc.destroy()
    return Codebooks(codebooks, scale)


def _first_vectors(rows: DataFrame, count: int) -> np.ndarray:
    """Return the flattened vectors of the first `count` rows by id.

    The cutoff id is computed first because ids are cheaper to shuffle than vectors.
    """
    keyed_df = rows.withColumn("id", coalesce("id", lit(GREATEST_LONG)))
    cutoff_id = (
        keyed_df.select("id").orderBy("id").limit(count).agg(F.max("id")).first()[0]
    )
    first_df = (
        keyed_df.filter(col("id") <= cutoff_id).orderBy("id", "vector").limit(count)
    )
    return flat(first_df.toArrow()["vector"].combine_chunks())


def _sum_by_entry(batches: Batches, shared: Broadcast) -> Iterator[tuple]:
    """Yield the count and component sums of each entry with assignments in this partition."""
    codebooks = shared.value
    counts = np.zeros(codebooks.shape[:2], np.int64)
    sums = np.zeros(codebooks.shape, object)
    for batch in rebatch_by_bytes(batches, "part", _BATCH_BYTES):
        positions = batch["position"].to_numpy()
        for start, stop in pairwise([*run_starts(positions), len(batch)]):
            position = positions[start]
            group = batch[start:stop]
            trie, leaf_indices = SubvectorTrie.of(pad_vectors(group["part"]))
            weights = np.zeros(len(trie.leaves), np.int64)
            np.add.at(weights, leaf_indices, group["count"].to_numpy())
            entry_ids, _ = trie.nearest(codebooks[position])

            fits_int64 = max_abs(trie.leaves) * int(weights.sum()) <= GREATEST_LONG
            group_sums = np.zeros(
                codebooks.shape[1:], np.int64 if fits_int64 else object
            )
            np.add.at(
                group_sums,
                entry_ids,
                trie.leaves.astype(group_sums.dtype) * weights[:, None],
            )
            np.add.at(counts[position], entry_ids, weights)
            sums[position] += group_sums
    used = np.nonzero(counts)
    totals = pa.array(sums[used].ravel().tolist(), _SUM_TYPE)
    yield *used, counts[used], to_list_array(
        totals, np.arange(len(used[0]) + 1) * codebooks.shape[2]
    )


def _floored_means(sums_df: DataFrame) -> DataFrame:
    key_cols = ["position", "entry", "component"]
    terms_df = sums_df.select(
        "position", "entry", "copies", posexplode("sums").alias(key_cols[2], "term")
    )
    totals_df = terms_df.groupBy(*key_cols).agg(
        F.sum("term").alias("total"), F.sum("copies").alias("n")
    )
    return totals_df.selectExpr(*key_cols, "total div n - int(total % n < 0)")


def _encode_batches(batches: Batches, shared: Broadcast) -> Iterator[tuple]:
    codebooks = shared.value
    parts, entries, sub_dim = codebooks.shape
    batch_size = _BATCH_BYTES // (8 * parts * sub_dim) + 1
    for batch in (
        rows.slice(i, batch_size)
        for rows in batches
        for i in range(0, len(rows), batch_size)
    ):
        require(
            entries > 0, "codebooks that were trained on no vectors cannot encode any"
        )
        padded = pad_vectors(
            pc.list_slice(batch["vector"], 0, parts * sub_dim), parts * sub_dim
        )
        codes = np.empty((len(batch), parts), np.uint8)
        errors = np.zeros(len(batch), object)
        for position, subvectors in enumerate(np.split(padded, parts, axis=1)):
            trie, leaf_indices = SubvectorTrie.of(subvectors)
            entry_ids, distances = trie.nearest(codebooks[position])
            codes[:, position] = entry_ids[leaf_indices]
            errors += clamp_to_int64(distances)[leaf_indices]
        extra_components = pc.list_slice(batch["vector"], parts * sub_dim)
        row_indices = extra_components.value_parent_indices().to_numpy()
        np.add.at(errors, row_indices, flat(extra_components).astype(object) ** 2)
        binary_codes = to_binary_array(codes, np.arange(len(batch) + 1) * parts)
        yield batch["id"], binary_codes, clamp_to_int64(errors), *batch.columns[2:]
