"""Ordinal encoding of text features: each value's code is its rank in UTF-8 byte order.

The dictionary grows with the data, so lookups use up to three tiers:

1. A broadcast join covers the most frequent entries, or all entries of a small dictionary.
2. A high-cardinality feature is broadcast as sorted bytes with offsets, if it fits the byte limit.
   Only values unmatched by the join are binary searched there, and no records are shuffled.
3. Above that limit, a shuffle join looks up the rare values. Skew arises only if a value has become
   a hot key since the dictionary was fitted. In batch queries, adaptive query execution (AQE)
   splits the skewed partition; streaming queries have no AQE, so the join key is salted.

All three tiers share one scan, unless few records of a stored table need the third. In that case
the table is read twice, so that only those records are shuffled and the rest bypass the join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import AtomicType

from clusterframe.errors import require
from clusterframe.functions import sorted_texts
from clusterframe.functions.arrays import nondeterministic_arrow_udf
from clusterframe.functions.vectors import quoted
from clusterframe.operators.ordering import rank_rows
from clusterframe.sources.scratch import checkpoint_dataframe
from clusterframe.sources.small import (
    collect_model,
    max_broadcast_bytes,
    max_broadcast_rows,
)
from clusterframe.sources.tables import is_table_scan

DICTIONARY_SCHEMA = "feature string, category string, code int, n bigint"

# Size of an entry for the broadcast row limit: one row, plus one per 256 bytes of text.
_CATEGORY_SIZE_SQL = "1 + coalesce(octet_length(category), 0) div 256"

# Number of salt buckets per key in a streaming join. The dictionary is replicated once per bucket.
_STREAM_SALTS = 16

# Up to this fraction of records with rare values, scan twice to avoid shuffling the other records.
_BYPASS_SHARE = 0.5


def code_column(feature: str) -> str:
    """Return the name of the code column that `Dictionary.with_codes` adds for `feature`."""
    return f"_code_{feature}"


def has_codes(features: Sequence[str]) -> Column:
    """Return a predicate for rows where `Dictionary.with_codes` found codes for all `features`."""
    conditions = [f"{quoted(code_column(name))} IS NOT NULL" for name in features]
    return expr(" AND ".join(conditions) or "true")


def collect_categories(counts: DataFrame) -> pa.Table | None:
    """Collect a table with a `category` column, or return None if it is too large to broadcast."""
    max_rows = max_broadcast_rows(counts.sparkSession)
    sizes = (
        counts.selectExpr(f"{_CATEGORY_SIZE_SQL} AS room")
        .limit(max_rows + 1)
        .toArrow()["room"]
    )
    return counts.toArrow() if sizes.to_numpy().sum() <= max_rows else None


@dataclass(frozen=True, eq=False)
class Dictionary:
    """A lookup `table` of (feature, category, code, n), with its `commonest` entries in memory.

    `rare_shares` maps each feature with additional, rare entries to the fraction of records that
    contain one. For those within the byte limit, `compact` holds all categories ordered by code.
    """

    table: DataFrame
    commonest: pa.Table
    rare_shares: Mapping[str, float] = field(default_factory=dict)
    compact: Mapping[str, Broadcast] = field(default_factory=dict)

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Create a dictionary from a stored lookup table."""
        entries = collect_categories(table)
        if entries is not None:
            return cls(table, entries)
        sizes = table.groupBy("feature").agg(
            expr(f"sum({_CATEGORY_SIZE_SQL}) AS room"),
            F.sum(octet_length("category") + sorted_texts.OFFSET_BYTES).alias("bytes"),
            F.sum("n").alias("n"),
        )
        stats = collect_model(sizes, "features").to_pylist()
        row_budget = max_broadcast_rows(table.sparkSession) / len(stats)
        long_tailed = {
            row["feature"]: row["bytes"] for row in stats if row["room"] > row_budget
        }
        # Entries whose relative frequency is at least their fraction of the budget all fit in it.
        num_records = max(row["n"] for row in stats)
        is_frequent = F.col("n") / num_records >= expr(_CATEGORY_SIZE_SQL) / row_budget
        frequent = table.filter(
            is_frequent | ~F.col("feature").isin(list(long_tailed))
        ).toArrow()
        rare_fractions = {
            row["feature"]: (
                row["n"] - _count_feature_records(frequent, row["feature"])
            )
            / num_records
            for row in stats
            if row["feature"] in long_tailed
        }
        return cls(
            table,
            frequent,
            rare_fractions,
            _broadcast_small_features(table, long_tailed),
        )

    @classmethod
    def from_counts(cls, counts: DataFrame) -> Self:
        """Build a dictionary from any number of (feature, category, n) rows, summing duplicates."""
        totals = counts.groupBy("feature", "category").agg(F.sum("n").alias("n"))
        ranked = rank_rows(totals, "category", "code", by=["feature"])
        return cls.of(
            ranked.selectExpr("feature", "category", "int(code) AS code", "n")
        )

    @classmethod
    def from_collected_counts(cls, spark: SparkSession, counts: pa.Table) -> Self:
        """Build a dictionary like `from_counts`, from counts already collected to the driver."""
        totals = counts.group_by(["feature", "category"]).aggregate([("n", "sum")])
        totals = totals.sort_by([("feature", "ascending"), ("category", "ascending")])
        feature = totals["feature"].combine_chunks()
        code = pc.subtract(
            pc.rank(feature, tiebreaker="first"), pc.rank(feature, tiebreaker="min")
        )
        entries = pa.table(
            [feature, totals["category"], code.cast(pa.int32()), totals["n_sum"]],
            ["feature", "category", "code", "n"],
        )
        return cls(spark.createDataFrame(entries), entries)

    @property
    def long_tailed(self) -> tuple[str, ...]:
        """The high-cardinality features, whose entries do not all fit in `commonest`."""
        return tuple(self.rare_shares)

    @property
    def needs_shuffle(self) -> bool:
        """Whether any feature has too many categories to be broadcast in either form."""
        return any(name not in self.compact for name in self.rare_shares)

    def broadcast(self, name: str) -> Broadcast:
        """Broadcast a feature's categories in code order. The feature must not need a shuffle."""
        if name in self.rare_shares:
            return self.compact[name]
        entries = _get_feature_entries(self.commonest, name).sort_by("code")["category"]
        sc = self.table.sparkSession.sparkContext
        return sc.broadcast(entries.cast(pa.binary()).combine_chunks())

    def encode(self, records: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace each feature with its code, or null for null and unseen values."""
        columns = [
            f"{quoted(code_column(name) if name in features else name)} AS {quoted(name)}"
            for name in records.columns
        ]
        return self.with_codes(records, features).selectExpr(*columns)

    def with_codes(self, records: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add each feature's `code_column`, which is null for null and unseen values."""
        shuffle_features = [
            col
            for col in features
            if col in self.rare_shares and col not in self.compact
        ]
        rare_fraction = sum(self.rare_shares[name] for name in shuffle_features)
        shuffle_rare_only = 0 < rare_fraction <= _BYPASS_SHARE and is_table_scan(
            records
        )
        for name in features:
            entries = _get_feature_entries(self.commonest, name)
            lookup = records.sparkSession.createDataFrame(
                entries.select(["category", "code"])
            )
            records = _join_category_codes(
                records, _as_string(name), F.broadcast(lookup), code_column(name)
            )
        if shuffle_rare_only:
            is_rare = reduce(or_, map(_is_unseen_category, shuffle_features))
            rare_df = reduce(
                self._join_rare_codes, shuffle_features, records.filter(is_rare)
            )
            records = records.filter(~is_rare).union(rare_df)
        else:
            records = reduce(self._join_rare_codes, shuffle_features, records)
        search_features = [name for name in features if name in self.compact]
        return reduce(self._search_rare_codes, search_features, records)

    def _search_rare_codes(self, records: DataFrame, name: str) -> DataFrame:
        entries = self.compact[name]
        code = F.col(quoted(code_column(name)))

        @nondeterministic_arrow_udf("int")
        def rare_code(values: pa.Array) -> pa.Array:
            return sorted_texts.binary_search(entries.value, values)

        unmatched = when(code.isNull(), _as_string(name).cast("binary"))
        return records.withColumn(
            code_column(name), coalesce(code, rare_code(unmatched))
        )

    def _join_rare_codes(self, records: DataFrame, name: str) -> DataFrame:
        num_salts, salt = 1, lit(0)
        if records.isStreaming:
            atomic_cols = (
                col for col in records.schema if isinstance(col.dataType, AtomicType)
            )
            row_hash = F.hash(*(quoted(col.name) for col in atomic_cols))
            num_salts = _STREAM_SALTS
            salt = pmod(row_hash, lit(_STREAM_SALTS))
        all_salts = explode(sequence(lit(0), lit(num_salts - 1))).alias("salt")
        entries = self.table.filter(F.col("feature") == name).select(
            "category", "code", all_salts
        )
        lookup = entries.select(struct("category", "salt"), "code")
        # Rows that need no lookup get a non-matching key that keeps each input partition together.
        sentinel_key = struct(
            lit("").alias("category"), (-1 - spark_partition_id()).alias("salt")
        )
        salted_key = struct(_as_string(name).alias("category"), salt.alias("salt"))
        code = F.col(quoted(code_column(name)))
        join_key = when(_is_unseen_category(name), salted_key).otherwise(sentinel_key)
        return (
            _join_category_codes(
                records.withColumn("_key", join_key),
                F.col("_key"),
                lookup,
                "_rare_code",
            )
            .withColumn(code_column(name), coalesce(code, "_rare_code"))
            .drop("_key", "_rare_code")
        )


def fit_dictionary(records: DataFrame, features: Sequence[str]) -> Dictionary:
    """Count and rank the non-null values of the given text features in one scan."""
    entries = (
        struct(lit(name), _as_string(name).alias("category")) for name in features
    )
    values = array(*entries).cast("array<struct<feature: string, category: string>>")
    counts = checkpoint_dataframe(
        records.select(inline(values))
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(count("*").alias("n"))
    )
    collected = collect_categories(counts)
    if collected is None:
        return Dictionary.from_counts(counts)
    return Dictionary.from_collected_counts(records.sparkSession, collected)


def encode_categories(
    records: DataFrame, cols: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Encode `cols` (default: all text columns) and return the records and the dictionary table."""
    if cols is None:
        cols = [
            name
            for name, dtype in records.dtypes
            if dtype.startswith(("string", "binary"))
        ]
    dictionary = fit_dictionary(records, cols)
    return dictionary.encode(records, cols), dictionary.table


def _broadcast_small_features(
    table: DataFrame, sizes: Mapping[str, int]
) -> dict[str, Broadcast]:
    """Broadcast categories per feature, smallest first, while their `sizes` fit the byte limit."""
    spark, broadcasts = table.sparkSession, {}
    remaining_bytes = min(max_broadcast_bytes(spark), sorted_texts.MAX_BYTES)
    for name in sorted(sizes, key=lambda name: (sizes[name], name)):
        if (remaining_bytes := remaining_bytes - sizes[name]) < 0:
            break
        feature_df = table.filter(F.col("feature") == name).select(
            "code", F.col("category").cast("binary")
        )
        codes, entries = feature_df.toArrow().sort_by("code").columns
        entries = entries.combine_chunks()
        codes_are_ranks = sorted_texts.is_strictly_increasing(
            entries
        ) and np.array_equal(codes, np.arange(len(codes)))
        require(
            codes_are_ranks,
            f"the codes of {name!r} are not the ranks of its categories",
        )
        broadcasts[name] = spark.sparkContext.broadcast(entries)
    return broadcasts


def _get_feature_entries(entries: pa.Table, name: str) -> pa.Table:
    return entries.filter(pc.equal(entries["feature"], name))


def _count_feature_records(entries: pa.Table, name: str) -> int:
    return pc.sum(_get_feature_entries(entries, name)["n"], min_count=0).as_py()


def _is_unseen_category(name: str) -> Column:
    return F.col(quoted(code_column(name))).isNull() & _as_string(name).isNotNull()


def _as_string(name: str) -> Column:
    return F.col(quoted(name)).cast("string")


def _join_category_codes(
    records: DataFrame, key: Column, lookup: DataFrame, code_col: str
) -> DataFrame:
    renamed_lookup = lookup.toDF("_category", code_col)
    return records.join(renamed_lookup, key == F.col("_category"), "left").drop(
        "_category"
    )
