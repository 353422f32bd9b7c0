"""Global ordering and row numbering without sending a whole table or a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from clusterframe.functions.draws import DEFAULT_SEED, derive_seed, require_ids, uniform
from clusterframe.functions.vectors import quoted
from clusterframe.sources.scratch import checkpoint_dataframe
from clusterframe.sources.small import broadcast_if_small
from clusterframe.sources.tables import UNKNOWN_BYTES, estimate_source_bytes

# Spark's minimum input split size, and the smallest input worth a task for expensive operations.
_SPARK_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 64 << 10

# On-disk input size per sort task; the rows are 10-20x larger in memory.
_SORT_TASK_BYTES = 32 << 20

# On-disk input size per cached partition; large enough to amortize Python task startup.
_CACHED_TASK_BYTES = 64 << 20


def shuffle_rows(
    rows: DataFrame,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Return `rows` in a uniformly random order that depends only on `seed` and the ids.

    The added `shuffle_key` increases across and within partitions, so written files preserve the
    order. Keys are uniformly distributed, so equal-width ranges give balanced partitions and no
    sampling pass is needed to find the boundaries.
    """
    return _shuffle(_with_shuffle_key(rows, seed, id_col, partitions), partitions).drop(
        "_range"
    )


def shuffle_with_positions(
    rows: DataFrame,
    seed: int = DEFAULT_SEED,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Order rows as `shuffle_rows` does and add their zero-based position as `shuffle_pos`.

    Partition sizes are precomputed from the id column alone, so the rows are shuffled only once.
    """
    keyed = _with_shuffle_key(rows, seed, id_col, partitions)
    counts = keyed.groupBy("_range").count()
    offsets = counts.select(
        "_range", _partition_row_offset(Window.orderBy("_range")).alias("_offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy("shuffle_key", id_col)
    )
    numbered = _shuffle(keyed, partitions).withColumn("_place", row_number)
    return numbered.join(broadcast_if_small(offsets), "_range").selectExpr(
        *map(quoted, rows.columns), "_offset + _place - 1 AS shuffle_pos"
    )


def rank_rows(
    rows: DataFrame, order_col: str, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Assign zero-based row numbers ordered by `order_col` within each `by` group.

    Rows are range-partitioned and sorted, then offset by the row counts of preceding partitions.
    """
    ordered = checkpoint_dataframe(
        rows.orderBy(*by, order_col).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    counts = ordered.groupBy(*by, "_range").agg(
        count("*").alias("count"), F.min("_place").alias("_first")
    )
    offset = _partition_row_offset(Window.partitionBy(*by).orderBy("_range")) - col(
        "_first"
    )
    offsets = counts.select(*by, "_range", offset.alias("_offset"))
    return ordered.join(broadcast_if_small(offsets), [*by, "_range"]).select(
        *rows.columns, (col("_offset") + col("_place")).alias(rank_col)
    )


def latest_per_key(
    rows: DataFrame, key_col: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `version_cols`; null versions count as oldest.

    Spark keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    newest_first = Window.partitionBy(key_col).orderBy(*map(desc, version_cols))
    return (
        rows.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a table that is too small for Spark to split across all cores by default."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or (size_bytes := estimate_source_bytes(rows)) >= cores * _SPARK_MIN_SPLIT_BYTES
    ):
        return rows
    num_tasks = min(cores, size_bytes // _MIN_TASK_BYTES)
    return rows.repartition(num_tasks) if num_tasks > 1 else rows.coalesce(cores)


def gather(rows: DataFrame, copies: int = 1) -> DataFrame:
    """Coalesce file splits to a multiple of the core count, sized to cache `copies` of the data."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_source_bytes(rows)
    if size_bytes >= UNKNOWN_BYTES or not rows.inputFiles():
        return rows
    return rows.coalesce(
        cores * max(1, -(-size_bytes * copies // (cores * _CACHED_TASK_BYTES)))
    )


def _partition_count(rows: DataFrame, partitions: int | None) -> int:
    """Return `partitions`, defaulting to the session's shuffle partition count.

    The default is increased if the input size is known and requires more partitions.
    """
    size_bytes = estimate_source_bytes(rows)
    min_partitions = (
        -(-size_bytes // _SORT_TASK_BYTES) if size_bytes < UNKNOWN_BYTES else 0
    )
    default_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return partitions or max(min_partitions, default_partitions)


def _with_shuffle_key(
    rows: DataFrame, seed: int, id_col: str, partitions: int | None
) -> DataFrame:
    require_ids(rows, id_col)
    key = uniform(id_col, derive_seed(seed, "shuffle"))
    partition_id = (key * _partition_count(rows, partitions)).cast("int")
    return rows.withColumns({"shuffle_key": key, "_range": partition_id})


def _shuffle(keyed: DataFrame, partitions: int | None) -> DataFrame:
    partitioned = keyed.repartitionById(_partition_count(keyed, partitions), "_range")
    return partitioned.sortWithinPartitions("_range", "shuffle_key")


def _partition_row_offset(ranges: WindowSpec) -> Column:
    """Return the exclusive running total of `count`, given one row per partition."""
    return F.sum("count").over(ranges) - col("count")
