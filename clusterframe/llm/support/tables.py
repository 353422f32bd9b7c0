"""Helpers for selecting inputs, materializing intermediate tables and estimating task counts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from clusterframe.errors import require
from clusterframe.llm.support.scopes import new_table_path
from clusterframe.session import session_defaults
from clusterframe.sources.tables import UNKNOWN_BYTES, estimate_source_bytes

# Shuffle files are not needed once a table is materialized, so clean them up to free disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}

# Plans containing only these nodes return the same rows in the same order when a task is rerun.
_ORDER_PRESERVING_NODES = {"Project", "Filter", "LogicalRelation", "LocalRelation"}

# The minimum on-disk input size that justifies a task, and Spark's minimum file split size.
_MIN_TASK_BYTES = 256 << 10
_MIN_SPLIT_BYTES = 4 << 20


def column(name: str) -> Column:
    """Return the top-level column `name`, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `(id long, text)` to avoid name collisions with an operator's own columns."""
    texts_df = docs.select(
        column(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    if (
        not _MIN_TASK_BYTES
        < estimate_source_bytes(texts_df)
        < num_cores * _MIN_SPLIT_BYTES
    ):
        return texts_df
    # The input is too small for Spark to split across all cores. Sort for a deterministic order.
    repartitioned_df = texts_df.repartition(
        estimate_num_tasks(texts_df, _MIN_SPLIT_BYTES), "id"
    )
    return repartitioned_df.sortWithinPartitions("id", "text")


def stored(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back to truncate lineage.

    The innermost `table_scope` owns the table. Outside a scope, it is not cleaned up.
    """
    spark = rows.sparkSession
    path = new_table_path(spark)
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Return `rows` as a DataFrame that is cheap to rescan, with a known size and stable order.

    A plain file scan is returned unchanged. Anything else is materialized first.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    may_reuse_plan = (
        plan.deterministic() and estimate_source_bytes(rows) < UNKNOWN_BYTES
    )
    while may_reuse_plan and plan.nodeName() in _ORDER_PRESERVING_NODES:
        if plan.children().isEmpty():
            return rows
        plan = plan.children().head()
    renamed_df = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    void_casts = {
        name: col(name).cast("string")
        for name, dtype in renamed_df.dtypes
        if dtype == "void"
    }
    return stored(renamed_df.withColumns(void_casts)).toDF(*rows.columns)


def estimate_num_tasks(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate a task count from the size of the source files of materialized `rows`.

    Uses one task per `bytes_per_task`, or more if cores would otherwise be idle.
    """
    source_bytes = estimate_source_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        count_parts(source_bytes, bytes_per_task),
        min(num_cores, count_parts(source_bytes, _MIN_TASK_BYTES)),
    )


def plan_shuffle_stages(shards: int, fan_out: int) -> list[int]:
    """Return each stage's shard count, growing by a factor of at most `fan_out` up to `shards`."""
    require(fan_out >= 2, "fan_out must be at least 2")
    shard_counts = [min(shards, fan_out)]
    while shard_counts[-1] < shards:
        shard_counts.append(min(shards, shard_counts[-1] * fan_out))
    return shard_counts


def count_parts(total: int, part_size: int) -> int:
    """Return the number of parts of size `part_size` needed to cover `total`, at least 1."""
    return max(1, math.ceil(total / part_size))
