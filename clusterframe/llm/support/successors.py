"""Pair each text with its successor in id order without an unpartitioned window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    get,
    lead,
    lit,
    pmod,
    sequence,
    shiftleft,
    spark_partition_id,
    split,
    when,
)

from clusterframe.llm.support.batches import MAX_TASKS
from clusterframe.llm.support.integers import LEAST_LONG
from clusterframe.llm.support.tables import (
    column,
    ensure_materialized,
    estimate_num_tasks,
    text_or_empty,
)

_TASK_BYTES = 16 << 20


def with_successors(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranges: int | None = None,
) -> DataFrame:
    """Return `(id, text, place, next_text, next_place)`, wrapping from the last row to the first.

    `place` uniquely identifies a row. The texts are shuffled once into `ranges` id ranges, and the
    first row of each range is also copied to the end of the previous one. Null texts are treated as
    empty, null ids sort first, and rows that share an id are ordered by text.
    """
    selected = docs.select(column(id_col).cast("long"), text_or_empty(text_col))
    texts = ensure_materialized(selected.toDF("id", "text"))
    texts = texts.withColumn("key", coalesce("id", lit(LEAST_LONG)))
    lower_bounds = _range_starts(
        texts, ranges or min(estimate_num_tasks(texts, _TASK_BYTES), MAX_TASKS)
    )

    bounds = split(lit(",".join(map(str, lower_bounds))), ",").cast("array<long>")
    strides = array(
        *(lit(1 << bit) for bit in reversed(range(len(lower_bounds).bit_length())))
    )
    range_index = aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(bounds, acc + stride) <= col("key"), acc + stride
        ).otherwise(acc),
    )
    is_range_start = get(bounds, "home") == col("key")
    replicated = texts.withColumn("home", range_index).select(
        "*", explode(sequence(lit(0), is_range_start.cast("int"))).alias("closes")
    )
    bucketed = replicated.withColumn(
        "range", pmod(col("home") - col("closes"), lit(len(lower_bounds)))
    )

    # Order by every column so that all uses of the result within a query reuse this shuffle.
    window_spec = Window.partitionBy("range").orderBy("closes", "home", "id", "text")
    row_number = when(col("closes") == 0, F.row_number().over(window_spec)).otherwise(1)
    indexed = bucketed.repartitionById(len(lower_bounds), "range").withColumn(
        "place", shiftleft(col("home").cast("long"), 32) + row_number
    )
    lead_cols = {
        f"next_{name}": lead(name).over(window_spec) for name in ("text", "place")
    }
    paired = indexed.withColumns(lead_cols).filter("closes = 0")
    return paired.select("id", "text", "place", *lead_cols)


def _range_starts(texts: DataFrame, ranges: int) -> list[int]:
    """Return the lower bounds of up to `ranges` key ranges with roughly equal row counts."""
    keys = texts.select("key").repartitionByRange(ranges, "key")
    min_keys = keys.groupBy(spark_partition_id()).agg(F.min("key").alias("key"))
    return sorted({row.key for row in min_keys.collect()}) or [0]
