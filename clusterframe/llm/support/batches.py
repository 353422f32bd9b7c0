"""Utilities for running NumPy and Arrow code over size-bounded batches.

Batch transforms yield tuples of columns in the order of the output schema.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
BatchTransform = Callable[[Batches], Iterable[tuple]]

# If there are more groups than this, a task processes several groups sequentially.
MAX_TASKS = 200_000

_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BYTES = 4 << 20

# Fixed per-row overhead, so that batches of empty values are also bounded.
_ROW_BYTES = 64


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, str(_ARROW_BYTES))


def map_partitions(rows: DataFrame, func: BatchTransform, schema: str) -> DataFrame:
    """Apply `func` to the batches of each partition."""
    limit_arrow_batches(rows.sparkSession)
    build_batch = _batch_builder(schema)
    return rows.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by `keys` with an explicit partition count, which AQE will not coalesce."""
    return rows.repartition(min(num_partitions, MAX_TASKS), *keys)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: BatchTransform,
    schema: str,
    num_partitions: int,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Group by integer `keys` and stream each group through `func`, sorted by `order`."""
    return _map_sorted(
        repartition_by_keys(rows, keys, num_partitions), keys, func, schema, order
    )


def map_shards(
    rows: DataFrame,
    key: str,
    func: BatchTransform,
    schema: str,
    shards: int,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Like `map_groups`, but partition by shard id (below `shards`) to avoid uneven hashing."""
    partitioned = rows.repartitionById(min(shards, MAX_TASKS), col(key).cast("int"))
    return _map_sorted(partitioned, [key], func, schema, order)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by `keys` and apply `func` to each pair. Groups must be bounded in size."""
    limit_arrow_batches(left.sparkSession)
    build_batch = _batch_builder(schema)
    arrow_schema = _arrow_schema(schema)

    def process_cogroup(left_table, right_table):
        results = func(_single_batch(left_table), _single_batch(right_table))
        return pa.Table.from_batches(map(build_batch, results), arrow_schema)

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def rebatch_by_bytes(
    batches: Batches, col_name: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that end once column `col_name` reaches `target_bytes`.

    Batch boundaries depend only on the rows and their order. A list element counts as eight bytes.
    """
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(_value_bytes(batch[col_name]) + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                full_batch = pa.concat_batches(pending)
                pending = []
                remaining_bytes = target_bytes
                yield full_batch
    if pending:
        yield pa.concat_batches(pending)


def numbered(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each batch with an id that is unique within the stage."""
    return enumerate(batches, TaskContext.get().partitionId() << 32)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length `columns`."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(lists: pa.Array) -> np.ndarray:
    """Flatten a list array into a NumPy array."""
    return lists.flatten().to_numpy(zero_copy_only=False)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting the bytes of `data` at `offsets`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_binary_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and row offsets of a string or binary array that has no nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _value_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_nested(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64) * 8
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def _map_sorted(
    rows: DataFrame,
    keys: Sequence[str],
    func: BatchTransform,
    schema: str,
    order: Sequence[str | Column],
) -> DataFrame:
    def process_groups(batches: Batches) -> Iterator[tuple]:
        for _, group in groupby(_split_by_keys(batches, keys), itemgetter(0)):
            yield from func(batch for _, batch in group)

    return map_partitions(
        rows.sortWithinPartitions(*keys, *order), process_groups, schema
    )


def _split_by_keys(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split sorted batches at key boundaries."""
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise([*run_starts(*columns), len(batch)]):
            yield [values[start] for values in columns], batch.slice(
                start, stop - start
            )


def _single_batch(table: pa.Table) -> pa.RecordBatch:
    columns = [values.combine_chunks() for values in table.columns]
    return pa.record_batch(columns, table.column_names)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _batch_builder(schema: str) -> Callable[[tuple], pa.RecordBatch]:
    arrow_schema = _arrow_schema(schema)
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)
