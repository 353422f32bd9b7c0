"""Streaming cluster sizes and means, where later messages supersede earlier ones.

The state store holds the latest message for each connection. A newer message is emitted with
sign +1 and the one it replaces is retracted with sign -1. A streaming aggregation sums these
deltas, so the cost per batch does not grow with the age of the stream. Sums use decimals rather
than doubles so that a retraction cancels the original value exactly.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clusterframe.functions.arrays import to_matrix
from clusterframe.functions.vectors import collect_vector
from clusterframe.model import Centroids, centroid_frame, model_dim
from clusterframe.plans.saved_model import RecordModel
from clusterframe.streaming.sinks import (
    publish_after_each_batch,
    use_rocksdb_state_store,
)

# Number of consecutive connection ids per state entry. Grouping amortizes Python call overhead.
_CONNECTIONS_PER_ENTRY = 64

# Values are summed in magnitude bands of this many bits, so that any double fits in a decimal.
_BAND_BITS = 32


def stream_cluster_means(
    messages: DataFrame, model: RecordModel, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish (cluster_id, n, mean_vector) computed from the latest message per connection."""
    layout = _message_dtype(model_dim(model.centroids))
    deltas = (
        model.assign(messages)
        .selectExpr(
            "conn_id",
            "timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', received_at) AS received_at",
            "msg_id",
            "cluster_id",
            "features",
        )
        .mapInArrow(
            partial(_pack_latest_messages, layout), "entry long, messages binary"
        )
        .groupBy("entry")
        .applyInPandasWithState(
            lambda _, batches, state: _update_state_and_emit_deltas(
                layout, batches, state
            ),
            "cluster_id long, sign long, features array<double>",
            "messages binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    finalize = partial(_compute_means, model.centroids)
    with use_rocksdb_state_store(messages.sparkSession):
        return publish_after_each_batch(_exact_sums(deltas), output, interval, finalize)


def _exact_sums(deltas: DataFrame) -> DataFrame:
    """Aggregate signed counts and sums by cluster, dimension and magnitude band."""
    band = f"int(least(log2(abs(value) + 1), 1023) / {_BAND_BITS})"
    units = f"try_cast(value / pow(2, {_BAND_BITS} * band) AS decimal(24, 14))"
    return (
        deltas.select(
            "cluster_id", "sign", posexplode("features").alias("dim", "value")
        )
        .withColumn("band", expr(band))
        .groupBy("cluster_id", "dim", "band")
        .agg(
            F.sum("sign").alias("n"),
            expr(f"sum(if(sign > 0, {units}, -{units})) AS units"),
        )
    )


def _compute_means(centroids: Centroids | DataFrame, sums: DataFrame) -> DataFrame:
    """Compute each cluster's size and mean vector from the output of `_exact_sums`."""
    total = expr(f"sum(double(units) * pow(2, {_BAND_BITS} * band))")
    means = (
        sums.groupBy("cluster_id", "dim")
        .agg(F.sum("n").alias("n"), try_divide(total, F.sum("n")).alias("mean"))
        .where("n > 0")
        .groupBy("cluster_id", "n")
        .agg(collect_vector("mean").alias("mean_vector"))
    )
    clusters = centroid_frame(sums.sparkSession, centroids).select("cluster_id")
    return clusters.join(means, "cluster_id", "left").fillna(0, "n")


def _message_dtype(dim: int) -> np.dtype:
    int_fields = [
        (name, np.int64) for name in ("conn_id", "received_at", "msg_id", "cluster_id")
    ]
    return np.dtype([*int_fields, ("features", np.float64, (dim,))])


def _newest(messages: np.ndarray) -> np.ndarray:
    """Return the latest message for each connection, sorted by connection id."""
    order = np.lexsort(
        (messages["msg_id"], messages["received_at"], messages["conn_id"])
    )
    ordered = messages[order]
    return ordered[np.append(ordered["conn_id"][:-1] != ordered["conn_id"][1:], True)]


def _pack_latest_messages(
    layout: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the latest messages by state key. A hot connection shuffles one message per batch."""
    for batch in batches:
        messages = np.empty(batch.num_rows, layout)
        for name in layout.names[:-1]:
            messages[name] = batch[name].to_numpy()
        messages["features"] = to_matrix(batch["features"], finite=False)
        messages = _newest(messages)
        state_keys = messages["conn_id"] // _CONNECTIONS_PER_ENTRY
        unique_keys, starts = np.unique(state_keys, return_index=True)
        packed = [part.tobytes() for part in np.split(messages, starts[1:])]
        yield pa.record_batch({"entry": unique_keys, "messages": packed})


def _update_state_and_emit_deltas(
    layout: np.dtype, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert messages into one state entry and emit additions (+1) and retractions (-1)."""
    previous = current = np.frombuffer(state.get[0] if state.exists else b"", layout)
    for batch in batches:
        current = _newest(
            np.frombuffer(b"".join([current.tobytes(), *batch["messages"]]), layout)
        )
    added = current[~np.isin(current["msg_id"], previous["msg_id"])]
    if not len(added):
        return
    state.update((current.tobytes(),))
    removed = previous[~np.isin(previous["msg_id"], current["msg_id"])]
    deltas = np.concatenate([added, removed])
    yield pd.DataFrame(
        {
            "cluster_id": deltas["cluster_id"],
            "sign": np.repeat([1, -1], [len(added), len(removed)]),
            "features": list(deltas["features"]),
        }
    )
