"""Pack batches of points into compressed table rows and unpack them as matrices."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from clusterframe.errors import require
from clusterframe.functions.arrays import to_matrix
from clusterframe.functions.clouds import SHELLS, PointCloud
from clusterframe.functions.coded import DictionaryEncodedMatrix
from clusterframe.functions.tallies import VectorWeights, shell_totals

# Default group ID, used for all points when no group column is given.
WHOLE_TABLE = 0

BLOCK_SCHEMA = (
    "group long, size long, dim long, dtype string, n_vectors long, n_patches long, ids binary, "
    "weights binary, places binary, vectors binary, pivots binary, starts binary, radii binary, "
    "shells binary, squares binary, coded_values binary, kept binary"
)

# Maximum number of points and coordinates per block. Larger blocks produce tighter patches.
_BLOCK_ROWS = 1 << 16
_BLOCK_VALUES = 1 << 21
_CODEC = "lz4_raw"

# Transforms a batch of points (e.g. rescales them) before it is passed to `pack_batches`.
BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True, eq=False)
class Block:
    """Points from one group. `places` maps each point to its deduplicated vector in `cloud`.

    `notes` holds optional annotations that an earlier scan attached to the block.
    """

    group: int
    ids: np.ndarray
    weights: np.ndarray
    places: np.ndarray
    cloud: PointCloud
    shells: np.ndarray
    notes: pa.RecordBatch | None

    @cached_property
    def vectors(self) -> np.ndarray:
        """The vector matrix, with one row per point."""
        return self.vectors_of(slice(None))

    @cached_property
    def loads(self) -> VectorWeights:
        """Point counts and total weights per vector for the whole block, with shell totals."""
        return self.loads_of(slice(None))._replace(shells=self.shells)

    def loads_of(self, point_indices: np.ndarray | slice) -> VectorWeights:
        """Return the point count and total weight per vector for the selected points."""
        vector_indices = self.places[point_indices]
        n_vectors = len(self.cloud.vectors)
        sums = (
            np.bincount(vector_indices, weights, n_vectors)
            for weights in (None, self.weights[point_indices])
        )
        return VectorWeights(*(total.astype(np.float64, copy=False) for total in sums))

    def vectors_of(self, point_indices: np.ndarray | slice) -> np.ndarray:
        """Return the vectors of the selected points."""
        return self.cloud.vectors[self.places[point_indices]]


def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the `vector` column and the optional `id`, `weight`, `group` and `kept` columns.

    The output rows follow `BLOCK_SCHEMA`.
    """
    for batch in _coalesce_batches(batches):
        points = to_matrix(batch["vector"])
        ids = _column(batch, "id", 0)
        weights = _column(batch, "weight", 1.0)
        max_rows = max(1, min(_BLOCK_ROWS, _BLOCK_VALUES // points.shape[1]))
        for group, rows in _split_groups_into_blocks(
            _column(batch, "group", WHOLE_TABLE), max_rows
        ):
            cloud, vector_indices = PointCloud.of(
                points if len(rows) == len(points) else points[rows]
            )
            encoded = DictionaryEncodedMatrix.of(cloud.vectors)
            vectors = encoded.codes if encoded else _downcast_if_lossless(cloud.vectors)
            row = {
                "group": group,
                "size": len(rows),
                "dim": vectors.shape[1],
                "dtype": vectors.dtype.name,
                "n_vectors": len(vectors),
                "n_patches": len(cloud.pivots),
            }
            arrays = {
                "ids": ids[rows],
                "weights": weights[rows],
                "places": vector_indices.astype(np.uint16),
                "vectors": vectors,
                "pivots": cloud.pivots,
                "starts": cloud.starts,
                "radii": cloud.radii,
                "shells": shell_totals(
                    cloud, np.bincount(vector_indices, weights[rows])
                ),
                "squares": cloud.squares,
            }
            for name, values in arrays.items():
                row[name] = pa.compress(values.ravel(), _CODEC, asbytes=True)
            row["coded_values"] = encoded.values.tobytes() if encoded else b""
            passthrough = (
                _serialize(batch["kept"].take(rows))
                if "kept" in batch.schema.names
                else b""
            )
            yield pa.RecordBatch.from_pylist([row | {"kept": passthrough}])


def pack_variants(
    variants: Sequence[BatchTransform], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply each transform in `variants` to the batches and pack the results."""
    for batch in _coalesce_batches(batches):
        for transform in variants:
            yield from pack_batches(iter([transform(batch)]))


def unpack(row: dict) -> Block:
    """Deserialize one `BLOCK_SCHEMA` row into a `Block`."""
    size = row["size"]
    dim = row["dim"]
    n_patches = row["n_patches"]

    def decompress_array(name: str, dtype: str, n_values: int) -> np.ndarray:
        n_bytes = n_values * np.dtype(dtype).itemsize
        return np.frombuffer(pa.decompress(row[name], n_bytes, _CODEC), dtype)

    vectors = decompress_array("vectors", row["dtype"], row["n_vectors"] * dim).reshape(
        -1, dim
    )
    dictionary = np.frombuffer(row["coded_values"], np.float64).copy()
    cloud = PointCloud(
        (
            DictionaryEncodedMatrix(dictionary, vectors)
            if len(dictionary)
            else vectors.astype(np.float64, copy=False)
        ),
        decompress_array("squares", "float64", row["n_vectors"]),
        decompress_array("pivots", "float64", n_patches * dim).reshape(-1, dim),
        decompress_array("starts", "int64", n_patches + 1),
        decompress_array("radii", "float64", n_patches * SHELLS).reshape(-1, SHELLS),
    )
    return Block(
        row["group"],
        decompress_array("ids", "int64", size),
        decompress_array("weights", "float64", size),
        decompress_array("places", "uint16", size).astype(np.intp),
        cloud,
        decompress_array("shells", "float64", n_patches * SHELLS * (1 + dim)).reshape(
            -1, 1 + dim
        ),
        _deserialize(row["notes"]) if row.get("notes") else None,
    )


def unpack_passthrough_columns(row: dict) -> pa.RecordBatch:
    """Deserialize the passthrough columns stored alongside a packed row's points."""
    return _deserialize(row["kept"])


def with_notes(
    note: Callable[[Block], dict[str, np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append a `notes` column with the result of `note` per block, replacing any existing one."""
    for batch in filter(len, batches):
        annotations = (note(unpack(row)) for row in iter_packed_rows(iter([batch])))
        notes = [
            _serialize(pa.record_batch(arrays).to_struct_array()) if arrays else b""
            for arrays in annotations
        ]
        other_cols = [name for name in batch.schema.names if name != "notes"]
        yield batch.select(other_cols).append_column(
            "notes", pa.array(notes, batch["ids"].type)
        )


def iter_packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield packed rows as dicts, exposing binary values as zero-copy Arrow buffers."""
    for batch in batches:
        for scalars in zip(*batch.columns):
            yield {
                name: (
                    scalar.as_buffer()
                    if pa.types.is_binary(scalar.type)
                    else scalar.as_py()
                )
                for name, scalar in zip(batch.schema.names, scalars)
            }


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches as long as their coordinates fit in one block."""
    pending, pending_values = [], 0
    for batch in filter(len, batches):
        batch_values = len(batch["vector"].flatten())
        if pending and pending_values + batch_values > _BLOCK_VALUES:
            yield _concat_batches(pending)
            pending, pending_values = [], 0
        pending.append(batch)
        pending_values += max(batch_values, batch.nbytes // 16)
    if pending:
        yield _concat_batches(pending)


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.concat_batches(batches) if len(batches) > 1 else batches[0]


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Downcast the vectors to float32 if that is lossless, as it is for most stored embeddings."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return downcast if (downcast == vectors).all() else vectors


def _split_groups_into_blocks(
    groups: np.ndarray, max_rows: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Split each group's row indices evenly into the fewest blocks of at most `max_rows` rows."""
    for group in np.unique(groups):
        group_rows = np.flatnonzero(groups == group)
        for rows in np.array_split(group_rows, -(-len(group_rows) // max_rows)):
            yield group, rows


def _column(batch: pa.RecordBatch, name: str, default: float) -> np.ndarray:
    if name not in batch.schema.names:
        return np.full(batch.num_rows, default)
    require(batch[name].null_count == 0, f"found a point whose {name} is null")
    return batch[name].to_numpy()


def _serialize(columns: pa.StructArray) -> bytes:
    batch = pa.RecordBatch.from_struct_array(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize(stream: pa.Buffer) -> pa.RecordBatch:
    # Copy the bytes: Arrow needs aligned memory, and a value sliced from a column may be unaligned.
    return pa.ipc.open_stream(bytes(stream)).read_next_batch()
