"""Deterministic random values derived from a seed, a namespace and the row id.

`rand()` varies with partitioning and task retries. A hash of the id does not, so a lost partition
is recomputed with the same values and a given seed produces the same result regardless of the
table's physical layout. The Column and NumPy implementations return identical values.
"""

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from clusterframe.errors import require
from clusterframe.functions.vectors import quoted, vector_by_axis

DEFAULT_SEED = 42

# The five XXH64 primes, and the initial seed used by Spark's xxhash64.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
_SPARK_HASH_SEED = 42

_DRAW_BITS = 52


def derive_seed(seed: int, *namespace: object) -> int:
    """Derive a seed whose random values are independent of those in any other namespace."""
    key = ":".join(str(part) for part in (seed, *namespace))
    return int.from_bytes(hashlib.blake2b(key.encode(), digest_size=8).digest()) >> 1


def require_ids(rows: DataFrame, id_col: str) -> None:
    """Validate that `id_col` is an integer column. Duplicate ids get the same random values."""
    require(
        id_col in rows.columns
        and isinstance(rows.schema[id_col].dataType, IntegralType),
        f"random draws need a unique integer id, which column {id_col!r} is not; "
        "xxhash64 of the table's key makes one",
    )


def uniform(id_col: str, seed: int) -> Column:
    """Return one uniform random value per row, in the open interval (0, 1)."""
    return expr(_uniform_sql(id_col, seed))


def sample_rows(rows: DataFrame, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Return a Bernoulli sample that includes each row with probability `fraction`."""
    require(0 < fraction <= 1, f"fraction must be in (0, 1], not {fraction}")
    if fraction == 1:
        return rows
    require_ids(rows, id_col)
    return rows.filter(uniform(id_col, seed) < fraction)


def normal_vector(id_col: str, dim: int, seed: int) -> Column:
    """Return `dim` independent standard normal values per row, using the Box-Muller transform."""

    def normal_sql(axis: str) -> str:
        radius, angle = (
            _uniform_sql(id_col, derive_seed(seed, key), axis) for key in ("r", "phi")
        )
        return f"sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle})"

    return vector_by_axis(dim, normal_sql)


def uniform_array(ids: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """Compute `uniform` in NumPy for a batch of ids. A column of seeds gives one row per seed."""
    seed_hash = _hash_longs(
        np.array(seed, np.int64, ndmin=1), np.array([_SPARK_HASH_SEED], np.uint64)
    )
    return ((_hash_longs(ids, seed_hash) >> (64 - _DRAW_BITS)) + 0.5) / 2**_DRAW_BITS


def _uniform_sql(id_col: str, seed: int, *extra_keys: str) -> str:
    keys = ", ".join([f"{seed}L", *extra_keys, f"bigint({quoted(id_col)})"])
    return f"((shiftrightunsigned(xxhash64({keys}), {64 - _DRAW_BITS}) + 0.5D) / {2**_DRAW_BITS}D)"


def _hash_longs(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    lane = _rotate_left(values.view(np.uint64) * _PRIME_2, 31) * _PRIME_1
    mixed = _rotate_left((seed + _PRIME_5 + 8) ^ lane, 27) * _PRIME_1 + _PRIME_4
    mixed = (mixed ^ (mixed >> 33)) * _PRIME_2
    mixed = (mixed ^ (mixed >> 29)) * _PRIME_3
    return mixed ^ (mixed >> 32)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
