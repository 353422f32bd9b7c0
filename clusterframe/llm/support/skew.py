"""Skew-resistant joins and aggregations for data with hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Salt buckets per key, one per bit of a long. Adaptive query execution may split a hot key further.
_NUM_SALTS = 64


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup` on `key`, salting the join key with a hash of `salt_col`.

    Each `lookup` row is replicated only for the salts that occur with its key.
    """
    salted = rows.withColumn("salt", _salt(salt_col))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")


def with_group_aggregates(
    rows: DataFrame, key: str, salt_col: str, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add per-group `aggregates` to `rows`, keeping only the groups that satisfy `having`.

    This acts as a window partitioned by `key`, with each group salted by `salt_col` to avoid skew.
    """
    salted = rows.withColumn("salt", _salt(salt_col))
    groups = salted.groupBy(key).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
        bit_or(expr("shiftleft(1L, salt)")).alias("salts"),
    )
    used_salts = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda salt: getbit("salts", salt) == 1
    )
    salted_groups = groups.filter(having).select(
        key, *aggregates, explode(used_salts).alias("salt")
    )
    return salted.join(salted_groups, [key, "salt"]).drop("salt")


def with_group_representatives(members: DataFrame, key: str) -> DataFrame:
    """Return `(key, id)` rows that share a key, with each group's minimum id (`hub`) and `size`."""
    return with_group_aggregates(
        members, key, "id", "size > 1", hub=F.min("id"), size=count("*")
    )


def replicate_to_tiles(
    rows: DataFrame, num_blocks: Column, leading: Column
) -> DataFrame:
    """Replicate each row to every tile, or block pair `(low, high)`, that includes its `block`.

    A group has `num_blocks` blocks. The first `leading` are paired with every block, including
    themselves; the rest are not paired with each other. A tile holds at most two blocks,
    regardless of group size.
    """
    block = col("block")
    num_partners = when(block < leading, num_blocks).otherwise(leading)
    paired = rows.withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
    tile_cols = {"low": least(block, "partner"), "high": greatest(block, "partner")}
    return paired.withColumns(tile_cols).drop("partner")


def _salt(col_name: str) -> Column:
    return pmod(xxhash64(col_name), lit(_NUM_SALTS)).cast("int")
