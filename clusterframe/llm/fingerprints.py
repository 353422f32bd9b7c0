"""SimHash fingerprints (Charikar, 2002) and Hamming radius search (Manku, 2007).

Only built-in Spark functions are used; no Python runs on the executors.

The bits are split into more blocks than the radius, so two fingerprints within the radius match
exactly on some number of blocks. Each combination of that many blocks gets a hash table keyed by
their bits, which is equivalent to permuting them to the front. Only fingerprints with equal keys
are compared, and each pair is counted in the first table where it collides. Identical fingerprints
are deduplicated beforehand, and skewed keys are split into tiles.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    forall,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from clusterframe.errors import require
from clusterframe.llm.support.scopes import tidy
from clusterframe.llm.support.skew import (
    salted_join,
    with_group_representatives,
    replicate_to_tiles,
)
from clusterframe.llm.support.tables import (
    column,
    ensure_materialized,
    stored,
    text_or_empty,
)

BITS = 64

# Longer words are rarer and more informative, so words are weighted by length, up to this cap.
_MAX_WORD_WEIGHT = 12

# Small enough that the summed weights fit in a byte and the JVM will compile the generated method.
_WORDS_PER_PARTIAL_SUM = 6
_BYTE_LSB_MASK = 0x0101010101010101

# The number of tables grows steeply with the radius and with the number of blocks per key.
_MAX_RADIUS = 8
_MAX_KEY_BLOCKS = 5


def simhash(
    docs: DataFrame, key_cols: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """Return `(*key_cols, fingerprint)` with the 64-bit SimHash of each text, as a long.

    The terms of a text are its distinct lowercased words. Each term adds its weight to the bits set
    in its hash and subtracts it from the others. A fingerprint bit is set only if its sum is
    strictly positive. The fingerprint depends only on the text, and is 0 for null or blank text.

    Rows with the same keys and text are deduplicated; null keys are treated as ordinary values.
    Other columns are ignored, and empty input gives empty output. Weights are aggregated map-side,
    so only one row per document is shuffled.
    """
    keys = [f"key_{i}" for i in range(len(key_cols))]
    texts = docs.select(*map(column, key_cols), text_or_empty(text_col)).toDF(
        *keys, "text"
    )
    words = array_distinct(split(lower("text"), r"\s"))
    tokenized = texts.select(
        *keys, xxhash64("text").alias("digest"), words.alias("words")
    )
    sums = (
        f"sum(shiftright(tally_{bit % 8}, {bit // 8 * 8}) & 255)" for bit in range(BITS)
    )
    bits = (
        f"shiftleft(bigint(2 * {expr} > sum(weight)), {bit})"
        for bit, expr in enumerate(sums)
    )
    hashed = (
        _partial_bit_sums(tokenized)
        .groupBy(*keys, "digest")
        .agg(F.expr(" | ".join(bits)))
    )
    return hashed.drop("digest").toDF(*key_cols, "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(left.bitwiseXOR(right))


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of equal bits: 1 if identical, about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / BITS


@tidy
def close_fingerprints(
    prints: DataFrame, radius: int = 3, block_rows: int = 256
) -> DataFrame:
    """Return `(fingerprint, other, distance)` for pairs of distinct fingerprints within `radius`.

    Each pair appears once, with `fingerprint < other`. Duplicates are not expanded into pairs; join
    back to `prints` to get the documents. Null fingerprints and other columns are ignored. Each
    side of a tile has about `block_rows` rows.
    """
    groups = stored(
        _group_by_fingerprint(prints.select(lit(0).alias("id"), "fingerprint"))
    )
    neighbours = _find_neighbours(groups, radius, block_rows)
    pairs = neighbours.select(
        "fingerprint", explode("neighbours.fingerprint").alias("other")
    )
    distance = hamming_distance(col("fingerprint"), col("other"))
    return pairs.filter("fingerprint < other").withColumn("distance", distance)


@tidy
def with_neighbours(
    prints: DataFrame, radius: int = 3, id_col: str = "doc_id", block_rows: int = 256
) -> DataFrame:
    """Add `n_near` and `first_near_id` to `prints`, replacing any columns with those names.

    `n_near` counts the other rows whose `fingerprint` differs in at most `radius` bits, and
    `first_near_id` is the minimum id among those rows and the row itself. Pairs are never exploded
    into rows. Duplicate rows count each other, a null id is counted but is never the minimum, and a
    null fingerprint has no neighbours. All rows are kept, and empty input gives empty output.
    """
    cols = [
        name
        for name in prints.columns
        if name.lower() not in ("n_near", "first_near_id")
    ]
    projection = column(id_col).cast("long"), "fingerprint", struct(*map(column, cols))
    rows = (
        ensure_materialized(prints).select(*projection).toDF("id", "fingerprint", "row")
    )
    groups = stored(_group_by_fingerprint(rows))
    neighbour_stats = _find_neighbours(groups, radius, block_rows).select(
        "fingerprint",
        aggregate("neighbours.copies", lit(0).cast("long"), lambda acc, x: acc + x),
        array_min("neighbours.first"),
    )
    totals = groups.union(neighbour_stats).groupBy("fingerprint")
    totals = totals.agg(F.sum("copies").alias("copies"), F.min("first").alias("first"))
    return salted_join(rows, totals, "fingerprint", "id", "left").selectExpr(
        "row.*",
        "coalesce(copies - 1, 0) AS n_near",
        "coalesce(first, id) AS first_near_id",
    )


def table_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return each table's key bitmask, wide enough where possible to limit random collisions."""
    require(0 <= radius <= _MAX_RADIUS, f"radius must lie between 0 and {_MAX_RADIUS}")
    key_blocks = 1
    while key_blocks < _MAX_KEY_BLOCKS:
        if BITS // (radius + key_blocks) * key_blocks >= num_fingerprints.bit_length():
            break
        key_blocks += 1
    num_blocks = radius + key_blocks
    blocks = [
        sum(1 << bit for bit in range(i, BITS, num_blocks)) for i in range(num_blocks)
    ]
    masks = (sum(subset) for subset in combinations(blocks, key_blocks))
    return [int.from_bytes(mask.to_bytes(BITS // 8), signed=True) for mask in masks]


def _partial_bit_sums(tokenized: DataFrame) -> DataFrame:
    """Return one row of packed per-bit weight sums for each chunk of `words`.

    Computing 64 sums for every word would dominate the runtime. `weight` is the chunk's total
    weight, and byte `b` of `tally_s` is the weight of the words whose hash has bit `8 * b + s` set.
    """
    keys = tokenized.drop("words").columns
    slots = range(_WORDS_PER_PARTIAL_SUM)
    # Use explode_outer: for explode, Spark infers a filter that would tokenize every text twice.
    starts = explode_outer(
        sequence(lit(0), size("words") - 1, lit(_WORDS_PER_PARTIAL_SUM))
    )
    words = [f"coalesce(get(words, start + {slot}), '')" for slot in slots]
    terms = tokenized.withColumn("start", starts).selectExpr(
        *keys,
        *(f"xxhash64({words[slot]}) AS hash_{slot}" for slot in slots),
        *(
            f"least(length({words[slot]}), {_MAX_WORD_WEIGHT}L) AS weight_{slot}"
            for slot in slots
        ),
    )

    def build_sum_expr(shift: int) -> str:
        exprs = (
            f"((hash_{slot} >> {shift}) & {_BYTE_LSB_MASK}) * weight_{slot}"
            for slot in slots
        )
        return f"{' + '.join(exprs)} AS tally_{shift}"

    weight = " + ".join(f"weight_{slot}" for slot in slots)
    return terms.selectExpr(
        *keys, f"{weight} AS weight", *map(build_sum_expr, range(8))
    )


def _group_by_fingerprint(rows: DataFrame) -> DataFrame:
    """Return the row count (`copies`) and minimum id (`first`) of each non-null fingerprint."""
    grouped = rows.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    return grouped.agg(count("*").alias("copies"), F.min("id").alias("first"))


def _find_neighbours(groups: DataFrame, radius: int, block_rows: int) -> DataFrame:
    """Return `(fingerprint, neighbours)`, listing the other fingerprint groups within `radius`.

    A fingerprint can have several rows; each of its neighbours appears in exactly one of them.
    """
    mask_literals = ", ".join(
        f"{mask}L" for mask in table_masks(radius, groups.count())
    )
    masks = F.expr(f"array({mask_literals})")
    entries = groups.select("*", posexplode(masks).alias("table", "mask")).selectExpr(
        "struct(`table`, fingerprint & mask AS bits) AS key",
        "fingerprint AS id",
        "copies",
        "first",
    )
    num_blocks = ceil(col("size") / block_rows)
    salted = with_group_representatives(entries, "key").withColumn(
        "block", pmod(xxhash64("id"), num_blocks)
    )
    member = struct(col("id").alias("fingerprint"), "copies", "first", "block")
    tiles = replicate_to_tiles(salted, num_blocks, leading=num_blocks).groupBy(
        "key", "low", "high"
    )
    tiles = tiles.agg(collect_list(member).alias("members"))

    def is_neighbour(other: Column) -> Column:
        diff_bits = other.fingerprint.bitwiseXOR(col("own.fingerprint"))
        earlier_masks = F.slice(masks, 1, col("key.table"))
        return (
            bit_count(diff_bits).between(1, radius)
            & ((other.block != col("own.block")) | (col("low") == col("high")))
            & forall(earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) != 0)
        )

    members = tiles.withColumn("own", explode("members"))
    return members.select(
        "own.fingerprint", F.filter("members", is_neighbour).alias("neighbours")
    )
