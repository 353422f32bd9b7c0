"""Exact prefix filtering on the rarest shingles of each document (Xiao, Wang, Lin and Yu, 2008).

All shingle sets are sorted in the same global order, rarest first. The overlap of two documents is
bounded by the number of shingles each has left from their first common shingle on. In a posting
`(shingle, id, size, reach)`, `reach` is therefore the maximum size of a document that can still
meet the similarity threshold if this is their first common shingle. Beyond a short prefix, no
document can. Boilerplate shingles from page templates sort last and rarely produce postings.

Two documents are a candidate pair if, for some shingle, each one's size is within the other's
`reach`. Candidate pairs are never materialized: they are checked as star edges first, and the
unresolved ones are compared in tiles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    pmod,
    struct,
    when,
    xxhash64,
)

from clusterframe.llm.support.batches import (
    Batches,
    repartition_by_keys,
    flat,
    map_cogroups,
    map_groups,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from clusterframe.llm.support.skew import salted_join, with_group_aggregates
from clusterframe.llm.support.tables import stored

# Fixed per-document overhead in a tile, measured in shingles.
_DOCUMENT_WEIGHT = 1024


def build_prefix_postings(
    shingle_sets: DataFrame, least: Fraction, num_tasks: int
) -> DataFrame:
    """Build the prefix postings of `(lot, id, shingles)` rows that could match another document.

    `least` is the similarity threshold. A `lot` is a chunk of documents that fits in one task.
    Shingle counts are pre-aggregated per chunk, which saves more work when its documents are similar.
    """
    chunk_counts = map_groups(
        shingle_sets,
        ["lot"],
        _count_chunk_shingles,
        "lot long, shingle long, n long",
        num_tasks,
    )
    cross_chunk_counts = with_group_aggregates(
        chunk_counts, "shingle", "lot", "lots > 1", lots=count("*"), total=F.sum("n")
    )
    postings = map_cogroups(
        repartition_by_keys(shingle_sets, ["lot"], num_tasks),
        repartition_by_keys(
            cross_chunk_counts.select("lot", "shingle", "total"), ["lot"], num_tasks
        ),
        ["lot"],
        partial(_emit_prefix_postings, least=least),
        "shingle long, id long, size long, reach long",
    )
    with_bounds = with_group_aggregates(
        stored(postings),
        "shingle",
        "id",
        "best.size <= best.reach",
        best=_least_restrictive_posting(),
    )
    return with_bounds.filter(_passes_length_filter("best")).drop("best")


def cross_component_postings(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return postings whose shingle spans multiple components, adding `part` and `hub` columns.

    `part` is the posting's component. `hub` is the shingle's posting with the largest
    `reach - size`: the document that differs least from the group's shared content, and so the
    most likely to be similar to the others.
    """
    component = coalesce("component", "id").alias("part")
    labeled = postings.join(labels, "id", "left").select(
        "shingle", "id", "size", "reach", component
    )
    slack = (col("reach") - col("size")).alias("spare")
    hub = F.max(struct(slack, "id", "size", "reach", "part"))
    spans_components = F.min("part") != F.max("part")
    return with_group_aggregates(
        labeled, "shingle", "id", "mixed", mixed=spans_components, hub=hub
    ).drop("mixed")


def star_edges(postings: DataFrame) -> DataFrame:
    """Return candidate `(id, hub)` edges from the output of `cross_component_postings`."""
    is_hub_candidate = (col("part") != col("hub.part")) & _passes_length_filter("hub")
    return postings.filter(is_hub_candidate).select("id", col("hub.id").alias("hub"))


def tile_members(postings: DataFrame, block_shingles: int) -> DataFrame:
    """Assign documents to tiles that cover all candidate pairs in `cross_component_postings`.

    Returns `(low, high, block, id, part)`. Each document belongs to one block of related documents
    and is replicated once for every block that may contain one of its candidates. Members of a
    shingle's largest component are not paired with each other.
    """
    component_sizes = postings.groupBy("shingle", "part").count()
    largest_components = component_sizes.groupBy("shingle").agg(
        F.max(struct("count", "part")).part.alias("main")
    )
    rows = stored(
        salted_join(postings.drop("hub"), largest_components, "shingle", "id")
    )
    rows = stored(rows.join(_blocks(rows, block_shingles), "id"))

    is_outside_largest = col("part") != col("main")
    block_stats = rows.groupBy(
        "shingle", col("block").alias("partner"), is_outside_largest.alias("of_strays")
    )
    single_component = when(F.min("part") == F.max("part"), F.min("part"))
    block_stats = block_stats.agg(
        _least_restrictive_posting().alias("best"), single_component.alias("sole_part")
    )
    joined = salted_join(rows, block_stats.filter("of_strays"), "shingle", "id").union(
        salted_join(
            rows.filter(is_outside_largest),
            block_stats.filter("NOT of_strays"),
            "shingle",
            "id",
        )
    )
    candidates = joined.filter(
        _passes_length_filter("best") & ~col("part").eqNullSafe(col("sole_part"))
    )
    tile_key = F.least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    return candidates.select(*tile_key, "block", "id", "part").distinct()


def fits_one_block(
    num_documents: int, total_shingles: int, block_shingles: int
) -> bool:
    """Return whether the shingles plus the per-document overhead fit in a single block."""
    return total_shingles + num_documents * _DOCUMENT_WEIGHT <= block_shingles


def single_tile_members(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign all `docs` to one tile. Use instead of `tile_members` when `fits_one_block` is true."""
    tile_exprs = (f"0L AS {name}" for name in ("low", "high", "block"))
    return docs.join(labels, "id", "left").selectExpr(
        *tile_exprs, "id", "coalesce(component, id) part"
    )


def _least_restrictive_posting() -> Column:
    """Aggregate a group of postings to its loosest bounds: minimum `size` and maximum `reach`."""
    return struct(F.min("size").alias("size"), F.max("reach").alias("reach"))


def _passes_length_filter(other_col: str) -> Column:
    return expr(f"size <= {other_col}.reach AND {other_col}.size <= reach")


def _blocks(rows: DataFrame, block_shingles: int) -> DataFrame:
    """Return `(id, block)`, with separate blocks for a large component and its outside candidates."""
    group_key = xxhash64(F.min("main"), F.min("main") == col("part")).alias("home")
    docs = rows.groupBy("id", "part").agg(
        group_key, (F.max("size") + _DOCUMENT_WEIGHT).alias("weight")
    )
    with_block_counts = with_group_aggregates(
        docs, "home", "id", blocks=ceil(F.sum("weight") / block_shingles)
    )
    return with_block_counts.select(
        "id", xxhash64("home", pmod(xxhash64("id"), "blocks")).alias("block")
    )


def _count_chunk_shingles(batches: Batches) -> Iterator[tuple]:
    chunk = pa.concat_batches(list(batches))
    shingles, counts = np.unique(flat(chunk["shingles"]), return_counts=True)
    yield pa.repeat(chunk["lot"][0], len(shingles)), shingles, counts


def _emit_prefix_postings(
    lot: pa.RecordBatch, spread: pa.RecordBatch, least: Fraction
) -> Iterator[tuple]:
    """Yield one chunk's prefix postings. `spread` holds the global counts of cross-chunk shingles."""
    shingles, codes = np.unique(flat(lot["shingles"]), return_inverse=True)
    counts = np.bincount(codes)
    counts[np.searchsorted(shingles, spread["shingle"].to_numpy())] = spread[
        "total"
    ].to_numpy()
    frequency_order = np.argsort(counts, stable=True)

    offsets = lengths_to_offsets(lot["shingles"].value_lengths().to_numpy())
    row_indices = offsets_to_row_indices(offsets)
    ranks = np.sort(
        row_indices * len(shingles) + np.argsort(frequency_order)[codes]
    ) % len(shingles)
    codes = frequency_order[ranks]
    sizes = np.diff(offsets)[row_indices]
    remaining = offsets[row_indices + 1] - np.arange(len(row_indices))
    max_match_sizes = (
        remaining * (least.numerator + least.denominator) // least.numerator - sizes
    )
    emit_mask = (max_match_sizes * least.denominator >= sizes * least.numerator) & (
        counts[codes] > 1
    )
    yield shingles[codes[emit_mask]], lot["id"].take(row_indices[emit_mask]), sizes[
        emit_mask
    ], max_match_sizes[emit_mask]
