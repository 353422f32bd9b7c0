"""Near-duplicate document detection using MinHash, with star-shaped candidate edges.

1. Documents with identical shingle sets are linked to the smallest id, their representative.
2. Sketches are split into bands. In a bucket of equal bands, every member gets one candidate edge
   to the hub, the bucket's smallest id: `n - 1` edges rather than all pairs. Candidates are
   verified against the full shingle sets.
3. A member that does not match the hub may still match another member, so buckets that still span
   several components go through `prefix_filter`, which has no false negatives. Its candidates get
   a second round of star edges, around better hubs, and the few that remain are compared in tiles.
   The filter is skipped if all unresolved members already fit in one block.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    pmod,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from clusterframe.errors import require
from clusterframe.functions.arrays import from_matrix
from clusterframe.llm.prefix_filter import (
    cross_component_postings,
    fits_one_block,
    build_prefix_postings,
    single_tile_members,
    star_edges,
    tile_members,
)
from clusterframe.llm.sketches import (
    MinHashSketcher,
    band_keys,
    intersection_sizes,
    rows_per_band,
    shingle_sets,
)
from clusterframe.llm.support.batches import (
    Batches,
    to_list_array,
    map_groups,
    map_partitions,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from clusterframe.llm.support.components import (
    connected_components,
    label_local_components,
)
from clusterframe.llm.support.scopes import tidy
from clusterframe.llm.support.skew import (
    salted_join,
    with_group_aggregates,
    with_group_representatives,
)
from clusterframe.llm.support.tables import (
    column,
    count_parts,
    ensure_materialized,
    stored,
    estimate_num_tasks,
    select_texts,
)

_BATCH_BYTES = 1 << 20
_TASK_BYTES = 8 << 20

# A chunk of documents holds about this many bucket pieces, which balances chunk sizes.
_PIECES_PER_CHUNK = 4


@tidy
def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    miss: float = 1e-4,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Cluster near-duplicates and return `(id_col, n_shingles, component_id, kept)` for every row.

    Documents are linked if the Jaccard similarity of their full shingle sets is at least
    `threshold`. `component_id` is the smallest id in the connected component, and rows with that id
    are `kept`. A pair at the threshold shares no bucket with probability `miss`; there is no other
    source of false negatives. Each side of a tile holds about `block_shingles` shingles.

    A text with fewer than `shingle_words` words forms one shingle. A row whose text is null or has
    no words, or whose id is null, is never linked and is kept. Rows that share an id form one node
    of the graph. Other columns are ignored, and empty input gives an empty result.
    """
    require(
        0 < threshold <= 1 and shingle_words >= 1,
        "threshold or shingle_words is out of range",
    )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts(
        ensure_materialized(docs.select(column(id_col), column(text_col))),
        id_col,
        text_col,
    )
    sketch_fn = partial(
        _compute_sketches, length=shingle_words, rows=rows_per_band(threshold, miss)
    )
    schema = "id long, n_shingles long, digest binary, bands array<long>"
    sketches = stored(map_partitions(texts, sketch_fn, schema))

    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    duplicate_edges = with_group_representatives(
        valid_sketches.select("digest", "id"), "digest"
    ).select("id", "hub")
    by_digest = valid_sketches.groupBy("digest")
    representatives = by_digest.agg(
        F.min("id").alias("id"), first("bands").alias("bands")
    )
    buckets = stored(
        with_group_representatives(
            representatives.select("id", explode("bands").alias("bucket")), "bucket"
        )
    )

    candidates = texts.join(buckets.select("id").distinct(), "id")
    shingle_fn = partial(_build_shingle_lists, length=shingle_words)
    sets = map_partitions(
        candidates, shingle_fn, "id long, digest binary, shingles array<long>"
    )
    sets = stored(sets.dropDuplicates(["id", "digest"]).drop("digest"))
    labels = connected_components(
        _confirm_stars(buckets, sets, min_jaccard).union(duplicate_edges)
    )
    labels = _settle(
        _find_unresolved_members(buckets, labels, sketches),
        labels,
        sets,
        min_jaccard,
        block_shingles,
    )

    component = coalesce(when(col("n_shingles") > 0, col("component")), "id")
    assignments = sketches.join(labels, "id", "left").select(
        col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )
    return stored(assignments)


@tidy
def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    docs = ensure_materialized(docs)
    assignments = near_duplicates(docs, threshold, shingle_words, id_col, text_col)
    by_id = assignments.groupBy(column(id_col).alias("id"))
    by_id = by_id.agg(bool_or("kept").alias("kept"), count("*").alias("n"))
    affected_ids = stored(by_id.filter("NOT kept OR n > 1"))

    rows = docs.select(
        struct("*"), column(id_col).cast("long"), sha2(column(text_col), 256)
    )
    rows = rows.toDF("row", "id", "digest")
    result = rows.join(affected_ids, "id", "left_anti")
    if not (duplicate_ids := affected_ids.filter("kept")).isEmpty():
        deduplicated = rows.join(duplicate_ids, "id", "left_semi").dropDuplicates(
            ["id", "digest"]
        )
        result = result.unionByName(deduplicated)
    return result.select("row.*")


def _digests(sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles) for shingles in sets]


def _compute_sketches(batches: Batches, length: int, rows: int) -> Iterator[tuple]:
    sketcher = MinHashSketcher()
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        sets = list(shingle_sets(batch["text"], length))
        bands = band_keys(np.stack(list(map(sketcher.sketch, sets))), rows)
        yield batch["id"], list(map(len, sets)), _digests(sets), from_matrix(
            bands.view(np.int64)
        )


def _build_shingle_lists(batches: Batches, length: int) -> Iterator[tuple]:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        sets = list(shingle_sets(batch["text"], length))
        shingle_lists = to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )
        yield batch["id"], _digests(sets), shingle_lists


def _meets_jaccard_threshold(shared, total, least: Fraction):
    """Check Jaccard >= `least` in integer arithmetic, on columns or arrays.

    `shared` is the intersection size and `total` is the sum of both set sizes.
    """
    return shared * least.denominator >= (total - shared) * least.numerator


def _confirm_stars(stars: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    edges = stars.filter("id != hub").select("id", "hub").distinct()
    pairs = salted_join(edges, sets.toDF("hub", "hub_shingles"), "hub", "id").join(
        sets, "id"
    )
    shared = size(array_intersect("shingles", "hub_shingles")).cast("long")
    total = size("shingles").cast("long") + size("hub_shingles")
    return pairs.filter(_meets_jaccard_threshold(shared, total, least)).select(
        "id", col("hub").alias("other")
    )


def _find_unresolved_members(
    buckets: DataFrame, labels: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return `(id, home, n_shingles)` for members of buckets that span several components.

    `home` is the largest such bucket that the member belongs to.
    """
    members = buckets.filter("size > 2").join(labels, "id", "left")
    members = members.select(
        "bucket", "size", "id", coalesce("component", "id").alias("part")
    )
    unresolved = with_group_aggregates(
        members, "bucket", "id", "mixed", mixed=F.min("part") != F.max("part")
    )
    largest_buckets = unresolved.groupBy("id").agg(
        F.max(struct("size", "bucket")).alias("home")
    )
    sizes = sketches.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    return stored(largest_buckets.join(sizes, "id"))


@tidy
def _settle(
    docs: DataFrame,
    labels: DataFrame,
    sets: DataFrame,
    least: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Return `labels` updated with all edges among the `docs` from `_find_unresolved_members`."""
    num_docs, num_shingles = docs.agg(count("*"), F.sum("n_shingles")).first()
    if not num_docs:
        return labels
    if fits_one_block(num_docs, num_shingles, block_shingles):
        return _merge_components(
            labels,
            _find_tile_edges(single_tile_members(docs, labels), sets, least, tasks=1),
        )

    num_chunks = max(
        count_parts(num_shingles, block_shingles), estimate_num_tasks(sets, _TASK_BYTES)
    )
    num_pieces = ceil(
        col("home.size")
        * col("n_shingles")
        * _PIECES_PER_CHUNK
        / (num_shingles / num_chunks)
    )
    chunk_id = pmod(
        xxhash64("home.bucket", pmod(xxhash64("id"), num_pieces)), lit(num_chunks)
    )
    chunked_sets = stored(docs.select("id", chunk_id.alias("lot")).join(sets, "id"))
    postings = build_prefix_postings(chunked_sets, least, num_chunks)
    sets = chunked_sets.drop("lot")

    if (postings := stored(cross_component_postings(postings, labels))).isEmpty():
        return labels
    labels = _merge_components(
        labels, _confirm_stars(star_edges(postings), sets, least)
    )

    if (
        postings := stored(
            cross_component_postings(postings.filter("id != hub.id"), labels)
        )
    ).isEmpty():
        return labels
    return _merge_components(
        labels,
        _find_tile_edges(
            tile_members(postings, block_shingles), sets, least, num_chunks
        ),
    )


def _find_tile_edges(
    members: DataFrame, sets: DataFrame, least: Fraction, tasks: int
) -> DataFrame:
    tiles = members.join(sets, "id").drop("id")
    compare_fn = partial(_compare_tile, least=least)
    return map_groups(tiles, ["low", "high"], compare_fn, "id long, other long", tasks)


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    edges = stored(edges)
    return labels if edges.isEmpty() else connected_components(edges.union(labels))


def _compare_tile(batches: Batches, least: Fraction) -> Iterator[tuple]:
    tile = pa.concat_batches(list(batches))
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    sets = tile["shingles"]
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    shared = intersection_sizes(sets.take(left), sets.take(right), same=low == high)
    rows, columns = np.nonzero(
        _meets_jaccard_threshold(shared, sizes[left, None] + sizes[right], least)
    )
    components, nodes = np.unique(tile["part"].to_numpy(), return_inverse=True)
    roots = components[
        label_local_components(
            len(components), nodes[left[rows]], nodes[right[columns]]
        )
    ]
    if (is_merged := components != roots).any():
        yield components[is_merged], roots[is_merged]
