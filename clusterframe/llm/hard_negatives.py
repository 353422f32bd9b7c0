"""Exact hard negative mining for contrastive training, pruned with segment statistics.

The index is a materialized table of blocks that hold each vector with the means and deviations of
its segments. It is searched twice, in tiles of bounded size. The first pass finds each anchor's
positives. Their scores define the ranges in which the second pass looks for rows with other labels.
Within a tile, the lower bound of a range is raised to the current k-th best score, so that the
bounds from `segment_bounds` prune more pairs with every block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from clusterframe.errors import require
from clusterframe.llm.segment_bounds import SegmentedVectors, find_pairs_in_score_range
from clusterframe.llm.support.batches import (
    Batches,
    map_partitions,
    numbered,
    rebatch_by_bytes,
)
from clusterframe.llm.support.integers import (
    GREATEST_LONG,
    LEAST_LONG,
    clamp_to_int64,
    max_abs,
    bucket_by_length,
    pad_vectors,
    quantise_vectors,
)
from clusterframe.llm.support.scopes import tidy
from clusterframe.llm.support.searches import (
    SIDE_BYTES,
    TopKResults,
    top_k_per_query,
    search_tiles,
    batch_queries,
)
from clusterframe.llm.support.tables import column, stored

# Maximum number of anchors, and of vector components in total, per query batch.
_SQUAD_ANCHORS, _SQUAD_VALUES = 128, 1 << 18

_BLOCK_SCHEMA = """
    block long, bytes long, ids array<long>, labels array<long>,
    dtype string, vectors binary, levels array<binary>
"""
_MATCH_SCHEMA = "query long, slot int, id long, score long"

# The ids, labels and vectors of a block.
_Block = tuple[np.ndarray, np.ndarray, SegmentedVectors]


@dataclass(frozen=True)
class SegmentIndex:
    """A table of `blocks` of labelled vectors, quantised as `floor(scale * x)`."""

    blocks: DataFrame
    scale: float
    segment_lengths: Sequence[int]

    @tidy
    def hard_negatives(
        self,
        anchors: DataFrame,
        positives: int = 5,
        negatives: int = 3,
        least_share: float = 0.5,
        greatest_share: float = 0.95,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        label_col: str = "label",
        side_bytes: int = SIDE_BYTES,
    ) -> DataFrame:
        """Return `(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`.

        A row's score is its integer inner product with the anchor, clamped to a long. Rows are
        ranked by descending score, then ascending id. An anchor's positives are the top `positives`
        rows with the same label and a different id. Each positive is paired with the top
        `negatives` rows with other labels that score between `least_share` and `greatest_share`
        times its score, inclusive. If fewer rows qualify, all are returned; a positive with a
        negative score has no negatives.

        Anchors are quantised and filtered as in `build_segment_index`. Identical anchors are
        deduplicated, while different anchors that share an id each get their own rows. Other
        columns are ignored, and the result is empty if `anchors` or the index is. A task holds
        about `side_bytes` of the index, and the same amount of anchors and their results.
        """
        require(
            positives >= 1 and negatives >= 1,
            "positives and negatives must be at least 1",
        )
        require(
            0 <= least_share < greatest_share <= 1,
            "the shares must rise, from 0 to 1 at most",
        )
        shares = [
            Fraction(share).limit_denominator(10_000)
            for share in (least_share, greatest_share)
        ]
        queries = _prepare_labelled_vectors(
            anchors, id_col, vector_col, label_col, self.scale
        ).distinct()
        queries = stored(queries.withColumn("query", monotonically_increasing_id()))

        search = partial(_search_tile, lengths=self.segment_lengths)
        tile_fn = partial(search, k=positives, shares=None)
        matches = search_tiles(
            self.blocks, queries, tile_fn, _MATCH_SCHEMA, positives, side_bytes
        )
        positives_agg = sort_array(collect_list(struct("rank", "id", "score"))).alias(
            "positives"
        )
        top_positives = (
            top_k_per_query(matches, ["query"], positives)
            .groupBy("query")
            .agg(positives_agg)
        )
        queries = stored(queries.join(top_positives, "query"))

        range_queries = queries.withColumn("positives", col("positives.score"))
        tile_fn = partial(search, k=negatives, shares=shares)
        results_per_query = positives * negatives
        matches = search_tiles(
            self.blocks,
            range_queries,
            tile_fn,
            _MATCH_SCHEMA,
            results_per_query,
            side_bytes,
        )
        pairs = queries.selectExpr(
            "query", "id AS anchor_id", "posexplode(positives) AS (slot, own)"
        )
        triplets = top_k_per_query(matches, ["query", "slot"], negatives).join(
            pairs, ["query", "slot"]
        )
        return triplets.selectExpr(
            "anchor_id",
            "own.id AS positive_id",
            "rank",
            "id AS negative_id",
            "own.score AS positive_score",
            "score AS negative_score",
        )


@tidy
def build_segment_index(
    vectors: DataFrame,
    scale: float = 256,
    segment_lengths: Sequence[int] = (32, 8, 2),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_bytes: int = 1 << 20,
) -> SegmentIndex:
    """Quantise the vectors and compute segment statistics for the decreasing `segment_lengths`.

    A row is dropped if its id, label or vector is null, or a component is null or not finite.
    Once scaled, components saturate just below 2 ** 62. Labels are compared by a 64-bit hash of
    their string value. Shorter vectors are zero-padded, and duplicate rows are all indexed.
    """
    lengths = tuple(segment_lengths)
    is_nested = all(
        0 < fine < coarse and coarse % fine == 0
        for coarse, fine in pairwise([*lengths, 1])
    )
    require(
        len(lengths) > 0 and is_nested, "each segment length must divide the one before"
    )
    summarise_fn = partial(_summarise_blocks, lengths=lengths, block_bytes=block_bytes)
    rows = _prepare_labelled_vectors(vectors, id_col, vector_col, label_col, scale)
    return SegmentIndex(
        stored(map_partitions(rows, summarise_fn, _BLOCK_SCHEMA)), scale, lengths
    )


def _prepare_labelled_vectors(
    rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: float
) -> DataFrame:
    quantised = quantise_vectors(
        rows, id_col, vector_col, scale, label=column(label_col).cast("string")
    )
    return quantised.dropna(subset=["id", "label"]).withColumn(
        "label", xxhash64("label")
    )


def _summarise_blocks(
    batches: Batches, lengths: Sequence[int], block_bytes: int
) -> Iterator[tuple]:
    rebatched = rebatch_by_bytes(batches, "vector", block_bytes)
    for block_id, rows in numbered(
        group for batch in rebatched for group in bucket_by_length(batch)
    ):
        vectors, levels = SegmentedVectors.of(
            pad_vectors(rows["vector"], lengths[0]), lengths
        )
        vectors = vectors.astype(np.min_scalar_type(-1 - max_abs(vectors)))
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        num_bytes = sum(values.nbytes for values in (ids, labels, vectors, *levels))
        serialized = (
            vectors.dtype.str,
            vectors.tobytes(),
            [level.tobytes() for level in levels],
        )
        yield tuple(
            [value] for value in (block_id, num_bytes, ids, labels, *serialized)
        )


def _read_blocks(blocks: pa.RecordBatch) -> Iterator[_Block]:
    columns = (blocks[name] for name in ("ids", "labels", "dtype", "vectors", "levels"))
    for ids, labels, dtype, vectors, levels in zip(*columns):
        vectors = np.frombuffer(vectors.as_py(), dtype.as_py()).reshape(len(ids), -1)
        levels = [
            np.frombuffer(buf, np.float32).reshape(len(ids), 2, -1)
            for buf in levels.as_py()
        ]
        yield ids.values.to_numpy(), labels.values.to_numpy(), SegmentedVectors(
            vectors, levels
        )


def _filter_blocks_by_label(
    blocks: Sequence[_Block], target_labels: np.ndarray
) -> Iterator[_Block]:
    """Filter each block to the rows with one of `target_labels`, skipping blocks with no match."""
    target_labels = np.unique(target_labels)
    for ids, labels, block in blocks:
        if len(rows := np.flatnonzero(np.isin(labels, target_labels))):
            yield ids[rows], labels[rows], block.take(rows)


def _search_tile(
    blocks: pa.RecordBatch,
    anchors: pa.RecordBatch,
    lengths: Sequence[int],
    k: int,
    shares: Sequence[Fraction] | None,
) -> Iterator[tuple]:
    """Yield the top `k` positives per anchor or, given `shares`, top `k` negatives per positive.

    Anchors are sorted by label, so few rows of a block are candidate positives for any one batch.
    """
    decoded_blocks = list(_read_blocks(blocks))
    for batch in batch_queries(anchors.sort_by("label"), _SQUAD_ANCHORS, _SQUAD_VALUES):
        anchor_vectors = SegmentedVectors.of(
            pad_vectors(batch["vector"], lengths[0]), lengths
        )
        anchor_ids, anchor_labels = (
            batch[name].to_numpy()[:, None] for name in ("id", "label")
        )
        min_scores, max_scores = _score_ranges(batch, shares)
        top_k = TopKResults()
        num_slots = min_scores.shape[1]
        for ids, labels, block in (
            decoded_blocks
            if shares
            else _filter_blocks_by_label(decoded_blocks, anchor_labels)
        ):
            pair_mask = (
                anchor_labels != labels
                if shares
                else (anchor_labels == labels) & (anchor_ids != ids)
            )
            score_bounds = min_scores.min(axis=1), max_scores.max(axis=1)
            rows, columns, scores = find_pairs_in_score_range(
                anchor_vectors, block, pair_mask, *score_bounds
            )
            in_range = (scores[:, None] >= min_scores[rows]) & (
                scores[:, None] <= max_scores[rows]
            )
            pairs, slot = np.nonzero(in_range)
            candidates = TopKResults(
                rows[pairs] * num_slots + slot, ids[columns[pairs]], scores[pairs]
            )
            top_k = top_k.merged(candidates, k)
            is_kth = top_k.places() == k - 1
            min_scores.flat[top_k.askers[is_kth]] = top_k.scores[is_kth]
        rows, slot = np.divmod(top_k.askers, num_slots)
        yield batch["query"].take(rows), slot, top_k.ids, top_k.scores


def _score_ranges(
    anchors: pa.RecordBatch, shares: Sequence[Fraction] | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max score per (anchor, slot). Slots with no positive get empty ranges."""
    if not shares:
        return tuple(
            np.full((len(anchors), 1), bound) for bound in (LEAST_LONG, GREATEST_LONG)
        )
    scores, (min_share, max_share) = (
        pad_vectors(anchors["positives"]).astype(object),
        shares,
    )
    min_scores = clamp_to_int64(
        -(-scores * min_share.numerator // min_share.denominator)
    )
    max_scores = clamp_to_int64(scores * max_share.numerator // max_share.denominator)
    has_positive = (
        np.arange(scores.shape[1])
        < anchors["positives"].value_lengths().to_numpy()[:, None]
    )
    is_valid = has_positive & (min_scores <= max_scores)
    return np.where(is_valid, min_scores, GREATEST_LONG), np.where(
        is_valid, max_scores, LEAST_LONG
    )
