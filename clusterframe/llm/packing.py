"""Packing tokenized documents into training sequences, using bounded-space online best-fit.

A document is split only if it exceeds the sequence length (Ding et al., 2024). Full-length pieces
form their own sequences and skip the shuffle. The other pieces are hash-partitioned into lanes, and
each lane packs them in arrival order, with a fixed number of open bins (Csirik and Johnson, 2001).
A lane's input is a series of runs (waves) sorted by descending length, so that short pieces fill
the gaps that long ones have just left.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from clusterframe.errors import require
from clusterframe.llm.support.batches import (
    Batches,
    to_binary_array,
    flat,
    map_partitions,
    map_shards,
    lengths_to_offsets,
    offsets_to_row_indices,
    rebatch_by_bytes,
)
from clusterframe.llm.support.encoders import Encoder, encoder_factory
from clusterframe.llm.support.tables import count_parts, stored, select_texts

_BATCH_BYTES = 4 << 20
_WAVES_PER_LANE = 4

_PIECE_SCHEMA = "id long, piece int, start long, length long, ids binary"


class OpenBins:
    """At most `limit` open bins. Bit `s` of a bitmask is set if some bin has `s` tokens free."""

    def __init__(self, capacity: int, limit: int):
        self.capacity = capacity
        self.limit = limit
        self.count = 0
        self._spaces = 0
        self._bins: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int, new_bin_id: int) -> tuple[int, int]:
        """Place a piece in the best-fitting bin, or open `new_bin_id`; return the bin and offset.

        If opening a bin would exceed the limit, the fullest bin is closed first.
        """
        if fit_mask := self._spaces >> length << length:
            free_space = _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self.count == self.limit:
                self._take(_lowest_bit(self._spaces))
            free_space, bin_id = self.capacity, new_bin_id
        if remaining := free_space - length:
            self._bins[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self.count += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        self.count -= 1
        if len(self._bins[free_space]) == 1:
            self._spaces ^= 1 << free_space
        return self._bins[free_space].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    open_bins: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents; return `(id_col, piece, start, length, ids, sequence_id, offset)` per piece.

    A document is encoded as its token ids followed by `end_id`; `ids` holds them as little-endian
    unsigned 32-bit integers. A document longer than `capacity` is split into pieces, of which only
    the first can be partial. Offsets in a sequence are contiguous from 0, and sequence ids are
    arbitrary.

    A null or empty text is encoded as just `end_id`. Every row is packed, even if its id is null or
    duplicated. Equal-length pieces in a wave are ordered by id, and ties between equally full bins
    go to the most recent. Other columns are ignored, and empty input gives an empty result.
    """
    require(
        capacity >= 1 and open_bins >= 1, "capacity and open_bins must be at least 1"
    )
    split_fn = partial(
        _tokenize_and_split,
        opener=encoder_factory(tokenizer_path),
        end_id=end_id,
        capacity=capacity,
    )
    pieces = map_partitions(
        select_texts(docs, id_col, text_col), split_fn, _PIECE_SCHEMA
    )
    # A sequence's id is its first piece's serial. Materialize to keep ids stable across retries.
    pieces = stored(pieces.withColumn("serial", monotonically_increasing_id()))

    short_pieces = pieces.filter(col("length") < capacity)
    num_waves = count_parts(short_pieces.count(), 2 * open_bins)
    num_lanes = count_parts(num_waves, _WAVES_PER_LANE)
    wave_id = pmod(xxhash64("serial"), lit(num_waves))
    packed_pieces = map_shards(
        short_pieces.withColumn("lane", wave_id % num_lanes),
        "lane",
        partial(_pack_lane, capacity=capacity, open_bins=open_bins),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
        num_lanes,
        order=[wave_id, desc("length"), "id", "serial"],
    )
    full_pieces = pieces.filter(col("length") == capacity).withColumn("offset", lit(0))
    return packed_pieces.union(full_pieces).withColumnRenamed("id", id_col)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into `(sequence_id, length, ids, offsets)`; `offsets` are their starts."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "length", ids.alias("ids"), offsets)


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _tokenize_and_split(
    batches: Batches, opener: Callable[[], Encoder], end_id: int, capacity: int
) -> Iterator[tuple]:
    encoder = None
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        encoder = encoder or opener()
        encoded = encoder.encode(batch["text"])
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        token_ids = np.insert(flat(encoded), np.cumsum(token_counts), end_id).astype(
            "<u4"
        )

        doc_offsets = lengths_to_offsets(token_counts // capacity + 1)
        rows = offsets_to_row_indices(doc_offsets)
        piece_indices = np.arange(len(rows)) - doc_offsets[rows]
        ends = token_counts[rows] % capacity + 1 + piece_indices * capacity
        starts = np.maximum(ends - capacity, 0)
        pieces = to_binary_array(token_ids, 4 * lengths_to_offsets(ends - starts))
        yield batch["id"].take(rows), piece_indices, starts, ends - starts, pieces


def _pack_lane(batches: Batches, capacity: int, open_bins: int) -> Iterator[tuple]:
    bins = OpenBins(capacity, open_bins)
    for batch in batches:
        placements = map(
            bins.place, batch["length"].to_pylist(), batch["serial"].to_pylist()
        )
        yield *batch.drop_columns(["serial", "lane"]).columns, *zip(*placements)
