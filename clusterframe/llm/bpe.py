"""Byte-level BPE encoding using a global shuffle of distinct words.

1. Explode texts into pre-tokens and their positions.
2. Shuffle the pre-tokens by value and encode each distinct one once for the whole corpus.
3. Join the token ids back to the positions and reassemble each document in order.

One row per position would be several times the size of the corpus and would cause skew, with every
" the" sent to the same task. Pre-tokens are therefore dictionary-encoded per block of documents:
positions index into the block's distinct words, and only those words are sent to the encoding tasks.
"""

import base64
import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length

from clusterframe.errors import require
from clusterframe.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from clusterframe.llm.support.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    repartition_by_keys,
    get_binary_buffers,
    flat,
    limit_arrow_batches,
    map_cogroups,
    map_partitions,
    map_shards,
    numbered,
    lengths_to_offsets,
    rebatch_by_bytes,
    run_starts,
)
from clusterframe.llm.support.compression import compress, decompress
from clusterframe.llm.support.tables import (
    column,
    ensure_materialized,
    estimate_num_tasks,
    select_texts,
)

# The vocabulary is broadcast to every task, so its size is capped.
MAX_TOKENS = 1 << 20
MAX_VOCABULARY_BYTES = 32 << 20

_TASK_BYTES = 16 << 20

# With more buckets, a block would have too few words per bucket to compress well.
_MAX_BUCKETS = 8192

# The per-bucket encoding cache is cleared above this size, so some words may be re-encoded.
_CACHE_BYTES = 64 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file, which has one base64 token and rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def token_table(spark: SparkSession, ranks: Mapping[bytes, int]) -> DataFrame:
    """Create the `(token_id, bytes)` lookup table used for decoding."""
    table = pa.table(
        {"token_id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )
    return spark.createDataFrame(table)


def bpe_encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Encode documents with BPE and return `(id_col, ids array<int>)`.

    Within each match of `pattern`, merges are applied lowest rank first, and leftmost first on ties.
    There are no special tokens. Every input row yields one output row, even if its id is null or
    duplicated. Null and empty texts yield no ids, and long texts are not truncated. Other columns
    are ignored, and empty input yields an empty DataFrame.
    """
    _validate_vocabulary_size(len(ranks), sum(map(len, ranks)))
    require(
        all(bytes([byte]) in ranks for byte in range(256)),
        "every byte must have a rank",
    )
    splitter = PreTokenizer(pattern)
    texts = select_texts(
        ensure_materialized(docs.select(column(id_col), column(text_col))),
        id_col,
        text_col,
    )
    num_tasks = estimate_num_tasks(texts, _TASK_BYTES)
    num_buckets = min(num_tasks, _MAX_BUCKETS)

    pretokenized = map_partitions(
        texts,
        partial(
            _pretokenize_blocks,
            splitter=splitter,
            buckets=num_buckets,
            block_bytes=block_bytes,
        ),
        "block long, docs array<long>, positions binary, buckets array<int>, words array<binary>",
    )
    # Both consumers of `blocks` reuse this shuffle, which holds the positions until reassembly.
    blocks = repartition_by_keys(pretokenized, ["block"], num_tasks)
    words = map_partitions(
        blocks, _words_by_bucket, "bucket int, block long, words binary"
    )
    encode = partial(
        _encode_distinct, ranks=docs.sparkSession.sparkContext.broadcast(dict(ranks))
    )
    ids = map_shards(
        words, "bucket", encode, "bucket int, block long, ids binary", num_buckets
    )
    encoded = map_cogroups(
        blocks,
        repartition_by_keys(ids, ["block"], num_tasks),
        ["block"],
        _reassemble,
        "id long, ids array<int>",
    )
    return encoded.toDF(id_col, "ids")


def bpe_decode(
    rows: DataFrame,
    tokens: DataFrame,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in `ids_col` to bytes in `output_col` using the `tokens` lookup table.

    The table is size-checked, broadcast and joined to the ids within each batch, which preserves
    their order without a shuffle. An empty list decodes to empty bytes; a null list, or a null or
    unknown id, yields null. All rows and columns are kept, but an existing `output_col` is replaced.
    """
    _validate_vocabulary_size(
        *tokens.agg(F.count("*"), F.sum(octet_length("bytes"))).first()
    )
    limit_arrow_batches(rows.sparkSession)
    broadcast_tokens = rows.sparkSession.sparkContext.broadcast(
        tokens.select("token_id", "bytes").toArrow()
    )

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        token_ids, token_bytes = (
            values.combine_chunks() for values in broadcast_tokens.value.columns
        )
        matches = token_bytes.take(pc.index_in(ids.flatten(), token_ids)).cast(
            pa.binary()
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(matches, offsets), b""), None
        )

    return rows.withColumn(output_col, decode_ids(column(ids_col)))


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one pre-token and return its token ids, in O(n log n) time."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Segments are indexed by start offset. `ends` is 0 for one merged into the preceding segment.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _validate_vocabulary_size(num_tokens: int, total_bytes: int | None) -> None:
    require(
        num_tokens <= MAX_TOKENS and (total_bytes or 0) <= MAX_VOCABULARY_BYTES,
        f"a vocabulary may have {MAX_TOKENS} tokens of {MAX_VOCABULARY_BYTES} bytes in all",
    )


def _pretokenize_blocks(
    batches: Batches, splitter: PreTokenizer, buckets: int, block_bytes: int
) -> Iterator[tuple]:
    """Yield one row per block with each position's word index and the distinct words by bucket."""
    for block, batch in numbered(rebatch_by_bytes(batches, "text", block_bytes)):
        word_to_index = defaultdict(count().__next__)
        positions = [
            np.fromiter(map(word_to_index.__getitem__, pre_tokens), np.int32)
            for pre_tokens in splitter.split(batch["text"])
        ]
        bucket_ids = np.fromiter(
            (zlib.crc32(word.encode()) % buckets for word in word_to_index), np.int64
        )
        words = pa.record_batch(
            {"bucket": bucket_ids, "word": pa.array(word_to_index.keys(), pa.string())}
        )
        order = pc.sort_indices(
            words, [("bucket", "ascending"), ("word", "ascending")]
        ).to_numpy()
        bucket_ids, words = bucket_ids[order], words["word"].take(order)
        new_indices = np.argsort(order).astype(np.int32)
        packed_positions = compress(
            np.array(list(map(len, positions))), new_indices[np.concatenate(positions)]
        )
        starts = run_starts(bucket_ids)
        buffers = [
            get_binary_buffers(words[start:stop])
            for start, stop in pairwise([*starts, len(bucket_ids)])
        ]
        packed_words = [compress(data, np.diff(offsets)) for data, offsets in buffers]
        yield [block], [batch["id"].to_pylist()], [packed_positions], [
            bucket_ids[starts].tolist()
        ], [packed_words]


def _words_by_bucket(blocks: Batches) -> Iterator[tuple]:
    for batch in blocks:
        block_ids = batch["block"].take(pc.list_parent_indices(batch["buckets"]))
        yield batch["buckets"].flatten(), block_ids, batch["words"].flatten()


def _encode_distinct(requests: Batches, ranks: Broadcast) -> Iterator[tuple]:
    """Encode each distinct word in a bucket and join its ids to every block that contains it."""
    empty_cache = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))
    words, ids = empty_cache
    for batch in rebatch_by_bytes(requests, "words", 2 << 20):
        if words.nbytes + ids.nbytes > _CACHE_BYTES:
            words, ids = empty_cache
        payloads = map(decompress, batch["words"].to_pylist())
        requested_words = [
            to_binary_array(data, lengths_to_offsets(lengths))
            for data, lengths in payloads
        ]
        bounds = len(words) + lengths_to_offsets(list(map(len, requested_words)))
        dict_encoded = pa.concat_arrays([words, *requested_words]).dictionary_encode()
        new_words = dict_encoded.dictionary[len(words) :].to_pylist()
        words = dict_encoded.dictionary
        new_ids = map(partial(merge_word, ranks=ranks.value), new_words)
        ids = pa.concat_arrays([ids, pa.array(new_ids, ids.type)])
        replies = (
            ids.take(dict_encoded.indices[start:stop])
            for start, stop in pairwise(bounds)
        )
        packed_ids = [
            compress(flat(reply), reply.value_lengths().to_numpy()) for reply in replies
        ]
        yield batch["bucket"], batch["block"], packed_ids


def _reassemble(block: pa.RecordBatch, replies: pa.RecordBatch) -> Iterator[tuple]:
    """Reassemble a block's documents by mapping each word position to its token ids."""
    payloads = map(decompress, replies.sort_by("bucket")["ids"].to_pylist())
    ids_by_bucket = [
        to_list_array(ids.astype(np.int32), lengths_to_offsets(lengths))
        for ids, lengths in payloads
    ]
    ids_by_word = pa.chunked_array(ids_by_bucket, pa.list_(pa.int32())).combine_chunks()
    lengths, positions = decompress(block["positions"][0].as_py())
    ids_by_position = ids_by_word.take(positions)
    offsets = ids_by_position.offsets.to_numpy()[lengths_to_offsets(lengths)]
    yield block["docs"].flatten(), to_list_array(ids_by_position.values, offsets)
