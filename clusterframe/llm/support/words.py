"""Whitespace tokenization of text batches, and 64-bit hashing of words and word n-grams.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from clusterframe.llm.support.batches import get_binary_buffers, offsets_to_row_indices

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words up to this size are hashed in vectorized 8-byte blocks; longer ones are hashed individually.
_SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_GAMMA + second)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` consecutive `hashes` in O(log length) passes."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def assign_shards(hashes: np.ndarray, shards: int | np.ndarray) -> np.ndarray:
    """Partition hashes into `shards` equal ranges, so sorted hashes get sorted shard ids."""
    return (((hashes >> 32) * np.asarray(shards, np.uint64)) >> 32).view(np.int64)


def shard_runs(sorted_hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids in `sorted_hashes` and the offsets delimiting each shard."""
    shard_ids = assign_shards(sorted_hashes, shards)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[starts], np.append(starts, len(shard_ids))


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains words `offsets[t]:offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Self:
        """Split non-null texts into words. `lower` lowercases ASCII letters only."""
        data, text_offsets = get_binary_buffers(texts)
        if lower:
            data = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = combine_hashes(lengths.view(np.uint64), first_blocks)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            next_blocks = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], next_blocks)
            pending = pending[bytes_left > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each `length`-word window within a text."""
        text_indices = offsets_to_row_indices(self.offsets)
        end_text_indices = text_indices[length - 1 :]
        window_starts = np.flatnonzero(
            text_indices[: len(end_text_indices)] == end_text_indices
        )
        return window_starts, text_indices[window_starts]
