"""Tokenizer wrappers. Files are read once on the driver and deserialized inside tasks."""

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from clusterframe.errors import require
from clusterframe.llm.support.batches import (
    to_binary_array,
    to_list_array,
    get_binary_buffers,
    flat,
    lengths_to_offsets,
)
from clusterframe.llm.support.words import is_space

# A task clears its cache of words and token ids once it exceeds this size.
_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 128

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Maximum lookahead or lookbehind of a split pattern or normalizer.
_CONTEXT_CHARS = 8


class Boundaries(NamedTuple):
    """The token count of a text and the positions in it that no token can span."""

    tokens: int
    positions: np.ndarray
    tokens_before: np.ndarray


class Encoder(Protocol):
    """A tokenizer that adds no special tokens, and neither truncates nor pads."""

    margin: int
    """Boundaries within this many characters of an excerpt's ends may be truncation artifacts."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""

    def boundaries(self, text: str) -> Boundaries:
        """Encode one text and return its boundaries as character offsets."""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    require(bool(folder), "set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.path.join(folder, name)


def encoder_factory(path: str) -> Callable[[], Encoder]:
    """Return a factory for a `.json` or `.model` tokenizer that works without access to `path`."""
    loaders = {".json": _load_json_encoder, ".model": _SentencePieceEncoder}
    file = Path(path)
    require(file.suffix in loaders, f"{path} is neither a .json nor a .model tokenizer")
    return partial(loaders[file.suffix], file.read_bytes())


def _load_json_encoder(content: bytes) -> Encoder:
    spec = json.loads(content)
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens") or []
    splits_at_spaces = (
        spec.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and spec["model"].get("type") == "BPE"
        and not any(
            map(spec["model"].get, ["continuing_subword_prefix", "end_of_word_suffix"])
        )
        and sum(len(token) == 1 for token in spec["model"]["vocab"]) >= 256
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
    return _CachingEncoder(content) if splits_at_spaces else _JsonEncoder(content)


def _id_lists(rows: list[list[int]]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(ids) for ids in rows])
    return to_list_array(
        np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]), offsets
    )


def _first_boundaries(
    offsets: list[tuple[int, int]], token_indices: list[int]
) -> Boundaries:
    """Build boundaries at the given tokens' start offsets, keeping the first token per character."""
    starts = np.array([offsets[i][0] for i in token_indices], np.int64)
    positions, first_indices = np.unique(starts, return_index=True)
    return Boundaries(
        len(offsets), positions, np.array(token_indices, np.int64)[first_indices]
    )


class _JsonEncoder:
    """Encoder backed by the `tokenizers` library, whose model handles one pre-token at a time."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = self.tokenizer.get_added_tokens_decoder()
        max_added_length = max(
            (len(token.content) for token in self.added.values()), default=0
        )
        self.margin = max_added_length + _CONTEXT_CHARS

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        return _id_lists([encode(text).ids for text in texts.to_pylist()])

    def boundaries(self, text: str) -> Boundaries:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        boundary_indices = np.flatnonzero(np.diff(encoding.word_ids)) + 1
        return _first_boundaries(encoding.offsets, boundary_indices.tolist())


class _CachingEncoder(_JsonEncoder):
    """Byte-level BPE encoder that caches the token ids of each distinct word.

    The split pattern ends a pre-token wherever whitespace follows non-whitespace, and has no
    lookbehind. The segments between those positions therefore have the same ids in any text.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self.added.items():
            self.token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.words.nbytes + self.ids.nbytes > _CACHE_BYTES:
            self._forget()
        data, offsets = get_binary_buffers(texts)
        is_split = self._safe_cuts(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)

        num_cached = len(self.words)
        dict_encoded = pa.concat_arrays(
            [self.words, to_binary_array(data, splits)]
        ).dictionary_encode()
        self.words = dict_encoded.dictionary
        self.ids = pa.concat_arrays(
            [self.ids, self._encode_words(self.words[num_cached:])]
        )
        ids_by_word = self.ids.take(dict_encoded.indices[num_cached:])
        return to_list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.binary()), _id_lists([])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words where safe, encode them, and split the ids per word by byte length."""
        data, offsets = get_binary_buffers(words)
        is_split = ~self._safe_cuts(data)[offsets]
        is_split[::_WORDS_PER_CALL] = True
        ids = flat(
            super().encode(to_binary_array(data, offsets[is_split]).cast(pa.string()))
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )

    @staticmethod
    def _safe_cuts(data: np.ndarray) -> np.ndarray:
        """Flag offsets in `0..len(data)` where ASCII whitespace follows definite non-whitespace."""
        spaces = is_space(data)
        candidates = np.flatnonzero(spaces[1:] & ~spaces[:-1]) + 1
        maybe_unicode_space = (data[candidates - 1] >= 0x80) & np.isin(
            data[candidates - 2], _WIDE_SPACE_BYTES
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[candidates[~maybe_unicode_space]] = True
        return is_split


class _SentencePieceEncoder:
    """SentencePiece encoder. A token can only span character pairs found in a vocabulary piece."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=content)
        pieces = self.processor.id_to_piece(
            list(range(self.processor.get_piece_size()))
        )
        self.joinable = {pair for piece in pieces for pair in pairwise(piece)}
        self.margin = max(map(len, pieces)) + _CONTEXT_CHARS

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _id_lists([self.processor.encode(text) for text in texts.to_pylist()])

    def boundaries(self, text: str) -> Boundaries:
        encoding = self.processor.encode(text, out_type="offset_mapping")
        boundary_indices = [
            i
            for i, (prev_piece, piece) in enumerate(pairwise(encoding["pieces"]), 1)
            if (prev_piece[-1], piece[0]) not in self.joinable
        ]
        return _first_boundaries(encoding["offsets"], boundary_indices)
