"""Pre-tokenization that matches the tiktoken library.

The `regex` module may support a newer Unicode version than tiktoken, which treats the characters
added since as neither letters nor digits. They are masked before the pattern is applied.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from clusterframe.errors import require

# The GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No version of Unicode will assign this code point.
_MASK = chr(0xFFFF)

# Maximum text length for `findall`, which is faster but uses about ten times the text's memory.
_LISTED_CHARS = 1 << 20


class PreTokenizer:
    """Splits texts into the matches of a pattern. Built once on the driver and sent to tasks."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        require(not self._pattern.groups, "the pattern must not have capturing groups")
        self._too_new = _unsupported_char_class()

    def split(self, texts: pa.Array) -> Iterator[Iterable[str]]:
        """Yield the pre-tokens of each text. `texts` must not contain nulls."""
        for text, masked in zip(
            texts, pc.replace_substring_regex(texts, self._too_new, _MASK)
        ):
            yield self._matches(text.as_py(), masked.as_py())

    def _matches(self, text: str, masked: str) -> Iterable[str]:
        if len(text) <= _LISTED_CHARS and text == masked:
            return self._pattern.findall(text)
        return (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        )


@cache
def _unsupported_char_class() -> str:
    """Return a character class of the mask and code points assigned in `regex` but not tiktoken."""
    from tiktoken import Encoding

    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned_chars = regex.sub(r"[\p{Cn}\p{Co}]+", "", all_chars)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # An encoding skips text its pattern does not match, so this keeps only unassigned code points.
    encoding = Encoding(
        "sieve", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return f"[{_MASK}{encoding.decode(encoding.encode_ordinary(assigned_chars))}]"
