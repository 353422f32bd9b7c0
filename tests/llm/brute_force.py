"""Plain Python reference implementations that the operators must match."""

import math
import re
import string
from collections import defaultdict
from fractions import Fraction
from hashlib import sha256

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def make_ngrams(words: list[str], length: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(length))))


def quantise(vector: list[float], scale: int) -> list[int]:
    return [
        max(1 - 2**62, min(math.floor(scale * Fraction(x)), 2**62 - 1)) for x in vector
    ]


def clamped_dot_product(left, right) -> int:
    return max(-(2**63), min(sum(a * b for a, b in zip(left, right)), 2**63 - 1))


def compute_simhash(text: str | None) -> int:
    """Return the SimHash as an unsigned integer, using seed 42 to match Spark's xxhash64."""
    bit_weights = [0] * 64
    for word in set(split_words((text or "").lower())):
        word_hash = xxhash.xxh64_intdigest(word.encode(), 42)
        for bit in range(64):
            bit_weights[bit] += min(len(word), 12) * (1 if word_hash >> bit & 1 else -1)
    return sum(1 << bit for bit in range(64) if bit_weights[bit] > 0)


def find_connected_components(edges) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    component_by_node = {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node


def compare_edited_texts(rows, edit):
    """Compare each `(doc_id, text)` by SimHash with `edit(text, next_text)` and the next text."""
    rows = [(doc_id, text or "") for doc_id, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    simhashes = [compute_simhash(text) for _, text in rows]
    for index, ((doc_id, text), simhash) in enumerate(zip(rows, simhashes)):
        next_index = (index + 1) % len(rows)
        edited = edit(text, rows[next_index][1])
        other_hashes = compute_simhash(edited), simhashes[next_index]
        similar_ids = [
            row[0]
            for row, other in zip(rows, simhashes)
            if (simhash ^ other).bit_count() <= 3
        ]
        yield (
            doc_id,
            len(text),
            sha256(edited.encode()).hexdigest(),
            f"{simhash:016x}",
            f"{other_hashes[0]:016x}",
            *(1 - (simhash ^ other).bit_count() / 64 for other in other_hashes),
            len(similar_ids) - 1,
            min({*similar_ids} - {None}, default=None),
        )
