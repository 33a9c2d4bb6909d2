"""Words of many texts at once, as numpy arrays.

A batch of texts is laid out as one byte array; words are spans of it.  The hash
of any span comes from two running sums, so that hashing all words, prefixes or
word sequences of a batch takes a handful of array operations.  Memory is about
60 bytes per byte of text in a chunk; a chunk is CHUNK_BYTES or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """Maps each byte to itself (A-Z to a-z), and separators to 0. Line feeds must separate."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = 255  # a zero byte is part of a word too; UTF-8 never holds 255
    table[list(separators)] = 0
    return table


WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


class Words(NamedTuple):
    """Word spans of some texts: bytes, first and end position, and the text each word is in."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Pieces of a text column of about `limit` bytes, each with its first row's number; null is empty."""
    first, size, texts = 0, 0, []
    for row, text in enumerate(column.cast(pa.binary())):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= limit:
            yield first, texts
            first, size, texts = row + 1, 0, []
    if texts:
        yield first, texts


def split_words(texts: list[bytes], table: np.ndarray) -> Words:
    """The maximal runs of bytes that the table does not map to 0."""
    data = table[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    edges = np.flatnonzero(np.diff(data != 0, prepend=False))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return Words(data, edges[::2], edges[1::2], np.searchsorted(text_ends, edges[::2], side="right"))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * CHUNK_BYTES)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread a hash's information over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of any spans of a byte array."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])
