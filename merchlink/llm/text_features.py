"""Hashed word features of whole Arrow batches, computed with numpy and no per-word Python.

Words are runs of ASCII letters and digits and of any non-ASCII characters; ASCII letters
are lower-cased.  A word's hash is a polynomial over its bytes, taken from running sums, so
a batch costs a fixed number of array passes whatever its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _lower_word_bytes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if b >= 0x80 or chr(b).isalnum():
            table[b] = ord(chr(b).lower()) if b < 0x80 else b
    return table


LOWER = _lower_word_bytes()


@dataclass
class TextSlice:
    """Some consecutive rows of a batch: their bytes and where each row starts and ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray  # one more than there are rows

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a slice: hashes, byte spans, and per row the index of its first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole rows of about ``slice_bytes`` (null: empty text)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = _BASE_INVERSE
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words_of(part: TextSlice) -> Words:
    low = LOWER[part.data]
    n = len(low)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = low != 0
    row_edge = np.zeros(n + 1, bool)
    row_edge[part.bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | row_edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | row_edge[1:])) + 1
    powers, inverses = _power_tables(n + 1)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum(low.astype(np.uint64) * powers[:n], out=running[1:])
    hashes = mix((running[ends] - running[starts]) * inverses[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, part.bounds))


def shapes_of(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash the shape of each blank-separated token: which kinds of characters follow each other.

    Letters count as lower or upper case, digits as digits, other characters as themselves.
    Returns the hashes and, per row, the index of its first token.
    """
    kind = _KINDS[part.data]
    n = len(kind)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = kind != 0
    row_edge = np.zeros(n + 1, bool)
    row_edge[part.bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | row_edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | row_edge[1:])) + 1
    step = np.zeros(n + 1, np.uint64)
    if n:
        before = np.concatenate([np.zeros(1, np.uint64), kind[:-1].astype(np.uint64)])
        before[starts] = 0
        changed = (before != kind) | ~_RUNS[part.data]
        np.cumsum(np.where(changed, _PAIRS[before * np.uint64(256) + kind], np.uint64(0)), out=step[1:])
    return mix(step[ends] - step[starts]), np.searchsorted(starts, part.bounds)


def _character_kinds() -> tuple[np.ndarray, np.ndarray]:
    kinds, runs = np.arange(256).astype(np.uint8), np.zeros(256, bool)
    for b in range(256):
        c = chr(b)
        if b >= 0x80 or c.isalnum():
            kinds[b] = ord("0") if c.isdigit() and b < 0x80 else ord("A") if b < 0x80 and c.isupper() else ord("a")
            runs[b] = True
        elif c.isspace():
            kinds[b] = 0
    return kinds, runs


_KINDS, _RUNS = _character_kinds()
_PAIRS = mix(np.arange(1, 65537, dtype=np.uint64))


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def distinct_per_row(rows: np.ndarray, features: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each (row, feature) once, in row order."""
    keys = np.unique((rows << bits) | features)
    return keys >> bits, keys & ((1 << bits) - 1)
