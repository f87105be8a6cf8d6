"""Vectorised access to the texts of an Arrow batch: bytes, words, hashes, windows.

Tasks that must look at every word of a corpus work on one flat byte array per
slice of a batch instead of on Python strings. A word is a longest run of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _stream(n: int, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE = _stream(256, 1 << 20)
_PLACE = _stream(4096, 1 << 40) | np.uint64(1)


def _places(n: int) -> np.ndarray:
    global _PLACE
    if n > len(_PLACE):
        _PLACE = _stream(1 << int(n).bit_length(), 1 << 40) | np.uint64(1)
    return _PLACE


def sliced(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of ``column``, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < batch.num_rows:
            below = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, below + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the ``len + 1`` offsets of the rows in them; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def hashes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the strings that lie one after another in ``data``; none may be empty."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    with np.errstate(over="ignore"):
        total = np.add.reduceat(_BYTE[data] * _places(int(lengths.max()))[place], starts)
        return mix(total + lengths.astype(np.uint64))


class Words(NamedTuple):
    """The words of several texts: hash and byte range of each, and where each text's words begin."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split texts into words; ``lower`` folds A-Z before hashing."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= edge[1:-1] | ~inside[:-1]
    ends[:-1] &= edge[1:-1] | ~inside[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    kept = data[inside]
    return Words(hashes(_LOWER[kept] if lower else kept, end - start), start, end, np.searchsorted(start, offsets))


def windows(hash_: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive values, in order; windows that cross texts are the caller's to skip."""
    n = len(hash_) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + hash_[k: k + n]
    return mix(total)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range ``[start, start + length)``, one range after another."""
    lengths = np.asarray(lengths, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(np.asarray(starts, np.int64) - before, lengths)


class Shingles(NamedTuple):
    """Distinct shingles of several texts, sorted within each text, and where each text's begin."""

    hash: np.ndarray
    first: np.ndarray


def shingles(found: Words, size: int = 5) -> Shingles:
    """Distinct ``size``-word shingles per text; a text of fewer words has its whole sequence as one."""
    counts = np.diff(found.first)
    per_text = np.where(counts >= size, counts - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), per_text)
    all_ = windows(found.hash, size)
    values = all_[ranges(found.first[:-1], per_text)] if len(rows) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [windows(found.hash[found.first[r]: found.first[r + 1]], int(counts[r]))[0] for r in short]
        rows, values = np.concatenate([rows, short]), np.concatenate([values, np.array(whole, np.uint64)])
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    rows, values = rows[fresh], values[fresh]
    return Shingles(values, np.searchsorted(rows, np.arange(len(counts) + 1)))
