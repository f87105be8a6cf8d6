"""Packing of documents into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest. A piece goes to the open
sequence that it fills best. If it fits in none, a new sequence is opened, of
the length that costs least for what can still be put in. In the end each
sequence is cut down to the shortest permitted length that holds its content.

A sequence costs a fixed amount, its length, and attention, which grows with
the square of the length. Short sequences therefore suit short pieces, and
long ones are opened only for pieces that need them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters; about a quarter as many tokens.
LENGTHS = (4_096, 8_192, 16_384, 32_768)
#: What a sequence costs besides its length and attention.
PER_SEQUENCE = 256
#: Length at which attention costs as much as everything else that grows with the length.
ATTENTION = 32_768
#: Pieces that a task packs together.
TOGETHER = 50_000


def cost(length: int, per_sequence: int = PER_SEQUENCE, attention: int = ATTENTION) -> float:
    """What training on one sequence of ``length`` costs."""
    return per_sequence + length + length * length / attention


def best_fit(sizes: np.ndarray, lengths: Sequence[int], per_sequence: int = PER_SEQUENCE,
             attention: int = ATTENTION) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece, and the length of each sequence."""
    lengths = sorted(lengths)
    costs = {c: cost(c, per_sequence, attention) for c in lengths}
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[tuple[int, int]] = []
    used: list[int] = []
    left = int(sizes.sum())
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            free = min((c for c in lengths if c >= size), key=lambda c: (costs[c] / min(c, left), c))
            k = len(used)
            used.append(0)
        sequence[i], offset[i] = k, used[k]
        used[k] += size
        left -= size
        if free > size:
            insort(room, (free - size, k))
    return sequence, offset, np.array(lengths)[np.searchsorted(lengths, used)]


_PACKED = ("doc_id long, piece int, start long, length long, sequence_id string, sequence_length long, "
           "offset long")


def pack(documents: DataFrame, lengths: Sequence[int] = LENGTHS, per_sequence: int = PER_SEQUENCE,
         attention: int = ATTENTION, size: Column | None = None) -> DataFrame:
    """Where each piece of every document goes: one row per piece.

    A document is one piece, unless it is longer than the longest permitted length: then it is cut
    into pieces of that length and a rest. ``start`` and ``length`` count characters of the text, or
    whatever ``size`` counts, such as a column with numbers of tokens; ``lengths`` are in the same unit.
    ``offset`` is the place in the sequence. Null and empty texts, and null sizes, have no piece. Every
    row of ``documents`` is packed, also if it repeats another.

    Each task packs its own rows, so nothing is shuffled; only the last sequences of a task may stay
    emptier than they could be, and those are cut down.
    """
    longest = max(lengths)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, round_ = TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        missing: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            nonlocal round_
            doc, piece, start, size = np.concatenate(held, axis=1)
            sequence, offset, length = best_fit(size, lengths, per_sequence, attention)
            names = np.array([f"{task}-{round_}-{k}" for k in range(len(length))], object)
            round_ += 1
            return pa.RecordBatch.from_arrays([
                pa.array(doc, mask=np.concatenate(missing)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size),
                pa.array(names[sequence], pa.string()), pa.array(length[sequence]), pa.array(offset),
            ], [c.split()[0] for c in _PACKED.split(", ")])

        for batch in batches:
            n = batch.column("n").to_numpy()
            pieces = -(-n // longest)
            row = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * longest
            for at in range(0, len(row), TOGETHER):
                own = slice(at, at + TOGETHER)
                doc = batch.column("doc_id").fill_null(0).to_numpy()[row[own]]
                held.append(np.stack([doc, piece[own], start[own], np.minimum(longest, n[row[own]] - start[own])]))
                missing.append(batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)[row[own]])
                if sum(len(x) for x in missing) >= TOGETHER:
                    yield packed()
                    held, missing = [], []
        if held:
            yield packed()

    counted = F.char_length("text") if size is None else size
    return documents.select(F.col("doc_id").cast("long"), F.coalesce(counted, F.lit(0)).cast("long").alias("n")
                            ).mapInArrow(run, _PACKED)
