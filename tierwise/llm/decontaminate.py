"""Passages of benchmark items in a corpus, by SimHash of item-sized windows.

Each benchmark item has a 64-bit SimHash of its word shingles. Along every
document, windows of the item's own number of words get the same kind of hash.
Items whose hash lies within a radius of a window's are looked up by blocks of
the hash: if two hashes differ in at most ``RADIUS`` bits, at least one of the
blocks differs in at most ``RADIUS // BLOCKS`` bits, so no item within the
radius is missed. The pairs found are verified on the shingles themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.text_arrays import flat, mix, ranges, sliced, windows, words

SHINGLE = 5
SIMILARITY = 0.75
BLOCKS = 8
RADIUS = 23
#: Items that the tasks hold at once; a larger benchmark is searched in as many passes.
ITEMS_PER_PASS = 20_000

_NEAR = np.array([[i ^ j for j in range(256) if j.bit_count() <= RADIUS // BLOCKS] for i in range(256)])


def _signs(hash_: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash as -1 and 1."""
    return np.unpackbits(hash_.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


class _Items:
    """Benchmark items, with what a task needs in order to find them."""

    def __init__(self, ids: list[int], texts: list[str]):
        found = words(*flat(pc.utf8_lower(pa.array(texts, pa.large_string()))))
        self.ids, self.bags, self.sizes, prints = [], [], [], []
        for i, (a, b) in zip(ids, zip(found.first[:-1], found.first[1:], strict=True), strict=True):
            if b > a:
                own = windows(found.hash[a:b], min(SHINGLE, b - a))
                self.ids.append(i)
                self.bags.append(Counter(own.tolist()))
                self.sizes.append(int(b - a))
                prints.append(np.packbits(_signs(own).sum(axis=0) > 0))
        self.prints = np.array(prints, np.uint8).reshape(-1, BLOCKS)
        self.known = np.unique(np.array([h for bag in self.bags for h in bag], np.uint64))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.known >> np.uint64(44)).astype(np.int64)] = True
        #: For each size in words: its items, and by block and value of that block, which of them are near.
        self.by_size = {}
        for size in sorted(set(self.sizes)):
            of = np.flatnonzero(np.array(self.sizes) == size)
            near = np.zeros((BLOCKS, 256, len(of)), bool)
            for b in range(BLOCKS):
                for k, i in enumerate(of):
                    near[b, _NEAR[self.prints[i, b]], k] = True
            self.by_size[size] = of, near

    def hits(self, hash_: np.ndarray) -> np.ndarray:
        """Which of these shingles occur in any item."""
        hit = self.maybe[(hash_ >> np.uint64(44)).astype(np.int64)]
        at = np.flatnonzero(hit)
        place = np.minimum(np.searchsorted(self.known, hash_[at]), len(self.known) - 1)
        hit[at] = self.known[place] == hash_[at]
        return hit

    def within(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an item of this size whose hashes differ in at most ``RADIUS`` bits."""
        of, near = self.by_size[size]
        met = near[0, prints[:, 0]]
        for b in range(1, BLOCKS):
            met = met | near[b, prints[:, b]]
        window, item = np.nonzero(met)
        apart = np.bitwise_count(prints[window] ^ self.prints[of[item]]).sum(axis=1)
        return window[apart <= RADIUS], of[item][apart <= RADIUS]


def _search(hash_: np.ndarray, items: _Items) -> dict[int, tuple[float, int, int]]:
    """The best window of one document for each item found: similarity, first word, number of words."""
    best: dict[int, tuple[float, int, int]] = {}
    n, shingle = len(hash_), 0
    for size in items.by_size:  # ascending, so each length of shingles comes up once
        if n < min(SHINGLE, size):
            break
        if shingle != min(SHINGLE, size):
            shingle, bits = min(SHINGLE, size), None
            own = windows(hash_, shingle)
            hit = np.cumsum(np.concatenate([[0], items.hits(own)]))
        width = min(size, n)
        count = width - shingle + 1
        needed = SIMILARITY * (size - shingle + 1)
        # A similar window shares this many shingles with its item, so others need no hash.
        starts = np.flatnonzero(hit[count:] - hit[:-count] >= needed)
        if not len(starts):
            continue
        if bits is None:
            bits = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(own), axis=0, dtype=np.int32)])
        prints = np.packbits(bits[starts + count] - bits[starts] > 0, axis=1)
        for k, i in zip(*(x.tolist() for x in items.within(size, prints)), strict=True):
            at = int(starts[k])
            bag = Counter(own[at: at + count].tolist())
            common = (bag & items.bags[i]).total()
            score = common / (count + items.bags[i].total() - common)
            if score >= SIMILARITY and score > best.get(i, (0,))[0]:
                best[i] = score, at, width
    return best


_FOUND = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def _passages(documents: DataFrame, items: _Items) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "text"):
            found = words(*flat(pc.utf8_lower(part.column("text"))))
            counts = np.diff(found.first)
            # Whole shingles of all texts at once; only texts with one that an item has are looked at.
            asked = np.zeros(len(counts), bool)
            for shingle in sorted({min(SHINGLE, size) for size in items.by_size}):
                held = np.maximum(0, counts - shingle + 1)
                if held.any():
                    every = windows(found.hash, shingle)[ranges(found.first[:-1], held)]
                    asked[np.repeat(np.arange(len(counts)), held)[items.hits(every)]] = True
            out = [(part.column("doc_id")[int(r)].as_py(), items.ids[i], *place) for r in np.flatnonzero(asked)
                   for i, place in sorted(_search(found.hash[found.first[r]: found.first[r + 1]], items).items())]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)],
                                                 [c.split()[0] for c in _FOUND.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _FOUND)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a benchmark item that the document holds, with the best place.

    The likeness of a window of as many words as the item has (all words, if the document is
    shorter) is the sum of the smaller over the sum of the larger counts of their five-word
    shingles, in lower case (an item of fewer words is one shingle of its own length); pairs of at least 0.75 are returned. Texts that are null or without
    words, on either side, match nothing. Repeated rows of ``documents`` are reported again.
    """
    spark = documents.sparkSession
    rows = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    passes = max(1, -(-rows.count() // ITEMS_PER_PASS))
    found = []
    for k in range(passes):
        block = rows.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        items = _Items([r["item_id"] for r in block], [r["text"] for r in block])
        if items.ids:
            found.append(_passages(documents, items))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], _FOUND)


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; a document needs no ``doc_id`` for that."""
    key = F.xxhash64("text")
    found = contaminated(documents.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_text"))
    return documents.withColumn("_text", key).join(found.distinct(), "_text", "left_anti").select(documents.columns)
