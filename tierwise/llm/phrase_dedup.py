"""Removal of passages that occur in an earlier document, with repeated-phrase automata.

Documents are dealt into chunks by ranges of ``doc_id``, so a passage's first
document lies in the first chunk that holds it. The work takes four steps:

1. Hashes of all 13-word windows meet by hash, which tells what recurs and where.
2. The chunk with the first document of a recurring passage sends its words to
   each chunk where it recurs.
3. Every chunk compiles an Aho-Corasick automaton from the passages it was sent
   and streams its documents through it. A passage enters as consecutive
   phrases of seven words: every 13 words of a passage hold one of them whole.
4. Around the phrases located, windows are compared with those of the passages.

No step gathers more than a chunk, or the hashes of one range, in a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.near_dedup import _groups
from tierwise.llm.shared import materialised
from tierwise.llm.text_arrays import Words, flat, ranges, sliced, windows, words

WINDOW = 13
PHRASE = (WINDOW + 1) // 2
CHUNK_BYTES = 4 << 20
LAST = (1 << 63) - 1

_WORD = re.compile(r"[^ \t\n\x0b\x0c\r]+")


def _windows(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window of every text, the place of its first word, and the text's number."""
    counts = np.maximum(0, np.diff(found.first) - WINDOW + 1)
    at = ranges(found.first[:-1], counts)
    every = windows(found.hash, WINDOW)
    return every[at] if len(at) else every[:0], at, np.repeat(np.arange(len(counts)), counts)


def _deal(documents: DataFrame) -> DataFrame:
    """All documents with ``chunk``, which rises with ``doc_id``, and ``row``, which tells apart rows of one id."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(size // CHUNK_BYTES))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("rank"))
    return materialised(rows.repartitionByRange(chunks, "rank").select(
        "*", F.spark_partition_id().alias("chunk")), "chunks")


def _hashes(buckets: int):
    """For each chunk and range of hashes: its windows' hashes, twice if several of its texts hold one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "text", CHUNK_BYTES):
            chunk = part.column("chunk").to_numpy()
            for c in np.unique(chunk):
                own = part.filter(pa.array(chunk == c))
                hash_, _, text = _windows(words(*flat(own.column("text"))))
                order = np.lexsort((text, hash_))
                hash_, text = hash_[order], text[order]
                fresh = np.ones(len(hash_), bool)
                fresh[1:] = (hash_[1:] != hash_[:-1]) | (text[1:] != text[:-1])
                hash_ = hash_[fresh]
                hash_ = hash_[np.concatenate([np.ones(min(2, len(hash_)), bool), hash_[2:] != hash_[:-2]])]
                bucket = ((hash_ >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full), pa.array(np.full(len(full), c, np.int32)),
                     pa.array([hash_[cuts[b]: cuts[b + 1]].tobytes() for b in full], pa.binary())],
                    ["bucket", "chunk", "hashes"])

    return run


def _requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk: which windows, first found in it, recur in which chunks."""
    for group in _groups(batches, ["bucket"]):
        blobs = group.column("hashes").to_pylist()
        hash_ = np.frombuffer(b"".join(blobs), np.uint64)
        chunk = np.repeat(group.column("chunk").to_numpy(), [len(b) // 8 for b in blobs])
        order = np.lexsort((chunk, hash_))
        hash_, chunk = hash_[order], chunk[order]
        start = np.flatnonzero(np.concatenate([[True], hash_[1:] != hash_[:-1]]))
        first = np.repeat(chunk[start], np.diff(np.append(start, len(hash_))))
        again = np.ones(len(hash_), bool)
        again[start] = False
        again[1:] &= (chunk[1:] != chunk[:-1]) | (chunk[1:] == first[1:])
        hash_, chunk, first = hash_[again], chunk[again], first[again]
        order = np.argsort(first, kind="stable")
        hash_, chunk, first = hash_[order], chunk[order], first[order]
        sources, cuts = np.unique(first, return_index=True)
        ends = np.append(cuts[1:], len(first))
        yield pa.RecordBatch.from_arrays(
            [pa.array(sources, pa.int32()),
             pa.array([hash_[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
             pa.array([chunk[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary())],
            ["chunk", "hashes", "wanted_by"])


_PASSAGE = "chunk int, rank long, passage string"


def _send(documents: pa.Table, requests: pa.Table) -> pa.Table:
    """The passages of this chunk that recur, once for each chunk that wants them."""
    names = [c.split()[0] for c in _PASSAGE.split(", ")]
    if not (documents.num_rows and requests.num_rows):
        return pa.table([pa.array([], pa.int32()), pa.array([], pa.int64()), pa.array([], pa.string())], names)
    documents = documents.sort_by("rank").combine_chunks()
    data, offsets = flat(documents.column("text").combine_chunks())
    found = words(data, offsets)
    hash_, at, text = _windows(found)
    unique, example = np.unique(hash_, return_index=True)
    wanted = np.frombuffer(b"".join(requests.column("hashes").to_pylist()), np.uint64)
    chunk = np.frombuffer(b"".join(requests.column("wanted_by").to_pylist()), np.int32)
    window = example[np.searchsorted(unique, wanted)]
    order = np.lexsort((window, chunk))
    window, chunk = window[order], chunk[order]
    place, text = at[window], text[window]
    opens = np.ones(len(place), bool)
    opens[1:] = (chunk[1:] != chunk[:-1]) | (text[1:] != text[:-1]) | (place[1:] > place[:-1] + 1)
    start = np.flatnonzero(opens)
    last = np.append(start[1:], len(place)) - 1
    raw = data.tobytes()
    passages = [raw[a:b].decode() for a, b in zip(found.start[place[start]].tolist(),
                                                  found.end[place[last] + WINDOW - 1].tolist(), strict=True)]
    rank = documents.column("rank").to_numpy()[text[start]]
    return pa.table([pa.array(chunk[start]), pa.array(rank), pa.array(passages, pa.string())], names)


def _automaton(passages: list[str]):
    import ahocorasick

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for passage in passages:
        own = _WORD.findall(passage)
        for k in range(0, len(own) - PHRASE + 1, PHRASE):
            automaton.add_word(f" {' '.join(own[k: k + PHRASE])} ")
    automaton.make_automaton()
    return automaton


_CLEANED = "doc_id long, text string, n_words long, n_removed long"


def _remove(documents: pa.Table, passages: pa.Table) -> pa.Table:
    """The documents of a chunk without the words that the passages cover."""
    column = documents.column("text").combine_chunks()
    rank = documents.column("rank").to_numpy()
    found = words(*flat(column))
    gone = np.zeros(len(found.hash) + 1, np.int64)
    texts = [_WORD.findall(t) for t in column.to_pylist()]
    if passages.num_rows:
        automaton = _automaton(passages.column("passage").to_pylist())
        near = np.zeros(len(found.hash) + WINDOW + 1, np.int64)
        for own, first in zip(texts, found.first.tolist(), strict=False):
            if len(own) < WINDOW:
                continue
            ends = np.fromiter((end for end, _ in automaton.iter(f" {' '.join(own)} ")), np.int64)
            if len(ends):
                stops = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) + 1)
                phrase = first + np.searchsorted(stops, ends) - PHRASE + 1
                np.add.at(near, np.maximum(first, phrase - WINDOW + PHRASE), 1)
                np.add.at(near, phrase + 1, -1)
        hash_, at, text = _windows(found)
        close = np.cumsum(near)[at] > 0
        hash_, at, text = hash_[close], at[close], text[close]
        known, _, source = _windows(words(*flat(passages.column("passage").combine_chunks())))
        ranks = passages.column("rank").to_numpy()[source]
        order = np.lexsort((ranks, known))
        known, ranks = known[order], ranks[order]
        place = np.minimum(np.searchsorted(known, hash_), len(known) - 1)
        covered = at[(known[place] == hash_) & (ranks[place] < rank[text])]
        np.add.at(gone, covered, 1)
        np.add.at(gone, covered + WINDOW, -1)
    kept = np.cumsum(gone[:-1]) == 0
    left, removed = [], []
    for own, first in zip(texts, found.first.tolist(), strict=False):
        mask = kept[first: first + len(own)]
        left.append(" ".join(own if mask.all() else [w for w, k in zip(own, mask.tolist(), strict=True) if k]))
        removed.append(len(own) - int(mask.sum()))
    return pa.table([documents.column("doc_id"), pa.array(left, pa.string()), pa.array(np.diff(found.first)),
                     pa.array(removed, pa.int64())], [c.split()[0] for c in _CLEANED.split(", ")])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document without the passages that an earlier document holds: ``doc_id``, ``text``, counts of words.

    A word goes if it lies in any 13 consecutive words that also occur in a document with a smaller
    ``doc_id``, judged on the input. The words left are joined by single spaces. Words are kept as
    written; null texts have none. Rows that share a ``doc_id`` do not take words from each other;
    rows without one count as the last.
    """
    rows = _deal(documents)
    buckets = max(1, rows.select(F.max("chunk")).first()[0] or 1)
    recurring = materialised(
        rows.select("chunk", "text").mapInArrow(_hashes(buckets), "bucket long, chunk int, hashes binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_requests, "chunk int, hashes binary, wanted_by binary"), "recurring")
    by_chunk = rows.groupBy("chunk")
    passages = materialised(by_chunk.cogroup(recurring.groupBy("chunk")).applyInArrow(_send, _PASSAGE), "passages")
    return by_chunk.cogroup(passages.groupBy("chunk")).applyInArrow(_remove, _CLEANED)
