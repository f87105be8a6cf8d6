"""Document fingerprints: a digest of quartile codes over hashed byte triplets.

Every text is reduced to counts of its byte triplets in a fixed number of
buckets. The digest holds, per bucket, the quartile of that text's counts into
which the bucket falls (two bits), and a code of the text's length. Texts that
share most of their content fill the same buckets most, so two digests are
compared bucket by bucket without the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.shared import materialised
from tierwise.llm.text_arrays import flat, sliced

BUCKETS = 512
#: Triplets taken at each position: the offsets of their second and third byte.
TRIPLETS = ((1, 2), (1, 3), (2, 3))
#: A quartile apart costs 1 or 2; from the lowest to the highest it costs this.
FAR_APART = 6
LENGTH_WEIGHT = 4
LENGTH_MOST = 12


def digests(data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """One row of bytes per text: the length code, then four quartile codes to a byte.

    An empty text has no triplets: all of its codes are 0.
    """
    n = len(offsets) - 1
    counts = np.zeros(n * buckets, np.int64)
    text = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    wide = data.astype(np.uint32)
    for k, (second, third) in enumerate(TRIPLETS):
        m = len(data) - third
        if m <= 0:
            continue
        with np.errstate(over="ignore"):
            h = wide[:m] | wide[second: second + m] << np.uint32(8) | wide[third: third + m] << np.uint32(16)
            h = (h + np.uint32(k << 24)) * np.uint32(0x9E3779B1)
            h = (h ^ h >> np.uint32(15)) * np.uint32(0x85EBCA77)
        own = text[:m] == text[third:]
        counts += np.bincount((text[:m] * buckets + (h >> np.uint32(16)) % np.uint32(buckets))[own],
                              minlength=n * buckets)
    table = counts.reshape(n, buckets)
    ordered = np.sort(table, axis=1)
    codes = sum((table > ordered[:, [q * buckets // 4 - 1]]).astype(np.uint8) for q in (1, 2, 3))
    packed = codes[:, 0::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
    length = np.round(8 * np.log2(1 + np.diff(offsets))).astype(np.uint8)
    return np.column_stack([length, packed])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, 0 for the largest possible difference, row by row."""
    apart = np.zeros(len(a), np.int64)
    for shift in (0, 2, 4, 6):
        d = np.abs((a[:, 1:] >> shift & 3).astype(np.int64) - (b[:, 1:] >> shift & 3))
        apart += np.where(d == 3, FAR_APART, d).sum(axis=1)
    length = LENGTH_WEIGHT * np.minimum(LENGTH_MOST, np.abs(a[:, 0].astype(np.int64) - b[:, 0]))
    return 1 - (apart + length) / (FAR_APART * 4 * (a.shape[1] - 1) + LENGTH_WEIGHT * LENGTH_MOST)


def _hex(rows: np.ndarray) -> list[str]:
    return [r.tobytes().hex() for r in rows]


def fingerprints(documents: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (lower-case hex) of every whole text; null counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(_hex(digests(*flat(part.column("text")), buckets)), pa.string())],
                ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint string")


_COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def _compare(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following, strict=True)]
    own, changed, after = (digests(*flat(pa.array(x, pa.large_string()))) for x in (texts, edited, following))
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array(_hex(own), pa.string()), pa.array(_hex(changed), pa.string()),
        pa.array(likeness(own, changed)), pa.array(likeness(own, after)),
    ], [c.split()[0] for c in _COMPARED.split(", ")])


def robustness(documents: DataFrame) -> DataFrame:
    """How far a fingerprint moves when half of the text is replaced, for every document.

    Each text is edited: its last ``n // 2`` characters give way to the first as many of the next
    document in descending ``doc_id`` order (the last is followed by the first). The rows hold the
    fingerprints of both forms, the likeness of a text to its edited form and to the next document.
    Null texts are empty; rows of one ``doc_id`` follow each other by text; a null ``doc_id`` comes
    last. An only document follows itself.

    The texts are range-partitioned once. A partition's last text is finished with the first text
    of the partition behind it, so only one text per partition is handled twice.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for part in sliced(batches, "text"):
            ids, texts = part.column("doc_id").to_pylist(), part.column("text").to_pylist()
            if held is None:
                yield edge(ids[0], texts[0], "head")
            else:
                ids, texts = [held[0], *ids], [held[1], *texts]
            held = ids[-1], texts[-1]
            if len(ids) > 1:
                done = _compare(ids[:-1], texts[:-1], texts[1:])
                yield pa.RecordBatch.from_arrays(
                    [*done.columns, *(pa.nulls(done.num_rows, pa.string()) for _ in range(2))], names)
        if held is not None:
            yield edge(*held, "tail")

    names = [c.split()[0] for c in _COMPARED.split(", ")] + ["edge", "edge_text"]

    def edge(doc_id: int | None, text: str, kind: str) -> pa.RecordBatch:
        empty = [pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), *empty, pa.array([kind]), pa.array([text])],
                                          names)

    first = materialised(rows.repartitionByRange(parts, order[0]).sortWithinPartitions(*order).mapInArrow(
        run, f"{_COMPARED}, edge string, edge_text string"), "fingerprints")

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail, head = None, None
        for batch in batches:
            for doc_id, kind, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "edge", "edge_text")),
                                          strict=True):
                if kind == "tail":
                    tail = doc_id, text
                elif tail is None:
                    head = text
                else:
                    yield _compare([tail[0]], [tail[1]], [text])
        if tail is not None:
            yield _compare([tail[0]], [tail[1]], [head])

    # Two rows per partition: in this order each partition's head stands before its tail.
    edges = first.filter("edge is not null").select("doc_id", "edge", "edge_text")
    edges = edges.repartition(1).sortWithinPartitions(F.col("doc_id").desc_nulls_last(), "edge_text", "edge")
    return first.filter("edge is null").drop("edge", "edge_text").unionByName(edges.mapInArrow(finish, _COMPARED))
