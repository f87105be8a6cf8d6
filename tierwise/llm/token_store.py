"""Token ids of a corpus in bit-packed files with random access.

A file starts with ``MAGIC``, the bits per id (one byte) and the ids per block
(four bytes, little-endian). Blocks follow: every id takes the same number of
bits, the least that the vocabulary needs, lowest bit first; each block is
filled up to a whole byte. The file ends with the byte offset of every block
(eight bytes each), the number of ids and the number of blocks (eight bytes
each). So any range of ids is found and unpacked without the rest.

Texts are cut into short pieces at places where the tokenizer cuts as well, and
each distinct piece is encoded once per worker.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.shared import attempt_file, file_system, materialised
from tierwise.llm.text_arrays import flat, hashes, ranges, sliced
from tierwise.session import run_dir

MAGIC = b"IDPACK1\n"
BLOCK = 1 << 16
HEADER = len(MAGIC) + 5
END_ID = 0
#: Distinct pieces whose ids a worker remembers.
REMEMBERED = 4_000_000
#: Ids that a task unpacks at once.
READ_IDS = 1 << 21


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids in ``data``."""
    wide = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        wide[:, : bits // 8] = np.frombuffer(data, np.uint8, count * bits // 8).reshape(count, -1)
    else:
        flags = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
        wide[:, : -(-bits // 8)] = np.packbits(flags, axis=1, bitorder="little")
    return wide.view("<u4").ravel()


class IdWriter:
    """Writes one file of ids."""

    def __init__(self, path: str, bits: int, block: int = BLOCK):
        system, inner = file_system(path)
        system.create_dir(os.path.dirname(inner), recursive=True)
        self.out, self.bits, self.block = system.open_output_stream(inner), bits, block
        self.out.write(MAGIC + bytes([bits]) + block.to_bytes(4, "little"))
        self.rest, self.count, self.offsets, self.at = np.zeros(0, np.uint32), 0, [], HEADER

    def write(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self.rest = np.concatenate([self.rest, ids])
        whole = len(self.rest) // self.block * self.block
        for k in range(0, whole, self.block):
            self._block(self.rest[k: k + self.block])
        self.rest = self.rest[whole:]

    def _block(self, ids: np.ndarray) -> None:
        packed = pack_ids(ids, self.bits)
        self.offsets.append(self.at)
        self.out.write(packed)
        self.at += len(packed)

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        self.out.write(np.array([*self.offsets, self.count, len(self.offsets)], "<u8").tobytes())
        self.out.close()


class IdReader:
    """Random access to one file of ids."""

    def __init__(self, path: str):
        system, inner = file_system(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        head = self.file.read_at(HEADER, 0)
        if head[: len(MAGIC)] != MAGIC:
            raise ValueError(f"{path} holds no packed ids")
        self.bits, self.block = head[len(MAGIC)], int.from_bytes(head[-4:], "little")
        self.count, blocks = np.frombuffer(self.file.read_at(16, size - 16), "<u8").tolist()
        table = self.file.read_at(8 * blocks, size - 16 - 8 * blocks)
        self.offsets = [*np.frombuffer(table, "<u8").tolist(), size - 16 - 8 * blocks]

    def read(self, start: int, count: int) -> np.ndarray:
        """Ids ``start`` to ``start + count``."""
        if count <= 0:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (start + count - 1) // self.block
        data = self.file.read_at(self.offsets[last + 1] - self.offsets[first], self.offsets[first])
        out = []
        for b in range(first, last + 1):
            own = data[self.offsets[b] - self.offsets[first]: self.offsets[b + 1] - self.offsets[first]]
            out.append(unpack_ids(own, min(self.block, self.count - b * self.block), self.bits))
        return np.concatenate(out)[start - first * self.block:][:count]


_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Punctuation that ends a word; an apostrophe may belong to a contraction.
_STOP = np.zeros(256, bool)
_STOP[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = True
#: First bytes of characters that aren't blank: printable ASCII, and leads without any Unicode space.
_SOLID = np.zeros(256, bool)
_SOLID[[*range(33, 127), *(b for b in range(0xC3, 0xF5) if b not in (0xE1, 0xE2, 0xE3))]] = True


def _pieces(data: np.ndarray, offsets: np.ndarray, stop: np.ndarray = _STOP) -> np.ndarray:
    """Where pieces start: at each text, before a space that a word follows, and between a word and punctuation.

    Byte-level vocabularies cut at all of these places, so that the ids of the pieces are the ids of the text.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == 32) & _SOLID[data[1:]]
    cut[1:-1] |= _LETTER[data[:-1]] & stop[data[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Encodes texts with a byte-level tokenizer and remembers the ids of each distinct piece."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.stop = _STOP.copy()  # the names of special tokens stay whole
        self.stop[[b for t in self.tokenizer.get_added_tokens_decoder().values() for b in t.content.encode()]] = False
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, fresh: np.ndarray, texts: list[str]) -> None:
        """``fresh`` is sorted, and no hash in it is known."""
        ids = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        length = np.array([len(x) for x in ids], np.int64)
        at = np.searchsorted(self.known, fresh)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(length) - length)
        self.length = np.insert(self.length, at, length)
        self.known = np.insert(self.known, at, fresh)
        self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], np.uint32)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        starts = _pieces(data, offsets, self.stop)
        sizes = np.diff(np.append(starts, len(data)))
        unique, example, piece = np.unique(hashes(data, sizes), return_index=True, return_inverse=True)
        if len(self.known) + len(unique) > REMEMBERED:
            self._forget()
        missing = np.flatnonzero(~np.isin(unique, self.known, assume_unique=True))
        if len(missing):
            raw = data.tobytes()
            self._learn(unique[missing], [raw[starts[i]: starts[i] + sizes[i]].decode() for i in example[missing]])
        place = np.searchsorted(self.known, unique)[piece]
        counts = self.length[place]
        before = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ranges(self.start[place], counts)], np.diff(before[np.searchsorted(starts, offsets)])


_ENCODERS: dict[str, Encoder] = {}


def _encoder(tokenizer_file: str) -> Encoder:
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = Encoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def write_ids(documents: DataFrame, tokenizer_file: str, vocabulary: int, folder: str) -> DataFrame:
    """Write the ids of every whole text to files in ``folder`` and return the index of the documents.

    The documents lie in ascending ``doc_id`` order (null first, equal ones by text), each followed by
    the id 0. The index has ``doc_id``, ``file``, ``file_start`` and ``n_tokens`` (with the end id),
    and ``start``, the number of ids in all documents before. A null text is empty: just the end id.
    ``tokenizer_file`` must be readable on every executor.
    """
    bits = max(1, (vocabulary - 1).bit_length())
    spark = documents.sparkSession
    order = [F.col("doc_id").asc_nulls_first(), F.col("text")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, encoder = None, _encoder(tokenizer_file)
        for part in sliced(batches, "text", 4 << 20):
            if writer is None:
                path = attempt_file(folder, ".ids")
                writer = IdWriter(path, bits)
            ids, counts = encoder.encode(*flat(part.column("text")))
            at = writer.count + np.cumsum(counts + 1) - counts - 1
            writer.write(np.insert(ids, np.cumsum(counts), END_ID).astype(np.uint32))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([path] * len(counts)), pa.array(at), pa.array(counts + 1)],
                ["doc_id", "file", "file_start", "n_tokens"])
        if writer is not None:
            writer.close()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    index = materialised(rows.repartitionByRange(parts, order[0]).sortWithinPartitions(*order).mapInArrow(
        run, "doc_id long, file string, file_start long, n_tokens long"), "id-index")
    # One row per file: file names start with the number of the range.
    before = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    return index.join(F.broadcast(before), "file").select(
        "doc_id", "file", "file_start", "n_tokens", (F.col("before") + F.col("file_start")).alias("start"))


def read_checksums(index: DataFrame) -> DataFrame:
    """``index`` with ``ids_crc32``: the checksum of each document's ids as read from the files."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: tuple[str, IdReader] | None = None
        for batch in batches:
            files = batch.column("file").to_pylist()
            starts, counts = (batch.column(c).to_numpy() for c in ("file_start", "n_tokens"))
            sums, at = np.zeros(len(files), np.int64), 0
            while at < len(files):
                to, total = at + 1, counts[at]
                while (to < len(files) and files[to] == files[at] and starts[to] == starts[to - 1] + counts[to - 1]
                       and total + counts[to] <= READ_IDS):
                    total += counts[to]
                    to += 1
                if open_ is None or open_[0] != files[at]:
                    open_ = files[at], IdReader(files[at])
                ids = open_[1].read(int(starts[at]), int(total)).astype("<u4")
                for k in range(at, to):
                    own = ids[starts[k] - starts[at]:][: counts[k]]
                    sums[k] = zlib.crc32(own)
                at = to
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums)], [*batch.schema.names, "ids_crc32"])

    return index.select("doc_id", "file", "file_start", "n_tokens", "start").mapInArrow(
        run, "doc_id long, file string, file_start long, n_tokens long, start long, ids_crc32 long")


def stored_ids(documents: DataFrame, tokenizer_file: str, vocabulary: int) -> DataFrame:
    """Write a corpus to a new shared folder and read it back: the index with the checksums of the ids."""
    folder = run_dir(documents.sparkSession, "ids")
    return read_checksums(write_ids(documents, tokenizer_file, vocabulary, folder))
