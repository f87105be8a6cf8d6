"""Conversion of legacy ARC web archives to WARC, and reading of the result.

An ARC file is a row of records: a header line, as many bytes as it declares,
and a line feed. The first record describes the file; its version says which
fields the header lines have. Each record becomes a WARC record with the
identifier, time, type and digests that ARC does not have.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.shared import attempt_file, file_system, materialised
from tierwise.session import run_dir

#: Fields of a header line after the URL, by version; the length is last in both.
FIELDS = {
    "1": ("ip", "date", "content_type", "length"),
    "2": ("ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads of fewer bytes are stored again each time.
REVISIT_BYTES = 1_000
#: HTTP header that numbers the captures; of equal payloads, the highest number is stored.
NUMBER_HEADER = "X-Capture-Number"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of packed records in a WARC file, about.
FILE_BYTES = 1 << 30


class ArcRecord(NamedTuple):
    """One record of an ARC file and where its header line starts."""

    position: int
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes


def parse_arc(content: bytes) -> Iterator[ArcRecord]:
    """The captures in an ARC file, which may be compressed.

    The declared length alone says where a record ends. A URL may hold spaces, so a header line is
    read from its end. A file that breaks off, or a line without the fields of its version, raises
    ``ValueError``.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, FIELDS["1"]
    while at < len(content):
        if content[at: at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        parts = content[at: end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r").rsplit(" ")
        # The file's own description has the five fields of version 1 whatever version it announces.
        own = FIELDS["1"] if at == 0 and parts[0].startswith("filedesc:") else fields
        if end < 0 or len(parts) <= len(own) or not parts[-1].isdigit():
            raise ValueError(f"no ARC record at byte {at}")
        length = int(parts[-1])
        block = content[end + 1: end + 1 + length]
        if len(block) < length:
            raise ValueError(f"the ARC record at byte {at} declares {length} bytes and has {len(block)}")
        value = dict(zip(own, parts[-len(own):], strict=True))
        if parts[0].startswith("filedesc:"):
            version = block.split(b" ", 1)[0].decode("ascii", "replace")
            if version not in FIELDS:
                raise ValueError(f"ARC version {version!r} is unknown")
            fields = FIELDS[version]
        else:
            yield ArcRecord(at, " ".join(parts[: -len(own)]), value["ip"], value["date"], value["content_type"], block)
        at = end + 1 + length


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a capture, with its blank line, and the payload; a block without one is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [m.end() for m in [re.search(rb"\r?\n\r?\n", block)] if m]
    return (block[: ends[0]], block[ends[0]:]) if ends else (block, b"")


def warc_date(date: str) -> str:
    """``YYYYMMDDhhmmss``, or a beginning of it, as a WARC date; missing parts are the lowest."""
    digits = re.match(r"\d*", date)[0][:14]
    full = digits + "00000101000000"[len(digits):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def record_id(source: str, position: int) -> str:
    """The same identifier whenever the same record is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{position}')}>"


_CAPTURES = ("record_id string, url string, ip string, date string, content_type string, number long, header binary, "
             "payload binary, payload_bytes long, digest string")


def captures(arcs: DataFrame) -> DataFrame:
    """All captures in ARC files given as rows of ``path`` and ``content``; null content has none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = [c.split()[0] for c in _CAPTURES.split(", ")], {
            "number": pa.int64(), "header": pa.binary(), "payload": pa.binary(), "payload_bytes": pa.int64()}
        for batch in batches:
            for source, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, size = [], 0
                for r in parse_arc(content.as_py() or b""):
                    header, payload = split_http(r.block)
                    number = re.search(rb"(?im)^" + NUMBER_HEADER.encode() + rb":\s*(-?\d+)\s*$", header)
                    rows.append((record_id(source, r.position), r.url, r.ip, warc_date(r.date), r.content_type,
                                 int(number[1]) if number else None, header, payload, len(payload),
                                 hashlib.sha1(payload).hexdigest()))
                    size += len(r.block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)

    return arcs.select("path", "content").mapInArrow(run, _CAPTURES)


def _base32(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def warc_record(row: dict) -> bytes:
    """One WARC record. A revisit has the HTTP header alone and names the record with the payload."""
    again = row["refers_to"] is not None
    block = row["header"] if again else row["header"] + row["payload"]
    fields = {
        "WARC-Type": "revisit" if again else "response" if row["header"] else "resource",
        "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"], "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"], "WARC-Payload-Digest": _base32(row["digest"]),
        "WARC-Block-Digest": _base32(hashlib.sha1(block).hexdigest()),
        "X-Payload-Length": str(row["payload_bytes"]),
        **({"WARC-Refers-To": row["refers_to"], "WARC-Profile": PROFILE} if again else {}),
        "Content-Type": "application/http; msgtype=response" if row["header"] else row["content_type"],
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_warc(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of a WARC record, names in lower case, and its block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in head.decode().split("\r\n")[1:])}
    return fields, rest[: int(fields["content-length"])]


def write_warcs(found: DataFrame, folder: str) -> DataFrame:
    """Write captures to WARC files in ``folder``; returns where each record lies.

    Of captures with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the highest
    number is stored in full (of equal numbers, the largest identifier) and the others refer to it.
    """
    large = found.filter(F.col("payload_bytes") >= REVISIT_BYTES)
    stored = large.groupBy("digest").agg(
        F.max(F.struct("number", "record_id")).alias("stored"), F.count("*").alias("n")).filter("n > 1").select(
        "digest", F.col("stored.record_id").alias("stored_id"))
    rows = found.join(stored, "digest", "left").withColumn("refers_to", F.when(
        (F.col("payload_bytes") >= REVISIT_BYTES) & (F.col("stored_id") != F.col("record_id")), F.col("stored_id")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, at = None, "", 0
        for batch in batches:
            places = []
            for k in range(batch.num_rows):
                if out is None or at > FILE_BYTES:
                    if out is not None:
                        out.close()
                    path, at = attempt_file(folder, ".warc.gz"), 0
                    system, inner = file_system(path)
                    system.create_dir(inner.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(inner, compression=None)
                record = gzip.compress(warc_record(batch.slice(k, 1).to_pylist()[0]), 3, mtime=0)
                out.write(record)
                places.append((path, at, len(record)))
                at += len(record)
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*places, strict=True)], ["file", "at", "size"])
        if out is not None:
            out.close()

    return materialised(rows.drop("stored_id").mapInArrow(run, "file string, at long, size long"), "warc-index")


_RECORDS = ("record_id string, record_type string, url string, date string, number long, refers_to string, "
            "payload_bytes long, payload_digest string")


def read_warcs(index: DataFrame) -> DataFrame:
    """The records at the places in ``index``; the payload of a stored record must match its digest."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = "", None
        names = [c.split()[0] for c in _RECORDS.split(", ")]
        for batch in batches:
            rows = []
            for path, at, size in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "size")), strict=True):
                if path != opened:
                    system, inner = file_system(path)
                    opened, file = path, system.open_input_file(inner)
                fields, block = parse_warc(zlib.decompress(file.read_at(size, at), 31))
                header, payload = split_http(block)
                digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                if fields["warc-type"] != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"{path}: the record at byte {at} doesn't match its digest")
                number = re.search(rb"(?im)^" + NUMBER_HEADER.encode() + rb":\s*(-?\d+)\s*$", header)
                rows.append((fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"],
                             int(number[1]) if number else None, fields.get("warc-refers-to"),
                             int(fields["x-payload-length"]), digest))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if n in ("number", "payload_bytes") else pa.string())
                     for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)

    return index.mapInArrow(run, _RECORDS)


def convert(arcs: DataFrame) -> DataFrame:
    """Convert ARC files to WARC files in a new shared folder and return their records as read back.

    ``arcs`` has a row per file with ``path`` and ``content``, as the source ``binaryFile`` gives it.
    ``refers_to_number`` is the number of the capture that a revisit refers to.
    """
    records = materialised(read_warcs(write_warcs(captures(arcs), run_dir(arcs.sparkSession, "warc"))), "warc-records")
    # A file that is given twice has its records twice, under the same identifiers.
    targets = records.filter("record_type != 'revisit'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("number").alias("refers_to_number"))
    again = records.filter("record_type = 'revisit'").join(targets, "refers_to", "left")
    rest = records.filter("record_type != 'revisit'").withColumn("refers_to_number", F.lit(None).cast("long"))
    return rest.unionByName(again)
