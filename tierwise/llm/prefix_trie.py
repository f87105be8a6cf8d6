"""The trie of conversation prefixes: which conversations share their first turns, and what that saves.

Every distinct sequence of first turns is a node, known by a digest. What can be counted per node is an
aggregate. Sums over subtrees are built in shards of conversations: each shard numbers its distinct prefixes by
a minimal perfect hash, scatters counts into flat arrays and adds them up through the parents' slots, the deepest
first. Every node is counted in one shard only, that of its smallest conversation, whose turns also hold all
its ancestors. So the shards' sums add up, and a first turn that most conversations share is one row per shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.shared import materialised

ROOT, NOTHING = bytes(16), b"\xff" * 16
SHARD_ROWS = 400_000
ID_BLOCK = 20_000

_PATHS = "conv_id long, depth long, prefix binary, parent binary, last_bytes long, ends boolean"
_SUMS = "prefix binary, n_children long, n_leaves long, saved_bytes long"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefixes of every conversation, from turns in order; starts with the empty prefix."""
    row, current = None, None
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if row is None or conv_id != current:
                if row is not None:
                    rows.append((*row, True))
                current, row = conv_id, (conv_id, 0, ROOT, NOTHING, 0)
            rows.append((*row, False))
            role, content = role.encode(), text.encode()
            turn = b"%d:%b%b" % (len(role), role, content)
            row = (conv_id, row[1] + 1, hashlib.blake2b(row[2] + turn, digest_size=16).digest(), row[2], len(content))
        yield _batch(rows)
    if row is not None:
        yield _batch([(*row, True)])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["conv_id", "depth", "prefix", "parent", "last_bytes", "ends"])


def paths(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``(conv_id, depth, prefix, parent, last_bytes, ends)``: the prefixes of every conversation.

    ``conv_ids`` adds conversations that may have no turns: they end at the empty prefix.
    """
    turns = conversations.filter("conv_id is not null").selectExpr(
        "cast(conv_id as long) as conv_id", "turn", "coalesce(role, '') as role", "coalesce(text, '') as text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    found = ordered.select("conv_id", "role", "text").mapInArrow(_paths, _PATHS)
    if conv_ids is not None:
        bare = conv_ids.select("conv_id").distinct().join(turns, "conv_id", "left_anti").filter("conv_id is not null")
        found = found.unionByName(bare.select(
            F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("prefix"),
            F.lit(NOTHING).alias("parent"), F.lit(0).cast("long").alias("last_bytes"), F.lit(True).alias("ends")))
    return materialised(found, "prefixes")


class PerfectSlots:
    """Numbers 0 to n-1 for n distinct 128-bit digests, without collisions and without gaps.

    Digests that share a place with others move on to the next, smaller level. A found slot is verified by
    the digest that it was given to, so a foreign digest is never taken for a known one.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.empty_like(digests)
        rest, given = digests, 0
        while len(rest):
            at = self._places(rest, 2 * len(rest), len(self.levels))
            taken = np.bincount(at, minlength=2 * len(rest)) == 1
            slots = given - 1 + np.cumsum(taken)
            self.levels.append((taken, slots))
            alone = taken[at]
            self.digests[slots[at[alone]]] = rest[alone]
            rest, given = rest[~alone], given + int(alone.sum())

    @staticmethod
    def _places(digests: np.ndarray, size: int, level: int) -> np.ndarray:
        mixed = digests[:, 0] + np.uint64(level) * (digests[:, 1] | np.uint64(1))
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those without one."""
        found, rest = np.full(len(digests), -1), np.arange(len(digests))
        for level, (taken, slots) in enumerate(self.levels):
            at = self._places(digests[rest], len(taken), level)
            hit = taken[at]
            found[rest[hit]] = slots[at[hit]]
            rest = rest[~hit]
        known = found >= 0
        known[known] = (self.digests[found[known]] == digests[known]).all(axis=1)
        return np.where(known, found, -1)


def _digests(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 2)


def _sums(rows: pa.Table, carried: dict[bytes, np.ndarray]) -> tuple[pa.RecordBatch, dict[bytes, np.ndarray]]:
    """Children, leaves and saved bytes below every prefix of one shard, and what goes to the next shard.

    Only the conversation that the shard's end cuts can have a prefix whose parent is missing. Its sums
    are carried on to that parent.
    """
    slots = PerfectSlots(_digests(pc.unique(rows["prefix"])))
    n = len(slots.digests)
    at = slots.find(_digests(rows["prefix"]))
    parent, depth, sums = np.full(n, -1), np.zeros(n, np.int64), np.zeros((3, n), np.int64)
    above = slots.find(_digests(rows["parent"]))
    parent[at], depth[at] = above, rows["depth"].to_numpy()
    own, leaf, saved = (rows[name].to_numpy() for name in ("own", "leaf", "saved"))
    np.add.at(sums[0], above[above >= 0], own[above >= 0])
    np.add.at(sums[1], at, leaf)
    np.add.at(sums[2], at, saved)
    for digest, more in carried.items():
        sums[:, slots.find(_digests(pa.array([digest])))[0]] += more
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for total in sums[1:]:
            np.add.at(total, parent[level], total[level])
    cut: dict[bytes, np.ndarray] = {}
    for row in np.flatnonzero((above < 0) & (rows["depth"].to_numpy() > 0)).tolist():
        cut[rows["parent"][row].as_py()] = np.array([own[row], sums[1, at[row]], sums[2, at[row]]])
    some = np.flatnonzero(sums.any(axis=0))
    names = pa.array([digest.tobytes() for digest in slots.digests[some]], pa.binary())
    return pa.RecordBatch.from_arrays([names, *(pa.array(total[some]) for total in sums)],
                                      ["prefix", "n_children", "n_leaves", "saved_bytes"]), cut


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    carried: dict[bytes, np.ndarray] = {}
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= size:
            found, carried = _sums(pa.Table.from_batches(held), carried)
            yield found
            held = []
    if sum(map(len, held)):
        yield _sums(pa.Table.from_batches(held), carried)[0]


def nodes(path: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per distinct prefix of the conversations in ``path``, the result of :func:`paths`.

    ``prefix`` and ``parent`` are digests, ``depth`` counts turns, ``conv_id`` is the smallest conversation that
    starts with the prefix and ``parent_conv_id`` that of its parent (null for the empty prefix). ``n_convs``
    conversations start with it and ``n_ends`` end there; ``n_children`` and ``n_leaves`` count the prefixes one
    turn longer and the longest ones below. ``saved_bytes`` tells how much text need not be processed again if
    every shared prefix from here on is processed once.

    Turns are ordered by ``turn``, nulls first, then role and text; repeated turns count each. A null role
    or text is empty. Turns without ``conv_id`` and other columns are left out. Without conversations there are
    no rows. A shard may end within a conversation, so memory does not grow with a conversation's length.
    """
    facts = materialised(path.groupBy("prefix").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("last_bytes").alias("last_bytes"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends")), "prefix-facts")
    counted = facts.selectExpr("conv_id", "depth", "1L as own", "if(n_ends = n_convs, 1L, 0L) as leaf",
                               "(n_convs - 1) * last_bytes as saved")
    rows = path.select("conv_id", "depth", "prefix", "parent").join(counted, ["conv_id", "depth"], "left")
    ordered = rows.na.fill(0, ["own", "leaf", "saved"]).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
    sums = ordered.mapInArrow(lambda batches: _shards(batches, shard_rows), _SUMS).groupBy("prefix").agg(
        *(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_bytes")))
    # Both sides are read from written tables, so Spark can split a prefix with very many children.
    parents = facts.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return facts.drop("last_bytes").join(parents, "parent", "left").join(sums, "prefix", "left").na.fill(
        0, ["n_children", "n_leaves", "saved_bytes"])


def _id_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prefix, ids = batch.column(0), batch.column(1)
        bounds = [0, *(k for k in range(1, len(batch)) if prefix[k] != prefix[k - 1]), len(batch)] if len(batch) else []
        rows = [(prefix[a].as_py(), ids[a].as_py(), ",".join(map(str, ids[a:b].to_pylist()))) for a, b in zip(bounds, bounds[1:])]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()),
                                          pa.array(columns[2], pa.string())], ["prefix", "first_id", "ids"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for prefix, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if prefix == current:
                digest.update(b"," + ids.encode())
                continue
            if digest is not None:
                done.append((current, digest.hexdigest()))
            current, digest = prefix, hashlib.sha256(ids.encode())
        yield _named(done)
    if digest is not None:
        yield _named([(current, digest.hexdigest())])


def _named(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["prefix", "ends_sha256"])


def end_digests(path: DataFrame) -> DataFrame:
    """``(prefix, ends_sha256)``: a digest of the conversations that end at each prefix, to compare versions.

    It is the SHA-256 of their ids in ascending order, joined by commas. The ids are sorted and joined in
    blocks over all tasks, so for a prefix where very many conversations end, one task only hashes the blocks.
    """
    ends = path.filter("ends").select("prefix", "conv_id")
    blocks = ends.repartitionByRange("prefix", "conv_id").sortWithinPartitions("prefix", "conv_id").mapInArrow(
        _id_blocks, "prefix binary, first_id long, ids string")
    return blocks.repartition("prefix").sortWithinPartitions("prefix", "first_id").select("prefix", "ids").mapInArrow(
        _id_digests, "prefix binary, ends_sha256 string")
