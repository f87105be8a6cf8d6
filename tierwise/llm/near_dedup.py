"""Near-duplicate documents by a chosen-path similarity join on minwise tokens.

Every document is reduced to the minima of its word shingles under many hash
functions. A tree starts with all documents in one node and branches a node
by the minima at a few positions, chosen by the node's own path: similar
documents agree there and stay together. Nodes that have become small are
compared exhaustively, and independent trees are repeated until a similar pair
is missed in all of them with negligible probability. What the trees propose is
then confirmed on the full shingle sets.

Only what decides about groups is compared. Equal sets are one set; proposals
are spanning trees; and in a group of thousands of near copies each member is
compared with one of them first, and only those that do not match it with the
rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.components import components
from tierwise.llm.shared import materialised
from tierwise.llm.text_arrays import flat, mix, ranges, shingles, sliced, words

SHINGLE = 5
PERCENT = 75
POSITIONS = 64
TREES = 6
#: Children that a node gives each document.
BRANCHES = 2
DEPTH = 4
SMALL_NODE = 256
#: Share of equal minima from which a pair is proposed: 3.7 standard deviations below 0.75.
PROPOSED = 0.55
#: Shares of minima that a member of a large node has in common with the node's pivot: from the first it is
#: tied to the pivot, from the second it is settled with it.
TIED = 0.45
SETTLED = 0.8
#: Members of a group that one task confirms together.
BLOCK = 512

_SEEDS = mix(np.arange(1, POSITIONS + 1)).astype(np.uint32)


def _minima(hash_: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text with shingles, the smallest of them under every hash function."""
    low = (hash_ >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first), POSITIONS), np.uint32)
    for k, seed in enumerate(_SEEDS):
        h = (low ^ seed) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x85EBCA77)
        out[:, k] = np.minimum.reduceat(h, first)
    return out


def _set_ids(hash_: np.ndarray, first: np.ndarray) -> list[bytes]:
    with np.errstate(over="ignore"):
        pair = np.column_stack([np.add.reduceat(hash_, first), np.add.reduceat(mix(hash_ + np.uint64(1)), first)])
    return [row.tobytes() for row in pair]


def _locator() -> Column:
    """Where a text is found again: its ``doc_id``, or a hash of the text if it has none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("locator")


def sketches(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``locator``, ``n_shingles``, and, unless there are none, ``set_id`` and ``minima`` of every whole text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "text"):
            found = shingles(words(*flat(part.column("text")), lower=True), SHINGLE)
            sizes = np.diff(found.first)
            full = np.flatnonzero(sizes)
            ids, minima = np.full(len(sizes), None, object), np.full(len(sizes), None, object)
            if len(full):
                ids[full] = _set_ids(found.hash, found.first[full])
                minima[full] = [row.tobytes() for row in _minima(found.hash, found.first[full])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("locator"), pa.array(sizes), pa.array(ids, pa.binary()), pa.array(minima, pa.binary())],
                ["doc_id", "locator", "n_shingles", "set_id", "minima"])

    return documents.select(F.col("doc_id").cast("long"), _locator(), "text").mapInArrow(
        run, "doc_id long, locator long, n_shingles long, set_id binary, minima binary")


def _branch(rows: DataFrame, trees: int = 0) -> DataFrame:
    """The children of each ``(node, set_id, minima)``; with ``trees``, the first nodes of that many trees."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            minima = np.frombuffer(b"".join(batch.column("minima").to_pylist()), np.uint32).reshape(-1, POSITIONS)
            starts = ([np.full(len(minima), t, np.uint64) for t in range(trees)] if trees else
                      [batch.column("node").to_numpy().view(np.uint64)])
            for node in starts:
                path = mix(node + np.uint64(0x5851F42D))
                for k in range(BRANCHES):  # distinct positions: one from each part of the minima
                    width = POSITIONS // BRANCHES
                    at = k * width + ((path >> np.uint64(8 * k)) % np.uint64(width)).astype(np.int64)
                    token = minima[np.arange(len(minima)), at].astype(np.uint64) | at.astype(np.uint64) << np.uint64(32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mix(path ^ mix(token)).view(np.int64)), batch.column("set_id")], ["node", "set_id"])

    return rows.mapInArrow(run, "node long, set_id binary")


def _groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.column_stack([batch.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        edges = [0, *cuts.tolist(), len(values)]
        if held and tuple(values[0]) != last:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
        last = tuple(values[-1])
    if held:
        yield pa.Table.from_batches(held)


def _compare_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all minima of each small node; propose a spanning tree of the pairs that look similar."""
    left, right = [], []
    for node in _groups(batches, ["node"]):
        ids = node.column("set_id").to_pylist()
        minima = np.frombuffer(b"".join(node.column("minima").to_pylist()), np.uint32).reshape(-1, POSITIONS)
        alike = (minima[:, None, :] == minima[None]).mean(axis=2) >= PROPOSED
        root, before = np.arange(len(ids)), None
        while before is None or (root != before).any():
            before, root = root, np.where(alike, root[None], len(ids)).min(axis=1)
        for i in np.flatnonzero(root != np.arange(len(ids))):
            left.append(ids[i])
            right.append(ids[root[i]])
        if len(left) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["a", "b"])
            left, right = [], []
    yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["a", "b"])


def _against_pivot(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How like each member of a node is to the node's pivot: the share of equal minima."""
    for batch in batches:
        own, pivot = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, POSITIONS)
                      for c in ("minima", "pivot"))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("node", "set_id", "minima", "b")), pa.array((own == pivot).mean(axis=1))],
            ["node", "set_id", "minima", "b", "alike"])


def _compared(nodes: DataFrame) -> DataFrame:
    """Proposals ``(a, b)`` from small nodes ``(node, set_id, minima)``."""
    return nodes.select("node", "set_id", "minima").repartition("node").sortWithinPartitions("node", "set_id").mapInArrow(
        _compare_nodes, "a binary, b binary")


def _by_family(judged: DataFrame, families: DataFrame) -> DataFrame:
    """Members of large nodes that may be similar to a set of another family, with the node's ``outside`` and ``parts``.

    Sets with one ``root`` in ``families`` are already connected by proposals. All links within a family are found when it is
    confirmed, so a node of one family is done. In others, ``outside`` counts the sets that aren't of the
    largest family, and ``parts`` the small nodes that this family fills.
    """
    placed = judged.filter(F.col("alike") < SETTLED).join(families.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "node", "set_id", "minima", "b", F.xxhash64(F.coalesce("root", "set_id")).alias("family"))
    largest = placed.groupBy("node", "family").agg(F.count("*").alias("size")).groupBy("node").agg(
        F.max_by("family", "size").alias("main"), (F.sum("size") - F.max("size")).alias("outside"),
        F.ceil(F.max("size") / SMALL_NODE).alias("parts")).filter("outside > 0")
    return placed.join(largest, "node")


def _outsiders_met(nodes: DataFrame) -> DataFrame:
    """Small nodes in which every set outside a node's largest family meets a part of that family."""
    part = F.when(F.col("family") == F.col("main"), F.array(F.pmod(F.xxhash64("set_id"), "parts"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return nodes.select("node", "set_id", "minima", F.explode(part).alias("part")).select(
        F.xxhash64("node", "part").alias("node"), "set_id", "minima")


def proposals(sets: DataFrame, trees: int = TREES) -> DataFrame:
    """Pairs ``(a, b)`` of set ids that connect all sets which may be similar.

    ``sets`` holds ``set_id`` and ``minima``. The members of a large node are first held against the one of
    the smallest ``doc_id``, most likely the text that the others were made from. Those much like it are
    done: whatever is similar to them is similar enough to it to be tied to it as well. The others are
    compared only with sets of other families: all with all if few are outside the largest family, and after
    further branching if many are. So a group of near copies isn't branched over and over. What is left
    after the last branching agrees at every position of its path and is tied together as a whole.
    """
    found, families, nodes = [], None, _branch(sets, trees)
    for depth in range(1, DEPTH + 1):
        # Written, so that Spark can split the large nodes when they are joined with their sizes.
        sizes = materialised(nodes.groupBy("node").agg(F.count("*").alias("count"), F.min("set_id").alias("b"))
                             .filter("count > 1"), "node-sizes")
        members = materialised(nodes.join(sizes, "node").join(sets, "set_id").select(
            "node", "set_id", "minima", "count", "b"), "nodes")
        found.append(_compared(members.filter(F.col("count") <= SMALL_NODE)))
        if sizes.filter(F.col("count") > SMALL_NODE).isEmpty():
            break
        large = members.filter(F.col("count") > SMALL_NODE)
        pivots = large.filter("set_id = b").select("node", F.col("minima").alias("pivot"))
        judged = materialised(large.join(pivots, "node").select("node", "set_id", "minima", "b", "pivot").mapInArrow(
            _against_pivot, "node long, set_id binary, minima binary, b binary, alike double"), "large-nodes")
        found.append(judged.filter(F.col("alike") >= TIED).select(F.col("set_id").alias("a"), "b"))
        if families is None:  # those of the first nodes, which hold nearly all, serve for the later ones too
            families = components(reduce(DataFrame.unionByName, found))
            found = [families.select(F.col("node").alias("a"), F.col("root").alias("b"))]
        left = materialised(_by_family(judged, families), "open-nodes")
        found.append(_compared(_outsiders_met(left.filter(F.col("outside") <= SMALL_NODE))))
        left = left.filter(F.col("outside") > SMALL_NODE)
        if depth == DEPTH:
            found.append(left.select(F.col("set_id").alias("a"), "b"))
        else:
            nodes = materialised(_branch(left.select("node", "set_id", "minima")), "branched")
            sets = left.select("set_id", "minima").distinct()
    return reduce(DataFrame.unionByName, found)


def _exact_roots(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each shingle set, the index of the first set that it is linked with, directly or through others."""
    _, codes = np.unique(values, return_inverse=True)
    sizes = np.diff(first)
    root, mark = np.full(len(sizes), -1), np.zeros(len(codes) + 1, bool)
    open_ = np.arange(len(sizes))
    while len(open_):
        start, open_ = open_[0], open_[1:]
        root[start], queue = start, [start]
        while queue and len(open_):
            x = queue.pop()
            own = codes[first[x]: first[x + 1]]
            mark[own] = True
            held = sizes[open_]
            shared = np.add.reduceat(mark[codes[ranges(first[open_], held)]].astype(np.int64), np.cumsum(held) - held)
            mark[own] = False
            linked = 100 * shared >= PERCENT * (sizes[x] + held - shared)
            root[open_[linked]] = start
            queue.extend(open_[linked].tolist())
            open_ = open_[~linked]
    return root


def _confirm(texts: DataFrame, members: DataFrame, keys: list[str]) -> DataFrame:
    """Exact links ``(a, b)`` within each group of ``members``, found on the full texts.

    ``members`` holds the keys of a group and ``set_id``, ``texts`` a text for each set.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, keys):
            parts = []
            for part in sliced(group.to_batches(), "text"):
                found = shingles(words(*flat(part.column("text")), lower=True), SHINGLE)
                full = np.flatnonzero(np.diff(found.first))
                own = np.array(_set_ids(found.hash, found.first[full]) if len(full) else [], object)
                asked = np.array([x[9:] for x in part.column("set_id").to_pylist()], object)[full]
                # A locator may stand for several texts: only the one with this set belongs here.
                for at in full[own == asked]:
                    parts.append((part.column("set_id")[int(at)].as_py(), found.hash[found.first[at]: found.first[at + 1]]))
            parts = sorted(dict(parts).items(), key=lambda x: x[0])
            if len(parts) < 2:
                continue
            first = np.cumsum([0, *(len(x) for _, x in parts)])
            root = _exact_roots(np.concatenate([x for _, x in parts]), first)
            moved = np.flatnonzero(root != np.arange(len(parts)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([parts[i][0] for i in moved], pa.binary()), pa.array([parts[root[i]][0] for i in moved], pa.binary())],
                ["a", "b"])

    return texts.join(members, "set_id").select(*keys, "set_id", "text").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        run, "a binary, b binary")


def _links(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Confirmed links that connect every set with all sets it is linked to, directly or not."""
    proposed = components(proposals(sets.select("set_id", "minima")))
    grouped = proposed.unionByName(proposed.select(F.col("root").alias("node"), "root").distinct())
    sizes = grouped.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = materialised(
        grouped.join(sizes, "root").join(sets.select(F.col("set_id").alias("node"), "locator"), "node").select(
            F.xxhash64("root").alias("family"), F.col("node").alias("set_id"), "locator", "blocks",
            (F.col("node") == F.col("root")).alias("pivot"),
            F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")), "members")
    # The pivot is a member of every block, so what matches it is connected across blocks.
    dealt = members.withColumn("block", F.explode(F.when(
        F.col("pivot"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))))
    # The corpus is large and the members may be few or many: the join is the same at every size.
    # Copies of a text without doc_id have one locator, so one of them stands for all.
    located = documents.filter("doc_id is not null").select(_locator(), "text").unionByName(
        documents.filter("doc_id is null").select(_locator(), "text").distinct())
    texts = materialised(located.join(
        members.select("locator", "set_id").hint("merge"), "locator").select("set_id", "text"), "texts")
    links = materialised(_confirm(texts, dealt.select("family", "block", "set_id"), ["family", "block"]), "confirmed")
    # In families of several blocks, whatever is not connected with the pivot meets every block.
    wide = members.filter("blocks > 1")
    if wide.isEmpty():
        return links
    roots = components(links).withColumnsRenamed({"node": "set_id", "root": "own"})
    placed = wide.join(roots, "set_id", "left").withColumn("own", F.coalesce("own", "set_id"))
    pivots = placed.filter("pivot").select("family", F.col("own").alias("main"))
    apart = materialised(placed.join(pivots, "family").filter("own != main").drop("own", "main"), "apart")
    if apart.isEmpty():
        return links
    parts = apart.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    asked = apart.join(parts, "family").select(
        "family", "set_id", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("parts")).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    met = wide.join(parts, "family").select(
        "family", "set_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "block")
    across = _confirm(texts, asked.unionByName(met).distinct(), ["family", "part", "block"])
    return links.unionByName(across)


def _judged(documents: DataFrame) -> DataFrame:
    """The columns of ``near_duplicates`` and ``locator``."""
    rows = materialised(sketches(documents), "sketches")
    # Ids of sets start with their smallest doc_id, so the smallest set of a group names the group. Sets that
    # only texts without doc_id have come last.
    rank = F.coalesce("doc_id", F.lit(0)).bitwiseXOR(F.lit(-(1 << 63)))
    sets = materialised(rows.filter("set_id is not null").groupBy(F.col("set_id").alias("content")).agg(
        F.min("doc_id").alias("doc_id"), F.min("locator").alias("locator"), F.min("minima").alias("minima")).select(
        F.concat(F.when(F.col("doc_id").isNull(), F.unhex(F.lit("01"))).otherwise(F.unhex(F.lit("00"))),
                 F.unhex(F.lpad(F.hex(rank), 16, "0")), "content").alias("set_id"),
        "content", F.coalesce("doc_id", "locator").alias("locator"), "minima"), "sets")
    roots = components(_links(documents, sets)).withColumnsRenamed({"node": "set_id"})
    first = F.when(F.hex(F.substring("root", 1, 1)) == "00", F.conv(F.hex(F.substring("root", 2, 8)), 16, -10).cast(
        "long").bitwiseXOR(F.lit(-(1 << 63))))
    groups = sets.select("set_id", "content", "locator").join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")).select(
        "content", first.alias("component_id"), F.when(F.col("root") == F.col("set_id"), F.col("locator")).alias("chosen"))
    nameless = F.col("component_id").isNull() & F.col("set_id").isNotNull()
    return rows.join(groups, rows["set_id"] == groups["content"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.when(nameless, rows["locator"].eqNullSafe(F.col("chosen"))).otherwise(
            F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id"))).alias("kept"), rows["locator"])


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of near duplicates of every document.

    Two documents are linked if their sets of distinct five-word shingles (A-Z in lower case; a
    shorter text is one shingle) have a Jaccard similarity of at least 0.75. ``component_id`` is the
    smallest ``doc_id`` that can be reached over links, and ``kept`` tells whether the document is
    the one. A null or empty text has no shingles and is linked with nothing. Every row gives a row,
    also if it repeats another.

    Rows without ``doc_id`` are compared like all others. A group in which no row has one has a null
    ``component_id``, and one of its texts is kept.
    """
    return _judged(documents).drop("locator")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of every group, that of the smallest ``doc_id`` if any has one."""
    kept = materialised(_judged(documents).filter("kept").select(
        "doc_id", "locator", (F.col("n_shingles") == 0).alias("blank")).distinct(), "kept")
    named = documents.join(kept.filter("doc_id is not null").select("doc_id"), "doc_id", "left_semi")
    nameless = documents.filter("doc_id is null").withColumn("_locator", _locator()).join(
        kept.filter("doc_id is null").select(F.col("locator").alias("_locator"), "blank"), "_locator")
    return named.select(documents.columns).unionByName(nameless.filter("blank").select(documents.columns)).unionByName(
        nameless.filter("not blank").dropDuplicates(["_locator"]).select(documents.columns))
