"""The prefix trie against one built conversation by conversation, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tierwise.llm import prefix_trie


def _conversations() -> list[tuple[int, int | None, str | None, str | None]]:
    rng = random.Random(11)
    rows = []
    for conv_id in rng.sample(range(-50, 500), 90):
        for turn in range(rng.choice([1, 2, 3, 4, 5, 40])):
            same = rng.random() < 0.85
            rows.append((conv_id, turn or None, ["user", "assistant", None][turn % 3],
                         "hi é" if same else rng.choice(["", None, "what", "x" * 70])))
    rows += [r for r in rows if r[0] % 17 == 0]  # repeated turns
    rng.shuffle(rows)
    return rows


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes by brute force: each prefix is looked up in every conversation."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].add(node)
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                     sum(len(other) == len(node) + 1 for other in below[node]),
                     sum(len(below[other]) == 1 for other in below[node]),
                     sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below[node] if other),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _found(path, shard_rows: int) -> list[tuple]:
    rows = prefix_trie.nodes(path, shard_rows).join(prefix_trie.end_digests(path), "prefix", "left").selectExpr(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        "coalesce(ends_sha256, sha2('', 256))").collect()
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("shard_rows", [1, 10**6])
def test_nodes_as_by_brute_force(spark, shard_rows):
    rows = _conversations()
    turns = defaultdict(list, {9999: []})
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    schema = "conv_id long, turn int, role string, text string, prefix int, depth int"
    conversations = spark.createDataFrame([(*r, 1, 1) for r in rows] + [(None, 1, "user", "lost", 1, 1)], schema)
    ids = spark.createDataFrame([(9999,), (rows[0][0],), (9999,), (None,)], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # shards end within conversations
    try:
        got = _found(prefix_trie.paths(conversations, ids), shard_rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == expected_nodes({c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()})


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert _found(prefix_trie.paths(none, none), 10) == []


def test_slots_are_gapless_and_verified():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    slots = prefix_trie.PerfectSlots(digests[:4000])
    assert sorted(slots.find(digests[:4000])) == list(range(4000))
    assert (slots.find(digests[4000:]) == -1).all()
