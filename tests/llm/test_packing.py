"""Packing: the rule restated with plain lists, the cost of mixed lengths, and sizes in tokens."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tierwise.llm import packing


def _placed(sizes, lengths):
    sequences, left = [], sum(sizes)
    for size in sorted(sizes, reverse=True):
        fitting = [s for s in sequences if s[0] - sum(s[1]) >= size]
        if fitting:
            min(fitting, key=lambda s: s[0] - sum(s[1]))[1].append(size)
        else:
            sequences.append((min((c for c in lengths if c >= size), key=lambda c: packing.cost(c) / min(c, left)), [size]))
        left -= size
    return Counter(tuple(content) for _, content in sequences)


def test_pieces_go_where_they_fit_best():
    sizes = np.random.default_rng(3).integers(1, 32_768, 400) // np.random.default_rng(4).integers(1, 40, 400) + 1
    sequence, _, length = packing.best_fit(sizes, packing.LENGTHS)
    order = np.argsort(-sizes, kind="stable")
    got = [tuple(sizes[order][sequence[order] == k].tolist()) for k in range(len(length))]
    # Which of two sequences with equal room is taken is open, so the rooms are compared, not the contents.
    assert Counter(map(sum, got)) == Counter(sum(x) for x in _placed(sizes.tolist(), packing.LENGTHS).elements())


def test_mixed_lengths_cost_less_than_one():
    sizes = np.minimum(np.random.default_rng(1).lognormal(7.5, 1, 20_000).astype(np.int64) + 1, 32_768)
    total = {}
    for lengths in (packing.LENGTHS, packing.LENGTHS[-1:]):  # a shorter length alone would cut documents
        _, _, length = packing.best_fit(sizes, lengths)
        total[lengths] = sum(packing.cost(int(c)) for c in length)
        used = Counter(length.tolist())
        assert length.sum() < 1.02 * sizes.sum()
        assert len(used) == len(lengths) and min(used.values()) >= 10
    assert total[packing.LENGTHS] < 0.75 * total[packing.LENGTHS[-1:]]


def test_sizes_may_count_tokens(spark):
    rows = spark.createDataFrame([(1, "any text", 30), (2, None, 5), (3, "x", None), (4, "", 70)], "doc_id long, text string, n_tokens int")
    got = packing.pack(rows, (32, 64), size=rows["n_tokens"]).collect()
    assert sorted((r.doc_id, r.start, r.length) for r in got) == [(1, 0, 30), (2, 0, 5), (4, 0, 64), (4, 64, 6)]
