"""Burst throttle: per (host, inode) keep an event only if a full window passed
since the last kept one; a dropped event does not move that mark.

The rule is a sequential fold, but it has a short memory: a kept event at
``t`` fixes the next kept event as the first one at ``>= t + window``. The
events of each key are cut into time chunks so that one busy file is spread
over many tasks:

1. per chunk, the exit mark is computed for every possible entry. Only
   events in the chunk's first window (plus the first one after it) can be
   the first kept event, whatever happened before the chunk, so that table
   is small;
2. per key, the chunk tables are chained in time order to find from when on
   each chunk's first event is kept; only the last mark is held in memory;
3. per chunk again, the kept events are walked from there.

Each pass runs over hash-partitioned, sorted data with ``mapInPandas``:
whole Arrow batches are processed at once with numpy (all groups of a batch
together), and only a group cut by a batch boundary is carried over. The
result is exactly that of the sequential fold; ts_ns of different hosts
are never compared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The batch functions below run in Python workers; ship them by value so the
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_NS = 1_000_000_000
# Longest chunk, so that offsets inside a chunk fit in 40 bits.
_MAX_CHUNK_NS = 1 << 40
_GROUP_SHIFT = 41
# Earlier than any event.
_FIRST = -(1 << 63)

_KEY = ["host", "inode", "chunk"]


def complete_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut a partition's sorted Arrow batches so that no group is split.

    Rows must arrive sorted by ``keys``; the trailing group of each batch is
    held back until a batch begins another one.
    """
    held: list[pd.DataFrame] = []
    for pdf in batches:
        if pdf.empty:
            continue
        last = np.ones(len(pdf), dtype=bool)
        for k in keys:
            v = pdf[k].to_numpy()
            last &= v == v[-1]
        cut = int(np.argmax(last))  # rows are sorted, so the last group is a suffix
        if held and not cut and all(held[-1][k].iloc[-1] == pdf[k].iloc[0] for k in keys):
            held.append(pdf)
            continue
        whole = [*held, pdf.iloc[:cut]] if cut else held
        if whole:
            yield pd.concat(whole, ignore_index=True)
        held = [pdf.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def _group_layout(pdf: pd.DataFrame, keys: list[str]):
    """Group index per row, and the start and end index of each row's group."""
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for k in keys:
        v = pdf[k].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    g = np.cumsum(change) - 1
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], n)
    return g, starts[g], ends[g]


def _next_in_group(pdf: pd.DataFrame, window: int, chunk_ns: int):
    """Per row: index of the first row of its group at >= ts + window (group end if none)."""
    g, g_start, g_end = _group_layout(pdf, _KEY)
    ts = pdf["ts_ns"].to_numpy(dtype=np.int64)
    base = pdf["chunk"].to_numpy(dtype=np.int64) * chunk_ns
    comp = (g.astype(np.int64) << _GROUP_SHIFT) + (ts - base)
    nxt = np.searchsorted(comp, comp + np.int64(window), side="left")
    return np.minimum(nxt, g_end), g_start, g_end, ts, base


def _chunk_tables(window: int, chunk_ns: int):
    def run(batches):
        for pdf in complete_groups(batches, _KEY):
            nxt, g_start, g_end, ts, base = _next_in_group(pdf, window, chunk_ns)
            n = len(pdf)
            idx = np.arange(n)
            last = np.where(nxt < g_end, nxt, idx)
            while True:  # pointer doubling to the last kept row of each chain
                jumped = last[last]
                if np.array_equal(jumped, last):
                    break
                last = jumped
            early = (ts - base) < window
            prev_early = np.zeros(n, dtype=bool)
            prev_early[1:] = early[:-1]
            first = idx == g_start
            cand = np.flatnonzero(early | first | prev_early)
            # Neighbours with the same exit are one entry: the latest stands for all of them.
            exits, group = ts[last][cand], g_start[cand]
            ends = np.r_[(exits[1:] != exits[:-1]) | (group[1:] != group[:-1]), True]
            cand = cand[ends]
            yield pd.DataFrame({"host": pdf["host"].to_numpy()[cand], "inode": pdf["inode"].to_numpy()[cand],
                                "chunk": pdf["chunk"].to_numpy()[cand], "cand_ts": ts[cand], "exit_ts": exits[ends]})
    return run


def _chain_chunks(window: int):
    def run(batches):
        key = mark = None
        for pdf in complete_groups(batches, _KEY):
            cts, exits = (pdf[c].to_numpy(dtype=np.int64) for c in ("cand_ts", "exit_ts"))
            _, starts, ends = _group_layout(pdf, _KEY)
            firsts = np.unique(starts)
            host, inode = pdf["host"].to_numpy(), pdf["inode"].to_numpy()
            taken, due = [], []
            for s, e in zip(firsts.tolist(), ends[firsts].tolist()):
                if key != (host[s], inode[s]):
                    key, mark = (host[s], inode[s]), None
                after = _FIRST if mark is None else mark + window
                i = s + int(np.searchsorted(cts[s:e], after, side="left"))
                if i < e:
                    taken.append(s)
                    due.append(after)
                    mark = int(exits[i])
            yield pd.DataFrame({"host": host[taken], "inode": inode[taken],
                                "chunk": pdf["chunk"].to_numpy()[taken], "due": np.array(due, np.int64)})
    return run


def _walk(window: int, chunk_ns: int):
    def run(batches):
        for pdf in complete_groups(batches, _KEY):
            nxt, g_start, g_end, ts, base = _next_in_group(pdf, window, chunk_ns)
            ids = pdf["event_id"].to_numpy(dtype=np.int64)
            due = ts >= pdf["due"].to_numpy(dtype=np.int64)
            cur = np.flatnonzero(due & ((np.arange(len(pdf)) == g_start) | ~np.r_[False, due[:-1]]))
            kept = np.zeros(len(pdf), dtype=bool)
            while cur.size:  # one step per kept event of the longest chain, all groups at once
                kept[cur] = True
                step = nxt[cur]
                cur = step[step < g_end[cur]]
            yield pd.DataFrame({"event_id": ids[kept]})
    return run


def throttle(events: DataFrame, window_ns: int = WINDOW_NS, chunk_windows: int = 600,
             partitions: int | None = None) -> DataFrame:
    """Events kept by the throttle, all columns unchanged, one row per event_id."""
    if window_ns <= 0:
        return events.dropDuplicates(["event_id"])
    chunk_ns = int(min(window_ns * chunk_windows, _MAX_CHUNK_NS))
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Copies of an event stay: they share its time, so none is a full window after it.
    by_chunk = (events.select("host", "inode", F.expr(f"ts_ns div {chunk_ns}").alias("chunk"), "ts_ns", "event_id")
                .filter("host is not null and inode is not null and chunk is not null").repartition(n, *_KEY))
    tables = by_chunk.sortWithinPartitions(*_KEY, "ts_ns", "event_id").mapInPandas(
        _chunk_tables(window_ns, chunk_ns),
        "host string, inode long, chunk long, cand_ts long, exit_ts long")
    entries = (tables.repartition(n, "host", "inode")
               .sortWithinPartitions("host", "inode", "chunk", "cand_ts")
               .mapInPandas(_chain_chunks(window_ns),
                            "host string, inode long, chunk long, due long"))
    # The events still lie by chunk, so only the entries are shuffled for this join.
    walk_in = by_chunk.join(entries, _KEY).sortWithinPartitions(*_KEY, "ts_ns", "event_id")
    kept = walk_in.mapInPandas(_walk(window_ns, chunk_ns), "event_id long")
    return events.join(kept, "event_id", "left_semi").dropDuplicates(["event_id"])
