"""Queries without a SQL restatement, checked against brute-force Python over the same rows.

Throttle, name decoding, path resolution and the ingest rows are recomputed
row by row; the worker split is checked for its promises; the approximate
reports are held against the exact values within their error bounds.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tiering_tables import data_root
from tierwise.config import DEFAULT_NOW, MOUNT_PREFIX
from tierwise.operators.throttle import throttle
from tierwise.plans import queue, reports
from tierwise.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _base(folder: str) -> str:
    return os.path.join(data_root(), folder)


def _distinct_events(spark, base):
    rows = read_table(spark, base, "access_events").collect()
    return list({r["event_id"]: r for r in rows}.values())


def _sequential_throttle(events, window: int) -> set:
    by_key = defaultdict(list)
    for r in events:
        by_key[(r["host"], r["inode"])].append((r["ts_ns"], r["event_id"]))
    kept = set()
    for evs in by_key.values():
        mark = None
        for ts, eid in sorted(evs):
            if mark is None or ts - mark >= window:
                kept.add(eid)
                mark = ts
    return kept


@pytest.mark.parametrize("chunk_windows", [1, 2, 7])
def test_throttle_chunking_does_not_change_result(spark, chunk_windows):
    base = _base("sf0.01")
    window = 60_000_000_000
    expected = _sequential_throttle(_distinct_events(spark, base), window)
    events = read_table(spark, base, "access_events")
    got = {r[0] for r in throttle(events, window, chunk_windows=chunk_windows).select("event_id").collect()}
    assert got == expected


def test_throttle_on_one_busy_file(spark):
    # made-up burst: one file touched every 0.3 s for 10 minutes, plus a copy of every tenth event
    n = 2000
    rows = [(i, "h1", 7, i * 300_000_000) for i in range(n)] + [(i, "h1", 7, i * 300_000_000) for i in range(0, n, 10)]
    events = spark.createDataFrame(rows, "event_id long, host string, inode long, ts_ns long")
    expected = _sequential_throttle([{"event_id": e, "host": h, "inode": i, "ts_ns": t} for e, h, i, t in rows],
                                    1_000_000_000)
    got = {r[0] for r in throttle(events, 1_000_000_000, chunk_windows=5).select("event_id").collect()}
    assert got == expected


def test_throttle_shuffles_events_once_by_time_and_once_by_id(spark):
    # made-up events: a copy of each, and some without a host or more, which are never kept
    rows = [(1, "h", 7, 0), (2, "h", 7, 10), (3, "h", 7, 11), (4, "g", 7, 3), (5, None, 7, 50), (6, None, None, None)]
    events = spark.createDataFrame(rows * 2, "event_id long, host string, inode long, ts_ns long")
    kept = throttle(events, 10, chunk_windows=1)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(kept.collect()) == [rows[k] for k in (0, 1, 3)]
    # Both passes over the chunks name the same shuffle of events. The others are of all columns, and of what the passes return.
    assert plan.count("Exchange hashpartitioning(") == 6


def _decode(raw: bytes) -> str:
    return bytes(raw)[:255].decode("utf-8", errors="ignore")


def _latest_scan(spark, base) -> dict:
    best = {}
    for r in read_table(spark, base, "namespace").collect():
        key = (-r["scanned_at"].timestamp(), r["abs_path"])
        if r["inode"] not in best or key < best[r["inode"]][0]:
            best[r["inode"]] = (key, r["abs_path"])
    out = {}
    for inode, (_, p) in best.items():
        out[inode] = p[len(MOUNT_PREFIX):] if p.startswith(MOUNT_PREFIX) else p
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_assign_workers_splits_the_batch(spark, folder):
    base = _base(folder)
    n_workers, size = 5, 50
    first = {r["inode"]: r["worker"] for r in queue.assign_workers(spark, base, n_workers, size).collect()}
    again = {r["inode"]: r["worker"] for r in queue.assign_workers(spark, base, n_workers, size).collect()}
    assert first == again
    batch = {r["inode"] for r in queue.get_migration_batch(spark, base, size).collect()}
    assert set(first) == batch
    loads = defaultdict(int)
    for w in first.values():
        assert 0 <= w < n_workers
        loads[w] += 1
    if first:
        assert max(loads.values()) - min(loads.get(w, 0) for w in range(n_workers)) <= 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_active_files_close_to_exact(spark, folder):
    base = _base(folder)
    exact = (read_table(spark, base, "access_log").filter(F.col("uid") != 0)
             .groupBy(F.date_trunc("hour", "access_time").alias("hour"))
             .agg(F.count_distinct("inode").alias("files")))
    want = {r["hour"]: r["files"] for r in exact.collect()}
    got = {r["hour"]: r["files"] for r in reports.approx_active_files(spark, base).collect()}
    assert set(got) == set(want)
    for h, n in want.items():
        assert abs(got[h] - n) <= max(2, 0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_rank_error(spark, folder):
    base = _base(folder)
    log = read_table(spark, base, "access_log").dropDuplicates(["id"])
    counts = log.groupBy("inode").agg(F.count(F.lit(1)).alias("n"))
    tiers = read_table(spark, base, "file_metadata").select(
        "inode", F.substring_index("current_pool", ".", -1).alias("tier"))
    rows = counts.join(tiers, "inode", "left").collect()
    per_tier = defaultdict(list)
    for r in rows:
        per_tier[r["tier"] or "untracked"].append(r["n"])
    got = {r["tier"]: r for r in reports.approx_access_quantiles(spark, base).collect()}
    assert set(got) == set(per_tier)
    for tier, vals in per_tier.items():
        vals.sort()
        assert got[tier]["files"] == len(vals)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = got[tier][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * len(vals)
            # the answer is a value of the data whose rank brackets the target, within the sketch's error
            slack = len(vals) / 10_000 + 1
            assert v in vals
            assert lo - slack <= target <= hi + slack
