"""Evaluation of files on their own clocks, against a loop over all evaluations."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections import defaultdict

import numpy as np
from tiering_tables import bag

from tierwise.config import TieringConfig
from tierwise.schemas import ACCESS_LOG
from tierwise.sources.tables import read_table
from tierwise.streaming.evaluation import REPORTS, evaluations, score_changes, start_evaluation, stream_evaluation_timers

NOW = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
STEP = dt.timedelta(minutes=3)


def one_by_one(rows, now):
    times, out = defaultdict(list), []
    for _, uid, inode, path, at in {r[0]: r for r in rows}.values():
        if uid != 0 and not path.split("/")[-1].startswith("."):
            times[inode].append(at.astimezone(dt.timezone.utc))
    for inode, seen in times.items():
        score, t = 0.0, min(seen) + STEP
        while t <= now:
            n = sum(t - STEP <= x < t for x in seen)
            new = 0.9 * max(1, n // 2) if n else 0.0
            if new != score:
                out.append((inode, t, new))
            score, t = new, t + STEP
    return out


def test_files_are_scored_together():
    got = score_changes(np.array([0, 0, 1]), np.array([0, 10, 5]), 10, 0.9)
    assert sorted(zip(*(column.tolist() for column in got))) == [(0, 10, 0.9), (0, 30, 0.0), (1, 15, 0.9), (1, 25, 0.0)]


def test_late_accesses_and_restarts(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, rng.choice([0, 7, 7, 7]), rng.randrange(6), rng.choice(["a/b", "a/.b", "c"]),
             NOW - dt.timedelta(seconds=rng.randrange(-100, 3000) // 20 * 20)) for i in range(120)]
    log, out, checkpoint = (str(tmp_path / x) for x in ("log", "out", "checkpoint"))
    for start in (0, 40, 80):  # every run restarts the query, with rows in no order of time and copies of old ones
        spark.createDataFrame(rows[max(start - 5, 0):start + 40], ACCESS_LOG).coalesce(1).write.mode("append").parquet(log)
        start_evaluation(spark, log, out, checkpoint, NOW, available_now=True).awaitTermination()
        got = evaluations(spark.read.schema(REPORTS).parquet(out))
        assert bag(got.collect()) == bag(one_by_one(rows[:start + 40], NOW))


def test_an_idle_file_is_evaluated_without_an_access(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    first = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(1, 7, 1, "a", first)], ACCESS_LOG).coalesce(1).write.parquet(log)
    query = start_evaluation(spark, log, out, str(tmp_path / "checkpoint"), interval="0 seconds", cfg=TieringConfig(eval_window_us=4_000_000))
    try:
        end = time.time() + 60
        while time.time() < end and len(got := evaluations(spark.read.schema(REPORTS).parquet(out)).collect() if query.lastProgress else []) < 2:
            time.sleep(0.5)
    finally:
        query.stop()
    assert sorted(r["score"] for r in got) == [0.0, 0.9]


def test_sample_log(spark, sf001):
    rows = read_table(spark, sf001, "access_log").filter("inode % 40 = 0")
    got = stream_evaluation_timers(spark, sf001).filter("inode % 40 = 0")
    assert bag(got.collect()) == bag(one_by_one([tuple(r) for r in rows.collect()], NOW))
