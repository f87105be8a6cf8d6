"""Deletion outcomes on a path deleted many times, against a brute-force walk."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tierwise.operators.deletes import accesses_of, deletion_outcomes, kept_deletions
from tierwise.schemas import ACCESS_LOG, DELETE_EVENTS

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _ts(s: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=s)


def _brute(kept, state_paths, log):
    order = sorted(kept, key=lambda d: (d[4], d[0]))
    seen_paths, out = set(), {}
    taken = set()
    for d in order:
        eid, _, _, path, at = d
        in_meta = path in state_paths and path not in seen_paths
        seen_paths.add(path)
        in_log = False
        for i, (p, t) in enumerate(log):
            if p == path and t <= at and i not in taken:
                taken.add(i)
                in_log = True
        out[eid] = (in_meta, in_log)
    return out


@pytest.mark.parametrize("bucket_seconds", [7, 100, 3600])
def test_outcomes_of_a_busy_path_equal_the_sequential_walk(spark, bucket_seconds):
    # made-up feed: two paths, many accesses and repeated deletions, equal times on purpose
    rng = random.Random(7)
    log = [("a/lock", _ts(rng.randrange(0, 600))) for _ in range(400)]
    log += [("b/data", _ts(rng.randrange(0, 600))) for _ in range(50)]
    log += log[:40]  # repeated rows
    dels = [(i, "unlink", 1000, "a/lock", _ts(rng.randrange(0, 650, 5))) for i in range(1, 120)]
    dels += [(500, "unlinkat", 1000, "b/data", _ts(300)), (501, "unlink", 1000, "b/data", _ts(300)),
             (502, "unlink", 0, "b/data", _ts(10)), (503, "unlink", 1000, ".hidden", _ts(20))]
    dels += dels[:5]  # redelivered copies
    state_paths = {"a/lock", "c/other"}
    dels_df = spark.createDataFrame(dels, "event_id long, syscall string, uid int, raw_path string, deleted_at timestamp")
    log_df = spark.createDataFrame(log, "path string, access_time timestamp")
    state_df = spark.createDataFrame([(p,) for p in state_paths], "path string")
    kept = kept_deletions(dels_df)
    got = {r["event_id"]: (r["in_metadata"], r["in_log"]) for r in deletion_outcomes(
        kept, state_df, log_df, bucket_seconds * 1_000_000).collect()}
    kept_rows = list({d[0]: d for d in dels if d[2] != 0 and not d[3].startswith(".")}.values())
    assert got == _brute(kept_rows, state_paths, log)


def test_only_accesses_of_deleted_paths_are_looked_up_and_each_time_once(spark):
    log = spark.createDataFrame([(k, 5, k, path, T0) for k, path in enumerate(("a", "a", "b", "c"))], ACCESS_LOG)
    kept = spark.createDataFrame([(k, "unlink", "h", 1, 5, path, T0) for k, path in enumerate(("a", "a", "c", "x"))], DELETE_EVENTS)
    assert sorted(r.path for r in accesses_of(log, kept).collect()) == ["a", "c"]
