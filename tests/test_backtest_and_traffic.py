"""The policy backtest against a loop over every minute, and migration traffic against one over every move."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from tiering_tables import data_root

from tierwise.operators import backtest
from tierwise.plans import policy, results
from tierwise.sources.tables import read_table

MINUTE = dt.timedelta(minutes=1)
HOUR = {"minute": 0, "second": 0, "microsecond": 0}


def _minute_by_minute(log, sizes, warm_after, cold_after) -> dict:
    seen = {r.id: r for r in log if r.uid != 0 and not r.path.split("/")[-1].startswith(".")}
    accesses = sorted((r.access_time, r.inode) for r in seen.values())
    hours, tier, last, k = defaultdict(lambda: [0] * 6), {}, {}, 0
    run = accesses[0][0].replace(second=0, microsecond=0)
    while k < len(accesses):
        if run >= accesses[0][0]:
            for inode, at in last.items():
                pool = tier[inode]
                if pool != "data" and at >= run - warm_after:
                    target = "data"
                elif pool == "data" and at < run - warm_after:
                    target = "warm"
                elif pool == "warm" and at < run - cold_after:
                    target = "cold"
                else:
                    continue
                tier[inode] = target
                hours[run.replace(**HOUR)][3 if target == "data" else 4] += 1
                hours[run.replace(**HOUR)][5] += sizes.get(inode) or 0
        while k < len(accesses) and accesses[k][0] < run + MINUTE:
            at, inode = accesses[k]
            pool = tier.setdefault(inode, "data")
            hours[at.replace(**HOUR)][["data", "warm", "cold"].index(pool)] += 1
            last[inode], k = at, k + 1
        run += MINUTE
    return {hour: tuple(counts) for hour, counts in hours.items()}


@pytest.mark.parametrize("warm, cold", [(3, 6), (1, 1), (10, 4), (2.5, 45)])
def test_backtest_equals_a_run_per_minute(spark, warm, cold):
    folder = os.path.join(data_root(), "odd")
    # Some hours are enough for every kind of gap, and the loop over all files stays short.
    log = read_table(spark, folder, "access_log").filter("inode % 3 = 0 and access_time >= '2026-03-01 06:00:00'")
    state = read_table(spark, folder, "file_metadata")
    windows = dt.timedelta(minutes=warm), dt.timedelta(minutes=cold)
    got = {r.hour: tuple(r)[1:] for r in backtest.recency_backtest(log, state, *windows).collect()}
    assert got == _minute_by_minute(log.collect(), {r.inode: r.size_bytes for r in state.collect()}, *windows)


def _move_by_move(found, state) -> dict:
    moves = sorted({r.result_id: r for r in found if r.success}.values(), key=lambda r: (r.completed_at, r.result_id))
    files, arrived, traffic = {r.inode: (r.current_pool, r.size_bytes or 0) for r in state}, {}, defaultdict(lambda: [0, 0])
    for move in moves:
        pool, size = arrived.get(move.old_inode) or files.get(move.old_inode, (None, 0))
        counts = traffic[move.completed_at.replace(**HOUR), pool, move.target_pool]
        counts[0], counts[1] = counts[0] + 1, counts[1] + size
        if move.new_inode is not None:
            arrived[move.new_inode] = (move.target_pool, size)
    return {key: tuple(counts) for key, counts in traffic.items()}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_traffic_follows_every_file_from_move_to_move(spark, name):
    folder = os.path.join(data_root(), name)
    expected = _move_by_move(read_table(spark, folder, "migration_results").collect(),
                             read_table(spark, folder, "file_metadata").collect())
    got = results.migration_traffic(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(got) == len(expected)


def test_quiet_minutes_and_hours_count_too(spark):
    at = dt.datetime(2026, 3, 1, 0, 58, 30, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(k, 5, 1, "f", at + dt.timedelta(minutes=m)) for k, m in enumerate((0, 130))],
                                "id long, uid int, inode long, path string, access_time timestamp")
    state = spark.createDataFrame([(1, 10)], "inode long, size_bytes long")
    got = backtest.recency_backtest(log, state, 3 * MINUTE, 6 * MINUTE).orderBy("hour").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 0, 0, 0, 0, 0), (0, 0, 0, 0, 2, 20), (0, 0, 1, 0, 0, 0)]
    assert policy.policy_backtest.__defaults__ == (3 * MINUTE, 6 * MINUTE)
