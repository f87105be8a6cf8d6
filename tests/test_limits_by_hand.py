"""Policies and one whole cycle on small made-up tables, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tierwise.config import DEFAULT_NOW
from tierwise.operators import policy as ops
from tierwise.plans import policy
from tierwise.schemas import ACCESS_LOG, FILE_METADATA


def _ago(minutes: int, seconds: int = 0) -> dt.datetime:
    return DEFAULT_NOW - dt.timedelta(minutes=minutes, seconds=seconds)


def _state(spark, rows):
    """File rows from inode, tier, target tier, minutes and seconds since the last access, and other values."""
    def pool(tier):
        return tier and f"tierfs.pool.{tier}"

    made = []
    for inode, tier, target, age, other in rows:
        values = dict.fromkeys(FILE_METADATA.names) | {
            "inode": inode, "path": f"f{inode}", "current_pool": pool(tier), "target_pool": pool(target),
            "last_access": _ago(*age), "needs_migration": target is not None, "access_freq": 0, "score": 0.0,
            "creation_time": _ago(60), "last_evaluation_time": _ago(1), "need_eval": False} | other
        made.append(tuple(values[c] for c in FILE_METADATA.names))
    return spark.createDataFrame(made, FILE_METADATA)


def _tier(pool):
    return pool and pool.rsplit(".", 1)[1]


@pytest.mark.parametrize("tier, age, action", [
    ("data", (3,), None), ("data", (3, 1), "data_to_warm"), ("warm", (3,), "warm_to_data"), ("cold", (3,), "cold_to_data"),
    ("warm", (3, 1), None), ("cold", (3, 1), None), ("warm", (6,), None), ("warm", (6, 1), "warm_to_cold")])
def test_recency_limits_are_sharp(spark, tier, age, action):
    row = ops.time_policy(_state(spark, [(1, tier, None, age, {})]), DEFAULT_NOW).first()
    assert (row.action, row.needs_migration, _tier(row.target_pool)) == (action, action is not None, action and action.rsplit("_", 1)[1])


def test_score_limits_are_sharp(spark):
    cases = [("data", 8.99, "data_to_warm"), ("data", 9.0, "acknowledged"), ("warm", 4.49, "warm_to_cold"),
             ("warm", 4.5, "stayed_warm"), ("warm", 8.99, "stayed_warm"), ("warm", 9.0, "warm_to_data"),
             ("cold", 0.0, "acknowledged"), ("cold", 0.9, "cold_to_warm"), ("data", None, "acknowledged")]
    state = _state(spark, [(k, tier, None, (1,), {"score": score, "need_eval": True}) for k, (tier, score, _) in enumerate(cases)])
    got = {r.inode: (r.action, r.need_eval) for r in ops.frequency_policy(state).collect()}
    assert got == {k: (action, False) for k, (_, _, action) in enumerate(cases)}


def test_one_cycle_folds_the_log_and_marks_what_must_move(spark, tmp_path):
    _state(spark, [
        (1, "data", None, (10,), {}),     # accessed exactly three minutes ago: stays
        (2, "warm", None, (6,), {}),      # idle for exactly six minutes: stays
        (3, "warm", None, (6, 1), {}),
        (4, "cold", None, (90,), {}),     # accessed again
        (5, "data", "warm", (90,), {}),   # queued, but accessed again
    ]).write.parquet(f"{tmp_path}/file_metadata.parquet")
    spark.createDataFrame([
        (1, 1000, 1, "f1", _ago(4)), (2, 1000, 1, "f1", _ago(3)), (3, 1000, 4, "f4", _ago(2)), (4, 1000, 5, "f5", _ago(1)),
        (5, 1000, 6, "f6", _ago(10)), (6, 0, 7, "f7", _ago(1)), (6, 0, 7, "f7", _ago(1)), (7, 1000, 8, "d/.f8", _ago(1)),
    ], ACCESS_LOG).write.parquet(f"{tmp_path}/access_log.parquet")
    got = {r.inode: (_tier(r.current_pool), _tier(r.target_pool), r.access_freq, r.score, r.need_eval, r.action)
           for r in policy.tiering_cycle(spark, str(tmp_path)).collect()}
    assert got == {
        1: ("data", None, 1, 0.0, False, None),
        2: ("warm", None, 0, 0.0, False, None),
        3: ("warm", "cold", 0, 0.0, False, "warm_to_cold"),
        4: ("cold", "data", 0, 0.9, True, "cold_to_data"),
        5: ("data", None, 1, 0.9, True, None),
        6: ("data", "warm", 0, 0.9, True, "data_to_warm"),
    }
