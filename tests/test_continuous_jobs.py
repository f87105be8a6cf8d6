"""Continuous jobs on small feeds made up for the tests: late, repeated and missing input, and restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from tierwise.plans.results import run_apply_results
from tierwise.plans.store import SnapshotStore
from tierwise.schemas import ACCESS_LOG, FILE_METADATA, MIGRATION_HISTORY, MIGRATION_RESULTS
from tierwise.streaming.cycle import start_cycle
from tierwise.streaming.migration import BUSY_SECONDS, IDLE_SECONDS, claim_next, poll

NOW = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
DATA, WARM = "tierfs.pool.data", "tierfs.pool.warm"


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def _file(inode, marked=False, **more):
    return {"inode": inode, "path": f"f{inode}", "current_pool": DATA, "target_pool": WARM if marked else None,
            "last_access": NOW - dt.timedelta(minutes=inode), "needs_migration": marked, "access_freq": 0,
            "score": 0.0, "creation_time": NOW, "need_eval": False, "migration_attempts": 0, **more}


def _store(spark, tmp_path, *files, history=()):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.initialise(_rows(spark, FILE_METADATA, *files), history=_rows(spark, MIGRATION_HISTORY, *history))
    return store


def test_log_rows_appended_again_are_folded_once(spark, tmp_path):
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")
    store = _store(spark, tmp_path, _file(1, creation_time=NOW))
    rows = [{"id": k, "uid": 5, "inode": 1, "path": "f1", "access_time": NOW} for k in range(8)]
    for batch in (rows, rows, [*rows[:2], {**rows[0], "id": 8}, {**rows[0], "id": 9}]):
        _rows(spark, ACCESS_LOG, *batch).coalesce(1).write.mode("append").parquet(log)
        start_cycle(spark, log, store, checkpoint, "off", lambda _b: NOW, available_now=True).awaitTermination()
    assert [r.access_freq for r in store.read().collect()] == [8 // 2 + 2 // 2]


def _result(k, inode, success, minutes):
    return {"result_id": k, "worker_id": "w", "success": success, "old_inode": inode, "new_inode": inode if success else None,
            "path": f"f{inode}" if success else None, "target_pool": WARM if success else None,
            "last_access": NOW if success else None, "duration_ms": 7 if success else None,
            "error": None if success else "busy", "started_at": NOW, "completed_at": NOW + dt.timedelta(minutes=minutes)}


def test_results_count_once_if_the_job_stops_before_or_after_its_commit(spark, tmp_path, monkeypatch):
    opened = [{"history_id": k, "inode": k, "status": "pending", "target_pool": WARM, "worker_id": "w", "started_at": NOW}
              for k in (1, 2)]
    store = _store(spark, tmp_path, _file(1, True), _file(2, True), history=opened)
    first = _rows(spark, MIGRATION_RESULTS, _result(1, 1, False, 1))
    with monkeypatch.context() as stopped:
        stopped.setattr(SnapshotStore, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            run_apply_results(spark, store, first, NOW)
    run_apply_results(spark, store, first, NOW)
    assert run_apply_results(spark, store, first, NOW) is None
    run_apply_results(spark, store, first.union(_rows(spark, MIGRATION_RESULTS, _result(2, 2, True, 2))), NOW)
    state = {r.inode: (r.migration_attempts, r.current_pool, r.needs_migration) for r in store.read().collect()}
    assert state == {1: (1, DATA, True), 2: (0, WARM, False)}
    assert {r.inode: r.status for r in store.history().collect()} == {1: "failed", 2: "success"}


def test_workers_claim_without_results_and_never_the_same_file(spark, tmp_path):
    store = _store(spark, tmp_path, *(_file(k, marked=k != 3) for k in range(1, 7)))
    first = claim_next(store, "a", NOW, 2)
    assert [r.inode for r in first.orderBy("inode").collect()] == [5, 6]  # idle the longest
    waits, found = [], []
    for batch in poll(store, "b", 2, lambda _turn: NOW, waits.append):
        found.append(sorted(r.inode for r in batch.collect()))
        if len(found) == 3:
            break
    assert found == [[2, 4], [1], []]
    assert waits == [BUSY_SECONDS, BUSY_SECONDS]
    assert IDLE_SECONDS > BUSY_SECONDS
    assert sorted((r.inode, r.worker_id, r.status) for r in store.history().collect()) == [
        (1, "b", "pending"), (2, "b", "pending"), (4, "b", "pending"), (5, "a", "pending"), (6, "a", "pending")]
    later = NOW + dt.timedelta(minutes=11)  # all leases have ended
    assert claim_next(store, "b", later, 9).count() == 5
