"""The rebuilt file state against a replay of every single event, and files looked up by inode and time."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
from tiering_tables import bag

from tierwise.operators import path_history, rebuild
from tierwise.plans import history
from tierwise.schemas import ACCESS_LOG, DELETE_EVENTS, MIGRATION_RESULTS
from tierwise.sources.tables import read_table

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _event_by_event(log, results, deletes) -> list[tuple]:
    happened = [(r.access_time, 0, r.id, r) for r in {r.id: r for r in log}.values()
                if r.uid and not r.path.rsplit("/", 1)[-1].startswith(".")]
    happened += [(r.completed_at, 1, r.result_id, r) for r in {r.result_id: r for r in results}.values()
                 if r.success and r.new_inode is not None]
    happened += [(r.deleted_at, 2, r.event_id, r) for r in {r.event_id: r for r in deletes}.values()
                 if r.uid and not r.raw_path.startswith(".")]
    path, pool, last, created, count = {}, {}, {}, {}, {}
    for at, kind, _, r in sorted(happened, key=lambda e: e[:3]):
        if kind == 0:
            if r.inode not in path:
                pool[r.inode], created[r.inode], count[r.inode] = "tierfs.pool.data", at, 0
            path[r.inode], last[r.inode] = r.path, at
            count[r.inode] += 1
        elif kind == 2:
            for inode in [i for i, p in path.items() if p == r.raw_path]:
                del path[inode]
        else:
            old, new = r.old_inode, r.new_inode
            if old not in path:
                if old == new:
                    continue
                path[old], created[old] = r.path, at
            if old != new:
                moved = path.pop(old)
                path.setdefault(new, moved)
                created[new] = created[old]
            pool[new], last[new], count[new] = r.target_pool, r.last_access, 0
    return [(i, p, pool[i], last[i], created[i], count[i]) for i, p in path.items()]


def _made_up(spark):
    """Made-up logs of few files and paths within minutes, so that moves, deletions and accesses often meet."""
    rng = random.Random(8)

    def at():
        return START + dt.timedelta(seconds=rng.randrange(0, 600, 5))

    def inode():
        return (1 << 60) + rng.randrange(150)

    def path():
        return f"d/{rng.randrange(90)}"

    log = [(k, rng.choice([0, 5, 5, 5]), inode(), rng.choice([path(), path(), path(), "d/.hidden"]), at()) for k in range(900)]
    results = []
    for k in range(150):
        old = inode()
        results.append((k, "w", rng.random() < 0.8, rng.choice([old, old, old, None]), rng.choice([old, inode(), None]), path(),
                        "tierfs.pool.warm", rng.choice([None, at()]), 5, None, START, at()))
    deletes = [(k, "unlink", "h", 1, rng.choice([0, 5, 5]), rng.choice([path(), path(), ".x"]), at()) for k in range(60)]
    return [spark.createDataFrame(rows + rows[:20], schema) for rows, schema in (
        (log, ACCESS_LOG), (results, MIGRATION_RESULTS), (deletes, DELETE_EVENTS))]


def test_rebuilt_state_equals_a_replay_of_every_event(spark):
    logs = _made_up(spark)
    expected = _event_by_event(*(df.collect() for df in logs))
    assert len(expected) > 50
    assert bag(rebuild.rebuilt_state(*logs).collect()) == bag(expected)
    assert rebuild.rebuilt_state(*(df.limit(0) for df in logs)).isEmpty()


def test_only_accesses_of_moved_or_deleted_files_are_shuffled_one_by_one(spark, monkeypatch):
    one_by_one, clean_log = [], rebuild.clean_log
    monkeypatch.setattr(rebuild, "clean_log", lambda log: (one_by_one.append(log), clean_log(log))[1])
    # Made up: file 1 is moved, 2 is deleted, 3 is only read, and some accesses name no file.
    at = [START + dt.timedelta(minutes=k) for k in range(9)]
    log = [(k, 5, inode, f"d/{inode}", at[k]) for k, inode in enumerate([1, 2, 3, 3, None, None, 1])]
    moved = (1, "w", True, 1, 1, "d/1", "tierfs.pool.warm", at[5], 5, None, START, at[5])
    state = rebuild.rebuilt_state(
        spark.createDataFrame([*log, log[2], log[4]], ACCESS_LOG), spark.createDataFrame([moved], MIGRATION_RESULTS),
        spark.createDataFrame([(k, "unlink", "h", 1, 5, path, at[7]) for k, path in enumerate(["d/2", "d/None"])], DELETE_EVENTS))
    assert bag(state.collect()) == bag([(1, "d/1", "tierfs.pool.warm", at[6], at[0], 1), (3, "d/3", "tierfs.pool.data", at[3], at[2], 2),
                                        (None, "d/None", "tierfs.pool.data", at[5], at[4], 2)])
    assert {r.inode for r in one_by_one[0].collect()} == {1, 2, None}


def test_many_families_share_a_call_of_python():
    rows = [{"family": k, "inode": k, "path": f"d/{k}", "at": at, "id": at, "first_at": at, "accesses": 2, "kind": rebuild.ACCESS}
            for k in range(3) for at in (1, 5)]
    batches = iter([pa.RecordBatch.from_pylist(rows[:3]), pa.RecordBatch.from_pylist(rows[3:])])  # cut within a family
    left = [row for batch in rebuild._replay_all(batches) for row in batch.to_pylist()]
    assert [(r["inode"], r["creation_time"], r["last_access"], r["accesses"]) for r in left] == [(k, 1, 5, 4) for k in range(3)]


def test_state_rebuilt_from_the_sample_tables(spark, sf001, tmp_path):
    logs = [read_table(spark, sf001, name).collect() for name in ("access_log", "migration_results", "delete_events")]
    got = history.rebuild_file_state(spark, sf001, str(tmp_path / "rebuilt"))
    assert got.columns == ["inode", "path", "current_pool", "last_access", "creation_time", "accesses"]
    assert bag(got.collect()) == bag(_event_by_event(*logs))


def test_a_renamed_file_is_found_at_every_time(spark):
    def at(hours):
        return START + dt.timedelta(hours=hours)

    # Made up: renamed from a to b and back within and across hours; one name that was never resolved.
    log = [(1, 5, 7, "d/a", at(0)), (2, 5, 7, "d/a", at(0.2)), (3, 5, 7, "d/b", at(0.4)), (4, 5, 7, "d/b", at(3)),
           (5, 5, 7, "d/a", at(5)), (6, 5, 7, "a", at(4)), (7, 5, 8, "only", at(1)), (8, 0, 7, "d/root", at(2))]
    found = path_history.path_history(spark.createDataFrame(log, ACCESS_LOG))
    assert bag(found.collect()) == bag([(7, "d/a", at(0), at(0.4)), (7, "d/b", at(0.4), at(5)), (7, "d/a", at(5), None),
                                        (8, "only", at(1), None)])
    asked = spark.createDataFrame([(7, at(-1)), (7, at(0.4)), (7, at(9)), (9, at(1))], "inode long, at timestamp")
    assert bag(path_history.paths_at(found, asked).collect()) == bag(
        [(7, at(-1), None), (7, at(0.4), "d/b"), (7, at(9), "d/a"), (9, at(1), None)])
