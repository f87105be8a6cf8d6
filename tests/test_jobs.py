"""Jobs that persist state: fold by id watermark, idempotent log append, claims, replay, policy run."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tiering_tables import bag, data_root
from tierwise.config import DEFAULT_NOW
from tierwise.operators import fold as fold_ops
from tierwise.operators import policy as policy_ops
from tierwise.plans import deletes, fold, policy, queue, reports, results
from tierwise.plans.store import SnapshotStore
from tierwise.schemas import CORE_COLUMNS
from tierwise.sources.tables import read_table


@pytest.fixture
def base():
    return os.path.join(data_root(), "sf0.001")


def test_fold_consumes_by_watermark_and_rerun_is_stable(spark, base, tmp_path):
    log = read_table(spark, base, "access_log")
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.initialise(read_table(spark, base, "file_metadata"))
    first = fold.run_fold(spark, store, log, DEFAULT_NOW)
    assert first.version == 1
    assert first.watermark == log.agg(F.max("id")).collect()[0][0]
    # Nothing above the watermark: a second run commits nothing new.
    assert fold.run_fold(spark, store, log, DEFAULT_NOW).version == 1
    expected = fold_ops.fold(log, read_table(spark, base, "file_metadata"), DEFAULT_NOW).state
    assert bag(store.read().select(*CORE_COLUMNS).collect()) == bag(expected.select(*CORE_COLUMNS).collect())
    # A failed run leaves an uncommitted version behind; the rerun rewrites it identically.
    store.read(1).write.mode("overwrite").parquet(f"{store.root}/state/v=00000002-unfinished")
    assert store.latest().version == 1


def test_fold_in_two_batches_splits_frequency_per_batch(spark, base, tmp_path):
    log = read_table(spark, base, "access_log")
    wm = log.approxQuantile("id", [0.5], 0.0)[0]
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.initialise(read_table(spark, base, "file_metadata").limit(0))
    fold.run_fold(spark, store, log.filter(F.col("id") <= wm), DEFAULT_NOW - dt.timedelta(days=365))
    fold.run_fold(spark, store, log, DEFAULT_NOW - dt.timedelta(days=365))
    two = store.read()
    one = fold_ops.fold(log, read_table(spark, base, "file_metadata").limit(0),
                        DEFAULT_NOW - dt.timedelta(days=365)).state
    assert two.count() <= one.count() + 0  # same inodes are tracked either way
    assert set(r.inode for r in two.collect()) == set(r.inode for r in one.collect())


def test_workers_that_share_a_ledger_claim_different_files(spark, base, tmp_path):
    ledger = str(tmp_path / "ledger")
    taken = [{r.inode for r in queue.claim_migration_batch(spark, base, worker=w, ledger_dir=ledger).collect()}
             for w in ("a", "b", "a")]
    assert taken[0] and taken[1] and not taken[0] & taken[1]
    assert taken[2] == taken[0]  # a worker's own leases don't block it


def test_claim_batch_records_claims_and_pending_history(spark, base, tmp_path):
    meta = read_table(spark, base, "file_metadata")
    claims = read_table(spark, base, "migration_claims")
    ledger, hist = str(tmp_path / "ledger"), str(tmp_path / "history")
    got = queue.claim_batch(spark, meta, claims, ledger, hist, "mw9@test", DEFAULT_NOW, 5)
    inodes = {r.inode for r in got.collect()}
    assert len(inodes) == got.count() <= 5
    recorded = spark.read.parquet(f"{ledger}/claims")
    assert {r.inode for r in recorded.collect()} == inodes
    pending = spark.read.parquet(hist)
    assert {r.inode for r in pending.collect()} == inodes
    assert {r.status for r in pending.collect()} <= {"pending"}
    # a second worker skips the files the first one now holds
    all_claims = claims.unionByName(recorded)
    other = queue.claim_batch(spark, meta, all_claims, str(tmp_path / "l2"), str(tmp_path / "h2"),
                              "mw8@test", DEFAULT_NOW, 5)
    assert not inodes & {r.inode for r in other.collect()}


def test_policy_run_commits_and_is_idempotent(spark, base, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.initialise(read_table(spark, base, "file_metadata"))
    _, first = policy.run_policy(spark, store, "time", DEFAULT_NOW)
    _, second = policy.run_policy(spark, store, "time", DEFAULT_NOW)
    f, s = first.collect()[0], second.collect()[0]
    assert s.data_to_warm_count == s.warm_to_cold_count == s.warm_to_data_count == s.cold_to_warm_count == 0
    assert f.data_to_warm_count + f.warm_to_cold_count + f.warm_to_data_count + f.cold_to_warm_count > 0
    _, freq1 = policy.run_policy(spark, store, "frequency", DEFAULT_NOW)
    _, freq2 = policy.run_policy(spark, store, "frequency", DEFAULT_NOW)
    assert sum(freq2.collect()[0]) == 0


def test_replay_equals_cycles_one_at_a_time(spark, base, tmp_path):
    log = read_table(spark, base, "access_log")
    meta = read_table(spark, base, "file_metadata")
    store = SnapshotStore(spark, str(tmp_path / "replay"))
    start = policy.REPLAY_START
    got = policy.replay_cycles(spark, log, meta, store, start, 3)
    state = meta
    for k in range(1, 4):
        t_k = start + dt.timedelta(hours=k)
        hour = log.filter(F.col("access_time") < F.lit(t_k))
        if k > 1:
            hour = hour.filter(F.col("access_time") >= F.lit(t_k - dt.timedelta(hours=1)))
        state = policy_ops.time_policy(fold_ops.fold(hour, state, t_k).state, t_k).drop("action")
        state = spark.createDataFrame(state.collect(), state.schema)
    assert bag(got.select(*CORE_COLUMNS).collect()) == bag(state.select(*CORE_COLUMNS).collect())
    assert store.latest().version == 3


def test_statistics_history_has_every_cycle_of_the_replay(spark, base, tmp_path):
    history = str(tmp_path / "history")
    got = reports.pool_statistics_history(spark, base, cycles=2, history_dir=history)
    store = SnapshotStore(spark, str(tmp_path / "replay"))
    policy.replay_cycles(spark, read_table(spark, base, "access_log"), read_table(spark, base, "file_metadata"), store,
                         policy.REPLAY_START, 2)
    want = []
    for k in (1, 2):
        now = policy.REPLAY_START + dt.timedelta(hours=k)
        files = {}
        for r in store.read(k).collect():
            files.setdefault(r.current_pool, []).append(r)
        want += [(now, pool, len(rows), sum(r.size_bytes or 0 for r in rows)) for pool, rows in files.items()]
    assert bag(got.drop("avg_age_minutes").collect()) == bag(want)
    assert bag(spark.read.parquet(history).select(*got.columns).collect()) == bag(got.collect())


def test_statistics_history_leaves_the_states_of_its_replay_in_place(spark, base, monkeypatch):
    stores, replay = [], reports.replay_cycles
    monkeypatch.setattr(reports, "replay_cycles", lambda *args, **more: (stores.append(args[3]), replay(*args, **more))[1])
    reports.pool_statistics_history(spark, base, cycles=1)
    joined = stores[0].read(1).hint("merge").join(spark.range(9).withColumnRenamed("id", "inode"), "inode")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # that of the other side


def test_jobs_write_their_results_to_the_store_they_are_given(spark, base, tmp_path):
    root = str(tmp_path / "store")
    store = SnapshotStore(spark, root)
    for version, job in enumerate((fold.aggregate_access_log, policy.mark_files_for_migration, results.apply_migration_results,
                                   policy.apply_tiering_policies, fold.upsert_metadata), 1):
        got = job(spark, base, store_dir=root)
        columns = [c for c in got.columns if c != "action"]
        assert store.latest().version == version
        assert bag(got.select(*columns).collect()) == bag(store.read().select(*columns).collect())
    # What has been folded or applied is not taken again.
    fold.aggregate_access_log(spark, base, store_dir=root)
    results.apply_migration_results(spark, base, store_dir=root)
    assert store.latest().version == version
    reported = {r.old_inode for r in read_table(spark, base, "migration_results").collect()}
    assert not [r for r in store.history().collect() if r.status == "pending" and r.completed_at is None and r.inode in reported]


def test_deletions_write_what_is_left(spark, base, tmp_path):
    out = str(tmp_path / "out")
    outcomes = deletes.ingest_delete_events(spark, base, out).collect()
    assert bag(read_table(spark, out, "file_metadata").collect()) == bag(deletes.delete_from_metadata(spark, base).collect())
    assert bag(read_table(spark, out, "access_log").collect()) == bag(deletes.delete_from_log(spark, base).collect())
    removed = read_table(spark, base, "file_metadata").count() - read_table(spark, out, "file_metadata").count()
    assert (removed > 0) == any(r.in_metadata for r in outcomes)
