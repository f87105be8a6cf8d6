"""Several jobs on one snapshot store, late watermarks, and names with real replacement characters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierwise.functions.columns import decode_name
from tierwise.plans import fold
from tierwise.plans.store import CommitConflict, SnapshotStore, differences
from tierwise.schemas import ACCESS_LOG

NOW = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture
def store(spark, tmp_path):
    made = SnapshotStore(spark, str(tmp_path / "store"))
    made.initialise(spark.createDataFrame([(1, "a")], "inode long, path string"))
    return made


def _add(spark, inode):
    return lambda state, base: (state.select("inode", "path").union(
        spark.createDataFrame([(inode, "x")], "inode long, path string")), inode)


def test_each_source_skips_only_its_own_batches(spark, store):
    store.update(_add(spark, 2), NOW, "deletes", 0)
    store.update(_add(spark, 3), NOW, "fold", 0)
    assert store.update(_add(spark, 4), NOW, "fold", 0) is None
    store.update(_add(spark, 2), NOW, "results", 0)
    assert sorted(r.inode for r in store.read().collect()) == [1, 2, 2, 3]
    assert store.latest().watermark == 3  # never moves back


def test_a_job_that_comes_second_applies_its_change_to_the_newer_state(spark, store):
    calls = []

    def change(state, base):
        calls.append(base.version)
        if len(calls) == 1:
            store.update(_add(spark, 7), NOW, "other", 0)
        return _add(spark, 8)(state, base)

    store.update(change, NOW, "fold", 0)
    assert calls == [0, 1]
    assert sorted(r.inode for r in store.read().collect()) == [1, 7, 8]
    with pytest.raises(CommitConflict):
        store.write(store.read(), 2, None, NOW)


def test_known_commits_are_not_read_again(spark, store):
    other = SnapshotStore(spark, store.root)
    store.latest()
    spark.sparkContext.setJobGroup("known commits", "")
    try:
        assert (store.latest().version, store.applied("fold"), store.read().columns[0]) == (0, -1, "inode")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("known commits")) == []
    other.update(_add(spark, 2), NOW, "fold", 0)
    assert (store.latest().version, store.applied("fold")) == (1, 0)


def test_all_rows_are_left_if_none_was_folded(spark, sf001):
    got = fold.log_after_watermark(spark, sf001, before=dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert got.count() == spark.read.parquet(f"{sf001}/access_log.parquet").count()


def test_only_invalid_bytes_are_dropped_from_names(spark):
    names = ["a�b".encode() + b"\xe9", "﷐�﷑".encode() + b"\xff", b"\xef\xbf", "é�".encode(), b"a\xefb"]
    got = spark.createDataFrame([(k, bytearray(n)) for k, n in enumerate(names)], "k int, name binary").orderBy("k").select(
        decode_name(F.col("name")).alias("n")).collect()
    assert [r.n for r in got] == [n.decode("utf-8", "ignore") for n in names]


def _files(spark, *rows):
    return spark.createDataFrame(rows, "inode long, path string, current_pool string, last_access timestamp")


def test_only_changed_rows_are_written_and_the_newest_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tierwise.plans.store.MERGE_AFTER", 2)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.initialise(_files(spark, *((k, f"f{k}", "a", NOW) for k in range(50))))
    for batch, changed in enumerate(([(3, "new", False), (4, "f4", True)], [(3, "newer", False), (99, "f99", False)],
                                     [(99, "f99", True), (4, "back", False)])):
        rows = [(inode, path, "b", NOW, gone) for inode, path, gone in changed]
        change = spark.createDataFrame(rows, "inode long, path string, current_pool string, last_access timestamp, gone boolean")
        full = store.read().limit(0)
        store.update(lambda state, base, c=change, f=full: (f.unionByName(c, allowMissingColumns=True), None), NOW, "job", batch)
    written = [r.changes for r in store.commits().orderBy("version").collect()]
    assert [path and spark.read.parquet(path).count() for path in written] == [None, 2, 2, None]  # then merged
    assert {r.inode: r.path for r in store.read(2).collect()} == {
        **{k: f"f{k}" for k in range(50) if k != 4}, 3: "newer", 99: "f99"}
    assert {r.inode: r.path for r in store.read().collect()} == {**{k: f"f{k}" for k in range(50)}, 3: "newer", 4: "back"}


def test_a_state_never_takes_more_changes_to_read_than_half_its_rows(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.initialise(_files(spark, *((k, f"f{k}", "a", NOW) for k in range(20))))
    empty = store.read().limit(0)
    for batch in range(4):
        change = _files(spark, *((k, f"f{k}-{batch}", "b", NOW) for k in range(8))).withColumn("gone", F.col("inode") == batch)
        store.update(lambda state, base, c=change: (empty.unionByName(c, allowMissingColumns=True), None), NOW, "job", batch)
    assert [r.changes is not None for r in store.commits().orderBy("version").collect()] == [False, True, False, True, False]
    assert {r.inode: r.path for r in store.read(2).collect()} == {
        **{k: f"f{k}-1" for k in range(8) if k != 1}, **{k: f"f{k}" for k in range(8, 20)}}
    assert {r.inode: r.path for r in store.read().collect()} == {
        **{k: f"f{k}-3" for k in range(8) if k != 3}, **{k: f"f{k}" for k in range(8, 20)}}


def test_differences_lead_from_one_state_to_the_other(spark):
    before = _files(spark, (1, "a", None, NOW), (2, "b", "x", NOW), (3, "c", "x", NOW))
    after = _files(spark, (1, "a", None, NOW), (2, "b", None, NOW), (4, "d", "x", NOW))
    got = {(r.inode, r.current_pool, r.gone) for r in differences(before, after).collect()}
    assert got == {(2, None, False), (3, "x", True), (4, "x", False)}


def test_a_late_row_below_folded_ids_is_folded_once(spark, tmp_path):
    def log(*ids):
        return spark.createDataFrame([(k, 5, 1, "f1", NOW) for k in ids], ACCESS_LOG)

    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.initialise(_files(spark, (7, "f7", "a", NOW)))
    early = NOW - dt.timedelta(days=1)  # nothing is due for evaluation, so counts stay
    counts = []
    for ids in ((10, 11, 12, 13), (10, 11, 12, 13, 2, 3, 4, 5), (2, 3, 12)):
        fold.run_fold(spark, SnapshotStore(spark, store.root), log(*ids), early)
        counts.append({r.inode: r.access_freq for r in store.read().collect()}[1])
    assert counts == [2, 4, 4]


def test_bucketed_states_stay_in_place_in_joins_by_inode(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "bucketed"), buckets=8)
    store.initialise(spark.range(100).selectExpr("id AS inode", "concat('/f', id) AS path"))
    store.write(store.read().filter("inode < 50"), 1, None, NOW)
    joined = store.read(1).hint("merge").join(spark.range(40, 60).withColumnRenamed("id", "inode"), "inode")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # that of the other side
    assert sorted(r.inode for r in joined.collect()) == list(range(40, 50))
    assert SnapshotStore(spark, store.root).read().count() == 50  # other readers see plain Parquet files
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("file_state_")]
