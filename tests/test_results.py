"""Migration results: the set-based merge equals applying results one at a time."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pandas as pd
import pytest

from tiering_tables import bag, data_root, norm
from sequential_results import CORE, apply_one_at_a_time
from tierwise.config import DEFAULT_NOW
from tierwise.operators import results as ops
from tierwise.plans import results
from tierwise.plans.store import opened
from tierwise.schemas import FILE_METADATA, MIGRATION_RESULTS
from tierwise.sources.tables import read_table


def _expected(base, kinds, cols):
    meta = pd.read_parquet(os.path.join(base, "file_metadata.parquet"))
    res = pd.read_parquet(os.path.join(base, "migration_results.parquet"))
    rows = apply_one_at_a_time(meta, res, kinds)
    return bag([tuple(r[c] for c in cols) for r in rows.values()])


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
@pytest.mark.parametrize("kinds", ["R", "OI", "F", "RFOI"])
def test_merge_equals_sequential(spark, folder, kinds):
    base = os.path.join(data_root(), folder)
    meta = read_table(spark, base, "file_metadata")
    got = ops.apply_results(meta, read_table(spark, base, "migration_results"), kinds)
    cols = [c for c in got.columns if c != "updated_at"]
    assert bag(got.select(*cols).collect()) == _expected(base, kinds, cols)


def _ts(minute):
    return dt.datetime(2026, 3, 1, 11, minute, tzinfo=dt.timezone.utc)


def test_chains_retries_and_existing_targets(spark):
    # Made-up rows for the test: inode 1 moves to 2 and then 2 to 3; inode 10 moves onto tracked inode 11;
    # inode 20 fails three times and then once more; inode 30 is re-keyed twice from the same old inode.
    meta = [
        (1, "a/x", "tierfs.pool.data", "tierfs.pool.warm", _ts(0), True, 4, 3.6, _ts(0), None, False, 5, 0, None, None),
        (11, "b/keep", "tierfs.pool.cold", None, _ts(0), False, None, None, None, None, None, 7, 1, None, None),
        (10, "b/old", "tierfs.pool.warm", "tierfs.pool.cold", _ts(0), True, 2, 1.8, _ts(1), None, True, 9, 0, None, None),
        (20, "c/f", "tierfs.pool.warm", "tierfs.pool.cold", _ts(0), True, 0, 0.0, _ts(0), None, False, 1, 1, None, None),
        (30, "d/r", "tierfs.pool.data", "tierfs.pool.warm", _ts(0), True, 3, 2.7, _ts(0), None, False, 1, None, None, None),
    ]
    res = [
        (101, "w1", True, 1, 2, "a/x", "tierfs.pool.warm", _ts(5), 10, None, _ts(9), _ts(10)),
        (102, "w2", True, 2, 3, "a/x2", "tierfs.pool.cold", _ts(6), 10, None, _ts(19), _ts(20)),
        (103, "w1", True, 10, 11, "b/new", "tierfs.pool.cold", _ts(7), 10, None, _ts(9), _ts(10)),
        (104, "w1", False, 20, None, None, None, None, None, "E1", _ts(9), _ts(11)),
        (105, "w1", False, 20, None, None, None, None, None, "E2", _ts(9), _ts(12)),
        (106, "w1", False, 20, None, None, None, None, None, "E3", _ts(9), _ts(13)),
        (107, "w3", True, 30, 31, "d/r", "tierfs.pool.warm", _ts(8), 10, None, _ts(9), _ts(14)),
        (108, "w3", True, 30, 31, "d/r", "tierfs.pool.warm", _ts(8), 10, None, _ts(9), _ts(15)),
        (108, "w3", True, 30, 31, "d/r", "tierfs.pool.warm", _ts(8), 10, None, _ts(9), _ts(15)),
    ]
    mdf = spark.createDataFrame(meta, FILE_METADATA)
    rdf = spark.createDataFrame(res, MIGRATION_RESULTS)
    got = {r["inode"]: r for r in ops.apply_results(mdf, rdf).collect()}
    assert set(got) == {3, 11, 20, 31}
    assert got[3]["path"] == "a/x" and got[3]["score"] == pytest.approx(3.6) and norm(got[3]["creation_time"]) == norm(_ts(0))
    assert got[3]["current_pool"] == "tierfs.pool.cold" and got[3]["migration_attempts"] is None
    assert got[11]["path"] == "b/keep" and got[11]["score"] == pytest.approx(1.8) and got[11]["size_bytes"] == 7
    assert got[20]["migration_attempts"] == 4 and got[20]["needs_migration"] is False
    assert got[31]["score"] == 0.0 and norm(got[31]["creation_time"]) == norm(_ts(15))
    pm = pd.DataFrame(meta, columns=FILE_METADATA.names)
    pr = pd.DataFrame(res, columns=MIGRATION_RESULTS.names)
    cols = [c for c in FILE_METADATA.names if c != "updated_at"]
    exp = bag([tuple(r[c] for c in cols) for r in apply_one_at_a_time(pm, pr).values()])
    assert bag(ops.apply_results(mdf, rdf).select(*cols).collect()) == exp


def test_a_file_that_moved_a_thousand_times_keeps_its_path(spark):
    # Made-up results: every move gives the file a new inode.
    start = (0, "a/x", "tierfs.pool.data", "tierfs.pool.warm", _ts(0), True, 4, 3.6, _ts(0), None, False, 5, 0, None, None)
    moves = [(k, "w1", True, k, k + 1, "a/late", "tierfs.pool.warm", _ts(5), 10, None, _ts(9), _ts(10) + dt.timedelta(seconds=k))
             for k in range(1000)]
    got = ops.apply_results(spark.createDataFrame([start], FILE_METADATA), spark.createDataFrame(moves, MIGRATION_RESULTS)).collect()
    assert [(r.inode, r.path, r.score, norm(r.creation_time)) for r in got] == [(1000, "a/x", 3.6, norm(_ts(0)))]


def test_stamp_marks_only_changed_rows(spark):
    base = os.path.join(data_root(), "sf0.01")
    before = read_table(spark, base, "file_metadata")
    after = ops.apply_results(before, read_table(spark, base, "migration_results"))
    now = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    stamped = {r["inode"]: r for r in ops.stamp_updated(before, after, now).collect()}
    meta = pd.read_parquet(os.path.join(base, "file_metadata.parquet"))
    res = pd.read_parquet(os.path.join(base, "migration_results.parquet"))
    seq = apply_one_at_a_time(meta, res)
    orig = {int(r["inode"]): r for r in meta.to_dict("records")}
    cols = [c for c in meta.columns if c not in ("inode", "updated_at")]
    assert set(stamped) == set(seq)
    for inode, row in seq.items():
        o = orig.get(inode)
        changed = o is None or any(norm(_n(o[c])) != norm(_n(row[c])) for c in cols)
        assert stamped[inode]["changed"] == changed, inode


def _n(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def test_results_are_merged_with_the_files_they_name_only(spark, sf001, tmp_path, monkeypatch):
    seen = []

    def apply(state, *rest):
        seen.append(state.select("inode").collect())
        return ops.apply_results(state, *rest)

    monkeypatch.setattr(results, "ops", SimpleNamespace(**{**vars(ops), "apply_results": apply}))
    store = opened(spark, sf001, str(tmp_path / "store"))
    batch = read_table(spark, sf001, "migration_results").limit(5)
    results.run_apply_results(spark, store, batch, DEFAULT_NOW)
    named = {inode for r in batch.collect() for inode in (r.old_inode, r.new_inode)}
    assert seen[0] and {r.inode for r in seen[0]} <= named
