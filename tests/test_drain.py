"""Draining the migration queue, against a loop over rounds and workers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tiering_tables import bag

from tierwise.operators.drain import drain
from tierwise.plans import queue
from tierwise.schemas import MIGRATION_CLAIMS
from tierwise.sources.tables import read_table

NOW = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def by_rounds(files, claims, workers, batch):
    """``files``: (inode, target, last_access) of marked files; ``claims``: (inode, worker, lease_until)."""
    left, out, now = sorted(files, key=lambda f: (f[2], f[0])), [], NOW
    while left:
        taken = 0
        for worker in sorted(workers):
            held = {i for i, w, until in claims if w != worker and until > now}
            mine = [f for f in left if f[0] not in held][:batch]
            out += [(f[0], f[1], worker, now) for f in mine]
            left = [f for f in left if f not in mine]
            taken += len(mine)
        now += dt.timedelta(seconds=5 if taken else 30)
    return out


def tables(spark, files, claims):
    unmarked = [(-1, "warm", NOW, False), (-2, "warm", NOW, None)]
    state = spark.createDataFrame([(*f, True) for f in files] + unmarked,
                                  "inode long, target_pool string, last_access timestamp, needs_migration boolean")
    ledger = spark.createDataFrame([(n, i, w, NOW, until) for n, (i, w, until) in enumerate(claims)], MIGRATION_CLAIMS)
    return state, ledger


@pytest.mark.parametrize(("seed", "n_files", "n_claims", "batch"), [(1, 0, 0, 3), (2, 57, 0, 3), (3, 200, 60, 3), (4, 40, 150, 1), (5, 300, 25, 10), (6, 90, 90, 2)])
def test_equals_a_loop_over_rounds(spark, seed, n_files, n_claims, batch):
    rng = random.Random(seed)
    workers = ["b", "a", "c"]
    files = [(i, rng.choice(["warm", "cold", None]), NOW - dt.timedelta(seconds=rng.randrange(50))) for i in range(n_files)]
    claims = [(rng.randrange(n_files + 5), rng.choice([*workers, "elsewhere"]), NOW + dt.timedelta(seconds=rng.choice([-5, 0, 5, 12, 35, 60, 400]), microseconds=rng.randrange(2)))
              for _ in range(n_claims)]
    got = drain(*tables(spark, files, claims), workers, NOW, batch)
    assert bag(got.collect()) == bag(by_rounds(files, claims, workers, batch))


def test_sample_tables_and_shared_ledger(spark, sf001, tmp_path):
    got = queue.drain_migration_queue(spark, sf001, ledger_dir=str(tmp_path))
    files = read_table(spark, sf001, "file_metadata").filter("needs_migration").select("inode", "target_pool", "last_access").collect()
    claims = read_table(spark, sf001, "migration_claims").select("inode", "worker_id", "lease_until").collect()
    utc = [tuple(x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r) for r in claims]
    assert bag(got.collect()) == bag(by_rounds([tuple(f) for f in files], utc, queue.ALL_WORKERS, 10))
    assert spark.read.parquet(f"{tmp_path}/claims").count() == len(files)
    # Whoever polls next finds every file under a lease.
    assert queue.claim_migration_batch(spark, sf001, worker="late@cn003", ledger_dir=str(tmp_path)).isEmpty()
