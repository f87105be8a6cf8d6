"""Migration-queue queries: batches, backoff, claims and leases, worker split, paths."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import COLD_POOL, DEFAULT, DEFAULT_NOW, MOUNT, WARM_POOL, TieringConfig
from tierwise.operators import queue as ops
from tierwise.operators.drain import drain
from tierwise.schemas import MIGRATION_CLAIMS, MIGRATION_HISTORY
from tierwise.session import run_dir
from tierwise.sources.tables import read_if_there, read_table

_NOW_SQL = "TIMESTAMPTZ '2026-03-01 12:00:00+00'"

MIGRATION_CANDIDATES_SQL = """
SELECT inode, path, current_pool, target_pool, last_access, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY last_access, inode) AS rank FROM file_metadata WHERE needs_migration)
WHERE rank <= 50
"""

GET_MIGRATION_BATCH_SQL = """
SELECT inode, path, current_pool, target_pool FROM file_metadata WHERE needs_migration
ORDER BY last_access, inode LIMIT 10
"""

GET_MIGRATION_CANDIDATES_SQL = f"""
SELECT inode, path, current_pool, target_pool, size_bytes FROM file_metadata
WHERE needs_migration AND (last_migration_attempt IS NULL
                           OR last_migration_attempt < {_NOW_SQL} - INTERVAL 5 MINUTE)
ORDER BY last_access, inode LIMIT 10
"""

CLAIM_MIGRATION_BATCH_SQL = f"""
SELECT inode, path, current_pool, target_pool, 'mw0@cn001' AS worker_id, {_NOW_SQL} AS claimed_at,
       {_NOW_SQL} + INTERVAL 10 MINUTE AS lease_until
FROM file_metadata m
WHERE needs_migration AND NOT EXISTS (
  SELECT 1 FROM migration_claims c
  WHERE c.inode = m.inode AND c.worker_id <> 'mw0@cn001' AND c.lease_until > {_NOW_SQL})
ORDER BY last_access, inode LIMIT 10
"""

LEASE_CONFLICTS_SQL = """
SELECT a.inode, a.claim_id AS claim_a, b.claim_id AS claim_b,
       greatest(a.claimed_at, b.claimed_at) AS overlap_start, least(a.lease_until, b.lease_until) AS overlap_end
FROM migration_claims a JOIN migration_claims b
  ON a.inode = b.inode AND a.claim_id < b.claim_id AND a.worker_id <> b.worker_id
 AND a.claimed_at < b.lease_until AND b.claimed_at < a.lease_until
"""

ABSOLUTE_PATHS_SQL = """
SELECT inode, path, CASE WHEN starts_with(path, '/') THEN path ELSE '/' || path END AS fs_path,
       '/tierfs/' || ltrim(path, '/') AS full_path
FROM file_metadata WHERE needs_migration
"""

TRANSITION_BATCH_SQL = """
SELECT inode, path, last_access, score FROM file_metadata
WHERE needs_migration AND current_pool = 'tierfs.pool.warm' AND target_pool = 'tierfs.pool.cold'
ORDER BY last_access, inode LIMIT 100
"""

RESET_STUCK_SQL = """
SELECT * REPLACE (CASE WHEN needs_migration THEN false ELSE needs_migration END AS needs_migration)
FROM file_metadata
"""

RESET_ALL_MIGRATIONS_SQL = """
SELECT * REPLACE (false AS needs_migration, CAST(NULL AS VARCHAR) AS target_pool) FROM file_metadata
"""

# Worker name used when a caller names none.
DEFAULT_WORKER = "mw0@cn001"
# The movers of both compute nodes.
ALL_WORKERS = [f"mw{i}@{host}" for host in ("cn001", "cn002") for i in range(5)]


def _meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "file_metadata")


def migration_candidates(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The worker's next batch: longest-idle marked files with their rank."""
    return ops.candidates(_meta(spark, base_dir), n)


def get_migration_batch(spark: SparkSession, base_dir: str, batch_size: int = 10) -> DataFrame:
    """A batch of marked files, oldest access first."""
    return ops.batch(_meta(spark, base_dir), batch_size)


def get_migration_candidates(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                             batch_size: int = 10, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Marked files past the retry backoff, with sizes."""
    return ops.ready_candidates(_meta(spark, base_dir), now, batch_size, cfg)


def claim_batch(spark: SparkSession, state: DataFrame, claims: DataFrame, ledger_dir: str, history_dir: str,
                worker: str, now: _dt.datetime, batch_size: int, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Claim a batch for ``worker`` and record it.

    The claims are appended to the claim ledger and one pending history row
    per claimed file is appended to the history. Every claim has a folder of
    its own, from which the returned batch is read back.
    """
    claimed = ops.claim(state, claims, worker, now, batch_size, cfg)
    own = f"{run_dir(spark, 'claimed')}/batch"
    claimed.write.parquet(own)
    batch = spark.read.schema(claimed.schema).parquet(own)
    claim_rows = batch.select(F.xxhash64("inode", "worker_id", "claimed_at").alias("claim_id"), "inode",
                              "worker_id", "claimed_at", "lease_until")
    claim_rows.select(*MIGRATION_CLAIMS.names).write.mode("append").parquet(f"{ledger_dir}/claims")
    ops.pending_history(batch).select(*MIGRATION_HISTORY.names).write.mode("append").parquet(history_dir)
    return batch


def claim_migration_batch(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                          worker: str = DEFAULT_WORKER, batch_size: int = 10,
                          cfg: TieringConfig = DEFAULT, ledger_dir: str | None = None) -> DataFrame:
    """Claim the next batch for one worker, skipping files under others' live leases.

    ``ledger_dir`` is the folder in which all workers record their claims; each sees what the others
    have claimed before. Without it the claims go to a new folder that no other call reads.
    """
    ledger = ledger_dir or run_dir(spark, "claims")
    claims = read_table(spark, base_dir, "migration_claims").unionByName(
        read_if_there(spark, f"{ledger}/claims", MIGRATION_CLAIMS))
    return claim_batch(spark, _meta(spark, base_dir), claims, ledger, f"{ledger}/history", worker, now, batch_size, cfg)


def drain_migration_queue(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                          workers: list[str] | None = None, batch_size: int = 10,
                          cfg: TieringConfig = DEFAULT, ledger_dir: str | None = None) -> DataFrame:
    """Let all workers claim until no marked file is left: who takes which file, and when.

    Every claim is appended to the ledger in ``ledger_dir``, which :func:`claim_migration_batch` reads as
    well; without it, to a new folder. Only the clock starts a round: no result or access is waited for.
    """
    ledger = f"{ledger_dir or run_dir(spark, 'claims')}/claims"
    claims = read_table(spark, base_dir, "migration_claims").unionByName(read_if_there(spark, ledger, MIGRATION_CLAIMS))
    taken = drain(_meta(spark, base_dir), claims, workers or ALL_WORKERS, now, batch_size)
    own = f"{run_dir(spark, 'drained')}/files"
    taken.write.parquet(own)
    taken = spark.read.schema(taken.schema).parquet(own)
    taken.select(F.xxhash64("inode", "worker_id", "claimed_at").alias("claim_id"), "inode", "worker_id", "claimed_at",
                 F.timestamp_micros(F.unix_micros("claimed_at") + F.lit(cfg.lease_us)).alias("lease_until")).write.mode(
        "append").parquet(ledger)
    return taken


def lease_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlapping leases of different workers on the same file."""
    return ops.lease_conflicts(read_table(spark, base_dir, "migration_claims"))


def assign_workers(spark: SparkSession, base_dir: str, n_workers: int = 5, batch_size: int = 50) -> DataFrame:
    """Deterministic split of the next batch over the workers."""
    return ops.assign_workers(_meta(spark, base_dir), n_workers, batch_size)


def absolute_paths(spark: SparkSession, base_dir: str, mount: str = MOUNT) -> DataFrame:
    """Absolute forms of the queued paths."""
    return ops.absolute_paths(_meta(spark, base_dir), mount)


def transition_batch(spark: SparkSession, base_dir: str, from_pool: str = WARM_POOL, to_pool: str = COLD_POOL,
                     n: int = 100) -> DataFrame:
    """The next ``n`` files waiting for one transition."""
    return ops.transition_batch(_meta(spark, base_dir), from_pool, to_pool, n)


def reset_stuck(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows with every queued migration released, targets kept."""
    return ops.reset_stuck(_meta(spark, base_dir))


def reset_all_migrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows with the queue cleared."""
    return ops.reset_all(_meta(spark, base_dir))
