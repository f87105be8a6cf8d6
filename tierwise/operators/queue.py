"""The migration queue: candidate batches, claims with leases, worker split, paths."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import DEFAULT, MOUNT, TieringConfig
from tierwise.functions.columns import age_us, lit_ts
from tierwise.operators.ordering import top_k
from tierwise.operators.reports import is_marked


def queue_order() -> list:
    """Queue order: longest idle first; inode makes the order total."""
    return [F.col("last_access").asc(), F.col("inode").asc()]


def candidates(state: DataFrame, n: int) -> DataFrame:
    """The first ``n`` marked files in queue order with rank 1..n."""
    return top_k(state.filter(is_marked()), queue_order(), n).select(
        "inode", "path", "current_pool", "target_pool", "last_access", "rank")


def batch(state: DataFrame, n: int) -> DataFrame:
    """``n`` marked files in queue order: (inode, path, current_pool, target_pool)."""
    if n <= 0:
        return state.select("inode", "path", "current_pool", "target_pool").limit(0)
    return state.filter(is_marked()).orderBy(*queue_order()).limit(n).select(
        "inode", "path", "current_pool", "target_pool")


def ready_candidates(state: DataFrame, now: _dt.datetime, n: int, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Marked files past the retry backoff, in queue order, with their sizes."""
    last = F.col("last_migration_attempt")
    ready = last.isNull() | (age_us(now, last) > F.lit(cfg.backoff_us))
    return state.filter(is_marked() & ready).orderBy(*queue_order()).limit(n).select(
        "inode", "path", "current_pool", "target_pool", "size_bytes")


def live_holds(claims: DataFrame, worker: str, now: _dt.datetime) -> DataFrame:
    """Inodes held by another worker under a lease that has not expired."""
    return claims.filter((F.col("worker_id") != F.lit(worker)) & (F.col("lease_until") > lit_ts(now))) \
        .select("inode")


def claim(state: DataFrame, claims: DataFrame, worker: str, now: _dt.datetime, n: int,
          cfg: TieringConfig = DEFAULT) -> DataFrame:
    """The next ``n`` marked files not held by others, as new claims of ``worker``."""
    free = state.filter(is_marked()).join(live_holds(claims, worker, now), "inode", "left_anti")
    lease_end = lit_ts(now + _dt.timedelta(microseconds=cfg.lease_us))
    return free.orderBy(*queue_order()).limit(n).select(
        "inode", "path", "current_pool", "target_pool", F.lit(worker).alias("worker_id"),
        lit_ts(now).alias("claimed_at"), lease_end.alias("lease_until"))


def pending_history(claimed: DataFrame) -> DataFrame:
    """The open history row of every claimed file."""
    return claimed.select(
        F.xxhash64("inode", "worker_id", "claimed_at", F.lit("pending")).alias("history_id"), "inode",
        F.lit("pending").alias("status"), "target_pool", "worker_id", F.col("claimed_at").alias("started_at"),
        F.lit(None).cast("timestamp").alias("completed_at"), F.lit(None).cast("string").alias("error_message"),
        F.lit(None).cast("int").alias("duration_ms"))


def lease_conflicts(claims: DataFrame, bucket_us: int = 10 * 60_000_000) -> DataFrame:
    """Pairs of overlapping leases on one inode held by different workers.

    A range join: each lease is listed under every time bucket it covers and
    pairs are matched on (inode, bucket), so only leases close in time are
    compared. A pair is emitted once, in the bucket holding its overlap start.
    """
    start_us, end_us = F.unix_micros("claimed_at"), F.unix_micros("lease_until")
    first_b = F.floor(start_us / F.lit(bucket_us))
    last_b = F.floor((end_us - F.lit(1)) / F.lit(bucket_us))
    spread = claims.filter(F.col("lease_until") > F.col("claimed_at")).withColumn(
        "bucket", F.explode(F.sequence(first_b, F.greatest(first_b, last_b))))
    a = spread.select(*[F.col(c).alias(f"a_{c}") for c in spread.columns])
    b = spread.select(*[F.col(c).alias(f"b_{c}") for c in spread.columns])
    pairs = a.join(b, (F.col("a_inode") == F.col("b_inode")) & (F.col("a_bucket") == F.col("b_bucket"))
                   & (F.col("a_claim_id") < F.col("b_claim_id")))
    overlap_start = F.greatest(F.col("a_claimed_at"), F.col("b_claimed_at"))
    overlap_end = F.least(F.col("a_lease_until"), F.col("b_lease_until"))
    return (pairs.filter((F.col("a_worker_id") != F.col("b_worker_id"))
                         & (F.col("a_claimed_at") < F.col("b_lease_until"))
                         & (F.col("b_claimed_at") < F.col("a_lease_until"))
                         & (F.floor(F.unix_micros(overlap_start) / F.lit(bucket_us)) == F.col("a_bucket")))
            .select(F.col("a_inode").alias("inode"), F.col("a_claim_id").alias("claim_a"),
                    F.col("b_claim_id").alias("claim_b"), overlap_start.alias("overlap_start"),
                    overlap_end.alias("overlap_end")))


def assign_workers(state: DataFrame, n_workers: int, batch_size: int) -> DataFrame:
    """Deal a batch round-robin in queue order: each file one worker, loads within one."""
    head = top_k(state.filter(is_marked()), queue_order(), batch_size)
    return head.select("inode", ((F.col("rank") - 1) % F.lit(n_workers)).cast("int").alias("worker"))


def absolute_paths(state: DataFrame, mount: str = MOUNT) -> DataFrame:
    """The forms of each queued path that the mover and stat calls use."""
    p = F.col("path")
    fs_path = F.when(p.startswith("/"), p).otherwise(F.concat(F.lit("/"), p))
    full = F.concat(F.lit(mount.rstrip("/") + "/"), F.regexp_replace(p, "^/+", ""))
    return state.filter(is_marked()).select("inode", "path", fs_path.alias("fs_path"), full.alias("full_path"))


def transition_batch(state: DataFrame, from_pool: str, to_pool: str, n: int) -> DataFrame:
    """The next ``n`` queued files of one transition, in queue order."""
    return (state.filter(is_marked() & (F.col("current_pool") == from_pool) & (F.col("target_pool") == to_pool))
            .orderBy(*queue_order()).limit(n).select("inode", "path", "last_access", "score"))


def reset_stuck(state: DataFrame) -> DataFrame:
    """Release every queued migration, keeping its target."""
    return state.withColumn("needs_migration",
                            F.when(is_marked(), F.lit(False)).otherwise(F.col("needs_migration")))


def reset_all(state: DataFrame) -> DataFrame:
    """Clear the whole queue: nothing marked, no target."""
    return state.withColumns({"needs_migration": F.lit(False), "target_pool": F.lit(None).cast("string")})
