"""Reporting operators over the file state, the log and the migration tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import DEFAULT, MOUNT_PREFIX, TieringConfig
from tierwise.functions.columns import age_us, epoch_us, lit_ts, strip_mount, tier_of
from tierwise.operators.fold import due_flag, foldable
from tierwise.operators.ordering import global_position, top_k

_MICROS_PER_MINUTE = 60_000_000


def is_marked() -> Column:
    """Rows queued for migration (null does not count)."""
    return F.coalesce(F.col("needs_migration") == F.lit(True), F.lit(False))


def _age_sum(now: _dt.datetime, col: str) -> Column:
    """Sum of ages in integer microseconds as ``decimal(38,0)``: exact at any row count."""
    return F.sum(age_us(now, col).cast("decimal(38,0)"))


def rounded_tenths(total: str, count: str) -> Column:
    """``round(total / count / 60e6, 1)``, half away from zero, on integers only."""
    d = f"(CAST({count} AS DECIMAL(38,0)) * {_MICROS_PER_MINUTE})"
    q = F.expr(f"(abs({total}) * 20 + {d}) div ({d} * 2)")
    return F.signum(F.col(total)) * q.cast("double") / F.lit(10.0)


def pool_stats(state: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per pool: files, mean idle age in minutes (1 decimal), pending migrations."""
    agg = state.groupBy(F.col("current_pool").alias("pool")).agg(
        F.count(F.lit(1)).alias("files"), _age_sum(now, "last_access").alias("_t"),
        F.count("last_access").alias("_c"), F.count_if(is_marked()).alias("pending"))
    return agg.select("pool", "files", rounded_tenths("_t", "_c").alias("avg_age_minutes"), "pending")


def pool_statistics(state: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per pool: file count, total bytes, unrounded mean idle age, as of ``now``."""
    agg = state.groupBy(F.col("current_pool").alias("pool_name")).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        _age_sum(now, "last_access").alias("_t"), F.count("last_access").alias("_c"))
    mean = (F.col("_t") / F.col("_c")).cast("double") / F.lit(float(_MICROS_PER_MINUTE))
    return agg.select("pool_name", "file_count", "total_bytes", mean.alias("avg_age_minutes"),
                      lit_ts(now).alias("as_of"))


def pool_distribution(state: DataFrame) -> DataFrame:
    """Per tier: files, mean score (2 decimals), latest access."""
    return state.groupBy(tier_of("current_pool").alias("tier")).agg(
        F.count(F.lit(1)).alias("files"),
        F.round(F.avg("score"), 2).alias("avg_score"),
        F.max("last_access").alias("latest_access"))


def evaluation_backlog(state: DataFrame, now: _dt.datetime, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Per pool: unmarked files due for evaluation and the minutes that the longest due one has waited.

    Files in slower pools that were accessed are due since their last access, others since the
    evaluation window ended. Every configured pool has a row.
    """
    accessed = F.col("current_pool").isin(cfg.warm_pool, cfg.cold_pool) & (F.col("access_freq") > 0)
    waited = F.when(accessed, age_us(now, "last_access")).otherwise(
        age_us(now, F.coalesce(F.col("last_evaluation_time"), F.col("creation_time"))) - F.lit(cfg.eval_window_us))
    due = state.filter(due_flag(now, cfg)).groupBy(F.col("current_pool").alias("pool")).agg(
        F.count(F.lit(1)).alias("due_files"), F.max(waited).alias("waited"))
    pools = state.sparkSession.createDataFrame([(p,) for p in (cfg.data_pool, cfg.warm_pool, cfg.cold_pool)], "pool string")
    return pools.join(due, "pool", "left").select(
        "pool", F.coalesce("due_files", F.lit(0)).cast("bigint").alias("due_files"),
        (F.col("waited") / F.lit(float(_MICROS_PER_MINUTE))).alias("max_overdue_minutes"))


def reaccess_curve(log: DataFrame, bucket_us: int = 3_600_000_000) -> DataFrame:
    """For every idle time in whole minutes: how many idle spells last that long, and how many of them end.

    Each access starts a spell that lasts until the file's next access or, after its last one, until
    the end of the log. Accesses are put in order within (inode, time bucket), so a busy file is spread
    over many tasks; spells across buckets come from each bucket's first and last access. The sums over
    the curve run in one task, over at most one row per minute that the log spans.
    """
    rows = foldable(log).select("id", "inode", "access_time").dropDuplicates(["id"]).select(
        "inode", epoch_us("access_time").alias("t")).withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_us)))
    within = rows.withColumn("next", F.lead("t").over(Window.partitionBy("inode", "bucket").orderBy("t"))).filter(
        "next is not null").select("t", "next")
    ends = rows.groupBy("inode", "bucket").agg(F.min("t").alias("first"), F.max("t").alias("t"))
    across = ends.select("t", F.lead("first").over(Window.partitionBy("inode").orderBy("bucket")).alias("next"))
    end = foldable(log).agg(F.max(epoch_us("access_time"))).scalar()
    spells = within.unionByName(across).groupBy(
        F.floor((F.coalesce("next", end) - F.col("t")) / F.lit(_MICROS_PER_MINUTE)).alias("idle_minutes")).agg(
        F.count(F.lit(1)).alias("spells"), F.count("next").alias("ended"))
    longer = Window.orderBy(F.col("idle_minutes").desc())
    return spells.select("idle_minutes", F.sum("spells").over(longer).alias("idle_spells"),
                         F.sum("ended").over(longer).alias("resumed")).withColumn(
        "reaccess_share", F.col("resumed") / F.col("idle_spells"))


def files_per_pool(state: DataFrame) -> DataFrame:
    return state.groupBy("current_pool").agg(F.count(F.lit(1)).alias("files"))


def directory_usage(state: DataFrame, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Files and bytes per pool below every directory; the root is ''.

    A directory is the text before a '/' of a path, taken as it is. Each file gives one row per level,
    which are summed up before they are shuffled.
    """
    parts = F.split("path", "/")
    levels = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    size = F.coalesce("size_bytes", F.lit(0))

    def held(pool: str) -> Column:
        return F.sum(F.when(F.col("current_pool") == pool, size).otherwise(0))

    return state.withColumn("directory", F.explode(F.array_distinct(levels))).groupBy("directory").agg(
        F.count(F.lit(1)).alias("files"), F.sum(size).alias("bytes"), held(cfg.data_pool).alias("data_bytes"),
        held(cfg.warm_pool).alias("warm_bytes"), held(cfg.cold_pool).alias("cold_bytes"), F.max("last_access").alias("last_access"))


def queue_by_target(state: DataFrame) -> DataFrame:
    return state.filter(is_marked()).groupBy("target_pool").agg(F.count(F.lit(1)).alias("files"))


def queue_size(state: DataFrame) -> DataFrame:
    return state.agg(F.count_if(is_marked()).alias("queued"))


def tracked_count(state: DataFrame) -> DataFrame:
    return state.agg(F.count(F.lit(1)).alias("files"))


def live_migrations(state: DataFrame) -> DataFrame:
    return state.filter(is_marked()).select("inode", "path", tier_of("current_pool").alias("tier"),
                                            "score", "last_access")


def pending_migrations(state: DataFrame) -> DataFrame:
    return state.filter(is_marked()).select("inode", "path", tier_of("current_pool").alias("from_tier"),
                                            tier_of("target_pool").alias("to_tier"))


def tracked_files(state: DataFrame) -> DataFrame:
    """Every file with its tier and its position by most recent access."""
    slim = state.select("inode", "path", tier_of("current_pool").alias("tier"), "score", "last_access")
    return global_position(slim, [F.col("last_access").desc(), F.col("inode").asc()])


def time_since_eval(state: DataFrame, now: _dt.datetime) -> DataFrame:
    return state.filter(F.col("last_evaluation_time").isNotNull()).select(
        "inode", "path", "score",
        (age_us(now, "last_evaluation_time").cast("double") / F.lit(1e6)).alias("seconds_since_eval"))


def idle_files(state: DataFrame, now: _dt.datetime, pool: str, idle_us: int) -> DataFrame:
    """Files of ``pool`` idle for at least ``idle_us``."""
    return state.filter((F.col("current_pool") == pool) & (age_us(now, "last_access") >= F.lit(idle_us))) \
        .select("inode", "path", "last_access", "needs_migration",
                (age_us(now, "last_access").cast("double") / F.lit(60e6)).alias("idle_minutes"))


_STATUS = ["inode", "path", "current_pool", "target_pool", "needs_migration", "access_freq", "score",
           "last_access", "last_evaluation_time"]


def file_status(state: DataFrame, path: str) -> DataFrame:
    """Rows whose path is byte-equal to ``path``."""
    return state.filter(F.col("path") == F.lit(path)).select(*_STATUS)


def file_status_many(state: DataFrame, paths: DataFrame) -> DataFrame:
    """Rows whose path is in the one-column DataFrame ``paths`` (repeats do not repeat rows)."""
    return state.join(paths.select(F.col(paths.columns[0]).alias("path")), "path", "left_semi").select(*_STATUS)


def pending_events(log: DataFrame) -> DataFrame:
    return log.agg(F.count(F.lit(1)).alias("log_rows"), F.count_distinct("id").alias("distinct_ids"),
                   F.count_distinct("inode").alias("inodes"))


def accesses_per_inode(log: DataFrame, drop_root: bool) -> DataFrame:
    """Rows per inode over distinct ids (optionally without root traffic)."""
    d = log.dropDuplicates(["id"])
    if drop_root:
        d = d.filter(F.col("uid") != 0)
    return d.groupBy("inode").agg(F.count(F.lit(1)).alias("accesses"), F.max("access_time").alias("last_logged"))


def hot_files_in_slow_pools(log: DataFrame, state: DataFrame, k: int, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Files outside the fast pool, not queued, with at least ``k`` pending log rows."""
    acc = accesses_per_inode(log, True).filter(F.col("accesses") >= k)
    slow = state.filter((F.col("current_pool") != cfg.data_pool) & ~is_marked())
    return slow.join(acc, "inode").select("inode", "path", "current_pool", "accesses", "last_logged")


def latest_scan(namespace: DataFrame) -> DataFrame:
    """Per inode, the abs_path of the latest scan (ties: smallest abs_path)."""
    pick = F.min(F.struct((-F.unix_micros("scanned_at")).alias("k"), F.col("abs_path").alias("p")))
    return namespace.groupBy("inode").agg(pick.alias("s")).select("inode", F.col("s.p").alias("abs_path"))


def stale_paths(state: DataFrame, namespace: DataFrame, prefix: str = MOUNT_PREFIX) -> DataFrame:
    scan = latest_scan(namespace).select("inode", strip_mount("abs_path", prefix).alias("scan_path"))
    return state.select("inode", "path").join(scan, "inode").filter(F.col("path") != F.col("scan_path"))


def orphan_pending_history(history: DataFrame, state: DataFrame) -> DataFrame:
    """Open pending history rows whose file is gone or no longer queued."""
    open_rows = history.filter((F.col("status") == "pending") & F.col("completed_at").isNull())
    st = state.select("inode", F.lit(True).alias("_tracked"), is_marked().alias("_queued"))
    j = open_rows.join(st, "inode", "left")
    reason = F.when(F.col("_tracked").isNull(), F.lit("untracked")).when(~F.col("_queued"), F.lit("unqueued"))
    return j.select("history_id", "inode", "started_at", "worker_id", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def failure_reasons(results: DataFrame) -> DataFrame:
    fails = results.dropDuplicates(["result_id"]).filter(F.col("success") == F.lit(False))
    return fails.groupBy("error").agg(F.count(F.lit(1)).alias("failures"),
                                      F.count_distinct("old_inode").alias("inodes"),
                                      F.max("completed_at").alias("last_seen"))


def hour_of(col: str) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(col)) / 3600) * 3600)


def approx_active_files(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour, a HyperLogLog estimate of distinct inodes (no root traffic)."""
    return (log.filter(F.col("uid") != 0).groupBy(hour_of("access_time").alias("hour"))
            .agg(F.approx_count_distinct("inode", rsd).alias("files")))


def approx_access_quantiles(log: DataFrame, state: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per tier, approximate quartiles and 99th percentile of per-file access counts."""
    acc = log.dropDuplicates(["id"]).groupBy("inode").agg(F.count(F.lit(1)).alias("accesses"))
    tiers = state.select("inode", tier_of("current_pool").alias("tier"))
    j = acc.join(tiers, "inode", "left").withColumn("tier", F.coalesce(F.col("tier"), F.lit("untracked")))
    q = F.percentile_approx("accesses", [0.25, 0.5, 0.75, 0.99], accuracy)
    return j.groupBy("tier").agg(F.count(F.lit(1)).alias("files"), q.alias("q")).select(
        "tier", "files", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def busiest_files(log: DataFrame, k: int) -> DataFrame:
    """The ``k`` inodes with most distinct log ids, with their latest path."""
    per = log.dropDuplicates(["id"]).groupBy("inode").agg(
        F.count(F.lit(1)).alias("accesses"), F.max(F.struct("access_time", "id", "path")).alias("m"))
    top = top_k(per, [F.col("accesses").desc(), F.col("inode").asc()], k)
    return top.select("inode", "accesses", F.col("m.path").alias("latest_path"), "rank")
