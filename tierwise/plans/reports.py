"""Reporting queries over the file state, the log, the scan and the migration tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import DEFAULT, DEFAULT_NOW, WARM_POOL, TieringConfig
from tierwise.operators import reports as ops
from tierwise.plans.fold import DEFAULT_PROBE_PATH
from tierwise.plans.policy import REPLAY_START, replay_cycles, replay_store
from tierwise.functions.columns import lit_ts
from tierwise.schemas import POOL_STATISTICS, TABLES
from tierwise.session import run_dir
from tierwise.sources.tables import read_if_there, read_table

_NOW_SQL = "TIMESTAMPTZ '2026-03-01 12:00:00+00'"

EVALUATION_BACKLOG_SQL = f"""
WITH f AS (
  SELECT current_pool AS pool, CASE
    WHEN current_pool <> 'tierfs.pool.data' AND access_freq > 0 THEN last_access
    WHEN current_pool = 'tierfs.pool.data' OR (current_pool = 'tierfs.pool.warm' AND access_freq = 0)
      THEN coalesce(last_evaluation_time, creation_time) + INTERVAL 3 MINUTE END AS due,
    current_pool <> 'tierfs.pool.data' AND access_freq > 0 AS at_once
  FROM file_metadata WHERE NOT needs_migration)
SELECT p.pool, count(f.due) AS due_files, max(epoch_us({_NOW_SQL}) - epoch_us(f.due)) / 60e6 AS max_overdue_minutes
FROM (VALUES ('tierfs.pool.data'), ('tierfs.pool.warm'), ('tierfs.pool.cold')) p(pool)
LEFT JOIN f ON f.pool = p.pool AND (f.at_once OR f.due <= {_NOW_SQL})
GROUP BY p.pool
"""

REACCESS_CURVE_SQL = """
WITH a AS (SELECT DISTINCT ON (id) inode, epoch_us(access_time) AS t FROM access_log
           WHERE uid <> 0 AND NOT starts_with(string_split(path, '/')[-1], '.')),
s AS (SELECT t, lead(t) OVER (PARTITION BY inode ORDER BY t) AS n FROM a),
m AS (SELECT (coalesce(n, (SELECT max(t) FROM a)) - t) // 60000000 AS idle_minutes, n FROM s)
SELECT d.idle_minutes, count(*) AS idle_spells, count(m.n) AS resumed, count(m.n) / count(*) AS reaccess_share
FROM (SELECT DISTINCT idle_minutes FROM m) d JOIN m ON m.idle_minutes >= d.idle_minutes
GROUP BY d.idle_minutes
"""

TRACKED_FILES_SQL = """
SELECT inode, path, string_split(current_pool, '.')[-1] AS tier, score, last_access,
       row_number() OVER (ORDER BY last_access DESC, inode ASC) AS rank
FROM file_metadata
"""

TIME_SINCE_EVAL_SQL = f"""
SELECT inode, path, score, (epoch_us({_NOW_SQL}) - epoch_us(last_evaluation_time)) / 1e6 AS seconds_since_eval
FROM file_metadata WHERE last_evaluation_time IS NOT NULL
"""

PENDING_EVENTS_SQL = """
SELECT count(*) AS log_rows, count(DISTINCT id) AS distinct_ids, count(DISTINCT inode) AS inodes FROM access_log
"""

TRACKED_COUNT_SQL = "SELECT count(*) AS files FROM file_metadata"

IDLE_FILES_SQL = f"""
SELECT inode, path, last_access, needs_migration,
       (epoch_us({_NOW_SQL}) - epoch_us(last_access)) / 60e6 AS idle_minutes
FROM file_metadata
WHERE current_pool = 'tierfs.pool.warm' AND epoch_us({_NOW_SQL}) - epoch_us(last_access) >= 360000000
"""

CLEAR_TRACKING_DATA_SQL = """
SELECT 'access_log' AS table_name, count(*) AS rows_before, 0 AS rows_after FROM access_log
UNION ALL SELECT 'file_metadata', count(*), 0 FROM file_metadata
"""

HOT_FILES_IN_SLOW_POOLS_SQL = """
WITH acc AS (SELECT inode, count(*) AS accesses, max(access_time) AS last_logged
             FROM (SELECT DISTINCT * FROM access_log) WHERE uid <> 0 GROUP BY inode)
SELECT m.inode, m.path, m.current_pool, a.accesses, a.last_logged
FROM file_metadata m JOIN acc a ON m.inode = a.inode
WHERE m.current_pool <> 'tierfs.pool.data' AND m.needs_migration IS NOT TRUE AND a.accesses >= 10
"""

STALE_PATHS_SQL = """
WITH s AS (SELECT inode, arg_min(abs_path, row(-epoch_us(scanned_at), abs_path)) AS abs_path
           FROM namespace GROUP BY inode),
p AS (SELECT inode, CASE WHEN starts_with(abs_path, '/tierfs/') THEN abs_path[9:] ELSE abs_path END AS scan_path
      FROM s)
SELECT m.inode, m.path, p.scan_path FROM file_metadata m JOIN p ON m.inode = p.inode
WHERE m.path <> p.scan_path
"""

ORPHAN_PENDING_HISTORY_SQL = """
SELECT h.history_id, h.inode, h.started_at, h.worker_id,
       CASE WHEN m.inode IS NULL THEN 'untracked' ELSE 'unqueued' END AS reason
FROM migration_history h LEFT JOIN file_metadata m ON h.inode = m.inode
WHERE h.status = 'pending' AND h.completed_at IS NULL AND (m.inode IS NULL OR m.needs_migration IS NOT TRUE)
"""

FAILURE_REASONS_SQL = """
SELECT error, count(*) AS failures, count(DISTINCT old_inode) AS inodes, max(completed_at) AS last_seen
FROM (SELECT DISTINCT * FROM migration_results) WHERE success = false GROUP BY error
"""

BUSIEST_FILES_SQL = """
WITH per AS (SELECT inode, count(*) AS accesses, arg_max(path, row(access_time, id)) AS latest_path
             FROM (SELECT DISTINCT * FROM access_log) GROUP BY inode)
SELECT inode, accesses, latest_path, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY accesses DESC, inode ASC) AS rank FROM per) WHERE rank <= 20
"""

POOL_STATS_SQL = f"""
WITH a AS (SELECT current_pool, CAST(epoch_us({_NOW_SQL}) - epoch_us(last_access) AS HUGEINT) AS age,
                  needs_migration FROM file_metadata),
g AS (SELECT current_pool AS pool, count(*) AS files, sum(age) AS t, count(age) AS c,
             count(*) FILTER (WHERE needs_migration) AS pending FROM a GROUP BY current_pool)
SELECT pool, files, sign(t) * ((abs(t) * 20 + c * 60000000) // (c * 120000000)) / 10.0 AS avg_age_minutes,
       pending FROM g
"""

REFRESH_POOL_STATISTICS_SQL = f"""
SELECT current_pool AS pool_name, count(*) AS file_count, coalesce(sum(size_bytes), 0) AS total_bytes,
       avg(epoch_us({_NOW_SQL}) - epoch_us(last_access)) / 60e6 AS avg_age_minutes, {_NOW_SQL} AS as_of
FROM file_metadata GROUP BY current_pool
"""

POOL_DISTRIBUTION_SQL = """
SELECT string_split(current_pool, '.')[-1] AS tier, count(*) AS files, round(avg(score), 2) AS avg_score,
       max(last_access) AS latest_access
FROM file_metadata GROUP BY 1
"""

FILES_PER_POOL_SQL = "SELECT current_pool, count(*) AS files FROM file_metadata GROUP BY current_pool"

DIRECTORY_USAGE_SQL = """
WITH levels AS (
  SELECT *, string_split(path, '/') AS parts FROM file_metadata),
placed AS (
  SELECT *, unnest(list_distinct([array_to_string(parts[1:n], '/') FOR n IN range(len(parts))])) AS directory FROM levels)
SELECT directory, count(*) AS files, CAST(sum(coalesce(size_bytes, 0)) AS BIGINT) AS bytes,
       CAST(sum(CASE WHEN current_pool = 'tierfs.pool.data' THEN coalesce(size_bytes, 0) ELSE 0 END) AS BIGINT) AS data_bytes,
       CAST(sum(CASE WHEN current_pool = 'tierfs.pool.warm' THEN coalesce(size_bytes, 0) ELSE 0 END) AS BIGINT) AS warm_bytes,
       CAST(sum(CASE WHEN current_pool = 'tierfs.pool.cold' THEN coalesce(size_bytes, 0) ELSE 0 END) AS BIGINT) AS cold_bytes,
       max(last_access) AS last_access
FROM placed GROUP BY directory
"""

QUEUE_BY_TARGET_SQL = """
SELECT target_pool, count(*) AS files FROM file_metadata WHERE needs_migration GROUP BY target_pool
"""

QUEUE_SIZE_SQL = "SELECT count(*) FILTER (WHERE needs_migration) AS queued FROM file_metadata"

LIVE_MIGRATIONS_SQL = """
SELECT inode, path, string_split(current_pool, '.')[-1] AS tier, score, last_access
FROM file_metadata WHERE needs_migration
"""

PENDING_MIGRATIONS_SQL = """
SELECT inode, path, string_split(current_pool, '.')[-1] AS from_tier, string_split(target_pool, '.')[-1] AS to_tier
FROM file_metadata WHERE needs_migration
"""

FILE_STATUS_SQL = """
SELECT inode, path, current_pool, target_pool, needs_migration, access_freq, score, last_access,
       last_evaluation_time
FROM file_metadata WHERE path = 'shared/lab/instrument_07/acquisition/stream_main.log'
"""

FILE_STATUS_MANY_SQL = """
WITH top AS (SELECT path FROM file_metadata WHERE access_freq IS NOT NULL
             ORDER BY access_freq DESC, inode ASC LIMIT 10)
SELECT inode, path, current_pool, target_pool, needs_migration, access_freq, score, last_access,
       last_evaluation_time
FROM file_metadata WHERE path IN (SELECT path FROM top)
"""


def _meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "file_metadata")


def tracked_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tracked file, positioned by most recent access."""
    return ops.tracked_files(_meta(spark, base_dir))


def time_since_eval(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Seconds since each evaluated file was last evaluated."""
    return ops.time_since_eval(_meta(spark, base_dir), now)


def pending_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct ids and inodes waiting in the log."""
    return ops.pending_events(read_table(spark, base_dir, "access_log"))


def tracked_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tracked files."""
    return ops.tracked_count(_meta(spark, base_dir))


def idle_files(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW, pool: str = WARM_POOL,
               idle: _dt.timedelta = _dt.timedelta(minutes=6)) -> DataFrame:
    """Files of one pool idle for at least ``idle``."""
    return ops.idle_files(_meta(spark, base_dir), now, pool, idle // _dt.timedelta(microseconds=1))


def clear_tracking_data(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the access log and the file state empty, keeping their schemas.

    The tables are written under ``target_dir`` (default: a new folder in
    the shared work folder); the counts after are read back from them.
    """
    out = target_dir or run_dir(spark, "cleared")
    rows = []
    for name in ("access_log", "file_metadata"):
        before = read_table(spark, base_dir, name).agg(F.count(F.lit(1)).alias("rows_before"))
        spark.createDataFrame([], TABLES[name]).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
        after = read_table(spark, out, name).agg(F.count(F.lit(1)))
        rows.append(before.select(F.lit(name).alias("table_name"), "rows_before",
                                  after.scalar().alias("rows_after")))
    return rows[0].unionByName(rows[1])


def hot_files_in_slow_pools(spark: SparkSession, base_dir: str, k: int = 10, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Busy, unqueued files outside the fast pool."""
    return ops.hot_files_in_slow_pools(read_table(spark, base_dir, "access_log"), _meta(spark, base_dir), k, cfg)


def stale_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked files whose path differs from the latest scan."""
    return ops.stale_paths(_meta(spark, base_dir), read_table(spark, base_dir, "namespace"))


def orphan_pending_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open history rows of files no longer queued or tracked."""
    return ops.orphan_pending_history(read_table(spark, base_dir, "migration_history"), _meta(spark, base_dir))


def failure_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed results per error text."""
    return ops.failure_reasons(read_table(spark, base_dir, "migration_results"))


def approx_active_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct files accessed per hour."""
    return ops.approx_active_files(read_table(spark, base_dir, "access_log"))


def approx_access_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of per-file access counts per tier."""
    return ops.approx_access_quantiles(read_table(spark, base_dir, "access_log"), _meta(spark, base_dir))


def busiest_files(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest files of the log."""
    return ops.busiest_files(read_table(spark, base_dir, "access_log"), k)


def pool_stats(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Per-pool statistics of a policy cycle."""
    return ops.pool_stats(_meta(spark, base_dir), now)


def append_statistics(spark: SparkSession, state: DataFrame, now: _dt.datetime, history_dir: str) -> None:
    """Append the statistics of ``state`` to the history, unless it has some for ``now``."""
    known = read_if_there(spark, history_dir, POOL_STATISTICS).select("as_of").distinct()
    ops.pool_statistics(state, now).join(known, "as_of", "left_anti").select(*POOL_STATISTICS.names) \
        .write.mode("append").parquet(history_dir)


def pool_statistics_history(spark: SparkSession, base_dir: str, cycles: int = 12,
                            start: _dt.datetime = REPLAY_START, history_dir: str | None = None,
                            cfg: TieringConfig = DEFAULT) -> DataFrame:
    """How pool sizes and idle ages develop: the statistics after every hourly cycle of a replayed log."""
    out = history_dir or run_dir(spark, "pool_statistics")
    store = replay_store(spark)
    replay_cycles(spark, read_table(spark, base_dir, "access_log"), _meta(spark, base_dir), store, start, cycles, cfg=cfg)
    for k in range(1, cycles + 1):
        append_statistics(spark, store.read(k), start + k * _dt.timedelta(hours=1), out)
    return spark.read.schema(POOL_STATISTICS).parquet(out).select(
        "as_of", "pool_name", "file_count", "total_bytes", "avg_age_minutes")


def evaluation_backlog(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                       cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Files due for evaluation per pool, to see whether the fold keeps up."""
    return ops.evaluation_backlog(_meta(spark, base_dir), now, cfg)


def reaccess_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely an idle file is to be read again, to choose the windows after which files move down."""
    return ops.reaccess_curve(read_table(spark, base_dir, "access_log"))


def refresh_pool_statistics(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                            history_dir: str | None = None) -> DataFrame:
    """Append a per-pool snapshot to the statistics history and return it; a rerun at one ``now`` adds nothing."""
    out = history_dir or run_dir(spark, "pool_statistics")
    append_statistics(spark, _meta(spark, base_dir), now, out)
    return spark.read.schema(POOL_STATISTICS).parquet(out).filter(F.col("as_of") == lit_ts(now))


def pool_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, mean score and latest access per tier."""
    return ops.pool_distribution(_meta(spark, base_dir))


def files_per_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.files_per_pool(_meta(spark, base_dir))


def directory_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and bytes per tier below every directory, to find trees that fill the fast pool or lie idle."""
    return ops.directory_usage(_meta(spark, base_dir))


def queue_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.queue_by_target(_meta(spark, base_dir))


def queue_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.queue_size(_meta(spark, base_dir))


def live_migrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.live_migrations(_meta(spark, base_dir))


def pending_migrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.pending_migrations(_meta(spark, base_dir))


def file_status(spark: SparkSession, base_dir: str, p: str = DEFAULT_PROBE_PATH) -> DataFrame:
    """Point lookup of one path."""
    return ops.file_status(_meta(spark, base_dir), p)


def file_status_many(spark: SparkSession, base_dir: str, paths: list[str] | None = None) -> DataFrame:
    """Lookup of a list of paths; by default the paths of the ten busiest files."""
    meta = _meta(spark, base_dir)
    if paths is None:
        top = (meta.filter(F.col("access_freq").isNotNull())
               .orderBy(F.col("access_freq").desc(), F.col("inode").asc()).limit(10).select("path"))
    else:
        top = spark.createDataFrame([(p,) for p in paths], "path string")
    return ops.file_status_many(meta, top)
