"""Log-to-state queries: rollups, the upsert, cancellation, cleanup, evaluation, the fold.

Each query takes ``(spark, base_dir)`` plus keyword parameters and returns a
DataFrame; ``run_fold`` is the job that folds each log row once and commits
what it changes. The ``*_SQL`` constants restate each
query in DuckDB SQL over tables registered under their own names; the tests
compare both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import DEFAULT, DEFAULT_NOW, TieringConfig
from tierwise.functions.columns import lit_ts, score_of
from tierwise.operators import fold as ops
from tierwise.plans.store import Commit, SnapshotStore, opened
from tierwise.schemas import CORE_COLUMNS
from tierwise.sources.tables import read_table

_NOW_SQL = "TIMESTAMPTZ '2026-03-01 12:00:00+00'"

# DuckDB building blocks: the clean log, its per-inode rollup, and the upsert.
_CLEAN_LOG_SQL = """
log AS (SELECT DISTINCT * FROM access_log),
clean AS (SELECT * FROM log WHERE uid <> 0 AND NOT starts_with(string_split(path, '/')[-1], '.')),
roll AS (
  SELECT inode, arg_max(path, row(access_time, id)) AS lpath, min(access_time) AS first_a,
         max(access_time) AS last_a, count(*) AS accesses,
         CAST(greatest(1, count(*) // 2) AS INTEGER) AS freq
  FROM clean GROUP BY inode)"""

_UPSERT_SQL = """
up AS (
  SELECT coalesce(m.inode, r.inode) AS inode,
    CASE WHEN r.inode IS NOT NULL THEN r.lpath ELSE m.path END AS path,
    CASE WHEN m.inode IS NULL THEN 'tierfs.pool.data' ELSE m.current_pool END AS current_pool,
    CASE WHEN m.inode IS NULL THEN NULL ELSE m.target_pool END AS target_pool,
    CASE WHEN r.inode IS NOT NULL THEN {last_access} ELSE m.last_access END AS last_access,
    CASE WHEN m.inode IS NULL THEN false ELSE m.needs_migration END AS needs_migration,
    CASE WHEN m.inode IS NULL THEN r.freq WHEN r.inode IS NOT NULL THEN m.access_freq + r.freq
         ELSE m.access_freq END AS access_freq,
    CASE WHEN m.inode IS NULL THEN 0.0 ELSE m.score END AS score,
    CASE WHEN m.inode IS NULL THEN r.first_a ELSE m.creation_time END AS creation_time,
    CASE WHEN m.inode IS NULL THEN NULL ELSE m.last_evaluation_time END AS last_evaluation_time,
    CASE WHEN m.inode IS NULL THEN false ELSE m.need_eval END AS need_eval,
    r.inode IS NOT NULL AS in_log
  FROM file_metadata m FULL OUTER JOIN roll r ON m.inode = r.inode)"""

_CORE = ", ".join(CORE_COLUMNS)

_FOLD_STEPS_SQL = f"""
cflag AS (SELECT *, coalesce(needs_migration AND access_freq > 0, false) AS cancelled FROM up),
ca AS (
  SELECT * REPLACE (
    CASE WHEN cancelled THEN false ELSE needs_migration END AS needs_migration,
    CASE WHEN cancelled THEN NULL ELSE target_pool END AS target_pool,
    CASE WHEN cancelled THEN 0.9 * CAST(access_freq AS DOUBLE) ELSE score END AS score,
    CASE WHEN cancelled THEN {_NOW_SQL} ELSE last_evaluation_time END AS last_evaluation_time,
    CASE WHEN cancelled THEN true ELSE need_eval END AS need_eval)
  FROM cflag),
cl AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY last_access DESC, inode DESC) = 1 AS kept
  FROM ca),
ag AS (
  SELECT *, epoch_us({_NOW_SQL}) - epoch_us(coalesce(last_evaluation_time, creation_time)) >= 180000000 AS aged
  FROM cl),
ef AS (
  SELECT *, coalesce(needs_migration = false AND CASE current_pool
      WHEN 'tierfs.pool.data' THEN aged
      WHEN 'tierfs.pool.warm' THEN access_freq > 0 OR (access_freq = 0 AND aged)
      WHEN 'tierfs.pool.cold' THEN access_freq > 0
      ELSE false END, false) AS evaluated
  FROM ag),
ev AS (
  SELECT * REPLACE (
    CASE WHEN evaluated THEN 0.9 * CAST(access_freq AS DOUBLE) ELSE score END AS score,
    CASE WHEN evaluated THEN 0 ELSE access_freq END AS access_freq,
    CASE WHEN evaluated THEN {_NOW_SQL} ELSE last_evaluation_time END AS last_evaluation_time,
    CASE WHEN evaluated THEN true ELSE need_eval END AS need_eval)
  FROM ef)"""

LATEST_PATH_SQL = """
SELECT inode, arg_max(path, row(access_time, id)) AS path, max(access_time) AS access_time,
       arg_max(id, row(access_time, id)) AS id
FROM (SELECT DISTINCT * FROM access_log) GROUP BY inode
"""

INODE_ROLLUP_SQL = f"""
WITH {_CLEAN_LOG_SQL}
SELECT inode, lpath AS path, first_a AS first_access, last_a AS last_access, accesses, freq FROM roll
"""

UPSERT_METADATA_SQL = f"""
WITH {_CLEAN_LOG_SQL}, {_UPSERT_SQL.format(last_access='r.last_a')}
SELECT {_CORE} FROM up
"""

UPSERT_MONOTONIC_LAST_ACCESS_SQL = f"""
WITH {_CLEAN_LOG_SQL}, {_UPSERT_SQL.format(last_access='greatest(m.last_access, r.last_a)')}
SELECT {_CORE} FROM up
"""

AGGREGATE_ACCESS_LOG_SQL = f"""
WITH {_CLEAN_LOG_SQL}, {_UPSERT_SQL.format(last_access='r.last_a')}, {_FOLD_STEPS_SQL}
SELECT {_CORE} FROM ev WHERE kept
"""

AGGREGATION_CYCLE_SUMMARY_SQL = f"""
WITH {_CLEAN_LOG_SQL}, {_UPSERT_SQL.format(last_access='r.last_a')}, {_FOLD_STEPS_SQL}
SELECT count(*) FILTER (WHERE in_log) AS upserted,
       count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE NOT kept) AS duplicates_removed,
       count(*) FILTER (WHERE kept AND evaluated AND current_pool = 'tierfs.pool.data') AS evaluated_data,
       count(*) FILTER (WHERE kept AND evaluated AND current_pool = 'tierfs.pool.warm') AS evaluated_warm,
       count(*) FILTER (WHERE kept AND evaluated AND current_pool = 'tierfs.pool.cold') AS evaluated_cold
FROM ev
"""

CANCEL_MIGRATIONS_SQL = f"""
WITH c AS (SELECT *, coalesce(needs_migration AND access_freq > 0, false) AS cancelled FROM file_metadata)
SELECT inode, path, current_pool,
  CASE WHEN cancelled THEN NULL ELSE target_pool END AS target_pool, last_access,
  CASE WHEN cancelled THEN false ELSE needs_migration END AS needs_migration, access_freq,
  CASE WHEN cancelled THEN 0.9 * CAST(access_freq AS DOUBLE) ELSE score END AS score, creation_time,
  CASE WHEN cancelled THEN {_NOW_SQL} ELSE last_evaluation_time END AS last_evaluation_time,
  CASE WHEN cancelled THEN true ELSE need_eval END AS need_eval, cancelled
FROM c
"""

CLEANUP_DUPLICATE_PATHS_SQL = """
SELECT * FROM file_metadata
QUALIFY row_number() OVER (PARTITION BY path ORDER BY last_access DESC, inode DESC) = 1
"""

EVALUATE_DUE_FILES_SQL = f"""
WITH ag AS (
  SELECT *, epoch_us({_NOW_SQL}) - epoch_us(coalesce(last_evaluation_time, creation_time)) >= 180000000 AS aged
  FROM file_metadata),
ef AS (
  SELECT *, coalesce(needs_migration = false AND CASE current_pool
      WHEN 'tierfs.pool.data' THEN aged
      WHEN 'tierfs.pool.warm' THEN access_freq > 0 OR (access_freq = 0 AND aged)
      WHEN 'tierfs.pool.cold' THEN access_freq > 0
      ELSE false END, false) AS evaluated
  FROM ag)
SELECT inode, path, current_pool, target_pool, last_access, needs_migration,
  CASE WHEN evaluated THEN 0 ELSE access_freq END AS access_freq,
  CASE WHEN evaluated THEN 0.9 * CAST(access_freq AS DOUBLE) ELSE score END AS score,
  creation_time,
  CASE WHEN evaluated THEN {_NOW_SQL} ELSE last_evaluation_time END AS last_evaluation_time,
  CASE WHEN evaluated THEN true ELSE need_eval END AS need_eval, evaluated
FROM ef
"""

SCORE_FILES_SQL = "SELECT inode, access_freq, 0.9 * CAST(access_freq AS DOUBLE) AS score FROM file_metadata"

LOG_AFTER_WATERMARK_SQL = """
SELECT * FROM access_log
WHERE id > (SELECT max(id) FROM access_log WHERE access_time < TIMESTAMPTZ '2026-03-01 06:00:00+00')
"""

FILE_LIFECYCLE_PROBE_SQL = f"""
WITH {_CLEAN_LOG_SQL}, {_UPSERT_SQL.format(last_access='r.last_a')}, {_FOLD_STEPS_SQL}
SELECT inode, path, current_pool, target_pool, needs_migration, access_freq, score, last_access,
       last_evaluation_time, need_eval
FROM ev WHERE kept AND path = 'shared/lab/instrument_07/acquisition/stream_main.log'
"""

# Default path of the lifecycle probe: the busy instrument log of the sample tables.
DEFAULT_PROBE_PATH = "shared/lab/instrument_07/acquisition/stream_main.log"
# Default consumption point of the watermark query: rows appended before this time.
DEFAULT_WATERMARK_TIME = _dt.datetime(2026, 3, 1, 6, 0, 0, tzinfo=_dt.timezone.utc)


def _meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "file_metadata")


def _core(meta: DataFrame) -> DataFrame:
    return meta.select(*CORE_COLUMNS)


def latest_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current path of every logged inode: the path of its latest row."""
    return ops.latest_path(read_table(spark, base_dir, "access_log"))


def inode_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-inode rollup of the clean log."""
    return ops.inode_rollup(ops.foldable(read_table(spark, base_dir, "access_log")))


def upsert_metadata(spark: SparkSession, base_dir: str, cfg: TieringConfig = DEFAULT,
                    store_dir: str | None = None) -> DataFrame:
    """Merge the log rollup into the stored state, inserts and updates only, and return the new version."""
    store = opened(spark, base_dir, store_dir)
    base = store.latest()
    roll = ops.inode_rollup(ops.foldable(read_table(spark, base_dir, "access_log")))
    merged = ops.upsert(store.read(base.version), roll, False, cfg).drop("in_log")
    return store.read(store.write(merged, base.version + 1, base.watermark, None, "upsert").version).select(*CORE_COLUMNS)


def upsert_monotonic_last_access(spark: SparkSession, base_dir: str, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Upsert in which a late batch never moves last access backwards."""
    roll = ops.inode_rollup(ops.foldable(read_table(spark, base_dir, "access_log")))
    return ops.upsert(_core(_meta(spark, base_dir)), roll, True, cfg).select(*CORE_COLUMNS)


def cancel_migrations(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                      cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Unmark and score queued files that were accessed again."""
    return ops.cancel(_core(_meta(spark, base_dir)), now, cfg).select(*CORE_COLUMNS, "cancelled")


def cleanup_duplicate_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per path: the most recently accessed inode."""
    return ops.cleanup_duplicate_paths(_meta(spark, base_dir))


def evaluate_due_files(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                       cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Score due unmarked files and reset their count."""
    return ops.evaluate(_core(_meta(spark, base_dir)), now, cfg).select(*CORE_COLUMNS, "evaluated")


def score_files(spark: SparkSession, base_dir: str, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Score of every file from its access frequency."""
    return _meta(spark, base_dir).select("inode", "access_freq",
                                         score_of("access_freq", cfg.score_weight).alias("score"))


def fold_outcome(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                 cfg: TieringConfig = DEFAULT) -> ops.FoldOutcome:
    """The fold of the whole access log into the stored state."""
    return ops.fold(read_table(spark, base_dir, "access_log"), _core(_meta(spark, base_dir)), now, cfg)


def aggregate_access_log(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                         cfg: TieringConfig = DEFAULT, store_dir: str | None = None) -> DataFrame:
    """Fold the access log into the stored state at ``now`` and return the new version.

    In a store that lasts, a second call folds only the rows that the first has not.
    """
    store = opened(spark, base_dir, store_dir)
    return store.read(run_fold(spark, store, read_table(spark, base_dir, "access_log"), now, cfg).version).select(*CORE_COLUMNS)


def aggregation_cycle_summary(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                              cfg: TieringConfig = DEFAULT) -> DataFrame:
    """The counts one fold reports."""
    return fold_outcome(spark, base_dir, now, cfg).summary(cfg)


def file_lifecycle_probe(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                         p: str = DEFAULT_PROBE_PATH, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Fold the current log, then look up one path in the new state."""
    state = fold_outcome(spark, base_dir, now, cfg).state
    return state.filter(F.col("path") == p).select(
        "inode", "path", "current_pool", "target_pool", "needs_migration", "access_freq", "score",
        "last_access", "last_evaluation_time", "need_eval")


def log_after_watermark(spark: SparkSession, base_dir: str, watermark: int | None = None,
                        before: _dt.datetime = DEFAULT_WATERMARK_TIME) -> DataFrame:
    """Log rows left for the next fold once rows up to ``watermark`` were folded.

    Without an explicit watermark it is the greatest id appended before
    ``before``, computed once as a scalar subquery.
    """
    log = read_table(spark, base_dir, "access_log")
    if watermark is not None:
        return log.filter(F.col("id") > F.lit(watermark))
    wm = log.filter(F.col("access_time") < lit_ts(before)).agg(F.max("id")).scalar()
    return log.filter(F.col("id") > F.coalesce(wm, F.lit(-(1 << 63))))  # nothing was folded: all rows are left


def run_fold(spark: SparkSession, store: SnapshotStore, log: DataFrame, now: _dt.datetime,
             cfg: TieringConfig = DEFAULT, monotonic_last_access: bool = False) -> Commit:
    """Fold every log row that was not folded before and commit what changes.

    Rows are told by their id, whichever run or stream has folded them, so a late row counts once even if
    greater ids were folded before it, and a rerun after a failure folds the same rows. Only a store that
    was seeded with a watermark takes the rows up to it as folded. The first fold evaluates the files even if
    the log is empty.
    """
    if store.latest() is None:
        raise FileNotFoundError("seed the store before folding")
    seed = store.commits().filter("version = 0").first()["watermark"]
    pending = log if seed is None else log.filter(F.col("id") > F.lit(seed))

    def changes(state: DataFrame, rows: DataFrame) -> DataFrame:
        touched = ops.fold(rows, state, now, cfg, monotonic_last_access).touched
        return touched.filter("changed").drop("changed")

    top = pending.agg(F.max("id")).first()[0]
    done = store.apply(pending, "id", lambda state, rows: (changes(state, rows), None), now, "fold", watermark=top, label="fold")
    base = store.latest()
    if done is None and base.watermark is None:
        return store.write(changes(store.read(), pending), base.version + 1, None, now, "fold")
    return done or base
