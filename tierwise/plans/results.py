"""Migration-result queries and the job that merges a batch of results into the state."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT, DEFAULT_NOW, TieringConfig
from tierwise.operators import results as ops
from tierwise.operators import traffic
from tierwise.plans.store import Commit, SnapshotStore, differences, opened
from tierwise.schemas import CORE_COLUMNS, METADATA_COLUMNS, MIGRATION_RESULTS
from tierwise.session import shared_dir
from tierwise.sources.tables import read_table

_DISTINCT = "(SELECT DISTINCT * FROM migration_results)"

MIGRATION_DURATIONS_SQL = f"""
SELECT result_id, success, (epoch_us(completed_at) - epoch_us(started_at)) // 1000 AS elapsed_ms,
       duration_ms AS reported_ms
FROM {_DISTINCT}
"""

MIGRATION_TOTALS_SQL = f"""
SELECT result_id, worker_id, completed_at,
  count(*) FILTER (WHERE success) OVER w AS migrated_total,
  count(*) FILTER (WHERE NOT success) OVER w AS failed_total
FROM {_DISTINCT}
WINDOW w AS (PARTITION BY worker_id ORDER BY completed_at, result_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FAILURES_REQUEUED_SQL = f"""
SELECT r.old_inode AS inode, count(*) AS failures, arg_max(r.error, row(r.completed_at, r.result_id)) AS last_error,
       max(r.completed_at) AS last_failed_at
FROM {_DISTINCT} r JOIN file_metadata m ON m.inode = r.old_inode AND m.needs_migration
WHERE NOT r.success GROUP BY r.old_inode
"""

INSERT_IF_ABSENT_SQL = f"""
WITH r AS (SELECT new_inode AS inode, arg_max(row(path, target_pool, last_access), row(completed_at, result_id)) AS v
           FROM {_DISTINCT} WHERE success AND new_inode <> old_inode GROUP BY new_inode)
SELECT inode, v[1] AS path, v[2] AS current_pool, CAST(NULL AS VARCHAR) AS target_pool, v[3] AS last_access,
       false AS needs_migration, 0 AS access_freq, 0.0::DOUBLE AS score, CAST(NULL AS TIMESTAMPTZ) AS creation_time,
       CAST(NULL AS TIMESTAMPTZ) AS last_evaluation_time, CAST(NULL AS BOOLEAN) AS need_eval
FROM r WHERE inode NOT IN (SELECT inode FROM file_metadata)
"""

MIGRATION_COMPLETE_SQL = f"""
WITH r AS (SELECT new_inode AS inode, arg_max(target_pool, row(completed_at, result_id)) AS tp
           FROM {_DISTINCT} WHERE success AND new_inode IS NOT NULL GROUP BY new_inode)
SELECT m.* REPLACE (CASE WHEN r.inode IS NOT NULL THEN r.tp ELSE m.current_pool END AS current_pool,
                    CASE WHEN r.inode IS NOT NULL THEN NULL ELSE m.target_pool END AS target_pool,
                    CASE WHEN r.inode IS NOT NULL THEN false ELSE m.needs_migration END AS needs_migration)
FROM file_metadata m LEFT JOIN r ON m.inode = r.inode
"""

RECORD_MIGRATION_SUCCESS_SQL = f"""
WITH r AS (SELECT new_inode AS inode, arg_max(target_pool, row(completed_at, result_id)) AS tp,
                  max(completed_at) AS t
           FROM {_DISTINCT} WHERE success AND new_inode IS NOT NULL GROUP BY new_inode)
SELECT m.* REPLACE (CASE WHEN r.inode IS NOT NULL THEN r.tp ELSE m.current_pool END AS current_pool,
                    CASE WHEN r.inode IS NOT NULL THEN NULL ELSE m.target_pool END AS target_pool,
                    CASE WHEN r.inode IS NOT NULL THEN false ELSE m.needs_migration END AS needs_migration,
                    CASE WHEN r.inode IS NOT NULL THEN 0 ELSE m.migration_attempts END AS migration_attempts,
                    CASE WHEN r.inode IS NOT NULL THEN r.t ELSE m.last_migration_attempt END AS last_migration_attempt)
FROM file_metadata m LEFT JOIN r ON m.inode = r.inode
"""

RECORD_MIGRATION_FAILURE_SQL = f"""
WITH r AS (SELECT old_inode AS inode, count(*) AS k, max(completed_at) AS t
           FROM {_DISTINCT} WHERE NOT success GROUP BY old_inode)
SELECT m.* REPLACE (
  CASE WHEN r.inode IS NOT NULL THEN m.migration_attempts + r.k ELSE m.migration_attempts END AS migration_attempts,
  CASE WHEN r.inode IS NOT NULL THEN r.t ELSE m.last_migration_attempt END AS last_migration_attempt,
  CASE WHEN r.inode IS NULL THEN m.needs_migration WHEN m.migration_attempts IS NULL THEN true
       ELSE NOT (m.migration_attempts + r.k - 1 >= 2) END AS needs_migration)
FROM file_metadata m LEFT JOIN r ON m.inode = r.inode
"""

CLOSE_HISTORY_SQL = f"""
WITH f AS (SELECT old_inode AS inode, arg_min(row(completed_at, success, duration_ms, error),
                                              row(completed_at, result_id)) AS v
           FROM {_DISTINCT} GROUP BY old_inode)
SELECT h.history_id, h.inode,
  CASE WHEN hit THEN CASE WHEN v[2] THEN 'success' ELSE 'failed' END ELSE h.status END AS status,
  h.target_pool, h.worker_id, h.started_at,
  CASE WHEN hit THEN v[1] ELSE h.completed_at END AS completed_at,
  CASE WHEN hit AND NOT v[2] THEN v[4] ELSE h.error_message END AS error_message,
  CASE WHEN hit AND v[2] THEN v[3] ELSE h.duration_ms END AS duration_ms
FROM (SELECT h.*, f.v, f.inode IS NOT NULL AND h.status = 'pending' AND h.completed_at IS NULL AS hit
      FROM migration_history h LEFT JOIN f ON f.inode = h.inode) h
"""

RESET_SAME_INODE_SQL = f"""
WITH r AS (SELECT old_inode AS inode, arg_max(row(target_pool, last_access, completed_at), row(completed_at, result_id)) AS v
           FROM {_DISTINCT} WHERE success AND new_inode = old_inode GROUP BY old_inode)
SELECT m.inode, m.path,
  CASE WHEN r.inode IS NOT NULL THEN v[1] ELSE m.current_pool END AS current_pool,
  CASE WHEN r.inode IS NOT NULL THEN NULL ELSE m.target_pool END AS target_pool,
  CASE WHEN r.inode IS NOT NULL THEN v[2] ELSE m.last_access END AS last_access,
  CASE WHEN r.inode IS NOT NULL THEN false ELSE m.needs_migration END AS needs_migration,
  CASE WHEN r.inode IS NOT NULL THEN 0 ELSE m.access_freq END AS access_freq, m.score, m.creation_time,
  CASE WHEN r.inode IS NOT NULL THEN v[3] ELSE m.last_evaluation_time END AS last_evaluation_time,
  CASE WHEN r.inode IS NOT NULL THEN false ELSE m.need_eval END AS need_eval
FROM file_metadata m LEFT JOIN r ON m.inode = r.inode
"""

RESET_DOC_VARIANT_SQL = f"""
WITH r AS (SELECT old_inode AS inode, arg_max(row(target_pool, last_access), row(completed_at, result_id)) AS v
           FROM {_DISTINCT} WHERE success AND new_inode = old_inode GROUP BY old_inode)
SELECT m.inode, m.path,
  CASE WHEN r.inode IS NOT NULL THEN v[1] ELSE m.current_pool END AS current_pool,
  CASE WHEN r.inode IS NOT NULL THEN NULL ELSE m.target_pool END AS target_pool,
  CASE WHEN r.inode IS NOT NULL THEN v[2] ELSE m.last_access END AS last_access,
  CASE WHEN r.inode IS NOT NULL THEN false ELSE m.needs_migration END AS needs_migration,
  CASE WHEN r.inode IS NOT NULL THEN 0 ELSE m.access_freq END AS access_freq,
  CASE WHEN r.inode IS NOT NULL THEN 0.0 ELSE m.score END AS score, m.creation_time, m.last_evaluation_time,
  CASE WHEN r.inode IS NOT NULL THEN false ELSE m.need_eval END AS need_eval
FROM file_metadata m LEFT JOIN r ON m.inode = r.inode
"""


def _meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "file_metadata")


def _results(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "migration_results")


def reset_same_inode(spark: SparkSession, base_dir: str) -> DataFrame:
    """State after in-place successes reset their rows (core columns)."""
    shared_dir(spark)
    return ops.apply_results(_meta(spark, base_dir), _results(spark, base_dir), "R").select(*CORE_COLUMNS)


def reset_changed_inode(spark: SparkSession, base_dir: str) -> DataFrame:
    """State after re-keying successes moved their rows to the new inodes (core columns)."""
    shared_dir(spark)
    return ops.apply_results(_meta(spark, base_dir), _results(spark, base_dir), "OI").select(*CORE_COLUMNS)


def apply_migration_results(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                            cfg: TieringConfig = DEFAULT, store_dir: str | None = None) -> DataFrame:
    """Apply every result to the stored state in completion order, close its history rows, and return the new state."""
    store = opened(spark, base_dir, store_dir)
    run_apply_results(spark, store, _results(spark, base_dir), now, cfg)
    return store.read().drop("updated_at")


def stamp_updated(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                  cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Which rows a batch of results changed, with their new modification time."""
    shared_dir(spark)
    before = _meta(spark, base_dir)
    after = ops.apply_results(before, _results(spark, base_dir), "RFOI", cfg)
    return ops.stamp_updated(before, after, now)


def insert_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """New state rows for re-keyed inodes that are not tracked yet."""
    return ops.insert_if_absent(_meta(spark, base_dir), _results(spark, base_dir))


def migration_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.migration_complete(_meta(spark, base_dir), _results(spark, base_dir))


def record_migration_failure(spark: SparkSession, base_dir: str, cfg: TieringConfig = DEFAULT) -> DataFrame:
    return ops.record_failure(_meta(spark, base_dir), _results(spark, base_dir), cfg)


def record_migration_success(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.record_success(_meta(spark, base_dir), _results(spark, base_dir))


def close_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.close_history(read_table(spark, base_dir, "migration_history"), _results(spark, base_dir))


def failures_requeued(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.failures_requeued(_meta(spark, base_dir), _results(spark, base_dir))


def migration_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.durations(_results(spark, base_dir))


def migration_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.running_totals(_results(spark, base_dir))


def migration_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and bytes that migrations moved per hour between each pair of pools."""
    return traffic.migration_traffic(_results(spark, base_dir), _meta(spark, base_dir))


def reset_doc_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documented in-place reset: score zeroed, evaluation time kept (core columns)."""
    return ops.reset_in_place_doc_variant(_meta(spark, base_dir).select(*CORE_COLUMNS), _results(spark, base_dir))


def run_apply_results(spark: SparkSession, store: SnapshotStore, results: DataFrame, now: _dt.datetime,
                      cfg: TieringConfig = DEFAULT, batch: int | None = None) -> Commit | None:
    """Merge results into the latest state and close their rows in the store's migration history.

    State, history and the ids of the applied results are committed together, so results delivered
    again, in this batch or a later one, before or after a restart, change nothing.
    """
    shared_dir(spark)

    def change(state: DataFrame, fresh: DataFrame) -> tuple[DataFrame, DataFrame]:
        own = ops.distinct_results(fresh).select(*MIGRATION_RESULTS.names).checkpoint()
        # Results change only the files that they name, so the others are read just once.
        named = own.selectExpr("explode(array(old_inode, new_inode)) as inode").distinct()
        held = state.join(named, "inode", "left_semi").checkpoint()
        merged = ops.apply_results(held, own, "RFOI", cfg)
        stamped = ops.stamp_updated(held, merged, now).select("inode", "updated_at")
        merged = merged.drop("updated_at").join(stamped, "inode").select(*METADATA_COLUMNS)
        return differences(held, merged), ops.close_history(store.history(), own)

    return store.apply(results, "result_id", change, now, "results", batch, label="results")
