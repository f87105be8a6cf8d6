"""Policy queries: frequency and recency marking, their summaries, variants, replay.

``run_policy`` is the job that reads the latest committed state, applies a
policy and commits the next version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import DEFAULT, DEFAULT_NOW, TieringConfig
from tierwise.functions.columns import lit_ts
from tierwise.operators import backtest
from tierwise.operators import fold as fold_ops
from tierwise.operators import policy as ops
from tierwise.plans.store import Commit, SnapshotStore, opened
from tierwise.schemas import CORE_COLUMNS
from tierwise.session import run_dir
from tierwise.sources.tables import read_table

_NOW_SQL = "TIMESTAMPTZ '2026-03-01 12:00:00+00'"
_CORE = ", ".join(CORE_COLUMNS)

_FREQUENCY_ACTION_SQL = """
CASE WHEN NOT (coalesce(needs_migration = false, false) AND coalesce(need_eval, false)) THEN NULL
     WHEN current_pool = 'tierfs.pool.data' AND score < 9 THEN 'data_to_warm'
     WHEN current_pool = 'tierfs.pool.warm' AND score < 4.5 THEN 'warm_to_cold'
     WHEN current_pool = 'tierfs.pool.warm' AND score >= 9 THEN 'warm_to_data'
     WHEN current_pool = 'tierfs.pool.cold' AND score > 0 THEN 'cold_to_warm'
     WHEN current_pool = 'tierfs.pool.warm' AND score >= 4.5 AND score < 9 THEN 'stayed_warm'
     ELSE 'acknowledged' END"""

_FREQUENCY_SQL = f"""
lab AS (SELECT *, {_FREQUENCY_ACTION_SQL} AS action FROM file_metadata),
pol AS (
  SELECT inode, path, current_pool,
    CASE action WHEN 'data_to_warm' THEN 'tierfs.pool.warm' WHEN 'warm_to_cold' THEN 'tierfs.pool.cold'
                WHEN 'warm_to_data' THEN 'tierfs.pool.data' WHEN 'cold_to_warm' THEN 'tierfs.pool.warm'
                ELSE target_pool END AS target_pool,
    last_access,
    CASE WHEN action IN ('data_to_warm', 'warm_to_cold', 'warm_to_data', 'cold_to_warm') THEN true
         ELSE needs_migration END AS needs_migration,
    access_freq, score, creation_time, last_evaluation_time,
    CASE WHEN action IS NOT NULL THEN false ELSE need_eval END AS need_eval, action
  FROM lab)"""

_TIME_ACTION_SQL = f"""
CASE WHEN NOT coalesce(needs_migration = false, false) THEN NULL
     WHEN current_pool = 'tierfs.pool.cold' AND last_access >= {_NOW_SQL} - INTERVAL 3 MINUTE THEN 'cold_to_data'
     WHEN current_pool = 'tierfs.pool.warm' AND last_access >= {_NOW_SQL} - INTERVAL 3 MINUTE THEN 'warm_to_data'
     WHEN current_pool = 'tierfs.pool.data' AND last_access < {_NOW_SQL} - INTERVAL 3 MINUTE THEN 'data_to_warm'
     WHEN current_pool = 'tierfs.pool.warm' AND last_access < {_NOW_SQL} - INTERVAL 6 MINUTE THEN 'warm_to_cold'
     END"""

_TIME_SQL = f"""
lab AS (SELECT *, {_TIME_ACTION_SQL} AS action FROM file_metadata),
pol AS (
  SELECT inode, path, current_pool,
    CASE action WHEN 'cold_to_data' THEN 'tierfs.pool.data' WHEN 'warm_to_data' THEN 'tierfs.pool.data'
                WHEN 'data_to_warm' THEN 'tierfs.pool.warm' WHEN 'warm_to_cold' THEN 'tierfs.pool.cold'
                ELSE target_pool END AS target_pool,
    last_access,
    CASE WHEN action IS NOT NULL THEN true ELSE needs_migration END AS needs_migration,
    access_freq, score, creation_time, last_evaluation_time, need_eval, action
  FROM lab)"""

APPLY_TIERING_POLICIES_SQL = f"""
WITH {_FREQUENCY_SQL}
SELECT {_CORE}, action FROM pol
"""

FREQUENCY_POLICY_SUMMARY_SQL = f"""
WITH {_FREQUENCY_SQL}
SELECT count(*) FILTER (WHERE action = 'data_to_warm') AS to_warm_from_data,
       count(*) FILTER (WHERE action = 'warm_to_cold') AS to_cold_from_warm,
       count(*) FILTER (WHERE action = 'warm_to_data') AS to_data_from_warm,
       count(*) FILTER (WHERE action = 'cold_to_warm') AS to_warm_from_cold,
       count(*) FILTER (WHERE action = 'stayed_warm') AS stayed_in_warm
FROM pol
"""

MARK_FILES_FOR_MIGRATION_SQL = f"""
WITH {_TIME_SQL}
SELECT {_CORE}, action FROM pol
"""

TIME_POLICY_SUMMARY_SQL = f"""
WITH {_TIME_SQL}
SELECT count(*) FILTER (WHERE action = 'data_to_warm') AS data_to_warm_count,
       count(*) FILTER (WHERE action = 'warm_to_cold') AS warm_to_cold_count,
       count(*) FILTER (WHERE action = 'warm_to_data') AS warm_to_data_count,
       count(*) FILTER (WHERE action = 'cold_to_data') AS cold_to_warm_count,
       count(*) FILTER (WHERE current_pool = 'tierfs.pool.warm' AND needs_migration = false) AS stayed_in_warm_count
FROM pol
"""

POLICY_CYCLE_TOTALS_SQL = f"""
WITH f AS (SELECT {_FREQUENCY_ACTION_SQL} AS action FROM file_metadata),
t AS (SELECT {_TIME_ACTION_SQL} AS action, current_pool, needs_migration FROM file_metadata)
SELECT 'frequency' AS mode,
       count(*) FILTER (WHERE action IN ('data_to_warm', 'warm_to_cold', 'warm_to_data', 'cold_to_warm', 'stayed_warm')) AS total,
       count(*) FILTER (WHERE action IN ('data_to_warm', 'warm_to_cold', 'warm_to_data', 'cold_to_warm')) AS marked
FROM f
UNION ALL
SELECT 'time',
       count(*) FILTER (WHERE action IS NOT NULL)
         + count(*) FILTER (WHERE current_pool = 'tierfs.pool.warm' AND needs_migration = false AND action IS NULL),
       count(*) FILTER (WHERE action IS NOT NULL)
FROM t
"""

POLICY_MODE_MATRIX_SQL = f"""
WITH f AS (SELECT current_pool, {_FREQUENCY_ACTION_SQL} AS action FROM file_metadata),
t AS (SELECT current_pool, {_TIME_ACTION_SQL} AS action FROM file_metadata),
m AS (
  SELECT 'frequency' AS mode, current_pool,
    CASE action WHEN 'data_to_warm' THEN 'tierfs.pool.warm' WHEN 'warm_to_cold' THEN 'tierfs.pool.cold'
                WHEN 'warm_to_data' THEN 'tierfs.pool.data' WHEN 'cold_to_warm' THEN 'tierfs.pool.warm' END AS target
  FROM f
  UNION ALL
  SELECT 'time', current_pool,
    CASE action WHEN 'cold_to_data' THEN 'tierfs.pool.data' WHEN 'warm_to_data' THEN 'tierfs.pool.data'
                WHEN 'data_to_warm' THEN 'tierfs.pool.warm' WHEN 'warm_to_cold' THEN 'tierfs.pool.cold' END
  FROM t)
SELECT mode, string_split(current_pool, '.')[-1] AS from_tier, string_split(target, '.')[-1] AS to_tier,
       count(*) AS files
FROM m WHERE target IS NOT NULL GROUP BY ALL
"""

SCORE_NORMALISED_SQL = """
WITH m AS (SELECT max(access_freq) AS m FROM file_metadata),
s AS (
  SELECT inode, access_freq,
    CASE WHEN access_freq IS NULL THEN NULL WHEN m = 0 THEN 0.0
         ELSE 0.9 * CAST(access_freq AS DOUBLE) / CAST(m AS DOUBLE) END AS score_norm
  FROM file_metadata, m)
SELECT inode, access_freq, score_norm,
  CASE WHEN score_norm IS NULL THEN NULL WHEN score_norm >= 0.7 THEN 'data'
       WHEN score_norm >= 0.3 THEN 'warm' ELSE 'cold' END AS band
FROM s
"""

HYBRID_POLICY_SQL = f"""
WITH m AS (SELECT max(access_freq) AS m FROM file_metadata),
s AS (
  SELECT *, CASE WHEN access_freq IS NULL THEN NULL WHEN m = 0 THEN 0.0
                 ELSE 0.9 * CAST(access_freq AS DOUBLE) / CAST(m AS DOUBLE) END AS score_norm
  FROM file_metadata, m),
d AS (
  SELECT inode, current_pool, score_norm,
    CASE WHEN NOT coalesce(needs_migration = false, false) THEN NULL
         WHEN current_pool = 'tierfs.pool.data' AND last_access < {_NOW_SQL} - INTERVAL 3 MINUTE THEN 'tierfs.pool.warm'
         WHEN current_pool = 'tierfs.pool.warm' AND last_access < {_NOW_SQL} - INTERVAL 6 MINUTE THEN 'tierfs.pool.cold'
         WHEN current_pool = 'tierfs.pool.cold' AND score_norm >= 0.7 THEN 'tierfs.pool.data' END AS target_pool
  FROM s)
SELECT inode, current_pool, target_pool, score_norm FROM d WHERE target_pool IS NOT NULL
"""

FREQUENCY_POLICY_DOC_VARIANT_SQL = """
WITH lab AS (
  SELECT *, CASE WHEN NOT (coalesce(needs_migration = false, false) AND last_evaluation_time IS NOT NULL) THEN NULL
       WHEN current_pool = 'tierfs.pool.data' AND score < 9 THEN 'data_to_warm'
       WHEN current_pool = 'tierfs.pool.warm' AND score < 4.5 THEN 'warm_to_cold'
       WHEN current_pool = 'tierfs.pool.warm' AND score >= 9 THEN 'warm_to_data'
       WHEN current_pool = 'tierfs.pool.cold' AND score > 0 THEN 'cold_to_data' END AS action
  FROM file_metadata)
SELECT count(*) FILTER (WHERE action = 'data_to_warm') AS to_warm_from_data,
       count(*) FILTER (WHERE action = 'warm_to_cold') AS to_cold_from_warm,
       count(*) FILTER (WHERE action = 'warm_to_data') AS to_data_from_warm,
       count(*) FILTER (WHERE action = 'cold_to_data') AS to_data_from_cold,
       count(*) FILTER (WHERE current_pool = 'tierfs.pool.warm' AND action IS NULL AND needs_migration = false)
         AS stayed_in_warm
FROM lab
"""

# First cycle end of the hourly replay; cycle k ends k hours after the activity start.
REPLAY_START = _dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)


def _state(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "file_metadata").select(*CORE_COLUMNS)


def _applied(spark: SparkSession, store: SnapshotStore, mode: str, now: _dt.datetime, cfg: TieringConfig) -> DataFrame:
    commit, _ = run_policy(spark, store, mode, now, cfg)
    return spark.read.parquet(commit.path).select(*CORE_COLUMNS, "action")


def apply_tiering_policies(spark: SparkSession, base_dir: str, cfg: TieringConfig = DEFAULT,
                           store_dir: str | None = None) -> DataFrame:
    """Run the frequency policy on the stored state; the new version, with each row's action."""
    return _applied(spark, opened(spark, base_dir, store_dir), "frequency", DEFAULT_NOW, cfg)


def frequency_policy_summary(spark: SparkSession, base_dir: str, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """The five counts of one frequency-policy run."""
    return ops.frequency_summary(ops.frequency_policy(_state(spark, base_dir), cfg))


def mark_files_for_migration(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                             cfg: TieringConfig = DEFAULT, store_dir: str | None = None) -> DataFrame:
    """Run the recency policy on the stored state; the new version, with each row's action."""
    return _applied(spark, opened(spark, base_dir, store_dir), "time", now, cfg)


def time_policy_summary(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                        cfg: TieringConfig = DEFAULT) -> DataFrame:
    """The five counts of one recency-policy run."""
    return ops.time_summary(ops.time_policy(_state(spark, base_dir), now, cfg), cfg)


def policy_cycle_totals(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                        cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Reported total and files marked, per policy mode, on the same state."""
    return ops.cycle_totals(_state(spark, base_dir), now, cfg)


def policy_mode_matrix(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                       cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Files each mode would move between each pair of tiers."""
    return ops.mode_matrix(_state(spark, base_dir), now, cfg)


def score_normalised(spark: SparkSession, base_dir: str, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Frequency relative to the busiest file, with bands."""
    scored = ops.normalised_scores(read_table(spark, base_dir, "file_metadata").select("inode", "access_freq"), cfg)
    return scored.select("inode", "access_freq", "score_norm", ops.band_of(F.col("score_norm")).alias("band"))


def hybrid_policy(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW,
                  cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Files the documented decision tree would newly mark."""
    decided = ops.hybrid_policy(_state(spark, base_dir), now, cfg)
    return (decided.filter(F.col("new_target").isNotNull())
            .select("inode", "current_pool", F.col("new_target").alias("target_pool"), "score_norm"))


def frequency_policy_doc_variant(spark: SparkSession, base_dir: str, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Counts of the documented frequency policy."""
    return ops.doc_variant_summary(ops.frequency_doc_variant(_state(spark, base_dir), cfg), cfg)


def replay_cycles(spark: SparkSession, log: DataFrame, state: DataFrame, store: SnapshotStore,
                  start: _dt.datetime, cycles: int, step: _dt.timedelta = _dt.timedelta(hours=1),
                  cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Replay fold + recency policy cycle by cycle, one committed version per cycle.

    Cycle k folds the log rows with access time in ``[t_k - step, t_k)``
    (the first cycle also takes all earlier rows) at ``now = t_k`` and then
    marks by recency at the same time. Each cycle reads back the previous
    cycle's written version, so the plan never grows with the cycle count.
    With a bucketed store the state is shuffled by inode once, before the first cycle.
    """
    store.initialise(state.repartition(store.buckets, "inode") if store.buckets else state)
    current = store.read(0)
    for k in range(1, cycles + 1):
        t_k = start + k * step
        hour = log.filter(F.col("access_time") < lit_ts(t_k))
        if k > 1:
            hour = hour.filter(F.col("access_time") >= lit_ts(t_k - step))
        folded = fold_ops.fold(hour, current, t_k, cfg).state
        marked = ops.time_policy(folded, t_k, cfg).drop("action")
        store.write(marked, k, None, t_k, f"cycle {k}")
        current = store.read(k)
    return current


def replay_store(spark: SparkSession) -> SnapshotStore:
    """A new store for a replay, whose states stay in place when they are joined by inode."""
    return SnapshotStore(spark, run_dir(spark, "replay"), buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))


def replay_tiering_cycles(spark: SparkSession, base_dir: str, cycles: int = 12,
                          start: _dt.datetime = REPLAY_START, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """State after replaying the closed loop hour by hour over the log."""
    store = replay_store(spark)
    log = read_table(spark, base_dir, "access_log")
    state = read_table(spark, base_dir, "file_metadata")
    return replay_cycles(spark, log, state, store, start, cycles,
                         cfg=cfg).select(*CORE_COLUMNS)


def run_policy(spark: SparkSession, store: SnapshotStore, mode: str, now: _dt.datetime,
               cfg: TieringConfig = DEFAULT) -> tuple[Commit, DataFrame]:
    """Apply a policy to the latest committed state and commit the result.

    Returns the new commit and the run's one-row summary (read back from
    the written version, so the summary matches what was committed).
    """
    base = store.latest()
    labelled = ops.policy(store.read(base.version), mode, now, cfg)
    commit = store.write(labelled, base.version + 1, base.watermark, now, f"policy {mode}")
    labelled = spark.read.parquet(commit.path)
    if mode == "frequency":
        summary = ops.frequency_summary(labelled)
    elif mode == "time":
        summary = ops.time_summary(labelled, cfg)
    else:
        summary = labelled.agg(F.count_if(F.lit(False)).alias("marked"))
    return commit, summary


def tiering_cycle(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW, mode: str = "time",
                  cfg: TieringConfig = DEFAULT) -> DataFrame:
    """One closed-loop cycle: fold the whole log into the state, then run a policy.

    Answers which files must move, and where: every row of the new state with
    the action the policy took on it.
    """
    folded = fold_ops.fold(read_table(spark, base_dir, "access_log"),
                           read_table(spark, base_dir, "file_metadata").select(*CORE_COLUMNS), now, cfg).state
    return ops.policy(folded, mode, now, cfg)


def policy_backtest(spark: SparkSession, base_dir: str, warm_after: _dt.timedelta = _dt.timedelta(minutes=3),
                    cold_after: _dt.timedelta = _dt.timedelta(minutes=6)) -> DataFrame:
    """Reads from each tier, moves and bytes moved per hour, had the recency policy run every minute of the log."""
    return backtest.recency_backtest(read_table(spark, base_dir, "access_log"),
                                     read_table(spark, base_dir, "file_metadata"), warm_after, cold_after)
