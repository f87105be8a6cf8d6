"""The score, both policies and the migration batches as functions for SQL users.

Spark puts each function's body into the query that calls it, so filters, column pruning and code
generation work as if the rule had been written out there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT, TieringConfig
from tierwise.sources.tables import read_table

STATE_VIEW = "tiering_state"

_NOW = "TIMESTAMP '2026-03-01 12:00:00 UTC'"

#: What each file's rules say, and whether it is in the next batches: an example of all functions.
TIERING_OVERVIEW = f"""
SELECT s.inode, s.path, tiering_score(s.access_freq) AS score_now,
       frequency_target(s.current_pool, s.score) AS by_frequency,
       recency_target(s.current_pool, s.last_access, {_NOW}) AS by_recency,
       f.inode IS NOT NULL AS frequency_marks, r.inode IS NOT NULL AS recency_marks,
       b.inode IS NOT NULL AS next_batch, c.inode IS NOT NULL AS next_ready
FROM {STATE_VIEW} s
LEFT JOIN frequency_policy() f ON f.inode = s.inode
LEFT JOIN recency_policy({_NOW}) r ON r.inode = s.inode
LEFT JOIN migration_batch(10) b ON b.inode = s.inode
LEFT JOIN migration_candidates({_NOW}, 10) c ON c.inode = s.inode
"""


def definitions(cfg: TieringConfig = DEFAULT) -> list[str]:
    """The statements that create the functions, with the pools, thresholds and windows of ``cfg``."""
    data, warm, cold = (f"'{pool}'" for pool in (cfg.data_pool, cfg.warm_pool, cfg.cold_pool))
    age = "(unix_micros(as_of) - unix_micros(last_access))"
    moves = "TABLE (inode BIGINT, path STRING, current_pool STRING, target_pool STRING)"
    queued = f"SELECT *, row_number() OVER (ORDER BY last_access, inode) AS place FROM {STATE_VIEW} WHERE needs_migration"
    create = "CREATE OR REPLACE TEMPORARY FUNCTION"
    return [
        f"""{create} tiering_score(access_freq INT) RETURNS DOUBLE
            COMMENT 'Score of a file from its access frequency'
            RETURN {cfg.score_weight}D * access_freq""",
        f"""{create} frequency_target(pool STRING, score DOUBLE) RETURNS STRING
            COMMENT 'Pool to which the frequency policy moves an evaluated file; null if it stays'
            RETURN CASE WHEN pool = {data} AND score < {cfg.hot_score}D THEN {warm}
                        WHEN pool = {warm} AND score < {cfg.cold_score}D THEN {cold}
                        WHEN pool = {warm} AND score >= {cfg.hot_score}D THEN {data}
                        WHEN pool = {cold} AND score > 0 THEN {warm} END""",
        f"""{create} recency_target(pool STRING, last_access TIMESTAMP, as_of TIMESTAMP) RETURNS STRING
            COMMENT 'Pool to which the recency policy moves a file; null if it stays'
            RETURN CASE WHEN pool IN ({warm}, {cold}) AND {age} <= {cfg.hot_window_us} THEN {data}
                        WHEN pool = {data} AND {age} > {cfg.hot_window_us} THEN {warm}
                        WHEN pool = {warm} AND {age} > {cfg.cold_window_us} THEN {cold} END""",
        f"""{create} frequency_policy() RETURNS {moves}
            COMMENT 'Files that a run of the frequency policy marks'
            RETURN SELECT inode, path, current_pool, frequency_target(current_pool, score) FROM {STATE_VIEW}
                   WHERE NOT needs_migration AND need_eval AND frequency_target(current_pool, score) IS NOT NULL""",
        f"""{create} recency_policy(as_of TIMESTAMP) RETURNS {moves}
            COMMENT 'Files that a run of the recency policy marks'
            RETURN SELECT inode, path, current_pool, recency_target(current_pool, last_access, as_of) FROM {STATE_VIEW}
                   WHERE NOT needs_migration AND recency_target(current_pool, last_access, as_of) IS NOT NULL""",
        f"""{create} migration_batch(batch_size INT DEFAULT 10) RETURNS {moves}
            COMMENT 'The next marked files, longest idle first'
            RETURN SELECT inode, path, current_pool, target_pool FROM ({queued}) WHERE place <= batch_size""",
        f"""{create} migration_candidates(as_of TIMESTAMP, batch_size INT DEFAULT 10)
            RETURNS TABLE (inode BIGINT, path STRING, current_pool STRING, target_pool STRING, size_bytes BIGINT)
            COMMENT 'The next marked files whose last attempt is long enough ago, with their sizes'
            RETURN SELECT inode, path, current_pool, target_pool, size_bytes FROM (
                       {queued} AND (last_migration_attempt IS NULL
                            OR unix_micros(as_of) - unix_micros(last_migration_attempt) > {cfg.backoff_us}))
                   WHERE place <= batch_size""",
    ]


def register_functions(spark: SparkSession, state: DataFrame, cfg: TieringConfig = DEFAULT) -> None:
    """Create the functions in the session, over ``state``, which gets the view name ``tiering_state``."""
    state.createOrReplaceTempView(STATE_VIEW)
    for statement in definitions(cfg):
        spark.sql(statement)


def sql_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every file with what the functions say about it."""
    register_functions(spark, read_table(spark, base_dir, "file_metadata"))
    return spark.sql(TIERING_OVERVIEW)
