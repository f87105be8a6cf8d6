"""Delete-propagation queries and the job that applies deletions to both tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import deletes as ops
from tierwise.session import run_dir
from tierwise.sources.tables import read_table

_KEPT_SQL = """
kept AS (SELECT DISTINCT * FROM delete_events WHERE uid <> 0 AND NOT starts_with(raw_path, '.'))"""

FILTER_HIDDEN_DELETES_SQL = "SELECT * FROM delete_events WHERE NOT starts_with(raw_path, '.')"

DELETE_FROM_METADATA_SQL = f"""
WITH {_KEPT_SQL}
SELECT * FROM file_metadata m WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.raw_path = m.path)
"""

DELETE_FROM_LOG_SQL = f"""
WITH {_KEPT_SQL}
SELECT * FROM access_log l
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.raw_path = l.path AND k.deleted_at >= l.access_time)
"""

INGEST_DELETE_EVENTS_SQL = f"""
WITH {_KEPT_SQL},
seq AS (SELECT *, row_number() OVER (PARTITION BY raw_path ORDER BY deleted_at, event_id) AS rn,
               lag(deleted_at) OVER (PARTITION BY raw_path ORDER BY deleted_at, event_id) AS prev
        FROM kept)
SELECT event_id, syscall, uid, raw_path, deleted_at,
  rn = 1 AND EXISTS (SELECT 1 FROM file_metadata m WHERE m.path = s.raw_path) AS in_metadata,
  EXISTS (SELECT 1 FROM access_log l WHERE l.path = s.raw_path AND l.access_time <= s.deleted_at
          AND (s.prev IS NULL OR l.access_time > s.prev)) AS in_log
FROM seq s
"""

DELETION_OUTCOMES_SQL = f"SELECT event_id, raw_path, deleted_at, in_metadata, in_log FROM ({INGEST_DELETE_EVENTS_SQL})"

DELETE_NORMALISED_MATCHES_SQL = f"""
WITH {_KEPT_SQL},
d AS (SELECT event_id, raw_path,
             CASE WHEN starts_with(raw_path, '/tierfs/') THEN raw_path[9:] ELSE raw_path END AS match_path FROM kept)
SELECT d.event_id, d.raw_path, d.match_path, m.inode FROM d JOIN file_metadata m ON m.path = d.match_path
"""


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.kept_deletions(read_table(spark, base_dir, "delete_events"))


def filter_hidden_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletion events whose raw argument does not start with '.'."""
    return ops.filter_hidden_deletes(read_table(spark, base_dir, "delete_events"))


def delete_from_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-state rows left after the kept deletions."""
    return ops.remaining_metadata(read_table(spark, base_dir, "file_metadata"), _kept(spark, base_dir))


def delete_from_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows left after the kept deletions."""
    return ops.remaining_log(read_table(spark, base_dir, "access_log"), _kept(spark, base_dir))


def ingest_delete_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write state and log without what the deletions remove; what each kept deletion removed."""
    return apply_deletions(spark, read_table(spark, base_dir, "delete_events"), read_table(spark, base_dir, "file_metadata"),
                           read_table(spark, base_dir, "access_log"), out_dir or run_dir(spark, "deletions"))


def deletion_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which deletions hit a tracked file or logged accesses, to see what the deletion feed is worth."""
    return ops.deletion_outcomes(_kept(spark, base_dir), read_table(spark, base_dir, "file_metadata"),
                                 read_table(spark, base_dir, "access_log")).select(
        "event_id", "raw_path", "deleted_at", "in_metadata", "in_log")


def delete_normalised_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked files each deletion hits with the mount prefix stripped."""
    return ops.normalised_matches(_kept(spark, base_dir), read_table(spark, base_dir, "file_metadata"))


def apply_deletions(spark: SparkSession, deletes: DataFrame, state: DataFrame, log: DataFrame,
                    out_dir: str) -> DataFrame:
    """Apply deletions: write the surviving state and log under ``out_dir``.

    Returns the per-deletion outcomes, written beside the tables. Tables that are there already
    are left alone and lead to an error.
    """
    kept = ops.kept_deletions(deletes)
    ops.remaining_metadata(state, kept).write.parquet(f"{out_dir}/file_metadata.parquet")
    ops.remaining_log(log, kept).write.parquet(f"{out_dir}/access_log.parquet")
    outcomes = ops.deletion_outcomes(kept, state, log)
    outcomes.write.parquet(f"{out_dir}/deletion_outcomes.parquet")
    return spark.read.parquet(f"{out_dir}/deletion_outcomes.parquet")
