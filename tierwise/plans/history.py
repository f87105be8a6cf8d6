"""What the logs tell about the past: the paths of files over time, and the file state rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.operators import path_history as paths
from tierwise.operators import rebuild
from tierwise.session import run_dir
from tierwise.sources.tables import read_table

PATH_HISTORY_SQL = """
WITH accesses AS (
  SELECT DISTINCT id, inode, path, access_time, contains(path, '/') AS resolved FROM access_log
  WHERE uid <> 0 AND NOT starts_with(split_part(path, '/', -1), '.')),
instants AS (
  SELECT * FROM accesses a
  WHERE resolved OR NOT EXISTS (SELECT 1 FROM accesses b WHERE b.inode = a.inode AND b.resolved)
  QUALIFY row_number() OVER (PARTITION BY inode, access_time ORDER BY id DESC) = 1),
stays AS (
  SELECT * FROM instants
  QUALIFY lag(path) OVER (PARTITION BY inode ORDER BY access_time) IS DISTINCT FROM path)
SELECT inode, path, access_time AS valid_from,
       lead(access_time) OVER (PARTITION BY inode ORDER BY access_time) AS valid_to
FROM stays
"""


def path_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each file lay at which time, to trace old paths in reports and tickets through renames."""
    return paths.path_history(read_table(spark, base_dir, "access_log"))


def rebuild_file_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The file state as accesses, migrations and deletions leave it, for when the stored one is lost or in doubt.

    It is written to a table in the new folder ``out_dir`` and read from there.
    """
    path = f"{out_dir or run_dir(spark, 'rebuilt')}/file_state.parquet"
    state = rebuild.rebuilt_state(*(read_table(spark, base_dir, name) for name in ("access_log", "migration_results", "delete_events")))
    state.write.parquet(path)
    return spark.read.schema(state.schema).parquet(path)
