"""Where each file lay at which time, from the paths of its accesses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierwise.operators.fold import foldable


def _changes(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows of each group whose path is not that of the row before."""
    before = F.lag("path").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return rows.withColumn("before", before).filter("before is null or before != path").drop("before")


def path_history(log: DataFrame) -> DataFrame:
    """Intervals ``(inode, path, valid_from, valid_to)``: one for each stay of a file at a path.

    ``valid_to`` is excluded, and null while the file is still there. Names that were never resolved to a
    path count only for files without any resolved path. Of several accesses at one instant the one of the
    greatest id counts. The accesses of an hour are reduced to changes of path first, so that a busy file is
    spread over many tasks.
    """
    instants = foldable(log).groupBy("inode", F.contains("path", F.lit("/")).alias("resolved"),
                                     F.col("access_time").alias("valid_from")).agg(F.max_by("path", "id").alias("path"))
    hourly = _changes(instants.withColumn("hour", F.date_trunc("hour", "valid_from")), "inode", "resolved", "hour")
    stays = _changes(hourly.drop("hour"), "inode", "resolved")
    return stays.withColumns({
        "valid_to": F.lead("valid_from").over(Window.partitionBy("inode", "resolved").orderBy("valid_from")),
        "any_resolved": F.max("resolved").over(Window.partitionBy("inode"))}).filter(
        "resolved = any_resolved").select("inode", "path", "valid_from", "valid_to")


def paths_at(history: DataFrame, lookups: DataFrame) -> DataFrame:
    """``lookups`` ``(inode, at)`` with the ``path`` of the file at that time, null if it wasn't known yet."""
    stays = history.withColumnRenamed("inode", "of")
    there = (F.col("inode") == F.col("of")) & (F.col("at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    return lookups.join(stays, there, "left").drop("of", "valid_from", "valid_to")
