"""The load that migrations put on storage: files and bytes moved between pools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierwise.operators.results import distinct_results
from tierwise.session import shared_dir


def _with_predecessor(moves: DataFrame) -> DataFrame:
    """Add ``earlier`` and ``came_from``: the latest earlier move that brought the file to ``old_inode``, and its pool."""
    ends = moves.select("*", F.inline(F.expr(
        "array(struct(old_inode as inode, false as arrives), struct(new_inode as inode, true as arrives))")))
    # Of one move, the departure comes first, so a move in place is never its own predecessor.
    before = Window.partitionBy("inode").orderBy("completed_at", "result_id", "arrives").rowsBetween(
        Window.unboundedPreceding, -1)
    arrived = F.when(F.col("arrives"), F.struct("result_id", "target_pool"))
    found = ends.filter("inode is not null").withColumn("last", F.last(arrived, ignorenulls=True).over(before))
    return found.filter("not arrives").select(
        *moves.columns, F.col("last.result_id").alias("earlier"), F.col("last.target_pool").alias("came_from"))


def _first_moves(moves: DataFrame) -> DataFrame:
    """``(result_id, first)``: where the chain of predecessors of each move begins.

    Every round follows twice as many links, so the rounds grow with the logarithm of the longest chain.
    """
    links = moves.select("result_id", F.coalesce("earlier", "result_id").alias("first")).checkpoint()
    while True:
        onward = links.select(F.col("result_id").alias("first"), F.col("first").alias("further"))
        nearer = links.join(onward, "first").select("result_id", F.col("further").alias("first"), (
            F.col("further") != F.col("first")).alias("moved")).checkpoint()
        links = nearer.drop("moved")
        if nearer.filter("moved").isEmpty():
            return links


def migration_traffic(results: DataFrame, state: DataFrame) -> DataFrame:
    """Files and bytes that successful migrations moved per hour, source pool and target pool.

    A file that was moved before comes from where that move put it, under the inode that it got there, and
    keeps its size along the chain. The first move of a chain takes pool and size from ``state``.
    """
    shared_dir(results.sparkSession)
    moves = _with_predecessor(distinct_results(results).filter("success").select(
        "result_id", "old_inode", "new_inode", "target_pool", "completed_at")).checkpoint()
    known = state.select(F.col("inode").alias("old_inode"), "current_pool", F.coalesce("size_bytes", F.lit(0)).alias("size"))
    origin = moves.select("result_id", "old_inode").join(known, "old_inode", "left").select(
        F.col("result_id").alias("first"), "current_pool", "size")
    sized = moves.join(_first_moves(moves), "result_id").join(origin, "first", "left")
    source = F.when(F.col("earlier").isNull(), F.col("current_pool")).otherwise(F.col("came_from"))
    return sized.groupBy(F.date_trunc("hour", "completed_at").alias("hour"), source.alias("from_pool"),
                         F.col("target_pool").alias("to_pool")).agg(
        F.count("*").alias("files"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))
