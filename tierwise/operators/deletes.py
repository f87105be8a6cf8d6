"""Delete propagation: unlink and unlinkat calls remove state rows and logged accesses.

A deletion matches stored paths byte for byte. Deletions act in order of
(deleted_at, event_id); a log row is removed only by deletions at or after
its access, so a file re-created under the same name is tracked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierwise.config import MOUNT_PREFIX
from tierwise.functions.columns import strip_mount


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union of the unlink and unlinkat feeds by column name."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def filter_hidden_deletes(deletes: DataFrame) -> DataFrame:
    """Drop deletions whose raw argument starts with '.'; repeated rows kept."""
    return deletes.filter(~F.col("raw_path").startswith("."))


def kept_deletions(deletes: DataFrame) -> DataFrame:
    """Distinct event_ids without root and without hidden raw arguments."""
    return filter_hidden_deletes(deletes.dropDuplicates(["event_id"]).filter(F.col("uid") != 0))


def remaining_metadata(state: DataFrame, kept: DataFrame) -> DataFrame:
    """State rows whose path no kept deletion names."""
    return state.join(kept.select(F.col("raw_path").alias("path")).distinct(), "path", "left_anti") \
        .select(*state.columns)


def removed_metadata(state: DataFrame, kept: DataFrame) -> DataFrame:
    """State rows whose path a kept deletion names."""
    return state.join(kept.select(F.col("raw_path").alias("path")).distinct(), "path", "left_semi") \
        .select(*state.columns)


def remaining_log(log: DataFrame, kept: DataFrame) -> DataFrame:
    """Log rows not removed: no kept deletion of their path at or after their access.

    Deletions are first reduced to their latest time per path, so the log
    meets at most one row per path in an equi-join.
    """
    last = kept.groupBy(F.col("raw_path").alias("path")).agg(F.max("deleted_at").alias("_del"))
    j = log.join(last, "path", "left")
    return j.filter(F.col("_del").isNull() | (F.col("access_time") > F.col("_del"))).select(*log.columns)


def accesses_of(log: DataFrame, kept: DataFrame) -> DataFrame:
    """Path and time of the logged accesses whose path a kept deletion names, each once."""
    return log.select("path", "access_time").join(
        kept.select(F.col("raw_path").alias("path")).distinct(), "path", "left_semi").distinct()


def deletion_outcomes(kept: DataFrame, state: DataFrame, log: DataFrame, bucket_us: int = 3_600_000_000) -> DataFrame:
    """Per kept deletion: did it remove a state row, did it remove a log row.

    The first deletion of a path (by deleted_at, event_id) takes the state
    rows of that path. A log row is taken by the first deletion at or after
    its access: an as-of lookup. Log rows of deleted paths (repeated access
    times collapsed) and the deletions are merged per path and time bucket and
    walked latest first; a running ``last`` over that order carries the nearest
    deletion at or after each access. Accesses with none in their own bucket
    fall to the first deletion of the next bucket that has one. So no task
    holds all accesses of a busy path, and no log row is paired with more than
    one deletion.
    """
    order = Window.partitionBy("raw_path").orderBy("deleted_at", "event_id")
    seq = kept.withColumn("_first", F.row_number().over(order) == 1)
    paths = removed_metadata(state, kept).select(F.col("path").alias("raw_path")).distinct().withColumn("_has", F.lit(True))
    with_meta = seq.join(paths, "raw_path", "left")
    accesses = accesses_of(log.filter("access_time is not null"), kept).select(
        F.col("path").alias("raw_path"), F.col("access_time").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("event_id"))
    marks = kept.filter("deleted_at is not null").select("raw_path", F.col("deleted_at").alias("t"), F.lit(1).alias("kind"), "event_id")
    # latest first; at equal times deletions come before accesses, the smallest event_id last
    walk = Window.partitionBy("raw_path", "bucket").orderBy(F.col("t").desc(), F.col("kind").desc(),
                                                  F.col("event_id").desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nearest = F.last(F.when(F.col("kind") == 1, F.col("event_id")), ignorenulls=True).over(walk)
    walked = accesses.unionByName(marks).withColumn(
        "bucket", F.expr(f"unix_micros(t) div {int(bucket_us)}")).withColumn("_taker", nearest)
    buckets = walked.groupBy("raw_path", "bucket").agg(
        F.min(F.when(F.col("kind") == 1, F.struct("t", "event_id"))).alias("first"),
        F.bool_or((F.col("kind") == 0) & F.col("_taker").isNull()).alias("open"))
    later = Window.partitionBy("raw_path").orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    across = buckets.withColumn("next", F.last("first", ignorenulls=True).over(later)).filter("open and next is not null")
    hits = (walked.filter((F.col("kind") == 0) & F.col("_taker").isNotNull()).select(F.col("_taker").alias("event_id"))
            .unionByName(across.select("next.event_id")).distinct().withColumn("_log", F.lit(True)))
    return with_meta.join(hits, "event_id", "left").select(
        "event_id", "syscall", "uid", "raw_path", "deleted_at",
        (F.col("_first") & F.coalesce(F.col("_has"), F.lit(False))).alias("in_metadata"),
        F.coalesce(F.col("_log"), F.lit(False)).alias("in_log"))


def normalised_matches(kept: DataFrame, state: DataFrame, prefix: str = MOUNT_PREFIX) -> DataFrame:
    """Tracked files hit by each deletion once the mount prefix is stripped."""
    d = kept.select("event_id", "raw_path", strip_mount("raw_path", prefix).alias("match_path"))
    return d.join(state.select(F.col("path").alias("match_path"), "inode"), "match_path") \
        .select("event_id", "raw_path", "match_path", "inode")
