"""What the recency policy would have cost over a past access history.

The policy runs every minute, but between two accesses of a file its moves are certain: back to the fast pool
at the next run, then down as each idle window ends. So all runs of a gap are worked out at once from the
times at both its ends, and quiet minutes cost nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierwise.config import MICROS_PER_MINUTE
from tierwise.operators.fold import foldable

MINUTE = _dt.timedelta(minutes=1)


def _accessed_minutes(log: DataFrame) -> DataFrame:
    """Per file and clock minute: its accesses and the latest of them, in microseconds.

    No run falls within a minute, so a busy file is one row per minute from the first step on.
    """
    accesses = foldable(log).select("id", "inode", F.unix_micros("access_time").alias("at")).distinct()
    return accesses.groupBy("inode", F.expr(f"floor(at / {MICROS_PER_MINUTE})").alias("minute")).agg(
        F.count("*").alias("reads"), F.max("at").alias("at"))


def recency_backtest(log: DataFrame, state: DataFrame, warm_after: _dt.timedelta, cold_after: _dt.timedelta) -> DataFrame:
    """Reads by tier, moves and bytes moved per hour, had the policy run at every full minute of ``log``.

    A file enters the fast pool with its first access. A run moves a file of a slow pool that was accessed
    within ``warm_after`` to the fast one, a file of the fast pool that was not to the warm one, and a warm
    file not accessed within ``cold_after`` to the cold one: one move per file and run. Accesses at a full
    minute follow its run. ``state`` tells the files' sizes.
    """
    if warm_after < MINUTE:
        raise ValueError("the policy runs once a minute, so warm_after can't be shorter")
    warm, cold = (int(window / _dt.timedelta(microseconds=1)) for window in (warm_after, cold_after))
    minutes = _accessed_minutes(log)
    of_file = Window.partitionBy("inode").orderBy("minute")
    gaps = minutes.withColumn("last_run", minutes.agg(F.max("minute")).scalar()).withColumn(
        "until", F.coalesce(F.lead("minute").over(of_file), "last_run")).selectExpr(
        "inode", "minute", "reads", "until", f"floor((at + {warm}) / {MICROS_PER_MINUTE}) + 1 as to_warm",
        f"floor((at + {cold}) / {MICROS_PER_MINUTE}) + 1 as after_cold").selectExpr(
        "*", "greatest(after_cold, to_warm + 1) as to_cold").selectExpr(
        "*", "case when to_cold <= until then 'cold' when to_warm <= until then 'warm' else 'data' end as left_in")
    found = gaps.withColumn("tier", F.coalesce(F.lag("left_in").over(of_file), F.lit("data")))
    # Minute, reads per tier, promotions and demotions of everything that happens from one access on.
    happened = found.selectExpr("inode", """stack(4,
        minute, if(tier = 'data', reads, 0L), if(tier = 'warm', reads, 0L), if(tier = 'cold', reads, 0L), 0L, 0L,
        minute + 1, 0L, 0L, 0L, if(tier != 'data' and minute < until, 1L, 0L), 0L,
        to_warm, 0L, 0L, 0L, 0L, if(to_warm <= until, 1L, 0L),
        to_cold, 0L, 0L, 0L, 0L, if(to_cold <= until, 1L, 0L)
        ) as (at, data_reads, warm_reads, cold_reads, promotions, demotions)""")
    counts = ["data_reads", "warm_reads", "cold_reads", "promotions", "demotions"]
    hourly = happened.filter(" + ".join(counts) + " > 0").groupBy("inode", F.expr("at div 60").alias("hour")).agg(
        *(F.sum(name).alias(name) for name in counts))
    sized = hourly.join(state.select("inode", "size_bytes"), "inode", "left")
    return sized.groupBy(F.expr("timestamp_seconds(hour * 3600)").alias("hour")).agg(
        *(F.sum(name).alias(name) for name in counts),
        F.sum(F.expr("(promotions + demotions) * coalesce(size_bytes, 0L)")).alias("bytes_moved"))
