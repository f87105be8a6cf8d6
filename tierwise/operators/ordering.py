"""Ordered positions over a whole DataFrame without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
Instead the rows are range-partitioned on the sort key, sorted inside each
partition, numbered locally, and shifted by the row counts of the preceding
partitions (a tiny aggregate, one row per partition, broadcast back).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierwise.session import shared_dir


def global_position(df: DataFrame, orders: list[Column], name: str = "rank",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``orders`` (which must be a total order)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    spread = df.repartitionByRange(n, *orders).sortWithinPartitions(*orders)
    tagged = spread.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33)) \
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    # Partition ids and local numbers come from the physical layout, so the
    # numbered rows are materialised once in the shared checkpoint folder:
    # counts and rows then agree, also if a task is recomputed.
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over at most a few thousand rows.
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_off") + F.col("_local") + 1)
            .drop("_mid", "_part", "_local", "_off"))


def top_k(df: DataFrame, orders: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``orders`` with their position 1..k.

    ``orderBy().limit()`` plans as a distributed partial top-k
    (TakeOrderedAndProject); only k rows reach the final numbering.
    """
    head = df.orderBy(*orders).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*orders)).cast("int"))
