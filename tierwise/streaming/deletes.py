"""Continuous delete propagation.

Unlink and unlinkat feeds are merged and read as one stream. Each
micro-batch drops root and hidden deletions, removes the matching rows from
the latest committed file state (one new version per batch, idempotent
on replay), records the kept deletions as tombstones that the running fold
applies to the log before folding it (the log itself stays append-only),
and appends per-deletion outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwise.operators import deletes as ops
from tierwise.plans.store import GONE, SnapshotStore
from tierwise.schemas import ACCESS_LOG, DELETE_EVENTS
from tierwise.sources.feeds import delete_event_stream


def delete_batch(spark: SparkSession, store: SnapshotStore, log_dir: str, tombstones: str, outcomes: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        if store.applied("deletes") >= batch_id:
            return  # committed before a restart
        kept = ops.kept_deletions(batch)
        kept.select(*DELETE_EVENTS.names).write.mode("overwrite").parquet(f"{tombstones}/batch={batch_id}")
        kept = spark.read.schema(DELETE_EVENTS).parquet(f"{tombstones}/batch={batch_id}")
        base = store.latest()
        state = store.read(base.version)
        log = spark.read.schema(ACCESS_LOG).parquet(log_dir)
        if base.watermark is not None:  # rows up to the watermark were folded: no longer pending
            log = log.filter(F.col("id") > F.lit(base.watermark))
        # The log is long and a batch names few of its paths: only their accesses go on, and they are looked up once.
        log = ops.accesses_of(log, kept)
        if batch_id > 0:  # rows taken by earlier deletions are gone already
            earlier = (spark.read.parquet(tombstones).filter(F.col("batch") < F.lit(batch_id))
                       .select(*DELETE_EVENTS.names))
            log = ops.remaining_log(log, earlier)
        log = log.persist()
        result = ops.deletion_outcomes(kept, state, log).withColumn("batch", F.lit(batch_id))
        result.write.mode("overwrite").parquet(f"{outcomes}/batch={batch_id}")
        log.unpersist()
        store.update(lambda now_state, now_base: (
            ops.removed_metadata(now_state, kept).withColumn(GONE, F.lit(True)), now_base.watermark), base.now,
                     "deletes", batch_id, f"deletes {batch_id}")
    return run


def start_deletes(spark: SparkSession, feed_dirs: list[str], store: SnapshotStore, log_dir: str,
                  tombstones: str, outcomes: str, checkpoint: str, available_now: bool = False,
                  interval: str = "1 second", files_per_trigger: int | None = None) -> StreamingQuery:
    """Start propagating deletions from one or more feeds (unlink, unlinkat)."""
    merged = ops.merge_feeds(*[delete_event_stream(spark, d, files_per_trigger) for d in feed_dirs])
    writer = (merged.writeStream.foreachBatch(delete_batch(spark, store, log_dir, tombstones, outcomes))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
