"""The continuous migration loop: workers claim marked files, and reported outcomes are merged.

Both sides share one snapshot store. :func:`poll` claims a worker's next batch
by the clock alone: soon again while there is work, else after a longer pause.
The movers report outcomes into a results feed, which :func:`start_results`
reads as a stream; each result is applied to the state and closes its history
row once, however often it is resent.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierwise.config import DEFAULT, TieringConfig
from tierwise.functions.columns import lit_ts
from tierwise.operators import queue as queue_ops
from tierwise.plans.results import run_apply_results
from tierwise.plans.store import CommitConflict, SnapshotStore
from tierwise.schemas import MIGRATION_RESULTS
from tierwise.streaming.cycle import wall_clock

# Seconds between two polls of a worker: after a batch, and after finding nothing.
BUSY_SECONDS = 5
IDLE_SECONDS = 30


def claim_next(store: SnapshotStore, worker: str, now: _dt.datetime, batch_size: int = 50,
               cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Claim up to ``batch_size`` marked files that nobody holds, longest idle first.

    The claims are committed to the store that all workers read. If another worker commits first,
    the batch is chosen anew, so no file is claimed twice while its lease lasts.
    """
    while True:
        base = store.latest()
        ledger = store.claims(now - _dt.timedelta(microseconds=cfg.lease_us))
        held = ledger.filter(ledger["lease_until"] > lit_ts(now)).select("inode")
        free = store.read(base.version).join(held, "inode", "left_anti")
        claimed = queue_ops.claim(free, ledger, worker, now, batch_size, cfg).checkpoint()
        if claimed.isEmpty():
            return claimed
        try:
            store.write(None, base.version + 1, base.watermark, now, f"claims of {worker}", claims=claimed)
            return claimed
        except CommitConflict:
            continue


def poll(store: SnapshotStore, worker: str, batch_size: int = 50, clock: Callable[[int], _dt.datetime] = wall_clock,
         wait: Callable[[float], None] = time.sleep, cfg: TieringConfig = DEFAULT) -> Iterator[DataFrame]:
    """The batches that ``worker`` claims, without end; an empty one tells that nothing is free now."""
    turn = 0
    while True:
        claimed = claim_next(store, worker, clock(turn), batch_size, cfg)
        yield claimed
        wait(IDLE_SECONDS if claimed.isEmpty() else BUSY_SECONDS)
        turn += 1


def start_results(spark: SparkSession, results_dir: str, store: SnapshotStore, checkpoint: str,
                  clock: Callable[[int], _dt.datetime] = wall_clock, interval: str = "5 seconds",
                  available_now: bool = False, files_per_trigger: int | None = None,
                  cfg: TieringConfig = DEFAULT) -> StreamingQuery:
    """Start merging the results feed at ``results_dir`` into ``store``, which must hold a seeded state."""
    def run(results: DataFrame, batch_id: int) -> None:
        run_apply_results(spark, store, results, clock(batch_id), cfg, batch_id)

    reader = spark.readStream.schema(MIGRATION_RESULTS).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.load(results_dir).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
