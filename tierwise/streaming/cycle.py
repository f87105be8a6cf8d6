"""The continuous tiering loop: fold the growing log, then run the policy, every cycle.

The appended access log is read as a stream; every micro-batch (one per
trigger interval, 60 seconds by default) folds its rows into the latest
committed state and, unless the mode is 'off', runs the policy on the
folded state, committing the changed rows once per batch. A batch that was
committed before a restart is skipped, and so are log rows that are appended
again later; other jobs may write to the store at the same time. A final ``availableNow`` run drains what is left at shutdown.

Without new log rows there is no batch, but idle files must still be demoted:
:func:`start_policy` runs the policy on a timer.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwise.config import DEFAULT, TieringConfig
from tierwise.operators import fold as fold_ops
from tierwise.operators import policy as policy_ops
from tierwise.operators.deletes import kept_deletions, remaining_log
from tierwise.plans.store import GONE, SnapshotStore
from tierwise.schemas import DELETE_EVENTS
from tierwise.sources.feeds import access_log_stream
from tierwise.sources.tables import read_if_there


def wall_clock(_batch_id: int) -> _dt.datetime:
    """Evaluation time of a live cycle: the time the batch starts."""
    return _dt.datetime.now(_dt.timezone.utc)


def cycle_batch(spark: SparkSession, store: SnapshotStore, mode: str, clock: Callable[[int], _dt.datetime],
                cfg: TieringConfig = DEFAULT, tombstones: str | None = None):
    """The foreachBatch function of the loop."""
    def run(batch: DataFrame, batch_id: int) -> None:
        now = clock(batch_id)
        top = batch.agg(F.max("id")).collect()[0][0]

        def change(state: DataFrame, rows: DataFrame) -> tuple[DataFrame, None]:
            if tombstones is not None:
                rows = remaining_log(rows, kept_deletions(read_if_there(spark, tombstones, DELETE_EVENTS)))
            marked = policy_ops.policy(fold_ops.fold(rows, state, now, cfg).touched, mode, now, cfg)
            return marked.filter("changed or action is not null").drop("changed", "action"), None

        store.apply(batch, "id", change, now, "fold", batch_id, top, f"cycle {mode}")
    return run


def start_cycle(spark: SparkSession, log_dir: str, store: SnapshotStore, checkpoint: str, mode: str = "time",
                clock: Callable[[int], _dt.datetime] = wall_clock, interval: str = "60 seconds",
                available_now: bool = False, files_per_trigger: int | None = None,
                tombstones: str | None = None, cfg: TieringConfig = DEFAULT) -> StreamingQuery:
    """Start the fold (and policy) loop over the log table at ``log_dir``.

    ``mode`` is 'off' for the fold alone, or 'time' / 'frequency' to run
    that policy after each fold. ``store`` must hold a seeded state.
    """
    log = access_log_stream(spark, log_dir, files_per_trigger)
    writer = (log.writeStream.foreachBatch(cycle_batch(spark, store, mode, clock, cfg, tombstones))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_policy(spark: SparkSession, store: SnapshotStore, checkpoint: str, mode: str = "time",
                 clock: Callable[[int], _dt.datetime] = wall_clock, interval: str = "60 seconds",
                 cfg: TieringConfig = DEFAULT) -> StreamingQuery:
    """Run the policy on the latest state once per ``interval``, whether or not files are accessed."""
    def run(_tick: DataFrame, batch_id: int) -> None:
        now = clock(batch_id)
        store.update(lambda state, base: (policy_ops.policy(state, mode, now, cfg).filter("action is not null").drop(
            "action").withColumn(GONE, F.lit(False)), base.watermark), now, "policy", batch_id, f"policy {mode}")

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (ticks.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())
