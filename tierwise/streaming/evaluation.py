"""Every file's score on its own clock, while accesses stream in.

A file is evaluated once per interval from its first access on. The state holds its access times, and a
timer wakes it when its score may change without a new access. An access that comes late changes what
was reported before: the file then reports anew from the first evaluation concerned. Calling Python costs
far more than scoring a file, so files share buckets, and a bucket's files are scored together.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tierwise.config import DEFAULT, DEFAULT_NOW, TieringConfig
from tierwise.functions.columns import is_hidden_path
from tierwise.schemas import ACCESS_LOG
from tierwise.session import run_dir
from tierwise.sources.tables import table_path

REPORTS = "inode long, revision long, since long, evaluated long, score double"
# Fixed, since a file must find its accesses again after a restart.
BUCKETS = 4096
_NEVER = np.iinfo(np.int64).max
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def score_changes(owner: np.ndarray, times: np.ndarray, interval: int, weight: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whose score changes when, and to what, from access times sorted by file; ``owner`` numbers the files from 0."""
    first = times[np.searchsorted(owner, np.arange(owner[-1] + 1))]
    turn = (times - first[owner]) // interval
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(turn) != 0)]))
    n = np.diff(np.append(starts, len(times)))
    owner, turn, scores = owner[starts], turn[starts], weight * np.maximum(1, n // 2)
    # Whether an interval with accesses follows the one before without a gap.
    follows = np.concatenate([[False], (np.diff(owner) == 0) & (np.diff(turn) == 1)])
    rises = scores != np.where(follows, np.roll(scores, 1), 0.0)
    ends = ~np.append(follows[1:], False) & (scores != 0)
    owners = np.concatenate([owner[rises], owner[ends]])
    turns = np.concatenate([turn[rises], turn[ends] + 1])
    return owners, first[owners] + (turns + 1) * interval, np.concatenate([scores[rises], np.zeros(ends.sum())])


def _earliest(files: np.ndarray, inodes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The first of ``times`` of each file, or ``_NEVER``."""
    out = np.full(len(files), _NEVER)
    np.minimum.at(out, np.searchsorted(files, inodes), times)
    return out


class Evaluator(StatefulProcessor):
    """Reports the score changes of a bucket's files; ``now`` (microseconds) stops the clock, else it is the batch's."""

    def __init__(self, interval: int, weight: float, now: int | None):
        self.interval, self.weight, self.now = interval, weight, now

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # Inode and time of all accesses; the number of reports; up to when evaluations have been reported.
        self.files = handle.getValueState("files", "inodes binary, times binary, revision long, done long")

    def _report(self, new_inodes: np.ndarray, new_times: np.ndarray, wall_ms: int) -> Iterator[pd.DataFrame]:
        now = wall_ms * 1000 if self.now is None else self.now
        held_inodes, held_times, revision, done = self.files.get() if self.files.exists() else (b"", b"", 0, -1)
        held_inodes, held_times = np.frombuffer(held_inodes, np.int64), np.frombuffer(held_times, np.int64)
        inodes, times = np.concatenate([held_inodes, new_inodes]), np.concatenate([held_times, new_times])
        order = np.lexsort((times, inodes))
        inodes, times = inodes[order], times[order]
        files, owner = np.unique(inodes, return_inverse=True)
        new, held = _earliest(files, new_inodes, new_times), _earliest(files, held_inodes, held_times)
        # An access counts in the first evaluation after it; an earlier first access moves them all.
        since = np.where(new == _NEVER, done + 1, np.where(new >= held, np.minimum(done, new) + 1, 0))
        of, at, scores = score_changes(owner, times, self.interval, self.weight)
        ahead = at[at > now]
        if len(ahead):
            self.handle.registerTimer(wall_ms + max(1, -(-(int(ahead.min()) - now) // 1000)))
        self.files.update((inodes.tobytes(), times.tobytes(), revision + 1, now))
        told = (at <= now) & (at >= since[of])
        # A report without changes still voids earlier ones.
        silent = np.setdiff1d(np.flatnonzero((new != _NEVER) & (held != _NEVER)), of[told])
        of, nothing = np.concatenate([of[told], silent]), [None] * len(silent)
        if len(of):
            yield pd.DataFrame({"inode": files[of], "revision": revision + 1, "since": since[of],
                                "evaluated": pd.array([*at[told].tolist(), *nothing], "Int64"),
                                "score": pd.array([*scores[told].tolist(), *nothing], "Float64")})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat([part[["inode", "accessed"]] for part in rows])
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        yield from self._report(new["inode"].to_numpy(np.int64), new["accessed"].to_numpy(np.int64),
                                timerValues.getCurrentProcessingTimeInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        none = np.empty(0, np.int64)
        yield from self._report(none, none, timerValues.getCurrentProcessingTimeInMs())

    def close(self) -> None:
        pass


def start_evaluation(spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str, now: _dt.datetime | None = None,
                     interval: str = "5 seconds", available_now: bool = False, files_per_trigger: int | None = None,
                     cfg: TieringConfig = DEFAULT) -> StreamingQuery:
    """Start evaluating the files of the log at ``log_dir``; reports are appended to ``out_dir``.

    Copies of a log row count once. With ``now`` the clock stands still there, as for a replay.
    """
    reader = spark.readStream.schema(ACCESS_LOG).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    accesses = reader.load(log_dir).filter((F.col("uid") != 0) & ~is_hidden_path("path")).dropDuplicates(["id"]).select(
        "inode", F.unix_micros("access_time").alias("accessed"), F.pmod(F.xxhash64("inode"), F.lit(BUCKETS)).alias("bucket"))
    stopped = None if now is None else (now - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
    reports = accesses.groupBy("bucket").transformWithStateInPandas(
        Evaluator(cfg.eval_window_us, cfg.score_weight, stopped), REPORTS, "append", "processingTime")
    writer = reports.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_dir)
    # Timers need this store, and batches without new rows, which would keep a run over what is there from ending.
    # A query keeps the settings that it started with.
    settings = {_PROVIDER: _ROCKSDB, _IDLE_BATCHES: str(not available_now).lower()}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def evaluations(reports: DataFrame) -> DataFrame:
    """``(inode, evaluated_at, score)``: the reported changes that no later report of the file has replaced."""
    later = Window.partitionBy("inode").orderBy(F.desc("revision")).rangeBetween(Window.unboundedPreceding, -1)
    valid = reports.withColumn("replaced", F.min("since").over(later)).filter(
        "evaluated IS NOT NULL AND (replaced IS NULL OR evaluated < replaced)")
    return valid.select("inode", F.timestamp_micros("evaluated").alias("evaluated_at"), "score")


def stream_evaluation_timers(spark: SparkSession, base_dir: str, now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Every change of a file's score up to ``now``, from the access log read as a stream."""
    work = run_dir(spark, "evaluation")
    # Spark streams a single file only if a pattern names it.
    log = re.sub(r"parquet$", "[p]arquet", table_path(base_dir, "access_log"))
    start_evaluation(spark, log, f"{work}/reports", f"{work}/checkpoint", now,
                     available_now=True).awaitTermination()
    return evaluations(spark.read.schema(REPORTS).parquet(f"{work}/reports"))
