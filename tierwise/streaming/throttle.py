"""Continuous burst throttle with one mark of state per (host, inode).

Events are taken in arrival order (event_id order). Per key the first event
is kept; a later one is kept iff its ts_ns is at least a window past the
last kept event's ts_ns; a dropped or late event leaves the mark. The marks
live in the checkpointed state store, so a restarted query continues with
the marks it had. Calling Python costs far more than judging an event, so
the keys share buckets, and each bucket is called once per micro-batch. A
redelivered copy has the ts_ns of its original and is therefore never kept
twice.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tierwise.operators.throttle import WINDOW_NS
from tierwise.schemas import ACCESS_EVENTS
from tierwise.sources.feeds import access_event_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fixed, since a key must find its mark again after a restart.
BUCKETS = 256


def _fold(window: int):
    def run(_bucket, batches, state):
        events = pd.concat(list(batches), ignore_index=True).sort_values("event_id", kind="mergesort")
        marks = json.loads(state.get[0]) if state.exists else {}
        keep = []
        for key, ts in zip(events["key"].tolist(), events["ts_ns"].tolist()):
            mark = marks.get(key)
            keep.append(mark is None or ts - mark >= window)
            if keep[-1]:
                marks[key] = ts
        state.update((json.dumps(marks),))
        yield events.loc[keep, ACCESS_EVENTS.names]
    return run


def throttled_stream(events: DataFrame, window_ns: int = WINDOW_NS) -> DataFrame:
    """The kept events of a streaming feed, all columns unchanged."""
    keyed = events.withColumns({"key": F.to_json(F.struct("host", "inode")),
                                "bucket": F.pmod(F.xxhash64("host", "inode"), F.lit(BUCKETS))})
    return keyed.groupBy("bucket").applyInPandasWithState(
        _fold(window_ns), ACCESS_EVENTS, "marks string", "append", GroupStateTimeout.NoTimeout)


def start_throttle(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                   window_ns: int = WINDOW_NS, files_per_trigger: int = 1,
                   available_now: bool = False, interval: str = "1 second") -> StreamingQuery:
    """Start the throttle stream from ``feed_dir`` into Parquet at ``out_dir``."""
    kept = throttled_stream(access_event_stream(spark, feed_dir, files_per_trigger), window_ns)
    writer = (kept.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
