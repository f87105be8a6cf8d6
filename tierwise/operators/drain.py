"""Which worker takes which marked file, and when, until the migration queue is empty.

Workers poll in rounds and take files in queue order, so the place of a file in the queue tells
its round and its worker. Only files under a lease upset this: they join when they become free.
Their places are worked out first, from the leases alone; then every file finds its turn by itself.
"""

from __future__ import annotations

import datetime as _dt
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.columns import lit_ts
from tierwise.operators.ordering import global_position
from tierwise.operators.queue import queue_order
from tierwise.operators.reports import is_marked


def holds(claims: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per file under a live lease: ``holder``, and from when it is free for the holder and for all.

    The holder is the worker with the longest lease; it has to wait for the leases of others only.
    """
    live = claims.filter(F.col("lease_until") > lit_ts(now)).groupBy("inode", "worker_id").agg(
        F.unix_micros(F.max("lease_until")).alias("until"))
    ordered = live.groupBy("inode").agg(F.sort_array(F.collect_list(F.struct("until", "worker_id")), asc=False).alias("l"))
    return ordered.select("inode", F.col("l")[0]["worker_id"].alias("holder"),
                          F.coalesce(F.get("l", F.lit(1))["until"], F.lit(0)).alias("own_from"),
                          F.col("l")[0]["until"].alias("free_from"))


class Turns:
    """The turn of every place in the queue.

    ``held`` lists ``(place, holder, own_from, free_from)`` of the files under lease, in queue order;
    ``holder`` is the index of a worker or -1. All other places belong to free files, which are taken
    in order: a run of them is stored as its first file, time and worker, however long it is.
    Times are in microseconds.
    """

    def __init__(self, held: list[tuple[int, int, int, int]], n_files: int, n_workers: int, batch: int,
                 start: int, busy: int, idle: int):
        self.batch, self.round, self.busy = batch, batch * n_workers, busy
        self.places = np.array([h[0] for h in held], np.int64)
        self.times = np.zeros(len(held), np.int64)
        self.workers = np.full(len(held), -1)
        self.runs: list[tuple[int, int, int]] = []
        self._play(held, n_files - len(held), n_workers, start, idle)
        self.first, self.since, self.worker = np.array(self.runs or [(0, 0, 0)], np.int64).T

    def _play(self, held: list, n_free: int, n_workers: int, time: int, idle: int) -> None:
        ahead = (self.places - np.arange(len(held))).tolist()  # free files before each held one
        waiting = [(h[3], i, n_workers) for i, h in enumerate(held)] + [(h[2], i, h[1]) for i, h in enumerate(held) if h[1] >= 0]
        heapq.heapify(waiting)
        queues: list[list[int]] = [[] for _ in range(n_workers + 1)]  # one per worker, the last for all

        def head(queue: list[int]) -> int | None:
            while queue and self.workers[queue[0]] >= 0:
                heapq.heappop(queue)
            return queue[0] if queue else None

        at, left = 0, len(held)
        while at < n_free or left:
            while waiting and waiting[0][0] <= time:
                _, i, queue = heapq.heappop(waiting)
                heapq.heappush(queues[queue], i)
            # Rounds that take free files only are one run.
            heads = [ahead[i] for i in map(head, queues) if i is not None]
            rounds = (min([n_free, *heads]) - at) // self.round
            if waiting:
                rounds = min(rounds, -((time - waiting[0][0]) // self.busy))
            if rounds > 0:
                self.runs.append((at, time, 0))
                at, time = at + rounds * self.round, time + rounds * self.busy
                continue
            before = at - left
            for worker in range(n_workers):
                room = self.batch
                while room:
                    i = min((x for x in (head(queues[worker]), head(queues[-1])) if x is not None), default=None)
                    if i is not None and ahead[i] <= at:
                        self.times[i], self.workers[i] = time, worker
                        left, room = left - 1, room - 1
                        continue
                    n = min(room, (n_free if i is None else ahead[i]) - at)
                    if not n:
                        break
                    self.runs.append((at, time, worker))
                    at, room = at + n, room - n
            if at - left > before:
                time += self.busy
            else:  # nothing to take: sleep until a lease has ended
                time += idle * -((time - waiting[0][0]) // idle)

    def of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Time and worker index for places in the queue, counted from 0."""
        held = np.searchsorted(self.places, places)
        free = places - held
        run = np.searchsorted(self.first, free, side="right") - 1
        off = free - self.first[run]
        time = self.since[run] + off // self.round * self.busy
        worker = self.worker[run] + off % self.round // self.batch
        known = np.flatnonzero(np.isin(places, self.places))
        time[known], worker[known] = self.times[held[known]], self.workers[held[known]]
        return time, worker


def drain(state: DataFrame, claims: DataFrame, workers: list[str], now: _dt.datetime, batch: int = 10,
          busy: _dt.timedelta = _dt.timedelta(seconds=5), idle: _dt.timedelta = _dt.timedelta(seconds=30)) -> DataFrame:
    """``(inode, target_pool, worker_id, claimed_at)`` for every marked file.

    In each round the workers, by ascending name, take ``batch`` free files each, longest idle first.
    The next round follows after ``busy``, or after ``idle`` if nothing was free. A file is free for a
    worker if no other one has a lease on it that ends after the round. The driver sees only the files
    under lease, at most ``batch`` per worker and round of one lease time.
    """
    names = sorted(set(workers))
    if not names:
        raise ValueError("no workers to drain the queue")
    marked = global_position(state.filter(is_marked()).select("inode", "target_pool", "last_access"), queue_order())
    step = _dt.timedelta(microseconds=1)
    start = (now.replace(tzinfo=now.tzinfo or _dt.timezone.utc) - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // step
    held = marked.join(holds(claims, now), "inode").select("rank", "holder", "own_from", "free_from").collect()
    index = {name: i for i, name in enumerate(names)}
    turns = Turns(sorted((r.rank - 1, index.get(r.holder, -1), r.own_from, r.free_from) for r in held), marked.count(),
                  len(names), batch, start, busy // step, idle // step)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            time, worker = turns.of(rows.column("rank").to_numpy() - 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("inode"), rows.column("target_pool"), pa.array([names[i] for i in worker], pa.string()), pa.array(time)],
                ["inode", "target_pool", "worker_id", "claimed"])

    return marked.select("inode", "target_pool", "rank").mapInArrow(
        run, "inode long, target_pool string, worker_id string, claimed long").select(
        "inode", "target_pool", "worker_id", F.timestamp_micros("claimed").alias("claimed_at"))
