"""The file state rebuilt from the logs alone: accesses, migrations and deletions in the order they happened.

A migration can give a file a new inode, so what happens to one inode depends on those it is linked with by
moves. Such a family is replayed by itself. Between two moves or deletions only the number of accesses and the
latest of them matter, so accesses are counted per minute before anything is replayed. Families without moves and
deletions need no replay at all: their accesses are rolled up per inode where they are read, before any are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import DATA_POOL, MICROS_PER_MINUTE
from tierwise.operators.deletes import kept_deletions
from tierwise.operators.fold import clean_log, foldable, inode_rollup
from tierwise.operators.results import distinct_results
from tierwise.session import run_dir

ACCESS, MOVE, DELETION = range(3)
_ROWS = 10_000  # in a batch that Python returns
_STATE = "inode long, path string, current_pool string, last_access long, creation_time long, accesses long"
_COLUMNS = pa.schema([("inode", pa.int64()), ("path", pa.string()), ("current_pool", pa.string()),
                      ("last_access", pa.int64()), ("creation_time", pa.int64()), ("accesses", pa.int64())])


def inode_families(moves: DataFrame) -> DataFrame:
    """``(inode, family)`` of all inodes that moves link, directly or not; ``family`` is the smallest of them.

    Each round hands on the smallest number heard of and then doubles the distance, so the rounds grow with
    the logarithm of the longest chain.
    """
    pairs = moves.filter("old_inode != new_inode").selectExpr("old_inode as inode", "new_inode as other")
    links = pairs.unionByName(pairs.selectExpr("other as inode", "inode as other")).distinct().checkpoint()
    known = links.selectExpr("inode", "inode as family").distinct()
    while True:
        heard = links.join(known.withColumnRenamed("inode", "other"), "other").groupBy("inode").agg(F.min("family").alias("heard"))
        near = known.join(heard, "inode").selectExpr("inode", "family", "least(family, heard) as low").checkpoint()
        known = near.join(near.selectExpr("inode as low", "low as lower"), "low").selectExpr(
            "inode", "lower as family", "lower < family as changed").checkpoint()
        if known.filter("changed").isEmpty():
            return known.drop("changed")
        known = known.drop("changed")


def _replay(events: Iterable[dict]) -> list[dict]:
    """The rows that are left of one family after its events, which come in order."""
    rows: dict[int | None, dict] = {}
    for e in events:
        inode = e["inode"]
        if e["kind"] == ACCESS:
            row = rows.setdefault(inode, {"current_pool": DATA_POOL, "creation_time": e["first_at"], "accesses": 0})
            row |= {"path": e["path"], "last_access": e["at"], "accesses": row["accesses"] + e["accesses"]}
        elif e["kind"] == DELETION:
            rows = {key: row for key, row in rows.items() if row["path"] != e["path"]}
        elif inode in rows or inode != e["new_inode"]:
            row = rows.pop(inode, {"path": e["path"], "creation_time": e["at"]})
            there = rows.get(e["new_inode"], row)
            rows[e["new_inode"]] = row | {"path": there["path"], "current_pool": e["target_pool"],
                                          "last_access": e["last_access"], "accesses": 0}
    return [row | {"inode": key} for key, row in rows.items()]


def _replay_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replays family after family: most have few events, so a call of Python for each would take longer than its replay."""
    rows: list[dict] = []
    for _, events in groupby((e for batch in batches for e in batch.to_pylist()), key=itemgetter("family")):
        rows += _replay(events)
        if len(rows) >= _ROWS:
            yield pa.RecordBatch.from_pylist(rows, _COLUMNS)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, _COLUMNS)


def rebuilt_state(log: DataFrame, results: DataFrame, deletes: DataFrame) -> DataFrame:
    """One row per file that exists after everything in ``log``, ``results`` and ``deletes`` has happened.

    At equal times accesses come before moves and moves before deletions, each by id. An access creates its
    file in the fast pool or updates its path and time. A successful move sets pool and last access, starts
    the count of accesses anew and may change the inode. A deletion removes every file at exactly its path.
    Repeated rows count once, and rows without a time not at all.
    """
    moves = distinct_results(results).filter("success and new_inode is not null and completed_at is not null").selectExpr(
        "result_id as id", "old_inode as inode", "new_inode", "path", "target_pool",
        "unix_micros(last_access) as last_access", "unix_micros(completed_at) as at")
    families = inode_families(moves.withColumnRenamed("inode", "old_inode"))
    moves = moves.join(families.withColumnRenamed("inode", "new_inode"), "new_inode", "left").withColumn(
        "family", F.coalesce("family", "new_inode"))
    log = log.filter("access_time is not null")
    # A deletion concerns only families that have had its path.
    deletions = kept_deletions(deletes).filter("deleted_at is not null").selectExpr(
        "event_id as id", "raw_path as path", "unix_micros(deleted_at) as at")
    held = foldable(log).filter("inode is not null").select("inode", "path").distinct().join(
        deletions.select("path").distinct(), "path", "left_semi").join(families, "inode", "left").select(
        F.coalesce("family", "inode").alias("family"), "path").unionByName(moves.select("family", "path")).distinct()
    turns = moves.withColumn("kind", F.lit(MOVE)).unionByName(
        deletions.join(held, "path").withColumn("kind", F.lit(DELETION)), allowMissingColumns=True).checkpoint()
    # Written as a table: Spark then knows how large it is before it plans the joins with the log.
    table = run_dir(log.sparkSession, "eventful")
    families.unionByName(turns.selectExpr("family as inode", "family")).distinct().write.parquet(table)
    eventful = log.sparkSession.read.schema("inode long, family long").parquet(table)
    quiet = inode_rollup(foldable(log)).join(eventful, "inode", "left_anti").select(
        "inode", "path", F.lit(DATA_POOL).alias("current_pool"), "last_access", F.col("first_access").alias("creation_time"), "accesses")
    # Accesses without an inode count as those of one more file, which no move or deletion concerns.
    accesses = clean_log(log.join(eventful, "inode", "left").filter("family is not null or inode is null")).selectExpr(
        "id", "inode", "path", "family", "unix_micros(access_time) as at").withColumn("minute", F.expr(f"at div {MICROS_PER_MINUTE}"))
    # Written, so that Spark can split a busy file's accesses when they are joined.
    cut = turns.selectExpr("family", f"at div {MICROS_PER_MINUTE} as minute", "true as cut").distinct().checkpoint()
    counted = accesses.join(cut, ["family", "minute"], "left").groupBy(
        "family", "inode", "minute", F.when(F.col("cut"), F.col("at")).alias("instant")).agg(
        F.count("*").alias("accesses"), F.min("at").alias("first_at"), F.max(F.struct("at", "id", "path")).alias("latest"))
    events = counted.select("family", "inode", "latest.*", "first_at", "accesses", F.lit(ACCESS).alias("kind")).unionByName(
        turns, allowMissingColumns=True)
    replayed = events.repartition("family").sortWithinPartitions("family", "at", "kind", "id").mapInArrow(_replay_all, _STATE)
    return quiet.unionByName(replayed.withColumns({
        name: F.timestamp_micros(name) for name in ("last_access", "creation_time")}))
