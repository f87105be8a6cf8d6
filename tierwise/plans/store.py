"""Versioned Parquet snapshots of the file state with an append-only commit log.

Layout under a root folder (any Hadoop file system):

* ``state/v=<N>-<attempt>/`` - the complete file state after run N;
* ``changes/<attempt>/`` - only the rows that run N changed or removed (column
  ``gone``), where that is all a job hands over; the state is then the last
  complete one with the newest change of every file;
* ``_commits/<N>.json`` - one small record per committed run: version, folder
  of the state, the access-log id watermark that it includes, the evaluation
  time, and which batch of which source it applied;
* ``keys/``, ``history/`` and ``claims/`` - tables that belong to one commit:
  the keys of the rows it applied, the migration history after it, and the
  files that a worker claimed with it. They count only once the commit exists.

A run writes its snapshot to a folder of its own first and its commit record
last, so a reader never sees a half-written version. Several jobs may write:
a version's record can be created only once, and the job that comes second
applies its change to the newer state (:meth:`SnapshotStore.update`). Every
source skips only the batches that it has committed itself, and with
:meth:`SnapshotStore.apply` also single rows that are delivered again later.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.operators.queue import pending_history
from tierwise.schemas import FILE_METADATA, MIGRATION_HISTORY
from tierwise.session import run_dir
from tierwise.sources.tables import table_path

_COMMIT = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("watermark", T.LongType()),
    T.StructField("now", T.TimestampType()),
    T.StructField("label", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("keys", T.StringType()),
    T.StructField("low", T.LongType()),
    T.StructField("high", T.LongType()),
    T.StructField("history", T.StringType()),
    T.StructField("claims", T.StringType()),
    T.StructField("changes", T.StringType()),
])
GONE = "gone"
# When changes are merged into a complete state: with the next set after so many, or as soon as all sets since
# the last complete state hold this share of its rows. So reading a state costs about the same after any run.
MERGE_AFTER = 100
MERGE_SHARE = 0.5
_CLAIMED = ("inode long, path string, current_pool string, target_pool string, worker_id string, "
            "claimed_at timestamp, lease_until timestamp")


class CommitConflict(Exception):
    """Another job has committed the version."""


@dataclass
class Commit:
    version: int
    watermark: int | None
    now: _dt.datetime | None
    path: str


class SnapshotStore:
    """Versioned file-state snapshots rooted at ``root``.

    With ``buckets``, this object's complete states are written in so many buckets of ``inode``, and joins by
    ``inode`` with what it reads back don't shuffle them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = FILE_METADATA, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.buckets = buckets
        self._bucketed: dict[str, DataFrame] = {}  # bucketed states by path
        self._known: dict[str, Row] = {}  # commit records by file name; one that is written never changes

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT).json(self.commits_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMIT)

    def _log(self) -> list[Row]:
        """The commit records, oldest first. The folder is listed each time, but only new records are read."""
        folder, files = self._folder()
        names = {f.getPath().getName() for f in files.listStatus(folder)} if files.exists(folder) else set()
        new = sorted(n for n in names - self._known.keys() if n.endswith(".json") and n[0] not in "._")
        if new:
            rows = self.spark.read.schema(_COMMIT).json([f"{self.commits_path}/{n}" for n in new]).collect()
            self._known |= {f"{row['version']:08d}.json": row for row in rows}
        return sorted(self._known.values(), key=lambda row: row["version"])

    def _folder(self) -> tuple:
        """The folder of the commit records and its file system."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.commits_path)
        return folder, folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def latest(self) -> Commit | None:
        """The newest committed version."""
        log = self._log()
        return Commit(*(log[-1][name] for name in ("version", "watermark", "now", "path"))) if log else None

    def read(self, version: int | None = None) -> DataFrame:
        """The state of ``version`` (default: the latest committed one)."""
        path, changes = self._parts(version)
        if path is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self._merged(path, changes)

    def _parts(self, version: int | None) -> tuple[str | None, list[str]]:
        """The complete state that ``version`` builds on, and the changes since then."""
        upto = [r for r in self._log() if version is None or r["version"] <= version]
        if not upto or version not in (None, upto[-1]["version"]):
            return None, []
        path = upto[-1]["path"]
        return path, [r["changes"] for r in upto if r["path"] == path and r["changes"] is not None]

    def _merged(self, path: str, changes: list[str]) -> DataFrame:
        """The complete state at ``path`` with the sets of ``changes`` made to it."""
        state = self._bucketed[path].select(*self.schema.names) if path in self._bucketed else (
            self.spark.read.schema(self.schema).parquet(path))
        if not changes:
            return state
        names = self.schema.names
        marked = T.StructType([*self.schema, T.StructField(GONE, T.BooleanType()), T.StructField("since", T.LongType())])
        newest = self.spark.read.schema(marked).parquet(*changes)
        if len(changes) > 1:  # one set holds a file once
            newest = newest.join(newest.groupBy("inode").agg(F.max("since").alias("since")), ["inode", "since"], "left_semi")
        return state.join(newest, "inode", "left_anti").select(*names).unionByName(newest.filter(~F.col(GONE)).select(*names))

    def _many(self, path: str, changes: list[str]) -> bool:
        """Whether ``changes`` to the state at ``path`` are to be merged into it."""
        rows = [self.spark.read.schema("inode long").parquet(*paths).count() for paths in (changes, [path])]
        return len(changes) > MERGE_AFTER or rows[0] > MERGE_SHARE * rows[1]

    def _save(self, table: DataFrame | str | None, name: str) -> str | None:
        if table is None or isinstance(table, str):
            return table
        path = f"{self.root}/{name}/{uuid.uuid4().hex[:12]}"
        table.write.parquet(path)
        return path

    def _tables(self, name: str, of: Callable[[Row], bool], schema: T.StructType | str) -> DataFrame:
        """The rows of the tables ``name`` of all commits for which ``of`` holds."""
        paths = [r[name] for r in self._log() if r[name] is not None and of(r)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def seen(self, source: str, low: int | None, high: int | None) -> DataFrame:
        """Keys (column ``key``) from ``low`` to ``high`` of rows that ``source`` has applied.

        Only the commits whose keys overlap that range are read.
        """
        return self._tables("keys", lambda r: r["source"] == source and None not in (low, high, r["low"], r["high"])
                            and r["low"] <= high and r["high"] >= low, "key long")

    def claims(self, since: _dt.datetime) -> DataFrame:
        """Claims that were made at ``since`` or later, and those that the store was seeded with."""
        since = since if since.tzinfo else since.replace(tzinfo=_dt.timezone.utc)
        return self._tables("claims", lambda r: r["now"] is None or r["now"].astimezone() >= since, _CLAIMED)

    def history(self) -> DataFrame:
        """The migration history: as last written, with a pending row for every file claimed since."""
        last = max((r["version"] for r in self._log() if r["history"] is not None), default=-1)
        return self._tables("history", lambda r: r["version"] == last, MIGRATION_HISTORY).unionByName(
            pending_history(self._tables("claims", lambda r: r["version"] > last, _CLAIMED)))

    def write(self, state: DataFrame | str | None, version: int, watermark: int | None,
              now: _dt.datetime | None, label: str = "", source: str | None = None,
              batch: int | None = None, keys: DataFrame | None = None, history: DataFrame | str | None = None,
              claims: DataFrame | None = None) -> Commit:
        """Write ``state`` as ``version`` and commit it; raises :class:`CommitConflict` if it exists.

        Without ``state`` the latest one stays. The other tables are committed together with it. A
        table given as a path is read where it lies and never changed. A ``state`` with a boolean column
        ``gone`` holds only changed rows, at most one per file, and those to remove; just these are written,
        unless they have become so many that a complete state is due.
        Columns beyond the schema are
        kept in the files at the commit's ``path``; :meth:`read` leaves them out.
        """
        changes = merged = None
        if isinstance(state, DataFrame) and GONE in state.columns:
            path, earlier = self._parts(None)
            changes = f"{self.root}/changes/v={version:08d}-{uuid.uuid4().hex[:12]}"
            state.select(*self.schema.names, GONE, F.lit(version).cast("long").alias("since")).write.parquet(changes)
            if self._many(path, [*earlier, changes]):
                state, merged, changes = self._merged(path, [*earlier, changes]), changes, None
        if state is None:
            path = self.latest().path
        elif isinstance(state, str):
            path = state
        elif changes is None:
            present = set(state.columns)
            path = f"{self.root}/state/v={version:08d}-{uuid.uuid4().hex[:12]}"
            self._write_state(state.select(
                *[F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in self.schema.fields],
                *(c for c in state.columns if c not in self.schema.names)), path)
        if merged is not None:  # the changes written above are part of the state now
            self._folder()[1].delete(self.spark._jvm.org.apache.hadoop.fs.Path(merged), True)
        applied = self._save(keys, "keys")
        low, high = self.spark.read.schema("key long").parquet(applied).agg(
            F.min("key"), F.max("key")).first() if applied else (None, None)
        record = dict(zip(_COMMIT.names, (
            version, watermark, now and now.astimezone().isoformat(), label, path, source, batch, applied, low, high,
            self._save(history, "history"), self._save(claims, "claims"), changes)))
        self._publish(json.dumps({name: value for name, value in record.items() if value is not None}), version)
        return Commit(version, watermark, now, path)

    def _write_state(self, state: DataFrame, path: str) -> None:
        if self.buckets is None:
            state.write.parquet(path)
            return
        # Spark knows the buckets of catalog tables only. The files stay when the table's name is dropped.
        name = f"file_state_{uuid.uuid4().hex}"
        state.write.bucketBy(self.buckets, "inode").options(path=path, compression="zstd").saveAsTable(name, format="parquet")
        self._bucketed[path] = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")

    def _publish(self, record: str, version: int) -> None:
        """Create the commit record of ``version``: written under another name, then renamed unless it exists."""
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        hadoop = jvm.org.apache.hadoop.fs
        final = hadoop.Path(f"{self.commits_path}/{version:08d}.json")
        draft = hadoop.Path(f"{self.commits_path}/_{uuid.uuid4().hex}")
        files = final.getFileSystem(conf)
        stream = files.create(draft)
        stream.write(bytearray(record.encode()))
        stream.close()
        context = hadoop.FileContext.getFileContext(final.makeQualified(files.getUri(), files.getWorkingDirectory()).toUri(), conf)
        try:
            context.rename(draft, final, self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
        except Py4JJavaError as error:
            files.delete(draft, False)
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                raise CommitConflict(f"version {version} is committed") from None
            raise

    def applied(self, source: str) -> int:
        """The last batch of ``source`` that was committed, or -1."""
        return max((r["batch"] for r in self._log() if r["source"] == source and r["batch"] is not None), default=-1)

    def update(self, change: Callable[[DataFrame, Commit], tuple[DataFrame, int | None]], now: _dt.datetime | None,
               source: str, batch: int, label: str = "") -> Commit | None:
        """Apply ``change`` to the latest state and commit the result as batch ``batch`` of ``source``.

        ``change`` takes the state and its commit and returns the new state and watermark. It is called
        again if another job commits meanwhile. A batch that this source has committed is skipped.
        """
        while self.applied(source) < batch:
            base = self.latest()
            state, watermark = change(self.read(base.version), base)
            try:
                return self.write(state, base.version + 1, _later(watermark, base.watermark), now, label, source, batch)
            except CommitConflict:
                continue
        return None

    def apply(self, rows: DataFrame, key: str, change: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame | None]],
              now: _dt.datetime | None, source: str, batch: int | None = None, watermark: int | None = None,
              label: str = "") -> Commit | None:
        """Apply every row of ``rows`` once, however often and in whichever batch it is delivered.

        ``change`` takes the state and the rows whose ``key`` this source has not applied, and returns
        the new state and, if it has changed, the migration history. The keys are committed together
        with the state, so a job that stops anywhere can be run again. Without ``batch``, rows that
        have all been applied lead to no commit.
        """
        low, high = rows.agg(F.min(key), F.max(key)).first()
        while batch is None or self.applied(source) < batch:
            base = self.latest()
            done = self.seen(source, low, high)
            fresh = rows.join(done, rows[key] == done["key"], "left_anti")
            if batch is None and fresh.isEmpty():
                return None
            state, history = change(self.read(base.version), fresh)
            try:
                return self.write(state, base.version + 1, _later(watermark, base.watermark), now, label, source, batch,
                                  keys=fresh.select(F.col(key).cast("long").alias("key")).distinct(), history=history)
            except CommitConflict:
                continue
        return None

    def initialise(self, state: DataFrame | str, watermark: int | None = None, now=None, history: DataFrame | str | None = None,
                   claims: DataFrame | None = None) -> Commit:
        """Seed the store with version 0."""
        return self.write(state, 0, watermark, now, "seed", history=history, claims=claims)


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns ``before`` into ``after``: rows of files that differ, with ``gone`` for those to remove."""
    names = after.columns
    old, new = (df.select("inode", F.struct(*names).alias(side)) for df, side in ((before, "old"), (after, "new")))
    changed = old.join(new, "inode", "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
    row = F.coalesce("new", "old")
    return changed.select(row.alias("row"), F.col("new").isNull().alias(GONE)).select("row.*", GONE)


def opened(spark: SparkSession, base_dir: str, root: str | None = None) -> SnapshotStore:
    """The store at ``root`` or, by default, a new one in the shared work folder.

    An empty store starts with the file state and the migration history of ``base_dir``.
    """
    store = SnapshotStore(spark, root or run_dir(spark, "store"))
    if store.latest() is None:
        store.initialise(table_path(base_dir, "file_metadata"), history=table_path(base_dir, "migration_history"))
    return store


def _later(a: int | None, b: int | None) -> int | None:
    return max((w for w in (a, b) if w is not None), default=None)
