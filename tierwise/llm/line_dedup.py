"""Removal of lines that many documents repeat, over levelled runs of line hashes.

The store keeps what is known of every line as runs: Parquet tables sorted by
line hash. A new batch adds one run to the lowest level; when a level is full,
its runs are merged into one run of the next level, so that a hash is looked
up in few runs however many batches came before, and each is rewritten only
once per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.shared import materialised
from tierwise.session import run_dir

BLANKS = " \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
FANOUT = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: their text without blanks at both ends, A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(BLANKS)), UPPER, LOWER)


class LineRuns:
    """Levelled sorted runs with, per line hash, the number of documents and the largest document id."""

    def __init__(self, spark: SparkSession, root: str, fanout: int = FANOUT):
        self.spark, self.root, self.fanout = spark, root.rstrip("/"), fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.root}/level-{level}/run-{self.written:06d}"
        self.written += 1
        rows.sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(
            F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(key_a, key_b, doc_id)``. A document's lines must all be in one batch."""
        held = lines.distinct().groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        self._write(held, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged([self.spark.read.parquet(p) for p in full]), level + 1)
            level += 1

    def table(self) -> DataFrame | None:
        """All that is known, one row per line hash."""
        runs = [self.spark.read.parquet(p) for level in self.levels for p in level]
        return self._merged(runs) if runs else None

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hash no run holds."""
        for path in (p for level in self.levels for p in level):
            lines = lines.join(self.spark.read.parquet(path).select(*KEY), KEY, "left_anti")
        return lines


def dedup_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                batches: int = BATCHES) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_dropped`` added.

    A line whose key has at least ``min_chars`` characters and occurs in at least ``min_documents``
    documents stays only in the largest ``doc_id`` that holds it. A null or empty text is one empty
    line; a text that loses all of its lines is empty. Rows that repeat a ``doc_id`` count as one
    document. Rows without ``doc_id`` are left as they are. Columns named ``n_lines`` and
    ``n_dropped`` are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_lines", "n_dropped")
    text = F.coalesce("text", F.lit(""))
    key = F.col("key")
    lines = materialised(
        documents.filter("doc_id is not null")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
        .select("doc_id", "text_hash", "at", line_key(F.col("line")).alias("key"))
        .filter(F.char_length(key) >= min_chars)
        .select("doc_id", "text_hash", "at", F.xxhash64(key).alias("key_a"), F.xxhash64(F.lit(1), key).alias("key_b"),
                F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")), "lines")
    runs = LineRuns(spark, run_dir(spark, "line-runs"))
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch).select(*KEY, "doc_id"))
    # Written, so that the join below reads both sides from plain shuffles, of which Spark splits the
    # partition of a very frequent line; it can't if one side is an aggregate.
    repeated = materialised(runs.table().filter(F.col("documents") >= min_documents), "repeated")
    dropped = (lines.join(repeated, KEY).filter(F.col("doc_id") < F.col("keeper"))
               .groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("_dropped"))
               .withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"}))
    split = F.split(text, "\n", -1)
    kept = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(split, lambda line, at: ~F.array_contains("_dropped", at)), "\n"))
    return documents.join(
        dropped, (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash")), "left").select(
        *(kept.alias("text") if c == "text" else F.col(c) for c in documents.columns),
        F.size(split).cast("long").alias("n_lines"), F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
