"""How quality filters interact: what each of them removes in every order in which they could be applied.

The documents are read as a stream, some files at a time. Four filters judge a text by itself. The fifth
removes copies, and whether a text is the first of its kind can change with every later file. So a keyed
state holds the smallest id of every text: when a smaller one arrives, what was counted for the earlier
holder is taken back and counted again as a copy. All orders follow from the counts per set of failed filters.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tierwise.llm.shared import materialised
from tierwise.session import run_dir
from tierwise.sources.tables import read_if_there

FILTERS = "ABCDE"
COPY = 16   # the bit of filter E; A to D have 1, 2, 4 and 8
BATCHES = 4
BUCKET_TEXTS = 5_000
LAST = (1 << 63) - 1  # stands for a missing doc_id

_FAILED = r"""
    if(size(words) < 100, 1, 0)
    + if(100L * size(array_distinct(words)) < 80L * size(words), 2, 0)
    + if(100L * char_length(regexp_replace(text, '[^A-Z]+', '')) > 10L * char_length(text), 4, 0)
    + if(text rlike '[#$%&*|]', 8, 0)"""
_COMBINED = "bucket long, digest binary, failed int, part string, marks int, doc_id long, n long, n_least long"
_CHANGE = "part string, failed int, marks int, n long"
_HELD = ["digest", "failed", "part", "marks", "doc_id"]
# The state lies on the executors' disks, and each batch saves only what it has changed.
_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Space set aside in advance would exceed the state itself when there are many small partitions.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one text, part and marks as one row, so that a text with very many copies stays small."""
    keys = ["bucket", "digest", "failed", "part", "marks"]
    for frame in frames:
        frame["n_least"] = frame["doc_id"] == frame.groupby(keys)["doc_id"].transform("min")
        yield frame.groupby(keys, as_index=False).agg(
            doc_id=("doc_id", "min"), n=("doc_id", "size"), n_least=("n_least", "sum"))


def _hold(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count new rows as copies, all but those with the smallest id of their text; take earlier ones back.

    One state holds the texts of a bucket, so that they are handled in whole arrays.
    """
    new = pd.concat(frames, ignore_index=True)
    old = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new[[*_HELD, "n"]].head(0)
    known = pd.concat([old, new[[*_HELD, "n_least"]].rename(columns={"n_least": "n"})], ignore_index=True)
    least = known["doc_id"] == known.groupby("digest")["doc_id"].transform("min")
    held = known[least].groupby(_HELD, as_index=False)["n"].sum()
    table = pa.Table.from_pandas(held, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    moved = [new.assign(failed=new["failed"] | COPY)]
    for rows, sign in ((held, 1), (old, -1)):
        moved += [rows.assign(n=sign * rows["n"]), rows.assign(n=-sign * rows["n"], failed=rows["failed"] | COPY)]
    columns = ["part", "failed", "marks"]
    changes = pd.concat([rows[[*columns, "n"]] for rows in moved]).groupby(columns, as_index=False)["n"].sum()
    yield changes[changes["n"] != 0]


def _marks(labels: DataFrame) -> DataFrame:
    """Bit 1 for good documents and bit 2 for toxic ones; the others are left out."""
    bits = "max(if(quality = 1, 1, 0)) + max(if(toxic = 1, 2, 0)) as marks"
    return labels.filter("doc_id is not null and (quality = 1 or toxic = 1)").groupBy("doc_id").agg(F.expr(bits))


def _buckets(documents: DataFrame, path: str) -> int:
    """How many buckets share the texts: by the number of documents at first, and the same from then on."""
    known = read_if_there(documents.sparkSession, path, "buckets long").first()
    if known is None:
        found = documents.agg(F.expr(f"count(*) div {BUCKET_TEXTS} + 1").alias("buckets"))
        found.write.parquet(path)
        known = found.first()
    return known[0]


def count_failures(spark: SparkSession, path: str, labels: DataFrame, root: str | None = None) -> DataFrame:
    """``(part, failed, marks, n)``: documents by language, set of failed filters and marks.

    ``root`` keeps progress, state and counts: called again with it, only new files are read. By default
    it is a new folder in the shared work folder. The state lies on the executors' disks and is saved to ``root``.
    """
    root = root or run_dir(spark, "filter-audit")
    documents = spark.read.parquet(path)
    files = max(1, math.ceil(len(documents.inputFiles()) / BATCHES))
    buckets = _buckets(documents, f"{root}/buckets")
    marks = materialised(_marks(labels), "marks")
    pattern = f"{path[:-1]}[{path[-1]}]"  # a plain path would have to be a folder, not a single file
    facts = (spark.readStream.schema(documents.schema).option("maxFilesPerTrigger", files).parquet(pattern)
             .selectExpr("doc_id", "coalesce(lang, '') as part", "coalesce(text, '') as text")
             .selectExpr("*", r"regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+', 0) as words")
             .selectExpr("doc_id", "part", "unhex(sha2(text, 256)) as digest", f"{_FAILED} as failed")
             .join(marks, "doc_id", "left")
             .selectExpr(f"pmod(xxhash64(digest), {buckets}L) as bucket", "digest", "failed", "part", "coalesce(marks, 0) as marks", f"coalesce(doc_id, {LAST}) as doc_id"))
    changes = facts.mapInPandas(_combine, _COMBINED).groupBy("bucket").applyInPandasWithState(
        _hold, _CHANGE, "held binary", "append", GroupStateTimeout.NoTimeout)

    def add(batch: DataFrame, number: int) -> None:
        # A batch that runs again writes the same rows again; they are told apart by its number.
        batch.groupBy("part", "failed", "marks").agg(F.sum("n").alias("n")).withColumn("batch", F.lit(number)).coalesce(
            1).write.mode("append").parquet(f"{root}/counts")

    before = {name: spark.conf.get(name, None) for name in _STORE}
    for name, value in _STORE.items():
        spark.conf.set(name, value)
    try:
        changes.writeStream.foreachBatch(add).trigger(availableNow=True).option(
            "checkpointLocation", f"{root}/progress").start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    counts = read_if_there(spark, f"{root}/counts", f"{_CHANGE}, batch int")
    return counts.distinct().groupBy("part", "failed", "marks").agg(F.sum("n").alias("n")).filter("n > 0")


def _steps() -> str:
    """Every step of every order: its filter's bit and those of the filters before it."""
    bit = {name: 1 << k for k, name in enumerate(FILTERS)}
    return json.dumps([{"filter_order": "".join(order), "step": k + 1, "bit": bit[name],
                        "earlier": sum(bit[other] for other in order[:k])}
                       for order in permutations(FILTERS) for k, name in enumerate(order)])


def interactions(counts: DataFrame) -> DataFrame:
    """What every filter does at every place in every order, from the counts of :func:`count_failures`.

    One row per ``part``, ``filter_order`` and ``step``, with documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter, but gone before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed and so labelled), and ``shapley``: what its filter removes,
    summed over all orders.
    """
    steps = F.from_json(F.lit(_steps()), "array<struct<filter_order: string, step: int, bit: int, earlier: int>>")
    each = counts.select("*", F.inline(steps))
    removed = "failed & bit != 0 and failed & earlier = 0"
    orders = math.factorial(len(FILTERS))
    sums = {
        "kept": "failed & (bit | earlier) = 0",
        "removed": removed,
        "redundant": "failed & bit != 0 and failed & earlier != 0",
        "unique_fails": "failed = bit",
        "good_lost": f"{removed} and marks & 1 != 0",
        "toxic_lost": f"{removed} and marks & 2 != 0",
    }
    # A document that fails k filters is removed by each of them in one k-th of all orders.
    shapley = f"sum(if(failed & bit != 0, n * {orders} div bit_count(failed), 0L)) as shapley"
    return each.groupBy("part", "filter_order", "step").agg(
        *(F.expr(f"sum(if({rule}, n, 0L)) as {name}") for name, rule in sums.items()), F.expr(shapley))


def audit(spark: SparkSession, path: str, labels: DataFrame, root: str | None = None) -> DataFrame:
    """Audit the five filters over the documents at ``path``; the columns are those of :func:`interactions`.

    A: under 100 words. B: under 80 % of the words are distinct. C: over 10 % capital letters A-Z. D: holds one of
    ``#$%&*|``. E: the text of a document with a smaller ``doc_id``. A null text is empty and a null language
    is ``''``. A null ``doc_id`` counts as the largest and has no labels. Repeated rows count each, but a row is no
    copy of one with its own ``doc_id``. Of repeated labels, a 1 wins. Other columns of ``documents`` are not
    read. Without documents there are no rows.
    """
    return interactions(count_failures(spark, path, labels, root))
