"""Tables and files that long jobs write to the session's shared work folder."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tierwise.session import run_dir

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialised(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    The lineage ends there: lost executors cost the tasks in flight, not the steps before.
    """
    spark, path = df.sparkSession, f"{run_dir(df.sparkSession, label)}/table"
    before = spark.conf.get(RELEASE, "false")
    spark.conf.set(RELEASE, "true")  # the table stands in for this query's shuffle files
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE, before)
    return spark.read.schema(df.schema).parquet(path)


def attempt_file(folder: str, suffix: str) -> str:
    """A new file name in ``folder`` for the running task attempt.

    Attempts never share a file, so one that is lost or runs twice leaves the others' files whole;
    which files count is what the tasks that succeeded have returned.
    """
    return f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}{suffix}"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
