"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tierwise") -> SparkSession:
    """A local session with adaptive execution and UTC clock, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder (``spark.checkpoint.dir``).

    A local session that names none gets a new temporary folder, used from then on. A cluster has
    no such default: its executors would not see a folder of the driver's, so an error is raised.
    """
    context = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if current:
        return current
    if not re.match(r"local(\[|$)", context.master):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tierwise-"))
    return context.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared work folder for one job run."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
