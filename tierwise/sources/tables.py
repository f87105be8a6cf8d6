"""Batch access to the engine's Parquet tables.

Every table is read with its declared schema (no inference), so a scan
prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tierwise.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet.

    Any other failure to read is an error: taking it for an empty table would repeat or lose rows.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``."""
    df.write.mode(mode).parquet(path)
