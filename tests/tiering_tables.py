"""What the tests share: the sample tables, a DuckDB view of them, and comparison of rows."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

TABLE_NAMES = ["access_log", "access_events", "namespace", "delete_events", "file_metadata",
               "migration_results", "migration_history", "migration_claims", "storage_pools"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base_dir`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows) -> list:
    """Rows as a sorted multiset of normalised tuples."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
