"""Declared schemas of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _TS, _B, _D, _BIN = (
    T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(),
    T.BooleanType(), T.DoubleType(), T.BinaryType())


def _schema(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ACCESS_LOG = _schema(("id", _L), ("uid", _I), ("inode", _L), ("path", _S), ("access_time", _TS))

ACCESS_EVENTS = _schema(
    ("event_id", _L), ("host", _S), ("ts_ns", _L), ("pid", _I), ("uid", _I),
    ("inode", _L), ("name", _BIN), ("received_at", _TS))

NAMESPACE = _schema(("inode", _L), ("abs_path", _S), ("scanned_at", _TS))

DELETE_EVENTS = _schema(
    ("event_id", _L), ("syscall", _S), ("host", _S), ("pid", _I), ("uid", _I),
    ("raw_path", _S), ("deleted_at", _TS))

# The core state columns, in order.
CORE_COLUMNS = [
    "inode", "path", "current_pool", "target_pool", "last_access", "needs_migration",
    "access_freq", "score", "creation_time", "last_evaluation_time", "need_eval"]
# Columns used by the migration bookkeeping.
EXTENDED_COLUMNS = ["size_bytes", "migration_attempts", "last_migration_attempt", "updated_at"]
METADATA_COLUMNS = CORE_COLUMNS + EXTENDED_COLUMNS

FILE_METADATA = _schema(
    ("inode", _L), ("path", _S), ("current_pool", _S), ("target_pool", _S),
    ("last_access", _TS), ("needs_migration", _B), ("access_freq", _I), ("score", _D),
    ("creation_time", _TS), ("last_evaluation_time", _TS), ("need_eval", _B),
    ("size_bytes", _L), ("migration_attempts", _I), ("last_migration_attempt", _TS),
    ("updated_at", _TS))

MIGRATION_RESULTS = _schema(
    ("result_id", _L), ("worker_id", _S), ("success", _B), ("old_inode", _L),
    ("new_inode", _L), ("path", _S), ("target_pool", _S), ("last_access", _TS),
    ("duration_ms", _I), ("error", _S), ("started_at", _TS), ("completed_at", _TS))

MIGRATION_HISTORY = _schema(
    ("history_id", _L), ("inode", _L), ("status", _S), ("target_pool", _S),
    ("worker_id", _S), ("started_at", _TS), ("completed_at", _TS),
    ("error_message", _S), ("duration_ms", _I))

MIGRATION_CLAIMS = _schema(
    ("claim_id", _L), ("inode", _L), ("worker_id", _S), ("claimed_at", _TS),
    ("lease_until", _TS))

STORAGE_POOLS = _schema(("pool_name", _S), ("tier", _S), ("tier_rank", _I), ("description", _S))

POOL_STATISTICS = _schema(
    ("pool_name", _S), ("file_count", _L), ("total_bytes", _L),
    ("avg_age_minutes", _D), ("as_of", _TS))

TABLES = {
    "access_log": ACCESS_LOG,
    "access_events": ACCESS_EVENTS,
    "namespace": NAMESPACE,
    "delete_events": DELETE_EVENTS,
    "file_metadata": FILE_METADATA,
    "migration_results": MIGRATION_RESULTS,
    "migration_history": MIGRATION_HISTORY,
    "migration_claims": MIGRATION_CLAIMS,
    "storage_pools": STORAGE_POOLS,
}
