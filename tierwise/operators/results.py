"""Merge the movers' outcomes back into the file state.

Results are applied one at a time in order of (completed_at, result_id). A
success in place resets its row; a success that gave the file a new inode
re-keys the row (the old row's path, score and creation time move to the new
inode, which may already exist); a failure counts an attempt and eventually
gives up. Chains (x -> y, later y -> z) follow from the order.

The sequential definition is evaluated set-based. Every result becomes one
or two *events* on the inodes it touches (``R`` reset in place, ``F``
failure, ``O`` the old inode of a re-key, ``I`` the new inode of a re-key).
Window functions over each inode's events tell whether the row exists
before each event and which re-key wrote it last; the values a re-key
carries over are then resolved by following those back-pointers with a few
joins (each round doubles the part of a chain that is covered). The final row of an inode
is an aggregate over the events of its last lifetime.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierwise.config import DEFAULT, TieringConfig
from tierwise.functions.columns import lit_ts
from tierwise.schemas import CORE_COLUMNS, METADATA_COLUMNS

RESET, FAIL, OUT, IN = "R", "F", "O", "I"


def distinct_results(results: DataFrame) -> DataFrame:
    """One row per result_id: rows equal in result_id are resends."""
    return results.dropDuplicates(["result_id"])


def _order_key() -> Column:
    return F.struct(F.col("t"), F.col("rid"))


def result_events(results: DataFrame, kinds: str = "RFOI") -> DataFrame:
    """The events of each distinct result, restricted to ``kinds``."""
    r = distinct_results(results)
    ok = F.col("success") == F.lit(True)
    same = ok & (F.col("new_inode") == F.col("old_inode"))
    moved = ok & F.col("new_inode").isNotNull() & (F.col("new_inode") != F.col("old_inode"))
    failed = F.col("success") == F.lit(False)
    base = [F.col("completed_at").alias("t"), F.col("result_id").alias("rid"), "target_pool",
            F.col("last_access").alias("la"), F.col("path").alias("res_path")]
    parts = []
    if RESET in kinds:
        parts.append(r.filter(same).select(F.col("old_inode").alias("inode"), F.lit(RESET).alias("kind"), *base,
                                           F.lit(None).cast("long").alias("other")))
    if FAIL in kinds:
        parts.append(r.filter(failed).select(F.col("old_inode").alias("inode"), F.lit(FAIL).alias("kind"), *base,
                                             F.lit(None).cast("long").alias("other")))
    if OUT in kinds:
        parts.append(r.filter(moved).select(F.col("old_inode").alias("inode"), F.lit(OUT).alias("kind"), *base,
                                            F.col("new_inode").alias("other")))
    if IN in kinds:
        parts.append(r.filter(moved).select(F.col("new_inode").alias("inode"), F.lit(IN).alias("kind"), *base,
                                            F.col("old_inode").alias("other")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sequence(events: DataFrame, state: DataFrame) -> DataFrame:
    """Adds existence before each event, the previous re-key on the inode and lifetime numbers."""
    present = state.select("inode", F.lit(True).alias("alive0"))
    e = events.join(present, "inode", "left").withColumn("alive0", F.coalesce("alive0", F.lit(False)))
    w = Window.partitionBy("inode").orderBy("t", "rid")
    io = F.col("kind").isin(IN, OUT)
    prev_io = F.last(F.when(io, F.struct(F.col("kind").alias("k"), F.col("rid").alias("r"))), ignorenulls=True) \
        .over(w.rowsBetween(Window.unboundedPreceding, -1))
    e = e.withColumn("prev_io", prev_io)
    alive_before = F.when(F.col("prev_io").isNull(), F.col("alive0")).otherwise(F.col("prev_io.k") == IN)
    e = e.withColumn("alive_before", alive_before)
    e = e.withColumn("starts", (F.col("kind") == IN) & ~F.col("alive_before"))
    e = e.withColumn("life", F.sum(F.col("starts").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return e.withColumn("last_life", F.max("life").over(Window.partitionBy("inode")))


def _resolve(pending: DataFrame, done: DataFrame, ptr: str, cols: list[str]) -> DataFrame:
    """Follow ``ptr`` (a result id) from ``pending`` into ``done`` until every row is resolved.

    In each round a row takes the values of the row that it points at or, while that one waits
    itself, its pointer. So the distance covered doubles, and rounds grow with the logarithm of
    the longest chain.
    """
    resolved, pending = done, pending.checkpoint(eager=True)
    while not pending.isEmpty():
        values = resolved.select(F.col("rid").alias(ptr), F.struct(*cols).alias("_values"))
        onward = pending.select(F.col("rid").alias(ptr), F.col(ptr).alias("_next"))
        step = pending.join(values, ptr, "left").join(onward, ptr, "left").select(
            "rid", "_values", F.col("_next").alias(ptr)).checkpoint(eager=True)
        if not step.filter(F.col("_values").isNull() & F.col(ptr).isNull()).isEmpty():
            raise ValueError("some migration results refer to no earlier result")
        resolved = resolved.unionByName(step.filter("_values is not null").select("rid", "_values.*"))
        pending = step.filter("_values is null").select("rid", ptr)
    return resolved


def _rekey_values(seq: DataFrame, state: DataFrame) -> DataFrame:
    """Path, score and creation time written by each re-key event (kind ``I``)."""
    init = state.select(F.col("inode").alias("_i"), F.col("path").alias("_ipath"),
                        F.col("score").alias("_iscore"), F.col("creation_time").alias("_icre"))
    outs = seq.filter(F.col("kind") == OUT).select(
        "rid", F.col("inode").alias("a"), F.col("alive_before").alias("a_alive"),
        F.col("prev_io.k").alias("a_prev_k"), F.col("prev_io.r").alias("a_prev_r"))
    ins = seq.filter(F.col("kind") == IN).select(
        "rid", "t", F.col("inode").alias("b"), "res_path", F.col("alive_before").alias("b_alive"),
        F.col("prev_io.r").alias("b_prev_r"))
    j = ins.join(outs, "rid", "left")
    src_event = F.col("a_alive") & (F.col("a_prev_k") == IN)
    src_initial = F.col("a_alive") & F.col("a_prev_k").isNull()
    j = (j.withColumn("src_r", F.when(src_event, F.col("a_prev_r")))
         .withColumn("path_r", F.when(F.col("b_alive"), F.col("b_prev_r")).when(~F.col("b_alive") & src_event,
                                                                                 F.col("a_prev_r"))))
    a_init = init.select(F.col("_i").alias("a"), F.col("_ipath").alias("a_path"), F.col("_iscore").alias("a_score"),
                         F.col("_icre").alias("a_cre"))
    b_init = init.select(F.col("_i").alias("b"), F.col("_ipath").alias("b_path"))
    j = j.join(a_init, "a", "left").join(b_init, "b", "left").checkpoint(eager=True)
    # score and creation time follow the old inode's lineage
    terminal_sc = j.filter(F.col("src_r").isNull()).select(
        "rid", F.coalesce(F.when(src_initial, F.col("a_score")), F.lit(0.0)).alias("score"),
        F.coalesce(F.when(src_initial, F.col("a_cre")), F.col("t")).alias("creation_time"))
    scores = _resolve(j.filter(F.col("src_r").isNotNull()).select("rid", "src_r"), terminal_sc, "src_r",
                      ["score", "creation_time"])
    # the path follows the new inode's own lineage if it exists, else the old one's
    own_path = (F.when(F.col("b_alive"), F.col("b_path"))
                .otherwise(F.coalesce(F.when(src_initial, F.col("a_path")), F.col("res_path"))))
    terminal_p = j.filter(F.col("path_r").isNull()).select("rid", own_path.alias("path"))
    paths = _resolve(j.filter(F.col("path_r").isNotNull()).select("rid", "path_r"), terminal_p, "path_r", ["path"])
    return scores.join(paths, "rid")


def apply_results(state: DataFrame, results: DataFrame, kinds: str = "RFOI",
                  cfg: TieringConfig = DEFAULT) -> DataFrame:
    """The state after applying the results' events of ``kinds`` in order."""
    cols = [c for c in METADATA_COLUMNS if c in state.columns]
    # The event sequence is read by every resolution round: materialise it
    # once (it has one or two rows per result, never the whole state).
    seq = _sequence(result_events(results, kinds), state).checkpoint(eager=True)
    values = _rekey_values(seq, state) if IN in kinds else None
    last = seq.filter(F.col("life") == F.col("last_life"))
    key = _order_key()
    kind = F.col("kind")
    agg = last.groupBy("inode").agg(
        F.max(F.when(kind == IN, key)).alias("last_in"),
        F.max(F.when(kind.isin(IN, RESET), F.struct("t", "rid", "target_pool", "la"))).alias("last_pr"),
        F.max(F.when(kind.isin(IN, RESET, FAIL), F.struct("t", "rid", "kind"))).alias("last_flag"),
        F.count_if(kind == FAIL).alias("n_fail"),
        F.max(F.when(kind == FAIL, F.col("t"))).alias("last_fail"),
        F.max(F.when(F.col("starts"), F.col("rid"))).alias("start_rid"))
    ends = seq.groupBy("inode").agg(F.max(F.when(kind.isin(IN, OUT), F.struct("t", "rid", "kind"))).alias("last_io"))
    agg = agg.join(ends, "inode", "full_outer")
    if values is not None:
        agg = agg.join(values.select(F.col("rid").alias("_in_rid"), F.col("path").alias("in_path"),
                                     F.col("score").alias("in_score"), F.col("creation_time").alias("in_cre")),
                       F.col("last_in.rid") == F.col("_in_rid"), "left")
    else:
        agg = agg.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                [("in_path", "string"), ("in_score", "double"), ("in_cre", "timestamp")]])
    s = state.alias("s")
    j = s.join(agg.alias("g"), F.col("s.inode") == F.col("g.inode"), "full_outer")
    exists = F.col("s.inode").isNotNull()
    alive = F.when(F.col("last_io").isNull(), exists).otherwise(F.col("last_io.kind") == IN)
    first_life = F.col("start_rid").isNull() & exists
    has_in = F.col("last_in").isNotNull()
    has_pr = F.col("last_pr").isNotNull()
    base_attempts = F.when(first_life, F.col("s.migration_attempts")) if "migration_attempts" in cols \
        else F.lit(None).cast("int")
    n_fail = F.coalesce(F.col("n_fail"), F.lit(0))
    give_up = base_attempts + n_fail - 1 >= F.lit(cfg.max_attempts_before_give_up)
    flag_kind = F.col("last_flag.kind")

    def keep(c: str, default=None) -> Column:
        if c not in cols:
            return F.lit(None)
        return F.when(first_life, F.col(f"s.{c}"))

    new = {
        "inode": F.coalesce(F.col("s.inode"), F.col("g.inode")),
        "path": F.when(has_in, F.col("in_path")).otherwise(F.col("s.path")),
        "current_pool": F.when(has_pr, F.col("last_pr.target_pool")).otherwise(F.col("s.current_pool")),
        "target_pool": F.when(has_pr, F.lit(None).cast("string")).otherwise(F.col("s.target_pool")),
        "last_access": F.when(has_pr, F.col("last_pr.la")).otherwise(F.col("s.last_access")),
        "needs_migration": (F.when(F.col("last_flag").isNull(), F.col("s.needs_migration"))
                            .when(flag_kind == FAIL, F.when(base_attempts.isNull(), F.lit(True)).otherwise(~give_up))
                            .otherwise(F.lit(False))),
        "access_freq": F.when(has_pr, F.lit(0)).otherwise(F.col("s.access_freq")),
        "score": F.when(has_in, F.col("in_score")).otherwise(F.col("s.score")),
        "creation_time": F.when(has_in, F.col("in_cre")).otherwise(F.col("s.creation_time")),
        "last_evaluation_time": F.when(has_pr, F.col("last_pr.t")).otherwise(F.col("s.last_evaluation_time")),
        "need_eval": F.when(has_pr, F.lit(False)).otherwise(F.col("s.need_eval")),
        "size_bytes": keep("size_bytes"),
        "migration_attempts": base_attempts + n_fail,
        "last_migration_attempt": F.when(F.col("n_fail") > 0, F.col("last_fail")).otherwise(
            keep("last_migration_attempt")),
        "updated_at": keep("updated_at"),
    }
    types = dict(state.dtypes)
    return j.filter(alive).select(*[new[c].cast(types[c]).alias(c) for c in cols])


def reset_in_place_doc_variant(state: DataFrame, results: DataFrame) -> DataFrame:
    """In-place successes reset the row with score 0, keeping its evaluation time."""
    r = distinct_results(results).filter((F.col("success") == F.lit(True)) & (F.col("new_inode") == F.col("old_inode")))
    last = r.groupBy(F.col("old_inode").alias("inode")).agg(
        F.max(F.struct("completed_at", "result_id", "target_pool", "last_access")).alias("m"))
    j = state.join(last, "inode", "left")
    hit = F.col("m").isNotNull()
    return j.withColumns({
        "current_pool": F.when(hit, F.col("m.target_pool")).otherwise(F.col("current_pool")),
        "target_pool": F.when(hit, F.lit(None).cast("string")).otherwise(F.col("target_pool")),
        "needs_migration": F.when(hit, F.lit(False)).otherwise(F.col("needs_migration")),
        "access_freq": F.when(hit, F.lit(0)).otherwise(F.col("access_freq")),
        "score": F.when(hit, F.lit(0.0)).otherwise(F.col("score")),
        "last_access": F.when(hit, F.col("m.last_access")).otherwise(F.col("last_access")),
        "need_eval": F.when(hit, F.lit(False)).otherwise(F.col("need_eval")),
    }).select(*state.columns)


def _last_success_per_new_inode(results: DataFrame) -> DataFrame:
    r = distinct_results(results).filter((F.col("success") == F.lit(True)) & F.col("new_inode").isNotNull())
    return r.groupBy(F.col("new_inode").alias("inode")).agg(
        F.max(F.struct("completed_at", "result_id", "target_pool")).alias("m"))


def migration_complete(state: DataFrame, results: DataFrame) -> DataFrame:
    """Rows reported at their new inode: new pool, no target, unmarked."""
    j = state.join(_last_success_per_new_inode(results), "inode", "left")
    hit = F.col("m").isNotNull()
    return j.withColumns({
        "current_pool": F.when(hit, F.col("m.target_pool")).otherwise(F.col("current_pool")),
        "target_pool": F.when(hit, F.lit(None).cast("string")).otherwise(F.col("target_pool")),
        "needs_migration": F.when(hit, F.lit(False)).otherwise(F.col("needs_migration")),
    }).select(*state.columns)


def record_success(state: DataFrame, results: DataFrame) -> DataFrame:
    """Successes at their new inode: new pool, no target, unmarked, attempts reset, stamped."""
    j = state.join(_last_success_per_new_inode(results), "inode", "left")
    hit = F.col("m").isNotNull()
    return j.withColumns({
        "current_pool": F.when(hit, F.col("m.target_pool")).otherwise(F.col("current_pool")),
        "target_pool": F.when(hit, F.lit(None).cast("string")).otherwise(F.col("target_pool")),
        "needs_migration": F.when(hit, F.lit(False)).otherwise(F.col("needs_migration")),
        "migration_attempts": F.when(hit, F.lit(0)).otherwise(F.col("migration_attempts")),
        "last_migration_attempt": F.when(hit, F.col("m.completed_at")).otherwise(F.col("last_migration_attempt")),
    }).select(*state.columns)


def record_failure(state: DataFrame, results: DataFrame, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Failures on the old inode: count attempts, stamp, give up after the third."""
    f = distinct_results(results).filter(F.col("success") == F.lit(False))
    per = f.groupBy(F.col("old_inode").alias("inode")).agg(F.count(F.lit(1)).alias("_k"),
                                                            F.max("completed_at").alias("_last"))
    j = state.join(per, "inode", "left")
    hit = F.col("_k").isNotNull()
    a0 = F.col("migration_attempts")
    mark = F.when(a0.isNull(), F.lit(True)).otherwise(~(a0 + F.col("_k") - 1 >= cfg.max_attempts_before_give_up))
    return j.withColumns({
        "migration_attempts": F.when(hit, a0 + F.col("_k")).otherwise(a0),
        "last_migration_attempt": F.when(hit, F.col("_last")).otherwise(F.col("last_migration_attempt")),
        "needs_migration": F.when(hit, mark).otherwise(F.col("needs_migration")),
    }).select(*state.columns)


def close_history(history: DataFrame, results: DataFrame) -> DataFrame:
    """The first result of each old inode closes all its open pending history rows."""
    first = distinct_results(results).groupBy(F.col("old_inode").alias("inode")).agg(
        F.min(F.struct("completed_at", "result_id", "success", "duration_ms", "error")).alias("f"))
    j = history.join(first, "inode", "left")
    hit = F.col("f").isNotNull() & (F.col("status") == "pending") & F.col("completed_at").isNull()
    ok = F.col("f.success")
    return j.withColumns({
        "status": F.when(hit, F.when(ok, F.lit("success")).otherwise(F.lit("failed"))).otherwise(F.col("status")),
        "completed_at": F.when(hit, F.col("f.completed_at")).otherwise(F.col("completed_at")),
        "duration_ms": F.when(hit & ok, F.col("f.duration_ms")).otherwise(F.col("duration_ms")),
        "error_message": F.when(hit & ~ok, F.col("f.error")).otherwise(F.col("error_message")),
    }).select(*history.columns)


def failures_requeued(state: DataFrame, results: DataFrame) -> DataFrame:
    """Queued files with failed results: failure count and the latest error."""
    f = distinct_results(results).filter(F.col("success") == F.lit(False))
    per = f.groupBy(F.col("old_inode").alias("inode")).agg(
        F.count(F.lit(1)).alias("failures"), F.max(F.struct("completed_at", "result_id", "error")).alias("m"))
    queued = state.filter(F.coalesce(F.col("needs_migration") == F.lit(True), F.lit(False))).select("inode")
    return per.join(queued, "inode").select("inode", "failures", F.col("m.error").alias("last_error"),
                                            F.col("m.completed_at").alias("last_failed_at"))


def insert_if_absent(state: DataFrame, results: DataFrame) -> DataFrame:
    """New rows for re-keyed inodes that have no state row yet (latest result wins)."""
    r = distinct_results(results).filter((F.col("success") == F.lit(True)) & F.col("new_inode").isNotNull()
                                         & (F.col("new_inode") != F.col("old_inode")))
    last = r.groupBy(F.col("new_inode").alias("inode")).agg(
        F.max(F.struct("completed_at", "result_id", "path", "target_pool", "last_access")).alias("m"))
    absent = last.join(state.select("inode"), "inode", "left_anti")
    null = F.lit(None)
    return absent.select(
        "inode", F.col("m.path").alias("path"), F.col("m.target_pool").alias("current_pool"),
        null.cast("string").alias("target_pool"), F.col("m.last_access").alias("last_access"),
        F.lit(False).alias("needs_migration"), F.lit(0).alias("access_freq"), F.lit(0.0).alias("score"),
        null.cast("timestamp").alias("creation_time"), null.cast("timestamp").alias("last_evaluation_time"),
        null.cast("boolean").alias("need_eval"))


def stamp_updated(before: DataFrame, after: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per row of ``after``: changed (new, or any column differs null-safely) and its updated_at."""
    cmp = [c for c in after.columns if c not in ("inode", "updated_at")]
    b = before.select("inode", *[F.col(c).alias(f"_b_{c}") for c in cmp + ["updated_at"]])
    j = after.join(b, "inode", "left")
    is_new = F.col("_b_updated_at").isNull() & F.col(f"_b_{cmp[0]}").isNull()
    same = F.lit(True)
    for c in cmp:
        same = same & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    present = F.col("_b_path").isNotNull()
    changed = ~present | ~same
    return j.select("inode", changed.alias("changed"),
                    F.when(changed, lit_ts(now)).otherwise(F.col("_b_updated_at")).alias("updated_at"))


def durations(results: DataFrame) -> DataFrame:
    """Elapsed whole milliseconds of each migration next to the reported duration."""
    r = distinct_results(results)
    elapsed = F.expr("(unix_micros(completed_at) - unix_micros(started_at)) div 1000")
    return r.select("result_id", "success", elapsed.alias("elapsed_ms"), F.col("duration_ms").alias("reported_ms"))


def running_totals(results: DataFrame, bucket_us: int = 3_600_000_000) -> DataFrame:
    """Per result, its worker's migrated and failed totals up to and including it.

    Running counts per worker are computed in two levels so that no window
    holds a whole worker's history: counts per (worker, time bucket) are
    prefix-summed over buckets (a small table), and each bucket numbers its
    own rows, shifted by that prefix.
    """
    r = distinct_results(results).withColumn(
        "_b", F.expr(f"unix_micros(completed_at) div {int(bucket_us)}"))
    ok = F.col("success") == F.lit(True)
    bad = F.col("success") == F.lit(False)
    per = r.groupBy("worker_id", "_b").agg(F.count_if(ok).alias("_ok"), F.count_if(bad).alias("_bad"))
    wb = Window.partitionBy("worker_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offs = per.select("worker_id", "_b", F.coalesce(F.sum("_ok").over(wb), F.lit(0)).alias("_ok0"),
                      F.coalesce(F.sum("_bad").over(wb), F.lit(0)).alias("_bad0"))
    wi = Window.partitionBy("worker_id", "_b").orderBy("completed_at", "result_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    inner = r.select("result_id", "worker_id", "completed_at", "_b",
                     F.sum(ok.cast("long")).over(wi).alias("_ok_in"), F.sum(bad.cast("long")).over(wi).alias("_bad_in"))
    return inner.join(offs, ["worker_id", "_b"]).select(
        "result_id", "worker_id", "completed_at", (F.col("_ok0") + F.col("_ok_in")).cast("bigint").alias("migrated_total"),
        (F.col("_bad0") + F.col("_bad_in")).cast("bigint").alias("failed_total"))


def core(df: DataFrame) -> DataFrame:
    return df.select(*CORE_COLUMNS)
