"""Fold the access log into the per-inode file state.

One fold is, in order: roll the clean log up per inode, upsert the rollup
into the state, cancel queued migrations of files that were accessed
again, keep one row per path, and evaluate the files whose evaluation is
due. The statements of the original sequential cycle are fused into
projections. The wide log rows never cross the network: the rollup
combines time bounds and latest paths map-side and shuffles only
(inode, id) pairs for the distinct count; the state is exchanged by inode
for the upsert and only (path, last_access, inode) triples by path for the
duplicate cleanup.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.config import DEFAULT, TieringConfig
from tierwise.functions.columns import age_us, is_hidden_path, lit_ts, long_of_key, score_of, time_long_key
from tierwise.schemas import CORE_COLUMNS, EXTENDED_COLUMNS
from tierwise.session import shared_dir


def distinct_log(log: DataFrame) -> DataFrame:
    """One row per id: rows equal in id are exact copies of one append.

    ``distinct`` over whole rows is a hash aggregate keyed on the row and
    returns the same rows as de-duplicating on id alone.
    """
    return log.distinct()


def foldable(log: DataFrame) -> DataFrame:
    """Log rows the fold counts: no root traffic, no hidden base names (copies kept)."""
    return log.filter((F.col("uid") != 0) & ~is_hidden_path("path"))


def clean_log(log: DataFrame) -> DataFrame:
    """The foldable log: distinct ids, no root traffic, no hidden base names."""
    return foldable(distinct_log(log))


def latest_path(log: DataFrame) -> DataFrame:
    """Per inode, the path, time and id of its latest row by (access_time, id).

    Computed as a grouped ``max`` over a struct, so partial aggregation
    collapses a busy inode on the map side before the shuffle; repeated
    rows do not change a maximum, so no de-duplication is needed.
    """
    latest = F.max(F.struct("access_time", "id", "path")).alias("m")
    return (log.groupBy("inode").agg(latest)
            .select("inode", F.col("m.path").alias("path"),
                    F.col("m.access_time").alias("access_time"), F.col("m.id").alias("id")))


def halved_frequency(count: Column) -> Column:
    """Access frequency of a batch: ``greatest(1, rows div 2)`` as an int."""
    return F.greatest(F.lit(1), F.floor(count / 2)).cast("int")


def inode_rollup(rows: DataFrame) -> DataFrame:
    """Per inode: latest path, first/last access, distinct-id count and halved frequency.

    ``rows`` may still contain exact copies. Time bounds and the latest
    path are unaffected by copies and are combined map-side, so the wide
    rows never cross the network; only (inode, id) pairs are shuffled to
    count distinct ids. Both sides end hash-partitioned by inode, so their
    join adds no exchange.
    """
    bounds = rows.groupBy("inode").agg(F.max(F.struct("access_time", "id", "path")).alias("m"),
                                       F.min("access_time").alias("first_access"))
    counts = rows.select("inode", "id").distinct().groupBy("inode").agg(F.count(F.lit(1)).alias("accesses"))
    return (bounds.join(counts, "inode")
            .select("inode", F.col("m.path").alias("path"), "first_access",
                    F.col("m.access_time").alias("last_access"), "accesses",
                    halved_frequency(F.col("accesses")).alias("freq")))


def upsert(state: DataFrame, rollup: DataFrame, monotonic_last_access: bool = False,
           cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Merge a rollup into the state; adds boolean ``in_log``.

    New inodes get the defaults of a fresh file in the fast pool; known
    inodes take the latest path and last access and add the frequency
    (a null frequency stays null). With ``monotonic_last_access`` a late
    batch never moves last access backwards.

    A column ``kept`` of both inputs is true in the result if it is in either.
    """
    s = state.alias("s")
    r = rollup.select(F.col("inode").alias("r_inode"), F.col("path").alias("r_path"),
                      F.col("first_access").alias("r_first"), F.col("last_access").alias("r_last"),
                      F.col("freq").alias("r_freq"), *(c for c in rollup.columns if c == "kept")).alias("r")
    joined = s.join(r, F.col("s.inode") == F.col("r_inode"), "full_outer")
    is_new = F.col("s.inode").isNull()
    in_log = F.col("r_inode").isNotNull()
    if monotonic_last_access:
        new_last = F.greatest(F.col("s.last_access"), F.col("r_last"))
    else:
        new_last = F.col("r_last")

    def pick(name: str, when_new: Column, when_logged: Column | None = None) -> Column:
        known = F.col(f"s.{name}")
        value = F.when(is_new, when_new)
        if when_logged is not None:
            value = value.when(in_log, when_logged)
        return value.otherwise(known).alias(name)

    null = F.lit(None)
    cols = [
        F.coalesce(F.col("s.inode"), F.col("r_inode")).alias("inode"),
        pick("path", F.col("r_path"), F.col("r_path")),
        pick("current_pool", F.lit(cfg.data_pool)),
        pick("target_pool", null.cast("string")),
        pick("last_access", F.col("r_last"), new_last),
        pick("needs_migration", F.lit(False)),
        pick("access_freq", F.col("r_freq"), F.col("s.access_freq") + F.col("r_freq")),
        pick("score", F.lit(0.0)),
        pick("creation_time", F.col("r_first")),
        pick("last_evaluation_time", null.cast("timestamp")),
        pick("need_eval", F.lit(False)),
    ]
    extra = [c for c in EXTENDED_COLUMNS if c in state.columns]
    types = dict(state.dtypes)
    cols += [pick(c, null.cast(types[c])) for c in extra]
    if "kept" in rollup.columns:
        cols.append(F.coalesce("s.kept", "r.kept", F.lit(False)).alias("kept"))
    return joined.select(*cols, in_log.alias("in_log"))


def cancel_flag() -> Column:
    """A queued file that has accesses again."""
    return F.coalesce((F.col("needs_migration") == F.lit(True)) & (F.col("access_freq") > 0),
                      F.lit(False))


def cancel(state: DataFrame, now: _dt.datetime, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Unmark and score queued files that were accessed again; adds ``cancelled``.

    The access frequency is kept, so those accesses count once more at the
    next evaluation.
    """
    c = cancel_flag()
    now_c = lit_ts(now)
    return state.withColumn("cancelled", c).withColumns({
        "needs_migration": F.when(c, F.lit(False)).otherwise(F.col("needs_migration")),
        "target_pool": F.when(c, F.lit(None).cast("string")).otherwise(F.col("target_pool")),
        "score": F.when(c, score_of("access_freq", cfg.score_weight)).otherwise(F.col("score")),
        "last_evaluation_time": F.when(c, now_c).otherwise(F.col("last_evaluation_time")),
        "need_eval": F.when(c, F.lit(True)).otherwise(F.col("need_eval")),
    })


def path_winners(state: DataFrame) -> DataFrame:
    """Inode kept for each path: the greatest (last_access, inode).

    Aggregates only one packed key per row, so the wide state rows are not
    shuffled by path, the aggregate is hash-based, and a path claimed by
    very many inodes is combined map-side.
    """
    return (state.groupBy("path").agg(F.max(time_long_key("last_access", "inode")).alias("w"))
            .select(long_of_key("w").alias("inode")))


def upsert_marked(state: DataFrame, rollup: DataFrame, monotonic_last_access: bool = False,
                  cfg: TieringConfig = DEFAULT) -> DataFrame:
    """``upsert`` with ``kept``: whether the row wins its path.

    The winners are joined to both inputs, which stay partitioned by inode. An outer join doesn't, so joining
    them to its result would shuffle the wide state rows again.
    """
    winners = path_winners(upsert(state, rollup, monotonic_last_access, cfg)).withColumn("kept", F.lit(True))
    return upsert(state.join(winners, "inode", "left"), rollup.join(winners, "inode", "left"), monotonic_last_access, cfg)


def cleanup_duplicate_paths(state: DataFrame) -> DataFrame:
    """Keep one row per byte-exact path: the most recently accessed."""
    return state.join(path_winners(state), "inode", "left_semi")


def due_flag(now: _dt.datetime, cfg: TieringConfig = DEFAULT) -> Column:
    """Unmarked rows whose evaluation is due under their pool's rule."""
    age = age_us(now, F.coalesce(F.col("last_evaluation_time"), F.col("creation_time")))
    aged = age >= F.lit(cfg.eval_window_us)
    freq = F.col("access_freq")
    pool = F.col("current_pool")
    rule = (F.when(pool == cfg.data_pool, aged)
            .when(pool == cfg.warm_pool, (freq > 0) | ((freq == 0) & aged))
            .when(pool == cfg.cold_pool, freq > 0)
            .otherwise(F.lit(False)))
    return F.coalesce((F.col("needs_migration") == F.lit(False)) & rule, F.lit(False))


def evaluate(state: DataFrame, now: _dt.datetime, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Score due files and reset their frequency; adds ``evaluated``."""
    e = due_flag(now, cfg)
    return state.withColumn("evaluated", e).withColumns({
        "score": F.when(e, score_of("access_freq", cfg.score_weight)).otherwise(F.col("score")),
        "access_freq": F.when(e, F.lit(0)).otherwise(F.col("access_freq")),
        "last_evaluation_time": F.when(e, lit_ts(now)).otherwise(F.col("last_evaluation_time")),
        "need_eval": F.when(e, F.lit(True)).otherwise(F.col("need_eval")),
    })


@dataclass
class FoldOutcome:
    """Result of one fold: the flagged rows and views over them."""

    flagged: DataFrame
    columns: list

    @property
    def state(self) -> DataFrame:
        """The new state: path winners, original columns only."""
        return self.flagged.filter("kept").select(*self.columns)

    @property
    def touched(self) -> DataFrame:
        """All rows, with ``changed`` for those that the fold changed and ``gone`` for those it dropped."""
        gone = ~F.col("kept")
        return self.flagged.select(*self.columns, gone.alias("gone"), (
            gone | F.col("in_log") | F.col("cancelled") | F.col("evaluated")).alias("changed"))

    def summary(self, cfg: TieringConfig = DEFAULT) -> DataFrame:
        """One row of counts reported by the fold."""
        kept = F.col("kept")
        ev = kept & F.col("evaluated")
        pool = F.col("current_pool")
        return self.flagged.agg(
            F.count_if(F.col("in_log")).alias("upserted"),
            F.count_if(F.col("cancelled")).alias("cancelled"),
            F.count_if(~kept).alias("duplicates_removed"),
            F.count_if(ev & (pool == cfg.data_pool)).alias("evaluated_data"),
            F.count_if(ev & (pool == cfg.warm_pool)).alias("evaluated_warm"),
            F.count_if(ev & (pool == cfg.cold_pool)).alias("evaluated_cold"))


def fold(log: DataFrame, state: DataFrame, now: _dt.datetime, cfg: TieringConfig = DEFAULT,
         monotonic_last_access: bool = False, log_is_clean: bool = False,
         materialise_rollup: bool = True) -> FoldOutcome:
    """One full fold of ``log`` into ``state`` at evaluation time ``now``.

    The merged state is read twice, once whole and once for the path
    winners, so a lazy rollup would scan and aggregate the log twice. With
    ``materialise_rollup`` the rollup (one slim row per logged inode) is
    checkpointed once into the session's shared folder: the log is read
    exactly once per fold and the lineage of the fold starts there.
    """
    columns = [c for c in CORE_COLUMNS + EXTENDED_COLUMNS if c in state.columns]
    rows = log if log_is_clean else foldable(log)
    rollup = inode_rollup(rows)
    if materialise_rollup:
        shared_dir(log.sparkSession)
        rollup = rollup.checkpoint(eager=True)
    merged = upsert_marked(state, rollup, monotonic_last_access, cfg)
    flagged = evaluate(cancel(merged, now, cfg), now, cfg)
    return FoldOutcome(flagged, columns)
