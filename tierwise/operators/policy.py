"""Tiering policies over the file state.

Every rule of a policy tests the current pool and disjoint ranges and never
changes the pool, so the sequence of set-based updates of one policy run
collapses into one ``CASE`` over one scan. Each policy returns the new state
with an ``action`` label (null for untouched rows); summaries are global
``count_if`` aggregates over that labelled state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.config import DEFAULT, NORM_COLD, NORM_HOT, TieringConfig
from tierwise.functions.columns import age_us, tier_of

FREQUENCY_LABELS = ("data_to_warm", "warm_to_cold", "warm_to_data", "cold_to_warm")
TIME_LABELS = ("data_to_warm", "warm_to_cold", "warm_to_data", "cold_to_data")



def _is_false(col: str) -> Column:
    return F.coalesce(F.col(col) == F.lit(False), F.lit(False))


def _is_true(col: str) -> Column:
    return F.coalesce(F.col(col) == F.lit(True), F.lit(False))


def _target_case(targets: dict) -> Column:
    """``CASE action WHEN label THEN pool ... END`` for a label -> pool map."""
    expr = None
    for label, pool in targets.items():
        cond = F.col("action") == label
        expr = F.when(cond, F.lit(pool)) if expr is None else expr.when(cond, F.lit(pool))
    return expr


def frequency_action(cfg: TieringConfig = DEFAULT) -> Column:
    """Label of the frequency policy for each row (null if not eligible)."""
    eligible = _is_false("needs_migration") & _is_true("need_eval")
    pool, score = F.col("current_pool"), F.col("score")
    return (F.when(~eligible, F.lit(None).cast("string"))
            .when((pool == cfg.data_pool) & (score < cfg.hot_score), F.lit("data_to_warm"))
            .when((pool == cfg.warm_pool) & (score < cfg.cold_score), F.lit("warm_to_cold"))
            .when((pool == cfg.warm_pool) & (score >= cfg.hot_score), F.lit("warm_to_data"))
            .when((pool == cfg.cold_pool) & (score > 0), F.lit("cold_to_warm"))
            .when((pool == cfg.warm_pool) & (score >= cfg.cold_score) & (score < cfg.hot_score),
                  F.lit("stayed_warm"))
            .otherwise(F.lit("acknowledged")))


def frequency_policy(state: DataFrame, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Mark evaluated files by score and pool and acknowledge the rest.

    Eligible rows (unmarked and flagged for evaluation) all get
    ``need_eval`` false; the four transitions also get a target and the
    mark. Running it twice marks nothing more.
    """
    targets = {"data_to_warm": cfg.warm_pool, "warm_to_cold": cfg.cold_pool,
               "warm_to_data": cfg.data_pool, "cold_to_warm": cfg.warm_pool}
    out = state.withColumn("action", frequency_action(cfg))
    marked = F.coalesce(F.col("action").isin(list(targets)), F.lit(False))
    target = _target_case(targets)
    return out.withColumns({
        "target_pool": F.when(marked, target).otherwise(F.col("target_pool")),
        "needs_migration": F.when(marked, F.lit(True)).otherwise(F.col("needs_migration")),
        "need_eval": F.when(F.col("action").isNotNull(), F.lit(False)).otherwise(F.col("need_eval")),
    })


def time_action(now: _dt.datetime, cfg: TieringConfig = DEFAULT) -> Column:
    """Label of the recency policy for each row (null if unmarked)."""
    age = age_us(now, "last_access")
    recent = age <= F.lit(cfg.hot_window_us)
    idle = age > F.lit(cfg.hot_window_us)
    very_idle = age > F.lit(cfg.cold_window_us)
    pool = F.col("current_pool")
    return (F.when(~_is_false("needs_migration"), F.lit(None).cast("string"))
            .when((pool == cfg.cold_pool) & recent, F.lit("cold_to_data"))
            .when((pool == cfg.warm_pool) & recent, F.lit("warm_to_data"))
            .when((pool == cfg.data_pool) & idle, F.lit("data_to_warm"))
            .when((pool == cfg.warm_pool) & very_idle, F.lit("warm_to_cold")))


def time_policy(state: DataFrame, now: _dt.datetime, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Mark files by how long ago they were last accessed.

    Accessed within the hot window: warm and cold files go to data. Idle
    longer than the hot window: data goes to warm; longer than the cold
    window: warm goes to cold. Nothing but target and mark change.
    """
    targets = {"cold_to_data": cfg.data_pool, "warm_to_data": cfg.data_pool,
               "data_to_warm": cfg.warm_pool, "warm_to_cold": cfg.cold_pool}
    out = state.withColumn("action", time_action(now, cfg))
    marked = F.coalesce(F.col("action").isNotNull(), F.lit(False))
    target = _target_case(targets)
    return out.withColumns({
        "target_pool": F.when(marked, target).otherwise(F.col("target_pool")),
        "needs_migration": F.when(marked, F.lit(True)).otherwise(F.col("needs_migration")),
    })


def frequency_summary(labelled: DataFrame) -> DataFrame:
    """The five counts of a frequency run, in the order the policy reports them."""
    a = F.col("action")
    return labelled.agg(
        F.count_if(a == "data_to_warm").alias("to_warm_from_data"),
        F.count_if(a == "warm_to_cold").alias("to_cold_from_warm"),
        F.count_if(a == "warm_to_data").alias("to_data_from_warm"),
        F.count_if(a == "cold_to_warm").alias("to_warm_from_cold"),
        F.count_if(a == "stayed_warm").alias("stayed_in_warm"))


def time_summary(labelled: DataFrame, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """The five counts of a recency run.

    ``cold_to_warm_count`` keeps its historical name although it counts
    cold -> data moves; the stayed count is taken after the marking.
    """
    a = F.col("action")
    stayed = (F.col("current_pool") == cfg.warm_pool) & _is_false("needs_migration")
    return labelled.agg(
        F.count_if(a == "data_to_warm").alias("data_to_warm_count"),
        F.count_if(a == "warm_to_cold").alias("warm_to_cold_count"),
        F.count_if(a == "warm_to_data").alias("warm_to_data_count"),
        F.count_if(a == "cold_to_data").alias("cold_to_warm_count"),
        F.count_if(stayed).alias("stayed_in_warm_count"))


def policy(state: DataFrame, mode: str, now: _dt.datetime, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Run the policy selected by ``mode``: 'frequency', 'time' or 'off'."""
    if mode == "frequency":
        return frequency_policy(state, cfg)
    if mode == "time":
        return time_policy(state, now, cfg)
    if mode == "off":
        return state.withColumn("action", F.lit(None).cast("string"))
    raise ValueError(f"unknown policy mode {mode!r}")


def cycle_totals(state: DataFrame, now: _dt.datetime, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Per mode, the total a cycle reports (transitions plus stayed) and the files marked."""
    freq = frequency_summary(frequency_policy(state, cfg))
    tim = time_summary(time_policy(state, now, cfg), cfg)
    f = freq.select(F.lit("frequency").alias("mode"),
                    (F.col("to_warm_from_data") + F.col("to_cold_from_warm") + F.col("to_data_from_warm")
                     + F.col("to_warm_from_cold")).alias("marked"),
                    F.col("stayed_in_warm").alias("stayed"))
    t = tim.select(F.lit("time").alias("mode"),
                   (F.col("data_to_warm_count") + F.col("warm_to_cold_count") + F.col("warm_to_data_count")
                    + F.col("cold_to_warm_count")).alias("marked"),
                   F.col("stayed_in_warm_count").alias("stayed"))
    return f.unionByName(t).select("mode", (F.col("marked") + F.col("stayed")).alias("total"), "marked")


def mode_matrix(state: DataFrame, now: _dt.datetime, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Files each mode would newly mark, per (mode, from tier, to tier).

    Both modes label the same scan; the labels are stacked and counted in
    one aggregation. 'off' marks nothing and contributes no rows.
    """
    freq = frequency_action(cfg)
    freq_target = (F.when(freq.isin("data_to_warm", "cold_to_warm"), F.lit(cfg.warm_pool))
                   .when(freq == "warm_to_cold", F.lit(cfg.cold_pool))
                   .when(freq == "warm_to_data", F.lit(cfg.data_pool)))
    tim = time_action(now, cfg)
    time_target = (F.when(tim.isin("cold_to_data", "warm_to_data"), F.lit(cfg.data_pool))
                   .when(tim == "data_to_warm", F.lit(cfg.warm_pool))
                   .when(tim == "warm_to_cold", F.lit(cfg.cold_pool)))
    pairs = F.array(
        F.struct(F.lit("frequency").alias("mode"), freq_target.alias("target")),
        F.struct(F.lit("time").alias("mode"), time_target.alias("target")))
    return (state.select("current_pool", F.explode(pairs).alias("p"))
            .filter(F.col("p.target").isNotNull())
            .groupBy(F.col("p.mode").alias("mode"), tier_of("current_pool").alias("from_tier"),
                     tier_of("p.target").alias("to_tier"))
            .agg(F.count(F.lit(1)).alias("files")))


def normalised_scores(state: DataFrame, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Score relative to the busiest file, with data/warm/cold bands.

    The maximum is a scalar subquery: one global aggregate, evaluated once
    and used as a constant in the projection, not an unpartitioned window.
    """
    top = state.agg(F.max("access_freq")).scalar()
    freq = F.col("access_freq")
    norm = (F.when(freq.isNull(), F.lit(None).cast("double"))
            .when(top == 0, F.lit(0.0))
            .otherwise(F.lit(cfg.score_weight) * freq.cast("double") / top.cast("double")))
    return state.withColumn("m_freq", top).withColumn("score_norm", norm)


def band_of(norm: Column) -> Column:
    """Band of a normalised score: 'data' from 0.7, 'warm' from 0.3, else 'cold'."""
    return (F.when(norm.isNull(), F.lit(None).cast("string"))
            .when(norm >= NORM_HOT, F.lit("data"))
            .when(norm >= NORM_COLD, F.lit("warm"))
            .otherwise(F.lit("cold")))


def hybrid_policy(state: DataFrame, now: _dt.datetime, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Decision tree: demote idle files by age, promote cold files with a high relative score."""
    scored = normalised_scores(state, cfg)
    age = age_us(now, "last_access")
    pool = F.col("current_pool")
    target = (F.when(~_is_false("needs_migration"), F.lit(None).cast("string"))
              .when((pool == cfg.data_pool) & (age > cfg.hot_window_us), F.lit(cfg.warm_pool))
              .when((pool == cfg.warm_pool) & (age > cfg.cold_window_us), F.lit(cfg.cold_pool))
              .when((pool == cfg.cold_pool) & (F.col("score_norm") >= NORM_HOT), F.lit(cfg.data_pool)))
    return scored.withColumn("new_target", target)


def frequency_doc_variant(state: DataFrame, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Documented frequency policy: gate on a past evaluation; cold goes straight to data.

    need_eval is neither tested nor changed. Returns the state with action.
    """
    eligible = _is_false("needs_migration") & F.col("last_evaluation_time").isNotNull()
    pool, score = F.col("current_pool"), F.col("score")
    action = (F.when(~eligible, F.lit(None).cast("string"))
              .when((pool == cfg.data_pool) & (score < cfg.hot_score), F.lit("data_to_warm"))
              .when((pool == cfg.warm_pool) & (score < cfg.cold_score), F.lit("warm_to_cold"))
              .when((pool == cfg.warm_pool) & (score >= cfg.hot_score), F.lit("warm_to_data"))
              .when((pool == cfg.cold_pool) & (score > 0), F.lit("cold_to_data")))
    targets = {"data_to_warm": cfg.warm_pool, "warm_to_cold": cfg.cold_pool,
               "warm_to_data": cfg.data_pool, "cold_to_data": cfg.data_pool}
    out = state.withColumn("action", action)
    marked = F.coalesce(F.col("action").isNotNull(), F.lit(False))
    target = _target_case(targets)
    return out.withColumns({
        "target_pool": F.when(marked, target).otherwise(F.col("target_pool")),
        "needs_migration": F.when(marked, F.lit(True)).otherwise(F.col("needs_migration")),
    })


def doc_variant_summary(labelled: DataFrame, cfg: TieringConfig = DEFAULT) -> DataFrame:
    """Counts of the documented frequency policy; stayed is taken after marking."""
    a = F.col("action")
    stayed = (F.col("current_pool") == cfg.warm_pool) & _is_false("needs_migration")
    return labelled.agg(
        F.count_if(a == "data_to_warm").alias("to_warm_from_data"),
        F.count_if(a == "warm_to_cold").alias("to_cold_from_warm"),
        F.count_if(a == "warm_to_data").alias("to_data_from_warm"),
        F.count_if(a == "cold_to_data").alias("to_data_from_cold"),
        F.count_if(stayed).alias("stayed_in_warm"))
