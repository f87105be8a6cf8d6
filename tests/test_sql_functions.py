"""The functions for SQL users give what the DataFrame operators give, and vanish in the plan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tiering_tables import bag

from tierwise.config import DEFAULT_NOW
from tierwise.functions.columns import score_of
from tierwise.operators import policy, queue
from tierwise.plans.sql_functions import register_functions, sql_functions
from tierwise.sources.tables import read_table

NOW = "TIMESTAMP '2026-03-01 12:00:00 UTC'"
MOVES = ["inode", "path", "current_pool", "target_pool"]


@pytest.fixture(params=["sf001", "odd"])
def state(request, spark):
    rows = read_table(spark, request.getfixturevalue(request.param), "file_metadata")
    register_functions(spark, rows)
    return rows


def test_policies(spark, state):
    for call, run in (("frequency_policy()", policy.frequency_policy(state)),
                      (f"recency_policy({NOW})", policy.time_policy(state, DEFAULT_NOW))):
        marked = run.filter(F.col("action").contains("_to_")).select(MOVES)
        assert bag(spark.sql(f"SELECT * FROM {call}").collect()) == bag(marked.collect())


def test_score_and_batches(spark, state):
    assert bag(spark.sql("SELECT inode, tiering_score(access_freq) FROM tiering_state").collect()) == bag(
        state.select("inode", score_of("access_freq")).collect())
    assert bag(spark.sql("SELECT * FROM migration_batch()").collect()) == bag(queue.batch(state, 10).collect())
    assert bag(spark.sql(f"SELECT * FROM migration_candidates({NOW}, 25)").collect()) == bag(
        queue.ready_candidates(state, DEFAULT_NOW, 25).collect())


def test_calls_are_inlined(spark, state):
    def plan(sql):
        return spark.sql(sql)._jdf.queryExecution().executedPlan().toString()

    scored = plan("SELECT inode FROM tiering_state WHERE tiering_score(access_freq) > 4 AND current_pool = 'tierfs.pool.cold'")
    assert "EqualTo(current_pool,tierfs.pool.cold)" in scored and "0.9 *" in scored
    assert "TakeOrderedAndProject" in plan("SELECT * FROM migration_batch(5)")


def test_overview_has_every_file_once(spark, sf001):
    got = sql_functions(spark, sf001)
    assert got.count() == read_table(spark, sf001, "file_metadata").count()
    assert got.filter("next_batch").count() == 10
    assert got.filter("recency_marks AND by_recency IS NULL").isEmpty()
