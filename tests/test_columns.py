"""The packed (timestamp, long) key orders exactly like the struct it replaces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tierwise.functions.columns import long_of_key, time_long_key


def test_packed_key_orders_like_the_struct(spark):
    times = [None, dt.datetime(1, 1, 3), dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(1970, 1, 1),
             dt.datetime(2026, 3, 1, 12), dt.datetime(2026, 3, 1, 12, 0, 0, 1), dt.datetime(9999, 12, 31, 23, 59, 59)]
    values = [-(1 << 63), -1, 0, 1, (1 << 63) - 1]
    rows = [(g, t, v) for g in range(3) for t in times[g:] for v in values[g:]]
    df = spark.createDataFrame(rows, "g int, t timestamp, v long")
    got = df.groupBy("g").agg(F.max(time_long_key("t", "v")).alias("k"), F.max(F.struct("t", "v")).alias("s"))
    for r in got.select("g", long_of_key("k").alias("v"), "s.v").collect():
        assert r[1] == r[2]
    keys = df.select("t", "v", time_long_key("t", "v").alias("k"), long_of_key(time_long_key("t", "v")).alias("back"))
    out = keys.collect()
    assert all(r["back"] == r["v"] for r in out)
    by_struct = sorted(out, key=lambda r: (r["t"] is not None, r["t"] or dt.datetime.min, r["v"]))
    assert [r["k"] for r in by_struct] == sorted(r["k"] for r in out)
