"""Every query that has a DuckDB restatement returns the same rows as it, column for column.

The restatements are the ``*_SQL`` constants beside each query; they are
evaluated over the same Parquet tables registered as views.
"""

from __future__ import annotations

import importlib
import inspect

import pytest

from tiering_tables import bag, duck

MODULES = ["tierwise.plans.fold", "tierwise.plans.policy", "tierwise.plans.queue",
           "tierwise.plans.reports", "tierwise.plans.ingest", "tierwise.plans.deletes",
           "tierwise.plans.results", "tierwise.plans.history"]


def _pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ImportError:
            continue
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql is not None and fn.__module__ == m and not name.startswith("_"):
                out.append(pytest.param(fn, sql, id=name))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, fn, sql, folder):
    import os
    from tiering_tables import data_root
    base = os.path.join(data_root(), folder)
    df = fn(spark, base)
    con = duck(base)
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    assert names == df.columns
    assert bag(df.collect()) == bag(expected.fetchall())
