"""One-at-a-time application of migration results: the specification the set-based operator must equal."""

from __future__ import annotations

import pandas as pd

CORE = ["inode", "path", "current_pool", "target_pool", "last_access", "needs_migration", "access_freq",
        "score", "creation_time", "last_evaluation_time", "need_eval"]


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def apply_one_at_a_time(meta: pd.DataFrame, results: pd.DataFrame, kinds: str = "RFOI") -> dict:
    rows = {int(r["inode"]): {k: _none(v) for k, v in r.items()} for r in meta.to_dict("records")}
    res = results.drop_duplicates("result_id").sort_values(["completed_at", "result_id"], kind="mergesort")
    for r in res.to_dict("records"):
        r = {k: _none(v) for k, v in r.items()}
        t, old, new = r["completed_at"], r["old_inode"], r["new_inode"]
        if r["success"] and new is not None and new == old and "R" in kinds:
            row = rows.get(old)
            if row is not None:
                row.update(current_pool=r["target_pool"], target_pool=None, needs_migration=False, access_freq=0,
                           last_access=r["last_access"], last_evaluation_time=t, need_eval=False)
        elif r["success"] and new is not None and new != old and "I" in kinds:
            o = rows.pop(old, None)
            o_path = o["path"] if o else None
            o_score = o["score"] if o else None
            o_cre = o["creation_time"] if o else None
            vals = dict(current_pool=r["target_pool"], target_pool=None, needs_migration=False, access_freq=0,
                        last_access=r["last_access"], score=o_score if o_score is not None else 0.0,
                        creation_time=o_cre if o_cre is not None else t, last_evaluation_time=t, need_eval=False)
            if new in rows:
                rows[new].update(vals)
            else:
                row = {k: None for k in meta.columns}
                row.update(vals, inode=new, path=o_path if o_path is not None else r["path"])
                rows[new] = row
        elif r["success"] is False and "F" in kinds:
            row = rows.get(old)
            if row is not None:
                a = row.get("migration_attempts")
                row["needs_migration"] = False if (a is not None and a >= 2) else True
                row["migration_attempts"] = None if a is None else a + 1
                row["last_migration_attempt"] = t
    return rows
