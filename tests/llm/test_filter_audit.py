"""The audit of filter orders against each filter applied in turn, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from tierwise.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows() -> list[tuple[int, str | None, str | None]]:
    rng = random.Random(7)
    words = [f"w{k}" for k in range(300)] + ["É", "ünï"]
    texts: list[str | None] = [None, "", "A" * 9 + "é" * 81, "A" * 10 + "é" * 80, "x|y", " \n"]
    texts += [" ".join(rng.sample(words, k)) for k in (99, 100, 101, 150)]
    texts += [" ".join(rng.choices(words[:k], k=120)) for k in (90, 150, 250)] + ["BIG " * 120, "long $ text " * 5000]
    rows = [(k, rng.choice(texts), rng.choice(["de", "en", "en", None, ""])) for k in range(400)]
    rng.shuffle(rows)
    return rows


def _expected(rows, good: set, toxic: set) -> dict[tuple, tuple]:
    first: dict[str, int] = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failed, parts = {}, defaultdict(list)
    for doc_id, text, lang in rows:
        text = text or ""
        words = WORD.findall(text)
        parts[lang or ""].append(doc_id)
        failed[doc_id] = {name for name, fails in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text), first[text] < doc_id)) if fails}
    found, total = {}, Counter()
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                fails = sum(name in failed[i] for i in ids)
                found[part, "".join(order), step] = (
                    len(left), len(removed), fails - len(removed), sum(failed[i] == {name} for i in ids),
                    len(good & set(removed)), len(toxic & set(removed)))
                total[part, name] += len(removed)
    return {key: (*value, total[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def test_all_orders_as_if_applied_one_after_another(spark, tmp_path):
    rows, path = _rows(), str(tmp_path / "documents")
    schema = "doc_id long, text string, lang string, part string, marks int"
    for k in range(0, len(rows), 50):  # eight files, so four batches; smaller ids keep arriving
        spark.createDataFrame([(*r, "p", 1) for r in rows[k:k + 50]], schema).coalesce(1).write.mode("append").parquet(path)
    labels = spark.createDataFrame([(i, int(i % 3 == 0), None if i % 5 else 1) for i in range(0, 400, 2)] + [(None, 1, 1), (6, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    root = str(tmp_path / "audit")
    got = filter_audit.audit(spark, path, labels, root).collect()
    expected = _expected(rows, {i for i in range(0, 400, 6)}, {i for i in range(0, 400, 10)})
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == expected and len(got) == len(expected)

    late = [(-k, rows[k][1], "en") for k in range(1, 60)]  # a later call reads the new file alone, and corrects
    spark.createDataFrame([(*r, "p", 1) for r in late], schema).coalesce(1).write.mode("append").parquet(path)
    got = filter_audit.audit(spark, path, labels, root).collect()
    expected = _expected(rows + late, {i for i in range(0, 400, 6)}, {i for i in range(0, 400, 10)})
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == expected


def test_missing_and_repeated_ids_in_a_single_file(spark, tmp_path):
    path = str(tmp_path / "documents")
    rows = [(None, "same", "a"), (4, "same", "a"), (4, "same", "b"), (9, "same", "a"), (None, "other", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1).write.parquet(path)
    path = str(next((tmp_path / "documents").glob("*.parquet")))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = {(r.part, r.failed & 16): r.n for r in filter_audit.count_failures(spark, path, labels).collect()}
    assert counts == {("a", 16): 2, ("a", 0): 2, ("b", 0): 1}


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "documents")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(spark, path, labels).count() == 0


def test_small_states_set_no_disk_space_aside():
    assert filter_audit._STORE["spark.sql.streaming.stateStore.rocksdb.allowFAllocate"] == "false"
