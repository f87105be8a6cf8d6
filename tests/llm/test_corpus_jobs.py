"""The corpus operators against brute-force versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tierwise.llm import (
    archives,
    chat,
    decontaminate,
    fingerprint,
    language,
    line_dedup,
    near_dedup,
    packing,
    phrase_dedup,
    token_store,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n_lines int"


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: random words, exact and near copies, shared passages and lines, odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    line = "A line that many of the documents repeat"
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "two words", "two words", "\n\n", "ünï " * 3000, "a " * 50]
    for k in range(60):
        words = rng.choices(vocabulary, k=rng.randint(5, 120))
        text = " ".join(words)
        texts.append(text)
        if k % 3 == 0:
            texts.append(text)
            changed = list(words)
            changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed).upper())
        if k % 4 == 0:
            texts.append(f"{text[:90]}\n  {line} \n{passage} {text[90:]}\n{line.lower()}")
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    return [*texts, texts[3], texts[30]]  # two rows are repeated


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "xx", 7) for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_equal_texts_have_equal_fingerprints_and_neighbours_are_edited_in(documents, rows):
    got = fingerprint.robustness(documents).collect()
    order = sorted(rows, key=lambda r: (-r[0], r[1] or ""))
    expected = Counter()
    for k, (i, text) in enumerate(order):
        text, after = text or "", order[(k + 1) % len(order)][1] or ""
        half = len(text) // 2
        expected[i, len(text), hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == expected
    prints = defaultdict(set)
    for r in got:
        prints[dict(rows)[r.doc_id] or ""].add(r.fingerprint)
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert all(len(p) == 1 for p in prints.values())


def test_repeated_lines_stay_in_the_last_document_only(documents, rows):
    def key(line):
        return _lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    expected = Counter()
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    got = line_dedup.dedup_lines(documents)
    assert got.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in got.collect()) == expected
    assert sum(k[2] for k in expected) > 10


def test_line_runs_are_compacted_and_know_every_line(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), fanout=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(1, 1, batch), (batch, 2, batch)], "key_a long, key_b long, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {(r.key_a, r.key_b): (r.documents, r.keeper) for r in runs.table().collect()}[1, 1] == (5, 4)
    asked = spark.createDataFrame([(1, 1, 9), (8, 8, 9)], "key_a long, key_b long, doc_id long")
    assert [r.key_a for r in runs.unseen(asked).collect()] == [8]


def _groups(rows) -> Counter:
    sets = []
    for _, t in rows:
        w = WORD.findall(_lower(t or ""))
        sets.append({tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for _ in rows:  # as often as the longest chain may need
        before = list(root)
        for a in range(len(rows)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if root[a] != root[b] and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
        if root == before:
            break
    least = {r: min(rows[k][0] for k in range(len(rows)) if root[k] == r) for r in root}
    return Counter((i, len(sets[k]), least[root[k]], least[root[k]] == i) for k, (i, _) in enumerate(rows))


def test_near_duplicates_are_the_exact_groups(documents, rows, monkeypatch):
    expected = _groups(rows)
    assert Counter(tuple(r) for r in near_dedup.near_duplicates(documents).collect()) == expected
    # The same with large nodes and with groups that take several blocks.
    monkeypatch.setattr(near_dedup, "SMALL_NODE", 2)
    monkeypatch.setattr(near_dedup, "BLOCK", 2)
    assert Counter(tuple(r) for r in near_dedup.near_duplicates(documents).collect()) == expected


def test_documents_without_id_are_compared_and_unique_ones_kept(spark):
    text = {k: " ".join(f"{k}{n}" for n in range(40)) for k in "abcd"}  # made-up texts
    rows = [(1, text["a"]), (None, text["a"] + " more"), (None, text["b"]), (None, text["c"]), (None, text["c"]),
            (None, text["c"] + " more"), (None, None), (None, ""), ((1 << 63) - 1, text["d"]), (None, text["d"])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicates(documents).collect()
    assert Counter(r.component_id for r in got) == {1: 2, (1 << 63) - 1: 2, None: 6}
    left = [tuple(r) for r in near_dedup.without_near_duplicates(documents).collect()]
    of_c = [r for r in left if r[1] and r[1].startswith("c")]
    assert len(of_c) == 1
    assert Counter(r for r in left if r not in of_c) == Counter([rows[0], rows[2], rows[6], rows[7], rows[8]])
    benchmark = spark.createDataFrame([(1, text["b"])], "item_id long, text string")
    clean = decontaminate.without_benchmark(documents, benchmark).collect()
    assert Counter(tuple(r) for r in clean) == Counter(r for r in rows if r[1] != text["b"])


def test_similar_pairs_are_proposed_from_large_nodes(spark, monkeypatch):
    # Made-up minima of few values, so that nodes stay large: 1,000 pairs that agree at 3 of 4 positions.
    monkeypatch.setattr(near_dedup, "SMALL_NODE", 6)
    rng = np.random.default_rng(4)
    one = rng.integers(0, 6, (1000, near_dedup.POSITIONS), np.uint32)
    two = one.copy()
    for row in two:
        at = rng.permutation(near_dedup.POSITIONS)[: near_dedup.POSITIONS // 4]
        row[at] = (row[at] + rng.integers(1, 6, len(at), np.uint32)) % 6
    sets = [(b"%d %04d" % (side, k), m.tobytes()) for side, rows in enumerate((one, two)) for k, m in enumerate(rows)]
    proposed = near_dedup.proposals(spark.createDataFrame(sets, "set_id binary, minima binary").repartition(4))
    root = {bytes(r.node): bytes(r.root) for r in near_dedup.components(proposed).collect()}
    missed = [k for k in range(1000) if root.get(b"0 %04d" % k, b"0 %04d" % k) != root.get(b"1 %04d" % k)]
    assert not missed


def test_repeated_passages_go_from_later_documents(documents, rows):
    split = [(i, WORD.findall(t or "")) for i, t in rows]
    first: dict[tuple, int] = {}
    for i, w in split:
        for k in range(len(w) - 12):
            first[tuple(w[k: k + 13])] = min(i, first.get(tuple(w[k: k + 13]), i))
    expected = Counter()
    for i, w in split:
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k: k + 13])] < i for j in range(k, k + 13)}
        expected[i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)] += 1
    got = phrase_dedup.without_repeated_passages(documents).collect()
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got) == expected


def test_benchmark_items_are_found_where_they_are(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(3000)]
    items = {k: rng.sample(words, rng.randint(14, 50)) for k in range(20)}
    texts, expected = [(900, None), (901, ""), (902, "w1 w2")], set()
    for k, item in items.items():
        around = rng.sample(words, 60)
        changed = [*item[:-1], "other"]
        texts += [(k, " ".join(around[:30] + item + around[30:]).upper()), (100 + k, " ".join(changed)),
                  (200 + k, " ".join(around + item[: len(item) // 2]))]
        expected |= {(k, k), (100 + k, k)}
    benchmark = spark.createDataFrame([*((k, " ".join(w)) for k, w in items.items()), (99, None), (98, " ")],
                                      "item_id long, text string")
    got = decontaminate.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected


def test_benchmark_items_of_a_few_words_are_found(spark):
    items = {k: " ".join(f"i{k}w{n}" for n in range(k)) for k in (1, 2, 3, 4, 5, 15)}
    texts = [(k, f"some words before {item.upper()} and behind") for k, item in items.items()]
    texts += [(100 + k, item) for k, item in items.items()] + [(200, "i4w0 i4w1 i4w2 and i3w0 i3w1"), (201, " ".join(items.values()))]
    got = decontaminate.contaminated(spark.createDataFrame(texts, "doc_id long, text string"),
                                     spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    places = {1: 0, 2: 1, 3: 3, 4: 6, 5: 10, 15: 15}
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in got} == {
        x for k in items for x in ((k, k, 3, k), (100 + k, k, 0, k), (201, k, places[k], k))}


def test_every_character_is_packed_once(documents, rows):
    lengths = (64, 256, 1024)
    got = packing.pack(documents, lengths, per_sequence=8).collect()
    assert sum(r.length for r in got) == sum(len(t or "") for _, t in rows)
    by_sequence = defaultdict(list)
    for r in got:
        by_sequence[r.sequence_id, r.sequence_length].append((r.offset, r.length))
    for (_, size), parts in by_sequence.items():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [a for a, _ in sorted(parts)] == ends[:-1]
        assert size == min(x for x in lengths if x >= ends[-1])


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_packed_ids_are_read_back_from_any_place(tmp_path, bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint64).astype(np.uint32)
    writer = token_store.IdWriter(f"{tmp_path}/x/{bits}.ids", bits, block=96)
    for k in range(0, 1000, 77):
        writer.write(ids[k: k + 77])
    writer.close()
    reader = token_store.IdReader(f"{tmp_path}/x/{bits}.ids")
    for start, count in ((0, 1000), (95, 2), (96, 96), (999, 1), (500, 0)):
        assert (reader.read(start, count) == ids[start: start + count]).all()


def test_stored_ids_are_those_of_the_whole_texts(documents, rows):
    import os

    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, at, expected = Tokenizer.from_file(file), 0, Counter()
    for i, t in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        expected[i, at, len(ids), zlib.crc32(ids.tobytes())] += 1
        at += len(ids)
    got = token_store.stored_ids(documents, file, 50_257).collect()
    assert Counter((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in got) == expected
    encoder, rng = token_store.Encoder(file), random.Random(1)
    parts = ["a", "É", "×", " ", "  ", "\n", "'s", "'", ".", "!?", "12", "　", "\xa0", "漢", "…", "<|endoftext|>", "_", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(2000)]  # deliberately odd
    ids, counts = encoder.encode(*token_store.flat(pa.array(texts)))
    assert ids.tolist() == [x for t in texts for x in tokenizer.encode(t, add_special_tokens=False).ids]
    assert counts.sum() == len(ids)


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["ción", "los", "ar"]}  # made-up languages
    rows = [(k, " ".join("".join(rng.choices(s, k=3)) for _ in range(20)), lang)
            for k, (lang, s) in enumerate(list(sounds.items()) * 60)]
    rows += [(1000, None, "aa"), (1001, "12 !?", "bb"), (1002, "", None)]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].lang_pred == ("und" if i >= 1000 else lang) for i, _, lang in rows)
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, _, _ in rows)
    code = language.codewords(12)
    assert len({tuple(c) for c in code}) == 12


@pytest.mark.parametrize("classes", range(2, 13))
def test_codewords_differ_for_any_number_of_languages(classes):
    code = language.codewords(classes)
    assert len({tuple(c) for c in code}) == classes
    assert (abs(code.sum(axis=0)) < classes).all()
    assert len({tuple(c * c[0]) for c in code.T}) == code.shape[1]


def test_each_speaker_has_an_example_with_its_own_turns_learned(spark):
    # A made-up conversation of three speakers, with a repeated row, a null text and an unnamed speaker.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hello"), (1, 2, "bob", "Hi"), (1, 2, "bob", "Hi"), (1, 3, "ann", None),
            (1, 4, None, "?"), (2, 0, "system", "alone")]
    got = {r.speaker: r for r in chat.perspectives(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {"ann", "bob", "unknown"}
    learned = {k: [r.text[m.start: m.end] for m in r["mask"]] for k, r in got.items()}
    assert learned == {"ann": ["Hello<|end|>", "<|end|>"], "bob": ["Hi<|end|>"], "unknown": ["?<|end|>"]}
    assert got["bob"].text.startswith("<|system|>\nBe kind.<|end|>\n<|user:ann|>\nHello<|end|>\n<|assistant|>\nHi")


def test_each_part_of_a_long_conversation_begins_with_its_instructions(spark):
    # A made-up conversation over three parts, with a second instruction in the middle one.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "a"), (1, 4, "bob", "b"), (1, 5, "system", "Be brief."), (1, 9, "ann", "c")]
    got = {(r.speaker, r.part): r for r in chat.perspectives(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), span=4).collect()}
    kind, brief = "<|system|>\nBe kind.<|end|>\n", "<|system|>\nBe brief.<|end|>\n"
    assert {part: r.text for (speaker, part), r in got.items() if speaker == "ann"} == {
        0: f"{kind}<|assistant|>\na<|end|>\n", 1: f"{kind}<|user:bob|>\nb<|end|>\n{brief}",
        2: f"{kind}{brief}<|assistant|>\nc<|end|>\n"}
    last = got["ann", 2]
    assert [last.text[m.start: m.end] for m in last["mask"]] == ["c<|end|>"]


def test_arc_files_of_both_versions_become_warc(spark):
    def capture(number: int, payload: bytes, fields: str) -> bytes:
        block = f"HTTP/1.0 200 OK\r\nX-Capture-Number: {number}\r\n\r\n".encode() + payload
        return f"http://a.example/with space {fields} {len(block)}\n".encode() + block + b"\n"

    def about(version: int) -> bytes:
        return f"filedesc://x.arc 0.0.0.0 20000101 text/plain 9\n{version} 0 test\n\n".encode()

    large = b"<p>\n\n</p>" * 200
    one = about(1) + capture(1, large, "1.2.3.4 20010203040506 text/html") + capture(2, b"", "1.2.3.4 2001 text/html")
    two = about(2) + capture(3, large, "1.2.3.4 20020203040506 text/html 200 - - 0 x.arc")
    got = {r.number: r for r in archives.convert(
        spark.createDataFrame([("one", bytearray(one)), ("two", bytearray(two)), ("none", None)], "path string, content binary")).collect()}
    assert {k: (r.record_type, r.refers_to_number, r.payload_bytes) for k, r in got.items()} == {
        1: ("revisit", 3, len(large)), 2: ("response", None, 0), 3: ("response", None, len(large))}
    assert got[1].payload_digest == hashlib.sha1(large).hexdigest() and got[2].date == "2001-01-01T00:00:00Z"
    with pytest.raises(ValueError, match="declares"):
        list(archives.parse_arc(one[:-20]))


def test_empty_tables_give_empty_results(spark, nothing):
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    for result in (fingerprint.robustness(nothing), line_dedup.dedup_lines(nothing), near_dedup.near_duplicates(nothing),
                   decontaminate.contaminated(nothing, benchmark), phrase_dedup.without_repeated_passages(nothing),
                   packing.pack(nothing), language.identify(nothing)):
        assert result.count() == 0
    assert decontaminate.contaminated(nothing.withColumn("text", F.lit("a")), benchmark.limit(0)).count() == 0


def test_documents_stay_if_no_language_could_be_learned(spark):
    rows = [(1, "Some words", None), (2, "été", None), (3, "12 !?", None), (4, None, None), (5, "", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, documents, "").collect()} == {1, 2}
