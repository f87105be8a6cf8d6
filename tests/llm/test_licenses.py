"""Licence notices against a search word by word, in texts made up for the test."""

from __future__ import annotations

import random
import re

from tierwise.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _places(text: str | None) -> tuple[int, list[tuple[str, str, int]]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for notice in licenses.NOTICES:
        phrase = notice.phrase.split()
        found += [(notice.label, notice.phrase, k) for k in range(len(words)) if words[k:k + len(phrase)] == phrase]
    return len(words), sorted(found)


def _texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = sorted({w for n in licenses.NOTICES for w in n.words}) + ["thé", "licenſe", "Kopie", "x"]
    texts = [None, "", " .-", "MIT License", "mit\x00license", "mit licenseé", "THE MIT LICENSE. the mit-license; MIT LICENSE",
             "cc by by cc by", "cc BY-NC 4.0, CC by-sa", "Apache License, Version 2.0", "apache  license version 2 1",
             "mit license " * 4000]
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.randint(0, 30))
        for _ in range(rng.randint(0, 3)):
            words[rng.randint(0, len(words)):0] = rng.choice(licenses.NOTICES).words[:rng.randint(1, 12)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(w.upper() if rng.random() < 0.3 else w for w in words))
    return texts


def test_every_place_of_every_phrase_is_found(spark):
    rows = [*enumerate(_texts()), (3, "MIT License"), (None, "gnu general public license")]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, places string, n_words int")
    got = sorted((str(r.doc_id), r.n_words, sorted(map(tuple, r.places))) for r in licenses.scan(docs).collect())
    assert got == sorted((str(i), *_places(t)) for i, t in rows)


def test_score_tells_how_complete_a_notice_is(spark):
    whole = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    texts = ["no notice", whole, whole[:45], whole.replace("any person", "every human")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in licenses.scan(docs).collect()}
    assert score[0] == 0 and score[1] == 1 and 0 < score[2] < score[3] < 1


def test_no_documents(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
