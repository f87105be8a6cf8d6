"""Licence notices in documents, found through a positional index of rare licence words.

Every notice has a key phrase and, after it, words that usually follow. One pass over the texts keeps the
places of licence words only. How many documents hold each word then tells which word of a phrase is the
rarest: a phrase is looked for only where that word stands. The places of its words, each moved back by the
word's position in the phrase, are intersected from the rarest word on; what is left are the starts of the phrase.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.shared import materialised

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN, RING = "K", "Å"  # the Kelvin sign is the only other character that lower() turns into a-z


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: str        # must stand word by word
    follows: str = ""  # usually comes right after the phrase

    @property
    def words(self) -> list[str]:
        return f"{self.phrase} {self.follows}".split()


BASE = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)
# Opening words of public licence texts, and names that tell a version or variant.
NOTICES = (
    *BASE,
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("apache-2.0", "apache license version 2 0"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("mit-text", "permission is hereby granted free of charge", "to any person obtaining a copy"),
    Notice("bsd-text", "redistribution and use in source and binary forms", "with or without modification"),
)


def _licence_words(docs: DataFrame, notices: tuple[Notice, ...]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``hits``: where licence words stand, counted from 0."""
    vocabulary = sorted({word for notice in notices for word in notice.words})
    text = F.lower(F.replace(F.coalesce("text", F.lit("")), F.lit(KELVIN), F.lit(RING)))
    words = docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)).alias("words"))
    return words.select("doc_id", F.size("words").cast("long").alias("n_words"), F.array_compact(F.transform(
        "words", lambda word, at: F.when(word.isin(vocabulary), F.struct(at.alias("at"), word.alias("word"))))).alias("hits"))


def _rarity(found: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Inverse document frequency of every licence word, over all documents."""
    held = found.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count()
    counts = dict(held.collect())  # at most one row per licence word
    total = found.count()
    return {word: math.log((total + 1) / (counts.get(word, 0) + 1)) + 1 for word in vocabulary}


def _starts(word: str, position: int) -> str:
    """Where a phrase would start, for each place of its word at ``position``."""
    return f"transform(filter(hits, hit -> hit.word = '{word}'), hit -> hit.at - {position})"


def _phrase_starts(notice: Notice, rarity: dict[str, float]) -> str:
    """The starts of the key phrase, empty at once where its rarest word is missing."""
    (position, rarest), *others = sorted(enumerate(notice.phrase.split()), key=lambda item: -rarity[item[1]])
    starts = _starts(rarest, position)
    for position, word in others:
        starts = f"array_intersect({starts}, {_starts(word, position)})"
    return f"if(array_contains(hits.word, '{rarest}'), {starts}, cast(array() as array<int>))"


def _places(notice: Notice, starts: str) -> str:
    return f"transform({starts}, s -> struct('{notice.label}' as label, '{notice.phrase}' as phrase, s as start))"


def _completeness(notice: Notice, rarity: dict[str, float], starts: str) -> str:
    """Share of the notice's words, weighted by rarity, that stand where a found key phrase puts them."""
    total = sum(rarity[word] for word in notice.words)
    there = " + ".join(f"if(arrays_overlap({starts}, {_starts(word, position)}), {rarity[word] / total!r}D, 0D)"
                       for position, word in enumerate(notice.words))
    return f"if(size({starts}) > 0, least(1D, round({there}, 6)), 0D)"


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Find the notices in every text: ``(doc_id, n_words, places, score)``, one row per row of ``docs``.

    ``places`` lists ``(label, phrase, start)`` for every place of every key phrase, ``start`` counted in
    words from 0. ``score`` is the greatest share, weighted by rarity, of a found notice's words that stand
    in their place: 1 if one is complete, 0 if none is found. A null or empty text has no words; a null
    ``doc_id`` stays null; repeated rows are scanned each. Other columns of ``docs`` are left out.
    """
    found = materialised(_licence_words(docs, notices), "licence-words")
    rarity = _rarity(found, {word for notice in notices for word in notice.words})
    names = [f"starts_{n}" for n in range(len(notices))]
    found = found.selectExpr("*", *(f"{_phrase_starts(of, rarity)} as {at}" for of, at in zip(notices, names)))
    places = ", ".join(_places(of, at) for of, at in zip(notices, names))
    scores = ", ".join(_completeness(of, rarity, at) for of, at in zip(notices, names))
    return found.selectExpr("doc_id", "n_words", f"concat({places}) as places", f"greatest(0D, {scores}) as score")
