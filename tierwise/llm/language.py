"""Language identification with error-correcting output codes.

Every language gets a codeword of several bits. One binary classifier per bit
looks at hashed character n-grams and tells on which side of that bit the
text's language stands. A text gets the language whose codeword agrees best
with all the classifiers, weighted by how sure each one is, so single wrong
bits are outvoted. If a second language comes close, the text is flagged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.llm.text_arrays import flat, sliced

UNKNOWN = "und"
FEATURES = 1 << 13
SIZES = (2, 4)
#: Labelled texts that the classifiers learn from, per language: about this many, whatever the table's size.
SAMPLE_PER_LANGUAGE = 5_000
#: A text is ambiguous if its language's share of the decoded probability is lower.
SURE = 0.6
#: Average margin per n-gram at which a bit counts as settled.
SETTLED = 0.1


def codewords(classes: int, length: int = 63, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 per class: every split of the classes if there are few, else random columns.

    No column has one value only and no two columns make the same split.
    """
    if classes < 2:
        return np.ones((classes, 1), np.int64)
    if classes <= 7:
        splits = np.arange(1, 1 << (classes - 1))
        return np.where(splits >> np.arange(classes)[:, None] & 1, 1, -1)
    rng, columns = np.random.default_rng(seed), {}
    balanced = comb(classes, classes // 2) // (1 if classes % 2 else 2)  # so many splits exist
    while len(columns) < min(balanced, max(length, int(10 * np.log2(classes)))):
        c = rng.permutation(np.where(np.arange(classes) % 2, 1, -1))
        columns[tuple(c * c[0])] = c
    return np.array(list(columns.values())).T


def ngram_counts(column: pa.Array) -> np.ndarray:
    """Counts of each text's hashed n-grams; case is folded, and all that is no letter counts as a space."""
    data, offsets = flat(pc.utf8_lower(pc.fill_null(column, "").cast(pa.large_string())))
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    data = np.where(letter, data, 32).astype(np.uint32)
    n = len(offsets) - 1
    text = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    counts = np.zeros(n * FEATURES, np.int64)
    for size in SIZES:
        m = len(data) - size + 1
        if m <= 0:
            continue
        with np.errstate(over="ignore"):
            h = np.full(m, size, np.uint32)
            for k in range(size):
                h = (h ^ data[k: k + m]) * np.uint32(0x01000193)
            h = (h ^ h >> np.uint32(15)) * np.uint32(0x85EBCA77)
        own = (text[:m] == text[size - 1:]) & ~((data[:m] == 32) & (data[1: m + 1] == 32))
        counts += np.bincount((text[:m] * FEATURES + (h >> np.uint32(19)))[own], minlength=n * FEATURES)
    return counts.reshape(n, FEATURES)


@dataclass(frozen=True)
class LanguageModel:
    """What has been learned: the languages, their codewords, and n-gram weights for each bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray

    def decode(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword for each row, and that language's probability."""
        margins = np.tanh((counts @ self.weights) / np.maximum(1, counts.sum(axis=1, keepdims=True)) / SETTLED)
        losses = np.exp(-margins[:, None, :] * self.code[None]).mean(axis=2)
        odds = np.exp(-4 * (losses - losses.min(axis=1, keepdims=True)))
        return losses.argmin(axis=1), odds.max(axis=1) / odds.sum(axis=1)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows of ``labelled`` (``text``, ``lang``) whose values aren't null.

    Texts are drawn by a hash of their content, at a rate that leaves about ``per_language`` of each
    language; what the tasks return is one row of n-gram counts per language, summed by Spark.
    """
    rows = labelled.select("text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), codewords(0), np.zeros((FEATURES, 1)))
    languages = tuple(sorted(sizes))
    rate = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))))
    drawn = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < rate[F.col("lang")] * (1 << 20))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), FEATURES), np.int64)
        for part in sliced(batches, "text"):
            of = np.searchsorted(languages, part.column("lang").to_pylist())
            np.add.at(total, of, ngram_counts(part.column("text")))
        of, feature = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(of), pa.array(feature), pa.array(total[of, feature])],
                                         ["language", "feature", "n"])

    sums = drawn.mapInArrow(count, "language long, feature long, n long").groupBy("language", "feature").agg(
        F.sum("n").alias("n")).toPandas()
    seen = np.zeros((len(languages), FEATURES))
    seen[sums["language"], sums["feature"]] = sums["n"]
    share = (seen + 0.5) / (seen + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((FEATURES, code.shape[1]))
    for bit, side in enumerate(code.T):
        if len(set(side)) == 2:
            weights[:, bit] = np.log(share[side > 0].mean(axis=0) / share[side < 0].mean(axis=0))
    return LanguageModel(languages, code, weights)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` in place of columns so named.

    Only the text counts. A null text, one without a letter, or any text under a model that learned
    nothing is ``und`` with score 0.
    """
    made = {"lang_pred": T.StringType(), "score": T.DoubleType(), "ambiguous": T.BooleanType()}
    rows = documents.drop(*made)
    schema = T.StructType([*rows.schema, *(T.StructField(name, kind) for name, kind in made.items())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for part in sliced(batches, "text", 1 << 20):
            for at in range(0, part.num_rows, 512):
                piece = part.slice(at, 512)
                text = piece.column("text")
                known = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)
                best, score = np.full(len(text), len(model.languages)), np.zeros(len(text))
                if model.languages and known.any():
                    best[known], score[known] = model.decode(ngram_counts(text.filter(pa.array(known))))
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(score < SURE)],
                    [*piece.schema.names, *made])

    return rows.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, by the checksum of their id, that the classifiers never see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out and predict the language of all."""
    return predict(documents, fit(documents.filter(~held_out()))).withColumn("held_out", held_out())
