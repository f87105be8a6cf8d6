"""Jobs over a folder of tables: each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import (
    chat,
    decontaminate,
    filter_audit,
    fingerprint,
    language,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    phrase_dedup,
    token_store,
)
from tierwise.sources import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def fingerprint_robustness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and its half-replaced form, with the likenesses of both."""
    return fingerprint.robustness(_table(spark, base_dir, "documents"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take lines that many documents repeat out of every document; report what is left by its digest."""
    cleaned = line_dedup.dedup_lines(_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document, learned from the labels of three quarters of them."""
    return language.identify(_table(spark, base_dir, "documents")).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and which document of each group to keep."""
    return near_dedup.near_duplicates(_table(spark, base_dir, "documents"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the likeness and the place."""
    return decontaminate.contaminated(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack every document into training sequences of four lengths."""
    return packing.pack(_table(spark, base_dir, "documents"))


def speaker_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Render every conversation once for each participant, with the ranges to learn."""
    return chat.perspectives(_table(spark, base_dir, "conversations"))


def stored_token_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to packed files; report them as read back.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` (50,257 ids); by default it is the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_store.stored_ids(_table(spark, base_dir, "documents"), file, 50_257).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take passages that an earlier document holds out of every document; report what is left by its digest."""
    cleaned = phrase_dedup.without_repeated_passages(_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find licence notices in every document: how often the four base phrases stand in it, and all labels."""
    base = F.filter("places", lambda place: place["label"].isin([notice.label for notice in licenses.BASE]))
    found = licenses.scan(_table(spark, base_dir, "documents")).withColumn("base", base)
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("labels"), "score")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of every language, in each of their 120 orders."""
    return filter_audit.audit(spark, table_path(base_dir, "documents"), _table(spark, base_dir, "labels"))
