"""Corpus jobs over a folder with the tables documents, benchmark and labels.

Each takes (spark, data_dir) and returns one row per document, unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import materialize, scratch_dir, table_path
from . import (decontaminate, fingerprint, language, language_model, near_duplicates, packing,
               quality, repeats, shuffling, token_counts, toxicity, whitening)
from .text import remainder


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in 10-word windows of benchmark items, and which items."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = decontaminate.contamination(documents(spark, data_dir), items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def piece_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of each document under the 32k piece vocabulary, and whether they pass a limit."""
    counts = token_counts.count_tokens(documents(spark, data_dir),
                                       tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's main language, learned from three quarters of the labelled documents."""
    docs = documents(spark, data_dir)
    held_out = remainder(4) == 2
    model = language.learn(docs.where(~held_out))
    return language.detect(docs, model, held_out.alias("held_out"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of its text with the last half replaced by the start of
    the next document, with their likeness."""
    found = fingerprint.fingerprints(documents(spark, data_dir))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next", "common_start")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 chance of each document under a suffix tree and under unigram counts, both learned
    from six sevenths of the documents."""
    docs = documents(spark, data_dir)
    held_out = remainder(7) == 2
    scored = language_model.score(docs, language_model.learn(docs.where(~held_out)), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality, learned from two thirds of the labels."""
    held_out = remainder(3) == 1
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    measured = materialize(quality.measure(documents(spark, data_dir), held_out.alias("held_out")),
                           "measures")
    scored = quality.score(measured, quality.fit_on_labels(measured, labels, "quality"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    held_out = remainder(5) == 0
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    scored = toxicity.detect(docs, toxicity.learn(docs, labels), held_out.alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by a similarity of 0.8 or more of their 5-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    found = repeats.remove_repeats(documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents in random order, written as shards: where each one lies, and its shard if
    there were one more."""
    written = shuffling.write_shards(documents(spark, data_dir), scratch_dir(spark, "shards"), shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    # Slots are found by a join, which the texts need not take part in.
    described = written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "bucket", "place")
    return shuffling.with_slots(described).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot",
        shuffling.shard_of(shards + 1).alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of each embedding."""
    return whitening.whitened_components(spark.read.parquet(table_path(data_dir, "embeddings")))
