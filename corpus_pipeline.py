"""Cleaning of a document table for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all documents that the stages before it kept.
All stages but the last return the columns of ``documents``; the last returns packed token pieces.
``run`` writes every stage's result under the shared checkpoint folder and reads it again.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.config import materialize, table_path
from streamenrich.llm import decontaminate, language, near_duplicates, packing, repeats
from streamenrich.llm.queries import tokenizer_file

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Benchmark items with fewer words, such as a bare "Yes", stand within clean sentences as well.
LEAST_ITEM_WORDS = 10
#: A run of ASCII letters, digits and characters beyond ASCII.
WORD = r"[^\x00-/:-@\[-`{-\x7F]+"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and set lang to the language with the largest share. The
    languages are learned from the documents' own labels. Null and empty texts go; repeated rows
    stay."""
    found = language.detect(docs, language.learn(docs), F.col("source"), F.col("n_chars"),
                            F.col("text").alias("body"))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(
        "doc_id", F.col("body").alias("text"), F.col("lang_pred").alias("lang"), "source", "n_chars")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    gone = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document has, and drop documents of which
    nothing but white space is left. Parts of a character at a cut go with the passage."""
    left = repeats.remove_repeats(docs, F.col("lang"), F.col("source"), whole_characters=True)
    text = F.col("kept").cast("string")
    return left.where((F.col("n_removed") == 0) | text.rlike(r"\S")).select(
        "doc_id", text.alias("text"), "lang", "source",
        F.length(text).cast("long").alias("n_chars"))


def words(text: str) -> Column:
    """The words of a text with A-Z in lower case, between single spaces."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.array_join(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), " ")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with any 10-word window of a benchmark item. An item of fewer words has to be a
    whole line of the document. Null texts and texts without a word stay."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    is_short = F.regexp_count("text", F.lit(WORD)) < LEAST_ITEM_WORDS
    hit = decontaminate.contamination(docs, items.where(~is_short)).where("n_hit > 0").select("doc_id")
    short = items.where(is_short).select(words("text").alias("line")).where("line <> ''").distinct()
    if short.head(1):
        lines = docs.select("doc_id", F.explode(F.split("text", "[\r\n]+")).alias("text"))
        hit = hit.unionAll(lines.select("doc_id", words("text").alias("line")).join(short, "line", "left_semi")
                           .select("doc_id"))
    return docs.join(hit.distinct(), "doc_id", "left_anti").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
