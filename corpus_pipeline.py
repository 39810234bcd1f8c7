"""Preparation of a document corpus for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns documents with the same columns; the last one
returns the packed pieces. Every stage's result is stored before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata.llm import decontamination, language_id, packing, repeated_text, shingle_join
from salesstrata.llm.storage import stored


def with_own_columns(docs: DataFrame, used: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """`docs` with all columns but the `used` ones renamed, so that an operator's results clash with none, and the way back."""
    names = {name: name if name in used else f"own column {k}" for k, name in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(f"`{new}`").alias(old) for old, new in names.items()]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language of the corpus, each with its language: a missing `lang` becomes the one found.

    Null texts and texts without a letter go, and so do those that no language explains better than chance: eight
    bits or more for each byte. Where no document names its language there is nothing to learn from, and only the first go.
    """
    model = language_id.fit(docs)
    if model is None:
        return docs.where(language_id.lettered())
    docs, own = with_own_columns(docs, ("text", "lang"))
    found = language_id.identify(docs, model).where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("bits_per_byte") < 8))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(own)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near-duplicates, only the document with the smallest id."""
    copies = shingle_join.near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the 50-byte strings of earlier documents.

    Characters that lose some of their bytes go as a whole; n_chars follows the text.
    """
    docs, own = with_own_columns(docs, ("doc_id", "text", "n_chars"))
    left = repeated_text.remove_repeats(docs, whole_characters=True)
    left = left.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text")))
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(own)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 1,024."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of `tables_dir`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
