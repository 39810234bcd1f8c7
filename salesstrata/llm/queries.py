"""Jobs over a folder of Parquet tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata.llm import class_ngrams, decontamination, inner_products, language_id, packing, recompression, repeated_text, shingle_join, token_counts, toxicity, warc_archive
from salesstrata.llm.storage import shared_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def remainder(column: str, divisor: int):
    """Stable split of rows: CRC-32 of the id's text modulo `divisor`."""
    return F.crc32(F.col(column).cast("string")) % divisor


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones.

    The chain first judges quality, then toxicity with the quality in view.
    """
    docs = table(spark, tables_dir, "documents")
    categories = ["quality", "toxic"]
    models = toxicity.fit(docs, table(spark, tables_dir, "labels"), categories)
    return toxicity.score(docs, models, categories)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled two thirds; the rest is held out."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(remainder("doc_id", 3) != 1))
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return language_id.identify(docs.select(F.col("doc_id").cast("long"), held_out, "text"), model).drop("text")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the lower-casing word tokenizer in $TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.token_counts(table(spark, tables_dir, "documents"), tokenizer)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    vectors = inner_products.whole_numbers(table(spark, tables_dir, "embeddings"))
    return inner_products.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a new archive, read back and described."""
    folder = shared_folder(spark)
    warc_archive.write_archive(table(spark, tables_dir, "pages"), folder)
    return warc_archive.describe_records(warc_archive.read_archive(spark, folder))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of at most 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the similarity."""
    return decontamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    left = repeated_text.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-word sequences of earlier documents."""
    left = recompression.remove_repeats(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest document it is connected with over near-duplicates."""
    return shingle_join.near_duplicates(table(spark, tables_dir, "documents"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under class bigrams learned from six sevenths of them."""
    held_out = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False)).alias("held_out")
    return class_ngrams.score_texts(table(spark, tables_dir, "documents").select("doc_id", "text", held_out))
