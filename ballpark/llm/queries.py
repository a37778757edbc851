"""Each operator over the whole ``documents`` table of a folder, as a short report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.llm.contamination import benchmark_overlap
from ballpark.llm.credentials import secret_report
from ballpark.llm.disclosure import PATTERNS, find_personal_data
from ballpark.llm.language_model import score_language
from ballpark.llm.near_duplicates import near_duplicate_groups
from ballpark.llm.packing import pack_batches
from ballpark.llm.quality_classifier import fold, learn, score_texts
from ballpark.llm.quality_rules import score_quality
from ballpark.llm.recompression import remove_repeated_passages
from ballpark.llm.storage import new_folder, share_package
from ballpark.llm.suffixes import remove_repeated_strings
from ballpark.llm.token_files import token_index, write_tokens


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    scored = score_quality(read_documents(spark, folder).select("doc_id", "text", "lang"))
    return scored.drop("text", "lang")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts by kind and all spans."""
    found = find_personal_data(read_documents(spark, folder).select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("personal_data", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("personal_data", lambda s: s.order < len(PATTERNS))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, compared on runs of four words."""
    groups = near_duplicate_groups(read_documents(spark, folder), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = benchmark_overlap(read_documents(spark, folder), items)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def batch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The training batch and slot of every sequence of every document."""
    return pack_batches(read_documents(spark, folder))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids begin, how many there are, and their checksum."""
    docs = read_documents(spark, folder)
    path = new_folder(docs, "tokens")
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end=2)
    return token_index(spark, path)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of an earlier one, and a digest of the others."""
    kept = remove_repeated_passages(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document in strings that occur elsewhere, and a digest of the others."""
    kept = remove_repeated_strings(read_documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learnt quality score of every document; one fold of five is never learnt from."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    model = learn(docs.select("doc_id", "text").join(labels.where(fold(F.col("doc_id"), 5) != 0), "doc_id"))
    return score_texts(docs, model).select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                                           (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 chance of every document under a language model that learns from six folds of seven."""
    held_out = fold(F.col("doc_id"), 7) == 2
    return score_language(read_documents(spark, folder), ~held_out).withColumn("held_out", held_out)


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts by kind and all spans."""
    return secret_report(read_documents(spark, folder))
