"""From raw documents to training batches, stage by stage.

Each stage takes the documents that the one before it kept and stores its result
as Parquet in the folder that all executors share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballpark.llm.contamination import drop_contaminated
from ballpark.llm.disclosure import mask_personal_data
from ballpark.llm.near_duplicates import drop_near_duplicates
from ballpark.llm.packing import pack_batches
from ballpark.llm.quality_rules import keep_good
from ballpark.llm.storage import write_out


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike their language."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the words that disclose it."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents' tokens out to batches."""
    return pack_batches(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
