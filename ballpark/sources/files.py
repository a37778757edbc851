"""Folder listings and appends to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.sources.folders import Folder
from ballpark.sources.loads import LOAD, partitions, publish, read_loads


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of ``folder``, empty files included: ``file_name`` (the base name)."""
    return spark.createDataFrame([(n,) for n in Folder(spark, folder).names()], "file_name string")


def pending_event_files(files: DataFrame, raw_suffixes=("EVA", "EVN"),
                        converted_suffix: str = "BEV", stem_length: int = 7) -> DataFrame:
    """Raw event files without a converted counterpart yet.

    ``files`` has a ``file_name`` column.  A raw file (last three characters
    in ``raw_suffixes``, case-sensitive) is pending when no converted file
    (last three characters ``converted_suffix``) shares its first
    ``stem_length`` characters (``yyyyTTT``).
    """
    name = F.col("file_name")
    suffix = F.substring(name, -3, 3)
    stem = F.substring(name, 1, stem_length)
    raw = files.where(suffix.isin(*raw_suffixes)).withColumn("_stem", stem)
    converted = files.where(suffix == converted_suffix).select(stem.alias("_stem")).distinct()
    return raw.join(converted, "_stem", "left_anti").select("file_name")


def append_by_name(batch: DataFrame, table: str, load: str | None = None) -> bool:
    """Add ``batch`` to the table at ``table`` as one load, matching columns by name.

    The batch must carry exactly the table's columns (in any order) with the
    same types; otherwise it is rejected before anything is written.  False means that the
    table has the load named ``load`` already.
    """
    target = read_loads(batch.sparkSession, table).schema
    batch = batch.drop(LOAD)
    want = {f.name: f.dataType for f in target.fields}
    have = {f.name: f.dataType for f in batch.schema.fields}
    missing, extra = sorted(set(want) - set(have)), sorted(set(have) - set(want))
    if missing or extra:
        raise ValueError(f"batch columns differ from {table}: missing {missing}, extra {extra}")
    mismatched = sorted(n for n in want if want[n] != have[n])
    if mismatched:
        raise ValueError(f"batch column types differ from {table}: {mismatched}")
    rows = batch.select(*[f.name for f in target.fields])
    return publish(rows, table, load, partition_by=partitions(batch.sparkSession, table))
