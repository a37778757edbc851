"""Cutting lineage by writing a frame to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballpark.session import scratch_path, shared_dir


def can_materialize(df: DataFrame) -> bool:
    return shared_dir(df.sparkSession) is not None


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later stages then read the stored rows: they survive lost executors
    without recomputing the plan above, and every consumer sees exactly the
    same rows even when the plan holds non-deterministic parts (such as
    partition ids).  The folder must be configured (``spark.checkpoint.dir``).
    """
    if not can_materialize(df):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return df.checkpoint(eager=True)


def materialize_wide(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new path in the shared folder and read it back.

    For many rows with few different values, which take a small part of a checkpoint's
    space.  The files are removed when Spark's JVM ends.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
