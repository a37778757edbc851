"""Intermediate results in the folder that all executors share.

The folder is the session's ``spark.checkpoint.dir``; only a session that sets
none and runs within one machine gets a new temporary one.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ballpark.session import scratch_path, shared_dir

#: Lets Spark remove a query's shuffle files as soon as it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def share_package(spark: SparkSession) -> None:
    """Let Python workers look for this package where it was imported from."""
    here, known = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment.get("PYTHONPATH", "")
    if here not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [here, known]))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store a narrow frame; later jobs read it, also after executors were lost."""
    if shared_dir(df.sparkSession) is None:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    return df.checkpoint(eager=True)


def new_folder(df: DataFrame, name: str) -> str:
    """A new path in the shared folder, removed when Spark's JVM ends."""
    spark = df.sparkSession
    share_package(spark)
    path = scratch_path(spark, name)
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop)
    return path


def write_out(df: DataFrame, name: str) -> DataFrame:
    """Store a wide frame as Parquet, which is far smaller than a checkpoint.

    Later jobs read only that, so the shuffle files it was made from go at once.
    """
    path, conf = new_folder(df, name), df.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(_CLEANUP) if before is None else conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
