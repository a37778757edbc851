"""Tables that grow by whole loads, each of which appears in one step.

A table is a folder with one sub-folder ``load=<name>`` for each load, written
aside by one Spark job and then moved into place by a single rename.  Until then no reader sees
any of it; a load that was stopped leaves the table as it was.  A load whose name the
table has already isn't added again, so repeating one is safe.  Spark reads such a
folder as a table partitioned by ``load`` (and by further columns), which tells
every row's origin.  The file system must rename folders in one step, as HDFS does.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.sources.folders import Folder

#: Partition column that names the load a row came with.
LOAD = "load"
_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_.-]*")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None, options: dict[str, str] | None = None) -> None:
    """Write ``df`` as Parquet to the new folder ``path``.

    Rows of a partition are brought together first, in pieces of even size, so
    that each partition gets few files.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = df.write.options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def loads(spark: SparkSession, table: str) -> list[str]:
    """Names of the loads that a table holds."""
    return sorted(name.removeprefix(f"{LOAD}=") for name in Folder(spark, table).folders() if name.startswith(f"{LOAD}="))


def publish(rows: DataFrame, table: str, load: str | None = None, **layout) -> bool:
    """Add ``rows`` to ``table`` as one load; False if it has that load already.

    ``layout`` is handed to :func:`write_table`.  Without a name the load gets a new one.
    """
    spark, load = rows.sparkSession, load or f"rows-{uuid.uuid4().hex}"
    if not _NAME.fullmatch(load):  # Spark would take 007 for a number
        raise ValueError(f"a load's name begins with a letter and has letters, digits and _ . - only: {load}")
    if Folder(spark, f"{table}/{LOAD}={load}").exists():
        return False
    if Folder(spark, table).data_names():
        raise ValueError(f"{table} holds files that belong to no load; publish its rows to a new table first")
    aside = f"{table}/_writing-{uuid.uuid4().hex}"  # Spark's readers skip such names
    write_table(rows.drop(LOAD), aside, **layout)
    return Folder(spark, aside).rename(f"{table}/{LOAD}={load}")


def partitions(spark: SparkSession, table: str) -> list[str]:
    """The columns, besides the load, by which a table is partitioned."""
    columns, path = [], table
    while inner := [f for f in Folder(spark, path).folders() if "=" in f and not f.startswith(".")]:
        columns.append(inner[0].split("=")[0])
        path = f"{path}/{inner[0]}"
    return columns[1:]


def read_loads(spark: SparkSession, table: str, only: list[str] | None = None) -> DataFrame:
    """The rows of all loads of a table, or of some, without the column that names them."""
    df = spark.read.parquet(table)
    return (df if only is None else df.where(df[LOAD].isin(only))).drop(LOAD)


#: Begins the names of loads that replace what earlier loads say about the same things.
CORRECTED = "corrected-"


def publish_corrections(rows: DataFrame, table: str, delivery: str, **layout) -> bool:
    """Add ``rows`` as one load that replaces older rows; False if this delivery is there already.

    :func:`read_corrected` leaves the replaced rows out.  Corrections are numbered in the order
    they arrive, so deliver them one after another.
    """
    before = [load for load in loads(rows.sparkSession, table) if load.startswith(CORRECTED)]
    if any(load.split("-", 2)[2] == delivery for load in before):
        return False
    return publish(rows, table, f"{CORRECTED}{len(before) + 1:08}-{delivery}", **layout)


def read_corrected(spark: SparkSession, table: str, key: str, within: str | None = None) -> DataFrame:
    """The rows of a table as corrected: for every ``key`` only those of its last correction, if it has one.

    The corrected keys are read from the correcting loads alone.  ``within`` names a partition
    column that follows from the key: older rows of partitions without corrections are
    then read as they are, and only the others are compared with the corrected keys.
    """
    rows = spark.read.parquet(table)  # before the listing, which may so know more loads, but not fewer
    corrections = [load for load in loads(spark, table) if load.startswith(CORRECTED)]
    if not corrections:
        return rows.drop(LOAD)
    older, newer = rows.where(~F.col(LOAD).startswith(CORRECTED)), rows.where(F.col(LOAD).startswith(CORRECTED))
    keys = newer.groupBy(F.col(key).alias("_key"))
    parts = []
    if within:
        touched = {folder.removeprefix(f"{within}=") for load in corrections for folder in Folder(spark, f"{table}/{LOAD}={load}").folders()}
        corrected = F.coalesce(F.col(within).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")).isin(*touched)
        parts, older = [older.where(~corrected)], older.where(corrected)
    parts.append(older.join(keys.agg(F.lit(1)).select("_key"), F.col(key) == F.col("_key"), "left_anti"))
    if len(corrections) > 1:
        newer = (newer.join(keys.agg(F.max(LOAD).alias("_last")), F.col(key) == F.col("_key"), "left")
                 .where(F.col("_last").isNull() | (F.col("_last") == F.col(LOAD))).drop("_key", "_last"))
    return reduce(DataFrame.unionByName, [*parts, newer]).drop(LOAD)
