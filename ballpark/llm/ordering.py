"""Running totals over rows in a global order, without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballpark.llm.storage import write_out


def running_total(df: DataFrame, order: list[str], value: str, name: str, within: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows earlier in ``order`` (of equal ``within``).

    Rows are dealt out by ranges of the order.  Only one sum for each range has
    to be added up across ranges.  ``order`` must tell all rows apart for the
    totals to be the same on every run.
    """
    groups = [within] if within else []
    dealt = write_out(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    ranges = dealt.groupBy(*groups, "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*groups, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    here = dealt.withColumn("_here", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (here.join(ranges, [*groups, "_range"])
            .select(*df.columns, (F.col("_before") + F.col("_here")).cast("long").alias(name)))
