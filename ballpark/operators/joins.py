"""Join helpers that keep broadcasts bounded.

A side is broadcast explicitly only when its size is bounded by construction
(one row per season, per calendar date, per team code).  Every other join is
written as a plain join: adaptive execution measures the shuffled sides at
run time, broadcasts a side whose measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise keeps the
shuffle join, splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast a side whose row count is bounded by its key domain.

    Use only for frames keyed by season, date, team code or a fixed rule set:
    their size does not grow with the fact table.
    """
    return F.broadcast(df)
