"""Ranking within groups, safe for groups of any size.

``rank`` here is SQL ``rank()`` over ``ORDER BY value DESC``: 1 + the number of
rows of the group whose value is ahead; equal values share a rank and the next
rank skips.  NULL values rank ahead of all others (``DESC NULLS FIRST``), as a
descending sort orders them in PostgreSQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.operators.joins import bounded
from ballpark.operators.materialize import can_materialize, materialize


def _order(value: str, nulls_first: bool) -> Column:
    c = F.col(value)
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def best_in_group(df: DataFrame, by: list[str], value: str, out: str,
                  nulls_first: bool = True) -> DataFrame:
    """Rows of rank 1 within each group, all ties kept.

    The best value of each group comes from a partial aggregation, one row per task and
    group, and is then broadcast to the rows.  No group, and no tie of whatever size, is
    brought to one task.  ``by`` must have few different values, such as franchises.
    The input is stored once, as it is read twice.
    """
    df = materialize(df)
    top = F.max(value)
    if nulls_first:
        top = F.when(F.count(F.when(F.col(value).isNull(), 1)) == 0, top)
    best = df.groupBy(*[F.col(c).alias(f"_best_{c}") for c in by]).agg(top.alias("_best"))
    same = [F.col(c).eqNullSafe(F.col(f"_best_{c}")) for c in by] + [F.col(value).eqNullSafe(F.col("_best"))]
    return df.join(bounded(best), same).select(*df.columns, F.lit(1).alias(out))


def rank_in_group(df: DataFrame, by: list[str], value: str, out: str,
                  nulls_first: bool = True) -> DataFrame:
    """Add ``out`` = rank of ``value`` (descending) within groups ``by``.

    A plain window would sort each whole group in a single task.  Instead:

    1. count rows per distinct (group, value) -- partial aggregation collapses
       ties before any shuffle;
    2. range-partition those counts by (group, value order), so a large group
       is spread over several balanced pieces (equal keys stay together);
    3. inside each piece, a running sum gives the rows ahead within the piece;
    4. a running sum over the per-piece totals of each group (one row per
       piece and group) gives the rows ahead in earlier pieces;
    5. join the ranks back to the rows on (group, value), NULL-safe.

    The input is stored once (it is read by step 1 and by step 5), and so
    are the range-partitioned counts, so steps 3 and 4 see the same partition
    ids.  Both go to the shared checkpoint folder, which must be configured
    (``spark.checkpoint.dir``); there is deliberately no fallback to a window
    over whole groups.
    """
    if not can_materialize(df):
        raise RuntimeError("rank_in_group stores intermediate results: set "
                           "spark.checkpoint.dir to a folder shared by all executors")
    n_col, pid, piece, ahead, offset = "_rk_n", "_rk_pid", "_rk_piece", "_rk_ahead", "_rk_off"
    df = materialize(df)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias(n_col))
    order = [F.col(g).asc_nulls_first() for g in by] + [_order(value, nulls_first)]
    ranged = materialize(counts.repartitionByRange(*order)
                         .withColumn(pid, F.spark_partition_id()))

    within = Window.partitionBy(pid, *by).orderBy(_order(value, nulls_first)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn(ahead, F.coalesce(F.sum(n_col).over(within), F.lit(0)))

    pieces = ranged.groupBy(pid, *by).agg(F.sum(n_col).alias(piece))
    earlier = Window.partitionBy(*by).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn(offset, F.coalesce(F.sum(piece).over(earlier), F.lit(0))) \
        .drop(piece)

    lo, of = local.alias("_rk_l"), offsets.alias("_rk_o")
    on = [F.col(f"_rk_l.{k}").eqNullSafe(F.col(f"_rk_o.{k}")) for k in [pid, *by]]
    ranks = lo.join(of, on=on, how="inner").select(
        *[F.col(f"_rk_l.{k}") for k in by], F.col(f"_rk_l.{value}"),
        (F.lit(1) + F.col(f"_rk_o.{offset}") + F.col(f"_rk_l.{ahead}")).cast("int").alias(out))
    keys = by + [value]
    r = ranks.alias("_rk")
    cond = [F.col(f"_rk_src.{k}").eqNullSafe(F.col(f"_rk.{k}")) for k in keys]
    return (df.alias("_rk_src").join(r, on=cond, how="inner")
            .select(*[F.col(f"_rk_src.{c}") for c in df.columns], F.col(f"_rk.{out}")))
