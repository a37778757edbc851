"""The distributed rank against a plain window rank."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ballpark.operators.rank import best_in_group, rank_in_group


def _frame(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot group holding most rows, NULL groups and values, many ties
        team = "HOT" if rng.random() < 0.6 else rng.choice(["A", "B", "C", None])
        value = None if rng.random() < 0.05 else float(rng.randint(0, 200))
        rows.append((i, team, value))
    return spark.createDataFrame(rows, "id int, team string, v double")


def _plain(df, nulls_first=True):
    order = F.col("v").desc_nulls_first() if nulls_first else F.col("v").desc_nulls_last()
    return df.withColumn("r", F.rank().over(Window.partitionBy("team").orderBy(order)))


def test_rank_matches_window(spark):
    df = _frame(spark)
    got = {r.id: r.r for r in rank_in_group(df, ["team"], "v", "r").collect()}
    want = {r.id: r.r for r in _plain(df).collect()}
    assert got == want


def test_rank_nulls_last_option(spark):
    df = _frame(spark, n=500, seed=3)
    got = {r.id: r.r for r in rank_in_group(df, ["team"], "v", "r", nulls_first=False).collect()}
    want = {r.id: r.r for r in _plain(df, nulls_first=False).collect()}
    assert got == want


def test_best_in_group_keeps_ties_and_ranks_null_first(spark):
    # invented rows: team X has a NULL value, team Y a tie at the top
    df = spark.createDataFrame(
        [(1, "X", 5.0), (2, "X", None), (3, "X", 9.0), (4, "Y", 3.0), (5, "Y", 3.0),
         (6, "Y", 1.0)], "id int, team string, v double")
    best = sorted(r.id for r in best_in_group(df, ["team"], "v", "r").collect())
    assert best == [2, 4, 5]


def test_a_large_tie_stays_spread_over_tasks(spark):
    # invented rows: 100,000 tied NULLs of one team
    df = spark.range(100_000).selectExpr("id", "'HOT' AS team", "CAST(NULL AS DOUBLE) AS v").repartition(8)
    df = df.unionByName(spark.range(3).selectExpr("-id AS id", "'HOT' AS team", "1.0D AS v"))
    best = best_in_group(df, ["team"], "v", "r")
    tasks = best.groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 100_000 and max(t["count"] for t in tasks) < 20_000
    assert best.columns == ["id", "team", "v", "r"] and best.agg(F.countDistinct("id")).first()[0] == 100_000
