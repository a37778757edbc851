"""Runs still to come in a half-inning, and what each kind of play is worth in runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.functions import indicators as IND
from ballpark.functions import teams as T
from ballpark.operators.joins import bounded

DESTINATIONS = ("batterdest", "runner1stdest", "runner2nddest", "runner3rddest")
GENERIC_OUT, STRIKEOUT, STOLEN_BASE, CAUGHT_STEALING = 2, 3, 4, 6

#: Players who score on a play: destinations of 4 and more are home plate.
RUNS_SQL = " + ".join(f"CASE WHEN {d} >= 4 THEN 1 ELSE 0 END" for d in DESTINATIONS)
BASES_SQL = "concat({})".format(", ".join(
    f"CASE WHEN {runner} != '' THEN '{base}' ELSE '-' END"
    for base, runner in enumerate(("runnerid1st", "runnerid2nd", "runnerid3rd"), 1)))
BASES_AFTER_SQL = "concat({})".format(", ".join(
    "CASE WHEN {} THEN '{}' ELSE '-' END".format(" OR ".join(f"{d} = {base}" for d in DESTINATIONS), base)
    for base in (1, 2, 3)))

#: Weight column and the event type it values.
BATTING_WEIGHTS = (("wbb", IND.WALK), ("whbp", IND.HIT_BY_PITCH), ("w1b", IND.SINGLE),
                   ("w2b", IND.DOUBLE), ("w3b", IND.TRIPLE), ("whr", IND.HOME_RUN))


def run_expectancy(plays: DataFrame) -> DataFrame:
    """Mean runs that follow, per season, number of outs and occupied bases.

    Plays are summed per half-inning and state first, so the window that finds a
    half-inning's final score sees a few rows however often plays are repeated.
    """
    half = ["gameid", "inning", "battingteam"]
    score = F.expr("CASE WHEN battingteam = 0 THEN visscore ELSE homescore END")
    states = plays.groupBy(*half, "outs", F.expr(BASES_SQL).alias("bases")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("scores"), F.max(score + F.expr(RUNS_SQL)).alias("reached"))
    final = F.max("reached").over(Window.partitionBy(*half))
    return (states.withColumn("left", final * F.col("n") - F.col("scores"))
            .groupBy(T.season_of(F.col("gameid")).alias("season"), "outs", "bases")
            .agg(F.sum("n").alias("plays"), (F.sum("left") / F.sum("n")).alias("runs")))


def season_run_weights(plays: DataFrame) -> DataFrame:
    """Batting and base-stealing run weights of every season, from its own plays.

    A play is worth its runs plus the change in the runs expected to follow.
    Plays are counted by kind and by the states before and after them, so only
    those counts meet the expectancy table.
    """
    chances = " + ".join(f"({IND.INDICATOR_SQL[name]})" for name in ("ab", "bb", "hbp", "sh", "sf"))
    kinds = plays.groupBy(
        T.season_of(F.col("gameid")).alias("season"), "eventtype", "outs", F.expr(BASES_SQL).alias("bases"),
        (F.col("outs") + F.col("outsonplay")).alias("outs_after"), F.expr(BASES_AFTER_SQL).alias("bases_after"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.expr(RUNS_SQL)).alias("runs"), F.sum(F.expr(chances)).alias("chances"))
    expected = run_expectancy(plays).drop("plays")
    before = bounded(expected.withColumnRenamed("runs", "before"))
    after = bounded(expected.where("outs < 3").toDF("season", "outs_after", "bases_after", "after"))
    valued = (kinds.join(before, ["season", "outs", "bases"], "left")
              .join(after, ["season", "outs_after", "bases_after"], "left")
              .withColumn("value", F.col("runs") + F.col("n") * (F.coalesce("after", F.lit(0.0)) - F.col("before"))))

    def mean_value(*types: int) -> Column:
        chosen = F.col("eventtype").isin(*types)
        return F.try_divide(F.sum(F.when(chosen, F.col("value"))), F.sum(F.when(chosen, F.col("n"))))

    reached = F.col("eventtype").isin(*[e for _, e in BATTING_WEIGHTS])
    sums = valued.groupBy("season").agg(
        F.sum("chances").alias("chances"), F.sum(F.when(reached, F.col("n")).otherwise(0)).alias("n"),
        F.sum(F.when(reached, F.col("value")).otherwise(0.0)).alias("value"),
        mean_value(GENERIC_OUT, STRIKEOUT).alias("out"), mean_value(STOLEN_BASE).alias("runsb"),
        mean_value(CAUGHT_STEALING).alias("runcs"), *[mean_value(e).alias(name) for name, e in BATTING_WEIGHTS])
    scaled = sums.withColumn("wobascale", F.try_divide(F.col("n"), F.col("value") - F.col("n") * F.col("out")))
    return scaled.select("season", F.try_divide("n", "chances").alias("woba"), "wobascale",
                         *[((F.col(name) - F.col("out")) * F.col("wobascale")).alias(name) for name, _ in BATTING_WEIGHTS],
                         "runsb", "runcs")
