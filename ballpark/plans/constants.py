"""Season constants, published or worked out, and league values kept up load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark import schemas as S
from ballpark.functions import teams as T
from ballpark.operators.joins import bounded
from ballpark.plans import facts as FX
from ballpark.plans import league as LG
from ballpark.plans.expectancy import RUNS_SQL, season_run_weights
from ballpark.plans.pitching import COST_SQL
from ballpark.sources.loads import loads, publish, read_loads


def complete_constants(published: DataFrame, plays: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Published season constants, and for every further season of plays those that its plays and game logs give.

    ``published`` tells which is which.  A worked-out ``cfip`` makes the league's
    fielding-independent runs equal its runs per nine innings.
    """
    known = published.select(*S.WOBA_CONSTANTS.names, F.lit(True).alias("published"))
    season = T.season_of(F.col("gameid"))
    sums = plays.groupBy(season.alias("season")).agg(
        F.sum(F.expr(RUNS_SQL)).alias("_runs"), F.count(F.when(F.col("battereventflag") == "T", 1)).alias("_pa"),
        F.sum("outsonplay").alias("_outs"), F.sum(F.expr(COST_SQL)).alias("_cost"))
    others = (sums.join(bounded(known.select("season")), "season", "left_anti")
              .join(bounded(season_run_weights(plays)), "season", "left")
              .join(bounded(LG.runs_per_win(game_logs)), "season", "left"))
    values = {"r_pa": F.try_divide("_runs", "_pa"), "r_w": F.col("rpw"),
              "cfip": F.try_divide(27 * F.col("_runs") - 3 * F.col("_cost"), F.col("_outs"))}
    return known.unionByName(others.select(*[values.get(c, F.col(c)).alias(c) for c in S.WOBA_CONSTANTS.names],
                                           F.lit(False).alias("published")))


def update_league_sums(spark: SparkSession, plays: str, sums: str) -> list[str]:
    """Add what the loads of the table at ``plays`` give for each season to the table at ``sums``.

    Only loads that are new since the last call are read; their names are returned.  A call that was
    stopped can be repeated.
    """
    games = f"{sums}/games"
    new = [load for load in loads(spark, plays) if load not in set(loads(spark, f"{sums}/seasons"))]
    for load in new:
        rows = read_loads(spark, plays, [load])
        publish(rows.select(T.season_of(F.col("gameid")).alias("season"), "gameid").distinct(), games, load)
        publish(FX.season_facts(rows), f"{sums}/seasons", load)  # last: it marks the load as done
    return new


def stored_league_constants(sums: str, game_logs: DataFrame, woba: DataFrame) -> DataFrame:
    """League values per season, as ``season_league_constants`` gives, from the stored sums at ``sums``."""
    spark = game_logs.sparkSession
    games = (LG.modern(read_loads(spark, f"{sums}/games")).groupBy("season")
             .agg(F.countDistinct("gameid").alias("lgg")))
    totals = LG.season_sums(read_loads(spark, f"{sums}/seasons"))
    return LG.league_table(totals, games, game_logs, woba).select(*LG.LEAGUE_COLUMNS)
