"""One-and-done seasons of pitchers, valued by what no fielder can change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.functions import indicators as IND
from ballpark.functions import teams as T
from ballpark.operators.joins import bounded
from ballpark.operators.rank import rank_in_group
from ballpark.plans.expectancy import STRIKEOUT
from ballpark.plans.one_and_done import one_and_done_keys

#: Cost of a play in runs per nine innings: home runs, free passes, strikeouts.
COST_SQL = (f"CASE WHEN eventtype = {IND.HOME_RUN} THEN 13 WHEN eventtype = {STRIKEOUT} THEN -2 "
            f"WHEN eventtype IN ({IND.WALK}, {IND.INTENTIONAL_WALK}, {IND.HIT_BY_PITCH}) THEN 3 ELSE 0 END")
FIELDING_CODE_SQL = "CASE WHEN battingteam = 0 THEN substring(gameid, 1, 3) ELSE visitingteam END"


def pitcher_one_and_done(plays: DataFrame, rosters: DataFrame, constants: DataFrame) -> DataFrame:
    """Pitchers' one-and-done seasons, ranked within the franchise by runs saved against the league."""
    pitched = (plays.withColumn("_code", F.expr(FIELDING_CODE_SQL))
               .groupBy(F.col("pitcherid").alias("playerid"), T.season_of(F.col("gameid")).alias("yr"),
                        F.expr(T.rules_sql("_code")).alias("team"))
               .agg(F.sum("outsonplay").alias("outs"), F.sum(F.expr(COST_SQL)).alias("cost")))
    league = pitched.groupBy("yr").agg(F.sum("outs").cast("double").alias("all_outs"), F.sum("cost").alias("all_cost"))
    base = constants.select(F.col("season").alias("yr"), "cfip")
    valued = (one_and_done_keys(rosters).join(pitched, ["playerid", "team", "yr"])
              .join(bounded(league), "yr").join(bounded(base), "yr", "left"))
    saved = F.col("all_cost") * F.col("outs") - F.col("cost") * F.col("all_outs")
    valued = valued.select("playerid", "lastname", "firstname", "team", "yr", "outs",
                           (F.try_divide(3 * F.col("cost"), F.col("outs")) + F.col("cfip")).alias("fip"),
                           F.try_divide(saved, 9 * F.col("all_outs")).alias("fip_runs"))
    return rank_in_group(valued, ["team"], "fip_runs", "franchise_rank", nulls_first=False)
