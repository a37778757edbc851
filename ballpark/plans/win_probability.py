"""How much each player's plays changed their team's chance of winning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.functions import teams as T
from ballpark.operators.joins import bounded
from ballpark.operators.materialize import materialize_wide
from ballpark.plans.expectancy import BASES_AFTER_SQL, BASES_SQL, RUNS_SQL
from ballpark.plans.games import final_score

NO_RUNNERS = "---"
NEGLIGIBLE = 1e-9


def _state(inning: Column, side: Column, outs: Column, bases: Column, lead: Column) -> Column:
    return F.struct(inning.alias("inning"), side.alias("side"), outs.alias("outs"), bases.alias("bases"), lead.alias("lead"))


def valued_plays(plays: DataFrame) -> DataFrame:
    """Each play's ``state`` before it and ``next`` after it, and the batting side's ``result`` of the game.

    After the third out ``next`` is the start of the other side's turn (``over``).  There is one
    final score per game, so a hash table of each task's games finds them without sorting the plays.
    """
    finals = plays.groupBy("gameid").agg(final_score("visscore", "battingteam = 0").alias("visitors"),
                                         final_score("homescore", "battingteam != 0").alias("home"))
    lead = F.expr("CASE WHEN battingteam = 0 THEN visscore - homescore ELSE homescore - visscore END")
    visitors, outs, lead_after = F.col("battingteam") == 0, F.col("outs") + F.col("outsonplay"), lead + F.expr(RUNS_SQL)
    over = outs >= 3
    following = F.when(over, _state(F.when(visitors, F.col("inning")).otherwise(F.col("inning") + 1),
                                    visitors.cast("int"), F.lit(0), F.lit(NO_RUNNERS), -lead_after))
    states = plays.select(
        "gameid", "battingteam", "batterid", "pitcherid", over.alias("over"),
        _state(F.col("inning"), (~visitors).cast("int"), F.col("outs"), F.expr(BASES_SQL), lead).alias("state"),
        following.otherwise(_state(F.col("inning"), (~visitors).cast("int"), outs, F.expr(BASES_AFTER_SQL), lead_after)).alias("next"))
    ahead = F.signum(F.col("visitors") - F.col("home")) * F.expr("CASE WHEN battingteam = 0 THEN 1 ELSE -1 END")
    return states.join(finals.hint("shuffle_hash"), "gameid").select(
        T.season_of(F.col("gameid")).alias("season"), "batterid", "pitcherid", ((ahead + 1) / 2).alias("result"), "over", "state", "next")


def win_probability_added(plays: DataFrame) -> DataFrame:
    """Chances of winning that each player added per season, at bat and as pitcher.

    The chance of a state is the mean result of all plays made in it.  A play is worth the
    chance after it less the chance before it; where no play was made in the later state,
    the game's result takes its place.  There are as many states as innings, outs, bases
    and leads occur together, whatever the number of games, so their chances are broadcast.
    The plays with their game's result are stored once and read twice.
    """
    rows = materialize_wide(valued_plays(plays), "valued-plays")
    chances = rows.groupBy("state").agg(F.avg("result").alias("chance"))
    later = chances.toDF("next", "later")
    change = F.coalesce(F.when(F.col("over"), 1 - F.col("later")).otherwise(F.col("later")), F.col("result")) - F.col("chance")
    none = F.lit(0.0)
    credits = rows.join(bounded(chances), "state").join(bounded(later), "next", "left").select("season", F.inline(F.array(
        F.struct(F.col("batterid").alias("playerid"), change.alias("batting"), none.alias("pitching")),
        F.struct(F.col("pitcherid").alias("playerid"), none.alias("batting"), (-change).alias("pitching")))))

    def total(name: str) -> Column:
        return F.when(F.abs(F.sum(name)) > NEGLIGIBLE, F.sum(name)).otherwise(0.0).alias(name)

    return credits.groupBy("season", "playerid").agg(total("batting"), total("pitching"))
