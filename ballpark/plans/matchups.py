"""Distinct team matchups per player and the players with the most of them.

A player's matchups are the pairs of teams in regular-season games where the
player batted (a completed plate appearance) or pitched.  Team codes go
through the matchup rename rules, so a franchise that only changed its name
counts once.

Plan: one scan of plays -> broadcast semi join with the logged game dates
(bounded: one row per calendar date) -> one row per appearance -> distinct
(player, matchup) with map-side partial aggregation -> count per player ->
join to the roster span -> top-k.  A player holding a large share of all plays
is collapsed map-side to at most one row per matchup per task, so no task sees
the hot player's plays whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.functions import teams as T
from ballpark.operators.joins import bounded


# Players of a play: the batter when the plate appearance was completed
# (flag not 'F'), and always the pitcher.
APPEARING_SQL = ("array("
                 "CASE WHEN battereventflag != 'F' THEN named_struct('playerid', batterid) END, "
                 "named_struct('playerid', pitcherid))")


def _appearances(plays: DataFrame) -> DataFrame:
    """One row per (play, player) of the plays' batters and pitchers."""
    rows = plays.select("gameid", "visitingteam", F.explode(F.expr(APPEARING_SQL)).alias("_who"))
    return rows.where(F.col("_who").isNotNull()).select(
        F.col("_who.playerid").alias("playerid"), "visitingteam",
        T.home_code(F.col("gameid")).alias("hometeam"), "gameid")


def player_games(plays: DataFrame) -> DataFrame:
    """Distinct (player, visitor, home, game) appearances, codes raw."""
    return _appearances(plays).distinct()


def logged_dates(game_logs: DataFrame) -> DataFrame:
    """Distinct dates of logged games as ``yyyymmdd`` text (one row per date)."""
    return (game_logs.where(F.col("game_date").isNotNull())
            .select(F.date_format("game_date", "yyyyMMdd").alias("_date")).distinct())


def in_regular_season(plays: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Plays whose game date is the date of some logged game.

    Compares the date text of the game id with the logged dates rendered as
    text, so no per-play date parsing is needed.
    """
    dates = bounded(logged_dates(game_logs))
    return plays.join(dates, T.date_text(F.col("gameid")) == F.col("_date"), "left_semi")


def regular_season_games(plays: DataFrame, game_logs: DataFrame) -> DataFrame:
    return in_regular_season(plays.select("gameid"), game_logs).distinct()


def unique_matchups(plays: DataFrame, game_logs: DataFrame, located: bool = False) -> DataFrame:
    """Distinct (player, matchup) of regular-season appearances.

    ``located=False``: the two mapped codes in binary order (A at B = B at A);
    ``located=True``: mapped visitor code then mapped home code.
    """
    cols = plays.select("gameid", "visitingteam", "batterid", "pitcherid", "battereventflag")
    apps = _appearances(in_regular_season(cols, game_logs))
    pair = T.team_pair(T.matchup_team("visitingteam"),
                       T.matchup_team("hometeam"), located=located)
    return apps.select("playerid", pair.alias("matchup")).distinct()


def located_matchups(plays: DataFrame, game_logs: DataFrame) -> DataFrame:
    return unique_matchups(plays, game_logs, located=True)


def matchup_counts(plays: DataFrame, game_logs: DataFrame, located: bool = False) -> DataFrame:
    """Number of distinct non-NULL matchups per player (NULL id included)."""
    return (unique_matchups(plays, game_logs, located)
            .groupBy("playerid").agg(F.count("matchup").alias("uniqueteampairings")))


def career_span(rosters: DataFrame) -> DataFrame:
    """First and last roster season per player and name spelling."""
    name = F.concat(F.col("firstname"), F.lit(" "), F.col("lastname"))
    return (rosters.groupBy("playerid", name.alias("playername"))
            .agg(F.min("year").alias("careerstart"), F.max("year").alias("careerend")))


def top_matchups(plays: DataFrame, game_logs: DataFrame, rosters: DataFrame,
                 k: int = 50, located: bool = False) -> DataFrame:
    """The ``k`` name/span groups with the most distinct matchups.

    Counts are taken per player first and then joined to the roster span (a
    player with two name spellings joins twice).  Players without a roster
    row fall into one group with NULL name, id and span, whose count sums all
    their matchups.  Ties at the cut are broken by id, then name.
    """
    counts = matchup_counts(plays, game_logs, located).withColumnRenamed("playerid", "_pid")
    span = career_span(rosters)
    joined = counts.join(span, counts["_pid"] == span["playerid"], "left")
    groups = (joined.groupBy("playername", "playerid", "careerstart", "careerend")
              .agg(F.sum("uniqueteampairings").cast("bigint").alias("uniqueteampairings")))
    ranked = groups.orderBy(F.col("uniqueteampairings").desc(),
                            F.col("playerid").asc_nulls_last(),
                            F.col("playername").asc_nulls_last())
    return ranked.limit(k).select("playername", "playerid", "uniqueteampairings",
                                  "careerstart", "careerend")


def top_located_matchups(plays: DataFrame, game_logs: DataFrame, rosters: DataFrame,
                         k: int = 50) -> DataFrame:
    return top_matchups(plays, game_logs, rosters, k=k, located=True)
