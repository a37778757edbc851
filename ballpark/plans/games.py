"""Whole games: play-by-play held against the game logs, and batters' hitting streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.plans.expectancy import RUNS_SQL
from ballpark.plans.matchups import in_regular_season


def final_score(score: str, batting: str) -> Column:
    """The largest score a side reached: ``score`` before a play plus the play's runs while it was ``batting``."""
    return F.max(F.expr(f"{score} + CASE WHEN {batting} THEN {RUNS_SQL} ELSE 0 END"))


def game_audit(plays: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Every game of either side: its rows, its repeated plays and whether the final scores agree."""
    # Dealt by game once: copies of a play lie in the same game.
    played = (plays.repartition("gameid").groupBy(*plays.columns).agg(F.count(F.lit(1)).alias("_copies")).groupBy("gameid")
              .agg(F.sum("_copies").alias("play_rows"), F.sum(F.col("_copies") - 1).alias("repeated_rows"),
                   final_score("visscore", "battingteam = 0").alias("visitor_runs"),
                   final_score("homescore", "battingteam != 0").alias("home_runs")))
    gameid = F.concat("home_team", F.date_format("game_date", "yyyyMMdd"), F.col("game_num").cast("string"))
    logged = game_logs.groupBy(gameid.alias("gameid")).agg(
        F.count(F.lit(1)).alias("log_rows"), F.collect_set(F.struct("roadscore", "homescore")).alias("scores"))
    agrees = F.exists("scores", lambda s: (s.roadscore == F.col("visitor_runs")) & (s.homescore == F.col("home_runs")))
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return played.join(logged, "gameid", "full").select(
        "gameid", count("play_rows"), count("repeated_rows"), count("log_rows"), "visitor_runs", "home_runs",
        F.when(F.col("play_rows").isNotNull() & F.col("log_rows").isNotNull(),
               F.coalesce(agrees, F.lit(False))).alias("score_agrees"))


def hitting_streaks(plays: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Each batter's longest run of successive games with a hit; of equal ones the earliest.

    A streak is known by the number of hitless games before it.  They are counted
    within each month, and the months before are added, so that a batter id that
    stands for many players is no burden on one task.
    """
    games = (in_regular_season(plays.select("gameid", "batterid", "abflag", "sfflag", "hitvalue"), game_logs)
             .groupBy("batterid", "gameid")
             .agg(F.max(F.expr("abflag = 'T' OR sfflag = 'T'")).alias("counts"),
                  F.coalesce(F.max(F.col("hitvalue") != 0), F.lit(False)).alias("hit"))
             .where("counts")
             .select("batterid", "hit", F.substring("gameid", 4, 6).alias("month"), F.struct(
                 F.concat(F.substring("gameid", 4, 9), F.substring("gameid", 1, 3)).alias("order"), "gameid").alias("game")))
    hitless = F.sum((~F.col("hit")).cast("long"))
    earlier = Window.partitionBy("batterid").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = games.groupBy("batterid", "month").agg(hitless.alias("n")).select(
        "batterid", "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("batterid", "month").orderBy("game").rowsBetween(Window.unboundedPreceding, 0)
    streaks = (games.withColumn("streak", hitless.over(within)).where("hit").join(months, ["batterid", "month"])
               .groupBy("batterid", (F.col("streak") + F.col("before")).alias("streak"))
               .agg(F.count(F.lit(1)).alias("games"), F.min("game").alias("first"), F.max("game").alias("last")))
    best = F.min(F.struct((-F.col("games")).alias("rank"), "first", "last", "games"))
    return streaks.groupBy("batterid").agg(best.alias("best")).select(
        "batterid", "best.games", F.col("best.first.gameid").alias("first_game"), F.col("best.last.gameid").alias("last_game"))


def daily_standings(game_logs: DataFrame) -> DataFrame:
    """Wins, losses and games behind the leader of every team of a league after each of its days of play."""
    games = game_logs.dropDuplicates(["game_date", "game_num", "home_team"])

    def side(team: str, league: str, own: str, other: str):
        return F.struct(F.col(league).alias("league"), F.col(team).alias("team"),
                        (F.col(own) > F.col(other)).cast("long").alias("won"), (F.col(own) < F.col(other)).cast("long").alias("lost"))

    results = games.select(F.year("game_date").alias("season"), "game_date", F.inline(F.array(
        side("visiting_team", "visiting_league", "roadscore", "homescore"), side("home_team", "home_league", "homescore", "roadscore"))))
    days = results.groupBy("season", "league", "team", "game_date").agg(F.sum("won").alias("won"), F.sum("lost").alias("lost"))
    # A league has a few dozen teams and at most a day of play for each day of the year.
    calendar = days.select("season", "league", "game_date").distinct().join(days.select("season", "league", "team").distinct(), ["season", "league"])
    so_far = Window.partitionBy("season", "league", "team").orderBy("game_date")
    table = calendar.join(days, ["season", "league", "team", "game_date"], "left").select(
        "season", "league", "game_date", "team", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(n) for c, n in (("won", "wins"), ("lost", "losses"))])
    ahead = F.col("wins") - F.col("losses")
    leader = F.max(ahead).over(Window.partitionBy("season", "league", "game_date"))
    return table.withColumn("games_behind", (leader - ahead) / F.lit(2.0))
