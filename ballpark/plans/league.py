"""League-level values per season: double plays, scoring, games, plate
appearances and the stolen-base run rate.

Every frame here has one row per season, so it is broadcast into the
player-level joins without a size check (its size is bounded by the number
of seasons, not by the plays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.functions import metrics as M
from ballpark.functions import teams as T
from ballpark.operators.joins import bounded
from ballpark.plans import facts as FX

MODERN_ERA = 1900  # league values cover seasons after this year


def modern(df: DataFrame, col: str = "season") -> DataFrame:
    return df.where(F.col(col) > MODERN_ERA)


def league_counts(rows: DataFrame) -> DataFrame:
    """Per season > 1900: double plays, chances, plate appearances and the
    singles + walks + hit-by-pitch count that the steal rate divides by.

    ``rows`` is either per-play indicators or per-player facts: both carry
    ``season`` and the indicator columns, and sums of sums are sums.
    """
    return modern(rows).groupBy("season").agg(
        F.sum("gdp").cast("double").alias("lggdp"),
        F.sum("gdpo").cast("double").alias("lggdpo"),
        F.coalesce(F.sum("pa"), F.lit(0)).cast("bigint").alias("lgpa"),
        (F.sum("h_1b") + F.sum("bb") + F.sum("hbp")).cast("bigint").alias("_chances"),
    )


def league_gdp(plays: DataFrame) -> DataFrame:
    return league_counts(FX.play_indicators(plays)).select("season", "lggdp", "lggdpo")


def league_pa(plays: DataFrame) -> DataFrame:
    return league_counts(FX.play_indicators(plays)).select("season", "lgpa")


def league_games(plays: DataFrame) -> DataFrame:
    """Distinct game ids per season > 1900."""
    games = modern(plays.select(T.season_of(F.col("gameid")).alias("season"), "gameid"))
    return games.groupBy("season").agg(F.countDistinct("gameid").alias("lgg"))


def _scoring(game_logs: DataFrame) -> DataFrame:
    return game_logs.groupBy(F.year("game_date").alias("season")).agg(
        (F.sum("roadscore") + F.sum("homescore")).alias("_runs"),
        F.sum("length_of_game_outs").alias("_outs"))


def runs_per_out(game_logs: DataFrame) -> DataFrame:
    """League runs per out by calendar year of the logged games."""
    return _scoring(game_logs).select(
        "season", M.runs_per_out(F.col("_runs"), F.col("_outs")).alias("lgrpo"))


def runs_per_win(game_logs: DataFrame) -> DataFrame:
    """League runs per win by year, years after 1900."""
    return modern(_scoring(game_logs.where(F.year("game_date") > MODERN_ERA))).select(
        "season", M.runs_per_win(F.col("_runs"), F.col("_outs")).alias("rpw"))


def scoring(game_logs: DataFrame) -> DataFrame:
    """Runs per out and runs per win per year after 1900, from one aggregation
    of the game logs."""
    runs, outs = F.col("_runs"), F.col("_outs")
    return modern(_scoring(game_logs.where(F.year("game_date") > MODERN_ERA))).select(
        "season", M.runs_per_out(runs, outs).alias("lgrpo"),
        M.runs_per_win(runs, outs).alias("rpw"))


def season_sums(facts: DataFrame) -> DataFrame:
    """Per season > 1900, from season or player facts in one aggregation: double
    plays and chances, plate appearances, the singles + walks + hit-by-pitch
    count that the steal rate divides by, and the league's stolen bases and
    caught stealing (NULL for a season without any such code)."""
    return modern(facts).groupBy("season").agg(
        F.sum("gdp").cast("double").alias("lggdp"),
        F.sum("gdpo").cast("double").alias("lggdpo"),
        F.coalesce(F.sum("pa"), F.lit(0)).cast("bigint").alias("lgpa"),
        (F.sum("h_1b") + F.sum("bb") + F.sum("hbp")).cast("bigint").alias("_chances"),
        F.when(F.sum("sb_rows") > 0, F.sum("sb").cast("double")).alias("_sb"),
        F.when(F.sum("cs_rows") > 0, F.sum("cs").cast("double")).alias("_cs"))


def _steal_rate(sb="_sb", cs="_cs") -> F.Column:
    c = F.col
    return M.league_wsb(c(sb), c("runsb"), c(cs), c("runcs"), c("_chances"))


def league_wsb(plays: DataFrame, woba: DataFrame) -> DataFrame:
    """lgwsb per season > 1900: (sb runsb + cs runcs) / chances."""
    sums = season_sums(FX.season_facts(plays))
    consts = bounded(woba.select("season", "runsb", "runcs"))
    return sums.join(consts, "season", "left").select("season", _steal_rate().alias("lgwsb"))


WEIGHTS = ("woba", "wobascale", "wbb", "whbp", "w1b", "w2b", "w3b", "whr", "runsb", "runcs")
LEAGUE_COLUMNS = ("season", "lggdp", "lggdpo", "lgrpo", "rpw", "lgwsb", "lgg", "lgpa", "woba", "wobascale", "runsb", "runcs")


def league_table(sums: DataFrame, games: DataFrame, game_logs: DataFrame,
                 woba: DataFrame) -> DataFrame:
    """All league values and run weights per season of ``sums`` (see :func:`season_sums`).

    Besides the sums there are three one-row-per-season inputs (games,
    scoring, constants), all broadcast.
    """
    j = (sums.join(bounded(scoring(game_logs)), "season", "left")
         .join(bounded(games), "season", "left")
         .join(bounded(woba.select("season", *WEIGHTS)), "season", "left"))
    return j.withColumn("lgwsb", _steal_rate())


def league_of(facts: DataFrame, plays: DataFrame, game_logs: DataFrame,
              woba: DataFrame) -> DataFrame:
    """League table from the facts of all plays (and their distinct games)."""
    return league_table(season_sums(facts), league_games(plays), game_logs, woba)


def season_league_constants(plays: DataFrame, game_logs: DataFrame,
                            woba: DataFrame) -> DataFrame:
    return league_of(FX.season_facts(plays), plays, game_logs, woba).select(*LEAGUE_COLUMNS)
