"""Jobs over a folder of stored tables: one function of (spark, folder) each.

Each job reads the tables it needs from ``folder`` (one Parquet dataset per
table, see :mod:`ballpark.sources.tables`) and returns the result as a lazy
DataFrame; nothing is collected.  Instead of a folder, jobs also take the tables of a
catalog (:class:`ballpark.sources.named.NamedTables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.operators.joins import bounded
from ballpark.operators.rank import best_in_group, rank_in_group
from ballpark.plans import (careers, codes, expectancy, facts, games, league, matchups, one_and_done, people, pitching,
                            simulations, value, win_probability)
from ballpark.sources.named import NamedTables
from ballpark.sources.tables import Tables, plays_of_season

DEFAULT_SEASON = 1992
DEFAULT_SINCE = "2024-02-01"


def _t(spark: SparkSession, folder: str | NamedTables) -> Tables | NamedTables:
    return Tables(spark, folder) if isinstance(folder, str) else folder


# --- codes -----------------------------------------------------------------

def canonical_team(spark, folder) -> DataFrame:
    return codes.canonical_team(_t(spark, folder).plays)


def canonical_franchise(spark, folder) -> DataFrame:
    return codes.canonical_franchise(_t(spark, folder).rosters)


def gameid_parts(spark, folder) -> DataFrame:
    return codes.gameid_parts(_t(spark, folder).plays)


def batting_team(spark, folder) -> DataFrame:
    return codes.batting_team(_t(spark, folder).plays)


# --- matchups --------------------------------------------------------------

def player_games(spark, folder) -> DataFrame:
    return matchups.player_games(_t(spark, folder).plays)


def regular_season_games(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return matchups.regular_season_games(t.plays, t.game_logs)


def unique_matchups(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return matchups.unique_matchups(t.plays, t.game_logs)


def located_matchups(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return matchups.located_matchups(t.plays, t.game_logs)


def career_span(spark, folder) -> DataFrame:
    return matchups.career_span(_t(spark, folder).rosters)


def matchup_counts(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return matchups.matchup_counts(t.plays, t.game_logs)


def top_matchups(spark, folder, k: int = 50) -> DataFrame:
    t = _t(spark, folder)
    return matchups.top_matchups(t.plays, t.game_logs, t.rosters, k=k)


def top_located_matchups(spark, folder, k: int = 50) -> DataFrame:
    t = _t(spark, folder)
    return matchups.top_located_matchups(t.plays, t.game_logs, t.rosters, k=k)


def games_since(spark, folder, since: str = DEFAULT_SINCE) -> DataFrame:
    """Game logs of games strictly after ``since`` (the filter reaches the scan).

    Of a loaded game-log table only the seasons from that of ``since`` on are read.
    """
    games, day = _t(spark, folder).game_logs, F.lit(since).cast("date")
    if "season" in games.columns:
        games = games.where(F.col("season") >= F.year(day)).drop("season")
    return games.where(F.col("game_date") > day)


# --- per-play facts --------------------------------------------------------

def play_indicators(spark, folder) -> DataFrame:
    return facts.play_indicators(_t(spark, folder).plays)


def batter_totals(spark, folder) -> DataFrame:
    return facts.batter_totals(_t(spark, folder).plays)


def running_events(spark, folder) -> DataFrame:
    return facts.running_events(_t(spark, folder).plays)


def stolen_bases(spark, folder) -> DataFrame:
    return facts.stolen_bases(_t(spark, folder).plays)


def caught_stealing(spark, folder) -> DataFrame:
    return facts.caught_stealing(_t(spark, folder).plays)


def stolen_base_season_totals(spark, folder) -> DataFrame:
    return facts.stolen_base_season_totals(_t(spark, folder).plays)


def caught_stealing_season_totals(spark, folder) -> DataFrame:
    return facts.caught_stealing_season_totals(_t(spark, folder).plays)


# --- league ----------------------------------------------------------------

def league_gdp(spark, folder) -> DataFrame:
    return league.league_gdp(_t(spark, folder).plays)


def runs_per_out(spark, folder) -> DataFrame:
    return league.runs_per_out(_t(spark, folder).game_logs)


def runs_per_win(spark, folder) -> DataFrame:
    return league.runs_per_win(_t(spark, folder).game_logs)


def league_games(spark, folder) -> DataFrame:
    return league.league_games(_t(spark, folder).plays)


def league_pa(spark, folder) -> DataFrame:
    return league.league_pa(_t(spark, folder).plays)


def league_wsb(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return league.league_wsb(t.plays, t.woba_constants)


def season_league_constants(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return league.season_league_constants(t.plays, t.game_logs, t.woba_constants)


# --- one-and-done and runs created -----------------------------------------

def one_and_done_set(spark, folder) -> DataFrame:
    return one_and_done.one_and_done(_t(spark, folder).rosters).drop("_year")


def one_and_done_keys(spark, folder) -> DataFrame:
    return one_and_done.one_and_done_keys(_t(spark, folder).rosters)


def one_and_done_plays(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return one_and_done.one_and_done_plays(t.plays, one_and_done.one_and_done_keys(t.rosters, stored=True))


def _ood(spark, folder, batting=True, running=True) -> one_and_done.OneAndDone:
    t = _t(spark, folder)
    return one_and_done.OneAndDone(t.plays, t.rosters, batting=batting, running=running)


def one_and_done_batter_totals(spark, folder) -> DataFrame:
    return _ood(spark, folder, running=False).batter_totals()


def one_and_done_steals(spark, folder) -> DataFrame:
    return _ood(spark, folder, batting=False).steals()


def one_and_done_caught(spark, folder) -> DataFrame:
    return _ood(spark, folder, batting=False).caught()


def one_and_done_zero_fill(spark, folder) -> DataFrame:
    return _ood(spark, folder).zero_fill()


def runs_created(spark, folder) -> DataFrame:
    return _ood(spark, folder).runs_created()


def runs_created_ranks(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return one_and_done.runs_created_ranks(t.plays, t.rosters)


def best_rc_by_franchise(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return one_and_done.best_rc_by_franchise(t.plays, t.rosters, method="technical")


def best_rc_sb_by_franchise(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return one_and_done.best_rc_by_franchise(t.plays, t.rosters, method="stolen_base")


# --- run values ------------------------------------------------------------

def _model(spark, folder, season=None) -> value.ValueModel:
    t = _t(spark, folder)
    return value.ValueModel(t.plays, t.game_logs, t.woba_constants, season=season)


def wraa(spark, folder) -> DataFrame:
    return _model(spark, folder).wraa()


def wgdp(spark, folder) -> DataFrame:
    return _model(spark, folder).wgdp()


def wsb(spark, folder) -> DataFrame:
    return _model(spark, folder).wsb()


def wsb_by_flags(spark, folder) -> DataFrame:
    return _model(spark, folder).wsb_by_flags().select(
        "batterid", "season", "team", "h_1b", "bb", "hbp", "sb", "cs", "lgwsb", "wsb")


def baserunning_runs(spark, folder) -> DataFrame:
    return _model(spark, folder).baserunning()


def replacement_runs(spark, folder) -> DataFrame:
    return _model(spark, folder).replacement()


def defense_franchise(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return value.defense_franchise(t.defense, t.team_franchise)


def positional_runs(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _model(spark, folder).positional(t.rosters, t.defense, t.team_franchise, fallback=True)


def positional_runs_strict(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return _model(spark, folder).positional(t.rosters, t.defense, t.team_franchise,
                                            fallback=False)


BATTER_WAR_COLUMNS = ("batterid", "season", "team", "wraa", "bsr", "rpos", "rlr", "rpw", "war")


def season_war(spark, folder, season: int = DEFAULT_SEASON) -> DataFrame:
    """WAR of every batter, franchise and season of one season."""
    t = _t(spark, folder)
    w = _model(spark, folder, season=season).batter_war(t.rosters, t.defense, t.team_franchise)
    return w.select(*BATTER_WAR_COLUMNS)


def war_all_seasons(spark, folder) -> DataFrame:
    """WAR of every batter, franchise and season after 1900: the one-season
    computation over all seasons at once (league values stay per season)."""
    t = _t(spark, folder)
    w = _model(spark, folder).batter_war(t.rosters, t.defense, t.team_franchise)
    return w.select(*BATTER_WAR_COLUMNS)


def busiest_batter(plays: DataFrame, rosters: DataFrame, season: int) -> DataFrame:
    """One-row frame: the rostered batter with the most plays of ``season`` (ties by id)."""
    listed = rosters.where(F.col("year") == season).select(F.col("playerid").alias("batterid"))
    per = (plays_of_season(plays, season).join(listed.distinct(), "batterid", "left_semi")
           .groupBy("batterid").agg(F.count(F.lit(1)).alias("_n")))
    return per.orderBy(F.col("_n").desc(), F.col("batterid")).limit(1).select("batterid")


def _player_filter(df: DataFrame, plays: DataFrame, rosters: DataFrame, season: int,
                   player: str | None) -> DataFrame:
    if player is not None:
        return df.where(F.col("batterid") == F.lit(player))
    return df.join(bounded(busiest_batter(plays, rosters, season)), "batterid", "left_semi")


def player_drilldown(spark, folder, player: str | None = None,
                     season: int = DEFAULT_SEASON) -> DataFrame:
    """Stolen-base run rows of one batter and season with the constants used.

    Without ``player`` the season's busiest rostered batter is shown.
    """
    t = _t(spark, folder)
    rows = _model(spark, folder, season=season).wsb_by_flags()
    rows = _player_filter(rows, t.plays, t.rosters, season, player)
    return rows.select("batterid", "season", "team", "sb", "runsb", "cs", "runcs", "lgwsb",
                       "h_1b", "bb", "hbp", "wsb")


def player_war_drilldown(spark, folder, player: str | None = None,
                         season: int = DEFAULT_SEASON) -> DataFrame:
    """WAR rows (with components) of one batter and season.

    Without ``player`` the season's busiest rostered batter is shown.
    """
    t = _t(spark, folder)
    return _player_filter(season_war(spark, folder, season), t.plays, t.rosters, season, player)


# --- wins above replacement of one-and-done seasons -------------------------

def war(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return value.one_and_done_war(t.plays, t.rosters, t.defense, t.team_franchise, t.game_logs, t.woba_constants)


def war_ranks(spark, folder) -> DataFrame:
    return rank_in_group(war(spark, folder), ["team"], "war", "war_rank")


def best_war_by_franchise(spark, folder) -> DataFrame:
    best = best_in_group(war(spark, folder), ["team"], "war", "war_rank")
    return best.select("batterid", "lastname", "firstname", "team", "yr", "war", "war_rank")


# --- run values of plays, whole games, pitchers, simulations ----------------

def run_expectancy(spark, folder) -> DataFrame:
    return expectancy.run_expectancy(_t(spark, folder).plays)


def season_run_weights(spark, folder) -> DataFrame:
    return expectancy.season_run_weights(_t(spark, folder).plays)


def game_audit(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return games.game_audit(t.plays, t.game_logs)


def daily_standings(spark, folder) -> DataFrame:
    return games.daily_standings(_t(spark, folder).game_logs)


def hitting_streaks(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return games.hitting_streaks(t.plays, t.game_logs)


def pitcher_one_and_done(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return pitching.pitcher_one_and_done(t.plays, t.rosters, t.woba_constants)


def simulation_outlook(spark, folder) -> DataFrame:
    return simulations.simulation_outlook(_t(spark, folder).sim_standings)


def simulation_rank_moves(spark, folder) -> DataFrame:
    return simulations.simulation_rank_moves(_t(spark, folder).sim_rank_changes)


def win_probability_added(spark, folder) -> DataFrame:
    return win_probability.win_probability_added(_t(spark, folder).plays)


# --- players across seasons and sources --------------------------------------

def similar_careers(spark, folder) -> DataFrame:
    return careers.similar_careers(_t(spark, folder).plays)


def player_crosswalk(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return people.player_crosswalk(t.defense, t.team_franchise, t.rosters)


def teammate_chains(spark, folder, start: str | None = None) -> DataFrame:
    """Links from ``start``, by default the player with the most team seasons, to every player."""
    return people.teammate_chains(_t(spark, folder).rosters, start)
