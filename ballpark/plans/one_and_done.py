"""One-and-done players: exactly one roster row for a franchise.

Their batting and running for that franchise is found by matching
``player id || raw batting code`` against ``player id || franchise``.  The
play side is deliberately not mapped, so seasons played under a former code
of the franchise do not match.

The batting and steal totals are built from the per-player facts (one scan
of plays, aggregated per player, season and raw code) and only then matched
against the keys, so the key join runs on aggregated rows, never on plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.functions import metrics as M
from ballpark.functions import teams as T
from ballpark.operators.materialize import materialize
from ballpark.operators.rank import best_in_group, rank_in_group
from ballpark.plans import facts as FX

# Federal League teams (1914-1915), left out of one-and-done seasons.
EXCLUDED_TEAMS = ("BLF", "BRF", "SLF", "PTF")
# Player left out by name (first name and last name written together).
EXCLUDED_NAMES = ("DanVogelbach",)


def one_and_done(rosters: DataFrame, stored: bool = False) -> DataFrame:
    """Roster rows that are the only row of their player and franchise.

    The count runs over the whole table (repeated rows count twice, excluded
    teams included); the exclusions then apply to that single row.  A kept
    group holds exactly one row, so its fields are the group's maxima: one
    aggregation with map-side combining, no join back and no window.  ``stored`` writes
    the groups out, so that Spark can filter plays by them before it shuffles plays.
    """
    fr = T.franchise("team").alias("_franchise")
    groups = rosters.groupBy("playerid", fr).agg(
        F.count(F.lit(1)).alias("_n"), F.max("lastname").alias("lastname"),
        F.max("firstname").alias("firstname"), F.max("team").alias("_team"),
        F.max("year").alias("_year"))
    if stored:
        groups = materialize(groups)
    name = F.concat(F.col("firstname"), F.col("lastname"))
    kept = groups.where((F.col("_n") == 1)
                        & ~F.col("_team").isin(*EXCLUDED_TEAMS)
                        & ~name.isin(*EXCLUDED_NAMES))
    return kept.select("playerid", "lastname", "firstname", F.col("_franchise").alias("team"),
                       "_year")


def one_and_done_keys(rosters: DataFrame, stored: bool = False) -> DataFrame:
    """One-and-done rows with their season and the key ``playerid || team``."""
    ood = one_and_done(rosters, stored)
    return ood.select("playerid", "lastname", "firstname", "team",
                      F.col("_year").alias("yr"),
                      F.concat(F.col("playerid"), F.col("team")).alias("pkey"))


def _pkeys(keys: DataFrame) -> DataFrame:
    """Distinct keys.  Their number grows with the rosters, so the join is a
    plain one: adaptive execution broadcasts the keys when their measured
    size is small, and shuffles both sides otherwise."""
    return keys.select("pkey").distinct()


def one_and_done_plays(plays: DataFrame, keys: DataFrame) -> DataFrame:
    """Plays batted by a one-and-done player for the key's raw team code.

    Where the keys are too many to broadcast, Spark builds a Bloom filter of them, if they are
    stored, and shuffles only the plays that pass it.
    """
    code = T.batting_code(F.col("battingteam"), F.col("visitingteam"), F.col("gameid"))
    src = plays.select("gameid", "batterid", code.alias("batting_code"), "eventtype", "eventcode")
    matched = src.join(keys.select("pkey"), F.concat(F.col("batterid"), F.col("batting_code"))
                       == F.col("pkey"), "left_semi")
    return matched.select("gameid", "batterid", "batting_code",
                          T.season_of(F.col("gameid")).alias("season"), "eventtype", "eventcode")


def matching_facts(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Fact rows (raw code) whose ``pid || code`` is a one-and-done key."""
    return facts.join(_pkeys(keys), F.concat(F.col("pid"), F.col("code")) == F.col("pkey"),
                      "left_semi")


RC_TOTALS = ("ab", "h", "tb", "bb", "ibb", "hbp", "gdp", "sh", "sf")
ZERO_FILLED = ("ab", "h", "tb", "bb", "ibb", "hbp", "gdp", "sb", "cs")


def season_totals(matched: DataFrame) -> DataFrame:
    """Batting totals, steals and caught stealing of matching fact rows per
    (player, season) in one aggregation (the team is not a key).

    ``n_bat`` counts the batted plays, so a player season with only steal
    credits has ``n_bat = 0`` and NULL batting totals.
    """
    aggs = []
    if "n_bat" in matched.columns:
        aggs.append(F.sum("n_bat").alias("n_bat"))
        aggs += [F.sum(n).cast("bigint").alias(n) for n in RC_TOTALS]
    aggs += [F.sum(k).cast("bigint").alias(k) for k in ("sb", "cs") if k in matched.columns]
    return matched.groupBy(F.col("pid").alias("batterid"), "season").agg(*aggs)


def batter_season_totals(totals: DataFrame) -> DataFrame:
    """Season batting totals of player seasons with batted plays."""
    return totals.where(F.col("n_bat") > 0).select("batterid", "season", *RC_TOTALS)


def season_steals(totals: DataFrame, kind: str) -> DataFrame:
    """(runnerid, season, sb|cs) of player seasons with any such credit."""
    return totals.where(F.col(kind) > 0).select(F.col("batterid").alias("runnerid"), "season",
                                                kind)


def zero_fill(totals: DataFrame) -> DataFrame:
    """Batting totals with steals and caught stealing, missing counts as 0."""
    zero = F.lit(0).cast("bigint")
    return totals.where(F.col("n_bat") > 0).select(
        "batterid", "season", "sh", "sf",
        *[F.coalesce(F.col(n), zero).alias(n) for n in ZERO_FILLED])


def runs_created_from(filled: DataFrame, keys: DataFrame) -> DataFrame:
    """Both runs-created values per one-and-done player season with at bats."""
    k = keys.select(F.col("playerid").alias("batterid"), "lastname", "firstname", "team",
                    F.col("yr").alias("season"))
    j = filled.where(F.col("ab") > 0).join(k, ["batterid", "season"], "inner")
    c = F.col
    return j.select(
        "batterid", "lastname", "firstname", "team", "season",
        M.rc_stolen_base(c("h"), c("bb"), c("ibb"), c("cs"), c("tb"), c("sb"), c("ab"))
        .alias("rc_sbmethod"),
        M.rc_technical(c("h"), c("bb"), c("ibb"), c("cs"), c("hbp"), c("gdp"), c("tb"), c("sh"),
                       c("sf"), c("sb"), c("ab")).alias("rctechnical"),
    )


class OneAndDone:
    """The one-and-done pipeline over one scan of plays.

    Plays are aggregated to (player, season, raw code), matched against the
    keys, and summed per (player, season) once: batting totals, steals,
    caught stealing and their zero-filled combination are all projections of
    that one result, so the plan has a single consumer of the scan.
    """

    def __init__(self, plays: DataFrame, rosters: DataFrame,
                 batting: bool = True, running: bool = True):
        self.keys = one_and_done_keys(rosters)
        matched = matching_facts(FX.player_facts(plays, batting=batting, running=running),
                                 self.keys)
        self.totals = season_totals(matched)

    def batter_totals(self) -> DataFrame:
        return batter_season_totals(self.totals)

    def steals(self) -> DataFrame:
        return season_steals(self.totals, "sb")

    def caught(self) -> DataFrame:
        return season_steals(self.totals, "cs")

    def zero_fill(self) -> DataFrame:
        return zero_fill(self.totals)

    def runs_created(self) -> DataFrame:
        return runs_created_from(self.zero_fill(), self.keys)


def runs_created(plays: DataFrame, rosters: DataFrame) -> DataFrame:
    return OneAndDone(plays, rosters).runs_created()


def runs_created_ranks(plays: DataFrame, rosters: DataFrame) -> DataFrame:
    rc = runs_created(plays, rosters)
    ranked = rank_in_group(rc, ["team"], "rc_sbmethod", "rc_sb_rank")
    ranked = rank_in_group(ranked, ["team"], "rctechnical", "rc_tech_rank")
    return ranked.select("batterid", "lastname", "firstname", "team", "season",
                         "rc_sbmethod", "rc_sb_rank", "rctechnical", "rc_tech_rank")


def best_rc_by_franchise(plays: DataFrame, rosters: DataFrame,
                         method: str = "technical") -> DataFrame:
    """Best one-and-done season per franchise by runs created, ties kept."""
    value, rank_col = (("rctechnical", "rc_tech_rank") if method == "technical"
                       else ("rc_sbmethod", "rc_sb_rank"))
    best = best_in_group(runs_created(plays, rosters), ["team"], value, rank_col)
    return best.select("batterid", "lastname", "firstname", "team",
                       F.col("season").alias("yr"), value, rank_col)
