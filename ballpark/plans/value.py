"""Run values and wins above replacement per batter, season and franchise.

Batting runs (wRAA), double-play runs (wGDP), stolen-base runs (wSB),
base-running runs (their sum), positional runs, replacement runs and WAR.

All player-level inputs come from :func:`ballpark.plans.facts.player_facts`,
already aggregated to (player, season, code), and each metric sums only the
totals that it uses.  What a player's season needs beyond that is one nested
record: the stolen-base runs of all the season's teams, the roster rows and, in each, the
fielding rows of that name.  Joins that multiply rows then happen inside the
record, on a handful of array elements.

Fan-outs that change results are kept on purpose and noted where they occur:
base-running runs pair with stolen-base runs whatever their team, positional runs
look at every roster and fielding row of the player's season, and WAR sums
positional runs over all combinations of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.functions import metrics as M
from ballpark.functions import teams as T
from ballpark.operators.joins import bounded
from ballpark.operators.materialize import materialize
from ballpark.plans import facts as FX
from ballpark.plans import league as LG
from ballpark.plans.one_and_done import matching_facts, one_and_done_keys
from ballpark.sources.tables import plays_of_season

STEAL_COLS = ("sb", "sb_rows", "cs", "cs_rows")
GROUP = ("batterid", "season", "team")


# --------------------------------------------------------------------------
# Batting groups and their row-wise values


def batting_rows(facts: DataFrame) -> DataFrame:
    """Groups with batted plays: batterid, season, team and whatever sums the facts have."""
    sums = [c for c in facts.columns if c not in ("pid", "season", "code")]
    return facts.where(F.col("n_bat") > 0).select(
        F.col("pid").alias("batterid"), "season", F.col("code").alias("team"), *sums)


def _steal_value(kind: str) -> Column:
    """The stolen_bases / caught_stealing value: NULL when the group has no credit."""
    return F.when(F.col(f"{kind}_rows") > 0, F.col(kind).cast("double"))


def batting_size() -> Column:
    """What batting runs are divided by: ab + bb + hbp + sh + sf."""
    return sum((F.col(c) for c in ("bb", "hbp", "sh", "sf")), F.col("ab"))


def _wraa() -> Column:
    return M.wraa({n: F.col(n) for n in FX.TOTALS if n in WRAA_TOTALS}, {n: F.col(n) for n in LG.WEIGHTS})


def _wgdp() -> Column:
    return M.wgdp(*(F.col(c) for c in ("lggdp", "lggdpo", "gdpo", "gdp", "lgrpo")))


def _wsb(chances: Column) -> Column:
    return M.wsb(_steal_value("sb"), F.col("runsb"), _steal_value("cs"), F.col("runcs"), F.col("lgwsb"), chances)


def _chances() -> Column:
    return F.col("h_1b") + F.col("bb") + F.col("hbp")


def _replacement() -> Column:
    return M.replacement_runs(*(F.col(c) for c in ("lgg", "rpw", "pa", "lgpa")))


WRAA_TOTALS = ("ab", "pa", "bb", "hbp", "h_1b", "h_2b", "h_3b", "h_hr", "sh", "sf")


def with_league(groups: DataFrame, league: DataFrame) -> DataFrame:
    """Groups of seasons after 1900 with their season's league values (one row per season, broadcast)."""
    return LG.modern(groups).join(bounded(league), "season", "left")


def flag_parts() -> Column:
    """A group's plays by their (single, walk, hit-by-pitch) flags: an array of (h_1b, bb, hbp, chances).

    The three flags come from one event type, so at most one is 1 per play:
    the group's plays fall into (1,0,0) singles, (0,1,0) walks, (0,0,1)
    hit-by-pitch and (0,0,0) the rest.  ``chances`` is the play count of a flagged part, or 0.
    """
    c = F.col

    def part(f1, f2, f3, n):
        return F.struct(F.lit(f1).alias("h_1b"), F.lit(f2).alias("bb"), F.lit(f3).alias("hbp"),
                        n.cast("bigint").alias("chances"))

    return F.array_compact(F.array(
        F.when(c("h_1b") > 0, part(1, 0, 0, c("h_1b"))), F.when(c("bb") > 0, part(0, 1, 0, c("bb"))),
        F.when(c("hbp") > 0, part(0, 0, 1, c("hbp"))), F.when(c("n_bat") > _chances(), part(0, 0, 0, F.lit(0)))))


def season_steal_runs(values: DataFrame, wsb: Column) -> DataFrame:
    """Add ``_wsbs``: the stolen-base runs (arrays ``wsb``) of all teams of the batter's season."""
    season = Window.partitionBy("batterid", "season")
    return values.withColumn("_wsbs", F.array_sort(F.flatten(F.collect_list(wsb).over(season))))


def base_running(wgdp: str = "wgdp") -> Column:
    """Base-running runs of a group: one for each stolen-base value of the season."""
    return F.transform("_wsbs", lambda w: F.coalesce(F.col(wgdp), F.lit(0.0)) + F.coalesce(w, F.lit(0.0)))


def defense_franchise(defense: DataFrame, team_franchise: DataFrame) -> DataFrame:
    """Fielding rows with the franchise of their team code (NULL if unmapped).

    The team map has one row per code (bounded by the code domain), so it is
    broadcast.
    """
    fmap = F.broadcast(team_franchise.select(F.col("team").alias("_t"), "franchise"))
    return (defense.join(fmap, defense["team"] == fmap["_t"], "left")
            .select("season", "nameascii", "pos", "inn", "g", "franchise"))


# --------------------------------------------------------------------------
# The record of a player's season


def _record(**fields: Column) -> Column:
    return F.named_struct(*[x for name, c in fields.items() for x in (F.lit(name), c)])


def player_seasons(rosters: DataFrame, fielding: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Per player and season: ``_listed``, the roster rows with the fielding rows of their name.

    With ``names`` (playerid, yr, lastname, firstname) also ``_names``, those of the season.
    """
    fields = (fielding.where(F.col("franchise").isNotNull()).groupBy(F.col("season").alias("year"), F.col("nameascii").alias("_name"))
              .agg(F.collect_list(F.struct("franchise", "pos", "inn", "g")).alias("fields")))
    name = F.concat(F.col("firstname"), F.lit(" "), F.col("lastname"))
    rows = (rosters.select("playerid", "year", "team", name.alias("_name")).join(fields, ["year", "_name"], "left")
            .select("playerid", "year", F.struct("team", "fields").alias("listed")))
    if names is not None:
        rows = rows.unionByName(names.select("playerid", F.col("yr").alias("year"), F.struct("lastname", "firstname").alias("name")),
                                allowMissingColumns=True)
    lists = [F.collect_list("listed").alias("_listed")] + ([F.collect_list("name").alias("_names")] if names is not None else [])
    return rows.groupBy(F.col("playerid").alias("batterid"), F.col("year").alias("season")).agg(*lists)


def position_runs(fallback: bool) -> Column:
    """Positional runs of a group from its season's record: an array of different (pos, inn, rpos).

    Every roster row counts with each fielding row of its name for the group's
    franchise, or alone.  The group's designated-hitter appearances are summed once
    for each repetition.  ``fallback`` takes nine innings per game where innings are unknown.
    """
    def entry(team: Column, f: Column | None) -> Column:
        return F.struct(team.alias("team"), *[
            (F.lit(None) if f is None or (n == "g" and not fallback) else f[n]).cast(t).alias(n)
            for n, t in (("pos", "string"), ("inn", "double"), ("g", "int"))])

    def fielded(row: Column) -> Column:
        here = F.filter(F.coalesce(row.fields, F.array().cast("array<struct<franchise:string,pos:string,inn:double,g:int>>")),
                        lambda f: f.franchise == F.col("team"))
        return F.transform(F.when(F.size(here) > 0, here).otherwise(F.array(F.lit(None))), lambda f: F.when(
            f.isNull(), entry(row.team, None)).otherwise(entry(row.team, f)))

    def runs(e: Column, every: Column) -> Column:
        innings = F.coalesce(e.inn, e.g.cast("double") * F.lit(9.0)) if fallback else e.inn
        times = F.size(F.filter(every, lambda x: x.eqNullSafe(e)))
        return _record(pos=e.pos, inn=e.inn, rpos=M.positional_runs(e.pos, innings, F.col("padh") * times))

    entries = F.flatten(F.transform("_listed", fielded))
    bound = F.transform(F.array(entries), lambda every: F.array_distinct(
        F.transform(F.array_distinct(every), lambda e: runs(e, every))))
    return F.array_sort(F.element_at(bound, 1))


def positional_rows(groups: DataFrame, rosters: DataFrame, fielding: DataFrame,
                    fallback: bool = True) -> DataFrame:
    """Positional runs per batter season from fielding innings by position.

    Groups whose season has no roster row of the player share one row per
    team, without a year.
    """
    j = LG.modern(groups).select(*GROUP, "padh").join(player_seasons(rosters, fielding), ["batterid", "season"], "left")
    listed = (j.where(F.col("_listed").isNotNull())
              .select("batterid", F.col("season").alias("year"), "team", F.inline(position_runs(fallback))))
    nothing = M.positional_runs(F.lit(None).cast("string"), F.lit(None).cast("double"), F.sum("padh"))
    other = j.where(F.col("_listed").isNull()).groupBy("batterid", "team").agg(nothing.alias("rpos"))
    return listed.unionByName(other.select("batterid", F.lit(None).cast("int").alias("year"), "team", F.lit(None).cast("string").alias("pos"),
                                           F.lit(None).cast("double").alias("inn"), "rpos"))


# --------------------------------------------------------------------------
# Wins above replacement


def war_rows(values: DataFrame, seasons: DataFrame, fallback: bool = True, named: bool = True,
             zero_rpos: bool = True) -> DataFrame:
    """WAR of each batting group (with something to divide by), from its values and season record.

    ``values`` has wraa, wgdp, rlr, rpw, padh and ``_wsbs``.  A group gives one row for each
    different combination of a name of the season (``named``) and a base-running value; positional
    runs are summed once for every time the combination occurs.
    """
    j = values.where(F.col("_size") > 0).join(seasons, ["batterid", "season"], "left")
    rpos = F.transform(position_runs(fallback), lambda r: r.rpos)
    known = F.filter(rpos, lambda r: r.isNotNull())
    total = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, x: a + x))
    name = "struct<lastname:string,firstname:string>"
    names = F.when(F.size("_names") > 0, F.col("_names")) if named else F.lit(None).cast(f"array<{name}>")
    names = F.coalesce(names, F.array(F.lit(None).cast(name)))
    pairs = F.flatten(F.transform(names, lambda n: F.transform(
        base_running(), lambda b: F.struct(n.lastname.alias("lastname"), n.firstname.alias("firstname"), b.alias("bsr")))))
    different = F.transform(F.array(pairs), lambda every: F.transform(F.array_distinct(every), lambda p: _record(
        lastname=p.lastname, firstname=p.firstname, bsr=p.bsr, times=F.size(F.filter(every, lambda q: q.eqNullSafe(p))))))
    rows = j.select(*GROUP, "wraa", "rlr", "rpw", total.alias("_rpos"), F.inline(F.element_at(different, 1)))
    summed = F.col("_rpos") * F.col("times")
    rows = rows.withColumn("rpos", F.coalesce(summed, F.lit(0.0)) if zero_rpos else summed)
    return rows.withColumn("war", M.war(*(F.col(c) for c in ("wraa", "bsr", "rpos", "rlr", "rpw"))))


class ValueModel:
    """Run values of all batters; each metric sums only what it needs of the plays.

    ``season`` restricts the plays (and so every value) to one season.
    """

    def __init__(self, plays: DataFrame, game_logs: DataFrame, woba: DataFrame,
                 season: int | None = None):
        if season is not None:
            plays = plays_of_season(plays, season)
            game_logs = game_logs.where(F.year("game_date") == F.lit(season))
        self.plays, self.game_logs, self.woba = plays, game_logs, woba

    def _groups(self, *totals: str) -> DataFrame:
        """Batting groups with these totals, straight from one scan of plays."""
        facts = FX.player_facts(self.plays, running=False, by_franchise=True)
        return batting_rows(facts.select("pid", "season", "code", "n_bat", *totals))

    def _with_league(self) -> DataFrame:
        """Groups with steals and league values; the sums are stored, as both derive from them."""
        facts = materialize(FX.player_facts(self.plays, by_franchise=True))
        return with_league(batting_rows(facts), LG.league_of(facts, self.plays, self.game_logs, self.woba))

    def wraa(self) -> DataFrame:
        """wRAA of groups with ab + bb + hbp + sh + sf > 0."""
        weights = self.woba.select("season", *LG.WEIGHTS)
        return with_league(self._groups(*WRAA_TOTALS), weights).where(batting_size() > 0).select(*GROUP, _wraa().alias("wraa"))

    def wgdp(self) -> DataFrame:
        groups = materialize(self._groups("gdp", "gdpo"))
        sums = groups.groupBy("season").agg(F.sum("gdp").cast("double").alias("lggdp"), F.sum("gdpo").cast("double").alias("lggdpo"))
        return with_league(groups, sums.join(bounded(LG.scoring(self.game_logs)), "season", "left")).select(*GROUP, _wgdp().alias("wgdp"))

    def replacement(self) -> DataFrame:
        groups = materialize(self._groups("pa"))
        sums = groups.groupBy("season").agg(F.sum("pa").alias("lgpa"))
        league = sums.join(bounded(LG.scoring(self.game_logs)), "season", "left").join(bounded(LG.league_games(self.plays)), "season", "left")
        return with_league(groups, league).select(*GROUP, _replacement().alias("rlr"))

    def wsb(self) -> DataFrame:
        return self._with_league().select(*GROUP, _steal_value("sb").alias("sb"), _steal_value("cs").alias("cs"), "lgwsb",
                                          _wsb(_chances()).alias("wsb"))

    def wsb_by_flags(self) -> DataFrame:
        """wSB per group and per-play flag combination (diagnostic form)."""
        rows = self._with_league().withColumn("_part", F.explode(flag_parts()))
        return rows.select(*GROUP, "_part.h_1b", "_part.bb", "_part.hbp", _steal_value("sb").alias("sb"), "runsb",
                           _steal_value("cs").alias("cs"), "runcs", "lgwsb", _wsb(F.col("_part.chances")).alias("wsb"))

    def baserunning(self) -> DataFrame:
        """wGDP of each group with every wSB value of the batter's season, whatever its team."""
        rows = season_steal_runs(self._with_league().select(*GROUP, _wgdp().alias("wgdp"), _wsb(_chances()).alias("wsb")), F.array("wsb"))
        return rows.select(*GROUP, "wgdp", F.explode("_wsbs").alias("wsb")).withColumn(
            "bsr", F.coalesce("wgdp", F.lit(0.0)) + F.coalesce("wsb", F.lit(0.0)))

    def positional(self, rosters: DataFrame, defense: DataFrame, team_franchise: DataFrame,
                   fallback: bool = True) -> DataFrame:
        return positional_rows(self._groups("padh"), rosters, defense_franchise(defense, team_franchise), fallback)

    def batter_war(self, rosters, defense, team_franchise) -> DataFrame:
        """WAR of every batting group (of the model's season, or of all
        seasons after 1900), with the diagnostic base-running rows and the
        positional runs without innings fallback."""
        values = war_values(self._with_league(), F.transform(flag_parts(), lambda p: _wsb(p.chances)))
        seasons = player_seasons(rosters, defense_franchise(defense, team_franchise))
        return war_rows(values, seasons, fallback=False, named=False, zero_rpos=False)


def war_values(groups: DataFrame, wsbs: Column) -> DataFrame:
    """What WAR takes from batting groups with league values; ``wsbs`` is an array for each group."""
    values = groups.select(*GROUP, "padh", "rpw", batting_size().alias("_size"), _wraa().alias("wraa"), _wgdp().alias("wgdp"),
                           _replacement().alias("rlr"), wsbs.alias("_wsb"))
    return season_steal_runs(values, F.col("_wsb"))


def one_and_done_war(plays: DataFrame, rosters: DataFrame, defense: DataFrame, team_franchise: DataFrame,
                     game_logs: DataFrame, woba: DataFrame) -> DataFrame:
    """WAR of one-and-done batter seasons.

    Batting groups are the one-and-done matches (player, season, raw code =
    franchise); league values and steal counts stay over all plays.  One
    scan of plays feeds the facts, which serve all three alike.
    """
    # Stored once: the plays are scanned for them (and for the distinct games of the league table) and never again.
    facts, keys = materialize(FX.player_facts(plays)), one_and_done_keys(rosters)
    # Steals count for the franchise, batting only under the franchise's own code.
    own = F.col("code") == F.col("_franchise")
    groups = (facts.withColumn("_franchise", T.franchise("code")).groupBy("pid", "season", F.col("_franchise").alias("code"))
              .agg(*[F.sum(F.when(own, F.col(c))).alias(c) for c in ("n_bat", *FX.TOTALS)], *[F.sum(c).alias(c) for c in STEAL_COLS]))
    groups = with_league(batting_rows(matching_facts(groups, keys)), LG.league_of(facts, plays, game_logs, woba))
    w = war_rows(war_values(groups, F.array(_wsb(_chances()))),
                 player_seasons(rosters, defense_franchise(defense, team_franchise), keys))
    return w.select("batterid", "lastname", "firstname", F.col("season").alias("yr"), "team", "wraa", "bsr", "rpos", "rlr", "rpw", "war")
