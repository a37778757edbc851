"""Per-play indicators, running plays, and the per-player season facts.

``player_facts`` is the one aggregation of the play table that the value
metrics share.  Each play becomes one batting row plus one credit row per
stolen-base / caught-stealing code it records, and all rows are summed per
(player, season, raw batting code).  Batting totals, steal counts and league
totals all derive from this one result, so the play table is scanned once
per job.  Map-side partial aggregation collapses a player holding a large
share of the plays to one row per task, season and code before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.functions import indicators as IND
from ballpark.functions import teams as T

KIND_BAT, KIND_SB, KIND_CS = 0, 1, 2

# Play columns the facts read (column pruning keeps the scan to these).
FACT_COLUMNS = ("gameid", "visitingteam", "battingteam", "batterid", "runnerid1st",
                "runnerid2nd", "runnerid3rd", "eventcode", "eventtype", "battereventflag",
                "abflag", "batterpos", "hitvalue", "outs", "shflag", "sfflag")

TOTALS = IND.INDICATORS  # ab, pa, padh, tb, h_1b ... h


def _with_code(plays: DataFrame) -> DataFrame:
    """Plays with ``_code``, the raw code of the side at bat."""
    return plays.withColumn("_code", F.expr(T.BATTING_CODE_SQL))


def play_indicators(plays: DataFrame) -> DataFrame:
    """One row per play: ids, season, franchise of the batting side, indicators."""
    return _with_code(plays).select(
        "gameid", "batterid",
        T.season_of(F.col("gameid")).alias("season"),
        F.expr(T.rules_sql("_code")).alias("team"),
        *[c.alias(name) for name, c in IND.indicator_columns().items()],
    )


def running_events(plays: DataFrame) -> DataFrame:
    """Plays whose event code records a stolen base or caught stealing."""
    return _with_code(plays.where(F.expr(IND.RUNNING_PLAY_SQL))).select(
        "gameid",
        T.season_of(F.col("gameid")).alias("season"),
        F.expr(T.rules_sql("_code")).alias("team"),
        "runnerid1st", "runnerid2nd", "runnerid3rd", "eventcode", "eventtype",
    )


def _participants(batting: bool, running: bool) -> str:
    """SQL array of (pid, kind) structs of a play: the batter and each
    credited runner (NULL where the play's code does not credit that base)."""
    bat = f"named_struct('pid', batterid, 'kind', {KIND_BAT})"
    credits = [f"CASE WHEN contains(eventcode, '{code}') "
               f"THEN named_struct('pid', {runner}, 'kind', {kind}) END"
               for kind, codes in ((KIND_SB, IND.STOLEN_BASE_CODES),
                                   (KIND_CS, IND.CAUGHT_STEALING_CODES))
               for code, runner in codes]
    if batting and running:
        # Most plays record no steal: give them a one-element array.
        return (f"CASE WHEN {IND.RUNNING_PLAY_SQL} THEN array({bat}, {', '.join(credits)}) "
                f"ELSE array({bat}) END")
    if batting:
        return f"array({bat})"
    return f"array({', '.join(credits)})"


def player_facts(plays: DataFrame, batting: bool = True, running: bool = True,
                 by_franchise: bool = False) -> DataFrame:
    """Sum plays per (pid, season, code).

    ``code`` is the raw batting code, or its franchise when ``by_franchise``.
    Columns: ``n_bat`` (plays batted), the indicator totals over batted plays
    (NULL for a group without batted plays), ``sb``/``cs`` (credits with a
    non-NULL runner) and ``sb_rows``/``cs_rows`` (all credits, so a group made
    of NULL-runner credits still exists).
    """
    src = plays.select(*FACT_COLUMNS)
    if not batting:
        src = src.where(F.expr(IND.RUNNING_PLAY_SQL))
    code = T.rules_sql("_code") if by_franchise else "_code"
    indicators = IND.indicator_columns() if batting else {}
    rows = _with_code(src).select(
        T.season_of(F.col("gameid")).alias("season"),
        F.expr(code).alias("code"),
        *[c.alias(name) for name, c in indicators.items()],
        F.explode(F.expr(_participants(batting, running))).alias("_p"),
    ).where(F.col("_p").isNotNull())
    aggs = []
    if batting:
        bat = f"_p.kind = {KIND_BAT}"
        aggs.append(F.expr(f"count(CASE WHEN {bat} THEN 1 END)").alias("n_bat"))
        aggs += [F.expr(f"sum(CASE WHEN {bat} THEN {n} END)").alias(n) for n in TOTALS]
    if running:
        for kind, name in ((KIND_SB, "sb"), (KIND_CS, "cs")):
            aggs += [
                F.expr(f"count(CASE WHEN _p.kind = {kind} AND _p.pid IS NOT NULL THEN 1 END)")
                .alias(name),
                F.expr(f"count(CASE WHEN _p.kind = {kind} THEN 1 END)").alias(f"{name}_rows"),
            ]
    return rows.groupBy(F.col("_p.pid").alias("pid"), "season", "code").agg(*aggs)


def season_facts(plays: DataFrame, batting: bool = True) -> DataFrame:
    """The sums of :func:`player_facts` per season alone, straight from the plays."""
    def credited(codes, known: bool) -> Column:
        return F.sum(F.expr(" + ".join(
            f"CASE WHEN contains(eventcode, '{code}'){f' AND {runner} IS NOT NULL' if known else ''} THEN 1 ELSE 0 END"
            for code, runner in codes)))

    src = plays if batting else plays.where(F.expr(IND.RUNNING_PLAY_SQL))
    totals = [F.sum(c).alias(name) for name, c in IND.indicator_columns().items()] if batting else []
    return src.groupBy(T.season_of(F.col("gameid")).alias("season")).agg(*totals, *[
        credited(codes, known).alias(name)
        for kind, codes in (("sb", IND.STOLEN_BASE_CODES), ("cs", IND.CAUGHT_STEALING_CODES))
        for name, known in ((kind, True), (f"{kind}_rows", False))])


def to_franchise(facts: DataFrame) -> DataFrame:
    """Roll facts keyed by raw code up to the franchise of the code."""
    sums = [c for c in facts.columns if c not in ("pid", "season", "code")]
    return (facts.withColumn("code", T.franchise("code"))
            .groupBy("pid", "season", "code").agg(*[F.sum(c).alias(c) for c in sums]))


def batting_groups(facts: DataFrame) -> DataFrame:
    """Batter totals (batterid, season, team, indicator totals) from facts."""
    return facts.where(F.col("n_bat") > 0).select(
        F.col("pid").alias("batterid"), "season", F.col("code").alias("team"),
        *[F.col(n).cast("bigint").alias(n) for n in TOTALS])


def batter_totals(plays: DataFrame) -> DataFrame:
    """Indicator sums per (batterid, season, franchise)."""
    return batting_groups(player_facts(plays, running=False, by_franchise=True))


def steal_counts(facts: DataFrame, kind: str) -> DataFrame:
    """(runnerid, season, team, sb|cs as double) for groups with any credit."""
    return facts.where(F.col(f"{kind}_rows") > 0).select(
        F.col("pid").alias("runnerid"), "season", F.col("code").alias("team"),
        F.col(kind).cast("double").alias(kind))


def stolen_bases(plays: DataFrame) -> DataFrame:
    return steal_counts(player_facts(plays, batting=False, by_franchise=True), "sb")


def caught_stealing(plays: DataFrame) -> DataFrame:
    return steal_counts(player_facts(plays, batting=False, by_franchise=True), "cs")


def steal_season_totals(facts: DataFrame, kind: str) -> DataFrame:
    """League total of ``kind`` per season having any such credit."""
    return (facts.groupBy("season")
            .agg(F.sum(f"{kind}_rows").alias("_rows"), F.sum(kind).cast("double").alias(kind))
            .where(F.col("_rows") > 0).drop("_rows"))


def stolen_base_season_totals(plays: DataFrame) -> DataFrame:
    return steal_season_totals(season_facts(plays, batting=False), "sb")


def caught_stealing_season_totals(plays: DataFrame) -> DataFrame:
    return steal_season_totals(season_facts(plays, batting=False), "cs")
