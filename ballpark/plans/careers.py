"""Career totals of batters, and the most similar career of each."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.functions import indicators as IND
from ballpark.operators.materialize import materialize

#: Differences that cost one point of similarity.
POINT = {"games": 20, "ab": 75, "runs": 10, "h": 15, "h_2b": 5, "h_3b": 4, "h_hr": 2, "rbis": 10, "walks": 25,
         "strikeouts": 150, "sb": 20, "average": 0.001, "slugging": 0.002}
TOTALS = list(POINT)
PERFECT = 1000.0

BATTED = {**{name: IND.INDICATOR_SQL[name] for name in ("ab", "h", "tb", "h_2b", "h_3b", "h_hr")}, "rbis": "rbis",
          "walks": f"CASE WHEN eventtype IN ({IND.WALK}, {IND.INTENTIONAL_WALK}) THEN 1 ELSE 0 END",
          "strikeouts": "CASE WHEN eventtype = 3 THEN 1 ELSE 0 END"}

#: Careers are cut into cells by these totals in turn, to about CELL careers each.
CUTS = ("ab", "slugging", "strikeouts")
CELL = 2000
VISITS = 20_000  # searches of one cell that one task makes
PAIRS = 1 << 20  # distances held at once


def career_totals(plays: DataFrame) -> DataFrame:
    """Totals of every player who had an at bat, repeated plays counted again.

    Each play is credited to its batter and to the runners who stole or scored on it.
    Sums per player and game come first, so games need no count of distinct ids.
    """
    def credit(player: str, dest: str, steal: str | None) -> str:
        return (f"named_struct('batterid', {player}, 'bats', {str(steal is None).lower()}, 'runs', CASE WHEN {dest} >= 4 THEN 1 ELSE 0 END, "
                f"'sb', {f'''CASE WHEN contains(eventcode, '{steal}') THEN 1 ELSE 0 END''' if steal else 0})")

    runners = [credit(runner, dest, code) for (code, runner), dest in
               zip(IND.STOLEN_BASE_CODES, ("runner1stdest", "runner2nddest", "runner3rddest"))]
    credits = F.expr(f"filter(array({', '.join([credit('batterid', 'batterdest', None), *runners])}), c -> c.bats OR c.runs + c.sb > 0)")
    rows = plays.select("gameid", *[F.expr(sql).alias(name) for name, sql in BATTED.items()], F.inline(credits))
    by_game = rows.groupBy("batterid", "gameid").agg(
        F.max("bats").cast("int").alias("games"), F.sum("runs").alias("runs"), F.sum("sb").alias("sb"),
        *[F.sum(F.when(F.col("bats"), F.col(name)).otherwise(0)).alias(name) for name in BATTED])
    return (by_game.groupBy("batterid").agg(*[F.sum(n).alias(n) for n in ("games", "runs", "sb", *BATTED)]).where("ab > 0")
            .withColumn("average", F.col("h") / F.col("ab")).withColumn("slugging", F.col("tb") / F.col("ab")))


def similar_careers(plays: DataFrame) -> DataFrame:
    """Every batter with the batter of the most similar career; any one of several as similar.

    Batters with equal careers answer for each other at once.  Each other career is
    first compared with those of its own cell; the closest of them then tells which
    other cells can hold a closer one, and only those are searched.
    """
    batters = materialize(career_totals(plays).select("batterid", F.array(
        *[F.col(name) / F.lit(float(width)) for name, width in POINT.items()]).alias("at")))
    careers = _into_cells(materialize(batters.groupBy("at").agg(F.min("batterid").alias("batterid"), F.max("batterid").alias("last"))))
    lone = careers.where("batterid = last").select("cell", "batterid", "at")
    near = materialize(_search(careers, lone))
    best = (near.union(_search(careers, _other_cells(careers, lone, near)))
            .groupBy("batterid").agg(F.min(F.struct("distance", "similarid")).alias("best")))
    twins = careers.where("batterid < last").select("at", F.col("batterid").alias("first"), "last")
    equal = batters.join(twins, "at").select(
        "batterid", F.when(F.col("batterid") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("similarid"), F.lit(PERFECT).alias("score"))
    return equal.union(lone.join(best, "batterid", "left").select("batterid", "best.similarid", PERFECT - F.col("best.distance")))


def _into_cells(careers: DataFrame) -> DataFrame:
    """Add ``cell``: each of CUTS in turn cuts every cell into equally filled parts."""
    parts = max(1, math.ceil((careers.count() / CELL) ** (1 / len(CUTS))))
    careers = careers.withColumn("cell", F.array(F.lit(0)))
    for name in CUTS if parts > 1 else ():
        value = F.col("at")[TOTALS.index(name)]
        edges = careers.groupBy("cell").agg(F.percentile_approx(value, [i / parts for i in range(1, parts)]).alias("edges"))
        part = F.size(F.filter("edges", lambda edge: edge < value))
        careers = careers.join(edges, "cell").withColumn("cell", F.concat("cell", F.array(part))).drop("edges")
    return materialize(careers)


def _search(careers: DataFrame, visits: DataFrame) -> DataFrame:
    """For each visit of a career to a cell, the closest other career there.

    A cell with many visits is copied to as many tasks as they need.
    """
    load = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / VISITS).alias("pieces"))
    members = careers.join(load, "cell").select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"), "batterid", "at")
    visits = visits.join(load, "cell").select("cell", F.pmod(F.xxhash64("batterid"), "pieces").alias("piece"),
                                              "batterid", "at").toDF("there", "share", "seeker", "own")

    def closest(members: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(visitors):
            there, step = np.stack(members["at"]).T, max(1, PAIRS // len(members))
            for i in range(0, len(visitors), step):
                some = visitors[i:i + step]
                apart = sum(np.abs(mine[:, None] - theirs) for mine, theirs in zip(np.stack(some["own"]).T, there))
                apart[apart == 0] = np.inf  # itself: no two careers here are equal
                at = apart.argmin(axis=1)
                found.append(pd.DataFrame({"batterid": some["seeker"].to_numpy(), "similarid": members["batterid"].to_numpy()[at],
                                           "distance": apart[np.arange(len(some)), at]}))
        found = pd.concat(found) if found else pd.DataFrame({"batterid": [], "similarid": [], "distance": []})
        return found[found["distance"] < np.inf]

    return members.groupBy("cell", "piece").cogroup(visits.groupBy("there", "share")).applyInPandas(
        closest, "batterid string, similarid string, distance double")


def _gap(at: Column, low: Column, high: Column) -> Column:
    """The least distance from a career to any within the bounds."""
    outside = F.transform(F.arrays_zip(at.alias("at"), low.alias("low"), high.alias("high")),
                          lambda x: F.greatest(x.low - x.at, x.at - x.high, F.lit(0.0)))
    return F.aggregate(outside, F.lit(0.0), lambda total, x: total + x)


def _other_cells(careers: DataFrame, lone: DataFrame, near: DataFrame) -> DataFrame:
    """Visits to the other cells that may hold a closer career than the one found.

    First come the parts of the first cut within reach, whose number grows with the cube
    root of the careers', then those of their cells whose bounds are near enough.  A career
    alone in its cell has found none yet, so everything is within its reach.
    """
    def bounds(f, name: str) -> Column:
        return F.array(*[f(F.col("at")[i]) for i in range(len(TOTALS))]).alias(name)

    strip, value = F.slice("cell", 1, 2), F.col("at")[TOTALS.index(CUTS[0])]
    reach = [F.when((value - F.lit(s.high) <= F.col("distance")) & (F.lit(s.low) - value <= F.col("distance")), F.lit(s.strip))
             for s in careers.groupBy(strip.alias("strip")).agg(F.min(value).alias("low"), F.max(value).alias("high")).collect()]
    cells = careers.groupBy("cell").agg(bounds(F.min, "low"), bounds(F.max, "high")).withColumn("strip", strip)
    seekers = lone.withColumnRenamed("cell", "own").join(near.select("batterid", "distance"), "batterid", "left").withColumn(
        "distance", F.coalesce("distance", F.lit(float("inf"))))
    return (seekers.withColumn("strip", F.explode(F.array_compact(F.array(*reach).cast("array<array<int>>"))))
            .join(cells, "strip").where(F.col("cell") != F.col("own"))
            .where(_gap(F.col("at"), F.col("low"), F.col("high")) < F.col("distance")).select("cell", "batterid", "at"))
