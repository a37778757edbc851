"""Who is who across sources, and who played with whom."""

from __future__ import annotations

import json
import sys
from functools import cache
from unicodedata import category, normalize

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.functions import teams as T
from ballpark.operators.joins import bounded
from ballpark.operators.materialize import materialize

LINKS_PER_PASS = 6


@cache
def _decompositions() -> str:
    """As JSON, what every character stands for that is ASCII but for its accents, or partly so."""
    found = {}
    for c in map(chr, range(0x80, sys.maxunicode + 1)):
        parts = normalize("NFKD", c)
        if parts != c and (any(p.isascii() for p in parts) or all(category(p)[0] == "M" for p in parts)):
            found[c] = parts
    return json.dumps(found)


def _decomposed(name: Column) -> Column:
    """``name`` with letters and accents apart; characters without any ASCII part stay."""
    parts = F.from_json(F.lit(_decompositions()), "map<string,string>")
    return F.array_join(F.transform(F.split(name, ""), lambda c: F.when(c < "\x80", c).otherwise(F.coalesce(parts[c], c))), "")


def _plain_names(names: DataFrame) -> DataFrame:
    """``name`` and ``plain``: only its letters a to z, without accents and a closing jr, sr, ii, iii or iv."""
    def plain(name: Column) -> Column:
        letters = F.lower(F.regexp_replace(name, r"\p{M}", ""))
        return F.regexp_replace(F.regexp_replace(letters, r"(^|\s)(jr|sr|ii|iii|iv)\.?\s*$", ""), "[^a-z]", "")

    return names.distinct().select("name", plain(_decomposed(F.col("name"))).alias("plain")).where("plain != ''")


def player_crosswalk(defense: DataFrame, team_franchise: DataFrame, rosters: DataFrame) -> DataFrame:
    """The roster player behind every player id of the fielding export.

    Two ids share a team season if they have rows of one franchise and season under the same
    plain name.  An id belongs to the roster player it shares most team seasons with, unless
    several share as many.  Names are made plain once each, not once per row.
    """
    exported = (defense.join(bounded(team_franchise), "team").select(
        F.col("playerid").alias("exportid"), F.col("nameascii").alias("name"), "season", "franchise").distinct())
    listed = rosters.select("playerid", F.concat("firstname", F.lit(" "), "lastname").alias("name"),
                            F.col("year").alias("season"), T.franchise("team").alias("franchise")).distinct()
    plain = _plain_names(exported.select("name").union(listed.select("name")))
    seasons = [side.join(plain, "name").drop("name").distinct() for side in (exported, listed)]
    shared = (seasons[0].join(seasons[1], ["plain", "season", "franchise"])
              .select("exportid", "playerid", "season", "franchise").distinct()
              .groupBy("exportid", "playerid").agg(F.count(F.lit(1)).alias("shared")))
    best = (shared.groupBy("exportid", "shared").agg(F.count(F.lit(1)).alias("candidates"), F.min("playerid").alias("playerid"))
            .groupBy("exportid").agg(F.max(F.struct("shared", "candidates", "playerid")).alias("best")))
    count = lambda name: F.coalesce(f"best.{name}", F.lit(0).cast("long")).alias(name)
    return defense.select(F.col("playerid").alias("exportid")).distinct().join(best, "exportid", "left").select(
        "exportid", F.when(F.col("best.candidates") == 1, F.col("best.playerid")).alias("playerid"), count("shared"), count("candidates"))


def teammate_chains(rosters: DataFrame, start: str | None = None) -> DataFrame:
    """The fewest links from teammate to teammate between ``start`` and every player; NULL where no chain leads.

    ``start`` is by default the player with the most team seasons.  A link leads from a
    player to a team season, then to its players.  Both groupings are small, whatever the
    number of rows, so a link is two windows.  Several links are followed before rows are
    stored; the search ends when the last of them reached nobody new.
    """
    listed = materialize(rosters.select("playerid", "team", "year").distinct())
    if start is None:
        busiest = listed.groupBy("playerid").count().orderBy(F.desc("count"), "playerid").first()
        start = busiest and busiest.playerid
    reached, links = listed.withColumn("links", F.when(F.col("playerid") == F.lit(start), 0)), 0
    while True:
        for _ in range(LINKS_PER_PASS):
            nearest = F.min("links").over(Window.partitionBy("team", "year"))
            reached = reached.withColumn("links", F.coalesce("links", nearest + 1))
            reached = reached.withColumn("links", F.min("links").over(Window.partitionBy("playerid")))
        reached, links = materialize(reached), links + LINKS_PER_PASS
        if reached.where(F.col("links") == links).isEmpty():
            return reached.select("playerid", "links").distinct()
