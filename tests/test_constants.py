"""Completed season constants and league sums that grow with the loads."""

import pytest
from pyspark.sql import functions as F

from ballpark import jobs
from ballpark.functions.teams import season_of
from ballpark.plans.constants import complete_constants, stored_league_constants, update_league_sums
from ballpark.sources.csv_loads import PLAYS_LAYOUT
from ballpark.sources.loads import publish
from ballpark.sources.tables import read_table
from tests import micro


def test_seasons_without_published_constants_get_their_own(spark):
    homer = {"eventtype": 23, "hitvalue": 4, "outsonplay": 0, "batterdest": 4}
    rows = [{**p, "gameid": g} for g in ("NYA199204100", "NYA199304100") for p in (homer, {"eventtype": 14, "outsonplay": 0, "batterdest": 1}, {}, {}, {})]
    published = spark.createDataFrame([(1992,) + (.5,) * 13, (1800,) + (.25,) * 13], "season int, " + ", ".join(
        f"{n} double" for n in ("woba", "wobascale", "wbb", "whbp", "w1b", "w2b", "w3b", "whr", "runsb", "runcs", "r_pa", "r_w", "cfip")))
    logs = spark.sql("SELECT DATE'1993-04-10' AS game_date, 3 AS roadscore, 6 AS homescore, 54 AS length_of_game_outs")
    got = {r.season: r for r in complete_constants(published, micro.plays(spark, rows), logs).collect()}
    assert set(got) == {1800, 1992, 1993} and got[1992].published and got[1992].cfip == .5
    own = got[1993]
    assert not own.published and own.r_pa == pytest.approx(1 / 5) and own.r_w == pytest.approx(9 * 9 / 18 * 1.5 + 3)
    assert own.cfip == pytest.approx((27 * 1 - 3 * (13 + 3)) / 3)


def test_league_sums_after_three_loads_equal_a_full_computation(spark, sf01, tmp_path):
    table, sums = str(tmp_path / "plays"), str(tmp_path / "sums")
    plays = read_table(spark, sf01, "plays").withColumn("season", season_of(F.col("gameid")))
    for part, load in enumerate(("first", "second", "third")):  # seasons, and some games, are in all three
        assert publish(plays.where(F.pmod(F.xxhash64("gameid", "inning"), F.lit(3)) == part), table, load, **PLAYS_LAYOUT)
        assert update_league_sums(spark, table, sums) == [load]
    assert update_league_sums(spark, table, sums) == []
    kept = stored_league_constants(sums, read_table(spark, sf01, "game_logs"), read_table(spark, sf01, "woba_constants"))
    assert sorted(kept.collect()) == sorted(jobs.season_league_constants(spark, sf01).collect())
    assert "playlogs" not in kept._jdf.queryExecution().toString() and f"{table}/" not in kept._jdf.queryExecution().toString()
