"""Hand-made tables for the subtle rules of the analytics (all rows invented)."""

import pytest
from pyspark.sql import functions as F

from ballpark.functions import teams as T
from ballpark.plans import facts, matchups, one_and_done, value
from tests.micro import plays, rosters


def test_rename_rules_are_idempotent(spark):
    codes_df = spark.createDataFrame([(c,) for c in ["LAA", "CAL", "ANA", "FLO", "MIA", "MON",
                                                     "BRO", "NY1", "SLA", "SE1", "BSN", "MLN",
                                                     "PHA", "KC1", "WS1", "WS2", "NYA", "laa",
                                                     "A3K"]], "c string")
    out = codes_df.select("c", T.franchise(F.col("c")).alias("f"),
                          T.franchise(T.franchise(F.col("c"))).alias("ff"),
                          T.matchup_team(F.col("c")).alias("m")).collect()
    got = {r.c: (r.f, r.m) for r in out}
    assert all(r.f == r.ff for r in out)
    assert got["WS1"] == ("MIN", "WS2") and got["CAL"] == ("ANA", "ANA")
    assert got["laa"] == ("laa", "laa") and got["A3K"] == ("A3K", "A3K")


def test_double_play_chance_needs_a_runner(spark):
    df = plays(spark, [{"runnerid1st": "rrrrr001"}, {"runnerid1st": ""},
                       {"runnerid1st": None}, {"runnerid1st": "rrrrr001", "outs": 2}])
    assert [r.gdpo for r in facts.play_indicators(df).collect()] == [1, 0, 0, 0]


def test_steal_credits(spark):
    df = plays(spark, [
        {"eventcode": "SB3;SB2", "runnerid1st": "r1", "runnerid2nd": "r2"},
        {"eventcode": "K+SB2", "runnerid1st": "r1"},
        {"eventcode": "POCS2(136)", "runnerid1st": "r1"},
        {"eventcode": "SBH", "runnerid3rd": None},
    ])
    sb = {(r.runnerid, r.team): r.sb for r in facts.stolen_bases(df).collect()}
    cs = {r.runnerid: r.cs for r in facts.caught_stealing(df).collect()}
    assert sb == {("r1", "BOS"): 2.0, ("r2", "BOS"): 1.0, (None, "BOS"): 0.0}
    assert cs == {"r1": 1.0}


def test_matchups_are_location_independent(spark):
    games = spark.createDataFrame([("1992-04-10",), ("1992-04-11",)], "d string") \
        .select(F.col("d").cast("date").alias("game_date"))
    df = plays(spark, [
        {"gameid": "NYA199204100", "visitingteam": "CAL"},
        {"gameid": "ANA199204110", "visitingteam": "NYA"},
        {"gameid": "NYA199210100", "visitingteam": "BOS"},   # no logged game that day
        {"gameid": "NYA199204100", "visitingteam": "CAL", "battereventflag": "F",
         "batterid": "bbbbb002"},
    ])
    u = {(r.playerid, r.matchup) for r in matchups.unique_matchups(df, games).collect()}
    loc = {(r.playerid, r.matchup) for r in matchups.located_matchups(df, games).collect()}
    assert ("aaaaa001", "ANANYA") in u and ("ppppp001", "ANANYA") in u
    assert not any(p == "bbbbb002" for p, _ in u)
    assert {m for p, m in loc if p == "aaaaa001"} == {"ANANYA", "NYAANA"}
    assert not any("BOS" in m for _, m in u)


def test_one_and_done_counts_rows_of_the_whole_table(spark):
    r = rosters(spark, [
        ("p1", "Doe", "Jon", "BRO", 1950),       # only row for LAN franchise
        ("p2", "Roe", "Al", "NYA", 1990), ("p2", "Roe", "Al", "NYA", 1990),   # repeated row
        ("p3", "Poe", "Ed", "BLF", 1914),        # Federal League team
        ("p4", "Vogelbach", "Dan", "SEA", 2016),  # excluded by name
        ("p5", "Moe", "Cy", "MON", 1990), ("p5", "Moe", "Cyrus", "WAS", 2010),  # same franchise
        ("p6", "Loe", "Bo", "CLE", 2001), ("p6", "Loe", "Bo", "DET", 2002),
    ])
    got = {(x.playerid, x.team) for x in one_and_done.one_and_done_keys(r).collect()}
    assert got == {("p1", "LAN"), ("p6", "CLE"), ("p6", "DET")}


def test_former_codes_do_not_match_keys(spark):
    r = rosters(spark, [("p1", "Doe", "Jon", "BRO", 1950)])
    keys = one_and_done.one_and_done_keys(r)
    df = plays(spark, [{"gameid": "BRO195005010", "battingteam": 1, "batterid": "p1"},
                       {"gameid": "LAN195005010", "battingteam": 1, "batterid": "p1"}])
    got = [x.batting_code for x in one_and_done.one_and_done_plays(df, keys).collect()]
    assert got == ["LAN"]


@pytest.fixture()
def woba(spark):
    return spark.createDataFrame(
        [(1992, .33, 1.2, .69, .72, .89, 1.27, 1.62, 2.1, .2, -.4, 0.0, 0.0, 0.0)],
        "season int, woba double, wobascale double, wbb double, whbp double, w1b double, "
        "w2b double, w3b double, whr double, runsb double, runcs double, r_pa double, "
        "r_w double, cfip double")


@pytest.fixture()
def logs(spark):
    return spark.createDataFrame([("1992-04-10", 3, 4, 54)],
                                 "d string, roadscore int, homescore int, length_of_game_outs int") \
        .select(F.col("d").cast("date").alias("game_date"), "roadscore", "homescore",
                "length_of_game_outs")


def test_steals_without_caught_stealing_give_null_wsb(spark, woba, logs):
    df = plays(spark, [{"eventtype": 20, "hitvalue": 1}, {"eventcode": "SB2", "runnerid1st":
                                                            "aaaaa001", "battereventflag": "F"},
                       {"batterid": "bbbbb002", "eventcode": "CS2(26)", "runnerid1st": "bbbbb002"}])
    m = value.ValueModel(df, logs, woba)
    w = {r.batterid: r for r in m.wsb().collect()}
    assert w["aaaaa001"].sb == 1.0 and w["aaaaa001"].cs is None and w["aaaaa001"].wsb is None


def test_two_team_season_fans_out_baserunning(spark, woba, logs):
    df = plays(spark, [{"gameid": "NYA199204100", "visitingteam": "BOS", "battingteam": 0},
                       {"gameid": "NYA199205100", "visitingteam": "CLE", "battingteam": 0},
                       {"gameid": "NYA199205100", "visitingteam": "CLE", "eventcode": "CS2",
                        "runnerid1st": "aaaaa001", "battereventflag": "F", "abflag": "F"},
                       {"gameid": "NYA199204100", "visitingteam": "BOS", "eventcode": "SB2;CS3",
                        "runnerid1st": "aaaaa001", "runnerid2nd": "aaaaa001",
                        "battereventflag": "F", "abflag": "F"}])
    m = value.ValueModel(df, logs, woba)
    rows = m.baserunning().where(F.col("batterid") == "aaaaa001").collect()
    assert sorted(r.team for r in rows) == ["BOS", "BOS", "CLE", "CLE"]


def test_position_weights_are_case_sensitive(spark, woba, logs):
    df = plays(spark, [{"batterid": b} for b in ("aaaaa001", "bbbbb002", "ccccc003")])
    r = rosters(spark, [("aaaaa001", "One", "Al", "BOS", 1992),
                        ("bbbbb002", "Two", "Bo", "BOS", 1992),
                        ("ccccc003", "Three", "Cy", "BOS", 1992)])
    d = spark.createDataFrame([(1992, "Al One", "BOS", "1B", 900.0, 100),
                               (1992, "Bo Two", "BOS", "1b", 900.0, 100),
                               (1992, "Cy Three", "BOS", "Rf", None, 10)],
                              "season int, nameascii string, team string, pos string, "
                              "inn double, g int")
    tf = spark.createDataFrame([("BOS", "BOS")], "team string, franchise string")
    m = value.ValueModel(df, logs, woba)
    rpos = {x.batterid: x.rpos for x in m.positional(r, d, tf, fallback=True).collect()}
    strict = {x.batterid: x.rpos for x in m.positional(r, d, tf, fallback=False).collect()}
    assert rpos["aaaaa001"] == 0.0
    assert rpos["bbbbb002"] == pytest.approx(900 * -9.5 / 1350)
    assert rpos["ccccc003"] == pytest.approx(90 * -7 / 1350)
    assert strict["ccccc003"] is None


def test_all_season_war_restricted_to_a_season_is_that_season(spark):
    import os

    from ballpark import jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    cols = jobs.BATTER_WAR_COLUMNS
    for season in (1992, 2020):
        every = jobs.war_all_seasons(spark, folder).where(F.col("season") == season)
        one = jobs.season_war(spark, folder, season=season)
        assert one.count() > 0
        assert every.select(*cols).exceptAll(one.select(*cols)).count() == 0
        assert one.select(*cols).exceptAll(every.select(*cols)).count() == 0
