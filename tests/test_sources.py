"""Loaders on small invented CSV files, including odd rows."""

import os
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from ballpark.sources import csv_loads as L
from ballpark.sources import files as FS
from ballpark.sources.folders import Folder
from ballpark.sources.loads import loads, publish, read_loads


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def _play(gameid="NYA199204100", runner="", eventcode="S8/G", inning="1", batter="aaaaa001"):
    fields = [gameid, "BOS", inning, "0", "0", "0", "0", "0", "0", batter, "R", "ppppp001",
              "R", runner, "", "", eventcode, "F", "F", "5", "1", "20", "T", "T", "1", "F", "F",
              "0", "0", "F", "F", "0", "1", "0", "0", "0"]
    return ",".join(fields) + "\n"


def test_plays_keep_every_record(spark):
    d = tempfile.mkdtemp()
    # invented records; the first record of the first file must be kept
    _write(d, "1992NYA.BEV", _play() + _play(runner="rrrrr001") + _play())
    _write(d, "1993BOS.BEV", _play(gameid="BOS199305010", eventcode='"64(1)3/GDP,X"',
                                   inning=""))
    _write(d, "1992NYA.EVA", "not a play file\n")
    _write(d, "TEAM1992", "NYA,AL,New York,Yankees\n")
    rows = L.read_plays(spark, d).collect()
    assert len(rows) == 4
    assert sorted(r.season for r in rows) == [1992, 1992, 1992, 1993]
    odd = [r for r in rows if r.season == 1993][0]
    assert odd.eventcode == "64(1)3/GDP,X" and odd.inning is None and odd.runnerid2nd == ""


def test_plays_load_fails_on_a_bad_integer(spark):
    d = tempfile.mkdtemp()
    _write(d, "1992NYA.BEV", _play() + _play(inning="one"))
    table = os.path.join(tempfile.mkdtemp(), "plays")
    with pytest.raises(Exception):
        L.load_plays(spark, d, table)
    assert not os.path.exists(os.path.join(table, "_SUCCESS"))


def test_code_that_parses_plays_is_short_enough_to_be_compiled(spark, capsys):
    d = tempfile.mkdtemp()
    _write(d, "1992NYA.BEV", _play())
    L.read_plays(spark, d).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods


def test_rosters_and_teams_take_the_season_from_the_file_name(spark):
    d = tempfile.mkdtemp()
    # invented roster rows: trailing space, accent, blank throwing hand
    _write(d, "NYA1992.ROS", "aaaaa001,Doe ,José,R,,NYA,C\naaaaa001,Doe ,José,R,,NYA,C\n")
    _write(d, "TEAM1992", "NYA,AL,New York,Yankees\n")
    r = L.read_rosters(spark, d).collect()
    assert [(x.lastname, x.firstname, x.throwhand, x.year) for x in r] == \
        [("Doe ", "José", "", 1992)] * 2
    t = L.read_teams(spark, d).collect()
    assert [(x.abrv, x.city, x.year) for x in t] == [("NYA", "New York", 1992)]


def test_defense_blanks_are_null_only_in_numeric_columns(spark):
    d = tempfile.mkdtemp()
    header = ("season,name,team,pos,g,gs,inn,po,assist,errors,field_error,throw_error,dp,DPS,"
              "DPT,DPF,scp,sb,cs,pb,wp,fp,tz,NameASCII,PlayerId,MLBAMID\n")
    line = '1950,"Núñez, Jr.",NYA,SS,10,,"",1,2,3,4,5,6,7,8,9,10,11,12,13,14,0.95,,Nunez Jr.,77,\n'
    _write(d, "defense.csv", header + line)
    r = L.read_defense(spark, os.path.join(d, "defense.csv")).collect()[0]
    assert r.name == "Núñez, Jr." and r.gs is None and r.inn is None and r.fp == 0.95
    assert r.tz is None and r.playerid == 77 and r.mlbamid is None and r.nameascii == "Nunez Jr."


def test_results_quarantine_bad_lines(spark):
    d = tempfile.mkdtemp()
    header = "gameDate,homeTeam,awayTeam,res,hr,ar,wu,hw,aw,ow,sim,hs,as\n"
    _write(d, "EastResultes_sim1.csv", header
           + "2031-04-04,AVR,BLT,H,6,2,,,,,1,0.48,0.51\n"
           + ",AVR,BLT,H,6,2,,,,,1,0.48,0.51\n"
           + "2031-04-05,AVR,BLT,H,x,2,,,,,1,0.48,0.51\n"
           + "2031-04-06,AVR,BLT,A,,3,W,1,2,3,1,0.48,0.51\n")
    flagged = L.read_results(spark, d)
    ok = L.loaded_results(flagged).collect()
    bad = L.quarantined_results(flagged).collect()
    assert len(ok) == 2 and len(bad) == 2
    assert {r.conference for r in ok} == {"East"}
    assert [r for r in ok if r.wrapupresult == "W"][0].homescore_reg is None
    assert {r.file_name for r in bad} == {"EastResultes_sim1.csv"}
    assert {(r.home_strength, r.away_strength) for r in bad} == {("0.48", "0.51")}


def test_schedules_name_parts(spark):
    d = tempfile.mkdtemp()
    _write(d, "WestSchedule_sim12.csv", "gameDate,homeTeam,awayTeam\n2031-04-04,AVR,BLT\n")
    r = L.read_schedules(spark, d).collect()[0]
    assert (r.simulation, r.conference, str(r.gamedate)) == (12, "West", "2031-04-04")


def test_pending_event_files(spark):
    files = spark.createDataFrame([(n,) for n in ["1992NYA.EVA", "1992NYA.BEV", "1992BOS.EVA",
                                                  "1992CHN.EVN", "1992CHN.eva", "TEAM1992"]],
                                  "file_name string")
    got = sorted(r.file_name for r in FS.pending_event_files(files).collect())
    assert got == ["1992BOS.EVA", "1992CHN.EVN"]


def test_append_by_name(spark):
    table = os.path.join(tempfile.mkdtemp(), "t")
    publish(spark.createDataFrame([(1, "a")], "id int, name string"), table)
    FS.append_by_name(spark.createDataFrame([("b", 2)], "name string, id int"), table)
    with pytest.raises(ValueError):
        FS.append_by_name(spark.createDataFrame([("c", 3, 1)], "name string, id int, x int"),
                          table)
    rows = sorted((r.id, r.name) for r in spark.read.parquet(table).collect())
    assert rows == [(1, "a"), (2, "b")]
    plain = os.path.join(tempfile.mkdtemp(), "t")
    spark.range(3).write.parquet(plain)
    with pytest.raises(Exception):  # a folder without loads is left as it is
        FS.append_by_name(spark.range(1), plain)
    assert spark.read.parquet(plain).count() == 3


def test_listing_holds_empty_files(spark):
    d = tempfile.mkdtemp()
    for name in ("1992NYA.EVA", "1992BOS.EVA", "1992BOS.BEV"):
        _write(d, name, "")
    assert [r.file_name for r in FS.pending_event_files(FS.list_files(spark, d)).collect()] == ["1992NYA.EVA"]


def test_a_load_appears_whole_or_not_at_all_and_once(spark):
    base = tempfile.mkdtemp()
    inbox, table = os.path.join(base, "inbox"), os.path.join(base, "plays")
    _write(inbox, "1992NYA.BEV", _play() + _play())
    assert L.load_plays(spark, inbox, table)
    _write(inbox, "1993BOS.BEV", _play(gameid="BOS199305010") + _play(gameid="BOS199405010", inning="one"))
    with pytest.raises(Exception):  # stopped half-way: good rows were written by then
        L.load_plays(spark, inbox, table)
    assert read_loads(spark, table).count() == 2 and len(loads(spark, table)) == 1
    _write(inbox, "1993BOS.BEV", _play(gameid="BOS199305010"))
    os.remove(os.path.join(inbox, "1992NYA.BEV"))
    assert L.load_plays(spark, inbox, table)
    assert not L.load_plays(spark, inbox, table)  # the same files again
    assert sorted(r.season for r in read_loads(spark, table).collect()) == [1992, 1992, 1993]
    FS.append_by_name(read_loads(spark, table).where("season = 1993"), table)
    assert read_loads(spark, table).where("season = 1993").count() == 2
    with pytest.raises(ValueError):
        publish(spark.range(1), table, "007")


def test_two_writers_of_one_load_add_it_once(spark, monkeypatch):
    table = os.path.join(tempfile.mkdtemp(), "t")
    with monkeypatch.context() as m:
        real = Folder.exists
        m.setattr(Folder, "exists", lambda self: False if "load=" in self.root.toString() else real(self))
        assert publish(spark.range(5), table, "monday")  # neither sees the other's load before it writes
        assert not publish(spark.range(5), table, "monday")
    assert read_loads(spark, table).count() == 5


def test_looking_at_one_player_skips_row_groups(spark):
    table = os.path.join(tempfile.mkdtemp(), "plays")
    rows = spark.range(60_000).selectExpr("concat('player', lpad(id % 3000, 4, '0')) AS batterid", "concat('NYA199204', id) AS gameid",
                                          "repeat(sha2(cast(id AS string), 256), 2) AS eventcode", "1992 AS season")
    layout = {**L.PLAYS_LAYOUT, "options": {**L.PLAYS_LAYOUT["options"], "parquet.block.size": "1000000"}}
    publish(rows, table, **layout)
    one = read_loads(spark, table).where("batterid = 'player1234'")
    assert one.count() == 20
    scanned = one._jdf.queryExecution().executedPlan().collectLeaves()
    one.collect()
    assert 20 <= scanned.head().metrics().apply("numOutputRows").value() < 20_000


def test_game_logs(spark):
    d = tempfile.mkdtemp()
    line = '19920410,0,Fri,BOS,AL,1,NYA,AL,1,3,4,54,D,"a, b",NYC16,,180\n'  # made up
    _write(d, "GL1992.TXT", line + line)
    _write(d, "GL1993.TXT", line.replace("19920410", "19930410").replace("54", "") + "\n")
    table = os.path.join(tempfile.mkdtemp(), "games")
    L.load_game_logs(spark, d, table)
    rows = sorted(read_loads(spark, table).collect())
    assert [(str(r.game_date), r.length_of_game_outs, r.completion_info, r.attendance, r.season) for r in rows] == [
        ("1992-04-10", 54, "a, b", None, 1992)] * 2 + [("1993-04-10", None, "a, b", None, 1993)]


def test_corrected_games_replace_their_older_rows(spark):
    base = tempfile.mkdtemp()
    table, first, second, third = (os.path.join(base, x) for x in ("plays", "a", "b", "c"))
    _write(first, "1992NYA.BEV", _play() * 2 + _play(gameid="NYA199204110") * 2)
    _write(second, "1992NYA.BEV", _play(batter="ccccc001") + _play(gameid="NYA199204120"))
    _write(third, "1992NYA.BEV", _play(batter="ddddd001") * 2)
    L.load_plays(spark, first, table)
    assert [L.load_corrected_plays(spark, f, table) for f in (second, second, third)] == [True, False, True]
    got = sorted((r.gameid, r.batterid) for r in L.read_plays_table(spark, table).collect())
    assert got == [("NYA199204100", "ddddd001")] * 2 + [("NYA199204110", "aaaaa001")] * 2 + [("NYA199204120", "aaaaa001")]


def test_only_seasons_with_corrections_are_compared_with_them(spark, capsys):
    work = tempfile.mkdtemp()
    first, second, table = f"{work}/first", f"{work}/second", f"{work}/plays"
    for folder in (first, second):
        os.mkdir(folder)
    _write(first, "1992NYA.BEV", _play("NYA199204100") + _play("NYA199204110"))
    _write(first, "1993NYA.BEV", _play("NYA199304100") * 2)
    _write(second, "1992NYA.BEV", _play("NYA199204100", eventcode="K"))
    L.load_plays(spark, first, table)
    L.load_corrected_plays(spark, second, table)
    plays = L.read_plays_table(spark, table)
    assert sorted((r.gameid, r.eventcode) for r in plays.collect()) == [
        ("NYA199204100", "K"), ("NYA199204110", "S8/G"), ("NYA199304100", "S8/G"), ("NYA199304100", "S8/G")]
    plays.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert any("season" in line for line in filters)
