"""Small hand-made tables for tests (all rows invented)."""

from __future__ import annotations

from ballpark import schemas as S

PLAY_DEFAULTS = {
    "gameid": "NYA199204100", "visitingteam": "BOS", "inning": 1, "battingteam": 0, "outs": 0,
    "balls": 0, "strikes": 0, "visscore": 0, "homescore": 0, "batterid": "aaaaa001",
    "batterhand": "R", "pitcherid": "ppppp001", "pitcherhand": "R", "runnerid1st": "",
    "runnerid2nd": "", "runnerid3rd": "", "eventcode": "8/F8", "leadoffflag": "F",
    "pinchhitflag": "F", "batterpos": 5, "lineupnum": 1, "eventtype": 2,
    "battereventflag": "T", "abflag": "T", "hitvalue": 0, "shflag": "F", "sfflag": "F",
    "outsonplay": 1, "rbis": 0, "wpflag": "F", "pbflag": "F", "errors": 0, "batterdest": 0,
    "runner1stdest": 0, "runner2nddest": 0, "runner3rddest": 0,
}


def plays(spark, rows: list[dict]):
    full = [tuple({**PLAY_DEFAULTS, **r}[n] for n, _ in S.PLAYS_FIELDS) for r in rows]
    return spark.createDataFrame(full, S.PLAYS)


def rosters(spark, rows: list[tuple]):
    """rows: (playerid, lastname, firstname, team, year)."""
    full = [(p, ln, fn, "R", "R", t, "C", y) for p, ln, fn, t, y in rows]
    return spark.createDataFrame(full, S.ROSTERS)
