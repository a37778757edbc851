"""Every baseball job against plain Python rules, on small invented tables.

The tables have seasons with two teams, two one-and-done teams in one season, former team
codes, repeated rows, seasons up to 1900, games without logs, and seasons without constants.
"""

import datetime as dt
import math
import random

import pytest

from ballpark import jobs
from ballpark import schemas as S
from tests import micro
from tests.plain_rules import Rules

TEAMS = ["BRO", "LAN", "NYA", "WS1", "CAL", "ANA", "BOS"]
NAMES = ["canonical_team", "canonical_franchise", "batting_team", "player_games", "regular_season_games", "career_span",
         "matchup_counts", "top_matchups", "top_located_matchups", "games_since", "batter_totals", "running_events", "league_gdp",
         "runs_per_out", "runs_per_win", "league_games", "league_pa", "league_wsb", "season_league_constants",
         "one_and_done_batter_totals", "one_and_done_steals", "one_and_done_caught", "one_and_done_zero_fill", "runs_created",
         "runs_created_ranks", "best_rc_by_franchise", "best_rc_sb_by_franchise", "wraa", "wgdp", "wsb_by_flags", "defense_franchise",
         "replacement_runs", "season_war", "war_all_seasons", "player_drilldown", "player_war_drilldown", "war", "war_ranks",
         "best_war_by_franchise", "daily_standings"]
EVENTS = [("S8/G", {"eventtype": 20, "hitvalue": 1}), ("D7", {"eventtype": 21, "hitvalue": 2}), ("T9", {"eventtype": 22, "hitvalue": 3}),
          ("HR/7", {"eventtype": 23, "hitvalue": 4}), ("W", {"eventtype": 14, "abflag": "F"}), ("IW", {"eventtype": 15, "abflag": "F"}),
          ("HP", {"eventtype": 16, "abflag": "F"}), ("8/F8", {}), ("64(1)3/GDP/G6", {}), ("K+SB2", {"eventtype": 3}),
          ("SB3;SB2", {"eventtype": 4, "abflag": "F", "battereventflag": "F"}), ("POCS2(136)", {"eventtype": 8, "abflag": "F", "battereventflag": "F"}),
          ("CS3", {"eventtype": 6, "abflag": "F", "battereventflag": "F"}), ("13/SH", {"abflag": "F", "shflag": "T"}), ("8/SF", {"abflag": "F", "sfflag": "T"})]


def _tables(spark):
    rng = random.Random(12)
    people = [f"p{i:02}" for i in range(14)]
    rosters = [("p00", "Vogelbach", "Dan", "BOS", 1992), ("p01", "Roe", "Al", "BRO", 1950), ("p01", "Roe", "Al", "NYA", 1950),
               ("p02", "Poe", "Ed", "BLF", 1914), ("p03", "Moe", "Cy", "CAL", 1992), ("p03", "Moe", "Cyrus", "ANA", 1993),
               ("p04", "Loe", "Bo", "NYA", 1992), ("p04", "Loe", "Bo", "NYA", 1992), ("p05", "Doe", "Jo", "LAN", 1992), ("p05", "Doe", "Jo", "NYA", 1992)]
    rosters += [(p, "L" + p, "F", rng.choice(TEAMS), rng.choice([1900, 1950, 1992, 1993])) for p in people[6:12] for _ in range(rng.randint(1, 3))]
    plays = []
    for year in (1900, 1950, 1992, 1993):
        for g in range(8):
            home, away = rng.sample(TEAMS, 2)
            for _ in range(30):
                event, fields = rng.choice(EVENTS)
                base = lambda: rng.choice(["", "", None, *people[:8]])
                plays.append({"gameid": f"{home}{year}04{10 + g}0", "visitingteam": away, "battingteam": rng.randint(0, 1), "eventcode": event,
                              "batterid": rng.choice(people), "pitcherid": rng.choice(people), "outs": rng.randint(0, 2), "batterpos": rng.choice([5, 10]),
                              "runnerid1st": base(), "runnerid2nd": base(), "runnerid3rd": base(), **fields})
    plays += plays[:40]
    logs = [(dt.date(y, 4, 10 + g), 0, "Fri", "ABCD"[g % 4], rng.choice(["AL", "NL"]), 1, "DABC"[g % 4], "AL", 1, rng.randint(0, 9), rng.randint(0, 9), rng.choice([51, 54, None]),
             "D", None, "x", None, None) for y in (1900, 1950, 1992) for g in range(6)]
    logs += [(dt.date(2024, m, 1), *logs[0][1:]) for m in (1, 2, 3)] + logs[:2]
    fielding = []
    for who, last, first, team, year in rosters:
        for pos in rng.sample(["SS", "1B", "1b", "Rf", "C", "DH"], rng.randint(0, 3)):
            fielding.append((year, None, team, pos, rng.randint(1, 99), None, rng.choice([None, 90.0, 450.5])) + (None,) * 16 + (f"{first} {last}", 1, None))
    constants = [(y, .33, 1.2, .69, .72, .89, 1.27, 1.62, 2.1, .2, -.4, .1, 9.5, 3.1) for y in (1900, 1950, 1992)]
    codes = [(t, {"BRO": "LAN", "WS1": "MIN", "CAL": "ANA"}.get(t, t)) for t in TEAMS if t != "BOS"]
    return {"plays": micro.plays(spark, plays), "rosters": micro.rosters(spark, rosters), "game_logs": spark.createDataFrame(logs, S.GAME_LOGS),
            "defense": spark.createDataFrame(fielding, S.DEFENSE), "woba_constants": spark.createDataFrame(constants, S.WOBA_CONSTANTS),
            "team_franchise": spark.createDataFrame(codes, S.TEAM_FRANCHISE)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, found = str(tmp_path_factory.mktemp("tables")), _tables(spark)
    for name, df in found.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder, Rules(**{name: df.collect() for name, df in found.items()})


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(x is not None, f"{x:.6f}" if isinstance(x, (int, float)) else str(x)) for x in r])


@pytest.mark.parametrize("name", NAMES)
def test_job_follows_its_rules(spark, tables, name):
    folder, rules = tables
    got, want = _sorted(getattr(jobs, name)(spark, folder).collect()), _sorted(getattr(rules, name)())
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(x == y or (isinstance(x, float) and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))
                                        for x, y in zip(a, b)), (a, b)
