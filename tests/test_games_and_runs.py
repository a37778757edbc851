"""Run expectancy, run weights, game audit, streaks, pitchers and simulations.

Rows made up for the test have values worked out by hand; the small stored
tables are held against a plain version of each rule.
"""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row

from ballpark import jobs
from ballpark.plans.expectancy import run_expectancy, season_run_weights
from ballpark.plans.games import hitting_streaks
from ballpark.plans.pitching import pitcher_one_and_done
from tests import micro

HOMER = {"eventtype": 23, "hitvalue": 4, "outsonplay": 0, "batterdest": 4}
SINGLE = {"eventtype": 20, "hitvalue": 1, "outsonplay": 0, "batterdest": 1}


# A single, a two-run homer, then three outs.
INNING = [SINGLE, {**HOMER, "runnerid1st": "r", "runner1stdest": 4},
          *({"outs": n, "visscore": 2, "eventtype": 3 if n == 2 else 2} for n in range(3))]


def _score(p):
    return p.visscore if p.battingteam == 0 else p.homescore


def _runs(p):
    return sum((d or 0) >= 4 for d in (p.batterdest, p.runner1stdest, p.runner2nddest, p.runner3rddest))


def test_worked_run_values(spark):
    plays = micro.plays(spark, INNING)
    got = {(r.outs, r.bases): (r.plays, r.runs) for r in run_expectancy(plays).collect()}
    assert got == {(0, "---"): (2, 1.0), (0, "1--"): (1, 2.0), (1, "---"): (1, 0.0), (2, "---"): (1, 0.0)}
    # single: 0 + 2 - 1; homer: 2 + 1 - 2; outs: (0 - 1) + 0 + 0, a third of -1 each
    w = season_run_weights(plays).first()
    assert w.season == 1992 and w.woba == pytest.approx(2 / 5)
    assert w.wobascale == pytest.approx(2 / (2 * (1 + 1 / 3)))
    assert w.w1b == pytest.approx(1.0) and w.whr == pytest.approx(1.0)
    assert (w.wbb, w.w2b, w.runsb, w.runcs) == (None,) * 4


def test_worked_pitcher_season(spark):
    # NYA pitches to the visitors, BOS to the home side.
    rows = [{**HOMER, "pitcherid": "one"}, {"eventtype": 3, "pitcherid": "one"}, {"pitcherid": "one"},
            {"eventtype": 14, "outsonplay": 0, "pitcherid": "two", "battingteam": 1},
            {"outsonplay": 2, "pitcherid": "two", "battingteam": 1}]
    rosters = micro.rosters(spark, [("one", "A", "B", "NYA", 1992), ("two", "C", "D", "BOS", 1992), ("off", "E", "F", "BOS", 1992)])
    constants = spark.createDataFrame([(1992, 3.0)], "season int, cfip double")
    got = {r.playerid: r for r in pitcher_one_and_done(micro.plays(spark, rows), rosters, constants).collect()}
    assert set(got) == {"one", "two"}
    assert (got["one"].outs, got["one"].fip, got["one"].franchise_rank) == (2, 3 * 11 / 2 + 3, 1)
    assert got["one"].fip_runs == pytest.approx((14 * 2 - 11 * 4) / 36)
    assert got["two"].fip_runs == pytest.approx((14 * 2 - 3 * 4) / 36)


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_stored_games(spark, folder, request):
    folder = request.getfixturevalue(folder)
    plays, logs = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("plays", "game_logs"))

    halves = defaultdict(list)
    for p in plays:
        halves[p.gameid, p.inning, p.battingteam].append(p)
    left = defaultdict(list)
    for half in halves.values():
        final = max(_score(p) + _runs(p) for p in half)
        for p in half:
            runners = (p.runnerid1st, p.runnerid2nd, p.runnerid3rd)
            bases = "".join(str(b) if r else "-" for b, r in enumerate(runners, 1))
            left[int(p.gameid[3:7]), p.outs, bases].append(final - _score(p))
    got = {(r.season, r.outs, r.bases): (r.plays, r.runs) for r in jobs.run_expectancy(spark, folder).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in left.items()}

    dates = {g.game_date.strftime("%Y%m%d") for g in logs}
    games = defaultdict(lambda: defaultdict(list))
    for p in plays:
        if p.gameid[3:11] in dates:
            games[p.batterid][p.gameid].append(p)
    streaks = {}
    for batter, played in games.items():
        run, best = [], []
        for g in sorted(played, key=lambda g: (g[3:12].encode(), g[:3].encode())):
            if any(p.abflag == "T" or p.sfflag == "T" for p in played[g]):
                run = [*run, g] if any(p.hitvalue for p in played[g]) else []
                best = run if len(run) > len(best) else best
        if best:
            streaks[batter] = (len(best), best[0], best[-1])
    found = jobs.hitting_streaks(spark, folder).collect()
    assert {r.batterid: (r.games, r.first_game, r.last_game) for r in found} == streaks

    rows, different = Counter(p.gameid for p in plays), Counter(p.gameid for p in set(plays))
    logged = defaultdict(list)
    for g in logs:
        logged[f"{g.home_team}{g.game_date:%Y%m%d}{g.game_num}"].append((g.roadscore, g.homescore))
    reached = defaultdict(lambda: (0, 0))
    for p in plays:
        v, h = reached[p.gameid]
        reached[p.gameid] = (max(v, p.visscore + _runs(p) * (p.battingteam == 0)),
                             max(h, p.homescore + _runs(p) * (p.battingteam != 0)))
    expected = {}
    for g in rows.keys() | logged.keys():
        both = g in rows and g in logged
        expected[g] = Row(g, rows[g], rows[g] - different[g], len(logged.get(g, ())), *reached.get(g, (None, None)),
                          reached[g] in logged[g] if both else None)
    assert {r.gameid: tuple(r) for r in jobs.game_audit(spark, folder).collect()} == {g: tuple(r) for g, r in expected.items()}


def test_streak_spans_seasons_and_passes_over_walks(spark):
    at = lambda day, **more: {"gameid": f"NYA{day}0", **more}
    plays = micro.plays(spark, [at("19920930", **SINGLE), at("19930401", abflag="F", eventtype=14), at("19930402", **HOMER),
                                at("19930403"), at("19930404", **SINGLE), at("19930405", **SINGLE)])
    days = spark.sql("SELECT explode(sequence(date'1992-09-30', date'1993-04-30')) AS game_date")
    assert hitting_streaks(plays, days).collect() == [("aaaaa001", 2, "NYA199209300", "NYA199304020")]


def test_simulations(spark, odd):
    standings = spark.read.parquet(f"{odd}/sim_standings.parquet").collect()
    groups = defaultdict(list)
    for r in standings:
        groups[r.conference, r.team, r.seasonpart, r.timing].append(r)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.simulation_outlook(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        n = len(rows)
        assert got[key] == pytest.approx((n, sum(r.wins for r in rows) / n, sum(r.standingrank for r in rows) / n,
                                          sum(r.standingrank == 1 for r in rows) / n))
    moves = jobs.simulation_rank_moves(spark, odd)
    changes = spark.read.parquet(f"{odd}/sim_rank_changes.parquet").collect()
    move = lambda a, b: None if a is None or b is None else b - a
    assert Counter((r.simnumber, r.team, r.wu1move, r.wu4move) for r in moves.collect()) == Counter(
        (r.simnumber, r.team, move(r.prewu1rank, r.postwu1rank), move(r.prewu4rank, r.postwu4rank)) for r in changes)
