"""Win probability, similar careers, ids across sources and chains of teammates, against plain versions of each rule."""

import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from ballpark import jobs
from ballpark.plans import careers
from ballpark.plans.people import _plain_names, player_crosswalk, teammate_chains
from ballpark.plans.win_probability import valued_plays, win_probability_added
from ballpark.sources.tables import Tables
from tests import micro
from tests.plain_rules import franchise

DESTS = ("batterdest", "runner1stdest", "runner2nddest", "runner3rddest")
RUNNERS = ("runnerid1st", "runnerid2nd", "runnerid3rd")


def _runs(p):
    return sum(getattr(p, d) >= 4 for d in DESTS)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, odd):
    return odd if request.param == "odd" else odd.removesuffix("odd") + request.param


def test_win_probability(spark, folder):
    plays = Tables(spark, folder).plays.collect()
    best = defaultdict(lambda: [None, None])
    for p in plays:
        reached = [p.visscore, p.homescore]
        reached[p.battingteam] += _runs(p)
        for side in (0, 1):
            best[p.gameid][side] = max(reached[side], best[p.gameid][side] or 0)
    moves, seen = [], defaultdict(list)
    for p in plays:
        own, other = (p.visscore, p.homescore) if p.battingteam == 0 else (p.homescore, p.visscore)
        ours, theirs = best[p.gameid][p.battingteam], best[p.gameid][1 - p.battingteam]
        result = 1 if ours > theirs else 0.5 if ours == theirs else 0
        now = (p.inning, p.battingteam, p.outs, tuple(bool(getattr(p, r)) for r in RUNNERS), own - other)
        seen[now].append(result)
        outs, lead = p.outs + p.outsonplay, own - other + _runs(p)
        bases = tuple(any(getattr(p, d) == b for d in DESTS) for b in (1, 2, 3))
        over = outs >= 3
        new = (p.inning + p.battingteam, 1 - p.battingteam, 0, (False,) * 3, -lead) if over else (*now[:2], outs, bases, lead)
        moves.append((p, now, new, over, result))
    chance = {s: sum(r) / len(r) for s, r in seen.items()}
    want = defaultdict(lambda: [0.0, 0.0])
    for p, now, new, over, result in moves:
        after = result if new not in chance else 1 - chance[new] if over else chance[new]
        want[int(p.gameid[3:7]), p.batterid][0] += after - chance[now]
        want[int(p.gameid[3:7]), p.pitcherid][1] -= after - chance[now]
    got = {(r.season, r.playerid): [r.batting, r.pitching] for r in jobs.win_probability_added(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-8) for k in want)


def test_worked_win_probability(spark):
    # A homer in the first wins one game; in the other the same batter is out.
    homer = {"eventtype": 23, "hitvalue": 4, "outsonplay": 0, "batterdest": 4}
    plays = micro.plays(spark, [homer, {"gameid": "NYA199204110"}])
    got = {r.playerid: (r.season, r.batting, r.pitching) for r in win_probability_added(plays).collect()}
    # chance before: (1 + 0.5) / 2; after: the results themselves
    assert got == {"aaaaa001": (1992, 0.0, 0.0), "ppppp001": (1992, 0.0, 0.0)}


def test_plays_are_not_sorted_to_find_their_final_score(spark, capsys):
    valued_plays(micro.plays(spark, [{}])).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def _careers(plays):
    total, games = defaultdict(Counter), defaultdict(set)
    for p in plays:
        games[p.batterid].add(p.gameid)
        total[p.batterid].update({
            "ab": p.abflag == "T", "h": p.hitvalue != 0, "tb": p.hitvalue if p.eventtype in range(20, 24) else 0, "h_2b": p.eventtype == 21,
            "h_3b": p.eventtype == 22, "h_hr": p.eventtype == 23, "rbis": p.rbis, "walks": p.eventtype in (14, 15), "strikeouts": p.eventtype == 3})
        for who, dest in zip((p.batterid, *(getattr(p, r) for r in RUNNERS)), DESTS):
            total[who]["runs"] += getattr(p, dest) >= 4
        for who, code in zip(RUNNERS, ("SB2", "SB3", "SBH")):
            total[getattr(p, who)]["sb"] += code in p.eventcode
    for who, t in total.items():
        if t["ab"]:
            t.update(games=len(games[who]), average=t["h"] / t["ab"], slugging=t["tb"] / t["ab"])
    return {who: t for who, t in total.items() if t["ab"]}


def test_similar_careers(spark, folder, monkeypatch):
    monkeypatch.setattr(careers, "CELL", 200)
    monkeypatch.setattr(careers, "VISITS", 150)
    want = _careers(Tables(spark, folder).plays.collect())
    ids = list(want)
    at = np.array([[want[who][name] / width for name, width in careers.POINT.items()] for who in ids])
    got = {r.batterid: r for r in jobs.similar_careers(spark, folder).collect()}
    assert got.keys() == want.keys()
    for i, who in enumerate(ids):
        scores = 1000 - np.abs(at - at[i]).sum(axis=1)
        assert got[who].similarid != who
        assert got[who].score == pytest.approx(scores[ids.index(got[who].similarid)])
        assert got[who].score == pytest.approx(np.delete(scores, i).max())


def test_careers_of_few(spark):
    def rows(*players):
        plays = micro.plays(spark, [{"batterid": who} for who in players])
        return {tuple(r) for r in careers.similar_careers(plays).collect()}
    assert rows() == set()
    assert rows("a") == {("a", None, None)}
    assert rows("a", "b") == {("a", "b", 1000.0), ("b", "a", 1000.0)}


def _plain(name):
    text = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)).lower().split()
    if text and text[-1].removesuffix(".") in ("jr", "sr", "ii", "iii", "iv"):
        text.pop()
    return re.sub("[^a-z]", "", "".join(text))


def test_crosswalk(spark, folder):
    t = Tables(spark, folder)
    codes = {r.team: r.franchise for r in t.team_franchise.collect()}
    listed, shared = defaultdict(set), defaultdict(lambda: defaultdict(set))
    for r in t.rosters.collect():
        listed[_plain(f"{r.firstname} {r.lastname}"), r.year, franchise(r.team)].add(r.playerid)
    for d in t.defense.collect():
        key = (_plain(d.nameascii), d.season, codes.get(d.team))
        for who in listed.get(key, ()) if key[0] else ():
            shared[d.playerid][who].add(key[1:])
        shared[d.playerid]
    want = set()
    for export, others in shared.items():
        most = max(map(len, others.values()), default=0)
        best = [who for who, seasons in others.items() if len(seasons) == most]
        want.add((export, best[0] if len(best) == 1 else None, most, len(best)))
    got = jobs.player_crosswalk(spark, folder)
    assert got.columns == ["exportid", "playerid", "shared", "candidates"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_names_across_sources(spark):
    # Names made up for the test.
    defense = spark.createDataFrame([(1992, "JOSE NUNEZ JR.", "CAL", 1), (1992, "Iv", "CAL", 2), (1992, "Al Roe", "- - -", 3), (1992, "Bo Li", "CAL", 4)],
                                    "season int, nameascii string, team string, playerid long")
    franchises = spark.createDataFrame([("CAL", "ANA")], "team string, franchise string")
    rosters = micro.rosters(spark, [("nunez", "Núñez ", "José", "LAA", 1992), ("none", "", "", "CAL", 1992), ("roe", "Roe", "Al", "CAL", 1992),
                                    ("li1", "Li", "Bo", "CAL", 1992), ("li2", "Li III", "Bo", "ANA", 1992)])
    assert {tuple(r) for r in player_crosswalk(defense, franchises, rosters).collect()} == {
        (1, "nunez", 1, 1), (2, None, 0, 0), (3, None, 0, 0), (4, None, 1, 2)}


def test_plain_names_of_all_characters(spark):
    # Names made up for the test: every character once, after a suffix and between letters.
    chars = [chr(c) for c in range(1, 0x30000) if not 0xD800 <= c < 0xE000 and unicodedata.category(chr(c)) not in ("Cn", "Co")]
    names = [f"Al{a}Jr{b}" for a, b in zip(chars[::2], chars[1::2])]
    got = {r.name: r.plain for r in _plain_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()}

    def plain(name):
        text = "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c)[0] != "M").lower()
        text = re.sub(r"(^|\s)(jr|sr|ii|iii|iv)\.?\s*$", "", text, flags=re.A)
        return re.sub("[^a-z]", "", text)
    assert {n: (got[n], plain(n)) for n in names if got[n] != plain(n)} == {}


def test_teammate_chains(spark, folder):
    teams, players = defaultdict(set), defaultdict(set)
    for r in Tables(spark, folder).rosters.collect():
        teams[r.team, r.year].add(r.playerid)
        players[r.playerid].add((r.team, r.year))
    start = min(players, key=lambda who: (-len(players[who]), who))
    links, ring = {start: 0}, [start]
    while ring:
        ring = {mate for who in ring for team in players[who] for mate in teams[team]} - links.keys()
        links.update(dict.fromkeys(ring, max(links.values()) + 1))
    got = jobs.teammate_chains(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted((who, links.get(who)) for who in players)


def test_long_chain_and_strangers(spark):
    chain = [(f"p{i:02}", "L", "F", "NYA", 1900 + i + j) for i in range(30) for j in (0, 1)]
    rosters = micro.rosters(spark, chain + [("alone", "L", "F", "BOS", 1900)])
    want = {f"p{i:02}": i for i in range(30)} | {"alone": None}
    assert {r.playerid: r.links for r in teammate_chains(rosters, "p00").collect()} == want
    assert {r.links for r in teammate_chains(rosters, "nobody").collect()} == {None}
    assert teammate_chains(rosters.limit(0)).count() == 0
