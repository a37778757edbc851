"""The rules of the baseball jobs in plain Python, over lists of rows.

Each function gives the rows of the job with its name, as tuples in the job's columns.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

FRANCHISE = {"LAA": "ANA", "CAL": "ANA", "FLO": "MIA", "MON": "WAS", "BRO": "LAN", "NY1": "SFN", "SLA": "MIL", "SE1": "MIL",
             "BSN": "ATL", "MLN": "ATL", "PHA": "OAK", "KC1": "OAK", "WS1": "MIN", "WS2": "MIN"}
MATCHUP = {"LAA": "ANA", "CAL": "ANA", "FLO": "MIA", "WS1": "WS2"}
POSITIONS = {"C": 9.0, "1b": -9.5, "2B": 3.0, "3B": 2.0, "SS": 7.0, "LF": -7.0, "CF": 2.5, "RF": -7.0, "Rf": -7.0}
STEALS = {"sb": (("SB2", "runnerid1st"), ("SB3", "runnerid2nd"), ("SBH", "runnerid3rd")),
          "cs": (("CS2", "runnerid1st"), ("CS3", "runnerid2nd"), ("CSH", "runnerid3rd"))}
TOTALS = ("ab", "pa", "padh", "tb", "h_1b", "h_2b", "h_3b", "h_hr", "bb", "ibb", "hbp", "gdp", "gdpo", "sh", "sf", "h")


def known(f, *values):
    """``f`` of the values; None if one is None or a divisor is 0."""
    try:
        return None if None in values else f(*values)
    except ZeroDivisionError:
        return None


def season(gameid):
    return int(gameid[3:7])


def code(p):
    return p.visitingteam if p.battingteam == 0 else p.gameid[:3]


def franchise(team):
    return FRANCHISE.get(team, team)


def indicators(p):
    kind = p.eventtype
    flags = {"ab": p.abflag == "T", "pa": p.battereventflag == "T", "padh": p.battereventflag == "T" and p.batterpos == 10,
             "h_1b": kind == 20, "h_2b": kind == 21, "h_3b": kind == 22, "h_hr": kind == 23, "bb": kind == 14, "ibb": kind == 15,
             "hbp": kind == 16, "gdp": "GDP" in p.eventcode, "gdpo": p.outs < 2 and bool(p.runnerid1st) and p.abflag == "T",
             "sh": p.shflag == "T", "sf": p.sfflag == "T", "h": p.hitvalue != 0}
    return {**{k: int(v) for k, v in flags.items()}, "tb": p.hitvalue if 20 <= kind <= 23 else 0}


class Rules:
    def __init__(self, plays, rosters, game_logs, defense, woba_constants, team_franchise):
        self.plays, self.rosters, self.logs, self.fielding = plays, rosters, game_logs, defense
        self.woba = {r.season: r for r in woba_constants}
        self.franchise_of = {r.team: r.franchise for r in team_franchise}

    # --- codes and matchups

    def canonical_team(self):
        return {(t, MATCHUP.get(t, t)) for p in self.plays for t in (p.visitingteam, p.gameid[:3])}

    def canonical_franchise(self):
        return {(r.team, franchise(r.team)) for r in self.rosters}

    def batting_team(self):
        return {(p.gameid, p.battingteam, code(p)) for p in self.plays}

    def player_games(self):
        return {(who, p.visitingteam, p.gameid[:3], p.gameid) for p in self.plays
                for who in ([p.batterid] if p.battereventflag != "F" else []) + [p.pitcherid]}

    def regular_season_games(self):
        days = {r.game_date.strftime("%Y%m%d") for r in self.logs}
        return {(p.gameid,) for p in self.plays if p.gameid[3:11] in days}

    def matchups(self, located=False):
        games = {g for g, in self.regular_season_games()}
        pair = lambda a, b: a + b if located or a <= b else b + a
        return {(who, pair(MATCHUP.get(a, a), MATCHUP.get(b, b))) for who, a, b, g in self.player_games() if g in games}

    def matchup_counts(self):
        return list(Counter(who for who, _ in self.matchups()).items())

    def career_span(self):
        years = defaultdict(list)
        for r in self.rosters:
            years[r.playerid, f"{r.firstname} {r.lastname}"].append(r.year)
        return [(*k, min(y), max(y)) for k, y in years.items()]

    def top_matchups(self, located=False):
        spans, counts = defaultdict(list), Counter()
        for who, name, first, last in self.career_span():
            spans[who].append((name, who, first, last))
        for who, _ in self.matchups(located):
            counts.update(spans.get(who, [(None,) * 4]))
        return [(name, who, n, first, last) for (name, who, first, last), n in counts.items()]

    def top_located_matchups(self):
        return self.top_matchups(True)

    def games_since(self):
        return [tuple(r) for r in self.logs if r.game_date.isoformat() > "2024-02-01"]

    def daily_standings(self):
        games, sides = {(r.game_date, r.game_num, r.home_team): r for r in self.logs}, defaultdict(list)
        for r in games.values():
            sides[r.game_date.year, r.visiting_league].append((r.game_date, r.visiting_team, r.roadscore - r.homescore))
            sides[r.game_date.year, r.home_league].append((r.game_date, r.home_team, r.homescore - r.roadscore))
        out = []
        for (year, league), rows in sides.items():
            for day in {d for d, *_ in rows}:
                won = {t: [sum(m * sign > 0 for d, u, m in rows if u == t and d <= day) for sign in (1, -1)] for _, t, _ in rows}
                best = max(w - x for w, x in won.values())
                out += [(year, league, day, t, w, x, (best - w + x) / 2) for t, (w, x) in won.items()]
        return out

    # --- sums over plays

    def sums(self, plays, key, start=0):
        out = defaultdict(Counter)
        for p in plays:
            if season(p.gameid) > start:
                out[key(p)].update({**dict.fromkeys(TOTALS, 0), **indicators(p), "n": 1})
        return out

    def by_franchise(self, start=0):
        return self.sums(self.plays, lambda p: (p.batterid, season(p.gameid), franchise(code(p))), start)

    def batter_totals(self):
        return [(*k, *(t[n] for n in TOTALS)) for k, t in self.by_franchise().items()]

    def running_events(self):
        return [(p.gameid, season(p.gameid), franchise(code(p)), p.runnerid1st, p.runnerid2nd, p.runnerid3rd, p.eventcode, p.eventtype)
                for p in self.plays if "SB" in p.eventcode or "CS" in p.eventcode]

    def steals(self, kind, key=lambda p, who: (who, season(p.gameid), franchise(code(p)))):
        """Credits by ``key``; an unknown runner's is no number, but a 0 where there was none."""
        out = Counter()
        for p in self.plays:
            for c, base in STEALS[kind]:
                if c in p.eventcode:
                    out[key(p, getattr(p, base))] += getattr(p, base) is not None
        return out

    # --- league values

    def league(self):
        out = self.sums(self.plays, lambda p: season(p.gameid), 1900)
        totals = {k: self.steals(k, lambda p, who: season(p.gameid)) for k in STEALS}
        for s, t in out.items():
            w = self.woba.get(s)
            logs = [r for r in self.logs if r.game_date.year == s]
            outs = sum(r.length_of_game_outs or 0 for r in logs) or None
            runs = sum(r.roadscore + r.homescore for r in logs)
            t = dict(t, lgg=len({p.gameid for p in self.plays if season(p.gameid) == s}), chances=t["h_1b"] + t["bb"] + t["hbp"],
                     rpo=known(lambda o: runs / o, outs), rpw=known(lambda o: 9 * runs / (o / 3) * 1.5 + 3, outs))
            t["lgwsb"] = known(lambda sb, cs, a, b: (sb * a + cs * b) / t["chances"], totals["sb"].get(s), totals["cs"].get(s),
                               w and w.runsb, w and w.runcs)
            out[s] = t
        return out

    def of_league(self, *names):
        return [(s, *(t[n] for n in names)) for s, t in self.league().items()]

    def league_gdp(self):
        return self.of_league("gdp", "gdpo")

    def league_games(self):
        return self.of_league("lgg")

    def league_pa(self):
        return self.of_league("pa")

    def league_wsb(self):
        return self.of_league("lgwsb")

    def scoring(self, value, start):
        out = []
        for s in {r.game_date.year for r in self.logs if r.game_date.year > start}:
            logs = [r for r in self.logs if r.game_date.year == s]
            outs = sum(r.length_of_game_outs or 0 for r in logs)
            out.append((s, known(lambda: value(sum(r.roadscore + r.homescore for r in logs), outs))))
        return out

    def runs_per_out(self):
        return self.scoring(lambda runs, outs: runs / outs, 0)

    def runs_per_win(self):
        return self.scoring(lambda runs, outs: 9 * runs / (outs / 3) * 1.5 + 3, 1900)

    def season_league_constants(self):
        constant = lambda s, n: getattr(self.woba.get(s), n, None)
        return [(s, t["gdp"], t["gdpo"], t["rpo"], t["rpw"], t["lgwsb"], t["lgg"], t["pa"],
                 *(constant(s, n) for n in ("woba", "wobascale", "runsb", "runcs"))) for s, t in self.league().items()]

    # --- one-and-done seasons

    def keys(self):
        rows = defaultdict(list)
        for r in self.rosters:
            rows[r.playerid, franchise(r.team)].append(r)
        return [(r[0].playerid, r[0].lastname, r[0].firstname, team, r[0].year) for (_, team), r in rows.items()
                if len(r) == 1 and r[0].team not in ("BLF", "BRF", "SLF", "PTF") and r[0].firstname + r[0].lastname != "DanVogelbach"]

    def matching(self):
        keys = {(k[0], k[3]) for k in self.keys()}
        return [p for p in self.plays if (p.batterid, code(p)) in keys]

    def filled(self):
        keys, counts = {(k[0], k[3]) for k in self.keys()}, {}
        for kind in STEALS:
            counts[kind] = Counter()
            for (who, s, team), n in self.steals(kind, lambda p, who: (who, season(p.gameid), code(p))).items():
                if (who, team) in keys:
                    counts[kind][who, s] += n
        return self.sums(self.matching(), lambda p: (p.batterid, season(p.gameid))), counts

    def one_and_done_batter_totals(self):
        return [(*k, *(t[n] for n in ("ab", "h", "tb", "bb", "ibb", "hbp", "gdp", "sh", "sf"))) for k, t in self.filled()[0].items()]

    def one_and_done_steals(self):
        return [(*k, n) for k, n in self.filled()[1]["sb"].items()]

    def one_and_done_caught(self):
        return [(*k, n) for k, n in self.filled()[1]["cs"].items()]

    def one_and_done_zero_fill(self):
        totals, steals = self.filled()
        return [(*k, *(t[n] for n in ("sh", "sf", "ab", "h", "tb", "bb", "ibb", "hbp", "gdp")), steals["sb"][k], steals["cs"][k])
                for k, t in totals.items()]

    def runs_created(self):
        totals, steals = self.filled()
        out = []
        for who, last, first, team, year in self.keys():
            t = totals.get((who, year))
            if t and t["ab"]:
                sb, cs = steals["sb"][who, year], steals["cs"][who, year]
                simple = (t["h"] + t["bb"] + t["ibb"] - cs) * (t["tb"] + .55 * sb) / (t["ab"] + t["bb"] + t["ibb"])
                technical = ((t["h"] + t["bb"] - cs + t["hbp"] - t["gdp"]) * (t["tb"] + .26 * (t["bb"] - t["ibb"] + t["hbp"]) + .52 * (t["sh"] + t["sf"] + sb))
                             / (t["ab"] + t["bb"] + t["hbp"] + t["sh"] + t["sf"]))
                out.append((who, last, first, team, year, simple, technical))
        return out

    def ranked(self, rows, team, value):
        """Rows with their rank by falling value within the team; None comes first."""
        high = lambda r: float("inf") if r[value] is None else r[value]
        return [(*r, 1 + sum(high(o) > high(r) + 1e-9 for o in rows if o[team] == r[team])) for r in rows]

    def runs_created_ranks(self):
        rows = self.ranked(self.ranked(self.runs_created(), 3, 5), 3, 6)
        return [(*r[:6], r[7], r[6], r[8]) for r in rows]

    def best_rc_by_franchise(self):
        return [(*r[:5], r[6], 1) for r in self.ranked(self.runs_created(), 3, 6) if r[7] == 1]

    def best_rc_sb_by_franchise(self):
        return [(*r[:6], 1) for r in self.ranked(self.runs_created(), 3, 5) if r[7] == 1]

    # --- run values

    def values(self, groups):
        """wraa (None without anything to divide by), wgdp, sb, cs, lgwsb, chances, wsb, rlr and rpw of each group."""
        league, steals, out = self.league(), {k: self.steals(k) for k in STEALS}, {}
        for key, t in groups.items():
            lg, w = league[key[1]], self.woba.get(key[1])
            d = t["ab"] + t["bb"] + t["hbp"] + t["sh"] + t["sf"]
            wraa = known(lambda w: (sum(getattr(w, "w" + n) * t[c] for n, c in (("bb", "bb"), ("hbp", "hbp"), ("1b", "h_1b"), ("2b", "h_2b"),
                                    ("3b", "h_3b"), ("hr", "h_hr"))) / d - w.woba) / w.wobascale * t["pa"], w)
            sb, cs = (steals[k].get(key) for k in ("sb", "cs"))
            runs = known(lambda sb, cs, w: sb * w.runsb + cs * w.runcs, sb, cs, w)
            out[key] = {"d": d, "wraa": wraa, "sb": sb, "cs": cs, "lgwsb": lg["lgwsb"], "rpw": lg["rpw"], "n": t["n"],
                        "wgdp": known(lambda rpo: (lg["gdp"] / lg["gdpo"] * t["gdpo"] - t["gdp"]) * rpo, lg["rpo"]),
                        "flags": (t["h_1b"], t["bb"], t["hbp"]),
                        "wsb": lambda chances, runs=runs, lg=lg: known(lambda r, l: r - l * chances, runs, lg["lgwsb"]),
                        "rlr": known(lambda rpw: .235 * lg["lgg"] * rpw * t["pa"] / lg["pa"], lg["rpw"])}
        return out

    def wraa(self):
        return [(*k, v["wraa"]) for k, v in self.values(self.by_franchise(1900)).items() if v["d"]]

    def wgdp(self):
        return [(*k, v["wgdp"]) for k, v in self.values(self.by_franchise(1900)).items()]

    def replacement_runs(self):
        return [(*k, v["rlr"]) for k, v in self.values(self.by_franchise(1900)).items()]

    @staticmethod
    def flagged(v):
        """(h_1b, bb, hbp, plays) of a group's parts by flag."""
        parts = [(*(int(i == j) for j in range(3)), n) for i, n in enumerate(v["flags"]) if n]
        return parts + ([(0, 0, 0, 0)] if v["n"] > sum(v["flags"]) else [])

    def wsb_by_flags(self):
        return [(*k, a, b, c, v["sb"], v["cs"], v["lgwsb"], v["wsb"](n)) for k, v in self.values(self.by_franchise(1900)).items()
                for a, b, c, n in self.flagged(v)]

    def defense_franchise(self):
        return [(r.season, r.nameascii, r.pos, r.inn, r.g, self.franchise_of.get(r.team)) for r in self.fielding]

    def positional(self, key, padh, fallback):
        """Different (pos, inn, runs) of a group."""
        joined = Counter()
        for r in self.rosters:
            if (r.playerid, r.year) == key[:2]:
                found = [(f.pos, f.inn, f.g if fallback else None) for f in self.fielding if f.season == r.year
                         and f.nameascii == f"{r.firstname} {r.lastname}" and self.franchise_of.get(f.team) == key[2]]
                joined.update((r.team, *f) for f in found or [(None, None, None)])
        rows = set()
        for (_, pos, inn, g), times in joined.items():
            played = inn if inn is not None or not fallback or g is None else g * 9
            weight = POSITIONS.get(pos, 0)
            runs = known(lambda i: (weight * i - 15 * padh * times) / 1350, played if weight else 0)
            rows.add((pos, inn, runs))
        return rows

    def wins(self, groups, steal_parts, fallback, names=None):
        values, out = self.values(groups), []
        of_season = defaultdict(list)
        for (who, s, _), v in values.items():
            of_season[who, s] += [v["wsb"](n) for n in steal_parts(v)]
        for key, v in values.items():
            if not v["d"]:
                continue
            rpos = [r for *_, r in self.positional(key, groups[key]["padh"], fallback) if r is not None]
            running = [(v["wgdp"] or 0) + (w or 0) for w in of_season[key[:2]]]
            for (name, bsr), times in Counter(product((names or {}).get(key[:2], [()]), running)).items():
                total = sum(rpos) * times if rpos else 0.0 if names is not None else None
                war = known(lambda *x: sum(x[:4]) / x[4], v["wraa"], bsr, total, v["rlr"], v["rpw"])
                out.append((key, name, (v["wraa"], bsr, total, v["rlr"], v["rpw"], war)))
        return out

    def war_all_seasons(self):
        return [(*k, *v) for k, _, v in self.wins(self.by_franchise(1900), lambda v: [n for *_, n in self.flagged(v)], False)]

    def season_war(self):
        return [r for r in self.war_all_seasons() if r[1] == 1992]

    def busiest(self):
        listed = {r.playerid for r in self.rosters if r.year == 1992}
        n = Counter(p.batterid for p in self.plays if season(p.gameid) == 1992 and p.batterid in listed)
        return min(n, key=lambda b: (-n[b], b))

    def player_war_drilldown(self):
        return [r for r in self.season_war() if r[0] == self.busiest()]

    def player_drilldown(self):
        w = self.woba[1992]
        return [(*r[:3], r[6], w.runsb, r[7], w.runcs, r[8], *r[3:6], r[9]) for r in self.wsb_by_flags()
                if r[:2] == (self.busiest(), 1992)]

    def war(self):
        names = defaultdict(list)
        for who, last, first, _, year in self.keys():
            names[who, year].append((last, first))
        groups = self.sums(self.matching(), lambda p: (p.batterid, season(p.gameid), code(p)), 1900)
        names = {k[:2]: names.get(k[:2]) or [(None, None)] for k in groups}
        return [(k[0], *n, k[1], k[2], *v) for k, n, v in self.wins(groups, lambda v: [sum(v["flags"])], True, names)]

    def war_ranks(self):
        return self.ranked(self.war(), 4, 10)

    def best_war_by_franchise(self):
        return [(*r[:3], r[4], r[3], r[10], 1) for r in self.war_ranks() if r[11] == 1]
