"""Run-value formulas as double-precision column expressions.

Every division goes through :func:`ratio`, which gives NULL for a zero or
missing divisor instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs created, stolen-base method: weight of a stolen base.
RC_SB_WEIGHT = 0.55
# Runs created, technical method: weights of free passes and of advances.
RC_PASS_WEIGHT = 0.26
RC_ADVANCE_WEIGHT = 0.52
# Replacement level: runs per game of a replacement team, scaled by games.
REPLACEMENT_RATE = 0.235
# Positional adjustment: runs per 1350 innings, and the designated-hitter penalty.
POSITION_INNINGS = 1350.0
DH_PENALTY = -15.0
# Positional weights by fielding position, as the fielding export spells them
# (case-sensitive: '1b' and 'Rf' are the spellings that carry weight).
POSITION_WEIGHTS = (
    ("C", 9.0), ("1b", -9.5), ("2B", 3.0), ("3B", 2.0), ("SS", 7.0),
    ("LF", -7.0), ("CF", 2.5), ("RF", -7.0), ("Rf", -7.0),
)


def dbl(c: Column) -> Column:
    return c.cast("double")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` in double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(dbl(num), dbl(den))


def rc_stolen_base(h, bb, ibb, cs, tb, sb, ab) -> Column:
    """(h + bb + ibb - cs) * (tb + 0.55 sb) / (ab + bb + ibb)."""
    return ratio(dbl(h + bb + ibb - cs) * (dbl(tb) + F.lit(RC_SB_WEIGHT) * dbl(sb)),
                 ab + bb + ibb)


def rc_technical(h, bb, ibb, cs, hbp, gdp, tb, sh, sf, sb, ab) -> Column:
    """(h + bb - cs + hbp - gdp) * (tb + 0.26 (bb - ibb + hbp) + 0.52 (sh + sf + sb))
    / (ab + bb + hbp + sh + sf)."""
    first = dbl(h + bb - cs + hbp - gdp)
    second = (dbl(tb) + F.lit(RC_PASS_WEIGHT) * dbl(bb - ibb + hbp)
              + F.lit(RC_ADVANCE_WEIGHT) * dbl(sh + sf + sb))
    return ratio(first * second, ab + bb + hbp + sh + sf)


def wraa(totals: dict, consts: dict) -> Column:
    """((sum of weighted events / d) - woba) / wobascale * pa,
    d = ab + bb + hbp + sh + sf."""
    t, k = totals, consts
    weighted = (k["wbb"] * t["bb"] + k["whbp"] * t["hbp"] + k["w1b"] * t["h_1b"]
                + k["w2b"] * t["h_2b"] + k["w3b"] * t["h_3b"] + k["whr"] * t["h_hr"])
    d = t["ab"] + t["bb"] + t["hbp"] + t["sh"] + t["sf"]
    return F.try_divide(ratio(weighted, d) - k["woba"], k["wobascale"]) * dbl(t["pa"])


def wgdp(lggdp, lggdpo, gdpo, gdp, lgrpo) -> Column:
    """(lggdp / lggdpo * gdpo - gdp) * lgrpo."""
    return (ratio(lggdp, lggdpo) * dbl(gdpo) - dbl(gdp)) * lgrpo


def steal_runs(sb, runsb, cs, runcs) -> Column:
    return sb * runsb + cs * runcs


def league_wsb(sb, runsb, cs, runcs, chances) -> Column:
    """(sb * runsb + cs * runcs) / (singles + walks + hit by pitch)."""
    return ratio(steal_runs(sb, runsb, cs, runcs), chances)


def wsb(sb, runsb, cs, runcs, lgwsb, chances) -> Column:
    """(sb * runsb + cs * runcs) - lgwsb * (singles + walks + hit by pitch)."""
    return steal_runs(sb, runsb, cs, runcs) - lgwsb * dbl(chances)


def runs_per_out(runs, outs) -> Column:
    return ratio(runs, outs)


def runs_per_win(runs, outs) -> Column:
    """9 * (runs / (outs / 3)) * 1.5 + 3: runs per win from league scoring."""
    return F.lit(9.0) * ratio(runs, dbl(outs) / F.lit(3.0)) * F.lit(1.5) + F.lit(3.0)


def replacement_runs(lgg, rpw, pa, lgpa) -> Column:
    """0.235 * games * runs per win * pa / league pa."""
    return ratio(F.lit(REPLACEMENT_RATE) * dbl(lgg) * rpw * dbl(pa), lgpa)


def position_weight(pos: Column) -> Column:
    """Weight of a fielding position; 0 for any other or NULL position."""
    expr = None
    for name, weight in POSITION_WEIGHTS:
        cond = pos == name
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return expr.otherwise(F.lit(0.0))


def positional_runs(pos: Column, innings: Column, padh: Column) -> Column:
    """(weight(pos) * innings + -15 * designated-hitter appearances) / 1350.

    NULL when the position carries weight but the innings are unknown.
    """
    w = position_weight(pos)
    weighted = F.when(w == 0.0, F.lit(0.0)).otherwise(w * dbl(innings))
    return (weighted + F.lit(DH_PENALTY) * dbl(padh)) / F.lit(POSITION_INNINGS)


def war(wraa_c, bsr, rpos, rlr, rpw) -> Column:
    """(batting + base running + positional + replacement runs) / runs per win."""
    return F.try_divide(wraa_c + bsr + rpos + rlr, rpw)
