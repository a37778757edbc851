"""Team codes: rename rule sets, the batting side's code and game-id parts.

Game ids are ``HHHyyyymmddN``: home team code, date, game number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rename rules as (canonical code, codes mapped to it).  Codes are compared
# exactly; a code in no rule maps to itself.

# Matchup rules: franchises that changed name but stayed in the same place.
MATCHUP_RULES = (
    ("ANA", ("LAA", "CAL", "ANA")),
    ("MIA", ("FLO", "MIA")),
    ("WS2", ("WS1", "WS2")),
)

# Franchise rules: every former code of a franchise to its present code.
FRANCHISE_RULES = (
    ("ANA", ("LAA", "CAL", "ANA")),
    ("MIA", ("FLO", "MIA")),
    ("WAS", ("MON", "WAS")),
    ("LAN", ("BRO", "LAN")),
    ("SFN", ("NY1", "SFN")),
    ("MIL", ("SLA", "SE1", "MIL")),
    ("ATL", ("BSN", "MLN", "ATL")),
    ("OAK", ("PHA", "KC1", "OAK")),
    ("MIN", ("WS1", "WS2", "MIN")),
)


def canonicalize(code: Column | str, rules=FRANCHISE_RULES) -> Column:
    """Map a code column (a Column, or a column name) through a rule set
    (first matching rule wins).

    Built as one CASE expression: Catalyst folds it into the scan's
    projection, so no join or lookup table is needed for small rule sets.
    A column name is mapped through :func:`rules_sql`, one expression handed
    to Spark at once.
    """
    if isinstance(code, str):
        return F.expr(rules_sql(code, rules))
    expr = None
    for target, sources in rules:
        cond = code.isin(*sources)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return code if expr is None else expr.otherwise(code)


def rules_sql(code: str, rules=FRANCHISE_RULES) -> str:
    """The rule set as one SQL ``CASE`` over the column named ``code``."""
    whens = " ".join(
        "WHEN {c} IN ({s}) THEN '{t}'".format(c=code, t=target,
                                             s=", ".join(f"'{x}'" for x in sources))
        for target, sources in rules)
    return f"CASE {whens} ELSE {code} END"


def franchise(code: Column | str) -> Column:
    return canonicalize(code, FRANCHISE_RULES)


def matchup_team(code: Column | str) -> Column:
    return canonicalize(code, MATCHUP_RULES)


def home_code(gameid: Column) -> Column:
    """Home team code: characters 1-3 of the game id."""
    return F.substring(gameid, 1, 3)


# Raw code of the side at bat, as SQL over the play columns.
BATTING_CODE_SQL = "CASE WHEN battingteam = 0 THEN visitingteam ELSE substring(gameid, 1, 3) END"


def batting_code(battingteam: Column, visitingteam: Column, gameid: Column) -> Column:
    """Raw code of the side at bat: visitors when ``battingteam = 0``, else home."""
    return F.when(battingteam == 0, visitingteam).otherwise(home_code(gameid))


def season_of(gameid: Column) -> Column:
    """Season: the integer of game-id characters 4-7 (NULL if not an integer)."""
    return F.substring(gameid, 4, 4).try_cast("int")


def date_text(gameid: Column) -> Column:
    """The ``yyyymmdd`` text of game-id characters 4-11."""
    return F.substring(gameid, 4, 8)


def game_date(gameid: Column) -> Column:
    """Game date from characters 4-11, NULL unless eight digits forming a valid date."""
    text = date_text(gameid)
    parsed = F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date")
    return F.when(text.rlike("^[0-9]{8}$"), parsed)


def game_number(gameid: Column) -> Column:
    """Game number: the integer of character 12, NULL when absent or not a digit."""
    ch = F.substring(gameid, 12, 1)
    return F.when(ch.rlike("^[0-9]$"), ch.cast("int"))


def team_pair(a: Column, b: Column, located: bool = False) -> Column:
    """Matchup key of two codes: visitor then home when ``located``, else the
    smaller code first (binary order), so A at B equals B at A."""
    if located:
        return F.concat(a, b)
    return F.when(a < b, F.concat(a, b)).otherwise(F.concat(b, a))
