"""Per-play batting indicators as 0/1 (or total-base) integer columns.

A comparison with NULL counts as "not holding", so every indicator is 0 when
its inputs are missing, as in a SQL ``CASE WHEN ... THEN 1 ELSE 0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event type codes of the play-by-play export.
SINGLE, DOUBLE, TRIPLE, HOME_RUN = 20, 21, 22, 23
WALK, INTENTIONAL_WALK, HIT_BY_PITCH = 14, 15, 16
DESIGNATED_HITTER_POS = 10


def _flag(cond: str) -> str:
    return f"CASE WHEN {cond} THEN 1 ELSE 0 END"


HITS = f"{SINGLE}, {DOUBLE}, {TRIPLE}, {HOME_RUN}"
ON_FIRST = "runnerid1st IS NOT NULL AND runnerid1st != ''"

# Indicator name -> SQL expression over the play columns, in the order of the
# output tables.  Written as SQL text so that each indicator is one
# expression handed to Spark at once.
INDICATOR_SQL = {
    "ab": _flag("abflag = 'T'"),
    "pa": _flag("battereventflag = 'T'"),
    "padh": _flag(f"battereventflag = 'T' AND batterpos = {DESIGNATED_HITTER_POS}"),
    "tb": f"CASE WHEN eventtype IN ({HITS}) THEN hitvalue ELSE 0 END",
    "h_1b": _flag(f"eventtype = {SINGLE}"),
    "h_2b": _flag(f"eventtype = {DOUBLE}"),
    "h_3b": _flag(f"eventtype = {TRIPLE}"),
    "h_hr": _flag(f"eventtype = {HOME_RUN}"),
    "bb": _flag(f"eventtype = {WALK}"),
    "ibb": _flag(f"eventtype = {INTENTIONAL_WALK}"),
    "hbp": _flag(f"eventtype = {HIT_BY_PITCH}"),
    "gdp": _flag("contains(eventcode, 'GDP')"),
    "gdpo": _flag(f"outs < 2 AND {ON_FIRST} AND abflag = 'T'"),
    "sh": _flag("shflag = 'T'"),
    "sf": _flag("sfflag = 'T'"),
    "h": _flag("hitvalue != 0"),
}


def indicator_columns() -> dict[str, Column]:
    """Indicator name -> column expression, in the order of the output tables."""
    return {name: F.expr(sql) for name, sql in INDICATOR_SQL.items()}


INDICATORS = ("ab", "pa", "padh", "tb", "h_1b", "h_2b", "h_3b", "h_hr", "bb", "ibb", "hbp",
              "gdp", "gdpo", "sh", "sf", "h")

# Steal codes and the base the runner started from: (code, runner column).
STOLEN_BASE_CODES = (("SB2", "runnerid1st"), ("SB3", "runnerid2nd"), ("SBH", "runnerid3rd"))
CAUGHT_STEALING_CODES = (("CS2", "runnerid1st"), ("CS3", "runnerid2nd"), ("CSH", "runnerid3rd"))


RUNNING_PLAY_SQL = "(contains(eventcode, 'SB') OR contains(eventcode, 'CS'))"


def is_running_play(eventcode: Column) -> Column:
    """Event code records a stolen base or a caught stealing somewhere."""
    return eventcode.contains("SB") | eventcode.contains("CS")
