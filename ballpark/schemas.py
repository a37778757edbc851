"""Explicit schemas of the stored tables and of the raw CSV exports.

Nothing is inferred: CSV files are read positionally against these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()


def _struct(fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# The 36 fields of the play-by-play export, in file order.
PLAYS_FIELDS = [
    ("gameid", S), ("visitingteam", S), ("inning", I), ("battingteam", I), ("outs", I),
    ("balls", I), ("strikes", I), ("visscore", I), ("homescore", I), ("batterid", S),
    ("batterhand", S), ("pitcherid", S), ("pitcherhand", S), ("runnerid1st", S),
    ("runnerid2nd", S), ("runnerid3rd", S), ("eventcode", S), ("leadoffflag", S),
    ("pinchhitflag", S), ("batterpos", I), ("lineupnum", I), ("eventtype", I),
    ("battereventflag", S), ("abflag", S), ("hitvalue", I), ("shflag", S), ("sfflag", S),
    ("outsonplay", I), ("rbis", I), ("wpflag", S), ("pbflag", S), ("errors", I),
    ("batterdest", I), ("runner1stdest", I), ("runner2nddest", I), ("runner3rddest", I),
]
PLAYS = _struct(PLAYS_FIELDS)
PLAYS_TEXT = _struct([(name, S) for name, _ in PLAYS_FIELDS])

# Roster files carry seven fields; the season comes from the file name.
ROSTER_FIELDS = [("playerid", S), ("lastname", S), ("firstname", S), ("bathand", S),
                 ("throwhand", S), ("team", S), ("playerpos", S)]
ROSTERS_FILE = _struct(ROSTER_FIELDS)
ROSTERS = _struct(ROSTER_FIELDS + [("year", I)])

TEAM_FIELDS = [("abrv", S), ("league", S), ("city", S), ("nickname", S)]
TEAMS_FILE = _struct(TEAM_FIELDS)
TEAMS = _struct(TEAM_FIELDS + [("year", I)])

# Season fielding export, 26 columns.
DEFENSE_FIELDS = [
    ("season", I), ("name", S), ("team", S), ("pos", S), ("g", I), ("gs", I), ("inn", D),
    ("po", I), ("assist", I), ("errors", I), ("field_error", I), ("throw_error", I),
    ("dp", I), ("dps", I), ("dpt", I), ("dpf", I), ("scp", I), ("sb", I), ("cs", I),
    ("pb", I), ("wp", I), ("fp", D), ("tz", I), ("nameascii", S), ("playerid", L),
    ("mlbamid", L),
]
DEFENSE = _struct(DEFENSE_FIELDS)
DEFENSE_TEXT = _struct([(name, S) for name, _ in DEFENSE_FIELDS])

SCHEDULE_FILE = _struct([("gamedate", S), ("hometeam", S), ("awayteam", S)])
SCHEDULES = _struct([("simulation", L), ("conference", S), ("gamedate", DT),
                     ("hometeam", S), ("awayteam", S)])

STANDINGS_FIELDS = [
    ("simnumber", L), ("standingsdate", DT), ("timing", S), ("seasonpart", S),
    ("conference", S), ("division", S), ("teamgroup", S), ("standingrank", I), ("team", S),
    ("wins", I), ("losses", I), ("tiestofinish", I), ("winningpct", D), ("teamstrength", D),
]
STANDINGS = _struct(STANDINGS_FIELDS)

RANK_CHANGE_FIELDS = [
    ("simnumber", L), ("conference", S), ("division", S), ("teamgroup", S), ("team", S),
    ("prewu1rank", I), ("postwu1rank", I), ("prewu2rank", I), ("postwu2rank", I),
    ("prewu3rank", I), ("postwu3rank", I), ("prewu4rank", I), ("postwu4rank", I),
]
RANK_CHANGES = _struct(RANK_CHANGE_FIELDS)

# Result files: the first eleven fields are loaded, later ones ignored.
RESULT_FIELDS = [
    ("gamedate", DT), ("hometeam", S), ("awayteam", S), ("regulationresult", S),
    ("homescore_reg", I), ("awayscore_reg", I), ("wrapupresult", S), ("homescore_wu", I),
    ("awayscore_wu", I), ("outs_wu", I), ("simnumber", L),
]
# Further fields of a result line, kept only with lines set aside.
RESULT_EXTRA_FIELDS = [("home_strength", S), ("away_strength", S)]
RESULTS = _struct([("conference", S)] + RESULT_FIELDS)

GAME_LOGS = _struct([
    ("game_date", DT), ("game_num", I), ("day_of_week", S), ("visiting_team", S),
    ("visiting_league", S), ("visiting_game_num", I), ("home_team", S), ("home_league", S),
    ("home_game_num", I), ("roadscore", I), ("homescore", I), ("length_of_game_outs", I),
    ("day_night", S), ("completion_info", S), ("park_id", S), ("attendance", I),
    ("duration_minutes", I),
])

# Linear weights and league constants per season.
WOBA_CONSTANTS = _struct([
    ("season", I), ("woba", D), ("wobascale", D), ("wbb", D), ("whbp", D), ("w1b", D),
    ("w2b", D), ("w3b", D), ("whr", D), ("runsb", D), ("runcs", D), ("r_pa", D), ("r_w", D),
    ("cfip", D),
])

TEAM_FRANCHISE = _struct([("team", S), ("franchise", S)])

# Simulation files as received (text, with the file name they came from).
SIM_SCHEDULES_RAW = _struct([("source_file", S), ("gamedate", S), ("hometeam", S),
                             ("awayteam", S)])
SIM_RESULTS_RAW = _struct([("source_file", S)] + [(name, S) for name, _ in RESULT_FIELDS]
                          + [("home_strength", S), ("away_strength", S)])
