"""Loading the raw CSV exports into typed tables.

Every file is read against an explicit schema (no inference): plays with their types,
all others as text fields that are then parsed with Spark expressions:

* text fields stay verbatim; an empty field becomes ``''``;
* an empty numeric field becomes NULL; a non-empty one that does not parse
  either fails the load (plays) or sends the line to a quarantine output
  (simulation results);
* values taken from file names (season, conference, simulation) come from
  the ``_metadata.file_name`` column of the file source.

Each load appears in its table in one step or not at all (see
:mod:`ballpark.sources.loads`), and the same files are loaded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballpark import schemas as S
from ballpark.functions import teams as TM
from ballpark.sources.folders import Folder
from ballpark.sources.loads import publish, publish_corrections, read_corrected


def file_name() -> Column:
    """Base name of the file a row was read from."""
    return F.col("_metadata.file_name")


def _text_schema(fields) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType(), True) for name, _ in fields])


def _csv(spark: SparkSession, schema: T.StructType, header: bool, glob: str | None,
         encoding: str = "UTF-8"):
    reader = (spark.read.schema(schema).option("header", header).option("encoding", encoding)
              .option("mode", "FAILFAST").option("escape", '"'))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader


def blank_to_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def parse_strict(c: Column, kind: T.DataType, field: str) -> Column:
    """Empty -> NULL; otherwise the parsed value, failing the job if it does not parse."""
    parsed = c.try_cast(kind)
    return (F.when(c.isNull() | (c == ""), F.lit(None).cast(kind))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a {kind.simpleString()} in {field}: "), c))
                  .cast(kind))
            .otherwise(parsed))


def parse_lenient(c: Column, kind: T.DataType) -> Column:
    """Empty or unparsable -> NULL."""
    return F.when(c.isNull() | (c == ""), F.lit(None).cast(kind)).otherwise(c.try_cast(kind))


def typed(df: DataFrame, fields, strict: bool = True) -> list[Column]:
    """Columns of ``fields`` parsed from text: strings verbatim (empty -> ''),
    numbers parsed (empty -> NULL)."""
    out = []
    for name, kind in fields:
        c = F.col(name)
        if isinstance(kind, T.StringType):
            out.append(blank_to_empty(c).alias(name))
        elif strict:
            out.append(parse_strict(c, kind, name).alias(name))
        else:
            out.append(parse_lenient(c, kind).alias(name))
    return out


# --- plays, rosters, teams --------------------------------------------------

def parse_plays(raw: DataFrame) -> DataFrame:
    """Plays with ``season`` (game-id characters 4-7) from the 36 fields.

    The numbers are parsed as the file is read, which fails on any other text.  Parsed by
    expressions, so many fields make code that is too long for the JVM to compile.
    """
    return raw.fillna("").withColumn("season", TM.season_of(F.col("gameid")))


def read_plays(spark: SparkSession, folder: str, glob: str = "*.BEV") -> DataFrame:
    """Headerless 36-field play files of ``folder`` (other files ignored)."""
    return parse_plays(_csv(spark, S.PLAYS, False, glob).csv(folder))


def parse_rosters(raw: DataFrame) -> DataFrame:
    """Roster fields verbatim; ``year`` from file-name characters 4-7 (``TTTyyyy.ROS``)."""
    return raw.select(*[blank_to_empty(F.col(n)).alias(n) for n, _ in S.ROSTER_FIELDS],
                      F.substring(file_name(), 4, 4).cast("int").alias("year"))


def read_rosters(spark: SparkSession, folder: str, glob: str = "*.ROS") -> DataFrame:
    raw = _csv(spark, S.ROSTERS_FILE, False, glob).csv(folder).select("*", "_metadata")
    return parse_rosters(raw)


def parse_teams(raw: DataFrame) -> DataFrame:
    """Team fields verbatim; ``year`` from file-name characters 5-8 (``TEAMyyyy``)."""
    return raw.select(*[blank_to_empty(F.col(n)).alias(n) for n, _ in S.TEAM_FIELDS],
                      F.substring(file_name(), 5, 4).cast("int").alias("year"))


def read_teams(spark: SparkSession, folder: str, glob: str = "TEAM*") -> DataFrame:
    return parse_teams(_csv(spark, S.TEAMS_FILE, False, glob).csv(folder).select("*", "_metadata"))


# --- game logs --------------------------------------------------------------

def read_game_logs(spark: SparkSession, folder: str, glob: str = "GL*.TXT") -> DataFrame:
    """Headerless game-log files ``GLyyyy.TXT``, one row per record, with ``season``.

    Dates are written ``yyyymmdd``.  An empty field becomes NULL.
    """
    raw = _csv(spark, _text_schema([(f.name, None) for f in S.GAME_LOGS]), False, glob).csv(folder)
    columns = []
    for field in S.GAME_LOGS:
        text = F.when(F.col(field.name) != "", F.col(field.name))
        if isinstance(field.dataType, T.DateType):
            text = F.regexp_replace(text, "^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3")
        parsed = text if isinstance(field.dataType, T.StringType) else parse_strict(text, field.dataType, field.name)
        columns.append(parsed.alias(field.name))
    return raw.select(*columns).withColumn("season", F.year("game_date"))


# --- fielding export --------------------------------------------------------

def read_defense(spark: SparkSession, path: str) -> DataFrame:
    """Season fielding export (UTF-8, header line, 26 columns)."""
    raw = _csv(spark, S.DEFENSE_TEXT, True, None).csv(path)
    return raw.select(*typed(raw, S.DEFENSE_FIELDS))


# --- season constants -------------------------------------------------------

def read_constants(spark: SparkSession, path: str) -> DataFrame:
    """Published run weights per season (header line, 14 columns)."""
    fields = [(f.name, f.dataType) for f in S.WOBA_CONSTANTS]
    raw = _csv(spark, _text_schema(fields), True, None).csv(path)
    return raw.select(*typed(raw, fields))


# --- season simulations -----------------------------------------------------

def read_schedules(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Schedule files ``<conference>Schedule..sim<n>.csv`` with a header line."""
    raw = _csv(spark, S.SCHEDULE_FILE, True, glob).csv(folder).select("*", "_metadata")
    conference = F.regexp_extract(file_name(), r"^(.*?)Schedule", 1)
    simulation = F.regexp_extract(file_name(), r"Schedule.*?sim([^.]*)\.", 1)
    return raw.select(
        parse_strict(simulation, T.LongType(), "simulation").alias("simulation"),
        conference.alias("conference"),
        parse_strict(F.col("gamedate"), T.DateType(), "gamedate").alias("gamedate"),
        blank_to_empty(F.col("hometeam")).alias("hometeam"),
        blank_to_empty(F.col("awayteam")).alias("awayteam"),
    )


def read_standings(spark: SparkSession, path: str) -> DataFrame:
    raw = _csv(spark, _text_schema(S.STANDINGS_FIELDS), True, None).csv(path)
    return raw.select(*typed(raw, S.STANDINGS_FIELDS))


def read_rank_changes(spark: SparkSession, path: str) -> DataFrame:
    raw = _csv(spark, _text_schema(S.RANK_CHANGE_FIELDS), True, None).csv(path)
    return raw.select(*typed(raw, S.RANK_CHANGE_FIELDS))


RESULT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_results(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Result files ``<conference>Resultes..csv``, each line parsed and flagged.

    Only the first eleven fields are loaded.  A line whose date is not a valid ``yyyy-mm-dd``
    date, or whose integer field is neither empty nor an integer, is marked
    ``outcome = 'quarantined'`` and keeps its file name and all raw fields;
    the others are ``'loaded'``.
    """
    raw = (_csv(spark, _text_schema(S.RESULT_FIELDS + S.RESULT_EXTRA_FIELDS), True, glob)
           .option("mode", "PERMISSIVE").csv(folder).select("*", "_metadata"))
    date_text = F.col("gamedate")
    date = F.when(date_text.rlike(RESULT_DATE),
                  F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")).cast("date"))
    ok = date.isNotNull()
    cols = [F.regexp_extract(file_name(), r"^(.*?)Resultes", 1).alias("conference"),
            date.alias("gamedate")]
    for name, kind in S.RESULT_FIELDS[1:]:
        c = F.col(name)
        if isinstance(kind, T.StringType):
            cols.append(blank_to_empty(c).alias(name))
        else:
            value = parse_lenient(c, kind)
            ok = ok & (c.isNull() | (c == "") | value.isNotNull())
            cols.append(value.alias(name))
    raw_line = F.struct(*[F.col(n) for n, _ in S.RESULT_FIELDS + S.RESULT_EXTRA_FIELDS])
    return raw.select(*cols, file_name().alias("file_name"), raw_line.alias("raw"),
                      F.when(ok, F.lit("loaded")).otherwise(F.lit("quarantined")).alias("outcome"))


RESULT_COLUMNS = ["conference"] + [n for n, _ in S.RESULT_FIELDS]


def loaded_results(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("outcome") == "loaded").select(*RESULT_COLUMNS)


def quarantined_results(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("outcome") == "quarantined").select("file_name", "raw.*")


# --- loading ----------------------------------------------------------------

#: Rows of one player lie together within a season, and files tell which players
#: they can't hold, so that a look at one player reads little.
PLAYS_LAYOUT = {
    "partition_by": ["season"], "sort_by": ["batterid", "gameid"],
    "options": {"parquet.bloom.filter.enabled#batterid": "true",
                "parquet.bloom.filter.expected.ndv#batterid": "5000"},
}
GAME_LOGS_LAYOUT = {"partition_by": ["season"], "sort_by": ["game_date", "home_team", "game_num"]}


def _load(rows: DataFrame, source: str, table: str, load: str | None, glob: str = "*", **layout) -> bool:
    """Publish the rows read from ``source``; the same files are never loaded twice.

    ``load`` names the load; by default the paths, sizes and dates of its files do.
    """
    return publish(rows, table, load or f"files-{Folder(rows.sparkSession, source).fingerprint(glob)}", **layout)


def load_plays(spark: SparkSession, folder: str, table: str, load: str | None = None) -> bool:
    """Load every .BEV file of ``folder`` into the plays table, partitioned by season."""
    return _load(read_plays(spark, folder), folder, table, load, "*.BEV", **PLAYS_LAYOUT)


def load_corrected_plays(spark: SparkSession, folder: str, table: str, delivery: str | None = None) -> bool:
    """Load .BEV files whose games replace their older rows in the plays table (see :func:`read_plays_table`)."""
    delivery = delivery or f"files-{Folder(spark, folder).fingerprint('*.BEV')}"
    return publish_corrections(read_plays(spark, folder), table, delivery, **PLAYS_LAYOUT)


def read_plays_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded plays, each corrected game as its last correction has it."""
    return read_corrected(spark, table, "gameid", within="season")


def load_rosters(spark: SparkSession, folder: str, table: str, load: str | None = None) -> bool:
    return _load(read_rosters(spark, folder), folder, table, load, "*.ROS")


def load_teams(spark: SparkSession, folder: str, table: str, load: str | None = None) -> bool:
    return _load(read_teams(spark, folder), folder, table, load, "TEAM*")


def load_game_logs(spark: SparkSession, folder: str, table: str, load: str | None = None) -> bool:
    """Load every GLyyyy.TXT file into the game-log table: a partition for each season, in order of dates."""
    return _load(read_game_logs(spark, folder), folder, table, load, "GL*.TXT", **GAME_LOGS_LAYOUT)


def load_defense(spark: SparkSession, path: str, table: str, load: str | None = None) -> bool:
    return _load(read_defense(spark, path), path, table, load)


def load_schedules(spark: SparkSession, folder: str, table: str, load: str | None = None) -> bool:
    return _load(read_schedules(spark, folder), folder, table, load)


def load_standings(spark: SparkSession, path: str, table: str, load: str | None = None) -> bool:
    return _load(read_standings(spark, path), path, table, load)


def load_rank_changes(spark: SparkSession, path: str, table: str, load: str | None = None) -> bool:
    return _load(read_rank_changes(spark, path), path, table, load)


def load_results(spark: SparkSession, folder: str, table: str, load: str | None = None) -> bool:
    """Load parsed and quarantined lines together, partitioned by ``outcome``
    (one load, so both appear together)."""
    return _load(read_results(spark, folder), folder, table, load, partition_by=["outcome"])
