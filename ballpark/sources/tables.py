"""Reading the stored tables of a folder (one Parquet dataset per table).

Tables are read with their declared schemas, so no job is spent inferring a
schema from file footers and a file whose types differ fails the read
instead of changing the plans' types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark import schemas as S
from ballpark.functions.teams import season_of

TABLE_SCHEMAS = {
    "plays": S.PLAYS, "rosters": S.ROSTERS, "teams": S.TEAMS, "game_logs": S.GAME_LOGS,
    "defense": S.DEFENSE, "woba_constants": S.WOBA_CONSTANTS,
    "team_franchise": S.TEAM_FRANCHISE, "sim_schedules": S.SIM_SCHEDULES_RAW,
    "sim_results": S.SIM_RESULTS_RAW, "sim_standings": S.STANDINGS,
    "sim_rank_changes": S.RANK_CHANGES,
}
TABLES = tuple(TABLE_SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one table; filters and projections reach the Parquet reader.

    Partition columns of a partitioned table (``season`` of a loaded plays
    table) are discovered from the folder names and added to the schema.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass
class Tables:
    """The tables of one folder, each read on first use."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def plays_of_season(plays: DataFrame, season: int) -> DataFrame:
    """Plays of one season (game-id characters 4-7).

    A plays table written by the loader is partitioned by ``season``; when
    the column is there it is tested as well, so the scan reads only that
    season's files (partition pruning) instead of the whole table.
    """
    cond = season_of(F.col("gameid")) == F.lit(season)
    if "season" in plays.columns:
        cond = (F.col("season") == F.lit(season)) & cond
    return plays.where(cond)
