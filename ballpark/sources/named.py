"""The library's tables under two-part names, in any Spark catalog.

``NamedTables(spark, warehouse)`` makes the databases and tables known to the session's
catalog (one in memory will do) and reads and writes them by name.  The jobs take it
in place of a folder::

    tables = NamedTables(spark, "hdfs:///warehouse")
    tables.load(csv_loads.read_rosters(spark, "/drop/rosters"), "rosters", load="may-delivery")
    jobs.top_matchups(spark, tables)
    spark.sql("SELECT team, count(*) FROM rosters.rosters GROUP BY team")
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballpark import schemas as S
from ballpark.sources.csv_loads import GAME_LOGS_LAYOUT, PLAYS_LAYOUT
from ballpark.sources.loads import LOAD, publish

_SEASON = [T.StructField("season", T.IntegerType())]


@dataclass(frozen=True)
class Table:
    name: str
    schema: T.StructType
    #: What the rows of one delivery are told apart by: a season, year or simulation.
    period: str | None = None
    layout: tuple = ()


TABLES = {
    "plays": Table("playlogs.plays", T.StructType(S.PLAYS.fields + _SEASON), "season", tuple(PLAYS_LAYOUT.items())),
    "rosters": Table("rosters.rosters", S.ROSTERS, "year"),
    "teams": Table("rosters.teams", S.TEAMS, "year"),
    "defense": Table("playlogs.defense", S.DEFENSE, "season"),
    "schedules": Table("seasons.schedules", S.SCHEDULES, "simulation"),
    "sim_standings": Table("seasons.standings", S.STANDINGS, "simnumber"),
    "sim_rank_changes": Table("seasons.rankchanges", S.RANK_CHANGES, "simnumber"),
    "results": Table("seasons.results", S.RESULTS, "simnumber"),
    "rejected_results": Table("seasons.rejected_results", T.StructType(
        [T.StructField("file_name", T.StringType())]
        + [T.StructField(n, T.StringType()) for n, _ in S.RESULT_FIELDS + S.RESULT_EXTRA_FIELDS]), "simnumber"),
    "game_logs": Table("gamelogs.games", T.StructType(S.GAME_LOGS.fields + _SEASON), "season", tuple(GAME_LOGS_LAYOUT.items())),
    "woba_constants": Table("constants.woba_fip", S.WOBA_CONSTANTS, "season"),
    "team_franchise": Table("constants.teams_franchise", S.TEAM_FRANCHISE),
}


class NamedTables:
    """The tables below ``warehouse``, each in ``<database>/<table>``.

    Names that the catalog has for another warehouse are an error, unless ``move_names`` is
    set; the other warehouse's files stay as they are then.
    """

    def __init__(self, spark: SparkSession, warehouse: str, move_names: bool = False):
        self.spark, self.warehouse = spark, warehouse.rstrip("/")
        # Loads appear by a rename, so the folders say what a table holds, not the catalog.
        setting = "spark.sql.hive.manageFilesourcePartitions"
        before = spark.conf.get(setting)
        spark.conf.set(setting, "false")
        try:
            for table in TABLES.values():
                if move_names:
                    spark.sql(f"DROP TABLE IF EXISTS {table.name}")  # an external table: its files stay
                self._declare(table)
        finally:
            spark.conf.set(setting, before)

    def _declare(self, table: Table) -> None:
        database = table.name.split(".")[0]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.warehouse}/{database}'")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
        by = [LOAD, *dict(table.layout).get("partition_by", [])]
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table.name} ({fields}, {LOAD} string) USING parquet "
                       f"PARTITIONED BY ({', '.join(by)}) LOCATION '{self.path(table)}'")
        place = self.spark.sql(f"DESCRIBE FORMATTED {table.name}").where("col_name = 'Location'").first().data_type
        if place.split(":")[-1].lstrip("/") != self.path(table).split(":")[-1].lstrip("/"):
            raise ValueError(f"{table.name} is at {place} already, not at {self.path(table)}")

    def path(self, table: Table) -> str:
        return f"{self.warehouse}/{table.name.replace('.', '/')}"

    def load(self, rows: DataFrame, table: str, load: str | None = None) -> bool:
        """Add ``rows`` in one step; False if the table has the load named ``load`` already."""
        known = TABLES[table]
        added = publish(rows.select(*known.schema.names), self.path(known), load, **dict(known.layout))
        self.spark.catalog.refreshTable(known.name)
        return added

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLES:
            raise AttributeError(table)
        # Other sessions may have added loads since the last look.
        self.spark.catalog.refreshTable(TABLES[table].name)
        return self.spark.table(TABLES[table].name).select(*TABLES[table].schema.names)

    def contents(self, *tables: str) -> DataFrame:
        """Per table and period: ``row_count`` and ``distinct_rows``, those that differ in some column."""
        return reduce(DataFrame.unionByName, [_contents(getattr(self, t), TABLES[t]) for t in tables or TABLES])


def _contents(rows: DataFrame, table: Table) -> DataFrame:
    period = F.col(table.period) if table.period else F.lit(None)
    copies = (rows.groupBy(period.cast("long").alias("period"), *_digest(rows))
              .agg(F.count(F.lit(1)).alias("copies")))
    return copies.groupBy("period").agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table.name).alias("table_name"), "period", "row_count", "distinct_rows")


def _digest(rows: DataFrame) -> list[Column]:
    """128 bits that tell rows apart, so that shuffles needn't carry them whole."""
    # Hashes pass over NULLs, so it counts too where they are.
    values = [F.struct(*rows.columns), F.array(*[F.isnull(c) for c in rows.columns])]
    return [F.xxhash64(*values).alias("_hash"), F.xxhash64(F.lit(1), *values).alias("_second_hash")]
