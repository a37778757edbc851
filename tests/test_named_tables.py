"""Tables by name: loads in one step, jobs on the catalog, what each table holds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ballpark import jobs
from ballpark.sources.named import NamedTables
from ballpark.sources.tables import read_table
from tests import micro


def test_jobs_read_tables_by_name(spark, sf01, tmp_path):
    tables = NamedTables(spark, str(tmp_path), move_names=True)
    for name in ("plays", "game_logs", "rosters"):
        rows = read_table(spark, sf01, name)
        if name != "rosters":
            day = F.col("game_date") if name == "game_logs" else F.to_date(F.substring("gameid", 4, 8), "yyyyMMdd")
            rows = rows.withColumn("season", F.year(day))
        assert tables.load(rows, name, "first")
    assert sorted(jobs.top_matchups(spark, tables).collect(), key=str) == sorted(jobs.top_matchups(spark, sf01).collect(), key=str)
    assert spark.table("rosters.rosters").count() == read_table(spark, sf01, "rosters").count()


def test_only_seasons_from_the_given_day_on_are_read(spark, tmp_path):
    tables = NamedTables(spark, str(tmp_path), move_names=True)
    days = [dt.date(y, m, 1) for y in range(1990, 2000) for m in (4, 9)]
    games = spark.createDataFrame([(d,) for d in days], "game_date date")
    empty = tables.game_logs
    games = games.select(*[F.col(c) if c == "game_date" else F.lit(None).cast(empty.schema[c].dataType).alias(c)
                           for c in empty.columns if c != "season"], F.year("game_date").alias("season"))
    tables.load(games, "game_logs")
    late = jobs.games_since(spark, tables, "1998-05-01")
    assert sorted(r.game_date for r in late.collect()) == [d for d in days if d > dt.date(1998, 5, 1)]
    scan = late._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 2  # those of 1998 and 1999


def test_contents_and_loads(spark, tmp_path):
    tables = NamedTables(spark, str(tmp_path), move_names=True)
    rows = micro.rosters(spark, [("a", None, "B", "NYA", 1992), ("a", None, "B", "NYA", 1992), ("a", "", "B", "NYA", 1992),
                                 ("b", "C", "D", "BOS", None)])
    assert tables.load(rows, "rosters", "may") and not tables.load(rows, "rosters", "may")
    assert tables.load(rows.where("year = 1992"), "rosters", "june")
    got = {(r.table_name, r.period): (r.row_count, r.distinct_rows) for r in tables.contents("rosters", "teams").collect()}
    assert got == {("rosters.rosters", 1992): (6, 2), ("rosters.rosters", None): (1, 1)}
    with pytest.raises(Exception):  # a load that fails half-way changes nothing
        tables.load(rows.withColumn("team", F.when(F.col("year").isNull(), F.raise_error(F.lit("stopped"))).otherwise(F.col("team"))), "rosters")
    assert tables.rosters.count() == 7
    with pytest.raises(ValueError):
        NamedTables(spark, str(tmp_path / "other"))
    assert NamedTables(spark, str(tmp_path)).rosters.count() == 7


def test_contents_tell_rows_apart_by_hashes_of_their_values(spark, tmp_path):
    tables = NamedTables(spark, str(tmp_path), move_names=True)
    rows = [("a", None, "B", "NYA", 1992), ("a", "B", None, "NYA", 1992), (None, "a", "B", "NYA", 1992), ("a", None, "B", "NYA", 1992)]
    tables.load(micro.rosters(spark, rows), "rosters")
    contents = tables.contents("rosters")
    assert [(r.row_count, r.distinct_rows) for r in contents.collect()] == [(4, 3)]
    assert "to_json" not in contents._jdf.queryExecution().optimizedPlan().toString()  # no row is written as text for this
