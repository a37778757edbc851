"""Physical plan checks: joins, column pruning, no Python in the plans."""

import inspect
import os
import re

import pytest

from ballpark import jobs
from ballpark.sources.tables import TABLE_SCHEMAS, TABLES, table_path

JOBS = {name: job for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]
        and job.__module__ == jobs.__name__}


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_product_joins_and_no_python(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan, (name, node)


def test_matchup_scan_reads_only_its_columns(spark, sf001):
    df = jobs.unique_matchups(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"plays\.parquet.*?ReadSchema: struct<([^>]*)>", plan, re.S)
    assert schemas, plan
    cols = {c.split(":")[0] for c in schemas[0].split(",")}
    assert cols == {"gameid", "visitingteam", "batterid", "pitcherid", "battereventflag"}


def test_regular_season_filter_is_a_broadcast_semi_join(spark, sf001):
    plan = _plan(jobs.unique_matchups(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_one_season_reads_only_its_partition(spark, tmp_path):
    from pyspark.sql import functions as F

    from ballpark.sources.tables import plays_of_season
    from tests.micro import plays

    table = str(tmp_path / "plays")
    df = plays(spark, [{"gameid": "NYA199204100"}, {"gameid": "BOS199305010"}])
    df.withColumn("season", F.substring("gameid", 4, 4).cast("int")) \
        .write.partitionBy("season").parquet(table)
    one = plays_of_season(spark.read.parquet(table), 1992)
    assert [r.gameid for r in one.collect()] == ["NYA199204100"]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*season", plan), plan


@pytest.mark.parametrize("name", sorted(TABLES))
def test_declared_schemas_match_the_stored_tables(spark, sf001, name):
    stored = spark.read.parquet(table_path(sf001, name)).schema
    assert [(f.name, f.dataType) for f in stored] == \
        [(f.name, f.dataType) for f in TABLE_SCHEMAS[name]]


def _scans(plan: str) -> set[str]:
    """Columns of plays that any scan of a plan reads."""
    return {c.split(":")[0] for s in re.findall(r"plays\.parquet.*?ReadSchema: struct<([^>]*)>", plan, re.S) for c in s.split(",")}


def test_batting_runs_read_no_event_codes(spark, sf001):
    columns = _scans(_plan(jobs.wraa(spark, sf001)))
    assert "batterid" in columns and not columns & {"eventcode", "runnerid1st", "runnerid2nd", "outs"}


def test_only_likely_plays_are_shuffled(spark, sf001):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}  # these tables are small
    every = jobs.one_and_done_plays(spark, sf001).count()
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df = jobs.one_and_done_plays(spark, sf001)
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        passed = df._jdf.queryExecution().optimizedPlan().children().apply(0)
        shuffled = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, passed).count()
        assert df.count() == every
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert "might_contain" in plan
    assert every <= shuffled < 1.05 * every < jobs.play_indicators(spark, sf001).count()


def test_war_joins_once_per_input(spark, sf001):
    plan = _plan(jobs.war(spark, sf001)).split("== Initial Plan ==")[0]
    assert len(re.findall("HashJoin|SortMergeJoin", plan)) <= 12


def test_game_audit_shuffles_plays_once(spark, sf001):
    plan = _plan(jobs.game_audit(spark, sf001)).split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 2  # plays and game logs
