"""Worked values of every run-value formula, on invented totals."""

import pytest
from pyspark.sql import functions as F

from ballpark.functions import metrics as M


def _value(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


def _lits(**values):
    return {k: F.lit(v) for k, v in values.items()}


def test_runs_created(spark):
    # (150 + 60 + 5 - 4) * (250 + 0.55 * 20) / (500 + 60 + 5)
    got = M.rc_stolen_base(**_lits(h=150, bb=60, ibb=5, cs=4, tb=250, sb=20, ab=500))
    assert _value(spark, got) == pytest.approx(211 * 261 / 565)
    # (150 + 60 - 4 + 6 - 10) * (250 + 0.26 * 61 + 0.52 * 30) / 576
    got = M.rc_technical(**_lits(h=150, bb=60, ibb=5, cs=4, hbp=6, gdp=10, tb=250, sh=3, sf=7, sb=20, ab=500))
    assert _value(spark, got) == pytest.approx(202 * 281.46 / 576)


def test_weighted_runs_above_average(spark):
    totals = _lits(bb=10, hbp=2, h_1b=20, h_2b=5, h_3b=1, h_hr=4, ab=100, sh=1, sf=2, pa=115)
    weights = _lits(wbb=0.7, whbp=0.72, w1b=0.9, w2b=1.25, w3b=1.6, whr=2.0, woba=0.32, wobascale=1.2)
    # weighted events 7 + 1.44 + 18 + 6.25 + 1.6 + 8 = 42.29, over 115 chances
    assert _value(spark, M.wraa(totals, weights)) == pytest.approx((42.29 / 115 - 0.32) / 1.2 * 115)


def test_base_running(spark):
    assert _value(spark, M.wgdp(*map(F.lit, (100, 1000, 30, 2, 0.2)))) == pytest.approx(0.2)
    assert _value(spark, M.league_wsb(*map(F.lit, (100, 0.2, 50, -0.4, 4000)))) == pytest.approx(0.0)
    assert _value(spark, M.wsb(*map(F.lit, (10, 0.2, 5, -0.4, 0.001, 100)))) == pytest.approx(-0.1)


def test_replacement_and_wins(spark):
    rpw = M.runs_per_win(F.lit(9000), F.lit(54000))  # 9 * (9000 / 18000) * 1.5 + 3
    assert _value(spark, rpw) == pytest.approx(9.75)
    got = M.replacement_runs(*map(F.lit, (2000, 10.0, 600, 180000)))
    assert _value(spark, got) == pytest.approx(0.235 * 2000 * 10 * 600 / 180000)
    assert _value(spark, M.war(*map(F.lit, (10.0, 1.0, -2.0, 20.0, 10.0)))) == pytest.approx(2.9)


@pytest.mark.parametrize("pos, innings, dh, runs", [
    ("SS", 1350.0, 0, 7.0), ("C", 675.0, 0, 4.5), ("1b", 1350.0, 0, -9.5), ("1B", 1350.0, 0, 0.0),
    ("2B", 1350.0, 0, 3.0), ("3B", 1350.0, 0, 2.0), ("CF", 1350.0, 0, 2.5), ("LF", 1350.0, 0, -7.0),
    ("RF", 1350.0, 0, -7.0), ("Rf", 1350.0, 0, -7.0), ("P", None, 90, -1.0), ("SS", None, 0, None),
])
def test_positional_runs(spark, pos, innings, dh, runs):
    got = _value(spark, M.positional_runs(F.lit(pos), F.lit(innings).cast("double"), F.lit(dh)))
    assert got == (None if runs is None else pytest.approx(runs))
