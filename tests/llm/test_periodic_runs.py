"""Runs of repeated words against a plain search over all periods."""

import random

import pytest

from ballpark.llm.periodic_runs import RunLimits, find_runs, run_report


def plain_runs(words, least=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least, 3 * period):
                    found.setdefault((start, i + period), period)  # the smallest period comes first
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _texts():
    rng = random.Random(8)
    texts = [None, "", " \n ", "one", "a " * 23, "a " * 24, "a b " * 2000, ("a " * 40 + "b ") * 30, "x\x1fy z " * 9 + "x\x1fy"]
    for _ in range(150):
        words, text = rng.choices("abcdefgh", k=rng.randint(2, 8)), []
        while len(text) < 300:
            part = rng.choices(words, k=rng.randint(1, 40))
            text += (part * rng.randint(1, 5))[:rng.randint(1, 150)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(text))
    return texts


def test_all_runs_are_found(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "input") for i, t in enumerate(texts)], "doc_id long, text string, Runs string").repartition(3)
    for least in (24, 9):
        got = {r.doc_id: r for r in find_runs(docs, RunLimits(least)).collect()}
        for i, text in enumerate(texts):
            words = [w.decode() for w in (text or "").encode().split()]
            runs = plain_runs(words, least)
            gone = {k for start, length, period in runs for k in range(start + period, start + length)}
            assert [tuple(r) for r in got[i].runs] == [(s, n, p) for s, n, p in runs], i
            assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
            assert got[i].n_words == len(words) and got[i].text == text


def test_report_names_the_run_repeated_most(spark):
    text = "a b c " * 9 + "x " + "d e " * 13 + "y " + "f g " * 13
    rows = [(None, text, 1), (1, text, 2), (1, None, 3)]
    got = run_report(spark.createDataFrame(rows, "doc_id long, text string, top int")).collect()
    assert [tuple(r)[1:6] for r in got] == [(3, 28, 26, 2, 13000)] * 2 + [(0, None, None, None, None)]
    assert got[2].collapsed_sha256 == got[2].runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("n", [60_000])
def test_very_long_loops_stay_cheap(spark, n):
    docs = spark.createDataFrame([(0, "same " * n), (1, ("same " * (n // 4) + "x ") * 4)], "doc_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r.runs] for r in find_runs(docs).collect()}
    assert got[0] == [(0, n, 1)] and (0, 4 * (n // 4 + 1), n // 4 + 1) in got[1] and len(got[1]) == 5
