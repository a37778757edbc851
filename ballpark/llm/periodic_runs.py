"""Stretches of text that repeat a few words over and over.

Such loops come from broken exports and from generated text.  A run is a stretch
of words in which words ``period`` apart are equal, at least three periods long.

Words are read in order.  Every block of ``2^k`` words at a multiple of ``2^k`` gets a catcher when
it is complete.  The catcher waits for its block to come again, ``2^k`` to ``2^(k+1)``
words later, by comparing it with the last words read.  Then the block and what
follows it are squares of that period.  Squares of successive blocks with one
period merge, and the merged stretch is extended word by word to a whole run.  A run
of three periods is long enough to hold such a block whatever its place, so none
is missed.  The comparisons of many words, and of many texts, are made at once on arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballpark.llm.hashing import mix
from ballpark.llm.storage import share_package

REPEATS = 3
#: Texts are searched together until they have this many words.
WORDS_AT_ONCE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULTS = "runs array<struct<start:bigint,length:bigint,period:bigint>>, n_words bigint, collapsed string"


@dataclass(frozen=True)
class RunLimits:
    #: Fewest words of a run, however short its period.
    min_words: int = 24


class _Stretches:
    """Hashes of any stretch of numbers, comparable wherever the stretch lies."""

    def __init__(self, numbers: np.ndarray):
        n = len(numbers)
        self.n = n
        powers = np.full(n + 1, _BASE, np.uint64)
        self.inverse = np.full(n + 1, pow(_BASE, -1, 2**64), np.uint64)
        powers[0] = self.inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(numbers.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        return (self.sums[length:] - self.sums[:self.n + 1 - length]) * self.inverse[:self.n + 1 - length]

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the stretches at ``a`` and at ``b`` (later) are equal; False beyond the ends."""
        inside = (a >= 0) & (b + length <= self.n)
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        end = np.where(inside, length, 0)
        left = (self.sums[a + end] - self.sums[a]) * self.inverse[a]
        return inside & (left == (self.sums[b + end] - self.sums[b]) * self.inverse[b])


def _caught(stretches: _Stretches, block: int, low: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of whole stretches whose words equal those ``period`` later.

    Periods are those from ``low`` to ``2 * block - 1``; ``end`` is that of the later words.
    """
    hashes = stretches.all(block)
    later = np.lib.stride_tricks.sliding_window_view(np.append(hashes, np.zeros(2 * block, np.uint64)), 2 * block)
    starts, period = np.nonzero(later[:len(hashes):block, low:] == hashes[::block, None])
    start, period = starts * block, period + low
    fits = start + period + block <= stretches.n
    start, period = start[fits], period[fits]
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + block)
    last = np.append(first[1:], True) if len(first) else first
    low_end, high_end, period = start[first], start[last] + block, period[first]
    # The blocks on either side did not come again, so each end grows by less than a block.
    step = block // 2
    while step:
        low_end = low_end - step * stretches.equal(low_end - step, low_end - step + period, step)
        high_end = high_end + step * stretches.equal(high_end, high_end + period, step)
        step //= 2
    return low_end, high_end + period, period


def word_runs(numbers: np.ndarray, longest: int, min_words: int = 24) -> np.ndarray:
    """Rows (start, end, period) of all runs in ``numbers``, where equal words have equal numbers.

    Texts may follow one another, each closed by a number of its own; ``longest``
    is the length of the longest of them.
    """
    if longest < max(min_words, REPEATS):
        return np.empty((0, 3), np.int64)
    stretches = _Stretches(numbers)
    block = 1 << max(0, ((min_words + 1) // 3).bit_length() - 1)
    low, found = 1, []
    while REPEATS * low <= longest:
        start, end, period = _caught(stretches, block, low)
        long = end - start >= np.maximum(min_words, REPEATS * period)
        found.append(np.stack([start[long], end[long], period[long]], axis=1))
        block, low = 2 * block, 2 * block
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also has every multiple of its period; the smallest one counts.
    same = np.zeros(len(runs), bool)
    same[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    # Hashes chose the stretches; the words themselves decide.
    return np.array([r for r in runs[~same].tolist()
                     if np.array_equal(numbers[r[0]:r[1] - r[2]], numbers[r[0] + r[2]:r[1]])], np.int64).reshape(-1, 3)


def _search(texts: list[list[bytes]], min_words: int) -> list[tuple[list[dict], int, bytes]]:
    """Runs, number of words and collapsed text of each text, given as its words."""
    sizes = np.array([len(t) for t in texts])
    numbers = pd.factorize(np.array([w for t in texts for w in t], dtype=object))[0]
    starts = np.cumsum(sizes + 1) - sizes - 1
    joined = np.empty(len(numbers) + len(texts), np.int64)
    ends = starts + sizes
    inside = np.ones(len(joined), bool)
    inside[ends] = False
    joined[inside], joined[ends] = numbers, len(numbers) + np.arange(len(texts))
    runs = word_runs(joined, int(sizes.max(initial=0)), min_words)
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    of_text: dict[int, list] = {}
    for at, (start, end, period) in zip(owner.tolist(), runs.tolist()):
        of_text.setdefault(at, []).append((start - int(starts[at]), end - start, period))
    results = []
    for at, words in enumerate(texts):
        found = sorted(of_text.get(at, ()), key=lambda r: (r[0], r[2]))
        kept = words
        if found:
            gone = np.zeros(len(words) + 1, np.int64)
            for start, length, period in found:
                gone[start + period] += 1
                gone[start + length] -= 1
            kept = [w for w, out in zip(words, np.cumsum(gone).tolist()) if not out]
        results.append(([dict(zip(("start", "length", "period"), r)) for r in found], len(words), b" ".join(kept)))
    return results


def _in_batches(at: int, others: list[int], min_words: int):
    def run(batches):
        for batch in batches:
            results, waiting, n = [], [], 0
            for text in batch.column(at).cast(pa.binary()):
                waiting.append((text.as_py() or b"").split())
                n += len(waiting[-1])
                if n >= WORDS_AT_ONCE:
                    results += _search(waiting, min_words)
                    waiting, n = [], 0
            results += _search(waiting, min_words)
            runs, n_words, collapsed = zip(*results) if results else ((), (), ())
            names = [batch.schema.names[i] for i in others] + ["runs", "n_words", "collapsed"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in others] + [pa.array(runs, pa.list_(_RUN)), pa.array(n_words, pa.int64()),
                                                     pa.array(collapsed, pa.binary()).cast(pa.string())], names)
    return run


def find_runs(docs: DataFrame, limits: RunLimits = RunLimits(), text: str = "text") -> DataFrame:
    """Every input row with ``runs``, ``n_words`` and ``collapsed``.

    ``runs`` lists start (a word number from 0), length and smallest period of every run, by
    start, then period.  ``collapsed`` has the text's words joined by one space,
    without those that lie in a run after its first period.  A null or empty text has
    no runs and an empty ``collapsed``; repeated rows get equal results; an empty
    table gives an empty result.  Input columns named like a result are replaced.
    """
    share_package(docs.sparkSession)
    docs = docs.withColumn(text, F.col(text).cast("string"))
    results = T.StructType.fromDDL(RESULTS)
    taken = {f.name for f in results}
    others = [i for i, f in enumerate(docs.schema) if f.name.lower() not in taken]
    schema = T.StructType([docs.schema[i] for i in others] + results.fields)
    at = docs.columns.index(text)
    return docs.mapInArrow(_in_batches(at, others, limits.min_words), schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Of every document: its number of runs, the one repeated most often, and digests of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text"))

    def more_often(a, b):
        order = b.length * a.period - a.length * b.period
        order = F.when(order != 0, order).when(a.start != b.start, a.start - b.start).otherwise(a.period - b.period)
        return F.signum(order).cast("int")

    top = F.get(F.array_sort("runs", more_often), F.lit(0))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return (found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
