"""Removing long passages that an earlier document has, by recompression.

A text's words are renamed in rounds.  Each round names runs of equal symbols,
then pairs of a left and a right symbol, where a bit of a symbol's name tells its
side.  Names are hashes of what they stand for, so equal passages get equal
names in all partitions, but for a few symbols at their ends whose making
depended on words outside.  Those are told apart by keeping, for each symbol,
the stretch of words that its making depended on.

Of the symbols that depend on nothing outside a window, the one that stands for
most words gives the window its key.
Documents that share such a high-level symbol are compared window by window.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.hashing import mix, multipliers, runs, word_hashes
from ballpark.llm.repeats import MARKS, first_texts, marks_batch, range_minima, removed, repeated_windows
from ballpark.llm.storage import write_out

ROUNDS = 4
_LEFT, _RIGHT, _RUN = multipliers(3, 3)


def symbols(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names after all rounds, how many words each stands for, and the first and
    past-the-last word that it depends on."""
    spans = np.ones(len(names), np.int64)
    low, high, end = np.arange(len(names)), np.arange(1, len(names) + 1), len(names) + 1
    for r in range(rounds):
        # Runs: one symbol for all its members, whatever their number.
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        last = np.append(first[1:], len(names)) - 1
        single, spans = first == last, np.add.reduceat(spans, first)
        low = np.concatenate([[-1], low[first[1:] - 1]])  # -1: on what precedes the text
        high = np.append(high[last[:-1] + 1], end)
        names = np.where(single, names[first], mix(names[first] * _RUN))
        # Pairs: a left symbol and the right symbol after it.
        left = (mix(names + np.uint64(r + 1)) >> np.uint64(63)) == 0
        paired = left[:-1] & ~left[1:]
        opens, closes = np.append(paired, False), np.concatenate([[False], paired])
        # A left symbol stays alone because of the one after it, a right one because of the one before.
        n = len(names)
        next_high, before_low = high[np.minimum(np.arange(1, n + 1), n - 1)], low[np.maximum(np.arange(n) - 1, 0)]
        low, high = np.where(left, low, before_low), np.where(left, next_high, high)
        joined = mix(names * _LEFT + np.append(names[1:], names[-1:]) * _RIGHT)
        names = np.where(opens, joined, names)[~closes]
        spans = (spans + np.where(opens, np.append(spans[1:], 0), 0))[~closes]
        low, high = low[~closes], high[~closes]
    return names, spans, low, high


def window_keys(names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``length`` words, the number of the symbol that names it, its key, the hash of its words,
    and the first word that the symbol stands for."""
    windows = runs(names, length)
    if not len(windows):
        return windows, windows, windows, windows
    found, spans, low, high = symbols(names)
    # Longest first, then by name.
    rank = (np.uint64(63) - np.minimum(spans, 63).astype(np.uint64) << np.uint64(58)) | found >> np.uint64(6)
    starts = np.arange(len(windows))
    a, b = np.searchsorted(low, starts), np.searchsorted(high, starts + length, side="right")
    # A window without a symbol of its own is its own key.
    places, keys, begins, some = len(found) + starts, windows.copy(), starts.copy(), b > a
    if some.any():
        places[some] = range_minima(rank, a[some], b[some])
        keys[some] = found[places[some]]
        begins[some] = (np.cumsum(spans) - spans)[places[some]]
    return places, keys, windows, begins


def _marks(length: int):
    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                _, keys, _, _ = window_keys(word_hashes(words), length)
                rows.append((len(words), hashlib.blake2b(b" ".join(words), digest_size=16).digest(), np.unique(keys)))
            yield marks_batch(batch.column(0), rows)
    return run


def _windows(length: int):
    return lambda text: window_keys(word_hashes(text.split()), length)


def _stretches(text: bytes, length: int) -> np.ndarray:
    return runs(word_hashes(text.split()), length)


def _kept(length: int):
    def run(batches):
        for batch in batches:
            n_removed, texts = [], []
            for text, repeats, whole in zip(batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3).to_pylist()):
                words = (text.as_py() or b"").split()
                gone = removed(repeats, whole, length, len(words))
                n_removed.append(int(gone.sum()))
                texts.append(b" ".join([w for w, out in zip(words, gone.tolist()) if not out]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_removed, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, window_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept_text`` (words joined by one space).

    A word is removed where a window that covers it starts in a document of
    smaller key as well.  Null texts and texts shorter than a window lose
    nothing.  Keys are whole numbers, not null, and no two rows have the same.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    marks = write_out(texts.mapInArrow(_marks(window_words), MARKS), "marks")
    firsts = first_texts(marks)
    shared = firsts.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    lost = repeated_windows(texts, marks, firsts, shared.select("key"), _windows(window_words), _stretches, window_words, elsewhere=False)
    kept = texts.join(lost, "id", "left").select("id", "text", "runs", "whole").mapInArrow(
        _kept(window_words), "id long, n_removed long, kept_text string")
    return (kept.join(marks.select("id", "n"), "id")
            .select(F.col("id").alias(key), F.col("n").alias("n_words"), "n_removed", "kept_text"))
