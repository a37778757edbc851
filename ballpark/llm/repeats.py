"""Passages that occur again, from keys that equal passages are sure to share.

A window is a fixed number of successive units (words or bytes) of one text.
Each operator names a key for every window, by a rule that looks at nothing but
the window itself, from one place in it.  So only windows whose key occurs again
need comparing.  Neighbouring windows mostly have their key from the same place
and form a block.  Blocks are compared first; single windows are compared only
where blocks with the same key differ, and then once for each different block.
Even there most windows are found nowhere else, so groups of them are tried
before, by the units that all windows of a group have in common.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.hashing import mix, multipliers
from ballpark.llm.storage import write_out

_FIRST, _LAST = multipliers(2, 6)


def range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The place of the smallest of ``values[low:high]`` for each pair; ranges aren't empty."""
    places = [np.arange(len(values))]
    width = int((high - low).max()) if len(low) else 1
    while 2 ** len(places) <= width:
        step, last = 2 ** (len(places) - 1), places[-1]
        left, right = last[:-step], last[step:]
        places.append(np.where(values[right] < values[left], right, left))
    level = np.frexp((high - low).astype(np.float64))[1] - 1
    out = np.empty(len(low), np.int64)
    for k in np.unique(level).tolist():
        at = level == k
        left, right = places[k][low[at]], places[k][high[at] - 2 ** k]
        out[at] = np.where(values[right] < values[left], right, left)
    return out


def removed(runs, whole: bool | None, length: int, n: int) -> np.ndarray:
    """Which of ``n`` units lie in a window of ``runs`` (an Arrow list, or null); all, for a ``whole`` text."""
    if whole or not runs.is_valid:
        return np.full(n, bool(whole))
    start, count = (runs.values.field(c).to_numpy() for c in ("start", "count"))
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + count - 1 + length, -1)
    return np.cumsum(edges[:-1]) > 0


#: Of each text: its length in units, a digest, and the keys of its windows.
MARKS = "id long, n long, digest binary, keys array<long>"


def marks_batch(ids: pa.Array, rows: list[tuple[int, bytes, np.ndarray]]) -> pa.RecordBatch:
    n, digests, keys = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(
        [k.view(np.int64) for k in keys], pa.list_(pa.int64()))], ["id", "n", "digest", "keys"])


def first_texts(marks: DataFrame) -> DataFrame:
    """Each different text that has a window, under its smallest ``id``, with the number of its copies."""
    return write_out(marks.where(F.size("keys") > 0).groupBy("digest")
                     .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys")), "first-texts")


#: From a text: for each window the place that its key is from, the key, a hash of the window,
#: and the unit at which that place begins.
Windows = Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
#: From a text and a length: a hash of the units from every place on.
Stretches = Callable[[bytes, int], np.ndarray]
#: Windows that are tried together.
GROUP = 16


def _in_parts(rows_of, names: list[str]):
    """Columns for each text of a batch, put together to batches of bounded size."""
    def batch_of(parts):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], names)

    def run(batches):
        parts, rows = [], 0
        for batch in batches:
            for id_, text, which in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2)):
                columns = rows_of(text.as_py(), which.values)
                parts.append((np.full(len(columns[0]), id_, np.int64), *columns))
                rows += len(columns[0])
                if rows > 100_000:
                    yield batch_of(parts)
                    parts, rows = [], 0
        if parts:
            yield batch_of(parts)
    return run


def _blocks(windows_of: Windows):
    """Runs of windows whose key is from the same place, where that key is wanted.

    A place lies in all windows of its block, so the first and the last window
    overlap and tell all that the block holds.
    """
    def rows_of(text, wanted):
        places, keys, windows, begins = windows_of(text)
        first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        first = first[np.isin(keys[first], wanted.to_numpy().view(np.uint64))]
        change = np.append(np.flatnonzero(places[1:] != places[:-1]), len(places) - 1)
        last = change[np.searchsorted(change, first)]
        count = last - first + 1
        block = mix(windows[first] * _FIRST + windows[last] * _LAST + count.astype(np.uint64))
        return (keys[first].view(np.int64), block.view(np.int64), first.astype(np.int32), count.astype(np.int32),
                (begins[first] - first).astype(np.int32))
    return _in_parts(rows_of, ["id", "key", "block", "start", "count", "ahead"])


def _groups(stretches_of: Stretches, length: int):
    """Windows of a block in groups, each with a hash of the units that all windows of the group have in common.

    Groups are counted from the place of the key, so equal windows are in groups with equal hashes.
    """
    size = min(GROUP, length)

    def rows_of(text, blocks):
        start, count, ahead = (blocks.field(c).to_numpy().astype(np.int64) for c in ("start", "count", "ahead"))
        settled = blocks.field("settled").to_numpy(zero_copy_only=False)
        nearest = (ahead - count + 1) // size
        n = ahead // size - nearest + 1
        of = np.repeat(np.arange(len(n)), n)
        group = nearest[of] + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        last = (start + ahead)[of] - group * size  # of a full group; a block may end before
        hashes = mix(stretches_of(text, length - size + 1)[last] + group.astype(np.uint64))
        first = np.maximum(last - size + 1, start[of])
        return (hashes.view(np.int64), first.astype(np.int32),
                (np.minimum(last + 1, (start + count)[of]) - first).astype(np.int32), settled[of])
    return _in_parts(rows_of, ["id", "common", "start", "count", "settled"])


def _single_windows(stretches_of: Stretches, length: int):
    def rows_of(text, blocks):
        start, count = (blocks.field(c).to_numpy() for c in ("start", "count"))
        settled = blocks.field("settled").to_numpy(zero_copy_only=False)
        at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        return stretches_of(text, length)[at].view(np.int64), at.astype(np.int32), np.repeat(settled, count)
    return _in_parts(rows_of, ["id", "window", "start", "settled"])


def repeated_windows(texts: DataFrame, marks: DataFrame, firsts: DataFrame, shared: DataFrame,
                     windows_of: Windows, stretches_of: Stretches, length: int, elsewhere: bool) -> DataFrame:
    """``id`` with the ``runs`` (start, count) of its repeated windows, or ``whole`` where all are.

    With ``elsewhere`` a window is repeated if it occurs at any other place,
    otherwise only if it occurs in a text of smaller ``id``.  Of equal texts, only
    the first is compared with others: the rest repeats it as a whole.
    """
    wanted = (firsts.select("id", F.explode("keys").alias("key")).join(shared, "key")
              .groupBy("id").agg(F.collect_list("key").alias("keys")))
    blocks = write_out(texts.join(wanted, "id").select("id", "text", "keys").mapInArrow(
        _blocks(windows_of), "id long, key long, block long, start int, count int, ahead int"), "blocks")
    kinds = write_out(blocks.groupBy("key", "block").agg(
        F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n")), "block-kinds")
    differing = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    kinds = kinds.join(differing, "key", "left")
    # A settled block is repeated as a whole; of the others, single windows may be.
    settled = F.col("n") > 1 if elsewhere else F.col("first.id") < F.col("id")
    is_first = F.col("first") == F.struct("id", "start")
    judged = write_out(blocks.join(kinds, ["key", "block"]).select(
        "id", "start", "count", "ahead", settled.alias("settled"),
        (F.col("kinds").isNotNull() & (~settled | (is_first & F.lit(elsewhere)))).alias("compared"))
        .where("settled or compared"), "judged-blocks")

    compared = judged.where("compared").groupBy("id").agg(F.collect_list(F.struct("start", "count", "ahead", "settled")).alias("blocks"))
    groups = write_out(texts.join(compared, "id").select("id", "text", "blocks").mapInArrow(
        _groups(stretches_of, length), "id long, common long, start int, count int, settled boolean"), "window-groups")
    found = groups.groupBy("common").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
    found = groups.join(found.where("n > 1" if elsewhere else "first < last").select("common"), "common")
    found = found.groupBy("id").agg(F.collect_list(F.struct("start", "count", "settled")).alias("blocks"))
    windows = write_out(texts.join(found, "id").select("id", "text", "blocks").mapInArrow(
        _single_windows(stretches_of, length), "id long, window long, start int, settled boolean"), "windows")
    known = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"),
                                          F.max("settled").alias("many"))
    known = known.where("n > 1 or many" if elsewhere else "first < last").select("window", "first")
    again = windows.where("not settled").join(known, "window")
    again = again if elsewhere else again.where("first < id")
    runs = judged.where("settled").select("id", "start", "count").unionByName(again.select("id", "start", F.lit(1).alias("count")))
    in_part = runs.groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))

    same = marks.where(F.size("keys") > 0).select("id", "digest")
    if elsewhere:  # then the first of several copies is gone as well
        whole = same.join(firsts.where("copies > 1").select("digest"), "digest").select("id")
    else:
        whole = same.select("id").join(firsts.select("id"), "id", "left_anti")
    return write_out(in_part.join(whole.withColumn("whole", F.lit(True)), "id", "full"), "repeated")
