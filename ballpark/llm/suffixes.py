"""Removing long strings that occur twice, by merging sorted suffixes.

Sorting the suffixes of all texts brings equal strings together.  Not every
suffix is needed: of each window of bytes, one place is chosen by its content
alone, that of the smallest hash of a few bytes, and only the suffixes from
chosen places are sorted.  Equal windows choose equal places.

Each task sorts its own suffixes and sends them off front coded, as the length
of the prefix shared with the one before and the rest, to the task of their
range.  There, a loser tree merges the runs.  It knows how long a prefix each
suffix shares with the last one put out, so it never compares known prefixes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.hashing import mix, multipliers
from ballpark.llm.repeats import MARKS, first_texts, marks_batch, removed, repeated_windows
from ballpark.llm.storage import write_out

#: Bytes of a suffix that are sorted and compared.
DEPTH = 64
#: Texts are hashed in stretches of so many windows, to bound memory.
STRETCH = 1 << 20
#: Suffixes sampled to find the ranges, and suffixes of a range.
SAMPLE, RANGE = 20_000, 200_000

_BYTES = multipliers(256, 4)
_BASE = int(multipliers(1, 5)[0])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


_UP, _DOWN = _powers(1 << 16)


def _substrings(data: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """For each length, the hash of the substring from every place."""
    global _UP, _DOWN
    if len(data) >= len(_UP):
        _UP, _DOWN = _powers(2 * len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _UP[:len(data)], dtype=np.uint64)])
    return [mix((sums[n:] - sums[:-n]) * _DOWN[:len(data) - n + 1]) for n in lengths]


def chosen_places(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By stretches: for each window its chosen place, that place's key, and the window's hash."""
    data = np.frombuffer(text, np.uint8)
    for begin in range(0, len(data) - length + 1, STRETCH):
        part = data[begin:begin + STRETCH + length - 1]
        keys, windows = _substrings(part, [DEPTH, length])
        # The place in the lowest bits: the minimum tells where it was found.
        least = (keys & ~np.uint64(2 * STRETCH - 1)) | np.arange(len(keys), dtype=np.uint64)
        width, span = 1, length - DEPTH + 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if span > width:
            least = np.minimum(least[:width - span], least[span - width:])
        places = (least & np.uint64(2 * STRETCH - 1)).astype(np.int64)
        yield places + begin, keys[places], windows


def _windows(length: int):
    def run(text):
        places, keys, windows = (np.concatenate(x) for x in zip(*chosen_places(text, length)))
        return places, keys, windows, places
    return run


def _stretches(text: bytes, length: int) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    return np.concatenate([_substrings(data[at:at + STRETCH + length - 1], [length])[0]
                           for at in range(0, len(data) - length + 1, STRETCH)])


def _suffixes(batch: pa.RecordBatch, length: int) -> Iterator[tuple[bytes, list[int], np.ndarray]]:
    """Of each text: itself, its chosen places, and their keys."""
    for text in batch.column(1).cast(pa.binary()):
        data = text.as_py() or b""
        found = [(np.unique(places, return_index=True), keys) for places, keys, _ in chosen_places(data, length)]
        places = np.concatenate([p for (p, _), _ in found]) if found else np.empty(0, np.int64)
        keys = np.concatenate([k[i] for (_, i), k in found]) if found else np.empty(0, np.uint64)
        places, first = np.unique(places, return_index=True)
        yield data, places.tolist(), keys[first]


def _marks(length: int):
    def run(batches):
        for batch in batches:
            yield marks_batch(batch.column(0), [(len(data), hashlib.blake2b(data, digest_size=16).digest(), np.unique(keys))
                                                for data, _, keys in _suffixes(batch, length)])
    return run


def _sampled(length: int, share: float):
    def run(batches):
        for batch in batches:
            # Chosen places have small keys, so these are hashed again to draw by.
            out = [data[p:p + DEPTH] for data, places, keys in _suffixes(batch, length)
                   for p, k in zip(places, mix(keys).tolist()) if k < share * 2.0**64]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["suffix"])
    return run


def _runs(length: int, bounds):
    """Sorted runs, a row for each range: shared prefix lengths, what follows them, and owners.

    A suffix stands once in a run, with its owner (a hash of its text and place),
    or owner 0 if it has several.
    """
    def run(batches):
        for batch in batches:
            owners: dict[bytes, int] = {}
            for data, places, _ in _suffixes(batch, length):
                own = int.from_bytes(hashlib.blake2b(data, digest_size=7).digest())
                for p in places:
                    suffix, owner = data[p:p + DEPTH], own + p + 1
                    if owners.setdefault(suffix, owner) != owner:
                        owners[suffix] = 0
            rows: dict[int, tuple[bytearray, bytearray, list[int]]] = {}
            for suffix in sorted(owners):
                at = bisect_right(bounds.value, suffix)
                if at not in rows:
                    rows[at], last = (bytearray(), bytearray(), []), b""
                shared = _common(last, suffix, 0)
                rows[at][0].append(shared)
                rows[at][1].extend(suffix[shared:])
                rows[at][2].append(owners[suffix])
                last = suffix
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.int32()), pa.array([bytes(x[0]) for x in rows.values()], pa.binary()),
                 pa.array([bytes(x[1]) for x in rows.values()], pa.binary()),
                 pa.array([x[2] for x in rows.values()], pa.list_(pa.int64()))], ["range", "shared", "rest", "owners"])
    return run


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    for i in range(known, min(len(a), len(b))):
        if a[i] != b[i]:
            return i
    return min(len(a), len(b))


def _decoded(shared: bytes, rest: bytes, owners: list[int]) -> Iterator[tuple[int, bytes, int]]:
    suffix, at = b"", 0
    for n, owner in zip(shared, owners):
        suffix = suffix[:n] + rest[at:at + DEPTH - n]
        at += DEPTH - n
        yield n, suffix, owner


def merged(streams: list[Iterator[tuple[int, bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs of (prefix shared with the one before, suffix, owner) into one."""
    end = (-1, b"", 0)  # shares less than any suffix, so it loses against all
    heads = [next(s, end) for s in streams]
    known = [min(h[0], 0) for h in heads]  # shared with the last one put out; nothing yet

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = heads[a][1], heads[b][1]
        n = _common(x, y, known[a])
        winner, loser = (a, b) if x[n:n + 1] <= y[n:n + 1] else (b, a)
        known[loser] = n
        return winner, loser

    size = len(streams)
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while size and known[best] >= 0:
        yield known[best], heads[best][1], heads[best][2]
        heads[best] = next(streams[best], end)
        known[best] = heads[best][0]
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _merge(table: pa.Table) -> pa.Table:
    """Keys of the suffixes of a range that have more than one owner."""
    streams = [_decoded(*[table.column(c)[i].as_py() for c in ("shared", "rest", "owners")]) for i in range(table.num_rows)]
    out, before = [], 0
    for shared, suffix, owner in merged(streams):
        if owner == 0 or shared == DEPTH and owner != before:
            if not out or out[-1] != suffix:
                out.append(suffix)
        before = owner
    data = np.frombuffer(b"".join(out), np.uint8).reshape(-1, DEPTH)
    keys = mix((_BYTES[data] * _UP[:DEPTH]).sum(axis=1, dtype=np.uint64))
    return pa.table({"key": pa.array(keys.view(np.int64))})


def _kept(length: int):
    def run(batches):
        for batch in batches:
            rows = []
            for text, runs, whole in zip(batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3).to_pylist()):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                gone = removed(runs, whole, length, len(data))
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                rows.append((int(gone.sum()), edges.reshape(-1, 2).tolist(), data[~gone].tobytes()))
            n, spans, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(
                spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())], ["id", "n_removed", "spans", "kept"])
    return run


def remove_repeated_strings(docs: DataFrame, window_bytes: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``spans`` (removed, end exclusive) and ``kept`` (bytes).

    A byte is removed where a string of ``window_bytes`` bytes that covers it also
    starts at any other place, of this document or another.  Null texts and texts
    shorter than a window lose nothing.  Keys are whole numbers, not null, and no
    two rows have the same.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    marks = write_out(texts.mapInArrow(_marks(window_bytes), MARKS), "marks")
    firsts = first_texts(marks)
    suffixes, n = marks.agg(F.sum(F.size("keys")), F.count(F.lit(1))).first()
    suffixes = suffixes or 0
    # To find the ranges, some suffixes of some texts are enough.
    share = min(1.0, SAMPLE / max(1, suffixes))
    of_texts = min(1.0, max(20 * share, 2000 / max(1, n)))
    sample = texts.sample(of_texts, seed=1).mapInArrow(_sampled(window_bytes, min(1.0, share / of_texts)), "suffix binary")
    sample = sorted(bytes(r[0]) for r in sample.distinct().collect())
    ranges = max(1, -(-suffixes // RANGE))
    bounds = texts.sparkSession.sparkContext.broadcast(sample[::max(1, len(sample) // ranges)][1:])
    shared = (texts.mapInArrow(_runs(window_bytes, bounds), "range int, shared binary, rest binary, owners array<long>")
              .groupBy("range").applyInArrow(_merge, "key long"))
    lost = repeated_windows(texts, marks, firsts, shared, _windows(window_bytes), _stretches, window_bytes, elsewhere=True)
    kept = texts.join(lost, "id", "left").select("id", "text", "runs", "whole").mapInArrow(
        _kept(window_bytes), "id long, n_removed long, spans array<array<long>>, kept binary")
    return (kept.join(marks.select("id", "n"), "id")
            .select(F.col("id").alias(key), F.col("n").alias("n_bytes"), "n_removed", "spans", "kept"))
