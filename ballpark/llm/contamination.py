"""Benchmark passages in documents, found by a prefix-filtered join.

A benchmark item is cut into windows of successive words; a document is
contaminated where a whole window occurs in it.  A window can only occur where
each of its shingles (runs of three words) does, so one is enough to look for
it: the shingle that is rarest in the documents.  Documents are joined with those
rarest shingles alone; a match fixes where the window would have to start, must
leave room for it, and counts only if all its words are there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.hashing import runs, word_hashes
from ballpark.llm.storage import write_out

SHINGLE = 3
#: Bits of the filter of wanted shingles that every task gets: 2 MB, whatever the
#: benchmark's size.  It lets through a few others; the join after it is exact.
FILTER_BITS = 24

#: Upper case to lower case; everything but letters, digits and non-ASCII to spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _hashes(text) -> np.ndarray:
    return word_hashes((text.as_py() or b"").translate(_PLAIN).split())


def _item_windows(length: int):
    def run(batches):
        for batch in batches:
            out = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words = _hashes(text)
                size = min(length, len(words))
                if size:
                    parts = runs(words, min(SHINGLE, size)).view(np.int64)
                    steps = size - min(SHINGLE, size) + 1
                    out += [{"item": item, "size": size, "window": int(w), "shingles": parts[i:i + steps]}
                            for i, w in enumerate(runs(words, size).view(np.int64))]
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("item", pa.string()), ("size", pa.int32()), ("window", pa.int64()), ("shingles", pa.list_(pa.int64()))]))
    return run


def _filter(shingles: DataFrame) -> np.ndarray:
    """One flag for each of the 2**24 values that the lowest bits of a shingle can have."""
    low = F.col("shingle").bitwiseAND((1 << FILTER_BITS) - 1)
    parts = (shingles.groupBy((low / 32768).cast("int").alias("part"))
             .agg(F.call_function("bitmap_construct_agg", low % 32768).alias("bits")).collect())
    flags = np.zeros(1 << FILTER_BITS, bool)
    for part, bits in parts:
        flags[part * 32768:(part + 1) * 32768] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return np.packbits(flags)


def _wanted(shingles: np.ndarray, packed: np.ndarray) -> np.ndarray:
    low = (shingles & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return np.flatnonzero((packed[low >> 3] >> (7 - (low & 7)).astype(np.uint8)) & 1)


def _count_shingles(wanted, widths: list[int]):
    def run(batches):
        for batch in batches:
            found = []
            for text in batch.column(0).cast(pa.binary()):
                words = _hashes(text)
                for width in widths:
                    shingles = runs(words, width)
                    found.append(shingles[_wanted(shingles, wanted.value)])
            values, counts = np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "n"])
    return run


def _candidates(wanted, sizes: list[int]):
    """For every document its words and, where a wanted shingle lies, the windows around it."""
    found = pa.struct([("size", pa.int32()), ("shingle", pa.int64()), ("place", pa.int32()), ("windows", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            lengths, places = [], []
            for text in batch.column(1).cast(pa.binary()):
                words, here = _hashes(text), []
                for size in sizes:
                    shingles, windows = runs(words, min(SHINGLE, size)), runs(words, size).view(np.int64)
                    if len(windows):
                        for p in _wanted(shingles, wanted.value).tolist():
                            # A window that holds the shingle starts up to size - SHINGLE words before it.
                            around = [int(windows[p - o]) if 0 <= p - o < len(windows) else None
                                      for o in range(size - min(SHINGLE, size) + 1)]
                            here.append({"size": size, "shingle": int(shingles[p].view(np.int64)), "place": p, "windows": around})
                lengths.append(len(words))
                places.append(here)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(places, pa.list_(found))],
                                             ["key", "n_words", "found"])
    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame, window_words: int = 10, key: str = "doc_id",
                      text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_hit`` and ``items`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window; ``items`` has
    the items with occurring windows, sorted as strings.  An item of fewer words
    than a window is one window.  Texts that are null or without words match
    nothing, and rows of equal keys are judged together.
    """
    spark = docs.sparkSession
    windows = write_out(items.select(F.col(item).cast("string"), F.col(item_text).cast("string")).mapInArrow(
        _item_windows(window_words), "item string, size int, window long, shingles array<long>"), "item-windows")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # window_words of them at most
    one_each = windows.dropDuplicates(["size", "window"]).select("size", "window", F.posexplode("shingles").alias("offset", "shingle"))

    texts = docs.select(F.col(text).cast("string"))
    any_of_them = spark.sparkContext.broadcast(_filter(one_each))
    widths = sorted({min(SHINGLE, size) for size in sizes})
    counts = (texts.mapInArrow(_count_shingles(any_of_them, widths), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")))
    rarest = write_out(one_each.join(counts, "shingle", "left").groupBy("size", "window")
                       .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("first"))
                       .where("first.n > 0").select("size", "window", "first.shingle", "first.offset"), "rarest")

    prefixes = spark.sparkContext.broadcast(_filter(rarest))
    type_ = docs.schema[key].dataType.simpleString()
    kind = f"key {type_}, n_words long, found array<struct<size:int,shingle:bigint,place:int,windows:array<bigint>>>"
    marked = write_out(docs.select(key, F.col(text).cast("string")).mapInArrow(_candidates(prefixes, sizes), kind), "candidates")
    hits = (marked.select("key", F.explode("found").alias("f")).select("key", "f.*")
            .join(rarest, ["size", "shingle"]).where(F.get("windows", F.col("offset")) == F.col("window"))
            .select("key", "size", "window", (F.col("place") - F.col("offset")).alias("start")))
    spans = F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")), lambda a, s: F.struct(
        F.greatest(a.end, s.end).alias("end"), (a.n + F.greatest(s.end - F.greatest(a.end, s.start), F.lit(0))).alias("n")))
    words = hits.groupBy("key").agg(covered.n.alias("n_hit"))
    names = (hits.select("key", "size", "window").distinct().join(windows.select("size", "window", "item"), ["size", "window"])
             .groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return (marked.select("key", "n_words").join(words.join(names, "key"), "key", "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, window_words: int = 10, text: str = "text") -> DataFrame:
    """The documents that hold no window of an item; rows with equal texts fare alike."""
    known = docs.select(F.struct(*docs.columns).alias("document"), docs[text].alias("text"),
                        F.xxhash64(F.coalesce(docs[text], F.lit(""))).alias("id"))
    hit = benchmark_overlap(known, items, window_words, key="id").where("n_hit > 0").select("id").distinct()
    return known.join(hit, "id", "left_anti").select("document.*")
