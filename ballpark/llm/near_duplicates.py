"""Near-duplicate documents: sketches, bands and exact comparison of shingle sets.

A document's set holds its runs of a few words.  Sets are sketched by fast
similarity sketching: in each round every element falls into a random bin, and
a bin keeps the smallest value of the first round that reaches it; after as many
rounds as bins, each round fills one bin with certainty.  Two sketches agree in
each bin with the sets' similarity as probability.  Sketches that agree in all
bins of a band meet in a bucket, and documents that meet are compared on their
whole sets.

Equal sets count as one class.  Every class is first compared with the one that
shares buckets with most others, often the text that the others were copied from.
Within a bucket, all that stay outside its largest component are then compared
with all members, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.graph import components
from ballpark.llm.hashing import mix, multipliers, runs, word_hashes
from ballpark.llm.storage import cut_lineage, write_out

#: 32 bands of 4 bins: at similarity 0.8 all bands differ once in 20 million pairs.
BINS, BANDS = 128, 32
#: Members of a bucket that meet in one task, on each side.
BLOCK = 2000

_SEEDS = multipliers(2 * BINS, 1)
_BAND_FACTORS = multipliers(BINS, 2).reshape(BANDS, -1)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(57)


def shingles(text: bytes | None, length: int) -> np.ndarray:
    """Different runs of ``length`` words; all words as one run where there are fewer."""
    hashes = word_hashes((text or b"").lower().split())
    return np.unique(runs(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def sketch(values: np.ndarray) -> np.ndarray:
    """One number for each bin, for a set that isn't empty."""
    out, empty = np.zeros(BINS, np.uint64), np.ones(BINS, bool)
    for r in range(2 * BINS):
        hashed = mix(values ^ _SEEDS[r])
        if r >= BINS:  # by now hardly ever: everything falls into one bin
            least, there = np.full(BINS, hashed.min()), np.arange(BINS) == r - BINS
        else:
            ranked = np.sort(hashed)
            first = np.searchsorted(ranked, _EDGES)
            least = ranked[np.minimum(first, len(ranked) - 1)]
            there = (first < len(ranked)) & (least >> np.uint64(57) == np.arange(BINS, dtype=np.uint64))
        new = there & empty
        out[new] = least[new] + np.uint64(r)
        empty &= ~there
        if not empty.any():
            break
    return out


def _sketches(length: int):
    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                s = shingles(text.as_py(), length)
                bands = mix((sketch(s).reshape(BANDS, -1) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)) if len(s) else s
                rows.append((len(s), int(s.sum(dtype=np.uint64).view(np.int64)),
                             int(mix(s).sum(dtype=np.uint64).view(np.int64)), bands.view(np.int64)))
            n, a, b, bands = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                                              pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                                             ["id", "n_shingles", "a", "b", "bands"])
    return run


def _sets(length: int):
    def run(batches):
        for batch in batches:
            sets = [shingles(text.as_py(), length).view(np.int64) for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])
    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .withColumn("common", F.size(F.array_intersect("x", "y"))))
    return both.where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b")


def _compared(percent: int):
    """Links between the outsiders and the members of a block, one for each component reached.

    Whole sets are compared, so the link that stands for a component is a true one.
    """
    def run(table: pa.Table) -> pa.Table:
        ids, parts, outside = (table.column(c).to_numpy() for c in ("id", "component", "outside"))
        sets = table.column("shingles").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        _, place, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        owner, shared = np.repeat(np.arange(len(ids)), sizes), times[place] > 1
        owner, place = owner[shared], (np.cumsum(times > 1) - 1)[place[shared]]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        rows, columns = np.flatnonzero(outside), np.flatnonzero(~outside)
        common = np.zeros((len(rows), len(columns)), np.float32)
        for begin in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
            x, y = np.searchsorted(place, [begin, begin + 4096])
            has = np.zeros((len(ids), 4096), np.float32)
            has[owner[x:y], place[x:y] - begin] = 1
            common += has[rows] @ has[columns].T
        common = common.astype(np.int64)
        linked = 100 * common >= percent * (sizes[rows][:, None] + sizes[columns] - common)
        r, c = np.nonzero(linked & (parts[rows][:, None] != parts[columns]))
        _, first = np.unique(np.stack([r, parts[columns][c]]), axis=1, return_index=True)
        return pa.table({"a": pa.array(ids[rows[r[first]]]), "b": pa.array(ids[columns[c[first]]])})
    return run


def _across(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components that share a bucket.

    Outsiders, the members beside a bucket's largest component, are compared with all its
    members.  A member is copied once for each block of outsiders: one outsider beside very
    many near copies costs one copy of each.
    """
    sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (sizes.groupBy("bucket").agg(F.count(F.lit(1)).alias("parts"), F.sum("n").alias("n"),
                                         F.max(F.struct("n", "component")).alias("main")).where("parts > 1"))
    members = (placed.join(mixed, "bucket").join(sets, "id")
               .withColumn("rows", F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int"))
               .withColumn("columns", F.ceil(F.col("n") / BLOCK).cast("int")))

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), blocks).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    fields = ["bucket", "id", "component", "shingles"]
    outsiders = members.where("component <> main.component").select(
        *fields, own("rows").alias("x"), every("columns").alias("y"), F.lit(True).alias("outside"))
    others = members.select(*fields, every("rows").alias("x"), own("columns").alias("y"), F.lit(False).alias("outside"))
    return (outsiders.unionByName(others).groupBy("bucket", "x", "y")
            .applyInArrow(_compared(percent), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every input row.

    ``component_id`` is the smallest key that a chain of links reaches.  A row
    without words is linked with nothing.  Rows with equal keys, or repeated
    rows, are one node of the graph.  Keys are whole numbers and not null.
    """
    marks = write_out(docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string")).mapInArrow(
        _sketches(shingle_words), "id long, n_shingles long, a long, b long, bands array<long>"), "sketches")
    classes = write_out(marks.where("n_shingles > 0").groupBy("a", "b", "n_shingles")
                        .agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "classes")
    buckets = classes.select("id", F.explode("bands").alias("bucket"))
    met = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = write_out(buckets.join(met, "bucket"), "buckets")
    sets = write_out(docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string"))
                     .join(buckets.select("id").distinct(), "id", "left_semi")
                     .mapInArrow(_sets(shingle_words), "id long, shingles array<long>"), "sets")

    weights = buckets.groupBy("id").agg(F.struct(F.sum("n").alias("weight"), "id").alias("centre"))
    centres = buckets.join(weights, "id").groupBy("bucket").agg(F.max("centre").alias("centre"))
    nearest = (buckets.join(centres, "bucket").groupBy(F.col("id").alias("a")).agg(F.max("centre").alias("centre"))
               .select("a", F.col("centre.id").alias("b")).where("a <> b"))
    links = cut_lineage(_linked(nearest, sets, percent))
    grouped = components(links)
    placed = cut_lineage(buckets.join(grouped, buckets.id == grouped.node, "left")
                         .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    more = _across(placed, sets, percent)
    # These links tie whole components together, so only components are nodes now.
    joined = components(more.join(grouped.toDF("a", "of_a"), "a", "left").join(grouped.toDF("b", "of_b"), "b", "left")
                        .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))).toDF("part", "whole")

    named = (classes.join(grouped, classes.id == grouped.node, "left").withColumn("part", F.coalesce("component", "id"))
             .join(joined, "part", "left").select("a", "b", "n_shingles", F.coalesce("whole", "part").alias("component_id")))
    full = marks.where("n_shingles > 0").join(named, ["a", "b", "n_shingles"]).select("id", "n_shingles", "component_id")
    bare = marks.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return full.unionByName(bare).withColumnRenamed("id", key)


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, that of the smallest key, with its columns.

    A row without a key is known by a hash of its text.  Of rows with the same
    key, one stays.
    """
    known = docs.select(F.struct(*docs.columns).alias("document"), docs[text].alias("text"), F.coalesce(
        docs[key].cast("long"), F.xxhash64(F.coalesce(docs[text], F.lit("")))).alias("id"))
    groups = near_duplicate_groups(known, shingle_words, percent, key="id", text="text")
    first = groups.where("id = component_id").select("id").distinct()
    return known.join(first, "id", "left_semi").dropDuplicates(["id"]).select("document.*")
