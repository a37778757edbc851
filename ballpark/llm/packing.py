"""Batches of documents of like length, with the least padding.

Every sequence of a bucket is padded to the bucket's length.  The lengths are
chosen by dynamic programming over the histogram of all sequence lengths, which
gives the least padding that so many buckets allow.  Within a bucket, batches
take as many sequences as fit a fixed number of tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.expressions import words
from ballpark.llm.ordering import running_total
from ballpark.llm.storage import write_out


@dataclass(frozen=True)
class BatchShape:
    max_length: int = 4096
    buckets: int = 16
    tokens: int = 65536


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` lengths, in order, that pad the sequences least."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[n] for n in lengths.tolist()], dtype=np.float64)
    number = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    best = np.full(len(lengths) + 1, np.inf)
    best[0], chosen = 0.0, []
    for _ in range(min(buckets, len(lengths))):
        # The last bucket reaches from after i up to j and pads its sequences to length j.
        now, cut = np.full_like(best, np.inf), np.zeros(len(best), np.int64)
        now[0] = 0.0
        for j in range(1, len(best)):
            cost = best[:j] + lengths[j - 1] * (number[j] - number[:j]) - (tokens[j] - tokens[:j])
            cut[j] = int(cost.argmin())
            now[j] = cost[cut[j]]
        best = now
        chosen.append(cut)
    ends, j = [], len(lengths)
    for cut in reversed(chosen):
        if j:
            ends.append(int(lengths[j - 1]))
            j = int(cut[j])
    return ends[::-1]


def word_tokens(text: Column) -> Column:
    """Words of a text and its end mark, as the number of tokens to pack."""
    return (F.size(words(F.coalesce(text, F.lit("")))) + 1).cast("long")


def pack_batches(docs: DataFrame, length: Column | None = None, shape: BatchShape = BatchShape(),
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every token of every document goes: one row for each sequence.

    ``key``; ``part``, ``start`` and ``n_tokens`` of the sequence in its
    document, since longer documents than ``max_length`` fill several;
    ``bucket`` (the padded length), ``batch`` (its number within the bucket) and
    ``slot`` (its place in the batch).  ``length`` gives a document's tokens, by
    default its words and an end mark; documents of none give no sequence.
    Rows of equal keys are packed each on its own.
    """
    size = F.lit(shape.max_length).cast("long")
    # Stored, since the texts would otherwise be read once for each step that follows.
    sized = write_out(docs.select(
        F.col(key), (word_tokens(F.col(text)) if length is None else length.cast("long")).alias("_n"),
        F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("_text")), "lengths")
    parts = sized.where("_n > 0").select(
        key, "_text", "_n", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("_n") / size) - 1)).alias("part"))
    parts = parts.select(key, "_text", "part", (F.col("part") * size).alias("start"),
                         F.least(size, F.col("_n") - F.col("part") * size).alias("n_tokens"))
    histogram = {r[0]: r[1] for r in parts.groupBy("n_tokens").count().collect()}  # max_length rows at most
    ends = bucket_lengths(histogram, shape.buckets)
    lengths = F.array(*map(F.lit, ends)) if ends else F.array().cast("array<int>")
    bucket = F.array_min(F.filter(lengths, lambda end: end >= F.col("n_tokens"))).cast("long")
    # In an order that has nothing to do with the documents' own.
    mixed = parts.withColumn("bucket", bucket).withColumn("_order", F.xxhash64(key, "_text", "part")).withColumn("_one", F.lit(1))
    placed = running_total(mixed, ["_order", key, "part"], "_one", "_number", within="bucket")
    rows = F.greatest(F.lit(1), F.floor(F.lit(shape.tokens) / F.col("bucket")))
    return placed.select(key, "part", "start", "n_tokens", "bucket",
                         F.floor(F.col("_number") / rows).alias("batch"), (F.col("_number") % rows).alias("slot"))
