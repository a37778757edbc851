"""A hidden Markov language model, trained over all partitions.

Latent states emit words, and every word of the training texts has its own
chance in every state.  The model keeps each chance as a lift: how much likelier
the word is in the state than by its count alone.  Lifts of all words are a
Spark table; tasks get those of the frequent words, the others are joined.

Each Baum-Welch pass runs forward and backward over stretches of all training
texts and adds up the expected counts of all tasks by word and state.  Texts are
scored whole, by the scaled forward recursion, which gives their exact likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.hashing import mix, multipliers, word_hashes
from ballpark.llm.storage import write_out

#: What a row of expected counts is about.
WORD, MOVE, START = 0, 1, 2


@dataclass(frozen=True)
class ModelShape:
    states: int = 8
    #: Words whose counts and lifts every task gets, at most; those of rarer words are joined.
    frequent: int = 200_000
    passes: int = 6
    #: Length of the stretches that texts are cut into for training.
    stretch: int = 128
    seed: int = 11


@dataclass
class Hmm:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # words x states


def _tokens(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words in lower case, and of its end."""
    return np.append(word_hashes((text or b"").lower().split()), np.uint64(1))


def _count(batches):
    for batch in batches:
        found = [_tokens(t.as_py()) for t in batch.column(0).cast(pa.binary())]
        if found:
            words, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


@dataclass
class Vocabulary:
    """Counts of the frequent words, sorted by hash, and totals of all."""

    words: np.ndarray
    counts: np.ndarray
    #: Count from which on a word is frequent.
    least: int
    tokens: int
    different: int


def _vocabulary(counts: DataFrame, shape: ModelShape) -> Vocabulary:
    tokens, different = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    # Words by the power of two of their count: 63 rows at most.
    steps = dict(counts.groupBy(F.floor(F.log2("n")).cast("int")).count().collect())
    least, known = 63, 0
    while least and known + steps.get(least - 1, 0) <= shape.frequent:
        least -= 1
        known += steps.get(least, 0)
    top = counts.where(F.col("n") >= 2.0**least).toArrow()
    words, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], 2**least, tokens or 0, different or 0)


def _encode(vocabulary):
    """Texts as places: in the frequent words, or behind them in the text's own list of rare ones."""
    def run(batches):
        v = vocabulary.value
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                words = _tokens(text.as_py())
                places = np.searchsorted(v.words, words)
                known = np.append(v.words, np.uint64(0))[places] == words if len(v.words) else np.zeros(len(words), bool)
                known &= places < len(v.words)
                rare, own, n = np.unique(words[~known], return_inverse=True, return_counts=True)
                base = np.log10(v.counts[places[known]] + 1).sum() - len(words) * np.log10(v.tokens + v.different + 1)
                places[~known] = len(v.words) + own
                rows.append((len(words), int(known.sum()), float(base), places.astype("<i4").tobytes(), rare.view(np.int64), n))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns],
                                                 ["key", "training", "n_tokens", "known", "base", "places", "rare", "times"])
    return run


def first_lifts(words: np.ndarray, shape: ModelShape) -> np.ndarray:
    """Lifts to begin with, between 0.5 and 1.5, drawn from the words' hashes."""
    return 0.5 + mix(words[:, None] ^ multipliers(shape.states, shape.seed)) / 2.0**64


def _placed(batch: pa.RecordBatch, model: Hmm, frequent: int, default) -> tuple[np.ndarray, Hmm, list[np.ndarray]]:
    """The batch's rare words, the model with their lifts behind the frequent ones', and the texts as places in it."""
    lists = [np.asarray(x.values.to_numpy()).view(np.uint64) for x in batch.column("rare")]
    rare = np.unique(np.concatenate([np.empty(0, np.uint64), *lists]))
    lifts = default(rare)
    if "lifts" in batch.schema.names:
        word, *states = batch.column("lifts").flatten().flatten()
        lifts[np.searchsorted(rare, word.to_numpy().view(np.uint64))] = np.stack([x.to_numpy() for x in states], axis=1)
    texts = []
    for text, own in zip(batch.column("places"), lists):
        places = np.frombuffer(text.as_py(), "<i4").astype(np.int64)
        behind = places >= frequent
        places[behind] = frequent + np.searchsorted(rare, own)[places[behind] - frequent]
        texts.append(places)
    return rare, Hmm(model.start, model.move, np.concatenate([model.emit, lifts])), texts


def expected_counts(model: Hmm, stretches: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Expected starts and moves over sequences of equal length; their words, and the expected emissions of these."""
    seen = np.stack(stretches, axis=1)  # time x sequences
    chance = model.emit[seen]
    ahead, scale = np.empty_like(chance), np.empty((*seen.shape, 1))
    for t in range(len(seen)):
        now = (ahead[t - 1] @ model.move if t else model.start) * chance[t]
        scale[t] = now.sum(axis=1, keepdims=True)
        ahead[t] = now / scale[t]
    back, moves, here = np.ones_like(ahead[0]), np.zeros_like(model.move), np.empty_like(ahead)
    for t in range(len(seen) - 1, -1, -1):
        here[t] = ahead[t] * back
        if t:
            later = chance[t] * back / scale[t]
            moves += ahead[t - 1].T @ later
            back = later @ model.move.T
    words, at = np.unique(seen.ravel(), return_inverse=True)
    emitted = [np.bincount(at, here[..., k].ravel(), len(words)) for k in range(len(model.start))]
    return here[0].sum(axis=0), moves * model.move, words, np.stack(emitted, axis=1)


def _expect(sent, vocabulary, shape: ModelShape):
    def run(batches):
        k = shape.states
        for batch in batches:
            known = vocabulary.value.words
            rare, model, texts = _placed(batch, sent.value, len(known), lambda words: first_lifts(words, shape))
            parts, start, move, emitted = {}, np.zeros(k), np.zeros((k, k)), np.zeros(model.emit.shape)
            for text in texts:
                for at in range(0, len(text), shape.stretch):
                    part = text[at:at + shape.stretch]
                    parts.setdefault(len(part), []).append(part)
            for same in parts.values():
                for at in range(0, len(same), 512):
                    starts, moves, words, n = expected_counts(model, same[at:at + 512])
                    start += starts
                    move += moves
                    emitted[words] += n
            there = np.flatnonzero(emitted.any(axis=1))
            kinds = np.repeat([WORD, MOVE, START], [len(there), k, 1]).astype(np.int32)
            names = np.concatenate([np.concatenate([known, rare])[there].view(np.int64), np.arange(k), [0]])
            sums = np.concatenate([emitted[there], move, start[None]])
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(names), *map(pa.array, np.ascontiguousarray(sums.T))],
                                             ["kind", "word", *_states(shape)])
    return run


def _states(shape: ModelShape) -> list[str]:
    return [f"s{i}" for i in range(shape.states)]


def _with_lifts(encoded: DataFrame, lifts: DataFrame | None) -> DataFrame:
    """Texts with the lifts of their rare words."""
    if lifts is None:
        return encoded.select("key", "places", "rare")
    own = (encoded.select("key", F.explode("rare").alias("word")).join(lifts, "word")
           .groupBy("key").agg(F.collect_list(F.struct(*lifts.columns)).alias("lifts")))
    return encoded.select("key", "places", "rare").join(own, "key", "left")


def train(encoded: DataFrame, vocabulary, shape: ModelShape) -> tuple[Hmm, DataFrame | None]:
    """Baum-Welch over all texts: the model with the frequent words' lifts, and a table of the rare words' lifts.

    In each state every word, and one place for new ones, counts once more, so
    a new word's lift is 1.
    """
    k, v, states = shape.states, vocabulary.value, _states(shape)
    model, rare = Hmm(np.full(k, 1 / k), np.full((k, k), 0.1 / k) + 0.9 * np.eye(k), first_lifts(v.words, shape)), None
    schema = "kind int, word long, " + ", ".join(f"{s} double" for s in states)
    for _ in range(shape.passes):
        sent = encoded.sparkSession.sparkContext.broadcast(model)
        sums = write_out(_with_lifts(encoded, rare).mapInArrow(_expect(sent, vocabulary, shape), schema)
                         .groupBy("kind", "word").agg(*[F.sum(s).alias(s) for s in states]), "expected-counts")
        sent.unpersist()
        words = sums.where(F.col("kind") == WORD)
        usage = [x or 1.0 for x in words.agg(*[F.sum(s) for s in states]).first()]
        start, move = np.ones(k), np.ones((k, k))
        for kind, state, *n in sums.where(F.col("kind") != WORD).collect():  # a row for each state, and one
            if kind == START:
                start += n
            else:
                move[state] += n
        # A word's expected counts add up to its count.
        count = sum((F.col(s) for s in states), F.lit(0.0))
        lifts = words.select("word", *[((F.col(s) * (v.tokens / n) + 1) / (count + 1)).alias(s) for s, n in zip(states, usage)],
                             (count > v.least - 0.5).alias("frequent"))
        top = lifts.where("frequent").drop("frequent").toArrow()
        emit = np.ones((len(v.words), k))
        emit[np.searchsorted(v.words, top.column("word").to_numpy().view(np.uint64))] = np.stack(
            [top.column(s).to_numpy() for s in states], axis=1)
        model, rare = Hmm(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit), lifts.where("not frequent").drop("frequent")
    return model, rare


def log_likelihoods(model: Hmm, texts: list[np.ndarray]) -> np.ndarray:
    """log10 of each word sequence's chance, all steps of many sequences at once."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order])
    out, now = np.zeros(len(texts)), None
    flat = np.concatenate([texts[i] for i in order]) if order else np.empty(0, np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    for t in range(sizes[0] if order else 0):
        live = int(np.searchsorted(-sizes, -t, side="left"))  # sequences longer than t
        now = (model.start if t == 0 else now[:live] @ model.move) * model.emit[flat[begins[:live] + t]]
        scale = now.sum(axis=1)
        out[:live] += np.log10(scale)
        now = now / scale[:, None]
    back = np.empty(len(texts))
    back[order] = out
    return back


def _score(sent, vocabulary):
    def run(batches):
        for batch in batches:
            _, model, texts = _placed(batch, sent.value, len(vocabulary.value.words), lambda words: np.ones((len(words), len(sent.value.start))))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(log_likelihoods(model, texts))], ["key", "latent"])
    return run


def score_language(docs: DataFrame, training: Column, shape: ModelShape = ModelShape(),
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 chances of every text under the model learnt from the rows where ``training`` holds.

    ``key``, ``n_tokens`` (words and one end), ``n_known`` (those that occur in
    training texts), ``train_tokens``, ``base_score`` (by word counts alone) and
    ``score``.  A null text counts as empty: it has only its end.  Keys aren't
    null, and no two rows have the same.
    """
    spark, type_ = docs.sparkSession, docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = write_out(texts.where("training").select("text").mapInArrow(_count, "word long, n long")
                       .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    vocabulary = _vocabulary(counts, shape)
    sent = spark.sparkContext.broadcast(vocabulary)
    encoded = write_out(texts.mapInArrow(_encode(sent), (
        f"key {type_}, training boolean, n_tokens long, known long, base double, places binary, "
        "rare array<long>, times array<long>")), "encoded")
    model, lifts = train(encoded.where("training"), sent, shape)
    latent = _with_lifts(encoded, lifts).mapInArrow(_score(spark.sparkContext.broadcast(model), sent), f"key {type_}, latent double")

    rare = encoded.select("key", F.explode(F.arrays_zip("rare", "times")).alias("r")).select(
        "key", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
    rare = (rare.join(counts, "word").groupBy("key")
            .agg(F.sum("times").alias("also_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    base = F.col("base") + F.coalesce("more", F.lit(0.0))
    return (encoded.drop("places", "rare", "times").join(latent, "key").join(rare, "key", "left")
            .select(F.col("key").alias(key), "n_tokens", (F.col("known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    base.alias("base_score"), (base + F.col("latent")).alias("score")))
