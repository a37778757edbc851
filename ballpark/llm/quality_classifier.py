"""A factorisation machine that tells good texts from bad ones.

A text's features are its hashed words and figures on its make-up.  Beside a
weight for each feature, every pair of features has one: the product of two
short vectors.  The sum over all pairs is half the difference between the square
of the sum and the sum of squares, so scoring takes time in proportion to the
number of features.

The model is fitted on a bounded sample of labelled texts and applied to all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.hashing import word_hashes

WORDS = 1 << 15
#: Shares of the bytes: lower case, upper case, digits, spaces, line ends, sentence marks, symbols, non-ASCII.
_CLASSES = np.array([0 if 97 <= c <= 122 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 3 if c == 32 else 4 if c in (9, 10, 11, 12, 13)
                     else 5 if chr(c) in ".,;:!?'\"()-" else 7 if c >= 128 else 6 for c in range(256)])
FIGURES = 8 + 4
SIZE = WORDS + FIGURES


@dataclass(frozen=True)
class FitOptions:
    #: Labelled texts to learn from, at most.
    sample: int = 8000
    factors: int = 4
    passes: int = 8
    #: Steps of 100 texts to take at least, by further passes over a small sample.
    steps: int = 600
    rate: float = 0.1
    decay: float = 1e-5
    seed: int = 7


@dataclass(frozen=True)
class Model:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, rows: np.ndarray, places: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """Log odds of each of ``n`` texts, whose features stand in ``places`` and ``values``."""
        out = self.bias + np.bincount(rows, self.weights[places] * values, n)
        for f in range(self.vectors.shape[1]):
            x = self.vectors[places, f] * values
            out += (np.bincount(rows, x, n) ** 2 - np.bincount(rows, x * x, n)) / 2
        return out


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features; an empty text has only the constant figures."""
    hashes = word_hashes(text.split())
    places, counts = np.unique(hashes & np.uint64(WORDS - 1), return_counts=True)
    values = np.sqrt(counts / max(1, len(hashes)))
    shares = np.bincount(_CLASSES[np.frombuffer(text, np.uint8)], minlength=8) / max(1, len(text))
    lines = [x for x in text.split(b"\n") if x]
    figures = [np.log1p(len(hashes)) / 10, len(text) / max(1, len(hashes)) / 20,
               len(np.unique(hashes)) / max(1, len(hashes)), len(set(lines)) / max(1, len(lines))]
    return (np.concatenate([places.astype(np.int64), np.arange(WORDS, SIZE)]),
            np.concatenate([values, np.sqrt(shares), figures]))


def _stacked(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(found)), [len(p) for p, _ in found])
    return rows, np.concatenate([p for p, _ in found]), np.concatenate([v for _, v in found])


def fit(found: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, options: FitOptions = FitOptions()) -> Model:
    """Minimise the log loss by gradient steps scaled to each parameter's past gradients."""
    rng = np.random.default_rng(options.seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    bias, weights = float(np.log(share / (1 - share))), np.zeros(SIZE)
    vectors = rng.normal(0, 0.05, (SIZE, options.factors))
    seen_w, seen_v = np.full(SIZE, 1e-3), np.full(vectors.shape, 1e-3)
    for _ in range(max(options.passes, -(-options.steps * 100 // max(1, len(labels))))):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 100):
            chosen = order[at:at + 100]
            rows, places, values = _stacked([found[i] for i in chosen])
            n = len(chosen)
            error = (1 / (1 + np.exp(-Model(bias, weights, vectors).score(rows, places, values, n))) - labels[chosen]) / n
            used, inverse = np.unique(places, return_inverse=True)
            each = error[rows] * values
            step = np.bincount(inverse, each) + options.decay * weights[used]
            steps = np.empty((len(used), options.factors))
            for f in range(options.factors):
                x = vectors[places, f] * values
                steps[:, f] = np.bincount(inverse, each * (np.bincount(rows, x, n)[rows] - x)) + options.decay * vectors[used, f]
            seen_w[used] += step**2
            seen_v[used] += steps**2
            weights[used] -= options.rate * step / np.sqrt(seen_w[used])
            vectors[used] -= options.rate * steps / np.sqrt(seen_v[used]) / 2
            bias -= options.rate * float(error.sum())
    return Model(bias, weights.astype(np.float32), vectors.astype(np.float32))


def _extract(batches):
    for batch in batches:
        found = [features(t.as_py() or b"") for t in batch.column(0).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.list_(pa.int64())),
                                          pa.array([v for _, v in found], pa.list_(pa.float64())), batch.column(1)],
                                         ["places", "values", "label"])


def learn(labelled: DataFrame, options: FitOptions = FitOptions(), text: str = "text", label: str = "quality") -> Model:
    """Fit on at most ``options.sample`` rows, drawn by a hash of their text; rows without a label don't count."""
    rows = labelled.where(F.col(label).isNotNull())
    n = rows.count()
    share = min(1.0, 0.9 * options.sample / max(1, n))
    drawn = rows.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(share * 1_000_000) + (share == 1.0))
    drawn = drawn.select(F.col(text).cast("string"), F.col(label).cast("double")).limit(options.sample)
    sample = drawn.mapInArrow(_extract, "places array<long>, values array<double>, label double").toArrow()
    found = [(p.values.to_numpy(), v.values.to_numpy()) for p, v in zip(sample.column(0), sample.column(1))]
    return fit(found, sample.column(2).to_numpy(), options)


def _scores(model):
    def run(batches):
        for batch in batches:
            out = []
            for at in range(0, batch.num_rows, 200):
                found = [features(t.as_py() or b"") for t in batch.column(1).slice(at, 200).cast(pa.binary())]
                out.append(1 / (1 + np.exp(-model.value.score(*_stacked(found), len(found)))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(out) if out else [], pa.float64())], ["key", "score"])
    return run


def score_texts(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher for better) of every row; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # SIZE times (factors + 1) numbers
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(_scores(sent), f"key {kind}, score double").withColumnRenamed("key", key)


def fold(key: Column, folds: int) -> Column:
    """A row's fold, from the checksum of its key written as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds
