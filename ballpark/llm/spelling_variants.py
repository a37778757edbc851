"""Words of a corpus that differ by one letter, grouped under the most frequent spelling.

Two words are near if one letter was inserted, deleted or replaced.  One of a word's
halves is then found unchanged in the other word, and that half decides which words
are compared at all: words are dealt out by their halves, so no task sees the whole vocabulary.

Within a task the words are searched through full-text indexes (FM-indexes) of the
delimited words.  In an index, the words that end in given letters are an
interval of sorted suffixes, and one more letter to the left narrows it by two
look-ups.  A search takes one half letter by letter without error and then goes on through the
other half with one error.  For the half that a word begins with, the index
holds the words in reverse, so that the same search runs from left to right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.storage import share_package, write_out

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most words in one index.  Halves shared by more words are searched in several parts.
INDEX_WORDS = 30_000


@dataclass(frozen=True)
class VariantLimits:
    min_letters: int = 5
    #: Fewest occurrences of a word in the corpus.
    min_count: int = 3
    #: A near word is taken for the proper form if it is this many times as frequent.
    form_ratio: int = 2


class WordIndex:
    """Sorted suffixes of delimited words, searched from their last letter to the first."""

    def __init__(self, words: list[str], letters: np.ndarray):
        """``words`` are sorted and all different; ``letters`` are the code points that may occur, sorted."""
        n = len(words)
        text = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), np.uint32)
        codes = np.where(text == 0, 0, np.searchsorted(letters, text) + 1)
        ends = codes == 0
        # Delimiters sort by their place, so equal endings sort as their words do.
        rank = np.where(ends, np.cumsum(ends) - 1, codes + n)
        width, size = 1, len(codes)
        while True:
            later = np.zeros(size, np.int64)
            later[:-width] = rank[width:] + 1
            pairs = rank * np.int64(size + n + len(letters) + 2) + later
            order = np.argsort(pairs, kind="stable")
            fresh = np.ones(size, bool)
            fresh[1:] = pairs[order[1:]] != pairs[order[:-1]]
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(fresh) - 1
            width *= 2
            if fresh.all() or width >= size:
                break
        self.n, self.n_codes = n, len(letters) + 1
        before = codes[order - 1]
        before[order == 0] = self.n_codes  # nothing stands before the first delimiter
        # seen[r, c]: how often c stands before the first r suffixes.
        seen = np.zeros((size + 1, self.n_codes + 1), np.int32)
        seen[np.arange(1, size + 1), before] = 1
        np.cumsum(seen, axis=0, out=seen)
        self.seen = seen[:, :self.n_codes]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=self.n_codes))[:-1]])

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter to the left."""
        return self.first[code] + self.seen[low, code], self.first[code] + self.seen[high, code]

    def children(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the interval, letter) for every letter that stands before some suffix of an interval."""
        at, code = np.nonzero(self.seen[high, 1:] > self.seen[low, 1:])
        return at, code + 1


def near_words(index: WordIndex, words: list[str], letters: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number in ``words``, number in the index) for every pair that differs by one letter.

    Only pairs that agree in the last ``exact`` letters of the first word are found.
    """
    size = np.array([len(w) for w in words])
    text = np.searchsorted(letters, np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)) + 1
    start = np.cumsum(size) - size

    def next_letter(word, left):
        return text[start[word] + left - 1]

    word, left = np.arange(len(words)), size.copy()
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.n + 1, np.int64)
    behind = np.zeros(len(words), np.int64)  # the letter read last
    late = [np.empty(0, np.int64)] * 4  # the same after an error: word, left, low, high
    found = []
    while len(word) or len(late[0]):
        free = left <= size[word] - exact[word]
        changed = []
        if free.any():
            w, l, lo, hi = word[free], left[free], low[free], high[free]
            # A letter too many: of equal letters in a row, the first is left out.
            more = l > 0
            out = more.copy()
            out[more] = np.where(l[more] > 1, next_letter(w[more], np.maximum(l[more] - 1, 1)), 0) != next_letter(w[more], l[more])
            changed.append((w[out], l[out] - 1, lo[out], hi[out]))
            at, code = index.children(lo, hi)
            own = np.zeros(len(at), np.int64)
            own[l[at] > 0] = next_letter(w[at][l[at] > 0], l[at][l[at] > 0])
            other = code != own
            at, code = at[other], code[other]
            lo, hi = index.extend(lo[at], hi[at], code)
            changed.append((w[at], l[at], lo, hi))  # a letter missing
            swap = l[at] > 0
            changed.append((w[at][swap], l[at][swap] - 1, lo[swap], hi[swap]))  # another letter
        # All searches read their next letter.
        go = left > 0
        word, left, low, high = word[go], left[go], low[go], high[go]
        low, high = index.extend(low, high, next_letter(word, left))
        some = high > low
        word, left, low, high = word[some], left[some] - 1, low[some], high[some]
        w, l, lo, hi = late
        done = l == 0
        a, b = index.seen[lo[done], 0], index.seen[hi[done], 0]
        found.append((w[done][b > a], a[b > a]))
        w, l, lo, hi = w[~done], l[~done], lo[~done], hi[~done]
        lo, hi = index.extend(lo, hi, next_letter(w, l))
        some = hi > lo
        late = [np.concatenate(x) for x in zip((w[some], l[some] - 1, lo[some], hi[some]), *changed)]
    pairs = np.unique(np.concatenate([w * np.int64(index.n + 1) + v for w, v in found]))
    return pairs // (index.n + 1), pairs % (index.n + 1)


def _search(table: pa.Table) -> pa.Table:
    """For each word of a part that asks: how many near words are here, and the most frequent."""
    from_start = table["side"][0].as_py() == "start"
    turn = (lambda w: w[::-1]) if from_start else (lambda w: w)
    counts = dict(zip(table["word"].to_pylist(), table["n"].to_pylist()))
    asks = table["asks"].to_numpy()
    asking = [w for w, a in zip(table["word"].to_pylist(), asks) if a]
    held = sorted({turn(w) for w, a in zip(table["word"].to_pylist(), table["held"].to_pylist()) if a})
    letters = np.unique(np.frombuffer("".join(counts).encode("utf-32-le"), np.uint32))
    half = np.array([len(w) // 2 if from_start else len(w) - len(w) // 2 for w in asking])
    n_near, best = np.zeros(len(asking), np.int64), [None] * len(asking)
    if held and asking:
        asked, near = near_words(WordIndex(held, letters), [turn(w) for w in asking], letters, half)
        for a, b in zip(asked.tolist(), near.tolist()):
            word, other = asking[a], turn(held[b])
            if from_start or not other.startswith(word[:len(word) // 2]):  # else found from the start
                n_near[a] += 1
                rank = (-counts[other], other)
                best[a] = rank if best[a] is None else min(best[a], rank)
    return pa.table({"word": pa.array(asking, pa.string()), "n": pa.array([counts[w] for w in asking], pa.int64()),
                     "n_near": n_near, "form_n": pa.array([b and -b[0] for b in best], pa.int64()),
                     "form": pa.array([b and b[1] for b in best], pa.string())})


def count_words(docs: DataFrame, limits: VariantLimits = VariantLimits(), text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough.

    Words are runs of Latin letters; only A to Z are lower-cased.
    """
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text).cast("string"), F.lit(LETTERS), F.lit(0))).alias("word"))
    found = found.where(F.length("word") >= limits.min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return (found.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= limits.min_count))


def _dealt(words: DataFrame, index_words: int) -> DataFrame:
    """Every word once for each half under which it asks or may be found."""
    size = F.length("word")

    def under(side: str, cut: Column, length_of) -> Column:
        # A word of this length is looked for by words one letter shorter, as long or longer.
        own, near = length_of(size), F.array_distinct(F.array(*[length_of(size + d) for d in (-1, 0, 1)]))
        return F.transform(near, lambda h: F.struct(
            F.lit(side).alias("side"), F.substring(cut, F.lit(1), h).alias("half"), (h == own).alias("asks")))

    start = under("start", F.col("word"), lambda n: F.floor(n / 2).cast("int"))
    end = under("end", F.reverse("word"), lambda n: (n - F.floor(n / 2)).cast("int"))
    rows = write_out(words.select("word", "n", F.inline(F.concat(start, end))), "halves")
    sizes = write_out(rows.groupBy("side", "half").agg(F.count(F.lit(1)).alias("sharing")), "half-sizes")
    total = sizes.agg(F.sum("sharing")).first()[0] or 0
    crowded = sizes.where(F.col("sharing") > index_words).select(
        "side", "half", F.ceil(F.col("sharing") / index_words).cast("int").alias("parts"))
    rows = rows.join(crowded, ["side", "half"], "left")
    few = F.col("parts").isNull()
    # Words that share a crowded half are held in parts; each of them asks in all parts.
    alone = F.pmod(F.xxhash64("side", "half"), F.lit(max(1, -(-total // index_words)))).cast("int")
    held_in = F.pmod(F.xxhash64("word"), "parts").cast("int")
    place = F.when(few, F.array(F.struct(alone.alias("part"), F.lit(True).alias("held")))).when(
        F.col("asks"), F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), (p == held_in).alias("held")))
    ).otherwise(F.array(F.struct(held_in.alias("part"), F.lit(True).alias("held"))))
    return rows.select("word", "n", "side", "asks", F.when(few, "").otherwise(F.col("half")).alias("crowd"), F.inline(place))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for every word that has a form.

    Each pass doubles the steps taken; forms grow in frequency, so chains end.
    """
    roots = write_out(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        moved = write_out(roots.join(further, "root", "left")
                          .select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")), "roots")
        roots = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, limits: VariantLimits = VariantLimits(), text: str = "text",
                   index_words: int = INDEX_WORDS) -> DataFrame:
    """Every word of the corpus that is long and frequent enough, with its proper form.

    ``n`` counts its occurrences and ``n_near`` its near words.  ``form`` is the most
    frequent near word (of equals, the first in code-point order), if it is frequent enough, and
    ``form_n`` its count; else both are null.  ``root`` is the last word reached by going from form to
    form, the word itself without one.  Null and empty texts have no words; repeated rows
    count again; an empty table gives an empty result.  Only ``text`` is read.
    """
    share_package(docs.sparkSession)
    words = write_out(count_words(docs, limits, text), "words")
    near = _dealt(words, index_words).groupBy("side", "crowd", "part").applyInArrow(
        _search, "word string, n long, n_near long, form_n long, form string")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form")))
    found = near.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    proper = -F.col("best.rank") >= limits.form_ratio * F.col("n")
    forms = write_out(found.select("word", F.when(proper, F.col("best.form")).alias("form"), "n", "n_near",
                                   F.when(proper, -F.col("best.rank")).alias("form_n")), "forms")
    return (forms.join(_roots(forms), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
