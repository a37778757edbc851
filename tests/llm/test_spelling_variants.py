"""Near words and their forms against a plain comparison of all words."""

import random
import re
from collections import Counter

import pytest

from ballpark.llm.spelling_variants import VariantLimits, count_words, group_variants


def apart_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else len(a) + 1 == len(b) and a[k:] == b[k + 1:])


def plain_variants(texts):
    runs = [r.translate(str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}))
            for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: k for w, k in Counter(runs).items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if apart_by_one(w, v)] for w in n}
    form = {w: max(near[w], key=lambda v: (n[v], [-ord(c) for c in v]), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), form[w] and n[form[w]]) for w in n}


def _texts():
    rng = random.Random(3)
    stems = ["".join(rng.choices("abéÉ", k=rng.randint(5, 9))) for _ in range(60)]
    texts = [None, "", "abc abc abc", "kettle " * 20 + "kettl " * 8 + "kettx " * 3, " ".join(["x" * 700 + "y"] * 3 + ["x" * 701] * 9)]
    for _ in range(300):
        words = []
        for _ in range(40):
            w = list(rng.choice(stems[:rng.randint(2, 60)]))
            kind, k = rng.randint(0, 9), rng.randrange(len(w))
            if kind < 3:
                w[k:k + (kind != 1)] = [] if kind == 0 else [rng.choice("abé")]
            words.append("".join(w))
        texts.append(rng.choice([" ", "-", "1"]).join(words).replace("ab", "Ab" if rng.random() < .5 else "ab"))
    return texts


@pytest.mark.parametrize("index_words", [30_000, 40])
def test_variants_equal_a_plain_comparison(spark, index_words):
    texts = _texts()
    docs = spark.createDataFrame([(t, "input") for t in texts], "text string, word string").repartition(3)
    got = group_variants(docs, index_words=index_words).collect()
    want = plain_variants(texts)
    assert len(got) == len(want) > 300 and any(form and root != form for form, root, *_ in want.values())
    assert {r.word: tuple(r)[1:] for r in got} == want


def test_words_without_texts_and_limits(spark):
    docs = spark.createDataFrame([("hello hello HELLO hallo",), (None,)], "text string")
    assert [tuple(r) for r in count_words(docs).collect()] == [("hello", 3)]
    assert group_variants(docs.limit(0)).count() == 0
    rows = {r.word: r.form for r in group_variants(docs, VariantLimits(min_count=1)).collect()}
    assert rows == {"hello": None, "hallo": "hello"}
