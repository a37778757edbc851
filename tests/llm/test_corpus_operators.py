"""Each corpus operator against a plain version of its rule, on invented texts.

The texts are random words.  Among them are null, empty and one-word texts, a very
long one, exact and near copies, shared passages and made-up personal data.
"""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ballpark.llm import near_duplicates, repeats, token_files
from ballpark.llm.contamination import benchmark_overlap, drop_contaminated
from ballpark.llm.disclosure import disclosing_terms, find_personal_data, mask_personal_data
from ballpark.llm.language_model import Hmm, ModelShape, log_likelihoods, score_language
from ballpark.llm.near_duplicates import _compared, drop_near_duplicates, near_duplicate_groups
from ballpark.llm.packing import BatchShape, bucket_lengths, pack_batches
from ballpark.llm.quality_classifier import learn, score_texts
from ballpark.llm.quality_rules import keep_good, score_quality
from ballpark.llm.recompression import remove_repeated_passages
from ballpark.llm.suffixes import merged, remove_repeated_strings
from ballpark.llm.token_files import Encoder, token_index, write_tokens

SCHEMA = "doc_id long, text string, lang string, n_words string"  # a column named like a result


def _texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 5))) for _ in range(400)]
    make = lambda n: rng.choices(words, k=n)
    passage, base = make(70), make(90)
    near = list(base)
    near[40] = "changed"
    texts = [None, "", "one", " \n\t ", " ".join(make(9000)), " ".join(base), " ".join(base), " ".join(near),
             " ".join(make(30) + passage + make(5)), " ".join(make(8) + passage + make(40)), "same " * 130, "same " * 90]
    texts += [" ".join(make(60)) for _ in range(8)]
    long = make(90)  # each of these is like the next ones, the first is unlike the last
    return texts + [" ".join(long[k:k + 60]) for k in range(0, 24, 2)]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "x") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def test_quality_counts(spark, docs):
    got = {r.doc_id: r for r in score_quality(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(inside)), i
        assert got[i].base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
    assert keep_good(docs).columns == docs.columns
    assert keep_good(docs.limit(0)).count() == 0


def test_every_language_has_its_own_reference(spark):
    # Many documents in 70 languages of plain letters, and one in a language of other letters; all words are made up.
    rng = random.Random(4)
    write = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(300))
    rows = [(i, write("abcdefgh"), f"l{i % 70}") for i in range(140)] + [(900, write("\u1200\u1208\u1218\u1228\u1230\u1240"), "am")]
    kept = score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept")
    assert {r.doc_id for r in kept.collect()} == {i for i, *_ in rows}


def test_personal_data_and_disclosing_words(spark):
    # All addresses and numbers are made up.
    lines = [f"{a} meets zorro at jo@mail.example.org today" for a in ("ann", "bob", "cid", "dan")]
    texts = ["\n".join(lines), "call +1 (555) 010-9999 or 10.0.0.300 or 10.0.0.25 \U0001F600 4111 1111 1111 1111.",
             None, "", "plain words only " * 50] + [f"today at noon, number {i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.personal_data] for r in find_personal_data(docs).collect()}
    assert found[1] == [("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    assert found[2] == found[3] == found[4] == found[40] == []
    assert ("jo@mail.example.org", "zorro") in {tuple(r) for r in disclosing_terms(docs).collect()}
    assert ("term", "zorro") in found[0] and ("term", "ann") not in found[0]
    clean = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert clean[1] == "call [phone] or 10.0.0.300 or [ip] \U0001F600 [card]." and clean[2] is None or clean[2] == ""
    assert "jo@mail" not in clean[0] and "zorro" not in clean[0] and clean[4] == texts[4]


def test_words_disclose_values_without_three_digits_in_a_row(spark):
    # The address and the number are made up.
    values = {"10.0.0.12": "zorro", "+33 6 12 34 56 78": "quark"}
    texts = [f"{who} saw {word} at {value} today" for value, word in values.items() for who in ("ann", "bob", "cid", "dan")]
    texts += ["we met today at noon and saw nothing"] * 60
    found = disclosing_terms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert set(values.items()) <= {tuple(r) for r in found.collect()}


def test_near_duplicates(docs):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in enumerate(TEXTS) if (w := (t or "").lower().split())}
    group = {i: i for i in range(len(TEXTS))}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert got == group and group[7] == group[6] == 5
    assert sorted(r.doc_id for r in drop_near_duplicates(docs.unionByName(docs)).collect()) == sorted(set(group.values()))


def test_outsiders_meet_every_component(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    # One bucket: 60 members of a component and an outsider, then 35 outsiders.  Only true links are returned.
    for outsiders in (1, 35):
        placed = spark.createDataFrame([(7, i, 0 if i < 60 else i) for i in range(60 + outsiders)], "bucket long, id long, component long")
        sets = spark.createDataFrame([(i, [*range(10), 100 + i]) for i in range(60 + outsiders)], "id long, shingles array<long>")
        links = near_duplicates._across(placed, sets, 80).collect()
        # 10 of 12 shingles are common, so every outsider is tied to every component.
        assert {(r.a, 0 if r.b < 60 else r.b) for r in links} == {
            (a, b) for a in range(60, 60 + outsiders) for b in (0, *range(60, 60 + outsiders)) if a != b}

def test_a_close_text_does_not_hide_a_linked_one_of_its_component():
    # Of ten shingles, the outsider shares eight with document 2 (0.67) and nine with document 3 (0.82).
    sets = {1: range(10), 2: range(2, 12), 3: range(1, 11)}
    block = pa.table({"id": [1, 2, 3], "component": [1, 2, 2], "outside": [True, False, False],
                      "shingles": [[k << 33 for k in s] for s in sets.values()]})
    assert _compared(80)(block).to_pylist() == [{"a": 1, "b": 3}]


def test_benchmark_overlap(spark, docs):
    items = spark.createDataFrame([("long", " ".join(TEXTS[8].split()[35:60]).upper()), ("short", "One"), ("none", None), ("other", "q " * 12)],
                                  "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {tuple(w[k:k + min(10, len(w))]): r.item_id for r in items.collect() if (w := low(r.text))
               for k in range(max(1, len(w) - 9))}
    got = {r.doc_id: r for r in benchmark_overlap(docs, items).collect()}
    for i, text in enumerate(TEXTS):
        words, hit, found = low(text), set(), set()
        for w, item in windows.items():
            for k in range(len(words) - len(w) + 1):
                if tuple(words[k:k + len(w)]) == w:
                    hit |= set(range(k, k + len(w)))
                    found.add(item)
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(words), len(hit), sorted(found)), i
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {i for i in got if not got[i].n_hit}


def test_bucket_lengths_pad_least():
    histogram = {1: 9, 2: 1, 5: 4, 6: 2, 9: 1, 10: 3}
    padding = lambda ends: sum(n * (min(e for e in ends if e >= size) - size) for size, n in histogram.items())
    best = min(padding((*c, 10)) for c in itertools.combinations([1, 2, 5, 6, 9], 2))
    assert padding(bucket_lengths(histogram, 3)) == best
    assert bucket_lengths({}, 3) == [] and bucket_lengths({4: 1}, 3) == [4]


def test_batches_hold_every_token_once(docs):
    rows = pack_batches(docs, shape=BatchShape(max_length=64, buckets=4, tokens=256)).collect()
    for i, text in enumerate(TEXTS):
        parts = sorted((r.start, r.n_tokens) for r in rows if r.doc_id == i)
        assert [s for s, _ in parts] == list(range(0, len((text or "").split()) + 1, 64))
        assert sum(n for _, n in parts) == len((text or "").split()) + 1
    assert len({(r.bucket, r.batch, r.slot) for r in rows}) == len(rows)
    assert all(r.n_tokens <= r.bucket and (r.slot + 1) * r.bucket <= 256 for r in rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer definition")
def test_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    rng = random.Random(7)
    parts = ["it's", "WE'LL", "don", "'t", "123", "4567", " ", " ", " ", "  ", "\t", "\n", "\u00a0", "\u2003", "\r\n", "\x85", "\U0001F600", "\u00e9t\u00e9",
             "<|endoftext|>", "<|", "|>", ",", "...", "word", "\u4e2d\u6587", "e\u0301", "\x1f", "\u200b"]
    texts = ["", " ", "  ", "a", " a", "a ", "a b", "a  b", "\n a"] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    tokenizer, encoder = Tokenizer.from_str(definition), Encoder(definition)
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder(texts)] == want
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder(texts[::-1])] == want[::-1]  # now from memory


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer definition")
def test_words_are_encoded_once_whatever_marks_follow(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer, encoder = Tokenizer.from_str(definition), Encoder(definition)
    rng = random.Random(8)
    words = ["river", "Gr\u00f6\u00dfe", "caf\u00e9", "it's", "x1", "\u4e2d", "\u00aa", "<|endoftext|>", "<|endoftext", "a\nb", "(", "", "\u01c5", "e\u0301"]
    marks = ["", "", ",", ".", "...", "?!", "$$$", ".)", "'", ";s", "|>", "*a*"]
    texts = [" ".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    texts.append("a " + "\n".join(rng.choices(words[:5], k=5000)))  # a word on each line
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder(texts)] == want
    monkeypatch.setattr(token_files, "REMEMBERED", 20)  # most are forgotten after each text
    assert [np.frombuffer(encoder([t])[0], "<u4").tolist() for t in texts] == want

    encoder = Encoder(definition)
    encoder(["a river"])
    encoder(["a river, river."])
    assert "river" in encoder._known and encoder._known["river,"].startswith(encoder._known["river"])
    encoder(["a lake."])
    assert "lake" in encoder._known and "lake." not in encoder._known  # not before it is seen again
    monkeypatch.setattr(encoder._known, "_model", None)
    encoder(["a river! river; river?!"])  # needs no more than the marks


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer definition")
def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    definition = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(docs, str(tmp_path / "ids"), definition, end=2)
    tokenizer, start = Tokenizer.from_file(definition), 0
    stored = {r.doc_id: r.ids for r in spark.read.parquet(str(tmp_path / "ids")).collect()}
    for r in token_index(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        assert stored[r.doc_id] == [*tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens) == (start, len(stored[r.doc_id]))
        start += r.n_tokens


def test_likelihood_is_the_sum_over_all_paths():
    model = Hmm(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]), np.array([[0.5, 0.1], [0.3, 0.2], [0.2, 0.7]]))
    texts = [np.array([0, 2, 1, 1]), np.array([2]), np.array([1, 0])]
    for seen, got in zip(texts, log_likelihoods(model, texts)):
        total = 0.0
        for path in itertools.product(range(2), repeat=len(seen)):
            p = model.start[path[0]] * model.emit[seen[0], path[0]]
            for t in range(1, len(seen)):
                p *= model.move[path[t - 1], path[t]] * model.emit[seen[t], path[t]]
            total += p
        assert got == pytest.approx(np.log10(total))


def test_language_scores(docs):
    shape = ModelShape(states=2, frequent=50, passes=2)
    got = {r.doc_id: r for r in score_language(docs, F.col("doc_id") % 4 != 0, shape).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        base = sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_states_tell_rare_words_apart(spark):
    # Two invented topics, each with rare words of one length; all words are equally frequent.
    rng = random.Random(6)
    topics = [[f"{t}{i:04}" for i in range(1500)] for t in "ab"]
    rows = [(i, " ".join(rng.choices(topics[i % 2], k=100))) for i in range(600)]
    rows += [(1000 + i, " ".join(rng.choices(topics[0], k=100))) for i in range(5)]
    rows += [(2000 + i, " ".join(rng.choices(topics[0] + topics[1], k=100))) for i in range(5)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_language(table, F.col("doc_id") < 1000, ModelShape(states=2, frequent=50, passes=12)).where("doc_id >= 1000").collect()
    gain = {r.doc_id: r.score - r.base_score for r in got}
    assert min(gain[1000 + i] for i in range(5)) > 10 + max(gain[2000 + i] for i in range(5))


def test_repeated_passages(docs):
    seen, got = {}, {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, text in enumerate(TEXTS):
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k:k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        assert got[i].kept_text == " ".join(w for k, w in enumerate(words) if k not in gone), i
        assert got[i].n_removed == len(gone)


def test_repeated_strings(docs):
    data = [(t or "").encode() for t in TEXTS]
    times = Counter(t[k:k + 200] for t in data for k in range(len(t) - 199))
    got = {r.doc_id: r for r in remove_repeated_strings(docs).collect()}
    for i, t in enumerate(data):
        gone = {k + j for k in range(len(t) - 199) if times[t[k:k + 200]] > 1 for j in range(200)}
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(t) if k not in gone), i
        assert sum(b - a for a, b in got[i].spans) == got[i].n_removed == len(gone)


def test_single_windows_are_compared_only_where_most_of_them_occurs_again(spark, monkeypatch):
    # Pairs of random texts that share 150 bytes, or 190, or 260: only the last share whole windows.
    rng, stored = random.Random(12), {}

    def letters(n):
        return "".join(rng.choices("abcdefghij ", k=n))

    rows = []
    for size in (150, 190, 260):
        for _ in range(20):
            same = letters(size)
            rows += [(size, letters(300) + same + letters(300)) for _ in range(2)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    write = repeats.write_out
    monkeypatch.setattr(repeats, "write_out", lambda df, name: stored.setdefault(name, write(df, name)))
    got = {r.doc_id: r.n_removed for r in remove_repeated_strings(docs).collect()}
    assert all(got[i] >= 260 if size == 260 else got[i] == 0 for i, (size, _) in enumerate(rows))
    single = {r.id for r in stored["windows"].select("id").distinct().collect()}
    assert single and not [i for i in single if rows[i][0] == 150]


def test_merging_keeps_order_and_shared_lengths():
    rng = random.Random(3)
    runs = [sorted("".join(rng.choices("ab", k=6)).encode() for _ in range(n)) for n in (5, 0, 9, 1, 7)]
    shared = lambda a, b: len(os.path.commonprefix([a, b]))
    streams = [iter([(shared(a, b), b, 1) for a, b in zip([b"", *run], run)]) for run in runs]
    out = list(merged(streams))
    assert [s for _, s, _ in out] == sorted(itertools.chain(*runs))
    assert all(n == shared(a[1], b[1]) for a, b in itertools.pairwise(out) for n in [b[0]])


def test_classifier_learns_and_scores_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["tree", "house", "river", "cloud"] if i % 2 else ["BUY!!", "NOW$$", "WIN%%"], k=40)), i % 2)
            for i in range(200)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in score_texts(table, learn(table.where("doc_id < 120"))).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(120, 200))
    assert 0 <= scores[900] == scores[901] <= 1
