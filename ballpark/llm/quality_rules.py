"""Quality rules: repetition counts and divergence from a language's usual text.

A document is rejected when it is too short, when too many of its words lie in
passages that it repeats itself, or when the mix of its characters or of its
common words is far from that of its language.  Distance is the Jensen-Shannon
distance (0: same mix, 1: nothing shared) between the document's histogram and
the histogram of all documents of its language.  Documents with few words have
noisy histograms, so the distance counts only from a minimum length on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.expressions import NOT_GAP, ROW, bind, pack, total, unpack, words
from ballpark.llm.storage import write_out

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "was", "with", "it", "as",
    "der", "die", "und", "den", "von", "das", "ist", "nicht", "ein", "eine", "zu", "mit",
    "le", "la", "les", "de", "des", "et", "que", "une", "un", "est", "pour", "qui",
    "el", "los", "las", "en", "y", "del", "por", "con", "para", "su", "se", "no",
)
#: Character classes, each counted in what the classes before it leave over.
CHARACTER_CLASSES = {
    "plain lower case": r"[a-z]++",
    "other lower case": r"\p{Ll}++",
    "upper case": r"\p{Lu}++",
    "digits": r"[0-9]++",
    "sentence marks": r"[.,;:!?'\"()-]++",
}
SYMBOLS = r"[#*$%&|<>]++"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityLimits:
    min_words: int = 20
    max_repeated_percent: int = 30
    #: The distances below count for documents of at least so many words.
    min_words_for_distance: int = 50
    #: Limit of the two distances' sum, after taking off what chance alone
    #: adds to the histograms of so many words: ``chance / sqrt(words)``.
    max_divergence: float = 0.4
    chance: float = 2.0


def _repeated_words(keys: Column) -> Column:
    """Words in windows of eight whose word sequence occurs twice or more.

    ``keys`` has a hash for each word.  Three rounds of pairing neighbours give
    a hash for each window.  Windows are sorted, with their positions, only in
    documents where some hash repeats.
    """
    def paired(a: Column, step: int) -> Column:
        return bind(a, lambda x: F.zip_with(x, F.slice(x, step + 1, F.size(x)),
                                            lambda p, q: F.xxhash64(p, q)))

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(ranked, lambda r: F.filter(F.transform(r, lambda x, k: F.when(
            (x.h == F.get(r, k - 1).h) | (x.h == F.get(r, k + 1).h), x.i)), lambda i: i.isNotNull()))
        return bind(F.sort_array(twice), lambda at: total(F.transform(
            at, lambda i, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(REPEAT_WINDOW))))))

    windows = bind(paired(paired(paired(keys, 1), 2), 4),
                   lambda h: F.slice(h, 1, F.greatest(F.size(h) - (REPEAT_WINDOW - 1), F.lit(0))))
    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w))
                .otherwise(F.lit(0).cast("long")))


def _histograms(df: DataFrame) -> DataFrame:
    """Add ``characters`` and ``common``: counts by class and by common word."""
    df = df.withColumn("rest0", F.array_join("words", ""))
    for k, pattern in enumerate(CHARACTER_CLASSES.values()):
        df = df.withColumn(f"rest{k + 1}", F.regexp_replace(f"rest{k}", pattern, ""))
    size = [F.length(f"rest{k}") for k in range(len(CHARACTER_CLASSES) + 1)]
    df = df.withColumn("characters", F.array(*[a - b for a, b in zip(size, size[1:])], size[-1]))
    known = F.filter(F.transform("words", lambda w: F.lower(w)), lambda w: w.isin(*COMMON_WORDS))
    numbers = F.transform(known, lambda w: F.array_position(F.array(*map(F.lit, COMMON_WORDS)), w).cast("int"))
    # With each number once more, the distance between first places is the count plus one.
    every = range(1, len(COMMON_WORDS) + 2)
    df = df.withColumn("places", F.sort_array(F.concat(numbers, F.array(*map(F.lit, every)))))
    first = [F.array_position("places", k).cast("int") for k in every]
    df = df.withColumn("common", F.array(*[b - a - 1 for a, b in zip(first, first[1:])],
                                         F.size("words") - F.size("places") + len(every)))
    return df.drop(*[f"rest{k}" for k in range(1, len(CHARACTER_CLASSES) + 1)], "places")


def _features(docs: DataFrame, text: str, lang: str) -> DataFrame:
    language = F.col(f"_row.{lang}").cast("string") if lang in docs.columns else F.lit(None).cast("string")
    return _histograms(pack(docs, text).withColumn("lang", language).withColumn("words", words(F.col("text"))))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Histograms summed over all documents of a language: ``lang``, ``characters``, ``common``.

    One row for every language, and one for all documents together, whose
    language is null: documents without a language are held against it.
    """
    split = len(CHARACTER_CLASSES) + 1
    sums = {f"characters{k}": F.sum(F.col("characters")[k]) for k in range(split)}
    sums |= {f"common{k}": F.sum(F.col("common")[k]) for k in range(len(COMMON_WORDS) + 1)}
    names = list(sums)
    by_language = (_features(docs, text, lang).groupBy("lang")
                   .agg(*[c.alias(n) for n, c in sums.items()]))
    # Stored as a table, its size tells Spark whether to broadcast it.
    by_language = write_out(by_language, "languages")
    everything = by_language.agg(*[F.sum(n).alias(n) for n in names]).withColumn("lang", F.lit(None).cast("string"))
    return by_language.where("lang is not null").select("lang", *names).unionByName(everything).select(
        "lang", F.array(*names[:split]).alias("characters"), F.array(*names[split:]).alias("common"))


def _distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms; 0 where either is empty."""
    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))

    def divergence(n: Column, m: Column) -> Column:
        terms = F.zip_with(counts, reference, lambda a, b: bind(F.struct((a / n).alias("p"), (b / m).alias("q")),
                           lambda x: (part(x.p, (x.p + x.q) / 2) + part(x.q, (x.p + x.q) / 2)) / 2))
        return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))

    return bind(F.struct(total(counts).alias("n"), total(reference).alias("m")),
                lambda t: F.when((t.n > 0) & (t.m > 0), divergence(t.n, t.m)).otherwise(F.lit(0.0)))


def score_quality(docs: DataFrame, limits: QualityLimits = QualityLimits(),
                  text: str = "text", lang: str = "lang") -> DataFrame:
    """Every input row with its counts, distances and verdict.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``,
    ``character_distance``, ``word_distance``, ``base_failed`` (too short or
    too repetitive) and ``kept``.  A null text counts as empty and is rejected
    as too short.  Repeated rows get the same verdict; an empty table gives an
    empty result.  Input columns with a result's name are replaced.
    """
    references = language_references(docs, text, lang)
    own = references.where("lang is not null").select(
        "lang", F.col("characters").alias("own_characters"), F.col("common").alias("own_common"))
    # One row: what documents without a language are held against.
    rest = references.where("lang is null").select("characters", "common").first()
    whole = {name: F.array(*[F.lit(x or 0).cast("long") for x in rest[name]]) for name in ("characters", "common")}

    df = _features(docs, text, lang).join(own, "lang", "left")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(NOT_GAP))
    df = df.select(
        ROW,
        F.size("words").cast("long").alias("n_words"),
        F.length("rest0").cast("long").alias("word_chars"),
        (F.length("rest0") - F.length(F.regexp_replace("rest0", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.transform("words", lambda w: F.xxhash64(w))).alias("n_repeat_words"),
        _distance(F.col("characters"), F.coalesce("own_characters", whole["characters"])).alias("character_distance"),
        _distance(F.col("common"), F.coalesce("own_common", whole["common"])).alias("word_distance"))
    failed = ((F.col("n_words") < limits.min_words)
              | (100 * F.col("n_repeat_words") > limits.max_repeated_percent * F.col("n_words")))
    far = ((F.col("n_words") >= limits.min_words_for_distance)
           & (F.col("character_distance") + F.col("word_distance") - limits.chance / F.sqrt("n_words")
              > limits.max_divergence))
    results = {c: F.col(c) for c in df.columns if c != ROW}
    return unpack(df, docs.columns, results | {"base_failed": failed, "kept": ~failed & ~far})


def keep_good(docs: DataFrame, limits: QualityLimits = QualityLimits(),
              text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that pass, with the columns they came with."""
    marked = score_quality(docs.select(F.struct(*docs.columns).alias("document"), docs[text].alias("text"),
                                       (docs[lang] if lang in docs.columns else F.lit(None)).alias("lang")), limits)
    return marked.where("kept").select("document.*")
