"""Personal data in texts, and the words that give it away.

Four kinds of personal data are found by their form.  Beyond that, the corpus
tells which other words disclose a protected value: a word that stands beside
the same value in several different lines, and seldom anywhere else, lets a
reader infer the value after it was masked.  The measure is pointwise mutual
information in bits, as a share of the value's own information content: 1 means
that the word tells as much as the value itself.  Words beyond the threshold are
removed along with the values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.expressions import ROW, bind, pack, total, unpack
from ballpark.llm.storage import write_out

#: Patterns of the base kinds.  A match may start where the last one ended, or
#: where no longer run of the same characters precedes; the possessive runs
#: give the same matches as greedy ones, in time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}\p{N}]++"
DISCLOSING = "term"


@dataclass(frozen=True)
class DisclosureLimits:
    #: Different lines that must hold both the value and the word.
    min_lines: int = 3
    #: Mutual information as a share of the value's information content.
    max_share: float = 0.8


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, r"[^0-9]++", "")
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _running(values: Column, fold: Callable[[Column], Column]) -> Column:
    """``fold`` of all elements before each one, in blocks so that long arrays stay cheap."""
    block = 64

    def within(v: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(block))
        blocks = F.transform(starts, lambda s: fold(F.slice(v, s, F.lit(block))))
        return bind(blocks, lambda b: F.transform(v, lambda _, i: fold(F.concat(
            F.slice(b, F.lit(1), F.floor(i / block).cast("int")),
            F.slice(v, (F.floor(i / block) * block + 1).cast("int"), (i % block).cast("int"))))))

    return bind(F.transform(values, lambda x: x.cast("long")), within)


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as (value, start, end), in characters, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def places(m: Column) -> Column:
        gaps = F.split(text, pattern, -1)  # what lies before, between and after the matches
        steps = F.zip_with(m, F.slice(gaps, 1, F.size(m)), lambda x, g: F.length(x) + F.length(g))
        return F.zip_with(F.zip_with(m, _running(steps, total), lambda x, s: F.struct(x.alias("x"), s.alias("s"))),
                          F.slice(gaps, 1, F.size(m)), lambda x, g: F.struct(
            x.x.alias("value"), (x.s + F.length(g)).alias("start"), (x.s + F.length(g) + F.length(x.x)).alias("end")))

    empty = F.array().cast("array<struct<value:string,start:bigint,end:bigint>>")
    return bind(matches, lambda m: F.when(F.size(m) > 0, places(m)).otherwise(empty))


def _spans(matches: Column, order: int, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(m.start.alias("start"), F.lit(order).alias("order"),
                                                   m.end.alias("end"), F.lit(kind).alias("kind"),
                                                   m.value.alias("value")))


def base_spans(text: Column) -> Column:
    """Spans of the base kinds: (start, order, end, kind, value), by start, then kind."""
    def of(order: int, kind: str) -> Column:
        return _spans(F.filter(located(text, PATTERNS[kind]), lambda m: _valid(kind, m.value)), order, kind)

    return F.sort_array(F.concat(*[of(order, kind) for order, kind in enumerate(PATTERNS)]))


def disclosing_terms(docs: DataFrame, limits: DisclosureLimits = DisclosureLimits(),
                     text: str = "text") -> DataFrame:
    """(value, term) pairs whose term discloses the value.

    Counts are of lines over all documents.  Only values that stand in
    ``min_lines`` different lines have evidence to judge words by.
    """
    lines = docs.select(F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("line"))
    holding = (lines.where(F.col("line").rlike("[0-9]|@"))  # no kind does without
               .withColumn("values", F.array_distinct(F.transform(base_spans(F.col("line")), lambda s: s.value)))
               .where(F.size("values") > 0))
    # Copies of a line are one piece of evidence, but count as often as they occur.
    holding = (holding.groupBy("line").agg(F.count(F.lit(1)).alias("copies"), F.first("values").alias("values")))
    seen = holding.select("copies", F.xxhash64("line").alias("line"), F.explode("values").alias("value"),
                          _terms(F.col("line"), F.col("values")).alias("terms"))
    repeated = seen.groupBy("value").agg(F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("with_value"))
    repeated = repeated.where(F.col("lines") >= limits.min_lines)
    together = (seen.join(repeated.select("value"), "value").withColumn("term", F.explode("terms"))
                .groupBy("value", "term").agg(F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("with_both"))
                .where(F.col("lines") >= limits.min_lines).drop("lines"))
    frequency = (lines.select(F.explode(_terms(F.col("line"), F.array().cast("array<string>"))).alias("term"))
                 .groupBy("term").agg(F.count(F.lit(1)).alias("with_term")))
    n_lines = docs.agg(F.sum(F.size(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).cast("long"))).first()[0] or 1
    information = -F.log2(F.col("with_value") / n_lines)
    mutual = F.log2(F.col("with_both") * F.lit(float(n_lines)) / (F.col("with_value") * F.col("with_term")))
    return (together.join(repeated, "value").join(frequency, "term")
            .where(mutual >= limits.max_share * information).select("value", "term"))


def _terms(line: Column, values: Column) -> Column:
    """Different words of a line in lower case, without those inside its protected values."""
    inside = F.transform(F.flatten(F.transform(values, lambda v: F.regexp_extract_all(v, F.lit(TERM), F.lit(0)))),
                         lambda w: F.lower(w))
    return F.array_except(F.transform(F.regexp_extract_all(line, F.lit(TERM), F.lit(0)), lambda w: F.lower(w)), inside)


def find_personal_data(docs: DataFrame, limits: DisclosureLimits = DisclosureLimits(),
                       text: str = "text") -> DataFrame:
    """Every input row with ``personal_data``: its spans, by start, then kind.

    A span has ``start`` and ``end`` (characters, end exclusive), ``order`` and
    ``kind``: one of the base kinds, or ``term`` for a disclosing word.  A null
    or empty text has no spans; repeated rows get equal ones; an empty table
    gives an empty result.  An input column named ``personal_data`` is replaced.
    """
    found = pack(docs, text).withColumn("base", base_spans(F.col("text")))
    pairs = disclosing_terms(docs, limits, text)
    # Spans depend on the text alone, so the text's digest serves as its key.
    # Stored as a table, its size tells Spark whether to broadcast it.
    terms = write_out(found.where(F.size("base") > 0)
                      .select(F.md5("text").alias("digest"), F.explode(F.transform("base", lambda s: s.value)).alias("value"))
                      .distinct().join(pairs, "value").groupBy("digest").agg(F.collect_set("term").alias("terms")),
                      "disclosing-terms")
    found = found.withColumn("digest", F.md5("text")).join(terms, "digest", "left")
    disclosing = F.filter(located(F.col("text"), TERM), lambda m: F.array_contains("terms", F.lower(m.value)))
    more = _spans(disclosing, len(PATTERNS), DISCLOSING)
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", more)))
    return unpack(found, docs.columns, {"personal_data": spans})


def mask_personal_data(docs: DataFrame, limits: DisclosureLimits = DisclosureLimits(),
                       text: str = "text") -> DataFrame:
    """The documents, each run of overlapping spans replaced by its first span's kind in brackets."""
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("document"), docs[text].alias("text")), limits)

    def masked(spans: Column) -> Column:
        ends = _running(F.transform(spans, lambda s: s.end), lambda v: F.coalesce(F.array_max(v), F.lit(0).cast("long")))
        parts = F.zip_with(spans, ends, lambda s, e: F.when(s.start >= e, F.concat(
            F.substring(F.col("text"), (e + 1).cast("int"), (s.start - e).cast("int")),
            F.lit("["), s.kind, F.lit("]"))).otherwise(F.lit("")))
        last = F.array_max(F.transform(spans, lambda s: s.end))
        return F.concat(F.array_join(parts, ""), F.substring(F.col("text"), (last + 1).cast("int"), F.length("text")))

    clean = F.when(F.size("personal_data") > 0, masked(F.col("personal_data"))).otherwise(F.col("text"))
    columns = [clean.alias(c) if c == text else F.col(f"document.{c}").alias(c) for c in docs.columns]
    return found.select(*columns)
