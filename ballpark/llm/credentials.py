"""Secrets in texts, and credentials whose parts only together look like one.

Labelled secrets, access key ids and long hex strings are found by their form
alone.  A user name, a random-looking word or a server address proves nothing by
itself.  So these weaker parts are looked for too, but reported only where they
complete each other: a secret close to the name that it belongs to, and the addresses close
to both.  The parts must share a scope, a stretch of text without a blank line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.llm.disclosure import located
from ballpark.llm.expressions import pack, unpack
from ballpark.llm.storage import write_out

_IS = r"""["']?\x20*[:=]\x20*["']?"""
_LABEL = r"(?i:password|passwd|secret|token|api_?key)" + _IS
#: Secrets found by their form alone.
PATTERNS = {
    "assign": _LABEL + r"[A-Za-z0-9+/_.=-]++",
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+",
}
#: Parts that count only in company.
WEAK = {
    "identifier": r"(?<![A-Za-z0-9])(?i:user(?:_?name)?|login|account|client_?id|(?:access_?)?key_?id)" + _IS
                  + r"[A-Za-z0-9._@+-]{3,}+",
    "secret": r"(?<![A-Za-z0-9])(?i:pwd|pass(?:phrase)?|credentials?|(?:private|access)_?key)" + _IS + r"[^\s\"']{6,}+"
              r"|(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}+",
    "endpoint": r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*+://[^\s\"'<>]{3,}+"
                r"|(?<![A-Za-z0-9])(?i:host|server|endpoint)" + _IS + r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++(?::[0-9]++)?+",
}
_BREAK = r"\n[\x20\t\r]*+\n"
KINDS = (*PATTERNS, *WEAK)
SPAN = "array<struct<start:bigint,order:int,end:bigint,kind:string,value:string>>"


@dataclass(frozen=True)
class LinkLimits:
    #: Most characters between a secret and the parts that go with it.
    reach: int = 200


def _span(kind: Column, part: Column) -> Column:
    order = F.array_position(F.array(*map(F.lit, KINDS)), kind) - 1
    return F.struct(part.start.alias("start"), order.cast("int").alias("order"), part.end.alias("end"),
                    kind.alias("kind"), part.value.alias("value"))


def strong_spans(text: Column) -> Column:
    """Spans of the secrets found by form: (start, order, end, kind, value), by start, then kind."""
    def of(kind: str) -> Column:
        matches = located(text, PATTERNS[kind])
        if kind == "assign":
            matches = F.filter(matches, lambda m: F.length(F.regexp_replace(m.value, "^" + _LABEL, "")) >= 8)
        return F.transform(matches, lambda m: _span(F.lit(kind), m))

    return F.sort_array(F.concat(*map(of, PATTERNS)))


def _parts(texts: DataFrame) -> DataFrame:
    """Every part of a credential in texts (digest, text): its role, span and scope."""
    names, secrets = [PATTERNS["access"], WEAK["identifier"]], [PATTERNS["assign"], PATTERNS["hex"], WEAK["secret"]]
    anything = "|".join([_BREAK, *names, *secrets[:2], WEAK["endpoint"], secrets[2]])
    part = F.col("part.value")
    role = F.when(part.startswith("\n"), "break")
    for kind, patterns in (("identifier", names), ("secret", secrets[:2]), ("endpoint", [WEAK["endpoint"]])):
        role = role.when(part.rlike(f"^(?:{'|'.join(patterns)})"), kind)
    weak = ~part.rlike(f"^(?:{'|'.join(PATTERNS.values())})")
    found = texts.select("digest", F.explode(located(F.col("text"), anything)).alias("part"))
    found = found.select("digest", role.otherwise("secret").alias("role"), weak.alias("weak"), "part.*")
    scope = F.count(F.when(F.col("role") == "break", 1)).over(Window.partitionBy("digest").orderBy("start"))
    return found.withColumn("scope", scope).where("role <> 'break'")


def linked_parts(texts: DataFrame, limits: LinkLimits = LinkLimits()) -> DataFrame:
    """``digest`` and ``linked``, the weak spans of each text (digest, text) that complete a credential.

    Secrets meet the parts around them in an interval join: positions are cut
    into strips as long as the reach, and a secret looks into its own strip and those beside it.
    """
    parts = write_out(_parts(texts), "credential-parts")
    strip = F.floor(F.col("start") / limits.reach)
    secrets = parts.where("role = 'secret'").select(
        "digest", "scope", F.struct("start", "end", "value", "weak").alias("secret"),
        F.explode(F.sequence(F.floor((F.col("start") - 1) / limits.reach) - 1, F.floor(F.col("end") / limits.reach) + 1)).alias("strip"))
    # A long part may reach into later strips; its last characters count as well.
    others = parts.where("role <> 'secret'").select(
        "digest", "scope", F.struct("role", "start", "end", "value", "weak").alias("other"),
        F.explode(F.array_distinct(F.array(strip, F.floor(F.col("end") / limits.reach)))).alias("strip"))
    close = ((F.col("other.start") - F.col("secret.end") <= limits.reach)
             & (F.col("secret.start") - F.col("other.end") <= limits.reach))
    sets = (secrets.join(others, ["digest", "scope", "strip"]).where(close)
            .groupBy("digest", "secret").agg(F.collect_set("other").alias("others"))
            .where(F.exists("others", lambda o: o.role == "identifier")))
    weak = F.concat(F.transform(F.filter("others", lambda o: o.weak), lambda o: _span(o.role, o)),
                    F.when(F.col("secret.weak"), F.array(_span(F.lit("secret"), F.col("secret")))).otherwise(F.array().cast(SPAN)))
    return sets.select("digest", F.explode(weak).alias("span")).groupBy("digest").agg(F.collect_set("span").alias("linked"))


def find_secrets(docs: DataFrame, limits: LinkLimits = LinkLimits(), text: str = "text") -> DataFrame:
    """Every input row with ``secrets``: its spans, by start, then kind.

    A span has ``start`` and ``end`` (characters, end exclusive), ``order``, ``kind``
    and ``value``.  A null or empty text has no spans; repeated rows get equal ones; an
    empty table gives an empty result.  An input column named ``secrets`` is replaced.
    """
    # No credential without a name: few texts have one.
    named = F.col("text").rlike(f"{WEAK['identifier']}|{PATTERNS['access']}")
    found = (pack(docs, text).withColumn("strong", strong_spans(F.col("text")))
             .withColumn("digest", F.when(named, F.sha2("text", 256))))
    linked = write_out(linked_parts(found.where("digest IS NOT NULL").select("digest", "text").dropDuplicates(["digest"]), limits),
                       "linked-parts")
    found = found.join(linked, "digest", "left")
    spans = F.when(F.col("linked").isNull(), F.col("strong")).otherwise(F.sort_array(F.concat("strong", "linked")))
    return unpack(found, docs.columns, {"secrets": spans})


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of those found by form, and all spans."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("secrets", lambda s: s.order < len(PATTERNS))
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *map(count, PATTERNS), F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
