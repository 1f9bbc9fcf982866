"""Search of texts for credentials, led by an inverted index of trigrams.

Each rule is a regular expression.  What a match must contain gives a Boolean query
over trigrams; intersecting their postings leaves candidates, on which alone the
expression runs.  A rule without such trigrams runs on every text.  All steps on the
texts are DataFrame functions.
"""

from __future__ import annotations

from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pdulens.llm.tables import small_side, stored

#: kind: (expression, group whose length counts, its least length); the first three are always reported by count.
RULES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    "code_host": (r"gh[opsru]_[A-Za-z0-9]{36,}", 0, 0),
    "chat": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 0),
    "web_token": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0),
}


def _strings(item) -> set[str] | None:
    """All strings that part of an expression matches, if they are few."""
    kind, value = item
    if kind is sre.LITERAL:
        return {chr(value).lower()}
    if kind is sre.IN and len(value) <= 8 and all(k is sre.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is sre.SUBPATTERN:
        return _joined(value[3])
    if kind is sre.BRANCH:
        parts = [_joined(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is sre.MAX_REPEAT and value[1] is not sre.MAXREPEAT and value[1] <= 1:
        inner = _joined(value[2])
        return inner and inner | ({""} if value[0] == 0 else set())
    return None


def _joined(items) -> set[str] | None:
    found = {""}
    for item in items:
        part = _strings(item)
        if part is None or len(found) * len(part) > 32:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigram_query(expression: str) -> list[list[set[str]]]:
    """What every match contains: all of the list's terms; of a term, one alternative; of that, all its trigrams."""
    query: list = []

    def end(run: set[str]) -> set[str]:
        if run and min(map(len, run)) >= 3:
            query.append([{s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(run)])
        return {""}

    run = {""}
    for item in _parser.parse(expression):
        part = _strings(item)
        if part is None:
            run = end(run)
        elif len(run) * len(part) > 32:
            end(run)
            run = part
        else:
            run = {a + b for a in run for b in part}
    end(run)
    return query


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for each of these trigrams that a text contains in any case."""
    # The lower-case text is computed once, outside the function that every trigram is tried with.
    found = F.transform(F.array(F.lower("text")),
                        lambda low: F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(low, t)))[0]
    return docs.select("doc_id", F.explode(found).alias("trigram"))


def candidates(docs: DataFrame, rules: dict = RULES) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document satisfies, for documents with any."""
    queries = {kind: q for kind, (expression, _, _) in rules.items() if (q := trigram_query(expression))}
    trigrams = sorted({t for q in queries.values() for term in q for option in term for t in option})
    bit = {t: i for i, t in enumerate(trigrams)}
    if len(bit) > 64 * 8:
        raise ValueError("Rules need more than 512 trigrams: search with fewer rules at a time")
    words = range(-(-len(bit) // 62))
    found = (postings(docs, trigrams)
             .withColumn("bit", F.array_position(F.array(*map(F.lit, trigrams)), F.col("trigram")) - 1)
             .groupBy("doc_id").agg(*(F.bit_or(F.when(F.floor(F.col("bit") / 62) == w, F.expr(
                 "shiftleft(1L, CAST(bit % 62 AS INT))")).otherwise(F.lit(0).cast("long"))).alias(f"w{w}") for w in words)))

    def holds(option: set[str]) -> Column:
        test = F.lit(True)
        for w in words:
            mask = sum(1 << (bit[t] % 62) for t in option if bit[t] // 62 == w)
            if mask:
                test &= F.col(f"w{w}").bitwiseAND(F.lit(mask)) == mask
        return test

    def met(query: list) -> Column:
        test = F.lit(True)
        for term in query:
            one = F.lit(False)
            for option in term:
                one |= holds(option)
            test &= one
        return test

    kinds = F.array_compact(F.array(*(F.when(met(q), F.lit(kind)) for kind, q in queries.items())))
    return found.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, number: int, kind: str, expression: str, group: int, least: int) -> Column:
    """Matches as (start, number, kind, end) in code points, end exclusive."""
    matches = F.arrays_zip(F.split(text, expression, -1).alias("gap"), F.regexp_extract_all(text, F.lit(expression), F.lit(0)).alias("all"),
                           F.regexp_extract_all(text, F.lit(expression), F.lit(group)).alias("part"))
    empty = F.array().cast("array<struct<start: int, number: int, kind: string, end: int>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def add(a: Column, m: Column) -> Column:
        s = a["at"] + F.length(m["gap"])
        e = s + F.coalesce(F.length(m["all"]), F.lit(0))
        span = F.struct(s.alias("start"), F.lit(number).alias("number"), F.lit(kind).alias("kind"), e.alias("end"))
        return F.struct(e.alias("at"), F.when(F.length(m["part"]) >= least, F.array_append(a["found"], span))
                        .otherwise(a["found"]).alias("found"))

    return F.when(F.rlike(text, F.lit(expression)), F.aggregate(matches, start, add, lambda a: a["found"])).otherwise(empty)


def find_secrets(docs: DataFrame, rules: dict = RULES) -> DataFrame:
    """(doc_id, spans) of every document: its matches as (start, number, kind, end), in order of start.

    Matches of one rule do not overlap; positions count code points.  A null text counts
    as empty.  Repeated ids are searched each for itself.
    """
    found = small_side(stored(candidates(docs, rules), "secret_candidates")).withColumnRenamed("doc_id", "_id")
    text, parts = F.coalesce("text", F.lit("")), []
    for number, (kind, (expression, group, least)) in enumerate(rules.items()):
        spans = _spans(text, number, kind, expression, group, least)
        if trigram_query(expression):
            spans = F.when(F.array_contains("kinds", kind), spans)
        parts.append(F.coalesce(spans, F.array().cast("array<struct<start: int, number: int, kind: string, end: int>>")))
    joined = docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return joined.select("doc_id", F.sort_array(F.concat(*parts)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of assigned secrets, access keys and long hexadecimal keys, a digest of these
    spans, and all spans as text, kind:start:end with commas between."""
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(as_text(F.filter("spans", lambda s: s["number"] < 3)), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"))
