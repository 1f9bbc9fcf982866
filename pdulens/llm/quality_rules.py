"""Quality rules with thresholds that follow each language and source.

Measures of every text are taken once.  Quantile sketches of them, mergeable across
tasks, give each language and source its own limits, which replace fixed cutoffs.
All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pdulens.llm.tables import small_side, stored

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Per measure: how far above the upper quartile a text may lie at least, however alike its group's texts are.
MARGINS = {"symbols": 0.2, "capitals": 0.2, "duplicate_lines": 0.4, "repeats": 0.4, "word_length": 6.0}


def _repeated_words(words: Column) -> Column:
    """The number of words in three-word windows that occur more than once."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - 2),
                          lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)))

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            twin = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))
            return F.sort_array(F.transform(twin, lambda x: x["i"]))

        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(_let(ordered, places), start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])

    return F.when(F.size(words) < 4, 0).otherwise(
        _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def _let(value: Column, use) -> Column:
    """use(value), with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) and the counts of each text: n_words, word_chars, n_symbols, n_capitals, n_lines,
    n_dup_lines, n_repeat_words.  A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    without = lambda signs: F.length(text) - F.length(F.translate(text, signs, ""))
    return docs.select(
        "doc_id", "lang", "source",
        F.transform(F.array(F.struct(words.alias("words"), lines.alias("lines"))), lambda x: F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            F.size(x["lines"]).cast("long").alias("n_lines"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
            _repeated_words(x["words"]).cast("long").alias("n_repeat_words")))[0].alias("m"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"), without(CAPITALS).cast("long").alias("n_capitals"),
    ).select("doc_id", "lang", "source", "m.*", "word_chars", "n_symbols", "n_capitals")


def apply_quality_rules(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, spread: float = 4.0) -> DataFrame:
    """The counts of every document (doc_id, text, lang, source), with base_failed and kept.

    base_failed: under min_words words, or more than max_repeat_percent of them repeated.
    Other documents are kept unless a measure lies above its group's upper quartile by
    more than `spread` times the distance of the quartiles plus the measure's margin; the
    group is the document's language and source, null being a value of its own.
    """
    counts = stored(measure(docs), "quality_counts")
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    measures = {"symbols": share("n_symbols", "n_words"), "capitals": share("n_capitals", "word_chars"),
                "duplicate_lines": share("n_dup_lines", "n_lines"), "repeats": share("n_repeat_words", "n_words"),
                "word_length": share("word_chars", "n_words")}
    quartile = lambda m, q: F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double(measures[m]), F.lit(q))
    limits = counts.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
        *(((1 + spread) * quartile(m, 0.75) - spread * quartile(m, 0.25) + margin).alias(f"_{m}")
          for m, margin in MARGINS.items()))
    limits = small_side(stored(limits, "quality_limits"), 200_000)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    within = [value <= F.col(f"_{m}") for m, value in measures.items()]
    kept = ~failed
    for rule in within:
        kept &= rule
    return (counts.join(limits, counts["lang"].eqNullSafe(limits["_lang"]) & counts["source"].eqNullSafe(limits["_source"]), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), kept.alias("kept")))
