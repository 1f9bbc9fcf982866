"""Removal of lines that a site repeats on many of its pages.

The frequency of a line is taken relative to its site: the share of the site's
distinct pages that contain it.  Lines above a boilerplate ratio are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pdulens.llm.tables import small_side, stored

BLANKS = " \t\r\x0b\x0c"


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.02,
                      min_pages: int = 5) -> DataFrame:
    """(site, lines): the hashes of each site's boilerplate lines.

    Exact copies of a page count as one page, so that a text stored many times does
    not look like boilerplate.  A site has at most (mean lines per page / ratio)
    such lines, and only these are gathered.  Pages are counted before the shuffle as
    far as possible, so a large site is no single task.
    """
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    keys = F.array_distinct(F.transform(lines, _line_key))
    pages = docs.where(F.col(text).isNotNull()).select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), keys.alias("keys"))
    total = small_side(stored(pages.groupBy("site").agg(F.count_distinct("page").alias("total")), "site_pages")
                       .withColumnRenamed("site", "of"))
    shared = (pages.select("site", "page", F.explode("keys").alias("line"))
              .groupBy("site", "line").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= min_pages))
    return (shared.join(total, F.col("site").eqNullSafe(F.col("of"))).where(F.col("pages") > ratio * F.col("total"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.02,
                           min_pages: int = 5) -> DataFrame:
    """The documents without their site's boilerplate lines, and n_dropped, the number of lines dropped.

    A line is boilerplate if more than `ratio` of the site's distinct pages, and at
    least `min_pages`, contain it; lines are compared without surrounding blanks.
    All of them go, however much of a text they fill; a text of nothing else becomes
    empty.  Pages that are exact copies count as one, so a text does not become
    boilerplate by being stored often.  Other lines, their order and blank lines stay as they are.  A null text stays null, null
    sites form one site, and an input column named n_dropped is replaced.
    """
    found = small_side(stored(boilerplate_lines(docs, site, text, ratio, min_pages), "boilerplate_lines")
                       .toDF("_bp_site", "_bp_lines"), 100_000)
    all_lines = F.split(text, "\n")
    kept = F.filter(all_lines, lambda x: ~F.array_contains("_bp_lines", _line_key(x)))
    joined = (docs.join(found, docs[site].eqNullSafe(found["_bp_site"]), "left")
              .withColumn("_bp_kept", F.when(F.col("_bp_lines").isNotNull(), kept))
              .withColumn("_bp_text", F.array_join("_bp_kept", "\n")))
    dropped = F.coalesce(F.size(all_lines) - F.size("_bp_kept"), F.lit(0))
    return (joined.withColumn("n_dropped", F.when(F.col("_bp_kept").isNotNull(), dropped).otherwise(0))
            .withColumn(text, F.when(F.col("n_dropped") > 0, F.col("_bp_text")).otherwise(F.col(text)))
            .drop("_bp_site", "_bp_lines", "_bp_kept", "_bp_text"))
