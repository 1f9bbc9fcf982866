"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdulens.llm.tables import stored


def _with_least(links: DataFrame) -> DataFrame:
    """(a, b, least): each link with the smallest b of its a; the counts behind it need no whole group in one place."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "of")
    return links.join(least, F.col("a") == F.col("of")).select("a", "b", "least")


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id."""
    return links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): every id that occurs in the links (a, b), with the smallest id it is linked to,
    directly or through others.

    Each round moves an id's larger neighbours, then its smaller ones, to the smallest
    of them, until every id has one link, to its component's smallest.  The number of
    links never grows, and rounds grow with the logarithm of the longest chain.
    """
    links = stored(_downward(links), "component_links")
    while True:
        ends = links.selectExpr("a AS id", "1 AS up", "0 AS down").union(links.selectExpr("b", "0", "1"))
        if not ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").limit(1).count():
            return links.toDF("id", "component").union(links.select("b", "b").distinct())
        both = _with_least(links.union(links.select("b", "a")))
        larger = _downward(both.where("b > a").select("b", F.least("a", "least")))
        smaller = _with_least(larger)
        links = stored(_downward(smaller.select("b", "least").union(smaller.select("a", "least"))), "component_links")
