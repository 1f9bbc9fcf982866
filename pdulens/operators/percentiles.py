"""Exact continuous percentiles without gathering every distinct value in one task.

Spark's exact `percentile` aggregate merges a value->count map of every distinct
value into one final task, which does not hold for fine-grained latencies over
a very large table.  This plan selects the order statistics in two passes:

1. Count rows per coarse bucket (``floor(value / width)``).  The bucket table is
   bounded by the value range, not the row count; a running sum over it gives
   each bucket's rank range.
2. The ranks needed (two per percentile) fall into at most ``2 * len(ps)``
   buckets.  Only those buckets' rows are re-read and counted per exact value,
   and the needed order statistics are read off their running counts.

Continuous percentile: with sorted values x1..xn and h = 1 + (n - 1) p, the
result is x[floor(h)] + (h - floor(h)) * (x[floor(h) + 1] - x[floor(h)]).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, col: str, ps, names, bucket_width: float = 1.0) -> DataFrame:
    """One row with the exact percentiles of all rows; all NULL without any value."""
    return exact_percentiles_by(df, col, ps, names, [], bucket_width)


def exact_percentiles_by(df: DataFrame, col: str, ps, names, by: list[str],
                         bucket_width: float = 1.0) -> DataFrame:
    """Per group of `by`, exact continuous percentiles of `col` (NULLs ignored).

    The two passes run per group: bucket counts (bounded by
    groups x value range), a running count per group over its buckets, then only
    the rows of the at most 2 * len(ps) target buckets of each group are counted
    per exact value.  Groups with no value are absent from the result; a NULL
    group key is a group of its own.  Without `by`, all rows are one group.
    """
    v = df.select(*by, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    v = v.withColumn("_b", F.floor(F.col("_v") / bucket_width))
    buckets = v.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    wg = Window.partitionBy(*by).orderBy("_b")
    buckets = (buckets.withColumn("_cum", F.sum("_c").over(wg.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_n", F.sum("_c").over(Window.partitionBy(*by))))

    # Needed ranks (floor(h) and the next, capped at n) located in their buckets,
    # in one pass over the bucket table: a bucket holds rank r when
    # cum - c < r <= cum.  Ranks are kept relative to the bucket start.
    wanted = []
    for i, p in enumerate(ps):
        h = F.lit(1.0) + (F.col("_n") - 1) * F.lit(float(p))
        lo = F.floor(h).cast("long")
        for r in (lo, F.least(lo + 1, F.col("_n"))):
            wanted.append(F.struct(F.lit(i).alias("_i"), h.alias("_h"), r.alias("_r")))
    located = (buckets.select(*by, "_b", "_c", "_cum", F.explode(F.array(*wanted)).alias("_w"))
               .filter((F.col("_w._r") > F.col("_cum") - F.col("_c")) & (F.col("_w._r") <= F.col("_cum")))
               .select(*by, "_b", F.col("_w._i").alias("_i"), F.col("_w._h").alias("_h"),
                       F.col("_w._r").alias("_r"),
                       (F.col("_w._r") - (F.col("_cum") - F.col("_c"))).alias("_rb")))

    tk = located.select(*[F.col(c).alias("_k_" + c) for c in by], F.col("_b").alias("_k_b"))
    picked = v.join(tk, _keys_eq(v, tk, by) & (F.col("_b") == F.col("_k_b")), "left_semi")
    counted = picked.groupBy(*by, "_b", "_v").agg(F.count(F.lit(1)).alias("_vc"))
    wb = Window.partitionBy(*by, "_b").orderBy("_v")
    counted = counted.withColumn("_vcum", F.sum("_vc").over(wb.rowsBetween(Window.unboundedPreceding, 0)))

    ck = counted.select(*[F.col(c).alias("_k_" + c) for c in by], F.col("_b").alias("_k_b"), "_v", "_vc", "_vcum")
    stat = located.join(
        ck,
        _keys_eq(located, ck, by) & (F.col("_b") == F.col("_k_b"))
        & (F.col("_rb") > F.col("_vcum") - F.col("_vc")) & (F.col("_rb") <= F.col("_vcum")),
    ).select(*by, "_i", "_h", "_r", "_v")
    aggs = []
    for i in range(len(ps)):
        mine = F.col("_i") == i
        aggs += [F.max(F.when(mine, F.col("_h"))).alias(f"_h{i}"),
                 F.min_by(F.when(mine, F.col("_v")), F.when(mine, F.col("_r"))).alias(f"_lo{i}"),
                 F.max_by(F.when(mine, F.col("_v")), F.when(mine, F.col("_r"))).alias(f"_hi{i}")]
    g = stat.groupBy(*by).agg(*aggs)
    return g.select(*by, *[
        (F.col(f"_lo{i}") + (F.col(f"_h{i}") - F.floor(f"_h{i}")) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(n)
        for i, n in enumerate(names)])


def _keys_eq(left: DataFrame, right_prefixed: DataFrame, by: list[str]):
    """Null-safe equality of `by` columns with their ``_k_``-prefixed copies on the right."""
    cond = F.lit(True)
    for c in by:
        cond = cond & left[c].eqNullSafe(right_prefixed["_k_" + c])
    return cond


def join_by_keys(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """`left` left-joined with `right` on the `by` columns, NULL keys matching each other."""
    r = right.select(*[F.col(c).alias("_k_" + c) for c in by],
                     *[c for c in right.columns if c not in by])
    return left.join(r, _keys_eq(left, r, by), "left").drop(*["_k_" + c for c in by])
