"""Gap-based sessionization that does not put one key's history in one task.

A window partitioned by the key alone would sort every row of a hot key (say
one sender with a third of all traffic) in a single task.  Instead rows are
partitioned by (key, time bucket): gaps are measured inside a bucket, and the
bucket boundaries are stitched with a small per-bucket summary (first time,
last time, last session start), whose size depends on the time span covered,
not on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pdulens.functions.timefuncs import micros


def sessionize(df: DataFrame, keys: list[str], time_col: str, gap_us: int,
               bucket_us: int = 3_600_000_000, strict_gap: bool = True,
               tiebreak: list[str] | None = None) -> DataFrame:
    """Adds `session_start` (timestamp of the session's first row) to every row.

    A row opens a session when the previous row of its key (by `time_col`) is
    more than `gap_us` earlier (`strict_gap`), or at least `gap_us` earlier
    otherwise.  Rows with a NULL time are dropped.
    """
    tiebreak = tiebreak or []
    d = df.filter(F.col(time_col).isNotNull()).withColumn("_us", micros(time_col))
    d = d.withColumn("_bucket", F.floor(F.col("_us") / bucket_us))
    wb = Window.partitionBy(*keys, "_bucket").orderBy("_us", *tiebreak)
    d = d.withColumn("_prev_us", F.lag("_us").over(wb))

    # Per-bucket summary: first and last time; stitched per key across buckets.
    summary = d.groupBy(*keys, "_bucket").agg(F.min("_us").alias("_b_first"), F.max("_us").alias("_b_last"))
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.withColumn("_b_prev_last", F.lag("_b_last").over(wk))

    d = d.join(summary.select(*keys, "_bucket", "_b_prev_last", "_b_first"), [*keys, "_bucket"])
    prev = F.coalesce(F.col("_prev_us"), F.col("_b_prev_last"))
    gap = F.col("_us") - prev
    opens = prev.isNull() | ((gap > gap_us) if strict_gap else (gap >= gap_us))
    d = d.withColumn("_opens", opens)
    d = d.withColumn(
        "_start_in_bucket",
        # A range, so that of rows at the same time all see the one that opens the session.
        F.last(F.when(F.col("_opens"), F.col("_us")), ignorenulls=True).over(
            wb.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    # Last session start of each bucket, carried into later buckets of the key.
    starts = (
        d.filter(F.col("_opens")).groupBy(*keys, "_bucket").agg(F.max("_us").alias("_b_last_start"))
    )
    carry = summary.select(*keys, "_bucket").join(starts, [*keys, "_bucket"], "left")
    carry = carry.withColumn(
        "_carry_start",
        F.last("_b_last_start", ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1)),
    )
    d = d.join(carry.select(*keys, "_bucket", "_carry_start"), [*keys, "_bucket"])
    start_us = F.coalesce(F.col("_start_in_bucket"), F.col("_carry_start"))
    return d.withColumn("session_start", F.timestamp_micros(start_us)).drop(
        "_us", "_bucket", "_prev_us", "_b_prev_last", "_b_first", "_opens", "_start_in_bucket",
        "_carry_start")
