"""As-of joins: each row with the latest of some dated marks, without one task holding a key's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pdulens.functions.timefuncs import micros


def with_latest_mark(rows: DataFrame, time_col: str, marks: DataFrame, mark_time: str, keys: list[str], name: str,
                     slot_us: int = 86_400_000_000) -> DataFrame:
    """Adds `name`: the other columns of the latest mark of the row's keys at or before its time, or NULL.

    Marks have one row per keys and mark_time.  Rows meet marks within a time slot; what
    a slot needs from earlier ones is one mark, carried over a summary of one row per slot.
    """
    mark = F.struct(*[c for c in marks.columns if c not in [*keys, mark_time]])
    seen = marks.select(*keys, micros(mark_time).alias("_us"), mark.alias("_mark"))
    both = (rows.select(*keys, micros(time_col).alias("_us"), F.struct(*rows.columns).alias("_row"))
            .unionByName(seen, allowMissingColumns=True).withColumn("_slot", F.floor(F.col("_us") / slot_us)))
    slots = [*keys, "_slot"]
    carried = both.groupBy(*slots).agg(F.max_by("_mark", F.when(F.col("_mark").isNotNull(), F.col("_us"))).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select(*slots, F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    # At equal times marks come first.
    so_far = Window.partitionBy(*slots).orderBy("_us", F.col("_mark").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (both.withColumn("_found", F.last("_mark", ignorenulls=True).over(so_far)).filter(F.col("_row").isNotNull())
             .join(carried, slots, "left"))
    return found.select("_row.*", F.coalesce("_found", "_carried").alias(name))
