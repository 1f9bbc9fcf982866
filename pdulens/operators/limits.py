"""Submits per gateway against configured throughput limits that change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdulens.functions.timefuncs import minute_of, second_of
from pdulens.operators.asof import with_latest_mark


def gateway_throughput_limits(tx: DataFrame, limits: DataFrame) -> DataFrame:
    """Per gateway and minute with submits: their number, the limit in force when the minute starts, and the
    seconds with more submits than it allows.

    limits has a row per change (limit_id, gateway_ip, effective_from, max_per_second).  Of changes
    for the same moment the last entered counts.  No limit, or a NULL one, is never exceeded.
    """
    seconds = (tx.filter((F.col("message_type") == "Submit_SM") & F.col("submit_time").isNotNull())
               .groupBy(F.col("dest_ip").alias("gateway"), second_of("submit_time").alias("second")).agg(F.count(F.lit(1)).alias("n")))
    # At most sixty seconds come together in a minute.
    minutes = seconds.groupBy("gateway", minute_of("second").alias("minute")).agg(
        F.sum("n").alias("submit_count"), F.sort_array(F.collect_list(F.struct("second", "n"))).alias("seconds"))
    changes = limits.groupBy(F.col("gateway_ip").alias("gateway"), "effective_from").agg(
        F.max_by(F.struct("max_per_second"), "limit_id").alias("_l")).select("gateway", "effective_from", "_l.max_per_second")
    limited = with_latest_mark(minutes, "minute", changes, "effective_from", ["gateway"], "limit")
    limit = F.col("limit.max_per_second")
    over = F.filter("seconds", lambda s: F.coalesce(s["n"] > limit, F.lit(False)))
    return limited.select("gateway", "minute", "submit_count", limit.alias("limit_per_second"),
                          F.transform(over, lambda s: s["second"]).alias("exceeded_seconds"))


GATEWAY_THROUGHPUT_LIMITS_SQL = """
WITH _s AS (
  SELECT dest_ip AS gateway, date_trunc('second', submit_time) AS second, count(*) AS n
  FROM transaction_rows WHERE message_type = 'Submit_SM' AND submit_time IS NOT NULL GROUP BY ALL
), _m AS (SELECT DISTINCT gateway, date_trunc('minute', second) AS minute FROM _s),
_l AS (
  SELECT gateway, minute, (SELECT arg_max({'v': max_per_second}, (effective_from, limit_id)) FROM throughput_limits
                           WHERE gateway_ip = gateway AND effective_from <= minute).v AS limit_per_second
  FROM _m
)
SELECT gateway, minute, CAST(sum(n) AS BIGINT) AS submit_count, limit_per_second,
       coalesce(list(second ORDER BY second) FILTER (WHERE n > limit_per_second), []) AS exceeded_seconds
FROM _l JOIN _s USING (gateway) WHERE date_trunc('minute', second) = minute
GROUP BY gateway, minute, limit_per_second
"""
