"""Incidents: stored alerts that follow each other closely, and the slow traffic behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdulens.operators.alerts import SLOW_MS
from pdulens.operators.asof import with_latest_mark
from pdulens.operators.reports import gateway_col
from pdulens.operators.sessions import sessionize

GAP_S = 60


def alert_incidents(alerts: DataFrame, tx: DataFrame, threshold: float = SLOW_MS) -> DataFrame:
    """One row per incident with its span, its alerts and its slow transactions.

    An alert a minute or more after the one before starts a new incident.  A transaction slower than the
    threshold belongs to the incident whose span, widened by a minute at its start, holds its response time.
    These spans never overlap, so the latest one begun by then is the only one it can belong to.
    """
    gap = F.expr(f"INTERVAL {GAP_S} SECONDS")
    incidents = (sessionize(alerts.select("timestamp"), [], "timestamp", GAP_S * 1_000_000, strict_gap=False)
                 .groupBy(F.col("session_start").alias("incident_start"))
                 .agg(F.max("timestamp").alias("incident_end"), F.count(F.lit(1)).alias("alert_count")))
    # "Later than" the widened start: at or after the next microsecond.
    spans = incidents.select("incident_start", "incident_end",
                             (F.col("incident_start") - gap + F.expr("INTERVAL 0.000001 SECONDS")).alias("since"))
    slow = tx.filter((F.col("latency_ms") > threshold) & F.col("submit_resp_time").isNotNull()).select(
        "latency_ms", "submit_resp_time", gateway_col().alias("gateway"))
    hit = (with_latest_mark(slow, "submit_resp_time", spans, "since", [], "incident")
           .filter(F.col("submit_resp_time") <= F.col("incident.incident_end")))
    by_gateway = hit.groupBy("incident.incident_start", "gateway").agg(F.count(F.lit(1)).alias("n"), F.max("latency_ms").alias("latency"))
    traffic = by_gateway.groupBy("incident_start").agg(
        F.sum("n").alias("slow_count"), F.max("latency").alias("max_latency"), F.min_by("gateway", F.struct(-F.col("n"), "gateway")).alias("top_gateway"))
    return incidents.join(traffic, "incident_start", "left").select(
        "incident_start", "incident_end", "alert_count", F.coalesce("slow_count", F.lit(0)).alias("slow_count"), "max_latency", "top_gateway")


ALERT_INCIDENT_REPORT_SQL = """
WITH _g AS (
  SELECT timestamp, lag(timestamp) OVER (ORDER BY timestamp) AS before FROM alert_rows
), _n AS (
  SELECT timestamp, count(*) FILTER (WHERE before IS NULL OR timestamp - before >= INTERVAL 60 SECOND)
                    OVER (ORDER BY timestamp) AS id FROM _g
), _i AS (
  SELECT min(timestamp) AS incident_start, max(timestamp) AS incident_end, count(*) AS alert_count FROM _n GROUP BY id
), _t AS (
  SELECT i.incident_start, latency_ms, CASE message_type WHEN 'Submit_SM' THEN dest_ip ELSE source_ip END AS gateway
  FROM _i i JOIN transaction_rows t ON t.latency_ms > 500
   AND t.submit_resp_time > i.incident_start - INTERVAL 60 SECOND AND t.submit_resp_time <= i.incident_end
), _c AS (
  SELECT incident_start, gateway, count(*) AS n, max(latency_ms) AS latency FROM _t GROUP BY ALL
)
SELECT i.*, CAST(coalesce(sum(n), 0) AS BIGINT) AS slow_count, max(latency) AS max_latency,
       arg_min(gateway, (-n, gateway)) AS top_gateway
FROM _i i LEFT JOIN _c USING (incident_start) GROUP BY ALL
"""
