"""One running job over the PDU topics: pairs, stored transactions and alerts.

Each micro-batch patches the transaction table (see `request_store`), publishes the
latency of every pair it completed or changed, and raises an alert for each slow one
and for each burst of slow ones, in the batch that brings the last response needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdulens import schemas as S
from pdulens.operators.alerts import CHUNK_US, SLOW_MS, burst_fires, threshold_alerts
from pdulens.streaming.common import run_stream
from pdulens.streaming.request_store import KEY, RequestStore, pdu_events, requests_with_responses
from pdulens.streaming.topic_streams import alert_topic_records, announce_bursts


def slow_pairs(transactions: DataFrame, threshold: float = SLOW_MS) -> DataFrame:
    """Transactions strictly slower than the threshold, with alert_time, when their response came."""
    return transactions.filter(F.col("latency_ms") > threshold).select(
        *KEY, "submit_time", F.col("submit_resp_time").alias("alert_time"), "latency_ms")


def pair_alerts(transactions: DataFrame, threshold: float = SLOW_MS) -> DataFrame:
    """`slow_pairs` and whether each completes a burst: five within 60 s, then the count restarts."""
    slow = slow_pairs(transactions, threshold)
    fired = burst_fires(slow, "alert_time", KEY).select(*KEY, F.lit(True).alias("burst"))
    return slow.join(fired, KEY, "left").select(*slow.columns, F.coalesce("burst", F.lit(False)).alias("burst"))


def latency_topic_records(transactions: DataFrame) -> DataFrame:
    """Answered transactions as records of the latency topic."""
    value = F.to_json(F.struct(F.col("sequence_number").cast("string").alias("sequence_number"), F.col("latency_ms").alias("latency")))
    return transactions.filter(F.col("latency_ms").isNotNull()).select(F.lit(S.LATENCY_TOPIC).alias("topic"), value.alias("value"))


def _burst_records(slow: DataFrame) -> DataFrame:
    """Slow pairs in the shape of topic records, a request's type and number standing for partition and offset."""
    return slow.select(F.array_position(F.lit(sorted(S.REQUEST_TYPES)), F.col("message_type")).cast("int").alias("partition"),
                       F.col("sequence_number").alias("offset"), "sequence_number", "latency_ms", "alert_time")


def run_pair_alerts(records: DataFrame, work: str, checkpoint: str, publish_format: str = "parquet", publish_options: dict | None = None,
                    threshold: float = SLOW_MS, window_ms: float = 60_000.0, trigger: dict | None = None, compact_every: int = 50):
    """Pairs requests with responses as they arrive, keeps the transaction table and alerts.

    Latencies and alerts go to their topics; with the parquet format, to `{work}/published`.
    Alerts (timestamp, alert_message) are also appended to `{work}/alert_rows`.  Both are
    written per batch, so a batch repeated after a stop replaces its own and nothing is lost
    or doubled; a broker gets the records of such a batch twice.  A late record may change a
    pair after its alert: what was announced stays, and `pair_alerts` over the table is exact.
    """
    spark, options = records.sparkSession, publish_options or {}
    store = RequestStore(spark, work, compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = store.add(batch, batch_id, window_ms)
        slow = slow_pairs(changes, threshold)
        alerts = threshold_alerts(slow, "latency_ms", threshold)
        published = latency_topic_records(changes).union(alert_topic_records(alerts))
        if publish_format == "parquet":
            published.write.mode("overwrite").parquet(f"{work}/published/batch_id={batch_id}")
        else:
            published.write.format(publish_format).options(**options).save()
        alerts.select(F.col("alert_time").alias("timestamp"), "alert_message").write.mode("overwrite").parquet(
            f"{work}/alert_rows/batch_id={batch_id}")
        # Chunks of all responses of slow or once slow pairs; a time chunk is hours long, so they are few.
        times = changes.filter(F.size("times") > F.when(F.col("latency_ms") > threshold, 0).otherwise(1)).select(F.explode("times").alias("ms"))
        touched = [r[0] for r in times.select(F.floor(F.col("ms") * 1000 / CHUNK_US)).distinct().collect()]
        if touched:
            near = F.floor(F.unix_micros("alert_time") / CHUNK_US).isin(sorted({c + k for c in touched for k in (-1, 0, 1)}))
            announce_bursts(spark, f"{work}/bursts", touched, _burst_records(slow_pairs(store.transactions(), threshold).filter(near)),
                            publish_format, options)
        store.compact(batch_id)

    w = requests_with_responses(pdu_events(records)).writeStream.outputMode("update").foreachBatch(write)
    return run_stream(w, checkpoint, trigger)


def current_pair_alerts(spark: SparkSession, work: str) -> DataFrame:
    """The alerts of all records received so far, exact in whatever order they came."""
    return pair_alerts(RequestStore(spark, work).transactions())
