"""Streaming jobs over the transaction table and capture files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdulens.functions.timefuncs import minute_of, utc_day
from pdulens.operators.capture import capture_pdus
from pdulens.sources import pcap
from pdulens.streaming.common import read_parquet_or_empty, run_stream


def minute_latency(tx: DataFrame) -> DataFrame:
    return (tx.filter(F.col("latency_ms").isNotNull() & F.col("submit_time").isNotNull())
            .groupBy(minute_of("submit_time").alias("minute"))
            .agg(F.avg("latency_ms").alias("avg_latency"), F.max("latency_ms").alias("max_latency")))


def run_latency_per_minute(tx_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Keeps `{out}` equal to the per-minute mean latency of every row seen so far.

    No watermark: a row arriving days late still updates its minute.  The state
    is one (sum, count) pair per minute, so it grows with the time span only.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("minute", "avg_latency").write.mode("overwrite").parquet(out)

    w = minute_latency(tx_stream).writeStream.outputMode("complete").foreachBatch(write)
    return run_stream(w, checkpoint, trigger)


def run_max_latency_rule(tx_stream: DataFrame, out: str, events: str, checkpoint: str,
                         threshold: float = 500.0, trigger: dict | None = None):
    """Keeps `{out}` as the minutes whose max latency is above the threshold, and appends each
    minute to `{events}` the first time it crosses."""
    spark = tx_stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        # Stored first and read again: every use of the batch itself would run it anew.
        batch.filter(F.col("max_latency") > threshold).select("minute", "max_latency").write.mode("overwrite").parquet(out)
        hot = spark.read.schema("minute timestamp, max_latency double").parquet(out)
        seen = read_parquet_or_empty(spark, events, "minute timestamp, max_latency double, batch_id long")
        first = hot.join(seen.select("minute"), "minute", "left_anti").withColumn(
            "batch_id", F.lit(batch_id).cast("long"))
        first.write.mode("append").parquet(events)

    w = minute_latency(tx_stream).writeStream.outputMode("complete").foreachBatch(write)
    return run_stream(w, checkpoint, trigger)


def run_capture_ingest(files_stream: DataFrame, out: str, rejected: str, checkpoint: str,
                       port: int | None = 2775, trigger: dict | None = None):
    """Decodes capture files as they arrive into the day-partitioned PDU table (file sink)."""
    pdus = capture_pdus(files_stream, port).withColumn("day", utc_day("event_time"))
    q1 = run_stream(
        pdus.writeStream.format("parquet").partitionBy("day").option("path", out), checkpoint + "/pdus", trigger)
    summary = files_stream.select("path", "content").mapInPandas(pcap.summary_batches, pcap.SUMMARY_SCHEMA)
    bad = summary.filter((F.col("format") != "pcap") | F.col("truncated"))
    q2 = run_stream(bad.writeStream.format("parquet").option("path", rejected), checkpoint + "/rejected", trigger)
    return q1, q2
