"""Streaming jobs over broker topics.

Offline, a topic is a folder of (topic, partition, offset, timestamp, key,
value) files; with a broker the same jobs take ``readStream.format("kafka")``
records.  Records delivered twice are dropped by (topic, partition, offset).
The copies are identical, so they are dropped last, from the few columns and
records that a job uses.  No watermark applies, so a record counts however late
it arrives; the state holds one key per record used.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pdulens import schemas as S
from pdulens.functions.jsonfields import is_json_object, parse_json_value, value_text
from pdulens.functions.timefuncs import from_epoch_ms
from pdulens.operators.alerts import (BURST_COUNT, SLOW_MS, burst_fires, chunk_entries, chunk_summaries,
                                      select_fires, simulate_chunks, threshold_alerts, with_chunks,
                                      with_context)
from pdulens.operators.topics import OFFSET_KEY, latency_events, packet_events, transaction_records
from pdulens.streaming.common import read_parquet_or_empty, run_stream


def deduplicated(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), for batch and streaming inputs alike."""
    return records.dropDuplicates(OFFSET_KEY)


# --- threshold alerts ----------------------------------------------------------------

def threshold_alert_records(records: DataFrame, threshold: float = SLOW_MS) -> DataFrame:
    return deduplicated(threshold_alerts(latency_events(records), "latency", threshold)).select(
        "partition", "offset", "sequence_number", "latency", "alert_message")


def run_threshold_alerts(records: DataFrame, out: str, checkpoint: str, threshold: float = SLOW_MS, trigger: dict | None = None):
    """Appends one alert per slow latency event to `out` (file sink: exactly once)."""
    w = threshold_alert_records(records, threshold).writeStream.format("parquet").option("path", out)
    return run_stream(w, checkpoint, trigger)


# --- document archive ----------------------------------------------------------------------

ARCHIVE_FIELDS = ("sequence_number STRING, command_id BIGINT, command_status BIGINT, "
                  "message_type STRING, submit_time_ms BIGINT, latency DOUBLE")
ARCHIVE_TOPICS = ("smpp-submit", "smpp-deliver", S.LATENCY_TOPIC)


def archive_documents(records: DataFrame) -> DataFrame:
    r = records.filter(F.col("topic").isin(*ARCHIVE_TOPICS)).filter(is_json_object(value_text("value")))
    return deduplicated(r.select("topic", "partition", "offset", F.to_date("timestamp").alias("day"),
                                 parse_json_value(ARCHIVE_FIELDS).alias("_j")).select(
        "topic", "partition", "offset", "day", "_j.*"))


def run_document_archive(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    w = archive_documents(records).writeStream.format("parquet").partitionBy("day").option("path", out)
    return run_stream(w, checkpoint, trigger)


# --- running transaction statistics -------------------------------------------------------------

STATS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("avg_latency", T.DoubleType()),
    T.StructField("max_latency", T.DoubleType()),
    T.StructField("min_latency", T.DoubleType()),
    T.StructField("above_avg_count", T.LongType()),
    T.StructField("below_avg_count", T.LongType()),
])


def transaction_latency_histogram(records: DataFrame) -> DataFrame:
    """Count per distinct recomputed latency (resp_time_ms - submit_time_ms)."""
    latency = (F.col("resp_time_ms") - F.col("submit_time_ms")).alias("latency")
    r = transaction_records(records).select(*OFFSET_KEY, latency).filter(F.col("latency").isNotNull())
    return deduplicated(r).groupBy("latency").count()


def stats_from_histogram(hist: DataFrame) -> DataFrame:
    """Mean, max, min and counts strictly above / below the mean, from (latency, count)."""
    totals = hist.agg(
        (F.sum(F.col("latency") * F.col("count")) / F.sum("count")).alias("avg_latency"),
        F.max("latency").alias("max_latency"), F.min("latency").alias("min_latency"))
    j = hist.crossJoin(F.broadcast(totals))
    counts = j.agg(
        F.coalesce(F.sum(F.when(F.col("latency") > F.col("avg_latency"), F.col("count"))), F.lit(0))
        .cast("long").alias("above_avg_count"),
        F.coalesce(F.sum(F.when(F.col("latency") < F.col("avg_latency"), F.col("count"))), F.lit(0))
        .cast("long").alias("below_avg_count"))
    return totals.crossJoin(counts)


def run_transaction_stats(records: DataFrame, stats_path: str, checkpoint: str,
                          sink_format: str = "parquet", sink_options: dict | None = None, trigger: dict | None = None):
    """Appends one statistics row per micro-batch (skipping a replayed batch id).

    The statistics table is a Parquet folder by default; with
    ``sink_format="jdbc"`` and connection options the rows go to a relational
    table instead (the batch-id check then reads that table).
    """
    spark = records.sparkSession
    sink_options = sink_options or {}

    def existing():
        if sink_format == "parquet":
            return read_parquet_or_empty(spark, stats_path, STATS_SCHEMA)
        return spark.read.format(sink_format).options(**sink_options).load()

    def write(batch: DataFrame, batch_id: int) -> None:
        if existing().filter(F.col("batch_id") == batch_id).limit(1).count():
            return
        # Read several times below; if it were not kept, the micro-batch would run anew each time.
        histogram = batch.localCheckpoint()
        row = stats_from_histogram(histogram).select(F.lit(batch_id).cast("long").alias("batch_id"), "*")
        if sink_format == "parquet":
            row.write.mode("append").parquet(stats_path)
        else:
            row.write.format(sink_format).options(**sink_options).mode("append").save()

    w = transaction_latency_histogram(records).writeStream.outputMode("complete").foreachBatch(write)
    return run_stream(w, checkpoint, trigger)


def latest_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    s = read_parquet_or_empty(spark, stats_path, STATS_SCHEMA)
    return s.orderBy(F.desc("batch_id")).limit(1).drop("batch_id")


# --- per-sequence latency across the three PDU topics ------------------------------------------

SPAN_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("sequence_number", T.StringType()),
    T.StructField("first_ms", T.DoubleType()),
    T.StructField("last_ms", T.DoubleType()),
])


def sequence_events(records: DataFrame) -> DataFrame:
    """(sequence_number text, ms, ts) of the three PDU topics; records delivered twice stay, as they change no group."""
    ev = packet_events(records).select("sequence_number", F.col("timestamp_ms").alias("ms"))
    return ev.filter(F.col("sequence_number").isNotNull() & F.col("ms").isNotNull()).withColumn("ts", from_epoch_ms("ms"))


def split_groups(times, gap_ms: float):
    """Sorted times split where consecutive times are more than `gap_ms` apart: [(first, last)]."""
    groups = []
    for t in times:
        if groups and t - groups[-1][1] <= gap_ms:
            groups[-1][1] = t
        else:
            groups.append([t, t])
    return groups


def sequence_groups(events: DataFrame, gap_ms: float = 60_000.0) -> DataFrame:
    """Per sequence-number text, groups of events separated by more than `gap_ms`, in batches and streams alike.

    A streaming aggregation keeps the distinct times of each sequence number, so a micro-batch
    touches only the sequence numbers that it brings events for, and gives all groups of
    these.  No time leaves the state, so a late event still joins its group.
    """
    times = events.groupBy("sequence_number").agg(F.sort_array(F.collect_set("ms")).alias("times"))
    first = F.filter("times", lambda t, i: (i == 0) | (t - F.get("times", i - 1) > gap_ms))
    last = F.filter("times", lambda t, i: (i == F.size("times") - 1) | (F.get("times", i + 1) - t > gap_ms))
    return times.select("sequence_number", F.inline(F.arrays_zip(first, last)).alias("first_ms", "last_ms"))


def run_sequence_latency(records: DataFrame, log_path: str, checkpoint: str, console: bool = False,
                         console_rows: int = 20, trigger: dict | None = None):
    """Logs every updated group per batch id; `current_groups` reads the latest groups."""
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.lit(batch_id).cast("long").alias("batch_id"), "sequence_number",
                            "first_ms", "last_ms")
        path = f"{log_path}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        if console:
            # A short sample of the batch on the console (standard error), as an operator's tail.
            sample = spark.read.schema(SPAN_LOG_SCHEMA).parquet(path).select("sequence_number", (F.col("last_ms") - F.col("first_ms")).alias("latency"))
            lines = [f"{r.sequence_number}\t{r.latency:.3f}" for r in sample.limit(console_rows).collect()]
            print(f"batch {batch_id}: sequence_number\tlatency_ms\n" + "\n".join(lines), file=sys.stderr)

    w = sequence_groups(sequence_events(records)).writeStream.outputMode("update").foreachBatch(write)
    return run_stream(w, checkpoint, trigger)


def current_groups(spark: SparkSession, log_path: str) -> DataFrame:
    """Latest groups: the last batch that logged a sequence number has all its groups."""
    log = read_parquet_or_empty(spark, log_path, SPAN_LOG_SCHEMA)
    newest = log.groupBy("sequence_number").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["sequence_number", "batch_id"]).select(
        "sequence_number", "first_ms", (F.col("last_ms") - F.col("first_ms")).alias("latency"))


# --- burst alerts over the transaction topic -----------------------------------------------------

SLOW_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("alert_time", T.TimestampType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("alert_time", T.TimestampType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("record_count", T.IntegerType()),
    T.StructField("alert_message", T.StringType()),
])


def slow_transaction_records(records: DataFrame, threshold: float = SLOW_MS) -> DataFrame:
    slow = transaction_records(records).filter((F.col("latency_ms") > threshold) & F.col("resp_time_ms").isNotNull())
    return deduplicated(slow).select(
        "partition", "offset", "sequence_number", "latency_ms", from_epoch_ms("resp_time_ms").alias("alert_time"))


def burst_alert_rows(slow: DataFrame) -> DataFrame:
    """The burst rule over slow records ordered by response time, sequence, partition, offset (batch)."""
    return _alert_columns(burst_fires(slow, "alert_time", ["sequence_number", "partition", "offset"]))


def alert_topic_records(alerts: DataFrame) -> DataFrame:
    """Alerts as `smpp_alerts` broker records: JSON with an epoch-ms timestamp and the message."""
    value = F.to_json(F.struct(F.unix_millis("alert_time").alias("timestamp"), "alert_message"))
    return alerts.select(F.lit(S.ALERT_TOPIC).alias("topic"), value.alias("value"))


def _alert_columns(fired: DataFrame) -> DataFrame:
    return fired.select(
        "partition", "offset", "alert_time", "sequence_number", "latency_ms",
        F.lit(5).alias("record_count"),
        F.format_string("Latency burst: 5 responses above %.0f ms within 60 s, last sequence %s (%.1f ms)",
                        F.lit(SLOW_MS), F.col("sequence_number").cast("string"), F.col("latency_ms"))
        .alias("alert_message"))


BURST_ORDER = ["sequence_number", "partition", "offset"]
_CHUNK_IDS = T.StructType([T.StructField("_chunk", T.LongType())])


def run_burst_alerts(records: DataFrame, work: str, checkpoint: str, publish_format: str = "parquet",
                     publish_options: dict | None = None, trigger: dict | None = None):
    """Burst alerts over the transaction topic, announced by the micro-batch that completes the burst.

    Each micro-batch logs its slow records by time chunk (and batch id, so a
    replay overwrites itself) and re-simulates only the chunks it touched and
    the chunks right after them.  Alerts not announced before are published and
    appended to `{work}/alerts`: each at least once, and again only after a crash
    between the two steps.  A late record may shift the count of later ones; what
    was announced then stays, and `current_burst_alerts` reads the exact alerts.
    """
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{work}/slow/batch_id={batch_id}"
        # Clustered by chunk first: one file per chunk and batch, not one per task and chunk.
        (with_chunks(batch, "alert_time").drop("_t").repartition("_chunk")
         .write.mode("overwrite").partitionBy("_chunk").parquet(path))
        written = spark.read.schema(T.StructType(SLOW_SCHEMA.fields + _CHUNK_IDS.fields)).parquet(path)
        touched = [r[0] for r in written.select("_chunk").distinct().collect()]
        if touched:
            logged = T.StructType([*SLOW_SCHEMA.fields, T.StructField("batch_id", T.LongType()), *_CHUNK_IDS.fields])
            slow = (spark.read.schema(logged).parquet(f"{work}/slow")
                    .filter(F.col("_chunk").isin(sorted({c + k for c in touched for k in (-1, 0, 1)}))))
            announce_bursts(spark, work, touched, slow.select(*SLOW_SCHEMA.fieldNames()), publish_format, publish_options or {})

    w = slow_transaction_records(records).writeStream.foreachBatch(write)
    return run_stream(w, checkpoint, trigger)


_EXITS = [T.StructField(f"_x{i}", T.IntegerType()) for i in range(BURST_COUNT)]


def _simulated(spark: SparkSession, work: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{work}/sim", T.StructType(
        [*SLOW_SCHEMA.fields, T.StructField("_t", T.LongType()), T.StructField("_mask", T.IntegerType()),
         T.StructField("_nth", T.LongType()), *_EXITS, *_CHUNK_IDS.fields]))


def _replace_chunks(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_chunk").parquet(path))


def _entry_states(exits: dict[int, list[int]]) -> dict[int, int]:
    """Each chunk's entry state, from the exit states of the chunks before it."""
    state, entries = 0, {}
    for chunk in sorted(exits):
        entries[chunk], state = state, exits[chunk][state]
    return entries


def announce_bursts(spark: SparkSession, work: str, touched: list[int], slow: DataFrame, publish_format: str,
                    publish_options: dict) -> None:
    """Publishes the bursts that came up in the touched chunks; slow has the records of these and their neighbours."""
    redo = sorted({c + k for c in touched for k in (0, 1)})
    chunks = with_context(with_chunks(slow, "alert_time")).filter(F.col("_chunk").isin(redo))
    _replace_chunks(simulate_chunks(chunks, BURST_ORDER), f"{work}/sim")

    # One row per chunk, so their number is bounded by the time span.
    summary = T.StructType([*_EXITS, *_CHUNK_IDS.fields])
    before = {r["_chunk"]: list(r)[:-1] for r in read_parquet_or_empty(spark, f"{work}/summary", summary).collect()}
    redone = chunk_summaries(_simulated(spark, work).filter(F.col("_chunk").isin(redo))).select(*summary.fieldNames()).collect()
    old, new = _entry_states(before), _entry_states(before | {r["_chunk"]: list(r)[:-1] for r in redone})
    changed = [(c, state) for c, state in new.items() if c in redo or old[c] != state]

    entries = spark.createDataFrame(changed, "_chunk long, _entry int")
    fired = select_fires(_simulated(spark, work).filter(F.col("_chunk").isin([c for c, _ in changed])), entries)
    known = read_parquet_or_empty(spark, f"{work}/alerts", ALERT_SCHEMA)
    stage = f"{work}/_new"
    (_alert_columns(fired).join(known.select("partition", "offset"), ["partition", "offset"], "left_anti")
     .write.mode("overwrite").parquet(stage))
    staged = spark.read.schema(ALERT_SCHEMA).parquet(stage)
    if not staged.isEmpty():
        # Published before they count as announced: after a crash in between they are published again, never lost.
        if publish_format == "kafka":
            alert_topic_records(staged).write.format("kafka").options(**publish_options).save()
        else:
            alert_topic_records(staged).write.mode("append").parquet(f"{work}/published")
        staged.write.mode("append").parquet(f"{work}/alerts")
    # Last, so that a batch replayed after a crash finds the same chunks changed.
    _replace_chunks(spark.createDataFrame(redone, summary), f"{work}/summary")


def current_burst_alerts(spark: SparkSession, work: str) -> DataFrame:
    """The alerts of all records received so far, exact in whatever order they came."""
    summaries = read_parquet_or_empty(spark, f"{work}/summary", T.StructType([*_EXITS, *_CHUNK_IDS.fields]))
    return _alert_columns(select_fires(_simulated(spark, work), chunk_entries(summaries)))
