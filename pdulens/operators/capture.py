"""Capture-file jobs: framing, decoding, summaries and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdulens import schemas as S
from pdulens.functions.timefuncs import epoch_ms_truncated
from pdulens.operators.decode import decoded_pdus, port_filter
from pdulens.sources import pcap


def frame_packets(files: DataFrame) -> DataFrame:
    """Packet rows (the `packets` schema) of capture files given as (path, content)."""
    return files.select("path", "content").mapInPandas(pcap.frame_batches, pcap.PACKET_SCHEMA)


def capture_pdus(files: DataFrame, port: int | None = None) -> DataFrame:
    """Decoded PDUs of capture files; with `port`, only traffic to or from it."""
    pk = frame_packets(files)
    if port is not None:
        pk = port_filter(pk, port)
    return decoded_pdus(pk)


def capture_summary(files: DataFrame) -> DataFrame:
    """One validation row per file: format, byte order, time unit, records, truncation, PDUs."""
    s = files.select("path", "content").mapInPandas(pcap.summary_batches, pcap.SUMMARY_SCHEMA)
    pdu_counts = capture_pdus(files).groupBy(F.col("capture_file").alias("path")).agg(
        F.count(F.lit(1)).alias("_pdus"))
    j = s.join(pdu_counts, "path", "left")
    return j.select(
        "path", "format", "byte_order", "time_unit", "link_type", "record_count", "truncated",
        "first_time", "last_time",
        F.when(F.col("format") == "pcap", F.coalesce(F.col("_pdus"), F.lit(0)).cast("long"))
        .alias("smpp_pdu_count"),
    )


def rejected_files(summary: DataFrame) -> DataFrame:
    """Files that are not classic pcap or end mid-record."""
    return summary.filter((F.col("format") != "pcap") | F.col("truncated"))


def pdu_topic_records(pdus: DataFrame) -> DataFrame:
    """(topic, value) broker records, one UTF-8 JSON object per PDU with nulls written out."""
    is_req = F.col("message_type").isin(*S.REQUEST_TYPES)
    ms = epoch_ms_truncated("event_time")
    request = F.to_json(F.struct(
        F.col("sequence_number"), F.col("command_id"),
        F.lit(None).cast("long").alias("command_status"), F.col("message_type"),
        ms.alias("submit_time_ms"), F.lit(None).cast("long").alias("response_time_ms"),
    ), {"ignoreNullFields": "false"})
    response = F.to_json(F.struct(
        F.col("sequence_number"), F.col("command_status"), F.col("message_type"),
        ms.alias("response_time_ms"),
    ), {"ignoreNullFields": "false"})
    topic = F.when(F.col("message_type") == "Submit_SM", S.TOPIC_OF_TYPE["Submit_SM"]).when(
        F.col("message_type") == "Deliver_SM", S.TOPIC_OF_TYPE["Deliver_SM"]).otherwise(
        S.TOPIC_OF_TYPE["Submit_SM_RESP"])
    return pdus.select(topic.alias("topic"), F.when(is_req, request).otherwise(response).alias("value"))
