"""Jobs over the captured-packet table: filters, header decoding and pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdulens.functions.timefuncs import minute_of
from pdulens.operators import bodies, decode, delivery, pairing, reassembly
from pdulens.session import apply_settings
from pdulens.sources import tables


def _packets(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_settings(spark)
    return tables.packets(spark, data_dir)


def tcp_payload_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.tcp_payload_filter(_packets(spark, data_dir))


def port_filter(spark: SparkSession, data_dir: str, port: int = 2775) -> DataFrame:
    return decode.port_filter(_packets(spark, data_dir), port)


def valid_pdu_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.valid_pdu_filter(_packets(spark, data_dir))


def traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.traffic_mix(_packets(spark, data_dir))


def packet_lookup(spark: SparkSession, data_dir: str, capture_file: str | None = None,
                  packet_number: int = 1) -> DataFrame:
    return decode.packet_lookup(_packets(spark, data_dir), capture_file, packet_number)


def decode_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_headers(_packets(spark, data_dir))


def submit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.pdus_of_type(_packets(spark, data_dir), "Submit_SM")


def submit_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.pdus_of_type(_packets(spark, data_dir), "Submit_SM_RESP")


def deliver_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.pdus_of_type(_packets(spark, data_dir), "Deliver_SM")


def deliver_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.pdus_of_type(_packets(spark, data_dir), "Deliver_SM_RESP")


def packed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.packed_payloads(_packets(spark, data_dir))


def message_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return bodies.message_bodies(decode.decoded_pdus(_packets(spark, data_dir), keep_payload=True))


def message_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return bodies.message_options(decode.decoded_pdus(_packets(spark, data_dir), keep_payload=True))


def submit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return bodies.submit_log(decode.decoded_pdus(_packets(spark, data_dir), keep_payload=True))


def multipart_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    return bodies.multipart_reassembly(decode.decoded_pdus(_packets(spark, data_dir), keep_payload=True))


def _pairing_events(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    pdus = decode.decoded_pdus(_packets(spark, data_dir), keep_payload=True)
    return pairing.pairing_parts(bodies.request_addresses(pdus))


def packet_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.transactions_from_events(_pairing_events(spark, data_dir))


def packet_latency_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response latency per minute, from raw packets to the answer."""
    tx = packet_transactions(spark, data_dir)
    return (
        tx.filter(F.col("latency_ms").isNotNull())
        .groupBy(minute_of("submit_time").alias("minute"))
        .agg(F.avg("latency_ms").alias("avg_latency"))
        .orderBy("minute")
    )


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.unanswered_requests(packet_transactions(spark, data_dir), _packets(spark, data_dir))


def orphan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.orphan_responses(_pairing_events(spark, data_dir))


def duplicate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.duplicate_responses(_pairing_events(spark, data_dir))


def sequence_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.sequence_reuse(_pairing_events(spark, data_dir))


def correlate_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.correlate_by_sequence(decode.decode_headers(_packets(spark, data_dir)))


def sequence_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.sequence_span(decode.decode_headers(_packets(spark, data_dir)))


def retransmitted_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.retransmitted_packets(_packets(spark, data_dir))


def store_packet_transactions(spark: SparkSession, data_dir: str, table_path: str) -> None:
    """Writes the transactions built from captured packets, partitioned by UTC day of submit_time.

    Day partitions present in the result are replaced whole, so rerunning on the
    same packets leaves the table unchanged.
    """
    from pdulens.functions.timefuncs import utc_day
    (packet_transactions(spark, data_dir).withColumn("day", utc_day("submit_time"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table_path))


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture outages: silences over a minute between consecutive packets of a file."""
    return decode.capture_gaps(_packets(spark, data_dir))


def message_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and sender: submitted messages, how many are segmented, and text sizes."""
    return bodies.message_text_stats(decode.decoded_pdus(_packets(spark, data_dir), keep_payload=True))


def reassembled_pdus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SMPP PDU really exchanged, however it was cut into packets."""
    return reassembly.reassembled_pdus(_packets(spark, data_dir))


def message_delivery_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages and what became of them, by delivery receipts."""
    return delivery.message_delivery_trace(decode.decoded_pdus(_packets(spark, data_dir), keep_payload=True))


def delivery_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery rate per gateway and sender."""
    return delivery.delivery_rate(message_delivery_trace(spark, data_dir))
