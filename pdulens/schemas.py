"""Canonical table schemas and protocol constants.

Times are UTC ``TIMESTAMP``; SMPP's unsigned 32-bit header words are ``BIGINT``
so values above 2^31 never overflow.
"""

from __future__ import annotations

from pyspark.sql import types as T

# SMPP command ids of the four PDU types this library decodes, with their names.
SUBMIT_SM = 0x00000004
SUBMIT_SM_RESP = 0x80000004
DELIVER_SM = 0x00000005
DELIVER_SM_RESP = 0x80000005

MESSAGE_TYPES = {
    SUBMIT_SM: "Submit_SM",
    SUBMIT_SM_RESP: "Submit_SM_RESP",
    DELIVER_SM: "Deliver_SM",
    DELIVER_SM_RESP: "Deliver_SM_RESP",
}
REQUEST_TYPES = ("Submit_SM", "Deliver_SM")
RESPONSE_TYPES = ("Submit_SM_RESP", "Deliver_SM_RESP")
# Each response type answers the request type of the same command.
REQUEST_OF_RESPONSE = {"Submit_SM_RESP": "Submit_SM", "Deliver_SM_RESP": "Deliver_SM"}

# Broker topics each PDU type is published to.
TOPIC_OF_TYPE = {
    "Submit_SM": "smpp-submit",
    "Deliver_SM": "smpp-deliver",
    "Submit_SM_RESP": "smpp-response",
    "Deliver_SM_RESP": "smpp-response",
}
PDU_TOPICS = ("smpp-submit", "smpp-response", "smpp-deliver")
TRANSACTION_TOPIC = "smpp_packets"
LATENCY_TOPIC = "smpp-submit-response-latency"
ALERT_TOPIC = "smpp_alerts"

SMPP_PORT = 2775

# Names of the tag-length-value options, by tag in hex, as the message decoder reports them.
TLV_NAMES = {
    "0005": "dest_addr_subunit",
    "0006": "dest_network_type",
    "0007": "dest_bearer_type",
    "0201": "user_message_reference",
    "0204": "source_port",
    "0205": "destination_port",
    "020A": "sar_msg_ref_num",
    "020C": "sar_total_segments",
    "020D": "sar_segment_seqnum",
    "1501": "message_payload",
}

PACKETS = T.StructType([
    T.StructField("capture_file", T.StringType()),
    T.StructField("packet_number", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ip_version", T.IntegerType()),
    T.StructField("ip_protocol", T.IntegerType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("source_port", T.IntegerType()),
    T.StructField("dest_ip", T.StringType()),
    T.StructField("dest_port", T.IntegerType()),
    T.StructField("payload", T.BinaryType()),
])

PDU_COLUMNS = [
    "capture_file", "packet_number", "event_time", "source_ip", "source_port",
    "dest_ip", "dest_port", "command_id", "command_status", "sequence_number", "message_type",
]

TRANSACTION_COLUMNS = [
    "row_id", "sequence_number", "message_type", "source_ip", "source_port", "dest_ip",
    "dest_port", "source_addr", "destination_addr", "submit_time", "submit_resp_time",
    "latency_ms", "command_status",
]

TRANSACTIONS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("message_type", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("source_port", T.IntegerType()),
    T.StructField("dest_ip", T.StringType()),
    T.StructField("dest_port", T.IntegerType()),
    T.StructField("source_addr", T.StringType()),
    T.StructField("destination_addr", T.StringType()),
    T.StructField("submit_time", T.TimestampType()),
    T.StructField("submit_resp_time", T.TimestampType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("command_status", T.LongType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

CAPTURE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# JSON payloads of the broker topics (field names as the producers write them).
PACKET_EVENT_JSON = (
    "packet_number BIGINT, timestamp_ms DOUBLE, source_ip STRING, destination_ip STRING, "
    "source_port BIGINT, sequence_number STRING, command_status STRING, message_type STRING"
)
TRANSACTION_JSON = (
    "sequence_number BIGINT, source_ip STRING, dest_ip STRING, source_port INT, "
    "submit_time_ms DOUBLE, resp_time_ms DOUBLE, latency_ms DOUBLE, command_status BIGINT, "
    "message_id STRING, msg_body STRING"
)
LATENCY_EVENT_JSON = "sequence_number STRING, latency DOUBLE"
