"""Packet filters and SMPP header decoding.

A captured TCP payload starts with the SMPP header: four big-endian unsigned
32-bit words (length, command_id, command_status, sequence_number).  Only the
first PDU of a payload is decoded; packed or split PDUs are reported by
`packed_payloads` rather than reassembled.

Everything here is a projection or filter over column expressions, so the
decoding stays in whole-stage codegen and the ip_version / ip_protocol
predicates reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdulens import schemas as S
from pdulens.functions.binary import uint_be

PACKET_COLUMNS = [f.name for f in S.PACKETS.fields]
#: Retransmissions are sought in time slots this many times as long as their longest gap.
SLOT_GAPS = 60


def tcp_payload_filter(packets: DataFrame) -> DataFrame:
    """IPv4 TCP packets with at least one payload byte, all columns unchanged."""
    return packets.filter(
        (F.col("ip_version") == 4) & (F.col("ip_protocol") == 6) & (F.length("payload") > 0)
    )


def port_filter(packets: DataFrame, port: int = S.SMPP_PORT) -> DataFrame:
    """Packets sent to or from `port`; a NULL port never matches."""
    return packets.filter((F.col("source_port") == port) | (F.col("dest_port") == port))


def _header_candidates(packets: DataFrame) -> DataFrame:
    return packets.filter(
        (F.col("ip_version") == 4) & (F.col("ip_protocol") == 6) & (F.length("payload") >= 16)
    )


def _command_id() -> F.Column:
    return uint_be("payload", 4, 4)


def valid_pdu_filter(packets: DataFrame) -> DataFrame:
    """Packets whose payload starts with a header of one of the four decoded PDU types."""
    return _header_candidates(packets).filter(_command_id().isin(*S.MESSAGE_TYPES.keys()))


def _type_of(command_id) -> F.Column:
    expr = None
    for cid, name in S.MESSAGE_TYPES.items():
        expr = F.when(command_id == cid, name) if expr is None else expr.when(command_id == cid, name)
    return expr


def decoded_pdus(packets: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Typed request/response rows, one per kept packet row (repeats stay).

    Requests (Submit_SM, Deliver_SM) carry a NULL status whatever the status word
    holds.  With `keep_payload` the payload column is kept for body decoding.
    """
    cid = _command_id()
    status = uint_be("payload", 8, 4)
    seq = uint_be("payload", 12, 4)
    df = _header_candidates(packets).select(
        *[c for c in ["capture_file", "packet_number", "event_time", "source_ip", "source_port",
                      "dest_ip", "dest_port"]],
        cid.alias("command_id"),
        status.alias("_status"),
        seq.alias("sequence_number"),
        *(["payload"] if keep_payload else []),
    ).filter(F.col("command_id").isin(*S.MESSAGE_TYPES.keys()))
    df = df.withColumn("message_type", _type_of(F.col("command_id")))
    df = df.withColumn(
        "command_status",
        F.when(F.col("message_type").isin(*S.REQUEST_TYPES), F.lit(None).cast("long"))
        .otherwise(F.col("_status")),
    )
    cols = list(S.PDU_COLUMNS) + (["payload"] if keep_payload else [])
    return df.select(*cols)


def decode_headers(packets: DataFrame) -> DataFrame:
    return decoded_pdus(packets)


def pdus_of_type(packets: DataFrame, message_type: str) -> DataFrame:
    """Decoded PDUs of one message type (Submit_SM, Submit_SM_RESP, ...)."""
    cid = [k for k, v in S.MESSAGE_TYPES.items() if v == message_type][0]
    # Filtering on the command word before the type projection keeps the
    # predicate next to the scan.
    return decoded_pdus(_header_candidates(packets).filter(_command_id() == cid))


def packed_payloads(packets: DataFrame) -> DataFrame:
    """TCP payloads whose SMPP length word disagrees with the payload size."""
    length_word = uint_be("payload", 0, 4)
    return (
        _header_candidates(packets)
        .select(
            "capture_file", "packet_number",
            _command_id().alias("command_id"),
            length_word.alias("length_word"),
            F.length("payload").cast("long").alias("payload_length"),
        )
        .filter(F.col("length_word") != F.col("payload_length"))
        .withColumn(
            "kind",
            F.when(F.col("length_word") < F.col("payload_length"), "extra_bytes").otherwise("short_payload"),
        )
    )


def traffic_mix(packets: DataFrame) -> DataFrame:
    """Packets, empty payloads and payload bytes by IP version, protocol and server port."""
    port = F.when(
        F.col("source_port").isNotNull() & F.col("dest_port").isNotNull(),
        F.least("source_port", "dest_port"),
    )
    return (
        packets.select("ip_version", "ip_protocol", port.alias("port"),
                       F.length("payload").alias("_len"))
        .groupBy("ip_version", "ip_protocol", "port")
        .agg(
            F.count(F.lit(1)).alias("packet_count"),
            F.count(F.when(F.col("_len") == 0, 1)).alias("empty_payload_count"),
            F.coalesce(F.sum("_len"), F.lit(0)).cast("long").alias("payload_bytes"),
        )
    )


def packet_lookup(packets: DataFrame, capture_file: str | None, packet_number: int) -> DataFrame:
    """One raw packet by file and number; identical repeated rows collapse to one.

    With no file name, the first file by name is used; it is found by a one-row
    aggregate joined back as a broadcast, so the lookup stays one lazy plan.
    """
    hit = packets.filter(F.col("packet_number") == packet_number)
    if capture_file is None:
        first = packets.agg(F.min("capture_file").alias("_target"))
        hit = hit.join(F.broadcast(first), F.col("capture_file") == F.col("_target")).drop("_target")
    else:
        hit = hit.filter(F.col("capture_file") == capture_file)
    return hit.dropDuplicates(["capture_file", "packet_number"])


def retransmitted_packets(packets: DataFrame, max_gap_us: int = 1_000_000, mark: Sequence[str] = ()) -> DataFrame:
    """TCP packets repeating an earlier packet's payload on the same connection within a second.

    Packets meet by 128 bits of the SHA-256 of their connection and payload, so payloads stay
    where they are read, and by time slot, so even a payload repeated all day on one
    connection spreads over many tasks.  A slot also gets the packets of the last
    `max_gap_us` before it, so `lag` finds the nearest earlier copy there.  Identical
    repeated rows (same capture_file and packet_number) count once.

    With `mark`, all TCP packets with a payload come back, with these columns of theirs too;
    original_time is null for those that repeat nothing.
    """
    from pyspark.sql import Window
    slot_us = SLOT_GAPS * max_gap_us
    time = F.unix_micros("event_time")
    # JSON tells absent values from all others, and where the payload begins.
    connection = F.to_json(F.struct("source_ip", "source_port", "dest_ip", "dest_port")).cast("binary")
    content = F.unhex(F.left(F.sha2(F.concat(connection, "payload"), 256), F.lit(32)))
    slots = F.sequence(F.floor(time / slot_us), F.floor((time + max_gap_us) / slot_us))
    sent = (packets.filter((F.col("ip_protocol") == 6) & (F.length("payload") > 0))
            .select("capture_file", "packet_number", "event_time", *mark, content.alias("_content"), F.explode_outer(slots).alias("_slot")))
    w = Window.partitionBy("_content", "_slot").orderBy("event_time", "capture_file", "packet_number")
    copied_row = (F.col("_before.capture_file").eqNullSafe(F.col("capture_file"))
                  & F.col("_before.packet_number").eqNullSafe(F.col("packet_number")))
    before = F.col("_before.event_time")
    once = (sent.withColumn("_before", F.lag(F.struct("event_time", "capture_file", "packet_number")).over(w))
            .filter(F.col("_slot").eqNullSafe(F.floor(time / slot_us)) & ~copied_row)
            .select("capture_file", "packet_number", "event_time",
                    F.when(time - F.unix_micros(before) <= max_gap_us, before).alias("original_time"), *mark))
    return once if mark else once.filter(F.col("original_time").isNotNull())


# --- SQL statements of the same results (DuckDB dialect), for cross-checking ---------------

# Decoded PDUs: header words read from the hex text of the payload.
DECODED_PDUS_SQL = """
WITH _p AS (
  SELECT *, hex(payload) AS _hx FROM packets
  WHERE ip_version = 4 AND ip_protocol = 6 AND octet_length(payload) >= 16
), _w AS (
  SELECT capture_file, packet_number, event_time, source_ip, source_port, dest_ip, dest_port,
         CAST(CAST('0x' || substring(_hx, 9, 8) AS UBIGINT) AS BIGINT) AS command_id,
         CAST(CAST('0x' || substring(_hx, 17, 8) AS UBIGINT) AS BIGINT) AS _status,
         CAST(CAST('0x' || substring(_hx, 25, 8) AS UBIGINT) AS BIGINT) AS sequence_number
  FROM _p
)
SELECT capture_file, packet_number, event_time, source_ip, source_port, dest_ip, dest_port,
       command_id,
       CASE WHEN command_id IN (4, 5) THEN NULL ELSE _status END AS command_status,
       sequence_number,
       CASE command_id WHEN 4 THEN 'Submit_SM' WHEN 2147483652 THEN 'Submit_SM_RESP'
                       WHEN 5 THEN 'Deliver_SM' ELSE 'Deliver_SM_RESP' END AS message_type
FROM _w WHERE command_id IN (4, 2147483652, 5, 2147483653)
"""

DECODE_HEADERS_SQL = DECODED_PDUS_SQL
SUBMIT_REQUESTS_SQL = f"SELECT * FROM ({DECODED_PDUS_SQL}) WHERE message_type = 'Submit_SM'"
SUBMIT_RESPONSES_SQL = f"SELECT * FROM ({DECODED_PDUS_SQL}) WHERE message_type = 'Submit_SM_RESP'"
DELIVER_REQUESTS_SQL = f"SELECT * FROM ({DECODED_PDUS_SQL}) WHERE message_type = 'Deliver_SM'"
DELIVER_RESPONSES_SQL = f"SELECT * FROM ({DECODED_PDUS_SQL}) WHERE message_type = 'Deliver_SM_RESP'"

TCP_PAYLOAD_FILTER_SQL = """
SELECT * FROM packets WHERE ip_version = 4 AND ip_protocol = 6 AND octet_length(payload) > 0
"""

PORT_FILTER_SQL = """
SELECT * FROM packets WHERE source_port = 2775 OR dest_port = 2775
"""

VALID_PDU_FILTER_SQL = """
SELECT * FROM packets
WHERE ip_version = 4 AND ip_protocol = 6 AND octet_length(payload) >= 16
  AND CAST('0x' || substring(hex(payload), 9, 8) AS UBIGINT) IN (4, 2147483652, 5, 2147483653)
"""

TRAFFIC_MIX_SQL = """
SELECT ip_version, ip_protocol,
       CASE WHEN source_port IS NOT NULL AND dest_port IS NOT NULL
            THEN least(source_port, dest_port) END AS port,
       count(*) AS packet_count,
       count(*) FILTER (WHERE octet_length(payload) = 0) AS empty_payload_count,
       coalesce(sum(octet_length(payload)), 0) AS payload_bytes
FROM packets GROUP BY ALL
"""

PACKET_LOOKUP_SQL = """
SELECT DISTINCT ON (capture_file, packet_number) *
FROM packets
WHERE capture_file = (SELECT min(capture_file) FROM packets) AND packet_number = 1
"""

PACKED_PAYLOADS_SQL = """
WITH _p AS (
  SELECT capture_file, packet_number, hex(payload) AS _hx, octet_length(payload) AS payload_length
  FROM packets WHERE ip_version = 4 AND ip_protocol = 6 AND octet_length(payload) >= 16
), _w AS (
  SELECT capture_file, packet_number,
         CAST(CAST('0x' || substring(_hx, 9, 8) AS UBIGINT) AS BIGINT) AS command_id,
         CAST(CAST('0x' || substring(_hx, 1, 8) AS UBIGINT) AS BIGINT) AS length_word,
         CAST(payload_length AS BIGINT) AS payload_length
  FROM _p
)
SELECT *, CASE WHEN length_word < payload_length THEN 'extra_bytes' ELSE 'short_payload' END AS kind
FROM _w WHERE length_word <> payload_length
"""

RETRANSMITTED_PACKETS_SQL = """
WITH _t AS (
  SELECT DISTINCT ON (capture_file, packet_number)
         capture_file, packet_number, event_time, source_ip, source_port, dest_ip, dest_port, payload
  FROM packets WHERE ip_protocol = 6 AND octet_length(payload) > 0
), _l AS (
  SELECT *, lag(event_time) OVER (
           PARTITION BY source_ip, source_port, dest_ip, dest_port, payload
           ORDER BY event_time, capture_file, packet_number) AS original_time
  FROM _t
)
SELECT capture_file, packet_number, event_time, original_time FROM _l
WHERE original_time IS NOT NULL AND epoch_us(event_time) - epoch_us(original_time) <= 1000000
"""


def capture_gaps(packets: DataFrame, min_gap_s: float = 60.0) -> DataFrame:
    """Silences longer than `min_gap_s` between consecutive packets of a capture file.

    Packets are ordered by event_time (then packet number) within their file; a
    rotated capture file is bounded in size, so each window partition is too.
    Repeated copies of a packet row count once.
    """
    from pyspark.sql import Window
    p = packets.select("capture_file", "packet_number", "event_time").dropDuplicates(
        ["capture_file", "packet_number"])
    w = Window.partitionBy("capture_file").orderBy("event_time", "packet_number")
    return (
        p.withColumn("gap_start", F.lag("event_time").over(w))
        .withColumn("gap_seconds", (F.unix_micros("event_time") - F.unix_micros("gap_start")) / 1e6)
        .filter(F.col("gap_seconds") > min_gap_s)
        .select("capture_file", "gap_start", F.col("event_time").alias("gap_end"),
                F.col("packet_number").alias("resume_packet_number"), "gap_seconds")
    )


CAPTURE_GAPS_SQL = """
WITH _p AS (
  SELECT DISTINCT ON (capture_file, packet_number) capture_file, packet_number, event_time FROM packets
), _l AS (
  SELECT *, lag(event_time) OVER (PARTITION BY capture_file ORDER BY event_time, packet_number) AS gap_start
  FROM _p
)
SELECT capture_file, gap_start, event_time AS gap_end, packet_number AS resume_packet_number,
       (epoch_us(event_time) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM _l WHERE (epoch_us(event_time) - epoch_us(gap_start)) / 1e6 > 60
"""
