"""SMPP PDUs rebuilt from the TCP byte stream.

A PDU may be split over packets, share a packet with others, or be sent again.  Per
direction (source and destination address and port), the stream is cut where a payload
starts with an SMPP header.  A PDU that still lacks bytes at such a cut stays incomplete.

Rows are dealt by (direction, time slot), where a payload that continues an earlier slot's
last piece moves there, so one busy connection spreads over many tasks.  A task walks
its rows in order and holds one PDU header at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pdulens import schemas as S
from pdulens.functions.binary import uint_be
from pdulens.operators.decode import _type_of, retransmitted_packets, tcp_payload_filter

#: Command ids that a payload may start with: submit_sm, deliver_sm, bind_transceiver and
#: enquire_link, their responses, and generic_nack.
COMMANDS = (0x4, 0x5, 0x9, 0x15)
HEADER_COMMANDS = (*COMMANDS, *(c + 0x80000000 for c in COMMANDS), 0x80000000)
HEADER = 16
DIRECTION = ["source_ip", "source_port", "dest_ip", "dest_port"]
FOUND = ("capture_file string, packet_number long, _us long, source_ip string, source_port int, dest_ip string, "
         "dest_port int, start_byte int, header binary, complete boolean")


class PduWalker:
    """Finds PDUs in successive payloads; `found` collects (origin, start byte, header, complete)."""

    def __init__(self):
        self.found: list[tuple] = []
        self._begin()

    def _begin(self) -> None:
        self.head, self.missing, self.skipping = b"", 0, False

    def cut(self) -> None:
        """Ends the stream here: a PDU that lacks bytes is incomplete."""
        if len(self.head) == HEADER:
            self._report(False)
        self._begin()

    def _report(self, complete: bool) -> None:
        self.found.append((*self.origin, self.head, complete))

    def feed(self, origin: tuple, payload: bytes, size: int) -> None:
        """Takes a payload of `size` bytes; those that `payload` lacks are of the PDU that begins there."""
        at = 0
        while at < size and not self.skipping:
            if len(self.head) < HEADER:
                if not self.head:
                    self.origin = (*origin, at + 1)
                part = payload[at:at + HEADER - len(self.head)]
                self.head += part
                at += len(part)
                if len(self.head) < HEADER:
                    return
                self.missing = int.from_bytes(self.head[:4], "big") - HEADER
            if self.missing < 0:
                self.cut()
                self.skipping = True
                return
            taken = min(self.missing, size - at)
            at, self.missing = at + taken, self.missing - taken
            if not self.missing:
                self._report(True)
                self._begin()


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in FOUND.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()]

    def found() -> pa.RecordBatch:
        columns = zip(*walker.found, strict=True) if walker.found else [[]] * len(names)
        walker.found = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    walker, stream = PduWalker(), None
    for batch in batches:
        for slot, starts, payload, size, *origin in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            direction = origin[-len(DIRECTION):]
            if starts or (direction, slot) != stream:
                walker.cut()
                stream = direction, slot
            walker.feed(tuple(origin), payload, size)
        yield found()
    walker.cut()
    yield found()


def _starts(size: F.Column, payload: str) -> F.Column:
    """Whether a payload of this size starts with a header."""
    return (size >= HEADER) & uint_be(payload, 4, 4).isin(*HEADER_COMMANDS)


def _with_heads(packets: DataFrame) -> DataFrame:
    """Adds _size, the payload's length, and _head, what finding PDUs needs of the payload.

    As a rule one PDU fills the whole payload, and its header will do; else the payload stays as it is.
    """
    size = F.length("payload")
    filled = _starts(size, "payload") & (uint_be("payload", 0, 4) >= size)
    return packets.select("*", size.alias("_size"), F.when(filled, F.substring("payload", 1, HEADER)).otherwise(F.col("payload")).alias("_head"))


def _with_stream_slots(packets: DataFrame, slot_us: int) -> DataFrame:
    """Adds _starts (the payload starts with a header) and _slot, the slot in which the packet's piece began."""
    # The summary of slots and the join with it both read this one shuffle.  They share it as long as
    # both need all its columns, so _starts is found after it.
    df = (packets.withColumn("_slot", F.floor(F.col("_us") / slot_us)).repartition("_direction", "_slot")
          .withColumn("_starts", _starts(F.col("_size"), "payload")))
    place = F.struct("_us", "capture_file", "packet_number")
    slots = df.groupBy("_direction", "_slot").agg(
        F.min(place).alias("_first"), F.min(F.when(F.col("_starts"), place)).alias("_first_start"))
    # Only slots that begin in the middle of a piece hand rows back; they are few where traffic is SMPP.
    continued = F.col("_first_start").isNull() | (F.col("_first") < F.col("_first_start"))
    slots = slots.select("_direction", "_slot", F.when(F.col("_first_start").isNotNull(), F.col("_slot")).alias("_start_slot"),
                         continued.alias("_continued"), F.when(continued, F.col("_first_start")).alias("_first_start"))
    earlier = Window.partitionBy("_direction").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    handed_back = (slots.withColumn("_back", F.coalesce(F.max("_start_slot").over(earlier), F.lit(-1)))
                   .where("_continued").drop("_start_slot"))
    before = F.col("_continued") & (F.col("_first_start").isNull() | (place < F.col("_first_start")))
    return (df.join(handed_back, ["_direction", "_slot"], "left")
            .withColumn("_slot", F.when(before, F.col("_back")).otherwise(F.col("_slot"))))


def reassembled_pdus(packets: DataFrame, slot_us: int = 60_000_000) -> DataFrame:
    """Every SMPP PDU exchanged over IPv4 TCP, once, with where it starts and whether all its bytes were captured.

    Copies of a packet row and TCP retransmissions count once.  A PDU's first word is its
    length; one with a length under 16 is incomplete, and what follows it up to the next
    payload that starts with a header is skipped.  Columns are those of `decode_headers`, from
    the packet where the PDU starts, with start_byte, its place there from 1.
    """
    sent = retransmitted_packets(_with_heads(packets), mark=["ip_version", "ip_protocol", *DIRECTION, "_size", "_head"])
    once = (tcp_payload_filter(sent.withColumnRenamed("_head", "payload")).where("original_time IS NULL")
            .select("capture_file", "packet_number", F.unix_micros("event_time").alias("_us"),
                    F.struct(*DIRECTION).alias("_direction"), "_size", "payload"))
    found = (_with_stream_slots(once, slot_us).repartition("_direction", "_slot")
             .sortWithinPartitions("_slot", "_direction", "_us", "capture_file", "packet_number")
             .select("_slot", "_starts", "payload", "_size", "capture_file", "packet_number", "_us", "_direction.*")
             .mapInArrow(_walk, FOUND))
    word = lambda i: uint_be("header", 4 * i, 4)
    typed = found.withColumn("command_id", word(1)).where(F.col("command_id").isin(*S.MESSAGE_TYPES))
    typed = typed.withColumn("message_type", _type_of(F.col("command_id")))
    return typed.select(
        "capture_file", "packet_number", "start_byte", F.timestamp_micros("_us").alias("event_time"), "source_ip", "source_port",
        "dest_ip", "dest_port", "command_id",
        F.when(~F.col("message_type").isin(*S.REQUEST_TYPES), word(2)).alias("command_status"),
        word(3).alias("sequence_number"), "message_type", "complete")


# The same result in SQL (DuckDB dialect): each piece's payloads are joined and walked recursively.
REASSEMBLED_PDUS_SQL = f"""
WITH RECURSIVE _c AS (
  SELECT DISTINCT ON (capture_file, packet_number) * FROM packets
  WHERE ip_version = 4 AND ip_protocol = 6 AND octet_length(payload) > 0
), _again AS (
  SELECT capture_file, packet_number FROM (
    SELECT capture_file, packet_number, event_time, lag(event_time) OVER (
             PARTITION BY source_ip, source_port, dest_ip, dest_port, payload
             ORDER BY event_time, capture_file, packet_number) AS _before
    FROM _c)
  WHERE epoch_us(event_time) - epoch_us(_before) <= 1000000
), _p AS (
  SELECT *, hex(payload) AS _hx, octet_length(payload) AS _n,
         CASE WHEN octet_length(payload) >= 16 AND CAST('0x' || substring(hex(payload), 9, 8) AS UBIGINT)
              IN {HEADER_COMMANDS} THEN 1 ELSE 0 END AS _starts
  FROM _c ANTI JOIN _again USING (capture_file, packet_number)
), _s AS (
  SELECT *, sum(_starts) OVER (PARTITION BY source_ip, source_port, dest_ip, dest_port
                               ORDER BY event_time, capture_file, packet_number) AS _piece FROM _p
), _o AS (
  SELECT *, sum(_n) OVER (PARTITION BY source_ip, source_port, dest_ip, dest_port, _piece
                          ORDER BY event_time, capture_file, packet_number) - _n AS _from FROM _s
), _pieces AS (
  SELECT source_ip, source_port, dest_ip, dest_port, _piece,
         string_agg(_hx, '' ORDER BY event_time, capture_file, packet_number) AS _hx FROM _o GROUP BY ALL
), _w AS (
  SELECT *, CAST(0 AS BIGINT) AS _at FROM _pieces
  UNION ALL
  SELECT source_ip, source_port, dest_ip, dest_port, _piece, _hx,
         _at + CAST(CAST('0x' || substring(_hx, 2 * _at + 1, 8) AS UBIGINT) AS BIGINT)
  FROM _w WHERE length(_hx) >= 2 * _at + 32
    AND CAST('0x' || substring(_hx, 2 * _at + 1, 8) AS UBIGINT) >= 16
    AND CAST('0x' || substring(_hx, 2 * _at + 1, 8) AS UBIGINT) + _at < length(_hx) / 2
), _f AS (
  SELECT *, CAST(CAST('0x' || substring(_hx, 2 * _at + 1, 8) AS UBIGINT) AS BIGINT) AS _length,
         CAST(CAST('0x' || substring(_hx, 2 * _at + 9, 8) AS UBIGINT) AS BIGINT) AS command_id
  FROM _w WHERE length(_hx) >= 2 * _at + 32
)
SELECT o.capture_file, o.packet_number, CAST(f._at - o._from + 1 AS INTEGER) AS start_byte, o.event_time,
       o.source_ip, o.source_port, o.dest_ip, o.dest_port, f.command_id,
       CASE WHEN f.command_id > 5 THEN CAST(CAST('0x' || substring(f._hx, 2 * f._at + 17, 8) AS UBIGINT) AS BIGINT) END AS command_status,
       CAST(CAST('0x' || substring(f._hx, 2 * f._at + 25, 8) AS UBIGINT) AS BIGINT) AS sequence_number,
       CASE f.command_id WHEN 4 THEN 'Submit_SM' WHEN 2147483652 THEN 'Submit_SM_RESP'
                         WHEN 5 THEN 'Deliver_SM' ELSE 'Deliver_SM_RESP' END AS message_type,
       f._length >= 16 AND f._at + f._length <= length(f._hx) / 2 AS complete
FROM _f f JOIN _o o
  ON o.source_ip = f.source_ip AND o.source_port IS NOT DISTINCT FROM f.source_port AND o.dest_ip = f.dest_ip
 AND o.dest_port IS NOT DISTINCT FROM f.dest_port AND o._piece = f._piece
 AND f._at >= o._from AND f._at < o._from + o._n
WHERE f.command_id IN (4, 5, 2147483652, 2147483653)
"""
