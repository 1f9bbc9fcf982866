"""From submit to delivery: messages matched with their receipts by the gateway's message id.

A gateway names an accepted message in its response to the submit and uses that name
again in the delivery receipt, which it sends as a Deliver_SM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdulens.functions.binary import latin1, utf8_lenient
from pdulens.functions.timefuncs import utc_day
from pdulens.operators.bodies import request_addresses, with_bodies
from pdulens.operators.pairing import DECODED_PDUS_SQL, KCOLS, PAIRING_EVENTS_SQL, _per_part, pairing_parts

RECEIPT = ["final_state", "final_time"]


def _with_message_ids(pdus: DataFrame) -> DataFrame:
    """Decoded PDUs with addresses and message_id, the text right after a response's header."""
    text = F.regexp_extract(latin1("payload"), r"(?s)^.{16}([^\x00]+)\x00", 1)
    answer = (F.col("message_type") == "Submit_SM_RESP") & (F.col("command_status") == 0) & (text != "")
    named = pdus.withColumn("message_id", F.when(answer, utf8_lenient(F.encode(text, "ISO-8859-1"))))
    return request_addresses(named)


def _accepted(events: DataFrame) -> DataFrame:
    """Per submit with a named response of status 0: the earliest such name and the request's addresses."""
    request = F.col("is_req")
    named = ~request & F.col("message_id").isNotNull()
    groups = events.filter(F.col("req_start").isNotNull() & (F.col("k_message_type") == "Submit_SM")).groupBy(*KCOLS, "req_start").agg(
        F.min_by(F.when(request, F.struct("source_addr", "destination_addr")),
                 F.when(request, F.struct("t", "capture_file", "packet_number"))).alias("_a"),
        F.min(F.when(named, F.struct("t", "message_id"))).alias("_m"))
    return groups.filter(F.col("_m").isNotNull()).select(
        F.col("k_dest_ip").alias("gateway"), F.col("_m.message_id").alias("message_id"), F.col("_a.source_addr").alias("sender"),
        F.col("_a.destination_addr").alias("recipient"), F.col("req_start").alias("submit_time"))


def delivery_receipts(pdus_with_payload: DataFrame) -> DataFrame:
    """The last receipt per gateway and message id; sender and recipient are those of the message."""
    word = lambda name: F.regexp_extract("short_message", f"(?:^| ){name}:([^ ]+)", 1)
    found = (with_bodies(pdus_with_payload.filter(F.col("message_type") == "Deliver_SM"))
             .filter(F.col("esm_class").bitwiseAND(0x3C) == 0x04)
             .select(F.col("source_ip").alias("gateway"), word("id").alias("message_id"), F.struct(
                 F.col("event_time").alias("final_time"), word("stat").alias("final_state"),
                 F.col("destination_addr").alias("receipt_sender"), F.col("source_addr").alias("receipt_recipient")).alias("_r"))
             .filter((F.col("message_id") != "") & (F.col("_r.final_state") != "")))
    return found.groupBy("gateway", "message_id").agg(F.max("_r").alias("_r")).select("gateway", "message_id", "_r.*")


def message_delivery_trace(pdus_with_payload: DataFrame) -> DataFrame:
    """Accepted messages with their final state, and receipts whose submit was not captured."""
    accepted = _per_part(_accepted, pairing_parts(_with_message_ids(pdus_with_payload)))
    both = accepted.join(delivery_receipts(pdus_with_payload), ["gateway", "message_id"], "full")
    lone = F.col("submit_time").isNull()
    return both.select(
        "gateway", "message_id", F.when(lone, F.col("receipt_sender")).otherwise(F.col("sender")).alias("sender"),
        F.when(lone, F.col("receipt_recipient")).otherwise(F.col("recipient")).alias("recipient"), "submit_time", *RECEIPT)


def delivery_rate(trace: DataFrame) -> DataFrame:
    """Per day, gateway and sender: messages with a final state and the share delivered."""
    delivered = F.count(F.when(F.col("final_state") == "DELIVRD", 1))
    return (trace.filter(F.col("final_state").isNotNull()).groupBy(utc_day("final_time").alias("day"), "gateway", "sender")
            .agg(F.count(F.lit(1)).alias("receipt_count"), delivered.alias("delivered_count"))
            .withColumn("delivery_rate", F.col("delivered_count") / F.col("receipt_count")))


# Bodies are read from hex text, two digits per byte; _N is any byte but NUL.
_N = "(?:[1-9A-F].|0[1-9A-F])"
_BODY = f"^(?:..){{16}}{_N}*00....({_N}*)00....({_N}*)00(..)....{_N}*00{_N}*00....(..)..(..)"
MESSAGE_DELIVERY_TRACE_SQL = f"""
WITH _x AS (SELECT DISTINCT ON (capture_file, packet_number) capture_file, packet_number, hex(payload) AS hx FROM packets),
_b AS (
  SELECT capture_file, packet_number, hx, regexp_extract(hx, '{_BODY}', ['a', 'b', 'esm', 'coding', 'n']) AS g,
         length(regexp_extract(hx, '{_BODY}')) AS pre FROM _x
), _body AS (
  SELECT capture_file, packet_number, CAST('0x' || g.esm AS INTEGER) AS esm, decode(unhex(g.a), 'ignore') AS source_addr,
         decode(unhex(g.b), 'ignore') AS destination_addr,
         decode(unhex(substring(hx, pre + 1, 2 * CAST('0x' || g.n AS INTEGER))), 'ignore') AS text
  FROM _b WHERE pre > 0 AND pre + 2 * CAST('0x' || g.n AS INTEGER) <= length(hx)
   AND CAST('0x' || g.esm AS INTEGER) & 60 = 4
), _addr AS (
  SELECT capture_file, packet_number, decode(unhex(g.a), 'ignore') AS source_addr, decode(unhex(g.b), 'ignore') AS destination_addr
  FROM _b WHERE pre > 0 AND pre + 2 * CAST('0x' || g.n AS INTEGER) <= length(hx)
), _ev AS ({PAIRING_EVENTS_SQL}),
_id AS (
  SELECT capture_file, packet_number, decode(unhex(regexp_extract(hx, '^(?:..){{16}}({_N}+)00', 1)), 'ignore') AS message_id
  FROM _x WHERE regexp_matches(hx, '^(?:..){{16}}{_N}+00')
), _acc AS (
  SELECT k_dest_ip AS gateway,
         arg_min(i.message_id, (e.event_time, i.message_id)) FILTER (WHERE NOT is_req AND command_status = 0) AS message_id,
         arg_min({{'a': a.source_addr, 'b': a.destination_addr}}, (e.event_time, e.capture_file, e.packet_number)) FILTER (WHERE is_req) AS r,
         req_start AS submit_time
  FROM _ev e LEFT JOIN _id i ON i.capture_file = e.capture_file AND i.packet_number = e.packet_number
             LEFT JOIN _addr a ON a.capture_file = e.capture_file AND a.packet_number = e.packet_number
  WHERE req_start IS NOT NULL AND k_message_type = 'Submit_SM'
  GROUP BY k_source_ip, k_source_port, k_dest_ip, k_dest_port, k_message_type, sequence_number, req_start
), _r AS (
  SELECT d.source_ip AS gateway, regexp_extract(text, '(?:^| )id:([^ ]+)', 1) AS message_id,
         max({{'t': d.event_time, 'y': regexp_extract(text, '(?:^| )stat:([^ ]+)', 1), 's': b.destination_addr, 'r': b.source_addr}}) AS m
  FROM ({DECODED_PDUS_SQL}) d JOIN _body b USING (capture_file, packet_number)
  WHERE message_type = 'Deliver_SM' AND esm & 60 = 4 AND regexp_matches(text, '(?:^| )id:[^ ]') AND regexp_matches(text, '(?:^| )stat:[^ ]')
  GROUP BY ALL
)
SELECT gateway, message_id, CASE WHEN submit_time IS NULL THEN m.s ELSE a.r.a END AS sender,
       CASE WHEN submit_time IS NULL THEN m.r ELSE a.r.b END AS recipient, submit_time, m.y AS final_state, m.t AS final_time
FROM (SELECT * FROM _acc WHERE message_id IS NOT NULL) a FULL JOIN _r USING (gateway, message_id)
"""

DELIVERY_RATE_REPORT_SQL = f"""
SELECT CAST(final_time AS DATE) AS day, gateway, sender, count(*) AS receipt_count,
       count(*) FILTER (WHERE final_state = 'DELIVRD') AS delivered_count,
       count(*) FILTER (WHERE final_state = 'DELIVRD') / count(*) AS delivery_rate
FROM ({MESSAGE_DELIVERY_TRACE_SQL}) WHERE final_state IS NOT NULL GROUP BY ALL
"""
