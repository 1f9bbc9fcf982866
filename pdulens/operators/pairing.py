"""Pairing captured requests with their responses.

A request's key is its connection (source_ip, source_port, dest_ip, dest_port),
its type and its sequence number.  A response carries the reversed endpoints and
the response type, so it is re-keyed to the request it answers before pairing.

`pairing_events` is the one shuffle of the whole family: requests and responses
are unioned under the common key, hash-partitioned by it and sorted by time, and
two window passes mark

* retransmitted request rows (less than 60 s after the previous request row of
  the key) as repeats of the earlier request, and
* every row with the start time of the latest request at or before it — the
  as-of match of a response to its request.

The per-request aggregation that follows groups by the same key plus that start
time, so Spark reuses the hash partitioning and does not shuffle again.  A key
is one connection's one sequence number, so no partition can grow with a hot
sender: a busy connection spreads over all its sequence numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pdulens import schemas as S
from pdulens.functions.timefuncs import micros, ms_between
from pdulens.operators.decode import DECODED_PDUS_SQL

KEY = ["source_ip", "source_port", "dest_ip", "dest_port", "message_type", "sequence_number"]
REPEAT_WINDOW_US = 60_000_000




def _keyed_events(pdus: DataFrame) -> DataFrame:
    """Requests and responses under the request key (responses re-keyed), with sort helpers."""
    has_addr = "source_addr" in pdus.columns
    is_req = F.col("message_type").isin(*S.REQUEST_TYPES)
    addr_cols = [F.col("source_addr"), F.col("destination_addr")] if has_addr else [
        F.lit(None).cast("string").alias("source_addr"), F.lit(None).cast("string").alias("destination_addr")]
    ev = pdus.select(
        F.when(is_req, F.col("source_ip")).otherwise(F.col("dest_ip")).alias("k_source_ip"),
        F.when(is_req, F.col("source_port")).otherwise(F.col("dest_port")).alias("k_source_port"),
        F.when(is_req, F.col("dest_ip")).otherwise(F.col("source_ip")).alias("k_dest_ip"),
        F.when(is_req, F.col("dest_port")).otherwise(F.col("source_port")).alias("k_dest_port"),
        F.when(is_req, F.col("message_type")).otherwise(
            F.when(F.col("message_type") == "Submit_SM_RESP", "Submit_SM").otherwise("Deliver_SM")
        ).alias("k_message_type"),
        F.col("sequence_number").alias("k_sequence_number"),
        is_req.alias("is_req"),
        F.col("event_time").alias("t"),
        *addr_cols, *[c for c in ["message_id"] if c in pdus.columns],
        "capture_file", "packet_number", "event_time", "source_ip", "source_port", "dest_ip",
        "dest_port", "command_id", "command_status", "sequence_number", "message_type",
    )
    # Requests sort before responses at the same instant: "at or before" matches.
    # The order columns are plain columns, so both window passes share one sort.
    return ev.withColumn("_kind", F.when(F.col("is_req"), 0).otherwise(1))


_ORDER = ["t", "_kind", "capture_file", "packet_number"]
KCOLS = ["k_" + c for c in KEY]


def _mark_by_key(ev: DataFrame, repeat_window_us: int) -> DataFrame:
    """One window partition per key: the plan for ordinary keys (one shuffle)."""
    w = Window.partitionBy(*KCOLS).orderBy(*_ORDER)
    prev_req = F.last(F.when(F.col("is_req"), micros("t")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn("_prev_req_us", prev_req)
    ev = ev.withColumn(
        "new_req",
        F.col("is_req") & (F.col("_prev_req_us").isNull()
                           | (micros("t") - F.col("_prev_req_us") >= repeat_window_us)),
    )
    ev = ev.withColumn(
        "req_start",
        F.last(F.when(F.col("new_req"), F.col("t")), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return ev.drop("_prev_req_us", "_kind")


def _mark_by_key_and_hour(ev: DataFrame, repeat_window_us: int, bucket_us: int) -> DataFrame:
    """Window partitions per (key, time bucket), for keys too big for one task.

    The two running values a bucket needs from earlier buckets — the last
    request time and the last request start — come from per-(key, bucket)
    summaries, carried forward with a window over the key's buckets (one row
    per bucket).
    """
    kb = KCOLS + ["_bucket"]
    ev = ev.withColumn("_tus", micros("t")).withColumn("_bucket", F.floor(F.col("_tus") / bucket_us))
    wk = Window.partitionBy(*KCOLS).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wb = Window.partitionBy(*kb).orderBy(*_ORDER)

    last_req = ev.groupBy(*kb).agg(F.max(F.when(F.col("is_req"), F.col("_tus"))).alias("_b_req"))
    last_req = last_req.withColumn("_carry_req", F.last("_b_req", ignorenulls=True).over(wk))
    ev = ev.join(last_req.select(*kb, "_carry_req"), kb)
    prev = F.coalesce(
        F.last(F.when(F.col("is_req"), F.col("_tus")), ignorenulls=True).over(
            wb.rowsBetween(Window.unboundedPreceding, -1)),
        F.col("_carry_req"))
    ev = ev.withColumn("new_req", F.col("is_req") & (prev.isNull() | (F.col("_tus") - prev >= repeat_window_us)))

    starts = ev.groupBy(*kb).agg(F.max(F.when(F.col("new_req"), F.col("_tus"))).alias("_b_start"))
    starts = starts.withColumn("_carry_start", F.last("_b_start", ignorenulls=True).over(wk))
    ev = ev.join(starts.select(*kb, "_carry_start"), kb)
    in_bucket = F.last(F.when(F.col("new_req"), F.col("_tus")), ignorenulls=True).over(
        wb.rowsBetween(Window.unboundedPreceding, 0))
    ev = ev.withColumn("req_start", F.timestamp_micros(F.coalesce(in_bucket, F.col("_carry_start"))))
    return ev.drop("_tus", "_bucket", "_carry_req", "_carry_start", "_kind")


def hot_keys(ev: DataFrame, sample_fraction: float = 0.001, min_sampled: int = 1000,
             max_keys: int = 10_000) -> DataFrame:
    """Keys holding a large share of the rows, found on a sample (at most `max_keys` of them).

    The list only decides which plan a key takes; a missed hot key is still
    paired correctly, just in one task.
    """
    counts = ev.sample(False, sample_fraction, seed=17).groupBy(*KCOLS).count()
    return counts.filter(F.col("count") >= min_sampled).orderBy(F.desc("count")).limit(max_keys).select(*KCOLS)


def pairing_parts(pdus: DataFrame, repeat_window_us: int = REPEAT_WINDOW_US,
                  sample_fraction: float = 0.001, min_sampled: int = 1000,
                  bucket_us: int = 3_600_000_000) -> list[DataFrame]:
    """Paired events split by key into [ordinary keys, hot keys] (just [ordinary keys] when no key
    is hot), each part holding complete keys.

    Every row is tagged with `new_req` and `req_start` (the start of the latest
    request at or before it; NULL for a response that answers no earlier
    request).  Ordinary keys are hash-partitioned once and windowed per key;
    hot keys are windowed per (key, hour).  Per-key results of the two parts are
    simply unioned by the consumers.  Detection reads the input once more (on a
    sample); `sample_fraction=0` turns it off.
    """
    ev = _keyed_events(pdus)
    if sample_fraction <= 0:
        # Detection off (input known to have no hot key): always the single-shuffle plan.
        return [_mark_by_key(ev, repeat_window_us)]
    hot = hot_keys(ev, sample_fraction, min_sampled)
    # The hot-key list has at most a fixed number of rows: it is read once while
    # planning, and with no hot key the plan is the single-shuffle one.
    found = hot.collect()
    if not found:
        return [_mark_by_key(ev, repeat_window_us)]
    hot = ev.sparkSession.createDataFrame(found, hot.schema).withColumn("_hot", F.lit(True))
    tagged = ev.join(F.broadcast(hot), KCOLS, "left")
    ordinary = _mark_by_key(tagged.filter(F.col("_hot").isNull()).drop("_hot"), repeat_window_us)
    busy = _mark_by_key_and_hour(tagged.filter(F.col("_hot").isNotNull()).drop("_hot"), repeat_window_us,
                                 bucket_us)
    return [ordinary, busy]


def pairing_events(pdus: DataFrame, repeat_window_us: int = REPEAT_WINDOW_US, **kwargs) -> DataFrame:
    """All paired events as one DataFrame (see `pairing_parts`)."""
    parts = pairing_parts(pdus, repeat_window_us, **kwargs)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _per_part(fn, ev):
    """Applies a per-key operator to each part of the paired events and unions the results."""
    if isinstance(ev, (list, tuple)):
        out = None
        for part in ev:
            r = fn(part)
            out = r if out is None else out.unionByName(r)
        return out
    return fn(ev)


def _request_groups(ev: DataFrame) -> DataFrame:
    """One row per collapsed request with its winning (latest) response."""
    kcols = ["k_" + c for c in KEY]
    resp = ~F.col("is_req")
    return (
        ev.filter(F.col("req_start").isNotNull())
        .groupBy(*kcols, "req_start")
        .agg(
            F.min_by(
                F.when(F.col("is_req"), F.struct("source_addr", "destination_addr")),
                F.when(F.col("is_req"), F.struct("t", "capture_file", "packet_number")),
            ).alias("_addr"),
            F.max_by(
                F.when(resp, F.struct(F.col("t").alias("rt"), F.col("command_status").alias("st"))),
                F.when(resp, F.struct("t", "command_status")),
            ).alias("_resp"),
            F.count(F.when(resp, 1)).alias("_resp_rows"),
        )
    )


def transactions_from_events(ev) -> DataFrame:
    """One row per (collapsed) request with its winning response; `ev` may be a list of parts."""
    return _per_part(_transactions_of, ev)


def _transactions_of(ev: DataFrame) -> DataFrame:
    g = _request_groups(ev)
    return g.select(
        F.col("k_sequence_number").alias("sequence_number"),
        F.col("k_message_type").alias("message_type"),
        F.col("k_source_ip").alias("source_ip"),
        F.col("k_source_port").alias("source_port"),
        F.col("k_dest_ip").alias("dest_ip"),
        F.col("k_dest_port").alias("dest_port"),
        F.col("_addr.source_addr").alias("source_addr"),
        F.col("_addr.destination_addr").alias("destination_addr"),
        F.col("req_start").alias("submit_time"),
        F.col("_resp.rt").alias("submit_resp_time"),
        ms_between(F.col("_resp.rt"), F.col("req_start")).alias("latency_ms"),
        F.col("_resp.st").alias("command_status"),
    )


def packet_transactions(pdus_with_addresses: DataFrame) -> DataFrame:
    """The transaction table built from decoded PDUs: one row per (collapsed) request."""
    return transactions_from_events(pairing_parts(pdus_with_addresses))


def unanswered_requests(transactions: DataFrame, packets: DataFrame, wait_ms: int = 60_000) -> DataFrame:
    """Requests with no response although the capture ran on for `wait_ms` after them.

    The capture end is one scalar (max event_time); it joins as a one-row
    broadcast, whose size is fixed.
    """
    end = packets.agg(F.max("event_time").alias("_capture_end"))
    return (
        transactions.filter(F.col("submit_resp_time").isNull())
        .join(F.broadcast(end), how="cross")
        .filter(micros("submit_time") <= micros("_capture_end") - wait_ms * 1000)
        .select("source_ip", "source_port", "dest_ip", "dest_port", "message_type",
                "sequence_number", "submit_time")
    )


def orphan_responses(ev) -> DataFrame:
    """Response rows with no request of their key at or before them."""
    return _per_part(lambda e: e.filter(~F.col("is_req") & F.col("req_start").isNull()).select(*S.PDU_COLUMNS), ev)


def duplicate_responses(ev) -> DataFrame:
    """Requests answered by at least two distinct response packets."""
    return _per_part(_duplicates_of, ev)


def _duplicates_of(ev: DataFrame) -> DataFrame:
    kcols = ["k_" + c for c in KEY]
    resp = ev.filter(~F.col("is_req") & F.col("req_start").isNotNull())
    g = resp.groupBy(*kcols, "req_start").agg(
        F.count_distinct(F.col("capture_file"), F.col("packet_number")).alias("response_count"),
        F.min_by("command_status", F.struct("t", "command_status")).alias("first_status"),
        F.max_by("command_status", F.struct("t", "command_status")).alias("last_status"),
    )
    return g.filter(F.col("response_count") >= 2).select(
        *[F.col("k_" + c).alias(c) for c in ["source_ip", "source_port", "dest_ip", "dest_port",
                                              "message_type", "sequence_number"]],
        F.col("req_start").alias("submit_time"),
        "response_count", "first_status", "last_status",
    )


def sequence_reuse(ev) -> DataFrame:
    """Connection/type/sequence numbers used for more than one (collapsed) request."""
    return _per_part(_reuse_of, ev)


def _reuse_of(ev: DataFrame) -> DataFrame:
    kcols = ["k_" + c for c in KEY]
    return (
        ev.filter(F.col("new_req"))
        .groupBy(*kcols)
        .agg(F.count(F.lit(1)).alias("uses"), F.min("t").alias("first_time"), F.max("t").alias("last_time"))
        .filter(F.col("uses") > 1)
        .select(*[F.col(k).alias(k[2:]) for k in kcols], "uses", "first_time", "last_time")
    )


def correlate_by_sequence(pdus: DataFrame) -> DataFrame:
    """Pair by sequence number and type only, ignoring connections and times.

    Responses are first reduced to one winner per (sequence_number, type) with a
    partial aggregate; the left join then sees one row per key on the response
    side.  A sequence number shared by many requests skews only the request side,
    which adaptive skew-join splitting divides.
    """
    is_req = F.col("message_type").isin(*S.REQUEST_TYPES)
    responses = (
        pdus.filter(~is_req)
        .select(
            "sequence_number",
            F.when(F.col("message_type") == "Submit_SM_RESP", "Submit_SM").otherwise("Deliver_SM").alias("message_type"),
            "event_time", "command_status",
        )
        .groupBy("sequence_number", "message_type")
        .agg(F.max_by(F.struct(F.col("event_time").alias("rt"), F.col("command_status").alias("st")),
                      F.struct("event_time", "command_status")).alias("_r"))
    )
    requests = pdus.filter(is_req).select(
        "sequence_number", "message_type", "source_ip", "source_port", "dest_ip", "dest_port",
        F.col("event_time").alias("submit_time"))
    j = requests.join(responses, ["sequence_number", "message_type"], "left")
    return j.select(
        "sequence_number", "message_type", "source_ip", "source_port", "dest_ip", "dest_port",
        "submit_time",
        F.col("_r.rt").alias("submit_resp_time"),
        ms_between(F.col("_r.rt"), F.col("submit_time")).alias("latency_ms"),
        F.col("_r.st").alias("command_status"),
    )


def sequence_span(pdus: DataFrame) -> DataFrame:
    """Per sequence number: first and last event time and their distance in ms."""
    return (
        pdus.groupBy("sequence_number")
        .agg(F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
        .withColumn("span_ms", ms_between(F.col("last_time"), F.col("first_time")))
    )


# --- SQL statements of the same results (DuckDB dialect), for cross-checking ---------------

# Requests and responses under the request key, marked with the start of the
# latest request at or before them (repeats within 60 s collapse).
PAIRING_EVENTS_SQL = f"""
WITH _d AS ({DECODED_PDUS_SQL}),
_e AS (
  SELECT *,
         message_type IN ('Submit_SM', 'Deliver_SM') AS is_req,
         CASE WHEN message_type IN ('Submit_SM', 'Deliver_SM') THEN source_ip ELSE dest_ip END AS k_source_ip,
         CASE WHEN message_type IN ('Submit_SM', 'Deliver_SM') THEN source_port ELSE dest_port END AS k_source_port,
         CASE WHEN message_type IN ('Submit_SM', 'Deliver_SM') THEN dest_ip ELSE source_ip END AS k_dest_ip,
         CASE WHEN message_type IN ('Submit_SM', 'Deliver_SM') THEN dest_port ELSE source_port END AS k_dest_port,
         CASE WHEN message_type IN ('Submit_SM', 'Submit_SM_RESP') THEN 'Submit_SM' ELSE 'Deliver_SM' END AS k_message_type
  FROM _d
),
_o AS (
  SELECT *,
         last_value(CASE WHEN is_req THEN epoch_us(event_time) END IGNORE NULLS) OVER (
           PARTITION BY k_source_ip, k_source_port, k_dest_ip, k_dest_port, k_message_type, sequence_number
           ORDER BY event_time, CASE WHEN is_req THEN 0 ELSE 1 END, capture_file, packet_number
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _prev_req
  FROM _e
),
_n AS (
  SELECT *, is_req AND (_prev_req IS NULL OR epoch_us(event_time) - _prev_req >= 60000000) AS new_req
  FROM _o
)
SELECT *,
       last_value(CASE WHEN new_req THEN event_time END IGNORE NULLS) OVER (
         PARTITION BY k_source_ip, k_source_port, k_dest_ip, k_dest_port, k_message_type, sequence_number
         ORDER BY event_time, CASE WHEN is_req THEN 0 ELSE 1 END, capture_file, packet_number
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS req_start
FROM _n
"""

# Transactions without the body-derived addresses.
PACKET_TRANSACTION_TIMES_SQL = f"""
WITH _ev AS ({PAIRING_EVENTS_SQL})
SELECT sequence_number, k_message_type AS message_type, k_source_ip AS source_ip,
       k_source_port AS source_port, k_dest_ip AS dest_ip, k_dest_port AS dest_port,
       req_start AS submit_time,
       arg_max(CASE WHEN NOT is_req THEN event_time END, CASE WHEN NOT is_req THEN (event_time, command_status) END) AS submit_resp_time,
       arg_max(CASE WHEN NOT is_req THEN command_status END, CASE WHEN NOT is_req THEN (event_time, command_status) END) AS command_status
FROM _ev WHERE req_start IS NOT NULL
GROUP BY ALL
"""

PACKET_LATENCY_PER_MINUTE_SQL = f"""
WITH _t AS ({PACKET_TRANSACTION_TIMES_SQL})
SELECT date_trunc('minute', submit_time) AS minute,
       avg((epoch_us(submit_resp_time) - epoch_us(submit_time)) / 1000.0) AS avg_latency
FROM _t WHERE submit_resp_time IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

UNANSWERED_REQUESTS_SQL = f"""
WITH _t AS ({PACKET_TRANSACTION_TIMES_SQL})
SELECT source_ip, source_port, dest_ip, dest_port, message_type, sequence_number, submit_time
FROM _t
WHERE submit_resp_time IS NULL
  AND epoch_us(submit_time) <= (SELECT epoch_us(max(event_time)) FROM packets) - 60000000
"""

ORPHAN_RESPONSES_SQL = f"""
WITH _ev AS ({PAIRING_EVENTS_SQL})
SELECT capture_file, packet_number, event_time, source_ip, source_port, dest_ip, dest_port,
       command_id, command_status, sequence_number, message_type
FROM _ev WHERE NOT is_req AND req_start IS NULL
"""

DUPLICATE_RESPONSES_SQL = f"""
WITH _ev AS ({PAIRING_EVENTS_SQL})
SELECT k_source_ip AS source_ip, k_source_port AS source_port, k_dest_ip AS dest_ip,
       k_dest_port AS dest_port, k_message_type AS message_type, sequence_number,
       req_start AS submit_time,
       count(DISTINCT (capture_file, packet_number)) AS response_count,
       arg_min(command_status, (event_time, command_status)) AS first_status,
       arg_max(command_status, (event_time, command_status)) AS last_status
FROM _ev WHERE NOT is_req AND req_start IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT (capture_file, packet_number)) >= 2
"""

SEQUENCE_REUSE_SQL = f"""
WITH _ev AS ({PAIRING_EVENTS_SQL})
SELECT k_source_ip AS source_ip, k_source_port AS source_port, k_dest_ip AS dest_ip,
       k_dest_port AS dest_port, k_message_type AS message_type, sequence_number,
       count(*) AS uses, min(event_time) AS first_time, max(event_time) AS last_time
FROM _ev WHERE new_req
GROUP BY ALL HAVING count(*) > 1
"""

CORRELATE_BY_SEQUENCE_SQL = f"""
WITH _d AS ({DECODED_PDUS_SQL}),
_r AS (
  SELECT sequence_number,
         CASE WHEN message_type = 'Submit_SM_RESP' THEN 'Submit_SM' ELSE 'Deliver_SM' END AS message_type,
         arg_max(event_time, (event_time, command_status)) AS rt,
         arg_max(command_status, (event_time, command_status)) AS st
  FROM _d WHERE message_type IN ('Submit_SM_RESP', 'Deliver_SM_RESP')
  GROUP BY 1, 2
)
SELECT q.sequence_number, q.message_type, q.source_ip, q.source_port, q.dest_ip, q.dest_port,
       q.event_time AS submit_time, r.rt AS submit_resp_time,
       (epoch_us(r.rt) - epoch_us(q.event_time)) / 1000.0 AS latency_ms, r.st AS command_status
FROM _d q LEFT JOIN _r r USING (sequence_number, message_type)
WHERE q.message_type IN ('Submit_SM', 'Deliver_SM')
"""

SEQUENCE_SPAN_SQL = f"""
WITH _d AS ({DECODED_PDUS_SQL})
SELECT sequence_number, min(event_time) AS first_time, max(event_time) AS last_time,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000.0 AS span_ms
FROM _d GROUP BY 1
"""
