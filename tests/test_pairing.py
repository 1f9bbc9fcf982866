"""Request/response pairing on small hand-built captures (made up for tests)."""

from pdulens.operators import bodies, decode, pairing
from tests.conftest import packet_rows

SUB = "00000010 00000004 00000000 {seq:08x}"
SUB_RESP = "00000010 80000004 {st:08x} {seq:08x}"
DLV = "00000010 00000005 00000000 {seq:08x}"

REQ_END = dict(source_ip="10.0.0.1", source_port=40000, dest_ip="10.0.0.2", dest_port=2775)
RESP_END = dict(source_ip="10.0.0.2", source_port=2775, dest_ip="10.0.0.1", dest_port=40000)


def _capture(spark, items):
    """items: (payload_hex, time_ms, endpoints)."""
    payloads = [p for p, _, _ in items]
    times = [t for _, t, _ in items]
    ends = {k: [e[k] for _, _, e in items] for k in REQ_END}
    df = packet_rows(spark, payloads, start_us=0, step_us=0, **ends)
    import datetime
    from pyspark.sql import functions as F
    tmap = {i + 1: datetime.datetime(2026, 1, 1) + datetime.timedelta(milliseconds=t) for i, t in enumerate(times)}
    expr = None
    for n, t in tmap.items():
        expr = F.when(F.col("packet_number") == n, F.lit(t)) if expr is None else expr.when(
            F.col("packet_number") == n, F.lit(t))
    return df.withColumn("event_time", expr.cast("timestamp"))


def _transactions(df):
    pdus = decode.decoded_pdus(df, keep_payload=True)
    return pairing.packet_transactions(bodies.request_addresses(pdus)).collect()


def test_request_and_response(spark):
    rows = _transactions(_capture(spark, [(SUB.format(seq=1), 1000, REQ_END),
                                          (SUB_RESP.format(st=0, seq=1), 1200, RESP_END)]))
    assert len(rows) == 1 and rows[0].latency_ms == 200.0 and rows[0].command_status == 0


def test_request_only_and_response_only(spark):
    rows = _transactions(_capture(spark, [(SUB.format(seq=1), 1000, REQ_END),
                                          (SUB_RESP.format(st=0, seq=2), 1200, RESP_END)]))
    assert len(rows) == 1
    assert rows[0].sequence_number == 1 and rows[0].latency_ms is None and rows[0].command_status is None


def test_last_response_wins(spark):
    rows = _transactions(_capture(spark, [(SUB.format(seq=1), 1000, REQ_END),
                                          (SUB_RESP.format(st=0, seq=1), 1200, RESP_END),
                                          (SUB_RESP.format(st=8, seq=1), 1700, RESP_END)]))
    assert rows[0].latency_ms == 700.0 and rows[0].command_status == 8


def test_type_must_match(spark):
    rows = _transactions(_capture(spark, [(SUB.format(seq=1), 1000, REQ_END),
                                          (DLV.format(seq=1), 1000, REQ_END),
                                          (SUB_RESP.format(st=0, seq=1), 1100, RESP_END)]))
    by_type = {r.message_type: r for r in rows}
    assert by_type["Submit_SM"].latency_ms == 100.0 and by_type["Deliver_SM"].latency_ms is None


def test_connections_are_separate(spark):
    other = dict(REQ_END, source_port=40001)
    other_resp = dict(RESP_END, dest_port=40001)
    rows = _transactions(_capture(spark, [(SUB.format(seq=1), 1000, REQ_END),
                                          (SUB.format(seq=1), 1000, other),
                                          (SUB_RESP.format(st=0, seq=1), 1300, other_resp)]))
    lat = {r.source_port: r.latency_ms for r in rows}
    assert lat == {40000: None, 40001: 300.0}


def test_retransmission_collapses_and_reuse_splits(spark):
    rows = _transactions(_capture(spark, [(SUB.format(seq=1), 0, REQ_END),
                                          (SUB.format(seq=1), 30_000, REQ_END),
                                          (SUB_RESP.format(st=0, seq=1), 30_500, RESP_END),
                                          (SUB.format(seq=1), 200_000, REQ_END),
                                          (SUB_RESP.format(st=20, seq=1), 200_100, RESP_END)]))
    got = sorted((r.latency_ms, r.command_status) for r in rows)
    assert got == [(100.0, 20), (30_500.0, 0)]


def test_response_before_request_is_orphan(spark):
    df = _capture(spark, [(SUB_RESP.format(st=0, seq=1), 900, RESP_END), (SUB.format(seq=1), 1000, REQ_END)])
    ev = pairing.pairing_events(decode.decoded_pdus(df))
    assert pairing.orphan_responses(ev).count() == 1
    assert _transactions(df)[0].latency_ms is None


def test_correlate_ignores_connections(spark):
    other_resp = dict(RESP_END, dest_port=49999)
    df = _capture(spark, [(SUB.format(seq=1), 1000, REQ_END), (SUB_RESP.format(st=0, seq=1), 900, other_resp)])
    rows = pairing.correlate_by_sequence(decode.decoded_pdus(df)).collect()
    assert len(rows) == 1 and rows[0].latency_ms == -100.0


def test_sequence_span_single_event(spark):
    df = _capture(spark, [(SUB.format(seq=5), 1000, REQ_END)])
    assert pairing.sequence_span(decode.decoded_pdus(df)).collect()[0].span_ms == 0.0


def _all_hot(pdus, bucket_us):
    return pairing.pairing_parts(pdus, sample_fraction=1.0, min_sampled=1, bucket_us=bucket_us)


def test_busy_key_plan_matches_on_boundaries(spark):
    # 20 s buckets put the retransmission, the reuse and the response in different buckets.
    df = _capture(spark, [(SUB.format(seq=1), 0, REQ_END),
                          (SUB.format(seq=1), 30_000, REQ_END),
                          (SUB_RESP.format(st=0, seq=1), 30_500, RESP_END),
                          (SUB.format(seq=1), 200_000, REQ_END),
                          (SUB_RESP.format(st=20, seq=1), 200_100, RESP_END),
                          (SUB_RESP.format(st=8, seq=1), 250_000, RESP_END),
                          (SUB_RESP.format(st=0, seq=2), 10, RESP_END)])
    pdus = bodies.request_addresses(decode.decoded_pdus(df, keep_payload=True))
    parts = _all_hot(pdus, 20_000_000)
    assert len(parts) == 2 and parts[0].count() == 0
    got = sorted(map(tuple, pairing.transactions_from_events(parts).collect()), key=repr)
    want = sorted(map(tuple, pairing.packet_transactions(pdus).collect()), key=repr)
    assert got == want
    assert pairing.orphan_responses(parts).count() == 1


def test_busy_key_plan_matches_on_sample_data(spark, sf001):
    from pdulens.sources import tables
    pdus = bodies.request_addresses(decode.decoded_pdus(tables.packets(spark, sf001), keep_payload=True))
    parts = _all_hot(pdus, 600_000_000)
    for fn in (pairing.transactions_from_events, pairing.orphan_responses, pairing.duplicate_responses,
               pairing.sequence_reuse):
        got = sorted(map(tuple, fn(parts).collect()), key=repr)
        want = sorted(map(tuple, fn(pairing.pairing_parts(pdus)).collect()), key=repr)
        assert got == want, fn.__name__
