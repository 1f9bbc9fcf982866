"""Capture framing on synthetic pcap files written by the test (contents made up)."""

import datetime
import struct

from pdulens import schemas as S
from pdulens.operators import capture


def ipv4_tcp_frame(src, dst, sport, dport, payload, vlan=False, pad_to=60):
    tcp = struct.pack(">HHIIBBHHH", sport, dport, 0, 0, 5 << 4, 0x18, 1024, 0, 0) + payload
    total = 20 + len(tcp)
    ip = struct.pack(">BBHHHBBH4s4s", 0x45, 0, total, 0, 0, 64, 6, 0,
                     bytes(map(int, src.split("."))), bytes(map(int, dst.split("."))))
    eth = b"\x00" * 12 + ((b"\x81\x00\x00\x05") if vlan else b"") + b"\x08\x00"
    frame = eth + ip + tcp
    return frame + b"\x00" * max(0, pad_to - len(frame))


def udp_frame(payload):
    udp = struct.pack(">HHHH", 5000, 6000, 8 + len(payload), 0) + payload
    ip = struct.pack(">BBHHHBBH4s4s", 0x45, 0, 20 + len(udp), 0, 0, 64, 17, 0, b"\x01\x02\x03\x04",
                     b"\x05\x06\x07\x08")
    return b"\x00" * 12 + b"\x08\x00" + ip + udp


def pcap(records, big=False, nanos=False, truncate=0):
    e = ">" if big else "<"
    magic = 0xA1B23C4D if nanos else 0xA1B2C3D4
    out = struct.pack(e + "IHHiIII", magic, 2, 4, 0, 0, 65535, 1)
    for sec, frac, frame in records:
        out += struct.pack(e + "IIII", sec, frac, len(frame), len(frame)) + frame
    return out[:len(out) - truncate] if truncate else out


SUBMIT = bytes.fromhex("00000010000000040000000000000001")
RESP = bytes.fromhex("00000010800000040000005800000001")


def _files(spark, items):
    rows = [(path, datetime.datetime(2026, 2, 21), len(content), content) for path, content in items]
    return spark.createDataFrame(rows, S.CAPTURE_FILES)


def test_framing_both_orders_and_units(spark):
    recs = [(1771632000, 123456, ipv4_tcp_frame("10.0.0.1", "10.0.0.2", 40000, 2775, SUBMIT)),
            (1771632001, 5, ipv4_tcp_frame("10.0.0.2", "10.0.0.1", 2775, 40000, RESP, vlan=True)),
            (1771632002, 0, udp_frame(b"xyz"))]
    ns_recs = [(s, f * 1000 + 999, fr) for s, f, fr in recs]
    files = _files(spark, [("le_us.pcap", pcap(recs)), ("be_ns.pcap", pcap(ns_recs, big=True, nanos=True)),
                           ("cut.pcap", pcap(recs, truncate=10)), ("ng.pcapng", bytes.fromhex("0a0d0d0a") + b"\x00" * 40)])
    pk = {(r.capture_file, r.packet_number): r for r in capture.frame_packets(files).collect()}
    assert len(pk) == 3 + 3 + 2
    a, b = pk[("le_us.pcap", 1)], pk[("be_ns.pcap", 1)]
    assert a.payload == SUBMIT and b.payload == SUBMIT  # padding excluded by the IP length
    assert a.event_time == b.event_time == datetime.datetime(2026, 2, 21, 0, 0, 0, 123456)
    assert pk[("le_us.pcap", 2)].source_port == 2775 and pk[("le_us.pcap", 2)].payload == RESP
    assert pk[("le_us.pcap", 3)].ip_protocol == 17 and pk[("le_us.pcap", 3)].payload == b"xyz"

    summary = {r.path: r for r in capture.capture_summary(files).collect()}
    assert summary["le_us.pcap"].record_count == 3 and summary["le_us.pcap"].truncated is False
    assert summary["le_us.pcap"].smpp_pdu_count == 2
    assert (summary["be_ns.pcap"].byte_order, summary["be_ns.pcap"].time_unit) == ("big", "ns")
    assert summary["cut.pcap"].record_count == 2 and summary["cut.pcap"].truncated is True
    assert summary["ng.pcapng"].format == "pcapng" and summary["ng.pcapng"].record_count is None
    assert {r.path for r in capture.rejected_files(capture.capture_summary(files)).collect()} == {
        "cut.pcap", "ng.pcapng"}


def test_topic_records(spark):
    import json
    recs = [(1771632000, 0, ipv4_tcp_frame("10.0.0.1", "10.0.0.2", 40000, 2775, SUBMIT)),
            (1771632000, 250000, ipv4_tcp_frame("10.0.0.2", "10.0.0.1", 2775, 40000, RESP))]
    out = capture.pdu_topic_records(capture.capture_pdus(_files(spark, [("a.pcap", pcap(recs))]))).collect()
    by_topic = {r.topic: json.loads(r.value) for r in out}
    assert by_topic["smpp-submit"] == {"sequence_number": 1, "command_id": 4, "command_status": None,
                                       "message_type": "Submit_SM", "submit_time_ms": 1771632000000,
                                       "response_time_ms": None}
    assert by_topic["smpp-response"] == {"sequence_number": 1, "command_status": 88,
                                         "message_type": "Submit_SM_RESP", "response_time_ms": 1771632000250}
