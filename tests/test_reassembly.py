"""PDUs split over packets, packed into one, sent again and cut short; payloads are made up."""

from pdulens.operators import reassembly
from tests.conftest import packet_rows


def pdu(command, sequence, body=b"", length=None):
    return b"".join(x.to_bytes(4, "big") for x in (16 + len(body) if length is None else length, command, 0, sequence)) + body


def found(spark, payloads, **fields):
    slot = fields.pop("slot_us", 60_000_000)
    rows = reassembly.reassembled_pdus(packet_rows(spark, [p.hex() for p in payloads], **fields), slot).collect()
    return sorted((r.packet_number, r.start_byte, r.sequence_number, r.complete) for r in rows)


def test_split_packed_and_retransmitted(spark):
    long, two = pdu(4, 1, b"x" * 50), pdu(4, 2) + pdu(5, 3, b"ab") + pdu(4, 4, b"cd")[:10]
    payloads = [long[:20], long[20:40], long[40:], two, pdu(4, 4, b"cd")[10:], pdu(4, 5), pdu(4, 5)]
    want = [(1, 1, 1, True), (4, 1, 2, True), (4, 17, 3, True), (4, 35, 4, True), (6, 1, 5, True)]
    assert found(spark, payloads) == want
    # Cut into slots of one or two packets, pieces still find their rest.
    assert found(spark, payloads, slot_us=1_000) == want and found(spark, payloads, slot_us=2_000) == want


def test_what_lacks_bytes_is_incomplete(spark):
    payloads = [pdu(4, 1, b"x" * 50)[:30], pdu(4, 2, length=12) + pdu(4, 99), b"tail", pdu(4, 3)[:15], pdu(5, 4), b"GET / HTTP/1.1 and more", pdu(4, 5)]
    assert found(spark, payloads) == [(1, 1, 1, False), (2, 1, 2, False), (5, 1, 4, True), (7, 1, 5, True)]


def test_directions_do_not_mix_and_missing_ports_are_equal(spark):
    long = pdu(4, 1, b"x" * 50)
    got = found(spark, [long[:20], long[20:], long[:30], long[30:]], source_port=[None, None, 7, 8])
    assert got == [(1, 1, 1, True), (3, 1, 1, False)]


def test_copied_rows_count_once_and_rows_move_as_headers_in_few_shuffles(spark):
    long = pdu(4, 1, b"x" * 50)
    packets = packet_rows(spark, [p.hex() for p in (long, long[:30], long[30:], long, pdu(5, 2) + pdu(4, 3, b"yz"))])
    result = reassembly.reassembled_pdus(packets.union(packets), 2_000)
    assert sorted((r.packet_number, r.start_byte, r.complete) for r in result.collect()) == [(1, 1, True), (2, 1, True), (5, 1, True), (5, 17, True)]
    plan = result._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    shuffles = [x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "ReusedExchange" not in x]
    assert len(shuffles) <= 5 and "ReusedExchange" in plan
