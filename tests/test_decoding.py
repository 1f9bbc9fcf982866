"""Header, body and option decoding on fixed byte vectors (all payloads made up for tests)."""

from pdulens.operators import bodies, decode
from tests.conftest import packet_rows

HEADER_CASES = [
    ("00000010 00000004 00000000 00000001", ("Submit_SM", 1, None)),
    ("00000010 80000004 00000058 00000001", ("Submit_SM_RESP", 1, 88)),
    ("00000010 00000005 00000000 00000002", ("Deliver_SM", 2, None)),
    ("00000010 80000005 00000000 00000002", ("Deliver_SM_RESP", 2, 0)),
    ("00000010 80000004 00000058 FFFFFFFF", ("Submit_SM_RESP", 4294967295, 88)),
    ("000000FF 00000004 00000008 00000003", ("Submit_SM", 3, None)),
    ("00000010 00000004 00000000 00000004 00000010 00000004 00000000 00000005", ("Submit_SM", 4, None)),
    ("00000010 00000015 00000000 00000006", None),
    ("00000010 00000004 00000000 000001", None),
    ("", None),
]


def test_header_vectors(spark):
    df = packet_rows(spark, [h for h, _ in HEADER_CASES])
    got = {r.packet_number: (r.message_type, r.sequence_number, r.command_status)
           for r in decode.decode_headers(df).collect()}
    for i, (_, want) in enumerate(HEADER_CASES, start=1):
        assert got.get(i) == want, (i, got.get(i), want)


def test_filters_drop_non_tcp_and_keep_repeats(spark):
    df = packet_rows(spark, ["00000010 00000004 00000000 00000001"] * 3 + [""],
                     ip_protocol=[6, 6, 17, 6], source_port=[40000, 40000, None, 40000])
    assert decode.tcp_payload_filter(df).count() == 2
    assert decode.decode_headers(df).count() == 2
    assert decode.port_filter(df).count() == 4


BODY = ("0000002c 00000004 00000000 00000009 434d5400 0101 31313100 0101 32323200 "
        "000000000000000000 02 6869")
TLV_TAIL = "0005 0001 41   1501 0005 68656C6C6F   0ABC 0002 4F4B   0006 0009 41"


def _pdus(spark, payloads):
    return decode.decoded_pdus(packet_rows(spark, payloads), keep_payload=True)


def test_body_vector(spark):
    rows = bodies.message_bodies(_pdus(spark, [BODY])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.sequence_number, r.service_type, r.source_addr, r.destination_addr) == (9, "CMT", "111", "222")
    assert (r.esm_class, r.data_coding, r.short_message) == (0, 0, "hi")
    opts = bodies.message_options(_pdus(spark, [BODY])).collect()[0]
    assert opts.tlv_parameters == {}


def test_option_vector_stops_at_cut_option(spark):
    rows = bodies.message_options(_pdus(spark, [BODY + TLV_TAIL])).collect()
    assert rows[0].tlv_parameters == {
        "dest_addr_subunit": "A", "message_payload": "68656c6c6f", "unknown_0x0ABC": "OK"}


def test_repeated_option_last_wins(spark):
    tail = "0005 0001 41 0005 0001 42"
    rows = bodies.message_options(_pdus(spark, [BODY + tail])).collect()
    assert rows[0].tlv_parameters == {"dest_addr_subunit": "B"}


def test_truncated_bodies_are_dropped(spark):
    cut_text = BODY[:-2]  # sm_length says 2 bytes, one is present
    no_nul = "00000020 00000004 00000000 0000000a 434d54"
    assert bodies.message_bodies(_pdus(spark, [cut_text, no_nul])).count() == 0


def test_invalid_utf8_is_skipped(spark):
    # source_addr bytes 31 ff 32: the invalid byte is skipped.
    body = ("00000030 00000004 00000000 0000000b 00 0101 31ff3200 0101 32323200 "
            "000000000000000000 00")
    r = bodies.message_bodies(_pdus(spark, [body])).collect()[0]
    assert r.source_addr == "12" and r.short_message == ""


def test_packed_payloads(spark):
    df = packet_rows(spark, ["00000010 00000004 00000000 00000004 00000010 00000004 00000000 00000005",
                             "00000020 00000004 00000000 00000001",
                             "00000010 00000004 00000000 00000001"])
    kinds = {r.packet_number: r.kind for r in decode.packed_payloads(df).collect()}
    assert kinds == {1: "extra_bytes", 2: "short_payload"}


def _segment(ref, total, seq, text_hex, coding="00"):
    text_len = len(bytes.fromhex(text_hex))
    body = ("00000000 00000004 00000000 00000001 00 0101 414100 0101 424200 000000 00 00 00 00 "
            f"{coding} 00 {text_len:02x} {text_hex} "
            f"020C 0002 {ref:04x} 020E 0001 {total:02x} 020F 0001 {seq:02x}")
    return body


def test_multipart_reassembly(spark):
    payloads = [_segment(7, 2, 2, "776f726c64"), _segment(7, 2, 1, "68656c6c6f20"),
                _segment(9, 3, 1, "61"), _segment(9, 3, 1, "61")]
    rows = {r.ref_num: r for r in bodies.multipart_reassembly(_pdus(spark, payloads)).collect()}
    assert rows[7].complete and rows[7].text == "hello world" and rows[7].segments_seen == 2
    assert not rows[9].complete and rows[9].text is None and rows[9].segments_seen == 1


def test_multipart_utf16(spark):
    payloads = [_segment(5, 1, 1, "00680069", coding="08")]
    r = bodies.multipart_reassembly(_pdus(spark, payloads)).collect()[0]
    assert r.complete and r.text == "hi"


def test_multipart_utf16_with_lone_surrogate(spark):
    # A lone high surrogate (D800) between "h" and "i" is skipped, not fatal.
    payloads = [_segment(6, 1, 1, "0068D8000069", coding="08")]
    r = bodies.multipart_reassembly(_pdus(spark, payloads)).collect()[0]
    assert r.complete and r.text == "hi"


def test_multipart_utf16_surrogate_pair(spark):
    payloads = [_segment(8, 1, 1, "D83DDE00", coding="08")]
    r = bodies.multipart_reassembly(_pdus(spark, payloads)).collect()[0]
    assert r.text == "\U0001F600"


def test_message_text_stats(spark):
    plain = BODY
    udh = BODY.replace("000000000000000000 02 6869", "400000000000000000 02 6869")
    payloads = [plain, udh, _segment(7, 2, 1, "6869"), BODY[:-4]]
    rows = bodies.message_text_stats(_pdus(spark, payloads)).collect()
    by_src = {r.source_addr: r for r in rows}
    assert by_src["111"].message_count == 2 and by_src["111"].segmented_count == 1
    assert by_src["AA"].message_count == 1 and by_src["AA"].segmented_count == 1
    assert by_src["111"].avg_text_bytes == 2.0 and by_src["111"].max_text_bytes == 2
