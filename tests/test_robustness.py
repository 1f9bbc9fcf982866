"""Arbitrary and corrupted payloads never fail a decoding job (all bytes made up for the test)."""

import random

from pdulens.operators import bodies, decode, pairing
from tests.conftest import packet_rows


def _payloads(seed: int, n: int = 400):
    rnd = random.Random(seed)
    valid_body = bytes.fromhex("0000002c000000040000000000000009434d54000101313131000101323232"
                               "0000000000000000000002686900050001411501000568656c6c6f")
    out = []
    for i in range(n):
        kind = i % 4
        if kind == 0:
            b = bytes(rnd.getrandbits(8) for _ in range(rnd.randint(0, 80)))
        elif kind == 1:
            b = valid_body[:rnd.randint(0, len(valid_body))]
        elif kind == 2:
            b = bytearray(valid_body)
            for _ in range(rnd.randint(1, 6)):
                b[rnd.randrange(16, len(b))] = rnd.getrandbits(8)
            b = bytes(b)
        else:
            head = bytes.fromhex(rnd.choice(["00000004", "00000005", "80000004", "80000005"]))
            b = bytes(4) + head + bytes(rnd.getrandbits(8) for _ in range(rnd.randint(8, 300)))
        out.append(b.hex())
    return out


def test_random_payloads_decode_without_failure(spark):
    df = packet_rows(spark, _payloads(11))
    pdus = decode.decoded_pdus(df, keep_payload=True)
    assert decode.decode_headers(df).count() >= 100
    bodies.message_bodies(pdus).collect()
    bodies.message_options(pdus).collect()
    bodies.multipart_reassembly(pdus).collect()
    bodies.submit_log(pdus).collect()
    decode.packed_payloads(df).collect()
    pairing.packet_transactions(bodies.request_addresses(pdus)).collect()
