"""TCP retransmissions; payloads and addresses are made up."""

import random

from pdulens.operators import decode
from tests.conftest import packet_rows

START = 1_700_000_040_000_000  # a whole minute


def found(rows):
    micros = lambda t: round(t.timestamp() * 1_000_000) if t else None
    return sorted((r.capture_file, r.packet_number, micros(r.event_time), micros(r.original_time))
                  for r in decode.retransmitted_packets(rows).collect())


def brute_force(rows):
    rows = {(r.capture_file, r.packet_number): r for r in rows.collect() if r.ip_protocol == 6 and r.payload}
    places = sorted((round(r.event_time.timestamp() * 1_000_000), *k) for k, r in rows.items())
    sent = lambda p: tuple(rows[p[1:]][c] for c in ("source_ip", "source_port", "dest_ip", "dest_port", "payload"))
    want = []
    for i, p in enumerate(places):
        earlier = [q[0] for q in places[:i] if sent(q) == sent(p) and p[0] - q[0] <= 1_000_000]
        want += [(*p[1:], p[0], earlier[-1])] if earlier else []
    return sorted(want)


def test_equals_brute_force_with_copied_rows_absent_ports_and_slot_borders(spark):
    n, rng = 400, random.Random(5)
    pick = lambda *of: [rng.choice(of) for _ in range(n)]
    # Steps of a quarter of a second cross a minute's border twice; some packets share their time.
    rows = packet_rows(spark, pick("aa", "ab", "", "aa00"), START - 30_000_000, 250_000, source_port=pick(None, 7),
                       dest_port=pick(None, 7), capture_file=pick("a", "b"), ip_protocol=pick(6, 6, 6, 17))
    same_time = packet_rows(spark, ["aa"] * 9, START, 0, packet_number=list(range(1000, 1009)), source_port=7, dest_port=None)
    rows = rows.union(same_time)
    want = brute_force(rows)
    assert len(want) > 30
    assert found(rows) == want and found(rows.union(rows)) == want


def test_a_gap_of_one_second_counts_across_slots(spark):
    for start in (START - 1_000_000, START - 1, START):
        assert len(found(packet_rows(spark, ["aa"] * 2, start, 1_000_000))) == 1
        assert not found(packet_rows(spark, ["aa"] * 2, start, 1_000_001))


def test_payloads_are_not_shuffled(spark):
    plan = decode.retransmitted_packets(packet_rows(spark, ["aa"])).filter("packet_number > 0")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    above = plan[:plan.index("Exchange hashpartitioning")]
    assert "payload" not in above
