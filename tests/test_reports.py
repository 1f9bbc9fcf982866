"""Report semantics on small hand-built transaction tables (rows made up for the tests)."""

import datetime

from pdulens import schemas as S
from pdulens.operators import reports

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)


def _tx(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys(S.TRANSACTION_COLUMNS)
        d.update(dict(message_type="Submit_SM", source_ip="10.0.0.1", source_port=40000, dest_ip="172.20.1.10",
                      dest_port=2775))
        d.update(r)
        full.append(tuple(d[c] for c in S.TRANSACTION_COLUMNS))
    return spark.createDataFrame(full, S.TRANSACTIONS)


def _s(sec):
    return T0 + datetime.timedelta(seconds=sec)


def test_window_occupancy_counts_responses_before_new_submits(spark):
    tx = _tx(spark, [
        dict(row_id=1, submit_time=_s(0), submit_resp_time=_s(10)),
        dict(row_id=2, submit_time=_s(5), submit_resp_time=_s(20)),
        dict(row_id=3, submit_time=_s(10), submit_resp_time=_s(11)),   # starts as row 1 ends
        dict(row_id=4, submit_time=_s(15), submit_resp_time=None),     # outstanding for 60 s
        dict(row_id=5, submit_time=_s(16), submit_resp_time=_s(17)),
    ])
    r = reports.connection_window_occupancy(tx).collect()[0]
    assert r.peak_outstanding == 3 and r.peak_time == _s(16)


def test_window_occupancy_spans_hour_buckets(spark):
    # Two requests outstanding across an hour boundary, a third added after it.
    tx = _tx(spark, [
        dict(row_id=1, submit_time=_s(3590), submit_resp_time=_s(3700)),
        dict(row_id=2, submit_time=_s(3595), submit_resp_time=_s(3700)),
        dict(row_id=3, submit_time=_s(3605), submit_resp_time=_s(3606)),
    ])
    r = reports.connection_window_occupancy(tx, bucket_us=3_600_000_000).collect()[0]
    assert r.peak_outstanding == 3 and r.peak_time == _s(3605)


def test_status_shares_sum_to_one(spark):
    tx = _tx(spark, [dict(row_id=i, submit_time=_s(i), command_status=s)
                     for i, s in enumerate([0, 0, 0, 8, 88, None])])
    rows = reports.gateway_status_breakdown(tx).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-12
    assert {r.command_status: r.row_count for r in rows} == {0: 3, 8: 1, 88: 1}
