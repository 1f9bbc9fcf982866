"""Throughput limits and incidents at their edges; all rows are made up."""

import datetime

from pdulens import schemas as S
from pdulens.operators.incidents import alert_incidents
from pdulens.operators.limits import gateway_throughput_limits

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)


def at(seconds):  # None: no time
    return None if seconds is None else T0 + datetime.timedelta(seconds=seconds)


def transactions(spark, rows):
    return spark.createDataFrame([tuple({"message_type": "Submit_SM", **r}.get(c) for c in S.TRANSACTION_COLUMNS) for r in rows], S.TRANSACTIONS)


def test_limit_in_force_when_the_minute_starts(spark):
    tx = transactions(spark, [dict(dest_ip=g, submit_time=at(s)) for g in ("a", "b", "c") for s in (0, 0.2, 0.9, 5, 60, 60.5, 125)]
                      + [dict(dest_ip="a", submit_time=None), dict(dest_ip="a", message_type="Deliver_SM", submit_time=at(300))])
    limits = spark.createDataFrame([
        (5, "a", at(-90_000), 2),   # in force since the day before
        (9, "a", at(30), 0),        # within a minute: counts from the next
        (1, "a", at(120), 7), (12, "a", at(120), None),  # the later entry corrects the earlier one
        (2, "b", at(0), 3), (3, "b", at(60), 1),
    ], "limit_id long, gateway_ip string, effective_from timestamp, max_per_second long")
    got = {(r.gateway, int((r.minute - T0).total_seconds())): (r.submit_count, r.limit_per_second, [int((s - T0).total_seconds()) for s in r.exceeded_seconds])
           for r in gateway_throughput_limits(tx, limits).collect()}
    assert got == {("a", 0): (4, 2, [0]), ("a", 60): (2, 0, [60]), ("a", 120): (1, None, []),
                   ("b", 0): (4, 3, []), ("b", 60): (2, 1, [60]), ("b", 120): (1, 1, []),
                   ("c", 0): (4, None, []), ("c", 60): (2, None, []), ("c", 120): (1, None, [])}


def test_incidents_and_their_traffic(spark):
    alerts = spark.createDataFrame([(i, at(s), "slow") for i, s in enumerate([0, 0, 59.999, 119.999, 200_000])], "alert_id long, timestamp timestamp, alert_message string")
    tx = transactions(spark, [dict(dest_ip="g2", submit_resp_time=at(s), latency_ms=ms) for s, ms in
                              [(-60, 900.0), (-59.999999, 700.0), (59.999, 501.0), (60, 800.0), (119.999, 500.0), (120, 999.0), (None, 999.0)]]
                      + [dict(source_ip="g1", message_type="Deliver_SM", submit_resp_time=at(10), latency_ms=600.0)])
    got = [tuple(r) for r in alert_incidents(alerts, tx).orderBy("incident_start").collect()]
    assert got == [(at(0), at(59.999), 3, 3, 700.0, "g2"), (at(119.999), at(119.999), 1, 1, 800.0, "g2"), (at(200_000), at(200_000), 1, 0, None, None)]
    assert alert_incidents(alerts.limit(0), tx).count() == 0
