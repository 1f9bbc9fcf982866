"""Upserts, status updates and retention, as transforms and as partition rewrites."""

import datetime

import pytest

from pdulens import schemas as S
from pdulens.operators import maintenance as M

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)
WRITES = ("write_id long, written_at timestamp, op string, sequence_number long, submit_time timestamp, "
          "submit_resp_time timestamp, source_addr string, destination_addr string, command_status long")


def _tx(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys(S.TRANSACTION_COLUMNS)
        d.update(r)
        full.append(tuple(d[c] for c in S.TRANSACTION_COLUMNS))
    return spark.createDataFrame(full, S.TRANSACTIONS)


def _ms(ms):
    return T0 + datetime.timedelta(milliseconds=ms)


def test_first_write_keeps_submit_side_last_sets_response(spark):
    stored = _tx(spark, [])
    writes = spark.createDataFrame([
        (1, T0, "upsert", 7, _ms(1000), _ms(1200), "A", "X", 0),
        (2, T0, "upsert", 7, _ms(5000), None, "B", "Y", None),
        (3, T0, "upsert", None, _ms(1), None, "C", "Z", None),
        (4, T0, "upsert", None, _ms(2), None, "D", "Z", None),
    ], WRITES)
    out = {(r.sequence_number, r.source_addr): r for r in M.upserted(stored, writes).collect()}
    r = out[(7, "A")]
    assert r.submit_time == _ms(1000) and r.latency_ms is None and r.command_status is None
    assert (None, "C") in out and (None, "D") in out and len(out) == 3


def test_status_update_only_known_keys(spark):
    stored = _tx(spark, [dict(row_id=1, sequence_number=7, command_status=0, submit_time=T0),
                         dict(row_id=2, sequence_number=None, command_status=0, submit_time=T0)])
    writes = spark.createDataFrame([
        (1, T0, "status", 7, None, None, None, None, 8),
        (2, T0, "status", 7, None, None, None, None, None),
        (3, T0, "status", 99, None, None, None, None, 5),
        (4, T0, "status", None, None, None, None, None, 5),
    ], WRITES)
    out = {r.row_id: r.command_status for r in M.status_updated(stored, writes).collect()}
    assert out == {1: None, 2: 0}


def test_retention_boundary(spark):
    as_of = "2026-03-31 12:00:00"
    cutoff = datetime.datetime(2026, 3, 1, 12, 0, 0)
    stored = _tx(spark, [dict(row_id=1, submit_time=cutoff - datetime.timedelta(microseconds=1)),
                         dict(row_id=2, submit_time=cutoff), dict(row_id=3, submit_time=None)])
    assert sorted(r.row_id for r in M.retained(stored, as_of).collect()) == [2, 3]


def test_logs_out_of_order_give_the_state_of_the_whole_log(spark, scratch):
    log = [
        (1, T0, "upsert", 7, _ms(0), None, "A", "X", None),
        (2, T0, "upsert", 7, _ms(86_400_000), _ms(86_400_300), "B", "Y", 0),
        (3, T0, "upsert", None, None, None, "N", None, None),
        (4, T0, "upsert", 9, None, None, "C", None, None),
        (5, T0, "upsert", 7, _ms(0), _ms(400), "A", "X", 8),
        (6, T0, "upsert", 9, _ms(0), _ms(100), "D", None, 0),
    ]
    frame = lambda ids: spark.createDataFrame([log[i - 1] for i in ids], WRITES)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    want = rows(M.upserted(_tx(spark, []), frame(range(1, 7))))
    path = f"{scratch}/transactions"
    # Late first writes move rows to another day, and out of the partition without a day.
    for part in ([2, 6], [5, 3], [1, 4], [2, 3, 5]):
        M.apply_upserts(spark, path, frame(part))
    assert rows(M.read_table(spark, path)) == want
    assert M.apply_upserts(spark, path, frame(range(1, 7))) == 0


def test_replayed_write_keeps_a_newer_status(spark, scratch):
    path = f"{scratch}/transactions"
    first = spark.createDataFrame([(1, T0, "upsert", 7, _ms(0), _ms(5), "A", "X", 0)], WRITES)
    M.apply_upserts(spark, path, first)
    M.apply_status_updates(spark, path, spark.createDataFrame([(2, T0, "status", 7, None, None, None, None, 88)], WRITES))
    M.apply_upserts(spark, path, first)
    assert M.read_table(spark, path).first().command_status == 88


def test_lock_of_a_crashed_writer_expires(spark, scratch):
    M.create_table(spark, scratch)
    with M.writer_lock(spark, scratch):
        with pytest.raises(RuntimeError), M.writer_lock(spark, scratch):
            pass
        with M.writer_lock(spark, scratch, expires_s=-60):
            pass
    with M.writer_lock(spark, scratch):
        pass


LOG = [
    (1, T0, "status", 7, None, None, None, None, 99),
    (2, T0, "upsert", 7, _ms(0), None, "A", "X", None),
    (3, T0, "status", 7, None, None, None, None, 8),
    (4, T0, "status", 1, None, None, None, None, 11),
    (5, T0, "upsert", 7, _ms(0), _ms(400), "A", "X", 0),
    (6, T0, "status", 7, None, None, None, None, None),
    (0, T0, "upsert", 3, _ms(50), _ms(90), "B", "X", 0),
    (8, T0, "status", None, None, None, None, None, 5),
]


def _stored_rows(spark):
    old = T0 - datetime.timedelta(days=40)
    return _tx(spark, [dict(row_id=1, sequence_number=1, command_status=0, submit_time=T0), dict(row_id=2, sequence_number=2, submit_time=old),
                       dict(row_id=3, sequence_number=3, submit_time=old, command_status=1), dict(row_id=4)])


def test_upserts_and_status_writes_in_one_order(spark, scratch):
    as_of = (T0 + datetime.timedelta(days=1)).isoformat(sep=" ")
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    log = spark.createDataFrame(LOG, WRITES)
    want = rows(M.maintained(_stored_rows(spark), log, as_of))
    assert {(r[0], r[1], r[12]) for r in want} == {(1, 1, 11), (4, None, None), (None, 7, None)}
    # The log comes in parts, each time with all before; a repeated run brings no expired row back.
    M.create_table(spark, scratch, _stored_rows(spark))
    for n in (3, 5, 8, 8):
        M.apply_maintenance(spark, scratch, log.where(f"write_id <= {n}"), as_of)
    assert rows(M.read_table(spark, scratch)) == want
