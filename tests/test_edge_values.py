"""Values at the edges of rules; all are made up for the tests."""

import datetime

import pytest

from pdulens import schemas as S
from pdulens.operators import reports
from pdulens.streaming.topic_streams import deduplicated


def transactions(spark, rows):
    return spark.createDataFrame([{f.name: r.get(f.name) for f in S.TRANSACTIONS.fields} for r in rows], S.TRANSACTIONS)


def test_white_space_senders_are_blank(spark):
    tx = transactions(spark, [{"source_addr": a} for a in ("\t", "\n ", " ", None, "a ")])
    assert {r.rule: r.violation_count for r in reports.transaction_validation(tx).collect()}["blank_source_addr"] == 4


def test_equal_latencies_are_no_anomaly(spark):
    start = datetime.datetime(2026, 2, 1)
    tx = transactions(spark, [{"message_type": "Submit_SM", "source_ip": "a", "dest_ip": "172.20.1.10", "latency_ms": 100.1, "command_status": 0,
                               "submit_time": start + datetime.timedelta(minutes=m, seconds=k), "submit_resp_time": start}
                              for m in range(60) for k in range(1 + m % 7)])
    assert reports.latency_baseline_anomalies(tx).count() == 0


def test_late_topic_records_count(spark, scratch):
    """Days-old records that arrive after newer ones stay, and copies of either are dropped."""
    schema = "topic string, partition int, offset long, timestamp timestamp, value string"
    new, old = datetime.datetime(2026, 2, 10), datetime.datetime(2026, 2, 1)
    for step, rows in enumerate([[("t", 0, 5, new, "n")], [("t", 0, 1, old, "o")], [("t", 0, 5, new, "n"), ("t", 0, 1, old, "o")]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        query = (deduplicated(spark.readStream.schema(schema).parquet(f"{scratch}/in")).writeStream.format("parquet")
                 .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
        query.awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 5]
