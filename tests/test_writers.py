"""Job writers: reruns leave stored tables unchanged; quarantine and pass folders split the records."""

import os

from pyspark.sql import functions as F

from pdulens.plans import capture_jobs, packet_jobs


def test_packet_transactions_rerun_is_stable(spark, sf001, scratch):
    path = f"{scratch}/tx"
    packet_jobs.store_packet_transactions(spark, sf001, path)
    first = sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)
    packet_jobs.store_packet_transactions(spark, sf001, path)
    again = sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)
    assert first == again and len(first) == packet_jobs.packet_transactions(spark, sf001).count()
    assert all(d.startswith("day=") for d in os.listdir(path) if not d.startswith(("_", ".")))


def test_capture_ingest_rerun_is_stable(spark, sf001, scratch):
    good = spark.read.parquet(f"{sf001}/capture_files.parquet").select("path", "content")
    # A made-up file that is no capture.
    files = good.unionByName(spark.createDataFrame([("bad.pcap", bytearray(b"not a capture file at all"))], good.schema))
    for _ in range(2):
        capture_jobs.ingest_capture_files(files, f"{scratch}/pdus", f"{scratch}/rejected")
    pdus = spark.read.parquet(f"{scratch}/pdus")
    assert pdus.count() == capture_jobs.capture_file_ingest(spark, sf001).count() > 0
    rejected = [r.path for r in spark.read.parquet(f"{scratch}/rejected").collect()]
    assert rejected.count("bad.pcap") == 1 and len(rejected) == len(set(rejected))


def test_capture_files_of_one_day_ingested_one_by_one(spark, sf001, scratch):
    whole = capture_jobs.capture_file_ingest(spark, sf001)
    first = whole.first().event_time.date()
    halves = [whole.where("packet_number % 2 = 0").withColumn("capture_file", F.lit("09.pcap")),
              whole.where("packet_number % 2 = 1").withColumn("capture_file", F.lit("file:/10 o'clock.pcap"))]
    for part in (halves[0], halves[1], halves[0]):
        capture_jobs.write_pdu_table(part, f"{scratch}/pdus")
    stored = spark.read.parquet(f"{scratch}/pdus")
    assert stored.count() == whole.count() and stored.where(F.col("day") == F.lit(first)).select("capture_file").distinct().count() == 2
