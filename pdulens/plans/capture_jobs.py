"""Jobs over raw capture files (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdulens.functions.timefuncs import utc_day
from pdulens.operators import capture as C
from pdulens.session import apply_settings
from pdulens.sources import tables
from pdulens.streaming.common import read_parquet_or_empty


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_settings(spark)
    return tables.capture_files(spark, data_dir)


def capture_file_ingest(spark, data_dir):
    """Decoded PDUs of every capture file (no port filter)."""
    return C.capture_pdus(_files(spark, data_dir))


def capture_file_summary(spark, data_dir):
    return C.capture_summary(_files(spark, data_dir))


def capture_topic_publish(spark, data_dir):
    return C.pdu_topic_records(C.capture_pdus(_files(spark, data_dir)))


def write_pdu_table(pdus: DataFrame, path: str) -> None:
    """Writes decoded PDUs partitioned by UTC day of event_time and, within it, by capture file.

    Files of one day may come one after another: a file replaces only its own rows, so
    writing it again changes nothing.
    """
    (pdus.withColumn("day", utc_day("event_time")).withColumn("file_key", F.sha1(F.col("capture_file").cast("binary")))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "file_key").parquet(path))


def ingest_capture_files(files: DataFrame, pdu_path: str, rejected_path: str) -> None:
    """Frames and decodes capture files into the day-partitioned PDU table and reports rejected files, each once."""
    write_pdu_table(C.capture_pdus(files), pdu_path)
    rejected = C.rejected_files(C.capture_summary(files))
    known = read_parquet_or_empty(files.sparkSession, rejected_path, rejected.schema).select("path")
    rejected.join(known, "path", "left_anti").write.mode("append").parquet(rejected_path)


def publish_records(records: DataFrame, fmt: str = "kafka", **options) -> None:
    """Publishes (topic, value) records unkeyed; with the kafka format each row goes to its topic."""
    records.write.format(fmt).options(**options).save()


def rejected_capture_files(spark, data_dir):
    """Capture files the ingest cannot fully use: not classic pcap, or cut short mid-record."""
    return C.rejected_files(C.capture_summary(_files(spark, data_dir)))
