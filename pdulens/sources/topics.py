"""Broker topic records as DataFrames, from a broker or from a folder of record files.

With a broker, `format="kafka"` reads ``subscribe``d topics through Spark's
Kafka source and keeps the canonical columns (topic, partition, offset,
timestamp, key, value).  Offline, a topic is a folder of Parquet files with the
same columns.  Either way the result works in batch and, with ``stream=True``,
in Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdulens import schemas as S


def topic_records(spark: SparkSession, topics, fmt: str = "parquet", path: str | None = None,
                  stream: bool = False, starting_offsets: str = "earliest",
                  max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Records of `topics` (a name or a list) in the canonical record schema."""
    names = [topics] if isinstance(topics, str) else list(topics)
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        r = (reader.format("kafka").option("subscribe", ",".join(names))
             .option("startingOffsets", starting_offsets).options(**options).load())
        return r.select("topic", "partition", "offset", "timestamp", "key", "value")
    r = reader.schema(S.TOPIC_MESSAGES).format(fmt).options(**options)
    if stream and max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path).filter(F.col("topic").isin(*names))
