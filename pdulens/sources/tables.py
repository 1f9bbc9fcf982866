"""Stored tables as DataFrames.

Every table lives as Parquet under a data folder, one ``<name>.parquet`` per
table.  Reads go through ``spark.read.parquet`` so filters and column pruning
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "packets")


def capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_files")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_rows")


def transaction_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_writes")


def alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_rows")


def throughput_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "throughput_limits")


def binary_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Raw files of a folder as (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)


TABLES = ("packets", "capture_files", "topic_messages", "transaction_rows", "transaction_writes", "alert_rows",
          "throughput_limits")


def register_views(spark: SparkSession, data_dir: str, names=TABLES) -> None:
    """Registers each stored table as a temporary view under its own name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, data_dir: str, text: str, args: dict | None = None) -> DataFrame:
    """Runs SQL over the stored tables with named, bound parameters (``:name`` markers).

    Parameters are bound by Spark, never spliced into the text, so values such as
    addresses or thresholds cannot change the statement.
    """
    register_views(spark, data_dir)
    return spark.sql(text, args=args or {})
