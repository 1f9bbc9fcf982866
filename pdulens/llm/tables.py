"""Shared steps of the corpus operators: stored intermediate tables and size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pdulens.session import work_dir

BROADCAST_ROWS = 2_000_000
#: Bytes of rows that a Python function is given at a time.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of df, written once as Parquet in the shared checkpoint folder and read from there.

    Later steps then survive the loss of an executor without recomputing what led here.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame) -> DataFrame:
    """df, after telling its session to hand rows to Python functions in batches of about BATCH_BYTES.

    By default a batch ends at 10,000 rows or 64 MB only, and a task holds it several times:
    while Spark writes it, while Python reads it, and until the next one has come.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """df marked for a broadcast join if it has at most max_rows rows (of a few numbers each);
    a larger one is left to a shuffled join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def id_fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo the number of folds (null: as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(labels: DataFrame, label: str, max_rows: int, folds: int, held_out: int) -> DataFrame:
    """Up to max_rows labelled ids (doc_id, label) outside the held-out fold, in an order fixed by a hash.

    An id whose rows disagree about the label is left out, as are null ids and labels.
    """
    return (labels.select("doc_id", F.col(label).cast("int").alias("label"))
            .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
            .where(id_fold(F.col("doc_id"), folds) != held_out)
            .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
            .where("label = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
            .select("doc_id", "label"))


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
