"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns a DataFrame;
all but the last return the columns they were given.  `run` stores every stage's
result in the shared checkpoint folder, so a stage can be repeated by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdulens.llm.decontamination import drop_contaminated
from pdulens.llm.jobs import GOOD_SCORE
from pdulens.llm.line_dedup import drop_boilerplate_lines
from pdulens.llm.near_dedup import near_duplicates
from pdulens.llm.packing import pack_documents
from pdulens.llm.quality_model import fit_quality_model, score_quality
from pdulens.llm.tables import read_documents, small_side, stored


def _with_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns for a stage to work on, and each whole row as `row`, safe from columns that the stage adds."""
    return docs.select(F.struct("*").alias("row"), *columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; a null text is judged as an empty one, repeated rows alike."""
    model = fit_quality_model(docs, read_documents(spark, sf_dir, "labels"))
    return score_quality(_with_rows(docs, "text"), model).where(F.col("score") >= GOOD_SCORE).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that a source repeats on many pages; n_chars follows the text.  Null texts stay null."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return drop_boilerplate_lines(_with_rows(docs, "text", "source")).select(
        *[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates; rows that repeat its id stay,
    and so do empty texts and rows without an id."""
    copies = small_side(stored(near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct(),
                               "near_copies"))
    return _with_rows(docs).join(copies, F.col("row.doc_id") == F.col("copy_id"), "left_anti").select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a copy of a benchmark item; null and empty texts hold none."""
    return drop_contaminated(docs, read_documents(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences, with the tokenizer that TOKENIZER_DIR holds; a null text is its end mark only."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of sf_dir."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
